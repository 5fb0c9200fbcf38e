"""Completed measures, placed outlets, scenarios, releases and forecasts, against plain pandas and NumPy versions."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
import pytest

from outletlens import presets
from outletlens.operators import cleaning, completion, forecast, kpis, placement, releases, scenarios
from outletlens.plans import outlook
from outletlens.plans.stages import PortfolioRun

MEASURES = presets.MEASURES


def growth_scores(rows: pd.DataFrame, stats: dict, bounds: dict, mix: pd.Series | None = None) -> pd.Series:
    """The growth index of rows of measures, written out in NumPy."""
    channels = ["instore", "ubereats", "doordash", "selfdelivery"]
    revenue = sum(rows[f"{c}revenue"] for c in channels)
    profit = sum(rows[f"{c}netprofit"] for c in channels)
    delivery = ((revenue - rows["instorerevenue"]) / revenue).where(revenue.notna() & (revenue != 0), 0.0)
    found = {
        "scale_score": rows["monthlyorders"] * rows["growthfactor"],
        "cost_discipline_score": 1 - rows["cogsrate"] - rows["opexrate"],
        "aggregator_dependence": rows["ue_share"] + rows["dd_share"],
        "expansion_headroom": (rows["deliveryradiuskm"] / rows["monthlyorders"]).where(rows["monthlyorders"] != 0, 0.0),
        "revenue_quality_score": (rows["aov"] * profit - stats["mean"]) / stats["sd"],
        "delivery_revenue_mix": delivery if mix is None else mix,
        "instore_reliance": rows["instoreshare"],
    }
    total = 0.0
    for _, kpi, transform, weight in presets.GPI_COMPONENTS:
        low, high = bounds[f"{kpi}__p05"], bounds[f"{kpi}__p95"]
        value = found[kpi].astype(float).clip(low, high)
        if transform == "balanced":
            middle = bounds[f"{kpi}__p60"]
            norm = 1 - (value - middle).abs() / max(abs(middle - low), abs(high - middle))
        else:
            norm = (value - low) / (high - low)
            norm = 1 - norm if transform == "minmax_inverted" else norm
        total = total + weight * norm.fillna(0.5)
    return total * 100


def by_outlet(df) -> pd.DataFrame:
    """Rows in the order of outlets, with numbers as doubles."""
    frame = df.toPandas().set_index("restaurantid").sort_index()
    numbers = [c for c in MEASURES if c in frame]
    return frame.astype({c: float for c in numbers})


def test_a_measure_that_no_outlet_has_stays_missing(spark, small_dir):
    cleaned = PortfolioRun.for_data(spark, small_dir).cleaned.limit(5)
    empty = cleaned.selectExpr(*[f"cast(null as {t}) as aov" if c == "aov" else c for c, t in cleaned.dtypes])
    assert [r["aov"] for r in completion.complete_measures(empty, empty).collect()] == [None] * 5
    assert completion.complete_measures(empty.limit(0), empty.limit(0)).count() == 0


def test_outlets_go_to_the_nearest_centroid(spark):
    scores = spark.createDataFrame([(1, 0.0, 0.0, None), (2, 2.0, 0.0, None), (3, 5.0, 4.0, None), (4, 3.0, 2.0, None), (5, 1.0, 3.0, None),
                                    (6, 5.0, 4.5, None)], "restaurantid long, pc1 double, pc2 double, pc3 double")
    labels = spark.createDataFrame([(1, 7), (2, 7), (3, -1), (99, 4)], "restaurantid long, cluster int")
    found = {r["restaurantid"]: (r["cluster"], r["distance"]) for r in placement.place_in_clusters(scores, labels).collect()}
    # Centroids: (5, 4) of cluster -1 and (1, 0) of cluster 7. Outlet 4 is as far from both.
    assert found == {4: (-1, pytest.approx(8 ** 0.5)), 5: (7, 3.0), 6: (-1, 0.5)}
    assert placement.place_in_clusters(scores, labels.limit(0)).count() == 0


def test_placed_outlets_have_no_label_of_their_own(spark, small_dir):
    run = PortfolioRun.for_data(spark, small_dir)
    placed = outlook.place_unlabelled_outlets(spark, small_dir).toPandas()
    final = by_outlet(run.final())
    assert sorted(placed["restaurantid"]) == list(final.index[final["selected_cluster"].isna()])
    names = final.dropna(subset=["selected_cluster"]).groupby("selected_cluster")["cluster_label_name"].first()
    assert (placed["cluster_label_name"] == placed["cluster"].map(names)).all()
    previous = final["strategy_recommendation"].reindex(placed["restaurantid"]).to_numpy()
    assert (placed["previous_strategy_recommendation"] == previous).all()


def test_scenarios_match_written_out_formulas(spark, small_dir):
    run = PortfolioRun.for_data(spark, small_dir)
    final, stats = by_outlet(run.final()), kpis.quality_statistics(run.final())
    found = {name: frame.set_index("restaurantid").sort_index()
             for name, frame in scenarios.simulate(run.final(), run.bounds).toPandas().groupby("scenario")}
    base = found["base"]
    for c in ("gpi_score", "gpi_band", "strategy_recommendation"):
        assert (base[c] == final[c]).all()
    assert not base["action_changed"].any()

    channels = ["instore", "ubereats", "doordash", "selfdelivery"]
    shock, growth, shift = final.copy(), final.copy(), final.copy()
    shock[["cogsrate", "opexrate"]] *= 1.1
    for c in channels:
        shock[f"{c}netprofit"] -= 0.1 * (final["cogsrate"] + final["opexrate"]) * final[f"{c}revenue"]
        growth[[f"{c}revenue", f"{c}netprofit"]] *= 1.1
    growth["monthlyorders"] *= 1.1
    moved = 0.1 * (final["ubereatsrevenue"] + final["doordashrevenue"])
    shift[["ue_share", "dd_share", "ubereatsnetprofit", "doordashnetprofit", "ubereatsrevenue", "doordashrevenue"]] *= 0.9
    shift["selfdeliveryrevenue"] += moved
    shift["selfdeliverynetprofit"] += 0.1 * (final["ubereatsnetprofit"] + final["doordashnetprofit"]) + final["commissionrate"] * moved
    for name, rows in (("cost_shock", shock), ("demand_growth", growth), ("channel_shift", shift)):
        profit = sum(rows[f"{c}netprofit"] for c in channels)
        np.testing.assert_allclose(found[name]["total_net_profit"].astype(float), profit, rtol=1e-9, atol=1e-6)
        np.testing.assert_allclose(found[name]["gpi_score"], growth_scores(rows, stats, run.bounds, final["delivery_revenue_mix"]), atol=0.00501)
        changed = found[name]["strategy_recommendation"] != final["strategy_recommendation"]
        assert (found[name]["action_changed"] == changed).all() and 0 < changed.sum() < len(changed)


def test_score_changes_are_split_by_cause(spark, small_dir):
    run = PortfolioRun.for_data(spark, small_dir)
    moment = datetime.datetime(2025, 6, 1, tzinfo=datetime.timezone.utc)
    earlier = outlook.EarlierRelease(run, moment)
    found = outlook.compare_portfolio_releases(spark, small_dir, moment).toPandas().set_index("restaurantid").sort_index()

    lines = run.parsed.select("restaurantid", *cleaning.LINE_ORDER).toPandas().sort_values(cleaning.LINE_ORDER)
    now = lines.groupby("restaurantid").last()
    before = lines[lines["loaded_at"] < pd.Timestamp("2025-06-01")].groupby("restaurantid").last().reindex(now.index)
    same_line = (now["batch_id"] == before["batch_id"]) & (now["line_no"] == before["line_no"])
    expected = np.select([before["as_of"].isna(), now["as_of"] != before["as_of"], ~same_line], ["new", "new month", "corrected"], "none")
    assert (found["feed_change"] == expected).all() and set(expected) == {"new", "new month", "corrected", "none"}

    new = found["feed_change"] == "new"
    assert found.loc[new, ["previous_gpi_score", "own_change", "portfolio_change", "previous_gpi_band", "action_changed"]].isna().all().all()
    assert (found.loc[found["feed_change"] == "none", "own_change"] == 0).all()
    known, final = found[~new].astype({"own_change": float}), by_outlet(run.final())
    then = growth_scores(final, kpis.quality_statistics(earlier.final()), earlier.bounds)[~new]
    np.testing.assert_allclose(known["own_change"], then - known["previous_gpi_score"], atol=0.00502)
    np.testing.assert_allclose(known["previous_gpi_score"] + known["own_change"] + known["portfolio_change"], known["gpi_score"], atol=1e-9)


def test_a_release_without_predecessor_is_all_new(spark, small_dir):
    run = PortfolioRun.for_data(spark, small_dir)
    changes = releases.feed_changes(run.parsed, run.parsed.limit(0))
    assert [r["feed_change"] for r in changes.select("feed_change").distinct().collect()] == ["new"]


def test_forecasts_use_earlier_months_only(spark, small_dir):
    found = outlook.forecast_outlet_profit(spark, small_dir).toPandas().sort_values(["restaurantid", "as_of"])
    past = found.dropna(subset=["actual_profit"])
    error, naive = ((past[c] - past["actual_profit"]).abs().sum() for c in ("forecast", "last_profit"))
    assert error <= 0.92 * naive and not found["forecast"].isna().any()
    assert (found[found["actual_profit"].isna()].groupby("restaurantid").size() == 1).all()

    day = datetime.date
    months = [(1, day(2024, 1, 1), 10.0), (1, day(2024, 2, 1), None), (1, day(2024, 4, 1), 20.0), (1, day(2024, 12, 1), 60.0), (2, day(2024, 5, 1), 5.0),
              (3, day(2024, 5, 1), None)]
    rows = spark.createDataFrame(months, "restaurantid long, as_of date, total_net_profit double")
    assert sorted(map(tuple, forecast.forecast_profit(rows).collect())) == [
        (1, day(2024, 4, 1), 10.0, 10.0, 20.0), (1, day(2024, 12, 1), 20.0, 15.0, 60.0), (1, day(2025, 1, 1), 60.0, 30.0, None),
        (2, day(2024, 6, 1), 5.0, 5.0, None)]
