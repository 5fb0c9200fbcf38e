"""Nearest neighbours, harmonised feeds, and what past months say, against plain versions on small rows."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from outletlens.operators import backtest, cleaning, metrics, portfolio
from outletlens.plans.stages import PortfolioRun
from outletlens.sources import tables


def test_backtest_matches_plain_ranks(spark):
    draw = random.Random(5)
    months = pd.date_range("2024-01-01", periods=12, freq="MS").date
    rows = [(i, m, float(draw.randint(30, 60)), draw.choice(["A", "B"]), draw.choice([None, 1.0, 2.5, 2.5, 7.125]))
            for i in range(60) for m in months if draw.random() < 0.7]
    rows.append((99, months[0], 50.0, "C", 1.0))
    rows.append((99, months[1], 50.0, "C", 2.0))
    scores = spark.createDataFrame(rows, "restaurantid long, as_of date, gpi_score double, gpi_band string, total_net_profit double")
    known = {(i, m): p for i, m, _, _, p in rows if p is not None}
    pairs = []
    for i, m, score, band, profit in rows:
        for h in (1, 3, 6):
            later = known.get((i, (pd.Timestamp(m) + pd.DateOffset(months=h)).date()))
            if profit is not None and later is not None:
                pairs += [(h, b, score, round(later - profit, 2)) for b in (band, "All")]
    expected = pd.DataFrame(pairs, columns=["h", "band", "score", "change"]).groupby(["h", "band"])
    found = {(r["horizon_months"], r["gpi_band"]): r for r in backtest.growth_index_backtest(scores).collect()}
    assert set(found) == set(expected.groups)
    for key, group in expected:
        r, correlation = found[key], group["score"].rank().corr(group["change"].rank())
        assert r["pairs"] == len(group) and r["improved_share"] == pytest.approx((group["change"] > 0).mean())
        assert r["avg_profit_change"] == pytest.approx(group["change"].mean())
        assert r["median_profit_change"] == pytest.approx(group["change"].median())
        assert r["score_correlation"] == (None if np.isnan(correlation) else pytest.approx(correlation))


def test_confidence_counts_months_that_agree(spark, small_dir):
    """Each outlet gets two made-up earlier months: its own figures, and those of another outlet of the same archetype."""
    run = PortfolioRun.for_data(spark, small_dir)
    final = run.final().where("cluster_label_name is not null and as_of > '2024-03-01'")
    actions = final.select("restaurantid", "cluster_label_name", "strategy_recommendation").toPandas().sort_values("restaurantid")
    other = actions.groupby("cluster_label_name")[["restaurantid", "strategy_recommendation"]].shift(1)
    actions["other_id"], actions["other_action"] = other["restaurantid"], other["strategy_recommendation"]
    actions = actions.dropna(subset=["other_id"])
    now = run.parsed.join(final.select("restaurantid"), "restaurantid")
    current = cleaning.current_rows(now).withColumns({"loaded_at": F.lit("2025-01-01").cast("timestamp"), "batch_id": F.lit(1).cast("long"),
                                                      "line_no": F.lit(1)})
    pairs = spark.createDataFrame(actions[["restaurantid", "other_id"]].astype("int64").rename(columns={"restaurantid": "own"}))
    own_month = current.withColumn("as_of", F.lit("2024-02-01").cast("date"))
    other_month = current.join(pairs, F.col("restaurantid") == F.col("other_id")).withColumn("restaurantid", F.col("own")) \
        .select(*current.columns).withColumn("as_of", F.lit("2024-01-01").cast("date"))
    found = backtest.recommendation_confidence(current.union(own_month).union(other_month), run.final(), run.bounds)
    found = {r["restaurantid"]: (r["earlier_months"], r["agreeing_months"], r["confidence"]) for r in found.collect()}
    for r in actions.itertuples():
        agreeing = 1 + (r.strategy_recommendation == r.other_action)
        assert found[r.restaurantid] == (2, agreeing, agreeing / 2)


TEXTS = ["plain", "", None, " spaces ", "a,b", 'quo"te', '"', "back\\slash", "\\N", "two\nlines", "\r\nreturns\r", "\\\"", "é\U0001f600", ","]


def test_exports_are_read_by_position(spark, tmp_path):
    options = {k: v for k, v in tables.CSV_WRITING.items() if k != "header"}
    for feed, header in (("a", "Id,Name of it"), ("b", '"name, \nin two lines",Id')):
        lines = spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string").select(F.to_csv(F.struct("id", "text"), options))
        (tmp_path / "files" / feed).mkdir(parents=True)
        (tmp_path / "files" / feed / "part.csv").write_text("\n".join([header, *[r[0] for r in lines.collect()]]), newline="")
    found = tables.read_exports(spark, f"file://{tmp_path}/files", ["batch_id", "text"]).collect()
    assert sorted(map(str, found)) == sorted(str(r) for r in spark.createDataFrame(
        list(enumerate(TEXTS)) * 2, "batch_id long, text string").collect())


def test_csv_tables_keep_every_text(spark, tmp_path):
    table = spark.createDataFrame([(i, t, t) for i, t in enumerate(TEXTS)], "batch_id long, text string, other string")
    tables.write_csv(table, f"file://{tmp_path}/t.csv")
    assert sorted(map(str, tables.read_csv(spark, f"file://{tmp_path}/t.csv").collect())) == sorted(map(str, table.collect()))


def test_outlets_to_pick_from(spark):
    rows = [(3, "Bistro", 70.0), (1, None, 70.0), (2, "Café", 80.5), (4, "Last", None)]
    final = spark.createDataFrame(rows, "restaurantid long, restaurantname string, gpi_score double").withColumns(
        {c: F.concat(F.lit(c), "restaurantid") for c in ("gpi_band", "cluster_label_name", "strategy_recommendation",
                                                         "recommendation_reason")})
    found = {r["restaurantid"]: r for r in portfolio.outlet_detail(final).collect()}
    assert {i: (r["choice_order"], r["display_name"]) for i, r in found.items()} \
        == {2: (1, "Café (2)"), 1: (2, " (1)"), 3: (3, "Bistro (3)"), 4: (4, "Last (4)")}
    assert all(r["gpi_band"] == f"gpi_band{i}" for i, r in found.items())


def test_centroid_shift_leaves_noise_out_of_its_own_side(spark):
    places = {1: 0.0, 2: 2.0, 3: 10.0, 4: 14.0, 5: 100.0, 6: 500.0}
    matrix = spark.createDataFrame([(i, [x, 0.0]) for i, x in places.items()], "restaurantid long, features array<double>")
    labels = {"a": {1: 0, 2: 0, 3: 1, 4: 1, 5: -1}, "b": {1: 7, 2: 7, 3: 5, 4: 5, 5: 5, 6: 5}}  # 6 lacks a label in one
    rows = spark.createDataFrame([(i, name, c) for name, own in labels.items() for i, c in own.items()],
                                 "restaurantid long, labelling string, cluster int")
    shift = metrics.centroid_shift(metrics.make_points(matrix, rows, ["a", "b"]), ["a", "b"])
    # Centroids 1 and 12 against 1 and (10 + 14 + 100) / 3.
    assert shift["matched_pairs"].tolist() == [2] and shift["centroid_shift"][0] == pytest.approx((124 / 3 - 12) / 2)
