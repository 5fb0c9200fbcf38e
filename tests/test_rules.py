"""Index, band, rank, archetype and quantile rules on small inputs built here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from outletlens import presets
from outletlens.functions.quantiles import exact_quantiles, exact_quantile_values
from outletlens.functions.stats import dominant
from outletlens.operators import actions, cleaning, portfolio, reduction, scoring, views
from outletlens.plans import pipeline


def test_minmax_and_balanced_norms(spark):
    df = spark.createDataFrame([(float(v),) for v in range(101)] + [(None,)], "x double")
    b = exact_quantile_values(df, [("lo", "x", 0.05), ("t", "x", 0.6), ("hi", "x", 0.95)])
    assert (b["lo"], b["t"], b["hi"]) == (5.0, 60.0, 95.0)
    mm = scoring._norm(F.col("x"), "minmax", b["lo"], b["t"], b["hi"])
    bal = scoring._norm(F.col("x"), "balanced", b["lo"], b["t"], b["hi"])
    rows = {r["x"]: (r["m"], r["b"]) for r in df.select("x", mm.alias("m"), bal.alias("b")).collect()}
    assert rows[5.0][0] == 0 and rows[50.0][0] == 0.5 and rows[95.0][0] == 1 and rows[None][0] == 0.5
    assert rows[5.0][1] == 0 and rows[60.0][1] == 1 and rows[95.0][1] == pytest.approx(4 / 11)


def test_constant_column_is_neutral(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert df.select(scoring._norm(F.col("x"), "minmax", 3.0, 3.0, 3.0).alias("n")).first()["n"] == 0.5


def test_bands_and_dense_rank(spark):
    df = spark.createDataFrame([(1, 44.99), (2, 45.0), (3, 69.99), (4, 70.0), (5, 90.0), (6, 90.0), (7, 80.0)],
                               "restaurantid long, gpi_score double")
    out = scoring.dense_score_rank(df.withColumn("band", scoring.growth_band(F.col("gpi_score"))))
    got = {r["restaurantid"]: (r["band"], r["gpi_rank"]) for r in out.collect()}
    assert got[1][0] == presets.BAND_CAUTION and got[2][0] == presets.BAND_MODERATE
    assert got[3][0] == presets.BAND_MODERATE and got[4][0] == presets.BAND_HIGH
    assert (got[5][1], got[6][1], got[7][1]) == (1, 1, 2)


def test_mode_smallest_on_tie_and_na(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b"), (1, "a"), (2, None)], "g int, v string")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(dominant(F.col("v")).alias("m")).collect()}
    assert got == {1: "a", 2: "N/A"}


def test_exact_quantiles_match_numpy_with_ties(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(size=5000), np.full(3000, 0.75), rng.integers(0, 5, 2000)])
    groups = rng.integers(0, 3, len(values))
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, values)], "g int, x double") \
        .repartition(7)
    ps = [0.05, 0.3, 0.5, 0.6, 0.7, 0.95]
    specs = [(f"q{i}", "x", p) for i, p in enumerate(ps)]
    glob = exact_quantile_values(df, specs)
    for i, p in enumerate(ps):
        assert glob[f"q{i}"] == pytest.approx(np.quantile(values, p), abs=1e-12)
    grouped = {r["g"]: r for r in exact_quantiles(df, specs, ["g"]).collect()}
    for g in range(3):
        for i, p in enumerate(ps):
            assert grouped[g][f"q{i}"] == pytest.approx(np.quantile(values[groups == g], p), abs=1e-12)


def test_quantiles_after_a_missed_bracket_and_of_an_empty_column(spark):
    values = np.random.default_rng(4).normal(size=3000)
    df = spark.createDataFrame([(i % 2, float(v), None) for i, v in enumerate(values)], "g int, x double, y double")
    specs = [("low", "x", 0.21), ("high", "x", 0.77), ("none", "y", 0.5)]
    # A coarse sketch without any reach around it misses the ranks.
    whole = exact_quantiles(df, specs, (), 0.05, bracket_width=0.0).first()
    assert tuple(whole) == (pytest.approx(np.quantile(values, 0.21)), pytest.approx(np.quantile(values, 0.77)), None)
    for r in exact_quantiles(df, specs, ["g"], 0.05, bracket_width=0.0).collect():
        own = values[r["g"]::2]
        assert tuple(r)[1:] == (pytest.approx(np.quantile(own, 0.21)), pytest.approx(np.quantile(own, 0.77)), None)


def test_each_action_rule(spark):
    leader, mixed = presets.ARCH_PROFIT_LEADERS, presets.ARCH_MIXED
    high, moderate, caution = presets.BANDS
    # band, archetype, cost, quality, aggregators, delivery mix, in-store, headroom; then the action and its reason
    cases = [
        (high, leader, .7, .7, .5, .5, .5, .5, presets.ACTION_SCALE, "profit leader"),
        (high, mixed, .1, .5, .5, .5, .5, .5, presets.ACTION_EXPAND, "risk signals"),
        (high, mixed, .5, .5, .8, .8, .1, .5, presets.ACTION_REBALANCE, "held back"),
        (high, mixed, .5, .5, .5, .5, .5, .5, presets.ACTION_SCALE, "no blocking"),
        (moderate, mixed, .5, .5, .8, .8, .5, .5, presets.ACTION_REBALANCE, "diluted"),
        (moderate, mixed, .5, .1, .5, .5, .5, .5, presets.ACTION_OPTIMIZE, "trails"),
        (moderate, mixed, .5, .5, .5, .5, .5, .9, presets.ACTION_EXPAND, "room to grow"),
        (moderate, mixed, .5, .5, .5, .5, .5, .5, presets.ACTION_OPTIMIZE, "solid base"),
        (caution, mixed, .1, .5, .5, .5, .5, .5, presets.ACTION_STABILIZE, "fixing first"),
        (caution, mixed, .5, .5, .8, .5, .5, .5, presets.ACTION_REBALANCE, "low potential with"),
        (caution, mixed, None, .5, .5, .5, .5, .5, presets.ACTION_OPTIMIZE, "low potential; focus"),
    ]
    df = spark.createDataFrame([(i, 50.0, *c[:8]) for i, c in enumerate(cases)],
                               "restaurantid int, gpi_score double, gpi_band string, cluster_label_name string, "
                               "cost_discipline_score double, revenue_quality_score double, "
                               "aggregator_dependence double, delivery_revenue_mix double, instore_reliance double, "
                               "expansion_headroom double")
    thresholds = {name: q for name, _, q in presets.ACTION_THRESHOLDS}
    out = actions.recommend(df, thresholds).orderBy("restaurantid").collect()
    for row, case in zip(out, cases):
        assert row["strategy_recommendation"] == case[8] and case[9] in row["recommendation_reason"], case


@pytest.fixture()
def final(spark):
    # Made-up outlets: id, name, score, revenue, profit, aggregators, band, archetype, action, cluster
    a, b = presets.ACTION_SCALE, presets.ACTION_OPTIMIZE
    rows = [
        (1, "Alpha", 80.0, 1000.0, 10.0, 0.5, presets.BAND_HIGH, "X", a, 0),
        (2, "Beta", 80.0, 2000.0, -5.0, 0.8, presets.BAND_HIGH, "X", b, 0),
        (3, "alphabet", None, None, None, None, None, "Y", b, 1),
        (4, None, 50.0, 1234567.8, 0.0, 0.75, presets.BAND_MODERATE, "X", a, 0),
    ]
    df = spark.createDataFrame(rows, "restaurantid long, restaurantname string, gpi_score double, "
                                     "total_revenue double, total_net_profit double, aggregator_dependence double, "
                                     "gpi_band string, cluster_label_name string, strategy_recommendation string, "
                                     "selected_cluster int")
    return df.withColumn("cost_discipline_score", F.lit(0.5)).withColumn("recommendation_reason", F.lit("r")) \
        .withColumns({c: F.lit("z") for c in ("subregion", "cuisinetype", "segment")})


@pytest.fixture()
def saved_views(spark):
    return spark.createDataFrame([(1, " ALPHA ", "All"), (2, None, presets.BAND_HIGH), (3, "nothing", None),
                                  (4, "", "All")], "view_id long, search_text string, gpi_band string") \
        .withColumns({c: F.lit("All") for c in ("subregion", "cuisinetype", "segment")})


def test_saved_view_summaries(final, saved_views, spark):
    matches = {(r.view_id, r.restaurantid) for r in views.saved_view_matches(saved_views, final).collect()}
    assert matches == {(1, 1), (1, 3), (2, 1), (2, 2), (4, 1), (4, 2), (4, 3), (4, 4)}
    cards = {r.view_id: r for r in views.saved_view_cards(saved_views, final).collect()}
    assert (cards[2].matched, cards[2].total, cards[2].avg_total_revenue) == (2, 4, 1500.0)
    assert cards[3].matched == 0 and cards[3].avg_gpi_score is None
    risks = {r.view_id: tuple(r)[1:] for r in views.risk_counters(saved_views, final).collect()}
    assert risks == {1: (1, 0, 0), 2: (2, 1, 1), 3: (0, 0, 0), 4: (2, 2, 2), None: (2, 2, 2)}
    names = spark.createDataFrame([("X", "about X")], "cluster_label_name string, cluster_description string")
    shown = [tuple(r)[1:3] + (r.cluster_description, r.dominant_recommendation, r.card_order)
             for r in views.archetype_cards(saved_views, final, names).where("view_id = 4").orderBy("card_order").collect()]
    assert shown == [("X", 3, "about X", presets.ACTION_SCALE, 1), ("Y", 1, None, presets.ACTION_OPTIMIZE, 2)]
    board = [(r.position, r.restaurantid, r.revenue_text, r.dependence_text) for r in
             views.saved_view_leaderboard(saved_views, final, n=3).where("view_id = 4").orderBy("position").collect()]
    assert board == [(1, 1, "$1,000", "50.0%"), (2, 2, "$2,000", "80.0%"), (3, 4, "$1,234,568", "75.0%")]


def test_playbook_and_cluster_rollup(final, spark):
    book = {r.strategy_recommendation: (r.restaurant_count, r.share_pct, r.example_1, r.example_2)
            for r in portfolio.action_playbook(final).collect()}
    assert book == {presets.ACTION_SCALE: (2, 50.0, 1, 4), presets.ACTION_OPTIMIZE: (2, 50.0, 2, 3)}
    about = spark.createDataFrame([(0, "about X"), (1, "about Y")], "cluster_id int, cluster_description string")
    rollup = portfolio.cluster_rollup(final, about).collect()
    assert [(r.selected_cluster, r.restaurant_count, r.share_pct, r.avg_gpi_score, r.avg_total_net_profit,
             r.dominant_recommendation, r.cluster_description) for r in rollup] == [
        (0, 3, 75.0, 70.0, 1.667, presets.ACTION_SCALE, "about X"),
        (1, 1, 25.0, None, None, presets.ACTION_OPTIMIZE, "about Y")]


def test_cards_fall_back_where_the_document_lacks_them(final, spark):
    computed = portfolio.portfolio_cards(final)
    document = spark.createDataFrame([((99, None),)], "cards struct<total_restaurants:bigint, avg_gpi_score:double>")
    got, own = pipeline.resolve_cards(document, computed).first(), computed.first()
    assert (got.total_restaurants, got.from_document) == (99, 1)
    assert got.avg_gpi_score == own.avg_gpi_score and got.avg_total_revenue == own.avg_total_revenue


def test_loadings_and_themes(spark):
    loadings = spark.createDataFrame([(1, "cogsrate", 0.9), (1, "aov", -0.3), (1, "segment_a", 0.1),
                                      (2, "segment_a", 1.0)], "component int, feature string, loading double")
    top = [(r.component, r.direction, r.feature) for r in reduction.top_loadings(loadings, n=1)
           .orderBy("component", "direction").collect()]
    assert top == [(1, "bottom", "aov"), (1, "top", "cogsrate"), (2, "bottom", "segment_a"), (2, "top", "segment_a")]
    themes = {r.component: (r.theme, r.cost_pressure, r.growth_momentum) for r in reduction.themes(loadings).collect()}
    assert themes == {1: ("Cost pressure", 0.9, 0.3), 2: (presets.PCA_THEME_NONE, 0.0, 0.0)}


def test_only_outlets_with_many_lines_are_spread_for_late_lines(spark, monkeypatch):
    # Made-up feed: two months of each outlet, and 20 late lines of outlet 1.
    feed = spark.range(40).selectExpr("id DIV 2 AS restaurantid", "make_date(2024, 1 + int(id % 2), 1) AS as_of",
                                      "make_timestamp(2024, 3 + int(id % 2), 1, 0, 0, 0) AS loaded_at",
                                      "1L AS batch_id", "int(id) AS line_no")
    late = spark.range(20).selectExpr("1L AS restaurantid", "DATE'2024-01-01' AS as_of", "TIMESTAMP'2024-04-03' AS loaded_at",
                                      "2L AS batch_id", "int(id) AS line_no")
    written = []
    cut = cleaning.cut_lineage
    monkeypatch.setattr(cleaning, "cut_lineage", lambda df: written.append(cut(df)) or written[-1])
    monkeypatch.setattr(cleaning, "MANY_LINES", 10)
    out = cleaning.late_feed_lines(feed.unionByName(late)).collect()
    assert sorted((r["batch_id"], r["line_no"], r["restaurantid"], r["lag_days"]) for r in out) == [(2, i, 1, 2) for i in range(20)]
    assert [r["restaurantid"] for r in written[0].where("many").collect()] == [1]
