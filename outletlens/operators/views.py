"""Saved dashboard views: text search and facet filters over the final table.

A saved-views table is a small configuration table. Its rows are read on the
driver and turned into one predicate per view; one scan of the final table then
tags every outlet with the ids of the views it matches, and carries the columns
that the summaries need. No join pairs views with outlets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outletlens import presets
from outletlens.functions.ordering import top_k_per_group
from outletlens.functions.parsing import trim_space
from outletlens.functions.stats import dominant

VIEW_FACETS = ["subregion", "cuisinetype", "segment", "gpi_band"]
# Views are compiled into one projection; more than this many are processed in chunks.
VIEWS_PER_PASS = 500


def view_predicate(search_text: str | None, facets: dict[str, str | None]) -> Column:
    """The filter of one view: literal, case-insensitive search on name or id, and exact facets."""
    cond = F.lit(True)
    if search_text is not None:
        needle = F.lower(trim_space(F.lit(search_text)))
        name_hit = F.coalesce(F.lower(F.col(presets.NAME)).contains(needle), F.lit(False))
        id_hit = F.coalesce(F.col(presets.KEY).cast("string").contains(needle), F.lit(False))
        cond = (needle == F.lit("")) | name_hit | id_hit
    for facet, value in facets.items():
        if value is None or value == "All":
            continue
        cond = cond & F.coalesce(F.col(facet) == F.lit(value), F.lit(False))
    return cond


def selected_rows(views: DataFrame, final: DataFrame) -> DataFrame:
    """The rows of the final table that each view selects, with the view's id."""
    rows = views.select("view_id", "search_text", *VIEW_FACETS).orderBy("view_id").collect()
    out = final.where(F.lit(False)).withColumn("view_id", F.lit(None).cast("long"))
    for start in range(0, len(rows), VIEWS_PER_PASS):
        tags = F.array(*[
            F.when(view_predicate(r["search_text"], {f: r[f] for f in VIEW_FACETS}), F.lit(r["view_id"]).cast("long"))
            for r in rows[start:start + VIEWS_PER_PASS]
        ])
        out = out.unionByName(final.withColumn("view_id", F.explode(F.array_compact(tags))))
    return out


def saved_view_matches(views: DataFrame, final: DataFrame) -> DataFrame:
    """One row per (view_id, restaurantid) that the view selects."""
    return selected_rows(views, final).select("view_id", F.col(presets.KEY).cast("long").alias(presets.KEY))


def saved_view_cards(views: DataFrame, final: DataFrame) -> DataFrame:
    """Headline figures of each view's outlets, beside the size of the whole portfolio."""
    total = final.count()
    agg = selected_rows(views, final).groupBy("view_id").agg(
        F.count(F.lit(1)).alias("matched"),
        F.avg("gpi_score").alias("avg_gpi_score"),
        F.avg("total_revenue").alias("avg_total_revenue"),
        F.avg("total_net_profit").alias("avg_total_net_profit"),
        F.count_if(F.col("gpi_band") == presets.BAND_HIGH).alias("high_potential_count"),
        F.count_if(F.col("strategy_recommendation") == presets.ACTION_SCALE).alias("scale_aggressively_count"),
    )
    out = views.select(F.col("view_id").cast("long")).join(agg, "view_id", "left")
    return out.select(
        "view_id", F.coalesce(F.col("matched"), F.lit(0)).cast("long").alias("matched"),
        F.lit(total).cast("long").alias("total"), "avg_gpi_score", "avg_total_revenue", "avg_total_net_profit",
        F.coalesce(F.col("high_potential_count"), F.lit(0)).cast("long").alias("high_potential_count"),
        F.coalesce(F.col("scale_aggressively_count"), F.lit(0)).cast("long").alias("scale_aggressively_count"),
    )


def _risk_aggs() -> list[Column]:
    return [
        F.count_if(F.col("gpi_band") == presets.BAND_HIGH).cast("long").alias("high_potential"),
        F.count_if(F.col("aggregator_dependence") >= 0.75).cast("long").alias("high_dependence"),
        F.count_if(F.col("total_net_profit") <= 0).cast("long").alias("no_profit"),
    ]


def risk_counters(views: DataFrame, final: DataFrame) -> DataFrame:
    """Risk counts per saved view, plus one row (view_id null) for the whole portfolio."""
    per_view = selected_rows(views, final).groupBy("view_id").agg(*_risk_aggs())
    all_views = views.select(F.col("view_id").cast("long")).join(per_view, "view_id", "left").select(
        "view_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                     for c in ["high_potential", "high_dependence", "no_profit"]]
    )
    overall = final.agg(*_risk_aggs()).select(F.lit(None).cast("long").alias("view_id"), "*")
    return all_views.unionByName(overall)


def archetype_cards(views: DataFrame, final: DataFrame, archetypes: DataFrame) -> DataFrame:
    """One card per view and archetype, the largest first."""
    agg = selected_rows(views, final).groupBy("view_id", "cluster_label_name").agg(
        F.count(F.lit(1)).alias("restaurant_count"),
        F.avg("gpi_score").alias("avg_gpi_score"),
        F.avg("total_net_profit").alias("avg_total_net_profit"),
        dominant(F.col("strategy_recommendation")).alias("dominant_recommendation"),
    )
    desc = archetypes.select("cluster_label_name", "cluster_description").distinct()
    w = Window.partitionBy("view_id").orderBy(F.col("restaurant_count").desc(),
                                              F.col("cluster_label_name").asc_nulls_last())
    return agg.join(desc, "cluster_label_name", "left").select(
        F.col("view_id").cast("long"), "cluster_label_name", F.col("restaurant_count").cast("long"),
        "avg_gpi_score", "avg_total_net_profit", "cluster_description", "dominant_recommendation",
        F.row_number().over(w).cast("int").alias("card_order"),
    )


def _money(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("-")).otherwise(F.concat(F.lit("$"), F.format_number(c, 0)))


def saved_view_leaderboard(views: DataFrame, final: DataFrame, n: int = 12) -> DataFrame:
    """Top n outlets per view by score (ties by smaller id), with display-formatted figures."""
    shown = selected_rows(views, final).select("view_id", presets.KEY, presets.NAME, "gpi_score", "total_revenue",
                                               "total_net_profit", "aggregator_dependence")
    top = top_k_per_group(shown, ["view_id"], [("gpi_score", False), (presets.KEY, True)], n, "position")
    score, dep = F.col("gpi_score"), F.col("aggregator_dependence")
    return top.select(
        F.col("view_id").cast("long"), F.col("position").cast("int"), F.col(presets.KEY).cast("long"),
        presets.NAME,
        F.when(score.isNull(), F.lit("-")).otherwise(F.format_number(score, 1)).alias("gpi_score_text"),
        _money(F.col("total_revenue")).alias("revenue_text"),
        _money(F.col("total_net_profit")).alias("profit_text"),
        F.when(dep.isNull(), F.lit("-")).otherwise(F.concat(F.format_number(dep * F.lit(100.0), 1), F.lit("%")))
        .alias("dependence_text"),
    )
