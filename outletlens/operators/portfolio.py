"""Portfolio summaries and dashboard queries over the final table.

Each summary is one aggregation whose output is small (bands, actions,
clusters, facet values), so the only wide shuffle is the partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outletlens import presets
from outletlens.functions.parsing import trim_space
from outletlens.functions.ordering import global_positions, top_k_per_group
from outletlens.functions.quantiles import exact_quantile_values
from outletlens.functions.stats import dominant, round_half_even


def _order_by_list(c: Column, values: list[str]) -> Column:
    return F.array_position(F.array(*[F.lit(v) for v in values]), c)


def _share(count: Column, total: int) -> Column:
    return F.try_divide(count.cast("double") * F.lit(100.0), F.lit(float(total)))


def band_summary(scored: DataFrame) -> DataFrame:
    total = scored.count()
    means = ["scale_score", "cost_discipline_score", "aggregator_dependence", "revenue_quality_score",
             "total_net_profit"]
    agg = scored.groupBy("gpi_band").agg(
        F.count(F.lit(1)).alias("restaurant_count"),
        F.avg("gpi_score").alias("avg_gpi_score"),
        F.min("gpi_score").alias("min_gpi_score"),
        F.max("gpi_score").alias("max_gpi_score"),
        *[F.avg(m).alias(f"avg_{m}") for m in means],
    ).where(F.col("gpi_band").isNotNull())
    rounded = ["avg_gpi_score", "min_gpi_score", "max_gpi_score"] + [f"avg_{m}" for m in means]
    return agg.select(
        "gpi_band", F.col("restaurant_count").cast("long"),
        *[round_half_even(F.col(c), 3).alias(c) for c in rounded],
        round_half_even(_share(F.col("restaurant_count"), total), 2).alias("share_pct"),
    ).orderBy(_order_by_list(F.col("gpi_band"), presets.BANDS))


def band_distribution(scored: DataFrame) -> DataFrame:
    """All three bands zero-filled, plus the whole portfolio as 'All'."""
    spark = scored.sparkSession
    stats = scored.rollup("gpi_band").agg(
        F.count(F.lit(1)).alias("restaurant_count"),
        F.avg("gpi_score").alias("mean_score"),
        F.min("gpi_score").alias("min_score"),
        F.max("gpi_score").alias("max_score"),
        F.grouping_id().alias("gid"),
    )
    total = stats.where(F.col("gid") == 1).select("restaurant_count").collect()
    total_n = total[0]["restaurant_count"] if total else 0
    keyed = stats.select(
        F.when(F.col("gid") == 1, F.lit("All")).otherwise(F.col("gpi_band")).alias("gpi_band"),
        "restaurant_count", "mean_score", "min_score", "max_score",
    )
    names = spark.createDataFrame([(b, i) for i, b in enumerate(presets.BANDS + ["All"])],
                                  "gpi_band string, ord int")
    out = names.join(keyed, on="gpi_band", how="left")
    count = F.coalesce(F.col("restaurant_count"), F.lit(0)).cast("long")
    return out.select(
        "gpi_band", count.alias("restaurant_count"),
        F.coalesce(_share(count, total_n), F.lit(0.0)).alias("share_pct")
        if total_n else F.lit(0.0).alias("share_pct"),
        "mean_score", "min_score", "max_score", "ord",
    ).orderBy("ord").drop("ord")


def _band_counts() -> list[Column]:
    return [
        F.count_if(F.col("gpi_band") == presets.BAND_HIGH).cast("long").alias("high_potential_count"),
        F.count_if(F.col("gpi_band") == presets.BAND_MODERATE).cast("long").alias("moderate_potential_count"),
        F.count_if(F.col("gpi_band") == presets.BAND_CAUTION).cast("long").alias("caution_zone_count"),
    ]


def _action_frame(final: DataFrame) -> DataFrame:
    spark = final.sparkSession
    return spark.createDataFrame([(a, i) for i, a in enumerate(presets.ACTIONS)],
                                 "strategy_recommendation string, ord int")


def action_band_crosstab(final: DataFrame) -> DataFrame:
    counts = final.groupBy("strategy_recommendation").agg(*_band_counts())
    out = _action_frame(final).join(counts, "strategy_recommendation", "left")
    cols = ["high_potential_count", "moderate_potential_count", "caution_zone_count"]
    return out.select("strategy_recommendation", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                                   for c in cols], "ord").orderBy("ord").drop("ord")


def action_summary(final: DataFrame) -> DataFrame:
    total = final.count()
    means = ["gpi_score", "cost_discipline_score", "aggregator_dependence", "expansion_headroom",
             "revenue_quality_score"]
    agg = final.groupBy("strategy_recommendation").agg(
        F.count(F.lit(1)).alias("restaurant_count"),
        *[F.avg(m).alias(f"avg_{m}") for m in means],
        *_band_counts(),
        dominant(F.col("cluster_label_name")).alias("dominant_cluster_archetype"),
    ).where(F.col("strategy_recommendation").isNotNull())
    return agg.select(
        "strategy_recommendation", F.col("restaurant_count").cast("long"),
        round_half_even(_share(F.col("restaurant_count"), total), 2).alias("share_pct"),
        *[round_half_even(F.col(f"avg_{m}"), 3).alias(f"avg_{m}") for m in means],
        "high_potential_count", "moderate_potential_count", "caution_zone_count",
        "dominant_cluster_archetype",
    ).orderBy(_order_by_list(F.col("strategy_recommendation"), presets.ACTIONS))


def action_playbook(final: DataFrame, examples: int = 2) -> DataFrame:
    """Per action present: count, share, guidance and the smallest example outlet ids."""
    total = final.count()
    counts = final.groupBy("strategy_recommendation").agg(F.count(F.lit(1)).alias("restaurant_count")) \
        .where(F.col("strategy_recommendation").isNotNull())
    candidates = final.where(F.col("recommendation_reason").isNotNull()
                             & F.col("strategy_recommendation").isNotNull()) \
        .select("strategy_recommendation", presets.KEY)
    firsts = top_k_per_group(candidates, ["strategy_recommendation"], [(presets.KEY, True)], examples, "ex")
    ex = firsts.groupBy("strategy_recommendation").agg(
        *[F.max(F.when(F.col("ex") == i, F.col(presets.KEY))).cast("long").alias(f"example_{i}")
          for i in range(1, examples + 1)]
    )
    guidance = F.create_map(*[x for k, v in presets.ACTION_GUIDANCE.items() for x in (F.lit(k), F.lit(v))])
    return counts.join(ex, "strategy_recommendation", "left").select(
        "strategy_recommendation", F.col("restaurant_count").cast("long"),
        round_half_even(_share(F.col("restaurant_count"), total), 1).alias("share_pct"),
        guidance[F.col("strategy_recommendation")].alias("guidance"),
        *[f"example_{i}" for i in range(1, examples + 1)],
    ).orderBy(_order_by_list(F.col("strategy_recommendation"), presets.ACTIONS))


def portfolio_cards(final: DataFrame) -> DataFrame:
    """Headline cards: counts, mean and median score, high-band share and four KPI means."""
    spark = final.sparkSession
    means = ["total_revenue", "total_net_profit", "cost_discipline_score", "aggregator_dependence"]
    row = final.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("gpi_score").alias("avg_gpi_score"),
        F.count_if(F.col("gpi_band") == presets.BAND_HIGH).alias("high"),
        *[F.avg(m).alias(f"avg_{m}") for m in means],
    ).collect()[0]
    median = exact_quantile_values(final, [("median", "gpi_score", 0.5)])["median"]
    n = row["n"]
    values = {
        "total_restaurants": n,
        "avg_gpi_score": row["avg_gpi_score"],
        "median_gpi_score": median,
        "high_potential_count": row["high"],
        "high_potential_share_pct": (row["high"] * 100.0 / n) if n else None,
        **{f"avg_{m}": row[f"avg_{m}"] for m in means},
    }
    schema = ("total_restaurants bigint, avg_gpi_score double, median_gpi_score double, "
              "high_potential_count bigint, high_potential_share_pct double, avg_total_revenue double, "
              "avg_total_net_profit double, avg_cost_discipline_score double, avg_aggregator_dependence double")
    raw = spark.createDataFrame([tuple(values[k] for k in CARD_FIELDS)], schema)
    return round_cards(raw)


CARD_FIELDS = ["total_restaurants", "avg_gpi_score", "median_gpi_score", "high_potential_count",
               "high_potential_share_pct", "avg_total_revenue", "avg_total_net_profit",
               "avg_cost_discipline_score", "avg_aggregator_dependence"]


def round_cards(cards: DataFrame) -> DataFrame:
    """Card rounding: means to 3 places, the median and shares to 2 (half to even)."""
    return cards.select(
        "total_restaurants",
        round_half_even(F.col("avg_gpi_score"), 3).alias("avg_gpi_score"),
        round_half_even(F.col("median_gpi_score"), 2).alias("median_gpi_score"),
        "high_potential_count",
        round_half_even(F.col("high_potential_share_pct"), 2).alias("high_potential_share_pct"),
        *[round_half_even(F.col(c), 3).alias(c) for c in
          ["avg_total_revenue", "avg_total_net_profit", "avg_cost_discipline_score", "avg_aggregator_dependence"]],
    )


def cluster_rollup(final: DataFrame, archetypes: DataFrame) -> DataFrame:
    total = final.count()
    agg = final.where(F.col("selected_cluster").isNotNull() & F.col("cluster_label_name").isNotNull()) \
        .groupBy("selected_cluster", "cluster_label_name").agg(
            F.count(F.lit(1)).alias("restaurant_count"),
            F.avg("gpi_score").alias("avg_gpi_score"),
            F.avg("total_net_profit").alias("avg_total_net_profit"),
            F.avg("cost_discipline_score").alias("avg_cost_discipline_score"),
            dominant(F.col("strategy_recommendation")).alias("dominant_recommendation"),
        )
    desc = archetypes.select(F.col("cluster_id").alias("selected_cluster"), "cluster_description")
    return agg.join(desc, "selected_cluster", "left").select(
        F.col("selected_cluster").cast("int"), "cluster_label_name", F.col("restaurant_count").cast("long"),
        round_half_even(_share(F.col("restaurant_count"), total), 2).alias("share_pct"),
        *[round_half_even(F.col(c), 3).alias(c) for c in
          ["avg_gpi_score", "avg_total_net_profit", "avg_cost_discipline_score"]],
        "dominant_recommendation", "cluster_description",
    ).orderBy(F.col("restaurant_count").desc(), "selected_cluster")


def value_distribution(final: DataFrame,
                       fields: tuple[str, ...] = ("strategy_recommendation", "gpi_band", "cluster_label_name")
                       ) -> DataFrame:
    total = final.count()
    counted = final.groupingSets([[f] for f in fields], *fields).agg(
        F.count(F.lit(1)).alias("restaurant_count"), F.grouping_id().alias("gid"))
    n = len(fields)
    field_of = F.lit(None).cast("string")
    value_of = F.lit(None).cast("string")
    for i, f in enumerate(fields):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        field_of = F.when(F.col("gid") == gid, F.lit(f)).otherwise(field_of)
        value_of = F.when(F.col("gid") == gid, F.col(f).cast("string")).otherwise(value_of)
    long = counted.select(field_of.alias("field"), value_of.alias("value"), "restaurant_count")
    w = Window.partitionBy("field").orderBy(F.col("restaurant_count").desc(), F.col("value").asc_nulls_last())
    return long.select(
        "field", "value", F.col("restaurant_count").cast("long"),
        round_half_even(_share(F.col("restaurant_count"), total), 2).alias("share_pct"),
        F.row_number().over(w).cast("int").alias("rank_in_field"),
    )


def top_outlets(final: DataFrame, n: int = 25) -> DataFrame:
    cols = [presets.KEY, *presets.TEXT_COLUMNS, "gpi_score", "gpi_band", "cluster_label_name",
            "strategy_recommendation", "total_revenue", "total_net_profit", "cost_discipline_score",
            "aggregator_dependence"]
    top = final.select(*cols).orderBy(F.col("gpi_score").desc_nulls_last(), F.col(presets.KEY)).limit(n)
    w = Window.orderBy(F.col("gpi_score").desc_nulls_last(), F.col(presets.KEY))
    return top.select(F.row_number().over(w).cast("int").alias("gpi_rank"), *cols)


def dimension_drilldown(final: DataFrame, dimensions: tuple[str, ...] = ("subregion", "cuisinetype", "segment")
                        ) -> DataFrame:
    total = final.count()
    means = ["gpi_score", "total_revenue", "total_net_profit", "cost_discipline_score", "aggregator_dependence"]
    agg = final.groupingSets([[d] for d in dimensions], *dimensions).agg(
        F.count(F.lit(1)).alias("restaurant_count"),
        *[F.avg(m).alias(f"avg_{m}") for m in means],
        dominant(F.col("strategy_recommendation")).alias("dominant_recommendation"),
        dominant(F.col("cluster_label_name")).alias("dominant_cluster_archetype"),
        F.grouping_id().alias("gid"),
    )
    n = len(dimensions)
    dim_of = F.lit(None).cast("string")
    value_of = F.lit(None).cast("string")
    for i, d in enumerate(dimensions):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        dim_of = F.when(F.col("gid") == gid, F.lit(d)).otherwise(dim_of)
        value_of = F.when(F.col("gid") == gid, F.col(d)).otherwise(value_of)
    return agg.select(
        dim_of.alias("dimension"), value_of.alias("value"), F.col("restaurant_count").cast("long"),
        round_half_even(_share(F.col("restaurant_count"), total), 2).alias("share_pct"),
        *[round_half_even(F.col(f"avg_{m}"), 3).alias(f"avg_{m}") for m in means],
        "dominant_recommendation", "dominant_cluster_archetype",
    ).where(F.col("value").isNotNull()).orderBy("dimension", F.col("restaurant_count").desc(), "value")


def facet_values(final: DataFrame, facets: list[str] | None = None) -> DataFrame:
    facets = facets or presets.FACETS
    pairs = final.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("value")) for f in facets
    ])))
    return pairs.where(F.col("value").isNotNull() & (trim_space(F.col("value")) != "")).distinct()


def outlet_detail(final: DataFrame) -> DataFrame:
    """Display choices in score order, with each outlet's detail row."""
    base = final.select(
        presets.KEY,
        F.concat(F.coalesce(F.col(presets.NAME), F.lit("")), F.lit(" ("), F.col(presets.KEY).cast("string"),
                 F.lit(")")).alias("display_name"),
        "gpi_score", "gpi_band", "cluster_label_name", "strategy_recommendation", "recommendation_reason",
    )
    ranked = global_positions(base, [("gpi_score", False), (presets.KEY, True)], "choice_order")
    return ranked.select(presets.KEY, "display_name", F.col("choice_order").cast("long"), "gpi_score",
                         "gpi_band", "cluster_label_name", "strategy_recommendation", "recommendation_reason")


def revenue_profit_points(final: DataFrame) -> DataFrame:
    return final.where(F.col("total_revenue").isNotNull() & F.col("total_net_profit").isNotNull()).select(
        presets.KEY, "cluster_label_name", "total_revenue", "total_net_profit", "gpi_score", "gpi_band",
        "strategy_recommendation",
    )
