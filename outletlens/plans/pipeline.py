"""The whole portfolio pipeline as one Spark application, and the published dashboard datasets.

``reproduce_portfolio`` runs every stage from the raw feed to the final
table, the dashboard datasets and the evaluation. Every stage table is written
under a run folder named by a fingerprint of the input files, so a rerun after
a stop picks up the finished stages and continues with the rest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.operators import portfolio
from outletlens.plans import clustering, jobs
from outletlens.plans.stages import PortfolioRun

CARD_FIELDS = portfolio.CARD_FIELDS
SUMMARY_DOCUMENT = "dashboard_summary"
DOCUMENT_SCHEMA = (
    "source string, generated_at string, record_count bigint, "
    "cards struct<total_restaurants:bigint, avg_gpi_score:double, median_gpi_score:double, "
    "high_potential_count:bigint, high_potential_share_pct:double, avg_total_revenue:double, "
    "avg_total_net_profit:double, avg_cost_discipline_score:double, avg_aggregator_dependence:double>, "
    "cluster_summary array<string>, "  # one JSON object per cluster, with the columns of the cluster rollup
    "action_counts array<struct<strategy_recommendation:string, restaurant_count:bigint>>, "
    "band_counts array<struct<gpi_band:string, restaurant_count:bigint>>, "
    "outputs map<string,string>"
)


def publish_dashboard_datasets(spark: SparkSession, data_dir: str, generated_at: str | None = None) -> DataFrame:
    """Write the dashboard datasets and the summary document; return the document as one row.

    The document holds the headline cards, one entry per cluster, the number of outlets per recommended
    action and per growth band, and where each dataset lies.
    """
    return spark.read.schema(DOCUMENT_SCHEMA).json(_summary_document(spark, data_dir, generated_at))


def _summary_document(spark: SparkSession, data_dir: str, generated_at: str | None = None) -> str:
    """The folder of the summary document, published now unless it was before."""
    run = PortfolioRun.for_data(spark, data_dir)

    def build() -> DataFrame:
        final = run.final()
        clusters = run.store("dash_cluster_rollup", lambda: portfolio.cluster_rollup(final, run.archetypes()))
        datasets = {
            "final_table": final,
            "cluster_summary": clusters,
            "top_outlets": run.store("dash_top_outlets", lambda: portfolio.top_outlets(final)),
            "dimension_summary": run.store("dash_dimension_drilldown", lambda: portfolio.dimension_drilldown(final)),
            "value_counts": run.store("dash_value_distribution", lambda: portfolio.value_distribution(final)),
        }
        counts = {c: final.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
                  .orderBy(F.desc("n"), c).collect() for c in ("strategy_recommendation", "gpi_band")}
        cards = portfolio.portfolio_cards(final).first().asDict()
        stamp = generated_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0).isoformat()
        row = (data_dir, stamp, int(cards["total_restaurants"]), cards,
               [r[0] for r in clusters.select(F.to_json(F.struct("*"))).collect()],
               [tuple(r) for r in counts["strategy_recommendation"]], [tuple(r) for r in counts["gpi_band"]],
               {name: table.inputFiles()[0].rsplit("/", 1)[0] for name, table in datasets.items()})
        return spark.createDataFrame([row], DOCUMENT_SCHEMA)

    return run.stored_path(SUMMARY_DOCUMENT, build, "json")


def resolve_cards(document: DataFrame, computed: DataFrame) -> DataFrame:
    """Each card from the document when present and non-null, else the computed one; count the former."""
    doc_fields = set()
    if "cards" in document.columns:
        doc_fields = {f.name for f in document.schema["cards"].dataType.fields}
    doc_row = document.select(*[
        (F.col(f"cards.{c}") if c in doc_fields else F.lit(None)).alias(f"d_{c}") for c in CARD_FIELDS
    ]).limit(1)
    types = dict(computed.dtypes)
    joined = computed.join(doc_row, how="left") if doc_row.count() else computed.select(
        "*", *[F.lit(None).alias(f"d_{c}") for c in CARD_FIELDS])
    from_doc = sum((F.col(f"d_{c}").isNotNull().cast("int") for c in CARD_FIELDS), F.lit(0))
    return joined.select(
        *[F.coalesce(F.col(f"d_{c}").cast(types[c]), F.col(c)).alias(c) for c in CARD_FIELDS],
        from_doc.cast("int").alias("from_document"),
    )


def resolve_summary_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline cards resolved from the published summary document, falling back to the final table."""
    run = PortfolioRun.for_data(spark, data_dir)
    document = spark.read.json(_summary_document(spark, data_dir))
    return resolve_cards(document, portfolio.portfolio_cards(run.final()))


def reproduce_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stage from raw feed to evaluation; returns the stage manifest (stage, rows, path)."""
    run = PortfolioRun.for_data(spark, data_dir)
    stages: list[tuple[str, DataFrame]] = [
        ("cleaned", jobs.ingest_outlet_feed(spark, data_dir)),
        ("featured", jobs.engineer_outlet_kpis(spark, data_dir)),
        ("feature_matrix", jobs.build_feature_matrix(spark, data_dir)),
        ("pc_scores", jobs.reduce_dimensions(spark, data_dir)),
        ("clustered", clustering.cluster_outlets(spark, data_dir)),
        ("scored", run.scored),
        ("final", run.final()),
        ("dashboard_summary", publish_dashboard_datasets(spark, data_dir)),
        ("model_evaluation", run.store("model_evaluation",
                                       lambda: clustering.evaluate_cluster_quality(spark, data_dir))),
        ("stability_runs", run.store("stability_runs", lambda: clustering.seed_stability(spark, data_dir)
                                     .unionByName(clustering.subsample_stability(spark, data_dir)))),
        ("stability_summary", run.store("stability_summary",
                                        lambda: clustering.stability_summary(spark, data_dir))),
    ]
    rows = []
    for name, df in stages:
        files = df.inputFiles()
        rows.append((name, int(df.count()), files[0].rsplit("/", 1)[0] if files else None))
    return spark.createDataFrame(rows, "stage string, rows bigint, path string")
