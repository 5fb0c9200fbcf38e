"""Readers for the portfolio's input tables.

Every table is one dataset inside a data folder: ``<table>.parquet`` or, where
that is missing, ``<table>.csv`` with a header line. Readers return lazy
DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FIGURES = "outlet_figures"
COHORTS = "outlet_cohorts"
SAVED_VIEWS = "saved_views"
FEED_HEADERS = "feed_headers"


# Columns of the tables that are not text.
TYPES = {
    "restaurantid": "bigint", "as_of": "date", "loaded_at": "timestamp", "batch_id": "bigint", "source_id": "int",
    "line_no": "int", "cluster": "int", "fitted_at": "timestamp", "view_id": "bigint", "created_at": "timestamp",
    "header_id": "bigint", "position": "int",
}
# A null is an empty field and an empty text is "", so that both survive, as do line breaks and spaces around a text.
_CSV = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_WRITING = _CSV | {"nullValue": "", "emptyValue": '""'}
CSV_READING = _CSV | {"nullValue": "\0null\0", "emptyValue": "", "multiLine": "true", "lineSep": "\n"}


def table_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Where the table lies, or None if the folder doesn't have it."""
    for suffix in ("parquet", "csv"):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.{suffix}")
        if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return path.toString()
    return None


def read_csv(spark: SparkSession, path: str, types: dict[str, str] | None = None) -> DataFrame:
    """A table kept as CSV: columns get their types by name, and the rest stay text.

    Texts may hold line breaks, so one task reads one file.
    """
    text = spark.read.options(**CSV_READING).csv(path)
    types = TYPES if types is None else types
    return text.select(*[F.col(c).cast(types.get(c, "string")).alias(c) for c in text.columns])


def read_exports(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """All CSV exports below a folder as one table. Columns count by their position, whatever each file's header says."""
    text = spark.read.options(**CSV_READING).option("recursiveFileLookup", "true") \
        .schema(", ".join(f"{c} string" for c in columns)).csv(path)
    return text.select(*[F.col(c).cast(TYPES.get(c, "string")).alias(c) for c in columns])


def write_csv(df: DataFrame, path: str) -> None:
    """Write a flat table as CSV files that ``read_csv`` reads back unchanged."""
    df.write.options(**CSV_WRITING).csv(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = table_path(spark, data_dir, name)
    if path is None:
        raise FileNotFoundError(f"{data_dir} holds no table {name}")
    return read_csv(spark, path) if path.endswith(".csv") else spark.read.parquet(path)


def read_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw monthly feed: one row per uploaded line, measures as text."""
    return read_table(spark, data_dir, FIGURES)


def read_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_HEADERS)


def read_saved_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SAVED_VIEWS)


def read_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored cluster labellings, one row per (outlet, labelling); repeats kept."""
    return read_table(spark, data_dir, COHORTS)


def distinct_labels(cohorts: DataFrame, labelling: str | None = None) -> DataFrame:
    """One cluster per (labelling, outlet): repeated rows count once.

    The tables promise that rows equal in (labelling, restaurantid) are copies;
    should two disagree anyway, the smaller cluster number is kept so that the
    result never depends on row order.
    """
    df = cohorts
    if labelling is not None:
        df = df.where(F.col("labelling") == F.lit(labelling))
    return df.groupBy("labelling", "restaurantid").agg(F.min("cluster").cast("int").alias("cluster"))
