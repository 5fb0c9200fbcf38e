"""Keep the cleaned current table up to date as feed files arrive (Structured Streaming).

Feed files are read as a file stream. Each micro-batch is parsed by the same
rules as the batch ingest, reduced to its winning line per outlet, and merged
with the current table by the same total order (latest as_of, then
loaded_at, batch_id, line_no). That merge is associative and commutative, so
the final table does not depend on how files are grouped into batches, on
their arrival order, or on re-sent lines.

Outlets are spread over hash buckets, and a batch rewrites only the buckets it
has outlets of. A version of the table is a short list that names one folder
per bucket; it is written last, so readers see the whole batch or nothing of
it. A restart replays an uncommitted batch, and a batch whose version is
finished is passed over, so nothing is lost or counted twice.

A bucket folder that this run wrote and replaced is deleted one batch later,
when readers of the last version had time to move on. Folders of earlier runs
stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from outletlens import presets, session
from outletlens.operators import cleaning

# Fixed for the life of a table; more buckets make smaller rewrites and more files.
BUCKETS = 32
ORDER = ["as_of", "loaded_at", "batch_id", "line_no"]
COLUMNS = [*cleaning.CLEANED_COLUMNS, "loaded_at", "batch_id", "line_no"]


def _path(spark: SparkSession, path: str):
    """The path and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Batch numbers that have written a version, finished or not, in ascending order."""
    root, fs = _path(spark, f"{table_dir}/versions")
    return sorted(int(st.getPath().getName()) for st in fs.listStatus(root)) if fs.exists(root) else []


def current_folders(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """The folder of every bucket in the newest finished version."""
    for version in reversed(versions(spark, table_dir)):
        listing = session.finished_attempt(spark, f"{table_dir}/versions/{version}")
        if listing:
            return {r["bucket"]: r["folder"] for r in
                    spark.read.schema("bucket int, folder string").json(listing).collect()}
    return {}


def winning_lines(lines: DataFrame) -> DataFrame:
    """Per outlet the line that is last in the feed's order."""
    payload = [c for c in lines.columns if c not in (presets.KEY, "bucket")]
    picked = lines.groupBy("bucket", presets.KEY).agg(
        F.max_by(F.struct(*payload), F.struct(*ORDER)).alias("w"))
    return picked.select("bucket", presets.KEY, *[F.col(f"w.{c}").alias(c) for c in payload])


def upsert_batch(table_dir: str, buckets: int = BUCKETS):
    """A ``foreachBatch`` function that merges each batch into the table."""
    written: set[str] = set()
    replaced: list[str] = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = f"{table_dir}/versions/{batch_id}"
        if session.finished_attempt(spark, version):
            return  # merged before a restart
        folders = current_folders(spark, table_dir)
        bucket = F.pmod(F.xxhash64(presets.KEY), F.lit(buckets)).cast("int")
        lines = cleaning.parse_lines(batch).select(*COLUMNS).withColumn("bucket", bucket)
        arrived = winning_lines(lines).persist()
        touched = [r["bucket"] for r in arrived.select("bucket").distinct().collect()]
        merged = arrived
        old = [folders[b] for b in touched if b in folders]
        if old:
            merged = merged.unionByName(spark.read.parquet(*old).withColumn("bucket", bucket))
        target = f"{table_dir}/data/{uuid.uuid4().hex}"
        if touched or folders:
            winning_lines(merged.repartition("bucket")).write.partitionBy("bucket").parquet(target)
        else:  # a table without rows keeps its columns
            touched = [0]
            arrived.drop("bucket").write.parquet(f"{target}/bucket=0")
        arrived.unpersist()

        folders |= {b: f"{target}/bucket={b}" for b in touched}
        session.write_attempt(spark.createDataFrame(list(folders.items()), "bucket int, folder string").coalesce(1),
                              version, "json")
        for folder in replaced:
            p, fs = _path(spark, folder)
            fs.delete(p, True)
        replaced[:] = [f for f in old if f in written]
        written.difference_update(replaced)
        written.update(folders[b] for b in touched)

    return apply


def start_feed_stream(spark: SparkSession, feed_path: str, table_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the upsert stream from the feed files at ``feed_path`` into ``table_dir``."""
    schema = spark.read.parquet(feed_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path, fs = _path(spark, feed_path)
    if fs.getFileStatus(path).isFile():
        # A single feed file: watch its folder for files of that name.
        reader = reader.option("pathGlobFilter", path.getName())
        feed_path = path.getParent().toString()
    writer = reader.parquet(feed_path).writeStream.foreachBatch(upsert_batch(table_dir)) \
        .option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current table in the cleaned-table columns."""
    folders = current_folders(spark, table_dir)
    if not folders:
        raise RuntimeError(f"no finished version in {table_dir}")
    return spark.read.parquet(*folders.values()).select(*cleaning.CLEANED_COLUMNS)
