"""The streamed current table equals the batch ingest, however the feed is split into batches."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from outletlens.plans import jobs
from outletlens.plans.stages import PortfolioRun
from outletlens.streaming import feed


def test_stream_in_batches_equals_batch_ingest(spark, small_dir):
    work = tempfile.mkdtemp(prefix="outletlens-stream-")
    raw = spark.read.parquet(f"{small_dir}/outlet_figures.parquet")
    # Files grouped by upload batch, so corrections, late and re-sent lines land in different micro-batches.
    raw.repartition(5, "batch_id").write.parquet(f"{work}/feed")
    q = feed.start_feed_stream(spark, f"{work}/feed", f"{work}/table", f"{work}/ckpt", max_files_per_trigger=2)
    q.awaitTermination()
    streamed = feed.current_table(spark, f"{work}/table")
    batch = jobs.ingest_outlet_feed(spark, small_dir)
    assert len(feed.versions(spark, f"{work}/table")) >= 2
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    # A restart with the same checkpoint finds nothing new and changes nothing.
    q2 = feed.start_feed_stream(spark, f"{work}/feed", f"{work}/table", f"{work}/ckpt", max_files_per_trigger=2)
    q2.awaitTermination()
    assert feed.current_table(spark, f"{work}/table").exceptAll(batch).count() == 0


def test_second_call_reads_only_the_new_file(spark, small_dir):
    work = tempfile.mkdtemp(prefix="outletlens-stream-")
    raw = spark.read.parquet(f"{small_dir}/outlet_figures.parquet")
    first, second = raw.where("batch_id % 5 > 0"), raw.where("batch_id % 5 = 0 and restaurantid % 7 = 0").limit(3)
    path = f"{work}/outlet_figures.parquet"
    first.coalesce(2).write.parquet(path)
    once = jobs.stream_outlet_feed(spark, work)
    folders = set(once.inputFiles())
    second = spark.createDataFrame(second.collect(), raw.schema)
    second.coalesce(1).write.mode("append").parquet(path)

    read = []
    merge = feed.upsert_batch

    def counting(table_dir):
        apply = merge(table_dir)
        return lambda batch, batch_id: (read.append(batch.count()), apply(batch, batch_id))

    feed.upsert_batch = counting
    try:
        twice = jobs.stream_outlet_feed(spark, work)
    finally:
        feed.upsert_batch = merge
    assert read == [3]
    assert len(set(twice.inputFiles()) - folders) <= 3  # the other buckets are as they were
    batch = PortfolioRun.for_data(spark, work).cleaned
    assert twice.exceptAll(batch).count() == 0 and batch.exceptAll(twice).count() == 0


def test_stream_of_an_empty_feed_is_an_empty_table(spark, small_dir):
    work = tempfile.mkdtemp(prefix="outletlens-stream-")
    spark.read.parquet(f"{small_dir}/outlet_figures.parquet").where(F.lit(False)).write.parquet(
        f"{work}/outlet_figures.parquet")
    assert jobs.stream_outlet_feed(spark, work).count() == 0
