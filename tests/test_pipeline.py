"""Stages resume after a stop, tables round-trip through CSV, and the summary document has all its parts."""

from __future__ import annotations

import json
import os
import tempfile

from outletlens.operators import portfolio
from outletlens.plans import jobs, pipeline
from outletlens.plans.stages import PortfolioRun
from outletlens.sources import tables


def test_half_written_stages_are_passed_over(spark, small_dir):
    expected = jobs.ingest_outlet_feed(spark, small_dir)
    scratch = tempfile.mkdtemp(prefix="outletlens-run-")
    for stage in ("cleaned", "parsed_lines", pipeline.SUMMARY_DOCUMENT):
        os.makedirs(f"{scratch}/{stage}/stopped")
        with open(f"{scratch}/{stage}/stopped/part-0.parquet", "wb") as half:
            half.write(b"PAR1")
    again = PortfolioRun(spark, small_dir, run_dir=scratch)
    assert again.cleaned.exceptAll(expected).count() == 0 and again.cleaned.count() == expected.count()
    document = again.stored_path(pipeline.SUMMARY_DOCUMENT, expected.limit(2), "json")
    assert spark.read.json(document).count() == 2


def test_two_runs_on_one_folder_do_not_collide(spark):
    scratch = tempfile.mkdtemp(prefix="outletlens-run-")
    first, second = (PortfolioRun(spark, "", run_dir=scratch) for _ in range(2))
    # The second run finishes the stage while the first still computes it.
    outer = first.store("stage", lambda: second.store("stage", spark.range(3)))
    assert outer.count() == 3 and first.store("stage", spark.range(9)).count() == 3


def test_feed_round_trips_through_csv(spark, small_dir):
    work = tempfile.mkdtemp(prefix="outletlens-csv-")
    raw = spark.read.parquet(f"{small_dir}/outlet_figures.parquet")
    tables.write_csv(raw, f"{work}/outlet_figures.csv")
    back = tables.read_figures(spark, work)
    assert back.schema.simpleString() == raw.schema.simpleString()
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_summary_document_has_all_sections(spark, small_dir):
    document = pipeline.publish_dashboard_datasets(spark, small_dir, generated_at="2025-01-01T00:00:00+00:00").first()
    final = PortfolioRun.for_data(spark, small_dir).final()
    assert document.record_count == final.count()
    assert {c.gpi_band: c.restaurant_count for c in document.band_counts} == {
        r.gpi_band: r.restaurant_count for r in portfolio.band_summary(final).collect()}
    assert {c.strategy_recommendation: c.restaurant_count for c in document.action_counts} == {
        r.strategy_recommendation: r.restaurant_count for r in portfolio.action_summary(final).collect()}
    sizes = [json.loads(c) for c in document.cluster_summary]
    assert len(sizes) == jobs.cluster_rollup(spark, small_dir).count()
    for path in document.outputs.values():
        assert spark.read.parquet(path).count() > 0
