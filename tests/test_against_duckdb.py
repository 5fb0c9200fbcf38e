"""Every job that has a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import os

import pytest
from compare import assert_frames_match, duckdb_frame

from outletlens.plans import duckdb_sql, jobs

NAMES = sorted(duckdb_sql.STATEMENTS)
# Summaries whose means are rounded half-even to 3 places: two engines may add a mean's terms in a
# different order, and a mean that lies on a half can then round either way by one unit.
ROUNDED = {"band_summary", "portfolio_cards", "dimension_drilldown", "action_summary", "value_distribution"}


def _abs_tol(name: str) -> float:
    return 1.1e-3 if name in ROUNDED else 1e-9


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_duckdb(spark, small_dir, name):
    expected = duckdb_frame(duckdb_sql.STATEMENTS[name], small_dir)
    got = getattr(jobs, name)(spark, small_dir)
    assert_frames_match(got, expected, abs_tol=_abs_tol(name))


@pytest.mark.parametrize("name", ["ingest_outlet_feed", "score_growth_index", "month_corrections",
                                  "late_feed_lines", "saved_view_matches"])
def test_odd_rows_match_duckdb(spark, data_root, name):
    odd = f"{data_root}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows folder")
    assert_frames_match(getattr(jobs, name)(spark, odd), duckdb_frame(duckdb_sql.STATEMENTS[name], odd),
                        abs_tol=_abs_tol(name))
