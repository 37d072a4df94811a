"""Every job with a SQL statement of its result, checked against DuckDB on the stored tables."""

import pytest

import os

from callscope.plans import calls, reports, traffic
from tests.conftest import tables as tables_dir
from tests.frames import duckdb_rows, rows_equal, spark_rows


ODD = (reports.report_nowcast, traffic.calling_sessions, traffic.switch_outages, calls.numbers_free_for_reuse)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_matches_sql_on_small_and_odd_tables(spark, scale):
    d = tables_dir(scale)
    ok, why = rows_equal(spark_rows(reports.caller_activity_report(spark, d))[1], duckdb_rows(d, reports.CALLER_ACTIVITY_REPORT_SQL)[1])
    assert ok, why


def test_sorted_by_caller_is_globally_ordered(spark):
    d = tables_dir("sf0.01")
    rows = reports.sorted_by_caller(spark, d).collect()
    keys = [r["aNumber"].encode("utf-8") for r in rows]
    assert keys == sorted(keys)
    _, want = duckdb_rows(d, reports.SORTED_BY_CALLER_SQL)
    ok, why = rows_equal([tuple(r) for r in rows], want)
    assert ok, why


def test_preview_order(spark):
    d = tables_dir("sf0.01")
    got = [(r["aNumber"], r["dateTime"], r["stid"]) for r in reports.preview(spark, d).collect()]
    _, want = duckdb_rows(d, reports.PREVIEW_SQL)
    want = [(w[7], w[1], w[3]) for w in want]
    ok, why = rows_equal(got, want, ordered=True)
    assert ok, why
