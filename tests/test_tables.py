import os

from pyspark.sql import functions as F

from callscope.functions.periods import month_ends
from callscope.operators.activity import caller_activity_history
from callscope.plans.tables import load_messages_by_day, merge_report_history, read_messages_by_day
from callscope.sources.tables import read_messages
from tests.conftest import tables
from tests.frames import rows_equal


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_day_table_round_trip_and_reload(spark, scratch):
    m = read_messages(spark, tables("sf0.001"))
    path = os.path.join(scratch, "by_day")
    first_files = m.where(F.col("export_file") < "sw00001")
    stored = load_messages_by_day(spark, first_files, path)
    ok, why = rows_equal(_rows(stored), _rows(first_files))
    assert ok, why
    # Loading everything, then one file again, leaves exactly the input rows.
    load_messages_by_day(spark, m, path)
    one = m.select("export_file").first()[0]
    stored = load_messages_by_day(spark, m.where(F.col("export_file") == one), path)
    ok, why = rows_equal(_rows(stored), _rows(m))
    assert ok, why
    # A day filter prunes partitions before reading files.
    plan = read_messages_by_day(spark, path).where(F.col("date_") == "2024-03-01")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date_" in plan


def test_reloaded_file_may_lose_a_day_and_unpublished_rows_stay_unseen(spark, scratch):
    m = read_messages(spark, tables("sf0.001"))
    path = os.path.join(scratch, "by_day")
    load_messages_by_day(spark, m, path)
    one = m.where("date_ IS NOT NULL").first()
    corrected = m.where((F.col("export_file") == one["export_file"]) & (F.col("date_") != one["date_"]))
    corrected = corrected.unionByName(m.where(F.col("export_file") == one["export_file"]).limit(1).withColumn("date_", F.lit(None).cast("date")))
    stored = load_messages_by_day(spark, corrected, path)
    want = m.where(F.col("export_file") != one["export_file"]).unionByName(corrected)
    ok, why = rows_equal(_rows(stored), _rows(want))
    assert ok, why
    # A load that died before it was published.
    m.withColumn("load_id", F.lit("unfinished")).write.mode("append").partitionBy("date_").parquet(f"{path}/rows")
    ok, why = rows_equal(_rows(read_messages_by_day(spark, path)), _rows(want))
    assert ok, why


def test_history_merge_is_idempotent_and_order_free(spark, scratch):
    m = read_messages(spark, tables("sf0.001"))
    path = os.path.join(scratch, "history")
    dates = month_ends("2024-02-01", "2024-07-31")
    for d in [dates[3], dates[0], dates[3], *dates[::-1]]:
        history = merge_report_history(spark, m, path, d)
    ok, why = rows_equal(_rows(history), _rows(caller_activity_history(m, dates)))
    assert ok, why


def test_history_rerun_replaces_slice(spark, scratch):
    m = read_messages(spark, tables("sf0.001"))
    path = os.path.join(scratch, "history")
    merge_report_history(spark, m, path, "2024-05-31")
    # Rerun on fewer rows: callers gone from the input vanish from that slice.
    fewer = m.where(F.col("aNumber") != "99100000001")
    history = merge_report_history(spark, fewer, path, "2024-05-31")
    assert history.where(F.col("aNumber") == "99100000001").count() == 0
    assert history.count() == fewer.where(F.col("aNumber").isNotNull()).select("aNumber").distinct().count()
    assert merge_report_history(spark, m.where("aNumber IS NULL"), path, "2024-05-31").count() == 0


def test_daily_sketches_incremental_and_idempotent(spark, scratch):
    from callscope.operators.approx import approx_daily_distinct_callers
    from callscope.plans.tables import merge_daily_caller_sketches

    m = read_messages(spark, tables("sf0.01"))
    path = os.path.join(scratch, "sketches")
    early = m.where(F.col("export_file") < "sw00001")
    merge_daily_caller_sketches(spark, early, path)
    merge_daily_caller_sketches(spark, m.where(F.col("export_file") >= "sw00001"), path)
    got = merge_daily_caller_sketches(spark, early, path)
    want = approx_daily_distinct_callers(m)
    ok, why = rows_equal(_rows(got), _rows(want))
    assert ok, why
