"""Alert streams over files in two waves and odd order, against SQL over the whole tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from callscope.functions.lines import file_date
from callscope.plans.quality import MISSING_FILE_ALERTS_SQL
from callscope.plans.traffic import BURST_ALERTS_SQL
from callscope.sources.tables import read_lines, read_manifest, read_messages
from callscope.streaming import bursts, missing_files
from tests.conftest import tables
from tests.frames import duckdb_rows, rows_equal, spark_rows


def _offer(df, key, folder, where):
    df.where(where).repartition(8, key).write.mode("append").partitionBy(key).parquet(folder)


def _finish(query):
    query.awaitTermination()
    assert query.exception() is None


def test_burst_alerts(spark, scratch):
    d = tables("odd")
    src, ckpt, table = (os.path.join(scratch, n) for n in ("in", "ckpt", "alerts"))
    late = F.xxhash64("export_file") % 2 == 0
    for where in (late, ~late):
        _offer(read_messages(spark, d), "export_file", src, where)
        _finish(bursts.start_burst_alerts_stream(spark, src, ckpt, table, max_files_per_trigger=150, available_now=True))
    got = bursts.read_burst_alerts(spark, table)
    columns, want = duckdb_rows(d, BURST_ALERTS_SQL)
    assert got.columns == columns and want
    ok, why = rows_equal(spark_rows(got)[1], want)
    assert ok, why
    # Calls lie by day, so that a batch opens the folders of its own days only.
    assert all(n.startswith(("day=", "_", ".")) for n in os.listdir(os.path.join(table, "calls")))
    # Each alert belongs to the one batch that raised it.
    assert sum(bursts.read_burst_alerts(spark, table, raised_in=i).count() for i in range(10)) == len(want)


def test_bursts_reach_over_midnight(spark):
    # Calls made up for the test: two before midnight, one after, and one exactly ten minutes after the last.
    at = [dt.datetime(2024, 3, 1, 23, 55), dt.datetime(2024, 3, 1, 23, 55), dt.datetime(2024, 3, 2, 0, 5), dt.datetime(2024, 3, 2, 0, 15)]
    calls = spark.createDataFrame([("a", t, "InitialDPArg") for t in at] + [("a", at[0], "initialDP")], "aNumber string, dateTime timestamp, component string")
    find = lambda n: [tuple(r) for r in bursts.bursts(bursts.calls_by_day(calls, 10), n, 10).orderBy("day").collect()]
    assert find(3) == [("a", dt.date(2024, 3, 2), at[2], 3)]
    assert find(2) == [("a", dt.date(2024, 3, 1), at[0], 2), ("a", dt.date(2024, 3, 2), at[2], 3)]


def test_missing_file_alerts(spark, scratch):
    d = tables("sf0.001")
    m, lines, manifest, ckpt, table = (os.path.join(scratch, n) for n in ("m", "l", "f", "ckpt", "alerts"))
    # The manifest comes first for some files and last for others.
    early = F.dayofmonth(file_date("file_name")) < 15
    for first in (True, False):
        _offer(read_messages(spark, d).withColumn("file_name", F.col("export_file")), "export_file", m, ~early if first else early)
        _offer(read_lines(spark, d), "file_name", lines, ~early if first else early)
        _offer(read_manifest(spark, d), "export_date", manifest, early if first else ~early)
        for _ in range(2):  # the second start finds nothing new
            _finish(missing_files.start_missing_file_alerts_stream(spark, m, lines, manifest, ckpt, table, 150, True))
    got = missing_files.read_missing_file_alerts(spark, table)
    columns, want = duckdb_rows(d, MISSING_FILE_ALERTS_SQL)
    assert got.columns == columns and want
    ok, why = rows_equal(spark_rows(got)[1], want)
    assert ok, why
    raised = [r.file_name for r in missing_files.read_raised_alerts(spark, table).collect()]
    assert len(raised) == len(set(raised)) and {w[0] for w in want} < set(raised)
    assert missing_files.read_missing_file_alerts(spark, table, now="2024-01-01").where("arrived_at IS NULL").count() == 0
