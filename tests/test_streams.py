import datetime as dt
import os
import shutil
from collections import Counter

from pyspark.sql import functions as F

from callscope.functions.lines import file_date
from callscope.operators.activity import caller_activity_report
from callscope.operators.quality import export_file_audit
from callscope.operators.traffic import monthly_call_series
from callscope.sources.tables import read_lines, read_manifest, read_messages
from callscope.streaming import activity, audit, ingest, monthly, watermark
from callscope.streaming.tables import SUM_EVERY, add_batch, read_batches, rows_of_new_files
from tests.conftest import tables
from tests.frames import rows_equal

CUT = dt.date(2024, 3, 31)


def _odd_rows(spark):
    # Made-up rows: no caller, no day, a repeat, and a caller that is one space.
    base = ("2024-04-10", "2024-04-10 10:00:00", None, "t1", None, "BEGIN", "InitialDPArg", "77", "0", "0", "0", "0", "0",
            "88", "0", "0", "0", "0", "sw09999_20240410.csv")
    rows = [base, base, base[:7] + (None,) + base[8:], (None, None) + base[2:7] + (" ",) + base[8:]]
    df = spark.createDataFrame(rows, "d string, t string, " + ", ".join(f"c{i} string" for i in range(17)))
    m = read_messages(spark, tables("sf0.001"))
    return df.select(F.to_date("d").alias("date_"), F.to_timestamp("t").alias("dateTime"),
                     *[F.col(f"c{i}").alias(n) for i, n in enumerate(m.columns[2:])])


def _messages(spark):
    return read_messages(spark, tables("sf0.001")).unionByName(_odd_rows(spark))


def _offer(df, key, day, folder, first_wave):
    part = df.where((day <= F.lit(CUT)) if first_wave else (day > F.lit(CUT)))
    part.repartition(key).write.mode("append").partitionBy(key).parquet(folder)


def _run(start):
    started = start()
    for q in started if isinstance(started, tuple) else (started,):
        q.awaitTermination()
        assert q.exception() is None


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_caller_activity_stream_survives_restart(spark, scratch):
    m = _messages(spark)
    src, ckpt, table = (os.path.join(scratch, n) for n in ("in", "ckpt", "report"))
    day = file_date("export_file")
    _offer(m, "export_file", day, src, True)
    _run(lambda: activity.start_caller_activity_stream(spark, src, ckpt, table, "2024-05-31", 20, True))
    _offer(m, "export_file", day, src, False)
    _run(lambda: activity.start_caller_activity_stream(spark, src, ckpt, table, "2024-05-31", 20, True))
    # A restart with nothing new changes nothing, nor does a copy of a file under a second name with an old time.
    one = m.where(F.col("aNumber").isNotNull() & F.col("component").contains("InitialDP")).first()["export_file"]
    folder = os.path.join(src, f"export_file={one}")
    for part in [f for f in os.listdir(folder) if f.startswith("part-")]:
        shutil.copy(os.path.join(folder, part), os.path.join(folder, f"again-{part}"))
        os.utime(os.path.join(folder, f"again-{part}"), (0, 10**9))
    _run(lambda: activity.start_caller_activity_stream(spark, src, ckpt, table, "2024-05-31", 20, True))
    ok, why = rows_equal(_rows(activity.read_caller_activity_table(spark, table)), _rows(caller_activity_report(m)))
    assert ok, why


def test_monthly_series_stream(spark, scratch):
    m = _messages(spark)
    src, ckpt, table = (os.path.join(scratch, n) for n in ("in", "ckpt", "series"))
    day = file_date("export_file")
    for wave in (True, False):
        _offer(m, "export_file", day, src, wave)
        _run(lambda: monthly.start_monthly_call_series_stream(spark, src, ckpt, table, 30, True))
    ok, why = rows_equal(_rows(monthly.read_monthly_call_series_table(spark, table)), _rows(monthly_call_series(m)))
    assert ok, why


def test_typed_ingest_takes_a_corrected_file_and_makes_no_folder_per_file(spark, scratch):
    src, ckpt, typed, quarantine = (os.path.join(scratch, n) for n in ("in", "ckpt", "typed", "quarantine"))
    # Lines made up for the test; the second one of each file is broken on purpose.
    good = '"2024-01-01","2024-01-01 00:14:31","","a","b","BEGIN","InitialDPArg","77",0,0,0,0,0,"88",0,0,0,0'
    rows = [(2 * i + k, f"sw{i:05d}_20240101.csv", k + 1, line) for i in range(600) for k, line in enumerate((good, "broken"))]
    for wave in (rows, [(0, rows[0][1], 1, good), (1, rows[0][1], 2, good)]):
        spark.createDataFrame(wave, "line_id long, file_name string, line_no int, line string").write.mode("append").parquet(src)
        _run(lambda: ingest.start_typed_ingest_stream(spark, src, ckpt, typed, quarantine, None, True))
    assert sorted(r.line_id for r in ingest.read_typed_table(spark, typed).collect()) == [0, 1, *range(2, 1200, 2)]
    assert sorted(r.line_id for r in ingest.read_quarantine_table(spark, quarantine).collect()) == [*range(3, 1200, 2)]
    assert len(list(os.walk(typed))) < 300


def _watermark_brute(rows, lateness=dt.timedelta(hours=48)):
    """Batches by file date, oldest first; the job's rule applied row by row."""
    by_date = {}
    for a, t, f in rows:
        by_date.setdefault(f[-12:-4], []).append((a, t, f))
    latest, kept, dropped = None, Counter(), []
    for d in sorted(by_date):
        wm = None if latest is None else latest - lateness
        for a, t, f in by_date[d]:
            day_end = dt.datetime.combine(t.date() + dt.timedelta(days=1), dt.time())
            if wm is not None and day_end <= wm:
                dropped.append((a, t, f))
            else:
                kept[(a, t.date())] += 1
        batch_max = max(t for _, t, _ in by_date[d])
        latest = batch_max if latest is None else max(latest, batch_max)
    return kept, dropped


def test_watermarked_daily_counts_match_brute_force(spark, scratch):
    m = read_messages(spark, tables("sf0.001"))
    calls = m.where(F.col("aNumber").isNotNull() & F.col("dateTime").isNotNull() & F.col("component").contains("InitialDP"))
    raw = [(r[0], r[1], r[2]) for r in calls.select("aNumber", "dateTime", "export_file").collect()]
    kept, dropped = _watermark_brute(raw)
    src, ckpt, table = (os.path.join(scratch, n) for n in ("in", "ckpt", "tables"))
    day = file_date("export_file")
    for wave in (True, False):
        _offer(m, "export_file", day, src, wave)
        _run(lambda: watermark.start_daily_caller_calls_watermarked(spark, src, ckpt, table, 48, None, True))
    got = {(r["aNumber"], r["day"]): r["calls"] for r in watermark.read_daily_caller_calls(spark, table).collect()}
    assert got == dict(kept)
    got_dropped = sorted(tuple(r) for r in watermark.read_dropped_calls(spark, table).collect())
    assert got_dropped == sorted(dropped)
    assert dropped, "the sample should contain late calls"


def test_file_audit_stream(spark, scratch):
    d = tables("sf0.001")
    m, lines, manifest = read_messages(spark, d), read_lines(spark, d), read_manifest(spark, d)
    md, ld, fd, ckpt, table = (os.path.join(scratch, n) for n in ("m", "l", "f", "ckpt", "t"))
    for wave in (True, False):
        _offer(m, "export_file", file_date("export_file"), md, wave)
        _offer(lines, "file_name", file_date("file_name"), ld, wave)
        _offer(manifest, "export_date", F.col("export_date"), fd, wave)
        _run(lambda: audit.start_file_audit_stream(spark, md, ld, fd, ckpt, table, 50, True))
    ok, why = rows_equal(_rows(audit.read_file_audit_table(spark, table)), _rows(export_file_audit(m, lines, manifest)))
    assert ok, why


def test_replayed_batches_add_nothing_and_lose_nothing(spark, scratch):
    path, ddl = os.path.join(scratch, "counts"), "k STRING, n BIGINT"

    def summed(df):
        return df.groupBy("k").agg(F.sum("n").alias("n"))

    def stored():
        return sorted(_rows(summed(read_batches(spark, path, ddl))))

    assert stored() == []
    for batch_id, rows in [(0, [("a", 1), ("b", 1)]), (1, [("b", 2)]), (SUM_EVERY, [("c", 5)]), (SUM_EVERY + 1, [("a", 7)])]:
        for _ in range(2):  # the second time as after a crash
            add_batch(spark.createDataFrame(rows, ddl), path, batch_id, ddl, summed)
    assert stored() == [("a", 8), ("b", 3), ("c", 5)]
    # Only the folders since the last sums are read.
    assert read_batches(spark, path, ddl).count() == 4
    # The folders of earlier batches are not even listed.
    assert len({os.path.dirname(f) for f in read_batches(spark, path, ddl).inputFiles()}) == 2


def test_list_of_taken_files_is_merged_and_forgets_none(spark, scratch):
    path = os.path.join(scratch, "files")

    def taken(batch_id, *rows):
        batch = spark.createDataFrame(rows, "name string, v int, _path string")
        return sorted(_rows(rows_of_new_files(batch, batch_id, path, "name", ["v"])))

    # Files made up for the test; "b" comes again under other paths.
    assert taken(0, ("a", 1, "p0")) == [("a", 1, "p0")]
    assert taken(1, ("b", 1, "p1")) == [("b", 1, "p1")]
    for _ in range(2):  # the second time as after a crash
        assert taken(SUM_EVERY, ("b", 1, "p2"), ("c", 1, "p3")) == [("c", 1, "p3")]
    assert taken(SUM_EVERY + 1, ("b", 1, "p4"), ("b", 2, "p5")) == [("b", 2, "p5")]
    merged = spark.read.parquet(os.path.join(path, f"batch_id={SUM_EVERY}"))
    assert sorted(r.name for r in merged.collect()) == ["a", "b", "c"]


def test_rows_are_matched_with_a_list_of_files_only_if_some_are_copies(spark, scratch):
    path = os.path.join(scratch, "files")

    def fresh(batch_id, *rows):
        batch = spark.createDataFrame(rows, "name string, v int, _path string")
        df = rows_of_new_files(batch, batch_id, path, "name", ["v"])
        return sorted(_rows(df)), "Join" in df._jdf.queryExecution().optimizedPlan().toString()

    # Files made up for the test; in the second batch "a" comes again, and "c" comes twice.
    assert fresh(0, ("a", 1, "p0"), ("b", None, "p0")) == ([("a", 1, "p0"), ("b", None, "p0")], False)
    for _ in range(2):  # the second time as after a crash
        assert fresh(1, ("a", 1, "p1"), ("c", 1, "p1"), ("c", 1, "p2")) == ([("c", 1, "p1")], True)
    assert fresh(2, ("d", 1, "p3")) == ([("d", 1, "p3")], False)


def test_parts_of_one_export_file_all_count(spark, scratch):
    m = _messages(spark)
    src, ckpt, table = (os.path.join(scratch, n) for n in ("in", "ckpt", "series"))
    m.repartition(5).write.parquet(src)
    _run(lambda: monthly.start_monthly_call_series_stream(spark, src, ckpt, table, 2, True))
    ok, why = rows_equal(_rows(monthly.read_monthly_call_series_table(spark, table)), _rows(monthly_call_series(m)))
    assert ok, why
