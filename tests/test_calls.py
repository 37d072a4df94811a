import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from callscope.functions.lines import csv_record
from callscope.functions.pseudonyms import pseudonym, pseudonym_key
from callscope.operators.activity import caller_activity_report
from callscope.plans import calls, nightly
from callscope.plans.tables import load_messages_by_day, read_messages_by_day
from callscope.schema import MESSAGE_COLUMNS
from callscope.sources.tables import read_lines, read_manifest, read_messages
from tests.conftest import tables
from tests.frames import duckdb_rows, rows_equal, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_calls_match_sql_and_no_copy_is_lost(spark, scratch, scale):
    d = tables(scale)
    got = calls.clean_call_table(spark, d, os.path.join(scratch, "calls"), os.path.join(scratch, "odd"))
    cols, want = duckdb_rows(d, calls.CLEAN_CALL_TABLE_SQL)
    assert got.columns == cols
    ok, why = rows_equal(spark_rows(got)[1], want)
    assert ok, why
    odd = spark.read.parquet(os.path.join(scratch, "odd"))
    copies = got.select("copies").union(odd.select("copies")).agg(F.sum("copies")).first()[0]
    assert copies == read_messages(spark, d).where(F.col("component").contains("InitialDP")).count()


def test_pseudonym_is_a_keyed_hash_and_lasts(spark, scratch):
    path = os.path.join(scratch, "key")
    texts = ["99012345678", " ", "", "unknown", "номер", None, "99012345678"]
    df = spark.createDataFrame([(t,) for t in texts], "n string")
    first = [r[0] for r in df.select(pseudonym("n", pseudonym_key(spark, path))).collect()]
    again = [r[0] for r in df.select(pseudonym("n", pseudonym_key(spark, path))).collect()]
    key = bytes(b ^ 0x36 for b in spark.read.parquet(path).first()["inner"])
    assert first == again == [None if t is None else hmac.new(key, t.encode(), hashlib.sha256).hexdigest() for t in texts]


def test_pseudonymised_copy_keeps_the_report(spark, scratch):
    d = tables("sf0.001")
    m = read_messages(spark, d)
    copy = calls.pseudonymised_export(spark, d, os.path.join(scratch, "copy"), os.path.join(scratch, "key"))
    assert copy.columns == [{"aNumber": "caller", "bNumber": "called"}.get(c, c) for c in m.columns if c != "wrt"]
    rest = [c for c in copy.columns if c not in ("caller", "called")]
    ok, why = rows_equal(spark_rows(copy.select(rest))[1], spark_rows(m.select(rest))[1])
    assert ok, why
    key = pseudonym_key(spark, os.path.join(scratch, "key"))
    renamed = caller_activity_report(m).withColumn("aNumber", pseudonym("aNumber", key))
    ok, why = rows_equal(spark_rows(caller_activity_report(copy.withColumnRenamed("caller", "aNumber")))[1], spark_rows(renamed)[1])
    assert ok, why


def test_nightly_run_loads_sound_files_whole_and_only_once(spark, scratch):
    d = tables("sf0.01")
    stored = read_messages(spark, d)
    # A made-up redelivery of a stored file that is empty but for one blank line.
    name = stored.join(read_manifest(spark, d), F.col("export_file") == F.col("file_name")).select("export_file").first()[0]
    blank = spark.createDataFrame([(-1, name, 1, "")], "line_id long, file_name string, line_no int, line string")
    lines = read_lines(spark, d).where(F.col("file_name") != name).unionByName(blank)
    manifest = read_manifest(spark, d).withColumn(
        "declared_lines", F.when(F.col("file_name") != name, F.col("declared_lines"))
    )
    listed = {}
    for r in manifest.collect():
        key = (r["delivered_at"], -1 if r["declared_lines"] is None else r["declared_lines"])
        listed[r["file_name"]] = max(listed.get(r["file_name"], key), key)
    count, bad = {}, set()
    for r in lines.select("file_name", "line", csv_record("line")["csv_ok"].alias("ok")).collect():
        count[r["file_name"]] = count.get(r["file_name"], 0) + 1
        if r["line"] and not r["ok"]:
            bad.add(r["file_name"])
    sound = {f for f, n in count.items() if f in listed and n >= listed[f][1] and f not in bad}
    assert name in sound and 1 < len(sound) < len(count)

    table = os.path.join(scratch, "messages")
    load_messages_by_day(spark, stored, table)
    report = nightly.nightly_report_run(spark, lines, manifest, table, os.path.join(scratch, "one"))
    files = {r["file_name"]: r["reason"] for r in spark.read.parquet(os.path.join(scratch, "one", "files")).collect()}
    assert {f for f, reason in files.items() if reason is None} == sound and set(files) == set(count)
    record = lines.where(F.col("file_name").isin(*sound) & (F.col("line") != "")).select(csv_record("line").alias("r"), "file_name")
    want = stored.where(~F.col("export_file").isin(*sound)).unionByName(
        record.select("r.*", F.col("file_name").alias("export_file")).select(*MESSAGE_COLUMNS)
    )
    for run in ("one", "two"):
        if run == "two":
            report = nightly.nightly_report_run(spark, lines, manifest, table, os.path.join(scratch, run))
        ok, why = rows_equal(spark_rows(read_messages_by_day(spark, table))[1], spark_rows(want)[1])
        assert ok, why
        assert len(spark.read.csv(report, header=True).collect()) == want.select("aNumber").dropna().distinct().count()
