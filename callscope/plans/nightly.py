"""Nightly run: check new export files, load the sound ones, and issue the caller report over everything loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.lines import csv_fields, csv_record_from, evaluate_once
from callscope.functions.periods import DEFAULT_AS_OF
from callscope.operators.activity import caller_activity_report
from callscope.operators.quality import manifest_summary
from callscope.plans.tables import load_messages_by_day
from callscope.session import ensure_utc
from callscope.sources.export_csv import parse_export_lines
from callscope.sources.sinks import write_single_csv


def judged_files(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every new file with its line count, its malformed lines and ``reason``, NULL if the file can be loaded.

    Reasons are ``unlisted`` (not in the manifest), ``short`` (fewer lines than
    its latest delivery declares) and ``malformed``, joined by commas.
    """
    fields = evaluate_once(lines, "file_name", "line", csv_fields("line").alias("_c"))
    bad = (F.col("line") != "") & ~csv_record_from(F.col("_c")).getField("csv_ok")
    found = fields.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"), F.count_if(bad).alias("malformed_lines"))
    reasons = F.concat_ws(
        ",",
        F.when(F.col("deliveries").isNull(), "unlisted"),
        F.when(F.col("lines") < F.col("declared_lines"), "short"),
        F.when(F.col("malformed_lines") > 0, "malformed"),
    )
    return found.join(manifest_summary(manifest), "file_name", "left").select(
        "file_name", "lines", "declared_lines", "malformed_lines", F.nullif(reasons, F.lit("")).alias("reason")
    )


def nightly_report_run(
    spark: SparkSession, lines: DataFrame, manifest: DataFrame, messages_path: str, run_path: str, as_of=DEFAULT_AS_OF
) -> str:
    """Load the sound files among ``lines`` into the message table and write the report; returns its path.

    A file is loaded whole or not at all, and replaces stored rows of the same
    name, so running again on the same files changes nothing.  Each run, also a
    repeated one, needs a new ``run_path``; it receives ``files``, which lists
    every new file with the reason if it was rejected, and ``report.csv``.
    """
    ensure_utc(spark)
    judged_files(lines, manifest).write.parquet(f"{run_path}/files")
    sound = spark.read.parquet(f"{run_path}/files").where("reason IS NULL").select("file_name")
    records = parse_export_lines(lines.join(sound, "file_name", "left_semi"), keep=["file_name"])
    messages = load_messages_by_day(
        spark, records.withColumnRenamed("file_name", "export_file"), messages_path, sound.toDF("export_file")
    )
    report = f"{run_path}/report.csv"
    write_single_csv(caller_activity_report(messages, as_of), report, sort_by=["aNumber"])
    return report
