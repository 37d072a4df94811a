"""Data-quality views of an export: repeats, late files, key collisions, delivery audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.lines import file_date, parse_integer_text, switch_of
from callscope.operators.filters import known_callers
from callscope.schema import EXPORT_COLUMNS, MESSAGE_COLUMNS
from callscope.session import scratch_path


def row_digest(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes over ``columns``; which of them are NULL counts too."""
    missing = [F.col(c).isNull() for c in columns]
    return [F.xxhash64(*columns, *missing).alias("_h1"), F.xxhash64(F.lit(1), *columns, *missing).alias("_h2")]


def ingest_quality_counts(messages: DataFrame) -> DataFrame:
    """One row of totals: rows, rows without caller/day/operation, exact repeats, day mismatches.

    Repeats are found by a 128-bit digest of the row, so the one shuffle
    carries a few numbers for each row and none of its text.
    """
    mismatch = F.col("date_").isNotNull() & F.col("dateTime").isNotNull() & (F.col("date_") != F.to_date("dateTime"))
    counts = {
        "total_rows": F.lit(True),
        "null_caller_rows": F.col("aNumber").isNull(),
        "null_date_rows": F.col("date_").isNull(),
        "null_component_rows": F.col("component").isNull(),
        "date_mismatch_rows": mismatch,
    }
    groups = messages.groupBy(*row_digest(MESSAGE_COLUMNS)).agg(*[F.count_if(c).alias(n) for n, c in counts.items()])
    totals = {n: F.coalesce(F.sum(n), F.lit(0)).cast("bigint") for n in counts}
    totals["repeated_rows"] = (totals["total_rows"] - F.count(F.lit(1))).cast("bigint")
    order = ["total_rows", "null_caller_rows", "null_date_rows", "null_component_rows", "repeated_rows", "date_mismatch_rows"]
    return groups.agg(*[totals[n].alias(n) for n in order])


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Messages (equal on the 18 export columns) that occur more than once, with copies and files.

    Only digests are shuffled to find repeats.  Those that occur twice or more
    are stored in the shared checkpoint folder, so that Spark knows their size
    when it picks the join, and only their rows are grouped on all columns.
    """
    spark = messages.sparkSession
    found = scratch_path(spark, "repeated-digests")
    messages.groupBy(*row_digest(EXPORT_COLUMNS)).count().where("count > 1").select("_h1", "_h2").write.parquet(found)
    repeated = spark.read.schema("_h1 BIGINT, _h2 BIGINT").parquet(found)
    return (
        messages.select("*", *row_digest(EXPORT_COLUMNS))
        .join(repeated, ["_h1", "_h2"], "left_semi")
        .groupBy(*EXPORT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("export_file").alias("files"))
        .where(F.col("copies") >= 2)
    )


def late_arrivals(messages: DataFrame, min_lag: int = 2) -> DataFrame:
    """Rows in a file dated at least ``min_lag`` days after their event day."""
    lag = F.datediff(file_date("export_file"), F.col("date_"))
    return (
        messages.where(F.col("date_").isNotNull())
        .select("export_file", "date_", "stid", "aNumber", "component", lag.alias("lag_days"))
        .where(F.col("lag_days") >= min_lag)
    )


def caller_key_collisions(messages: DataFrame) -> DataFrame:
    """Integers that two or more distinct caller strings turn into under the typed parse."""
    per_string = known_callers(messages).groupBy("aNumber").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_string.select(parse_integer_text(F.col("aNumber")).alias("abonent"), "_rows")
        .where(F.col("abonent").isNotNull())
        .groupBy("abonent")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_rows").cast("bigint").alias("messages"))
        .where(F.col("variants") >= 2)
    )


def received_rows(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows received per file: message rows plus raw lines, repeats counted."""
    from_messages = messages.groupBy(F.col("export_file").alias("file_name")).agg(F.count(F.lit(1)).alias("_n"))
    from_lines = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"))
    return from_messages.unionByName(from_lines).groupBy("file_name").agg(F.sum("_n").cast("bigint").alias("received_rows"))


def manifest_summary(manifest: DataFrame) -> DataFrame:
    """Per listed file: distinct deliveries and the lines declared by the latest delivery.

    ``max(struct(delivered_at, declared_lines))`` picks the latest delivery
    and, among rows tied on it, the largest declared count (NULL sorts
    lowest), in one partial-aggregating pass.
    """
    return manifest.groupBy("file_name").agg(
        F.count_distinct("delivered_at").alias("deliveries"),
        F.max(F.struct("delivered_at", "declared_lines")).getField("declared_lines").alias("declared_lines"),
    )


def audit_status(received, deliveries, declared):
    """Status of a file, first match wins."""
    return (
        F.when(deliveries == 0, "unlisted")
        .when(received == 0, "missing")
        .when(declared.isNull(), "unknown")
        .when(received < declared, "short")
        .when(received > declared, "over")
        .otherwise("complete")
    )


def export_file_audit(messages: DataFrame, lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """What arrived per file against what the manifest declares, with a status."""
    got = received_rows(messages, lines)
    listed = manifest_summary(manifest)
    joined = got.join(listed, "file_name", "full_outer")
    received = F.coalesce(F.col("received_rows"), F.lit(0)).cast("bigint")
    deliveries = F.coalesce(F.col("deliveries"), F.lit(0)).cast("bigint")
    declared = F.col("declared_lines").cast("bigint")
    return joined.select(
        "file_name",
        received.alias("received_rows"),
        deliveries.alias("deliveries"),
        declared.alias("declared_lines"),
        audit_status(received, deliveries, declared).alias("status"),
    )


def switch_gap_days(messages: DataFrame, lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Export days without any received file, per switch, between its first and last received day.

    A file counts as received when its name occurs in the message or line
    table.  ``listed`` tells whether the manifest lists a file of that switch
    for the day (a delivery that never arrived) or not (the switch wrote
    nothing, or the day is missing from the manifest as well).  Names are
    reduced to distinct files before parsing, and each switch's day axis is
    generated from its own first and last day.
    """
    names = (
        messages.select(F.col("export_file").alias("f"))
        .unionByName(lines.select(F.col("file_name").alias("f")))
        .distinct()
    )
    got = (
        names.select(switch_of("f").alias("switch_id"), file_date("f").alias("day"))
        .where(F.col("switch_id").isNotNull() & F.col("day").isNotNull())
        .distinct()
    )
    span = got.groupBy("switch_id").agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    days = span.select("switch_id", F.explode(F.sequence("_lo", "_hi")).alias("day"))
    listed = manifest.select("switch_id", F.col("export_date").alias("day")).distinct().withColumn("listed", F.lit(True))
    return (
        days.join(got, ["switch_id", "day"], "left_anti")
        .join(listed, ["switch_id", "day"], "left")
        .select("switch_id", "day", F.coalesce("listed", F.lit(False)).alias("listed"))
    )
