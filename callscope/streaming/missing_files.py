"""Alerts for listed export files that did not arrive within a day after the day they cover.

Manifest rows, message files and line files are three streams in one query.
Each micro-batch stores what it says about each file: whether it was listed,
when it was first delivered, and whether any of its rows are there.  All three
only ever move one way, so files in any order, repeated rows and replayed
batches lead to the same alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callscope.functions.lines import file_date
from callscope.schema import LINE_SCHEMA, MANIFEST_SCHEMA, MESSAGE_SCHEMA
from callscope.session import ensure_utc
from callscope.streaming.tables import add_batch, arriving, prepare_streaming, read_batches

SEEN_DDL = "file_name STRING, delivered_at TIMESTAMP, has_rows BOOLEAN"
RAISED_DDL = "file_name STRING, raised_in BIGINT"


def _merged(seen: DataFrame) -> DataFrame:
    return seen.groupBy("file_name").agg(F.min("delivered_at").alias("delivered_at"), F.bool_or("has_rows").alias("has_rows"))


def missing_files(seen: DataFrame, now=None) -> DataFrame:
    """``file_name, due_at, arrived_at`` of listed files that arrived late, or are due by ``now`` and not there.

    ``now`` is the current time if not given.  A file is due at the start of
    the second day after the date in its name.  ``arrived_at`` is NULL as long
    as none of its rows are there.
    """
    due = F.date_add(file_date("file_name"), 2).cast("timestamp")
    arrived = F.when(F.col("has_rows"), F.col("delivered_at"))
    judged = seen.where("delivered_at IS NOT NULL").select("file_name", due.alias("due_at"), arrived.alias("arrived_at"))
    return judged.where(F.coalesce("arrived_at", F.current_timestamp() if now is None else F.lit(now).cast("timestamp")) > F.col("due_at"))


def start_missing_file_alerts_stream(
    spark: SparkSession,
    messages_dir: str,
    lines_dir: str,
    manifest_dir: str,
    checkpoint_dir: str,
    table_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the query; ``table_path`` belongs to ``checkpoint_dir``: start both anew together.

    Each alert is raised once, in the first batch after the file was due, and
    withdrawn if the file proves to have been in time.
    """
    ensure_utc(spark)
    prepare_streaming(spark)

    def rows(schema, folder: str, name: str) -> DataFrame:
        listed = "delivered_at" in schema.names
        return arriving(spark, schema, folder, max_files_per_trigger).select(
            F.col(name).alias("file_name"),
            (F.col("delivered_at") if listed else F.lit(None).cast("timestamp")).alias("delivered_at"),
            F.lit(not listed).alias("has_rows"),
        )

    arrived = (
        rows(MANIFEST_SCHEMA, manifest_dir, "file_name")
        .unionByName(rows(MESSAGE_SCHEMA, messages_dir, "export_file"))
        .unionByName(rows(LINE_SCHEMA, lines_dir, "file_name"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        add_batch(_merged(batch), f"{table_path}/seen", batch_id, SEEN_DDL, _merged)
        known = _merged(read_batches(spark, f"{table_path}/seen", SEEN_DDL, before=batch_id + 1))
        raised = read_batches(spark, f"{table_path}/raised", RAISED_DDL, before=batch_id)
        new = missing_files(known).join(raised, "file_name", "left_anti").select("file_name", F.lit(batch_id).cast("long").alias("raised_in"))
        add_batch(new, f"{table_path}/raised", batch_id, RAISED_DDL, lambda alerts: alerts)

    writer = arrived.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_missing_file_alerts(spark: SparkSession, table_path: str, now=None) -> DataFrame:
    """The alerts that stand: ``file_name, due_at, arrived_at``."""
    return missing_files(_merged(read_batches(spark, f"{table_path}/seen", SEEN_DDL)), now)


def read_raised_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """Every alert ever raised, withdrawn ones included, and the batch that raised it: ``file_name, raised_in``."""
    return read_batches(spark, f"{table_path}/raised", RAISED_DDL)
