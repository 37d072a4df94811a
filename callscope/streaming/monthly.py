"""Running per-month message, call and caller totals over arriving export files.

Each micro-batch stores its messages and calls per month and calling number, in
a folder of its own; messages that start no call, or have no caller, are counted
under a NULL caller.  Reading the table sums them up and counts the callers.  A
busy number is one row per month before any shuffle.  Late rows for an old month
update that month; no month is closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callscope.functions.calls import is_call
from callscope.schema import MESSAGE_SCHEMA
from callscope.session import ensure_utc
from callscope.streaming.activity import MESSAGE_CONTENT
from callscope.streaming.tables import add_batch, arriving, prepare_streaming, read_batches, rows_of_new_files

_DDL = "month DATE, caller STRING, messages BIGINT, calls BIGINT"


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("month", "caller").agg(F.sum("messages").alias("messages"), F.sum("calls").alias("calls"))


def start_monthly_call_series_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    table_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the query; ``table_path`` belongs to ``checkpoint_dir``: start both anew together."""
    ensure_utc(spark)
    prepare_streaming(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = rows_of_new_files(batch, batch_id, f"{table_path}/files", "export_file", MESSAGE_CONTENT)
        counts = (
            fresh.where(F.col("date_").isNotNull())
            .groupBy(F.trunc("date_", "month").alias("month"), F.when(is_call(), F.col("aNumber")).alias("caller"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(is_call()).alias("calls"))
        )
        add_batch(counts, f"{table_path}/counts", batch_id, _DDL, _summed)

    messages = arriving(spark, MESSAGE_SCHEMA, source_dir, max_files_per_trigger)
    writer = messages.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_monthly_call_series_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The maintained monthly totals: ``month, messages, calls, callers``."""
    return _summed(read_batches(spark, f"{table_path}/counts", _DDL)).groupBy("month").agg(
        F.sum("messages").alias("messages"), F.sum("calls").alias("calls"), F.count("caller").alias("callers")
    )
