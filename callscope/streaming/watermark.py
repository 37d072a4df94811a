"""Daily call counts per caller from arriving files, with an event-time watermark.

Files arrive in batches by file date, oldest first.  Before the batch of a
file date, the watermark is the latest call time seen in earlier batches
minus the allowed lateness (48 hours); a call whose UTC day ended at or
before the watermark is dropped from the counts and written to a side table
instead.  Spark's built-in watermark drops late rows silently, so the
watermark is kept here as a small per-batch ledger; every table is written
under its micro-batch id, which makes a replayed batch rewrite exactly its
own rows.  Within one micro-batch, several file dates are handled in date
order, each with the watermark left by the dates before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callscope.functions.calls import is_call
from callscope.functions.lines import file_date
from callscope.schema import MESSAGE_SCHEMA
from callscope.session import ensure_utc
from callscope.streaming.activity import MESSAGE_CONTENT
from callscope.streaming.tables import (
    arriving,
    overwrite_batch,
    prepare_streaming,
    rows_of_new_files,
    start_with_partitions,
    table_exists,
)

LEDGER_DDL = "max_event TIMESTAMP, batch_id BIGINT"
COUNTS_DDL = "aNumber STRING, day DATE, calls BIGINT, batch_id BIGINT"
DROPPED_DDL = "aNumber STRING, dateTime TIMESTAMP, export_file STRING, batch_id BIGINT"


def start_daily_caller_calls_watermarked(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    table_path: str,
    lateness_hours: int = 48,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the query; tables ``counts``, ``dropped`` and ``ledger`` live under ``table_path``."""
    ensure_utc(spark)
    prepare_streaming(spark)
    counts_path, dropped_path, ledger_path = (f"{table_path}/{n}" for n in ("counts", "dropped", "ledger"))
    lateness = F.expr(f"INTERVAL {int(lateness_hours)} HOURS")

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = rows_of_new_files(batch, batch_id, f"{table_path}/files", "export_file", MESSAGE_CONTENT)
        calls = (
            fresh.where(F.col("aNumber").isNotNull() & F.col("dateTime").isNotNull() & is_call())
            .select("aNumber", "dateTime", "export_file", file_date("export_file").alias("fdate"))
            .persist()
        )
        try:
            prior = None
            if table_exists(spark, ledger_path):
                prior = (
                    spark.read.schema(LEDGER_DDL).parquet(ledger_path)
                    .where(F.col("batch_id") < batch_id)
                    .agg(F.max("max_event"))
                    .first()[0]
                )
            # One row per file date of this batch (a handful): the latest call time
            # of all earlier dates, then the watermark each date starts with.
            earlier = Window.orderBy("fdate").rowsBetween(Window.unboundedPreceding, -1)
            per_date = calls.groupBy("fdate").agg(F.max("dateTime").alias("_m"))
            seen = F.max("_m").over(earlier)
            if prior is not None:
                seen = F.greatest(F.coalesce(seen, F.lit(prior)), F.lit(prior))
            marks = per_date.select("fdate", (seen - lateness).alias("_wm"))
            flagged = calls.join(F.broadcast(marks), "fdate", "left").withColumn(
                "_late",
                F.coalesce(F.to_timestamp(F.date_add(F.to_date("dateTime"), 1)) <= F.col("_wm"), F.lit(False)),
            )
            kept = (
                flagged.where(~F.col("_late"))
                .groupBy("aNumber", F.to_date("dateTime").alias("day"))
                .agg(F.count(F.lit(1)).alias("calls"))
            )
            overwrite_batch(kept, counts_path, batch_id)
            overwrite_batch(flagged.where(F.col("_late")).select("aNumber", "dateTime", "export_file"), dropped_path, batch_id)
            overwrite_batch(calls.agg(F.max("dateTime").alias("max_event")), ledger_path, batch_id)
        finally:
            calls.unpersist()

    stream = arriving(spark, MESSAGE_SCHEMA, source_dir, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return start_with_partitions(spark, writer, state_partitions)


def read_daily_caller_calls(spark: SparkSession, table_path: str) -> DataFrame:
    """Kept calls per caller and UTC day over all batches: ``aNumber, day, calls``."""
    path = f"{table_path}/counts"
    if not table_exists(spark, path):
        return spark.createDataFrame([], "aNumber STRING, day DATE, calls BIGINT")
    return (
        spark.read.schema(COUNTS_DDL).parquet(path)
        .groupBy("aNumber", "day")
        .agg(F.sum("calls").cast("bigint").alias("calls"))
    )


def read_dropped_calls(spark: SparkSession, table_path: str) -> DataFrame:
    """Calls dropped as late: ``aNumber, dateTime, export_file``."""
    path = f"{table_path}/dropped"
    if not table_exists(spark, path):
        return spark.createDataFrame([], "aNumber STRING, dateTime TIMESTAMP, export_file STRING")
    return spark.read.schema(DROPPED_DDL).parquet(path).select("aNumber", "dateTime", "export_file")
