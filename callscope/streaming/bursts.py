"""Alerts for callers who start many calls within minutes, while export files arrive.

Each micro-batch stores the calls of its files by the days on which they
matter, and judges anew only the callers and days that its files touch.  Late
files can therefore raise an alert for a day long gone.  A burst that was
seen stays one, since more files only add calls: the table keeps the
earliest time and the highest peak of each caller and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callscope.functions.calls import is_call
from callscope.schema import MESSAGE_SCHEMA
from callscope.session import ensure_utc
from callscope.streaming.activity import MESSAGE_CONTENT
from callscope.streaming.tables import add_batch, arriving, overwrite_batch, prepare_streaming, read_batches, rows_of_new_files

ALERTS_DDL = "aNumber STRING, day DATE, first_at TIMESTAMP, peak_calls BIGINT, raised_in BIGINT"
_CALLS_DDL = "aNumber STRING, at TIMESTAMP, n BIGINT, batch_id BIGINT, day DATE"


def calls_by_day(messages: DataFrame, minutes: int) -> DataFrame:
    """``aNumber, day, at, n``: calls of a caller at one time, on their own day and on a next one that their window reaches."""
    reach = F.to_date(F.col("at") + F.make_dt_interval(mins=F.lit(minutes)))
    return (
        messages.where(is_call() & F.col("aNumber").isNotNull() & F.col("dateTime").isNotNull())
        .groupBy("aNumber", F.col("dateTime").alias("at"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("aNumber", F.explode(F.sequence(F.to_date("at"), reach)).alias("day"), "at", "n")
    )


def bursts(calls: DataFrame, min_calls: int, minutes: int) -> DataFrame:
    """``aNumber, day, first_at, peak_calls`` from all :func:`calls_by_day` of the callers and days in question.

    A caller's day is one group, in which the calls of a second are one row.
    So a number that carries a large share of all calls stays small.
    """
    at = F.unix_micros("at")
    window = Window.partitionBy("aNumber", "day").orderBy(at).rangeBetween(-minutes * 60_000_000, 0)
    return (
        calls.withColumn("calls", F.sum("n").over(window))
        .where((F.to_date("at") == F.col("day")) & (F.col("calls") >= min_calls))
        .groupBy("aNumber", "day")
        .agg(F.min("at").alias("first_at"), F.max("calls").alias("peak_calls"))
    )


def _merged(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("aNumber", "day").agg(
        F.min("first_at").alias("first_at"), F.max("peak_calls").alias("peak_calls"), F.min("raised_in").alias("raised_in")
    )


def start_burst_alerts_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    table_path: str,
    min_calls: int = 3,
    minutes: int = 10,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the query; ``table_path`` belongs to ``checkpoint_dir``: start both anew together."""
    ensure_utc(spark)
    prepare_streaming(spark)
    calls_path = f"{table_path}/calls"

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = rows_of_new_files(batch, batch_id, f"{table_path}/files", "export_file", MESSAGE_CONTENT)
        calls = calls_by_day(fresh, minutes).hint("rebalance", "day").persist()
        try:
            # A batch touches few days, and naming their folders keeps those of all others unlisted and unread.
            days = [f"{calls_path}/day={r.day}" for r in calls.select("day").distinct().collect()]
            if not days:
                return
            overwrite_batch(calls, calls_path, batch_id, above=["day"])
            known = spark.read.schema(_CALLS_DDL).option("basePath", calls_path).parquet(*days).where(F.col("batch_id") <= batch_id)
            touched = calls.select("aNumber", "day").distinct()
            found = bursts(known.join(touched, ["aNumber", "day"], "left_semi"), min_calls, minutes)
            add_batch(found.withColumn("raised_in", F.lit(batch_id).cast("long")), f"{table_path}/alerts", batch_id, ALERTS_DDL, _merged)
        finally:
            calls.unpersist()

    messages = arriving(spark, MESSAGE_SCHEMA, source_dir, max_files_per_trigger)
    writer = messages.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_burst_alerts(spark: SparkSession, table_path: str, raised_in: int | None = None) -> DataFrame:
    """The alerts: ``aNumber, day, first_at, peak_calls``; with ``raised_in`` only those that this batch was the first to raise."""
    alerts = _merged(read_batches(spark, f"{table_path}/alerts", ALERTS_DDL))
    return (alerts if raised_in is None else alerts.where(F.col("raised_in") == raised_in)).drop("raised_in")
