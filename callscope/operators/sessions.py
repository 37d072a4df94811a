"""Sessions of telephone use: a caller's messages up to the next quiet gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.calls import is_call


def calling_sessions(messages: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``aNumber, started_at, ended_at, messages, calls, called_numbers`` of every session.

    A message belongs to the session of the caller's message before it if it is
    at most ``gap_minutes`` later.  Messages without a caller or a time are left out.

    Gaps are looked for within each caller's days, so that a trunk number with a
    large share of all messages is spread over as many tasks as there are
    days.  What a day hands over to the next, its last time and the start of its last
    session, travels in one row for each caller and day.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    called = F.when(is_call(), F.col("bNumber")).alias("called")
    moments = (
        messages.where("aNumber IS NOT NULL AND dateTime IS NOT NULL")
        .groupBy("aNumber", "dateTime", called)
        .agg(F.count(F.lit(1)).alias("messages"), F.count_if(is_call()).alias("calls"))
        .withColumn("day", F.to_date("dateTime"))
    )
    in_day = Window.partitionBy("aNumber", "day").orderBy("dateTime")
    after_gap = F.when(F.col("dateTime") > F.lag("dateTime").over(in_day) + gap, F.col("dateTime"))
    timed = moments.withColumn("begin", after_gap).withColumn("begun", F.max("begin").over(in_day))

    by_day = Window.partitionBy("aNumber").orderBy("day")
    days = timed.groupBy("aNumber", "day").agg(
        F.min("dateTime").alias("first"), F.max("dateTime").alias("last"), F.max("begin").alias("last_begin")
    )
    left_off = F.lag("last").over(by_day)
    opening = F.when(left_off.isNull() | (F.col("first") > left_off + gap), F.col("first"))
    opened = days.withColumn("opening", opening)
    # Without an opening of its own, a day goes on with the latest session of the days before.
    before = F.max(F.coalesce("last_begin", "opening")).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    carried = opened.select("aNumber", "day", F.coalesce("opening", before).alias("carried"))

    return (
        timed.join(carried, ["aNumber", "day"])
        .groupBy("aNumber", F.coalesce("begun", "carried").alias("started_at"), "called")
        .agg(F.max("dateTime").alias("ended_at"), F.sum("messages").alias("messages"), F.sum("calls").alias("calls"))
        .groupBy("aNumber", "started_at")
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("messages").alias("messages"),
            F.sum("calls").alias("calls"),
            F.count("called").alias("called_numbers"),
        )
    )
