"""Hours in which a switch sent far fewer or far more messages than it usually does at that time of the week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.lines import switch_of


def hourly_volume(messages: DataFrame, first: str, last: str) -> DataFrame:
    """``switch_id, hour, messages`` for every UTC hour from ``first`` to the end of ``last``, quiet hours included.

    Switches without a message in that span are left out.  The messages are
    counted before anything else, so what follows has one row for each switch
    and hour, however many messages there are.
    """
    start, end = F.lit(first).cast("date").cast("timestamp"), F.date_add(F.lit(last).cast("date"), 1).cast("timestamp")
    hour = F.expr("INTERVAL 1 HOUR")
    counted = (
        messages.where((F.col("dateTime") >= start) & (F.col("dateTime") < end))
        .groupBy(switch_of("export_file").alias("switch_id"), F.date_trunc("hour", "dateTime").alias("hour"))
        .agg(F.count(F.lit(1)).alias("messages"))
        .where("switch_id IS NOT NULL")
    )
    # Quiet hours come as rows of their own that count nothing, so no join is needed.
    sent = counted.groupBy("switch_id").agg(F.collect_list(F.struct("hour", "messages")).alias("sent"))
    none = F.transform(F.sequence(start, end - hour, hour), lambda h: F.struct(h.alias("hour"), F.lit(0).cast("long").alias("messages")))
    every = sent.select("switch_id", F.inline(F.concat("sent", none)))
    return every.groupBy("switch_id", "hour").agg(F.sum("messages").alias("messages"))


def switch_outages(messages: DataFrame, first: str, last: str, deviations: float = 3.0) -> DataFrame:
    """Runs of hours in which a switch's traffic broke off (``drop``) or jumped (``jump``).

    What is usual for a switch is its median in that hour of day over all days
    with the same weekday from ``first`` to ``last``.  An hour stands out if it
    is further from that median ``e`` than ``deviations * sqrt(e + 1)``, a
    multiple of the spread that independent arrivals have.  Returns
    ``switch_id, started_at, kind, hours, messages, expected``.
    """
    week_hour = Window.partitionBy("switch_id", F.dayofweek("hour"), F.hour("hour"))
    usual = hourly_volume(messages, first, last).withColumn("expected", F.median("messages").over(week_hour))
    margin = deviations * F.sqrt(F.col("expected") + 1)
    kind = F.when(F.col("messages") < F.col("expected") - margin, "drop").when(F.col("messages") > F.col("expected") + margin, "jump")
    # In an unbroken run the hour and the row number grow alike, so their difference names the run.
    number = F.row_number().over(Window.partitionBy("switch_id", "kind").orderBy("hour"))
    run = F.unix_seconds("hour") / 3600 - number
    return (
        usual.withColumn("kind", kind)
        .where("kind IS NOT NULL")
        .withColumn("run", run)
        .groupBy("switch_id", "kind", "run")
        .agg(
            F.min("hour").alias("started_at"),
            F.count(F.lit(1)).cast("int").alias("hours"),
            F.sum("messages").alias("messages"),
            F.sum("expected").alias("expected"),
        )
        .select("switch_id", "started_at", "kind", "hours", "messages", "expected")
    )
