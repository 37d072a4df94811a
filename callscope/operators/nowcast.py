"""Estimate calls of the month just ended, of which some files have not come yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.calls import is_call
from callscope.functions.lines import file_date
from callscope.functions.periods import DEFAULT_AS_OF, boundary, in_period, to_date


def arrived_shares(calls: DataFrame) -> DataFrame:
    """``age, arrived``: the share of calls of a day that files have brought when it lies ``age`` days back.

    ``calls`` has the ``age`` and ``delay`` in days of each call known so far.  Young days
    lack their late calls, so each delay is judged by the days old enough to
    show it: of their calls with at most that delay, the share that came earlier.  The
    product of these shares over all longer delays is what has arrived at an age.
    The table has a row for each day of the period at most.
    """
    triangle = calls.groupBy("age", "delay").agg(F.count(F.lit(1)).alias("calls"))
    seen = triangle.select("*", F.explode(F.sequence("delay", "age")).alias("upto"))
    late = F.coalesce(F.sum(F.when(F.col("delay") == F.col("upto"), F.col("calls"))), F.lit(0))
    share = 1 - late / F.sum("calls")
    by_delay = seen.groupBy("upto").agg(F.when(share > 0, share).otherwise(1.0).alias("earlier"))
    longer = Window.orderBy(F.desc("upto")).rowsBetween(Window.unboundedPreceding, -1)
    factors = F.collect_list("earlier").over(longer)
    return by_delay.select(F.col("upto").alias("age"), F.aggregate(factors, F.lit(1.0), lambda total, x: total * x).alias("arrived"))


def report_nowcast(messages: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``aNumber, known_calls, expected_calls`` of every caller known to have called in the month up to ``as_of``.

    Only files dated up to ``as_of`` count.  Each known call stands for one call divided
    by the share of its day's calls that has arrived, learnt from the last four months.
    """
    today = F.lit(to_date(as_of))
    delay = F.greatest(F.datediff(file_date("export_file"), "date_"), F.lit(0))
    calls = messages.where(
        F.col("aNumber").isNotNull()
        & is_call()
        & in_period("date_", boundary(as_of, 4), boundary(as_of, 0))
        & (file_date("export_file") <= today)
    ).select("aNumber", "date_", F.datediff(today, "date_").alias("age"), delay.alias("delay"))
    recent = calls.where(in_period("date_", boundary(as_of, 1), boundary(as_of, 0)))
    return (
        recent.join(F.broadcast(arrived_shares(calls)), "age")
        .groupBy("aNumber")
        .agg(F.count(F.lit(1)).alias("known_calls"), F.sum(1 / F.col("arrived")).alias("expected_calls"))
    )
