"""Traffic views: calls per day, hour, month, caller and called number."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.calls import is_call
from callscope.functions.lines import file_date, switch_of
from callscope.functions.periods import DEFAULT_AS_OF, boundary, in_period
from callscope.operators.filters import known_callers, period_calls, recent_records


def dated_calls(messages: DataFrame) -> DataFrame:
    """Call starts with a caller and a day."""
    return known_callers(messages).where(is_call() & F.col("date_").isNotNull())


def daily_call_counts(messages: DataFrame) -> DataFrame:
    """Calls and distinct callers per day; days without calls are absent."""
    return dated_calls(messages).groupBy(F.col("date_").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_distinct("aNumber").alias("callers")
    )


def calls_by_hour(messages: DataFrame) -> DataFrame:
    """Calls per UTC hour of day over all days, with each hour's share of all calls."""
    calls = known_callers(messages).where(is_call() & F.col("dateTime").isNotNull())
    hourly = calls.groupBy(F.hour("dateTime").cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("calls"))
    # The total is a window over the whole result, which has at most 24 rows,
    # so the messages are scanned once.
    total = F.sum("calls").over(Window.partitionBy())
    return hourly.select("hour", "calls", (F.col("calls") / total).cast("double").alias("share"))


def monthly_call_series(messages: DataFrame) -> DataFrame:
    """Per calendar month of the day: all messages, call starts (caller or not), distinct callers of calls."""
    call = is_call()
    return (
        messages.where(F.col("date_").isNotNull())
        .groupBy(F.trunc("date_", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(call).alias("calls"),
            F.count_distinct(F.when(call, F.col("aNumber"))).alias("callers"),
        )
    )


def caller_monthly_calls(messages: DataFrame) -> DataFrame:
    """Calls per caller and calendar month (first day of the month)."""
    return dated_calls(messages).groupBy("aNumber", F.trunc("date_", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("calls")
    )


def caller_month_over_month(messages: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Calls in the last calendar month ``(B(1), B(0)]`` and the one before, and the change."""
    b0, b1, b2 = boundary(as_of, 0), boundary(as_of, 1), boundary(as_of, 2)
    calls = known_callers(messages).where(is_call() & in_period("date_", b2, b0))
    return (
        calls.groupBy("aNumber")
        .agg(
            F.count_if(in_period("date_", b1, b0)).alias("last_month"),
            F.count_if(in_period("date_", b2, b1)).alias("month_before"),
        )
        .withColumn("change", F.col("last_month") - F.col("month_before"))
    )


def caller_first_last_call(messages: DataFrame) -> DataFrame:
    """First and last call time and total calls of every caller over the whole export."""
    return (
        known_callers(messages)
        .where(is_call())
        .groupBy("aNumber")
        .agg(F.min("dateTime").alias("first_call"), F.max("dateTime").alias("last_call"), F.count(F.lit(1)).alias("calls"))
    )


def called_number_fanout(messages: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Calls and distinct called numbers of each caller in the "90" period."""
    return period_calls(messages, as_of, 3).groupBy("aNumber").agg(
        F.count(F.lit(1)).alias("calls"), F.count_distinct("bNumber").alias("called")
    )


def _ranked(df: DataFrame, order, k: int) -> DataFrame:
    # orderBy + limit plans as a per-partition top-k and a merge of k rows per
    # partition; the rank is then numbered over those k rows only.
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_called_numbers(messages: DataFrame, as_of=DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    """The ``k`` called numbers with the most calls in the "90" period, ties by number."""
    per_number = (
        period_calls(messages, as_of, 3)
        .where(F.col("bNumber").isNotNull())
        .groupBy("bNumber")
        .agg(F.count(F.lit(1)).alias("calls"), F.count_distinct("aNumber").alias("callers"))
    )
    ranked = _ranked(per_number, [F.col("calls").desc(), F.col("bNumber").asc()], k)
    return ranked.select("rank", "bNumber", "calls", "callers")


def top_callers(messages: DataFrame, as_of=DEFAULT_AS_OF, k: int = 100) -> DataFrame:
    """The ``k`` callers with the most calls in the "90" period, ties by number."""
    per_caller = period_calls(messages, as_of, 3).groupBy("aNumber").agg(F.count(F.lit(1)).alias("calls"))
    ranked = _ranked(per_caller, [F.col("calls").desc(), F.col("aNumber").asc()], k)
    return ranked.select("rank", "aNumber", "calls")


def component_counts(messages: DataFrame) -> DataFrame:
    """Messages and distinct callers per (operation name, dialogue portion), marking call starts."""
    return (
        messages.groupBy("component", "part")
        .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("aNumber").alias("callers"))
        .withColumn("is_call", F.coalesce(is_call(), F.lit(False)))
    )


def switch_daily_volume(messages: DataFrame, min_lag: int = 2) -> DataFrame:
    """Messages, calls and late rows per switch and export day, from the file names."""
    export_date = file_date("export_file")
    late = F.col("date_").isNotNull() & (F.col("date_") <= F.date_sub(export_date, min_lag))
    return messages.groupBy(switch_of("export_file").alias("switch_id"), export_date.alias("export_date")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(is_call()).alias("calls"), F.count_if(late).alias("late_rows")
    )


def recent_messages_per_caller(messages: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per caller: messages since ``B(1)`` (no upper bound), how many start calls, latest day."""
    return recent_records(messages, as_of).groupBy("aNumber").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(is_call()).alias("calls"), F.max("date_").alias("last_date")
    )


def caller_retention_cohorts(messages: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Of the callers whose first call fell in a month, how many still call in each later month.

    Calls are first counted per caller and month, so a busy caller is a few
    rows; a caller's months (at most those from ``first_month`` to
    ``last_month``) then travel together to find its cohort.
    """
    first, last = F.lit(first_month).cast("date"), F.lit(last_month).cast("date")
    month = F.trunc("date_", "month").cast("date")
    monthly = (
        known_callers(messages)
        .where(is_call() & (month >= first) & (month <= last))
        .groupBy("aNumber", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    callers = monthly.groupBy("aNumber").agg(F.min("month").alias("cohort"), F.collect_list(F.struct("month", "calls")).alias("m"))
    active = (
        callers.select("cohort", F.inline("m"))
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("active_callers"), F.sum("calls").alias("calls"))
    )
    months = F.explode(F.sequence("cohort", last, F.expr("INTERVAL 1 MONTH"))).alias("month")
    sizes = callers.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size")).select("cohort", "cohort_size", months)
    none = F.lit(0).cast("bigint")
    return sizes.join(active, ["cohort", "month"], "left").select(
        "cohort",
        "month",
        "cohort_size",
        F.coalesce("active_callers", none).alias("active_callers"),
        F.coalesce("calls", none).alias("calls"),
        (F.coalesce("active_callers", none) / F.col("cohort_size")).alias("retention"),
    )
