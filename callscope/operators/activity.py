"""The caller activity report and the counts it is built from.

For every calling number: its call starts in the 1, 2 and 3 calendar months
that ended one month before the as-of date.  A caller with no call in a
period gets NULL there, and callers who never started a call still appear.

The report is one aggregation over the messages: conditional counts per
caller, with a single shuffle on ``aNumber``.  Partial aggregation on the
map side collapses the rows of very busy numbers before the shuffle, so a
number holding a large share of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.calls import is_call
from callscope.functions.lines import file_date
from callscope.functions.periods import DEFAULT_AS_OF, REPORT_PERIODS, boundary, in_period, to_date
from callscope.operators.filters import known_callers, period_calls


def _nonzero(count: Column) -> Column:
    return F.nullif(count, F.lit(0))


def caller_activity_report(messages: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per distinct non-null ``aNumber`` with its nested-period call counts.

    ``outgoing_calls_30`` counts calls with day in ``(B(2), B(1)]``,
    ``outgoing_calls_60_upd`` in ``(B(3), B(1)]`` and ``outgoing_calls_90_upd``
    in ``(B(4), B(1)]``; ``outgoing_calls_30_upd`` repeats the "30" count.  A
    count of zero is NULL.  Repeated rows count each time.
    """
    hi = boundary(as_of, 1)
    counts = {
        name: _nonzero(F.count_if(is_call() & in_period("date_", boundary(as_of, k), hi)))
        for name, k in REPORT_PERIODS.items()
    }
    return (
        known_callers(messages)
        .groupBy("aNumber")
        .agg(*[c.alias(f"n{name}") for name, c in counts.items()])
        .select(
            "aNumber",
            F.col("n30").alias("outgoing_calls_30"),
            F.col("n30").alias("outgoing_calls_30_upd"),
            F.col("n60").alias("outgoing_calls_60_upd"),
            F.col("n90").alias("outgoing_calls_90_upd"),
        )
    )


REPORT_SQL_TEMPLATE = """
SELECT aNumber,
       nullif(count_if(component LIKE '%InitialDP%' AND date_ > DATE '{b2}' AND date_ <= DATE '{b1}'), 0) AS outgoing_calls_30,
       nullif(count_if(component LIKE '%InitialDP%' AND date_ > DATE '{b2}' AND date_ <= DATE '{b1}'), 0) AS outgoing_calls_30_upd,
       nullif(count_if(component LIKE '%InitialDP%' AND date_ > DATE '{b3}' AND date_ <= DATE '{b1}'), 0) AS outgoing_calls_60_upd,
       nullif(count_if(component LIKE '%InitialDP%' AND date_ > DATE '{b4}' AND date_ <= DATE '{b1}'), 0) AS outgoing_calls_90_upd
FROM {view}
WHERE aNumber IS NOT NULL
GROUP BY aNumber
"""


def caller_activity_report_sql(messages: DataFrame, as_of=DEFAULT_AS_OF, view: str = "messages") -> DataFrame:
    """The caller report answered in Spark SQL over the session view ``view`` of ``messages``.

    Same rows and plan as :func:`caller_activity_report`; the bounds are
    computed once and written into the statement as date literals.
    """
    messages.createOrReplaceTempView(view)
    bounds = {f"b{k}": boundary(as_of, k).isoformat() for k in (1, 2, 3, 4)}
    return messages.sparkSession.sql(REPORT_SQL_TEMPLATE.format(view=view, **bounds))


def distinct_callers(messages: DataFrame) -> DataFrame:
    """Every distinct non-null calling number, compared as exact strings."""
    return known_callers(messages).select("aNumber").distinct()


def calls_per_caller(messages: DataFrame, as_of=DEFAULT_AS_OF, months: int = 1) -> DataFrame:
    """Call rows per caller in the ``months`` period; callers without calls are absent."""
    return period_calls(messages, as_of, months).groupBy("aNumber").agg(F.count(F.lit(1)).alias("calls"))


def callers_left_join(messages: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All callers, left-joined to their "30"-period call count (NULL when none)."""
    c30 = calls_per_caller(messages, as_of, 1).withColumnRenamed("calls", "n30")
    return distinct_callers(messages).join(c30, "aNumber", "left")


def caller_activity_joined(messages: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The report built as the distinct callers left-joined to each period's counts.

    It returns exactly the rows of :func:`caller_activity_report` and exists
    to check that single-aggregation form; it needs four scans and three
    joins on ``aNumber`` where the report needs one scan and one shuffle.
    """
    joined = distinct_callers(messages)
    for months, name in ((1, "n30"), (2, "n60"), (3, "n90")):
        joined = joined.join(calls_per_caller(messages, as_of, months).withColumnRenamed("calls", name), "aNumber", "left")
    return joined.select(
        "aNumber",
        F.col("n30").alias("outgoing_calls_30"),
        F.col("n30").alias("outgoing_calls_30_upd"),
        F.col("n60").alias("outgoing_calls_60_upd"),
        F.col("n90").alias("outgoing_calls_90_upd"),
    )


def stage_counts(messages: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Row counts at each stage of the report: kept rows, calls per period, callers."""
    hi = boundary(as_of, 1)
    call = is_call()
    return known_callers(messages).agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(call & in_period("date_", boundary(as_of, k), hi)).alias(f"n{name}")
          for name, k in sorted(REPORT_PERIODS.items(), key=lambda kv: -kv[1])],
        F.count_distinct("aNumber").alias("callers"),
    )


def caller_activity_history(messages: DataFrame, as_of_dates) -> DataFrame:
    """The report for each as-of date in ``as_of_dates``, in one job.

    One aggregation per caller counts the calls of every date's periods side
    by side; each caller's row is then unfolded into one row per date.  Every
    caller appears under every as-of date.
    """
    call = is_call()

    def counts(day) -> Column:
        n30, n60, n90 = (
            _nonzero(F.count_if(call & in_period("date_", boundary(day, k), boundary(day, 1)))) for k in (2, 3, 4)
        )
        return F.struct(F.lit(day).alias("as_of"), n30.alias("n30"), n60.alias("n60"), n90.alias("n90"))

    reports = F.array(*[counts(to_date(d)) for d in as_of_dates])
    return (
        known_callers(messages)
        .groupBy("aNumber")
        .agg(reports.alias("_reports"))
        .select("aNumber", F.inline("_reports"))
        .select(
            "as_of",
            "aNumber",
            F.col("n30").alias("outgoing_calls_30"),
            F.col("n30").alias("outgoing_calls_30_upd"),
            F.col("n60").alias("outgoing_calls_60_upd"),
            F.col("n90").alias("outgoing_calls_90_upd"),
        )
    )


def caller_activity_as_known(messages: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The report as a run on ``as_of`` could have seen it: files dated up to that day only."""
    seen = messages.where(file_date("export_file") <= F.lit(to_date(as_of)))
    return caller_activity_report(seen, as_of)


def report_restatements(messages: DataFrame, as_of_dates) -> DataFrame:
    """Callers whose issued report counts differ from today's, for each as-of date.

    Issued counts see only files dated up to the as-of date, current counts all
    files.  Both come from one aggregation per caller.
    """
    call, filed = is_call(), file_date("export_file")

    def counts(day) -> Column:
        known = F.coalesce(filed <= F.lit(day), F.lit(False))
        inside = {name: call & in_period("date_", boundary(day, k), boundary(day, 1)) for name, k in REPORT_PERIODS.items()}
        return F.struct(
            F.lit(day).alias("as_of"),
            *[F.count_if(c & known).alias(f"issued_{n}") for n, c in inside.items()],
            *[F.count_if(c).alias(f"current_{n}") for n, c in inside.items()],
        )

    changed = [F.col(f"issued_{n}") != F.col(f"current_{n}") for n in REPORT_PERIODS]
    periods = [f"{kind}_{n}" for kind in ("issued", "current") for n in REPORT_PERIODS]
    return (
        known_callers(messages)
        .groupBy("aNumber")
        .agg(F.array(*[counts(to_date(d)) for d in as_of_dates]).alias("_reports"))
        .select("aNumber", F.inline("_reports"))
        .where(changed[0] | changed[1] | changed[2])
        .select("as_of", "aNumber", *periods)
    )


def silent_callers(messages: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Callers with no call in the "90" period: the all-NULL rows of the report."""
    call90 = is_call() & in_period("date_", boundary(as_of, 4), boundary(as_of, 1))
    return (
        known_callers(messages)
        .groupBy("aNumber")
        .agg(F.count(F.lit(1)).alias("messages"), F.max("date_").alias("last_date"), F.count_if(call90).alias("_calls90"))
        .where(F.col("_calls90") == 0)
        .select("aNumber", "messages", "last_date")
    )


def lapsed_callers(messages: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Callers with calls in the "90" period but none in its latest month."""
    in30 = in_period("date_", boundary(as_of, 2), boundary(as_of, 1))
    return (
        period_calls(messages, as_of, 3)
        .groupBy("aNumber")
        .agg(F.count(F.lit(1)).alias("calls_90"), F.max("date_").alias("last_call_date"), F.count_if(in30).alias("_n30"))
        .where(F.col("_n30") == 0)
        .select("aNumber", "calls_90", "last_call_date")
    )


def new_callers(messages: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Callers whose first call day over the whole table lies in the "30" period."""
    lo, hi = boundary(as_of, 2), boundary(as_of, 1)
    calls = known_callers(messages).where(is_call() & F.col("date_").isNotNull())
    return (
        calls.groupBy("aNumber")
        .agg(F.min("date_").alias("first_call_date"), F.count_if(in_period("date_", lo, hi)).alias("calls_30"))
        .where(in_period("first_call_date", lo, hi))
    )


