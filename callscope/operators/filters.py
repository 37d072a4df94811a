"""Row filters and orderings over the message table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.calls import CALL_MARK, is_call
from callscope.functions.periods import DEFAULT_AS_OF, boundary, in_period


def known_callers(messages: DataFrame) -> DataFrame:
    """Messages that carry a calling number; only NULL is dropped (``' '`` is a caller)."""
    return messages.where(F.col("aNumber").isNotNull())


def calls_like(messages: DataFrame, mark: str = CALL_MARK) -> DataFrame:
    """Call-start messages with a caller, by the case-sensitive pattern ``%InitialDP%``."""
    return known_callers(messages).where(F.col("component").like(f"%{mark}%"))


def calls_contains(messages: DataFrame, mark: str = CALL_MARK) -> DataFrame:
    """Call-start messages by literal substring, with or without a caller."""
    return messages.where(is_call("component", mark))


def period_calls(messages: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """Call starts with a caller whose day lies in ``(B(months + 1), B(1)]``.

    ``months`` 3, 2 and 1 give the "90", "60" and "30" report periods.  The
    bounds are literal dates, so the day filter reaches the Parquet scan.
    """
    lo, hi = boundary(as_of, months + 1), boundary(as_of, 1)
    return known_callers(messages).where(is_call() & in_period("date_", lo, hi))


def recent_records(messages: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Messages with a caller dated after ``B(1)``, any operation, later days included."""
    return known_callers(messages).where(F.col("date_") > F.lit(boundary(as_of, 1)))


def sorted_by_caller(messages: DataFrame, seed: int = 17) -> DataFrame:
    """Messages with a caller in ascending order of ``aNumber`` (binary string order).

    The global sort range-partitions on the key.  A single number can carry a
    large share of all rows, so a random secondary key lets the range
    partitioner cut that number's rows across several partitions; the order
    among equal numbers is unspecified anyway.
    """
    cols = messages.columns
    return (
        known_callers(messages)
        .withColumn("_spread", F.rand(seed))
        .orderBy(F.col("aNumber").asc(), F.col("_spread").asc())
        .select(*cols)
    )


def preview(messages: DataFrame, as_of=DEFAULT_AS_OF, n: int = 20) -> DataFrame:
    """The first ``n`` calls of the "90" period by caller, time and transaction id.

    Sorted ascending with NULLs first; Spark plans this as a per-partition
    top-n followed by a merge of ``n`` rows per partition, with no full sort.
    """
    return period_calls(messages, as_of, 3).orderBy(
        F.col("aNumber").asc_nulls_first(), F.col("dateTime").asc_nulls_first(), F.col("stid").asc_nulls_first()
    ).limit(n)
