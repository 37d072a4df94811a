"""Approximate counts: distinct callers, quantiles, fan-out and heavy hitters.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``):
partial sketches are built per task and merged after the shuffle, repeats
cost nothing, and a very busy number adds no more state than any other.
Small sets are kept as exact hash lists inside the sketch, so counts of a
few hundred come back exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.periods import DEFAULT_AS_OF
from callscope.operators.activity import calls_per_caller
from callscope.operators.filters import known_callers, period_calls
from callscope.operators.traffic import dated_calls

# log2 of the sketch's bucket count.  12 gives about 1.6% relative standard
# error, 14 about 0.8%, 16 about 0.4%.
SKETCH_LG_K = 14
GLOBAL_SKETCH_LG_K = 16


def distinct_estimate(col: str, lg_k: int = SKETCH_LG_K):
    """Estimated distinct non-null values of ``col``, as a bigint aggregate."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("bigint")


def approx_distinct_callers(messages: DataFrame) -> DataFrame:
    """Estimated number of distinct non-null calling numbers in the whole export."""
    return known_callers(messages).agg(distinct_estimate("aNumber", GLOBAL_SKETCH_LG_K).alias("callers"))


def daily_caller_sketches(messages: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One mergeable sketch of the calling numbers per call day (``day, sketch``).

    Stored daily, these sketches let any range of days be counted later by
    ``hll_union_agg`` without rereading the messages.
    """
    return dated_calls(messages).groupBy(F.col("date_").alias("day")).agg(F.hll_sketch_agg("aNumber", lg_k).alias("sketch"))


def approx_daily_distinct_callers(messages: DataFrame) -> DataFrame:
    """Estimated distinct callers per call day; each day's estimate stands alone."""
    return daily_caller_sketches(messages).select("day", F.hll_sketch_estimate("sketch").cast("bigint").alias("callers"))


QUANTILE_LEVELS = (0.5, 0.9, 0.99)


def approx_call_quantiles(messages: DataFrame, as_of=DEFAULT_AS_OF, levels=QUANTILE_LEVELS, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of per-caller call counts in the "90" period.

    ``percentile_approx`` returns values that occur among the counts, with a
    rank error of at most ``n / accuracy``.
    """
    per_caller = calls_per_caller(messages, as_of, 3)
    qs = per_caller.agg(F.percentile_approx("calls", list(levels), accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in levels]).alias("p"), F.col("_q").alias("calls"))
    return qs.select(F.explode(pairs).alias("_pq")).select(
        F.col("_pq.p").cast("double").alias("p"), F.col("_pq.calls").cast("bigint").alias("calls")
    )


def approx_called_fanout(messages: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Calls and distinct called numbers per caller in the "90" period.

    Both are exact: repeated pairs are combined before the shuffle, so most
    callers cost less than a sketch would, and small counts are never off.
    """
    return period_calls(messages, as_of, 3).groupBy("aNumber").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("bNumber").alias("called"),
    )


def heavy_callers(messages: DataFrame, as_of=DEFAULT_AS_OF, share: float = 0.01) -> DataFrame:
    """Callers with more than ``share`` of all calls in the "90" period, with their counts.

    Counts are exact (partial aggregation makes them as cheap as a sketch
    here).  The total is a scalar subquery that counts the period's calls
    straight from the scan -- per-task counts and a one-row merge, no
    shuffle of callers.
    """
    per_caller = calls_per_caller(messages, as_of, 3)
    total = period_calls(messages, as_of, 3).agg(F.count(F.lit(1))).scalar()
    return per_caller.where(F.col("calls") > F.lit(share) * total)
