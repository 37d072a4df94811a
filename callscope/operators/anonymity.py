"""Statistics for publication in which every row stands for at least ``k`` callers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.periods import DEFAULT_AS_OF
from callscope.operators.filters import period_calls
from callscope.operators.graph import stored
from callscope.session import scratch_path
from callscope.sources.fs import remove_own_path


def _replaced(array: str, place: Column, value: Column) -> Column:
    return F.transform(array, lambda x, i: F.when(i == place, value).otherwise(x))


def anonymous_groups(rows: DataFrame, values: list[str], k: int) -> DataFrame:
    """Groups of at least ``k`` rows, each a range of every column of ``values``.

    ``values`` are non-negative whole numbers without NULLs.  All rows start as
    one group.  A group is cut in two where the smaller side is largest, as
    long as both sides keep ``k`` rows; among equal cuts the first column and
    then the lowest limit wins.  Returns for each column ``<name>_from``, 0 if
    the group was never cut from below, and ``<name>_to``, NULL if never from
    above, and the group's number of rows as ``size``; nothing if there are
    fewer than ``k`` rows.

    Each round cuts every open group at once.  Rows with equal values are
    counted together first, and a cut needs only the running count over one
    column's different values, so no task gets all rows of a large group.
    """
    spark = rows.sparkSession
    whole = scratch_path(spark, "groups")
    counted = (
        rows.groupBy(*values)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.array(*[F.col(v).cast("long") for v in values]).alias("at"),
            F.array_repeat(F.lit(0).cast("long"), len(values)).alias("low"),
            F.array_repeat(F.lit(None).cast("long"), len(values)).alias("high"),
            "n",
        )
    )
    cells, cells_path = stored(counted, "cells")
    while True:
        steps = cells.select("low", "n", F.posexplode("at").alias("place", "limit")).groupBy("low", "place", "limit").agg(F.sum("n").alias("n"))
        column = Window.partitionBy("low", "place")
        up_to = column.orderBy("limit").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        sides = steps.select("low", "place", "limit", F.least(F.sum("n").over(up_to), F.sum("n").over(column) - F.sum("n").over(up_to)).alias("smaller"))
        best = F.min(F.struct((-F.col("smaller")).alias("order"), "place", "limit"))
        cuts, cuts_path = stored(sides.where(F.col("smaller") >= k).groupBy("low").agg(best.alias("cut")), "cuts")
        uncut = cells.join(cuts, "low", "left_anti").groupBy("low", "high").agg(F.sum("n").alias("n"))
        uncut.where(F.col("n") >= k).write.mode("append").parquet(whole)
        place, limit = F.col("cut.place"), F.col("cut.limit")
        upper = F.get("at", place) > limit
        halves = cells.join(cuts, "low").select(
            "at",
            F.when(upper, _replaced("low", place, limit + 1)).otherwise(F.col("low")).alias("low"),
            F.when(upper, F.col("high")).otherwise(_replaced("high", place, limit)).alias("high"),
            "n",
        )
        last = not cuts.take(1)
        old_path = cells_path
        if not last:
            cells, cells_path = stored(halves, "cells")
        remove_own_path(spark, old_path)
        remove_own_path(spark, cuts_path)
        if last:
            break
    bounds = [F.get(side, F.lit(i)).alias(f"{v}_{end}") for i, v in enumerate(values) for side, end in (("low", "from"), ("high", "to"))]
    return spark.read.schema("low ARRAY<BIGINT>, high ARRAY<BIGINT>, n BIGINT").parquet(whole).select(*bounds, F.col("n").alias("size"))


def anonymous_caller_groups(messages: DataFrame, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """How callers differ in calls, called numbers and active days of the "90" period, ``k`` callers a row at least."""
    callers = period_calls(messages, as_of, 3).groupBy("aNumber").agg(
        F.count(F.lit(1)).alias("calls"), F.count_distinct("bNumber").alias("contacts"), F.count_distinct("date_").alias("days")
    )
    return anonymous_groups(callers, ["calls", "contacts", "days"], k).withColumnRenamed("size", "callers")
