"""Join a large table to one row for each of its keys, however many rows share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys looked up by a broadcast are those with more than this share of all rows: fewer than 1000.
FREQUENT = 0.001


def lookup(rows: DataFrame, values: DataFrame, key: str, uses: str) -> DataFrame:
    """``rows`` with the other columns of the row of ``values`` that has their ``key``; NULL is a key like any other.

    ``values`` has every key of ``rows`` once, and in ``uses`` how many rows
    have it.  The few most frequent keys are broadcast, so that their rows stay
    where they are; only the others are shuffled.  Both tables are read twice
    and should be stored.
    """
    total = values.agg(F.sum(uses)).first()[0] or 0
    named = values.withColumnRenamed(key, "lookup key").drop(uses)
    same = rows[key].eqNullSafe(F.col("lookup key"))
    frequent = F.broadcast(named.where(values[uses] > total * FREQUENT))
    found = rows.join(frequent, same)
    return found.union(rows.join(frequent, same, "left_anti").join(named, same)).drop("lookup key")
