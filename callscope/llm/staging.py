"""Intermediate tables in the shared checkpoint folder, and the word rule all operators share."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.session import scratch_path

# A word is a run of characters other than the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read again.

    Cuts the lineage: executors lost later cost a reread, not a recomputation,
    and Spark plans what follows with the table's real size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keeps_underscored(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``operator`` name its own columns with a leading underscore, whatever columns its input has.

    Such columns of the input get other names for the time of the call.
    """

    @wraps(operator)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        own = {c: f"input {i} {c}" for i, c in enumerate(docs.columns) if c.startswith("_")}
        named = lambda value: own.get(value, value) if isinstance(value, str) else value
        result = operator(docs.withColumnsRenamed(own), *map(named, args), **{k: named(v) for k, v in options.items()})
        return result.withColumnsRenamed({new: old for old, new in own.items()})

    return run


def word_count(text: Column) -> Column:
    """Number of words of ``text``; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())
