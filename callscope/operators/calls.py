"""Calls and the people behind them: one row per real call, and callers who changed their number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.calls import is_call
from callscope.functions.lines import file_date, parse_integer_text
from callscope.functions.periods import DEFAULT_AS_OF, boundary
from callscope.operators.activity import lapsed_callers, new_callers
from callscope.operators.filters import calls_contains, period_calls
from callscope.operators.quality import row_digest
from callscope.schema import EXPORT_COLUMNS
from callscope.session import scratch_path

CALL_COLUMNS = ["date_", "dateTime", "stid", "component"]


def distinct_calls(messages: DataFrame) -> DataFrame:
    """Every call start once, with its first file and its number of copies.

    Rows that are equal in all 18 export columns are one call.  The columns
    that aren't returned, a dump of up to some kilobytes among them, take part
    as a 128-bit digest, so that the one shuffle doesn't carry them.  Returns
    ``date_, dateTime, stid, component, aNumber, bNumber, export_file, copies``.
    """
    shown = [*CALL_COLUMNS, "aNumber", "bNumber"]
    written = F.coalesce(file_date("export_file"), F.lit("9999-12-31").cast("date"))
    return (
        calls_contains(messages)
        .groupBy(*shown, *row_digest([c for c in EXPORT_COLUMNS if c not in shown]))
        .agg(F.min(F.struct(written, "export_file")).getField("export_file").alias("export_file"), F.count(F.lit(1)).alias("copies"))
        .select(*shown, "export_file", "copies")
    )


def is_number_or_missing(number: str) -> Column:
    """True for NULL, an empty text and a 64-bit integer with optional sign and surrounding white space."""
    return F.col(number).isNull() | (F.col(number) == "") | parse_integer_text(F.col(number)).isNotNull()


def clean_calls(calls: DataFrame) -> DataFrame:
    """The :func:`distinct_calls` whose numbers are sound, as integers ``caller`` and ``called``."""
    as_integer = lambda c, name: F.when(F.col(c) != "", parse_integer_text(F.col(c))).alias(name)
    return calls.where(is_number_or_missing("aNumber") & is_number_or_missing("bNumber")).select(
        *CALL_COLUMNS, as_integer("aNumber", "caller"), as_integer("bNumber", "called"), "export_file", "copies"
    )


def odd_calls(calls: DataFrame) -> DataFrame:
    """The :func:`distinct_calls` with a number that isn't one, such as ``unknown``; all columns unchanged."""
    return calls.where(~(is_number_or_missing("aNumber") & is_number_or_missing("bNumber")))


def number_change_matches(messages: DataFrame, as_of=DEFAULT_AS_OF, service_size: int = 100) -> DataFrame:
    """For each new caller the silent caller whose called numbers are most like its own.

    Compared are the numbers both called in the three report months, without
    service numbers, which more than ``service_size`` callers call.  So a
    number brings together at most that many callers, and the join on called
    numbers stays in proportion to the calls.  Returns ``new_number,
    old_number, shared_contacts, similarity`` for new callers with a match.
    """
    spark = messages.sparkSession
    stored = scratch_path(spark, "contacts")
    contacts = period_calls(messages, as_of, 3).where("bNumber IS NOT NULL").select("aNumber", "bNumber").distinct()
    services = contacts.groupBy("bNumber").count().where(F.col("count") > service_size)
    roles = new_callers(messages, as_of).select("aNumber", F.lit(True).alias("is_new")).unionByName(
        lapsed_callers(messages, as_of).select("aNumber", F.lit(False).alias("is_new"))
    )
    contacts.join(services, "bNumber", "left_anti").join(roles, "aNumber").write.parquet(stored)
    held = spark.read.schema("aNumber STRING, bNumber STRING, is_new BOOLEAN").parquet(stored)
    sized = held.join(held.groupBy("aNumber").agg(F.count(F.lit(1)).alias("contacts")), "aNumber")

    def side(name: str) -> DataFrame:
        return sized.where("is_new" if name == "new" else "NOT is_new").select(
            "bNumber", F.col("aNumber").alias(f"{name}_number"), F.col("contacts").alias(f"{name}_contacts")
        )

    pair = ["new_number", "old_number", "new_contacts", "old_contacts"]
    shared = side("new").join(side("old"), "bNumber").groupBy(*pair).agg(F.count(F.lit(1)).alias("shared_contacts"))
    similarity = F.col("shared_contacts") / (F.col("new_contacts") + F.col("old_contacts") - F.col("shared_contacts"))
    best = F.min(F.struct((-similarity).alias("distance"), (-F.col("shared_contacts")).alias("missing"), "old_number"))
    return shared.groupBy("new_number").agg(best.alias("_best")).select(
        "new_number", "_best.old_number", (-F.col("_best.missing")).alias("shared_contacts"), (-F.col("_best.distance")).alias("similarity")
    )


def numbers_free_for_reuse(messages: DataFrame, as_of=DEFAULT_AS_OF, months: int = 3) -> DataFrame:
    """Numbers whose own messages all lie ``months`` months or more before ``as_of``, and whether they are still called.

    All spellings of a number are one integer.  Each message counts for its
    caller and for the number called, in one aggregation.  Returns ``number,
    last_active, recent_calls, free``; a number may go to a new customer
    (``free``) if nobody has called it since.
    """
    recent = F.coalesce(F.col("date_") > F.lit(boundary(as_of, months)), F.lit(False))
    own = F.struct(parse_integer_text(F.col("aNumber")).alias("number"), F.lit(True).alias("own"))
    other = F.struct(parse_integer_text(F.col("bNumber")).alias("number"), F.lit(False).alias("own"))
    return (
        messages.select("date_", recent.alias("recent"), is_call().alias("call"), F.inline(F.array(own, other)))
        .where("number IS NOT NULL AND (own OR (recent AND call))")
        .groupBy("number")
        .agg(
            F.max(F.when(F.col("own"), F.col("date_"))).alias("last_active"),
            F.count_if(~F.col("own")).alias("recent_calls"),
            F.bool_or("own").alias("owned"),
            F.bool_or(F.col("own") & F.col("recent")).alias("active"),
        )
        .where("owned AND NOT active")
        .select("number", "last_active", "recent_calls", (F.col("recent_calls") == 0).alias("free"))
    )
