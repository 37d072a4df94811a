"""The caller activity report kept current while export files arrive.

Each micro-batch stores the call counts that its files add per caller, in a
folder of its own; reading the table sums them up.  A file that arrives again,
under its old path or a new one, is not counted twice, and a batch that is
replayed after a crash replaces only what it wrote itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callscope.functions.calls import is_call
from callscope.functions.periods import DEFAULT_AS_OF, REPORT_PERIODS, boundary, in_period
from callscope.schema import MESSAGE_SCHEMA
from callscope.session import ensure_utc
from callscope.streaming.tables import add_batch, arriving, prepare_streaming, read_batches, rows_of_new_files

# Columns that tell the contents of one message file from another's.
MESSAGE_CONTENT = ["date_", "dateTime", "stid", "component", "aNumber", "bNumber"]
_COUNTS_DDL = "aNumber STRING, n30 BIGINT, n60 BIGINT, n90 BIGINT"


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("aNumber").agg(*[F.sum(n).alias(n) for n in ("n30", "n60", "n90")])


def start_caller_activity_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    table_path: str,
    as_of=DEFAULT_AS_OF,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the query; ``available_now`` processes what is there and stops.

    ``table_path`` belongs to ``checkpoint_dir``: start both anew together.
    """
    ensure_utc(spark)
    prepare_streaming(spark)
    hi = boundary(as_of, 1)
    periods = [F.count_if(is_call() & in_period("date_", boundary(as_of, k), hi)).alias(f"n{name}")
               for name, k in REPORT_PERIODS.items()]

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = rows_of_new_files(batch, batch_id, f"{table_path}/files", "export_file", MESSAGE_CONTENT)
        counts = fresh.where(F.col("aNumber").isNotNull()).groupBy("aNumber").agg(*periods)
        add_batch(counts, f"{table_path}/counts", batch_id, _COUNTS_DDL, _summed)

    messages = arriving(spark, MESSAGE_SCHEMA, source_dir, max_files_per_trigger)
    writer = messages.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_caller_activity_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The maintained report in the report's columns (zero counts shown as NULL)."""
    t = _summed(read_batches(spark, f"{table_path}/counts", _COUNTS_DDL))
    return t.select(
        "aNumber",
        F.nullif("n30", F.lit(0)).alias("outgoing_calls_30"),
        F.nullif("n30", F.lit(0)).alias("outgoing_calls_30_upd"),
        F.nullif("n60", F.lit(0)).alias("outgoing_calls_60_upd"),
        F.nullif("n90", F.lit(0)).alias("outgoing_calls_90_upd"),
    )
