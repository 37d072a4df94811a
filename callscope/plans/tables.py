"""Jobs that maintain stored tables: the day-partitioned message table, the report history, daily caller sketches.

A load appends its rows under a new load id and then publishes, in one small
file, which keys (export files, as-of dates) that load now answers for.  Readers
take each key's rows from its latest published load, so they see the old rows or
the new ones and never a part of either, and a load that dies midway changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.periods import DEFAULT_AS_OF, to_date
from callscope.operators.activity import caller_activity_report
from callscope.operators.approx import daily_caller_sketches
from callscope.schema import MESSAGE_COLUMNS, MESSAGE_SCHEMA, REPORT_COLUMNS
from callscope.session import ensure_utc
from callscope.sources.fs import path_exists

MESSAGES_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MESSAGE_SCHEMA)
HISTORY_COLUMNS = ["as_of"] + REPORT_COLUMNS
HISTORY_DDL = "as_of DATE, aNumber STRING, outgoing_calls_30 BIGINT, outgoing_calls_30_upd BIGINT, " \
              "outgoing_calls_60_upd BIGINT, outgoing_calls_90_upd BIGINT"


def _store_load(rows: DataFrame, keys: DataFrame, path: str, partition: str) -> None:
    """Append ``rows`` and publish them as the current rows of all ``keys`` (one column)."""
    load = F.lit(uuid.uuid4().hex).alias("load_id")
    rows.select("*", load).write.mode("append").partitionBy(partition).parquet(f"{path}/rows")
    published = keys.distinct().select("*", load, F.current_timestamp().alias("published"))
    published.coalesce(1).write.mode("append").parquet(f"{path}/loads")


def _current_rows(spark: SparkSession, path: str, ddl: str, key: str, key_type: str) -> DataFrame:
    """The rows of each key's latest published load."""
    loads = spark.read.schema(f"{key} {key_type}, load_id STRING, published TIMESTAMP").parquet(f"{path}/loads")
    latest = loads.groupBy(F.col(key).alias("_key")).agg(F.max_by("load_id", F.struct("published", "load_id")).alias("_load"))
    rows = spark.read.schema(f"{ddl}, load_id STRING").parquet(f"{path}/rows")
    return rows.join(latest, (F.col("load_id") == F.col("_load")) & F.col(key).eqNullSafe(F.col("_key")), "left_semi")


def read_messages_by_day(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored message table, all 19 columns in export order.

    A filter on ``date_`` prunes whole day folders before any file is read.
    """
    return _current_rows(spark, table_path, MESSAGES_DDL, "export_file", "STRING").select(*MESSAGE_COLUMNS)


def load_messages_by_day(spark: SparkSession, batch: DataFrame, table_path: str, files: DataFrame | None = None) -> DataFrame:
    """Store a batch of messages in a table partitioned by ``date_``.

    Loading an export file again replaces all of its rows, also on days that
    the new delivery no longer has.  ``files`` (column ``export_file``) names
    the loaded files if some may have no rows.  Rows without a day go to the default
    (NULL) partition.  The rebalance hint clusters rows by day; adaptive
    execution splits large days over several tasks and merges small ones.
    Returns the table's contents after the load.
    """
    ensure_utc(spark)
    rows = batch.select(*MESSAGE_COLUMNS).hint("rebalance", "date_")
    _store_load(rows, batch.select("export_file") if files is None else files, table_path, "date_")
    return read_messages_by_day(spark, table_path)


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The report history table (empty when nothing was merged yet)."""
    if not path_exists(spark, f"{history_path}/loads"):
        return spark.createDataFrame([], HISTORY_DDL)
    return _current_rows(spark, history_path, HISTORY_DDL, "as_of", "DATE").select(*HISTORY_COLUMNS)


def merge_report_history(spark: SparkSession, messages: DataFrame, history_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Replace the ``as_of`` slice of the history with a freshly computed caller report.

    Callers gone from the new report vanish from the slice, even all of them;
    other slices are untouched and a rerun gives the same history.  Returns the
    whole history after the merge.
    """
    ensure_utc(spark)
    day = to_date(as_of)
    report = caller_activity_report(messages, day).select(F.lit(day).alias("as_of"), *REPORT_COLUMNS)
    _store_load(report, spark.range(1).select(F.lit(day).alias("as_of")), history_path, "as_of")
    return read_history(spark, history_path)


# DuckDB statements over the tables registered as views under their own
# names: a fresh day table holds exactly the input rows, and one merge into an
# empty history holds exactly that as-of date's report.
MESSAGES_BY_DAY_TABLE_SQL = "SELECT * FROM signal_messages"
REPORT_HISTORY_MERGE_SQL = """
SELECT DATE '2024-05-31' AS as_of, aNumber,
       nullif(count(*) FILTER (WHERE contains(component, 'InitialDP') AND date_ > DATE '2024-03-31' AND date_ <= DATE '2024-04-30'), 0) AS outgoing_calls_30,
       nullif(count(*) FILTER (WHERE contains(component, 'InitialDP') AND date_ > DATE '2024-03-31' AND date_ <= DATE '2024-04-30'), 0) AS outgoing_calls_30_upd,
       nullif(count(*) FILTER (WHERE contains(component, 'InitialDP') AND date_ > DATE '2024-02-29' AND date_ <= DATE '2024-04-30'), 0) AS outgoing_calls_60_upd,
       nullif(count(*) FILTER (WHERE contains(component, 'InitialDP') AND date_ > DATE '2024-01-31' AND date_ <= DATE '2024-04-30'), 0) AS outgoing_calls_90_upd
FROM signal_messages WHERE aNumber IS NOT NULL GROUP BY aNumber
"""


SKETCH_DDL = "sketch BINARY, day DATE"


def read_daily_sketches(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored caller sketches, one per day: ``day, sketch``."""
    stored = spark.read.schema(SKETCH_DDL).parquet(table_path)
    return stored.groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch"))


def merge_daily_caller_sketches(spark: SparkSession, batch: DataFrame, table_path: str) -> DataFrame:
    """Add a batch of messages to a table of caller sketches per day.

    Each load appends one sketch for each day it touches, and readers unite
    them.  A sketch is a set summary, so loading the same batch twice changes
    no estimate, and late rows for an old day simply join that day.  Daily
    distinct-caller estimates over all history then cost one read of this
    small table.  Returns ``day, callers`` over the whole table.
    """
    ensure_utc(spark)
    daily_caller_sketches(batch).select("sketch", "day").coalesce(1).write.mode("append").parquet(table_path)
    return read_daily_sketches(spark, table_path).select(
        "day", F.hll_sketch_estimate("sketch").cast("bigint").alias("callers")
    )
