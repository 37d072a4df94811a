"""Continuous typed ingest of raw export files, with a quarantine for bad lines.

Each arriving line file is parsed with the typed-record parse; parseable
lines go to the typed table and the rest, unchanged, to the quarantine.
Every micro-batch stores its lines and a list of the files it carried, and
readers take each file from the latest batch that brought it.  So a replayed
batch or a file offered again replaces its earlier rows in both tables: each
line id ends up exactly once in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callscope.operators.records import parsed_lines
from callscope.schema import LINE_SCHEMA
from callscope.session import ensure_utc
from callscope.streaming.tables import ANY_AGE, overwrite_batch, prepare_streaming, start_with_partitions, table_exists

# Each batch deals its files over this many folders, however many files it brings.
FOLDERS = 64

TYPED_DDL = "line_id BIGINT, date DATE, dateTime TIMESTAMP, component STRING, abonentA BIGINT, abonentB BIGINT, file_name STRING"
QUARANTINE_DDL = "line_id BIGINT, line_no INT, line STRING, file_name STRING"


def line_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving line files (Parquet: ``line_id, file_name, line_no, line``) as a stream."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _store(lines: DataFrame, files: DataFrame, path: str, batch_id: int) -> None:
    """Store a batch's lines, then the list of its files, which makes them count."""
    overwrite_batch(lines, f"{path}/lines", batch_id, above=["folder"])
    overwrite_batch(files, f"{path}/files", batch_id, above=["folder"])


def _latest(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The lines of each file as the latest batch with that file stored them."""
    if not table_exists(spark, f"{path}/files"):
        return spark.createDataFrame([], ddl)
    files = spark.read.schema("file_name STRING, batch_id BIGINT").parquet(f"{path}/files")
    latest = files.groupBy("file_name").agg(F.max("batch_id").alias("batch_id"))
    return spark.read.schema(f"{ddl}, batch_id BIGINT").parquet(f"{path}/lines").join(latest, ["file_name", "batch_id"], "left_semi")


def start_typed_ingest_stream(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    typed_path: str,
    quarantine_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the query writing ``typed_path`` and ``quarantine_path``.

    Both belong to ``checkpoint_dir``: start all three anew together.
    """
    ensure_utc(spark)
    prepare_streaming(spark)
    lines = line_stream(spark, source_dir, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        # A file offered twice within one batch must not yield a line twice.
        unique = batch.dropDuplicates(["line_id"])
        parsed = parsed_lines(unique, ["line_id", "file_name", "line_no", "line"])
        # Together again by folder, so that each folder gets one part and not one for each task.
        parsed = parsed.withColumn("folder", F.pmod(F.xxhash64("file_name"), F.lit(FOLDERS)))
        parsed = parsed.hint("rebalance", "folder").persist()
        try:
            good = parsed.where(F.col("parse_ok")).select(
                "line_id", "date", "dateTime", "component", "abonentA", "abonentB", "file_name", "folder"
            )
            bad = parsed.where(~F.col("parse_ok")).select("line_id", "line_no", "line", "file_name", "folder")
            files = parsed.select("file_name", "folder").distinct()
            _store(good, files, typed_path, batch_id)
            _store(bad, files, quarantine_path, batch_id)
        finally:
            parsed.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return start_with_partitions(spark, writer, state_partitions)


def read_typed_table(spark: SparkSession, typed_path: str) -> DataFrame:
    """The typed records: ``line_id, date, dateTime, component, abonentA, abonentB``."""
    cols = ["line_id", "date", "dateTime", "component", "abonentA", "abonentB"]
    return _latest(spark, typed_path, TYPED_DDL).select(*cols)


def read_quarantine_table(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """The set-aside lines: ``line_id, file_name, line_no, line``."""
    cols = ["line_id", "file_name", "line_no", "line"]
    return _latest(spark, quarantine_path, QUARANTINE_DDL).select(*cols)
