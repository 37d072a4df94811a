"""Idempotent table maintenance used by the streaming sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.session import checkpoint_root
from callscope.sources.fs import child_names, path_exists

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Files are taken however old their modification time is: restored or copied
# exports keep their times, and Spark skips files a week older than the newest.
ANY_AGE = "36500d"

# Every so many batches a result table gets a batch folder with the sums so far,
# so that a reader never has more than this number of folders to combine.
SUM_EVERY = 50

PARTS_DDL = "name STRING, path STRING, rows BIGINT, total BIGINT, mix BIGINT"
FILES_DDL = "name STRING, rows BIGINT, total BIGINT, mix BIGINT, path STRING, taken_in BIGINT"


def prepare_streaming(spark: SparkSession) -> None:
    """Session settings for the streaming jobs.

    Keyed state lives in RocksDB (off the JVM heap, spilled to local disk and
    snapshotted to the checkpoint), so millions of callers fit; the shared
    checkpoint folder must be set for the materialized merges.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    checkpoint_root(spark)


def start_with_partitions(spark: SparkSession, writer, state_partitions: int | None):
    """Start ``writer``; with ``state_partitions`` the query's keyed state gets that many partitions.

    A stateful query fixes its number of state partitions at its first start
    (it is recorded in the checkpoint), from ``spark.sql.shuffle.partitions``;
    size it to the cluster, not to the batch.  The session setting is
    restored once the query has started.
    """
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists at ``path``."""
    return path_exists(spark, path)


def overwrite_batch(df: DataFrame, path: str, batch_id: int, above: list[str] | None = None) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>``, replacing what an earlier attempt wrote.

    With ``above``, these columns' folders come first and each holds its batches.
    """
    cols = [*(above or []), "batch_id"]
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def arriving(spark: SparkSession, schema, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream, with the file's path as ``_path``."""
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).select("*", F.col("_metadata.file_path").alias("_path"))


def rows_of_new_files(batch: DataFrame, batch_id: int, files_path: str, name: str, content: list[str]) -> DataFrame:
    """The rows of ``batch`` without those of export files that were taken before under another path.

    A file is known by its ``name`` column, its row count and two sums over the
    hashes of its ``content`` columns, so the parts of an export file that was
    written in several pieces all count, and a copy of one doesn't.  What each
    batch took is kept at ``files_path``; only earlier batches are looked up,
    so a replayed batch takes the same files again.  The rows are matched with
    a list of files only if some of them are copies, and then with the copies.
    """
    spark = batch.sparkSession
    value = F.xxhash64(*content, *[F.col(c).isNull() for c in content])
    known = ["name", "rows", "total", "mix"]
    parts = batch.groupBy(F.col(name).alias("name"), F.col("_path").alias("path")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.shiftright(value, 32)).alias("total"), F.bit_xor(value).alias("mix")
    )
    overwrite_batch(parts, f"{files_path}/parts", batch_id)
    parts = _read_folders(spark, f"{files_path}/parts", PARTS_DDL, [batch_id])
    arrived = parts.groupBy(*known).agg(F.min("path").alias("path"))
    earlier = read_batches(spark, files_path, FILES_DDL, before=batch_id).alias("e")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"e.{c}")) for c in known]
    arrived = arrived.alias("a").join(earlier, same, "left_anti").withColumn("taken_in", F.lit(batch_id).cast("long"))
    add_batch(arrived, files_path, batch_id, FILES_DDL, lambda files: files)
    taken = _read_folders(spark, files_path, FILES_DDL, [batch_id]).where(F.col("taken_in") == batch_id).alias("t")
    is_taken = F.col("p.name").eqNullSafe(F.col("t.name")) & (F.col("p.path") == F.col("t.path"))
    copies = parts.alias("p").join(taken, is_taken, "left_anti").select(F.col("name").alias("_name"), F.col("path").alias("_copy"))
    if copies.isEmpty():
        return batch
    return batch.join(copies, F.col(name).eqNullSafe(F.col("_name")) & (F.col("_path") == F.col("_copy")), "left_anti")


def _read_folders(spark: SparkSession, path: str, ddl: str, batch_ids: list[int]) -> DataFrame:
    """Rows of these batches; the folders of others are not even listed."""
    folders = [f"{path}/batch_id={i}" for i in batch_ids]
    folders = [folder for folder in folders if path_exists(spark, folder)]
    return spark.read.schema(ddl).parquet(*folders) if folders else spark.createDataFrame([], ddl)


def read_batches(spark: SparkSession, path: str, ddl: str, before: int | None = None) -> DataFrame:
    """Rows at ``path`` that together make up the table: the last stored sums and all later batches."""
    stored = [int(name.removeprefix("batch_id=")) for name in child_names(spark, path) if name.startswith("batch_id=")]
    stored = sorted(i for i in stored if before is None or i < before)
    summed = max((i for i in stored if i % SUM_EVERY == 0), default=0)
    return _read_folders(spark, path, ddl, [i for i in stored if i >= summed])


def add_batch(part: DataFrame, path: str, batch_id: int, ddl: str, combine: Callable[[DataFrame], DataFrame]) -> None:
    """Store what one micro-batch adds to the table at ``path``; ``combine`` sums up rows of equal keys.

    A batch writes only its own folder and reads only earlier ones.  A job that
    dies while writing therefore loses nothing: the replayed batch writes its
    folder again.
    """
    if batch_id % SUM_EVERY == 0:
        part = combine(read_batches(part.sparkSession, path, ddl, before=batch_id).unionByName(part))
    overwrite_batch(part, path, batch_id)
