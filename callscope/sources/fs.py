"""File-system checks through Hadoop's FileSystem API (local paths, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly below ``path``; none if it does not exist."""
    fs, hpath = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete ``path`` recursively; only for paths the calling job created in the same run."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def move_new_path(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``; fails if ``target`` exists."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    no_options = gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    fs, hpath = _fs(spark, source)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(hpath), fs.makeQualified(jvm.org.apache.hadoop.fs.Path(target)), no_options)
