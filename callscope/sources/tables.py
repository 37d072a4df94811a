"""The stored tables: messages, raw export lines and the delivery manifest.

Each is a Parquet table below a folder.  Readers return lazy DataFrames, so
the columns a job selects and the filters it applies reach the Parquet scan
(``ReadSchema`` and ``PushedFilters`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGES = "signal_messages"
LINES = "export_lines"
MANIFEST = "export_files"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` below ``tables_dir`` (local path or URI)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signalling messages: the 18 export columns plus ``export_file``."""
    return spark.read.parquet(table_path(tables_dir, MESSAGES))


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export lines: ``line_id, file_name, line_no, line``."""
    return spark.read.parquet(table_path(tables_dir, LINES))


def read_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery manifest: ``file_name, switch_id, export_date, delivered_at, declared_lines``."""
    return spark.read.parquet(table_path(tables_dir, MANIFEST))
