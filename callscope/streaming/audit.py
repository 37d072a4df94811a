"""The export file audit kept current while manifest rows and file contents arrive.

Manifest rows, message files and line files are three streams, unioned into one
so that a single query maintains the table.  Each micro-batch stores, per file
and kind, the rows it received and, per delivery time, the largest declared line
count, in a folder of its own; reading the table sums them up and judges each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callscope.operators.quality import audit_status
from callscope.schema import LINE_SCHEMA, MANIFEST_SCHEMA, MESSAGE_SCHEMA
from callscope.session import ensure_utc
from callscope.streaming.activity import MESSAGE_CONTENT
from callscope.streaming.tables import add_batch, arriving, prepare_streaming, read_batches, rows_of_new_files

PARTS_DDL = "file_name STRING, kind STRING, delivered_at TIMESTAMP, n BIGINT, declared BIGINT"


def _summed(parts: DataFrame) -> DataFrame:
    return parts.groupBy("file_name", "kind", "delivered_at").agg(F.sum("n").alias("n"), F.max("declared").alias("declared"))


def audit_from_parts(parts: DataFrame) -> DataFrame:
    """Audit rows from per-file parts."""
    is_listing = F.col("kind") == "manifest"
    return parts.groupBy("file_name").agg(
        F.coalesce(F.sum(F.when(~is_listing, F.col("n"))), F.lit(0)).cast("bigint").alias("received_rows"),
        F.count_if(is_listing).alias("deliveries"),
        F.max(F.when(is_listing, F.struct("delivered_at", "declared"))).getField("declared").alias("declared_lines"),
    ).select(
        "file_name", "received_rows", "deliveries", "declared_lines",
        audit_status(F.col("received_rows"), F.col("deliveries"), F.col("declared_lines")).alias("status"),
    )


def start_file_audit_stream(
    spark: SparkSession,
    messages_dir: str,
    lines_dir: str,
    manifest_dir: str,
    checkpoint_dir: str,
    table_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the query; ``table_path`` belongs to ``checkpoint_dir``: start both anew together."""
    ensure_utc(spark)
    prepare_streaming(spark)

    def rows(schema, folder: str, kind: str, name: str, content: list[str]) -> DataFrame:
        listed = kind == "manifest"
        return arriving(spark, schema, folder, max_files_per_trigger).select(
            F.col(name).alias("file_name"),
            F.lit(kind).alias("kind"),
            (F.col("delivered_at") if listed else F.lit(None).cast("timestamp")).alias("delivered_at"),
            (F.col("declared_lines") if listed else F.lit(None).cast("bigint")).alias("declared_lines"),
            F.xxhash64(*content).alias("content"),
            "_path",
        )

    arrived = (
        rows(MESSAGE_SCHEMA, messages_dir, "messages", "export_file", MESSAGE_CONTENT)
        .unionByName(rows(LINE_SCHEMA, lines_dir, "lines", "file_name", ["line_no", "line"]))
        .unionByName(rows(MANIFEST_SCHEMA, manifest_dir, "manifest", "file_name", ["delivered_at", "declared_lines"]))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = rows_of_new_files(batch, batch_id, f"{table_path}/files", "file_name", ["kind", "content"])
        parts = fresh.groupBy("file_name", "kind", "delivered_at").agg(
            F.count(F.lit(1)).alias("n"), F.max("declared_lines").alias("declared")
        )
        add_batch(parts, f"{table_path}/parts", batch_id, PARTS_DDL, _summed)

    writer = arrived.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_file_audit_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The maintained audit: ``file_name, received_rows, deliveries, declared_lines, status``."""
    return audit_from_parts(_summed(read_batches(spark, f"{table_path}/parts", PARTS_DDL)))
