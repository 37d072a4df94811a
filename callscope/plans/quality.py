"""Data-quality jobs over the message, line and manifest tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.operators import quality
from callscope.plans.reports import messages_table
from callscope.sources.tables import read_lines, read_manifest


def ingest_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of rows, missing fields, exact repeats and day mismatches."""
    return quality.ingest_quality_counts(messages_table(spark, tables_dir))


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages occurring more than once, with copies and files."""
    return quality.duplicate_messages(messages_table(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str, min_lag: int = 2) -> DataFrame:
    """Rows that reached a file dated ``min_lag`` or more days after their day."""
    return quality.late_arrivals(messages_table(spark, tables_dir), min_lag)


def caller_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integers reached from several written forms of a calling number."""
    return quality.caller_key_collisions(messages_table(spark, tables_dir))


def export_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: rows received against the manifest, with a status."""
    return quality.export_file_audit(messages_table(spark, tables_dir), read_lines(spark, tables_dir), read_manifest(spark, tables_dir))


def switch_gap_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per switch, the export days between its first and last file with no file received."""
    return quality.switch_gap_days(messages_table(spark, tables_dir), read_lines(spark, tables_dir), read_manifest(spark, tables_dir))


# DuckDB statements over the tables registered as views under their own
# names, stating what the jobs above return.
_EXPORT_COLS = ("date_, dateTime, wrt, stid, dtid, part, component, aNumber, a1, a2, a3, a4, a5, "
                "bNumber, a6, a7, a8, a9")
_FILE_DATE = "CAST(strptime(regexp_extract(export_file, '^[^_]*_([0-9]{8})', 1), '%Y%m%d') AS DATE)"

INGEST_QUALITY_COUNTS_SQL = """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE aNumber IS NULL) AS null_caller_rows,
       count(*) FILTER (WHERE date_ IS NULL) AS null_date_rows,
       count(*) FILTER (WHERE component IS NULL) AS null_component_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM signal_messages)) AS repeated_rows,
       count(*) FILTER (WHERE date_ IS NOT NULL AND dateTime IS NOT NULL
                          AND date_ <> CAST(dateTime AT TIME ZONE 'UTC' AS DATE)) AS date_mismatch_rows
FROM signal_messages
"""

DUPLICATE_MESSAGES_SQL = f"""
SELECT {_EXPORT_COLS}, count(*) AS copies, count(DISTINCT export_file) AS files
FROM signal_messages GROUP BY {_EXPORT_COLS} HAVING count(*) >= 2
"""

LATE_ARRIVALS_SQL = f"""
SELECT export_file, date_, stid, aNumber, component, lag_days FROM (
  SELECT *, CAST(datediff('day', date_, {_FILE_DATE}) AS INTEGER) AS lag_days
  FROM signal_messages WHERE date_ IS NOT NULL)
WHERE lag_days >= 2
"""

CALLER_KEY_COLLISIONS_SQL = r"""
WITH s AS (SELECT aNumber, count(*) AS n, regexp_replace(aNumber, '^\s+|\s+$', '', 'g') AS t
           FROM signal_messages WHERE aNumber IS NOT NULL GROUP BY aNumber),
v AS (SELECT TRY_CAST(t AS BIGINT) AS abonent, n FROM s WHERE regexp_matches(t, '^[+-]?[0-9]+$'))
SELECT abonent, count(*) AS variants, CAST(sum(n) AS BIGINT) AS messages
FROM v WHERE abonent IS NOT NULL GROUP BY abonent HAVING count(*) >= 2
"""

EXPORT_FILE_AUDIT_SQL = """
WITH r AS (SELECT file_name, CAST(sum(n) AS BIGINT) AS received_rows FROM (
             SELECT export_file AS file_name, count(*) AS n FROM signal_messages GROUP BY 1
             UNION ALL SELECT file_name, count(*) AS n FROM export_lines GROUP BY 1) GROUP BY 1),
m AS (SELECT file_name, count(DISTINCT delivered_at) AS deliveries, max(delivered_at) AS latest
      FROM export_files GROUP BY 1),
d AS (SELECT f.file_name, max(f.declared_lines) AS declared_lines
      FROM export_files AS f JOIN m ON f.file_name = m.file_name AND f.delivered_at = m.latest GROUP BY 1),
a AS (SELECT coalesce(r.file_name, m.file_name) AS file_name, coalesce(r.received_rows, 0) AS received_rows,
             coalesce(m.deliveries, 0) AS deliveries, d.declared_lines
      FROM r FULL OUTER JOIN m ON r.file_name = m.file_name LEFT JOIN d ON d.file_name = m.file_name)
SELECT file_name, received_rows, deliveries, declared_lines,
       CASE WHEN deliveries = 0 THEN 'unlisted' WHEN received_rows = 0 THEN 'missing'
            WHEN declared_lines IS NULL THEN 'unknown' WHEN received_rows < declared_lines THEN 'short'
            WHEN received_rows > declared_lines THEN 'over' ELSE 'complete' END AS status
FROM a
"""

SWITCH_GAP_DAYS_SQL = """
WITH names AS (SELECT DISTINCT f FROM (SELECT export_file AS f FROM signal_messages
                                       UNION ALL SELECT file_name AS f FROM export_lines)),
got AS (SELECT DISTINCT CAST(regexp_extract(f, '^sw([0-9]+)_', 1) AS BIGINT) AS switch_id,
               CAST(strptime(regexp_extract(f, '^[^_]*_([0-9]{8})', 1), '%Y%m%d') AS DATE) AS day FROM names),
span AS (SELECT switch_id, min(day) AS lo, max(day) AS hi FROM got GROUP BY 1),
days AS (SELECT switch_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
listed AS (SELECT DISTINCT switch_id, export_date AS day FROM export_files)
SELECT d.switch_id, d.day, (l.switch_id IS NOT NULL) AS listed
FROM days AS d
LEFT JOIN got AS g ON g.switch_id = d.switch_id AND g.day = d.day
LEFT JOIN listed AS l ON l.switch_id = d.switch_id AND l.day = d.day
WHERE g.switch_id IS NULL
"""

MISSING_FILE_ALERTS_SQL = """
WITH listed AS (SELECT file_name, min(delivered_at) AS delivered_at,
                       CAST(strptime(regexp_extract(file_name, '^[^_]*_([0-9]{8})', 1), '%Y%m%d') AS DATE) + INTERVAL 2 DAY AS due_at
                FROM export_files GROUP BY file_name),
here AS (SELECT export_file AS file_name FROM signal_messages UNION SELECT file_name FROM export_lines)
SELECT file_name, due_at, CASE WHEN file_name IN (FROM here) THEN delivered_at END AS arrived_at
FROM listed WHERE arrived_at IS NULL OR arrived_at > due_at
"""
