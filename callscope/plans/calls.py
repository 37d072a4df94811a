"""Jobs that hand calls on: the table of real calls, changed numbers, and a copy for outside analysts."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.periods import DEFAULT_AS_OF
from callscope.functions.pseudonyms import pseudonym, pseudonym_key
from callscope.operators import anonymity, calls
from callscope.plans.reports import messages_table


def clean_call_table(spark: SparkSession, tables_dir: str, calls_path: str, odd_path: str) -> DataFrame:
    """Write every real call once to ``calls_path``, and calls with an unusable number to ``odd_path``.

    Both paths must be new.  Returns the table of calls.
    """
    found = calls.distinct_calls(messages_table(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        calls.odd_calls(found).write.parquet(odd_path)
        calls.clean_calls(found).write.parquet(calls_path)
    finally:
        found.unpersist()
    return spark.read.parquet(calls_path)


def number_change_matches(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """New callers who call the same numbers as a caller who fell silent."""
    return calls.number_change_matches(messages_table(spark, tables_dir), as_of)


def numbers_free_for_reuse(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Numbers that customers have given up, and whether anybody still calls them."""
    return calls.numbers_free_for_reuse(messages_table(spark, tables_dir), as_of)


def anonymous_caller_groups(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """How callers differ in their use, in groups of at least ``k`` callers, for publication."""
    return anonymity.anonymous_caller_groups(messages_table(spark, tables_dir), as_of, k)


def pseudonymised_export(spark: SparkSession, tables_dir: str, copy_path: str, key_path: str) -> DataFrame:
    """Write a copy of all messages with pseudonyms for numbers to ``copy_path``, which must be new.

    Pseudonyms depend on the key at ``key_path``: keep it away from the copy's
    readers, and name it again for later copies to give numbers the same
    pseudonyms.  ``wrt`` is left out, since it can hold a dump of the raw message.
    """
    key = pseudonym_key(spark, key_path)
    hidden = {"aNumber": "caller", "bNumber": "called"}
    messages = messages_table(spark, tables_dir).drop("wrt")
    messages.select(
        *[pseudonym(c, key).alias(hidden[c]) if c in hidden else F.col(c) for c in messages.columns]
    ).write.parquet(copy_path)
    return spark.read.parquet(copy_path)


# DuckDB statements over the tables registered as views under their own
# names, stating what the jobs above return.
CLEAN_CALL_TABLE_SQL = r"""
WITH g AS (
  SELECT date_, dateTime, stid, component, aNumber, bNumber, count(*) AS copies,
         min({'d': regexp_extract(export_file, '^[^_]*_([0-9]{8})', 1), 'f': export_file}).f AS export_file
  FROM signal_messages WHERE contains(component, 'InitialDP')
  GROUP BY date_, dateTime, wrt, stid, dtid, part, component, aNumber, a1, a2, a3, a4, a5, bNumber, a6, a7, a8, a9),
t AS (SELECT *, regexp_replace(aNumber, '^\s+|\s+$', '', 'g') AS a, regexp_replace(bNumber, '^\s+|\s+$', '', 'g') AS b FROM g)
SELECT date_, dateTime, stid, component, TRY_CAST(a AS BIGINT) AS caller, TRY_CAST(b AS BIGINT) AS called, export_file, copies
FROM t
WHERE (coalesce(aNumber, '') = '' OR (regexp_full_match(a, '[+-]?[0-9]+') AND TRY_CAST(a AS BIGINT) IS NOT NULL))
  AND (coalesce(bNumber, '') = '' OR (regexp_full_match(b, '[+-]?[0-9]+') AND TRY_CAST(b AS BIGINT) IS NOT NULL))
"""

NUMBER_CHANGE_MATCHES_SQL = """
WITH calls AS (SELECT aNumber, bNumber, date_ FROM signal_messages
               WHERE aNumber IS NOT NULL AND date_ IS NOT NULL AND contains(component, 'InitialDP')),
recent AS (SELECT * FROM calls WHERE date_ > DATE '2024-01-31' AND date_ <= DATE '2024-04-30'),
newcomer AS (SELECT aNumber FROM calls GROUP BY 1
             HAVING min(date_) > DATE '2024-03-31' AND min(date_) <= DATE '2024-04-30'),
silent AS (SELECT aNumber FROM recent GROUP BY 1 HAVING max(date_) <= DATE '2024-03-31'),
every AS (SELECT DISTINCT aNumber, bNumber FROM recent WHERE bNumber IS NOT NULL),
contacts AS (SELECT * FROM every WHERE bNumber IN (SELECT bNumber FROM every GROUP BY 1 HAVING count(*) <= 100)),
sizes AS (SELECT aNumber, count(*) AS n FROM contacts GROUP BY 1),
pairs AS (SELECT x.aNumber AS new_number, y.aNumber AS old_number, count(*) AS shared_contacts
          FROM contacts AS x JOIN contacts AS y ON x.bNumber = y.bNumber
          WHERE x.aNumber IN (SELECT aNumber FROM newcomer) AND y.aNumber IN (SELECT aNumber FROM silent) GROUP BY 1, 2),
rated AS (SELECT p.*, p.shared_contacts::DOUBLE / (s.n + t.n - p.shared_contacts) AS similarity
          FROM pairs AS p JOIN sizes AS s ON s.aNumber = new_number JOIN sizes AS t ON t.aNumber = old_number)
SELECT new_number, old_number, shared_contacts, similarity FROM rated
QUALIFY row_number() OVER (PARTITION BY new_number ORDER BY similarity DESC, shared_contacts DESC, old_number) = 1
"""

NUMBERS_FREE_FOR_REUSE_SQL = r"""
WITH m AS (
  SELECT date_, coalesce(date_ > DATE '2024-02-29', false) AS recent, contains(component, 'InitialDP') AS call,
         regexp_replace(aNumber, '^\s+|\s+$', '', 'g') AS a, regexp_replace(bNumber, '^\s+|\s+$', '', 'g') AS b
  FROM signal_messages),
own AS (SELECT TRY_CAST(a AS BIGINT) AS number, max(date_) AS last_active FROM m
        WHERE regexp_full_match(a, '[+-]?[0-9]+') AND TRY_CAST(a AS BIGINT) IS NOT NULL GROUP BY 1 HAVING NOT bool_or(recent)),
called AS (SELECT TRY_CAST(b AS BIGINT) AS number, count(*) AS n FROM m
           WHERE recent AND call AND regexp_full_match(b, '[+-]?[0-9]+') GROUP BY 1)
SELECT number, last_active, coalesce(n, 0) AS recent_calls, n IS NULL AS free FROM own LEFT JOIN called USING (number)
"""
