"""Caller report jobs and the filters they are built from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.functions.periods import DEFAULT_AS_OF, month_ends
from callscope.operators import activity, filters, nowcast
from callscope.session import ensure_utc
from callscope.sources.tables import read_messages

# Month ends of the default monthly backfill.
DEFAULT_HISTORY_AS_OF = month_ends("2024-02-01", "2024-07-31")


def messages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message table below ``tables_dir``, with the session pinned to UTC."""
    ensure_utc(spark)
    return read_messages(spark, tables_dir)


def caller_activity_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Nested-period call counts of every caller (see :func:`callscope.operators.activity.caller_activity_report`)."""
    return activity.caller_activity_report(messages_table(spark, tables_dir), as_of)


def caller_activity_report_sql(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The caller report as a SQL statement over the session view ``messages``."""
    return activity.caller_activity_report_sql(messages_table(spark, tables_dir), as_of)


def caller_activity_joined(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The caller report in its join form: distinct callers left-joined to each period's counts."""
    return activity.caller_activity_joined(messages_table(spark, tables_dir), as_of)


def callers_left_join(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every caller with its "30"-period call count, NULL when none."""
    return activity.callers_left_join(messages_table(spark, tables_dir), as_of)


def caller_activity_history(spark: SparkSession, tables_dir: str, as_of_dates=DEFAULT_HISTORY_AS_OF) -> DataFrame:
    """The caller report for each month end of a backfill, in one job."""
    return activity.caller_activity_history(messages_table(spark, tables_dir), as_of_dates)


def caller_activity_as_known(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The caller report over the files dated up to ``as_of`` only."""
    return activity.caller_activity_as_known(messages_table(spark, tables_dir), as_of)


def report_restatements(spark: SparkSession, tables_dir: str, as_of_dates=DEFAULT_HISTORY_AS_OF) -> DataFrame:
    """Rows of issued caller reports that files delivered later have changed."""
    return activity.report_restatements(messages_table(spark, tables_dir), as_of_dates)


def report_nowcast(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Known and expected calls of each caller in the month just ended."""
    return nowcast.report_nowcast(messages_table(spark, tables_dir), as_of)


def stage_counts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Kept rows, calls per nested period and distinct callers, in one row."""
    return activity.stage_counts(messages_table(spark, tables_dir), as_of)


def distinct_callers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct calling number."""
    return activity.distinct_callers(messages_table(spark, tables_dir))


def calls_per_caller(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, months: int = 1) -> DataFrame:
    """Call rows per caller in the 1-, 2- or 3-month period."""
    return activity.calls_per_caller(messages_table(spark, tables_dir), as_of, months)


def silent_callers(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Callers without a call in the "90" period, with their message count and latest day."""
    return activity.silent_callers(messages_table(spark, tables_dir), as_of)


def lapsed_callers(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Callers with calls in the "90" period but none in its last month."""
    return activity.lapsed_callers(messages_table(spark, tables_dir), as_of)


def new_callers(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Callers whose first call falls in the "30" period."""
    return activity.new_callers(messages_table(spark, tables_dir), as_of)


def known_callers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages with a calling number."""
    return filters.known_callers(messages_table(spark, tables_dir))


def calls_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call starts with a caller, by case-sensitive pattern."""
    return filters.calls_like(messages_table(spark, tables_dir))


def calls_contains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call starts by literal substring, caller or not."""
    return filters.calls_contains(messages_table(spark, tables_dir))


def period_90_calls(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Call starts with a caller in ``(B(4), B(1)]``."""
    return filters.period_calls(messages_table(spark, tables_dir), as_of, 3)


def period_60_calls(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Call starts with a caller in ``(B(3), B(1)]``."""
    return filters.period_calls(messages_table(spark, tables_dir), as_of, 2)


def period_30_calls(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Call starts with a caller in ``(B(2), B(1)]``."""
    return filters.period_calls(messages_table(spark, tables_dir), as_of, 1)


def recent_records(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Messages with a caller after ``B(1)``, any operation, later days included."""
    return filters.recent_records(messages_table(spark, tables_dir), as_of)


def sorted_by_caller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages with a caller, globally ordered by calling number."""
    return filters.sorted_by_caller(messages_table(spark, tables_dir))


def preview(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, n: int = 20) -> DataFrame:
    """The first ``n`` calls of the "90" period in a repeatable order."""
    return filters.preview(messages_table(spark, tables_dir), as_of, n)


# DuckDB statements over the tables registered as views under their own
# names, stating what the jobs above return for as_of 2024-05-31.  The
# period bounds are written out as dates: B(1) 2024-04-30, B(2) 2024-03-31,
# B(3) 2024-02-29 and B(4) 2024-01-31.
CALLER_ACTIVITY_REPORT_SQL = """
SELECT aNumber,
       nullif(count(*) FILTER (WHERE contains(component, 'InitialDP') AND date_ > DATE '2024-03-31' AND date_ <= DATE '2024-04-30'), 0) AS outgoing_calls_30,
       nullif(count(*) FILTER (WHERE contains(component, 'InitialDP') AND date_ > DATE '2024-03-31' AND date_ <= DATE '2024-04-30'), 0) AS outgoing_calls_30_upd,
       nullif(count(*) FILTER (WHERE contains(component, 'InitialDP') AND date_ > DATE '2024-02-29' AND date_ <= DATE '2024-04-30'), 0) AS outgoing_calls_60_upd,
       nullif(count(*) FILTER (WHERE contains(component, 'InitialDP') AND date_ > DATE '2024-01-31' AND date_ <= DATE '2024-04-30'), 0) AS outgoing_calls_90_upd
FROM signal_messages
WHERE aNumber IS NOT NULL
GROUP BY aNumber
"""

CALLERS_LEFT_JOIN_SQL = """
SELECT c.aNumber, p.n30
FROM (SELECT DISTINCT aNumber FROM signal_messages WHERE aNumber IS NOT NULL) AS c
LEFT JOIN (SELECT aNumber, count(*) AS n30 FROM signal_messages
           WHERE aNumber IS NOT NULL AND contains(component, 'InitialDP')
             AND date_ > DATE '2024-03-31' AND date_ <= DATE '2024-04-30'
           GROUP BY aNumber) AS p USING (aNumber)
"""

CALLER_ACTIVITY_HISTORY_SQL = """
WITH d(as_of) AS (VALUES (DATE '2024-02-29'), (DATE '2024-03-31'), (DATE '2024-04-30'),
                         (DATE '2024-05-31'), (DATE '2024-06-30'), (DATE '2024-07-31')),
b AS (SELECT as_of,
             CAST(as_of - INTERVAL 1 MONTH AS DATE) AS b1, CAST(as_of - INTERVAL 2 MONTH AS DATE) AS b2,
             CAST(as_of - INTERVAL 3 MONTH AS DATE) AS b3, CAST(as_of - INTERVAL 4 MONTH AS DATE) AS b4 FROM d),
callers AS (SELECT DISTINCT aNumber FROM signal_messages WHERE aNumber IS NOT NULL),
calls AS (SELECT aNumber, date_ FROM signal_messages WHERE aNumber IS NOT NULL AND contains(component, 'InitialDP'))
SELECT b.as_of, c.aNumber,
       nullif(count(k.date_) FILTER (WHERE k.date_ > b.b2), 0) AS outgoing_calls_30,
       nullif(count(k.date_) FILTER (WHERE k.date_ > b.b2), 0) AS outgoing_calls_30_upd,
       nullif(count(k.date_) FILTER (WHERE k.date_ > b.b3), 0) AS outgoing_calls_60_upd,
       nullif(count(k.date_), 0) AS outgoing_calls_90_upd
FROM b CROSS JOIN callers AS c
LEFT JOIN calls AS k ON k.aNumber = c.aNumber AND k.date_ > b.b4 AND k.date_ <= b.b1
GROUP BY b.as_of, c.aNumber
"""

CALLER_ACTIVITY_AS_KNOWN_SQL = CALLER_ACTIVITY_REPORT_SQL.replace(
    "FROM signal_messages",
    "FROM (SELECT * FROM signal_messages WHERE CAST(strptime(regexp_extract(export_file, '^[^_]*_([0-9]{8})', 1), '%Y%m%d') AS DATE) <= DATE '2024-05-31') AS m",
)

STAGE_COUNTS_SQL = """
SELECT count(*) AS total,
       count(*) FILTER (WHERE contains(component, 'InitialDP') AND date_ > DATE '2024-01-31' AND date_ <= DATE '2024-04-30') AS n90,
       count(*) FILTER (WHERE contains(component, 'InitialDP') AND date_ > DATE '2024-02-29' AND date_ <= DATE '2024-04-30') AS n60,
       count(*) FILTER (WHERE contains(component, 'InitialDP') AND date_ > DATE '2024-03-31' AND date_ <= DATE '2024-04-30') AS n30,
       count(DISTINCT aNumber) AS callers
FROM signal_messages WHERE aNumber IS NOT NULL
"""

DISTINCT_CALLERS_SQL = "SELECT DISTINCT aNumber FROM signal_messages WHERE aNumber IS NOT NULL"

CALLS_PER_CALLER_SQL = """
SELECT aNumber, count(*) AS calls FROM signal_messages
WHERE aNumber IS NOT NULL AND contains(component, 'InitialDP') AND date_ > DATE '2024-03-31' AND date_ <= DATE '2024-04-30'
GROUP BY aNumber
"""

SILENT_CALLERS_SQL = """
SELECT aNumber, count(*) AS messages, max(date_) AS last_date FROM signal_messages
WHERE aNumber IS NOT NULL GROUP BY aNumber
HAVING count(*) FILTER (WHERE contains(component, 'InitialDP') AND date_ > DATE '2024-01-31' AND date_ <= DATE '2024-04-30') = 0
"""

LAPSED_CALLERS_SQL = """
SELECT aNumber, count(*) AS calls_90, max(date_) AS last_call_date FROM signal_messages
WHERE aNumber IS NOT NULL AND contains(component, 'InitialDP') AND date_ > DATE '2024-01-31' AND date_ <= DATE '2024-04-30'
GROUP BY aNumber
HAVING count(*) FILTER (WHERE date_ > DATE '2024-03-31') = 0
"""

NEW_CALLERS_SQL = """
SELECT aNumber, min(date_) AS first_call_date,
       count(*) FILTER (WHERE date_ > DATE '2024-03-31' AND date_ <= DATE '2024-04-30') AS calls_30
FROM signal_messages
WHERE aNumber IS NOT NULL AND contains(component, 'InitialDP') AND date_ IS NOT NULL
GROUP BY aNumber
HAVING min(date_) > DATE '2024-03-31' AND min(date_) <= DATE '2024-04-30'
"""

KNOWN_CALLERS_SQL = "SELECT * FROM signal_messages WHERE aNumber IS NOT NULL"
CALLS_LIKE_SQL = "SELECT * FROM signal_messages WHERE aNumber IS NOT NULL AND component LIKE '%InitialDP%'"
CALLS_CONTAINS_SQL = "SELECT * FROM signal_messages WHERE contains(component, 'InitialDP')"
_PERIOD_SQL = (
    "SELECT * FROM signal_messages WHERE aNumber IS NOT NULL AND contains(component, 'InitialDP') "
    "AND date_ > DATE '{lo}' AND date_ <= DATE '2024-04-30'"
)
PERIOD_90_CALLS_SQL = _PERIOD_SQL.format(lo="2024-01-31")
PERIOD_60_CALLS_SQL = _PERIOD_SQL.format(lo="2024-02-29")
PERIOD_30_CALLS_SQL = _PERIOD_SQL.format(lo="2024-03-31")
RECENT_RECORDS_SQL = "SELECT * FROM signal_messages WHERE aNumber IS NOT NULL AND date_ > DATE '2024-04-30'"
SORTED_BY_CALLER_SQL = "SELECT * FROM signal_messages WHERE aNumber IS NOT NULL ORDER BY aNumber"
PREVIEW_SQL = PERIOD_90_CALLS_SQL + " ORDER BY aNumber NULLS FIRST, dateTime NULLS FIRST, stid NULLS FIRST LIMIT 20"

REPORT_RESTATEMENTS_SQL = """
WITH dates AS (SELECT unnest([DATE '2024-02-29', DATE '2024-03-31', DATE '2024-04-30', DATE '2024-05-31', DATE '2024-06-30', DATE '2024-07-31']) AS as_of),
calls AS (
  SELECT aNumber, date_, try_strptime(regexp_extract(export_file, '^[^_]*_([0-9]{8})', 1), '%Y%m%d')::DATE AS filed
  FROM signal_messages WHERE aNumber IS NOT NULL AND contains(component, 'InitialDP')
),
counted AS (
  SELECT as_of, aNumber,
         count(*) FILTER (WHERE filed <= as_of AND date_ > (as_of - INTERVAL 2 MONTH)::DATE) AS issued_30,
         count(*) FILTER (WHERE filed <= as_of AND date_ > (as_of - INTERVAL 3 MONTH)::DATE) AS issued_60,
         count(*) FILTER (WHERE filed <= as_of) AS issued_90,
         count(*) FILTER (WHERE date_ > (as_of - INTERVAL 2 MONTH)::DATE) AS current_30,
         count(*) FILTER (WHERE date_ > (as_of - INTERVAL 3 MONTH)::DATE) AS current_60,
         count(*) AS current_90
  FROM dates JOIN calls ON date_ > (as_of - INTERVAL 4 MONTH)::DATE AND date_ <= (as_of - INTERVAL 1 MONTH)::DATE
  GROUP BY ALL
)
SELECT * FROM counted WHERE issued_30 <> current_30 OR issued_60 <> current_60 OR issued_90 <> current_90
"""

REPORT_NOWCAST_SQL = """
WITH m AS (
  SELECT *, try_strptime(regexp_extract(export_file, '^[^_]*_([0-9]{8})', 1), '%Y%m%d')::DATE AS filed
  FROM signal_messages WHERE aNumber IS NOT NULL AND contains(component, 'InitialDP')
    AND date_ > DATE '2024-01-31' AND date_ <= DATE '2024-05-31'),
c AS (SELECT aNumber, date_, DATE '2024-05-31' - date_ AS age, greatest(filed - date_, 0) AS delay FROM m WHERE filed <= DATE '2024-05-31'),
q AS (SELECT d, coalesce(nullif(1 - count(*) FILTER (delay = d) / nullif(count(*) FILTER (delay <= d AND age >= d), 0), 0), 1) AS q
      FROM c, range(1, 200) AS r(d) WHERE delay <= d AND age >= d GROUP BY d),
a AS (SELECT age, coalesce(product(q), 1) AS arrived FROM (SELECT DISTINCT age FROM c) LEFT JOIN q ON d > age GROUP BY age)
SELECT aNumber, count(*) AS known_calls, sum(1 / arrived) AS expected_calls
FROM c JOIN a USING (age) WHERE date_ > DATE '2024-04-30' GROUP BY aNumber
"""
