"""Traffic jobs over the message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.functions.periods import DEFAULT_AS_OF
from callscope.operators import outages, sessions, traffic
from callscope.plans.reports import messages_table


def daily_call_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls and distinct callers per day."""
    return traffic.daily_call_counts(messages_table(spark, tables_dir))


def calls_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per UTC hour of day, with shares."""
    return traffic.calls_by_hour(messages_table(spark, tables_dir))


def monthly_call_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, calls and callers per calendar month."""
    return traffic.monthly_call_series(messages_table(spark, tables_dir))


def caller_monthly_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per caller and calendar month."""
    return traffic.caller_monthly_calls(messages_table(spark, tables_dir))


def caller_month_over_month(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per caller: calls last month, the month before, and the change."""
    return traffic.caller_month_over_month(messages_table(spark, tables_dir), as_of)


def caller_retention_cohorts(
    spark: SparkSession, tables_dir: str, first_month: str = "2024-01-01", last_month: str = "2024-06-01"
) -> DataFrame:
    """Per month of first call: callers still calling in each later month."""
    return traffic.caller_retention_cohorts(messages_table(spark, tables_dir), first_month, last_month)


def calling_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each caller's messages in sessions that end after a quiet gap."""
    return sessions.calling_sessions(messages_table(spark, tables_dir), gap_minutes)


def caller_first_last_call(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last call time and call count per caller."""
    return traffic.caller_first_last_call(messages_table(spark, tables_dir))


def called_number_fanout(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Calls and distinct called numbers per caller in the "90" period."""
    return traffic.called_number_fanout(messages_table(spark, tables_dir), as_of)


def top_called_numbers(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    """The ``k`` most-called numbers of the "90" period."""
    return traffic.top_called_numbers(messages_table(spark, tables_dir), as_of, k)


def top_callers(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, k: int = 100) -> DataFrame:
    """The ``k`` busiest callers of the "90" period."""
    return traffic.top_callers(messages_table(spark, tables_dir), as_of, k)


def component_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and callers per operation name and dialogue portion."""
    return traffic.component_counts(messages_table(spark, tables_dir))


def switch_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, calls and late rows per switch and export day."""
    return traffic.switch_daily_volume(messages_table(spark, tables_dir))


def switch_outages(spark: SparkSession, tables_dir: str, first: str = "2024-01-01", last: str = "2024-06-30") -> DataFrame:
    """Runs of hours in which a switch sent far less or far more than usual."""
    return outages.switch_outages(messages_table(spark, tables_dir), first, last)


def recent_messages_per_caller(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per caller: recent messages, calls among them and latest day."""
    return traffic.recent_messages_per_caller(messages_table(spark, tables_dir), as_of)


# DuckDB statements over the tables registered as views under their own
# names, stating what the jobs above return (as_of 2024-05-31 where used).
_CALL = "aNumber IS NOT NULL AND contains(component, 'InitialDP')"
_P90 = _CALL + " AND date_ > DATE '2024-01-31' AND date_ <= DATE '2024-04-30'"

DAILY_CALL_COUNTS_SQL = f"""
SELECT date_ AS day, count(*) AS calls, count(DISTINCT aNumber) AS callers
FROM signal_messages WHERE {_CALL} AND date_ IS NOT NULL GROUP BY date_
"""

CALLS_BY_HOUR_SQL = f"""
SELECT CAST(hour(dateTime AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS calls,
       count(*) / sum(count(*)) OVER () AS share
FROM signal_messages WHERE {_CALL} AND dateTime IS NOT NULL GROUP BY 1
"""

MONTHLY_CALL_SERIES_SQL = """
SELECT CAST(date_trunc('month', date_) AS DATE) AS month, count(*) AS messages,
       count(*) FILTER (WHERE contains(component, 'InitialDP')) AS calls,
       count(DISTINCT aNumber) FILTER (WHERE contains(component, 'InitialDP')) AS callers
FROM signal_messages WHERE date_ IS NOT NULL GROUP BY 1
"""

CALLER_MONTHLY_CALLS_SQL = f"""
SELECT aNumber, CAST(date_trunc('month', date_) AS DATE) AS month, count(*) AS calls
FROM signal_messages WHERE {_CALL} AND date_ IS NOT NULL GROUP BY 1, 2
"""

CALLER_MONTH_OVER_MONTH_SQL = f"""
SELECT aNumber, last_month, month_before, last_month - month_before AS change FROM (
  SELECT aNumber,
         count(*) FILTER (WHERE date_ > DATE '2024-04-30') AS last_month,
         count(*) FILTER (WHERE date_ <= DATE '2024-04-30') AS month_before
  FROM signal_messages WHERE {_CALL} AND date_ > DATE '2024-03-31' AND date_ <= DATE '2024-05-31'
  GROUP BY aNumber)
"""

CALLER_FIRST_LAST_CALL_SQL = f"""
SELECT aNumber, min(dateTime) AS first_call, max(dateTime) AS last_call, count(*) AS calls
FROM signal_messages WHERE {_CALL} GROUP BY aNumber
"""

CALLED_NUMBER_FANOUT_SQL = f"""
SELECT aNumber, count(*) AS calls, count(DISTINCT bNumber) AS called
FROM signal_messages WHERE {_P90} GROUP BY aNumber
"""

TOP_CALLED_NUMBERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY calls DESC, bNumber) AS INTEGER) AS rank, bNumber, calls, callers FROM (
  SELECT bNumber, count(*) AS calls, count(DISTINCT aNumber) AS callers
  FROM signal_messages WHERE {_P90} AND bNumber IS NOT NULL GROUP BY bNumber)
QUALIFY rank <= 20
"""

TOP_CALLERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY calls DESC, aNumber) AS INTEGER) AS rank, aNumber, calls FROM (
  SELECT aNumber, count(*) AS calls FROM signal_messages WHERE {_P90} GROUP BY aNumber)
QUALIFY rank <= 100
"""

COMPONENT_COUNTS_SQL = """
SELECT component, part, count(*) AS messages, count(DISTINCT aNumber) AS callers,
       coalesce(contains(component, 'InitialDP'), false) AS is_call
FROM signal_messages GROUP BY component, part
"""

SWITCH_DAILY_VOLUME_SQL = """
SELECT switch_id, export_date, count(*) AS messages,
       count(*) FILTER (WHERE contains(component, 'InitialDP')) AS calls,
       count(*) FILTER (WHERE date_ IS NOT NULL AND date_ <= export_date - 2) AS late_rows
FROM (SELECT *, CAST(regexp_extract(export_file, '^sw([0-9]+)_', 1) AS BIGINT) AS switch_id,
             CAST(strptime(regexp_extract(export_file, '^[^_]*_([0-9]{8})', 1), '%Y%m%d') AS DATE) AS export_date
      FROM signal_messages)
GROUP BY switch_id, export_date
"""

RECENT_MESSAGES_PER_CALLER_SQL = """
SELECT aNumber, count(*) AS messages, count(*) FILTER (WHERE contains(component, 'InitialDP')) AS calls,
       max(date_) AS last_date
FROM signal_messages WHERE aNumber IS NOT NULL AND date_ > DATE '2024-04-30' GROUP BY aNumber
"""

CALLER_RETENTION_COHORTS_SQL = """
WITH monthly AS (
  SELECT aNumber, date_trunc('month', date_)::DATE AS month, count(*) AS calls FROM signal_messages
  WHERE aNumber IS NOT NULL AND contains(component, 'InitialDP') AND date_ BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
  GROUP BY ALL
),
firsts AS (SELECT aNumber, min(month) AS cohort FROM monthly GROUP BY aNumber),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort),
months AS (SELECT unnest(range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 MONTH))::DATE AS month)
SELECT cohort, month, cohort_size, count(aNumber) AS active_callers, coalesce(sum(calls), 0)::BIGINT AS calls,
       count(aNumber) / cohort_size AS retention
FROM sizes JOIN months ON month >= cohort LEFT JOIN (SELECT * FROM monthly JOIN firsts USING (aNumber)) USING (cohort, month)
GROUP BY cohort, month, cohort_size
"""

CALLING_SESSIONS_SQL = """
WITH m AS (
  SELECT *, CASE WHEN dateTime <= lag(dateTime) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM signal_messages WHERE aNumber IS NOT NULL AND dateTime IS NOT NULL
  WINDOW w AS (PARTITION BY aNumber ORDER BY dateTime)),
s AS (SELECT *, sum(begins) OVER (PARTITION BY aNumber ORDER BY dateTime) AS session FROM m)
SELECT aNumber, min(dateTime) AS started_at, max(dateTime) AS ended_at, count(*) AS messages,
       count(*) FILTER (contains(component, 'InitialDP')) AS calls,
       count(DISTINCT bNumber) FILTER (contains(component, 'InitialDP')) AS called_numbers
FROM s GROUP BY aNumber, session
"""

SWITCH_OUTAGES_SQL = """
WITH sent AS (
  SELECT CAST(regexp_extract(export_file, '^sw([0-9]+)_', 1) AS BIGINT) AS switch_id, date_trunc('hour', dateTime) AS hour, count(*) AS n
  FROM signal_messages WHERE dateTime >= TIMESTAMP '2024-01-01' AND dateTime < TIMESTAMP '2024-07-01' GROUP BY 1, 2),
hours AS (SELECT unnest(range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-01', INTERVAL 1 HOUR)) AS hour),
every AS (SELECT s.switch_id, h.hour, coalesce(n, 0) AS messages
          FROM (SELECT DISTINCT switch_id FROM sent) AS s CROSS JOIN hours AS h
          LEFT JOIN sent ON sent.switch_id = s.switch_id AND sent.hour = h.hour),
usual AS (SELECT *, median(messages) OVER (PARTITION BY switch_id, dayofweek(hour), hour(hour)) AS e FROM every),
judged AS (SELECT *, CASE WHEN messages < e - 3 * sqrt(e + 1) THEN 'drop' WHEN messages > e + 3 * sqrt(e + 1) THEN 'jump' END AS kind FROM usual),
runs AS (SELECT *, hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY switch_id, kind ORDER BY hour) AS run FROM judged WHERE kind IS NOT NULL)
SELECT switch_id, min(hour) AS started_at, kind, count(*)::INTEGER AS hours, sum(messages)::BIGINT AS messages, sum(e) AS expected
FROM runs GROUP BY switch_id, kind, run
"""

BURST_ALERTS_SQL = f"""
WITH n AS (SELECT aNumber, dateTime, count(*) OVER (PARTITION BY aNumber ORDER BY dateTime
                                                    RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW) AS n
           FROM signal_messages WHERE {_CALL} AND dateTime IS NOT NULL)
SELECT aNumber, CAST(dateTime AS DATE) AS day, min(dateTime) AS first_at, max(n) AS peak_calls FROM n WHERE n >= 3 GROUP BY 1, 2
"""
