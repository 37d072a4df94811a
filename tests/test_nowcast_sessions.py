"""The estimate of unfinished months against their final counts, and sessions on made-up messages."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callscope.functions.calls import is_call
from callscope.operators.nowcast import report_nowcast
from callscope.operators.sessions import calling_sessions
from callscope.sources.tables import read_messages
from tests.conftest import tables


@pytest.mark.parametrize("as_of,start", [("2024-04-30", "2024-03-30"), ("2024-05-31", "2024-04-30")])
def test_estimate_is_closer_to_the_final_count_than_known_calls(spark, as_of, start):
    messages = read_messages(spark, tables("sf0.01"))
    known, expected = report_nowcast(messages, as_of).agg(F.sum("known_calls"), F.sum("expected_calls")).first()
    final = messages.where(is_call() & F.col("aNumber").isNotNull() & F.col("date_").between(F.date_add(F.lit(start), 1), F.lit(as_of))).count()
    assert known < final and abs(expected - final) < (final - known) / 2


def test_sessions_run_over_midnight_and_end_after_the_gap(spark):
    at = lambda day, hour, minute, second=0: dt.datetime(2024, 3, day, hour, minute, second)
    # Messages made up for the test.
    rows = [
        ("a", at(1, 23, 30), "InitialDPArg", "x"), ("a", at(2, 0, 0), "Other", "y"), ("a", at(2, 0, 0), "InitialDPArg", "x"),
        ("a", at(2, 0, 30, 1), "InitialDPArg", None), ("a", at(4, 9, 0), "Other", "z"), (" a", at(2, 0, 1), None, "x"),
        (None, at(1, 1, 1), "InitialDPArg", "x"), ("a", None, "InitialDPArg", "x"),
        *[("b", at(1, 12, 0) + dt.timedelta(minutes=30 * i), "InitialDPArg", f"n{i % 7}") for i in range(150)],
    ]
    messages = spark.createDataFrame(rows, "aNumber string, dateTime timestamp, component string, bNumber string")
    got = {tuple(r) for r in calling_sessions(messages).collect()}
    assert got == {
        ("a", at(1, 23, 30), at(2, 0, 0), 3, 2, 1), ("a", at(2, 0, 30, 1), at(2, 0, 30, 1), 1, 1, 0), ("a", at(4, 9, 0), at(4, 9, 0), 1, 0, 0),
        (" a", at(2, 0, 1), at(2, 0, 1), 1, 0, 0), ("b", at(1, 12, 0), at(4, 14, 30), 150, 150, 7),
    }
    assert len(calling_sessions(messages, gap_minutes=29).where("aNumber = 'b'").collect()) == 150
