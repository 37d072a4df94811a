import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callscope.functions.periods import boundary, in_period, month_ends


def test_boundaries_of_default_as_of():
    assert [boundary("2024-05-31", k) for k in range(5)] == [
        dt.date(2024, 5, 31), dt.date(2024, 4, 30), dt.date(2024, 3, 31), dt.date(2024, 2, 29), dt.date(2024, 1, 31),
    ]


def test_boundary_is_not_repeated_single_steps():
    # May 31 minus one month twice is Mar 30; minus two months at once is Mar 31.
    assert boundary(boundary("2024-05-31", 1), 1) == dt.date(2024, 3, 30)
    assert boundary("2024-05-31", 2) == dt.date(2024, 3, 31)


def test_month_ends():
    assert month_ends("2024-02-01", "2024-07-31") == [
        dt.date(2024, 2, 29), dt.date(2024, 3, 31), dt.date(2024, 4, 30),
        dt.date(2024, 5, 31), dt.date(2024, 6, 30), dt.date(2024, 7, 31),
    ]


@settings(max_examples=40, deadline=None)
@given(st.dates(min_value=dt.date(1971, 1, 1), max_value=dt.date(2100, 12, 31)), st.integers(0, 30))
def test_boundary_matches_spark_add_months(spark, day, k):
    got = spark.range(1).select(F.add_months(F.lit(day), -k)).first()[0]
    assert boundary(day, k) == got


def test_period_is_open_below_closed_above(spark):
    days = [dt.date(2024, 3, 31), dt.date(2024, 4, 1), dt.date(2024, 4, 30), dt.date(2024, 5, 1), None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(in_period("d", dt.date(2024, 3, 31), dt.date(2024, 4, 30))).collect()]
    assert got == [False, True, True, False, None]
