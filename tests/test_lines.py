import datetime as dt

import pytest
from pyspark.sql import functions as F

from callscope.functions.lines import file_date, parse_integer_text, switch_of, unquote
from tests.golden import GOLDEN_LINES


def _lines(spark, texts):
    rows = [(i + 1, "sw00001_20240501.csv", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def test_unquote(spark):
    cases = ['"a"', '""a""', '"', '""', 'a"', ' "a" ', '"a', "plain"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r[0] for r in df.select(unquote(F.col("t"))).collect()]
    assert got == ["a", '"a"', '"', "", 'a"', ' "a" ', '"a', "plain"]


def test_integer_parse(spark):
    cases = ["+012", " 12 ", "\t7", "-5", "0990001", "1.5", "12a", "", " ", "99999999999999999999", "unknown"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r[0] for r in df.select(parse_integer_text(F.col("t"))).collect()]
    assert got == [12, 12, 7, -5, 990001, None, None, None, None, None, None]


def test_file_name_parts(spark):
    df = spark.createDataFrame([("sw00042_20240307.csv",), ("odd.csv",)], "f string")
    got = df.select(file_date("f"), switch_of("f")).collect()
    assert [tuple(r) for r in got] == [(dt.date(2024, 3, 7), 42), (None, None)]


# Broken lines of every kind the exports show; all made up for the tests.
HEADER = "date_,dateTime,wrt,stid,dtid,part,component,aNumber,a1,a2,a3,a4,a5,bNumber,a6,a7,a8,a9"
ODD = {
    "header": HEADER,
    "empty": "",
    "twenty_fields": GOLDEN_LINES[0] + ",0,0",
    "comma_in_quotes": GOLDEN_LINES[0].replace('"s01"', '"s,01"'),
    "unpadded_date": GOLDEN_LINES[0].replace('"2024-01-31"', '"2024-1-31"'),
    "impossible_date": GOLDEN_LINES[0].replace('"2024-01-31"', '"2024-02-30"'),
    "dash_time": GOLDEN_LINES[0].replace('"2024-01-31 23:59:59"', '"--"'),
    "truncated": GOLDEN_LINES[0][:60],
    "word_caller": GOLDEN_LINES[0].replace('"1001"', '"unknown"'),
    "trailing_empty": GOLDEN_LINES[0].rsplit(",", 4)[0] + ",,,,",
}
# kind -> (csv_error, parse_error); None means the line is good.
EXPECTED = {
    "header": (True, True),
    "empty": (False, True),
    "twenty_fields": (True, False),
    "comma_in_quotes": (False, True),
    "unpadded_date": (True, True),
    "impossible_date": (True, True),
    "dash_time": (True, True),
    "truncated": (True, True),
    "word_caller": (False, True),
    "trailing_empty": None,
}
