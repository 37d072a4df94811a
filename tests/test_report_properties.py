"""The caller report on generated messages against a plain-Python statement of its rules."""

import datetime as dt
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from callscope.functions.periods import boundary
from callscope.operators.activity import caller_activity_history, caller_activity_report

# Made-up callers and operation names, near misses included.
CALLERS = ["1001", "01001", "+1001", " ", "1001 ", None]
COMPONENTS = ["InitialDPArg", "initialDPArg", " InitialDPArg", "CapInitialDP", "ApplyChargingReportArg", "", None]
DAYS = [None] + [dt.date(2024, 1, 28) + dt.timedelta(days=i) for i in range(0, 130, 3)]


def plain_report(rows, as_of):
    b = {k: boundary(as_of, k) for k in (1, 2, 3, 4)}
    counts = defaultdict(lambda: [0, 0, 0])
    for day, comp, caller in rows:
        if caller is None:
            continue
        c = counts[caller]
        if comp is None or "InitialDP" not in comp or day is None or not (day <= b[1]):
            continue
        for i, k in enumerate((2, 3, 4)):
            if day > b[k]:
                c[i] += 1
    return {a: (n30 or None, n30 or None, n60 or None, n90 or None) for a, (n30, n60, n90) in counts.items()}


def _df(spark, rows):
    return spark.createDataFrame(rows, "date_ date, component string, aNumber string")


rows_strategy = st.lists(
    st.tuples(st.sampled_from(DAYS), st.sampled_from(COMPONENTS), st.sampled_from(CALLERS)), min_size=0, max_size=80
)


@settings(max_examples=6, deadline=None)
@given(rows_strategy, st.sampled_from(["2024-05-31", "2024-03-31", "2024-04-30", "2024-02-29"]))
def test_report_matches_plain_python(spark, rows, as_of):
    got = {r[0]: tuple(r[1:]) for r in caller_activity_report(_df(spark, rows), as_of).collect()}
    assert got == plain_report(rows, as_of)


@settings(max_examples=3, deadline=None)
@given(rows_strategy)
def test_history_slices_equal_single_reports(spark, rows):
    dates = ["2024-03-31", "2024-05-31", "2024-06-30"]
    hist = caller_activity_history(_df(spark, rows), dates).collect()
    for d in dates:
        got = {r["aNumber"]: tuple(r[2:]) for r in hist if r["as_of"].isoformat() == d}
        assert got == plain_report(rows, d)
