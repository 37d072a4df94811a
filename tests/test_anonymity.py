"""Groups of callers against a plain recursive version."""

import random
from bisect import bisect_right
from collections import defaultdict

import pytest

from callscope.operators.anonymity import anonymous_caller_groups, anonymous_groups
from callscope.operators.filters import period_calls
from callscope.sources.tables import read_messages
from tests.conftest import tables


def _cut(rows, k, low, high):
    """The final groups of ``rows``, with their bounds and sizes."""
    cuts = []
    for place in range(len(low)):
        values = sorted(r[place] for r in rows)
        for limit in set(values):
            below = bisect_right(values, limit)
            if min(below, len(rows) - below) >= k:
                cuts.append((-min(below, len(rows) - below), place, limit))
    if not cuts:
        return [(*[b for pair in zip(low, high) for b in pair], len(rows))] if len(rows) >= k else []
    _, place, limit = min(cuts)
    put = lambda bounds, value: (*bounds[:place], value, *bounds[place + 1 :])
    return _cut([r for r in rows if r[place] <= limit], k, low, put(high, limit)) + _cut(
        [r for r in rows if r[place] > limit], k, put(low, limit + 1), high
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_caller_groups_match_recursive_cuts(spark, scale):
    messages = read_messages(spark, tables(scale))
    calls, contacts, days = defaultdict(int), defaultdict(set), defaultdict(set)
    for r in period_calls(messages).select("aNumber", "bNumber", "date_").collect():
        calls[r.aNumber] += 1
        contacts[r.aNumber] |= {r.bNumber} - {None}
        days[r.aNumber].add(r.date_)
    rows = [(calls[c], len(contacts[c]), len(days[c])) for c in calls]
    got = sorted(map(str, map(tuple, anonymous_caller_groups(messages).collect())))
    assert got == sorted(map(str, _cut(rows, 10, (0, 0, 0), (None, None, None))))
    assert scale == "odd" or len(got) > 5


def test_few_equal_and_skewed_rows(spark):
    find = lambda rows, k: {tuple(r) for r in anonymous_groups(spark.createDataFrame(rows, "x long, y long"), ["x", "y"], k).collect()}
    assert find([], 2) == find([(1, 1)], 2) == set()
    assert find([(4, 4)] * 9, 2) == {(0, None, 0, None, 9)}
    draw = random.Random(5)
    rows = [(int(draw.paretovariate(0.7)), draw.randrange(4)) for _ in range(300)]
    assert find(rows, 7) == set(_cut(rows, 7, (0, 0), (None, None)))
