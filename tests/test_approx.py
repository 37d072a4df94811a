from pyspark.sql import functions as F

from callscope.functions.periods import DEFAULT_AS_OF
from callscope.operators import activity, approx, traffic
from callscope.sources.tables import read_messages
from tests.conftest import tables


def _messages(spark, scale="sf0.01"):
    return read_messages(spark, tables(scale))


def test_distinct_callers_within_five_percent(spark):
    m = _messages(spark)
    exact = activity.distinct_callers(m).count()
    est = approx.approx_distinct_callers(m).first()["callers"]
    assert abs(est - exact) <= 0.05 * exact


def test_daily_distinct_callers_within_five_percent(spark):
    m = _messages(spark)
    exact = {r["day"]: r["callers"] for r in traffic.daily_call_counts(m).collect()}
    est = {r["day"]: r["callers"] for r in approx.approx_daily_distinct_callers(m).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_called_fanout_exact_below_100_and_close_above(spark):
    m = _messages(spark)
    exact = {r["aNumber"]: (r["calls"], r["called"]) for r in traffic.called_number_fanout(m).collect()}
    est = {r["aNumber"]: (r["calls"], r["called"]) for r in approx.approx_called_fanout(m).collect()}
    assert set(est) == set(exact)
    for a, (calls, called) in exact.items():
        assert est[a][0] == calls
        if called < 100:
            assert est[a][1] == called
        else:
            assert abs(est[a][1] - called) <= 0.05 * called


def test_quantiles_are_occurring_values_with_close_rank(spark):
    m = _messages(spark)
    counts = sorted(r["calls"] for r in activity.calls_per_caller(m, DEFAULT_AS_OF, 3).collect())
    n = len(counts)
    for row in approx.approx_call_quantiles(m).collect():
        v, p = row["calls"], row["p"]
        assert v in counts
        first, last = counts.index(v) + 1, n - counts[::-1].index(v)
        # Some position the value holds lies within 0.01 n of p n.
        assert first - 0.01 * n <= p * n <= last + 0.01 * n


def test_heavy_callers_bounds(spark):
    m = _messages(spark)
    per = {r["aNumber"]: r["calls"] for r in activity.calls_per_caller(m, DEFAULT_AS_OF, 3).collect()}
    total = sum(per.values())
    got = {r["aNumber"]: r["calls"] for r in approx.heavy_callers(m).collect()}
    assert {a for a, c in per.items() if c > 0.01 * total} <= set(got)
    assert all(per[a] > 0.009 * total for a in got)
    assert all(abs(got[a] - per[a]) <= 0.001 * total for a in got)


def test_repeats_do_not_bias_distinct_estimate(spark):
    m = _messages(spark, "sf0.001")
    doubled = m.unionByName(m).unionByName(m.where(F.col("aNumber") == "99100000001"))
    assert approx.approx_distinct_callers(doubled).first()[0] == approx.approx_distinct_callers(m).first()[0]
