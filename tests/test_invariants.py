"""Laws of the caller report and its building blocks on the stored tables."""

from pyspark.sql import functions as F

from callscope.functions.periods import DEFAULT_AS_OF
from callscope.operators import activity, filters, traffic
from callscope.sources.tables import read_messages
from tests.conftest import tables


def _m(spark, scale="sf0.01"):
    return read_messages(spark, tables(scale))


def test_nested_counts_and_no_zero(spark):
    r = activity.caller_activity_report(_m(spark))
    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    bad = r.where(
        (z("outgoing_calls_30") > z("outgoing_calls_60_upd"))
        | (z("outgoing_calls_60_upd") > z("outgoing_calls_90_upd"))
        | (F.col("outgoing_calls_30") != F.col("outgoing_calls_30_upd"))
        | (F.col("outgoing_calls_30") == 0) | (F.col("outgoing_calls_60_upd") == 0) | (F.col("outgoing_calls_90_upd") == 0)
    )
    assert bad.count() == 0


def test_column_sums_equal_stage_counts(spark):
    m = _m(spark)
    sums = activity.caller_activity_report(m).agg(
        F.sum("outgoing_calls_90_upd"), F.sum("outgoing_calls_60_upd"), F.sum("outgoing_calls_30"), F.count(F.lit(1))
    ).first()
    st = activity.stage_counts(m).first()
    assert tuple(sums) == (st["n90"], st["n60"], st["n30"], st["callers"])


def test_input_order_and_partitioning_do_not_matter(spark):
    m = _m(spark)
    a = sorted(tuple(r) for r in activity.caller_activity_report(m).collect())
    shuffled = m.repartition(5, F.rand(3)).sortWithinPartitions(F.rand(4))
    b = sorted(tuple(r) for r in activity.caller_activity_report(shuffled).collect())
    assert a == b


def test_period_subsets(spark):
    m = _m(spark)
    p90, p60, p30 = (filters.period_calls(m, DEFAULT_AS_OF, k) for k in (3, 2, 1))
    assert p30.exceptAll(p60).count() == 0 and p60.exceptAll(p90).count() == 0
    assert filters.calls_contains(m).where(F.col("aNumber").isNotNull()).exceptAll(filters.calls_like(m)).count() == 0


def test_monthly_calls_sum_to_report_90(spark):
    m = _m(spark)
    months = traffic.caller_monthly_calls(m).where(F.col("month").between("2024-02-01", "2024-04-01"))
    per = months.groupBy("aNumber").agg(F.sum("calls").alias("s"))
    rep = activity.caller_activity_report(m).where(F.col("outgoing_calls_90_upd").isNotNull())
    joined = rep.join(per, "aNumber", "full_outer")
    assert joined.where(~F.col("s").eqNullSafe(F.col("outgoing_calls_90_upd"))).count() == 0


def test_silent_lapsed_laws(spark):
    m = _m(spark)
    rep = activity.caller_activity_report(m)
    silent = {r[0] for r in activity.silent_callers(m).collect()}
    all_null = {r[0] for r in rep.where(F.col("outgoing_calls_90_upd").isNull()).select("aNumber").collect()}
    assert silent == all_null
    lapsed = {r[0] for r in activity.lapsed_callers(m).collect()}
    want = rep.where(F.col("outgoing_calls_90_upd").isNotNull() & F.col("outgoing_calls_30").isNull())
    assert lapsed == {r[0] for r in want.select("aNumber").collect()}


def test_as_known_never_exceeds_full_report(spark):
    m = _m(spark)
    known = activity.caller_activity_as_known(m).alias("k")
    full = activity.caller_activity_report(m).alias("f")
    j = known.join(full, "aNumber")
    cols = ["outgoing_calls_30", "outgoing_calls_60_upd", "outgoing_calls_90_upd"]
    cond = None
    for c in cols:
        term = F.coalesce(F.col(f"k.{c}"), F.lit(0)) > F.coalesce(F.col(f"f.{c}"), F.lit(0))
        cond = term if cond is None else cond | term
    assert j.where(cond).count() == 0
    assert known.count() <= full.count()


def test_switch_gap_days_on_made_up_files(spark):
    from callscope.operators.quality import switch_gap_days

    m = _m(spark, "sf0.001").limit(0)
    # Made-up file names: switch 1 has files on the 1st, 2nd and 5th, switch 2 only on the 3rd.
    names = ["sw00001_20240301.csv", "sw00001_20240302.csv", "sw00001_20240305.csv", "sw00002_20240303.csv"]
    lines = spark.createDataFrame([(i, n, 1, "x") for i, n in enumerate(names)], "line_id bigint, file_name string, line_no int, line string")
    manifest = spark.createDataFrame(
        [("sw00001_20240304.csv", 1, "2024-03-04")], "file_name string, switch_id bigint, export_date string"
    ).withColumn("export_date", F.to_date("export_date"))
    got = sorted((r[0], r[1].isoformat(), r[2]) for r in switch_gap_days(m, lines, manifest).collect())
    assert got == [(1, "2024-03-03", False), (1, "2024-03-04", True)]
