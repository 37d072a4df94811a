"""Plan shapes the jobs are meant to have."""

from callscope.plans import reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_is_one_scan_one_shuffle_no_join(spark):
    from tests.conftest import tables

    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = _plan(reports.caller_activity_report(spark, tables("sf0.01")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Join" not in plan
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<date_:date,component:string,aNumber:string>" in plan


def test_period_filters_reach_the_scan(spark):
    from tests.conftest import tables

    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = _plan(reports.period_90_calls(spark, tables("sf0.01")))
    assert "StringContains(component,InitialDP)" in plan
    assert "GreaterThan(date_,2024-01-31)" in plan and "LessThanOrEqual(date_,2024-04-30)" in plan


def test_global_sort_spreads_ties(spark):
    from tests.conftest import tables

    plan = _plan(reports.sorted_by_caller(spark, tables("sf0.01")))
    assert "rangepartitioning(aNumber" in plan and "_spread" in plan


def test_sql_form_of_report_plans_like_the_dataframe_form(spark):
    from tests.conftest import tables

    plan = _plan(reports.caller_activity_report_sql(spark, tables("sf0.01")))
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
