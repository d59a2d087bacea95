"""Plan shape: the run cut-off reaches the Parquet scan and only used columns are read."""

from seriescast.plans import panel


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cut_off_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(panel.daily_total_by_country(spark, sf001))
    assert "PushedFilters: [IsNotNull(loaded_at), LessThan(loaded_at," in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    read = scan.split("ReadSchema: ")[1]
    assert "total_cases" not in read and "tests_units" not in read and "new_cases" in read


def test_daily_totals_do_not_count_versions(spark, sf001):
    plan = _plan(panel.daily_total(spark, sf001))
    assert "count(distinct" not in plan
    assert plan.count("Exchange") == 2  # units' days, then days
