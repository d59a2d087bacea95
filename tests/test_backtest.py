"""The baseline backtest scores each run on the days it looks at, as they were known then."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from seriescast.operators import series
from seriescast.plans import runs
from seriescast.plans.oracles import oracle_sql
from tests.compare import assert_same_rows, duck


@pytest.fixture()
def tables(scratch):
    """Lines and settings made up for this test, with repeated, late, restated, missing and negative figures."""
    at = lambda day, hour=8: dt.datetime(2021, 5, day, hour, tzinfo=dt.timezone.utc)
    lines = [("u1", f"2021-05-{d:02}", 10.0 * d, 100 + d, at(d + 1)) for d in range(1, 12)]
    lines += lines[4:6]
    lines += [("u2", "2021-05-06", None, 107, at(7)), ("u2", "2021-05-07", float("nan"), 108, at(8)),
              ("u2", "2021-05-03", 500.0, 111, at(11)), ("u1", "2021-05-08", 1.5, 112, at(12)),
              ("u2", "2021-05-09", -900.0, 110, at(10)), ("u2", None, 7.0, 110, at(10)), ("u2", "n/a", 7.0, 110, at(10))]
    reports = pa.Table.from_pylist([
        {"iso_code": "QAA", "continent": None, "location": u, "date": d, "new_cases": n, "aged_65_older": 1.0,
         "aged_70_older": 1.0, "tests_units": None, "file_id": f, "loaded_at": t} for u, d, n, f, t in lines],
        pa.schema({"iso_code": pa.string(), "continent": pa.string(), "location": pa.string(), "date": pa.string(),
                   "new_cases": pa.float64(), "aged_65_older": pa.float64(), "aged_70_older": pa.float64(),
                   "tests_units": pa.string(), "file_id": pa.int64(), "loaded_at": pa.timestamp("us", "UTC")}))
    settings = pa.Table.from_pylist([
        {"run_id": i, "as_of": dt.date(2021, 5, day), "holdout_days": holdout, "days": days, "window": 5,
         "features": ["month"], "align": "run_date", "tz": "UTC", "created_at": at(1)}
        for i, (day, holdout, days) in enumerate([(8, 3, 10), (10, 4, 10), (12, 7, 10), (9, 0, 10), (11, 11, 0)])],
        pa.schema({"run_id": pa.int64(), "as_of": pa.date32(), "holdout_days": pa.int32(), "days": pa.int32(),
                   "window": pa.int32(), "features": pa.list_(pa.string()), "align": pa.string(), "tz": pa.string(),
                   "created_at": pa.timestamp("us", "UTC")}))
    pq.write_table(reports, f"{scratch}/case_reports.parquet")
    pq.write_table(settings, f"{scratch}/run_settings.parquet")
    return scratch


def test_odd_lines_match_sql(spark, tables):
    found = runs.backtest_baseline_by_run(spark, tables)
    assert assert_same_rows(found, duck(tables), oracle_sql("backtest_baseline_by_run")) == 4
    assert {r["run_id"]: r["n"] for r in found.collect()} == {0: 2, 1: 2, 2: 5, 3: 0}


def test_only_days_that_a_run_looks_at_are_summed(spark, tables, monkeypatch):
    vintages, given = series.daily_total_vintages, []
    monkeypatch.setattr(series, "daily_total_vintages", lambda typed, *args: given.append(typed) or vintages(typed, *args))
    runs.backtest_baseline_by_run(spark, tables)
    assert given[0].agg(F.min("date")).first()[0] == dt.date(2021, 5, 5)
