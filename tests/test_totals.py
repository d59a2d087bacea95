"""Stored daily totals follow landed lines run by run, also after failures and for earlier dates."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from seriescast.operators import series
from seriescast.sources import reports as rep
from seriescast.sources import totals
from seriescast.sources.tables import read_table


@pytest.fixture()
def lines(spark, odd):
    return rep.typed_reports(read_table(spark, odd, "case_reports"))


def rebuilt(lines, as_of, keys):
    current = rep.latest_versions(lines, as_of)
    return sorted(map(tuple, current.groupBy(*keys, "date").agg(F.sum("count"), F.count("*")).collect()))


def stored(spark, store, as_of, keys):
    return sorted(map(tuple, totals.stored_totals(spark, store, as_of, keys).drop("changed_on").collect()))


def test_daily_runs_equal_a_rebuild(spark, lines, scratch):
    dates = [dt.date(2021, 4, 30), dt.date(2021, 5, 1), dt.date(2021, 5, 2), dt.date(2021, 6, 30)]
    for as_of in dates:
        assert totals.update_totals(spark, lines, scratch, as_of)
        assert stored(spark, scratch, as_of, ["iso_code"]) == rebuilt(lines, as_of, ["iso_code"])
    assert not totals.update_totals(spark, lines, scratch, "2021-05-02")
    for as_of in (dates[0], "2021-06-15"):  # also between runs
        assert stored(spark, scratch, as_of, []) == rebuilt(lines, as_of, [])


def test_a_run_reads_only_new_lines(spark, lines, scratch):
    totals.update_totals(spark, lines, scratch, "2021-06-15")
    new = lines.where(F.col("loaded_at") >= F.lit("2021-06-16T00:00:00Z").cast("timestamp"))
    totals.update_totals(spark, new, scratch, "2021-06-30")
    assert stored(spark, scratch, "2021-06-30", ["iso_code"]) == rebuilt(lines, "2021-06-30", ["iso_code"])


@pytest.mark.parametrize("written", [1, 2])
def test_a_failed_run_is_made_good_by_the_next(spark, lines, scratch, monkeypatch, written):
    """The run stops after it has written its changes, or these and the versions."""
    totals.update_totals(spark, lines, scratch, "2021-06-15")
    parquet, calls = DataFrameWriter.parquet, []

    def fail(writer, path, *args, **kwargs):
        calls.append(path)
        if len(calls) > written:
            raise OSError("disk full")
        return parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", fail)
    with pytest.raises(OSError):
        totals.update_totals(spark, lines, scratch, "2021-06-20")
    monkeypatch.undo()
    totals.update_totals(spark, lines, scratch, "2021-06-25")
    assert stored(spark, scratch, "2021-06-25", ["iso_code"]) == rebuilt(lines, "2021-06-25", ["iso_code"])


def test_vintages_and_store_agree(spark, lines, scratch):
    totals.update_totals(spark, lines, scratch, "2021-07-01")
    vintages = series.daily_total_vintages(lines, "2021-05-01", "2021-07-01").where("as_of = '2021-05-20'")
    found = totals.stored_totals(spark, scratch, "2021-05-20").select("date", "y")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, vintages.select("date", "y").collect()))


def test_odd_lines_equal_a_rebuild(spark, scratch):
    """Lines made up for this test: repeated, restated, without a count, a code or a readable day."""
    lines = rep.typed_reports(spark.createDataFrame([
        ("QAA", "u1", "2021-04-30", 5.0, 1, "2021-05-01 08:00:00"),
        ("QAA", "u1", "2021-04-30", 5.0, 1, "2021-05-01 08:00:00"),
        ("QAA", "u2", "2021-04-30", None, 1, "2021-05-01 08:00:00"),
        (None, "u3", "2021-05-01", 7.9, 2, "2021-05-02 08:00:00"),
        ("QAA", "u3", "n/a", 9.0, 2, "2021-05-02 08:00:00"),
        ("QBB", "u1", "2021-04-30", 6.0, 3, "2021-05-04 08:00:00"),
        ("QBB", "u1", "2021-04-30", -2.0, 4, "2021-05-05 08:00:00"),
        ("QAA", "u3", "2021-05-01", float("nan"), 5, "2021-05-05 08:00:00"),
        (None, "u2", "2021-04-30", 4.0, 5, "2021-05-05 08:00:00"),
    ], "iso_code string, location string, date string, new_cases double, file_id long, loaded_at string").selectExpr(
        "*", "'Asia' as continent", "0D as aged_65_older", "0D as aged_70_older", "'' as tests_units").withColumn(
        "loaded_at", F.col("loaded_at").cast("timestamp")))
    plain = lambda rows: sorted(map(str, map(tuple, rows.collect())))
    for as_of in ("2021-04-30", "2021-05-01", "2021-05-03", "2021-05-05", "2021-05-06"):  # the first and last bring no line
        totals.update_totals(spark, lines, scratch, as_of)
        want = rep.latest_versions(lines, as_of).groupBy("iso_code", "date").agg(F.sum("count"), F.count("*"))
        assert plain(totals.stored_totals(spark, scratch, as_of, ["iso_code"]).drop("changed_on")) == plain(want)


def test_a_run_shuffles_the_versions_once(spark, lines, scratch, monkeypatch):
    """Changes and current versions are written from rows that already lie together."""
    parquet, plans = DataFrameWriter.parquet, {}

    def explained(writer, path, *args, **kwargs):
        plans[path.rsplit("/", 1)[-1]] = writer._df._jdf.queryExecution().executedPlan().toString()
        return parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explained)
    for as_of in ("2021-06-15", "2021-06-30"):
        totals.update_totals(spark, lines, scratch, as_of)
        assert "Exchange" not in plans["current"]
        assert plans["changes"].count("Exchange") == 1  # only the sums per country and day
