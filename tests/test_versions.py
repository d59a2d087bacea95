"""The current version of each unit's day and how many versions it had."""

import datetime as dt

from pyspark.sql import functions as F

from seriescast.plans import panel
from seriescast.sources import reports as rep


def test_versions_of_odd_lines(spark):
    """Lines made up for this test: repeated, tied, without a count or a file, and landed too late."""
    day = dt.date(2021, 5, 1)
    lines = spark.createDataFrame([
        ("u1", day, 1, "2021-05-02 08:00:00", 5.0, "QAA", "Asia"),
        ("u1", day, 1, "2021-05-02 08:00:00", 5.0, "QAA", "Asia"),
        ("u1", day, 1, "2021-05-03 08:00:00", None, "QAA", "Asia"),
        ("u1", day, 2, "2021-05-03 08:00:00", 4.9, "QAA", "Asia"),
        ("u1", day, 2, "2021-05-03 08:00:00", 4.9, "QBB", None),
        ("u1", day, 2, "2021-05-03 08:00:00", None, "QCC", "Asia"),
        ("u1", day, 3, "2021-05-09 08:00:00", 9.0, "QAA", "Asia"),
        ("u2", day, None, "2021-05-02 08:00:00", 3.0, "QAA", "Asia"),
        ("u3", day, None, "2021-05-04 08:00:00", -3.0, None, None),
        ("u3", day, 7, "2021-05-02 08:00:00", 8.0, "QAA", "Asia"),
        (None, day, 7, "2021-05-02 08:00:00", None, "QAA", "Asia"),
        ("u4", None, 7, "2021-05-02 08:00:00", 8.0, "QAA", "Asia"),
    ], "location string, date date, file_id long, loaded_at string, new_cases double, iso_code string, continent string"
    ).withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))
    found = rep.latest_versions(lines, "2021-05-08").select("location", "iso_code", "continent", "count", "file_id", "versions")
    assert {tuple(r) for r in found.collect()} == {
        ("u1", "QBB", None, 4, 2, 3), ("u2", "QAA", "Asia", 3, None, 0), ("u3", None, None, -3, None, 1),
        (None, "QAA", "Asia", 0, 7, 1)}
    alone = rep.latest_versions(lines, "2021-05-08", count_versions=False)
    assert {tuple(r) for r in alone.select(*found.columns[:-1]).collect()} == {tuple(r)[:-1] for r in found.collect()}
    assert rep.latest_versions(lines.where("false"), "2021-05-08").count() == 0


def test_lines_are_shuffled_without_a_second_copy_of_their_version(spark, sf001):
    plan = panel.latest_report_versions(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    first = [line for line in plan.splitlines() if "Aggregate(key=[location" in line][-1]
    key, carried = first.split("output=")[0].split("functions=")
    assert "loaded_at" in key and "loaded_at" not in carried
