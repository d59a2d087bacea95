"""The backfill runs every accepted setting as its own run within one job."""

from pyspark.sql import functions as F

from seriescast.operators.settings import accepted_runs
from seriescast.plans import runs
from seriescast.sources import lake as lk


def test_each_accepted_run_forecasts_its_own_horizon(spark, sf001, scratch):
    out = runs.backfill_forecast_runs(spark, sf001, scratch).cache()
    settings = accepted_runs(runs.run_settings(spark, sf001)).select(
        "run_id", "days", F.array_contains("keys", "iso_code").alias("by_country"))
    steps = out.groupBy("run_id", "series").agg(F.max("step").alias("last"), F.count(F.lit(1)).alias("n"))
    joined = steps.join(settings, "run_id")
    assert joined.count() == steps.count() > 0
    assert joined.where((F.col("last") != F.col("days")) | (F.col("n") != F.col("days"))).count() == 0
    keyed = joined.where(F.col("by_country")).select("series").distinct().collect()
    assert keyed and all(r.series != "total" for r in keyed)
    assert joined.where(~F.col("by_country") & (F.col("series") != "total")).count() == 0
    refused = runs.validate_run_settings(spark, sf001).select("run_id")
    assert out.join(refused, "run_id").count() == 0

    stored = spark.read.parquet(lk.history_path(scratch)).select("run_id", "location", "step", "date", "forecast")
    assert sorted(stored.collect()) == sorted(out.select("run_id", "series", "step", "date", "forecast").collect())

    # Runs that ask for a search use the list it found; the others use their own.
    lists = out.select("run_id", "series", F.col("features").alias("used")).distinct().join(
        runs.run_settings(spark, sf001).select("run_id", "search", "features"), "run_id").collect()
    assert all(r["used"] == r["features"] for r in lists if not r["search"])
    assert any(r["used"] != r["features"] for r in lists if r["search"])
    assert all(set(r["used"]) <= {"month", "day", "weekday"} for r in lists)
    out.unpersist()
