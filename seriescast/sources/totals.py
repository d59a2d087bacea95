"""Daily totals that a run brings up to date from newly landed lines alone.

A store holds, under one folder:

  current/month=<m>/     current version of each (unit, day), and the one before the last run changed it
  changes/run_date=<d>/  what the run of that date changed per country and day, by landing day
  runs/run_date=<d>/     a mark for each completed run

Adding up the changes landed by a run date gives the totals known on it, so a
store also answers for run dates before its last one.  A run that fails leaves
no mark: its changes are not read, and the next run starts from the versions
that it replaced.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.functions.dates import as_date, utc_midnight_after
from seriescast.sources import lake as lk
from seriescast.sources import reports as rep

VERSION = "iso_code string, count long, landed_day date"
CURRENT = f"location string, date date, {VERSION}, before struct<{VERSION}>"
CHANGES = "iso_code string, date date, landed_day date, delta long, units long, run_date date"


def completed_runs(spark: SparkSession, store: str) -> list[dt.date]:
    """Run dates applied so far, in order."""
    path = os.path.join(store, "runs")
    if not lk.path_exists(spark, path):
        return []
    marks = spark.read.schema("lines long, run_date date").parquet(path)
    return sorted(r["run_date"] for r in marks.select("run_date").collect())  # bounded by the calendar


def update_totals(spark: SparkSession, typed: DataFrame, store: str, as_of) -> bool:
    """Apply the lines that landed after the last run, up to the end of ``as_of``.

    Reads only those lines and the stored versions of the months they report
    on.  Returns False, and changes nothing, if ``as_of`` or a later date has
    been applied.
    """
    as_of, runs = as_date(as_of), completed_runs(spark, store)
    if runs and as_of <= runs[-1]:
        return False
    landed = typed.where(F.col("loaded_at") >= F.lit(utc_midnight_after(runs[-1]))) if runs else typed
    fresh = rep.landed_versions(landed, as_of).checkpoint()
    done = F.col("landed_day") <= F.lit(runs[-1] if runs else None).cast("date")
    versions = fresh
    path, month = os.path.join(store, "current"), F.date_trunc("month", "date").cast("date")
    if lk.path_exists(spark, path):
        # As literals, the months prune the stored partitions.
        months = [r["month"] for r in fresh.select(month.alias("month")).distinct().collect()]
        stored = spark.read.schema(f"{CURRENT}, month date").parquet(path).where(F.col("month").isin(months))
        # A version from a run without a mark gives way to the one that it replaced.
        known = F.when(done, F.struct("iso_code", "count", "landed_day")).otherwise(F.col("before"))
        stored = stored.select("location", "date", known.alias("known")).where("known is not null")
        versions = fresh.unionByName(stored.select("location", "date", "known.*"))
    # Ranges of days, cut between units, keep a unit's day together and fill few
    # month folders per task, so the versions are shuffled once for all that follows.
    order, version = rep.landing_order(), F.struct("iso_code", "count", "landed_day")
    versions = rep.with_replaced(versions.repartitionByRange("date", "location")).withColumns({
        "newest": F.lead("landed_day").over(order).isNull(),
        "before": F.last(F.when(done, version), ignorenulls=True).over(order)}).checkpoint()
    changes = rep.version_steps(versions).where(~F.coalesce(done, F.lit(False)))
    changes = changes.groupBy("iso_code", "date", "landed_day").agg(F.sum("delta").alias("delta"), F.sum("units").alias("units"))
    replace = {"partitionOverwriteMode": "dynamic"}
    changes.where("delta <> 0 or units <> 0").withColumn("run_date", F.lit(as_of)).coalesce(1).write.mode("overwrite").options(
        **replace).partitionBy("run_date").parquet(os.path.join(store, "changes"))
    versions.where("newest").select(
        "location", "date", "iso_code", "count", "landed_day", "before", month.alias("month")).write.mode("overwrite").options(
        **replace).partitionBy("month").parquet(path)
    fresh.agg(F.count("*").alias("lines")).withColumn("run_date", F.lit(as_of)).write.mode("overwrite").options(
        **replace).partitionBy("run_date").parquet(os.path.join(store, "runs"))
    return True


def stored_totals(spark: SparkSession, store: str, as_of, keys: Sequence[str] = ()) -> DataFrame:
    """``keys, date, y, units, changed_on``: the daily totals known on ``as_of``.

    ``changed_on`` is the last landing day that changed ``y`` or ``units``.
    ``keys`` is empty or ``["iso_code"]``.
    """
    changes = spark.read.schema(CHANGES).parquet(os.path.join(store, "changes")).where(
        F.col("run_date").isin(completed_runs(spark, store)) & (F.col("landed_day") <= F.lit(as_date(as_of))))
    steps = changes.groupBy(*keys, "date", "landed_day").agg(F.sum("delta").alias("delta"), F.sum("units").alias("units"))
    changed = F.when((F.col("delta") != 0) | (F.col("units") != 0), F.col("landed_day"))
    return steps.groupBy(*keys, "date").agg(F.sum("delta").alias("y"), F.sum("units").alias("units"),
                                            F.max(changed).alias("changed_on")).where("units > 0")
