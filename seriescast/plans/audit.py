"""Jobs that check the landed data and the runs made from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriescast.functions.dates import as_date, utc_day
from seriescast.plans import params as P
from seriescast.plans.history import forecast_history
from seriescast.plans.logs import log_dedupe
from seriescast.plans.panel import typed
from seriescast.plans.runs import chosen_files, run_settings
from seriescast.sources import reports as rep
from seriescast.sources.tables import read_table

ERROR_LEVEL = 40


def reporting_gaps(spark: SparkSession, tables_dir: str, as_of=P.AS_OF) -> DataFrame:
    """Stretches of days a reporting unit skipped, up to the day before the run date.

    Features count rows, not days, so they step across these gaps silently.
    """
    last_day = as_date(as_of) - dt.timedelta(days=1)
    days = rep.known_by(typed(spark, tables_dir), as_of).select("location", "date").distinct()
    w = Window.partitionBy("location").orderBy("date")
    following = F.coalesce(F.date_sub(F.lead("date").over(w), 1), F.lit(last_day))
    gaps = days.select("location", F.date_add("date", 1).alias("first_missing"),
                       F.least(following, F.lit(last_day)).alias("last_missing"))
    return gaps.where("first_missing <= last_missing").select(
        "*", (F.datediff("last_missing", "first_missing") + 1).cast("long").alias("days"),
        (F.col("last_missing") == F.lit(last_day)).alias("still_open"))


def snapshot_changes(spark: SparkSession, tables_dir: str, first=P.VINTAGE_FIRST, last=P.VINTAGE_LAST) -> DataFrame:
    """What each run date's snapshot changed against the day before, for incremental updates.

    A snapshot can only change by lines landed on its run date, so each unit's
    day is compared along its own landing days and no snapshot is built.
    """
    w = Window.partitionBy("location", "date").orderBy("landed_day")
    versions = rep.landed_versions(typed(spark, tables_dir), last).select(
        F.col("landed_day").alias("as_of"), "location", "date",
        F.lag("iso_code").over(w).alias("old_iso_code"), "iso_code",
        F.lag("count").over(w).alias("old_count"), "count", (F.row_number().over(w) == 1).alias("new"))
    changed = F.col("new") | (F.col("count") != F.col("old_count")) | ~F.col("iso_code").eqNullSafe(
        F.col("old_iso_code"))
    return versions.where(changed & (F.col("as_of") >= F.lit(as_date(first)))).drop("new")


def run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested run: its landed file, units forecast, complete ones, and the day's errors."""
    settings = run_settings(spark, tables_dir).select("run_id", "as_of", "days")
    files = chosen_files(read_table(spark, tables_dir, "source_files")).select(F.col("run_date").alias("as_of"), "file_id")
    wanted = settings.select("run_id", F.col("days").alias("horizon")).distinct()
    written = forecast_history(spark, tables_dir).select(
        "run_id", "horizon", "location", "step", "forecast", "written_at").join(wanted, ["run_id", "horizon"])
    usable = (F.col("forecast").isNotNull() & ~F.isnan("forecast") & F.col("step").between(1, F.col("horizon")))
    # Grouping by write first keeps each group at one unit's horizon.
    writes = written.groupBy("run_id", "horizon", "location", "written_at").agg(
        F.count_distinct(F.when(usable, F.col("step"))).alias("steps"))
    units = writes.groupBy("run_id", "horizon", "location").agg(F.max_by("steps", "written_at").alias("steps"))
    forecasts = units.groupBy("run_id", F.col("horizon").alias("days")).agg(
        F.count(F.lit(1)).alias("units"), F.count_if(F.col("steps") == F.col("horizon")).alias("complete_units"))
    errors = log_dedupe(spark, tables_dir).where(F.col("levelno") >= ERROR_LEVEL).groupBy(
        utc_day(F.col("created")).alias("as_of")).agg(F.count(F.lit(1)).alias("errors"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return settings.join(files, "as_of", "left").join(forecasts, ["run_id", "days"], "left").join(
        errors, "as_of", "left").select("run_id", "as_of", "file_id", count("units"), count("complete_units"),
                                        count("errors"))
