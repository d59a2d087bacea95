"""Forecast history: rerun resolution, accuracy against later reports, revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriescast.functions.metrics import rmsle

GROUP = ("run_date", "horizon", "location")


def latest_forecast_per_run(history: DataFrame) -> DataFrame:
    """Keep only the latest write of each (run_date, horizon, location).

    A rerun replaces the earlier write of the same run date and horizon; a
    rerun with another horizon is its own group.  NaN forecasts are kept.
    """
    w = Window.partitionBy(*GROUP)
    latest = history.withColumn("_last", F.max("written_at").over(w)).where(
        F.col("written_at") == F.col("_last"))
    per_step = latest.groupBy(*GROUP, "step").agg(
        F.max(F.struct("date", "forecast", "written_at")).alias("r"))
    return per_step.select(*GROUP, "step", "r.date", "r.forecast", "r.written_at")


def forecast_accuracy(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Score forecasts against counts reported later, per (run_date, horizon, location).

    Pairs join on (location, date).  A NaN or negative forecast is invalid;
    rmsle uses the valid pairs with a non-negative actual.
    """
    pairs = forecasts.join(actuals.select("location", "date", F.col("count").alias("actual")),
                           ["location", "date"])
    f = F.col("forecast")
    nan = F.isnan(f)
    usable = (~nan) & (f >= 0) & (F.col("actual") >= 0)
    return pairs.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(nan | (f < 0), 1).otherwise(0)).cast("long").alias("n_invalid"),
        rmsle(F.when(usable, F.col("actual")), F.when(usable, f)).alias("rmsle"),
        F.avg(F.when(~nan, f - F.col("actual"))).alias("mean_error"),
    )


def revision_drift(forecasts: DataFrame, horizon: int = 10) -> DataFrame:
    """How each unit's forecast for a date moved since the previous run."""
    rows = forecasts.where((F.col("horizon") == horizon) & F.col("forecast").isNotNull() & ~F.isnan("forecast"))
    w = Window.partitionBy("location", "date").orderBy("run_date")
    drift = rows.select(
        "location", "date", "run_date",
        F.lag("run_date").over(w).alias("previous_run_date"),
        (F.col("forecast") - F.lag("forecast").over(w)).alias("change"),
    )
    return drift.where(F.col("previous_run_date").isNotNull())


def run_forecast(history: DataFrame, run_date, horizon: int) -> DataFrame:
    """The latest write of one run date and horizon, per unit: (location, step, date, forecast)."""
    rows = history.where((F.col("run_date") == F.lit(run_date)) & (F.col("horizon") == horizon))
    return latest_forecast_per_run(rows).select("location", "step", "date", "forecast")
