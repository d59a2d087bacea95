"""Jobs over the forecast history: rerun resolution, accuracy, revisions, publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.operators import history as hist
from seriescast.plans import params as P
from seriescast.plans.panel import current
from seriescast.sources import lake as lk
from seriescast.sources.tables import read_table

LATEST_COLUMNS = ("run_date", "horizon", "location", "step", "date", "forecast", "written_at")


def forecast_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forecast_history")


def latest_forecast_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One forecast per run date, horizon and unit, a rerun replacing the earlier write.

    The resolved history is stored partitioned by run date and horizon
    (replacing only those partitions) and read back.
    """
    latest = hist.latest_forecast_per_run(forecast_history(spark, tables_dir))
    lake = lk.lake_for(spark, tables_dir, "forecast_history")
    lk.write_history(latest, lake)
    stored = spark.read.parquet(lk.history_path(lake))
    return stored.select(F.col("run_date").cast("date"), F.col("horizon").cast("int"), "location",
                         "step", "date", "forecast", "written_at")


def forecast_accuracy(spark: SparkSession, tables_dir: str, as_of=P.AS_OF) -> DataFrame:
    """Published forecasts scored against the counts reported later, per run and unit."""
    latest = hist.latest_forecast_per_run(forecast_history(spark, tables_dir))
    return hist.forecast_accuracy(latest, current(spark, tables_dir, as_of))


def forecast_revision_drift(spark: SparkSession, tables_dir: str, horizon: int = P.DAYS) -> DataFrame:
    """How each unit's forecast for a date moved between consecutive runs."""
    latest = hist.latest_forecast_per_run(forecast_history(spark, tables_dir))
    return hist.revision_drift(latest, horizon)


def publish_latest_forecast(spark: SparkSession, tables_dir: str, run_date=P.AS_OF,
                            horizon: int = P.DAYS) -> DataFrame:
    """Expose the newest run's forecast per unit at the fixed published location.

    The published copy is replaced as a whole; a run without rows publishes
    nothing and leaves the previous copy in place.
    """
    rows = hist.run_forecast(forecast_history(spark, tables_dir), run_date, horizon)
    lake = lk.lake_for(spark, tables_dir, "published_by_location")
    if not lk.publish(rows, lake):
        return rows
    return spark.read.parquet(lk.published_path(lake))
