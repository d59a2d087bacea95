"""Multi-day forecasts: horizon, anchors and accumulated predicted changes.

A forecast adds predicted next-day changes to an anchor level.  No
prediction feeds a later feature (only calendar features can be forecast), so
the whole horizon is scored in one batch and accumulated with a running sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriescast.functions.dates import as_date, month_day_weekday
from seriescast.operators.features import CALENDAR_FEATURES, last_level, validation_rows

RUN_DATE = "run_date"
LAST_OBSERVATION = "last_observation"
ALIGNMENTS = (RUN_DATE, LAST_OBSERVATION)


def check_horizon(days: int) -> int:
    if not isinstance(days, int) or isinstance(days, bool) or days < 1:
        raise ValueError(f"the forecast horizon must be a whole number of days >= 1, got {days!r}")
    return days


def check_calendar(features: Sequence[str]) -> list[str]:
    """Only calendar features are known for future dates."""
    feats = list(features)
    bad = [f for f in feats if f not in CALENDAR_FEATURES]
    if not feats or bad:
        raise ValueError(f"a forecast model may use only calendar features {list(CALENDAR_FEATURES)}, got {feats}")
    return feats


def horizon_dates(spark, as_of, days: int) -> DataFrame:
    """``days`` consecutive dates starting on the run date, with calendar features."""
    check_horizon(days)
    start = as_date(as_of)
    steps = spark.range(1, days + 1).select(F.col("id").cast("int").alias("step"))
    dates = steps.withColumn("date", F.date_add(F.lit(start), F.col("step") - 1))
    return dates.select("step", "date", *month_day_weekday(F.col("date")))


def anchor_horizon(anchors: DataFrame, keys: Sequence[str], as_of, days: int) -> DataFrame:
    """Every anchor row repeated for each horizon step (1..days) with its date.

    Each anchor row fans out to ``days`` rows by itself (an explode of the
    step numbers), so no join is needed.
    """
    check_horizon(days)
    start = as_date(as_of)
    fanned = anchors.select(*keys, "anchor", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("step"))
    fanned = fanned.withColumn("date", F.date_add(F.lit(start), F.col("step") - 1))
    return fanned.select(*keys, F.col("step").cast("int").alias("step"), "anchor", "date",
                         *month_day_weekday(F.col("date")))


def run_date_anchors(features: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anchors for ``run_date`` alignment: level of the last complete validation feature row."""
    return last_level(features, keys)


def last_observation_anchors(split: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anchors for ``last_observation`` alignment: the last observed validation level."""
    return validation_rows(split).groupBy(*keys).agg(
        F.max("date").alias("anchor_date"), F.max_by("y", "date").alias("anchor"))


def forecast_rows(anchors: DataFrame, keys: Sequence[str], as_of, days: int,
                  align: str = RUN_DATE) -> DataFrame:
    """Rows to score for a forecast: keys, step, date, anchor and calendar features.

    ``run_date``: step k is dated as_of + k - 1 and scored with its own
    calendar.  ``last_observation``: step k is dated d + k, where d is the
    anchor's date, and scored with the calendar of d + k - 1, the day whose
    change leads to it.
    """
    check_horizon(days)
    if align not in ALIGNMENTS:
        raise ValueError(f"align must be one of {ALIGNMENTS}, got {align!r}")
    if align == RUN_DATE:
        return anchor_horizon(anchors, keys, as_of, days).withColumn("feature_date", F.col("date"))
    fanned = anchors.select(*keys, "anchor", "anchor_date",
                            F.explode(F.sequence(F.lit(1), F.lit(days))).alias("step"))
    fanned = fanned.withColumn("date", F.date_add(F.col("anchor_date"), F.col("step"))).withColumn(
        "feature_date", F.date_add(F.col("anchor_date"), F.col("step") - 1))
    return fanned.select(*keys, F.col("step").cast("int").alias("step"), "anchor", "date", "feature_date",
                         *month_day_weekday(F.col("feature_date")))


def accumulate_changes(pred: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """forecast = anchor + running sum of predicted changes up to each step.

    Neither rounded nor clamped.  The window holds one series' horizon.
    """
    w = Window.partitionBy(*keys).orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return pred.select(*keys, "step", "date",
                       (F.col("anchor") + F.sum("prediction").over(w)).cast("double").alias("forecast"))
