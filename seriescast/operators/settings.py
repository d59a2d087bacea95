"""Checks of requested run settings before a run starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriescast.operators.features import CALENDAR_FEATURES
from seriescast.operators.forecast import ALIGNMENTS


def refusal_reason() -> F.Column:
    """The first rule a settings row breaks, or NULL when it may run.

    Rules in order: horizon below 1 day, window below 1 row, a feature list
    that is empty or names anything but the calendar features (exact
    spelling), an unknown alignment, a missing log zone, and a request
    superseded by a later one for the same run date.
    """
    bad_feature = F.exists("features", lambda f: ~f.isin(*CALENDAR_FEATURES) | f.isNull())
    later = F.max("created_at").over(Window.partitionBy("as_of")) > F.col("created_at")
    return (
        F.when(F.col("days") < 1, "days")
        .when(F.col("window") < 1, "window")
        .when((F.size("features") < 1) | bad_feature, "features")
        .when(~F.col("align").isin(*ALIGNMENTS) | F.col("align").isNull(), "align")
        .when(F.col("tz").isNull(), "tz")
        .when(later, "duplicate")
    )


def with_refusals(settings: DataFrame) -> DataFrame:
    return settings.withColumn("reason", refusal_reason())


def refused_runs(settings: DataFrame) -> DataFrame:
    """(run_id, as_of, reason) of every settings row a run must refuse."""
    return with_refusals(settings).where(F.col("reason").isNotNull()).select("run_id", "as_of", "reason")


def accepted_runs(settings: DataFrame) -> DataFrame:
    return with_refusals(settings).where(F.col("reason").isNull()).drop("reason")
