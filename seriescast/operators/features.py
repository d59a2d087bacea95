"""Model features: calendar, current level, change, rolling mean and the target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriescast.functions.dates import month_day_weekday
from seriescast.operators.series import series_window

# The six features, in the order that drives candidate enumeration.
FEATURES = ("month", "day", "weekday", "current", "diff", "rolling_mean")
# Features known for a future date, the only ones a forecast can use.
CALENDAR_FEATURES = ("month", "day", "weekday")
# Default features of a run.
DEFAULT_FEATURES = ("month", "weekday", "day")


def rolling_mean(value: str, w: Window, window: int) -> F.Column:
    """Mean of the last ``window`` rows including this one; NULL until that many exist."""
    frame = w.rowsBetween(1 - window, 0)
    return F.when(F.count(value).over(frame) == window, F.avg(value).over(frame))


def feature_table(split: DataFrame, keys: Sequence[str] = (), window: int = 5) -> DataFrame:
    """Build the six features and the next-row change target per split.

    Windows count rows, not days, restart in every (keys, split) and step over
    date gaps.  Only rows with a difference, a full rolling mean and a target
    are kept, so a split of r rows yields r - max(window - 1, 1) - 1 rows.
    Lag, lead and the rolling mean share one window node.
    """
    if window < 1:
        raise ValueError("window must be at least 1 row")
    w = series_window(keys)
    y = F.col("y")
    built = split.select(
        *keys, "split", "date", *month_day_weekday(F.col("date")),
        y.alias("current"),
        (y - F.lag("y").over(w)).alias("diff"),
        rolling_mean("y", w, window).alias("rolling_mean"),
        (F.lead("y").over(w) - y).cast("double").alias("label"),
    )
    return built.where(
        F.col("diff").isNotNull() & F.col("rolling_mean").isNotNull() & F.col("label").isNotNull())


def rolling_stats(current: DataFrame, keys: Sequence[str], value: str = "count", window: int = 5) -> DataFrame:
    """Per series in date order: first difference, rolling mean and next change."""
    w = Window.partitionBy(*keys).orderBy("date")
    v = F.col(value)
    return current.select(
        *keys, "date", v.alias(value),
        (v - F.lag(value).over(w)).alias("diff"),
        rolling_mean(value, w, window).alias("rolling_mean"),
        (F.lead(value).over(w) - v).alias("next_change"),
    )


def validation_rows(features: DataFrame) -> DataFrame:
    return features.where(F.col("split") == "valid")


def training_rows(features: DataFrame) -> DataFrame:
    return features.where(F.col("split") == "train")


def last_level(features: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The forecast anchor: ``current`` of the last validation feature row per series.

    The last validation day has no target, so this is normally the
    second-last validation day.
    """
    valid = validation_rows(features)
    return valid.groupBy(*keys).agg(
        F.max("date").alias("anchor_date"),
        F.max_by("current", "date").alias("anchor"),
    )


def normalise_features(features: Sequence[str]) -> list[str]:
    """Validate a feature list against the six known names (exact spelling)."""
    names = list(features)
    unknown = [f for f in names if f not in FEATURES]
    if not names or unknown:
        raise ValueError(f"unknown or empty feature list: {names!r}; known: {list(FEATURES)}")
    return names
