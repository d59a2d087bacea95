"""Daily series: sums, negative-day filter, time splits and the naive baseline."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriescast.functions.dates import as_date
from seriescast.sources.reports import version_changes

TRAIN = "train"
VALID = "valid"


def daily_total(current: DataFrame, keys: Sequence[str] = (), value: str = "count") -> DataFrame:
    """Sum the current count of every unit per (keys, date).

    Negative lines and subtotal rows are summed like any other; dates with no
    line stay absent.  Hash aggregation combines map-side before the shuffle.
    """
    return current.groupBy(*keys, "date").agg(F.sum(value).cast("long").alias("y"))


def drop_negative_days(series: DataFrame) -> DataFrame:
    """Drop days whose *total* is negative; the lines inside the sums are untouched."""
    return series.where(F.col("y") >= 0)


def split_fixed(series: DataFrame, start, cut, end) -> DataFrame:
    """Label days 'train' (start < date < cut) or 'valid' (cut <= date <= end).

    Other days are dropped.  The outer range is a plain filter so it can be
    pushed below the aggregation to the scan.
    """
    start, cut, end = as_date(start), as_date(cut), as_date(end)
    d = F.col("date")
    split = F.when((d > F.lit(start)) & (d < F.lit(cut)), TRAIN).when(
        (d >= F.lit(cut)) & (d <= F.lit(end)), VALID)
    bounded = series.where(((d > F.lit(start)) | (d >= F.lit(cut))) & (d <= F.lit(end)))
    return bounded.withColumn("split", split).where(F.col("split").isNotNull())


def rolling_bounds(as_of, holdout_days: int = 22) -> tuple[dt.date, dt.date]:
    """Validation runs from ``as_of - holdout_days`` to the day before ``as_of``."""
    a = as_date(as_of)
    return a - dt.timedelta(days=holdout_days), a - dt.timedelta(days=1)


def split_rolling(series: DataFrame, as_of, start, holdout_days: int = 22) -> DataFrame:
    """Split relative to the run date: the last ``holdout_days`` days before it
    validate, the days after ``start`` and before them train."""
    cut, end = rolling_bounds(as_of, holdout_days)
    return split_fixed(series, start, cut, end)


def series_window(keys: Sequence[str]) -> Window:
    """Rows of one split of one series in date order.

    With no keys each split is one window partition; that is safe only on a
    daily series (one row per day), never on raw lines.
    """
    return Window.partitionBy(*keys, "split").orderBy("date")


def lag_baseline(split: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Attach the previous row's level of the same split as the naive forecast."""
    return split.withColumn("baseline", F.lag("y").over(series_window(keys)))


def prepared_split(current: DataFrame, keys: Sequence[str], as_of, start, holdout_days: int = 22) -> DataFrame:
    """Daily series per key, negative days dropped, split by the run date."""
    cut, end = rolling_bounds(as_of, holdout_days)
    # Keep only days the split can use before summing: the filter reaches the scan.
    d = F.col("date")
    bounded = current.where(((d > F.lit(as_date(start))) | (d >= F.lit(cut))) & (d <= F.lit(end)))
    return split_rolling(drop_negative_days(daily_total(bounded, keys)), as_of, start, holdout_days)


def daily_total_vintages(typed: DataFrame, first_as_of, last_as_of, keys: Sequence[str] = ()) -> DataFrame:
    """The daily series as known on every run date from ``first_as_of`` to ``last_as_of``.

    Built from the changes of each unit's current count over landing days:
    a running sum of changes per date over run dates gives each vintage.
    Work grows with the lines plus the output, not lines x run dates.
    """
    first, last = as_date(first_as_of), as_date(last_as_of)
    changes = version_changes(typed, last)
    eff = F.greatest(F.col("landed_day"), F.lit(first)).alias("as_of")
    per_day = changes.groupBy(*keys, "date", eff).agg(
        F.sum("delta").cast("long").alias("delta"),
        F.sum("units").alias("units"),
    ).checkpoint()  # read twice below
    # Each date appears in every vintage from the first run date that knows it.
    starts = per_day.groupBy(*keys, "date").agg(F.min("as_of").alias("from_as_of"))
    grid = starts.select(*keys, "date", F.explode(
        F.sequence(F.col("from_as_of"), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("as_of"))
    w = Window.partitionBy(*keys, "date").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    joined = grid.join(per_day, [*keys, "date", "as_of"], "left")
    return joined.select(
        "as_of", *keys, "date",
        F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("long").alias("y"),
        F.sum(F.coalesce("units", F.lit(0))).over(w).alias("units"),
    ).where("units > 0").drop("units")
