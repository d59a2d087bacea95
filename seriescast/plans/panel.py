"""Jobs over report lines: typing, cleaning, versions, daily series and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.functions import cleaning
from seriescast.functions.dates import as_date, iso_text, month_day_weekday, utc_day
from seriescast.functions.metrics import guarded_rmsle, rmsle
from seriescast.operators import features as feat
from seriescast.operators import reporting, series
from seriescast.operators.forecast import anchor_horizon
from seriescast.plans import params as P
from seriescast.sources import reports as rep
from seriescast.sources.tables import read_table


def raw_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "case_reports")


def typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.typed_reports(raw_reports(spark, tables_dir))


def current(spark: SparkSession, tables_dir: str, as_of=P.AS_OF, count_versions: bool = False) -> DataFrame:
    return rep.latest_versions(typed(spark, tables_dir), as_of, count_versions)


def typed_case_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report lines read by column name into typed columns (day parsed, NaN -> NULL)."""
    return typed(spark, tables_dir)


def quarantine_bad_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose day cannot be read, with the reason, written to their own table and read back."""
    from seriescast.sources import lake as lk

    path = lk.quarantine_path(lk.lake_for(spark, tables_dir, "quarantine"))
    rep.quarantined_reports(raw_reports(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def latest_report_versions(spark: SparkSession, tables_dir: str, as_of=P.AS_OF) -> DataFrame:
    """The snapshot known on the run date: current version of each unit's day."""
    return current(spark, tables_dir, as_of, count_versions=True).select(
        "location", "date", "iso_code", "count", "file_id", "loaded_at", "versions")


def repair_missing_counts(spark: SparkSession, tables_dir: str, as_of=P.AS_OF) -> DataFrame:
    """Missing daily counts filled from the feed's running totals, and where the two disagree."""
    return rep.repaired_counts(raw_reports(spark, tables_dir), as_of)


def fill_missing_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 29 panel columns in order with every missing value replaced by zero."""
    return cleaning.fill_missing(raw_reports(spark, tables_dir).select(*rep.PANEL_COLUMNS))


def mask_non_digit_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-digit character of the test-units text turned into '0'."""
    raw = raw_reports(spark, tables_dir)
    return raw.select("location", "file_id", F.col("tests_units").alias("raw"),
                      cleaning.mask_non_digits(F.col("tests_units")).alias("masked"))


def zero_non_numeric_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A whole test-units cell replaced by '0' when it holds anything but digits."""
    raw = raw_reports(spark, tables_dir)
    return raw.select("location", "file_id", F.col("tests_units").alias("raw"),
                      cleaning.zero_non_digit_cells(F.col("tests_units")).alias("cleaned"))


def truncate_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count and age shares as integers toward zero, missing values as 0."""
    raw = raw_reports(spark, tables_dir)
    return raw.select("location", "file_id",
                      *[cleaning.truncate_count(F.col(c)).alias(c)
                        for c in ("new_cases", "aged_65_older", "aged_70_older")])


def encode_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes 0..k-1 for country codes and continents in sorted order (NULL as 'nan')."""
    return reporting.encode_labels(raw_reports(spark, tables_dir), ["iso_code", "continent"])


def null_fraction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of missing values in each column of the report lines."""
    return reporting.null_fractions(raw_reports(spark, tables_dir))


def late_and_restated_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit: days, days first landed late, restated days and the largest restatement."""
    lines = typed(spark, tables_dir).where(F.col("date").isNotNull()).select(
        "location", "date", "loaded_at", "file_id", cleaning.truncate_count(F.col("new_cases")).alias("count"))
    order = F.struct("loaded_at", "file_id", "count")
    per_day = lines.groupBy("location", "date").agg(
        F.min("loaded_at").alias("first_loaded"),
        F.count_distinct("count").alias("counts"),
        F.min(order).alias("first"),
        F.max(order).alias("last"),
    )
    late = utc_day(F.col("first_loaded")) > F.date_add(F.col("date"), 1)
    return per_day.groupBy("location").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("late_days"),
        F.sum(F.when(F.col("counts") > 1, 1).otherwise(0)).cast("long").alias("restated_days"),
        F.coalesce(F.max(F.abs(F.col("last.count") - F.col("first.count"))), F.lit(0)).cast("long")
        .alias("max_abs_change"),
    )


def daily_total(spark: SparkSession, tables_dir: str, as_of=P.AS_OF) -> DataFrame:
    """One total per day of every unit's current count (no location excluded)."""
    return series.daily_total(current(spark, tables_dir, as_of))


def daily_total_by_country(spark: SparkSession, tables_dir: str, as_of=P.AS_OF) -> DataFrame:
    """Daily series per country code."""
    return series.daily_total(current(spark, tables_dir, as_of), ["iso_code"])


def daily_total_by_continent(spark: SparkSession, tables_dir: str, as_of=P.AS_OF) -> DataFrame:
    """Daily series per continent (a missing continent is its own group)."""
    return series.daily_total(current(spark, tables_dir, as_of), ["continent"])


def daily_total_vintages(spark: SparkSession, tables_dir: str, first=P.VINTAGE_FIRST,
                         last=P.VINTAGE_LAST) -> DataFrame:
    """The total daily series as it was known on each run date, for honest backtests."""
    return series.daily_total_vintages(typed(spark, tables_dir), first, last)


def daily_total_revisions(spark: SparkSession, tables_dir: str, first=P.VINTAGE_FIRST,
                          last=P.VINTAGE_LAST) -> DataFrame:
    """How each day's total was revised across run dates.

    Per date of the last vintage: the first run date that knew it and the
    total then, the final total, how many run dates changed it, and the last
    run date that did.  Late and restated lines show up as revisions.
    """
    vint = series.daily_total_vintages(typed(spark, tables_dir), first, last)
    from pyspark.sql import Window

    w = Window.partitionBy("date").orderBy("as_of")
    marked = vint.withColumn("changed", F.lag("y").over(w).isNotNull() & (F.lag("y").over(w) != F.col("y")))
    return marked.groupBy("date").agg(
        F.min("as_of").alias("first_as_of"),
        F.min_by("y", "as_of").alias("first_y"),
        F.max_by("y", "as_of").alias("final_y"),
        F.sum(F.col("changed").cast("long")).alias("revisions"),
        F.max(F.when(F.col("changed"), F.col("as_of"))).alias("last_revised"),
    )


def anchor_revision_effect(spark: SparkSession, tables_dir: str, first=P.VINTAGE_FIRST, last=P.VINTAGE_LAST,
                           holdout=P.HOLDOUT_DAYS, window=P.WINDOW) -> DataFrame:
    """How far each run's forecast anchor moved once late and restated lines landed.

    For every run date: the anchor of the total series as known then (the
    level of its last complete validation feature row: validation days are
    the ``holdout`` days before the run date, negative days dropped, ``window``
    rows of rolling mean) and the final total of that anchor day in the last
    vintage.  Run dates whose validation split is too short have no anchor.
    """
    from pyspark.sql import Window

    vint = series.daily_total_vintages(typed(spark, tables_dir), first, last).where(F.col("y") >= 0)
    valid = vint.where((F.col("date") >= F.date_sub("as_of", holdout)) & (F.col("date") < F.col("as_of")))
    w = Window.partitionBy("as_of").orderBy("date")
    ranked = valid.select("as_of", "date", "y", F.row_number().over(w).alias("k"),
                          F.count(F.lit(1)).over(Window.partitionBy("as_of")).alias("r"))
    # Row k has a difference and a full rolling mean from k = window (at least 2), and a target
    # while k < r; the anchor is the last such row.
    first_full = max(window, 2)
    anchors = ranked.where((F.col("k") == F.col("r") - 1) & (F.col("k") >= first_full)).select(
        "as_of", F.col("date").alias("anchor_date"), F.col("y").alias("anchor"))
    final = vint.where(F.col("as_of") == F.lit(as_date(last))).select(
        F.col("date").alias("anchor_date"), F.col("y").alias("final_level"))
    return anchors.join(final, "anchor_date", "left").select(
        "as_of", "anchor_date", "anchor", "final_level", (F.col("final_level") - F.col("anchor")).alias("revision"))


def nonnegative_daily_series(spark: SparkSession, tables_dir: str, as_of=P.AS_OF) -> DataFrame:
    """Daily totals without the days whose total is negative."""
    return series.drop_negative_days(daily_total(spark, tables_dir, as_of))


def calendar_features(spark: SparkSession, tables_dir: str, as_of=P.AS_OF) -> DataFrame:
    """Month, day, weekday (Monday = 0) and ISO text of every day of the daily series."""
    daily = daily_total(spark, tables_dir, as_of)
    return daily.select("date", *month_day_weekday(F.col("date")), iso_text(F.col("date")).alias("iso_text"))


def split_of(spark, tables_dir, keys=(), as_of=P.AS_OF, start=P.START, holdout=P.HOLDOUT_DAYS) -> DataFrame:
    return series.prepared_split(current(spark, tables_dir, as_of), list(keys), as_of, start, holdout)


def rolling_split(spark: SparkSession, tables_dir: str, as_of=P.AS_OF, start=P.START,
                  holdout=P.HOLDOUT_DAYS) -> DataFrame:
    """Training and validation days relative to the run date, with the naive baseline."""
    split = split_of(spark, tables_dir, (), as_of, start, holdout)
    return series.lag_baseline(split).select("date", "y", "split", "baseline")


def fixed_split(spark: SparkSession, tables_dir: str, start=P.FIXED_START, cut=P.FIXED_CUT,
                end=P.FIXED_END) -> DataFrame:
    """The daily series split with explicit bounds."""
    s = nonnegative_daily_series(spark, tables_dir)
    return series.split_fixed(s, start, cut, end).select("date", "y", "split")


def lag_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous day's level as the naive forecast on every country series row."""
    split = series.lag_baseline(split_of(spark, tables_dir, ["iso_code"]), ["iso_code"])
    return split.select("iso_code", "date", "split", "y", "baseline",
                        (F.col("y") - F.col("baseline")).alias("diff"))


def split_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of each split of every country series."""
    return reporting.split_shape(split_of(spark, tables_dir, ["iso_code"]), ["iso_code"])


def series_preview(spark: SparkSession, tables_dir: str, rows: int = P.PREVIEW_ROWS) -> DataFrame:
    """The first days of the training and the validation split."""
    split = series.lag_baseline(split_of(spark, tables_dir))
    return reporting.preview(split, rows).select("split", "position", "date", "y", "baseline")


def baseline_scores(split: DataFrame, keys=()) -> DataFrame:
    valid = series.lag_baseline(split, keys).where(
        (F.col("split") == series.VALID) & F.col("baseline").isNotNull())
    return valid.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), rmsle(F.col("y"), F.col("baseline")).alias("rmsle"))


def baseline_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How wrong 'same as yesterday' is over the validation days of the total series."""
    out = baseline_scores(split_of(spark, tables_dir))
    return out.select("n", "rmsle", (F.col("rmsle") * 100).alias("rmsle_x100"))


def baseline_error_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive holdout error for every country series at once."""
    return baseline_scores(split_of(spark, tables_dir, ["iso_code"]), ["iso_code"])


def features_of(spark, tables_dir, keys=(), window=P.WINDOW, **kw) -> DataFrame:
    return feat.feature_table(split_of(spark, tables_dir, keys, **kw), list(keys), window)


FEATURE_COLUMNS = ("split", "date", "month", "day", "weekday", "current", "diff", "rolling_mean", "label")


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six features and next-day change target per split of the total series."""
    return features_of(spark, tables_dir).select(*FEATURE_COLUMNS)


def feature_table_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features and target for every country series, each isolated from the others."""
    return features_of(spark, tables_dir, ["iso_code"]).select("iso_code", *FEATURE_COLUMNS)


def last_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast anchor per country: level in its last complete validation feature row."""
    return feat.last_level(features_of(spark, tables_dir, ["iso_code"]), ["iso_code"])


def anchor_horizon_by_country(spark: SparkSession, tables_dir: str, as_of=P.AS_OF, days=P.DAYS) -> DataFrame:
    """Each country's anchor level attached to every date of the horizon."""
    anchors = feat.last_level(features_of(spark, tables_dir, ["iso_code"]), ["iso_code"])
    return anchor_horizon(anchors, ["iso_code"], as_of, days).select("iso_code", "step", "anchor", "date", "weekday")


def series_readiness_by_country(spark: SparkSession, tables_dir: str, window=P.WINDOW) -> DataFrame:
    """Per country: days and feature rows in each split, and whether a keyed run can use it."""
    return reporting.readiness(split_of(spark, tables_dir, ["iso_code"]), ["iso_code"], window)


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points behind the run's charts: daily totals, split days and next-day change."""
    daily = daily_total(spark, tables_dir).checkpoint()  # one row per day, read for each chart
    split = series.split_rolling(series.drop_negative_days(daily), P.AS_OF, P.START, P.HOLDOUT_DAYS)
    return reporting.chart_points(daily, split)


def constant_change_score(spark: SparkSession, tables_dir: str, change: float = 0.0) -> DataFrame:
    """Holdout error per country when the next-day change is predicted as a constant."""
    valid = feat.validation_rows(features_of(spark, tables_dir, ["iso_code"]))
    actual = F.col("current") + F.col("label")
    predicted = F.col("current") + F.lit(float(change))
    return valid.groupBy("iso_code").agg(*guarded_rmsle(actual, predicted))


def rolling_mean_by_location(spark: SparkSession, tables_dir: str, window=P.WINDOW) -> DataFrame:
    """Rolling mean, first difference and next change of each unit's current counts."""
    return feat.rolling_stats(current(spark, tables_dir), ["location"], "count", window)
