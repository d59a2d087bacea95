"""Report lines: typing, quarantine and versioning.

A report line is one reporting unit's figures for one day as landed from a
daily file.  Lines land late, are restated with new counts and repeat when a
file is fetched twice, so every consumer works from the *current version* of
each (location, day) as known on a run date.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seriescast.functions.cleaning import nan_to_null, truncate_count
from seriescast.functions.dates import parse_report_day, trim_space, utc_day, utc_midnight_after

# Columns the forecasting job cannot run without.
REQUIRED_COLUMNS = ("iso_code", "continent", "date", "new_cases", "aged_65_older", "aged_70_older")

# The 29 panel columns kept by the forecasting job, in their published order.
PANEL_COLUMNS = (
    "iso_code", "continent", "date", "total_cases", "total_cases_per_million",
    "new_cases_per_million", "total_tests", "new_tests", "total_tests_per_thousand",
    "new_tests_per_thousand", "new_tests_smoothed", "new_tests_smoothed_per_thousand",
    "tests_units", "stringency_index", "population", "population_density", "median_age",
    "aged_65_older", "aged_70_older", "gdp_per_capita", "extreme_poverty",
    "cardiovasc_death_rate", "diabetes_prevalence", "female_smokers", "male_smokers",
    "handwashing_facilities", "hospital_beds_per_thousand", "life_expectancy", "new_cases",
)


def require_columns(df: DataFrame, columns=REQUIRED_COLUMNS) -> DataFrame:
    """Fail early, naming every required column the input lacks."""
    if df is None or not isinstance(df, DataFrame):
        raise TypeError("expected a Spark DataFrame of report lines")
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError("report lines lack required columns: " + ", ".join(missing))
    return df


# Text columns of a panel; every other known column is a number.
TEXT_COLUMNS = ("iso_code", "continent", "location", "date", "tests_units")


def cast_panel(raw: DataFrame) -> DataFrame:
    """Type a panel read as text (CSV), binding columns by header name.

    Known measures become DOUBLE (unreadable text gives NULL), ``file_id``
    BIGINT and ``loaded_at`` TIMESTAMP; text columns and unknown extra
    columns are kept as they are.
    """
    def typed(c: str) -> F.Column:
        if c in TEXT_COLUMNS or c not in (*PANEL_COLUMNS, "file_id", "loaded_at"):
            return F.col(c)
        target = {"file_id": "bigint", "loaded_at": "timestamp"}.get(c, "double")
        return F.col(c).try_cast(target).alias(c)

    return raw.select(*[typed(c) for c in raw.columns])


def typed_reports(raw: DataFrame) -> DataFrame:
    """Select report columns by name and type them.

    ``date`` becomes a DATE (NULL when it cannot be read), and NaN counts and
    age shares become NULL.  Repeated lines are kept.
    """
    require_columns(raw)
    return raw.select(
        "iso_code", "continent", "location",
        parse_report_day(F.col("date")).alias("date"),
        nan_to_null(F.col("new_cases")).alias("new_cases"),
        nan_to_null(F.col("aged_65_older")).alias("aged_65_older"),
        nan_to_null(F.col("aged_70_older")).alias("aged_70_older"),
        "tests_units", "file_id", "loaded_at",
    )


def quarantined_reports(raw: DataFrame) -> DataFrame:
    """Lines whose day cannot be read, with a reason.

    ``missing_date`` for NULL or blank text, ``bad_date`` for anything else
    that is not a real day in an accepted spelling.
    """
    day = parse_report_day(F.col("date"))
    blank = F.col("date").isNull() | (trim_space(F.col("date")) == "")
    return raw.where(day.isNull()).select(
        "location", "date", "file_id", "loaded_at",
        F.when(blank, "missing_date").otherwise("bad_date").alias("reason"),
    )


def known_by(typed: DataFrame, as_of) -> DataFrame:
    """Lines with a valid day that were landed before the end of UTC day ``as_of``.

    The bound is a plain timestamp comparison so it reaches the Parquet scan.
    """
    cutoff = utc_midnight_after(as_of)
    return typed.where(F.col("date").isNotNull() & (F.col("loaded_at") < F.lit(cutoff)))


def _version_rank() -> F.Column:
    # Winner order of a (location, day): latest landing, then larger file id,
    # then larger count (NULL lowest).  The remaining fields only break exact ties.
    return F.struct(
        F.col("loaded_at"), F.col("file_id"), F.col("new_cases"),
        F.col("iso_code"), F.col("continent"),
    )


def latest_versions(typed: DataFrame, as_of, count_versions: bool = True) -> DataFrame:
    """One row per (location, date): the current version as known on ``as_of``.

    ``versions`` is the number of distinct (file_id, loaded_at) of the day.  To
    count them, lines are first reduced to the best one of each version, which
    takes a shuffle of its own; leave them out where they are not needed.

    Partial aggregation runs map-side in both steps, so a unit or day with many
    lines never lands in one task as raw rows.
    """
    lines, counted = known_by(typed, as_of), []
    if count_versions:
        best = F.max(F.struct("new_cases", "iso_code", "continent")).alias("best")
        lines = lines.groupBy("location", "date", "file_id", "loaded_at").agg(best).select(
            "location", "date", "file_id", "loaded_at", "best.*")
        counted = [F.count("file_id").alias("versions")]  # a line without a file is no version
    agg = lines.groupBy("location", "date").agg(F.max(_version_rank()).alias("w"), *counted)
    return agg.select(
        "location", "date",
        F.col("w.iso_code").alias("iso_code"),
        F.col("w.continent").alias("continent"),
        truncate_count(F.col("w.new_cases")).alias("count"),
        F.col("w.file_id").alias("file_id"),
        F.col("w.loaded_at").alias("loaded_at"),
        *(["versions"] if count_versions else []),
    )


def landed_versions(typed: DataFrame, last_as_of) -> DataFrame:
    """The current version of each (location, day) after every landing day that brought lines for it.

    Since the winner order starts with ``loaded_at``, a landing day's best line
    is the current version until the next one.
    """
    known = known_by(typed, last_as_of).withColumn("landed_day", utc_day(F.col("loaded_at")))
    per_day = known.groupBy("location", "date", "landed_day").agg(F.max(_version_rank()).alias("w"))
    return per_day.select("location", "date", "landed_day", F.col("w.iso_code").alias("iso_code"),
                          truncate_count(F.col("w.new_cases")).alias("count"))


def version_changes(typed: DataFrame, last_as_of) -> DataFrame:
    """How each (location, day)'s current count changes over all landing days up to a run date."""
    return version_steps(with_replaced(landed_versions(typed, last_as_of)))


def landing_order() -> WindowSpec:
    """The versions of a (location, day) in the order in which they landed."""
    return Window.partitionBy("location", "date").orderBy("landed_day")


def with_replaced(versions: DataFrame) -> DataFrame:
    """Each version with the one that it replaces (``old``; ``old.none`` for a first version)."""
    w = landing_order()
    return versions.withColumn("old", F.struct(
        F.lag("iso_code").over(w).alias("iso_code"), F.coalesce(F.lag("count").over(w), F.lit(0)).alias("count"),
        (F.row_number().over(w) == 1).alias("none")))


def version_steps(replaced: DataFrame) -> DataFrame:
    """How each (location, day)'s current count changes over landing days, from ``with_replaced``.

    Each row adds ``delta`` to the count and ``units`` to the number of units
    of its country on ``date``, from ``landed_day`` on.  A first version adds
    its full count and one unit.  A later one adds the difference, or, if it
    names another country, takes the old count and the unit from the old
    country and adds the new ones to the new country.  Summing over landed days
    up to a run date gives that run's view, without copying the lines once per
    run date.
    """
    change = lambda code, delta, units: F.struct(
        code.alias("iso_code"), delta.cast("long").alias("delta"), F.lit(units).alias("units"))
    new, old = F.col("count"), F.col("old.count")
    changes = F.when(F.col("old.none"), F.array(change(F.col("iso_code"), new, 1))).when(
        F.col("iso_code").eqNullSafe(F.col("old.iso_code")), F.array(change(F.col("iso_code"), new - old, 0))).otherwise(
        F.array(change(F.col("old.iso_code"), -old, -1), change(F.col("iso_code"), new, 1)))
    return replaced.select("location", "date", "landed_day", F.inline(changes))


def repaired_counts(raw: DataFrame, as_of) -> DataFrame:
    """The current count of each (location, day), a missing one taken from the feed's running totals.

    ``implied`` is the day's total less that of the calendar day before, and
    ``gap`` what the reported count has more than that.  A count that is
    missing in both ways is 0.
    """
    known = known_by(raw.select("location", parse_report_day(F.col("date")).alias("date"), "iso_code", "continent",
                                "file_id", "loaded_at", *(nan_to_null(F.col(c)).alias(c) for c in ("new_cases", "total_cases"))),
                     as_of)
    rank = F.struct("loaded_at", "file_id", "new_cases", "iso_code", "continent", "total_cases")
    rows = known.groupBy("location", "date").agg(F.max(rank).alias("w")).select(
        "location", "date", F.col("w.new_cases").cast("long").alias("reported"), F.col("w.total_cases").cast("long").alias("total"))
    w = Window.partitionBy("location").orderBy("date")
    before = F.when(F.lag("date").over(w) == F.date_sub("date", 1), F.lag("total").over(w))
    rows = rows.withColumn("implied", F.col("total") - before)
    return rows.select("location", "date", "reported", "implied", F.coalesce("reported", "implied", F.lit(0)).alias("count"),
                       (F.col("reported").isNull() & F.col("implied").isNotNull()).alias("repaired"),
                       (F.col("reported") - F.col("implied")).alias("gap"))
