"""Run-level jobs: settings checks, snapshot landing, the daily run, backtests and backfills."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriescast.functions.cleaning import truncate_count
from seriescast.functions.dates import as_date, month_day_weekday, parse_report_day
from seriescast.functions.metrics import rmsle
from seriescast.operators import features as feat
from seriescast.operators import forecast as fc
from seriescast.operators import forest, search, series
from seriescast.operators.settings import accepted_runs, refused_runs
from seriescast.plans import params as P
from seriescast.plans.modelling import promote, train_total
from seriescast.plans.panel import current, rolling_split
from seriescast.sources import lake as lk
from seriescast.sources import reports as rep
from seriescast.sources import totals
from seriescast.sources.tables import read_csv_panel, read_table


def run_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_settings")


def validate_run_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested run settings a run must refuse, with the first broken rule."""
    return refused_runs(run_settings(spark, tables_dir))


# Snapshot landing ----------------------------------------------------------------

def usable_fetch() -> F.Column:
    """A fetch is usable unless it failed (HTTP status other than 200) or is an HTML error page."""
    status_ok = F.col("http_status").isNull() | (F.col("http_status") == 200)
    html = F.lower(F.coalesce(F.col("content_type"), F.lit(""))).startswith("text/html")
    return status_ok & ~html


def chosen_files(source_files: DataFrame) -> DataFrame:
    """Per run date: the first usable fetch (earliest fetched_at, then smallest file_id)
    and the number of rejected fetches."""
    ok = usable_fetch()
    return source_files.groupBy("run_date").agg(
        F.min(F.when(ok, F.struct("fetched_at", "file_id", "path"))).alias("first"),
        F.sum(F.when(ok, 0).otherwise(1)).cast("long").alias("rejected"),
    ).select("run_date", F.col("first.file_id").alias("file_id"), F.col("first.path").alias("path"), "rejected")


def land_snapshots(spark: SparkSession, raw: DataFrame, source_files: DataFrame, lake: str) -> DataFrame:
    """Land the lines of each run date's chosen file once, in one job.

    Lines are stored partitioned by run date.  A run date is marked as landed
    once its lines are committed and skipped from then on; lines that a failed
    landing left behind have no mark and are replaced.  Error pages are never
    chosen, so their lines never land.
    """
    chosen = chosen_files(source_files).where(F.col("file_id").isNotNull())
    path, marks = lk.sources_path(lake), lk.landed_path(lake)
    if lk.path_exists(spark, marks):
        chosen = chosen.join(spark.read.schema("run_date date").parquet(marks), "run_date", "left_anti")
    chosen = chosen.checkpoint()
    # One chosen file per run date: bounded by the calendar, so the lines
    # never shuffle, even when one file holds a large share of them.
    lines = raw.join(F.broadcast(chosen.select("file_id", "run_date")), "file_id")
    lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path)
    chosen.select("run_date").write.mode("append").parquet(marks)
    return spark.read.schema(T.StructType([*raw.schema, T.StructField("run_date", T.DateType())])).parquet(path)


def land_daily_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each run date: the chosen source file, rejected fetches and its landed line count."""
    raw = read_table(spark, tables_dir, "case_reports")
    files = read_table(spark, tables_dir, "source_files")
    land_snapshots(spark, raw, files, lk.lake_for(spark, tables_dir, "landing"))
    lines = raw.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))
    chosen = chosen_files(files)
    return chosen.join(lines, "file_id", "left").select(
        "run_date", "file_id", "path", "rejected", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"))


# The daily run ------------------------------------------------------------------

def forecast_run(spark: SparkSession, counts: DataFrame, lake: str, as_of=P.AS_OF, start=P.START,
                 window: int = P.WINDOW, holdout: int = P.HOLDOUT_DAYS, days: int = P.DAYS,
                 features: Sequence[str] | None = None, num_trees: int = P.NUM_TREES, seed: int = P.SEED,
                 align: str = fc.RUN_DATE, search_lists: bool = False) -> DataFrame:
    """Train on the total of ``counts`` (date, count), forecast and publish.

    Everything is first saved under the run date.  The latest model, features
    and searched lists, and then the published forecast, are replaced only
    after the whole run succeeded.
    """
    split = series.prepared_split(counts, [], as_of, start, holdout).checkpoint()
    trained = train_total(spark, split, lake, as_of, window, features, num_trees, seed, search_lists)
    anchors = (fc.run_date_anchors(trained.features, []) if align == fc.RUN_DATE
               else fc.last_observation_anchors(split, []))
    rows = fc.forecast_rows(anchors, [], as_of, days, align)
    result = fc.accumulate_changes(forest.predict_forest(trained.model, rows))
    version = lk.run_key(as_of=as_of, start=start, window=window, holdout=holdout,
                         features=forest.model_features(trained.model), trees=num_trees, seed=seed)
    history = result.select(
        F.lit("total").alias("location"), "step", "date", "forecast",
        F.lit(version).alias("model_version"), F.lit(lk.now_utc()).alias("written_at"),
        F.lit(as_date(as_of)).alias("run_date"), F.lit(days).alias("horizon"))
    lk.write_history(history, lake)
    stored = spark.read.parquet(lk.history_path(lake)).where(
        (F.col("run_date") == F.lit(as_date(as_of))) & (F.col("horizon") == days))
    promote(trained, lake)
    lk.publish(stored.select("step", "date", "forecast"), lake)
    return spark.read.parquet(lk.published_path(lake)).select("step", "date", "forecast")


def daily_run(spark: SparkSession, raw: DataFrame, source_files: DataFrame, lake: str, as_of=P.AS_OF,
              days: int = P.DAYS, features: Sequence[str] | None = None, **settings) -> DataFrame:
    """One daily run: land, clean and sum the reports, train, forecast and publish.

    Refuses ``days < 1``, features unknown for coming days and input missing a
    required column before any work.  The lake's daily totals are brought up to
    date from the lines of usable files that landed since the last run; a rerun
    or a run for an earlier date uses what is stored.  ``settings`` are those
    of ``forecast_run``.
    """
    fc.check_horizon(days)
    if features is not None:
        fc.check_calendar(features)
    rep.require_columns(raw)
    # Fetches are a few per run day; broadcasting them keeps the lines in place.
    usable = source_files.where(usable_fetch()).select("file_id")
    lines = raw.join(F.broadcast(usable), "file_id", "left_semi")
    totals.update_totals(spark, rep.typed_reports(lines), lk.totals_path(lake), as_of)
    counts = totals.stored_totals(spark, lk.totals_path(lake), as_of).select("date", F.col("y").alias("count"))
    return forecast_run(spark, counts, lake, as_of, days=days, features=features, **settings)


def maintain_daily_totals(spark: SparkSession, tables_dir: str, run_dates: Sequence[dt.date] | None = None) -> DataFrame:
    """Daily totals per country, kept in the lake from run to run, with the day each last changed.

    The first run takes all lines landed before the run dates; each later one
    only those landed since the one before.  Without ``run_dates`` there is a
    run a month.  A total that no run date changed has no ``changed_on``.
    """
    first = P.VINTAGE_FIRST - dt.timedelta(days=1)
    lines = rep.typed_reports(read_table(spark, tables_dir, "case_reports"))
    store = lk.totals_path(lk.lake_for(spark, tables_dir, "daily_totals"))
    for as_of in run_dates or (first, dt.date(2021, 5, 31), P.VINTAGE_LAST):
        totals.update_totals(spark, lines, store, as_of)
    found = totals.stored_totals(spark, store, P.VINTAGE_LAST, ["iso_code"])
    return found.withColumn("changed_on", F.when(F.col("changed_on") > F.lit(first), F.col("changed_on")))


def daily_forecast_run(spark: SparkSession, tables_dir: str, as_of=P.AS_OF, days: int = P.DAYS) -> DataFrame:
    """The daily job for one run date over the landed tables (total series, 10 days)."""
    raw = read_table(spark, tables_dir, "case_reports")
    files = read_table(spark, tables_dir, "source_files")
    return daily_run(spark, raw, files, lk.lake_for(spark, tables_dir, "daily_run"), as_of=as_of, days=days)


def search_forecast_run(spark: SparkSession, tables_dir: str, as_of=P.AS_OF, days: int = P.DAYS,
                        num_trees: int = P.NUM_TREES) -> DataFrame:
    """The daily job with a search of all feature lists first; later runs in its lake use what it found.

    The forecast uses the best calendar-only list (``features``), since no
    other feature is known for coming days; ``winner`` is the best of all.
    """
    raw = read_table(spark, tables_dir, "case_reports")
    files = read_table(spark, tables_dir, "source_files")
    lake = lk.lake_for(spark, tables_dir, "search_run")
    forecast = daily_run(spark, raw, files, lake, as_of=as_of, days=days, num_trees=num_trees, search_lists=True)
    found = lk.load_selection(spark, lake, lk.LATEST).first()
    return forecast.select("*", *[F.array(*[F.lit(f) for f in found[c]]).alias(c) for c in ("features", "winner")])


def csv_run(spark: SparkSession, csv_path: str, lake: str, as_of=P.AS_OF, days: int = P.DAYS,
            **settings) -> DataFrame:
    """The daily job from a downloaded CSV that has only the feed's own columns.

    The file (or folder of files) is landed once per run date with a file id
    and a landing time, and a rerun reads the landed copy.  The feed restates
    nothing, so every line counts.  Fails naming any missing required column.
    """
    fc.check_horizon(days)
    landed = lk.snapshot_path(lake, as_of)
    if not lk.is_complete(spark, landed):
        feed = rep.require_columns(read_csv_panel(spark, csv_path))
        panel = rep.cast_panel(feed.select(*[c for c in rep.PANEL_COLUMNS if c in feed.columns]))
        lk.land_once(spark, panel.withColumns({"file_id": F.xxhash64(F.lit(csv_path)),
                                               "loaded_at": F.lit(lk.now_utc())}), landed)
    counts = spark.read.parquet(landed).select(parse_report_day(F.col("date")).alias("date"),
                                               truncate_count(F.col("new_cases")).alias("count"))
    forecast = forecast_run(spark, counts, lake, as_of, days=days, **settings)
    anchor = lk.read_validation_features(spark, lake).agg(F.max_by("current", "date").alias("level")).first()
    return forecast.select("step", "date", F.lit(anchor["level"]).cast("long").alias("anchor"), "forecast")


def report_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart points of the original lines, the validation panel and the forecast.

    'original' has each unit's current count, 'panel' the validation days with
    their naive baseline, and 'forecast' the daily run's forecast.
    """
    point = lambda df, chart, name, observed, forecast: df.select(
        F.lit(chart).alias("chart"), name.alias("series"), "date", observed.cast("double").alias("observed"),
        forecast.cast("double").alias("forecast"))
    none = F.lit(None)
    valid = rolling_split(spark, tables_dir).where(F.col("split") == series.VALID).select(
        "date", F.inline(F.array(F.struct(F.lit("new_cases").alias("series"), F.col("y").alias("value")),
                                 F.struct(F.lit("baseline").alias("series"), F.col("baseline").alias("value")))))
    valid = valid.where("value IS NOT NULL")
    return point(current(spark, tables_dir), "original", F.col("location"), F.col("count"), none).unionByName(
        point(valid, "panel", F.col("series"), F.col("value"), none)).unionByName(
        point(daily_forecast_run(spark, tables_dir), "forecast", F.lit("total"), none, F.col("forecast")))


# Backtests and backfills -----------------------------------------------------------

def run_vintages(spark: SparkSession, tables_dir: str, runs: DataFrame, keys: Sequence[str] = (),
                 since: F.Column | None = None) -> DataFrame:
    """The daily series each accepted run would have seen on its run date.

    ``since`` is the first day that a run looks at, from its settings.  Days
    before the earliest of them are left out before anything is shuffled.
    """
    first_day = F.lit(None) if since is None else since
    bounds = runs.agg(F.min("as_of").alias("a"), F.max("as_of").alias("b"), F.min(first_day).alias("since")).first()
    typed = rep.typed_reports(read_table(spark, tables_dir, "case_reports"))
    if since is not None:
        typed = typed.where(F.col("date") >= F.lit(bounds["since"]))
    return series.daily_total_vintages(typed, bounds["a"], bounds["b"], list(keys))


def backtest_baseline_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive baseline error of the total series for every accepted run, on the data known then."""
    runs = accepted_runs(run_settings(spark, tables_dir)).select("run_id", "as_of", "holdout_days")
    cut = F.date_sub("as_of", F.col("holdout_days"))
    vint = run_vintages(spark, tables_dir, runs, since=cut).where(F.col("y") >= 0)
    valid = vint.join(runs, "as_of").where((F.col("date") >= cut) & (F.col("date") < F.col("as_of")))
    w = Window.partitionBy("run_id").orderBy("date")
    scored = valid.withColumn("baseline", F.lag("y").over(w)).where(F.col("baseline").isNotNull())
    per_run = scored.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"),
                                           rmsle(F.col("y"), F.col("baseline")).alias("rmsle"))
    return runs.join(per_run, "run_id", "left").select(
        "run_id", "as_of", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "rmsle")


def searched_settings(runs: DataFrame, complete: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The best feature list of every series whose run asks for a search: keys, found.

    A backfilled run only forecasts, so only lists of calendar features are
    scored.  Runs that share trees, seed and kind of search are scored together.
    """
    asked = runs.where("search").select("run_id", "ordered", "num_trees", "random_state")
    found = complete.select(*keys, F.lit(None).cast("array<string>").alias("found")).where(F.lit(False))
    # One row per distinct kind of search setting, not per run.
    for kind in asked.select("ordered", "num_trees", "random_state").distinct().collect():
        same = asked.where((F.col("ordered") == kind["ordered"]) & (F.col("num_trees") == kind["num_trees"])
                           & (F.col("random_state") == kind["random_state"])).select("run_id")
        lists = search.feature_candidates(feat.CALENDAR_FEATURES, ordered=kind["ordered"])
        scores = search.score_candidates(complete.join(same, "run_id", "left_semi"), keys, lists,
                                         kind["num_trees"], kind["random_state"])
        best = search.pick_best(scores, keys).where(F.col("rmsle").isNotNull())
        found = found.unionByName(best.select(*keys, F.col("features").alias("found")))
    return found


def backfill_forecast_runs(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Rerun the forecasting job for every accepted run setting at once and keep the results.

    Each run sees the vintage of its run date, splits with its own start and
    holdout, builds features with its own window, searches its feature lists
    if it asks for that, fits its own forest per series ('total', or each
    country when the run is keyed by country) and forecasts its own horizon
    and alignment.  All runs and series are independent groups of one job.
    The forecasts go to the history partitions of their run date and horizon,
    the report (features, baseline error, training rows) to the run reports.
    Returns the forecast rows with the report columns.
    """
    lake = lake or lk.lake_for(spark, tables_dir, "backfill")
    settings = accepted_runs(run_settings(spark, tables_dir))
    runs = settings.select("run_id", "as_of", "start_date", "window", "holdout_days", "days", "features",
                           "num_trees", "random_state", "align", "search", "ordered",
                           F.array_contains("keys", "iso_code").alias("by_country")).checkpoint()
    vint = spark.createDataFrame([], "as_of date, date date, y long, series string, by_country boolean")
    for by_country, series_keys, name in ((False, [], F.lit("total")), (True, ["iso_code"], F.col("iso_code"))):
        same = runs.where(F.col("by_country") == by_country)
        if not same.isEmpty():
            vint = vint.unionByName(run_vintages(spark, tables_dir, same, series_keys).select(
                "as_of", "date", "y", name.alias("series"), F.lit(by_country).alias("by_country")))
    rows = vint.where(F.col("y") >= 0).join(runs, ["as_of", "by_country"])
    cut = F.date_sub("as_of", F.col("holdout_days"))
    split = rows.withColumn("split", F.when((F.col("date") > F.col("start_date")) & (F.col("date") < cut), "train")
                            .when((F.col("date") >= cut) & (F.col("date") < F.col("as_of")), "valid")).where(
        F.col("split").isNotNull())
    keys = ["run_id", "series"]
    w = Window.partitionBy(*keys, "split").orderBy("date")
    # One rolling-mean column per distinct window size (a handful of settings values).
    sizes = sorted(r["window"] for r in runs.select("window").distinct().collect())
    rolling = F.lit(None).cast("double")
    for n in sizes:
        rolling = F.when(F.col("window") == n, feat.rolling_mean("y", w, n)).otherwise(rolling)
    ft = split.select(
        *keys, "split", "date", "days", "features", "num_trees", "random_state", "align", "window",
        *month_day_weekday(F.col("date")), F.col("y").alias("current"),
        (F.col("y") - F.lag("y").over(w)).alias("diff"), rolling.alias("rolling_mean"),
        (F.lead("y").over(w) - F.col("y")).cast("double").alias("label"), F.col("y"),
        F.lag("y").over(w).alias("baseline"), "as_of")
    # Used for training rows, anchors and the report: cut once (one row per run, series and day).
    ft = ft.checkpoint()
    complete = ft.where(F.col("diff").isNotNull() & F.col("rolling_mean").isNotNull() & F.col("label").isNotNull())

    # Forecast rows per run and series, in that run's alignment.
    run_anchor = feat.last_level(complete, keys)
    obs = ft.where(F.col("split") == "valid").groupBy(*keys).agg(
        F.max("date").alias("obs_date"), F.max_by("y", "date").alias("obs_level"))
    params = runs.select("run_id", "as_of", "days", "align")
    anchors = run_anchor.join(obs, keys).join(params, "run_id").select(
        *keys, "as_of", "align",
        F.when(F.col("align") == fc.RUN_DATE, F.col("anchor")).otherwise(F.col("obs_level")).alias("anchor"),
        F.explode(F.sequence(F.lit(1), F.col("days"))).alias("step"), "obs_date")
    horizon = anchors.select(
        *keys, F.col("step").cast("int").alias("step"), "anchor",
        F.when(F.col("align") == fc.RUN_DATE, F.date_add("as_of", F.col("step") - 1))
        .otherwise(F.date_add("obs_date", F.col("step"))).alias("date"),
        F.when(F.col("align") == fc.RUN_DATE, F.date_add("as_of", F.col("step") - 1))
        .otherwise(F.date_add("obs_date", F.col("step") - 1)).alias("feature_date"))
    horizon = horizon.select("*", *month_day_weekday(F.col("feature_date")))

    train = feat.training_rows(complete).join(searched_settings(runs, complete, keys), keys, "left").withColumn(
        "features", F.coalesce("found", "features")).checkpoint()
    pred = forest.grouped_predict_configured(train, horizon, keys)
    forecast = fc.accumulate_changes(pred.join(horizon.select(*keys, "step", "date", "anchor"), [*keys, "step"]),
                                     keys)
    report = ft.where((F.col("split") == "valid") & F.col("baseline").isNotNull()).groupBy(*keys).agg(
        rmsle(F.col("y"), F.col("baseline")).alias("baseline_rmsle"))
    trained = train.groupBy(*keys).agg(F.first("features").alias("features"), F.count(F.lit(1)).alias("train_rows"))
    runs_report = trained.join(report, keys, "left").join(runs.select("run_id", "as_of", "days"), "run_id").checkpoint()
    result = forecast.join(runs_report, keys).checkpoint()
    lk.write_history(result.select(
        "run_id", F.col("series").alias("location"), "step", "date", "forecast",
        F.lit(lk.now_utc()).alias("written_at"), F.col("as_of").alias("run_date"), F.col("days").alias("horizon")), lake)
    lk.write_report(runs_report, lake, "backfill", lk.run_key(job="backfill"))
    return result.select("run_id", "as_of", "series", "step", "date", "forecast", "baseline_rmsle", "train_rows",
                         "features")
