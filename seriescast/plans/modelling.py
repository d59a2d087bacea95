"""Jobs that fit forests: scoring, forecasting, what-if and feature searches.

The total series (no keys) is modelled, scored and searched with MLlib's
forest; per-country and per-unit series fit many small forests in parallel
grouped tasks (see ``seriescast.operators.forest``).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriescast.functions.metrics import guarded_rmsle, squared_log_error
from seriescast.operators import features as feat
from seriescast.operators import forecast as fc
from seriescast.operators import forest, reporting, search, series
from seriescast.plans import params as P
from seriescast.plans.panel import baseline_scores, current, features_of, split_of
from seriescast.sources import lake as lk
from seriescast.sources.tables import read_table

CALENDAR = list(feat.DEFAULT_FEATURES)
# Lake space shared by training and forecasting from the saved model.
FORECASTER = "forecaster"
FEATURE_ROW_COLUMNS = ("date", "month", "day", "weekday", "current", "diff", "rolling_mean", "label")


def flag_best(scores: DataFrame, default_id: int | None) -> DataFrame:
    """best = the lowest non-NULL rmsle (smaller candidate_id on ties), else the default candidate.

    The window spans one search's candidates, a list bounded by the enumeration.
    """
    whole = Window.partitionBy()
    ranked = Window.orderBy(F.col("rmsle").asc_nulls_last(), "candidate_id")
    any_valid = F.max(F.col("rmsle").isNotNull().cast("int")).over(whole) == 1
    first = (F.row_number().over(ranked) == 1) & F.col("rmsle").isNotNull()
    fallback = F.col("candidate_id") == F.lit(default_id if default_id is not None else -1)
    return scores.withColumn("best", F.when(any_valid, first).otherwise(fallback))


# Total series, MLlib ------------------------------------------------------------

def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail clearly when a split yields no feature rows."""
    if df.isEmpty():
        raise ValueError(f"no {what} feature rows: the series is too short for the split and window")
    return df


def fitted_total_model(spark: SparkSession, tables_dir: str, features: Sequence[str] = CALENDAR,
                       num_trees: int = P.NUM_TREES, seed: int = P.SEED):
    ft = features_of(spark, tables_dir)
    train = require_rows(feat.training_rows(ft), "training")
    return ft, forest.fit_forest(train, features, num_trees, seed)


def forest_fit(spark: SparkSession, tables_dir: str, features: Sequence[str] = CALENDAR,
               num_trees: int = P.NUM_TREES, seed: int = P.SEED) -> DataFrame:
    """Fit the change forest on the total series and describe it per feature.

    One row per feature: its importance in the fitted forest, with the
    forest's tree count, node count and the training rows used.
    """
    ft, model = fitted_total_model(spark, tables_dir, features, num_trees, seed)
    rf = model.stages[-1]
    names = forest.model_features(model)
    seen = sorted(names, key=feat.FEATURES.index)  # the order in which the forest sees them
    importances = dict(zip(seen, rf.featureImportances.toArray().tolist(), strict=True))
    nodes = int(sum(t.numNodes for t in rf.trees))
    train_rows = feat.training_rows(ft).count()
    return spark.createDataFrame(
        [(n, importances[n], len(rf.trees), nodes, train_rows) for n in names],
        "feature string, importance double, num_trees int, total_nodes long, train_rows long")


def forest_predict(spark: SparkSession, tables_dir: str, features: Sequence[str] = CALENDAR,
                   num_trees: int = P.NUM_TREES, seed: int = P.SEED) -> DataFrame:
    """Predicted change, restored level and actual level of every validation row."""
    ft, model = fitted_total_model(spark, tables_dir, features, num_trees, seed)
    valid = feat.validation_rows(ft)
    pred = forest.restore_levels(forest.predict_forest(model, valid))
    return pred.select("date", "current", "label", "prediction", "restored", "actual")


def holdout_score(spark: SparkSession, tables_dir: str, features: Sequence[str] = CALENDAR,
                  num_trees: int = P.NUM_TREES, seed: int = P.SEED) -> DataFrame:
    """RMSLE of restored next-day levels on validation rows for one feature list.

    The forest is that of ``forest_predict``, and of the searches over the total series.
    """
    scored = search.score_candidates(features_of(spark, tables_dir), [], [list(features)], num_trees, seed)
    return scored.select("features", "n", "n_invalid", "rmsle")


def model_roundtrip(spark: SparkSession, tables_dir: str, as_of=P.AS_OF, features: Sequence[str] = CALENDAR,
                    num_trees: int = P.NUM_TREES, seed: int = P.SEED) -> DataFrame:
    """Save the fitted model under the run date, promote it and score with the reloaded copy.

    One row per validation row: the fitted and the reloaded model's
    predictions and whether they agree.
    """
    lake = lk.lake_for(spark, tables_dir, "model_roundtrip")
    ft, model = fitted_total_model(spark, tables_dir, features, num_trees, seed)
    lk.save_model(model, lake, as_of)
    lk.save_model(model, lake)
    reloaded = lk.load_model(spark, lake)
    valid = feat.validation_rows(ft).select(*FEATURE_ROW_COLUMNS)
    a = forest.predict_forest(model, valid).select("date", "current", "prediction")
    b = forest.predict_forest(reloaded, valid).select("date", F.col("prediction").alias("reloaded_prediction"))
    out = a.join(b, "date")
    return out.withColumn("same", F.col("prediction") == F.col("reloaded_prediction"))


class Trained(NamedTuple):
    """What one training run of the total series produced."""

    split: DataFrame
    features: DataFrame
    model: PipelineModel
    selection: DataFrame | None


def searched_lists(spark: SparkSession, ft: DataFrame, lake: str, key: str, num_trees: int, seed: int) -> DataFrame:
    """Search all ordered feature lists; one row with the winner and the best calendar-only list.

    A forecast can only use the calendar-only list (``features``).
    """
    cands = search.feature_candidates(feat.FEATURES, ordered=True)
    scores = run_search(spark, ft, [], cands, lake, key, num_trees, seed)
    calendar = scores.where(F.forall("features", lambda f: f.isin(*feat.CALENDAR_FEATURES)))
    default_id = search.candidate_id_of(cands, CALENDAR)
    winner, usable = (search.pick_best(s, [], CALENDAR, default_id).first() for s in (scores, calendar))
    return spark.createDataFrame([(usable["features"], winner["features"])],
                                 "features array<string>, winner array<string>")


def train_total(spark: SparkSession, split: DataFrame, lake: str, as_of, window: int = P.WINDOW,
                features: Sequence[str] | None = None, num_trees: int = P.NUM_TREES, seed: int = P.SEED,
                search_lists: bool = False) -> Trained:
    """Fit the change forest on the split total series and save it under the run date only.

    ``search_lists`` searches the feature lists first and trains with the best
    calendar-only one.  Otherwise ``features`` are used, or without them the
    list that the last search in this lake saved, or else the default list.
    """
    ft = feat.feature_table(split, [], window).checkpoint()
    train = require_rows(feat.training_rows(ft), "training")
    valid = require_rows(feat.validation_rows(ft), "validation")
    selection = None
    if search_lists:
        days = split.agg(F.min("date").alias("a"), F.max("date").alias("b"),
                         F.sum(F.xxhash64("date", "split", "y") % 1_000_003).alias("rows")).first()
        key = lk.run_key(job="search", as_of=as_of, window=window, trees=num_trees, seed=seed, first=days["a"],
                         last=days["b"], rows=days["rows"])
        selection = searched_lists(spark, ft, lake, key, num_trees, seed)
        features = selection.first()["features"]
    elif features is None:
        saved = lk.load_selection(spark, lake, lk.LATEST)
        features = saved.first()["features"] if saved is not None else CALENDAR
    lk.write_validation_features(valid.select(*FEATURE_ROW_COLUMNS), lake, as_of)
    lk.write_last_observation(fc.last_observation_anchors(split, []), lake, as_of)
    model = forest.fit_forest(train, features, num_trees, seed)
    lk.save_model(model, lake, as_of)
    return Trained(split, ft, model, selection)


def promote(trained: Trained, lake: str) -> None:
    """Make a training run's features, model and searched lists the latest ones."""
    lk.write_validation_features(feat.validation_rows(trained.features).select(*FEATURE_ROW_COLUMNS), lake)
    lk.write_last_observation(fc.last_observation_anchors(trained.split, []), lake)
    lk.save_model(trained.model, lake)
    if trained.selection is not None:
        lk.save_selection(trained.selection, lake, lk.LATEST)


def train_forecaster(spark: SparkSession, tables_dir: str, as_of=P.AS_OF, start=P.START,
                     holdout=P.HOLDOUT_DAYS, window=P.WINDOW, features: Sequence[str] | None = None,
                     num_trees: int = P.NUM_TREES, seed: int = P.SEED, lake: str | None = None,
                     search_lists: bool = False) -> DataFrame:
    """Train the change forest on the total series and report both holdout errors.

    Saves the validation feature rows and the fitted model (by run date and
    as latest) for ``forecast_next_days``.  See ``train_total`` for the choice
    of features.
    """
    lake = lake or lk.lake_for(spark, tables_dir, FORECASTER)
    split = split_of(spark, tables_dir, (), as_of, start, holdout).checkpoint()
    trained = train_total(spark, split, lake, as_of, window, features, num_trees, seed, search_lists)
    promote(trained, lake)
    features = forest.model_features(trained.model)
    valid = feat.validation_rows(trained.features)
    pred = forest.restore_levels(forest.predict_forest(trained.model, valid))
    # Baseline and model pairs side by side in one aggregation (no join).
    base = series.lag_baseline(split).where((F.col("split") == series.VALID) & F.col("baseline").isNotNull())
    pairs = base.select(F.lit("baseline").alias("kind"), F.col("y").cast("double").alias("actual"),
                        F.col("baseline").cast("double").alias("predicted")).unionByName(
        pred.select(F.lit("model").alias("kind"), "actual", F.col("restored").alias("predicted")))
    is_base, is_model = F.col("kind") == "baseline", F.col("kind") == "model"
    sle = squared_log_error(F.col("actual"), F.col("predicted"))
    n_invalid = F.sum(F.when(is_model & (F.col("predicted") < 0), 1).otherwise(0)).cast("long")
    return pairs.agg(
        F.array(*[F.lit(f) for f in features]).alias("features"),
        F.sqrt(F.avg(F.when(is_base, sle))).alias("baseline_rmsle"),
        F.count(F.when(is_base, 1)).alias("n_baseline"),
        F.when(n_invalid == 0, F.sqrt(F.avg(F.when(is_model, sle)))).alias("model_rmsle"),
        F.count(F.when(is_model, 1)).alias("n_model"),
        n_invalid.alias("n_invalid"),
    )


def forecast_from_saved(spark: SparkSession, lake: str, as_of, days: int = P.DAYS,
                        align: str = fc.RUN_DATE) -> DataFrame:
    """Forecast ``days`` days from the saved model and validation features, without retraining.

    Fails with 'train first' when either is missing, refuses ``days < 1`` and
    rejects a model that reads anything but calendar features.
    """
    fc.check_horizon(days)
    saved = lk.read_validation_features(spark, lake)
    model = lk.load_model(spark, lake)
    fc.check_calendar(forest.model_features(model))
    if align == fc.LAST_OBSERVATION:
        anchors = lk.read_last_observation(spark, lake)
    else:
        anchors = fc.run_date_anchors(saved.withColumn("split", F.lit("valid")), [])
    rows = fc.forecast_rows(anchors, [], as_of, days, align)
    pred = forest.predict_forest(model, rows)
    return fc.accumulate_changes(pred)


def forecast_next_days(spark: SparkSession, tables_dir: str, as_of=P.AS_OF, days: int = P.DAYS,
                       align: str = fc.RUN_DATE) -> DataFrame:
    """N-day forecast from the model and features saved by ``train_forecaster``; fails if there are none."""
    return forecast_from_saved(spark, lk.lake_for(spark, tables_dir, FORECASTER), as_of, days, align)


def forecast_after_training(spark: SparkSession, tables_dir: str, as_of=P.AS_OF, days: int = P.DAYS) -> DataFrame:
    """Train and save the forecaster, then forecast from what was saved."""
    train_forecaster(spark, tables_dir, as_of=as_of).collect()
    return forecast_next_days(spark, tables_dir, as_of, days)


def train_and_forecast_next_days(spark: SparkSession, tables_dir: str, as_of=P.AS_OF, days: int = P.DAYS) -> DataFrame:
    """The same with ``anchor``, the saved level that the predicted changes are added to."""
    forecast = forecast_after_training(spark, tables_dir, as_of, days)
    saved = lk.read_validation_features(spark, lk.lake_for(spark, tables_dir, FORECASTER))
    level = saved.agg(F.max_by("current", "date").alias("level")).first()["level"]
    return forecast.select("step", "date", F.lit(level).cast("long").alias("anchor"), "forecast")


# Keyed series, grouped forests ---------------------------------------------------

def keyed_holdout(ft: DataFrame, keys: Sequence[str], features: Sequence[str] = CALENDAR,
                  num_trees: int = P.NUM_TREES, seed: int = P.SEED) -> DataFrame:
    """Per series: n, n_invalid and rmsle of restored levels of its own forest."""
    pred = forest.grouped_fit_predict(feat.training_rows(ft), feat.validation_rows(ft), keys, features,
                                      num_trees, seed)
    restored = forest.restore_levels(pred)
    return restored.groupBy(*keys).agg(*guarded_rmsle(F.col("actual"), F.col("restored")))


def model_vs_baseline(spark: SparkSession, tables_dir: str, num_trees: int = P.NUM_TREES,
                      seed: int = P.SEED) -> DataFrame:
    """Naive and model holdout errors x 100 per country, with their row counts."""
    keys = ["iso_code"]
    split = split_of(spark, tables_dir, keys).checkpoint()
    base = baseline_scores(split, keys)
    model = keyed_holdout(feat.feature_table(split, keys, P.WINDOW), keys, CALENDAR, num_trees, seed)
    return base.join(model, keys).select(
        *keys, (base["rmsle"] * 100).alias("baseline_x100"), base["n"].alias("n_baseline"),
        (model["rmsle"] * 100).alias("model_x100"), model["n"].alias("n_model"))


def keyed_forecast(ft: DataFrame, keys: Sequence[str], as_of, days: int, features: Sequence[str] = CALENDAR,
                   num_trees: int = P.NUM_TREES, seed: int = P.SEED) -> DataFrame:
    """One forest per series; anchor + running sum of predicted changes over the horizon."""
    fc.check_calendar(features)
    # Training rows and anchors both come from the feature table: cut it once
    # (one row per series and day) instead of recomputing it from the lines.
    ft = ft.checkpoint()
    rows = fc.forecast_rows(fc.run_date_anchors(ft, keys), keys, as_of, days, fc.RUN_DATE)
    pred = forest.grouped_fit_predict(feat.training_rows(ft), rows, keys, features, num_trees, seed)
    return fc.accumulate_changes(pred, keys)


def skipped_series(split: DataFrame, keys: Sequence[str], window: int = P.WINDOW) -> DataFrame:
    """Series a keyed run cannot train and forecast, with their feature-row counts."""
    return reporting.readiness(split, keys, window).where(~F.col("ready"))


def forecast_by_country(spark: SparkSession, tables_dir: str, as_of=P.AS_OF, days: int = P.DAYS,
                        num_trees: int = P.NUM_TREES, seed: int = P.SEED, report: bool = True) -> DataFrame:
    """Ten-day forecast for every country at once, one forest per country.

    Countries without training or validation feature rows are skipped and
    listed in the run report.
    """
    keys = ["iso_code"]
    split = split_of(spark, tables_dir, keys, as_of).checkpoint()
    if report:
        key = lk.run_key(job="forecast_by_country", as_of=as_of, days=days, trees=num_trees, seed=seed)
        lk.write_report(skipped_series(split, keys), lk.lake_for(spark, tables_dir, "forecast_by_country"),
                        "skipped_series", key)
    ft = feat.feature_table(split, keys, P.WINDOW)
    return keyed_forecast(ft, keys, as_of, days, CALENDAR, num_trees, seed).select(
        "iso_code", "step", "date", "forecast")


def location_features(spark: SparkSession, tables_dir: str, as_of=P.AS_OF, start=P.START,
                      holdout=P.HOLDOUT_DAYS, window=P.WINDOW) -> DataFrame:
    """Feature rows of every reporting unit's own series."""
    split = series.prepared_split(current(spark, tables_dir, as_of), ["location"], as_of, start, holdout)
    return feat.feature_table(split, ["location"], window)


def forecast_by_location(spark: SparkSession, tables_dir: str, as_of=P.AS_OF, days: int = P.DAYS,
                         num_trees: int = P.NUM_TREES, seed: int = P.SEED) -> DataFrame:
    """Ten-day forecast for every reporting unit, many small forests in parallel."""
    ft = location_features(spark, tables_dir, as_of)
    return keyed_forecast(ft, ["location"], as_of, days, CALENDAR, num_trees, seed).select(
        "location", "step", "date", "forecast")


def forecast_band_by_location(spark: SparkSession, tables_dir: str, as_of=P.AS_OF, days: int = P.DAYS,
                              num_trees: int = P.NUM_TREES, seed: int = P.SEED, low: float = 0.1,
                              high: float = 0.9) -> DataFrame:
    """Ten-day forecast per reporting unit with a band from the spread of its forest's trees.

    The forecast equals ``forecast_by_location`` (same forests); low and high
    are the 10th and 90th percentiles of the trees' accumulated paths.
    """
    keys = ["location"]
    ft = location_features(spark, tables_dir, as_of).checkpoint()
    rows = fc.forecast_rows(fc.run_date_anchors(ft, keys), keys, as_of, days, fc.RUN_DATE)
    return forest.grouped_forecast_band(feat.training_rows(ft), rows, keys, CALENDAR, num_trees, seed, low, high)


def lookup_levels(scenarios: DataFrame, valid: DataFrame) -> DataFrame:
    """Per scenario, the level of the earliest validation row on its anchor month and day."""
    s = scenarios.select("scenario_id", "location", "anchor_month", "anchor_day")
    v = valid.select("location", F.col("month").alias("anchor_month"), F.col("day").alias("anchor_day"),
                     "date", "current")
    hits = s.join(v, ["location", "anchor_month", "anchor_day"]).groupBy("scenario_id").agg(
        F.min_by("current", "date").alias("level"))
    return s.join(hits, "scenario_id", "left").select("scenario_id", "location", "level")


def lookup_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed level on each scenario's anchor month and day in its unit's validation rows."""
    scen = read_table(spark, tables_dir, "scenarios")
    valid = feat.validation_rows(location_features(spark, tables_dir))
    return lookup_levels(scen, valid)


def what_if_scenarios(spark: SparkSession, tables_dir: str, num_trees: int = P.WHAT_IF_TREES,
                      seed: int = P.SEED, features: Sequence[str] = ("weekday", "day")) -> DataFrame:
    """Predicted change for hand-given weekday and day values plus the level of a chosen day.

    Each distinct combination of values is predicted once per unit and joined
    back, so a unit with very many scenarios stays a small group.
    """
    scen = read_table(spark, tables_dir, "scenarios")
    ft = location_features(spark, tables_dir).checkpoint()
    asked = ["location", *features]
    changes = forest.grouped_fit_predict(feat.training_rows(ft), scen.select(*asked).distinct(), ["location"],
                                         list(features), num_trees, seed)
    pred = scen.select("scenario_id", *asked).join(changes, asked)
    levels = lookup_levels(scen, feat.validation_rows(ft))
    out = pred.select("scenario_id", "location", F.col("prediction").alias("change")).join(
        levels.select("scenario_id", "level"), "scenario_id", "left")
    return out.select("scenario_id", "location", "change", "level",
                      (F.col("level") + F.col("change")).alias("result"))


# Feature searches -----------------------------------------------------------

def run_search(spark: SparkSession, ft: DataFrame, keys: Sequence[str], candidates: list[list[str]],
               lake: str, key: str, num_trees: int = P.NUM_TREES, seed: int = P.SEED,
               chunk_size: int = 512) -> DataFrame:
    """Score every candidate once per series, durably and resumably.

    Candidates are scored in chunks; each chunk's scores are appended to the
    run's score table before the next starts, and candidates already saved
    for this run key are skipped, so a restarted search only does the rest.
    """
    rows = ft.checkpoint()
    for lo in range(0, len(candidates), chunk_size):
        ids = list(range(lo, min(len(candidates), lo + chunk_size)))
        saved = lk.read_scores(spark, lake, key)
        skip = None if saved is None else saved.select(*keys, "candidate_id")
        scores = search.score_candidates(rows, keys, candidates, num_trees, seed, ids=ids, skip=skip)
        lk.append_scores(scores, lake, key)
    saved = lk.read_scores(spark, lake, key)
    if saved is None:  # no series was ready for any candidate
        saved = search.score_candidates(rows.limit(0), keys, candidates, num_trees, seed)
    # A chunk re-run after a failure may append a candidate twice; keep one row.
    return saved.groupBy(*keys, "candidate_id").agg(
        F.min(F.struct("features", "rmsle", "n", "n_invalid")).alias("s")).select(
        *keys, "candidate_id", "s.features", "s.rmsle", "s.n", "s.n_invalid")


def ordered_feature_search(spark: SparkSession, tables_dir: str, as_of=P.AS_OF, num_trees: int = P.NUM_TREES,
                           seed: int = P.SEED) -> DataFrame:
    """Score all 1,956 ordered feature lists on the total series and save the winner."""
    lake = lk.lake_for(spark, tables_dir, "search")
    cands = search.feature_candidates(feat.FEATURES, ordered=True)
    default_id = search.candidate_id_of(cands, CALENDAR)
    key = lk.run_key(job="search", keys="", as_of=as_of, ordered=True, trees=num_trees, seed=seed,
                     window=P.WINDOW, start=P.START, holdout=P.HOLDOUT_DAYS)
    scores = run_search(spark, features_of(spark, tables_dir), [], cands, lake, key, num_trees, seed)
    lk.save_selection(search.pick_best(scores, [], CALENDAR, default_id), lake, key)
    return flag_best(scores, default_id).select("candidate_id", "features", "n", "n_invalid", "rmsle", "best")


def feature_subset_search(spark: SparkSession, tables_dir: str, as_of=P.AS_OF, num_trees: int = P.NUM_TREES,
                          seed: int = P.SEED) -> DataFrame:
    """Score the 63 feature subsets per country series and save each country's best."""
    keys = ["iso_code"]
    lake = lk.lake_for(spark, tables_dir, "search")
    cands = search.feature_candidates(feat.FEATURES, ordered=False)
    key = lk.run_key(job="search", keys=keys, as_of=as_of, ordered=False, trees=num_trees, seed=seed,
                     window=P.WINDOW, start=P.START, holdout=P.HOLDOUT_DAYS)
    split = split_of(spark, tables_dir, keys, as_of).checkpoint()
    lk.write_report(skipped_series(split, keys), lake, "skipped_series", key)
    scores = run_search(spark, feat.feature_table(split, keys, P.WINDOW), keys, cands, lake, key,
                        num_trees, seed)
    best = search.pick_best(scores, keys, CALENDAR, None)
    lk.save_selection(best, lake, key)
    return scores.select(*keys, "candidate_id", "features", "rmsle", "n", "n_invalid")


def feature_screen(spark: SparkSession, tables_dir: str, num_trees: int = P.NUM_TREES,
                   seed: int = P.SEED) -> DataFrame:
    """Score each of the six features alone on the total series and mark the best."""
    cands = [[f] for f in feat.FEATURES]
    scores = search.score_candidates(features_of(spark, tables_dir), [], cands, num_trees, seed)
    return flag_best(scores, None).select(F.element_at("features", 1).alias("feature"), "rmsle", "n", "best")


def validation_features_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the validation feature rows (compressed, replacing any copy) and read them back."""
    lake = lk.lake_for(spark, tables_dir, "validation_features")
    valid = feat.validation_rows(features_of(spark, tables_dir)).select(*FEATURE_ROW_COLUMNS)
    lk.write_validation_features(valid, lake)
    return lk.read_validation_features(spark, lake)
