"""Forecasts across many series: saved feature lists, one shared forest, sums and backtests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.functions.dates import as_date, month_day_weekday
from seriescast.functions.metrics import rmsle
from seriescast.operators import features as feat
from seriescast.operators import forecast as fc
from seriescast.operators import forest, search, series
from seriescast.plans import params as P
from seriescast.plans.modelling import CALENDAR, forecast_by_location, location_features, skipped_series
from seriescast.plans.panel import current, daily_total_by_country, split_of, typed
from seriescast.plans.scores import saved_scores
from seriescast.sources import lake as lk

# Subtotal lines that restate every other unit.
RESTATING_CODE = "X_ALL"


def saved_calendar_lists(scores: DataFrame) -> DataFrame:
    """Per unit, the saved list with the lowest error among those a forecast can use: location, saved."""
    usable = (F.col("rmsle").isNotNull() & ~F.isnan("rmsle") & (F.size("features") > 0)
              & F.forall("features", lambda f: F.coalesce(f.isin(*feat.CALENDAR_FEATURES), F.lit(False))))
    return search.latest_scores(scores, ["location"]).where(usable).groupBy("location").agg(
        F.min_by("features", F.struct("rmsle", "candidate_id")).alias("saved"))


def forecast_with_saved_selection(spark: SparkSession, tables_dir: str, run_id: int = P.SELECTION_RUN,
                                  as_of=P.AS_OF, days: int = P.DAYS, num_trees: int = P.NUM_TREES,
                                  seed: int = P.SEED) -> DataFrame:
    """Forecast every unit with the feature list its search saved, or the default list without one.

    Units too short to train are left out and listed in the run report.
    """
    keys = ["location"]
    split = split_of(spark, tables_dir, keys, as_of).checkpoint()
    lk.write_report(skipped_series(split, keys), lk.lake_for(spark, tables_dir, "saved_selection"), "skipped_series",
                    lk.run_key(run_id=run_id, as_of=as_of))
    ft = feat.feature_table(split, keys, P.WINDOW).checkpoint()
    saved = saved_calendar_lists(saved_scores(spark, tables_dir).where(F.col("run_id") == run_id))
    train = feat.training_rows(ft).join(saved, keys, "left").select(
        "*", F.coalesce("saved", F.array(*[F.lit(f) for f in CALENDAR])).alias("features"),
        F.when(F.col("saved").isNotNull(), "saved").otherwise("default").alias("source"),
        F.lit(num_trees).alias("num_trees"), F.lit(seed).alias("random_state")).checkpoint()
    rows = fc.forecast_rows(fc.run_date_anchors(ft, keys), keys, as_of, days)
    changes = forest.grouped_predict_configured(train, rows, keys)
    forecast = fc.accumulate_changes(rows.join(changes, [*keys, "step"]), keys)
    lists = train.groupBy(*keys).agg(F.first("features").alias("features"), F.first("source").alias("source"))
    return forecast.join(lists, keys).select("location", "step", "date", "features", "source", "forecast")


def bottom_up_forecast(spark: SparkSession, tables_dir: str, as_of=P.AS_OF, days: int = P.DAYS,
                       num_trees: int = P.NUM_TREES) -> DataFrame:
    """Unit forecasts added up to countries, continents and the total, so that the levels agree."""
    units = current(spark, tables_dir, as_of).groupBy("location").agg(
        F.max_by(F.struct("iso_code", "continent"), "date").alias("u")).select("location", "u.*")
    forecasts = forecast_by_location(spark, tables_dir, as_of, days, num_trees).join(
        units.where(F.col("iso_code") != RESTATING_CODE), "location")
    level = lambda name, code: F.struct(F.lit(name).alias("level"), code.alias("code"))
    return forecasts.select("step", "date", "forecast", F.inline(F.array(
        level("country", F.col("iso_code")), level("continent", F.col("continent")), level("total", F.lit("ALL"))))
    ).groupBy("level", "code", "step", "date").agg(
        F.count("forecast").alias("units"), F.sum("forecast").alias("forecast"))


def pooled_next_day_forecast(spark: SparkSession, tables_dir: str, as_of=P.AS_OF, num_trees: int = P.NUM_TREES,
                             seed: int = P.SEED) -> DataFrame:
    """Next level of every unit over the holdout, from one forest trained on all units together."""
    ft = location_features(spark, tables_dir, as_of).checkpoint()
    model = forest.fit_pooled_forest(feat.training_rows(ft), feat.FEATURES, ["location", "date"], num_trees, seed)
    lk.save_model(model, lk.lake_for(spark, tables_dir, "pooled"), as_of)
    pred = forest.restore_levels(forest.predict_forest(model, feat.validation_rows(ft)))
    return pred.select("location", "date", "current", F.col("actual").cast("long").alias("actual"),
                       F.col("restored").alias("predicted"))


def backtest_forecast_by_country(spark: SparkSession, tables_dir: str, first=P.VINTAGE_FIRST,
                                 last=P.BACKTEST_LAST, num_trees: int = P.NUM_TREES, seed: int = P.SEED) -> DataFrame:
    """Replay every country's forecast on past run dates and score it against an unchanged level.

    Each run sees only the lines landed by its run date.  Runs and countries
    are independent groups of one job; errors are given per step ahead.
    """
    keys = ["as_of", "iso_code"]
    history = dt.timedelta(days=P.BACKTEST_DAYS)
    lines = typed(spark, tables_dir).where(F.col("date") > F.lit(as_date(first) - history))
    cut = F.date_sub("as_of", P.HOLDOUT_DAYS)
    split = series.drop_negative_days(series.daily_total_vintages(lines, first, last, ["iso_code"])).where(
        (F.col("date") > F.date_sub("as_of", P.BACKTEST_DAYS)) & (F.col("date") < F.col("as_of"))).withColumn(
        "split", F.when(F.col("date") < cut, series.TRAIN).otherwise(series.VALID))
    ft = feat.feature_table(split, keys, P.WINDOW).checkpoint()
    steps = fc.run_date_anchors(ft, keys).select(
        *keys, "anchor", F.explode(F.sequence(F.lit(1), F.lit(P.DAYS))).alias("step"))
    rows = steps.withColumn("date", F.date_add("as_of", F.col("step") - 1)).select(
        "*", *month_day_weekday(F.col("date"))).checkpoint()
    changes = forest.grouped_fit_predict(feat.training_rows(ft), rows, keys, CALENDAR, num_trees, seed)
    forecast = fc.accumulate_changes(changes, keys).join(rows.select(*keys, "step", "anchor"), [*keys, "step"])
    actual = series.drop_negative_days(daily_total_by_country(spark, tables_dir))
    valid = F.col("forecast") >= 0
    return forecast.join(actual, ["iso_code", "date"]).groupBy("iso_code", "step").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~valid).alias("n_invalid"),
        rmsle(F.when(valid, F.col("y")), F.when(valid, F.col("forecast"))).alias("model_rmsle"),
        rmsle(F.col("y"), F.col("anchor")).alias("naive_rmsle"))
