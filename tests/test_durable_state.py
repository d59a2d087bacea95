"""State that outlives one application, and series that follow restated lines."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from seriescast.operators import series
from seriescast.plans import modelling, runs
from seriescast.session import checkpoint_root
from seriescast.sources import lake as lk
from seriescast.sources import reports as rep
from seriescast.sources.tables import read_table


def test_the_root_is_the_same_for_every_application(spark):
    context, before = spark.sparkContext, checkpoint_root(spark)
    own = context.getCheckpointDir()
    context.setCheckpointDir(before)  # what a new application with the same setting does
    assert context.getCheckpointDir() != own and checkpoint_root(spark) == before


def test_remote_folders_have_one_lake_for_all_working_directories(spark, monkeypatch):
    here = lk.lake_for(spark, "hdfs://store/tables", "x")
    monkeypatch.chdir(tempfile.mkdtemp(prefix="seriescast-test-"))
    assert lk.lake_for(spark, "hdfs://store/tables/", "x") == here


def test_forecasting_without_a_saved_model_says_train_first(spark, sf0001, monkeypatch):
    monkeypatch.setattr(modelling, "FORECASTER", "never-trained")
    with pytest.raises(FileNotFoundError, match="train first"):
        modelling.forecast_next_days(spark, sf0001)


def test_last_vintage_by_country_equals_the_daily_series(spark, odd):
    typed = rep.typed_reports(read_table(spark, odd, "case_reports"))
    last = series.daily_total_vintages(typed, "2021-06-30", "2021-07-01", ["iso_code"]).where("as_of = '2021-07-01'")
    want = series.daily_total(rep.latest_versions(typed, "2021-07-01"), ["iso_code"])
    columns = ["iso_code", "date", F.col("y").cast("long").alias("y")]
    assert sorted(last.select(*columns).collect()) == sorted(want.select(*columns).collect())


def test_a_landing_without_its_mark_is_replaced(spark, sf0001, scratch):
    raw, files = read_table(spark, sf0001, "case_reports"), read_table(spark, sf0001, "source_files")
    want = runs.land_snapshots(spark, raw, files, os.path.join(scratch, "a")).count()
    broken = os.path.join(scratch, "b")
    part = raw.limit(50).withColumn("run_date", F.lit("2021-06-01").cast("date"))
    part.write.partitionBy("run_date").parquet(lk.sources_path(broken))
    assert runs.land_snapshots(spark, raw, files, broken).count() == want
    assert runs.land_snapshots(spark, raw, files, broken).count() == want


def test_feature_screen_and_holdout_score_agree(spark, sf0001):
    screen = {r["feature"]: r["rmsle"] for r in modelling.feature_screen(spark, sf0001, num_trees=10).collect()}
    for feature in ("month", "current"):
        alone = modelling.holdout_score(spark, sf0001, [feature], num_trees=10).first()
        assert alone["rmsle"] == pytest.approx(screen[feature], rel=1e-12)


def test_scores_of_the_total_series_come_from_one_forest(spark, sf0001, scratch):
    """Predictions, the score, the training report and the search agree, whatever the order of the features."""
    score = modelling.holdout_score(spark, sf0001, num_trees=10).first()
    rows = modelling.forest_predict(spark, sf0001, num_trees=10)
    assert rows.where("restored < 0").count() == score["n_invalid"] and rows.count() == score["n"]
    trained = modelling.train_forecaster(spark, sf0001, num_trees=10, lake=scratch).first()
    assert (trained["n_invalid"], trained["model_rmsle"]) == (score["n_invalid"], score["rmsle"])
    lists = [["day", "weekday", "month"], ["month", "weekday", "day"], ["current"]]
    found = modelling.search.score_candidates(modelling.features_of(spark, sf0001), [], lists, 10).orderBy("candidate_id").collect()
    assert [r["features"] for r in found] == lists
    assert found[0]["rmsle"] == found[1]["rmsle"] == score["rmsle"] and found[0]["n_invalid"] == score["n_invalid"]


def test_forecast_after_training_starts_at_the_saved_level(spark, sf0001):
    rows = modelling.train_and_forecast_next_days(spark, sf0001, days=2).orderBy("step").collect()
    last = modelling.feat.last_level(modelling.features_of(spark, sf0001)).first()
    assert [r["anchor"] for r in rows] == [last["anchor"]] * 2
    again = modelling.forecast_next_days(spark, sf0001, days=2).orderBy("step").collect()
    assert [r["forecast"] for r in again] == [r["forecast"] for r in rows]


def test_levels_of_scenarios_are_looked_up_by_month_and_day(spark, sf0001):
    valid = {(r["location"], r["month"], r["day"]): r["current"] for r in
             modelling.feat.validation_rows(modelling.location_features(spark, sf0001)).collect()}
    scenarios = {r["scenario_id"]: r for r in read_table(spark, sf0001, "scenarios").collect()}
    rows = modelling.lookup_level(spark, sf0001).collect()
    assert rows and len(rows) == len(scenarios)
    for row in rows:
        s = scenarios[row["scenario_id"]]
        assert row["level"] == valid.get((s["location"], s["anchor_month"], s["anchor_day"]))
