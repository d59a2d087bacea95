"""Properties of the forest jobs that SQL cannot state: ranges, reruns, isolation, saved state."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from seriescast.functions.dates import as_date
from seriescast.operators import features as feat
from seriescast.operators import forecast as fc
from seriescast.operators import search, series
from seriescast.plans import modelling, panel
from seriescast.plans import params as P
from seriescast.sources import lake as lk


@pytest.fixture(scope="module")
def country_features(spark, sf001):
    return panel.features_of(spark, sf001, ["iso_code"]).checkpoint()


def test_total_forest_predictions_stay_in_label_range_and_repeat(spark, sf001):
    train = feat.training_rows(panel.features_of(spark, sf001))
    lo, hi = train.agg(F.min("label"), F.max("label")).first()
    a = modelling.forest_predict(spark, sf001, num_trees=20).orderBy("date").collect()
    b = modelling.forest_predict(spark, sf001, num_trees=20).orderBy("date").collect()
    assert a == b and len(a) > 0
    assert all(lo - 1e-9 <= r.prediction <= hi + 1e-9 for r in a)
    assert all(r.restored == r.current + r.prediction for r in a)


def test_saved_model_gives_the_same_predictions(spark, sf001):
    rows = modelling.model_roundtrip(spark, sf001, num_trees=10).collect()
    assert rows and all(r.same for r in rows)


def test_country_forecast_steps_stay_in_each_label_range(spark, country_features):
    out = modelling.keyed_forecast(country_features, ["iso_code"], "2021-07-01", 10, num_trees=20)
    ranges = feat.training_rows(country_features).groupBy("iso_code").agg(
        F.min("label").alias("lo"), F.max("label").alias("hi"))
    anchors = feat.last_level(country_features, ["iso_code"])
    from pyspark.sql import Window

    w = Window.partitionBy("iso_code").orderBy("step")
    steps = out.join(anchors, "iso_code").withColumn(
        "inc", F.col("forecast") - F.coalesce(F.lag("forecast").over(w), F.col("anchor").cast("double")))
    bad = steps.join(ranges, "iso_code").where((F.col("inc") < F.col("lo") - 1e-9) | (F.col("inc") > F.col("hi") + 1e-9))
    assert out.count() > 0 and bad.count() == 0


def test_a_country_alone_gives_the_same_forecast(spark, country_features):
    together = modelling.keyed_forecast(country_features, ["iso_code"], "2021-07-01", 5, num_trees=20)
    one = together.select("iso_code").first().iso_code
    alone = modelling.keyed_forecast(country_features.where(F.col("iso_code") == one), ["iso_code"],
                                     "2021-07-01", 5, num_trees=20)
    assert sorted(together.where(F.col("iso_code") == one).collect()) == sorted(alone.collect())


def test_changing_one_country_leaves_the_others(spark, sf001):
    counts = panel.current(spark, sf001).select("iso_code", "date", "count").checkpoint()
    one = panel.last_level(spark, sf001).agg(F.min("iso_code")).first()[0]
    changed = counts.withColumn("count", F.when(F.col("iso_code") == one, F.col("count") * 2 + 7).otherwise(F.col("count")))

    def forecast(rows):
        split = series.prepared_split(rows, ["iso_code"], P.AS_OF, P.START, P.HOLDOUT_DAYS)
        out = modelling.keyed_forecast(feat.feature_table(split, ["iso_code"], P.WINDOW), ["iso_code"], P.AS_OF, 3,
                                       num_trees=5).select("iso_code", "step", "forecast").collect()
        return sorted(r for r in out if r.iso_code == one), sorted(r for r in out if r.iso_code != one)

    (own, others), (own_changed, others_changed) = forecast(counts), forecast(changed)
    assert others and others == others_changed
    assert own != own_changed


def test_fitted_forest_is_described_by_feature(spark, sf001):
    rows = modelling.forest_fit(spark, sf001, num_trees=7).collect()
    assert [r.feature for r in rows] == list(modelling.CALENDAR)
    assert abs(sum(r.importance for r in rows) - 1) < 1e-9 and {r.num_trees for r in rows} == {7}
    assert {r.train_rows for r in rows} == {feat.training_rows(panel.features_of(spark, sf001)).count()}


def test_model_and_baseline_errors_are_over_their_own_rows(spark, sf001, country_features):
    got = {r.iso_code: r for r in modelling.model_vs_baseline(spark, sf001, num_trees=5).collect()}
    naive = {r.iso_code: r for r in panel.baseline_error_by_country(spark, sf001).collect()}
    valid = {r.iso_code: r["count"] for r in feat.validation_rows(country_features).groupBy("iso_code").count().collect()}
    assert got
    for code, row in got.items():
        assert row.n_baseline == naive[code].n and abs(row.baseline_x100 - 100 * naive[code].rmsle) < 1e-9
        assert row.n_model == valid[code] and (row.model_x100 is None or row.model_x100 >= 0)


def test_every_ready_country_gets_each_day_of_the_horizon(spark, sf001):
    got = modelling.forecast_by_country(spark, sf001, days=4, num_trees=5).collect()
    ready = panel.series_readiness_by_country(spark, sf001).where("ready").select("iso_code").collect()
    first = as_date(P.AS_OF)
    want = {(r.iso_code, step, first + timedelta(days=step - 1)) for r in ready for step in range(1, 5)}
    assert want and {(r.iso_code, r.step, r.date) for r in got} == want and len(got) == len(want)


def test_scenarios_add_a_change_seen_in_training_to_the_level(spark, sf001):
    rows = modelling.what_if_scenarios(spark, sf001, num_trees=5).collect()
    levels = {r.scenario_id: r.level for r in modelling.lookup_level(spark, sf001).collect()}
    train = feat.training_rows(modelling.location_features(spark, sf001))
    ranges = {r.location: (r.lo, r.hi) for r in train.groupBy("location").agg(
        F.min("label").alias("lo"), F.max("label").alias("hi")).collect()}
    asked = spark.read.parquet(f"{sf001}/scenarios.parquet").select("scenario_id", "location").collect()
    assert rows and sorted(r.scenario_id for r in rows) == sorted(r.scenario_id for r in asked if r.location in ranges)
    for r in rows:
        assert ranges[r.location][0] - 1e-9 <= r.change <= ranges[r.location][1] + 1e-9
        assert r.level == levels.get(r.scenario_id)
        assert r.result == (None if r.level is None else r.level + r.change)


def test_search_scores_do_not_depend_on_partitioning(spark, country_features):
    cands = search.feature_candidates()[:8]
    a = search.score_candidates(country_features, ["iso_code"], cands, 10, 0, bucket_size=3)
    b = search.score_candidates(country_features.repartition(7), ["iso_code"], cands, 10, 0, bucket_size=5)
    rows = sorted(a.collect())
    assert rows == sorted(b.collect()) and rows
    assert all(r.rmsle is None or r.rmsle >= 0 for r in rows)
    per_country = a.groupBy("iso_code").agg(F.countDistinct("n").alias("k")).where(F.col("k") > 1)
    assert per_country.count() == 0


def test_a_restarted_search_scores_nothing_twice(spark, country_features, scratch):
    lake = scratch
    cands = search.feature_candidates()[:6]
    first = modelling.run_search(spark, country_features, ["iso_code"], cands[:3], lake, "k1", 10, 0, chunk_size=2)
    again = modelling.run_search(spark, country_features, ["iso_code"], cands[:3], lake, "k1", 10, 0, chunk_size=2)
    saved = spark.read.parquet(lk.scores_path(lake))
    assert sorted(first.collect()) == sorted(again.collect())
    assert saved.count() == saved.select("iso_code", "candidate_id").distinct().count()


def test_forecast_needs_a_trained_model(spark, scratch):
    with pytest.raises(FileNotFoundError, match="train first"):
        modelling.forecast_from_saved(spark, scratch, "2021-07-01", 10)


def test_forecast_from_saved_state(spark, sf001, scratch):
    report = modelling.train_forecaster(spark, sf001, num_trees=10, lake=scratch).first()
    assert report.n_baseline > 0 and report.n_model > 0
    out = modelling.forecast_from_saved(spark, scratch, "2021-07-01", 4).orderBy("step").collect()
    assert [r.step for r in out] == [1, 2, 3, 4]
    obs = modelling.forecast_from_saved(spark, scratch, "2021-07-01", 2, fc.LAST_OBSERVATION).collect()
    assert len(obs) == 2
    with pytest.raises(ValueError):
        modelling.forecast_from_saved(spark, scratch, "2021-07-01", 0)


def test_non_calendar_models_cannot_forecast():
    with pytest.raises(ValueError):
        fc.check_calendar(["month", "current"])


def test_publish_nothing_for_an_empty_run(spark, scratch):
    rows = spark.createDataFrame([(1, 2.0)], "step int, forecast double")
    assert lk.publish(rows, scratch)
    assert not lk.publish(rows.where(F.lit(False)), scratch)
    assert spark.read.parquet(lk.published_path(scratch)).count() == 1


def test_saved_selection_falls_back_to_the_default(spark, scratch):
    series_rows = spark.createDataFrame([("A",), ("B",)], "iso_code string")
    default = ["month", "weekday", "day"]
    none = lk.selection_or_default(spark, scratch, "k", series_rows, ["iso_code"], default).collect()
    assert {r.source for r in none} == {"default"}
    lk.save_selection(spark.createDataFrame([("A", ["diff"])], "iso_code string, features array<string>"),
                      scratch, "k")
    got = {r.iso_code: (r.features, r.source) for r in
           lk.selection_or_default(spark, scratch, "k", series_rows, ["iso_code"], default).collect()}
    assert got == {"A": (["diff"], "saved"), "B": (default, "default")}


def test_validation_features_need_a_write_and_a_rewrite_replaces(spark, sf001, scratch):
    with pytest.raises(FileNotFoundError, match="train first"):
        lk.read_validation_features(spark, scratch)
    rows = spark.createDataFrame([(1, 2.0)], "current bigint, label double")
    lk.write_validation_features(rows, scratch)
    lk.write_validation_features(rows.union(rows), scratch)
    assert lk.read_validation_features(spark, scratch).count() == 2


def test_one_mllib_tree_without_bootstrap_predicts_weekday_means(spark, sf001):
    from seriescast.operators import forest

    ft = panel.features_of(spark, sf001)
    train = feat.training_rows(ft)
    model = forest.fit_forest(train, ["weekday"], num_trees=1, seed=0, bootstrap=False)
    means = {r.weekday: r.m for r in train.groupBy("weekday").agg(F.avg("label").alias("m")).collect()}
    for r in forest.predict_forest(model, train).select("weekday", "prediction").distinct().collect():
        assert abs(r.prediction - means[r.weekday]) < 1e-6


def test_forecast_band_wraps_the_unit_forecast(spark, sf001):
    band = modelling.forecast_band_by_location(spark, sf001, num_trees=20)
    plain = modelling.forecast_by_location(spark, sf001, num_trees=20)
    joined = band.join(plain.withColumnRenamed("forecast", "plain"), ["location", "step", "date"])
    assert joined.count() == plain.count() == band.count() > 0
    assert joined.where(F.abs(F.col("forecast") - F.col("plain")) > 1e-9).count() == 0
    assert joined.where(F.col("low") > F.col("high")).count() == 0


def test_trainer_reports_the_baseline_job_exactly(spark, sf001, scratch):
    report = modelling.train_forecaster(spark, sf001, num_trees=10, lake=scratch).first()
    base = panel.baseline_error(spark, sf001).first()
    assert (report.baseline_rmsle, report.n_baseline) == (base.rmsle, base.n)
    n_valid = feat.validation_rows(panel.features_of(spark, sf001)).count()
    assert report.n_model == n_valid
    assert (report.model_rmsle is None) == (report.n_invalid > 0)
