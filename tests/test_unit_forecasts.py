"""Forecasts across many series: their laws, and agreement with the plain unit forecast."""

import pytest
from pyspark.sql import functions as F

from seriescast.plans import modelling, panel, unit_forecasts
from seriescast.sources.tables import read_table

TREES = 5


def test_units_without_a_saved_list_get_the_plain_forecast(spark, sf001):
    rows = unit_forecasts.forecast_with_saved_selection(spark, sf001, num_trees=TREES).collect()
    plain = {(r["location"], r["step"]): r["forecast"] for r in
             modelling.forecast_by_location(spark, sf001, num_trees=TREES).collect()}
    assert {(r["location"], r["step"]) for r in rows} == set(plain)
    assert {r["source"] for r in rows} == {"saved", "default"}
    for r in rows:
        assert set(r["features"]) <= {"month", "day", "weekday"}
        if r["features"] == modelling.CALENDAR:
            assert r["forecast"] == pytest.approx(plain[r["location"], r["step"]], rel=1e-12)


def test_sums_agree_between_levels(spark, sf0001):
    rows = unit_forecasts.bottom_up_forecast(spark, sf0001, num_trees=TREES).collect()
    total = {r["step"]: r for r in rows if r["level"] == "total"}
    assert len(total) == 10
    for level in ("country", "continent"):
        for step, whole in total.items():
            parts = [r for r in rows if r["level"] == level and r["step"] == step]
            assert sum(r["units"] for r in parts) == whole["units"]
            assert sum(r["forecast"] for r in parts) == pytest.approx(whole["forecast"], rel=1e-9)


def test_pooled_changes_stay_within_the_labels_and_repeat(spark, sf0001):
    first, again = (sorted(unit_forecasts.pooled_next_day_forecast(spark, sf0001, num_trees=TREES).collect())
                    for _ in range(2))
    ft = modelling.location_features(spark, sf0001)
    low, high = ft.where("split = 'train'").agg(F.min("label"), F.max("label")).first()
    assert first == again and len(first) == ft.where("split = 'valid'").count() > 0
    assert all(low - 1e-6 <= r["predicted"] - r["current"] <= high + 1e-6 for r in first)


def test_backtest_counts_the_forecasts_that_have_an_actual(spark, sf0001):
    rows = unit_forecasts.backtest_forecast_by_country(spark, sf0001, "2021-06-01", "2021-06-02", TREES).collect()
    codes = {r["iso_code"] for r in read_table(spark, sf0001, "case_reports").select("iso_code").distinct().collect()}
    days = {(r["iso_code"], r["date"].isoformat()) for r in
            panel.daily_total_by_country(spark, sf0001).where("y >= 0").collect()}
    assert rows and {r["iso_code"] for r in rows} <= codes
    for r in rows:
        dates = [f"2021-06-{run + r['step'] - 1:02d}" for run in (1, 2)]
        assert 0 <= r["n_invalid"] <= r["n"] <= sum((r["iso_code"], d) in days for d in dates)
        assert r["naive_rmsle"] >= 0 and (r["model_rmsle"] is None) == (r["n_invalid"] == r["n"])
