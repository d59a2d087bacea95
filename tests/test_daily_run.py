"""The daily run: refusals before work, one landing per run date, publish only after success."""

import csv
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from seriescast.operators import forest, search
from seriescast.plans import runs
from seriescast.sources import lake as lk
from seriescast.sources.tables import read_table


@pytest.fixture()
def inputs(spark, sf001):
    return read_table(spark, sf001, "case_reports"), read_table(spark, sf001, "source_files")


def test_refusals_come_before_any_write(spark, inputs, scratch):
    raw, files = inputs
    lake = os.path.join(scratch, "lake")
    with pytest.raises(ValueError):
        runs.daily_run(spark, raw, files, lake, days=0, num_trees=5)
    with pytest.raises(ValueError, match="new_cases"):
        runs.daily_run(spark, raw.drop("new_cases"), files, lake, num_trees=5)
    with pytest.raises(ValueError):
        runs.daily_run(spark, raw, files, lake, features=["month", "current"], num_trees=5)
    assert not os.path.exists(lake)


def test_run_lands_once_saves_everything_and_publishes_last(spark, inputs, scratch):
    raw, files = inputs
    lake = os.path.join(scratch, "lake")
    first = runs.daily_run(spark, raw, files, lake, num_trees=10).orderBy("step").collect()
    assert [r.step for r in first] == list(range(1, 11))
    stored = lambda: sorted((path, name) for path, _, names in os.walk(lk.totals_path(lake)) for name in names)
    stamp = stored()
    for path in (lk.model_path(lake), lk.model_path(lake, "2021-07-01"), lk.features_path(lake)):
        assert os.path.exists(path)
    history = spark.read.parquet(lk.history_path(lake))
    assert history.where((F.col("run_date") == "2021-07-01") & (F.col("horizon") == 10)).count() == 10

    again = runs.daily_run(spark, raw, files, lake, num_trees=10).orderBy("step").collect()
    assert again == first
    assert stamp and stored() == stamp  # new files would have new names

    # A run that cannot train fails and leaves the published forecast alone.
    with pytest.raises(ValueError, match="feature rows"):
        runs.daily_run(spark, raw, files, lake, as_of="2021-07-02", start="2021-07-01", num_trees=10)
    published = spark.read.parquet(lk.published_path(lake)).orderBy("step").collect()
    assert published == first


def latest_state(spark, lake):
    """What later runs and readers see."""
    return (lk.load_selection(spark, lake, lk.LATEST), forest.model_features(lk.load_model(spark, lake)),
            sorted(lk.read_validation_features(spark, lake).collect()),
            sorted(spark.read.parquet(lk.published_path(lake)).collect()))


def test_a_failed_run_leaves_the_latest_state_alone(spark, inputs, scratch, monkeypatch):
    raw, files = inputs
    lake = os.path.join(scratch, "lake")
    runs.daily_run(spark, raw, files, lake, num_trees=5)
    before = latest_state(spark, lake)

    def broken(rows, path):
        raise OSError("disk full")

    monkeypatch.setattr(lk, "write_history", broken)
    with pytest.raises(OSError):
        runs.daily_run(spark, raw, files, lake, as_of="2021-06-30", features=["day"], num_trees=5)
    assert latest_state(spark, lake) == before


def test_a_search_changes_the_features_of_the_next_run(spark, inputs, scratch, monkeypatch):
    raw, files = inputs
    lake = os.path.join(scratch, "lake")
    runs.daily_run(spark, raw, files, lake, num_trees=5)
    assert forest.model_features(lk.load_model(spark, lake)) == ["month", "weekday", "day"]

    # Three lists instead of 1,956 keep the search short.
    lists = [["month"], ["current"], ["month", "weekday", "day"]]
    monkeypatch.setattr(search, "feature_candidates", lambda *a, **k: lists)
    runs.daily_run(spark, raw, files, lake, num_trees=5, search_lists=True)
    found = lk.load_selection(spark, lake, lk.LATEST).first()
    scores = {tuple(r["features"]): r["rmsle"] for r in spark.read.parquet(lk.scores_path(lake)).collect()}
    assert len(scores) == 3
    scored = sorted((error, names) for names, error in scores.items() if error is not None)
    best = lambda names: next(iter(names), ("month", "weekday", "day"))
    assert tuple(found["winner"]) == best(names for _, names in scored)
    assert tuple(found["features"]) == best(names for _, names in scored if names != ("current",))

    lk.save_selection(spark.createDataFrame([(["weekday"], ["weekday"])], "features array<string>, winner array<string>"),
                      lake, lk.LATEST)
    runs.daily_run(spark, raw, files, lake, num_trees=5)
    assert forest.model_features(lk.load_model(spark, lake)) == ["weekday"]


def test_a_plain_csv_gives_the_same_forecast_for_any_layout(spark, scratch):
    # Made-up feed: two units a day, with text that holds commas, quotes and line breaks.
    days = [dt.date(2021, 4, 1) + dt.timedelta(days=i) for i in range(91)]
    lines = [{"iso_code": code, "continent": 'A "quoted", name\nin two lines', "date": day.isoformat(),
              "new_cases": f"{(i * 7) % 50 + k}.9", "aged_65_older": "", "aged_70_older": "NaN"}
             for i, day in enumerate(days) for k, code in enumerate(("AAA", "BBB"))]
    forecasts = []
    for name, extra in (("a", []), ("b", ["comment"])):
        path, lake = os.path.join(scratch, f"{name}.csv"), os.path.join(scratch, name)
        columns = list(lines[0]) if name == "a" else [*extra, *reversed(list(lines[0]))]
        with open(path, "w", newline="") as f:
            writer = csv.DictWriter(f, columns, restval="x,y")
            writer.writeheader()
            writer.writerows(lines)
        forecasts.append(runs.csv_run(spark, path, lake, num_trees=5).orderBy("step").collect())
    assert forecasts[0] == forecasts[1] and len(forecasts[0]) == 10
    i = days.index(dt.date(2021, 6, 29))
    assert forecasts[0][0]["anchor"] == 2 * ((i * 7) % 50) + 1

    os.rename(path, path + ".gone")  # a rerun reads the landed copy
    assert runs.csv_run(spark, path, lake, num_trees=5).orderBy("step").collect() == forecasts[1]
    with open(path, "w") as f:
        f.write("iso_code,continent,date\nAAA,Asia,2021-06-01\n")
    with pytest.raises(ValueError, match="new_cases, aged_65_older, aged_70_older"):
        runs.csv_run(spark, path, os.path.join(scratch, "c"))
