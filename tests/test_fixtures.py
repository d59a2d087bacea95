"""Hand-worked examples: dirty panel, a series with a gap, alignment, split bounds, search and log time."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from seriescast.functions import cleaning
from seriescast.functions.dates import local_log_time
from seriescast.functions.metrics import guarded_rmsle, rmsle
from seriescast.operators import features as feat
from seriescast.operators import forecast as fc
from seriescast.operators import reporting, search, series
from seriescast.sources import reports as rep

D = dt.date

# A made-up dirty panel: fractional, negative and missing counts, text with stray codes.
PANEL_CSV = """iso_code,continent,date,new_cases,aged_65_older,aged_70_older,tests_units,location,file_id,loaded_at
BBB,Europe,2020-07-01,10.9,18.7,12.2,ab 12,BBB-1,1,2020-07-02 08:00:00
AAA,Asia,2020-07-01,-3.0,,4.9,,AAA-1,1,2020-07-02 08:00:00
CCC,,2020-07-01,,8.5,5.0,7,CCC-1,1,2020-07-02 08:00:00
AAA,Asia,2020-07-02,-9.7,6.1,4.9,,AAA-1,2,2020-07-03 08:00:00
BBB,Europe,2020-07-02,4.0,18.7,12.2,ab 12,BBB-1,2,2020-07-03 08:00:00
"""


@pytest.fixture()
def panel(spark, scratch):
    path = os.path.join(scratch, "panel.csv")
    with open(path, "w") as f:
        f.write(PANEL_CSV)
    from seriescast.sources.tables import read_csv_panel

    return rep.cast_panel(read_csv_panel(spark, path))


def test_dirty_panel_cleaning(panel):
    rows = panel.select(
        cleaning.truncate_count(F.col("new_cases")).alias("n"),
        cleaning.truncate_count(F.col("aged_65_older")).alias("a"),
        cleaning.mask_non_digits(F.col("tests_units")).alias("m"),
        cleaning.zero_non_digit_cells(F.col("tests_units")).alias("z"),
    ).collect()
    assert [r.n for r in rows] == [10, -3, 0, -9, 4]
    assert [r.a for r in rows] == [18, 0, 8, 6, 18]
    assert rows[0].m == "00012" and rows[0].z == "0"
    assert rows[2].m == "7" and rows[2].z == "7"


def test_dirty_panel_codes_and_totals(panel):
    codes = {(r.field, r.label): r.code for r in reporting.encode_labels(panel, ["iso_code", "continent"]).collect()}
    assert codes[("iso_code", "AAA")] == 0 and codes[("iso_code", "BBB")] == 1 and codes[("iso_code", "CCC")] == 2
    assert codes[("continent", "Asia")] == 0 and codes[("continent", "Europe")] == 1
    assert codes[("continent", "nan")] == 2
    current = rep.latest_versions(rep.typed_reports(panel), "2020-07-10")
    totals = dict(series.daily_total(current).select("date", "y").collect())
    assert totals == {D(2020, 7, 1): 7, D(2020, 7, 2): -5}
    kept = series.drop_negative_days(series.daily_total(current)).collect()
    assert [r.date for r in kept] == [D(2020, 7, 1)]


def test_missing_required_columns_are_named(spark, panel):
    with pytest.raises(ValueError, match="aged_65_older, aged_70_older"):
        rep.typed_reports(panel.drop("aged_65_older", "aged_70_older"))
    with pytest.raises(TypeError):
        rep.typed_reports(None)


# A made-up daily series with a negative day (07-06) and a missing day (07-09).
GAP_SERIES = [(D(2020, 7, 1), 100), (D(2020, 7, 2), 110), (D(2020, 7, 3), 130), (D(2020, 7, 4), 120),
              (D(2020, 7, 5), 90), (D(2020, 7, 6), -5), (D(2020, 7, 7), 140), (D(2020, 7, 8), 150),
              (D(2020, 7, 10), 170), (D(2020, 7, 11), 160)]


@pytest.fixture()
def gap_split(spark):
    s = spark.createDataFrame(GAP_SERIES, "date date, y bigint")
    return series.split_rolling(series.drop_negative_days(s), "2020-07-23", "2020-05-01", 22)


def test_series_with_a_gap(gap_split):
    rows = {r.date: r for r in series.lag_baseline(gap_split).collect()}
    assert rows[D(2020, 7, 1)].baseline is None and rows[D(2020, 7, 7)].baseline == 90
    assert all(r.split == "valid" for r in rows.values()) and D(2020, 7, 6) not in rows
    ft = feat.feature_table(gap_split, [], 5)
    got = {r.date: r for r in ft.collect()}
    assert sorted(got) == [D(2020, 7, 5), D(2020, 7, 7), D(2020, 7, 8), D(2020, 7, 10)]
    assert got[D(2020, 7, 5)].rolling_mean == 110.0 and got[D(2020, 7, 10)].rolling_mean == 134.0
    assert got[D(2020, 7, 7)].label == 10.0 and got[D(2020, 7, 7)].weekday == 1
    assert feat.last_level(ft).first().anchor == 170


def test_errors_on_the_gap_series(gap_split):
    base = series.lag_baseline(gap_split).where(F.col("baseline").isNotNull())
    r = base.agg(F.count(F.lit(1)).alias("n"), rmsle(F.col("y"), F.col("baseline")).alias("e")).first()
    assert r.n == 8 and round(r.e, 6) == 0.205975
    ft = feat.validation_rows(feat.feature_table(gap_split, [], 5))
    actual = F.col("current") + F.col("label")
    for change, want in ((0.0, 0.232139), (10.0, 0.179344)):
        got = ft.agg(*guarded_rmsle(actual, F.col("current") + F.lit(change))).first()
        assert round(got.rmsle, 6) == want and got.n_invalid == 0


def test_forecast_alignment_with_a_weekday_model(gap_split):
    ft = feat.feature_table(gap_split, [], 5)
    for align, anchors, dates, values in (
        (fc.RUN_DATE, fc.run_date_anchors(ft, []), [D(2020, 7, 23), D(2020, 7, 24), D(2020, 7, 25)],
         [173.0, 177.0, 182.0]),
        (fc.LAST_OBSERVATION, fc.last_observation_anchors(gap_split, []),
         [D(2020, 7, 12), D(2020, 7, 13), D(2020, 7, 14)], [165.0, 171.0, 171.0]),
    ):
        rows = fc.forecast_rows(anchors, [], "2020-07-23", 3, align).withColumn(
            "prediction", F.col("weekday").cast("double"))
        out = fc.accumulate_changes(rows).orderBy("step").collect()
        assert [r.date for r in out] == dates and [r.forecast for r in out] == values


def test_split_bounds(spark):
    days = [D(2020, 5, 1), D(2020, 5, 2), D(2020, 6, 30), D(2020, 7, 1), D(2020, 7, 22), D(2020, 7, 23)]
    s = spark.createDataFrame([(d, 1) for d in days], "date date, y bigint")
    got = {r.date: r.split for r in series.split_rolling(s, "2020-07-23", "2020-05-01", 22).collect()}
    assert got == {D(2020, 5, 2): "train", D(2020, 6, 30): "train", D(2020, 7, 1): "valid", D(2020, 7, 22): "valid"}


def test_horizon_refuses_no_days(spark):
    for bad in (0, -1, 1.5, True):
        with pytest.raises(ValueError):
            fc.horizon_dates(spark, "2021-07-01", bad)


def test_candidates_and_winner(spark):
    names = ["".join(c) for c in search.feature_candidates(["a", "b", "c"], ordered=True)]
    assert names == ["a", "b", "c", "ab", "ba", "ac", "ca", "bc", "cb", "abc", "acb", "bac", "bca", "cab", "cba"]
    assert len(search.feature_candidates(ordered=True)) == 1956 and len(search.feature_candidates()) == 63
    assert search.feature_candidates(ordered=True)[37] == ["month", "weekday", "day"]
    scores = spark.createDataFrame([(0, ["a"], None), (1, ["b"], 0.1), (2, ["c"], 0.1)],
                                   "candidate_id long, features array<string>, rmsle double")
    assert search.pick_best(scores, [], ["a"], 0).first().candidate_id == 1
    nothing = scores.withColumn("rmsle", F.lit(None).cast("double"))
    fallback = search.pick_best(nothing, [], ["month", "weekday", "day"], 37).first()
    assert fallback.candidate_id == 37 and fallback.features == ["month", "weekday", "day"]


def test_log_time_in_a_zone(spark):
    ts = dt.datetime(2020, 7, 23, 1, 30, tzinfo=dt.timezone.utc)
    row = spark.createDataFrame([(ts,)], "t timestamp").select(local_log_time(F.col("t"), "America/Sao_Paulo")).first()
    assert row[0] == "2020-07-22 22:30:00,000"


def test_report_days(spark):
    texts = ["2021-02-30", "2020-3-1", " 2020-03-01 ", "2020/03/01", "2020-03-01T00:00:00", "2020-03-01T25:00:00",
             "03.03.2020", "n/a", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "date string")
    from seriescast.functions.dates import parse_report_day

    got = [r[0] for r in df.select(parse_report_day(F.col("date"))).collect()]
    assert got == [None, None, D(2020, 3, 1), D(2020, 3, 1), D(2020, 3, 1), None, None, None, None, None]


def test_log_time_does_not_depend_on_the_session_zone(spark):
    from seriescast.functions.dates import local_day, utc_day

    ts = dt.datetime(2020, 7, 23, 1, 30, 0, 123456, tzinfo=dt.timezone.utc)
    seen = set()
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = spark.createDataFrame([(ts,)], "t timestamp").select(
                local_log_time(F.col("t"), "America/Sao_Paulo"), local_day(F.col("t"), "America/Sao_Paulo"),
                utc_day(F.col("t"))).first()
            seen.add(tuple(row))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert seen == {("2020-07-22 22:30:00,123", D(2020, 7, 22), D(2020, 7, 23))}
