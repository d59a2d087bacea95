"""Run-level, landing, vintage and streaming jobs against their check SQL."""

import pytest
from seriescast.plans.oracles import oracle_sql
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_revisions_match_sql(spark, request, folder):
    from seriescast.plans import panel

    tables = request.getfixturevalue(folder)
    assert_same_rows(panel.daily_total_revisions(spark, tables), duck(tables), oracle_sql("daily_total_revisions"))
    assert_same_rows(panel.anchor_revision_effect(spark, tables), duck(tables),
                     oracle_sql("anchor_revision_effect"))


def test_last_vintage_equals_daily_total(spark, odd):
    from pyspark.sql import functions as F

    from seriescast.plans import panel

    last = panel.daily_total_vintages(spark, odd).where(F.col("as_of") == "2021-07-01").select("date", "y")
    assert sorted(last.collect()) == sorted(panel.daily_total(spark, odd).collect())


def test_last_run_anchor_equals_feature_table_anchor(spark, sf001):
    from pyspark.sql import functions as F

    from seriescast.operators import features as feat
    from seriescast.plans import panel

    got = panel.anchor_revision_effect(spark, sf001).where(F.col("as_of") == "2021-07-01").first()
    want = feat.last_level(panel.features_of(spark, sf001)).first()
    assert (got.anchor_date, got.anchor, got.revision) == (want.anchor_date, want.anchor, 0)
