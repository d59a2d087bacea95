"""Audit jobs against their check SQL, and the law that ties snapshot changes to the totals."""

import pytest
from pyspark.sql import functions as F

from seriescast.plans import audit, panel
from seriescast.plans.oracles import oracle_sql
from tests.compare import assert_same_rows, duck

JOBS = {
    "reporting_gaps": audit.reporting_gaps,
    "snapshot_changes": audit.snapshot_changes,
    "run_audit": audit.run_audit,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_job_matches_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    assert assert_same_rows(JOBS[name](spark, tables), duck(tables), oracle_sql(name)) > 0


def test_changes_turn_one_snapshot_into_the_next(spark, odd):
    totals = lambda as_of: {(r["iso_code"], r["date"]): r["y"] for r in
                            panel.daily_total_by_country(spark, odd, as_of).where("y != 0").collect()}
    updated = totals("2021-06-20")
    for r in audit.snapshot_changes(spark, odd).where(F.col("as_of") > "2021-06-20").orderBy("as_of").collect():
        if r["old_count"] is not None:
            old = (r["old_iso_code"], r["date"])
            updated[old] = updated.get(old, 0) - r["old_count"]
        new = (r["iso_code"], r["date"])
        updated[new] = updated.get(new, 0) + r["count"]
    assert {k: v for k, v in updated.items() if v} == totals("2021-07-01")
