"""The job catalog and the command line."""

import os

from seriescast.__main__ import main
from seriescast.catalog import jobs


def test_catalog_names_every_job_with_check_sql():
    from seriescast.plans.oracles import oracle_names

    catalog = jobs()
    assert len(catalog) >= 70 and set(oracle_names()) <= set(catalog)


def test_command_line_writes_a_job_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "out")
    assert main(["run", "daily_total", sf0001, out]) == 0
    assert spark.read.parquet(out).count() > 0
