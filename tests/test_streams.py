"""Streams fed file by file, in an order unlike landing, end where the batch jobs end."""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from seriescast.sources import reports as rep
from seriescast.streaming import report_merge


def _feed(spark, table, folder, parts, order_col, name):
    """Write ``table`` into ``folder`` as ``parts`` files, one per call of the returned step."""
    pdf = table.toPandas().sort_values(order_col, kind="mergesort").reset_index(drop=True)
    chunks = [pdf.iloc[i::parts] for i in range(parts)]

    def step(i):
        spark.createDataFrame(chunks[i], table.schema).coalesce(1).write.parquet(
            os.path.join(folder, f"staging-{i}"))
        staged = [f for f in os.listdir(os.path.join(folder, f"staging-{i}")) if f.endswith(".parquet")][0]
        shutil.copy(os.path.join(folder, f"staging-{i}", staged), os.path.join(folder, f"{name}-{i}.parquet"))

    return step


def test_report_merge_equals_latest_versions_whatever_the_order(spark, odd, scratch):
    lines = spark.read.parquet(os.path.join(odd, "case_reports.parquet"))
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    # Feed newest landings first, so older versions arrive after newer ones.
    shuffled = lines.withColumn("_order", -F.unix_micros("loaded_at"))
    step = _feed(spark, shuffled.drop("_order"), src, 3, "location", "case_reports")
    lake = os.path.join(scratch, "lake")
    for i in range(3):
        step(i)
        report_merge.start_report_merge(spark, src, lake, "2021-07-01", available_now=True,
                                        name="case_reports-*.parquet").awaitTermination()
    got = report_merge.read_current(spark, lake)
    want = rep.latest_versions(rep.typed_reports(lines), "2021-07-01").select(*report_merge.CURRENT_COLUMNS)
    assert sorted(got.collect()) == sorted(want.collect())
    bad = report_merge.read_quarantine(spark, lake).count()
    assert bad == rep.quarantined_reports(lines).count()
