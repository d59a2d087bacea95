"""Rows are numbered by many tasks as by one sort."""

from pyspark.sql import functions as F

from seriescast.operators.ranking import number_rows
from seriescast.operators.reporting import encode_labels


def test_labels_are_coded_by_many_tasks(spark):
    adaptive = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(adaptive, "false")
    try:
        rows = spark.range(20000).select(
            F.when(F.col("id") % 50 > 0, F.concat(F.lit("é"), F.md5((F.col("id") % 7000).cast("string")))).alias("a"),
            F.when(F.col("id") % 3 > 0, F.lit("Z")).alias("b"))
        found = encode_labels(rows, ["a", "b"]).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(adaptive, "true")
    assert len({r["task"] for r in found}) > 1
    for field in ("a", "b"):
        labels = sorted({"nan" if r[field] is None else r[field] for r in rows.select(field).distinct().collect()})
        assert sorted((r["code"], r["label"]) for r in found if r["field"] == field) == list(enumerate(labels))


def test_ties_and_empty_tables(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("x"), "id")
    found = number_rows(rows, "x").orderBy("position").collect()
    assert [r["position"] for r in found] == list(range(1000))
    assert [r["x"] for r in found] == sorted(r["x"] for r in found)
    assert number_rows(rows.limit(0), "x").count() == 0
