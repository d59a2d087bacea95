"""Keep a current table of each unit's daily count up to date as lines land.

Report lines stream in as files land.  Each micro-batch:

* sends lines whose day cannot be read to the quarantine table
  (partition ``batch_id``, replaced when a batch is replayed);
* records the distinct (location, date, file_id, loaded_at) versions it has
  not seen before in the versions table (partitioned by date);
* recomputes the current row of every (location, date) it touches from the
  stored current row and the batch's lines -- the latest loaded_at, then the
  larger file_id, then the larger count wins, whatever order lines arrive in
  -- and rewrites only the touched date partitions of the current table.

Lines landed after the cut-off day are held back in a table of their own, by
landing day; a stream started with a later cut-off merges them first.  Every
step is an upsert or a partition replace, so a replayed batch changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.functions.cleaning import truncate_count
from seriescast.functions.dates import as_date, utc_day, utc_midnight_after
from seriescast.sources import lake as lk
from seriescast.sources import reports as rep
from seriescast.streaming.common import file_stream, start

VERSION_SCHEMA = "location string, date date, file_id long, loaded_at timestamp"
RANKED_SCHEMA = VERSION_SCHEMA + ", new_cases double, iso_code string, continent string"
CURRENT_SCHEMA = RANKED_SCHEMA + ", count long, versions long"
CURRENT_COLUMNS = ("location", "date", "iso_code", "count", "file_id", "loaded_at", "versions")


def paths(lake: str) -> dict:
    base = os.path.join(lake, "reports_stream")
    return {name: os.path.join(base, name) for name in ("current", "versions", "quarantine", "held", "_checkpoint")}


def _rank() -> F.Column:
    return F.struct("loaded_at", "file_id", "new_cases", "iso_code", "continent")


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, lake: str, as_of) -> None:
    p = paths(lake)
    overwrite = {"partitionOverwriteMode": "dynamic"}
    rep.quarantined_reports(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").options(
        **overwrite).partitionBy("batch_id").parquet(p["quarantine"])

    typed = rep.typed_reports(batch).select(*ranked_columns()).checkpoint()
    late = typed.where(F.col("date").isNotNull() & (F.col("loaded_at") >= F.lit(utc_midnight_after(as_of))))
    late.withColumns({"landed": utc_day(F.col("loaded_at")), "batch_id": F.lit(batch_id)}).write.mode("overwrite").options(
        **overwrite).partitionBy("landed", "batch_id").parquet(p["held"])
    merge_lines(spark, rep.known_by(typed, as_of), lake)


def ranked_columns() -> list[str]:
    return [column.split()[0] for column in RANKED_SCHEMA.split(", ")]


def release_held(spark: SparkSession, lake: str, as_of) -> None:
    """Merge the held lines that landed by ``as_of``."""
    path = paths(lake)["held"]
    if lk.path_exists(spark, path):
        held = spark.read.schema(RANKED_SCHEMA + ", landed date, batch_id long").parquet(path)
        held = held.where(F.col("landed") <= F.lit(as_date(as_of)))
        merge_lines(spark, rep.known_by(held.select(*ranked_columns()), as_of).checkpoint(), lake)


def merge_lines(spark: SparkSession, lines: DataFrame, lake: str) -> None:
    """Add the versions of typed lines and recompute the current rows of their days."""
    p = paths(lake)
    overwrite = {"partitionOverwriteMode": "dynamic"}
    # As literals, the touched days prune the date partitions of the stored tables.
    days = [row["date"] for row in lines.select("date").distinct().collect()]  # bounded by the calendar
    if not days:
        return
    touched = F.col("date").isin(days)
    key = ["location", "date", "file_id", "loaded_at"]
    pairs = lines.select(*key).distinct()
    if lk.path_exists(spark, p["versions"]):
        seen = spark.read.schema(VERSION_SCHEMA).parquet(p["versions"]).where(touched).select(*key)
        # Pairs a failed attempt of this batch already stored are not added again.
        pairs = pairs.join(seen, key, "left_anti")
    pairs.hint("rebalance", F.col("date")).write.mode("append").partitionBy("date").parquet(p["versions"])

    # The current table is rewritten one date partition at a time: every unit
    # of a touched date is recomputed, from its stored row and the new lines.
    candidates = lines.select(*ranked_columns())
    if lk.path_exists(spark, p["current"]):
        stored = spark.read.schema(CURRENT_SCHEMA).parquet(p["current"]).where(touched).select(*ranked_columns())
        candidates = candidates.unionByName(stored)
    versions = spark.read.schema(VERSION_SCHEMA).parquet(p["versions"]).where(touched)
    counts = versions.groupBy("location", "date").agg(F.count_distinct("file_id", "loaded_at").alias("versions"))
    winners = candidates.groupBy("location", "date").agg(F.max(_rank()).alias("w"))
    merged = winners.join(counts, ["location", "date"], "left").select(
        "location", "date", F.col("w.iso_code").alias("iso_code"), F.col("w.continent").alias("continent"),
        truncate_count(F.col("w.new_cases")).alias("count"), F.col("w.new_cases").alias("new_cases"),
        F.col("w.file_id").alias("file_id"), F.col("w.loaded_at").alias("loaded_at"),
        F.coalesce(F.col("versions"), F.lit(0)).cast("long").alias("versions"))
    # Materialise before replacing the partitions the result was read from.
    merged.checkpoint().hint("rebalance", F.col("date")).write.mode("overwrite").options(**overwrite).partitionBy(
        "date").parquet(p["current"])


def start_report_merge(spark: SparkSession, source_dir: str, lake: str, as_of, available_now: bool = False,
                       interval: str = "1 minute", name: str = "case_reports.parquet"):
    """Start the merge stream over report files landing in ``source_dir``."""
    schema = spark.read.parquet(os.path.join(source_dir, name)).schema
    lines = file_stream(spark, source_dir, name, schema)
    release_held(spark, lake, as_of)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch.sparkSession, batch, batch_id, lake, as_of)

    writer = lines.writeStream.foreachBatch(each_batch)
    return start(writer, paths(lake)["_checkpoint"], available_now, interval)


def read_current(spark: SparkSession, lake: str) -> DataFrame:
    if not lk.path_exists(spark, paths(lake)["current"]):
        return spark.createDataFrame([], CURRENT_SCHEMA).select(*CURRENT_COLUMNS)
    return spark.read.schema(CURRENT_SCHEMA).parquet(paths(lake)["current"]).select(*CURRENT_COLUMNS)


def read_quarantine(spark: SparkSession, lake: str) -> DataFrame:
    return spark.read.parquet(paths(lake)["quarantine"]).drop("batch_id")
