"""The forecasting data lake: landed snapshots, models, features, history, results.

Layout under a root folder (on shared storage):

  sources/run_date=<d>/                 lines of run date d's chosen source file (landed once)
  snapshots/run_date=<d>/               panel a run on day d trains on, landed once from a plain CSV
  totals/                               daily totals that each run brings up to date
  quarantine/reports/                   lines whose day cannot be read
  results/validation_features/latest/   last validation feature rows (gzip Parquet); also by run_date=<d>/
  results/last_observation/latest/      last observed level of the series; also by run_date=<d>/
  models/run_date=<d>/, models/latest/  fitted pipelines by run date and the promoted one
  history/forecast/run_date=/horizon=/  every run's forecast; a rerun replaces its partition
  results/forecast/                     the newest published forecast
  search/scores/run_key=<k>/            candidate scores of a search, appended per chunk
  results/selection/run_key=<k>/        winning feature lists
  reports/<name>/run_key=<k>/           run reports (skipped series)

Plain Parquet has no multi-table commit, so a run writes under its own run date
first and replaces the latest copies and the published forecast last.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.functions.dates import as_date
from seriescast.session import lake_root

# Key of the feature lists that the last successful search left for later runs.
LATEST = "latest"
TRAIN_FIRST = "no saved model or validation features: train first"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS or object store)."""
    fs, p = _located(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _located(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _located(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def lake_for(spark: SparkSession, tables_dir: str, space: str) -> str:
    """The lake folder of one job family (``space``) over one input folder.

    Jobs that hand state to each other (training and forecasting from the
    saved model) share a space; others get their own, so no job replaces
    files another job is reading.
    """
    folder = tables_dir.rstrip("/") if "://" in tables_dir else os.path.abspath(tables_dir)
    tag = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:12]
    return os.path.join(lake_root(spark), f"tables-{tag}", space)


def run_key(**params) -> str:
    """A stable text key of a run's parameters, used to scope saved results."""
    parts = []
    for k in sorted(params):
        v = params[k]
        if isinstance(v, (list, tuple)):
            v = "+".join(map(str, v))
        parts.append(f"{k}={v}")
    return hashlib.sha1(";".join(parts).encode("utf-8")).hexdigest()[:16]


def day_text(day) -> str:
    return as_date(day).isoformat()


# Landed snapshots ----------------------------------------------------------

def sources_path(lake: str) -> str:
    """Landed lines of each run date's chosen source file, partitioned by run_date."""
    return os.path.join(lake, "sources")


def landed_path(lake: str) -> str:
    """The run dates whose lines have landed completely."""
    return os.path.join(lake, "landed")


def snapshot_path(lake: str, run_date) -> str:
    """The panel that a run from a plain CSV trains on."""
    return os.path.join(lake, "snapshots", f"run_date={day_text(run_date)}")


def totals_path(lake: str) -> str:
    """The store of daily totals, see ``seriescast.sources.totals``."""
    return os.path.join(lake, "totals")


def land_once(spark: SparkSession, df: DataFrame, path: str) -> bool:
    """Write ``df`` to ``path`` unless a complete copy (``_SUCCESS``) is there.

    Returns True when this call wrote it.  A partial copy left by a failed
    run has no marker and is replaced.
    """
    if is_complete(spark, path):
        return False
    df.write.mode("overwrite").parquet(path)
    return True


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def dated_or_latest(run_date=None) -> str:
    return "latest" if run_date is None else f"run_date={day_text(run_date)}"


def quarantine_path(lake: str) -> str:
    """Report lines whose day cannot be read, kept away from clean jobs."""
    return os.path.join(lake, "quarantine", "reports")


# Validation features ---------------------------------------------------------

def features_path(lake: str, run_date=None) -> str:
    return os.path.join(lake, "results", "validation_features", dated_or_latest(run_date))


def write_validation_features(rows: DataFrame, lake: str, run_date=None) -> None:
    """Replace the latest (or one run date's) validation feature rows (gzip Parquet)."""
    rows.write.mode("overwrite").option("compression", "gzip").parquet(features_path(lake, run_date))


def read_validation_features(spark: SparkSession, lake: str) -> DataFrame:
    path = features_path(lake)
    if not path_exists(spark, os.path.join(path, "_SUCCESS")):
        raise FileNotFoundError(f"{TRAIN_FIRST} ({path} is missing)")
    return spark.read.parquet(path)


def observation_path(lake: str, run_date=None) -> str:
    return os.path.join(lake, "results", "last_observation", dated_or_latest(run_date))


def write_last_observation(rows: DataFrame, lake: str, run_date=None) -> None:
    """Replace the saved last observed level (anchor_date, anchor) of each series."""
    rows.write.mode("overwrite").parquet(observation_path(lake, run_date))


def read_last_observation(spark: SparkSession, lake: str) -> DataFrame:
    path = observation_path(lake)
    if not path_exists(spark, os.path.join(path, "_SUCCESS")):
        raise FileNotFoundError(f"{TRAIN_FIRST} ({path} is missing)")
    return spark.read.parquet(path)


# Models ------------------------------------------------------------------

def model_path(lake: str, run_date=None) -> str:
    return os.path.join(lake, "models", dated_or_latest(run_date))


def save_model(model: PipelineModel, lake: str, run_date=None) -> str:
    """Save the pipeline under its run date or, without one, as the latest."""
    path = model_path(lake, run_date)
    model.write().overwrite().save(path)
    return path


def load_model(spark: SparkSession, lake: str, run_date=None) -> PipelineModel:
    path = model_path(lake, run_date)
    if not path_exists(spark, os.path.join(path, "metadata")):
        raise FileNotFoundError(f"{TRAIN_FIRST} ({path} is missing)")
    return PipelineModel.load(path)


# Forecast history and published results ----------------------------------

def history_path(lake: str) -> str:
    return os.path.join(lake, "history", "forecast")


def write_history(rows: DataFrame, lake: str) -> None:
    """Store forecast rows partitioned by run date and horizon.

    Only the partitions present in ``rows`` are replaced, so a rerun replaces
    its own run date and horizon and leaves every other run alone.
    """
    (rows.hint("rebalance", F.col("run_date"), F.col("horizon")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date", "horizon").parquet(history_path(lake)))


def published_path(lake: str) -> str:
    return os.path.join(lake, "results", "forecast")


def publish(rows: DataFrame, lake: str) -> bool:
    """Replace the published forecast as a whole; publish nothing for an empty run."""
    if rows.isEmpty():
        return False
    rows.write.mode("overwrite").parquet(published_path(lake))
    return True


# Search scores and selections -----------------------------------------------

def scores_path(lake: str) -> str:
    return os.path.join(lake, "search", "scores")


def read_scores(spark: SparkSession, lake: str, key: str) -> DataFrame | None:
    path = os.path.join(scores_path(lake), f"run_key={key}")
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path)


def append_scores(scores: DataFrame, lake: str, key: str) -> None:
    scores.withColumn("run_key", F.lit(key)).write.mode("append").partitionBy("run_key").parquet(
        scores_path(lake))


def selection_path(lake: str, key: str) -> str:
    return os.path.join(lake, "results", "selection", f"run_key={key}")


def save_selection(selection: DataFrame, lake: str, key: str) -> None:
    """Save the winning feature list of each series as JSON lines."""
    selection.write.mode("overwrite").json(selection_path(lake, key))


def load_selection(spark: SparkSession, lake: str, key: str) -> DataFrame | None:
    path = selection_path(lake, key)
    if not path_exists(spark, os.path.join(path, "_SUCCESS")):
        return None
    return spark.read.json(path)


def selection_or_default(spark: SparkSession, lake: str, key: str, series: DataFrame, keys,
                         default) -> DataFrame:
    """Each series' saved feature list for a run key, or ``default`` where none was saved."""
    saved = load_selection(spark, lake, key)
    fallback = F.array(*[F.lit(f) for f in default])
    if saved is None:
        return series.select(*keys, fallback.alias("features"), F.lit("default").alias("source"))
    if not keys:
        # One series: the saved list is one short row, read directly.
        row = saved.select("features").first()
        chosen = F.array(*[F.lit(f) for f in (row.features if row else default)])
        return series.select(chosen.alias("features"), F.lit("saved" if row else "default").alias("source"))
    picked = saved.select(*keys, F.col("features").alias("saved"))
    joined = series.join(picked, list(keys), "left")
    return joined.select(*keys, F.coalesce("saved", fallback).alias("features"),
                         F.when(F.col("saved").isNotNull(), "saved").otherwise("default").alias("source"))


def write_report(report: DataFrame, lake: str, name: str, key: str) -> str:
    path = os.path.join(lake, "reports", name, f"run_key={key}")
    report.write.mode("overwrite").parquet(path)
    return path


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)
