"""Session helpers: a configured SparkSession and the shared checkpoint root."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED_FLAG = "spark.seriescast.shipped"

# Settings every job here relies on.  UTC is required because report days,
# log days and run cut-offs are all defined on the UTC calendar.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streams keep a row per event, which must not have to fit in memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "seriescast",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs need.

    On a cluster leave ``master`` unset so spark-submit decides, and size
    ``shuffle_partitions`` to the data (about 128 MB of shuffle per task).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(REQUIRED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings of REQUIRED_CONF to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    This is ``spark.checkpoint.dir`` as configured, or else the folder given to
    ``setCheckpointDir``.  Spark adds a random folder of its own to either for
    each application; it is left out here, so that the data lake and stream
    checkpoints are found again by the next application.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and (own := spark.sparkContext.getCheckpointDir()):
        path = os.path.dirname(own.rstrip("/"))
    if not path:
        if not is_local(spark):
            raise RuntimeError(
                "no checkpoint directory: set spark.checkpoint.dir (a shared folder) "
                "or call sparkContext.setCheckpointDir before running jobs that write")
        # One machine: a private folder is as shared as it gets.
        path = tempfile.mkdtemp(prefix="seriescast-ckpt-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def lake_root(spark: SparkSession) -> str:
    """Root of the forecasting data lake: ``spark.seriescast.lake`` or a folder
    under the checkpoint root."""
    configured = spark.conf.get("spark.seriescast.lake", None)
    if configured:
        return configured.rstrip("/")
    return os.path.join(checkpoint_root(spark), "seriescast-lake")


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in local Python workers.

    In local mode the package is zipped once per session and added with
    ``addPyFile``.  On a cluster, submit with ``--py-files`` (or install the
    package on the executors) instead.
    """
    if not is_local(spark) or spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="seriescast-pkg-"), "seriescast.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(target)
    spark.conf.set(_SHIPPED_FLAG, "true")
