"""Tables that a job writes once and reads several times."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from seriescast.session import checkpoint_root


def read_columns(spark: SparkSession, tables_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of ``<tables_dir>/<table>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{table}.parquet")).select(*columns)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage: later stages reread files that every executor
    shares, so a lost executor costs one task, not the whole history.  The
    folder is new for each call and stays until the checkpoint folder is
    cleaned, because the returned table is read lazily.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/seriescast-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
