"""Access to the landed Parquet tables by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_csv_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw CSV panel with a header as text columns.

    Columns are bound by header name and kept as strings; callers select and
    cast by name (an explicit schema would bind by position instead).  Quoted
    cells may hold commas, doubled quotes and line breaks, so one task reads a
    whole file; a folder of files is read in parallel.
    """
    return spark.read.options(header=True, inferSchema=False, multiLine=True, escape='"').csv(path)
