"""Run reports: data quality, split shapes, previews, chart points, label codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriescast.operators.ranking import number_rows


def null_fractions(df: DataFrame) -> DataFrame:
    """Share of missing values (NULL, or NaN in floating columns) per column.

    One pass computes every column's share; the result is unpivoted to
    (column_name, null_fraction).
    """
    def missing(f: T.StructField) -> F.Column:
        c = F.col(f"`{f.name}`")
        flag = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            flag = flag | F.isnan(c)
        return F.avg(flag.cast("double")).alias(f.name)

    wide = df.agg(*[missing(f) for f in df.schema.fields])
    return wide.unpivot([], [f.name for f in df.schema.fields], "column_name", "null_fraction")


def encode_labels(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Code each distinct label of each field 0..k-1 in ascending code-point order.

    NULL is taken as the text 'nan'.  The distinct labels are numbered in
    ranges, so that a field with very many of them is coded by many tasks.
    """
    parts = [df.select(F.lit(f).alias("field"), F.coalesce(F.col(f).cast("string"), F.lit("nan")).alias("label"))
             for f in fields]
    labels = parts[0]
    for p in parts[1:]:
        labels = labels.unionByName(p)
    numbered = number_rows(labels.distinct(), "field", "label")
    first = numbered.groupBy("field").agg(F.min("position").alias("first"))
    return numbered.join(F.broadcast(first), "field").select(  # a row per field
        "field", "label", (F.col("position") - F.col("first")).alias("code"))


def split_shape(split: DataFrame, keys: Sequence[str], n_columns: int = 4) -> DataFrame:
    """Rows per (keys, split) and the split table's column count."""
    return split.groupBy(*keys, "split").agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "n_columns", F.lit(n_columns).cast("int"))


def preview(split: DataFrame, rows: int = 10, keys: Sequence[str] = ()) -> DataFrame:
    """The first ``rows`` days of each split, numbered from 0 (a top-k per split)."""
    w = Window.partitionBy(*keys, "split").orderBy("date")
    ranked = split.withColumn("position", (F.row_number().over(w) - 1).cast("int"))
    return ranked.where(F.col("position") < rows)


def chart_points(daily: DataFrame, split: DataFrame) -> DataFrame:
    """Points behind the run's charts as (chart, date, value).

    'daily' is the summed series, 'train' and 'valid' the split days, and
    'change' the next-row change of training days that have a next row.
    """
    w = Window.partitionBy("split").orderBy("date")
    change = split.where(F.col("split") == "train").select(
        F.lit("change").alias("chart"), "date", (F.lead("y").over(w) - F.col("y")).cast("double").alias("value"))
    parts = [
        daily.select(F.lit("daily").alias("chart"), "date", F.col("y").cast("double").alias("value")),
        split.select(F.col("split").alias("chart"), "date", F.col("y").cast("double").alias("value")),
        change.where(F.col("value").isNotNull()),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def readiness(split: DataFrame, keys: Sequence[str], window: int = 5) -> DataFrame:
    """Days and feature rows per split and series, and whether a keyed run can use it."""
    lost = max(window - 1, 1) + 1
    counts = split.groupBy(*keys).agg(
        F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("long").alias("train_days"),
        F.sum(F.when(F.col("split") == "valid", 1).otherwise(0)).cast("long").alias("valid_days"),
    )

    def rows(c: str) -> F.Column:
        return F.greatest(F.col(c) - lost, F.lit(0)).cast("long")

    out = counts.select(*keys, "train_days", "valid_days", rows("train_days").alias("train_rows"),
                        rows("valid_days").alias("valid_rows"))
    return out.withColumn("ready", (F.col("train_rows") > 0) & (F.col("valid_rows") > 0))
