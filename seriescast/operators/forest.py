"""Regression forests on the change target.

Two learners behind one set of operators:

* ``fit_forest`` / ``predict_forest``: Spark MLlib's RandomForestRegressor in a
  ``Pipeline`` for the one total series (``keys=[]``).  The model is a
  ``PipelineModel`` that can be saved and reloaded.
* ``grouped_fit_predict``: one forest per series, fitted and applied inside a
  cogrouped ``applyInPandas`` task with the compact learner of ``treegrow``.
  Used for per-country and per-unit models and for feature searches, where
  thousands of small fits would each cost seconds of MLlib job overhead.

Both bind features by name and are reproducible: MLlib gets one
date-ordered partition (the input is a daily series, one row per day), and the
grouped learner sorts each group by date and seeds it from the series key.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriescast.operators.features import CALENDAR_FEATURES, FEATURES, normalise_features
from seriescast.operators.treegrow import grow_forest, stable_seed
from seriescast.session import ship_package

ALL_KEY = "_series"
# Histogram bins: MLlib lowers them to the number of training rows, so every distinct value gets its own.
EVERY_VALUE = 1 << 20


def forest_partitions(spark) -> int:
    """Tasks for CPU-heavy grouped fits: eight per core of the cluster.

    Groups differ a lot in cost (short and long series, one feature or six),
    so many small tasks balance better than one per core.  An explicit count
    also keeps adaptive execution from merging cheap-looking but expensive
    groups into a single task.
    """
    return max(8, 8 * spark.sparkContext.defaultParallelism)


def stable_order(df: DataFrame, order: Sequence[str] = ("date",)) -> DataFrame:
    """One partition in a fixed row order, so a seeded MLlib fit repeats exactly.

    Only for daily series, whose size is bounded by the number of days.
    """
    return df.repartition(1).sortWithinPartitions(*order)


def fit_forest(train: DataFrame, features: Sequence[str], num_trees: int = 100, seed: int = 0,
               label: str = "label", bootstrap: bool = True) -> PipelineModel:
    """Fit an MLlib forest on one series' training rows.

    Trees are grown deep (depth 30, MLlib's limit) with every feature tried at
    every split and a bin for each distinct value, close to a fully grown
    bootstrap forest.
    """
    rows = stable_order(train.select(*features, F.col(label).cast("double").alias(label), "date"))
    return _forest_pipeline(features, num_trees, seed, label, bootstrap, 30, EVERY_VALUE).fit(rows)


def fit_pooled_forest(train: DataFrame, features: Sequence[str], order: Sequence[str], num_trees: int = 100,
                      seed: int = 0, label: str = "label", max_depth: int = 12, max_bins: int = 256) -> PipelineModel:
    """Fit one MLlib forest on many series together, spread over a fixed number of ordered partitions.

    The rows grow with the number of series, so depth and bins are limited:
    numeric features with over ``max_bins`` distinct values get quantile thresholds.
    """
    rows = train.select(*order, *features, F.col(label).cast("double").alias(label)).repartition(
        train.sparkSession.sparkContext.defaultParallelism, *order).sortWithinPartitions(*order)
    return _forest_pipeline(features, num_trees, seed, label, True, max_depth, max_bins).fit(rows)


def _forest_pipeline(features: Sequence[str], num_trees: int, seed: int, label: str, bootstrap: bool,
                     max_depth: int, max_bins: int) -> Pipeline:
    names = normalise_features(features)
    assembler = VectorAssembler(inputCols=names, outputCol="features_vec", handleInvalid="keep")
    # Equally good splits go to the first feature: in one order for all lists, a list's order doesn't matter.
    ordered = VectorSlicer(inputCol="features_vec", outputCol="ordered_vec",
                           indices=sorted(range(len(names)), key=lambda k: FEATURES.index(names[k])))
    forest = RandomForestRegressor(
        featuresCol="ordered_vec", labelCol=label, predictionCol="prediction",
        numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins, featureSubsetStrategy="all",
        minInstancesPerNode=1, bootstrap=bootstrap, seed=seed)
    return Pipeline(stages=[assembler, ordered, forest])


def model_features(model: PipelineModel) -> list[str]:
    """The feature names a fitted pipeline reads, in order."""
    return list(model.stages[0].getInputCols())


def predict_forest(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``prediction`` (the predicted change) to every row, features bound by name."""
    return model.transform(rows).drop("features_vec", "ordered_vec")


def _key_values(pdf: pd.DataFrame, keys: Sequence[str]) -> tuple:
    return tuple(pdf[k].iloc[0] for k in keys) if len(pdf) else ()


def _grouped(train: DataFrame, score: DataFrame, keys: Sequence[str], feats: list, label: str,
             order: Sequence[str], seed: int, num_trees: int, out_schema: T.StructType, emit) -> DataFrame:
    """Fit one forest per series on ``train`` and hand it with the series' ``score`` rows to ``emit``.

    Training and scoring rows travel together in one shuffle on the keys,
    tagged by role; each group holds one series (bounded by its number of
    days plus the rows to score), never raw report lines.  A series without
    training or scoring rows yields nothing.
    """
    keys = list(keys)
    if not keys:
        train = train.withColumn(ALL_KEY, F.lit(0))
        score = score.withColumn(ALL_KEY, F.lit(0))
        keys = [ALL_KEY]
    spark = train.sparkSession
    ship_package(spark)
    fit_cols = list(dict.fromkeys([*keys, *order, *feats, label]))
    fit_rows = train.select(*fit_cols, F.lit(True).alias("_fit")).withColumnRenamed(label, "_fit_label")
    if label in score.columns:
        fit_rows = fit_rows.withColumn(label, F.lit(None).cast(score.schema[label].dataType))
    score_rows = score.withColumn("_fit", F.lit(False)).withColumn("_fit_label", F.lit(None).cast("double"))
    both = score_rows.unionByName(fit_rows, allowMissingColumns=True).repartition(forest_partitions(spark), *keys)
    out_cols = [f.name for f in out_schema.fields]

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        tr = pdf[pdf["_fit"]]
        sc = pdf[~pdf["_fit"]]
        if tr.empty or sc.empty:
            return pd.DataFrame({c: pd.Series(dtype=object) for c in out_cols})
        tr = tr.sort_values(list(order), kind="mergesort")
        forest = grow_forest(tr[feats].to_numpy(float), tr["_fit_label"].to_numpy(float), num_trees,
                             stable_seed(seed, *_key_values(tr, keys)), feats)
        return emit(forest, sc.copy())[out_cols]

    result = both.groupBy(*keys).applyInPandas(per_series, out_schema)
    return result.drop(ALL_KEY) if ALL_KEY in keys else result


def grouped_fit_predict(train: DataFrame, score: DataFrame, keys: Sequence[str], features: Sequence[str],
                        num_trees: int = 100, seed: int = 0, label: str = "label",
                        order: Sequence[str] = ("date",)) -> DataFrame:
    """Fit one forest per series on ``train`` and predict every ``score`` row of it.

    Returns ``score`` with a ``prediction`` column (the mean over trees).
    """
    feats = normalise_features(features)
    out_schema = T.StructType(score.schema.fields + [T.StructField("prediction", T.DoubleType())])

    def emit(forest, sc: pd.DataFrame) -> pd.DataFrame:
        sc["prediction"] = forest.predict(sc[feats].to_numpy(float))
        return sc

    return _grouped(train, score, keys, feats, label, order, seed, num_trees, out_schema, emit)


def grouped_predict_configured(train: DataFrame, horizon: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit each series with its own settings and predict its horizon: keys, step, prediction.

    ``train`` holds keys, date, the six features, label and the series'
    settings (features, num_trees, random_state); ``horizon`` holds keys, step
    and the calendar features, the only ones a forecast may read.
    """
    keys = list(keys)
    spark = train.sparkSession
    ship_package(spark)
    fit = train.select(*keys, "date", *FEATURES, "label", "features", "num_trees", "random_state",
                       F.lit(True).alias("_fit"))
    score = horizon.select(*keys, "step", *CALENDAR_FEATURES, F.lit(False).alias("_fit"))
    both = fit.unionByName(score, allowMissingColumns=True).repartition(forest_partitions(spark), *keys)
    out_schema = T.StructType([f for f in train.schema.fields if f.name in keys] + [
        T.StructField("step", T.IntegerType()), T.StructField("prediction", T.DoubleType())])
    out_cols = [f.name for f in out_schema.fields]

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        tr = pdf[pdf["_fit"]].sort_values("date", kind="mergesort")
        sc = pdf[~pdf["_fit"]].copy()
        if tr.empty or sc.empty:
            return pd.DataFrame({c: pd.Series(dtype=object) for c in out_cols})
        own = tr.iloc[0]
        feats = [str(f) for f in own["features"]]
        model = grow_forest(tr[feats].to_numpy(float), tr["label"].to_numpy(float), int(own["num_trees"]),
                            stable_seed(int(own["random_state"]), *_key_values(tr, keys)), feats)
        sc["prediction"] = model.predict(sc[feats].to_numpy(float))
        sc["step"] = sc["step"].astype("int32")
        return sc[out_cols]

    return both.groupBy(*keys).applyInPandas(per_series, out_schema)


def grouped_forecast_band(train: DataFrame, horizon: DataFrame, keys: Sequence[str], features: Sequence[str],
                          num_trees: int = 100, seed: int = 0, low: float = 0.1, high: float = 0.9) -> DataFrame:
    """Forecast and a band per series and step from the spread of the forest's trees.

    ``horizon`` holds keys, step, date, anchor and the features.  Each tree
    gives a path anchor + running sum of its predicted changes; the forecast
    is the mean path (the forest's own forecast) and the band the ``low`` and
    ``high`` quantiles of the paths at each step.
    """
    feats = normalise_features(features)
    key_fields = [f for f in horizon.schema.fields if f.name in keys]
    out_schema = T.StructType(key_fields + [
        T.StructField("step", T.IntegerType()), T.StructField("date", T.DateType()),
        T.StructField("forecast", T.DoubleType()), T.StructField("low", T.DoubleType()),
        T.StructField("high", T.DoubleType())])

    def emit(forest, sc: pd.DataFrame) -> pd.DataFrame:
        sc = sc.sort_values("step", kind="mergesort")
        paths = sc["anchor"].to_numpy(float)[0] + np.cumsum(forest.leaf_values(sc[feats].to_numpy(float)), axis=1)
        sc["forecast"] = paths.mean(axis=0)
        sc["low"] = np.quantile(paths, low, axis=0)
        sc["high"] = np.quantile(paths, high, axis=0)
        return sc

    return _grouped(train, horizon.select(*keys, "step", "date", "anchor", *feats), keys, feats, "label",
                    ("date",), seed, num_trees, out_schema, emit)


def restore_levels(pred: DataFrame) -> DataFrame:
    """Turn predicted and true changes into next-row levels: current + change."""
    return pred.withColumn("restored", F.col("current") + F.col("prediction")).withColumn(
        "actual", F.col("current") + F.col("label"))
