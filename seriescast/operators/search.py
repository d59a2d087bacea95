"""Feature-subset search: candidates, parallel scoring and winner selection."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriescast.functions.metrics import guarded_rmsle
from seriescast.operators.features import DEFAULT_FEATURES, FEATURES, training_rows, validation_rows
from seriescast.operators.forest import fit_forest, forest_partitions, predict_forest, restore_levels
from seriescast.operators.treegrow import grow_forests, stable_seed
from seriescast.session import ship_package

# Forests of one series that are fitted at the same time; each takes many short jobs of one task.
FITS_AT_A_TIME = 8


def feature_candidates(features: Sequence[str] = FEATURES, ordered: bool = False,
                       max_size: int | None = None) -> list[list[str]]:
    """Every non-empty feature list, numbered by position in the result.

    Ordered by size, then combination; with ``ordered`` every permutation of
    a combination follows it (1,956 lists for six features), otherwise each
    subset appears once in the given feature order (63 lists).
    """
    cols = list(features)
    top = len(cols) if max_size is None else min(max_size, len(cols))
    out: list[list[str]] = []
    for size in range(1, top + 1):
        for comb in itertools.combinations(cols, size):
            if ordered:
                out.extend(list(p) for p in itertools.permutations(comb, size))
            else:
                out.append(list(comb))
    return out


def candidates_frame(spark, candidates: list[list[str]]) -> DataFrame:
    """(candidate_id, features) rows; at most 1,956 for six features."""
    return spark.createDataFrame(
        [(i, c) for i, c in enumerate(candidates)],
        "candidate_id long, features array<string>")


def candidate_id_of(candidates: list[list[str]], features: Sequence[str]) -> int | None:
    target = list(features)
    for i, c in enumerate(candidates):
        if c == target:
            return i
    return None


def score_total_candidates(features_df: DataFrame, candidates: list[list[str]], num_trees: int, seed: int,
                           ids: Sequence[int], skip: DataFrame | None = None) -> DataFrame:
    """Holdout score of candidate feature lists for one series, with the forest of ``fit_forest``.

    The order of a list doesn't change its forest, so each set of features is
    fitted once (63 sets for six features); several fits run at a time.
    """
    done = set() if skip is None else {r["candidate_id"] for r in skip.select("candidate_id").distinct().collect()}
    same: dict[frozenset, list[int]] = {}
    for cid in ids:
        if cid not in done:
            same.setdefault(frozenset(candidates[cid]), []).append(cid)
    rows = features_df.checkpoint()  # a row per day
    train, valid = training_rows(rows), validation_rows(rows)

    def score(cids: list[int]) -> list[tuple]:
        pred = restore_levels(predict_forest(fit_forest(train, candidates[cids[0]], num_trees, seed), valid))
        found = pred.agg(*guarded_rmsle(F.col("actual"), F.col("restored"))).first()
        return [(cid, candidates[cid], found["rmsle"], found["n"], found["n_invalid"]) for cid in cids]

    scores = []
    if not (train.isEmpty() or valid.isEmpty()):
        with ThreadPoolExecutor(FITS_AT_A_TIME) as pool:
            scores = list(itertools.chain.from_iterable(pool.map(score, same.values())))
    return rows.sparkSession.createDataFrame(
        scores, "candidate_id long, features array<string>, rmsle double, n long, n_invalid long")


def score_candidates(features_df: DataFrame, keys: Sequence[str], candidates: list[list[str]],
                     num_trees: int = 100, seed: int = 0, bucket_size: int = 16,
                     ids: Sequence[int] | None = None, skip: DataFrame | None = None) -> DataFrame:
    """Holdout score of candidate feature lists for every series; see also ``score_total_candidates``.

    Each series is copied once per *bucket* of candidates (not per candidate);
    one grouped task fits and applies the bucket's forests on its copy and
    returns the predicted validation changes.  Spark then restores levels and
    aggregates the error per (series, candidate).  ``ids`` limits the run to
    some candidate ids; ``skip`` holds (keys, candidate_id) pairs already
    scored, so a restarted search does only the rest.

    Returns keys, candidate_id, features, n, n_invalid, rmsle.
    """
    keys = list(keys)
    rows = features_df
    ids = list(range(len(candidates))) if ids is None else [int(i) for i in ids]
    if not keys:
        return score_total_candidates(rows, candidates, num_trees, seed, ids, skip)
    n_buckets = max(1, math.ceil(len(ids) / bucket_size))
    spark = rows.sparkSession
    ship_package(spark)
    copied = rows.select(*keys, "split", "date", *FEATURES, "label").withColumn(
        "bucket", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1))))
    if skip is not None:
        # Candidates already scored per series; a bucket skips them.
        done = skip.select(*keys, F.col("candidate_id").cast("long")).distinct().groupBy(*keys).agg(
            F.collect_list("candidate_id").alias("done"))
        copied = copied.join(done, keys, "left")
    else:
        copied = copied.withColumn("done", F.lit(None).cast("array<long>"))
    copied = copied.repartition(forest_partitions(spark), *keys, "bucket")

    key_fields = [f for f in rows.schema.fields if f.name in keys]
    out_schema = T.StructType(key_fields + [
        T.StructField("candidate_id", T.LongType()), T.StructField("date", T.DateType()),
        T.StructField("current", T.LongType()), T.StructField("label", T.DoubleType()),
        T.StructField("prediction", T.DoubleType())])
    out_cols = [f.name for f in out_schema.fields]

    def empty() -> pd.DataFrame:
        return pd.DataFrame({c: pd.Series(dtype=object) for c in out_cols})

    def score_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="mergesort")
        train = pdf[pdf["split"] == "train"]
        valid = pdf[pdf["split"] == "valid"]
        if train.empty or valid.empty:
            return empty()
        key_vals = tuple(pdf[k].iloc[0] for k in keys)
        bucket = int(pdf["bucket"].iloc[0])
        done = pdf["done"].iloc[0]
        done = set() if done is None else {int(x) for x in done}
        todo = [cid for cid in ids[bucket * bucket_size:(bucket + 1) * bucket_size] if cid not in done]
        if not todo:
            return empty()
        columns = [[FEATURES.index(f) for f in candidates[cid]] for cid in todo]
        seeds = [stable_seed(seed, *key_vals, *candidates[cid]) for cid in todo]
        # The bucket's forests grow together; each equals its own grow_forest.
        forests = grow_forests(train[list(FEATURES)].to_numpy(float), train["label"].to_numpy(float), num_trees,
                               seeds, columns, list(FEATURES))
        predictions = forests.predict_groups(valid[list(FEATURES)].to_numpy(float), len(todo))
        frames = []
        for k, cid in enumerate(todo):
            out = valid[[*keys, "date", "current", "label"]].copy()
            out["candidate_id"] = cid
            out["prediction"] = predictions[k]
            frames.append(out)
        return pd.concat(frames)[out_cols] if frames else empty()

    preds = copied.groupBy(*keys, "bucket").applyInPandas(score_bucket, out_schema)
    restored = preds.withColumn("restored", F.col("current") + F.col("prediction")).withColumn(
        "actual", F.col("current") + F.col("label"))
    scores = restored.groupBy(*keys, "candidate_id").agg(*guarded_rmsle(F.col("actual"), F.col("restored")))
    # The candidate table is bounded by the enumeration (at most 1,956 rows).
    cands = F.broadcast(candidates_frame(spark, candidates))
    return scores.join(cands, "candidate_id").select(
        *keys, "candidate_id", "features", "rmsle", "n", "n_invalid")


def pick_best(scores: DataFrame, keys: Sequence[str], default: Sequence[str] = DEFAULT_FEATURES,
              default_id: int | None = None) -> DataFrame:
    """Lowest non-NULL rmsle per series; the smaller candidate_id wins a tie.

    A series whose candidates all lack a score keeps ``default`` (candidate_id
    ``default_id``, rmsle NULL).
    """
    scored = scores.where(F.col("rmsle").isNotNull())
    best = scored.groupBy(*keys).agg(
        F.min_by(F.struct("candidate_id", "features", "rmsle"), F.struct("rmsle", "candidate_id")).alias("b"))
    # Without keys the global aggregate already yields exactly one row.
    joined = scores.select(*keys).distinct().join(best, list(keys), "left") if keys else best
    return joined.select(
        *keys,
        F.coalesce(F.col("b.candidate_id"), F.lit(default_id).cast("long")).alias("candidate_id"),
        F.coalesce(F.col("b.features"), F.array(*[F.lit(f) for f in default])).alias("features"),
        F.col("b.rmsle").alias("rmsle"),
    )


def latest_scores(saved: DataFrame, keys: Sequence[str] = ("run_id", "location")) -> DataFrame:
    """Per (keys, candidate_id), the row with the latest scored_at (rescores replace)."""
    return saved.groupBy(*keys, "candidate_id").agg(
        F.max_by(F.struct("features", "rmsle", "n", "n_invalid", "scored_at"), "scored_at").alias("s")
    ).select(*keys, "candidate_id", "s.features", "s.rmsle", "s.n", "s.n_invalid", "s.scored_at")


def best_saved_candidate(saved: DataFrame, keys: Sequence[str] = ("run_id", "location"),
                         default: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Winner per (run, unit) from saved search scores, with the default fallback."""
    cur = latest_scores(saved, keys)
    scored = cur.where(F.col("rmsle").isNotNull())
    best = scored.groupBy(*keys).agg(
        F.min_by(F.struct("candidate_id", "features", "rmsle"), F.struct("rmsle", "candidate_id")).alias("b"))
    series = cur.select(*keys).distinct()
    return series.join(best, list(keys), "left").select(
        *keys,
        F.col("b.candidate_id").alias("candidate_id"),
        F.coalesce(F.col("b.features"), F.array(*[F.lit(f) for f in default])).alias("features"),
        F.col("b.rmsle").alias("rmsle"),
    )


def leaderboard(saved: DataFrame, keys: Sequence[str] = ("run_id", "location"), top: int = 5) -> DataFrame:
    """Top ``top`` scored candidates per (run, unit) by rmsle, then candidate_id."""
    cur = latest_scores(saved, keys).where(F.col("rmsle").isNotNull())
    w = Window.partitionBy(*keys).orderBy("rmsle", "candidate_id")
    return cur.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top).select(
        *keys, "rank", "candidate_id", "features", "rmsle")


def pending_candidates(saved: DataFrame, candidates: list[list[str]],
                       keys: Sequence[str] = ("run_id", "location")) -> DataFrame:
    """Candidates a stopped search has not scored yet, per (run, unit).

    A saved row counts as scored even when its rmsle is NULL.
    """
    spark = saved.sparkSession
    series = saved.select(*keys).distinct()
    ids = series.select(*keys, F.explode(F.sequence(F.lit(0), F.lit(len(candidates) - 1))).alias("cid")).select(
        *keys, F.col("cid").cast("long").alias("candidate_id"))
    done = saved.select(*keys, "candidate_id").distinct()
    todo = ids.join(done, [*keys, "candidate_id"], "left_anti")
    cands = F.broadcast(candidates_frame(spark, candidates))
    return todo.join(cands, "candidate_id").select(*keys, "candidate_id", "features")


def format_scores(saved: DataFrame, keys: Sequence[str] = ("run_id", "location")) -> DataFrame:
    """Report text of saved scores: rmsle x 100 with four decimals and joined names."""
    cur = latest_scores(saved, keys)
    pct = F.round(F.col("rmsle") * 100, 4)
    return cur.select(
        *keys, "candidate_id",
        F.when(F.col("rmsle").isNotNull(), F.format_string("%.4f", pct)).alias("error_text"),
        F.array_join("features", ",").alias("features_text"),
    )
