"""Jobs over saved search scores: winners, leaderboards, report text and resumption."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.operators import features as feat
from seriescast.operators import search
from seriescast.plans import params as P
from seriescast.sources.tables import read_table


def saved_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "candidate_scores")


def best_candidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest-error feature list per run and unit from saved scores, or the default list."""
    return search.best_saved_candidate(saved_scores(spark, tables_dir))


def search_leaderboard(spark: SparkSession, tables_dir: str, top: int = P.LEADERBOARD_SIZE) -> DataFrame:
    """Top feature lists per run and unit by holdout error."""
    return search.leaderboard(saved_scores(spark, tables_dir), top=top)


def format_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved scores as report text: error x 100 with four decimals and joined feature names."""
    return search.format_scores(saved_scores(spark, tables_dir))


def resume_feature_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates of the 63 feature subsets a stopped search still has to score."""
    cands = search.feature_candidates(feat.FEATURES, ordered=False)
    return search.pending_candidates(saved_scores(spark, tables_dir), cands)


def saved_selection_lookup(spark: SparkSession, tables_dir: str, run_id: int = P.SELECTION_RUN) -> DataFrame:
    """Each unit's saved feature selection for a run, falling back to the default list."""
    best = search.best_saved_candidate(saved_scores(spark, tables_dir).where(F.col("run_id") == run_id))
    units = read_table(spark, tables_dir, "case_reports").select("location").distinct()
    default = F.array(*[F.lit(f) for f in feat.DEFAULT_FEATURES])
    saved = best.where(F.col("candidate_id").isNotNull()).select("location", F.col("features").alias("saved"))
    joined = units.join(saved, "location", "left")
    return joined.select(
        "location",
        F.coalesce(F.col("saved"), default).alias("features"),
        F.when(F.col("saved").isNotNull(), "saved").otherwise("default").alias("source"),
    )


def search_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each unit's winning feature list changed between consecutive searched runs.

    Winners as in ``best_candidate`` (runs whose candidates all lack a score
    are left out); runs in run_id order.
    """
    from pyspark.sql import Window

    best = search.best_saved_candidate(saved_scores(spark, tables_dir)).where(F.col("candidate_id").isNotNull())
    w = Window.partitionBy("location").orderBy("run_id")
    prev = F.lag("features").over(w)
    marked = best.withColumn("changed", prev.isNotNull() & (prev != F.col("features")))
    return marked.groupBy("location").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum(F.col("changed").cast("long")).alias("changes"),
        F.max_by("features", "run_id").alias("last_features"),
    )
