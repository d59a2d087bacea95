"""Cluster whole-number vectors around centroids, with the dimensions dealt over tasks.

Vectors are cut into tiles of rows and blocks of columns.  A task that holds a
block needs only that slice of every centroid: it works out exact partial
distances, which are added over the blocks of a tile, and later moves its own
slice of each centroid to the mean of the vectors assigned to it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from seriescast.llm.tables import read_columns, written

#: Columns of a block.
BLOCK_COLUMNS = 16
#: Whole numbers per unit of a component.
SCALE = 64
#: Components from this size on are left out: their squared distances could exceed 64 bits.
LARGEST = 1 << 20


def cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of vectors becomes a tile, with a row for every block of its columns."""
    task = TaskContext.get().partitionId()
    for number, batch in enumerate(batches):
        if batch.num_rows:
            cells = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            cells = np.floor(SCALE * cells).astype(np.int32)
            for first in range(0, cells.shape[1], BLOCK_COLUMNS):
                block = np.ascontiguousarray(cells[:, first:first + BLOCK_COLUMNS])
                narrow = next(kind for kind in (np.int8, np.int16, np.int32) if (block.astype(kind) == block).all())
                yield pa.RecordBatch.from_pylist([{
                    "tile": task << 32 | number, "block": first // BLOCK_COLUMNS, "width": block.shape[1],
                    "kind": np.dtype(narrow).str, "cells": block.astype(narrow).tobytes(),
                    "ids": None if first else batch.column(0).to_pylist()}], BLOCK_SCHEMA)


BLOCK_SCHEMA = pa.schema([("tile", pa.int64()), ("block", pa.int32()), ("width", pa.int32()), ("kind", pa.string()),
                          ("cells", pa.binary()), ("ids", pa.list_(pa.int64()))])


def cells_of(block: Row) -> np.ndarray:
    return np.frombuffer(block["cells"], block["kind"]).reshape(-1, block["width"]).astype(np.int64)


def partial_distances(block: Row, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of a tile's vectors to all centroids, over the columns of one block."""
    cells, first = cells_of(block), block["block"] * BLOCK_COLUMNS
    return np.stack([np.square(cells - own).sum(axis=1) for own in centroids[:, first:first + block["width"]]], axis=1)


def nearest(blocks: RDD, centroids: np.ndarray) -> RDD:
    """``tile, (cluster, distance)`` of each tile's vectors; the smaller number wins ties."""
    sums = blocks.map(lambda b: (b["tile"], partial_distances(b, centroids))).reduceByKey(add)
    return sums.mapValues(lambda d: (d.argmin(axis=1).astype(np.int32), d.min(axis=1)))


def block_sums(block: Row, cluster: np.ndarray, k: int) -> np.ndarray:
    """For each cluster, the sums of a block's columns over its vectors, and their number."""
    cells = cells_of(block)
    sums = np.zeros((k, block["width"] + 1), np.int64)
    np.add.at(sums, cluster, np.append(cells, np.ones((len(cells), 1), np.int64), axis=1))
    return sums


def moved(blocks: RDD, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round; one without vectors stays where it is."""
    k = len(centroids)
    tiles = blocks.map(lambda b: (b["tile"], b)).join(nearest(blocks, centroids).mapValues(lambda found: found[0]))
    sums = tiles.values().map(lambda pair: (pair[0]["block"], block_sums(*pair, k))).reduceByKey(add)
    centroids = centroids.copy()
    for block, own in sums.collect():  # k numbers for each column
        used, first = own[:, -1] > 0, block * BLOCK_COLUMNS
        centroids[used, first:first + own.shape[1] - 1] = own[used, :-1] // own[used, -1:]
    return centroids


def cluster_vectors(vectors: DataFrame, dimensions: int, k: int = 16, rounds: int = 3, seed: int = 1,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """``id, cluster, distance`` of every vector, and the centroids.

    A component x counts as floor(SCALE * x).  The first centroids are the k
    vectors whose ids, after the seed and a colon, have the smallest SHA-256.
    Each round assigns all vectors and moves the centroids; at the end the
    vectors are assigned once more.  ``distance`` is squared.

    Left out are vectors that are null or of another length, or hold null,
    non-finite or huge components (from LARGEST on).  Vectors without an id are
    clustered, but start a centroid only if there are fewer than k others.
    Repeated rows each count and return a row; equal hashes are ordered by the
    vectors.  With fewer than k vectors there are fewer centroids; an empty
    table gives an empty result.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where((F.size("vector") == dimensions) & F.forall("vector", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False))))
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(hashed.asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.floor(SCALE * np.array([r["vector"] for r in first]).reshape(-1, dimensions)).astype(np.int64)
    stored = written(rows.mapInArrow(
        cut_blocks, "tile long, block int, width int, kind string, cells binary, ids array<long>"), "vector-blocks")
    blocks = stored.rdd
    for _ in range(rounds if first else 0):
        centroids = moved(blocks, centroids)
    found = nearest(blocks, centroids) if first else blocks.context.emptyRDD()
    found = stored.sparkSession.createDataFrame(
        found.map(lambda t: (t[0], t[1][0].tobytes(), t[1][1].tobytes())), "tile long, cluster binary, distance binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, cluster, distance in zip(*batch.columns, strict=True):
                yield pa.RecordBatch.from_arrays([
                    ids.values, pa.array(np.frombuffer(cluster.as_py(), np.int32)),
                    pa.array(np.frombuffer(distance.as_py(), np.int64))], ["id", "cluster", "distance"])

    tiles = stored.where("block = 0").select("tile", "ids").join(found, "tile").select("ids", "cluster", "distance")
    return tiles.mapInArrow(run, "id long, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding, with the summed distances of the cluster and of all, and the centroid's digest."""
    found, centroids = cluster_vectors(read_columns(spark, tables_dir, "embeddings", "vec_id", "embedding"), 64)
    found = written(found, "clusters")
    digests = [(c, hashlib.sha256(",".join(map(str, own.tolist())).encode()).hexdigest()) for c, own in enumerate(centroids)]
    digests = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.join(digests, "cluster").withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    return found.join(F.broadcast(sums), "cluster").select(  # a row per centroid
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
