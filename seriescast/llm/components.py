"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has two long columns ``a`` and ``b``; order, repeats, loops and
    nulls do not matter.  Returns ``node, component`` with one row per node
    that has a link to another node.

    Every pass hangs a node's larger neighbours, then its smaller ones, on its
    smallest neighbour.  Edge counts never grow, the number of passes is about
    the logarithm of the longest chain, and no group is gathered anywhere: a
    hub's edges stay ordinary rows, which a skewed join can split.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    edges = written(edges.distinct(), "links")
    before = _digest(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        edges = _hang(both, larger=True)
        edges = _hang(edges, larger=False)
        after = _digest(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (only the larger ones, or all and itself) to its smallest."""
    least = written(edges.groupBy(F.col("hi").alias("centre"))
                    .agg(F.least(F.min("lo"), F.first("hi")).alias("least")), "least")
    met = edges.join(least, edges["hi"] == least["centre"])
    if larger:
        out = met.where("lo > hi").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    else:
        out = met.select(F.col("lo").alias("hi"), F.col("least").alias("lo")).where("hi <> lo").unionByName(
            least.select(F.col("centre").alias("hi"), F.col("least").alias("lo")))
    return written(out.distinct(), "links")


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())
