"""Interleave the documents of several sources to target weights."""

from __future__ import annotations

import heapq
import math
from array import array
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriescast.llm.tables import read_columns

#: Documents of a block, and the power that flattens source sizes.
BLOCK_ROWS = 8
TEMPERATURE = 0.5
#: Slots, about, in which the schedule of weights by size repeats.
PERIOD = 100_000


def fair_slots(weights: dict[str, float], blocks: dict[str, int]) -> dict[str, tuple[array, array, array]]:
    """Release, deadline and slot of every block of each source, by earliest deadline first.

    Block ``j`` (from 0) of a source with share ``w`` is released at
    ``floor(j / w)`` and due by ``ceil((j + 1) / w)``.  As the shares add up to
    one, every block meets its window, so after any number of slots each source
    is within one block of its target.  Shares are kept as exact fractions, so
    no error adds up however long the stream is.
    """
    exact = {s: Fraction(str(w)) for s, w in weights.items()}
    scale = math.lcm(*(w.denominator for w in exact.values()))
    share = {s: int(w * scale) for s, w in exact.items()}
    total = sum(share.values())
    later = [(0, s, 0) for s in sorted(share) if blocks[s]]
    ready, slot, plan = [], 0, {s: (array("q"), array("q"), array("q")) for s in share}
    while later or ready:
        if not ready:
            slot = max(slot, later[0][0])
        while later and later[0][0] <= slot:
            release, s, j = heapq.heappop(later)
            heapq.heappush(ready, (-(-(j + 1) * total // share[s]), s, j, release))
        deadline, s, j, release = heapq.heappop(ready)
        for column, value in zip(plan[s], (release, deadline, slot), strict=True):
            column.append(value)
        slot += 1
        if j + 1 < blocks[s]:
            heapq.heappush(later, ((j + 1) * total // share[s], s, j + 1))
    return plan


def period_blocks(weights: dict[str, float]) -> tuple[int, dict[str, int]]:
    """Slots after which the schedule of these weights repeats, and the blocks that each source has in them."""
    exact = {s: Fraction(str(w)) for s, w in weights.items()}
    scale = math.lcm(*(w.denominator for w in exact.values()))
    whole = {s: int(w * scale) for s, w in exact.items()}
    shared = math.gcd(*whole.values())
    return sum(whole.values()) // shared, {s: w // shared for s, w in whole.items()}


def size_weights(sizes: dict[str, int]) -> dict[str, int]:
    """Square roots of the sizes, as whole shares of about PERIOD slots; every source has one at least."""
    roots = {s: n**TEMPERATURE for s, n in sizes.items()}
    total = sum(roots.values())
    return {s: max(1, round(PERIOD * root / total)) for s, root in roots.items()}


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id",
                source_col: str = "source", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``docs`` with a struct column ``mix``: block, release, deadline, slot and position.

    Sorted by ``mix.position``, the documents follow the target weights: while
    every source lasts, each is within one block of its share after every slot.
    No document is dropped or repeated; when a source runs out its slots stay
    empty and the others keep their proportions.  The order within a source is
    a hash of the id.  Without ``weights`` a source weighs the square root of
    its number of documents, rounded to a whole share of about PERIOD slots;
    sources that ``weights`` leaves out get the smallest weight named there.
    Rows without a source form a source of their own.  A column of ``docs``
    named ``mix`` is replaced.

    After as many slots as the weights have shares in all, every source is
    exactly on target and the schedule starts again.  So only one such period
    is worked out ahead, however many documents there are: 10 slots for weights
    of 0.7, 0.2 and 0.1.  Weights of so many digits that the stream ends before
    their period does are planned for the whole stream, which takes time and
    memory for each block; round them for a large corpus.

    Every document finds its block by its rank in the source.  Ranks are
    counted over about the square root of a source's rows in as many buckets,
    so that the largest source is spread like any other.
    """
    spark = docs.sparkSession
    source = F.coalesce(F.col(source_col).cast("string"), F.lit("\0none"))
    sizes = docs.groupBy(source.alias("_source")).agg(F.count("*").alias("_size"))
    sizes = {r["_source"]: r["_size"] for r in sizes.collect()} or {"": 1}
    given = {s: w for s, w in (weights or {}).items() if w > 0}
    target = {s: given.get(s, min(given.values())) for s in sizes} if given else size_weights(sizes)
    period, blocks = period_blocks(target)
    blocks = {s: min(n, -(-sizes[s] // block_rows)) for s, n in blocks.items()}
    plan = _small(spark, [(s, j, *times) for s, columns in fair_slots(target, blocks).items() for j, times in enumerate(
        zip(*columns, strict=True))], "_source string, _turn long, _release long, _deadline long, _slot long")
    spread = _small(spark, [(s, math.isqrt(n) + 1, blocks[s]) for s, n in sizes.items()],
                    "_source string, _buckets long, _blocks long")

    rows = docs.drop("mix").withColumns({"_source": source, "_key": F.xxhash64(F.col(id_col).cast("string"))})
    rows = rows.join(spread, "_source").withColumn("_bucket", F.pmod("_key", "_buckets"))
    earlier = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("_source", "_bucket").agg(F.count("*").alias("_rows")).select(
        "_source", "_bucket", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    # Rows of one id are told apart by their content, so that a repeated task ranks them alike.
    content = F.xxhash64(*(c for c, kind in docs.dtypes if c != "mix" and "map<" not in kind))
    within = Window.partitionBy("_source", "_bucket").orderBy("_key", F.col(id_col), content)
    rows = rows.withColumn("_rank", F.row_number().over(within) - 1).join(before, ["_source", "_bucket"])
    rows = rows.withColumn("_rank", F.col("_rank") + F.col("_before"))
    rows = rows.withColumn("_block", F.floor(F.col("_rank") / block_rows))
    rows = rows.withColumn("_turn", F.col("_block") % F.col("_blocks")).join(plan, ["_source", "_turn"])
    passed = F.floor(F.col("_block") / F.col("_blocks")) * F.lit(min(period, 2**62)).cast("long")
    slot = F.col("_slot") + passed
    place = F.struct(F.col("_block").alias("block"), (F.col("_release") + passed).alias("release"),
                     (F.col("_deadline") + passed).alias("deadline"), slot.alias("slot"),
                     (slot * block_rows + F.col("_rank") % block_rows).alias("position"))
    return rows.withColumn("mix", place).select(*(c for c in docs.columns if c != "mix"), "mix")


def _small(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table made here, broadcast if it has no more rows than a few periods."""
    table = spark.createDataFrame(rows, schema)
    return F.broadcast(table) if len(rows) <= 4 * PERIOD else table


def in_mixed_order(docs: DataFrame) -> DataFrame:
    """``docs`` sorted by their place in the mix of their sources, which ``position`` keeps.

    Readers of stored files need not keep the order of rows; the column restores it.
    """
    return mix_sources(docs).repartitionByRange("mix.position").sortWithinPartitions("mix.position").select(
        *(c for c in docs.columns if c != "position"), "mix.position")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in a mix of all sources, weighted by the square root of their sizes."""
    mixed = mix_sources(read_columns(spark, tables_dir, "documents", "doc_id", "source"))
    return mixed.select("doc_id", "source", "mix.*")
