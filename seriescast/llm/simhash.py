"""SimHash near-duplicates: fingerprints that differ in at most a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.llm.components import connected_components
from seriescast.llm.tables import read_columns, written

HASH_SEED = 42
TILE_ROWS = 256
#: Fingerprints that share a block are split into several units beyond this many.
UNIT_ROWS = 8192


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of the word shingles of a UTF-8 text.

    Only A-Z are lower-cased and only ASCII white space separates words.
    Repeated shingles vote each time; a text with fewer words than a shingle
    votes with its whole sequence, and one without words gets zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(min(shingle_words, len(words)))), strict=False))
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)
    votes = np.zeros(64, np.int64)
    for start in range(0, count, 255):  # a byte holds the votes of 255 shingles
        bits = np.unpackbits(hashes[start:start + 255].astype(">u8").view(np.uint8)).reshape(-1, 64)
        votes += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * votes > count).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``id, fingerprint`` (the 64 bits as a signed long) for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                                 np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def link_tiles(unit: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join every pair within ``max_bits`` bits, at most one for each row.

    Rows are ordered by unit and population count and cut into tiles.  A tile
    is compared with itself and with later tiles that hold more of its last
    unit, until their population counts differ by more than the radius, which
    no pair within the radius can do.
    """
    ones = np.bitwise_count(prints)
    order = np.lexsort((ones, unit))
    unit, prints, ones = unit[order], prints[order], ones[order].astype(np.int64)
    root, found, held = np.arange(len(prints)), [], 0
    for top in range(0, len(prints), TILE_ROWS):
        end = min(top + TILE_ROWS, len(prints))
        for left in range(top, len(prints), TILE_ROWS):
            if left > top and (unit[left] != unit[end - 1] or ones[left] - ones[end - 1] > max_bits):
                break
            near = np.bitwise_count(prints[top:end, None] ^ prints[None, left:left + TILE_ROWS]) <= max_bits
            i, j = np.nonzero(near)
            ahead = i + top < j + left
            found.append((i[ahead] + top, j[ahead] + left))
            held += len(found[-1][0])
        if held > 1_000_000:
            root, found, held = _merge(root, found), [], 0
    root = _merge(root, found)
    linked = root != np.arange(len(root))
    return prints[linked], prints[root[linked]]


def _merge(root: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Join the classes of linked rows; each row points at the first of its class."""
    if not pairs:
        return root
    a, b = (np.concatenate(side) for side in zip(*pairs, strict=True))
    while True:
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
        if not len(a):
            return root
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while not np.array_equal(up := root[root], root):
            root = up


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a, b`` joining all different fingerprints within ``max_bits`` bits.

    ``prints`` holds distinct values in ``fingerprint``.  Cut into
    ``max_bits + 1`` blocks, two such fingerprints agree in one block at least,
    so only those that share a block are compared.  Where many share one (a
    large family of near copies), they are cut into tiles by population count
    and a hash, and each pair of tiles within the radius is a unit of its own.
    """
    blocks = max_bits + 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    value = lambda lo, hi: F.shiftrightunsigned("fingerprint", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1))
    keys = prints.select("fingerprint", F.bit_count("fingerprint").alias("ones"), F.posexplode(F.array(
        *(value(lo, hi) for lo, hi in zip(edges, edges[1:], strict=False)))).alias("block", "value"))
    large = keys.groupBy("block", "value").count().where(F.col("count") > UNIT_ROWS).select(
        "block", "value", F.ceil(F.col("count") / UNIT_ROWS).cast("int").alias("splits"))
    tile = lambda ones, part: F.struct(ones.alias("ones"), part.alias("part"))
    own = tile(F.col("ones"), F.pmod(F.hash("fingerprint"), F.col("splits")))
    others = F.flatten(F.transform(F.sequence(F.lit(-max_bits), F.lit(max_bits)), lambda d: F.transform(
        F.sequence(F.lit(0), F.col("splits") - 1), lambda part: tile(F.col("ones") + d, part))))
    pairs = F.when(F.col("splits").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(others, lambda other: F.xxhash64(F.least(own, other), F.greatest(own, other))))
    units = keys.join(large, ["block", "value"], "left").select(
        "fingerprint", "block", "value", F.explode(pairs).alias("pair"))
    units = units.select("fingerprint", F.xxhash64("block", "value", "pair").alias("unit"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty((2, 0), np.int64), *(np.stack([c.to_numpy() for c in batch.columns]) for batch in batches)]
        unit, prints = np.concatenate(held, axis=1)
        a, b = link_tiles(unit, prints.view(np.uint64), max_bits)
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return units.select("unit", "fingerprint").repartition("unit").mapInArrow(run, "a long, b long")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Near-duplicate class of every row: ``id, fingerprint, component_id``.

    ``component_id`` is the smallest id whose fingerprint is reachable through
    links of at most ``max_bits`` differing bits, its own included.  Exact
    copies share a fingerprint, so they are compared once.  Null and wordless
    texts have fingerprint zero and form a class like any other.  Repeated
    rows each return a row; a null id returns its class with the smallest
    known id (null if there is none).  Other columns are ignored.
    """
    rows = written(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    firsts = written(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    members = connected_components(near_links(firsts, max_bits))
    members = members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
    linked = written(members.join(firsts, F.col("node") == F.col("fingerprint"))
                     .select("fingerprint", "component", "first_id"), "linked-fingerprints")
    least = written(linked.groupBy("component").agg(F.min("first_id").alias("least_id")), "class-ids")
    linked = linked.join(least, "component").select("fingerprint", "least_id")
    classes = written(firsts.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("least_id", "first_id").alias("component_id")), "classes")
    return rows.join(classes, "fingerprint").select("id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate class: the one with the smallest id.

    Equal rows count as one document.  Rows without an id can't be named as the
    one to keep, so they all stay.
    """
    groups = simhash_groups(docs, id_col, text_col, shingle_words, max_bits)
    kept = written(groups.where("id = component_id").select(F.col("id").alias(id_col)).distinct(), "kept-ids")
    return docs.join(kept, id_col, "left_semi").distinct().unionByName(docs.where(F.col(id_col).isNull()))


def document_simhash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document (3-word shingles, 3 bits)."""
    groups = simhash_groups(read_columns(spark, tables_dir, "documents", "doc_id", "text"))
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")
