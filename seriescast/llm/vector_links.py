"""Near-duplicate vectors: a neighbour graph refined through neighbours of neighbours."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.llm.components import connected_components
from seriescast.llm.tables import read_columns, written

MIN_COSINE = 0.93
#: Neighbours kept for each vector; lists that are full of links may grow to LONG_LIST.
NEIGHBOURS = 12
LONG_LIST = 48
#: Random cuts of the space that seed the graph, and the vectors of a cell they aim at.
CUTS = 4
CELL_ROWS = 64
#: Vectors compared at once; larger meetings are split.
MEETING_ROWS = 512
#: Rounds between audits, vectors that an audit draws from classes of each size, and the share of a vector's
#: links that must be found on average.
ROUNDS = 3
AUDIT_ROWS = 1000
MIN_RECALL = 0.999

NODE = "node long, label long, vector array<double>"


def _columns(batches: Iterator[pa.RecordBatch]) -> list[pa.ChunkedArray]:
    """All columns of a task's batches; no columns if it has no rows."""
    held = [batch for batch in batches if batch.num_rows]
    return [pa.chunked_array([b.column(k) for b in held]).combine_chunks() for k in range(held[0].num_columns)] if held else []


def _matrices(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of the vectors of each length."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat, offsets = vectors.values.to_numpy(), vectors.offsets.to_numpy()
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, flat[offsets[rows][:, None] + np.arange(size)]


def unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scale to length one in double precision; drop vectors that have no direction."""
    for batch in batches:
        ids, labels, vectors = batch.columns
        if not batch.num_rows:
            continue
        for rows, matrix in _matrices(vectors):
            top = np.abs(matrix).max(axis=1, initial=0)
            good = np.isfinite(top) & (top > 0)
            matrix = matrix[good] / top[good, None]
            matrix /= np.sqrt((matrix**2).sum(axis=1))[:, None]
            offsets = pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1])
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows[good])), labels.take(pa.array(rows[good])),
                                              pa.ListArray.from_arrays(offsets, matrix.ravel())],
                                             ["node", "label", "vector"])


def cells(seed: int):
    """Signs of random projections: one 30-bit code for each cut."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.zeros((batch.num_rows, CUTS), np.int32)
            for rows, matrix in _matrices(batch.column(2)) if batch.num_rows else ():
                planes = np.random.default_rng([seed, matrix.shape[1]]).standard_normal((matrix.shape[1], CUTS * 30))
                signs = (matrix @ planes > 0).reshape(-1, CUTS, 30)
                codes[rows] = signs @ (1 << np.arange(30))
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * CUTS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, codes.ravel())],
                                             ["node", "label", "vector", "codes"])

    return run


def first_linked(link: np.ndarray) -> np.ndarray:
    """Lowest row that each row of a symmetric matrix reaches over links."""
    first = np.arange(len(link), dtype=np.int32)
    while True:
        lower = np.minimum(first, np.where(link, first, np.int32(len(link))).min(axis=1, initial=len(link)))
        lower = lower[lower]
        if np.array_equal(lower, first):
            return first
        first = lower


def introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the vectors of each meeting; each learns of its nearest ones above its bar.

    Rows without a cosine tie each vector to the first one of the meeting that
    links lead to.  They connect what all links of the meeting connect, also
    those that no list has room for.
    """
    columns = _columns(batches)
    if not columns:
        return
    meeting, node, bar = (c.to_numpy() for c in columns[:3])
    found = []
    for rows, matrix in _matrices(columns[3]):
        order = np.argsort(meeting[rows], kind="stable")
        rows, matrix = rows[order], matrix[order]
        ends = np.append(np.flatnonzero(np.diff(meeting[rows])) + 1, len(rows))
        for start, end in zip([0, *ends[:-1]], ends, strict=True):
            # A split meeting is about MEETING_ROWS long; chunks bound the memory of any other.
            for top in range(start, end, 2 * MEETING_ROWS):
                own = slice(top, min(end, top + 2 * MEETING_ROWS))
                near = matrix[own] @ matrix[own].T
                np.fill_diagonal(near, -2)
                if (link := near >= MIN_COSINE).any():
                    first = first_linked(link)
                    found.append((node[rows[own]], node[rows[own]][first], np.full(len(first), np.nan)))
                if (extra := len(near) - NEIGHBOURS) > 0:
                    near[near < np.partition(near, extra, axis=1)[:, extra, None]] = -2
                i, j = np.nonzero(near > bar[rows[own], None])
                found.append((node[rows[own]][i], node[rows[own]][j], near[i, j]))
    a, b, cosine = (np.concatenate(side) for side in zip(*found, strict=True))
    apart = a != b
    yield pa.RecordBatch.from_arrays([pa.array(side[apart], from_pandas=True) for side in (a, b, cosine)],
                                     ["node", "other", "cosine"])


def split_large(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """``key, parts``: how many parts the keys with more than ``limit`` rows are split into.

    The table is written, so that Spark knows how small it is and joins it
    without bringing all rows of a key together first.
    """
    return written(rows.groupBy(key).count().where(F.col("count") > limit).select(
        key, F.ceil(F.col("count") / limit).cast("int").alias("parts")), "large-groups")


def _meet(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Introduce the vectors of ``rows`` (meeting, node, bar, vector): new neighbours, and ties within classes."""
    large = split_large(rows, "meeting", MEETING_ROWS)
    part = F.coalesce(F.pmod(F.xxhash64("node", "meeting"), F.col("parts")), F.lit(0))
    rows = rows.join(large, "meeting", "left").select(F.xxhash64("meeting", part).alias("meeting"), "node", "bar", "vector")
    met = written(rows.repartition("meeting").mapInArrow(introduce, "node long, other long, cosine double"), "met")
    return met.where("cosine is not null"), met.where("cosine is null").select(F.col("node").alias("a"), F.col("other").alias("b"))


def _shortlist(links: DataFrame) -> DataFrame:
    """The nearest neighbours of each node; a list full of links is allowed to be longer."""
    nearest = F.sort_array(F.collect_set(F.struct("cosine", "other")), asc=False)
    full = F.get("nearest", F.lit(NEIGHBOURS - 1))["cosine"] >= MIN_COSINE
    return links.groupBy("node").agg(nearest.alias("nearest")).select("node", F.slice(
        "nearest", F.lit(1), F.when(full, LONG_LIST).otherwise(NEIGHBOURS)).alias("nearest"))


def refine(nodes: DataFrame, graph: DataFrame | None, seed: int) -> tuple[DataFrame, DataFrame]:
    """Seed the graph by random cells, then let neighbours of a vector meet, ``ROUNDS`` times.

    Returns the graph and the ties of all meetings.
    """
    labels = written(nodes.groupBy("label").count(), "labels")
    bits = F.greatest(F.ceil(F.log2(F.col("count") / CELL_ROWS)), F.lit(0)).cast("int")
    coded = nodes.mapInArrow(cells(seed), f"{NODE}, codes array<int>").join(labels, "label")
    coded = coded.select("node", "label", "vector", bits.alias("bits"), F.posexplode("codes").alias("cut", "code"))
    cell = F.col("code").bitwiseAND(F.expr("shiftleft(1, least(bits, 30)) - 1"))
    links, ties = _meet(coded.select(F.xxhash64("label", "cut", cell).alias("meeting"), "node", F.lit(-1.0).alias("bar"), "vector"))
    if graph is not None:
        links = links.unionByName(graph.select("node", F.inline("nearest")))
    graph = written(_shortlist(links), "neighbours")
    for _ in range(ROUNDS):
        rows = written(nodes.join(graph, "node"), "listed-vectors")
        bar = F.when(F.size("nearest") >= NEIGHBOURS, F.element_at("nearest", -1)["cosine"]).otherwise(-1.0)
        hosts = F.explode(F.concat(F.array("node"), F.col("nearest")["other"])).alias("meeting")
        links, more = _meet(rows.select(hosts, "node", bar.alias("bar"), "vector"))
        ties = ties.unionByName(more)
        graph = written(_shortlist(links.unionByName(graph.select("node", F.inline("nearest")))), "neighbours")
    return graph, ties


def audit(classed: DataFrame) -> float:
    """Average share of a vector's links that stay in its class, for small or for large groups, whichever is lower.

    AUDIT_ROWS vectors that are alone, in small and in large classes are compared
    with all others.  Each counts for as many as it was drawn from, whatever its
    number of links, so one large group cannot hide what small ones miss.
    """
    sizes = written(classed.groupBy("component").count(), "class-sizes")
    kind = F.when(F.col("count") == 1, 0).when(F.col("count") <= NEIGHBOURS, 1).otherwise(2)
    rows = classed.join(sizes, "component").select("node", "label", "vector", "component", kind.alias("kind"))
    held = {r["kind"]: r["count"] for r in rows.groupBy("kind").count().collect()}
    asked, weight = {}, {}
    for kind, count in held.items():
        drawn = rows.where(F.col("kind") == kind).orderBy(F.xxhash64("node", F.lit(5)), "node").limit(AUDIT_ROWS).collect()
        for r in drawn:
            asked.setdefault(len(r["vector"]), []).append(r)
            weight[r["node"]] = count / len(drawn)
    asked = {size: (*(np.array([r[c] for r in some]) for c in ("node", "label", "component", "vector")),)
             for size, some in asked.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, label, component = (c.to_numpy() for c in (batch.column(0), batch.column(1), batch.column(3)))
            for rows, matrix in _matrices(batch.column(2)) if batch.num_rows else ():
                if matrix.shape[1] not in asked:
                    continue
                one, of, group, vectors = asked[matrix.shape[1]]
                link = (matrix @ vectors.T >= MIN_COSINE) & (label[rows, None] == of) & (node[rows, None] != one)
                kept = (link & (component[rows, None] == group)).sum(axis=0)
                some = np.flatnonzero(found := link.sum(axis=0))
                yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (one, found, kept)], ["node", "found", "kept"])

    seen = classed.select("node", "label", "vector", "component").mapInArrow(run, "node long, found long, kept long").groupBy(
        "node").agg(F.sum("found").alias("found"), F.sum("kept").alias("kept")).collect()  # at most three times AUDIT_ROWS
    recall = [1.0]
    for large in (False, True):
        group = [r for r in seen if (r["found"] >= NEIGHBOURS) == large]
        if group:
            recall.append(sum(weight[r["node"]] * r["kept"] / r["found"] for r in group) / sum(weight[r["node"]] for r in group))
    return min(recall)


def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors linked to each one within its unit; two different parts are only compared with each other."""
    columns = _columns(batches)
    if not columns:
        return
    unit, part, alone, node, copies = (c.to_numpy(zero_copy_only=False) for c in columns[:5])
    for rows, matrix in _matrices(columns[5]):
        order = np.argsort(unit[rows], kind="stable")
        rows, matrix = rows[order], matrix[order]
        counts = np.zeros(len(rows), np.int64)
        ends = np.append(np.flatnonzero(np.diff(unit[rows])) + 1, len(rows))
        for start, end in zip([0, *ends[:-1]], ends, strict=True):
            own = rows[start:end]
            for top in range(start, end, MEETING_ROWS):
                some = rows[top:min(end, top + MEETING_ROWS)]
                link = matrix[top:top + len(some)] @ matrix[start:end].T >= MIN_COSINE
                link &= (node[some, None] != node[own]) & (alone[some, None] | (part[some, None] != part[own]))
                counts[top:top + len(some)] = link @ copies[own]
        yield pa.RecordBatch.from_arrays([pa.array(node[rows]), pa.array(counts)], ["node", "links"])


def _with_classes(nodes: DataFrame, ties: DataFrame) -> DataFrame:
    """``nodes`` with the smallest node that ties lead to."""
    members = connected_components(ties)
    members = members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
    return written(nodes.join(members, "node", "left").withColumn("component", F.coalesce("component", "node")), "classes")


def _tiles(rows: DataFrame, key: str) -> DataFrame:
    """All pairs of vectors that share a key, as units of one part of them or of two."""
    large = split_large(rows, key, 4 * MEETING_ROWS)
    rows = rows.join(large, key, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    unit = F.xxhash64(key, F.least("part", "other"), F.greatest("part", "other"))
    rows = rows.select(unit.alias("unit"), "part", (F.col("part") == F.col("other")).alias("alone"), "node", "copies", "vector")
    return rows.repartition("unit")


def _links_within(classed: DataFrame) -> DataFrame:
    """Exact number of linked vectors of every node, from the members of its class."""
    return _tiles(classed, "component").mapInArrow(count_links, "node long, links long").groupBy("node").agg(
        F.sum("links").alias("links"))


def tie_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie each vector to the first one of its unit that links lead to."""
    columns = _columns(batches)
    if not columns:
        return
    unit, node = columns[0].to_numpy(), columns[3].to_numpy()
    for rows, matrix in _matrices(columns[5]):
        order = np.argsort(unit[rows], kind="stable")
        rows, matrix = rows[order], matrix[order]
        ends = np.append(np.flatnonzero(np.diff(unit[rows])) + 1, len(rows))
        for start, end in zip([0, *ends[:-1]], ends, strict=True):
            own = node[rows[start:end]]
            first = first_linked(matrix[start:end] @ matrix[start:end].T >= MIN_COSINE)
            apart = own != own[first]
            yield pa.RecordBatch.from_arrays([pa.array(own[apart]), pa.array(own[first][apart])], ["a", "b"])


def compare_all(nodes: DataFrame) -> DataFrame:
    """Ties from a comparison of all vectors of each label."""
    return _tiles(nodes, "label").mapInArrow(tie_links, "a long, b long")


def vector_links(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """``id, n_links, component_id`` for every row.

    Vectors of one label and length link from a cosine of MIN_COSINE.  The
    neighbour graph decides which vectors are compared; every link seen in any
    comparison joins two classes, whether or not a neighbour list has room for
    it.  Links are then counted exactly among the members of each class.  After each refinement an audit compares some vectors with
    all others, and while it misses links the graph gets new cells and rounds.
    If links are still missing after the last, all vectors of a label are compared.

    Vectors that are null, empty or zero or hold null or non-finite components,
    and rows without a label or id, have no links and are classes of their own.
    Equal vectors are compared once and count as links of each other; repeated
    rows each return a row.  An id with several vectors gets the most links and
    the smallest class of them.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    known = rows.where("id is not null and label is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
    unit = written(known.mapInArrow(unit_vectors, NODE).withColumnRenamed("node", "id"), "unit-vectors")
    nodes = written(unit.groupBy("label", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")), "vectors")
    core, graph, ties = nodes.select("node", "label", "vector"), None, None
    for seed in range(1, 6):
        graph, more = refine(core, graph, seed)
        ties = more if ties is None else ties.unionByName(more)
        classed = _with_classes(nodes, ties)
        if audit(classed) >= MIN_RECALL:
            break
    else:
        classed = _with_classes(nodes, compare_all(nodes))
    links = _links_within(classed)
    found = classed.join(links, "node").select("label", "vector", "component", (
        F.col("links") + F.col("copies") - 1).alias("links"))
    found = unit.join(found, ["label", "vector"]).groupBy("id").agg(
        F.max("links").alias("links"), F.min("component").alias("component"))
    return rows.select("id").join(found, "id", "left").select(
        "id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate class of every embedding; the smallest id of a class is kept."""
    links = vector_links(read_columns(spark, tables_dir, "embeddings", "vec_id", "embedding", "label"))
    return links.select(F.col("id").alias("vec_id"), "n_links", "component_id", (
        F.col("id") == F.col("component_id")).alias("kept"))
