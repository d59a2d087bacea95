"""Remove long byte strings that occur more than once, by a distributed sort of suffixes.

Sorting every suffix would send each byte of the corpus some 200 times.  Most
suffixes need no sort: each string of LENGTH bytes holds one *anchor*, the
GRAM bytes within it whose hash is smallest, and equal strings hold equal
anchors at equal places.  So only suffixes that begin at an anchor are sorted,
only if that anchor also occurs elsewhere, and only if the text around it isn't
the same as a whole.  Those are sorted within each task, sent as front-coded
runs, and merged by loser trees that know how much of each suffix has already
been compared.

A passage that very many documents share has anchors with as many different
surroundings.  No task merges those: around such an anchor each string is
compared by itself, spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.llm.tables import read_columns, written

LENGTH = 200
GRAM = 80
SPAN = LENGTH - GRAM + 1
#: Bytes worked on at once; places within them fit in the low bits of a hash.
CHUNK_BITS = 19
#: Different surroundings of one anchor that are merged in one task at most.
MERGED_ROWS = 1000
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, modulo 2**64."""
    size = (1 << CHUNK_BITS) + 1
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        powers = np.full(size, np.uint64(base))
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _window_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value in every window, from running minima within blocks of its width."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1:width - 1 + count])


def find_anchors(pieces: list[tuple[int, int, bytes]]) -> np.ndarray:
    """Anchors of all strings of LENGTH bytes within each piece (key, offset, bytes).

    Columns: hash of the anchor, hash of the text its strings cover, key, first
    and last start of those strings, place of the anchor.
    """
    data = np.frombuffer(b"".join(p for _, _, p in pieces), np.uint8)
    if len(data) < LENGTH:
        return np.empty((6, 0), np.int64)
    power, inverse = _powers()
    sums = np.append(np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)]))
    grams = _mix((sums[GRAM:] - sums[:-GRAM]) * inverse[:len(data) - GRAM + 1])
    place = np.uint64((1 << CHUNK_BITS) - 1)
    least = _window_least((grams & ~place) | np.arange(len(grams), dtype=np.uint64), SPAN)
    anchor = (least & place).astype(np.int64)
    sizes = np.array([len(p) for _, _, p in pieces])
    begin = np.cumsum(sizes) - sizes
    piece = np.repeat(np.arange(len(pieces)), sizes)[:len(anchor)]
    inside = np.arange(len(anchor)) + LENGTH <= (begin + sizes)[piece]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (piece[1:] != piece[:-1]) | (inside[1:] != inside[:-1]))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(anchor)) - 1
    first, last = first[inside[first]], last[inside[first]]
    at = anchor[first]
    text = _mix((sums[last + LENGTH] - sums[first]) * inverse[first]) ^ _mix(((at - first) * SPAN + last - first).astype(np.uint64))
    keys, shift = np.array([k for k, _, _ in pieces]), np.array([o for _, o, _ in pieces]) - begin
    own = piece[first]
    return np.stack([grams[at].view(np.int64), text.view(np.int64), keys[own], first + shift[own], last + shift[own], at + shift[own]])


ANCHORS = "gram long, text long, key long, first long, last long, anchor long, copies long"


def combine(found: np.ndarray) -> pa.RecordBatch:
    """Anchor rows with ``copies``: of equal ones, only the first still has to be compared elsewhere."""
    order = np.lexsort(found[[1, 0]])
    found = found[:, order]
    new = np.append(True, (np.diff(found[0]) != 0) | (np.diff(found[1]) != 0))[:len(order)]
    copies = np.zeros(len(order), np.int64)
    copies[new] = np.diff(np.append(np.flatnonzero(new), len(order)))
    found[0, ~new] = _mix((found[2] ^ found[3] * 31)[~new].view(np.uint64)).view(np.int64)  # spreads them evenly
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (*found, copies)],
                                      ["gram", "text", "key", "first", "last", "anchor", "copies"])


def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors of whole texts, combined within each chunk."""
    pieces, size, most = [], 0, 1 << CHUNK_BITS
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            data = text.as_py()
            for offset in range(0, max(1, len(data) - LENGTH + 1), most // 2):
                part = data[offset:offset + most // 2 + LENGTH - 1]
                if size + len(part) > most:
                    yield combine(find_anchors(pieces))
                    pieces, size = [], 0
                pieces.append((key, offset, part))
                size += len(part)
    if pieces:
        yield combine(find_anchors(pieces))


def _gather(batches: Iterator[pa.RecordBatch], width: int) -> np.ndarray:
    return np.concatenate([np.empty((width, 0), np.int64), *(
        np.stack([c.to_numpy() for c in b.columns]) for b in batches)], axis=1)


def sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings known to repeat, and one anchor of each text to compare where equal anchors differ around.

    A task holds a range of (gram, text).  Its first and last gram may go on in
    the tasks beside it, so those are compared in any case.
    """
    rows = _gather(batches, 7)
    known = rows[:, rows[6] == 0]
    rows = rows[:, rows[6] > 0]
    rows = rows[:, np.lexsort(rows[[1, 0]])]
    gram = np.append(True, np.diff(rows[0]) != 0)[:rows.shape[1]]
    text = gram | np.append(True, np.diff(rows[1]) != 0)[:rows.shape[1]]
    of_text, of_gram = np.cumsum(text) - 1, np.cumsum(gram) - 1
    again = np.bincount(of_text, rows[6], minlength=1)[of_text] > 1
    edge = (of_gram == 0) | (of_gram == of_gram.max(initial=0))
    open_ = text & (edge | (np.bincount(of_gram, text, minlength=1)[of_gram] > 1))
    out = np.concatenate([known, rows[:, again], rows[:, open_]], axis=1)
    out[6] = np.repeat([0, 1], [out.shape[1] - open_.sum(), open_.sum()])
    yield pa.RecordBatch.from_arrays([pa.array(out[k]) for k in (0, 2, 3, 4, 5, 6)],
                                     ["gram", "key", "first", "last", "anchor", "open"])


def common_prefix(a: bytes, b: bytes, start: int = 0) -> int:
    """Length of the common prefix of two strings that agree up to ``start``."""
    end = min(len(a), len(b))
    if a[start:end] == b[start:end]:
        return end
    low, high = start, end  # equal up to low, different somewhere before high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def merge_runs(runs: list[list[tuple[int, bytes, int]]]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs of (prefix shared with the one before, suffix, row).

    Yields (prefix shared with the suffix yielded before, row) in order.  Each
    entry of the loser tree keeps the prefix it shares with the last winner.
    The entry that shares more is smaller; only entries that share equally much
    are compared, and from there on.
    """
    size = len(runs)
    at = [0] * size
    shared = [0] * size

    def beats(a: int, b: int) -> bool:
        if at[a] == len(runs[a]) or at[b] == len(runs[b]):
            return at[a] < len(runs[a])
        if shared[a] != shared[b]:
            return shared[a] > shared[b]
        left, right = runs[a][at[a]][1], runs[b][at[b]][1]
        same = common_prefix(left, right, shared[a])
        first = left[same:same + 1] <= right[same:same + 1]
        shared[b if first else a] = same
        return first

    if not runs:
        return
    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if size > 1 else 0
    while at[best] < len(runs[best]):
        yield shared[best], runs[best][at[best]][2]
        at[best] += 1
        shared[best] = runs[best][at[best]][0] if at[best] < len(runs[best]) else 0
        node = (best + size) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


RUNS = "gram long, run long, place long, shared long, key long, first long, last long, anchor long, rest binary, before binary"


def suffix_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Front-coded sorted runs of the suffixes at each batch of open anchors, numbered by task and batch."""
    for run, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
        found = []
        for gram, key, first, last, anchor, around in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found.append((gram, around[anchor - first:], key, first, last, anchor, around[:anchor - first][::-1]))
        found.sort(key=lambda row: row[:4])
        gram, suffix, rows = None, b"", []
        for place, row in enumerate(found):
            shared = common_prefix(suffix, row[1]) if row[0] == gram else 0
            gram, suffix = row[:2]
            rows.append((gram, run, place, shared, *row[2:6], suffix[shared:], row[6]))
        columns = list(zip(*rows, strict=True)) or [()] * 10
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns[:8]] + [
            pa.array(c, pa.binary()) for c in columns[8:]], [f.split()[0] for f in RUNS.split(", ")])


def single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string around each batch of open anchors as an anchor row of its own."""
    for batch in batches:
        rows = []
        for key, first, last, around in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3, 5)), strict=True):
            for start in range(first, last + 1):
                digest = xxhash.xxh3_128_digest(around[start - first:start - first + LENGTH])
                rows.append((*np.frombuffer(digest, np.int64), key, start, start, start))
        yield combine(np.array(rows, np.int64).reshape(-1, 6).T)


def merge_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of every anchor and find the strings around it that occur twice."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    numbers = np.stack([table.column(k).to_numpy() for k in range(8)])
    rest, before = table.column(8).to_pylist(), table.column(9).to_pylist()
    order = np.lexsort(numbers[[2, 1, 0]]).tolist()
    rows, shared, groups, one = [], [], {}, None
    gram, run, place, common = (numbers[k].tolist() for k in range(4))
    suffix = b""
    for row in [*order, None]:
        if row is None or gram[row] != one:
            for k, (same, merged) in enumerate(merge_runs(list(groups.values()))):
                shared.append(same if k else 0)
                rows.append(merged)
            if row is None:
                break
            groups, one = {}, gram[row]
        own = groups.setdefault(run[row], [])
        suffix = (suffix[:common[row]] if own else b"") + rest[row]
        own.append((common[row] if own else 0, suffix, row))
    key, first, last, anchor = numbers[4:8, rows]
    again = repeated_starts(np.array(shared), [before[r] for r in rows], anchor - last)
    member, back = np.nonzero(again)
    start = anchor[member] - back
    new = np.append(True, (np.diff(member) != 0) | (np.diff(back) != 1))[:len(member)]
    ends = np.append(new[1:], True)[:len(member)]
    yield pa.RecordBatch.from_arrays([pa.array(key[member[new]]), pa.array(start[ends]), pa.array(start[new])],
                                     ["key", "first", "last"])


def repeated_starts(shared: np.ndarray, before: list[bytes], least_back: np.ndarray) -> np.ndarray:
    """For sorted suffixes: is the string that begins so many bytes before each one repeated?

    Two such strings are equal if the suffixes share the rest of LENGTH, which
    a break in the shared prefixes rules out, and the bytes before are equal.
    """
    sizes = np.array([len(b) for b in before])
    width = int(sizes.max(initial=0)) + 1
    table = np.zeros((len(before), width), np.uint8)
    for k, text in enumerate(before):
        table[k, 1:len(text) + 1] = np.frombuffer(text, np.uint8)
    again = np.zeros((len(before), width), bool)
    left = np.zeros(len(before), np.uint64)
    for back in range(width):
        left = left * np.uint64(BASE) + table[:, back].astype(np.uint64) + np.uint64(1)
        rows = np.flatnonzero((sizes >= back) & (least_back <= back))
        group = np.cumsum(shared < LENGTH - back)[rows]
        order = np.lexsort((left[rows], group))
        same = (np.diff(group[order]) == 0) & (np.diff(left[rows][order]) == 0)
        again[rows[order], back] = np.append(same, False) | np.append(False, same)
    return again


def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove all bytes of the repeated strings; their starts come as ranges."""
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, ranges in zip(batch.column(1), batch.column(2), strict=True):
            data, parts, at, count = text.as_py(), [], 0, 0
            for first, last in sorted((r["first"], r["last"]) for r in ranges.as_py() or ()):
                if first > at or not count:
                    parts.append(data[at:first])
                    count += 1
                at = max(at, last + LENGTH)
            parts.append(data[at:])
            kept.append(b"".join(parts))
            removed.append(len(data) - len(kept[-1]))
            spans.append(count)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                                          pa.array(spans, pa.int64())], ["id", "kept", "n_removed", "n_spans"])


def _sorted_out(anchors: DataFrame) -> DataFrame:
    """Anchor rows in ranges, so that one anchor with very many different texts is spread over tasks."""
    return anchors.repartitionByRange("gram", "text").mapInArrow(
        sort_out, "gram long, key long, first long, last long, anchor long, open long")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, kept, n_removed, n_spans`` for every row.

    Each byte covered by a string of LENGTH bytes that also starts anywhere
    else, in any row, is removed; ``kept`` holds the other bytes of the UTF-8
    text.  Strings never cross rows and are judged on the input.  Null texts
    are empty; repeated rows repeat each other's text, so they lose all of it
    from LENGTH bytes on; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))
    rows = rows.withColumn("key", F.xxhash64("id", "text"))
    # Equal rows share a key and find the same ranges, so ranges are gathered as sets.
    found = written(_sorted_out(rows.where(F.length("text") >= LENGTH).select("key", "text").mapInArrow(
        anchor_rows, ANCHORS)), "anchors")
    open_ = found.where("open = 1").groupBy("key").agg(F.collect_set(F.struct("gram", "first", "last", "anchor")).alias("anchors"))
    around = lambda a: F.substring("text", (a["first"] + 1).cast("int"), (a["last"] - a["first"] + LENGTH).cast("int"))
    open_ = written(rows.select("key", "text").join(open_, "key").select(F.inline(F.transform("anchors", lambda a: F.struct(
        a["gram"].alias("gram"), F.col("key").alias("key"), a["first"].alias("first"), a["last"].alias("last"),
        a["anchor"].alias("anchor"), around(a).alias("around"))))), "surroundings")
    # Written first, so that Spark knows its size and needn't bring all rows of an anchor together to find the large ones.
    large = written(open_.groupBy("gram").count().where(F.col("count") > MERGED_ROWS).select("gram"), "large-anchors")
    merged = open_.join(large, "gram", "left_anti").mapInArrow(suffix_runs, RUNS).repartition("gram").mapInArrow(
        merge_suffixes, "key long, first long, last long")
    single = _sorted_out(open_.join(large, "gram", "left_semi").mapInArrow(single_strings, ANCHORS))
    known = found.unionByName(single).where("open = 0").select("key", "first", "last")
    ranges = written(known.unionByName(merged).groupBy("key").agg(
        F.collect_set(F.struct("first", "last")).alias("ranges")), "repeats")
    return rows.join(ranges, "key", "left").select("id", "text", "ranges").mapInArrow(
        cut_out, "id long, kept binary, n_removed long, n_spans long")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from every document because they repeat elsewhere, and a digest of the rest."""
    rows = remove_repeats(read_columns(spark, tables_dir, "documents", "doc_id", "text"))
    return rows.select(F.col("id").alias("doc_id"), (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
                       "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
