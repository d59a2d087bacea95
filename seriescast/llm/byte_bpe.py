"""Byte-level BPE over arrays of code points, without a regular expression."""

from __future__ import annotations

import base64
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.llm.tables import read_columns

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Pieces whose tokens a task remembers, and code points it works on at once.
CACHE_PIECES = 200_000
CHUNK = 1 << 18
#: Rank of neighbours that join to no token.
NONE = (1 << 31) - 1
#: Pieces of more bytes are merged one by one and not remembered.
SHORT_PIECE = 64

LETTER, NUMBER, OTHER, BLANK, SPACE, QUOTE = range(6)  # BLANK is U+0020, which joins the next piece
#: STARTS[class, class before] is whether a code point opens a new piece.
STARTS = np.ones((6, 6), bool)
STARTS[LETTER, [LETTER, BLANK]] = STARTS[NUMBER, [NUMBER, BLANK]] = False
STARTS[OTHER, [OTHER, QUOTE, BLANK]] = STARTS[QUOTE, [OTHER, QUOTE, BLANK]] = False
STARTS[BLANK, [BLANK, SPACE]] = STARTS[SPACE, [BLANK, SPACE]] = False
#: Endings after an apostrophe that form a piece of their own.
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ("re", "ve", "ll")
#: Unicode's White_Space property.
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(maxsize=1)
def class_table() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)),
                        np.uint8, sys.maxunicode + 1)
    table[WHITE_SPACE] = SPACE
    table[0x20], table[0x27] = BLANK, QUOTE
    return table


def find_edges(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
    """Where words, numbers, signs, white space and contractions of several texts begin.

    Returns the texts joined by line feeds, their code points, where each piece
    begins in them, followed by their length, and where each text ends.  The line
    feeds between texts are pieces too.
    """
    joined = "\n".join(texts)
    ends = np.cumsum([len(text) + 1 for text in texts]) - 1
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    classes = class_table()[codes]
    before = np.append(np.uint8(SPACE), classes[:-1])
    starts = np.ones(len(codes) + 1, bool)
    starts[:-1] = STARTS.ravel()[classes * np.uint8(6) + before]
    white = (classes == BLANK) | (classes == SPACE)
    starts[:-2] |= white[:-1] & ~white[1:]  # the last of several spaces leaves the others
    # An apostrophe can open a contraction unless it continues other signs or follows a blank.
    quotes = np.flatnonzero(classes == QUOTE)
    quotes = quotes[np.isin(before[quotes], (LETTER, NUMBER, SPACE))]
    follows = lambda k: np.where(quotes + k < len(codes), codes[np.minimum(quotes + k, len(codes) - 1)], 0)
    first, second = follows(1), follows(2)
    short = np.isin(first, [ord(c) for c in SHORT_ENDINGS])
    long = np.isin(first * 256 + second, [ord(a) * 256 + ord(b) for a, b in LONG_ENDINGS]) & (second < 256)
    starts[quotes[short | long] + 1] = False
    starts[quotes[short] + 2] = starts[quotes[long] + 3] = True
    starts[0] = starts[ends] = starts[ends[:-1] + 1] = True
    return joined, codes, np.flatnonzero(starts), ends


def cut_pieces(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
    """The joined texts, where each piece begins and ends in them, and the number of pieces in each text."""
    joined, _, edges, ends = find_edges(texts)
    own = ~np.isin(edges[:-1], ends[:-1])
    begin = edges[:-1][own]
    return joined, begin, edges[1:][own], np.diff(np.searchsorted(begin, ends), prepend=0)


def take_ranges(values: np.ndarray, begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[begin[k]:begin[k] + sizes[k]]`` for every k, one after the other."""
    done = np.cumsum(sizes)
    return values[np.repeat(begin - done + sizes, sizes) + np.arange(done[-1] if len(done) else 0)]


def cut_bytes(data: bytes, edges: np.ndarray) -> list[bytes]:
    edges = edges.tolist()
    return list(map(data.__getitem__, map(slice, edges[:-1], edges[1:])))


class Vocabulary(dict):
    """Ranks of byte strings; as a mapping, the remembered ids of text pieces."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.size = max(self.tokens) + 1
        self.sizes = np.zeros(self.size, np.int32)
        self.sizes[list(self.tokens)] = [len(t) for t in self.tokens.values()]
        self.token_array = pa.array(map(self.tokens.get, range(self.size)), pa.binary())
        self.bytes = np.array([self.ranks[bytes([k])] for k in range(256)], np.int32)
        # Pairs of tokens that join to a token, by ``left * size + right``.
        rank = self.ranks.get
        pairs = sorted((left * self.size + right, whole) for token, whole in self.ranks.items() for k in range(1, len(token))
                       if (left := rank(token[:k])) is not None and (right := rank(token[k:])) is not None)
        self.pairs, self.joined = np.array([*pairs, (1 << 62, NONE)], np.int64).T.copy()

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Join the neighbours of lowest rank, the leftmost first, until no pair has a rank."""
        ranks = self.ranks
        if piece in ranks:
            return (ranks[piece],)
        size = len(piece)
        after = list(range(1, size + 1))  # where the part that begins here ends; 0 once it is merged away
        before = list(range(-1, size))
        heap = [(rank, k, k + 2) for k in range(size - 1) if (rank := ranks.get(piece[k:k + 2])) is not None]
        heapify(heap)
        while heap:
            _, left, end = heappop(heap)
            middle = after[left]
            if not middle or middle >= size or after[middle] != end:
                continue  # one of the two parts has changed meanwhile
            after[left], after[middle] = end, 0
            if end < size:
                before[end] = left
                if (rank := ranks.get(piece[left:after[end]])) is not None:
                    heappush(heap, (rank, left, after[end]))
            if left and (rank := ranks.get(piece[before[left]:end])) is not None:
                heappush(heap, (rank, before[left], end))
        ids, at = [], 0
        while at < size:
            ids.append(ranks[piece[at:after[at]]])
            at = after[at]
        return tuple(ids)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of every two neighbours as one token, NONE if they are none; a right one may be missing (-1)."""
        pair = np.where(right >= 0, left * np.int64(self.size) + right, -1)
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.joined[at], NONE).astype(np.int32)

    def merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """``merge`` for many pieces of similar size at once: each step joins one pair in every piece.

        A piece is a column.  Returns the ids of each piece as the bytes of 32-bit numbers.
        """
        sizes = np.fromiter(map(len, pieces), np.intp, len(pieces))
        places = np.arange(sizes.max() + 1)[:, None]
        ids = np.full((len(pieces), len(places)), -1, np.int32)
        ids[places.T < sizes[:, None]] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        done = ids.copy()
        ids = ids.T.copy()
        ranks = np.full(ids.shape, NONE, np.int32)
        ranks[:-1] = self.pair_ranks(ids[:-1], ids[1:])
        columns = np.arange(len(pieces))
        while len(columns):
            least = ranks.min(axis=0)
            going = least < NONE
            if not going.all():
                done[columns[~going]] = ids[:, ~going].T
                columns, least, ids, ranks = columns[going], least[going], ids[:, going], ranks[:, going]
            at = (ranks == least).argmax(axis=0)
            every = np.arange(len(columns))
            behind = places[:-1] > at
            for values in (ids, ranks):
                np.copyto(values[:-1], values[1:].copy(), where=behind)
            ids[at, every] = least
            ranks[at, every] = self.pair_ranks(least, ids[at + 1, every])
            inner = np.flatnonzero(at)
            ranks[at[inner] - 1, inner] = self.pair_ranks(ids[at[inner] - 1, inner], least[inner])
        real = done >= 0
        return cut_bytes(done[real].tobytes(), np.append(0, 4 * np.cumsum(real.sum(axis=1))))

    def merge_all(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of every piece, as the bytes of 32-bit numbers; those of short pieces are remembered."""
        if len(self) > CACHE_PIECES:
            self.clear()
        ids = list(map(self.get, pieces))
        new = [k for k, known in enumerate(ids) if known is None]
        short = sorted((k for k in new if len(pieces[k]) <= SHORT_PIECE), key=lambda k: len(pieces[k]))
        for at in range(0, len(short), 4096):
            part = short[at:at + 4096]
            for k, merged in zip(part, self.merge_short([pieces[k] for k in part]), strict=True):
                ids[k] = self[pieces[k]] = merged
        for k in new:
            if len(pieces[k]) > SHORT_PIECE:
                ids[k] = np.array(self.merge(pieces[k]), np.int32).tobytes()
        return ids

    def encode_joined(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and their number in each text."""
        joined, codes, edges, ends = find_edges(texts)
        data = joined.encode()
        offsets = edges
        if len(data) > len(codes):
            widths = np.ones(len(codes), np.uint8)
            for least in (0x80, 0x800, 0x10000):
                widths += codes >= least
            offsets = np.append(0, np.cumsum(widths, dtype=np.int64))[edges]
        pieces = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [
            None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
        _, starts, distinct = pieces.dictionary.buffers()
        ids = self.merge_all(cut_bytes(distinct.to_pybytes(), np.frombuffer(
            starts, np.int32, len(pieces.dictionary) + 1)) if len(pieces) else [])
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        which = pieces.indices.to_numpy()
        counts = sizes[which]
        counts[np.searchsorted(edges, ends[:-1])] = 0  # line feeds between texts belong to none
        done = np.append(0, np.cumsum(counts))[np.searchsorted(edges, ends)]
        flat = np.frombuffer(b"".join(ids), np.int32)
        return take_ranges(flat, (np.cumsum(sizes) - sizes)[which], counts), np.diff(done, prepend=0)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        ids, counts = self.encode_joined(texts)
        return np.split(ids, np.cumsum(counts)[:-1])

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def decode_lists(self, lists: pa.ListArray) -> pa.Array:
        """The bytes of every list of ids; null lists have none."""
        ids = lists.flatten()
        counts = lists.value_lengths().fill_null(0).to_numpy()
        tokens = self.token_array.take(ids)
        if tokens.null_count:
            raise KeyError("an id is not in the vocabulary")
        done = np.append(0, np.cumsum(self.sizes[ids.to_numpy()], dtype=np.int64))
        offsets = done[np.append(0, np.cumsum(counts))].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(offsets), tokens.buffers()[2]])


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def encode_batches(batches: Iterator[pa.RecordBatch], rank_path: str) -> Iterator[pa.RecordBatch]:
    """``id, ids, ends`` and any further columns for batches of ``id, text`` and those columns."""
    words = vocabulary(rank_path)
    for batch in batches:
        at = 0
        while at < batch.num_rows:  # texts of some size at once share the array work
            part, size = [], 0
            while at + len(part) < batch.num_rows and size < CHUNK:
                part.append(batch.column(1)[at + len(part)].as_py() or "")
                size += len(part[-1])
            ids, counts = words.encode_joined(part)
            ends = np.cumsum(words.sizes[ids], dtype=np.int64)
            offsets = np.append(0, np.cumsum(counts))
            ends -= np.repeat(np.append(0, ends)[offsets[:-1]], counts)
            offsets = pa.array(offsets.astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(at, len(part)), pa.ListArray.from_arrays(offsets, ids),
                pa.ListArray.from_arrays(offsets, ends.astype(np.int32)),
                *(c.slice(at, len(part)) for c in batch.columns[2:])], ["id", "ids", "ends", *batch.schema.names[2:]])
            at += len(part)


def decode_batches(batches: Iterator[pa.RecordBatch], rank_path: str) -> Iterator[pa.RecordBatch]:
    """The batches with ``decoded``: the bytes that the tokens in ``ids`` stand for."""
    words = vocabulary(rank_path)
    for batch in batches:
        yield pa.RecordBatch.from_arrays([*batch.columns, words.decode_lists(batch.column("ids"))],
                                         [*batch.schema.names, "decoded"])


def _texts(docs: DataFrame, id_col: str, text_col: str, keep: tuple[str, ...]) -> tuple[DataFrame, str]:
    """``id, text`` and the columns ``keep``, and the schema of the latter."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), *keep)
    return rows, "".join(f", {name} {kind}" for name, kind in rows.dtypes[2:])


def encode_texts(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """``id, ids, ends`` and the columns ``keep`` for every row.

    ``ids`` are the tokens of the whole text without special tokens, ``ends``
    the byte offsets at which they end, so that any run of tokens can be
    matched to its place in the text.  Null and empty texts have no tokens;
    repeated rows each return a row; other columns are ignored.  ``rank_path``
    must be readable on every executor.
    """
    rows, kept = _texts(docs, id_col, text_col, keep)
    return rows.mapInArrow(lambda batches: encode_batches(batches, rank_path),
                           f"id long, ids array<int>, ends array<int>{kept}")


def decode_texts(encoded: DataFrame, rank_path: str) -> DataFrame:
    """``encoded`` without ``ends`` and with ``decoded``: the bytes that the tokens of each row stand for."""
    rows = encoded.select("id", "ids", *(c for c in encoded.columns if c not in ("id", "ids", "ends")))
    return rows.mapInArrow(lambda batches: decode_batches(batches, rank_path),
                           ", ".join(f"{name} {kind}" for name, kind in rows.dtypes) + ", decoded binary")


def encode_and_decode(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text",
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """The rows of ``encode_texts`` with ``decoded``, the bytes that their tokens stand for.

    Both steps run in one Python worker for each task.  ``decode_texts`` after
    ``encode_texts`` takes two at a time, each with a vocabulary of its own.
    """
    rows, kept = _texts(docs, id_col, text_col, keep)
    return rows.mapInArrow(lambda batches: decode_batches(encode_batches(batches, rank_path), rank_path),
                           f"id long, ids array<int>, ends array<int>{kept}, decoded binary")


def token_digests(docs: DataFrame, rank_path: str, keep_ids: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Number and digest of each document's tokens, digest of the bytes they decode to, and the columns ``keep``."""
    rows = encode_and_decode(docs, rank_path, keep=keep)
    return rows.select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), *["ids"] * keep_ids, *keep)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again.  ``tokenizer_dir`` defaults to ``TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return token_digests(read_columns(spark, tables_dir, "documents", "doc_id", "text"), path)
