"""Token ids of a corpus in compact binary files, in order of the documents' ids.

The commonest token gets rank 0, the next one rank 1, and so on; files hold
ranks, so that most tokens take one byte.  A folder of token files holds

* ``ranks``: the token of each rank (a row per token that occurs),
* ``ids``: the files, each a few blocks, and
* ``starts``: how many ids precede each group of files that one task wrote.

A block is a header of six 64-bit numbers (the task that wrote it, ids that the
task wrote before it, documents, documents without an id, ids, bytes of ranks),
then each document's id (64 bits) and number of tokens (32 bits), a control byte
for every four ranks with two bits for the length of each, and the ranks with
their leading zero bytes left out.  All numbers are little-endian; a line feed
follows each block.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriescast.llm.tables import read_columns, written
from seriescast.session import checkpoint_root

TOKENIZER_FILE = "word_bpe_49k.json"
#: Id that the files put after each document.
END_ID = 2
END = np.array([END_ID], np.uint16)
#: A block ends with the document that reaches this many ids; a file holds this many blocks.
BLOCK_IDS, FILE_BLOCKS = 1 << 20, 32
#: Letters of the words whose ids a task remembers.
CACHE_LETTERS = 8_000_000
#: Bytes of text that a task works on at once; a longer text is taken alone.
CHUNK = 1 << 22

HEADER = np.dtype("<i8"), 6
PLACES = np.arange(4, dtype=np.uint8)
#: Byte lengths of the four ranks that each control byte describes.
LENGTHS = ((np.arange(256)[:, None] >> 2 * np.arange(4)) & 3).astype(np.uint8) + 1


class WordIds:
    """Ids of words.  The tokenizer never joins what a blank or a line feed parts."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        #: Tokens that end a run of letters.
        self.closing = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closing[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.known, self.ids, self.sizes, self.held = {}, np.zeros(0, np.uint32), np.zeros(0, np.int64), 0

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum()), sizes

    def learn(self, words: list[str]) -> None:
        """Remember the ids of new words.  Runs of letters are tokenized many at once, which takes half the time."""
        plain = [word for word in words if word.isalpha()]
        ids, _ = self._tokenize([" ".join(plain[k:k + 200]) for k in range(0, len(plain), 200)])
        ends = np.flatnonzero(self.closing[ids]) + 1
        if len(ends) == len(plain):
            sizes = np.diff(ends, prepend=0)
        else:  # a letter that lower case splits
            ids, sizes = self._tokenize(plain)
        others = [word for word in words if not word.isalpha()]
        more, more_sizes = self._tokenize(others)
        self.known.update(zip([*plain, *others], range(len(self.known), len(self.known) + len(words)), strict=True))
        self.ids, self.sizes = np.concatenate([self.ids, ids, more]), np.concatenate([self.sizes, sizes, more_sizes])
        self.held += sum(map(len, words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where those of each text end.  Each distinct word is looked up once."""
        texts = pc.replace_substring(texts.fill_null(""), "\n", " ")
        # A sign after a letter is a word of its own, so that fewer words are distinct.
        texts = pc.replace_substring_regex(texts, "([a-z])([,.;:]) ", r"\1 \2 ")
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if self.held > CACHE_LETTERS:
            self.forget()
        self.learn([word for word in distinct if word not in self.known])
        index = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        ends = np.append(0, np.cumsum(self.sizes[index]))
        at = np.repeat((np.cumsum(self.sizes) - self.sizes)[index] - ends[:-1], self.sizes[index])
        return self.ids[at + np.arange(len(at))], ends[np.cumsum(pc.list_value_length(words).to_numpy())]


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and shortened ranks."""
    lengths = (ranks[:, None] >= np.array([1 << 8, 1 << 16, 1 << 24], np.uint32)).sum(axis=1, dtype=np.uint8)
    fours = np.zeros((-(-len(ranks) // 4), 4), np.uint8)
    fours.ravel()[:len(ranks)] = lengths
    controls = (fours << 2 * PLACES).sum(axis=1, dtype=np.uint8)
    return controls.tobytes(), ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[PLACES <= lengths[:, None]].tobytes()


def unpack(controls: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Ranks from their control bytes and shortened forms."""
    ranks = np.zeros((count, 4), np.uint8)
    ranks[PLACES < LENGTHS[controls].reshape(-1, 1)[:count]] = data
    return ranks.view("<u4").ravel()


def blocks(content: memoryview) -> Iterator[tuple[np.ndarray, memoryview]]:
    """Header and body of every block of a file."""
    at = 0
    while at < len(content):
        header = np.frombuffer(content, *HEADER, at)
        at += header.nbytes
        size = int(12 * header[2] + -(-header[4] // 4) + header[5])
        yield header, content[at:at + size]
        at += size + 1


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[memoryview]:
    for batch in batches:
        for value in batch.column(0):
            yield memoryview(value.as_buffer())


def encode_ids(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``docs`` with ``text`` replaced by ``ids``: two bytes for each id, or four if the vocabulary needs them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_path)
        kind = id_type(words.tokenizer.get_vocab_size())
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                sizes = np.cumsum(pc.binary_length(batch.column("text").slice(at)).fill_null(0).to_numpy())
                rows = batch.slice(at, max(1, int(np.searchsorted(sizes, CHUNK))))
                ids, ends = words.encode(rows.column("text"))
                offsets = np.append(0, ends * kind.itemsize).astype(np.int32)
                packed = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype(kind))])
                yield pa.RecordBatch.from_arrays([*rows.drop_columns(["text"]).columns, packed], names)
                at += rows.num_rows

    names = [*(c for c in docs.columns if c != "text"), "ids"]
    kept = "".join(f"{name} {kind}, " for name, kind in docs.dtypes if name != "text")
    return docs.mapInArrow(run, f"{kept}ids binary")


def id_type(vocabulary: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def count_tokens(encoded: DataFrame, kind: np.dtype) -> DataFrame:
    """``token, n`` for every token in ``ids``; each task sends one row per token of the vocabulary at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            own = np.bincount(_values(batch.column(0), kind), minlength=len(counts))
            own[:len(counts)] += counts
            counts = own
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["token", "n"])

    return encoded.select("ids").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _values(ids: pa.Array, kind: np.dtype) -> np.ndarray:
    """Ids of all rows of a binary column without nulls."""
    offsets = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset:ids.offset + len(ids) + 1]
    return np.frombuffer(ids.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]].view(kind) if len(ids) else np.zeros(0, kind)


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every text and write its ids, and END_ID after them, to a new folder ``path``.

    Null and empty texts have no ids but END_ID.  Documents without an id come
    first; those that share one keep the order of the table; other columns are
    ignored.  An empty table gives a folder without ids.  Rows are dealt by
    id and place in the table, so that a repeated id spreads over tasks.
    ``tokenizer_path`` must be readable on every executor.
    """
    kind = id_type(word_ids(tokenizer_path).tokenizer.get_vocab_size())
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.monotonically_increasing_id().alias("place"),
                       F.col(text_col).cast("string").alias("text"))
    encoded = written(encode_ids(rows, tokenizer_path), "token-ids")
    ends = encoded.agg(F.lit(END_ID).cast("long").alias("token"), F.count("*").alias("n"))
    counts = count_tokens(encoded, kind).unionByName(ends).groupBy("token").agg(F.sum("n").alias("n"))
    # A row per token of the vocabulary at most.
    ranks = counts.select((F.row_number().over(Window.orderBy(F.desc("n"), "token")) - 1).alias("rank"), "token")
    ranks.coalesce(1).write.parquet(f"{path}/ranks")
    tokens = _tokens_by_rank(docs.sparkSession, path)
    rank_of = np.zeros(tokens.max() + 1, np.uint32)
    rank_of[tokens] = np.arange(len(tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, before = TaskContext.get().partitionId(), 0
        names, parts, sizes = [], [], []

        def block() -> pa.RecordBatch:
            lengths = np.array(sizes, "<u4")
            named = np.array([0 if i is None else i for i in names], "<i8")
            controls, data = pack(rank_of[np.concatenate(parts)])
            header = np.array([task, before, len(names), names.count(None), lengths.sum(), len(data)], "<i8")
            return pa.RecordBatch.from_arrays([pa.array([b"".join(
                [header.tobytes(), named.tobytes(), lengths.tobytes(), controls, data])], pa.binary())], ["block"])

        held = 0
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                names.append(doc)
                parts += np.frombuffer(ids.as_buffer(), kind), END
                sizes.append(len(parts[-2]) + 1)
                held += sizes[-1]
                if held >= BLOCK_IDS:
                    yield block()
                    before, held, names, parts, sizes = before + held, 0, [], [], []
        if names:
            yield block()

    order = F.col("id").asc_nulls_first(), F.col("place")
    packed = encoded.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "ids").mapInArrow(run, "block binary")
    # Spark's text writer writes the bytes of a string as they are, to any store, and only once if a task is repeated.
    packed.select(F.col("block").cast("string")).write.option("maxRecordsPerFile", FILE_BLOCKS).text(f"{path}/ids")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in _contents(batches):
            found = np.array([header[[0, 4]] for header, _ in blocks(content)]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in found.T], ["task", "n"])

    # A row per task that wrote ids.
    totals = _files(docs.sparkSession, path).mapInArrow(sizes, "task long, n long").groupBy("task").agg(F.sum("n").alias("n"))
    starts = totals.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("start"))
    starts.coalesce(1).write.parquet(f"{path}/starts")


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/ids").select("content")


def _tokens_by_rank(spark: SparkSession, path: str) -> np.ndarray:
    return np.array([r["token"] for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], np.uint32)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``id, start, n_tokens, ids`` for every document of a folder that ``write_token_files`` wrote.

    ``start`` counts the ids of all documents before; ``ids`` holds the
    document's own as little-endian unsigned 32-bit integers.
    """
    tokens = _tokens_by_rank(spark, path)
    starts = {r["task"]: r["start"] for r in spark.read.parquet(f"{path}/starts").collect()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in _contents(batches):
            for (task, before, docs, unnamed, count, size), body in blocks(content):
                named = np.frombuffer(body, "<i8", docs)
                lengths = np.frombuffer(body, "<u4", docs, 8 * docs).astype(np.int64)
                packed = np.frombuffer(body, np.uint8, offset=12 * docs)
                ids = tokens[unpack(packed[:len(packed) - size], packed[len(packed) - size:], count)].astype("<u4")
                ends = np.cumsum(lengths)
                offsets = np.append(0, 4 * ends).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(named, mask=np.arange(docs) < unnamed), pa.array(starts[task] + before + ends - lengths),
                    pa.array(lengths), pa.Array.from_buffers(
                        pa.binary(), docs, [None, pa.py_buffer(offsets), pa.py_buffer(ids)])],
                    ["id", "start", "n_tokens", "ids"])

    return _files(spark, path).mapInArrow(run, "id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents to files and read them back: place, number and checksum of each document's.

    ``tokenizer_dir`` defaults to ``TOKENIZER_DIR``.
    """
    path = f"{checkpoint_root(spark)}/seriescast-llm/token-files-{uuid.uuid4().hex}"
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(read_columns(spark, tables_dir, "documents", "doc_id", "text"), tokenizer, path)
    return read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
