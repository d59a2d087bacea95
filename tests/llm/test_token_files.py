"""Token files against the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from seriescast.llm import token_files
from tests.llm.rows import ODD_TEXTS, odd_documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_library(path, library):
    rng = random.Random(3)
    signs = "abz,.;:  \n\t''stmdrevlΣσ19½Éß中文  ́😀.,!?-_\x85\x1c​<|endoftext|>"
    words = token_files.word_ids(path)
    texts = [*("".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(9000)), *ODD_TEXTS,
             "a<|endoftext|>b ΑΣ ΑΣ.", "it's. we're, I'd; 's: a., b.. c ,d  e:\n(f, \"g. h's, \u0301. ", "z. \u0338 a, \u0301"]
    for _ in range(2):  # the second time from memory
        ids, ends = words.encode(pa.array(texts))
        assert [own.tolist() for own in np.split(ids, ends[:-1])] == [library(text) for text in texts]


@pytest.mark.parametrize("count", [0, 1, 5, 1000])
def test_ranks_survive_packing(count):
    rng = np.random.default_rng(count)
    ranks = (2 ** (32 * rng.random(count))).astype(np.uint32)
    ranks[:3] = [0, 255, 256][:count]
    controls, data = token_files.pack(ranks)
    assert len(controls) == -(-count // 4)
    assert (token_files.unpack(np.frombuffer(controls, np.uint8), np.frombuffer(data, np.uint8), count) == ranks).all()


@pytest.mark.parametrize("block", [1, 5000, 1 << 20])
def test_files_give_every_document_back(spark, path, library, scratch, monkeypatch, block):
    monkeypatch.setattr(token_files, "BLOCK_IDS", block)
    docs = odd_documents(spark, repeat=2).repartition(3)
    token_files.write_token_files(docs, path, f"{scratch}/files")
    rows = sorted(token_files.read_token_files(spark, f"{scratch}/files").collect(), key=lambda r: r["start"])
    own = sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0]))
    assert [r["id"] for r in rows] == [i for i, _ in own]
    start = 0
    expected = {i: [*library(text), token_files.END_ID] for i, text in own}
    for row in rows:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert ids == expected[row["id"]] and row["n_tokens"] == len(ids) and row["start"] == start
        start += len(ids)


def test_empty_table(spark, path, scratch):
    token_files.write_token_files(odd_documents(spark).limit(0), path, f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_documents_get_places_and_checksums(spark, library, sf0001):
    start = 0
    rows = {r["doc_id"]: r for r in token_files.document_token_files(spark, sf0001).collect()}
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    assert len(rows) == len(docs)
    for doc, text in docs:
        ids = np.array([*library(text), 2], "<u4")
        assert tuple(rows[doc]) == (doc, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
