"""Byte-level BPE against the tiktoken library."""

import os
import random
import sys
from itertools import accumulate

import pytest
import regex
import tiktoken

from seriescast.llm import byte_bpe
from tests.llm.rows import ODD_TEXTS, odd_documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def words():
    return byte_bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))


@pytest.fixture(scope="module")
def library(words):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=words.ranks, special_tokens={})


def random_texts(count):
    rng = random.Random(11)
    signs = "ab  \n\t''stmdrevl19½Éß中文  ́😀.,!?-_\x85\x1c​"
    return ["".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(count)]


def test_pieces_equal_the_split_pattern():
    texts = [*random_texts(4000), *(t or "" for t in ODD_TEXTS), "", "last "]
    joined, begin, end, counts = byte_bpe.cut_pieces(texts)
    pieces = [joined[a:b] for a, b in zip(begin, end, strict=True)]
    assert pieces == [m.group() for text in texts for m in regex.finditer(PATTERN, text)]
    assert counts.tolist() == [len(regex.findall(PATTERN, text)) for text in texts]


def test_ids_equal_the_library_for_every_code_point(words, library):
    text = " a".join(chr(c) for c in range(1, sys.maxunicode, 7) if not 0xD800 <= c < 0xE000)
    for part in [text[k:k + 5000] for k in range(0, len(text), 5000)]:
        assert words.encode([part])[0].tolist() == library.encode_ordinary(part)


def test_ids_equal_the_library_and_decode_to_the_text(words, library):
    texts = [*random_texts(2000), *(t or "" for t in ODD_TEXTS)]
    for text, ids in zip(texts, words.encode(texts), strict=True):
        assert ids.tolist() == library.encode_ordinary(text)
        assert words.decode(ids.tolist()) == text.encode()


def test_every_row_is_encoded_with_offsets(spark, library):
    docs = odd_documents(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    encoded = byte_bpe.encode_texts(docs, path)
    rows = byte_bpe.decode_texts(encoded, path).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert len(rows) == docs.count()
    for row in rows:
        text = texts[row["id"]]
        assert row["ids"] == library.encode_ordinary(text) and bytes(row["decoded"]) == text.encode()
    for row in encoded.collect():
        assert row["ends"] == list(accumulate(map(len, library.decode_tokens_bytes(row["ids"]))))
    assert byte_bpe.encode_texts(docs.limit(0), path).count() == 0


def test_digests_need_one_python_worker_for_a_task(spark):
    docs = odd_documents(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    plan = byte_bpe.token_digests(docs, path)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1
    apart = byte_bpe.decode_texts(byte_bpe.encode_texts(docs, path), path).select("id", "ids", "decoded").collect()
    together = byte_bpe.encode_and_decode(docs, path).select("id", "ids", "decoded").collect()
    assert sorted(together, key=str) == sorted(apart, key=str)


def test_each_distinct_piece_is_merged_once(words, monkeypatch):
    merged = []
    merge = byte_bpe.Vocabulary.merge_short
    monkeypatch.setattr(byte_bpe.Vocabulary, "merge_short", lambda self, pieces: merged.extend(pieces) or merge(self, pieces))
    words.clear()
    first, again = words.encode([" qwrtzp zzxq" * 500, "zzxq" + " qwrtzp" * 500])
    assert sorted(merged) == [b"\n", b" qwrtzp", b" zzxq", b"zzxq"]  # the line feed stands between the texts
    assert words.decode(first.tolist()) == b" qwrtzp zzxq" * 500 and words.decode(again.tolist()) == b"zzxq" + b" qwrtzp" * 500


def test_pieces_merged_together_equal_those_merged_alone(words):
    rng = random.Random(5)
    pieces = ["".join(rng.choices("etaoin shr19.é中😀", k=rng.randint(1, 16))).encode() for _ in range(3000)]
    together = [list(memoryview(ids).cast("i")) for ids in words.merge_short(pieces)]
    assert together == [list(words.merge(piece)) for piece in pieces]


def test_remembered_pieces_stay_few(words):
    words.clear()
    for first in (0, 210_000):
        words.merge_all([b"%06d" % n for n in range(first, first + 210_000)])
    assert len(words) <= 210_000
    words.clear()
