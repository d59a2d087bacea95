"""Final columns of the jobs on whole tables with odd rows, against plain versions."""

import hashlib
import os
import zlib
from collections import Counter

import pytest
import tiktoken

import corpus_pipeline
from seriescast.llm import byte_bpe, line_crf, mixing, personal_data, repeated_text, secret_scan, simhash, urls
from seriescast.llm.tables import read_columns
from tests.llm.test_byte_bpe import PATTERN
from tests.llm.test_personal_data import plain_spans
from tests.llm.test_repeated_text import by_counting
from tests.llm.test_secret_scan import plain_secrets
from tests.llm.test_simhash import classes, plain_fingerprint


def sha256(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def listed(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


@pytest.fixture(scope="module")
def docs(spark, odd):
    return [(r["doc_id"], r["text"] or "") for r in read_columns(spark, odd, "documents", "doc_id", "text").collect()]


def check(result, want, *columns):
    """The named columns hold the wanted rows, each as often as wanted."""
    assert Counter(tuple(r) for r in result.select(*columns).collect()) == Counter(want)


def test_personal_data(spark, odd, docs):
    result = personal_data.document_personal_data(spark, odd).cache()
    want = []
    for k, text in docs:
        spans = list(plain_spans(text))
        counts = Counter(kind for kind, _, _ in spans)
        want.append((k, *(counts[kind] for kind in ("email", "ip", "card", "phone")), sha256(listed(spans))))
    check(result, want, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256")
    texts = Counter(docs)
    for row in result.collect():  # found spans include the checked ones
        found = set(row["spans"].split(","))
        assert any(k == row["doc_id"] and {listed([s]) for s in plain_spans(text)} <= found for k, text in texts)


def test_secrets(spark, odd, docs):
    want = []
    for k, text in docs:
        spans = [(kind, start, end) for start, end, kind in plain_secrets(text)]
        counts = Counter(kind for kind, _, _ in spans)
        want.append((k, counts["assign"], counts["access"], counts["hex"], sha256(listed(spans))))
    check(secret_scan.document_secrets(spark, odd), want, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256")


def test_simhash(spark, odd, docs):
    prints = [(k, plain_fingerprint(text)) for k, text in docs]
    near = classes({p for _, p in prints}, 3)
    first = {}
    for k, p in prints:
        if k is not None:
            first[p] = min(k, first.get(p, k))
    want = [(k, f"{p:016x}", min((first[q] for q in near[p] if q in first), default=None)) for k, p in prints]
    check(simhash.document_simhash(spark, odd), want, "doc_id", "fingerprint", "component_id")


def test_tokens(spark, odd, docs):
    words = byte_bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=words.ranks, special_tokens={})
    want = []
    for k, text in docs:
        ids = library.encode_ordinary(text)
        want.append((k, len(ids), sha256(" ".join(map(str, ids))), sha256(text)))
    check(byte_bpe.document_tokens(spark, odd), want, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def test_repeated_text(spark, odd, docs):
    texts = [text.encode() for _, text in docs]
    want = [(k, len(text), len(text) - len(kept), runs, sha256(kept))
            for (k, _), text, (kept, runs) in zip(docs, texts, by_counting(texts), strict=True)]
    check(repeated_text.document_repeats(spark, odd), want, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def test_quality(spark, odd, docs):
    rows = line_crf.document_quality(spark, odd).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(k for k, _ in docs)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3) for r in rows)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows if r["doc_id"] is not None)


def test_mix_and_urls(spark, odd, docs):
    rows = mixing.document_mix(spark, odd).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(k for k, _ in docs)
    assert len({r["position"] for r in rows}) == len(rows)
    assert all(r["release"] <= r["slot"] < r["deadline"] for r in rows)
    pages = read_columns(spark, odd, "pages", "page_id").collect()
    verdicts = urls.page_url_verdicts(spark, odd).collect()
    assert Counter(r["page_id"] for r in verdicts) == Counter(r["page_id"] for r in pages)
    assert all(r["verdict"] == dict(urls.RULES).get(r["rule"], r["verdict"]) for r in verdicts)


def test_pipeline_on_odd_rows_and_on_an_empty_table(spark, odd, docs, scratch):
    rows = corpus_pipeline.run(spark, odd).collect()
    assert rows and {r["doc_id"] for r in rows} <= {k for k, _ in docs}
    assert len({r["position"] for r in rows}) == len(rows)
    assert all(r["n_tokens"] >= 0 and len(r["decoded_sha256"]) == 64 for r in rows)
    for table in ("documents", "labels"):
        read_columns(spark, odd, table, "*").limit(0).write.parquet(f"{scratch}/{table}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
