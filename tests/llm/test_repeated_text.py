"""Repeated strings against a count of every string of the length."""

import random
from collections import Counter

from seriescast.llm import repeated_text as R
from tests.llm.rows import odd_documents


def by_counting(texts):
    """(kept bytes, removed runs) of each text."""
    seen = Counter(t[k:k + R.LENGTH] for t in texts for k in range(len(t) - R.LENGTH + 1))
    for text in texts:
        gone = bytearray(len(text))
        for k in range(len(text) - R.LENGTH + 1):
            if seen[text[k:k + R.LENGTH]] > 1:
                gone[k:k + R.LENGTH] = b"\1" * R.LENGTH
        yield bytes(c for c, g in zip(text, gone, strict=True) if not g), len([g for g in bytes(gone).split(b"\0") if g])


def check(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r["id"]: (bytes(r["kept"]), r["n_spans"]) for r in R.remove_repeats(docs).collect()}
    for k, want in enumerate(by_counting([(t or "").encode() for t in texts])):
        assert got[k] == want, (k, len(texts[k] or ""))


def test_merged_runs_are_sorted_and_share_what_they_say():
    rng = random.Random(2)
    for size in (1, 2, 3, 7):
        runs, texts = [], []
        for _ in range(size):
            run = sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(rng.randint(0, 12)))
            runs.append([(R.common_prefix(run[k - 1], t) if k else 0, t, len(texts) + k) for k, t in enumerate(run)])
            texts += run
        merged = list(R.merge_runs(runs))
        assert [texts[row] for _, row in merged] == sorted(texts)
        assert all(same == R.common_prefix(texts[a], texts[b])
                   for (_, a), (same, b) in zip(merged, merged[1:], strict=False))


def test_shared_passages_and_near_copies(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 8))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passages = [text(n) for n in (20, 36, 40, 44, 60, 150)]
    texts = [None, "", "short", "z" * 199, "y" * 201, "x" * 900, "ab" * 400, text(30)]
    for _ in range(60):
        texts.append(" ".join([text(rng.randint(0, 60)), *rng.choices(passages, k=rng.randint(0, 3)), text(rng.randint(0, 60))]))
    for base in texts[-6:]:
        for _ in range(5):
            near = base.split(" ")
            for _ in range(3):
                near[rng.randrange(len(near))] = "changed"
            texts.append(" ".join(near))
    check(spark, texts + texts[20:24])


def test_a_passage_with_many_surroundings_is_not_merged_in_one_task(spark, monkeypatch):
    rng = random.Random(8)
    text = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passages = [text(150), text(260), text(700)]
    texts = [text(rng.randint(0, 150)) + passage + rng.choice(["", " and", text(60)]) + text(rng.randint(0, 90))
             for passage in passages for _ in range(40)]
    for most in (0, 10, 1000):  # all anchors, those of the passages, and none count as large
        monkeypatch.setattr(R, "MERGED_ROWS", most)
        check(spark, texts)


def test_an_anchor_at_the_edge_of_a_task_is_compared():
    row = lambda gram, text, key: [gram, text, key, 0, 0, 0, 1]
    rows = [row(1, 1, 1), row(2, 1, 2), row(3, 1, 3), row(3, 2, 4), row(4, 1, 5), row(5, 1, 6)]
    columns = [R.pa.array(c, R.pa.int64()) for c in zip(*rows, strict=True)]
    batch = R.pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in R.ANCHORS.split(", ")])
    out, = R.sort_out(iter([batch]))
    assert sorted(out["key"].to_pylist()) == [1, 3, 4, 6] and set(out["open"].to_pylist()) == {1}


def test_long_texts_are_cut_into_chunks(spark, monkeypatch):
    rng = random.Random(6)
    text = "".join(rng.choices("abcdefgh ", k=9000))
    monkeypatch.setattr(R, "CHUNK_BITS", 11)
    R._powers.cache_clear()
    pieces = [b for b in R.anchor_rows(iter([R.pa.RecordBatch.from_arrays(
        [R.pa.array([1]), R.pa.array([text.encode()])], ["key", "text"])]))]
    R._powers.cache_clear()
    starts = sorted(k for b in pieces for f, l in zip(b["first"].to_pylist(), b["last"].to_pylist(), strict=True)
                    for k in range(f, l + 1))
    assert starts == list(range(len(text) - R.LENGTH + 1))


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = R.remove_repeats(docs).collect()
    assert len(rows) == docs.count()
    assert {r["id"]: len(r["kept"]) for r in rows}[8] == 0  # 50,000 times the same letter
    assert R.remove_repeats(docs.limit(0)).count() == 0


def test_equal_rows_with_one_id_find_each_range_once(spark):
    rng = random.Random(9)
    text = "".join(rng.choices("abcdefgh ", k=3000))
    rows = [(7, text)] * 60 + [(8, text[:1500] + "!" + text[1500:]), (9, "alone " * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = [(r["id"], bytes(r["kept"]), r["n_spans"]) for r in R.remove_repeats(docs).collect()]
    want = by_counting([t.encode() for _, t in rows])
    assert sorted(got) == sorted((k, *row) for (k, _), row in zip(rows, want, strict=True))
