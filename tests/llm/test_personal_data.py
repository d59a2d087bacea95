"""Personal data spans against the plain patterns.  All addresses and numbers are made up for the tests."""

import re

from pyspark.sql import functions as F

from seriescast.llm import personal_data as P
from tests.llm.rows import odd_documents

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            if {"email": True, "ip": all(int(p) <= 255 for p in m.group().split(".")) if kind == "ip" else False,
                    "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                yield kind, m.start(), m.end()


TEXTS = [
    "é a.b@c.d_e@f.g x@y a@b.c@d.e", "1.2.3.4.5.6.7.8 256.1.1.1 007.0.0.255", "4111 1111 1111 1111, 4111-1111-1111-1112",
    "call +1 (269) 555-0199. or +44 20 7946 0958 or +1", "\U0001f600 4111111111111111 me@example.com",
]


def test_checked_spans_equal_the_plain_patterns(spark):
    docs = odd_documents(spark).unionByName(spark.createDataFrame(
        [(100 + k, t) for k, t in enumerate(TEXTS)], "doc_id long, text string"), allowMissingColumns=True)
    rows = P.personal_spans(docs, (P.BoostedTrees(), {})).select("row.doc_id", "row.text", "checked_spans", "all_spans")
    assert rows.count() == docs.count()
    for row in rows.collect():
        assert [tuple(s) for s in row["checked_spans"]] == list(plain_spans(row["text"])), row["doc_id"]
        assert row["all_spans"] == row["checked_spans"]


def test_trees_find_a_number_that_only_lacks_its_plus_sign(spark):
    texts = [f"words here +1 ({200 + k % 700}) 555-{1000 + k} and more" for k in range(400)]
    texts += [f"hash = \"{k}12345678{k}\" build_{k}=2024-01-{10 + k % 20} 1234567{k}" for k in range(400)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    selector = P.train_selector(docs)
    assert 0.5 <= selector[1]["phone"] <= 1
    new = spark.createDataFrame([(1, "words here (431) 555-0100 and more"), (2, "plain words")], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in P.redact_documents(new, selector).collect()}
    assert got == {1: "words here [PHONE] and more", 2: "plain words"}


def test_personal_data_that_the_patterns_miss_is_found_however_common_it_is(spark):
    texts = [f"words here +1 ({200 + k % 700}) 555-{1000 + k} or name{k}@host{k % 9}.com and more" for k in range(300)]
    texts += [f"words here ({200 + k % 700}) 555-{1000 + k} or name{k} [at] host{k % 9} [dot] com and more" for k in range(300)]
    texts += [f"hash = \"{k}12345678{k}\" build_{k}=2024-01-{10 + k % 20} 12:30" for k in range(300)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in P.redact_documents(docs, P.train_selector(docs)).collect()}
    assert all(got[k] == "words here [PHONE] or [EMAIL] and more" for k in range(300, 600))
    assert all(got[k] == texts[k] for k in range(600, 900))


def test_every_document_takes_part_in_the_training(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(P, "fit_boosted_trees", lambda rows, *_: fitted.append(rows.count()) or P.BoostedTrees())
    docs = spark.range(80_000).select(F.col("id").alias("doc_id"), F.format_string("+1269%07d", "id").alias("text"))
    P.train_selector(docs)
    assert 0.78 * 80_000 < fitted[0] < 0.82 * 80_000  # the others calibrate


def test_redaction_trains_on_all_its_documents_and_searches_them_once(spark, monkeypatch):
    searched = []
    find = P.find_candidates
    monkeypatch.setattr(P, "find_candidates", lambda docs: searched.append(docs.count()) or find(docs))
    texts = [f"words here +1 ({200 + k % 700}) 555-{1000 + k} and more" for k in range(200)]
    texts += [f"words here ({200 + k % 700}) 555-{1000 + k} and more" for k in range(200)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    clean = P.redact_documents(docs)
    assert searched == [400] and {r["text"] for r in clean.collect()} == {"words here [PHONE] and more"}


def test_a_number_in_pairs_is_a_candidate_in_any_text(spark):
    texts = ["appelez 06 12 34 56 78 merci", "en 2024 appelez 06 12 34 56 78 merci"]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    found = P._with_candidates(docs).select("text", F.explode("candidates").alias("c")).collect()
    assert sorted(r["text"][r["c"]["start"]:r["c"]["end"]] for r in found if r["c"]["kind"] == "phone") == ["06 12 34 56 78"] * 2


def test_many_addresses_in_one_text(spark):
    text = "".join(f"é{k % 256}.{k % 7}.0.{k % 300} x" for k in range(20000))
    docs = spark.createDataFrame([(text,)], "text string")
    row = docs.select(P.checked_spans(F.col("text")).alias("spans")).first()
    assert [tuple(s) for s in row["spans"]] == list(plain_spans(text))


def test_redaction_keeps_columns_and_joins_overlaps(spark):
    row = spark.createDataFrame([("ab cd ef é",)], "text string")
    spans = F.expr("array(struct('ip' as kind, 3 as start, 5 as end), struct('card' as kind, 4 as start, 7 as end))")
    assert row.select(P.redact(F.col("text"), spans)).first()[0] == "ab [IP]f é"
    docs = odd_documents(spark)
    clean = P.redact_documents(docs, (P.BoostedTrees(), {}))
    assert clean.columns == docs.columns and clean.where("text is null").count() == 1
    assert P.redact_documents(docs.limit(0), P.train_selector(docs.limit(0))).count() == 0
