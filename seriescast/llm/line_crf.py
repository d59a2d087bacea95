"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log1p, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.llm.tables import read_columns

#: Labelled documents, lines of them in all, and bytes of each that the field is fitted on at most.
SAMPLE_DOCS = 4000
SAMPLE_LINES = 60_000
SAMPLE_BYTES = 50_000
THRESHOLD = 0.3
OWN_FEATURES = 10
#: Bytes of text that are scored at once; the features of their lines take many times as much memory.
PART_BYTES = 1 << 21
EMPTY = (0.0,) * OWN_FEATURES

#: Kinds of characters whose share of a line is a feature; other bytes count as letters.
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-", b"!?", b"|<>/\\=_~", b"#*$%&@^+`{}[]")


def line_features(line: bytes, words: list[bytes]) -> tuple[float, ...]:
    """Square roots of the shares of character kinds, repetition of words and length of one line."""
    size, count = len(line), len(words)
    shares = [sqrt((size - len(line.translate(None, kind))) / size) for kind in KINDS]
    again = (count - len(set(words))) / (count + 5)
    stay = sum(map(bytes.__eq__, words, words[1:])) / (count + 5)
    return *shares, again, stay, log1p(count) / 5, 1.0


def chain_features(texts: Iterable[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines with a word: features joined with both neighbours', lengths, and how many each text has."""
    own, sizes, counts = [EMPTY], [], []
    for text in texts:
        before = len(sizes)
        for line in (text or b"").split(b"\n"):
            if words := line.split():
                own.append(line_features(line, words))
                sizes.append(len(line))
        counts.append(len(sizes) - before)
        own.append(EMPTY)  # so that no line has a neighbour in another text
    own = np.array(own)
    counts = np.array(counts, np.intp)
    at = np.arange(len(sizes)) + np.repeat(np.arange(1, len(counts) + 1), counts)
    return np.hstack([own[at], own[at - 1], own[at + 1]]), np.array(sizes, float), counts


def in_parts(texts: Iterable[bytes | None], size: int = PART_BYTES) -> Iterator[list[bytes | None]]:
    """The texts in lists that end as soon as they hold ``size`` bytes; a longer text is not cut."""
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text or b"")
        if held >= size:
            yield part
            part, held = [], 0
    if part:
        yield part


def marginals(scores: np.ndarray, counts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``scores`` holds each line's score for "good" over "bad", chain after
    chain; ``counts`` the chains' lengths; ``moves`` the 2 x 2 transition
    scores.  Returns every line's probability of being good and the expected
    number of each transition.
    """
    odds, moves = np.exp(np.clip(scores, -30, 30)), np.exp(moves)
    order = np.argsort(-counts, kind="stable")
    start, counts = (np.cumsum(counts) - counts)[order], counts[order]
    alive = np.searchsorted(-counts, -np.arange(counts.max(initial=0)), side="left")
    good, pairs = odds / (1 + odds), np.zeros((2, 2))
    for t, n in enumerate(alive[1:], 1):
        at = start[:n] + t
        p = good[at - 1]
        up = odds[at] * (p * moves[1, 1] + (1 - p) * moves[0, 1])
        good[at] = up / (up + p * moves[1, 0] + (1 - p) * moves[0, 0])
    ahead = np.full(len(scores), 0.5)  # share of "good" in what the later lines say
    for t in range(len(alive) - 1, 0, -1):
        at = start[:alive[t]] + t
        later = np.stack([1 - ahead[at], odds[at] * ahead[at]])
        now = np.stack([1 - good[at - 1], good[at - 1]])
        both = now[:, None] * moves[:, :, None] * later[None]
        pairs += (both / both.sum(axis=(0, 1))).sum(axis=2)
        back = moves @ later
        ahead[at - 1] = back[1] / back.sum(axis=0)
    return good * ahead / (good * ahead + (1 - good) * (1 - ahead)), pairs


@dataclass
class LineField:
    """Weights of the field and of the link from line marginals to document quality."""

    weights: np.ndarray
    moves: np.ndarray
    scale: float = 0.0
    shift: float = 0.0

    def good_shares(self, texts: Iterable[bytes | None]) -> np.ndarray:
        """Length-weighted mean probability that a text's lines are good; 0 without words."""
        features, sizes, counts = chain_features(texts)
        good, _ = marginals(features @ self.weights, counts, self.moves)
        text = np.repeat(np.arange(len(counts)), counts)
        total = np.bincount(text, sizes, len(counts))
        return np.bincount(text, good * sizes, len(counts)) / np.maximum(total, 1)

    def scores(self, texts: Iterable[bytes | None]) -> np.ndarray:
        """Probability that each document is good."""
        shares = np.concatenate([np.empty(0), *map(self.good_shares, in_parts(texts))])
        return _sigmoid(self.scale * shares + self.shift)


def fit_line_field(texts: list[bytes | None], labels: list[int], rounds: int = 200) -> LineField:
    """Fit the field by gradient ascent on its regularised log-likelihood.

    A document's label stands for each of its lines; the field then learns
    which lines carry it.  Without documents of both labels every text gets
    the one label seen, or 0.5 if there is none.
    """
    field = LineField(np.zeros(3 * OWN_FEATURES), np.zeros((2, 2)))
    if len(set(labels)) < 2:
        field.shift = 30.0 * (2 * labels[0] - 1) if labels else 0.0
        return field
    x, _, counts = chain_features(texts)
    truth = np.repeat(np.array(labels, float), counts)
    moved = np.maximum(counts - 1, 0)
    seen = np.diag([moved[np.equal(labels, 0)].sum(), moved[np.equal(labels, 1)].sum()])
    theta = np.zeros(x.shape[1] + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        good, pairs = marginals(x @ theta[:-4], counts, theta[-4:].reshape(2, 2))
        slope = np.append((truth - good) @ x, seen - pairs) / len(x) - 1e-4 * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta = theta + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    # Lines of one training document share its label, so the learnt tie between neighbours is
    # stronger than in mixed documents; half of it keeps single bad passages visible.
    field = LineField(theta[:-4], theta[-4:].reshape(2, 2) / 2)
    field.scale, field.shift = _logistic(field.good_shares(texts), np.array(labels, float))
    return field


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly regularised logistic regression (Newton steps)."""
    design, beta = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = _sigmoid(design @ beta)
        curve = design.T @ (design * (p * (1 - p))[:, None]) + 0.01 * np.eye(2)
        beta = beta + np.linalg.solve(curve, design.T @ (y - p) - 0.01 * beta)
    return float(beta[0]), float(beta[1])


def train_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS,
                  sample_lines: int = SAMPLE_LINES) -> LineField:
    """Fit on at most ``sample_docs`` labelled documents with ``sample_lines`` lines in all.

    ``labels`` holds ``doc_id, quality``.  Rows whose crc32 of the id (as text)
    is divisible by 5 are held out, and so are unlabelled rows.  Which rows are
    taken depends on a hash of the id alone, half of them of either label.
    """
    label = F.col("quality").cast("int")
    known = labels.where(label.isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", label.alias("quality"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = [known.where(F.col("quality") == q).distinct().orderBy(*order).limit(sample_docs // 2) for q in (0, 1)]
    sample = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(
        F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
    # One long text would take the place of many others; they are scored like all texts, but not fitted on.
    rows = sample.where(F.coalesce(F.length("text"), F.lit(0)) <= SAMPLE_BYTES).orderBy(*order).collect()
    total = np.cumsum([(r["text"] or b"").count(b"\n") + 1 for r in rows])
    rows = [r for r, n in zip(rows, total, strict=True) if n <= sample_lines]
    return fit_line_field([r["text"] for r in rows], [r["quality"] for r in rows])


def held_out(doc_id) -> F.Column:
    """Whether a document is kept from training, by its id alone."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_quality(docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score`` for every row; null, empty and blank texts score as texts without a good line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = field.scores(text.as_py() for text in batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, score double")


def drop_low_quality(docs: DataFrame, field: LineField, text_col: str = "text",
                     threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores ``threshold`` or more, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = field.scores((text.as_py() or "").encode() for text in batch.column(text_col))
            yield batch.filter(pa.array(scores >= threshold))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document, learnt from the labelled ones."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    field = train_quality(docs, read_columns(spark, tables_dir, "labels", "doc_id", "quality"))
    scored = score_quality(docs, field)
    return scored.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
