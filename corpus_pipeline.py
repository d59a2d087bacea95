"""Turn raw documents into training tokens, stage by stage.

Documents of low quality go first, then all but one of each group of near
copies.  Personal data is replaced, the sources are interleaved to their target
weights, and the texts are encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from seriescast.llm.byte_bpe import RANK_FILE, token_digests
from seriescast.llm.line_crf import drop_low_quality, train_quality
from seriescast.llm.mixing import in_mixed_order
from seriescast.llm.personal_data import redact_documents
from seriescast.llm.simhash import keep_one_of_each
from seriescast.llm.tables import read_columns, written
from seriescast.session import configure, ship_package


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the line field, fitted on the labelled ones, rejects."""
    return drop_low_quality(docs, train_quality(docs, read_columns(spark, tables_dir, "labels", "doc_id", "quality")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind; all documents train what selects it."""
    return redact_documents(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Order the documents so that every source keeps to its target weight."""
    return in_mixed_order(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document and its position in the mix, with digests that prove the round trip."""
    return token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), keep_ids=True, keep=("position",))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("SimHash near-dedup", drop_near_copies),
    ("personal data", redact_personal_data),
    ("source mixing", mix_to_weights),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again by the next stage."""
    ship_package(configure(spark))
    docs = read_columns(spark, tables_dir, "documents", "*")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
