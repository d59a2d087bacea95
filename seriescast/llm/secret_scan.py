"""Secrets in text: known formats, and strings that compress badly in a sensitive context."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.llm.tables import read_columns

#: Formats reported wherever they occur, in this order: a value assigned to a sensitive name, a cloud
#: access key, and long hexadecimal strings.
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ["assign", "access", "hex", "novel"]

#: Names near which a string is sensitive, as a text must hold one of them to be looked at closely.
SENSITIVE = ["password", "passwd", "passphrase", "secret", "token", "apikey", "api_key", "api-key", "access_key",
             "private_key", "credential", "authorization", "bearer", "signature", "connectionstring"]
CONTEXT = re.compile("(?ai:" + "|".join(SENSITIVE) + ")")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.~-]{16,}")
#: Characters between a sensitive name and the string, and of surrounding text that primes the compressor.
REACH, AROUND = 48, 400
#: Bytes a candidate adds to the compressed context, for each of its own.
NOVELTY = 0.7

#: Words of code and configuration that no secret is made of; they prime the compressor.
IDENTIFIERS = """
password passwd passphrase secret token api_key apikey access_key private_key public_key credential authorization
bearer signature username user_name login session cookie client_id client_secret refresh_token access_token id_token
connection_string endpoint hostname localhost example.com www http:// https:// region bucket account project service
environment variable config configuration settings default production development staging test_value placeholder
changeme your_api_key_here your_token_here insert_key xxxxxxxxxxxxxxxx 0123456789abcdef ABCDEFGHIJKLMNOPQRSTUVWXYZ
abcdefghijklmnopqrstuvwxyz function return import from class public static final void string integer boolean private
const let var null none true false self this new get set value values name names index length count result response
request headers content_type application/json parameters arguments options callback handler manager controller factory
getElementById addEventListener toString parseInt console.log document.window os.environ process.env System.getProperty
"""


@lru_cache(maxsize=1)
def compressor() -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=words, write_content_size=False, write_checksum=False)


def novelty(text: str, start: int, end: int) -> float:
    """Compressed bytes that a string adds to the text around it, for each of its characters."""
    before, after = text[max(0, start - AROUND):start], text[end:end + AROUND]
    plain = len(compressor().compress((before + after).encode()))
    return (len(compressor().compress((before + after + text[start:end]).encode())) - plain) / (end - start)


def joined(spans: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """Spans in order, with those that overlap made one."""
    out = []
    for start, end, _ in sorted(spans):
        if out and start < out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of all findings, by start and then by the order of the kinds.

    A novel string is a run of 16 or more key characters, among them letters and
    digits, that begins shortly after a sensitive name, overlaps no known format
    and hardly compresses although the identifiers and its surroundings prime
    the compressor.
    """
    found = [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    lower = text.lower()
    if any(name in lower for name in SENSITIVE):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
        known, novel = joined(found), {}
        for name in CONTEXT.finditer(text):
            at, last = name.end(), name.end() + REACH
            # Only the first 16 characters must lie within reach; the string itself goes on to its end.
            while at <= last and (begun := CANDIDATE.search(text, at, last + 16)):
                m = CANDIDATE.match(text, begun.start())
                at, part = m.end(), m.group()
                before = bisect_left(known, (m.end(),)) - 1  # the last known span that begins before the string ends
                if (re.search("[0-9]", part) and re.search("[A-Za-z]", part)
                        and not (before >= 0 and known[before][1] > m.start())
                        # One string after several names begins after the last of them.
                        and not (m.end() in novel and re.search("[0-9]", text[novel[m.end()]:m.start()]))):
                    novel[m.end()] = m.start()
        found += [(a, b, "novel") for b, a in novel.items() if novelty(text, a, b) >= NOVELTY]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


SPANS = "array<struct<start:int,end:int,kind:string>>"


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, secrets`` for every row: an array of ``start, end, kind`` in code points.

    Null and empty texts have none; repeated rows each return a row; other
    columns are ignored.
    """
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"start": a, "end": b, "kind": k} for a, b, k in find_secrets(text.as_py() or "")]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["id", "secrets"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id long, secrets {SPANS}")


def span_list(spans: str | Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of secrets in every document."""
    rows = scan_secrets(read_columns(spark, tables_dir, "documents", "doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != "novel")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return rows.select(F.col("id").alias("doc_id"), *map(count, KINDS[:3]),
                       F.sha2(span_list(known), 256).alias("base_sha256"), span_list("secrets").alias("spans"))
