"""Rows that the tests of this folder share.  All texts are made up for the tests."""

#: Null, empty, blank, very long, repeated, non-ASCII and symbol-only texts.
ODD_TEXTS = [
    None, "", " \t\n", "one", "two words", "Same line here\nSame line here\n\nother",
    "Ünïcödé tëxt — 中文 \U0001f600   end", "word " * 20000, "x" * 50000, "9" * 30000,
    "### !!! $$$", "Same line here\nSame line here\n\nother", "tab\tand\x0bvertical\x0cfeed\r\nline", "a.b@" * 2000,
]


def odd_documents(spark, repeat=1):
    """Odd texts with a repeated row, a null id and columns whose names clash with results."""
    rows = [(i, t, None if i % 3 else "s", float(i), "x") for i, t in enumerate(ODD_TEXTS)] * repeat
    rows += [rows[5], (None, "no id", "s", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double, id string")
