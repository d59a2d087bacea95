"""Line-first cleaning: drop failing lines, then documents that lose too much text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.llm.tables import read_columns

SPACES = " \t\n\x0b\f\r"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A document is rejected when its failing lines hold more than this share of its characters.
MAX_LOST = 0.5

#: Phrases of page furniture; a line of up to BOILERPLATE_WORDS words that holds one fails.
BOILERPLATE = ["all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy",
               "use cookies", "enable javascript", "sign up for our newsletter", "click here", "licensed under"]
BOILERPLATE_WORDS = 30


def line_fails(line: Column, words: Column) -> Column:
    """Whether a line of so many words breaks a punctuation, navigation or boilerplate rule.

    Punctuation: runs of ``!`` or ``?`` after a quarter of the words, symbols
    ``#*$%&<>`` outnumbering a quarter of them, or over 20 words without any
    mark.  Navigation: a separator ``|``, ``>`` or a bullet for every fourth
    word, in lines with two of them or more.
    """
    marks = F.regexp_count(line, F.lit(r"[!?]{2,}"))
    symbols = F.regexp_count(line, F.lit(r"[#*$%&<>]"))
    separators = F.regexp_count(line, F.lit("[|»›•·]| > "))
    furniture = line.rlike("(?i)" + "|".join(BOILERPLATE))
    any_mark = line.rlike("[!?#*$%&<>|»›•·]")  # most lines have none and skip the counts
    return ((any_mark & ((4 * marks > words) | (4 * symbols > words) | ((separators >= 2) & (4 * separators > words))))
            | ((words > 20) & ~line.rlike("[^\\p{L}\\p{N}\\p{M}\\s]"))
            | ((words <= BOILERPLATE_WORDS) & furniture))


def clean_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                max_lost: float = MAX_LOST) -> DataFrame:
    """Counts, cleaned text and verdict of every row.

    Returns ``id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    clean_text, lost, base_failed, kept``.  All work stays within the row, so a
    document is never split over tasks and nothing is shuffled.  Null, empty
    and blank texts have no words, lose nothing and fail the base rule.
    Repeated rows each return a row; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumns({
        "words": F.filter(F.split(F.translate("text", SPACES, " " * len(SPACES)), " "), lambda w: w != ""),
        "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]")),
    })
    rows = rows.withColumn("windows", F.transform(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2))))
    # Equal windows stand side by side once sorted; most texts have none and need no sort.
    rows = rows.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda window, i: F.struct(window.alias("window"), i.alias("at"))))))
    again = lambda window, other: F.coalesce(window["window"] == F.get("ordered", other)["window"], F.lit(False))
    repeated = F.filter("ordered", lambda window, i: again(window, i + 1) | ((i > 0) & again(
        window, F.greatest(i - 1, F.lit(0)))))
    covered = F.array_distinct(F.flatten(F.transform(
        repeated, lambda window: F.array(window["at"], window["at"] + 1, window["at"] + 2))))
    counted = F.transform("lines", lambda line: F.struct(
        line.alias("line"), F.regexp_count(line, F.lit(r"[^ \t\n\x0B\f\r]+")).alias("words")))
    rows = rows.select(
        "id", "lines", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.size(F.when(F.col("ordered").isNotNull(), covered)), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.filter(counted, lambda line: ~line_fails(line["line"], line["words"]))["line"].alias("good_lines"))
    size = lambda lines: F.length(F.array_join(lines, "\n"))
    rows = rows.withColumns({
        "clean_text": F.array_join("good_lines", "\n"),
        "lost": F.coalesce(1 - size("good_lines") / F.nullif(size("lines"), F.lit(0)), F.lit(0.0)),
        "base_failed": (F.col("n_words") < MIN_WORDS) | (
            100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
    })
    rows = rows.withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= max_lost)).drop("lines", "good_lines")
    # Spark pushes no filter below a generator.  Pushed down, one on ``kept`` would sort the windows again for every word.
    return rows.select(F.inline(F.array(F.struct(*rows.columns))))


def document_line_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    rows = clean_lines(read_columns(spark, tables_dir, "documents", "doc_id", "text"))
    return rows.withColumnRenamed("id", "doc_id").drop("clean_text")
