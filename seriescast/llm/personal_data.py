"""Personal data: checked patterns, and candidate spans that boosted trees select."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.llm.boosted import BoostedTrees, fit_boosted_trees
from seriescast.llm.tables import read_columns, written

KINDS = ["email", "ip", "card", "phone"]

#: What each kind looks like.  Possessive quantifiers and look-behinds only keep long runs from being
#: tried again at every character; they match the same spans as the plain greedy patterns.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Generators of further candidates: numbers in groups, long plain numbers, and addresses spelled out.
#: They overlap on purpose; the trees decide.
GENERATORS = {
    "phone": r"(?<![0-9A-Za-z.+])\(?[0-9](?:[ ().-]{0,2}[0-9]){8,14}+(?![0-9A-Za-z])",
    "card": r"(?<![0-9A-Za-z.])[0-9]{4}(?:[ .-]?[0-9]{3,6}){3,4}+(?![0-9A-Za-z])",
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:@|[\[(]at[\])]) ?"
             r"[A-Za-z0-9-]{1,63}+(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{2,63}+){1,4}+",
}
FEATURES = ["generator", "length", "digits", "groups", "longest_group", "brackets", "dashes", "dots", "spaces",
            "letters", "quoted", "assigned", "word_before", "word_after", "hint"]
HINTS = "(?i)phone|call|tel|fax|mobile|mail|contact|card|visa|pay"
CONTEXT = 24
#: Ways in which people write what the checked patterns then miss: replacements made one after the other.
DISGUISES = {
    "phone": [[(r"^\+", "")], [(r"^\+[0-9]{1,3}[ .-]*(?=[ (.-])[ .-]*", "")]],
    "email": [[("@", " [at] ")], [(r"\.(?=[^@]*$)", " [dot] "), ("@", " [at] ")]],
    "card": [[("[ -]", ""), ("([0-9]{4})(?=[0-9])", "$1.")]],
}
#: Numbers that are no personal data: dates, times in seconds, versions, fractions and prices after an @ ...
KNOWN_FORMATS = (r"^\(?(?:[0-9]{4}[-./ ][0-9]{1,2}[-./ ][0-9]{1,2}(?![0-9])|[0-9]{1,2}[-./][0-9]{1,2}[-./][0-9]{4}(?![0-9])"
                 r"|1[0-9]{9}(?:[0-9]{3})?$|[0-9]{1,3}(?:\.[0-9]{1,3}){3,}$|[0-9]\.[0-9]{8,}$)|@ ?[0-9. ]+$")
#: ... and what comes before an identifier.
BEFORE_IDENTIFIER = r"(?i)(?:[=#/_][\"' ]{0,2}|[\"']|\b(?:id|isbn|issn|doi|hash|build|version|rev|order|invoice|ref|serial|sku)[ .:#]{1,3})$"
#: Share of the selected held-out candidates that must be right.
PRECISION = 0.98
#: A probability that no candidate has.
NEVER = 2.0


def find_spans(text: Column, pattern: str) -> Column:
    """Matches of a pattern as ``start, end, text``, in code points with the end exclusive.

    Appending to an array copies it, so the pieces between matches are folded in
    runs of about the square root of their number, from the length of what is before.
    """
    empty = "cast(array() as array<struct<start:int,end:int,text:string>>)"
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match")),
                      lambda piece: piece["match"].isNotNull())
    length = lambda piece: F.length(piece["gap"]) + F.length(piece["match"])

    def runs(pieces: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(pieces))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(pieces), width), lambda first: F.slice(pieces, first, width))

    def starts(runs: Column) -> Column:
        return F.aggregate(runs, F.array(F.lit(0)), lambda done, run: F.concat(done, F.array(
            F.element_at(done, -1) + F.aggregate(run, F.lit(0), lambda sum, piece: sum + length(piece)))))

    def spans(run: Column, start: Column) -> Column:
        return F.aggregate(run, F.struct(start.alias("at"), F.expr(empty).alias("spans")), lambda done, piece: F.struct(
            (done["at"] + length(piece)).alias("at"), F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.length(piece["gap"])).alias("start"), (done["at"] + length(piece)).alias("end"),
                piece["match"].alias("text")))).alias("spans")))["spans"]

    bound = lambda value, use: F.element_at(F.transform(F.array(value), use), 1)  # evaluates the value once
    all_spans = bound(pieces, lambda pieces: bound(runs(pieces), lambda runs: F.flatten(F.transform(
        F.arrays_zip(runs.alias("run"), F.slice(starts(runs), 1, F.size(runs)).alias("start")),
        lambda part: spans(part["run"], part["start"])))))
    return F.when(text.rlike(pattern), all_spans).otherwise(F.expr(empty))


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    total = F.aggregate(F.split(F.reverse(digits), ""), F.struct(F.lit(0).alias("at"), F.lit(0).alias("sum")),
                        lambda done, digit: F.struct((done["at"] + 1).alias("at"), (done["sum"] + F.when(
                            done["at"] % 2 == 0, F.coalesce(F.try_to_number(digit, F.lit("9")).cast("int"), F.lit(0)))
                            .otherwise(F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))),
                                                    F.coalesce(F.try_to_number(digit, F.lit("9")).cast("int"), F.lit(0))
                                                    + 1))).alias("sum")))["sum"]
    return total % 10 == 0


def is_valid(kind: str, text: Column) -> Column:
    """The check a match must pass; failing matches are dropped, not tried again in part."""
    if kind == "ip":
        return F.forall(F.split(text, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(
            "^(?:|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    size = F.length(digits_of(text))
    if kind == "card":
        return size.between(16, 19) & passes_luhn(digits_of(text))
    return size.between(8, 15) if kind == "phone" else F.lit(True)


def checked_spans(text: Column) -> Column:
    """All spans of the checked patterns, by kind and start."""

    def of(kind: str) -> Column:
        valid = F.filter(find_spans(text, PATTERNS[kind]), lambda span: is_valid(kind, span["text"]))
        return F.transform(valid, lambda span: F.struct(
            F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end")))

    return F.concat(*map(of, KINDS))


def candidates(text: Column) -> Column:
    """Candidate spans of every generator with features of their format and context."""

    def describe(span: Column, kind: str, number: int) -> Column:
        found = span["text"]
        before = F.substring(text, F.greatest(span["start"] - CONTEXT + 1, F.lit(1)),
                             F.least(span["start"], F.lit(CONTEXT)))
        after = F.substring(text, span["end"] + 1, F.lit(CONTEXT))
        count = lambda pattern: F.regexp_count(found, F.lit(pattern)).cast("double")
        values = {
            "generator": F.lit(float(number)), "length": F.length(found), "digits": F.length(digits_of(found)),
            "groups": count("[0-9]+"),
            "longest_group": F.array_max(F.transform(F.split(found, "[^0-9]+"), lambda g: F.length(g))),
            "brackets": count("[()\\[\\]]"), "dashes": count("-"), "dots": count("\\."), "spaces": count(" "),
            "letters": count("[A-Za-z]"), "quoted": before.rlike("[\"'`]$").cast("int"),
            "assigned": before.rlike("[=:#/_] ?[\"']?$").cast("int"),
            "word_before": before.rlike("\\p{L}{2,}[.,;]? (?:\\+[0-9]{0,3} ?)?$").cast("int"),
            "word_after": after.rlike("^[.,;]? ?\\p{L}{2,}").cast("int"), "hint": before.rlike(HINTS).cast("int"),
        }
        return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                        *(values[name].cast("double").alias(name) for name in FEATURES))

    def of(number: int, kind: str) -> Column:
        return F.transform(find_spans(text, GENERATORS[kind]), lambda span: describe(span, kind, number))

    return F.concat(*(of(number, kind) for number, kind in enumerate(GENERATORS)))


def overlaps(span: Column, spans: str) -> Column:
    return F.exists(spans, lambda other: (span["start"] < other["end"]) & (other["start"] < span["end"]))


def _with_candidates(docs: DataFrame) -> DataFrame:
    return docs.withColumns({"checked": checked_spans(F.col("text")), "candidates": candidates(F.col("text"))})


def _with_text(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.withColumn("text", F.coalesce(F.col("row").getField(text_col).cast("string"), F.lit("")))


def find_candidates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row, checked, candidates, text`` for every row, where ``row`` holds all columns of ``docs``.

    The result is written, so that the patterns run once over every text for both
    the training and the selection.
    """
    rows = _with_candidates(_with_text(docs.select(F.struct("*").alias("row")), text_col))
    return _with_text(written(rows.drop("text"), "found"), text_col)


def _disguised(docs: DataFrame) -> DataFrame:
    """``key, c`` with the candidates in checked spans that are rewritten by DISGUISES, in their own context."""

    def rewritten(kind: str, steps: list[tuple[str, str]]) -> Column:
        def rewrite(span: Column) -> Column:
            found = F.substring("text", span["start"] + 1, span["end"] - span["start"])
            for pattern, new in steps:
                found = F.regexp_replace(found, pattern, new)
            before = F.greatest(span["start"] - CONTEXT, F.lit(0))
            return F.struct(F.substring("text", before + 1, span["start"] - before).alias("before"), found.alias("found"),
                            F.substring("text", span["end"] + 1, F.lit(CONTEXT)).alias("after"))

        return F.transform(of_kind("checked", kind), rewrite)

    new = F.concat(*(rewritten(kind, steps) for kind, ways in DISGUISES.items() for steps in ways))
    rows = docs.select("key", F.explode(new).alias("new")).select("key", "new.*")
    rows = rows.select("key", F.length("before").alias("start"), F.length(F.concat("before", "found")).alias("end"),
                       F.concat("before", "found", "after").alias("text"))
    return rows.select("key", "start", "end", F.explode(candidates(F.col("text"))).alias("c")).where(
        "c.start < end and start < c.end").select("key", "c")


def is_known_number(text: Column, span: Column) -> Column:
    """Whether a candidate has the format of a date, version or the like, or stands where identifiers do."""
    before = F.substring(text, F.greatest(span["start"] - CONTEXT + 1, F.lit(1)), F.least(span["start"], F.lit(CONTEXT)))
    found = F.substring(text, span["start"] + 1, span["end"] - span["start"])
    return found.rlike(KNOWN_FORMATS) | ((span["kind"] != "email") & before.rlike(BEFORE_IDENTIFIER) & ~before.rlike(HINTS))


def train_selector(docs: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text") -> tuple[BoostedTrees, dict[str, float]]:
    """``fit_selector`` on all of ``docs``."""
    return fit_selector(find_candidates(docs.select(id_col, text_col), text_col), id_col)


def fit_selector(found: DataFrame, id_col: str = "doc_id") -> tuple[BoostedTrees, dict[str, float]]:
    """Boosted trees for candidates, and the probability from which to select those of each kind.

    ``found`` comes from ``find_candidates``.  There are no labelled spans.
    Examples of personal data are checked spans
    rewritten so that the checked patterns miss them, such as a phone number
    without its plus sign; the others are numbers of known formats.  Any other
    candidate may be personal data or not, so it is no example of either.
    Every document takes part: four in five fit the trees, and the fifth calibrates
    a threshold for each kind on examples the trees haven't seen: the lowest at which
    PRECISION of the selected candidates are right, none if there is no such.
    """
    key = F.pmod(F.xxhash64(F.col("row").getField(id_col).cast("string"), F.lit(11)), F.lit(1_000_000))
    found = found.where((F.size("checked") > 0) | (F.size("candidates") > 0)).withColumn("key", key)
    known = F.filter("candidates", lambda c: ~overlaps(c, "checked") & is_known_number(F.col("text"), c))
    rows = _disguised(found).select("key", "c.*", F.lit(1).alias("label")).unionByName(
        found.select("key", F.explode(known).alias("c")).select("key", "c.*", F.lit(0).alias("label")))
    rows = written(rows, "candidates")
    trees = fit_boosted_trees(rows.where("key % 5 <> 0"), FEATURES, "label")
    step = F.floor(100 * trees.probability(F.col)).alias("step")
    steps = rows.where("key % 5 = 0").groupBy("kind", step).agg(F.count("*").alias("n"), F.sum("label").alias("right"))
    thresholds, seen = dict.fromkeys(KINDS, NEVER), dict.fromkeys(KINDS, (0, 0))
    for row in steps.orderBy(F.desc("step")).collect():  # at most 101 rows for each kind
        kind, (n, right) = row["kind"], seen[row["kind"]]
        seen[kind] = n, right = n + row["n"], right + row["right"]
        if right >= PRECISION * n and row["step"] >= 50:
            thresholds[kind] = row["step"] / 100
    return trees, thresholds


def of_kind(spans: str, kind: str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def personal_spans(docs: DataFrame, selector: tuple[BoostedTrees, dict[str, float]], text_col: str = "text") -> DataFrame:
    """``select_spans`` for every row of ``docs``.  Everything stays within its row; a null text is empty."""
    return select_spans(_with_candidates(_with_text(docs.select(F.struct("*").alias("row")), text_col)), selector)


def select_spans(found: DataFrame, selector: tuple[BoostedTrees, dict[str, float]]) -> DataFrame:
    """``row, text, checked_spans, all_spans`` for every row of ``find_candidates``.

    The spans are arrays of ``kind, start, end``, ordered by kind and start.
    ``all_spans`` adds the candidates that the trees select and that overlap no
    checked span nor an earlier selected one.
    """
    trees, thresholds = selector
    least = lambda kind: F.element_at(F.create_map(*(F.lit(v) for k in KINDS for v in (k, thresholds.get(k, NEVER)))), kind)
    selected = F.filter("candidates", lambda c: ~overlaps(c, "checked") & (
        trees.probability(lambda name: c[name]) >= least(c["kind"])))
    rows = found.withColumn("selected", F.transform(selected, lambda c: F.struct(
        c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end"))))
    first = F.filter("selected", lambda c, i: ~F.exists(F.slice("selected", F.lit(1), i), lambda other: (
        c["start"] < other["end"]) & (other["start"] < c["end"])))
    rows = rows.withColumn("every", F.concat("checked", first))
    ordered = F.concat(*(F.array_sort(of_kind("every", kind)) for kind in KINDS))
    return rows.select("row", "text", F.col("checked").alias("checked_spans"), ordered.alias("all_spans"))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span by its kind in brackets; overlapping spans become one replacement."""
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                  s["kind"].alias("kind"))))
    done = F.aggregate(by_start, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), lambda done, s: F.struct(
        F.greatest(done["at"], s["end"]).alias("at"),
        F.when(s["start"] < done["at"], done["text"]).otherwise(F.concat(
            done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]),
            F.lit("["), F.upper(s["kind"]), F.lit("]"))).alias("text")))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))


def redact_documents(docs: DataFrame, selector: tuple[BoostedTrees, dict[str, float]] | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_chars`` counted anew; null texts stay null.

    Without a ``selector``, all of ``docs`` train one.
    """
    if selector is None:
        found = find_candidates(docs)
        spans = select_spans(found, fit_selector(found))
    else:
        spans = personal_spans(docs, selector)
    rows = spans.withColumn("clean", F.when(
        F.col("row.text").isNotNull(), redact(F.col("text"), F.col("all_spans"))))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return rows.select(*(new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def span_list(spans: str) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    found = find_candidates(read_columns(spark, tables_dir, "documents", "doc_id", "text"))
    rows = select_spans(found, fit_selector(found))
    counts = [F.size(of_kind("checked_spans", kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return rows.select("row.doc_id", *counts, F.sha2(span_list("checked_spans"), 256).alias("base_sha256"),
                       span_list("all_spans").alias("spans"))
