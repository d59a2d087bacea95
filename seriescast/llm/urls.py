"""URL filter: allow and block rules, and boosted trees for what no rule covers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.llm.boosted import BoostedTrees, fit_boosted_trees
from seriescast.llm.tables import read_columns, written

#: (rule, verdict); a rule is a host, which stands for its subdomains too, and the start of a path.
RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]
#: Labelled URLs that the trees are fitted on at most.
SAMPLE_URLS = 20_000
BLOCK_FROM = 0.5

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["length", "host_length", "depth", "labels", "digit_ratio", "entropy", "parameters", "hyphens",
            "last_length", "suffix_blocked", "suffix_seen"]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path; both empty for a null URL or one without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, parts, 1), UPPER, LOWER), F.regexp_extract(text, parts, 2)


def apply_rules(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = text.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def lexical_features(url: Column, host: Column, path: Column) -> list[Column]:
    """Shape of a URL: lengths, depth, digits, entropy of its characters, and parameters."""
    text = F.coalesce(url, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    count = lambda column, chars: F.length(column) - F.length(F.translate(column, chars, ""))
    entropy = F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda total, char: F.when(
        char == "", total).otherwise(total - (p := (F.length(text) - F.length(F.replace(text, char, F.lit(""))))
                                              / size) * F.log2(p)))
    return [
        F.length(text).alias("length"), F.length(host).alias("host_length"), count(path, "/").alias("depth"),
        count(host, ".").alias("labels"), (count(text, "0123456789") / size).alias("digit_ratio"),
        entropy.alias("entropy"), count(text, "=").alias("parameters"), count(text, "-_").alias("hyphens"),
        F.length(F.element_at(F.split(path, "/"), -1)).alias("last_length"),
    ]


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: list[tuple[str, str]] = RULES, sample_urls: int = SAMPLE_URLS) -> DataFrame:
    """``id, host, path, rule, verdict, block_score`` for every row.

    URLs that a rule decides are the labelled ones.  They train the trees on
    lexical features and on how often the host's last two labels were blocked
    (smoothed towards a half, so a rare suffix says little).  The trees judge
    the URLs that no rule fits.  Null, empty and malformed URLs have an empty
    host and path and are judged like any other; repeated rows each return a
    row; other columns are ignored.
    """
    host, path = split_url(F.col("url"))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"))
    rows = rows.withColumns({"host": host, "path": path})
    rule, verdict = apply_rules(F.col("host"), F.col("path"), rules)
    suffix = F.substring_index("host", ".", -2)
    rows = written(rows.select("id", "url", "host", "path", rule.alias("rule"), verdict.alias("ruled"),
                               suffix.alias("suffix"), *lexical_features(F.col("url"), F.col("host"), F.col("path"))),
                   "urls")
    blocked = (F.col("ruled") == "block").cast("int")
    suffixes = rows.where("ruled is not null").groupBy("suffix").agg(
        F.count("*").alias("seen"), F.sum(blocked).alias("blocked"))
    rows = rows.join(suffixes, "suffix", "left").fillna(0, ["seen", "blocked"])
    own = F.col("ruled").isNotNull().cast("int")  # a URL's own label must not be among its features
    others = F.col("seen") - own
    rows = rows.withColumns({
        "suffix_blocked": (F.col("blocked") - F.coalesce(blocked, F.lit(0)) + 5) / (others + 10),
        "suffix_seen": F.log1p(others),
    })
    labelled = rows.where("ruled is not null").withColumn("label", blocked)
    sample = labelled.orderBy(F.xxhash64("url", "id"), "url").limit(sample_urls)
    trees: BoostedTrees = fit_boosted_trees(sample, FEATURES, "label")
    rows = rows.withColumn("block_score", trees.probability(F.col))
    judged = F.when(F.col("block_score") >= BLOCK_FROM, "block").otherwise("allow")
    return rows.select("id", "host", "path", "rule", F.coalesce("ruled", judged).alias("verdict"), "block_score")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(read_columns(spark, tables_dir, "pages", "page_id", "url")).withColumnRenamed("id", "page_id")
