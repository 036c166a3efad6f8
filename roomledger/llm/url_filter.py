"""Which URLs to keep out of a crawl: rules first, boosted trees for the rest.

A rule names a host and the start of a path and holds for the host and all its subdomains; of
the rules that fit a URL the longest decides. URLs that no rule fits are judged by gradient-
boosted trees over lexical features: lengths, depth, digit ratio, entropy of characters,
parameter counts, and how often URLs with the same ending of the host, the same file ending
or the same first directory were blocked. The trees learn from labelled URLs; without other
labels these are the URLs that the rules decide.

Everything runs as Spark expressions and Spark's own trees, without Python on the executors.

A null URL, or one without `://`, has an empty host and path and is judged by the trees like
any other. Repeated rows are judged alike. If all labels agree, so do the trees; without any
label they allow. No rows give no rows.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.session import fresh_dir
from roomledger.sources.tables import stage, table_path

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The trees learn from at most this many URLs of each verdict.
SAMPLE_PER_VERDICT = 5000
TREES, DEPTH = 30, 4
# A suffix counts as if this many further URLs with it had the usual share of blocked ones.
PRIOR_URLS = 10


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = [
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first `://`: the host, A-Z lower-cased, and the path behind it."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def deciding_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of `rule` and `verdict`, else null."""
    ordered = sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host)), reverse=True)
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    named = lambda r: F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
    return F.coalesce(*[F.when(fits(r), named(r)) for r in ordered], F.lit(None).cast("struct<rule:string,verdict:string>"))


def _occurrences(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("double")


def _entropy(text: Column) -> Column:
    """Bits a character, from how often each character occurs in the text."""
    size = F.char_length(text)
    share = lambda letter: (size - F.char_length(F.replace(text, letter, F.lit("")))) / size
    bits = F.transform(F.array_distinct(F.split(text, "")), lambda letter: -share(letter) * F.log2(share(letter)))
    return F.when(size > 0, F.aggregate(bits, F.lit(0.0), lambda total, part: total + F.coalesce(part, F.lit(0.0)))).otherwise(0.0)


MEASURES = ["url_size", "host_size", "path_size", "query_size", "host_parts", "depth", "digits", "entropy", "parameters", "hyphens"]
SUFFIXES = ["host_end", "file_end", "directory"]


def lexical_features(urls: DataFrame) -> DataFrame:
    """Adds the columns of MEASURES, and of SUFFIXES the texts themselves. Reads url, host, path."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    size = lambda text: F.char_length(text).cast("double")
    return urls.withColumns(
        {
            "url_size": size(url),
            "host_size": size(host),
            "path_size": size(path),
            "query_size": size(query),
            "host_parts": _occurrences(host, r"[^.]+"),
            "depth": _occurrences(path, r"/[^/]"),
            "digits": _occurrences(url, "[0-9]") / F.greatest(size(url), F.lit(1.0)),
            "entropy": _entropy(url),
            "parameters": _occurrences(query, "[^&]+"),
            "hyphens": _occurrences(url, "[-_]"),
            "host_end": F.regexp_extract(host, r"([^.]*)\z", 1),
            "file_end": F.regexp_extract(path, r"\.([^./]*)\z", 1),
            "directory": F.regexp_extract(path, r"\A/([^/]*)/", 1),
        }
    )


class UrlModel(NamedTuple):
    """Boosted trees with the suffix statistics they read, or one share for all URLs."""

    trees: Model | None
    suffixes: dict[str, DataFrame]
    share: float


def _with_statistics(urls: DataFrame, suffixes: dict[str, DataFrame], share: float) -> DataFrame:
    """The feature vector of each URL. A table of suffixes has at most one row for each URL of
    the bounded sample, so it is broadcast."""
    for name, table in suffixes.items():
        urls = urls.join(F.broadcast(table), name, "left")
        urls = urls.withColumn(f"{name}_share", F.coalesce(f"{name}_share", F.lit(share)))
    return VectorAssembler(inputCols=[*MEASURES, *[f"{name}_share" for name in suffixes]], outputCol="features").transform(urls)


def train(labelled: DataFrame, per_verdict: int = SAMPLE_PER_VERDICT) -> UrlModel:
    """Learn from `labelled` (url, host, path, blocked boolean; null is no label).

    At most `per_verdict` URLs of each verdict are taken, in the order of a hash, and weigh as
    much as all of theirs. Half of them gives the suffix statistics and the other half the
    trees, so no tree sees a statistic that its own URL's label went into.
    """
    spark = labelled.sparkSession
    order = F.xxhash64("url")
    counts = {row.blocked: row["count"] for row in labelled.where(F.col("blocked").isNotNull()).groupBy("blocked").count().collect()}
    total = sum(counts.values())
    share = counts.get(True, 0) / total if total else 0.0
    if len(counts) < 2:
        return UrlModel(None, {}, share)
    taken = {blocked: min(count, per_verdict) for blocked, count in counts.items()}
    weight = {blocked: counts[blocked] / total * sum(taken.values()) / taken[blocked] for blocked in counts}
    parts = [
        labelled.where(F.col("blocked") == blocked).orderBy(order, "url").limit(per_verdict)
        .select("url", "host", "path", F.col("blocked").cast("double").alias("label"), F.lit(weight[blocked]).alias("weight"))
        for blocked in counts
    ]
    sample = lexical_features(reduce(DataFrame.unionByName, parts)).withColumn("half", F.pmod(F.xxhash64("url", F.lit(1)), F.lit(2)))
    sample = stage(spark, sample.coalesce(1), fresh_dir(spark, "labelled-urls"))
    if sample.where("half = 1").select("label").distinct().count() < 2:
        return UrlModel(None, {}, share)
    suffixes = {
        name: sample.where("half = 0").groupBy(name).agg(
            ((F.sum(F.col("weight") * F.col("label")) + PRIOR_URLS * share) / (F.sum("weight") + PRIOR_URLS)).alias(f"{name}_share")
        )
        for name in SUFFIXES
    }
    trees = GBTClassifier(labelCol="label", weightCol="weight", maxIter=TREES, maxDepth=DEPTH, seed=1)
    return UrlModel(trees.fit(_with_statistics(sample.where("half = 1"), suffixes, share)), suffixes, share)


def block_score(urls: DataFrame, model: UrlModel) -> DataFrame:
    """Adds `score`, the chance from 0 to 1 that a URL (url, host, path) is to be blocked."""
    if model.trees is None:
        return urls.withColumn("score", F.lit(model.share))
    judged = model.trees.transform(_with_statistics(lexical_features(urls), model.suffixes, model.share))
    return judged.select(*urls.columns, vector_to_array("probability")[1].alias("score"))


def url_verdicts(pages: DataFrame, rules: list[Rule] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """Judge the URL of every page. Returns page_id, host, path, rule (null if none fits),
    verdict and score, the trees' opinion.

    `labelled` (url, blocked) teaches the trees; by default they learn from the rules.
    """
    host, path = host_and_path(F.col("url"))
    split = lambda df, *others: df.select(*others, "url", host.alias("host"), path.alias("path"))
    ruled = lambda df: df.withColumn("decided", deciding_rule(F.col("host"), F.col("path"), rules))
    urls = ruled(split(pages, "page_id"))
    if labelled is None:
        known = urls.select("url", "host", "path", (F.col("decided.verdict") == BLOCK).alias("blocked"))
    else:
        known = split(labelled, "blocked")
    verdict = F.coalesce("decided.verdict", F.when(F.col("score") >= 0.5, F.lit(BLOCK)).otherwise(F.lit(ALLOW)))
    return block_score(urls, train(known)).select("page_id", "host", "path", F.col("decided.rule").alias("rule"), verdict.alias("verdict"), "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URLs of all pages."""
    return url_verdicts(spark.read.parquet(table_path(data_dir, "pages")))
