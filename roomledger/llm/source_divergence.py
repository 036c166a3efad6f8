"""How far the sources of a language differ in their words, and by which words.

Within each language the terms that enough documents use are counted for every source. A
source's share of a term is compared with another source's (how far apart are the two?) and
with the whole language's (which terms stand out here?). Shares are whole numbers of a
thousand-millionth, and all arithmetic is exact, so reruns and other layouts agree.

Most terms are rare and share their counts with very many others. So nothing is evaluated for
each term: terms with the same counts form a cell, the divergence is computed once for a cell,
and cells are ranked by value with the number of their terms added up. Only terms of cells
that reach the wanted ranks are looked up again, and put in UTF-8 order.

Null text, language and source count as empty text. A group without terms has its pairs but no
terms; a language in which no term is frequent enough has pairs of value 0. Repeated rows are
documents of their own. No rows give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.session import fresh_dir
from roomledger.sources.tables import stage, table_path

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
UNIT = 1_000_000_000
# Terms are runs of ASCII letters and of characters beyond ASCII; this lies between them.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def term_counts(documents: DataFrame) -> DataFrame:
    """Occurrences and documents of each term in each (lang, source)."""
    terms = F.sort_array(F.array_remove(F.split(F.translate("text", UPPER, LOWER), BETWEEN_TERMS), ""))
    # In sorted order a document's first occurrence of a term follows another term.
    marked = F.transform("terms", lambda term, i: F.struct(term.alias("term"), (~F.get("terms", i - 1).eqNullSafe(term)).cast("int").alias("first")))
    return (
        documents.withColumn("terms", terms)
        .select("lang", "source", F.explode(marked).alias("found"))
        .groupBy("lang", "source", "found.term")
        .agg(F.count(F.lit(1)).alias("count"), F.sum("found.first").alias("documents"))
    )


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(UNIT * (count + 1) / (total + terms)), exact beyond 64 bits."""
    scaled = (count + F.lit(1)).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.lit(1) + F.call_function("div", scaled, F.greatest(total + terms, F.lit(1)).cast("decimal(20,0)"))


def _divergence(share: Column, reference: Column) -> Column:
    return F.call_function("div", (share - reference) * (share - reference), reference)


def _wide_sum(value: Column) -> Column:
    return F.sum(value.cast("decimal(20,0)"))


def pair_divergence(groups: DataFrame, terms: DataFrame) -> DataFrame:
    """Divergence of each source from each other source of its language, over all terms.

    Terms are grouped by their counts in all sources. A pair starts from the value as if
    neither source had a term, corrects it for the terms of either source and then for those
    that both have. So only pairs of sources that share terms are visited for a cell.
    """
    cells = terms.groupBy("lang", "counts").agg(F.count(F.lit(1)).alias("terms"))
    totals = groups.groupBy("lang").agg(
        F.first("lang_terms").alias("lang_terms"), F.map_from_entries(F.collect_list(F.struct("source", "total"))).alias("totals")
    )
    share = lambda entry, count: _share(count, F.col("totals")[entry["source"]], F.col("lang_terms"))
    shares = F.transform("counts", lambda e: F.struct(e["source"].alias("source"), share(e, e["count"]).alias("share"), share(e, F.lit(0)).alias("none")))
    cells = cells.join(totals, "lang").select("lang", "terms", shares.alias("shares"))
    of, to = F.col("of"), F.col("to")
    both = (
        cells.select("lang", "terms", "shares", F.explode("shares").alias("of"))
        .select("lang", "terms", "of", F.explode("shares").alias("to"))
        .where(of["source"] != to["source"])
    )
    f = _divergence
    extra = f(of["share"], to["share"]) - f(of["share"], to["none"]) - f(of["none"], to["share"]) + f(of["none"], to["none"])
    both = both.groupBy("lang", of["source"].alias("source"), to["source"].alias("item")).agg(_wide_sum(extra * F.col("terms")).alias("both"))

    single = (
        terms.select("lang", F.explode("counts").alias("entry")).groupBy("lang", "entry.source", "entry.count").agg(F.count(F.lit(1)).alias("terms"))
        .join(groups, ["lang", "source"]).select("lang", "source", "terms", _share(F.col("count"), F.col("total"), F.col("lang_terms")).alias("share"))
    )
    none = _share(F.lit(0), F.col("total"), F.col("lang_terms"))
    sides = groups.select("lang", "source", "lang_terms", none.alias("none"))
    pairs = sides.join(sides.select("lang", F.col("source").alias("item"), F.col("none").alias("item_none")), "lang").where("source != item")
    mine, other = F.col("none"), F.col("item_none")
    base = f(mine, other)
    first = pairs.join(single, ["lang", "source"]).groupBy("lang", "source", "item").agg(_wide_sum((f(F.col("share"), other) - base) * F.col("terms")).alias("first"))
    second = pairs.join(single.withColumnRenamed("source", "item"), ["lang", "item"]).groupBy("lang", "source", "item").agg(
        _wide_sum((f(mine, F.col("share")) - base) * F.col("terms")).alias("second")
    )
    keys = ["lang", "source", "item"]
    value = (base * F.col("lang_terms")).cast("decimal(38,0)")
    for part in ("first", "second", "both"):
        value = value + F.coalesce(part, F.lit(0).cast("decimal(38,0)"))
    joined = pairs.join(first, keys, "left").join(second, keys, "left").join(both, keys, "left")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return joined.select("lang", "source", F.lit("pair").alias("part"), "item", value.cast("long").alias("value")).withColumn("rank", rank)


def outstanding_terms(groups: DataFrame, terms: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """The `top` terms that each source uses more than its language does, by divergence."""
    group = ["lang", "source"]
    listed = terms.select("lang", "term", F.col("count").alias("lang_count"), F.explode("counts").alias("entry")).select(
        "lang", "entry.source", "term", "entry.count", "lang_count"
    )
    share, usual = _share(F.col("count"), F.col("total"), F.col("lang_terms")), _share(F.col("lang_count"), F.col("lang_total"), F.col("lang_terms"))
    cells = (
        listed.groupBy(*group, "count", "lang_count").agg(F.count(F.lit(1)).alias("terms")).join(groups, group)
        .select(*group, "count", "lang_count", "terms", share.alias("share"), usual.alias("usual"))
        .where("share > usual").withColumn("value", _divergence(F.col("share"), F.col("usual")))
    )
    cells = stage(terms.sparkSession, cells, fresh_dir(terms.sparkSession, "count-cells"))
    # Every value has a term at least, so no more than `top` values can hold the first ranks.
    highest = Window.partitionBy(*group).orderBy(F.desc("value"))
    values = cells.groupBy(*group, "value").agg(F.sum("terms").alias("terms")).withColumn("place", F.row_number().over(highest)).where(F.col("place") <= top)
    before = F.coalesce(F.sum("terms").over(highest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    values = values.withColumn("before", before).where(F.col("before") < top).select(*group, "value", "before")
    chosen = cells.join(values, [*group, "value"]).select(*group, "count", "lang_count", "value", "before")
    within = F.row_number().over(Window.partitionBy(*group, "value").orderBy("term"))
    return (
        listed.join(chosen, [*group, "count", "lang_count"]).withColumn("within", within).where(F.col("within") <= top)
        .withColumn("rank", (F.col("before") + F.col("within")).cast("int")).where(F.col("rank") <= top)
        .select(*group, F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
    )


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Both rankings for every (lang, source) of `documents` (text, lang, source).

    Returns lang, source, part, item, value and rank. In part `pair` the items are the other
    sources of the language, all ranked; in part `term` they are terms, up to rank `top`.
    """
    spark, folder = documents.sparkSession, fresh_dir(documents.sparkSession, "divergence")
    documents = documents.select(*[F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("text", "lang", "source")])
    terms = term_counts(documents).groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("count").alias("count"), F.array_sort(F.collect_list(F.struct("source", "count"))).alias("counts")
    )
    terms = stage(spark, terms.where(F.col("documents") >= least_documents).drop("documents"), f"{folder}/terms")
    lang_totals = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("lang_terms"), F.sum("count").alias("lang_total"))
    totals = terms.select("lang", F.explode("counts").alias("entry")).groupBy("lang", "entry.source").agg(F.sum("entry.count").alias("total"))
    groups = documents.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(lang_totals, "lang", "left")
    groups = stage(spark, groups.na.fill(0, ["total", "lang_terms", "lang_total"]), f"{folder}/groups")
    return pair_divergence(groups, terms).unionByName(outstanding_terms(groups, terms, top))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return source_divergence(spark.read.parquet(table_path(data_dir, "documents")))
