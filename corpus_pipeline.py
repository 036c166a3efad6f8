"""The document pipeline: from raw documents to a training mix.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps; the last one
returns the mix, with a `shard` column. `data_dir` holds the tables that stages consult
(`labels`, `benchmark`), one `<table>.parquet` each.

Null texts count as empty in every stage: they are scored like empty ones, are near-duplicates
of each other, contain no benchmark item and add no words to the mix, so the mix leaves them
out. Repeated rows are judged alike, and one of them stays. No documents give no documents.
Further columns pass through unchanged, except that the mix replaces a column named `shard`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm import contamination, mixing, quality, simhash, toxicity
from roomledger.session import fresh_dir
from roomledger.sources.tables import stage, table_path


def _kept(docs: DataFrame, rejected) -> DataFrame:
    """Documents that are not rejected. The decision is computed beside the columns, so any
    names they have are safe."""
    judged = docs.select(F.struct("*").alias("document"), rejected.alias("rejected"))
    return judged.where(~F.col("rejected")).select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    network = toxicity.train(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return _kept(docs, toxicity.toxicity_score(spark, network, F.col("text")) >= 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents whose chance of being good is below 0.3."""
    model = quality.train(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return _kept(docs, quality.quality_score(spark, model, F.col("text"), [F.col("n_chars")]) < 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id."""
    return simhash.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item, whole or edited."""
    found = contamination.benchmark_matches(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return _kept(docs, F.size(found) > 0)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix of sources by their weights, dealt to shards and shuffled."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in `data_dir`, each written and read again."""
    docs, folder = spark.read.parquet(table_path(data_dir, "documents")), fresh_dir(spark, "pipeline")
    for name, step in STAGES:
        docs = stage(spark, step(spark, docs, data_dir), f"{folder}/{name}")
    return docs
