"""Near-duplicate documents by 64-bit similarity fingerprints.

A fingerprint bit is the majority of that bit over the hashes of a text's word shingles.
Fingerprints are embedded as vectors of bit counts, one count for each two-bit segment. One
differing bit changes one count by one at most, so the Manhattan distance of two vectors is
a lower bound of the number of differing bits. The segments are dealt into groups, as many
as make one group of any linked pair differ by one at most. Such pairs meet in a grid join:
each vector looks up its own cell and the cells one step up, group by group. Pairs that meet
are then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.components import connected_components
from roomledger.llm.words import LOWER, segment_sums, staged_texts, text_bytes, text_slices
from roomledger.session import fresh_dir
from roomledger.sources.tables import stage, table_path

SEED = 42


def shingle_hashes(text: bytes, width: int) -> list[int]:
    """XXH64 of every `width` consecutive words joined by blanks (all words, if fewer)."""
    words = text.split()
    if not words:
        return []
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= width:
        return [digest(joined, SEED)]
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *(ends[:-width]).tolist()]
    return [digest(joined[a:b], SEED) for a, b in zip(starts, (ends[width - 1 :] - 1).tolist())]


def fingerprints(texts: pa.Array, width: int) -> np.ndarray:
    """The fingerprint of each lower-cased text, as signed 64-bit numbers."""
    data, bounds = text_bytes(texts)
    whole = LOWER[data].tobytes()
    hashes = [shingle_hashes(whole[a:b], width) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    counts = np.array([len(h) for h in hashes], np.int64)
    every = np.fromiter((x for h in hashes for x in h), np.uint64, int(counts.sum()))
    bits = np.unpackbits(every.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = segment_sums(bits, np.r_[0, np.cumsum(counts)])
    majority = ones * 2 > counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view(np.int64)[:, 0]


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Similarity fingerprint of a text column. Null and empty texts have fingerprint 0."""

    @F.arrow_udf("long")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            batch = pa.RecordBatch.from_arrays([texts], names=["text"])
            parts = [fingerprints(part.column("text"), shingle_words) for part in text_slices([batch], "text")]
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *parts]), pa.int64())

    return compute(text)


def fingerprint_links(distinct: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs (a, b) of different fingerprints with at most `max_distance` differing bits.

    `distinct` has one row for each value of its long column `fingerprint`.
    """
    groups = max(2, max_distance // 2 + 1)
    size = -(-32 // groups)
    grid = distinct.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))
    bits = F.expr(f"shiftrightunsigned(fingerprint, part * {2 * size})").bitwiseAND(F.lit((1 << (2 * size)) - 1))
    even = (4**size - 1) // 3
    # The count of each bit pair stays in the place of that pair.
    counts = bits.bitwiseAND(F.lit(even)) + F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(even))
    grid = grid.select("fingerprint", "part", counts.alias("cell"))
    # A step up is possible in each segment whose count is below two.
    steps = f"filter(sequence(0, {size - 1}), i -> shiftrightunsigned(cell, 2 * i) & 2 = 0)"
    upward = grid.select(
        F.col("fingerprint").alias("other"), "part", F.expr(f"explode(concat(array(cell), transform({steps}, i -> cell + shiftleft(1L, 2 * i))))").alias("cell")
    )
    return (
        grid.join(upward, ["part", "cell"])
        .where((F.col("fingerprint") != F.col("other")) & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_distance))
        .select(F.least("fingerprint", "other").alias("a"), F.greatest("fingerprint", "other").alias("b"))
        .distinct()
    )


def near_duplicates(documents: DataFrame, text: str = "text", id_column: str = "doc_id", shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row for each document: its id, `fingerprint` (long) and `component`, the smallest
    id that can be reached over links, its own included.

    Documents with one fingerprint are one node of the graph, so copies add no links.
    Documents without words have fingerprint 0 and are linked like any others.
    """
    spark = documents.sparkSession
    folder = fresh_dir(spark, "simhash")
    marked = staged_texts(documents.select(F.col(id_column).alias("id"), fingerprint(F.col(text), shingle_words).alias("fingerprint")), f"{folder}/documents")
    nodes = stage(spark, marked.groupBy("fingerprint").agg(F.min("id").alias("node")), f"{folder}/nodes")
    links = stage(spark, fingerprint_links(nodes, max_distance), f"{folder}/links")
    named = links.join(nodes.toDF("a", "first"), "a").join(nodes.toDF("b", "second"), "b").select("first", "second")
    linked = connected_components(named, "first", "second")
    grouped = nodes.join(linked, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component"))
    grouped = stage(spark, grouped, f"{folder}/groups")
    return marked.join(grouped, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component")


def one_of_each(documents: DataFrame, text: str = "text", id_column: str = "doc_id", shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest id.

    Rows that share an id are told apart by their fingerprints; one row of each stays.
    """
    spark, folder = documents.sparkSession, fresh_dir(documents.sparkSession, "one-of-each")
    groups = stage(spark, near_duplicates(documents, text, id_column, shingle_words, max_distance).toDF("id", "print", "component"), f"{folder}/groups")
    repeated = stage(spark, groups.groupBy("id").count().where("count > 1").select("id"), f"{folder}/repeated")
    extra = stage(spark, groups.where("id != component").select("id").union(repeated).distinct(), f"{folder}/extra")
    alone = documents.join(extra, documents[id_column] == extra["id"], "left_anti")
    if repeated.isEmpty():
        return alone
    packed = documents.select(F.struct("*").alias("document"), F.col(id_column).alias("id"), F.col(text).alias("content"))
    again = packed.join(repeated, "id", "left_semi").withColumn("print", fingerprint(F.col("content"), shingle_words))
    first = groups.where("id = component").select("id", "print")
    return alone.union(again.join(first, ["id", "print"], "left_semi").dropDuplicates(["id"]).select("document.*"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (hexadecimal) and component of every document."""
    found = near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))
