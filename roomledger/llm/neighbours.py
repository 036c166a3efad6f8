"""Approximate nearest neighbours by cross-polytope hashing.

A unit vector is turned by pseudo-random rotations (random signs and a fast Hadamard
transform, three times over) and falls to the nearest signed axis. Near vectors often fall to
the same one. Several tables with rotations of their own, and several near axes probed in
each, collect a query's candidates, which are ranked by their exact inner product in double
precision.

Vectors need not have unit length: the largest inner product is wanted, not the smallest
angle. Vectors are hashed by direction, and those that are longer than usual, whose products
can be large at any angle, are compared with every query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.session import fresh_dir
from roomledger.sources.tables import stage, table_path

TABLES, PROBES = 16, 8
QUERY_BLOCK = 16_384  # queries that meet all vectors at once
CHUNK = 4096  # vectors compared at once in a task
USUAL = 1.05  # times the median length that is still hashed only


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the row length is a power of two."""
    step, size = 1, rows.shape[1]
    while step < size:
        pairs = rows.reshape(len(rows), -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), size)
        step *= 2
    return rows / np.float32(np.sqrt(size))


def rotated(rows: np.ndarray, table: int) -> np.ndarray:
    """Rows after the pseudo-random rotation of a table, padded to a power of two."""
    size = 1 << max(1, (rows.shape[1] - 1).bit_length())
    out = np.zeros((len(rows), size), np.float32)
    out[:, : rows.shape[1]] = rows
    random = np.random.default_rng([17, table])
    for _ in range(3):
        out = hadamard(out * random.choice(np.array([-1, 1], np.float32), size))
    return out


def nearest_axes(rows: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The `probes` nearest signed axes of each row: i for axis i, i + size for its opposite."""
    turned = rotated(rows, table)
    both = np.hstack([turned, -turned])
    if probes == 1:
        return both.argmax(axis=1)[:, None]
    return np.argpartition(-both, min(probes, both.shape[1]) - 1, axis=1)[:, :probes]


@dataclass
class Queries:
    ids: np.ndarray
    vectors: np.ndarray  # double precision
    axes: list[list[np.ndarray]]  # by table and axis: which queries probe it

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, tables: int, probes: int) -> Queries:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        axes = []
        for table in range(tables):
            probed = nearest_axes(unit, table, probes)
            size = 2 << max(1, (vectors.shape[1] - 1).bit_length())
            order = np.argsort(probed.ravel(), kind="stable")
            edges = np.searchsorted(probed.ravel()[order], np.arange(size + 1))
            axes.append([order[a:b] // probed.shape[1] for a, b in zip(edges[:-1], edges[1:])])
        return cls(ids, vectors, axes)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _best(queries: Queries, ids: np.ndarray, vectors: np.ndarray, long: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """For each query its k nearest among the candidates in these vectors."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = np.full((len(queries.ids), len(ids)), -np.inf)
    for table, axes in enumerate(queries.axes):
        own = nearest_axes(unit, table, 1)[:, 0]
        order = np.argsort(own, kind="stable")
        edges = np.searchsorted(own[order], np.arange(len(axes) + 1))
        for axis in np.flatnonzero(np.diff(edges)):
            if len(axes[axis]):
                met = order[edges[axis] : edges[axis + 1]]
                scores[np.ix_(axes[axis], met)] = queries.vectors[axes[axis]] @ vectors[met].T
    if long.any():
        scores[:, long] = queries.vectors @ vectors[long].T
    scores[queries.ids[:, None] == ids[None, :]] = -np.inf
    if len(ids) > k:
        # Everything that ties with the k-th best stays, so that the smaller ids can win.
        scores[scores < np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k, None]] = -np.inf
    query, found = np.nonzero(scores > -np.inf)
    order = np.lexsort((ids[found], -scores[query, found], query))
    query, found = query[order], found[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    query, found = query[rank < k], found[rank < k]
    # The inner product is summed alike for every pair, however the matrices were cut.
    exact = np.einsum("ij,ij->i", queries.vectors[query], vectors[found])
    return queries.ids[query], ids[found], exact


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector: str = "embedding", tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The k nearest other rows of each query row: query_id, rank from 1, vec_id, score.

    Nearness is the inner product of the original vectors; ties go to the smaller id. Null or
    zero vectors, those with null or non-finite components, and those of another length than
    most have no part in it. Every row is indexed. Queries are taken in blocks of bounded
    size, each compared in place with all rows, so no vector is shuffled and equal or crowded
    vectors cannot gather in one task.
    """
    spark = vectors.sparkSession
    folder = fresh_dir(spark, "neighbours")
    values = F.col(vector).cast("array<double>")
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    usable = vectors.select(F.col(id_column).alias("id"), values.alias("vector"), is_query.alias("query")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", lambda x: F.coalesce(x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    ).withColumn("size", size).where((F.col("size") > 0) & (F.col("size") < float("inf")))
    widths = usable.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.median("size").alias("median")).orderBy(F.desc("n"), "width").first()
    if widths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("vector") == widths["width"])
    usual = USUAL * widths["median"]
    asked = stage(spark, usable.where("query").select("id", "vector"), f"{folder}/queries")
    found = stage(spark, _search(asked, usable, usual, k, tables, probes), f"{folder}/found")
    # Hashing may meet too few candidates, as in small tables. Such queries are compared with all.
    served = found.groupBy("query_id").agg(F.count("*").alias("found")).where(F.col("found") >= min(k, widths["n"] - 1))
    short = stage(spark, asked.join(served, F.col("id") == F.col("query_id"), "left_anti"), f"{folder}/short")
    if short.isEmpty():
        return found
    return found.join(served, "query_id", "left_semi").select(found.columns).union(_search(short, usable, 0.0, k, tables, probes))


def _search(asked: DataFrame, usable: DataFrame, usual: float, k: int, tables: int, probes: int) -> DataFrame:
    """The k nearest rows of `usable` for each row of `asked`, among those that hashing meets
    and all vectors longer than `usual`."""
    spark, schema = asked.sparkSession, "query_id long, vec_id long, score double"
    blocks = -(-asked.count() // QUERY_BLOCK)
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").toArrow()
        shared = spark.sparkContext.broadcast((part["id"].to_numpy(), _matrix(part["vector"].combine_chunks())))

        def compare(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            queries, held = Queries.of(*shared.value, tables, probes), []
            for batch in batches:
                for at in range(0, batch.num_rows, CHUNK):
                    rows = batch.slice(at, CHUNK)
                    ids, matrix = rows.column("id").to_numpy(), _matrix(rows.column("vector"))
                    for low in range(0, len(queries.ids), 1024):
                        high = low + 1024
                        some = Queries(queries.ids[low:high], queries.vectors[low:high], [[q[np.searchsorted(q, low) : np.searchsorted(q, high)] - low for q in axes] for axes in queries.axes])
                        held.append(_best(some, ids, matrix, rows.column("size").to_numpy() > usual, k))
                held = [_keep_best(held, k)]
            for query, near, score in held:
                for at in range(0, len(query), 1 << 16):
                    yield pa.RecordBatch.from_arrays([pa.array(x[at : at + (1 << 16)]) for x in (query, near, score)], names=["query_id", "vec_id", "score"])

        found = found.union(usable.select("id", "vector", "size").mapInArrow(compare, schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _keep_best(parts: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    query, near, score = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((near, -score, query))
    query, near, score = query[order], near[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], near[rank < k], score[rank < k]


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    return nearest_neighbours(spark.read.parquet(table_path(data_dir, "embeddings")), F.col("vec_id") % 20 == 0)
