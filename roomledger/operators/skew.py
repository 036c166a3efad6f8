"""Joins that stay balanced when a few keys hold a large share of the rows.

A room may hold a third of all students. Hashing such rows by room sends them all to one
task. Here the rows of "hot" keys, those with at least `threshold` rows on the large
side, are joined separately against a broadcast of only those keys' rows of the other
side; there can be at most (large-side rows / threshold) hot keys, so the broadcast has
a proven bound. Every other row joins by the usual shuffle. Adaptive execution's skew
handling then has nothing left to split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS = 1_000_000
HOT = "_hot_key"


def hot_keys(df: DataFrame, key: str, threshold: int = HOT_KEY_ROWS) -> DataFrame:
    """Keys of `df` with at least `threshold` rows; counted with a partial aggregate."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") >= threshold)
        .select(F.col(key).alias(HOT))
    )


def split_hot_join(
    large: DataFrame,
    small: DataFrame,
    large_key: str,
    small_key: str,
    how: str,
    threshold: int = HOT_KEY_ROWS,
) -> DataFrame:
    """`large.join(small, large[large_key] == small[small_key], how)` with hot keys split off.

    `small` must have at most one row per key. `how` is one of inner, left, left_semi or
    left_anti; rows with a null key always take the ordinary path.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    hot = F.broadcast(hot_keys(large, large_key, threshold))
    large_hot = large.join(hot, F.col(large_key) == F.col(HOT), "left_semi")
    large_cold = large.join(hot, F.col(large_key) == F.col(HOT), "left_anti")
    small_hot = small.join(hot, F.col(small_key) == F.col(HOT), "left_semi")
    on_hot = large_hot.join(F.broadcast(small_hot), F.col(large_key) == F.col(small_key), how)
    on_cold = large_cold.join(small, F.col(large_key) == F.col(small_key), how)
    return on_hot.unionByName(on_cold)
