"""Bounded, class-balanced samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_column: str | Column, folds: int = 5) -> Column:
    """A fixed fold number from 0 for each id: the CRC-32 of the id's text, modulo `folds`."""
    column = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, per_class: int, id_column: str = "doc_id", held_out_fold: int = 0
) -> tuple[DataFrame, float]:
    """Documents to learn from, with a double column `target` (0 or 1), and the share of
    ones among all usable labels.

    At most `per_class` documents of each class are taken, in the order of a hash of their
    ids, so reruns take the same ones. Documents of the held-out fold, labels that are null
    or not 0 or 1, and ids whose labels contradict each other are left out.
    """
    usable = (
        labels.select(F.col(id_column), F.col(label).cast("double").alias("target"))
        .where(F.col(id_column).isNotNull() & F.col("target").isin(0.0, 1.0))
        .groupBy(id_column)
        .agg(F.min("target").alias("target"), F.max("target").alias("_highest"))
        .where(F.col("target") == F.col("_highest"))
        .drop("_highest")
        .where(fold(id_column) != held_out_fold)
    )
    share = usable.agg(F.avg("target")).first()[0]
    chosen = None
    for value in (0.0, 1.0):
        part = usable.where(F.col("target") == value).orderBy(F.xxhash64(id_column), id_column).limit(per_class)
        chosen = part if chosen is None else chosen.union(part)
    # At most 2 * per_class pairs of an id and a number are broadcast.
    rows = documents.join(F.broadcast(chosen), id_column)
    return rows, (0.5 if share is None else float(share))
