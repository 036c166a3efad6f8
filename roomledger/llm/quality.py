"""Document quality by a factorisation machine.

A document is a sparse vector: hashed words (weight: root of the word's share of the text),
statistics of its structure, and numeric metadata. The model gives each feature a weight and
a short factor vector; the interaction of two features is the product of their factors. All
pairs together cost linear time, since the sum over pairs is half the difference between the
squared sum and the sum of squares, factor by factor.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.samples import fold, labelled_sample
from roomledger.llm.training import Adam, prior_shift, scatter_rows, sigmoid
from roomledger.llm.words import LOWER, NOT_SPACE, SpanHasher, find_words, segment_sums, text_bytes, text_slices
from roomledger.sources.tables import table_path

WORD_SLOTS = 1 << 15
FACTORS = 4
STATISTICS = 10
LONGEST_SAMPLE = 60_000


def _share_tables() -> np.ndarray:
    """One row per byte class whose share of the text is a statistic."""
    classes = np.zeros((6, 256), np.uint8)
    classes[0, 0x41:0x5B] = 1  # capitals
    classes[1, 0x30:0x3A] = 1  # digits
    classes[2, [ord(c) for c in ".,;:?'\"-()"]] = 1  # ordinary punctuation
    classes[3, [ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]] = 1  # other symbols
    classes[4, 0x0A] = 1  # line ends
    classes[5, 0x80:] = 1  # characters beyond ASCII
    return classes


_SHARES = _share_tables()


@dataclass
class Features:
    """Sparse rows: `slots` and `values` of row i lie between bounds[i] and bounds[i + 1]."""

    slots: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    dense: np.ndarray


def features(texts: pa.Array, metadata: Sequence[np.ndarray]) -> Features:
    """Features of each text. Null texts count as empty, null metadata as 0."""
    data, bounds = text_bytes(texts)
    lowered = LOWER[data]
    starts, ends, words = find_words(lowered, bounds, NOT_SPACE)
    n, count = len(texts), np.diff(words)
    owner = np.repeat(np.arange(n, dtype=np.int64), count)
    hashes = SpanHasher(lowered)(starts, ends)
    keys = np.sort((owner << 15) | (hashes & np.uint64(WORD_SLOTS - 1)).astype(np.int64))
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    repeats = np.diff(np.r_[first, len(keys)])
    rows, slots = keys[first] >> 15, (keys[first] & (WORD_SLOTS - 1)).astype(np.int32)
    values = np.sqrt(repeats / np.maximum(count, 1)[rows]).astype(np.float32)
    distinct = np.searchsorted(rows, np.arange(n + 1))

    size = np.maximum(np.diff(bounds), 1)
    dense = np.zeros((n, STATISTICS + len(metadata)), np.float32)
    for j, table in enumerate(_SHARES):
        dense[:, j] = np.sqrt(segment_sums(table[data], bounds) / size)
    dense[:, 6] = np.log1p(count) / 8
    dense[:, 7] = np.diff(distinct) / np.maximum(np.minimum(count, WORD_SLOTS), 1)
    dense[:, 8] = np.minimum(segment_sums(ends - starts, words) / np.maximum(count, 1), 40) / 10
    dense[:, 9] = segment_sums(values**4, distinct)  # chance that two words are the same
    for j, column in enumerate(metadata):
        dense[:, STATISTICS + j] = np.sign(column) * np.log1p(np.abs(column)) / 12
    return Features(slots, values, distinct, dense)


def all_features(table: pa.RecordBatch) -> Features:
    """Features of a table of a text and its metadata, read a slice at a time."""
    parts = []
    for part in text_slices([table], table.schema.names[0]):
        numbers = [np.nan_to_num(c.to_numpy(zero_copy_only=False).astype(np.float64)) for c in part.columns[1:]]
        parts.append(features(part.column(0), numbers))
    if not parts:
        return features(table.column(0), [np.zeros(0)] * (table.num_columns - 1))
    before = np.r_[0, np.cumsum([len(p.slots) for p in parts])]
    return Features(
        np.concatenate([p.slots for p in parts]), np.concatenate([p.values for p in parts]),
        np.concatenate([[0], *[p.bounds[1:] + before[i] for i, p in enumerate(parts)]]), np.concatenate([p.dense for p in parts]),
    )


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray  # (features, 1 + FACTORS): the linear weight, then the factors
    centre: np.ndarray
    scale: np.ndarray

    def _dense(self, rows: Features) -> np.ndarray:
        return np.clip((rows.dense - self.centre) / self.scale, -4, 4).astype(np.float32) * 0.3

    def _sums(self, rows: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = self.weights[rows.slots] * rows.values[:, None]
        dense = self._dense(rows)
        own = self.weights[WORD_SLOTS:]
        total = segment_sums(words, rows.bounds) + dense @ own
        squares = segment_sums(words[:, 1:] ** 2, rows.bounds) + dense**2 @ own[:, 1:] ** 2
        return total, squares, dense

    def logits(self, rows: Features) -> np.ndarray:
        total, squares, _ = self._sums(rows)
        return self.bias + total[:, 0] + 0.5 * (total[:, 1:] ** 2 - squares).sum(axis=1)

    def gradient(self, rows: Features, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the summed loss, given the loss's derivative by each logit."""
        total, _, dense = self._sums(rows)
        own = np.repeat(np.arange(len(error)), np.diff(rows.bounds))
        per_word = np.empty((len(rows.slots), 1 + FACTORS), np.float32)
        x = rows.values * error[own]
        per_word[:, 0] = x
        per_word[:, 1:] = x[:, None] * (total[own, 1:] - self.weights[rows.slots, 1:] * rows.values[:, None])
        out = scatter_rows(rows.slots, per_word, len(self.weights))
        out[WORD_SLOTS:, 0] = dense.T @ error
        factors = self.weights[WORD_SLOTS:, 1:]
        out[WORD_SLOTS:, 1:] = (dense * error[:, None]).T @ total[:, 1:] - ((dense**2).T @ error)[:, None] * factors
        return {"weights": out, "bias": np.array([error.sum()], np.float32)}


def _pick(rows: Features, chosen: np.ndarray) -> Features:
    lengths = np.diff(rows.bounds)[chosen]
    bounds = np.r_[0, np.cumsum(lengths)]
    at = np.repeat(rows.bounds[chosen] - bounds[:-1], lengths) + np.arange(bounds[-1])
    return Features(rows.slots[at], rows.values[at], bounds, rows.dense[chosen])


def fit(rows: Features, target: np.ndarray, share: float, steps: int = 600, batch: int = 64) -> FactorisationMachine:
    """Fit on bounded rows, in `steps` batches or more. With one class only (or no rows) the score is the labels' share."""
    random = np.random.default_rng(7)
    size = WORD_SLOTS + rows.dense.shape[1]
    weights = np.zeros((size, 1 + FACTORS), np.float32)
    centre = rows.dense.mean(axis=0) if len(target) else np.zeros(rows.dense.shape[1])
    scale = rows.dense.std(axis=0) + 1e-3 if len(target) else np.ones(rows.dense.shape[1])
    model = FactorisationMachine(0.0, weights, centre, scale)
    if len(np.unique(target)) < 2:
        model.bias = prior_shift(share, 0.5)
        return model
    weights[:, 1:] = random.normal(0, 0.02, (size, FACTORS))
    bias = np.zeros(1, np.float32)
    optimiser = Adam({"weights": weights, "bias": bias}, 0.01)
    for _ in range(max(12, -(-steps * batch // len(target)))):
        order = random.permutation(len(target))
        for at in range(0, len(order), batch):
            some = order[at : at + batch]
            part = _pick(rows, some)
            model.bias = float(bias[0])
            error = (sigmoid(model.logits(part)) - target[some]) / len(some)
            gradient = model.gradient(part, error.astype(np.float32))
            gradient["weights"] += 1e-5 * weights
            optimiser.step(gradient)
    model.bias = float(bias[0]) + prior_shift(share, float(target.mean()))
    return model


def train(
    documents: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text",
    metadata: Sequence[str] = ("n_chars",), id_column: str = "doc_id", per_class: int = 1500,
) -> FactorisationMachine:
    """Learn from at most `per_class` documents of each class (none over LONGEST_SAMPLE
    characters), outside the held-out fold. Only this sample reaches the driver."""
    narrow = documents.select(
        F.col(id_column), F.col(text).alias("_text"), *[F.col(c).cast("double").alias(f"_m{i}") for i, c in enumerate(metadata)]
    ).where(F.coalesce(F.length("_text"), F.lit(0)) <= LONGEST_SAMPLE)
    rows, share = labelled_sample(narrow, labels, label, per_class, id_column)
    table = rows.orderBy(id_column).select("_text", *[f"_m{i}" for i in range(len(metadata))], "target").toArrow().combine_chunks()
    columns = [c.combine_chunks() for c in table.columns[:-1]]
    return fit(all_features(pa.RecordBatch.from_arrays(columns, names=table.schema.names[:-1])), table["target"].to_numpy(), share)


def quality_score(spark: SparkSession, model: FactorisationMachine, text: Column, metadata: Sequence[Column]) -> Column:
    """The chance, from 0 to 1, that a text is good, as a column of its documents.

    Null texts count as empty and null metadata as 0. Empty texts have a score of their own,
    equal texts with equal metadata have equal scores.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            batch = pa.RecordBatch.from_arrays(list(columns), names=["text", *map(str, range(len(columns) - 1))])
            parts = text_slices([batch], "text")
            out = [np.zeros(0), *[sigmoid(shared.value.logits(all_features(part))) for part in parts]]
            yield pa.array(np.concatenate(out), pa.float64())

    return score(text, *[c.cast("double") for c in metadata])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out (not learned from), score, predicted."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    model = train(documents, spark.read.parquet(table_path(data_dir, "labels")))
    scored = documents.select(
        "doc_id", (fold("doc_id") == 0).alias("held_out"),
        quality_score(spark, model, F.col("text"), [F.col("n_chars")]).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
