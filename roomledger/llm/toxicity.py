"""Toxicity by a bidirectional gated recurrent network with attention pooling.

A text is cut into overlapping windows of words. Each word enters as a word vector beside
the mean of its character n-gram vectors, so unseen spellings of a learned word still count.
Two recurrent passes (forward and backward) read a window, attention weighs their states,
and a logit comes out. A document's score joins the highest and the mean logit of all its
windows, so a short toxic passage in a long text is seen, and one doubtful word is not
enough. Forward and backward passes are plain numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.samples import fold, labelled_sample
from roomledger.llm.training import Adam, prior_shift, scatter_rows, sigmoid
from roomledger.llm.words import LETTERS, LOWER, SpanHasher, find_words, mix, segment_sums, text_bytes, text_slices
from roomledger.sources.tables import table_path

WINDOW, STRIDE = 32, 24
SLOTS = 1 << 15
WIDTH = 6  # of a word vector, and of a character vector
STATE = 8  # of each direction
BEGINNINGS = (2, 4, 5, 6)  # lengths of a word's beginnings that are read beside its trigrams
LONGEST_SAMPLE = 60_000
SAMPLE_WINDOWS = 12  # of a document in each step of learning, besides the most telling one


@dataclass
class Words:
    """The words of some texts: `ids` points into the distinct words, whose hashed word slots
    are `word_slots`. A word's character slots are a range of `char_slots`, from one number in
    `char_bounds` to the next."""

    ids: np.ndarray
    bounds: np.ndarray
    word_slots: np.ndarray
    char_slots: np.ndarray
    char_bounds: np.ndarray


def _ranges(bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places in the chosen ranges, and where each chosen range starts among them."""
    lengths = np.diff(bounds)[chosen]
    starts = np.r_[0, np.cumsum(lengths)]
    return np.arange(starts[-1]) + np.repeat(bounds[:-1][chosen] - starts[:-1], lengths), starts


def read_words(texts: pa.Array) -> Words:
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    starts, ends, words = find_words(data, bounds, LETTERS)
    hasher = SpanHasher(data)
    hashes, first, ids = np.unique(hasher(starts, ends), return_index=True, return_inverse=True)
    starts, ends = starts[first], ends[first]
    lengths, numbers = ends - starts, np.arange(len(first))
    trigrams = np.maximum(lengths - 2, 0)
    owner = np.repeat(numbers, trigrams)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(trigrams) - trigrams, trigrams)
    owners, slots = [owner], [hasher(starts[owner] + at, starts[owner] + at + 3) + (at == 0).astype(np.uint64)]
    for length in BEGINNINGS:
        there = numbers[lengths >= length]
        owners.append(there)
        slots.append(hasher(starts[there], starts[there] + length) + np.uint64(3))
    owner = np.concatenate(owners)
    char_slots = (mix(np.concatenate(slots)) & np.uint64(SLOTS - 1)).astype(np.int32)[np.argsort(owner, kind="stable")]
    char_bounds = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(first)))]
    return Words(ids.astype(np.int32), words, (hashes & np.uint64(SLOTS - 1)).astype(np.int32), char_slots, char_bounds)


def read_all_words(texts: pa.Array) -> Words:
    """As `read_words`, but a slice of the texts at a time, to hold little memory. Words that
    slices share are listed for each of them."""
    table = pa.RecordBatch.from_arrays([texts], names=["text"])
    parts = [read_words(part.column("text")) for part in text_slices([table], "text")]
    known = np.r_[0, np.cumsum([len(p.word_slots) for p in parts])]
    before = np.r_[0, np.cumsum([len(p.ids) for p in parts])]
    chars = np.r_[0, np.cumsum([len(p.char_slots) for p in parts])]
    return Words(
        np.concatenate([p.ids + known[i] for i, p in enumerate(parts)]).astype(np.int32),
        np.concatenate([[0], *[p.bounds[1:] + before[i] for i, p in enumerate(parts)]]),
        np.concatenate([p.word_slots for p in parts]),
        np.concatenate([p.char_slots for p in parts]),
        np.concatenate([[0], *[p.char_bounds[1:] + chars[i] for i, p in enumerate(parts)]]),
    )


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and length of every window, and each text's range of windows. Windows
    overlap and cover each text whole; a text without words has one empty window."""
    lengths = np.diff(bounds)
    count = 1 + np.maximum(0, -(-(lengths - WINDOW) // STRIDE))
    ranges = np.r_[0, np.cumsum(count)]
    owner = np.repeat(np.arange(len(lengths)), count)
    step = np.arange(ranges[-1]) - ranges[owner]
    offset = np.minimum(step * STRIDE, np.maximum(lengths[owner] - WINDOW, 0))
    return bounds[owner] + offset, np.minimum(lengths[owner], WINDOW), ranges


def _steps(ids: np.ndarray, first: np.ndarray, length: np.ndarray, blank: int) -> tuple[np.ndarray, np.ndarray]:
    """Word ids of windows, one row for each time step, and which of them are words."""
    span = int(length.max(initial=1))
    at = first[None, :] + np.arange(span)[:, None]
    there = np.arange(span)[:, None] < length[None, :]
    if not len(ids):
        return np.full(at.shape, blank), there
    return np.where(there, ids[np.minimum(at, len(ids) - 1)], blank), there


class Network:
    """Parameters and passes. In `forward`, rows of a step are windows."""

    def __init__(self, seed: int = 11):
        random = np.random.default_rng(seed)
        normal = lambda *shape, scale: random.normal(0, scale, shape).astype(np.float32)
        self.parameters = {
            "word": normal(SLOTS, WIDTH, scale=0.05),
            "char": normal(SLOTS, WIDTH, scale=0.05),
            "inward": normal(2 * WIDTH, 6 * STATE, scale=0.4),
            "offset": np.zeros((1, 6 * STATE), np.float32),
            "ahead": normal(STATE, 3 * STATE, scale=0.3),
            "back": normal(STATE, 3 * STATE, scale=0.3),
            "attention": normal(2 * STATE, 1, scale=0.3),
            "outward": normal(2 * STATE, 1, scale=0.3),
            "bias": np.zeros((1, 1), np.float32),
        }
        # Weights of a document's highest and mean window logit, and their offset.
        self.pooling = np.array([1.0, 0.0, 0.0])

    def inputs(self, words: Words) -> np.ndarray:
        """The input vector of each distinct word."""
        count = np.diff(words.char_bounds)
        chars = segment_sums(self.parameters["char"][words.char_slots], words.char_bounds)
        chars = (chars / np.sqrt(np.maximum(count, 1))[:, None]).astype(np.float32)
        return np.hstack([self.parameters["word"][words.word_slots], chars])

    def projected(self, inputs: np.ndarray) -> np.ndarray:
        """Inputs through the gates' weights, with a last row for steps without a word."""
        out = inputs @ self.parameters["inward"] + self.parameters["offset"]
        return np.vstack([out, np.zeros((1, out.shape[1]), np.float32)])

    def _pass(self, gates: np.ndarray, ids: np.ndarray, there: np.ndarray, weights: np.ndarray, order, keep: list | None) -> np.ndarray:
        state = np.zeros((ids.shape[1], STATE), np.float32)
        states = np.empty((*ids.shape, STATE), np.float32)
        whole = there.all(axis=1)
        for t in order:
            given, own = gates[ids[t]], state @ weights
            update_reset = sigmoid(given[:, : 2 * STATE] + own[:, : 2 * STATE])
            update, reset = update_reset[:, :STATE], update_reset[:, STATE:]
            fresh = np.tanh(given[:, 2 * STATE :] + reset * own[:, 2 * STATE :])
            after = fresh + update * (state - fresh)
            if not whole[t]:
                after = np.where(there[t][:, None], after, state)
            if keep is not None:
                keep.append((t, state, update, reset, fresh, own[:, 2 * STATE :]))
            states[t] = state = after
        return states

    def forward(self, gates: np.ndarray, ids: np.ndarray, there: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """The logit of each window."""
        parameters = self.parameters
        memory = ([], []) if keep is not None else (None, None)
        steps = range(len(ids))
        states = np.concatenate([
            self._pass(gates[:, : 3 * STATE], ids, there, parameters["ahead"], steps, memory[0]),
            self._pass(gates[:, 3 * STATE :], ids, there, parameters["back"], reversed(steps), memory[1]),
        ], axis=2)
        weight = np.where(there, (states @ parameters["attention"])[:, :, 0], -30)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = (states * weight[:, :, None]).sum(axis=0)
        if keep is not None:
            keep.update(memory=memory, states=states, weight=weight, pooled=pooled)
        return (pooled @ parameters["outward"] + parameters["bias"])[:, 0]

    def gradients(self, words: Words, inputs: np.ndarray, ids: np.ndarray, there: np.ndarray, keep: dict, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the loss, given its derivative by each window's logit."""
        parameters, states, weight = self.parameters, keep["states"], keep["weight"]
        error = error[:, None].astype(np.float32)
        out = {"outward": keep["pooled"].T @ error, "bias": error.sum(keepdims=True)}
        by_pooled = error @ parameters["outward"].T
        by_weight = (states * by_pooled).sum(axis=2)
        by_score = weight * (by_weight - (weight * by_weight).sum(axis=0))
        out["attention"] = np.einsum("tbs,tb->s", states, by_score)[:, None]
        by_state = weight[:, :, None] * by_pooled + by_score[:, :, None] * parameters["attention"][:, 0]
        by_gates = np.zeros((*ids.shape, 6 * STATE), np.float32)
        for side, name in enumerate(("ahead", "back")):
            own = slice(side * STATE, (side + 1) * STATE)
            out[name] = np.zeros_like(parameters[name])
            carried = np.zeros((ids.shape[1], STATE), np.float32)
            for t, before, update, reset, fresh, recalled in reversed(keep["memory"][side]):
                total = carried + by_state[t][:, own]
                live = there[t][:, None]
                by_after = np.where(live, total, 0)
                by_fresh = by_after * (1 - update) * (1 - fresh**2)
                by_update = by_after * (before - fresh) * update * (1 - update)
                by_reset = by_fresh * recalled * reset * (1 - reset)
                recurrent = np.hstack([by_update, by_reset, by_fresh * reset])
                out[name] += before.T @ recurrent
                carried = by_after * update + recurrent @ parameters[name].T + np.where(live, 0, total)
                by_gates[t, :, side * 3 * STATE : (side + 1) * 3 * STATE] = np.hstack([by_update, by_reset, by_fresh])
        distinct = len(words.word_slots)
        by_word = scatter_rows(ids.ravel(), by_gates.reshape(-1, 6 * STATE), distinct + 1)[:distinct]
        out["offset"] = by_word.sum(axis=0, keepdims=True)
        out["inward"] = inputs.T @ by_word
        by_input = by_word @ parameters["inward"].T
        out["word"] = scatter_rows(words.word_slots, by_input[:, :WIDTH], SLOTS)
        count = np.diff(words.char_bounds)
        shares = by_input[:, WIDTH:] / np.sqrt(np.maximum(count, 1))[:, None].astype(np.float32)
        out["char"] = scatter_rows(words.char_slots, np.repeat(shares, count, axis=0), SLOTS)
        return out

    def window_logits(self, words: Words, first: np.ndarray, length: np.ndarray, block: int = 2048) -> np.ndarray:
        gates = self.projected(self.inputs(words))
        out = np.zeros(len(first), np.float32)
        for at in range(0, len(first), block):
            ids, there = _steps(words.ids, first[at : at + block], length[at : at + block], len(gates) - 1)
            out[at : at + block] = self.forward(gates, ids, there)
        return out

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """What `pooling` weighs, for each text."""
        words = read_words(texts)
        first, length, ranges = windows(words.bounds)
        return _pooled(self.window_logits(words, first, length), ranges)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.pooled(texts) @ self.pooling)


def _pooled(logits: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    highest = np.maximum.reduceat(logits, ranges[:-1])
    mean = np.add.reduceat(logits.astype(np.float64), ranges[:-1]) / np.diff(ranges)
    return np.stack([highest, mean, np.ones(len(mean))], axis=1)


def _evidence(slots: np.ndarray, bounds: np.ndarray, doc: np.ndarray, used: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much more often documents with a slot are toxic, as a log ratio, shrunken where
    few documents have it and 0 below four. `doc` and `used` pair documents with the words
    in them; a word's slots are a range of `slots`."""
    ones, seen = np.zeros(SLOTS), np.zeros(SLOTS)
    edges = np.searchsorted(doc, np.arange(0, len(target) + 256, 256))
    for low, high in zip(edges[:-1], edges[1:]):
        places, starts = _ranges(bounds, used[low:high])
        pairs = np.unique(np.repeat(doc[low:high], np.diff(starts)) * SLOTS + slots[places])
        ones += np.bincount(pairs % SLOTS, target[pairs // SLOTS], SLOTS)
        seen += np.bincount(pairs % SLOTS, minlength=SLOTS)
    rest = seen - ones
    ratio = np.log((ones + 0.5) / (target.sum() + 1)) - np.log((rest + 0.5) / (len(target) - target.sum() + 1))
    return (np.clip(ratio, -3, 3) * np.maximum(seen - 3, 0) / (seen + 3)).astype(np.float32)


def fit(texts: pa.Array, target: np.ndarray, share: float, epochs: int = 12, batch: int = 64) -> Network:
    """Train on bounded texts. A document's logit is midway between its windows' highest and
    mean, as its label does not say where it is toxic. With one class only, the score is the labels' share."""
    network = Network()
    if len(np.unique(target)) < 2:
        network.pooling = np.array([0.0, 0.0, prior_shift(share, 0.5)])
        return network
    words = read_all_words(texts)
    first, length, ranges = windows(words.bounds)
    spread = [np.unique(np.linspace(a, b - 1, min(b - a, SAMPLE_WINDOWS)).astype(int)) for a, b in zip(ranges[:-1], ranges[1:])]
    long = np.flatnonzero(np.diff(ranges) > SAMPLE_WINDOWS)
    owner = np.repeat(np.arange(len(target)), np.diff(words.bounds))
    pairs = np.unique(owner * len(words.word_slots) + words.ids)
    owner, used = pairs // len(words.word_slots), pairs % len(words.word_slots)
    parameters = network.parameters
    # Vectors start from each slot's evidence; training refines them with the rest.
    parameters["word"][:, 0] = _evidence(words.word_slots, np.arange(len(words.word_slots) + 1), owner, used, target)
    parameters["char"][:, 0] = _evidence(words.char_slots, words.char_bounds, owner, used, target)
    optimiser = Adam(parameters, 0.01)
    random = np.random.default_rng(5)
    order = np.zeros(0, int)
    for _ in range(max(40, epochs * len(target) // batch)):
        if len(order) < batch:
            order = np.r_[order, random.permutation(len(target))]
            # A short toxic passage may lie between the windows that are spread over a long text.
            every, starts = _ranges(ranges, long)
            logits = network.window_logits(words, first[every], length[every])
            kept = spread.copy()
            for i, low, high in zip(long, starts[:-1], starts[1:]):
                kept[i] = np.union1d(spread[i], every[low + logits[low:high].argmax()])
        some, order = order[:batch], order[batch:]
        chosen = np.concatenate([kept[i] for i in some])
        edges = np.r_[0, np.cumsum([len(kept[i]) for i in some])]
        used, local = np.unique(_steps(words.ids, first[chosen], length[chosen], len(words.word_slots))[0], return_inverse=True)
        used = used[used < len(words.word_slots)]
        places, char_bounds = _ranges(words.char_bounds, used)
        part = Words(local, words.bounds, words.word_slots[used], words.char_slots[places], char_bounds)
        there = np.arange(int(length[chosen].max(initial=1)))[:, None] < length[chosen][None, :]
        ids = local.reshape(there.shape)
        inputs = network.inputs(part)
        gates, keep = network.projected(inputs), {}
        logits = network.forward(gates, ids, there, keep)
        top = np.array([a + logits[a:b].argmax() for a, b in zip(edges[:-1], edges[1:])])
        count = np.diff(edges)
        whole = (logits[top] + np.add.reduceat(logits, edges[:-1]) / count) / 2
        wrong = (sigmoid(whole) - target[some]) / (2 * len(some))
        error = np.repeat(wrong / count, count)
        error[top] += wrong
        optimiser.step(network.gradients(part, inputs, ids, there, keep, error))
    table = pa.RecordBatch.from_arrays([texts], names=["text"])
    pooled = np.concatenate([network.pooled(part.column("text")) for part in text_slices([table], "text")])
    pooling = {"w": network.pooling}
    weigh = Adam(pooling, 0.02)
    for _ in range(600):
        error = sigmoid(pooled @ network.pooling) - target
        weigh.step({"w": pooled.T @ error / len(target) + 1e-3 * network.pooling * [1, 1, 0]})
    network.pooling[2] += prior_shift(share, float(target.mean()))
    return network


def train(
    documents: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text", id_column: str = "doc_id", per_class: int = 1500
) -> Network:
    """Learn from at most `per_class` documents of each class (none over LONGEST_SAMPLE
    characters), outside the held-out fold. Only this sample reaches the driver."""
    narrow = documents.select(F.col(id_column), F.col(text).alias("_text")).where(
        F.coalesce(F.length("_text"), F.lit(0)) <= LONGEST_SAMPLE
    )
    rows, share = labelled_sample(narrow, labels, label, per_class, id_column)
    table = rows.orderBy(id_column).toArrow()
    return fit(table["_text"].combine_chunks(), table["target"].to_numpy(), share)


def toxicity_score(spark: SparkSession, network: Network, text: Column) -> Column:
    """The chance, from 0 to 1, that a text is toxic, as a column of its documents.

    Null texts and texts without words count as one empty window; equal texts have equal scores.
    """
    shared = spark.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            batch = pa.RecordBatch.from_arrays([texts], names=["text"])
            parts = [shared.value.scores(part.column("text")) for part in text_slices([batch], "text")]
            yield pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    return score(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out (not learned from), score, predicted."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    network = train(documents, spark.read.parquet(table_path(data_dir, "labels")))
    scored = documents.select(
        "doc_id", (fold("doc_id") == 0).alias("held_out"), toxicity_score(spark, network, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
