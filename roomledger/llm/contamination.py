"""Training documents that contain benchmark items, whole or edited.

Word n-grams of the items are looked up in every document. How often each occurs in the
corpus is counted first; all that occur are seeds, since an edited copy may keep only common
ones. Where a seed occurs, the passage around it is aligned with the item (Smith-Waterman
over words), so copies with words changed, added or left out still score high. Passages
around rare seeds come first; others are aligned only if they have enough of the item's words
to score as high. A phrase that many items share leads only to those of them that have another
telling word in the document. The benchmark is taken in blocks of bounded size, each of which meets all
documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.words import LETTERS, gram_hashes, text_slices, word_hashes
from roomledger.sources.tables import table_path

WIDTH = 3  # words of a seed
BLOCK_BYTES = 8 << 20  # of item text that meets the documents at once
MATCH, OTHER, GAP = 2, -1, -1
HITS = 1 << 20  # pairs of a seed's place and an item that are held at once
SHARED = 8  # items with one seed from which on their telling words are looked up first
_FILTER = (1 << 22) - 1


@dataclass
class Items:
    """Benchmark items as word hashes, and their n-grams sorted by hash. `counts` says how
    often the corpus has each n-gram. `telling` has each item's rarest words, sorted, and
    `teller` their items: a passage with none of an item's telling words scores too low."""

    ids: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    grams: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    counts: np.ndarray
    telling: np.ndarray
    teller: np.ndarray

    @cached_property
    def codes(self) -> np.ndarray:
        """The first index of each seed's n-gram and its item, as one ascending number."""
        return np.searchsorted(self.grams, self.grams) * len(self.ids) + self.owner

    def lookup(self) -> np.ndarray:
        """A table that is true for the low bits of every seed, to pass over other words."""
        table = np.zeros(_FILTER + 1, bool)
        table[(self.grams & np.uint64(_FILTER)).astype(np.int64)] = True
        return table


def _telling_words(words: np.ndarray, bounds: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """So many of each item's words, rarest among all items first, that an alignment without
    any of them matches less than the share `least` of the item. Sorted, with their items."""
    _, kind, counts = np.unique(words, return_inverse=True, return_counts=True)
    owner, sizes = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), np.diff(bounds)
    order = np.lexsort((counts[kind], owner))
    enough = sizes - np.ceil(least * sizes - 1e-9).astype(np.int64) + 1
    order = order[np.arange(len(words)) - bounds[owner] < enough[owner]]
    order = order[np.argsort(words[order], kind="stable")]
    return words[order], owner[order]


def read_items(items: pa.Table, least: float) -> Items:
    words, bounds = word_hashes(items["text"], LETTERS)
    grams = gram_hashes(words, WIDTH)
    owner = np.searchsorted(bounds, np.arange(len(grams)), "right") - 1
    whole = np.arange(len(grams)) + WIDTH <= bounds[owner + 1]
    order = np.flatnonzero(whole)[np.argsort(grams[whole], kind="stable")]
    place = (np.arange(len(grams)) - bounds[owner])[order]
    return Items(items["id"].combine_chunks(), words, bounds, grams[order], owner[order], place, np.zeros(len(order), np.int64), *_telling_words(words, bounds, least))


def _hits(words: np.ndarray, bounds: np.ndarray, items: Items, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the documents' words whose n-gram is a seed, and the seed's first index."""
    grams = gram_hashes(words, WIDTH)
    at = np.flatnonzero(table[(grams & np.uint64(_FILTER)).astype(np.int64)])
    first = np.searchsorted(items.grams, grams[at])
    same = first < len(items.grams)
    same[same] = items.grams[first[same]] == grams[at[same]]
    at, first = at[same], first[same]
    inside = np.searchsorted(bounds, at, "right") == np.searchsorted(bounds, at + WIDTH - 1, "right")
    return at[inside], first[inside]


def seeds(counts: np.ndarray, items: Items) -> Items:
    """Keep the n-grams that the corpus has at all, with their counts."""
    keep = counts > 0
    return replace(items, grams=items.grams[keep], owner=items.owner[keep], place=items.place[keep], counts=counts[keep])


def align(passages: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each row of `passages` with the same row of `wanted`,
    and the column behind its end. A cell of 0 matches nothing."""
    rows, width = passages.shape
    steps = np.arange(width + 1, dtype=np.int32) * -GAP
    scores = np.zeros((rows, width + 1), np.int32)
    best, end = np.zeros(rows, np.int32), np.zeros(rows, np.int64)
    for j in range(wanted.shape[1]):
        same = (passages == wanted[:, j : j + 1]) & (passages != 0)
        now = np.maximum(scores + GAP, 0)
        np.maximum(now[:, 1:], scores[:, :-1] + np.where(same, MATCH, OTHER), out=now[:, 1:])
        # A gap in the item: the best cell to the left, less the words in between.
        scores = np.maximum.accumulate(now + steps, axis=1) - steps
        at = scores.argmax(axis=1)
        top = scores[np.arange(rows), at]
        better = top > best
        best[better], end[better] = top[better], at[better]
    return best, end


def _gather(words: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    span = np.arange(int((high - low).max()))
    at = low[:, None] + span
    return np.where(at < high[:, None], words[np.minimum(at, len(words) - 1)], np.uint64(0))


def _blocks(runs: np.ndarray, widths: np.ndarray) -> Iterator[np.ndarray]:
    """Cut `runs` into blocks of similar width and bounded size."""
    runs = runs[np.argsort(widths[runs], kind="stable")]
    while len(runs):
        some = runs[:256]
        some = some[: max(1, int((1 << 21) // max(1, widths[some].max())))]
        yield some
        runs = runs[len(some) :]


def shared_words(passages: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """How many words of each row of `wanted` the same row of `passages` has anywhere."""
    rows = np.arange(len(passages), dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    there, sought = np.sort((passages + rows).ravel()), wanted + rows
    return ((there[np.minimum(np.searchsorted(there, sought), len(there) - 1)] == sought) & (wanted != 0)).sum(axis=1)


def _expand(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index as often as `counts` says, and the number of its repeat from 0."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - np.r_[0, np.cumsum(counts)][index]


def _told(words: np.ndarray, bounds: np.ndarray, texts: np.ndarray, items: Items) -> np.ndarray:
    """Pairs of one of `texts` and an item with a telling word in it, as ascending numbers."""
    found = [np.zeros(0, np.int64)]
    for text in texts:
        own = np.unique(words[bounds[text] : bounds[text + 1]])
        first = np.searchsorted(items.telling, own)
        word, step = _expand(np.searchsorted(items.telling, own, "right") - first)
        found.append(text * len(items.ids) + np.unique(items.teller[first[word] + step]))
    return np.concatenate(found)


def _seed_pairs(words: np.ndarray, bounds: np.ndarray, items: Items, table: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of seeds and the seeds' indexes, one pair for each item that may be there, in
    parts of bounded size."""
    at, first = _hits(words, bounds, items, table)
    repeats = np.searchsorted(items.grams, items.grams[first], "right") - first
    text = np.searchsorted(bounds, at, "right") - 1
    asked = np.unique(text[repeats >= SHARED])
    told = _told(words, bounds, asked, items)
    near = np.searchsorted(told, text * len(items.ids))
    others = np.searchsorted(told, (text + 1) * len(items.ids)) - near
    fewer = np.isin(text, asked) & (others < repeats)
    counts = np.where(fewer, others, repeats)
    cuts = np.flatnonzero(np.diff(np.cumsum(counts) // HITS, prepend=0))
    for some in np.split(np.arange(len(at)), cuts):
        hit, step = _expand(counts[some])
        hit = some[hit]
        by_item = fewer[hit]
        codes = first[hit[by_item]] * len(items.ids) + told[near[hit[by_item]] + step[by_item]] % len(items.ids)
        start = np.searchsorted(items.codes, codes)
        pair, again = _expand(np.searchsorted(items.codes, codes, "right") - start)
        yield np.r_[at[hit[~by_item]], at[hit[by_item][pair]]], np.r_[(first[hit] + step)[~by_item], start[pair] + again]


def find_items(texts: pa.Array, items: Items, table: np.ndarray, least: float) -> tuple[np.ndarray, ...]:
    """Matches as arrays: text, item, score, first word and number of words of the passage."""
    words, bounds = word_hashes(texts, LETTERS)
    parts = [_best_passages(words, bounds, items, *pairs, least) for pairs in _seed_pairs(words, bounds, items, table)]
    text, item, score, begin, end = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((begin, -score, item, text))
    text, item, score, begin, end = (x[order] for x in (text, item, score, begin, end))
    single = np.ones(len(text), bool)
    single[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1])
    return text[single], item[single], score[single], (begin - bounds[text])[single], (end - begin)[single]


def _best_passages(words: np.ndarray, bounds: np.ndarray, items: Items, at: np.ndarray, seed: np.ndarray, least: float) -> tuple[np.ndarray, ...]:
    """Passages around the seeds at `at` that score at least `least`: text, item, score, first
    word and the word behind the last. The best of each text and item is among them."""
    item, text = items.owner[seed], np.searchsorted(bounds, at, "right") - 1
    start, size = at - items.place[seed], np.diff(items.bounds)[item]
    slack = size // 4 + 4
    # Seeds on neighbouring diagonals lead to one passage; a passage is aligned once.
    order = np.lexsort((start, item, text))
    text, item, start, size, slack, seed = (x[order] for x in (text, item, start, size, slack, seed))
    other = np.ones(len(text), bool)
    other[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1])
    new = other.copy()
    new[1:] |= start[1:] - start[:-1] > slack[1:] // 2
    run = np.flatnonzero(new)
    until = np.r_[run[1:], len(new)] - 1
    pair = np.cumsum(other)[run] - 1
    rarity = np.minimum.reduceat(items.counts[seed], run) if len(run) else run
    text, item, size, slack = text[run], item[run], size[run], slack[run]
    low = np.maximum(start[run] - slack, bounds[text])
    high = np.minimum(start[until] + size + slack, bounds[text + 1]) if len(run) else low
    widths = np.maximum(high - low, size)
    passages = lambda some: _gather(words, low[some], high[some])
    wanted = lambda some: _gather(items.words, items.bounds[item[some]], items.bounds[item[some] + 1])

    # No alignment matches more words than the passage shares with the item.
    most = np.zeros(len(run))
    for some in _blocks(np.arange(len(run)), widths):
        most[some] = shared_words(passages(some), wanted(some)) / size[some]
    score, begin, end = np.zeros(len(run)), low.copy(), high.copy()
    best = np.full(len(run), least)  # of each pair of a text and an item
    by_rarity = np.lexsort((rarity, pair))
    rarest = np.zeros(len(run), bool)
    rarest[by_rarity[np.diff(pair[by_rarity], prepend=-1) > 0]] = True
    for turn in (rarest, ~rarest):
        for some in _blocks(np.flatnonzero(turn & (most >= best[pair])), widths):
            top, stop = align(passages(some), wanted(some))
            score[some] = top / (MATCH * size[some])
            good = np.flatnonzero(score[some] >= least)
            if len(good):
                # The same alignment backwards ends where the passage begins.
                fine, upto = some[good], low[some[good]] + stop[good]
                reverse = lambda x, a, b: _gather(x[::-1], len(x) - b, len(x) - a)
                _, length = align(reverse(words, low[fine], upto), reverse(items.words, items.bounds[item[fine]], items.bounds[item[fine] + 1]))
                begin[fine], end[fine] = upto - length, upto
        np.maximum.at(best, pair, score)
    kept = np.flatnonzero(score >= least)
    return text[kept], item[kept], score[kept], begin[kept], end[kept]


def _count_grams(documents: DataFrame, items: Items) -> np.ndarray:
    """How often each of the block's n-grams occurs in all documents."""
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, table = np.zeros(len(shared.value.grams) + 1, np.int64), shared.value.lookup()
        for part in text_slices(batches, "text"):
            found += np.bincount(_hits(*word_hashes(part.column("text"), LETTERS), shared.value, table)[1], minlength=len(found))
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], names=["gram", "n"])

    rows = documents.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(items.grams), np.int64)
    counts[rows["gram"].to_numpy()] = rows["n"].to_numpy()
    # Equal n-grams are counted at the first of them.
    return counts[np.searchsorted(items.grams, items.grams)]


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", least: float = 0.5) -> Column:
    """For each document the benchmark items it contains: an array of (item, score,
    first_word, n_words), empty for clean and null texts.

    The score is the alignment's share of that of an exact copy; items from `least` up count.
    Repeated items are taken once. A copy is found by any WIDTH words in a row that it shares
    with the item, so items of fewer words match nothing.
    """
    items = benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).distinct()
    kind = items.schema["id"].dataType.simpleString()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    found = [F.array().cast(f"array<struct<item {kind}, score double, first_word long, n_words long>>")]
    for block in range(blocks):
        part = read_items(items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").toArrow(), least)
        found.append(_search(documents.sparkSession, F.col(text), seeds(_count_grams(documents.select(F.col(text).alias("text")), part), part), kind, least))
    return F.concat(*found)


def _search(spark: SparkSession, text: Column, items: Items, kind: str, least: float) -> Column:
    shared = spark.sparkContext.broadcast(items)

    @F.arrow_udf(f"array<struct<item {kind}, score double, first_word long, n_words long>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = shared.value.lookup()
        for texts in batches:
            parts = []
            for part in text_slices([pa.RecordBatch.from_arrays([texts], names=["text"])], "text"):
                owner, item, score, first, count = find_items(part.column("text"), shared.value, table, least)
                rows = pa.StructArray.from_arrays([shared.value.ids.take(pa.array(item)), *map(pa.array, (score, first, count))], names=["item", "score", "first_word", "n_words"])
                parts.append(pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32), rows))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.struct([("item", shared.value.ids.type), ("score", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64())])))

    return search(text)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each document and benchmark item in it: ids, score, and the passage's place."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    found = benchmark_matches(documents, spark.read.parquet(table_path(data_dir, "benchmark")))
    return documents.select("doc_id", F.explode(found).alias("found")).select(
        "doc_id", F.col("found.item").alias("item_id"), "found.score", "found.first_word", "found.n_words"
    )
