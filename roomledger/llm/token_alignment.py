"""Alignment of the tokens that two tokenizers cut a text into.

Both tokenizers split the same bytes. Wherever a token of each ends at the same byte, the two
tokens are linked, and the text is cut there into groups: the smallest runs of tokens that
stand for the same bytes in both vocabularies. Corpus-wide counts of linked ids tell which id
of one vocabulary usually stands for an id of the other, which is what a model needs that
changes its tokenizer or learns from a teacher with another one.

The links of all texts of a batch are found in lockstep. The texts are laid end to end on one
axis of bytes and divided into strips; each strip is a lane with one pointer into either list
of tokens. Every step compares the ends at all pointers at once, records a link and a cut for
the lanes where they agree, moves the pointer that lies behind (or both), and leaves out the
lanes that are done. Strips keep the lanes about equally long, so a very long text takes no
more steps than a short one.

Null and empty texts, and texts that one of the tokenizers does not give back byte for byte,
have no tokens. Repeated rows are texts of their own. No rows give no rows.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.words import staged_texts, text_slices
from roomledger.session import fresh_dir
from roomledger.sources.tables import stage, table_path

STRIP_BYTES = 256
# At most this many pairs of ids are broadcast with their counts; all others are joined.
BROADCAST_PAIRS = 1 << 19

# How byte-level vocabularies split a text before merging, and the characters they write for
# bytes: printable ones stand for themselves, the others follow from code point 256.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def _byte_of_character() -> dict[str, int]:
    others = [byte for byte in range(256) if byte not in set(PRINTABLE)]
    return {chr(byte): byte for byte in PRINTABLE} | {chr(256 + k): byte for k, byte in enumerate(others)}


class ByteLevelTokens:
    """A byte-level vocabulary (a tokenizers JSON file), without its special tokens.

    Such a file lists merges by priority; where ids follow that order, the ids themselves are
    the priorities, which is the form the encoder takes.
    """

    def __init__(self, definition: bytes):
        parsed = json.loads(definition)
        special = {token["content"] for token in parsed["added_tokens"]}
        byte_of = _byte_of_character()
        vocabulary = {text: number for text, number in parsed["model"]["vocab"].items() if text not in special}
        merged = ["".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in parsed["model"]["merges"]]
        order = [vocabulary[text] for text in merged]
        if order != sorted(order) or parsed["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("expected a byte-level vocabulary whose ids follow its merges")
        ranks = {bytes(byte_of[c] for c in text): number for text, number in vocabulary.items()}
        self._encoding = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, number in ranks.items():
            self.pieces[number] = piece

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokens:
    """A sentence-piece model. It puts the blank before a text by itself."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        numbers = range(self._model.get_piece_size())
        self.pieces = [self._bytes(number) for number in numbers]

    def _bytes(self, number: int) -> bytes:
        piece = self._model.id_to_piece(number)
        if self._model.is_byte(number):
            return bytes([int(piece[3:5], 16)])
        return piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in one array, and where each list starts (plus the end)."""
    bounds = np.zeros(len(lists) + 1, np.int64)
    np.cumsum([len(numbers) for numbers in lists], out=bounds[1:])
    flat = np.empty(bounds[-1], np.int64)
    for numbers, start, stop in zip(lists, bounds, bounds[1:]):
        flat[start:stop] = numbers
    return flat, bounds


class _Pieces:
    """Texts of token ids, joined with one gather."""

    def __init__(self, pieces: list[bytes]):
        self._table = pa.array(pieces, pa.large_binary())
        self.lengths = np.array([len(piece) for piece in pieces], np.int64)

    def joined(self, numbers: np.ndarray) -> memoryview:
        taken = self._table.take(pa.array(numbers))
        data = taken.buffers()[2]
        return memoryview(b"" if data is None else data)


def matching_ends(ends_a: np.ndarray, ends_b: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the entries that two increasing lists share, found in lockstep.

    `bounds` divide the values into strips (from, up to and including), one lane each.
    """
    starts_a, starts_b = np.searchsorted(ends_a, bounds, "right"), np.searchsorted(ends_b, bounds, "right")
    a, stop_a, b, stop_b = starts_a[:-1], starts_a[1:], starts_b[:-1], starts_b[1:]
    links_a, links_b = [], []
    while True:
        going = (a < stop_a) & (b < stop_b)
        if not going.all():
            a, stop_a, b, stop_b = a[going], stop_a[going], b[going], stop_b[going]
        if not len(a):
            break
        end_a, end_b = ends_a[a], ends_b[b]
        cut = end_a == end_b
        links_a.append(a[cut])
        links_b.append(b[cut])
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
    if not links_a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Links never cross, so both lists in order belong together again.
    return np.sort(np.concatenate(links_a)), np.sort(np.concatenate(links_b))


class Aligner:
    """Aligns batches of texts between two tokenizers."""

    def __init__(self, first: ByteLevelTokens, second: PieceTokens):
        self.first, self.second = first, second
        self._first, self._second = _Pieces(first.pieces), _Pieces(second.pieces)
        most = max(len(first.pieces), len(second.pieces))
        self._numbers = pa.array([f"{number}{mark}" for number in range(most) for mark in ",|;"], pa.large_string())

    def _tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids and bounds of both tokenizers; none for texts that one does not give back."""
        kept = np.array([len(text) > 0 for text in texts], bool)
        found = []
        for tokenizer, pieces in ((self.first, self._first), (self.second, self._second)):
            flat, bounds = _flat(tokenizer.encode(texts))
            at = np.r_[0, np.cumsum(pieces.lengths[flat])][bounds]
            joined = pieces.joined(flat)
            for k, text in enumerate(texts):
                kept[k] = kept[k] and bytes(joined[at[k] : at[k + 1]]) == b" " + text.encode()
            found.append((flat, np.diff(bounds)))
        return tuple(part for flat, sizes in found for part in (flat[np.repeat(kept, sizes)], np.r_[0, np.cumsum(sizes * kept)]))

    def _written(self, a: np.ndarray, b: np.ndarray, links_a: np.ndarray, links_b: np.ndarray) -> tuple[memoryview, np.ndarray]:
        """All groups as text (`a1,a2|b1;a3|b2,b3;`), and where each token of the first
        tokenizer starts in it, plus the end."""
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[links_a], last_b[links_b] = 1, 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        place_a = np.arange(len(a)) + np.r_[0, links_b + 1][group_a]
        place_b = np.arange(len(b)) + (links_a + 1)[group_b]
        marks = np.empty(len(a) + len(b), np.int64)
        marks[place_a], marks[place_b] = 3 * a + last_a, 3 * b + 2 * last_b
        taken = self._numbers.take(pa.array(marks))
        offsets = np.frombuffer(taken.buffers()[1], np.int64)[: len(marks) + 1]
        return memoryview(taken.buffers()[2] or b""), offsets[np.r_[place_a, len(marks)]]

    def align(self, texts: list[str]) -> dict[str, list]:
        """For each text the numbers of tokens, groups and links, the digest of its groups, and
        its distinct linked id pairs (id of the first * 2^32 + id of the second) with how often
        each is linked."""
        a, bounds_a, b, bounds_b = self._tokens(texts)
        ends_a, ends_b = np.cumsum(self._first.lengths[a]), np.cumsum(self._second.lengths[b])
        text_ends = np.r_[0, ends_a][bounds_a]
        strips = np.unique(np.r_[text_ends, np.arange(0, text_ends[-1], STRIP_BYTES)])
        links_a, links_b = matching_ends(ends_a, ends_b, strips)
        cuts = np.unique(ends_a[links_a])
        links, groups = np.searchsorted(links_a, bounds_a), np.searchsorted(cuts, text_ends, "right")
        written, at = self._written(a, b, links_a, links_b)
        pairs = (a[links_a] << 32) | b[links_b]
        out = {name: [] for name in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times")}
        for k in range(len(texts)):
            distinct, times = np.unique(pairs[links[k] : links[k + 1]], return_counts=True)
            start, stop = at[bounds_a[k]], at[bounds_a[k + 1]]
            out["n_a"].append(int(bounds_a[k + 1] - bounds_a[k]))
            out["n_b"].append(int(bounds_b[k + 1] - bounds_b[k]))
            out["n_groups"].append(int(groups[k + 1] - groups[k]))
            out["n_links"].append(int(links[k + 1] - links[k]))
            out["groups_sha256"].append(hashlib.sha256(written[start : stop - 1]).hexdigest() if stop > start else "")
            out["pairs"].append(distinct)
            out["times"].append(times)
        return out


ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def aligned_texts(documents: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """Align every text of `documents` (doc_id, text): one row each, in the form of `Aligner.align`.

    The tokenizers come as the contents of their files and are broadcast, so executors need
    none of the driver's folders.
    """
    spark = documents.sparkSession
    files = spark.sparkContext.broadcast((byte_level, pieces))

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for part in text_slices(batches, "text"):
            aligner = aligner or Aligner(ByteLevelTokens(files.value[0]), PieceTokens(files.value[1]))
            found = aligner.align([text or "" for text in part.column("text").to_pylist()])
            arrays = {name: pa.array(found[name], pa.list_(pa.int64()) if name in ("pairs", "times") else None) for name in found}
            arrays["groups_sha256"] = pa.array(found["groups_sha256"], pa.string())
            yield pa.RecordBatch.from_pydict({"row": part.column("row"), "doc_id": part.column("doc_id")} | arrays)

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(align, ALIGNED)


def pair_counts(links: DataFrame) -> DataFrame:
    """Corpus-wide count of each linked id pair, and whether no other pair of the same second
    id has a higher one. `links` has pair and times."""
    counted = links.groupBy("pair").agg(F.sum("times").alias("count"))
    second = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    counted = stage(links.sparkSession, counted.withColumn("second", second), fresh_dir(links.sparkSession, "linked-pairs"))
    highest = counted.groupBy("second").agg(F.max("count").alias("highest"))
    return counted.join(highest, "second").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def token_alignment(documents: DataFrame, byte_level: bytes, pieces: bytes, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Align every text between a byte-level and a sentence-piece tokenizer.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links whose pair is the most frequent
    of its second id, ties included), count_sum (the corpus-wide counts of its links, added
    up) and groups_sha256.

    Pairs that hold at least one of `broadcast_pairs` equal parts of all links are looked up
    by broadcast: there are at most that many. The rest, none of them frequent, is joined.
    """
    spark, folder = documents.sparkSession, fresh_dir(documents.sparkSession, "alignment")
    aligned = staged_texts(aligned_texts(documents, byte_level, pieces), f"{folder}/texts")
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")
    )
    counts = stage(spark, pair_counts(links), f"{folder}/counts")
    total = aligned.agg(F.sum("n_links")).first()[0] or 0
    frequent = F.col("count") * broadcast_pairs >= total
    looked_up = links.join(F.broadcast(counts.where(frequent)), "pair", "left")
    rare = looked_up.where(F.col("count").isNull()).select("row", "pair", "times").join(counts.where(~frequent), "pair")
    values = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")]
    columns = ["row", "times", "count", "best"]
    found = looked_up.where(F.col("count").isNotNull()).select(*columns).union(rare.select(*columns)).groupBy("row").agg(*values)
    return aligned.drop("pairs", "times").join(found, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
    )


def document_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Align all documents between the byte-level and the sentence-piece vocabulary in the
    folder `tokenizers` (by default the one that TOKENIZER_DIR names)."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = [_read(os.path.join(folder, name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return token_alignment(spark.read.parquet(table_path(data_dir, "documents")), *files)
