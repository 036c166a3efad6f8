"""License notices in texts, small misspellings included.

A notice is a phrase of lower-case words. Exact places are found by plain search. For places
with up to k edits the phrase is cut into k + 1 pieces: at least one piece must survive any k
edits, so pieces found exactly mark the only spots worth a look. There the regular
expression library's bounded-error matching decides, and reports span and edits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.words import LETTERS, LOWER, text_bytes, text_slices
from roomledger.sources.tables import table_path

_WORDS_ONLY = bytes(int(LOWER[b]) if LETTERS[LOWER[b]] else 0x20 for b in range(256))


@dataclass(frozen=True)
class Notice:
    """`base` notices are also reported on their own where they stand exactly. The words in
    `exact` must be free of edits; so must all numbers, as they tell versions apart."""

    phrase: str
    label: str
    base: bool = False
    exact: tuple[str, ...] = ()
    edits: int = field(init=False)
    pieces: tuple[bytes, ...] = field(init=False)

    def __post_init__(self):
        # One edit for each ten characters; short codes allow none.
        edits = len(self.phrase) // 10
        size = -(-len(self.phrase) // (edits + 1))
        object.__setattr__(self, "edits", edits)
        object.__setattr__(self, "pieces", tuple(self.phrase[i : i + size].encode() for i in range(0, len(self.phrase), size)))


NOTICES = (
    Notice("under the mit license", "mit", base=True, exact=("mit",)),
    Notice("apache license version 2", "apache-2", base=True),
    Notice("cc by nc", "cc-by-nc", base=True),
    Notice("cc by sa", "cc-by-sa"),
    Notice("cc by nd", "cc-by-nd"),
    Notice("gnu general public license", "gpl"),
    Notice("gnu lesser general public license", "lgpl", exact=("lesser",)),
    Notice("mozilla public license", "mpl"),
)


@dataclass(frozen=True)
class Place:
    label: str
    first_word: int
    n_words: int
    edits: int
    similarity: float
    passage: str


def _all(text: bytes, part: bytes) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


class SpacedText:
    """A text with one blank before, between and after its words. `word_at` numbers the word
    that begins behind the blank at each of some places."""

    def __init__(self, words: list[bytes]):
        self.text = b" %b " % b" ".join(words) if words else b""

    @cached_property
    def _blanks(self) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(self.text, np.uint8) == 0x20)

    def word_at(self, blanks: list[int]) -> list[int]:
        return np.searchsorted(self._blanks, blanks).tolist() if blanks else []


def exact_places(spaced: SpacedText, notice: Notice) -> list[int]:
    """First word of each place."""
    return spaced.word_at(list(_all(spaced.text, b" %b " % notice.phrase.encode())))


def _patterns(notice: Notice, cache: dict[str, tuple[regex.Pattern, regex.Pattern]] = {}) -> tuple[regex.Pattern, regex.Pattern]:
    """One pattern for the next place in a text, and one for the place with the fewest edits."""
    if notice.phrase not in cache:
        cache[notice.phrase] = tuple(regex.compile(rf"(?<= )(?{way}:(?:{regex.escape(notice.phrase)}){{1<=e<={notice.edits}}})(?= )") for way in "eb")
    return cache[notice.phrase]


def _edited(part: str, notice: Notice) -> Iterator[regex.Match]:
    """Edited places in text order, each with as few edits as it can be read with."""
    following, closest = _patterns(notice)
    numbers = lambda s: regex.findall(r"\d+", s)
    at = 0
    while match := following.search(part, at):
        match = closest.search(part, match.start(), match.end() + 1) or match
        found = match[0]
        if notice.phrase in found:
            at = match.start() + found.index(notice.phrase) + len(notice.phrase)
        elif found != found.strip() or numbers(found) != numbers(notice.phrase) or not set(notice.exact) <= set(found.split()):
            at = part.index(" ", match.start()) + 1  # the place sought may begin at the next word
        else:
            yield match
            at = match.end()


def edited_places(spaced: SpacedText, notice: Notice) -> list[Place]:
    """Places that differ from the phrase by one to `notice.edits` edits."""
    if not notice.edits:
        return []
    text = spaced.text
    reach = len(notice.phrase) + 4 * notice.edits + 2
    spots, spans = sorted({at for piece in notice.pieces for at in _all(text, piece)}), []
    for at in spots:
        low, high = max(0, at - reach), min(len(text), at + reach)
        if spans and low <= spans[-1][1]:
            spans[-1][1] = high
        else:
            spans.append([low, high])
    found, blanks = [], []
    for low, high in spans:
        part = text[low:high].decode(errors="surrogateescape")
        before, read = low, 0
        for match in _edited(part, notice):
            before, read = before + len(part[read : match.start()].encode(errors="surrogateescape")), match.start()
            found.append((match[0], sum(match.fuzzy_counts)))
            blanks.append(before - 1)
    out = []
    for at, (passage, edits) in zip(spaced.word_at(blanks), found):
        readable = passage.encode(errors="surrogateescape").decode(errors="replace")
        out.append(Place(notice.label, at, passage.count(" ") + 1, edits, 1 - edits / len(notice.phrase), readable))
    return out


def scan(text: bytes, notices: Iterable[Notice]) -> dict:
    """Everything reported about one text of translated bytes."""
    words = text.split()
    spaced = SpacedText(words)
    places, base, base_labels = [], [], set()
    for notice in notices:
        exact = exact_places(spaced, notice)
        count = notice.phrase.count(" ") + 1
        places += [Place(notice.label, at, count, 0, 1.0, notice.phrase) for at in exact]
        if notice.base and exact:
            base += exact
            base_labels.add(notice.label)
        places += edited_places(spaced, notice)
    return {
        "n_words": len(words), "n_base": len(base), "first_word": min(base, default=None), "last_word": max(base, default=None),
        "base_labels": ",".join(sorted(base_labels)), "labels": ",".join(sorted({p.label for p in places})),
        "score": max((p.similarity for p in places), default=0.0),
        "places": [vars(p) for p in sorted(places, key=lambda p: (p.first_word, p.label))],
    }


RESULT = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "places array<struct<label string, first_word long, n_words long, edits long, similarity double, passage string>>"
)
_ARROW = pa.struct([
    *[(n, pa.int64()) for n in ("n_words", "n_base", "first_word", "last_word")],
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ("places", pa.list_(pa.struct([
        ("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("edits", pa.int64()), ("similarity", pa.float64()), ("passage", pa.string()),
    ]))),
])


def license_notices(text: Column, notices: Sequence[Notice] = NOTICES) -> Column:
    """Notices of each text, as a struct: word count, number and range of exact base places,
    labels, the best similarity (0 without a notice) and every place with its passage. Words
    are numbered from 0. A null text is empty."""

    @F.arrow_udf(f"struct<{RESULT}>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = []
            for part in text_slices([pa.RecordBatch.from_arrays([texts], names=["text"])], "text"):
                data, bounds = text_bytes(part.column("text"))
                whole = data.tobytes().translate(_WORDS_ONLY)
                found += [scan(whole[a:b], notices) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.array(found, _ARROW)

    return search(text)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return documents.select("doc_id", license_notices(F.col("text")).alias("found")).select("doc_id", "found.*")
