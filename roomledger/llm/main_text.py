"""Main text of web pages: markup and what a host repeats.

A page is read as blocks of text. Elements that are never part of an article (menus, forms,
adverts, comments and the like, by tag or by class) are left out. Where a page marks its
article, the rest of that element is proposed as the text, and else all blocks are. Which of
them are boilerplate is then seen from the passages that recur across the host's pages. Blocks
without any words but theirs go:

- Where nothing is marked, passages that a good share of such pages have, or that a good share
  of the host's pages have in what markup leaves out.
- In a marked article, passages that a good share of the articles have and that a good share of
  the pages have outside of articles too, such as a notice that stands among the paragraphs.
  Articles quote and copy each other, and menus name them; either alone takes nothing away.

Repeated passages come from a suffix array. The tokens of a host's pages are joined to one
stream, its suffixes are sorted, and neighbours with long common prefixes show what recurs. A
host with much text is dealt out by page to several arrays. Each has enough pages to show what
is on a good share of them, so no host has to fit into one task.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.words import NOT_SPACE, text_slices, word_hashes
from roomledger.session import fresh_dir
from roomledger.sources.tables import stage, table_path

REPEAT = 8  # tokens of the shortest repeated passage
# Boilerplate is on at least so many pages of a host, and on this share of them.
PAGES, SHARE = 3, 0.25
# A host's pages share one suffix array up to so many tokens. Beyond, they are dealt out to
# several, but not to so many that one has fewer than ARRAY_PAGES pages on average. A token
# counts as TOKEN_BYTES of a page.
ARRAY_TOKENS, ARRAY_PAGES, TOKEN_BYTES = 50_000, 64, 6
# Whose passages a text holds: a page without a marked article, what markup leaves out, an article.
UNMARKED, LEFT_OUT, ARTICLE = range(3)
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|object|title)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)
    |<[a-z/!?][^>]*(?:>|\Z)""",
    re.S | re.I | re.X,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul caption".split()
)
SPACES = frozenset("br td th wbr img".split())
# Elements that hold no article text, and words of classes, ids and roles that say the same.
DROPPED = frozenset("nav footer aside form button menu dialog".split())
DROPPED_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies "
    "disqus footer login menu modal nav navbar navigation newsletter notice notices overlay pager pagination popup promo promoted "
    "related replies search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
# Words that such names may have besides, as in comment-list. With any other word, as in
# share-price, a name is about something else.
NEUTRAL_NAMES = frozenset(
    "area articles bar block body bottom box button buttons container content form group header icons inner item items left link links list "
    "main media outer page panel post posts primary right secondary section side site slot stories text top unit wrap wrapper".split()
)
# Names like has-sidebar tell what a page looks like, not what the element is.
STATES = ("has-", "no-", "with-", "without-", "is-", "not-")
ENCLOSING = frozenset("article main body html".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


def _dropped(tag: str, rest: str) -> bool:
    if tag in DROPPED:
        return True
    if "=" not in rest or tag in ENCLOSING:
        return False
    names = " ".join(a or b or c for a, b, c in NAMES.findall(rest)).lower().split()
    parts = [set(re.findall(r"[^\W\d_]+", name)) for name in names if not name.startswith(STATES)]
    return any(part & DROPPED_NAMES and part <= DROPPED_NAMES | NEUTRAL_NAMES for part in parts)


def read_blocks(page: str) -> tuple[list[str], list[str]]:
    """Blocks of the marked article, or else all blocks that may be one."""
    return read_page(page)[:2]


def read_page(page: str) -> tuple[list[str], list[str], str]:
    """Blocks of the marked article, or else all blocks that may be one, and the text left out.

    The article is what article elements hold, or what the main element holds beside them if
    that is more: a story may be followed by teasers that are articles of their own. In a header only the headings count. An element that is never closed ends with its article
    or page."""
    zones: dict[str, list[str]] = {"article": [], "main": [], "": []}
    depth = {"article": 0, "main": 0}
    pieces: list[str] = []
    left_out: list[str] = []
    skipping, level, header, heading, at = "", 0, 0, False, 0

    def flush() -> None:
        if pieces:
            text = " ".join(entities.unescape("".join(pieces)).split())
            pieces.clear()
            if text:
                zones["article" if depth["article"] else "main" if depth["main"] else ""].append(text)

    def read(text: str) -> None:
        (pieces if not skipping and (heading or not header) else left_out).append(text)

    for found in MARKUP.finditer(page):
        if found.start() > at:
            read(page[at : found.start()])
        at = found.end()
        tag = found["tag"]
        if tag is None:
            continue
        tag, closing = tag.lower(), bool(found["end"])
        if tag in BLOCKS or tag in SPACES:
            left_out.append(" ")
        if skipping:
            # A paragraph has no paragraph inside: the next block ends it.
            if tag == skipping and (closing or tag != "p"):
                level += -1 if closing else 1
                if not level:
                    skipping = ""
                continue
            if not (closing and tag in ENCLOSING or skipping == "p" and tag in BLOCKS):
                continue
            skipping = ""
        if tag in SPACES:
            pieces.append(" ")
            continue
        if tag in BLOCKS:
            flush()
        if tag in HEADINGS:
            heading = not closing
        elif tag == "header":
            header = max(0, header - 1) if closing else header + 1
        elif tag in depth:
            depth[tag] = max(0, depth[tag] - 1) if closing else depth[tag] + 1
            header = 0 if closing else header
        elif not closing and _dropped(tag, found["rest"]) and not found["rest"].endswith("/"):
            skipping, level = tag, 1
    if at < len(page):
        read(page[at:])
    flush()
    marked = max(zones["article"], zones["main"], key=lambda blocks: sum(map(len, blocks)))
    beside = " ".join(entities.unescape("".join(left_out)).split())
    if not marked:
        return [], zones[""], beside
    return marked, [], " ".join([beside, *(block for blocks in zones.values() if blocks is not marked for block in blocks)])


def host_of(url: str | None) -> str:
    try:
        return (urlsplit(url or "").hostname or "").lower()
    except ValueError:
        return ""


def suffix_array(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the suffixes of `codes` start, in sorted order, and how many codes each has in
    common with the one before. The last code must occur nowhere else.

    Suffixes are ordered by their first 1, 2, 4, ... codes; each time only those that still
    tie are sorted again. A suffix's rank is the place of the first one it ties with."""
    places = np.arange(len(codes))
    order = np.argsort(codes, kind="stable")
    first = np.r_[True, np.diff(codes[order]) != 0]
    rank = np.empty(len(codes), np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, places, 0))
    ranks, width = [], 1
    tied = order[~(first & np.r_[first[1:], True])]
    while len(tied):
        ranks.append(rank.copy())
        following = rank[tied + width]
        by_both = np.lexsort((following, rank[tied]))
        tied, following = tied[by_both], following[by_both]
        old = rank[tied]
        new_old = np.r_[True, np.diff(old) != 0]
        first = new_old | np.r_[True, np.diff(following) != 0]
        at = places[: len(tied)]
        rank[tied] = old + np.maximum.accumulate(np.where(first, at, 0)) - np.maximum.accumulate(np.where(new_old, at, 0))
        tied = tied[~(first & np.r_[first[1:], True])]
        width *= 2
    order = np.empty(len(codes), np.int64)
    order[rank] = places
    common = np.zeros(len(codes), np.int64)
    before, after = order[:-1], order[1:]
    for step in reversed(range(len(ranks))):
        shared = common[1:]
        shared += (ranks[step][before + shared] == ranks[step][after + shared]).astype(np.int64) << step
    return order, common


def repeated_tokens(tokens: np.ndarray, bounds: np.ndarray, pages: np.ndarray, kinds: np.ndarray | None = None) -> np.ndarray:
    """Which tokens lie in a passage of REPEAT or more that is on many of the pages. Texts are
    ranges of `tokens`; `pages` numbers each text's page from 0, as a page may be repeated.

    `kinds` tells whose passages a text holds, by default UNMARKED. Many pages are a share of
    those with a text of that kind. Articles must share a passage with each other, too."""
    kinds = np.zeros(len(pages), np.int64) if kinds is None else kinds
    lengths = np.diff(bounds)
    distinct, codes = np.unique(tokens, return_inverse=True)
    # A code of its own ends each text, so no common prefix goes beyond.
    stream = np.insert(codes, bounds[1:], len(distinct) + np.arange(len(lengths)))
    page = np.repeat(pages, lengths + 1)
    order, common = suffix_array(stream)
    passage = np.cumsum(common < REPEAT) - 1
    kind = np.repeat(kinds, lengths + 1)[order]

    def on_many(one: int) -> np.ndarray:
        count, held = len(np.unique(pages[kinds == one])), kind == one
        holders = np.unique(passage[held] * (pages.max(initial=0) + 1) + page[order[held]]) // (pages.max(initial=0) + 1)
        return np.bincount(holders, minlength=len(order)) >= max(PAGES, SHARE * count)

    beside = on_many(UNMARKED) | on_many(LEFT_OUT)
    starts = order[beside[passage] & ((kind != ARTICLE) | on_many(ARTICLE)[passage])]
    steps = np.bincount(starts, minlength=len(stream) + REPEAT) - np.bincount(starts + REPEAT, minlength=len(stream) + REPEAT)
    return np.delete(np.cumsum(steps)[: len(stream)] > 0, bounds[1:] + np.arange(len(lengths)))


def own_blocks(blocks: list[str], repeated: np.ndarray) -> str:
    """The blocks that repeated passages do not cover as a whole. A page without any block of
    its own stays."""
    ends = np.cumsum([len(block.split()) for block in blocks])
    return "\n".join([b for b, own in zip(blocks, np.split(~repeated, ends[:-1])) if own.any()] or blocks)


def _hosts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hosts = pa.array([host_of(url) for url in batch.column("url").to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([hosts, batch.column("size")], names=["host", "size"])


PARSED = "page long, page_id long, url string, host string, marked boolean, blocks array<string>, left_out string"
_BLOCKS = pa.list_(pa.string())


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "html"):
        found = [read_page(page or "") for page in part.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [
                *(part.column(name) for name in ("page", "page_id", "url")),
                pa.array([host_of(url) for url in part.column("url").to_pylist()], pa.string()),
                pa.array([bool(marked) for marked, _, _ in found]),
                pa.array([marked or others for marked, others, _ in found], _BLOCKS),
                pa.array([left_out for _, _, left_out in found], pa.string()),
            ],
            names=["page", "page_id", "url", "host", "marked", "blocks", "left_out"],
        )


def _clean(pages: pa.Table) -> pa.Table:
    """Texts of pages that share a suffix array."""
    blocks = pages.column("blocks").to_pylist()
    texts = [" ".join(b) for b in blocks] + pages.column("left_out").to_pylist()
    tokens, bounds = word_hashes(pa.array(texts, pa.string()), NOT_SPACE)
    _, page = np.unique(pages.column("page").to_numpy(), return_inverse=True)
    marked = pages.column("marked").to_numpy()
    kinds = np.concatenate([np.where(marked, ARTICLE, UNMARKED), np.full(len(marked), LEFT_OUT)])
    repeated = np.split(repeated_tokens(tokens, bounds, np.tile(page, 2), kinds), bounds[1:-1])
    texts = pa.array([own_blocks(b, r) for b, r in zip(blocks, repeated)], pa.string())
    return pages.select(["page_id", "url"]).append_column("text", texts)


def main_texts(pages: DataFrame) -> DataFrame:
    """Main text of each page (page_id, url, html): page_id, url, text, n_chars.

    Blocks stand in page order on lines of their own, with single blanks inside. Null html,
    and pages without article text, give an empty text. Every row gives one row; rows that
    repeat a page do not count as further pages. Texts are shuffled once, by host.
    """
    spark, folder = pages.sparkSession, fresh_dir(pages.sparkSession, "main-text")
    # Most hosts need one array. Only the others are listed: at most one for ARRAY_TOKENS.
    sizes = pages.select("url", F.coalesce(F.octet_length("html"), F.lit(0)).cast("long").alias("size")).mapInArrow(_hosts, "host string, size long")
    arrays = F.least(F.ceil(F.sum("size") / (ARRAY_TOKENS * TOKEN_BYTES)), F.floor(F.count("*") / ARRAY_PAGES))
    crowded = stage(spark, sizes.groupBy("host").agg(arrays.alias("arrays")).where("arrays > 1"), f"{folder}/crowded")
    page = F.coalesce(F.col("page_id").cast("long"), -1 - F.monotonically_increasing_id())
    parsed = pages.select(page.alias("page"), F.col("page_id").cast("long"), "url", "html").mapInArrow(_parse, PARSED)
    dealt = parsed.join(F.broadcast(crowded), "host", "left")
    dealt = dealt.withColumn("array", F.pmod(F.xxhash64("page"), F.coalesce("arrays", F.lit(1)))).drop("arrays")
    cleaned = dealt.groupBy("host", "array").applyInArrow(_clean, "page_id long, url string, text string")
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return main_texts(spark.read.parquet(table_path(data_dir, "pages")))
