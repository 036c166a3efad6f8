"""Source divergence against a version that evaluates every term on its own."""

import re
from collections import Counter, defaultdict

from made_up import odd_rows, sentence
from pyspark.sql import functions as F

from roomledger.llm.source_divergence import source_divergence


def plain_divergence(rows, least, top):
    unit, out = 1_000_000_000, []
    langs, seen = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for text, lang, source in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        langs[lang or ""][source or ""].update(words)
        seen[lang or ""].update(set(words))
    rank = lambda found: [(item, value, place + 1) for place, (item, value) in enumerate(sorted(found.items(), key=lambda x: (-x[1], x[0].encode())))]
    f = lambda p, q: (p - q) ** 2 // q
    for lang, sources in langs.items():
        kept = {word for word, n in seen[lang].items() if n >= least}
        share = lambda counts: {w: 1 + unit * (counts[w] + 1) // (sum(counts[x] for x in kept) + len(kept)) for w in kept}
        shares, whole = {s: share(c) for s, c in sources.items()}, share(sum(sources.values(), Counter()))
        for source, p in shares.items():
            pairs = {other: sum(f(p[w], q[w]) for w in kept) for other, q in shares.items() if other != source}
            terms = {w: f(p[w], whole[w]) for w in kept if sources[source][w] and p[w] > whole[w]}
            out += [(lang, source, "pair", *found) for found in rank(pairs)]
            out += [(lang, source, "term", *found) for found in rank(terms)[:top]]
    return sorted(out)


def compare(spark, rows, least=3, top=200):
    frame = spark.createDataFrame(rows, "text string, lang string, source string").withColumns({"term": F.lit("clash"), "count": F.lit(1)})
    got = source_divergence(frame.repartition(3), least, top)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == plain_divergence(rows, least, top)


def test_divergence_against_plain_version(spark):
    rows = [(text, lang, source) for _, text, lang, source, _ in odd_rows() if text is None or len(text) < 10_000]
    rows += [(sentence(k, 40 + k), ["en", "de"][k % 2], f"s{k % 4}") for k in range(40)]
    rows += [("ÄRGER Ärger naïve-Word x1y", "de", "s1")] * 3 + [("1 2 3", "it", "a"), ("- -", "it", "b"), ("once", "it", None)]
    compare(spark, rows)


def test_ties_are_cut_in_utf8_order(spark):
    # Many terms with the same counts, more than are wanted, and characters beyond the 16-bit plane.
    words = [chr(c) * 2 for c in [*range(0x61, 0x7B), *range(0xE0, 0xF6), 0xFF21, 0x1F600, 0x6F22]]
    rows = [(" ".join(words), "en", source) for source in "aab"] + [("other words here", "en", "b")] * 3
    compare(spark, rows, top=10)


def test_one_group_and_no_rows(spark):
    compare(spark, [("a b", "en", "s")])
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
