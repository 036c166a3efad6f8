import random
import re
from itertools import combinations, product

import pytest
import xxhash
from made_up import odd_rows, sentence
from pyspark.sql import functions as F

from roomledger.llm.components import connected_components
from roomledger.llm.contamination import benchmark_matches
from roomledger.llm.simhash import fingerprint_links, near_duplicates, one_of_each


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(links, nodes):
    least = {n: n for n in nodes}
    while True:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if before == least:
            return least


def test_near_duplicates_match_brute_force(spark, odd_documents):
    rows = [r for r in odd_rows() if r[0] != 37]
    prints = {r[0]: brute_fingerprint(r[1]) for r in rows}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    want = brute_components(links, prints)
    got = near_duplicates(odd_documents.where("doc_id != 37")).collect()
    assert sorted((r.doc_id, r.fingerprint % 2**64, r.component) for r in got) == sorted((r[0], prints[r[0]], want[r[0]]) for r in rows)


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_grid_join_loses_no_link(spark, distance):
    choose = random.Random(distance)
    values = [choose.getrandbits(64) for _ in range(60)] + [0, 2**64 - 1]
    for value in values[:60]:
        near = value
        for bit in choose.sample(range(64), choose.randrange(1, 7)):
            near ^= 1 << bit
        values.append(near)
    signed = sorted({v - 2**64 if v >= 2**63 else v for v in values})
    want = {(a, b) for a, b in combinations(signed, 2) if ((a ^ b) % 2**64).bit_count() <= distance}
    got = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), distance)
    assert {tuple(r) for r in got.collect()} == want


def test_components_of_chains_stars_and_noise(spark):
    choose = random.Random(4)
    links = [(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(200, 260)] + [(7, 7), (9, 8), (8, 9)]
    links += [(choose.randrange(1000, 1100), choose.randrange(1000, 1100)) for _ in range(70)]
    want = brute_components(links, {n for link in links for n in link if link[0] != link[1]} | {7})
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    del want[7]  # a link to itself is none
    assert got == {n: c for n, c in want.items() if any(n in link and link[0] != link[1] for link in links)}


def test_one_of_each_keeps_one_row_of_every_group(spark, odd_documents, no_documents):
    groups = {r.component for r in near_duplicates(odd_documents).collect()}
    kept = one_of_each(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == sorted(groups)
    assert one_of_each(no_documents).count() == near_duplicates(no_documents).count() == 0
    same_id = spark.createDataFrame([(1, "a b c d e"), (1, "v w x y z"), (0, "a b c d e")], "doc_id long, text string")
    assert sorted(map(tuple, one_of_each(same_id).collect())) == [(0, "a b c d e"), (1, "v w x y z")]


def test_benchmark_items_are_found_whole_and_edited(spark):
    item = sentence(100, 40).split()
    changed = [w if i % 6 else "other" for i, w in enumerate(item)]
    shorter = item[:18] + item[22:]
    rows = [(i, f"{sentence(200 + i, 50)} {text} {sentence(300 + i, 50)}") for i, text in enumerate([" ".join(item).upper(), " ".join(changed), " ".join(shorter), "", " ".join(item[:8])])]
    rows += [(9, None), (10, sentence(3, 30_000)), (11, " ".join(item))]
    benchmark = [(1, " ".join(item)), (1, " ".join(item)), (2, None), (3, "two words"), (4, sentence(400, 3000))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = documents.select("doc_id", benchmark_matches(documents, spark.createDataFrame(benchmark, "item_id long, text string")).alias("m"))
    got = {r.doc_id: [(x["item"], x.first_word, x.n_words) for x in r.m] for r in found.collect()}
    assert got == {0: [(1, 50, 40)], 1: got[1], 2: [(1, 50, 36)], 3: [], 4: [], 9: [], 10: [], 11: [(1, 0, 40)]}
    assert [x[0] for x in got[1]] == [1]


def test_a_lone_copy_with_many_words_changed_is_found(spark):
    # The items and their edited copies are made up for the test.
    item = sentence(500, 38).split()
    changed = " ".join(w if i % 4 else f"other{i}" for i, w in enumerate(item))
    poor = " ".join(w if i % 3 or i > 20 else f"new{i}" for i, w in enumerate(item))
    rows = [(0, f"{sentence(501, 60)} {changed} {sentence(502, 60)}"), (1, f"{poor} {sentence(503, 90)} {' '.join(item)}"), (2, sentence(504, 90))]
    for some in (rows[:1], rows):
        documents = spark.createDataFrame(some, "doc_id long, text string")
        matches = benchmark_matches(documents, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
        got = {r.doc_id: [tuple(m) for m in r.m] for r in documents.select("doc_id", matches.alias("m")).collect()}
        assert [m[0] for m in got[0]] == [7] and 0.6 < got[0][0][1] < 0.7
    assert got[1] == [(7, 1.0, 128, 38)] and got[2] == []


def test_benchmark_without_items(spark, odd_documents, no_documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert odd_documents.where(F.size(benchmark_matches(odd_documents, none)) > 0).count() == 0
    some = spark.createDataFrame([("x", odd_rows()[4][1])], "item_id string, text string")
    assert no_documents.where(F.size(benchmark_matches(no_documents, some)) > 0).count() == 0
    assert odd_documents.where(F.size(benchmark_matches(odd_documents, some)) > 0).select("doc_id").collect() == [(4,)]


def plain_alignment(passage, item):
    """Smith-Waterman over words, cell by cell, as a share of an exact copy's score."""
    above, best = [0] * (len(item) + 1), 0
    for word in passage:
        row = [0]
        for j, wanted in enumerate(item):
            row.append(max(0, above[j] + (2 if word == wanted else -1), above[j + 1] - 1, row[j] - 1))
        above, best = row, max(best, *row)
    return best / (2 * len(item))


def test_items_with_a_stock_phrase_match_plain_alignment(spark):
    # The items, their edited copies and the phrase that all of them share are made up for the test.
    phrase, choose = "which of these is", random.Random(5)
    items = [f"{phrase} {sentence(600 + i, 12 + i % 9)}" for i in range(40)]
    texts = []
    for i in range(30):
        copy = [w if choose.random() > i / 50 else f"new{i}" for w in items[i].split()]
        texts.append(f"{sentence(700 + i, 15)} {' '.join(copy)} {sentence(800 + i, 15)} {phrase} {sentence(900 + i, 5)}")
    grams = lambda words: {tuple(words[k : k + 3]) for k in range(len(words) - 2)}
    want = {}
    for (d, text), (i, item) in product(enumerate(texts), enumerate(items)):
        score = plain_alignment(text.split(), item.split()) if grams(text.split()) & grams(item.split()) else 0
        if score >= 0.5:
            want[d, i] = score
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    matches = benchmark_matches(documents, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    got = {(r.doc_id, m["item"]): m.score for r in documents.select("doc_id", matches.alias("m")).collect() for m in r.m}
    assert got == want and 10 < len(want) < 40
