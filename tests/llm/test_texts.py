import math
import random
import re
import zlib

import numpy as np
import pytest
from made_up import sentence
from pyspark.sql import functions as F

from roomledger.llm.licenses import NOTICES, license_notices, scan
from roomledger.llm import main_text
from roomledger.llm.main_text import main_texts, read_blocks, repeated_tokens, suffix_array


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\0"]


def test_license_notices(spark, odd_documents):
    # The misspelt notices are made up for the test.
    rows = {
        "Released under the MIT License.": (1, "mit", "mit", 1.0),
        "released undr the MIT Licence": (0, "", "mit", None),
        "under the MPL license": (0, "", "", 0.0),
        "Apache License, Version 2.0, and CC-BY-NC 4.0": (2, "apache-2,cc-by-nc", "apache-2,cc-by-nc", 1.0),
        "apache license version 3": (0, "", "", 0.0),
        "Apache Licence, Version 2.0": (0, "", "apache-2", None),
        "cc by nd": (0, "", "cc-by-nd", 1.0),
        "": (0, "", "", 0.0),
    }
    documents = spark.createDataFrame([(t,) for t in rows], "text string")
    for r in documents.select("text", license_notices(F.col("text")).alias("f")).select("text", "f.*").collect():
        count, base, labels, score = rows[r.text]
        assert (r.n_base, r.base_labels, r.labels) == (count, base, labels), r
        assert r.score == score if score is not None else 0.8 < r.score < 1
        assert all(tokens(re.sub(r"\W+", " ", r.text))[p.first_word] == p.passage.split()[0] for p in r.places)
    found = odd_documents.select(license_notices(F.col("text")).alias("f")).select("f.*")
    assert found.count() == odd_documents.count() and found.where("n_base > 0").count() == 0


def test_neighbouring_license_notices(spark):
    # The misspelt notices are made up for the test.
    rows = {
        "apche licnse version 2 formerly apache license version 1": [(0, 2)],
        "apche licnse version 2 or apache licence version 2": [(0, 2), (5, 1)],
        "apache license version 1 apache licence version 2 apche licnse version 2": [(4, 1), (8, 2)],
        "a gnu lesser general publc license": [(1, 1)],
        "1 mozilla public license": [(1, 0)],
    }
    documents = spark.createDataFrame([(t,) for t in rows], "text string")
    for r in documents.select("text", license_notices(F.col("text")).alias("f")).select("text", "f.*").collect():
        assert [(p.first_word, p.edits) for p in r.places] == rows[r.text], r


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("seed", range(5))
def test_notices_match_brute_force(seed):
    # The texts, with notices and misspelt notices, are made up for the test.
    choose = random.Random(seed)
    phrases = {n.phrase: n for n in NOTICES}
    words, planted = ["é"], {}
    for _ in range(60):
        phrase = choose.choice(list(phrases))
        changed = phrase.split()
        if phrases[phrase].edits and choose.random() < 0.5:
            changed[-2] = changed[-2][:1] + "q" + changed[-2][2:]  # one letter replaced
        if not set(phrases[phrase].exact) - set(changed):
            planted[len(words)] = (phrases[phrase].label, int(changed != phrase.split()))
        words += [*changed, *sentence(choose.random(), choose.randrange(9, 14)).split()]
    found = scan(" ".join(words).encode(), NOTICES)
    base = [i for i in range(len(words)) for n in NOTICES if n.base and words[i : i + len(n.phrase.split())] == n.phrase.split()]
    assert (found["n_words"], found["n_base"], found["first_word"], found["last_word"]) == (len(words), len(base), min(base, default=None), max(base, default=None))
    places = {(p["first_word"], p["label"]): p for p in found["places"]}
    for at, (label, edits) in planted.items():
        assert places[at, label]["edits"] == edits
    for (at, label), p in places.items():
        passage = " ".join(words[at : at + p["n_words"]])
        assert passage == p["passage"] and p["edits"] == min(distance(passage, n.phrase) for n in NOTICES if n.label == label)


def page(body):
    return f"<html><head><title>T</title></head><body>{body}</body></html>"


@pytest.mark.parametrize(
    "body, text",
    [
        ("<nav>Menu</nav><article><h1>Head &amp; tail</h1><p>One\n two<br>three<p class='ad big'>Buy<p>Four</article><footer>F</footer>", "Head & tail\nOne two three\nFour"),
        ("<main><p>The story itself is long.</p><article>A teaser</article></main>", "The story itself is long."),
        ("<article><p>A</p><div class='share-price'>B</div><section id='social-history'>C</section><div class='comment-list_2'>D</div></article>", "A\nB\nC"),
        ("<article><header><h1>Title</h1><span>by me</span></header><p>Text<script>var a='</p>';</script> on</p><section id=comments><p>Hi</p></section></article>", "Title\nText on"),
        ("<main><div>A</div><aside>no</aside><div>B &lt;b&gt;</div></main><div>C</div>", "A\nB <b>"),
        ("<div class='has-sidebar page'><article>A</article><div class='x side-menu'>B</div></div>", "A"),
        ("<div class='no-comments'><div>A</div></div><ol class=commentlist><li>B</ol>", "A"),
        ("<article><p>never <b>closed", "never closed"),
        ("<!-- <article>x</article> --><article></article>", ""),
        ("", ""),
    ],
)
def test_blocks_of_an_article(body, text):
    marked, unmarked = read_blocks(page(body) if body and "never" not in body else body)
    assert "\n".join(marked or unmarked) == text


def test_repeated_passages_go_where_no_article_is_marked(spark):
    notice = sentence(1, 30)
    rows = [(i, f"http://a.example/{i}", page(f"<div>{notice}</div><div>{sentence(10 + i, 25)}</div><div>{notice[::-1]}</div>")) for i in range(4)]
    rows += [(10, "http://b.example/", page(f"<div>{notice}</div>")), (11, "http://a.example/x", page(f"<article>{notice}</article>"))]
    rows += [(20, None, None), (21, "http://[bad", ""), (22, "", "<"), rows[0]]
    got = {r.page_id: r for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i].text for i in range(4)] == [sentence(10 + i, 25) for i in range(4)]
    assert got[10].text == got[11].text == notice and got[11].n_chars == len(notice)
    assert [got[i].text for i in (20, 21)] == ["", ""]
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_a_notice_among_the_paragraphs_of_articles_goes(spark):
    notice, quoted, popular = sentence(1, 30), sentence(2, 20), sentence(3, 12)
    own = {i: f"{sentence(10 + i, 25)}\n{quoted}" for i in range(8)}  # articles may share text
    own[0] = f"{popular}\n{own[0]}"  # the menus of all pages name this one
    bodies = {i: "".join(f"<p>{text}</p>" for text in [*own[i].split("\n"), notice]) for i in own}
    rows = [(i, "http://a.example/", page(f"<nav>{popular}</nav><article>{body}</article><footer>{notice}</footer>")) for i, body in bodies.items()]
    got = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == 8 and {r.page_id: r.text for r in got} == own


@pytest.mark.parametrize("seed", range(6))
def test_suffix_array_matches_sorted_suffixes(seed):
    choose = random.Random(seed)
    codes = [choose.randrange(1 + seed) for _ in range(choose.choice((0, 1, 60, 300)))] * (1 + seed % 3) + [99]
    order, common = suffix_array(np.array(codes))
    assert order.tolist() == sorted(range(len(codes)), key=lambda i: codes[i:])
    for i in range(1, len(codes)):
        a, b = codes[order[i - 1] :], codes[order[i] :]
        assert common[i] == next(k for k, (x, y) in enumerate(zip(a, b)) if x != y)


@pytest.mark.parametrize("seed", range(8))
def test_repeated_tokens_match_a_plain_count(seed):
    choose, width = random.Random(seed), main_text.REPEAT
    shared = [[choose.randrange(50) for _ in range(choose.randrange(5, 30))] for _ in range(4)]
    texts = [sum((choose.choice(shared) if choose.random() < 0.5 else [choose.randrange(50) for _ in range(9)] for _ in range(choose.randrange(5))), []) for _ in range(14)]
    pages = [choose.randrange(9) for _ in texts]
    holders = {}
    for page, text in zip(pages, texts):
        for i in range(len(text) - width + 1):
            holders.setdefault(tuple(text[i : i + width]), set()).add(page)
    often = {p for p, h in holders.items() if len(h) >= max(main_text.PAGES, main_text.SHARE * len(set(pages)))}
    want = [any(tuple(text[i : i + width]) in often for i in range(max(0, at - width + 1), at + 1)) for text in texts for at in range(len(text))]
    tokens = np.array(sum(texts, []), np.uint64)
    number = np.unique(pages, return_inverse=True)[1]
    assert repeated_tokens(tokens, np.cumsum([0, *map(len, texts)]), number).tolist() == want


def test_a_host_with_much_text_is_split(spark, monkeypatch):
    monkeypatch.setattr(main_text, "ARRAY_TOKENS", 2000)
    monkeypatch.setattr(main_text, "ARRAY_PAGES", 20)
    notice, long = sentence(1, 30), sentence(2, 30_000)
    own = {i: sentence(10 + i, 25) for i in range(100)} | {100: long}
    rows = [(i, "http://a.example/", page(f"<div>{notice}</div><div>{text}</div>"), "x", 1) for i, text in own.items()]
    got = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string, host string, row int")).collect()
    assert len(got) == 101 and {r.page_id: r.text for r in got} == own


def test_text_that_few_pages_share_stays_where_no_article_is_marked(spark):
    notice, quoted, copied = sentence(1, 30), sentence(2, 20), sentence(3, 40)
    own = {i: sentence(10 + i, 25) for i in range(12)}
    own[0] = own[1] = quoted  # a passage of its own on two pages
    own[2], own[3] = copied, f"{copied} and more"
    own[4] += f" {notice}"  # inside a paragraph
    rows = [(i, f"http://a.example/{i}", page(f"<div>{notice}</div><div>{text}</div>")) for i, text in own.items()]
    rows += [rows[0]] * 3  # rows that repeat a page are not other pages
    got = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == 15 and {r.page_id: r.text for r in got} == own
