"""URL rules against a plain version, and the trees by their accuracy on held-out URLs."""

import random
import re

from pyspark.sql import functions as F

from roomledger.llm.url_filter import RULES, Rule, block_score, host_and_path, train, url_verdicts

ODD = [
    None, "", "no host", "http://EXAMPLE.com", "http://example.com/en/", "http://Www.Example.com/en/1", "https://a.b.example.com/en/x?y=/z", "http://notexample.com/en/",
    "ftp://x.net/es/", "http://x.net/ES/", "http://net/fr/#a", "http://x.net?u=://y.com/", "x\ny://é.org/a\nb?c", "http://com./en/", "://com/", "http://" + "long." * 4000 + "com/" + "a/" * 9000,
]


def plain_split(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.split("[?#]", rest[len(host) :], maxsplit=1)[0]


def plain_rule(host, path, rules):
    fitting = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fitting, key=lambda r: len(r.host + r.path), default=None)
    return (best.host + best.path, best.verdict) if best else (None, None)


def test_rules_against_plain_version(spark):
    rows = [(k, url) for k, url in enumerate(ODD)] + [(3, ODD[3])]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumns({"host": F.lit("clash"), "score": F.lit(1), "features": F.lit(2)})
    got = url_verdicts(pages).collect()
    assert sorted(r.page_id for r in got) == sorted(k for k, _ in rows)
    for r in got:
        host, path = plain_split(ODD[r.page_id])
        rule, verdict = plain_rule(host, path, RULES)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or ("block" if r.score >= 0.5 else "allow")) and 0 <= r.score <= 1


def made_up_urls(seed, count):
    """Tracking links with many parameters and digits, and ordinary articles."""
    choose, out = random.Random(seed), []
    for _ in range(count):
        blocked = choose.random() < 0.3
        name = "".join(choose.choice("abcdefgh") for _ in range(choose.randrange(4, 9)))
        if blocked:
            tail = "&".join(f"{choose.choice('abc')}={choose.randrange(10**9)}" for _ in range(choose.randrange(2, 6)))
            out.append((f"http://{name}.{choose.choice(['biz', 'com'])}/r?{tail}", True))
        else:
            out.append((f"http://{name}.{choose.choice(['org', 'com'])}/{name}/{name}-{choose.randrange(99)}.html?page=2", False))
    return out


def test_trees_on_held_out_urls(spark):
    host, path = host_and_path(F.col("url"))
    frames = [spark.createDataFrame(made_up_urls(seed, 600), "url string, blocked boolean").withColumns({"host": host, "path": path}) for seed in (1, 2)]
    judged = block_score(frames[1], train(frames[0], per_verdict=150))
    right = judged.where((F.col("score") >= 0.5) == F.col("blocked")).count()
    assert right >= 0.95 * 600


def test_labels_that_agree_and_no_labels(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x"), (2, "http://b.net/y")], "page_id long, url string")
    assert {r.verdict for r in url_verdicts(pages, rules=[]).collect()} == {"allow"}
    only = spark.createDataFrame([("http://c.org/", True), (None, None)], "url string, blocked boolean")
    assert {r.verdict for r in url_verdicts(pages, [Rule("allow", "b.net", "/")], only).collect()} == {"allow", "block"}
    assert url_verdicts(pages.limit(0)).count() == 0


def test_no_python_on_the_executors(spark):
    pages = spark.createDataFrame([(k, url) for k, (url, _) in enumerate(made_up_urls(3, 50))], "page_id long, url string")
    plan = url_verdicts(pages, [Rule("block", "biz", "/"), Rule("allow", "org", "/")])._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
