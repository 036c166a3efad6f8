import base64
import gzip
import hashlib
import io
import re
import zipfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from made_up import odd_rows, sentence
from pyspark.sql import functions as F

from roomledger.llm import web_archive
from roomledger.llm.mixing import mix_amounts, mixed_documents, source_targets, split_blocks
from roomledger.llm.neighbours import hadamard, nearest_neighbours, rotated


def brute_neighbours(rows, k):
    usable = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    usable = [(i, v) for i, v in usable if len(v) == 16]
    return {i: sorted((-float(v @ w), j) for j, w in usable if j != i)[:k] for i, v in usable if i % 5 == 0}


def test_neighbours_against_brute_force(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 16))
    vectors = [centres[i % 6] + random.normal(scale=0.3, size=16) for i in range(300)]
    rows = [(i, (v / np.linalg.norm(v)).tolist()) for i, v in enumerate(vectors)]
    rows += [(300, None), (305, [0.0] * 16), (310, [float("nan")] * 16), (315, [1.0, None] * 8), (320, [1.0] * 3), (325, [])]
    rows += [(330, rows[0][1]), (335, rows[0][1]), (336, (50 * random.normal(size=16)).tolist())]  # ties, and a long vector
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("query", F.lit("clash"))
    want, got = brute_neighbours(rows, 10), defaultdict(list)
    for r in nearest_neighbours(frame, F.col("vec_id") % 5 == 0, k=10).orderBy("query_id", "rank").collect():
        got[r.query_id].append((-r.score, r.vec_id))
        assert r.rank == len(got[r.query_id])
    assert got.keys() == want.keys() and all(len(got[i]) == 10 and got[i] == sorted(got[i]) for i in want)
    assert np.mean([len({j for _, j in got[i]} & {j for _, j in want[i]}) / 10 for i in want]) > 0.9
    assert all(336 in {j for _, j in got[i]} for i in want if i != 336 and 336 in {j for _, j in want[i]})


@pytest.mark.parametrize("count", [2, 15, 21, 41])
def test_every_query_gets_all_that_are_due(spark, count):
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(count).normal(size=(count, 64)))]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 5 == 0)
    found = Counter(r.query_id for r in got.collect())
    assert found == {i: min(20, count - 1) for i in range(0, count, 5)}


def test_few_and_no_vectors(spark):
    kind = "vec_id long, embedding array<float>"
    few = nearest_neighbours(spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], kind), F.lit(True))
    assert sorted(map(tuple, few.collect())) == [(0, 1, 1, 1.0), (1, 1, 0, 1.0)]
    assert nearest_neighbours(spark.createDataFrame([], kind), F.lit(True)).count() == 0


def test_rotations_keep_lengths_and_angles():
    rows = np.random.default_rng(1).normal(size=(5, 20)).astype(np.float32)
    turned = rotated(rows, 3)
    assert np.allclose(turned @ turned.T, rows @ rows.T, atol=1e-3)
    assert np.allclose(hadamard(np.eye(4, dtype=np.float32)) @ hadamard(np.eye(4, dtype=np.float32)), np.eye(4))


def test_archives_round_trip(spark, tmp_path):
    long = sentence(1, 40_000)
    rows = [(1, "http://a/1", "same"), (2, "http://a/2\r\nX: y", "same"), (3, None, None), (4, "u", ""), (5, "u", "é漢"), (6, "u", long), (7, "u", long), (8, "u", "x\r\n\r\ny"), (5, "u", "é漢")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    folder = str(tmp_path / "archive")
    packages = web_archive.write_archives(pages, folder)
    got = web_archive.read_archives(packages, folder, payloads=True).collect()
    first = {}
    for i, _, html in rows:
        first[html or ""] = min(i, first.get(html or "", i))
    digest = lambda b: base64.b32encode(hashlib.sha1(b).digest()).decode()
    want = [(i, len((h or "").encode()), digest((h or "").encode()), None if first[h or ""] == i else first[h or ""], (h or "").encode() if first[h or ""] == i else None) for i, _, h in rows]
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to, r.payload and bytes(r.payload) or (b"" if r.record_type == "response" else None)) for r in got), key=str) == sorted(want, key=str)
    assert {r.record_type for r in got if r.refers_to is not None} == {"revisit"}
    with zipfile.ZipFile(packages.first().path) as package:  # another reader agrees
        assert package.testzip() is None and gzip.decompress(package.read(web_archive.RECORDS)).startswith(b"WARC/1.1")


def test_small_payloads_are_written_each_time_and_no_pages_give_no_records(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    for rows, name, want in ((pages, "a", {1: "response", 2: "response", 3: "response", 4: "revisit"}), (pages.limit(0), "b", {})):
        packages = web_archive.write_archives(rows, str(tmp_path / name), least_bytes=3)
        assert {r.page_id: r.record_type for r in web_archive.read_archives(packages, str(tmp_path / name)).collect()} == want


class Held(io.BytesIO):
    def size(self):
        return len(self.getvalue())


def test_reader_takes_ordinary_zip_files_and_refuses_damage():
    sink = Held()
    with zipfile.ZipFile(sink, "w", zipfile.ZIP_STORED) as package:
        package.writestr("a", b"first")
        package.writestr("b", b"second")
        package.comment = b"with a comment"
    member = web_archive.PackageReader(sink).members["b"]
    assert web_archive.PackageReader(sink).read(member.offset, member.size) == b"second"
    with pytest.raises(ValueError):
        web_archive.PackageReader(Held(b"no zip"))


def test_targets_share_by_weight_up_to_three_times_the_size(spark):
    sizes = {"a": 10, "b": 1000, "c": 3000, "d": 0, None: 500}
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    weights, full, total = {"a": 5, "b": 2, "c": 1, "d": 5, None: 2}, set(), sum(sizes.values())
    while True:
        level = (total - sum(3 * sizes[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        more = {s for s, w in weights.items() if s not in full and level * w > 3 * sizes[s]}
        if not more:
            break
        full |= more
    assert {r.source: r.target for r in rows} == pytest.approx({s: 3 * sizes[s] if s in full else level * w for s, w in weights.items()})


def test_blocks_are_dealt_exactly_and_evenly(spark):
    quotas = {0: 400, 1: 37, 2: 1}
    dealt = split_blocks(spark.createDataFrame(list(quotas.items()), "number int, n long"), 11).collect()
    assert Counter((r.number, r.position) for r in dealt) == Counter((s, p) for s, n in quotas.items() for p in range(1, n + 1))
    by_shard = Counter(r.shard for r in dealt)
    assert len(by_shard) == 11 and max(by_shard.values()) - min(by_shard.values()) <= 4
    assert all(20 < n < 55 for n in Counter(r.shard for r in dealt if r.number == 0).values())


def test_mix_comes_near_its_targets_and_agrees_with_the_mixed_documents(spark, odd_documents, no_documents):
    rows = [(i, sentence(i, 5 + i % 40), f"s{i % 4}" if i % 7 else None) for i in range(900)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    amounts = {r.doc_id: r for r in mix_amounts(documents).collect()}
    taken, target = Counter(), {}
    for i, text, source in rows:
        assert amounts[i]["size"] == len(text.split()) and amounts[i].taken <= 3 * amounts[i]["size"]
        taken[source] += amounts[i].taken
        target[source] = amounts[i].target
    assert dict(taken) == pytest.approx(target, rel=0.01)
    mixed = Counter((r.doc_id, r.shard) for r in mixed_documents(documents).collect())
    assert mixed == Counter((i, s) for i, r in amounts.items() for s in r.shards)
    odd = mix_amounts(odd_documents).collect()
    count = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert sorted((r.doc_id, r["size"]) for r in odd) == sorted((r[0], count(r[1])) for r in odd_rows())
    assert mixed_documents(odd_documents).columns == [c for c in odd_documents.columns if c != "shard"] + ["shard"]
    assert mixed_documents(no_documents).count() == mix_amounts(no_documents).count() == 0


def test_mix_meets_targets_of_sources_with_a_dominant_document(spark):
    rows = spark.range(12 * 3000).select(F.col("id").alias("doc_id"), F.expr("concat('s', char(97 + id DIV 3000))").alias("source"), F.expr("repeat('w ', IF(id % 3000 = 77, 30000, 5 + pmod(hash(id), 11)))").alias("text"))
    sources = mix_amounts(rows).groupBy(F.expr("doc_id DIV 3000")).agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max(F.col("taken") / F.col("size")).alias("most")).collect()
    assert len(sources) == 12 and all(abs(r.taken / r.target - 1) < 0.01 and r.most <= 3 for r in sources), sources
