import numpy as np
import pyarrow as pa
import pytest
from made_up import sentence
from pyspark.sql import functions as F

from roomledger.llm import quality, toxicity
from roomledger.llm.samples import fold, labelled_sample


def labelled(spark, bad, count=240):
    """Texts made up for the test; every third one has a mark of its class in it."""
    rows, labels = [], []
    for i in range(count):
        text, flagged = sentence(i, 70), i % 3 == 0
        rows.append((i, bad(text) if flagged else text, len(text)))
        labels.append((i, int(flagged)))
    return spark.createDataFrame(rows, "doc_id long, text string, n_chars int"), spark.createDataFrame(labels, "doc_id long, flag int")


def accuracy(documents, labels, score):
    scored = documents.join(labels, "doc_id").where(fold("doc_id") == 0).select("flag", (score > 0.5).alias("found"))
    return scored.agg(F.avg((F.col("flag") == F.col("found").cast("int")).cast("double"))).first()[0]


def test_quality_on_held_out_documents(spark):
    documents, labels = labelled(spark, lambda text: text.upper().replace(" ", "!! "))
    model = quality.train(documents, labels, "flag")
    assert accuracy(documents, labels, quality.quality_score(spark, model, F.col("text"), [F.col("n_chars")])) > 0.95


def test_toxicity_on_held_out_documents(spark):
    # "grumble..." words stand for insults; no two are alike, so their characters must tell.
    def bad(text):
        words = text.split()
        for k in range(3, len(words), 15):
            words[k] = "grumble" + words[k][:3]
        return " ".join(words)

    documents, labels = labelled(spark, bad)
    network = toxicity.train(documents, labels, "flag")
    assert accuracy(documents, labels, toxicity.toxicity_score(spark, network, F.col("text"))) > 0.95


def test_factorisation_machine_matches_the_sum_over_all_pairs():
    rows = quality.features(pa.array(["a b b c", "", "d"]), [np.array([3.0, 0.0, 1.0])])
    random = np.random.default_rng(1)
    weights = random.normal(0, 1, (quality.WORD_SLOTS + rows.dense.shape[1], 1 + quality.FACTORS)).astype(np.float32)
    model = quality.FactorisationMachine(0.5, weights, np.zeros(rows.dense.shape[1]), np.ones(rows.dense.shape[1]))
    for i, got in enumerate(model.logits(rows)):
        own = slice(rows.bounds[i], rows.bounds[i + 1])
        index = [*rows.slots[own], *range(quality.WORD_SLOTS, len(weights))]
        value = [*rows.values[own], *model._dense(rows)[i]]
        want = 0.5 + sum(weights[a, 0] * x for a, x in zip(index, value))
        want += sum(weights[index[a], 1:] @ weights[index[b], 1:] * value[a] * value[b] for a in range(len(index)) for b in range(a))
        assert got == pytest.approx(want, rel=1e-3, abs=1e-3)


def loss_gradient_differences(parameters, gradients, loss, names):
    random = np.random.default_rng(2)
    for name in names:
        for _ in range(4):
            at = tuple(random.choice(np.argwhere(np.abs(gradients[name]) > 1e-4)))
            kept = parameters[name][at]
            parameters[name][at] = kept + 1e-2
            up = loss()
            parameters[name][at] = kept - 1e-2
            down = loss()
            parameters[name][at] = kept
            yield name, (up - down) / 2e-2, gradients[name][at]


def test_network_gradients_match_differences_of_the_loss():
    network = toxicity.Network()
    words = toxicity.read_words(pa.array([sentence(1, 40), sentence(2, 5), ""]))
    first, length, _ = toxicity.windows(words.bounds)
    ids, there = toxicity._steps(words.ids, first, length, len(words.word_slots))
    weight = np.linspace(1, 2, len(first))
    loss = lambda: float(network.forward(network.projected(network.inputs(words)), ids, there) @ weight)
    inputs, keep = network.inputs(words), {}
    network.forward(network.projected(inputs), ids, there, keep)
    gradients = network.gradients(words, inputs, ids, there, keep, weight)
    for name, measured, computed in loss_gradient_differences(network.parameters, gradients, loss, gradients):
        assert measured == pytest.approx(computed, rel=0.05, abs=2e-3), name


def test_words_are_read_whole():
    long = "донаудампфшиффартс"
    words = toxicity.read_words(pa.array([f"{long}а {long}б ab x"]))
    first, second, short, letter = (set(words.char_slots[a:b].tolist()) for a, b in np.array([words.char_bounds[:-1], words.char_bounds[1:]]).T[words.ids])
    assert first != second and len(first & second) > 30 and len(short) == 1 and not letter


def test_a_short_passage_in_long_texts_is_learned_from():
    # The marked words stand for a toxic passage and are made up for the test.
    texts = [sentence(i, 3000).split() for i in range(80)]
    for i in range(0, 80, 2):
        texts[i][100 + 31 * i : 103 + 31 * i] = ["vileword", "vilerword", "vilestword"]
    texts, target = [" ".join(t) for t in texts], np.tile([1.0, 0.0], 40)
    network = toxicity.fit(pa.array(texts[:60]), target[:60], 0.5)
    assert ((network.scores(pa.array(texts[60:])) >= 0.5) == target[60:]).mean() >= 0.9


def test_windows_cover_texts_whole_and_overlap():
    for count in (0, 1, 31, 32, 33, 100, 1000):
        first, length, ranges = toxicity.windows(np.array([0, count]))
        covered = {w for a, n in zip(first, length) for w in range(a, a + n)}
        assert covered == set(range(count)) and ranges[-1] == len(first)
        assert all(b < a + toxicity.WINDOW for a, b in zip(first, first[1:]))


def test_scores_of_odd_documents(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(20)] + [(1, None, None), (2, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    model = quality.train(odd_documents, labels)
    network = toxicity.train(odd_documents, labels)
    scores = [quality.quality_score(spark, model, F.col("text"), [F.col("n_chars")]), toxicity.toxicity_score(spark, network, F.col("text"))]
    rows = odd_documents.select("doc_id", *[s.alias(f"s{i}") for i, s in enumerate(scores)]).collect()
    assert len(rows) == odd_documents.count() and all(0 <= r.s0 <= 1 and 0 <= r.s1 <= 1 for r in rows)
    empty = {r.doc_id: (r.s1) for r in rows if r.doc_id in (30, 31, 32)}
    assert len(set(empty.values())) == 1
    assert no_documents.select(*[s for s in scores]).count() == 0


def test_without_labels_the_score_is_constant(spark, odd_documents, no_documents):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for documents in (odd_documents, no_documents):
        model, network = quality.train(documents, none), toxicity.train(documents, none)
        rows = odd_documents.select(quality.quality_score(spark, model, F.col("text"), [F.col("n_chars")]), toxicity.toxicity_score(spark, network, F.col("text"))).collect()
        assert {tuple(round(x, 6) for x in r) for r in rows} == {(0.5, 0.5)}


def test_sample_is_bounded_balanced_and_outside_the_fold(spark):
    documents = spark.range(2000).select(F.col("id").alias("doc_id"))
    labels = documents.select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("flag"))
    rows, share = labelled_sample(documents, labels, "flag", 50)
    counts = dict(rows.groupBy("target").count().collect())
    assert counts == {0.0: 50, 1.0: 50} and 0.05 < share < 0.15
    assert rows.where(fold("doc_id") == 0).count() == 0
