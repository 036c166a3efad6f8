"""The alignment of two tokenizers against a plain version with other libraries' encoders."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from made_up import sentence
from tokenizers import Tokenizer

from roomledger.llm import token_alignment
from roomledger.llm.token_alignment import Aligner, ByteLevelTokens, PieceTokens, matching_ends

# Texts made up for the test: odd white space, special tokens' strings, bytes written as text.
TEXTS = [None, "", " ", "a", "a  b\t\n", " lead and trail ", "<|endoftext|> and <s> </s> <unk>", "<0x41>\x00", "▁x", "漢字 😀 é é ﬁ", "It's 12,345.67 straße", "word " * 400, "x" * 3000]


@pytest.fixture(scope="module")
def files():
    names = ("byte_bpe_50k.json", "piece_bpe_32k.model")
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in names]


def plain_alignment(texts, files):
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in letters} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in letters)}
    decoded = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    out, counts = [], Counter()
    for text in texts:
        a, b = [], []
        if text:
            encoded = first.encode(" " + text, add_special_tokens=False)
            a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in encoded.ids]
            b = [(i, decoded(i)) for i in second.encode(text)]
            if any(b"".join(piece for _, piece in side) != (" " + text).encode() for side in (a, b)):
                a, b = [], []
        ends = [np.cumsum([len(piece) for _, piece in side]).tolist() for side in (a, b)]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        links = [(a[ends[0].index(cut)][0], b[ends[1].index(cut)][0]) for cut in cuts]
        groups, before = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for (i, _), end in zip(side, side_ends) if before < end <= cut) for side, side_ends in zip((a, b), ends)))
            before = cut
        counts.update(links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        out.append((len(a), len(b), len(cuts), links, digest))
    best = defaultdict(int)
    for (_, second_id), count in counts.items():
        best[second_id] = max(best[second_id], count)
    return [(n_a, n_b, n, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest) for n_a, n_b, n, links, digest in out]


@pytest.mark.parametrize("broadcast_pairs", [3, 1 << 19])
def test_alignment_against_plain_version(spark, files, broadcast_pairs):
    texts = TEXTS + [sentence(k, 60) for k in range(5)] + ["a"]
    rows = [(k % 17, text, "clash", 1) for k, text in enumerate(texts)]  # ids repeat
    frame = spark.createDataFrame(rows, "doc_id long, text string, pair string, row int").repartition(3)
    contents = [open(path, "rb").read() for path in files]
    got = token_alignment.token_alignment(frame, *contents, broadcast_pairs=broadcast_pairs).collect()
    want = plain_alignment(texts, files)
    assert sorted(map(tuple, got)) == sorted((k % 17, *row) for k, row in enumerate(want))
    assert want[TEXTS.index("▁x")][0] == 0 and want[3][0] > 0


def test_no_texts(spark, files):
    contents = [open(path, "rb").read() for path in files]
    for rows in ([], [(1, None)]):
        got = token_alignment.token_alignment(spark.createDataFrame(rows, "doc_id long, text string"), *contents)
        assert [tuple(r) for r in got.collect()] == [(i, 0, 0, 0, 0, 0, 0, "") for i, _ in rows]


def test_strips_change_nothing():
    random = np.random.default_rng(5)
    a, b = (np.unique(random.integers(1, 5000, 1500)) for _ in range(2))
    want = np.intersect1d(a, b)
    for width in (7, 300, 5000):
        found_a, found_b = matching_ends(a, b, np.arange(0, 5000 + width, width))
        assert (a[found_a] == want).all() and (b[found_b] == want).all()


def test_texts_of_one_batch_do_not_touch(files):
    contents = [open(path, "rb").read() for path in files]
    aligner = Aligner(ByteLevelTokens(contents[0]), PieceTokens(contents[1]))
    together = aligner.align(["one two", "", "three", "one two"])
    assert together["groups_sha256"][0] == together["groups_sha256"][3] == aligner.align(["one two"])["groups_sha256"][0]
    assert together["n_a"][1] == 0
