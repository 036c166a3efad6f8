"""Rows made up for the tests."""

import random

# Extra columns whose names the operators use themselves.
CLASHING = {"id": "x", "row": "y", "size": -1, "shard": "z", "score": 0.5, "target": "t", "fingerprint": "f", "component": "c", "extra": 1, "rejected": True, "document": "d", "block": 7}
WORDS = "alder birch cedar dogwood elm fir gorse hazel ivy juniper larch maple oak pine rowan spruce thorn willow yew ash".split()


def sentence(seed, count, words=WORDS):
    choose = random.Random(seed)
    return " ".join(choose.choice(words) + str(choose.randrange(30)) for _ in range(count))


def odd_rows():
    """Documents with nulls, empty and blank texts, repeats, ties and one very long text."""
    rows = [(i, sentence(i, 20 + i), "en", f"s{i % 3}", 100 + i) for i in range(30)]
    rows += [(30, None, None, None, None), (31, "", "", "", 0), (32, " \n\t ", "en", "s0", 4), (33, "one", "en", "s0", 3), (34, "İ é 漢字 \U0001f600", "xx", None, 9)]
    rows += [(35, sentence(3, 23), "en", "s1", 103), (36, sentence(3, 23), "en", "s2", 103)]  # copies of document 3
    rows += [(37, sentence(37, 60_000), "en", "s0", 400_000)]
    rows += [rows[5], rows[5]]  # repeated rows
    return rows


COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


def with_clashes(df):
    from pyspark.sql import functions as F

    return df.withColumns({name: F.lit(value) for name, value in CLASHING.items()})
