"""Repeated students against a comparison of all pairs."""

import datetime as dt
import random
import re

from roomledger import schemas
from roomledger.operators.same_person import same_person


def one_slip(a, b):
    if a == b:
        return True
    if len(a) == len(b):
        apart = [k for k in range(len(a)) if a[k] != b[k]]
        return len(apart) == 1 or (len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]])
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def all_pairs(rows):
    plain = lambda name: re.sub(" +", " ", (name or "").lower()).strip(" ")
    usable = [(i, born.date(), plain(name)) for born, i, name, _, _ in rows if born and plain(name)]
    person = {i: i for i, _, _ in usable}
    changed = True
    while changed:
        changed = False
        for i, born, name in usable:
            for j, other_born, other in usable:
                if born == other_born and one_slip(name, other) and person[j] < person[i]:
                    person[i], changed = person[j], True
    return sorted((i, p) for i, p in person.items() if list(person.values()).count(p) > 1)


def test_people_against_all_pairs(spark):
    # Made-up names over few letters, so that many are one or two slips apart.
    choose = random.Random(4)
    names = ["".join(choose.choice("ab é") for _ in range(choose.randrange(1, 7))) for _ in range(120)]
    names += ["Anna  Bell", " anna bell ", "nana bell", "ana bell", "anna\tbell", "😀x", "x😀", "", "  ", None, "abcd", "acdb"]
    rows = [(dt.datetime(2001, 2, 3 + k % 5, 23 * (k % 2)), 1000 - k, name, 1, "F") for k, name in enumerate(names)]
    rows += [(None, 2000, "anna bell", 1, "F"), (dt.datetime(2001, 2, 3), 2001, "ANNA BELL", None, None), rows[0]]
    got = same_person(spark.createDataFrame(rows, schemas.STUDENTS).repartition(3))
    want = all_pairs(rows)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 20
    # Every date dealt out by parts of names.
    dealt = same_person(spark.createDataFrame(rows, schemas.STUDENTS), date_names=0)
    assert sorted(map(tuple, dealt.collect())) == want


def test_nobody(spark):
    assert same_person(spark.createDataFrame([], schemas.STUDENTS)).count() == 0
    assert same_person(spark.createDataFrame([(None, 1, "a", 1, "F")], schemas.STUDENTS)).count() == 0
