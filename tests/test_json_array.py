"""One large array read in many ranges, against Python's json module."""

import json
import os
import re

import pytest

from fixtures import EDGE_ROOMS, EDGE_STUDENTS, empty_rooms, empty_students, file_rows
from roomledger import schemas
from roomledger.operators.load import delivered_rows, load_outcomes, resolve_load
from roomledger.plans.load_job import load_file_pair
from roomledger.sources.json_array import read_json_array

# Made-up elements whose strings hold brackets, quotes and escapes, and some nested values.
ELEMENTS = [
    {"id": 1, "name": 'a }{][", "b'}, {"id": "2", "note": "back\\slash\\\\ \" } ]"}, {}, {"x": {"y": [1, {"z": "}"}]}, "n": None},
    {"id": 3, "name": "漢字 é } 😀"}, {"long": "}{" * 200}, {"e": '\\"}', "t": True},
]


@pytest.fixture
def ranges(spark):
    """Makes Spark read a file in ranges of the given size."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    yield lambda size: spark.conf.set(name, str(size))
    spark.conf.set(name, before)


def written(folder, name, text):
    path = f"{folder}/{name}"
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)
    return path


@pytest.mark.parametrize("size", [37, 1000])
def test_elements_do_not_depend_on_the_ranges(spark, scratch, ranges, size):
    ranges(size)
    for name, text in (("compact", json.dumps(ELEMENTS)), ("pretty", "\n" + json.dumps(ELEMENTS, indent=2, ensure_ascii=False) + " \n")):
        rows = read_json_array(spark, written(scratch, name, text)).orderBy("pos").collect()
        assert [r.pos for r in rows] == list(range(len(ELEMENTS)))
        assert [set(r.fields) for r in rows] == [set(e) for e in ELEMENTS]
        texts = [{k: v for k, v in r.fields.items() if isinstance(e[k], str)} for r, e in zip(rows, ELEMENTS)]
        assert texts == [{k: v for k, v in e.items() if isinstance(v, str)} for e in ELEMENTS]
    assert read_json_array(spark, written(scratch, "none", " [ \n] ")).count() == 0


@pytest.mark.parametrize("step, size", [(9, 1000), (80, 31)])
def test_an_array_may_lie_in_parts(spark, scratch, ranges, step, size):
    ranges(size)
    text = json.dumps(ELEMENTS[:3] + [{"e": '\\"}', "t": True}, {"q": "a}b"}])
    os.mkdir(f"{scratch}/parts")
    for number, part in enumerate(re.findall(rf"(?:\\.|[^\\]){{1,{step}}}", text)):
        written(f"{scratch}/parts", f"part-{number:05d}", part)
    rows = read_json_array(spark, f"{scratch}/parts").orderBy("pos").collect()
    assert [(r.pos, set(r.fields)) for r in rows] == [(pos, set(e)) for pos, e in enumerate(json.loads(text))]
    assert rows[0].fields["name"] == ELEMENTS[0]["name"] and rows[-1].fields == {"q": "a}b"}
    written(f"{scratch}/parts", "part-99999", "]")
    with pytest.raises(ValueError):
        read_json_array(spark, f"{scratch}/parts")


def test_damaged_files_are_refused_before_anything_is_written(spark, scratch, ranges):
    ranges(20)
    good = written(scratch, "good", '[{"id": 1, "name": "A"}]')
    bad = ["", "{}", "[1]", '[{"id": 1}', '[{"id": 1}] x', '[{"id": 1}]}', '[{"id": 1}]][[{"id": 2}]', '[{"id": 1} {"id": 2}]', '[{"id": 1},]', '[{"id": [1}]', '[{"id": 1}, null]', '[{"id": 1}][{"id": 2}]']
    for number, text in enumerate(bad):
        with pytest.raises(ValueError):
            read_json_array(spark, written(scratch, f"bad{number}", text))
    with pytest.raises(ValueError):
        load_file_pair(spark, good, f"{scratch}/bad3", f"{scratch}/w")
    assert not os.path.exists(f"{scratch}/w")


def test_pair_loads_like_delivered_files(spark, scratch, ranges):
    ranges(100)
    paths = written(scratch, "rooms.json", json.dumps(EDGE_ROOMS)), written(scratch, "students.json", json.dumps(EDGE_STUDENTS))
    got = load_file_pair(spark, *paths, f"{scratch}/w")
    files = file_rows(spark, [("rooms.json", 0, EDGE_ROOMS)]), file_rows(spark, [("students.json", 0, EDGE_STUDENTS)])
    want = load_outcomes(resolve_load(delivered_rows(*files), empty_rooms(spark), empty_students(spark))).select("kind", "pos", "id", "outcome")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    again = load_file_pair(spark, *paths, f"{scratch}/w")
    assert again.where(f"outcome = '{schemas.STORED}'").count() == 0 and again.count() == len(EDGE_ROOMS) + len(EDGE_STUDENTS)
