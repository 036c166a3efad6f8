"""Loads that break off, feeds that start from nothing, and files on disk."""

import os
from urllib.parse import quote

import pytest

from fixtures import empty_rooms, empty_students, file_rows
from roomledger.plans import load_job
from roomledger.sources.json_files import read_json_folder
from roomledger.streaming.feed import feed_rooms, feed_students, start_feed

# Made-up deliveries: student 1 arrives a run before its room, and some values are refused.
ROOMS = [("r1.json", 1, '[{"id": 1, "name": "A"}]'), ("r2.json", 2, '[{"id": 2, "name": "B"}, {"id": "3\\n", "name": "C"}]'), ("r3.json", 2, "[]")]
STUDENTS = [
    ("s1.json", 1, '[{"id": 1, "name": "x", "room": 2, "sex": "M", "birthday": null}, {"id": 2, "name": "y", "room": 1, "sex": "F", "birthday": "2001-02-03\\n"}]'),
    ("s2.json", 2, '[{"id": 3, "name": "z", "room": 2, "sex": "M", "birthday": "2001-02-03T00:30+18:30"}]'),
    ("s3.json", 2, '[{"id": 4}][{"id": 5}]'),
]


def tables(spark, warehouse):
    read = lambda name: sorted((tuple(r) for r in spark.read.parquet(f"{warehouse}/{name}").drop("load_id").collect()), key=repr)
    return {name: read(name) for name in ("rooms", "students", "quarantine", "load_log", "file_log", "receipts")}


def test_a_broken_load_ends_like_a_clean_one(spark, scratch, monkeypatch):
    files = file_rows(spark, ROOMS), file_rows(spark, STUDENTS)
    load_job.incremental_load(spark, *files, f"{scratch}/clean")
    want = tables(spark, f"{scratch}/clean")
    assert [r[0] for r in want["rooms"]] == [1, 2] and [r[1] for r in want["students"]] == [3]
    assert str(want["students"][0][0]) == "2001-02-02 06:00:00"

    writes = {name: getattr(load_job, name) for name in ("append_rows", "_write_load", "_mark")}
    for allowed in range(1, 8):
        left = [allowed]

        def breaking(write):
            def run(*args, **kwargs):
                left[0] -= 1
                if left[0] < 0:
                    raise OSError("lost the cluster")
                return write(*args, **kwargs)

            return run

        with monkeypatch.context() as patch:
            for name, write in writes.items():
                patch.setattr(load_job, name, breaking(write))
            with pytest.raises(OSError):
                load_job.incremental_load(spark, *files, f"{scratch}/{allowed}")
        outcomes = load_job.incremental_load(spark, *files, f"{scratch}/{allowed}").collect()
        assert tables(spark, f"{scratch}/{allowed}") == want, allowed
        assert sorted(map(tuple, outcomes), key=repr) == want["load_log"]
        assert load_job.incremental_load(spark, *files, f"{scratch}/{allowed}").count() == 0


def write_json(folder, rows):
    for name, run, body in rows:
        place = f"{folder}/run_id={run}/arrived_at={quote(f'2024-0{run}-01 10:00:00', safe=' ')}"
        os.makedirs(place, exist_ok=True)
        with open(f"{place}/{name}", "w", encoding="utf-8") as file:
            file.write(body)


def test_json_files_load_like_rows(spark, scratch):
    write_json(f"{scratch}/rooms", [*ROOMS, ("none at all.json", 2, "")])
    write_json(f"{scratch}/students", STUDENTS)
    write_json(f"{scratch}/lines", [("l.json", 1, '{"id": 7,\t"name": null}\n\n{"id": 8, "name": "D"}\r\n')])
    rooms = read_json_folder(spark, f"{scratch}/rooms")
    assert sorted(tuple(r)[:2] + (r.body,) for r in rooms.collect()) == sorted([*ROOMS, ("none at all.json", 2, "")])
    rooms = rooms.unionByName(read_json_folder(spark, f"{scratch}/lines", lines=True))
    load_job.incremental_load(spark, rooms, read_json_folder(spark, f"{scratch}/students"), f"{scratch}/w")
    got = tables(spark, f"{scratch}/w")
    assert [r[0] for r in got["rooms"]] == [1, 2, 7, 8] and [r[1] for r in got["students"]] == [3]
    receipts = {r[1]: r[3:] for r in got["receipts"]}
    assert receipts == {
        "r1.json": (1, 1, 0, 0), "r2.json": (2, 1, 0, 1), "r3.json": (0, 0, 0, 0), "l.json": (2, 2, 0, 0), "none at all.json": (None, 0, 0, 0),
        "s1.json": (2, 0, 0, 2), "s2.json": (1, 1, 0, 0), "s3.json": (None, 0, 0, 0),
    }


def test_feed_starts_from_nothing_and_students_may_land_first(spark, scratch):
    os.makedirs(f"{scratch}/rooms")
    write_json(f"{scratch}/students", STUDENTS[:1])

    def feed():
        start_feed(spark, f"{scratch}/rooms", f"{scratch}/students", f"{scratch}/w", f"{scratch}/c", json_files=True).awaitTermination()

    feed()
    assert feed_students(spark, f"{scratch}/w").count() == feed_rooms(spark, f"{scratch}/w").count() == 0
    write_json(f"{scratch}/rooms", ROOMS)
    write_json(f"{scratch}/students", STUDENTS)
    feed()
    assert sorted(r.RoomID for r in feed_rooms(spark, f"{scratch}/w").collect()) == [1, 2]
    assert [(str(r.Birthday), r.StudentID, r.RoomID) for r in feed_students(spark, f"{scratch}/w").collect()] == [("2001-02-02 06:00:00", 3, 2)]
