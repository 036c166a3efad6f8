"""Latest delivered values against a walk over the files in load order."""

import pytest

import brute_force as brute
from fixtures import file_rows
from roomledger import schemas
from roomledger.plans import load_job
from roomledger.sources.tables import append_rows, ensure_storage, read_files, read_rooms, read_students, table_path


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def walk(room_files, student_files, rooms, students):
    """`rooms` and `students` map a stored key to its values; both are changed in place."""
    files = [brute.distinct_files(f.toPandas()) for f in (room_files, student_files)]
    for kind, table in (("room", rooms), ("student", students)):
        for unit in brute.run_units(*files):
            for row in (row for what, row in unit if what == kind):
                for element in brute.read_body(row["body"]) or []:
                    key = None if brute.key_reason(element) else brute.int32(element["id"])
                    if key not in table or brute.field_reason(kind, element, set(rooms)):
                        continue
                    if kind == "room":
                        table[key] = (brute.fit(element["name"], 9),)
                    else:
                        born = brute.parse_instant(element["birthday"])
                        born = born and born.replace(tzinfo=None)
                        table[key] = (born, brute.fit(element["name"], 50), brute.int32(element["room"]), brute.fit(element["sex"], 1))


def test_updates_match_a_walk_over_all_files(spark, odd, scratch):
    paths = ensure_storage(spark, scratch)
    append_rows(read_rooms(spark, table_path(odd, "rooms")), paths["rooms"], schemas.ROOMS)
    append_rows(read_students(spark, table_path(odd, "students")), paths["students"], schemas.STUDENTS)
    files = [read_files(spark, table_path(odd, f"{kind}_files")) for kind in ("room", "student")]
    load_job.incremental_load(spark, *files, scratch)
    rooms = {r.RoomID: (r.RoomName,) for r in read_rooms(spark, paths["rooms"]).collect()}
    utc = lambda df: df.selectExpr("date_format(Birthday, 'yyyy-MM-dd HH:mm:ss.SSSSSS') AS Birthday", "StudentID", "Name", "RoomID", "Sex")
    text = lambda born: born if born is None or isinstance(born, str) else born.strftime("%Y-%m-%d %H:%M:%S.%f")
    students = {r.StudentID: (r.Birthday, r.Name, r.RoomID, r.Sex) for r in utc(read_students(spark, paths["students"])).collect()}
    before = dict(students)
    walk(*files, rooms, students)

    got = rows_of(utc(load_job.apply_updates(spark, scratch)))
    assert got == sorted(((text(v[0]), key, *v[1:]) for key, v in students.items()), key=repr)
    assert rows_of(read_rooms(spark, paths["rooms"])) == sorted(((key, *v) for key, v in rooms.items()), key=repr)
    assert students != before
    assert rows_of(utc(load_job.apply_updates(spark, scratch))) == got
    assert load_job.incremental_load(spark, *files, scratch).count() == 0
    with pytest.raises(ValueError):
        load_job.withdraw_run(spark, scratch, 6, f"{scratch}/target")


# Made-up deliveries: student 1 moves to room 2, then to a room that nobody knows.
ROOMS = [("r1.json", 1, [{"id": 1, "name": "one"}, {"id": 2, "name": "two"}]), ("r3.json", 3, [{"id": 2, "name": None}, {"id": 1, "name": "far too long"}])]
STUDENTS = [
    ("s1.json", 1, [{"id": 1, "name": "A", "room": 1, "sex": "M", "birthday": "2000-01-01"}]),
    ("s2.json", 2, [{"id": "1", "name": "B", "room": 2, "sex": None, "birthday": None}]),
    ("s3.json", 3, [{"id": 1, "name": "C", "room": 77, "sex": "F", "birthday": None}]),
]


def test_an_update_that_breaks_off_is_finished(spark, scratch, monkeypatch):
    load_job.incremental_load(spark, file_rows(spark, ROOMS), file_rows(spark, STUDENTS), scratch)
    mark = load_job._mark

    def stop(spark, warehouse, load_id, finished, sequence=None):
        if finished:
            raise OSError("lost the cluster")
        mark(spark, warehouse, load_id, finished, sequence)

    with monkeypatch.context() as patch:
        patch.setattr(load_job, "_mark", stop)
        with pytest.raises(OSError):
            load_job.apply_updates(spark, scratch)
    # The replaced table is lost half-way; the next load restores it and adds its own rows.
    spark.createDataFrame([], schemas.STUDENTS).write.mode("overwrite").parquet(f"{scratch}/students")
    more = file_rows(spark, [("s4.json", 4, [{"id": 2, "name": "D", "room": None, "sex": "F", "birthday": None}])])
    load_job.incremental_load(spark, file_rows(spark, []), more, scratch)
    assert rows_of(read_students(spark, f"{scratch}/students")) == [(None, 1, "B", 2, None), (None, 2, "D", None, "F")]
    assert rows_of(read_rooms(spark, f"{scratch}/rooms")) == [(1, "one"), (2, None)]


def test_nothing_loaded_nothing_updated(spark, scratch):
    assert load_job.apply_updates(spark, scratch).count() == 0
