"""The declarative load against a sequential, element-by-element walk of the same files."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute_force as bf
from roomledger import schemas
from roomledger.operators import load
from roomledger.plans.load_job import incremental_load
from roomledger.plans import jobs
from roomledger.sources.tables import append_rows, ensure_storage, read_files, read_rooms, read_students, table_path


def _python_walk(folder, units=bf.run_units):
    rooms = pd.read_parquet(table_path(folder, "rooms"))
    students = pd.read_parquet(table_path(folder, "students"))
    room_rows = bf.distinct_files(pd.read_parquet(table_path(folder, "room_files")))
    student_rows = bf.distinct_files(pd.read_parquet(table_path(folder, "student_files")))
    return bf.load(units(room_rows, student_rows), rooms.RoomID.tolist(), students.StudentID.tolist())


def _spark_outcomes(spark, folder):
    rows = load.delivered_rows(
        read_files(spark, table_path(folder, "room_files")), read_files(spark, table_path(folder, "student_files"))
    )
    resolved = load.resolve_load(rows, read_rooms(spark, table_path(folder, "rooms")), read_students(spark, table_path(folder, "students")))
    return resolved


@pytest.mark.parametrize("which", ["smallest", "odd"])
def test_outcomes_match_sequential_walk(spark, request, which):
    folder = request.getfixturevalue(which)
    expected, new_rooms, new_students = _python_walk(folder)
    resolved = _spark_outcomes(spark, folder)
    got = {
        (r.kind, r.file_name, r.run_id, r.pos): (r.id, r.outcome)
        for r in load.load_outcomes(resolved).collect()
    }
    assert got == expected
    rooms = sorted((r.RoomID, r.RoomName) for r in load.added_rooms(resolved).collect())
    assert rooms == sorted(new_rooms)
    students = {r.StudentID: tuple(r) for r in load.added_students(resolved).collect()}
    want = {
        i: (b.replace(tzinfo=None) if b is not None else None, i, n, room, s) for b, i, n, room, s in new_students
    }
    assert students == want


def test_every_outcome_kind_occurs(spark, odd):
    outcomes = {r.outcome for r in load.load_outcomes(_spark_outcomes(spark, odd)).select("outcome").distinct().collect()}
    assert {"stored", "skipped", "bad_file", "missing_field", "null_key", "bad_type", "too_long", "orphan"} <= outcomes


def test_rerun_of_the_load_job_adds_nothing(spark, smallest, scratch):
    warehouse = f"{scratch}/warehouse"
    paths = ensure_storage(spark, warehouse)
    append_rows(read_rooms(spark, table_path(smallest, "rooms")), paths["rooms"], schemas.ROOMS)
    append_rows(read_students(spark, table_path(smallest, "students")), paths["students"], schemas.STUDENTS)
    room_files = read_files(spark, table_path(smallest, "room_files"))
    student_files = read_files(spark, table_path(smallest, "student_files"))

    first = incremental_load(spark, room_files, student_files, warehouse)
    stored = first.where(F.col("outcome") == "stored").count()
    rooms_after = read_rooms(spark, paths["rooms"]).count()
    students_after = read_students(spark, paths["students"]).count()
    assert stored == rooms_after + students_after - 2400 - 501
    assert stored == jobs.loaded_rooms(spark, smallest).count() + jobs.loaded_students(spark, smallest).count() - 2901

    second = incremental_load(spark, room_files, student_files, warehouse)
    assert second.count() == 0
    assert read_rooms(spark, paths["rooms"]).count() == rooms_after
    assert read_students(spark, paths["students"]).count() == students_after
    quarantined = spark.read.parquet(f"{warehouse}/quarantine")
    assert quarantined.count() == first.where(~F.col("outcome").isin("stored", "skipped")).count()


def test_loaded_tables_keep_keys_unique_and_rooms_known(spark, odd):
    students = jobs.loaded_students(spark, odd)
    rooms = jobs.loaded_rooms(spark, odd)
    assert students.count() == students.select("StudentID").distinct().count()
    assert rooms.count() == rooms.select("RoomID").distinct().count()
    orphans = students.where(F.col("RoomID").isNotNull()).join(rooms, "RoomID", "left_anti")
    original = read_students(spark, table_path(odd, "students")).where(F.col("RoomID").isNotNull()).join(
        read_rooms(spark, table_path(odd, "rooms")), "RoomID", "left_anti"
    )
    # Only rows that were already stored may point nowhere; the load adds no orphans.
    assert orphans.count() == original.count()


def test_reject_summary_counts_stored_rows(spark, smallest):
    summary = jobs.reject_summary(spark, smallest)
    stored = summary.where(F.col("outcome") == "stored").agg(F.sum("elements")).first()[0]
    added = jobs.loaded_rooms(spark, smallest).count() - read_rooms(spark, table_path(smallest, "rooms")).count()
    added += jobs.loaded_students(spark, smallest).count() - read_students(spark, table_path(smallest, "students")).count()
    assert stored == added


def _walk_details(folder):
    rooms = pd.read_parquet(table_path(folder, "rooms"))
    room_rows = bf.distinct_files(pd.read_parquet(table_path(folder, "room_files")))
    student_rows = bf.distinct_files(pd.read_parquet(table_path(folder, "student_files")))
    outcomes, new_rooms, _ = _python_walk(folder)
    stored_run = {}
    for row in room_rows:
        for pos, element in enumerate(bf.read_body(row["body"]) or []):
            if outcomes.get(("room", row["file_name"], row["run_id"], pos), (None, None))[1] == "stored":
                stored_run[bf.int32(element["id"])] = row["run_id"]
    students = []
    for row in student_rows:
        for pos, element in enumerate(bf.read_body(row["body"]) or []):
            key = bf.int32(element["id"]) if bf.key_reason(element) is None else None
            room = bf.int32(element.get("room"))
            if key is not None and room is not None:
                students.append((row, pos, key, room))
    return set(rooms.RoomID), stored_run, students


@pytest.mark.parametrize("which", ["smallest", "odd"])
def test_foreign_key_gaps_and_late_rooms_match_walk(spark, request, which):
    folder = request.getfixturevalue(which)
    held, stored_run, students = _walk_details(folder)
    gaps = {}
    for _, _, key, room in students:
        if room not in held and room not in stored_run:
            elements, keys = gaps.get(room, (0, set()))
            gaps[room] = (elements + 1, keys | {key})
    got = {r.RoomID: (r.elements, r.students) for r in jobs.check_foreign_key(spark, folder).collect()}
    assert got == {room: (n, len(keys)) for room, (n, keys) in gaps.items()}
    late = {
        (row["file_name"], pos, key, room, row["run_id"], stored_run[room])
        for row, pos, key, room in students
        if room not in held and room in stored_run and stored_run[room] > row["run_id"]
    }
    assert {tuple(r) for r in jobs.late_room_refs(spark, folder).collect()} == late


def test_refused_elements_carry_reason_and_content(spark, odd):
    expected, _, _ = _python_walk(odd)
    refused = {key: outcome for key, (_, outcome) in expected.items() if outcome not in ("stored", "skipped")}
    rows = jobs.refused_elements(spark, odd).collect()
    assert {(r.kind, r.file_name, r.run_id, r.pos): r.outcome for r in rows} == refused
    import json

    assert all(r.element is None or isinstance(json.loads(r.element), dict) for r in rows)
    assert all((r.element is None) == (r.outcome == "bad_file") for r in rows)
