"""The streaming feed against a file-by-file walk, across a stop and restart."""

import os

import pandas as pd

import brute_force as bf
from roomledger.sources.tables import read_rooms, read_students, table_path
from roomledger.streaming.feed import feed_rooms, feed_students, load_feed_batch, seed_feed, start_feed


def _land(rows, folder, prefix):
    os.makedirs(folder, exist_ok=True)
    for index, row in enumerate(rows):
        path = f"{folder}/{prefix}-{index:04d}.parquet"
        frame = pd.DataFrame([row])[["file_name", "run_id", "arrived_at", "body"]]
        frame["run_id"] = frame["run_id"].astype("int32")
        frame.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)


def _expected(folder):
    room_rows = bf.distinct_files(pd.read_parquet(table_path(folder, "room_files")))
    student_rows = bf.distinct_files(pd.read_parquet(table_path(folder, "student_files")))
    rooms = pd.read_parquet(table_path(folder, "rooms"))
    students = pd.read_parquet(table_path(folder, "students"))
    _, new_rooms, new_students = bf.load(bf.file_units(room_rows, student_rows), rooms.RoomID, students.StudentID)
    return room_rows, student_rows, new_rooms, new_students


def test_feed_restarts_and_matches_file_by_file_walk(spark, smallest, scratch):
    room_rows, student_rows, new_rooms, new_students = _expected(smallest)
    warehouse, checkpoint = f"{scratch}/warehouse", f"{scratch}/checkpoint"
    seed_feed(spark, warehouse, read_rooms(spark, table_path(smallest, "rooms")), read_students(spark, table_path(smallest, "students")))

    cut = sorted(r["arrived_at"] for r in room_rows + student_rows)[len(room_rows + student_rows) // 2]
    _land([r for r in room_rows if r["arrived_at"] < cut], f"{scratch}/land/rooms", "a")
    _land([r for r in student_rows if r["arrived_at"] < cut], f"{scratch}/land/students", "a")
    start_feed(spark, f"{scratch}/land/rooms", f"{scratch}/land/students", warehouse, checkpoint).awaitTermination()
    middle = feed_students(spark, warehouse).count()

    # Stopped; the rest lands (one file again, which must not load twice), then a restart.
    _land([r for r in room_rows if r["arrived_at"] >= cut], f"{scratch}/land/rooms", "b")
    _land([r for r in student_rows if r["arrived_at"] >= cut] + student_rows[:1], f"{scratch}/land/students", "b")
    start_feed(spark, f"{scratch}/land/rooms", f"{scratch}/land/students", warehouse, checkpoint).awaitTermination()

    students = feed_students(spark, warehouse)
    assert 2400 < middle < students.count()
    added = {r.StudentID: (r.Name, r.RoomID, r.Sex) for r in students.collect() if r.StudentID not in set()}
    base = set(pd.read_parquet(table_path(smallest, "students")).StudentID)
    got = {k: v for k, v in added.items() if k not in base}
    assert got == {i: (n, room, s) for _, i, n, room, s in new_students}
    rooms = {r.RoomID for r in feed_rooms(spark, warehouse).collect()}
    assert rooms == set(pd.read_parquet(table_path(smallest, "rooms")).RoomID) | {i for i, _ in new_rooms}


def test_replayed_batch_gives_the_same_tables(spark, smallest, scratch):
    warehouse = f"{scratch}/warehouse"
    seed_feed(spark, warehouse, read_rooms(spark, table_path(smallest, "rooms")), read_students(spark, table_path(smallest, "students")))
    files = spark.read.parquet(table_path(smallest, "student_files")).selectExpr("'student' AS kind", "*")
    load_feed_batch(spark, files, 0, warehouse)
    first = sorted((tuple(r) for r in feed_students(spark, warehouse).collect()), key=repr)
    load_feed_batch(spark, files, 0, warehouse)
    assert sorted((tuple(r) for r in feed_students(spark, warehouse).collect()), key=repr) == first
    load_feed_batch(spark, files, 1, warehouse)
    assert sorted((tuple(r) for r in feed_students(spark, warehouse).collect()), key=repr) == first


def test_folder_feed_job_matches_file_by_file_walk(spark, smallest):
    from roomledger.plans import jobs

    _, _, _, new_students = _expected(smallest)
    students = jobs.stream_feed_load(spark, smallest)
    base = set(pd.read_parquet(table_path(smallest, "students")).StudentID)
    got = {r.StudentID: (r.Name, r.RoomID, r.Sex) for r in students.collect() if r.StudentID not in base}
    assert got == {i: (n, room, s) for _, i, n, room, s in new_students}
    assert students.count() == len(base) + len(new_students)
