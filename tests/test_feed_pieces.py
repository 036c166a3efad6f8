"""Merged feed batches and live room reports: same rows however batches, merges and stops fall."""

import os

import pytest
from pyspark.sql import functions as F

from fixtures import file_rows
from roomledger.operators import figures, reports
from roomledger.sources.tables import read_files, read_rooms, read_students, table_path
from roomledger.streaming import feed, pieces


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def tables(spark, warehouse):
    # When a file was loaded differs from run to run.
    read = lambda name: pieces.feed_table(spark, warehouse, name).drop(pieces.BATCH, "loaded_at")
    return {name: rows_of(read(name)) for name in ("rooms", "students", "quarantine", "load_log", "file_log")}


@pytest.fixture(scope="module")
def batches(spark, smallest):
    """The delivered files in four slices by arrival."""
    kinds = [read_files(spark, table_path(smallest, f"{kind}_files")).select(F.lit(kind).alias("kind"), "*") for kind in ("room", "student")]
    files = kinds[0].union(kinds[1])
    cuts = ["2000-01-01", "2024-04-01", "2024-07-01", "2024-10-01", "2100-01-01"]
    return [files.where((F.col("arrived_at") >= a) & (F.col("arrived_at") < b)) for a, b in zip(cuts, cuts[1:])]


def seeded(spark, smallest, warehouse):
    feed.seed_feed(spark, warehouse, read_rooms(spark, table_path(smallest, "rooms")), read_students(spark, table_path(smallest, "students")))


@pytest.fixture(scope="module")
def unmerged(spark, smallest, batches, tmp_path_factory):
    warehouse = str(tmp_path_factory.mktemp("unmerged"))
    seeded(spark, smallest, warehouse)
    for number, batch in enumerate(batches):
        feed.load_feed_batch(spark, batch, number, warehouse)
        live = feed.live_room_reports(spark, warehouse)
        assert rows_of(live) == rows_of(reports.room_profile(feed.feed_rooms(spark, warehouse), feed.feed_students(spark, warehouse)))
    return tables(spark, warehouse)


def test_merges_change_no_row(spark, smallest, batches, unmerged, scratch, monkeypatch):
    seeded(spark, smallest, scratch)
    for number, batch in enumerate(batches[:2]):
        feed.load_feed_batch(spark, batch, number, scratch)
    before = tables(spark, scratch)
    reader = feed.feed_students(spark, scratch)

    # A merge that breaks off before its end has changed nothing.
    with monkeypatch.context() as patch:
        patch.setattr(pieces, "_publish", lambda *args: (_ for _ in ()).throw(OSError("lost the cluster")))
        with pytest.raises(OSError):
            pieces.merge_batches(spark, scratch)
    assert tables(spark, scratch) == before

    assert pieces.merge_batches(spark, scratch)
    assert tables(spark, scratch) == before and rows_of(reader) == before["students"]
    assert not pieces.merge_batches(spark, scratch)

    # The last batch is loaded again after the merge, as after a stop, and the feed goes on.
    feed.load_feed_batch(spark, batches[1], 1, scratch)
    assert tables(spark, scratch) == before
    for number, batch in enumerate(batches[2:], 2):
        feed.load_feed_batch(spark, batch, number, scratch)
        pieces.merge_batches(spark, scratch)
    assert tables(spark, scratch) == unmerged
    assert len(pieces.layout(spark, scratch).pieces) == 1
    live = feed.live_room_reports(spark, scratch, "2020-01-01")
    assert rows_of(live) == rows_of(reports.room_profile(feed.feed_rooms(spark, scratch), feed.feed_students(spark, scratch), "2020-01-01"))


def test_large_pieces_are_left_alone(spark, scratch):
    rooms = spark.createDataFrame([(k, "r") for k in range(50)], "RoomID long, RoomName string")
    feed.seed_feed(spark, scratch, rooms, spark.createDataFrame([], pieces.TABLES["students"]))
    assert pieces.merge_batches(spark, scratch, rows_per_piece=20)
    first = pieces.layout(spark, scratch).pieces
    for number in range(3):
        files = file_rows(spark, [(f"r{number}.json", 1, [{"id": 100 + number, "name": "new"}])]).select(F.lit("room").alias("kind"), "*")
        feed.load_feed_batch(spark, files, number, scratch)
        assert pieces.merge_batches(spark, scratch, rows_per_piece=20)
    found = pieces.layout(spark, scratch).pieces
    assert found[0] == first[0] and len(found) == 2
    assert sorted(r.RoomID for r in feed.feed_rooms(spark, scratch).collect()) == [*range(50), 100, 101, 102]


def test_stream_merges_as_it_goes(spark, scratch):
    landing = {kind: f"{scratch}/{kind}" for kind in ("rooms", "students")}
    for folder in landing.values():
        os.makedirs(folder)
    student = {"id": 1, "name": "made up", "room": 1, "sex": "F", "birthday": None}
    for number in range(3):
        file_rows(spark, [(f"{number}.json", 1, [{"id": number, "name": "r"}])]).write.mode("append").parquet(landing["rooms"])
        file_rows(spark, [(f"s{number}.json", 1, [student | {"id": number}])]).write.mode("append").parquet(landing["students"])
        feed.start_feed(spark, landing["rooms"], landing["students"], f"{scratch}/w", f"{scratch}/c", merge_every=2).awaitTermination()
    assert sorted(r.RoomID for r in feed.feed_rooms(spark, f"{scratch}/w").collect()) == [0, 1, 2]
    assert pieces.layout(spark, f"{scratch}/w").version == 1
    assert [(r.RoomID, r.StudentsCount) for r in feed.live_room_reports(spark, f"{scratch}/w").collect() if r.StudentsCount] == [(1, 2)]


def test_figures_add_up(spark):
    # Made-up students: births after the report date, sexes that differ only in case or blanks.
    rows = [("2030-05-01", 1, 1, "m"), ("2001-12-31", 2, 1, "M "), (None, 3, 1, None), ("1990-01-01", 4, 2, "F"), (None, 5, None, "F"), ("2024-01-01", 6, 1, "f")]
    students = spark.createDataFrame(rows, "born string, StudentID long, RoomID long, Sex string").select(
        F.to_timestamp("born").alias("Birthday"), "StudentID", F.lit("n").alias("Name"), "RoomID", "Sex"
    )
    rooms = spark.createDataFrame([(1, None), (2, None), (3, None)], "RoomID long, RoomName string")
    apart = figures.room_figures(students.where("StudentID % 2 = 0")).union(figures.room_figures(students.where("StudentID % 2 = 1")))
    assert rows_of(figures.profile_from_figures(rooms, apart)) == rows_of(reports.room_profile(rooms, students))
