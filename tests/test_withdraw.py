"""Withdrawn runs against loads that never saw them, and retries that break off."""

import pytest
from pyspark.sql import functions as F

from fixtures import file_rows
from roomledger import schemas
from roomledger.plans import load_job
from roomledger.sources.tables import append_rows, ensure_storage, read_files, read_rooms, read_students, table_path


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def tables(spark, warehouse):
    read = lambda name: rows_of(spark.read.parquet(f"{warehouse}/{name}").drop("load_id"))
    return {name: read(name) for name in ("rooms", "students", "quarantine", "load_log", "file_log", "receipts")}


def seeded(spark, folder, warehouse):
    paths = ensure_storage(spark, warehouse)
    append_rows(read_rooms(spark, table_path(folder, "rooms")), paths["rooms"], schemas.ROOMS)
    append_rows(read_students(spark, table_path(folder, "students")), paths["students"], schemas.STUDENTS)


def test_withdrawn_run_equals_a_load_without_it(spark, odd, scratch):
    files = [read_files(spark, table_path(odd, f"{kind}_files")) for kind in ("room", "student")]
    seeded(spark, odd, f"{scratch}/all")
    seeded(spark, odd, f"{scratch}/without")
    load_job.incremental_load(spark, *files, f"{scratch}/all")
    load_job.incremental_load(spark, *[f.where("run_id != 6") for f in files], f"{scratch}/without")
    want = tables(spark, f"{scratch}/without")
    load_job.withdraw_run(spark, f"{scratch}/all", 6, f"{scratch}/once")
    assert tables(spark, f"{scratch}/once") == want
    assert want["students"] != rows_of(read_students(spark, f"{scratch}/all/students"))
    load_job.withdraw_run(spark, f"{scratch}/once", 6, f"{scratch}/twice")
    assert tables(spark, f"{scratch}/twice") == want
    # The run can be delivered anew, and nothing else is loaded again.
    outcomes = load_job.incremental_load(spark, *files, f"{scratch}/once")
    assert {r.run_id for r in outcomes.select("run_id").distinct().collect()} == {6}


# Made-up deliveries: room 5 comes in run 2 and again in run 4.
STUDENT = '{{"id": {}, "name": "{}", "room": {}, "sex": "M", "birthday": null}}'.format
ROOMS = [("r2.json", 2, '[{"id": 5, "name": "first"}]'), ("r4.json", 4, '[{"id": 5, "name": "again"}, {"id": 6, "name": "six"}]')]
STUDENTS = [
    ("s1.json", 1, f"[{STUDENT(1, 'early', 5)}, {STUDENT(2, 'early', 6)}]"),
    ("s2.json", 2, f"[{STUDENT(3, 'of run 2', 'null')}]"),
    ("s3.json", 3, f"[{STUDENT(3, 'of run 3', 'null')}, {STUDENT(4, 'hanging', 5)}]"),
    ("s5.json", 5, f"[{STUDENT(4, 'later', 5)}]"),
]


def test_students_hang_on_rooms_over_several_loads(spark, scratch):
    for first, last in ((1, 2), (3, 5)):
        files = [file_rows(spark, rows).where(F.col("run_id").between(first, last)) for rows in (ROOMS, STUDENTS)]
        load_job.incremental_load(spark, *files, f"{scratch}/w")
    assert {r.StudentID for r in load_job.retry_orphans(spark, f"{scratch}/w").collect()} == {1, 2}
    names = lambda folder: {r.StudentID: r.Name for r in read_students(spark, f"{folder}/students").collect()}
    assert names(f"{scratch}/w") == {1: "early", 2: "early", 3: "of run 2", 4: "hanging"}

    load_job.withdraw_run(spark, f"{scratch}/w", 2, f"{scratch}/no2")
    assert rows_of(read_rooms(spark, f"{scratch}/no2/rooms")) == [(5, "again"), (6, "six")]
    assert names(f"{scratch}/no2") == {1: "early", 2: "early", 3: "of run 3", 4: "later"}

    load_job.withdraw_run(spark, f"{scratch}/no2", 4, f"{scratch}/no4")
    assert read_rooms(spark, f"{scratch}/no4/rooms").count() == 0 and names(f"{scratch}/no4") == {3: "of run 3"}
    refused = [(r.fields["id"], r.run_id, r.outcome) for r in spark.read.parquet(f"{scratch}/no4/quarantine").collect()]
    assert sorted(refused) == [("1", 1, "orphan"), ("2", 1, "orphan"), ("4", 3, "orphan"), ("4", 5, "orphan")]


def test_nothing_loaded_nothing_withdrawn(spark, scratch):
    seed = spark.createDataFrame([(1, "r")], schemas.ROOMS)
    append_rows(seed, ensure_storage(spark, f"{scratch}/w")["rooms"], schemas.ROOMS)
    paths = load_job.withdraw_run(spark, f"{scratch}/w", 6, f"{scratch}/t")
    assert rows_of(read_rooms(spark, paths["rooms"])) == [(1, "r")]


def test_retries_empty_the_quarantine_and_survive_a_stop(spark, scratch, monkeypatch):
    files = file_rows(spark, ROOMS[:1]), file_rows(spark, STUDENTS[:1]).withColumn("body", F.lit(f"[{STUDENT(1, 'early', 5)}]"))
    load_job.incremental_load(spark, *files, scratch)
    with monkeypatch.context() as patch:
        patch.setattr(load_job, "_release", lambda *args: (_ for _ in ()).throw(OSError("lost the cluster")))
        with pytest.raises(OSError):
            load_job.retry_orphans(spark, scratch)
    assert load_job.retry_orphans(spark, scratch).count() == 0
    assert [r.StudentID for r in read_students(spark, f"{scratch}/students").collect()] == [1]
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 0
