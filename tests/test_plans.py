"""Plan shape: top-k without a full sort, no Python in the hot path, pruned scans, and
results that do not depend on how the input is partitioned."""

import pytest
from pyspark.sql import functions as F

from roomledger.operators import load, reports
from roomledger.plans import jobs
from roomledger.session import fresh_dir
from roomledger.sources import delivered
from roomledger.sources.tables import read_files, read_rooms, read_students, stage, table_path


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_reports_plan_as_take_ordered(spark, smallest):
    for df in (jobs.youngest_rooms(spark, smallest), jobs.widest_age_spread_rooms(spark, smallest)):
        plan = _plan(df)
        assert "TakeOrderedAndProject" in plan
        assert "Sort [" not in plan.split("TakeOrderedAndProject")[0]


@pytest.mark.parametrize(
    "name",
    ["room_profile", "mixed_sex_rooms", "check_domains", "check_keys", "first_per_key", "duplicate_keys", "parse_birthday"],
)
def test_no_python_in_plans(spark, smallest, name):
    plan = _plan(getattr(jobs, name)(spark, smallest))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_reports_read_only_needed_columns(spark, smallest):
    plan = _plan(jobs.room_profile(spark, smallest))
    students_scan = [line for line in plan.splitlines() if "students.parquet" in line][0]
    assert "ReadSchema: struct<Birthday:timestamp,RoomID:bigint,Sex:string>" in students_scan
    assert "IsNotNull(RoomID)" in students_scan


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_reports_do_not_depend_on_partitioning(spark, odd):
    rooms = read_rooms(spark, table_path(odd, "rooms"))
    students = read_students(spark, table_path(odd, "students"))
    for build in (reports.room_profile, reports.room_occupancy, lambda r, s: reports.youngest_rooms(r, s, 50)):
        base = _rows(build(rooms, students))
        assert _rows(build(rooms.repartition(7), students.repartition(1))) == base
        assert _rows(build(rooms.coalesce(1), students.repartition(13, "Sex"))) == base


def test_load_does_not_depend_on_partitioning(spark, odd):
    rooms = read_rooms(spark, table_path(odd, "rooms"))
    students = read_students(spark, table_path(odd, "students"))
    room_files = read_files(spark, table_path(odd, "room_files"))
    student_files = read_files(spark, table_path(odd, "student_files"))
    base = _rows(load.load_outcomes(load.resolve_load(load.delivered_rows(room_files, student_files), rooms, students)))
    shuffled = load.resolve_load(
        load.delivered_rows(room_files.repartition(5), student_files.repartition(3, F.col("run_id"))),
        rooms.repartition(4),
        students.repartition(9),
    )
    assert _rows(load.load_outcomes(shuffled)) == base


def test_crowded_rooms_split_off_give_same_results(spark, odd):
    rooms = read_rooms(spark, table_path(odd, "rooms"))
    students = read_students(spark, table_path(odd, "students"))
    rows = stage(
        spark,
        load.delivered_rows(read_files(spark, table_path(odd, "room_files")), read_files(spark, table_path(odd, "student_files"))),
        fresh_dir(spark, "rows"),
    )
    plain = stage(spark, load.resolve_load(rows, rooms, students).drop("fields"), fresh_dir(spark, "resolved"))
    # A threshold this low makes room 1000 and many others count as crowded.
    split = load.resolve_load(rows, rooms, students, hot_key_rows=3)
    assert _rows(load.load_outcomes(split)) == _rows(load.load_outcomes(plain))
    assert _rows(load.check_foreign_key(plain, rooms, hot_key_rows=2)) == _rows(load.check_foreign_key(plain, rooms))
    assert _rows(load.late_room_refs(plain, rooms, hot_key_rows=2)) == _rows(load.late_room_refs(plain, rooms))
    assert load.late_room_refs(plain, rooms, hot_key_rows=2).count() > 0


def test_split_join_broadcasts_only_hot_rows(spark):
    from roomledger.operators.skew import hot_keys, split_hot_join

    # Made-up rows: key 1 is crowded, keys 2 and 3 are not, key 4 has no partner.
    large = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 0), (3, 0), (4, 0), (None, 0)], "k long, v long")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "key long, name string")
    assert [r[0] for r in hot_keys(large, "k", 10).collect()] == [1]
    for how in ("inner", "left", "left_semi", "left_anti"):
        want = _rows(large.join(small, large.k == small.key, how))
        assert _rows(split_hot_join(large, small, "k", "key", how, 10)) == want


def test_texts_of_files_delivered_once_are_not_shuffled(spark, smallest):
    # The short list of repeated files is broadcast; a join that sorts would shuffle the texts.
    plan = _plan(delivered.parse_files(read_files(spark, table_path(smallest, "student_files")), "student"))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert "SortMergeJoin" not in plan
