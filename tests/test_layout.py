"""Room layout: same rows, bucketed and sorted, and room reports read it without a shuffle."""

import pytest

from roomledger.operators import reports
from roomledger.operators.layout import cluster_tables, clustered_rooms, clustered_students
from roomledger.sources.tables import read_rooms, read_students, table_path


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def clustered(spark, smallest, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("layout"))
    rooms = read_rooms(spark, table_path(smallest, "rooms"))
    students = read_students(spark, table_path(smallest, "students"))
    cluster_tables(spark, rooms, students, location, database="layout_test", buckets=4)
    return rooms, students, location


def test_same_rows_and_bucket_spec(spark, clustered):
    rooms, students, _ = clustered
    assert _rows(clustered_students(spark, "layout_test")) == _rows(students)
    assert _rows(clustered_rooms(spark, "layout_test")) == _rows(rooms)
    detail = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED layout_test.students_by_room").collect()}
    assert detail["Num Buckets"] == "4"
    assert detail["Bucket Columns"] == "[`RoomID`]"
    assert detail["Sort Columns"] == "[`RoomID`, `Birthday`, `Sex`]"


def test_reports_equal_on_layout_and_need_no_exchange(spark, clustered):
    rooms, students, _ = clustered
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for build in (reports.room_occupancy, reports.room_mean_age, reports.mixed_sex_rooms):
            on_layout = build(clustered_rooms(spark, "layout_test"), clustered_students(spark, "layout_test"))
            assert _rows(on_layout) == _rows(build(rooms, students))
            plan = on_layout._jdf.queryExecution().executedPlan().toString()
            assert "Exchange" not in plan, plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_layout_twice_gives_same_tables(spark, clustered):
    _, students, location = clustered
    cluster_tables(spark, clustered_rooms(spark, "layout_test"), clustered_students(spark, "layout_test"), location, database="layout_test", buckets=4)
    assert _rows(clustered_students(spark, "layout_test")) == _rows(students)


def test_files_are_sorted_by_room_birthday_sex(spark, clustered):
    import glob

    import pandas as pd

    _, _, location = clustered
    files = glob.glob(f"{location}/students/*/part-*.parquet")
    assert files
    for path in files:
        frame = pd.read_parquet(path)
        # Ascending with nulls first, as Spark sorts.
        keys = [
            tuple((value is not None and value == value, value if value is not None and value == value else 0) for value in row)
            for row in zip(frame.RoomID.astype(object), frame.Birthday.astype("int64", errors="ignore").astype(object), frame.Sex)
        ]
        keys = [tuple((present, str(v) if isinstance(v, str) else v) for present, v in key) for key in keys]
        assert keys == sorted(keys)


def test_each_bucket_is_about_one_file(spark, clustered):
    import glob
    import re

    _, _, location = clustered
    names = [p.rsplit("/", 1)[1] for p in glob.glob(f"{location}/students/*/part-*.parquet")]
    buckets = [re.search(r"_(\d{5})\.c\d+", name).group(1) for name in names]
    # Rebalanced on the bucket number: no bucket is scattered over every writer task.
    assert len(buckets) <= 2 * len(set(buckets))
