"""Room reports: hand-computed edge cases and an independent SQL engine on the tables."""

import duckdb
import pytest
from pyspark.sql import functions as F

from fixtures import EDGE_ROOMS, EDGE_STUDENTS, empty_rooms, empty_students, file_rows
from roomledger.operators import load, reports
from roomledger.sources.tables import read_rooms, read_students, table_path

AS_OF = "2024-06-15"


@pytest.fixture(scope="module")
def edge_tables(spark):
    room_files = file_rows(spark, [("rooms_a.json", 1, EDGE_ROOMS)])
    student_files = file_rows(spark, [("students_a.json", 1, EDGE_STUDENTS)])
    resolved = load.resolve_load(load.delivered_rows(room_files, student_files), empty_rooms(spark), empty_students(spark))
    rooms = load.loaded_rooms(empty_rooms(spark), resolved)
    students = load.loaded_students(empty_students(spark), resolved)
    return rooms.cache(), students.cache()


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_edge_load_keeps_first_of_each_key(edge_tables):
    rooms, students = edge_tables
    assert sorted(_rows(rooms)) == [(i, f"Room #{i}") for i in range(1, 7)]
    assert students.count() == 10
    assert students.where("StudentID = 1").first().RoomID == 1


def test_edge_occupancy(edge_tables):
    got = sorted(_rows(reports.room_occupancy(*edge_tables)))
    assert got == [(1, 2), (2, 2), (3, 0), (4, 2), (5, 1), (6, 2)]


def test_edge_youngest_in_order(edge_tables):
    got = _rows(reports.youngest_rooms(*edge_tables, limit=5, as_of=AS_OF))
    assert got == [(4, None), (6, -1), (5, 20), (1, 21), (2, 25)]


def test_edge_widest_spread_in_order(edge_tables):
    got = _rows(reports.widest_age_spread_rooms(*edge_tables, limit=5, as_of=AS_OF))
    assert got == [(2, 10), (1, 1), (6, 1), (5, 0), (4, None)]


def test_edge_widest_spread_ignores_as_of(edge_tables):
    late = _rows(reports.widest_age_spread_rooms(*edge_tables, limit=5, as_of="2031-01-01"))
    assert late == _rows(reports.widest_age_spread_rooms(*edge_tables, limit=5, as_of=AS_OF))


def test_edge_mixed_sex(edge_tables):
    assert sorted(_rows(reports.mixed_sex_rooms(*edge_tables))) == [(1,), (6,)]


def test_edge_profile_agrees_with_single_reports(edge_tables):
    profile = {r.RoomID: r for r in reports.room_profile(*edge_tables, as_of=AS_OF).collect()}
    assert profile[3].StudentsCount == 0 and profile[3].AvgAge is None and profile[3].SexCount == 0
    assert profile[3].Mixed is False
    assert profile[2].SexCount == 1 and profile[1].Mixed and profile[6].AvgAge == -1
    assert sorted(_rows(reports.empty_rooms(*edge_tables))) == [(3, "Room #3")]


def test_limit_must_be_a_non_negative_integer(edge_tables):
    with pytest.raises(ValueError):
        reports.youngest_rooms(*edge_tables, limit=-1)
    with pytest.raises(ValueError):
        reports.widest_age_spread_rooms(*edge_tables, limit=2.5)
    assert reports.youngest_rooms(*edge_tables, limit=0).count() == 0


CASES = [
    ("room_occupancy", lambda r, s: reports.room_occupancy(r, s), reports.ROOM_OCCUPANCY_SQL, False),
    ("youngest_rooms", lambda r, s: reports.youngest_rooms(r, s), reports.YOUNGEST_ROOMS_SQL, True),
    ("widest_age_spread_rooms", lambda r, s: reports.widest_age_spread_rooms(r, s), reports.WIDEST_AGE_SPREAD_ROOMS_SQL, True),
    ("mixed_sex_rooms", lambda r, s: reports.mixed_sex_rooms(r, s), reports.MIXED_SEX_ROOMS_SQL, False),
    ("room_mean_age", lambda r, s: reports.room_mean_age(r, s), reports.ROOM_MEAN_AGE_SQL, False),
    ("room_age_spread", lambda r, s: reports.room_age_spread(r, s), reports.ROOM_AGE_SPREAD_SQL, False),
    ("room_sex_count", lambda r, s: reports.room_sex_count(r, s), reports.ROOM_SEX_COUNT_SQL, False),
    ("room_profile", lambda r, s: reports.room_profile(r, s), reports.ROOM_PROFILE_SQL, False),
    ("empty_rooms", lambda r, s: reports.empty_rooms(r, s), reports.EMPTY_ROOMS_SQL, False),
    ("calendar_age", lambda r, s: reports.student_ages(s), reports.STUDENT_AGES_SQL, False),
    ("stored_orphans", lambda r, s: reports.stored_orphans(r, s), reports.STORED_ORPHANS_SQL, False),
]


@pytest.mark.parametrize("which", ["smallest", "odd"])
@pytest.mark.parametrize("name,build,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_reports_match_sql(spark, request, which, name, build, sql, ordered):
    folder = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("rooms", "students"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{table_path(folder, table)}')")
    want = [tuple(row) for row in con.execute(sql).fetchall()]
    got = _rows(build(read_rooms(spark, table_path(folder, "rooms")), read_students(spark, table_path(folder, "students"))))
    if ordered:
        assert got == want
    else:
        assert sorted(got, key=repr) == sorted(want, key=repr)


def test_stored_orphans_and_unknown_rooms_in_no_report(spark, edge_tables):
    rooms, students = edge_tables
    # A made-up student pointing at a room that does not exist.
    extra = spark.createDataFrame([(None, 99, "S99", 99, "F")], students.schema)
    with_orphan = students.unionByName(extra)
    assert _rows(reports.stored_orphans(rooms, with_orphan)) == [(99, 99)]
    assert sorted(_rows(reports.room_occupancy(rooms, with_orphan))) == sorted(_rows(reports.room_occupancy(rooms, students)))


@pytest.mark.parametrize("which", ["smallest", "odd"])
def test_room_name_issues_match_python(spark, request, which):
    import pandas as pd

    import brute_force as bf

    folder = request.getfixturevalue(which)
    rooms = pd.read_parquet(table_path(folder, "rooms"))
    names = rooms.RoomName.dropna().value_counts()
    want = set()
    for room_id, name in zip(rooms.RoomID, rooms.RoomName):
        name = None if pd.isna(name) else name
        if name is None:
            want.add((room_id, None, "null_name"))
            continue
        if name.rstrip(" ") == "":
            want.add((room_id, name, "empty_name"))
        if bf.too_long(name, 9):
            want.add((room_id, name, "too_long"))
        if names[name] > 1:
            want.add((room_id, name, "shared_name"))
    got = {tuple(r) for r in reports.room_name_issues(read_rooms(spark, table_path(folder, "rooms")), hot_key_rows=5).collect()}
    assert got == want and any(issue == "shared_name" for *_, issue in got)
