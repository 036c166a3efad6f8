"""Random small deliveries: the set-based load equals the element-by-element walk."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute_force as bf
from roomledger import schemas
from roomledger.operators import load
from roomledger.streaming.feed import feed_unit

MISSING = object()

room_ids = st.sampled_from([1, 2, 3, 4, "2", None, MISSING, "R1", 2**31, -7])
room_names = st.sampled_from(["A", "Room #1000", "Hall 9   ", None, MISSING, "\U0001F600" * 5])
student_ids = st.sampled_from([1, 2, 3, 4, 5, "3", None, MISSING, "S-1"])
rooms_of_students = st.sampled_from([1, 2, 3, 4, 9, None, MISSING, "B-1", "3"])
birthdays = st.sampled_from(["2003-12-31", "2004-02-30", "2003-12-31T23:30:00-02:00", None, MISSING, "x"])
names = st.sampled_from(["S", None, MISSING, "X" * 51, "Y" * 50 + "  "])
sexes = st.sampled_from(["M", "f", "MF", "F  ", "", None, MISSING])


def _element(**values):
    return {key: value for key, value in values.items() if value is not MISSING}


room_element = st.builds(lambda i, n: _element(id=i, name=n), room_ids, room_names)
student_element = st.builds(
    lambda i, r, b, n, s: _element(id=i, room=r, birthday=b, name=n, sex=s),
    student_ids, rooms_of_students, birthdays, names, sexes,
)
bad_body = st.sampled_from(["", "[", '{"id": 1}', "[1, 2]"])


def _files(kind, element):
    body = st.one_of(st.lists(element, max_size=5).map(json.dumps), bad_body)
    return st.lists(st.tuples(st.integers(1, 3), body, st.integers(0, 50)), min_size=1, max_size=4).map(
        lambda items: [
            {
                "file_name": f"{kind}_{index}.json",
                "run_id": run,
                "arrived_at": dt.datetime(2024, 1, 1) + dt.timedelta(hours=run * 10 + shift),
                "body": text,
            }
            for index, (run, text, shift) in enumerate(items)
        ]
    )


def _frame(spark, rows):
    return spark.createDataFrame(
        [(r["file_name"], r["run_id"], r["arrived_at"], r["body"]) for r in rows], schemas.DELIVERED_FILES
    )


def _spark_outcomes(spark, room_rows, student_rows, stored_rooms, stored_students, unit=None):
    rooms = spark.createDataFrame([(i, "R") for i in stored_rooms], schemas.ROOMS)
    students = spark.createDataFrame([(None, i, "S", None, "M") for i in stored_students], schemas.STUDENTS)
    rows = load.delivered_rows(_frame(spark, room_rows), _frame(spark, student_rows))
    resolved = load.resolve_load(rows, rooms, students, unit)
    return {
        (r.kind, r.file_name, r.run_id, r.pos): (r.id, r.outcome) for r in load.load_outcomes(resolved).collect()
    }


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(
    room_rows=_files("rooms", room_element),
    student_rows=_files("students", student_element),
    stored_rooms=st.sets(st.integers(1, 3), max_size=2),
    stored_students=st.sets(st.integers(1, 3), max_size=2),
)
def test_random_loads_match_walk(spark, room_rows, student_rows, stored_rooms, stored_students):
    want, _, _ = bf.load(bf.run_units(room_rows, student_rows), stored_rooms, stored_students)
    assert _spark_outcomes(spark, room_rows, student_rows, stored_rooms, stored_students) == want
    want_feed, _, _ = bf.load(bf.file_units(room_rows, student_rows), stored_rooms, stored_students)
    got_feed = _spark_outcomes(spark, room_rows, student_rows, stored_rooms, stored_students, feed_unit())
    assert got_feed == want_feed
