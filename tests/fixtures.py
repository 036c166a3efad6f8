"""Small delivered files built by the tests, with the edge cases the rules turn on."""

import datetime as dt
import json

from roomledger import schemas

ARRIVAL = dt.datetime(2024, 1, 8, 2, 0, 0)

EDGE_ROOMS = [
    {"id": 1, "name": "Room #1"},
    {"id": 2, "name": "Room #2"},
    {"id": 3, "name": "Room #3"},
    {"id": 4, "name": "Room #4"},
    {"id": 5, "name": "Room #5"},
    {"id": 6, "name": "Room #6"},
    {"id": 1, "name": "Other"},
]

# Invented students: names and birthdays are made up for the tests.
EDGE_STUDENTS = [
    {"id": 1, "name": "S1", "room": 1, "sex": "M", "birthday": "2003-12-31T00:00:00.000000"},
    {"id": 2, "name": "S2", "room": 1, "sex": "F", "birthday": "2002-01-01T00:00:00.000000"},
    {"id": 3, "name": "S3", "room": 2, "sex": "M", "birthday": "2004-01-01"},
    {"id": 4, "name": "S4", "room": 2, "sex": "m", "birthday": "1994-07-01"},
    {"id": 5, "name": "S5", "room": 4, "sex": "F", "birthday": None},
    {"id": 6, "name": "S6", "room": 4, "sex": None, "birthday": None},
    {"id": 7, "name": "S7", "room": 5, "sex": "F", "birthday": "2003-12-31T23:30:00-02:00"},
    {"id": 8, "name": "S8", "room": 6, "sex": "M", "birthday": "2025-03-01"},
    {"id": 9, "name": "S9", "room": 6, "sex": "F", "birthday": "2026-03-01"},
    {"id": 10, "name": "S10", "room": None, "sex": "M", "birthday": "2000-01-01"},
    {"id": 1, "name": "S1", "room": 3, "sex": "F", "birthday": "1950-01-01"},
]


def file_rows(spark, files):
    """A delivered-files table from (file_name, run_id, body) triples; arrival follows order."""
    rows = [
        (name, run, ARRIVAL + dt.timedelta(minutes=index), body if isinstance(body, str) else json.dumps(body))
        for index, (name, run, body) in enumerate(files)
    ]
    return spark.createDataFrame(rows, schemas.DELIVERED_FILES)


def empty_rooms(spark):
    return spark.createDataFrame([], schemas.ROOMS)


def empty_students(spark):
    return spark.createDataFrame([], schemas.STUDENTS)
