"""Latest delivered values of rooms and students, and tables brought up to them.

A load inserts only unseen keys, so a student who moved or whose name was corrected keeps the
values of the first delivery. Here the last acceptable delivery of each key replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger import schemas
from roomledger.operators.skew import HOT_KEY_ROWS, split_hot_join

LOAD_ORDER = ["run_id", "file_name", "arrived_at", "version", "pos"]


def _latest(elements: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row for each id: `key` and `latest`, the values of its last element in load order."""
    return elements.groupBy(F.col("id").cast("bigint").alias(key)).agg(F.max_by(F.struct(*columns), F.struct(*LOAD_ORDER)).alias("latest"))


def latest_rooms(rows: DataFrame) -> DataFrame:
    """The last acceptable values of each delivered room. `rows` are typed elements (see
    `operators.load`)."""
    accepted = (F.col("kind") == schemas.ROOM) & F.col("key_reason").isNull() & F.col("field_reason").isNull()
    return _latest(rows.where(accepted), "RoomID", ["RoomName"])


def latest_students(rows: DataFrame, rooms: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """The last acceptable values of each delivered student. An element whose room is not in
    `rooms` is passed over; one without a room counts."""
    accepted = (F.col("kind") == schemas.STUDENT) & F.col("key_reason").isNull() & F.col("field_reason").isNull()
    known = rooms.select(F.col("RoomID").alias("room_key")).distinct()
    housed = split_hot_join(rows.where(accepted), known, "RoomID", "room_key", "left", hot_key_rows)
    housed = housed.where(F.col("RoomID").isNull() | F.col("room_key").isNotNull())
    return _latest(housed.withColumn("RoomID", F.col("RoomID").cast("bigint")), "StudentID", ["Birthday", "Name", "RoomID", "Sex"])


def with_latest(table: DataFrame, latest: DataFrame, key: str) -> DataFrame:
    """`table` with one row for each key, whose other columns are taken together from
    `latest` where that has the key; a delivered null replaces a value."""
    value = lambda name: F.when(F.col("latest").isNotNull(), F.col(f"latest.{name}")).otherwise(F.col(name)).alias(name)
    joined = table.join(latest, key, "left").dropDuplicates([key])
    return joined.select(*[F.col(key) if name == key else value(name) for name in table.columns])
