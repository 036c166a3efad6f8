"""Laying the stored tables out by room, so room reports read them without a shuffle.

Students are bucketed by RoomID and sorted inside every file by RoomID, Birthday, Sex;
rooms are bucketed alike by RoomID with the same bucket count. With both tables read
through the catalog, a report's aggregation by RoomID and its join to rooms find the
rows already partitioned by key, so the plan has no exchange.

Before writing, rows are rebalanced on their bucket number (Spark's REBALANCE): each
writer task receives whole buckets, so a bucket becomes about one sorted file instead
of one file per input task, and adaptive execution splits any bucket too large for one
task (a room holding a third of all students) across several writers. (A reader can
turn bucketed scans off with spark.sql.sources.bucketing.enabled=false for such data;
the reports then combine partial aggregates before their one small shuffle.)

The layout is a copy kept beside the stored tables, as catalog tables `rooms_by_room`
and `students_by_room`: loads keep appending to the stored tables, and the layout is
rebuilt after them. It is written to a new folder each time and the catalog entry is
re-pointed, so laying out a table that is itself the previous layout works and gives the
same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger import schemas
from roomledger.session import shuffle_partitions
from roomledger.sources.tables import conform

STUDENT_SORT = ("RoomID", "Birthday", "Sex")
ROOMS_TABLE = "rooms_by_room"
STUDENTS_TABLE = "students_by_room"


def _by_bucket(df: DataFrame, buckets: int) -> DataFrame:
    # The bucket number Spark's bucketed writer gives a row: Murmur3 hash of RoomID mod n.
    bucket = F.pmod(F.hash("RoomID"), F.lit(buckets))
    return df.withColumn("_bucket", bucket).hint("rebalance", "_bucket").drop("_bucket")


def _save_bucketed(df: DataFrame, table: str, path: str, buckets: int, sort_by: tuple[str, ...]) -> None:
    (
        _by_bucket(df, buckets)
        .write.mode("overwrite")
        .format("parquet")
        .bucketBy(buckets, "RoomID")
        .sortBy(*sort_by)
        .option("path", path)
        .saveAsTable(table)
    )


def cluster_tables(
    spark: SparkSession,
    rooms: DataFrame,
    students: DataFrame,
    location: str,
    database: str = "roomledger",
    buckets: int | None = None,
) -> dict[str, str]:
    """Write rooms and students bucketed by RoomID (students sorted by RoomID, Birthday,
    Sex) as catalog tables `<database>.rooms_by_room` and `<database>.students_by_room`
    under `location`.

    `buckets` defaults to the session's shuffle partition count; at scale choose it so a
    bucket holds a few hundred megabytes. Returns the table names.
    """
    if buckets is None:
        buckets = shuffle_partitions(spark)
    version = uuid.uuid4().hex[:12]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    # Materialise the inputs under temporary names first: the inputs may be the very
    # tables being replaced, and Spark refuses to overwrite a table it is reading.
    names = {"rooms": f"`{database}`.`{ROOMS_TABLE}`", "students": f"`{database}`.`{STUDENTS_TABLE}`"}
    staged_rooms = f"`{database}`.`rooms_{version}`"
    staged_students = f"`{database}`.`students_{version}`"
    _save_bucketed(conform(rooms, schemas.ROOMS), staged_rooms, f"{location}/rooms/{version}", buckets, ("RoomID",))
    _save_bucketed(
        conform(students, schemas.STUDENTS), staged_students, f"{location}/students/{version}", buckets, STUDENT_SORT
    )
    for name, staged in ((names["rooms"], staged_rooms), (names["students"], staged_students)):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"ALTER TABLE {staged} RENAME TO {name}")
    return names


def clustered_rooms(spark: SparkSession, database: str = "roomledger") -> DataFrame:
    return spark.table(f"`{database}`.`{ROOMS_TABLE}`")


def clustered_students(spark: SparkSession, database: str = "roomledger") -> DataFrame:
    return spark.table(f"`{database}`.`{STUDENTS_TABLE}`")
