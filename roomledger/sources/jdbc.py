"""Keeping rooms and students in an external relational database through Spark's JDBC
source: bulk appends from every partition, and parallel reads split into key ranges.

The connection (URL, user, password, driver class) comes from the caller; the JDBC
driver jar must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomledger import schemas
from roomledger.sources.tables import conform


def write_tables(
    rooms: DataFrame,
    students: DataFrame,
    url: str,
    properties: dict[str, str],
    batch_size: int = 10_000,
    writers: int | None = None,
) -> None:
    """Append both tables to same-named database tables, rooms first (students refer to them).

    Each partition inserts in batches of `batch_size`; `writers` caps the number of
    concurrent connections by coalescing partitions first.
    """
    options = {**properties, "batchsize": str(batch_size)}
    for name, frame, schema in (("rooms", rooms, schemas.ROOMS), ("students", students, schemas.STUDENTS)):
        out = conform(frame, schema)
        if writers:
            out = out.coalesce(writers)
        out.write.jdbc(url, name, mode="append", properties=options)


def key_bounds(spark: SparkSession, url: str, properties: dict[str, str], table: str, key: str) -> tuple[int, int]:
    """Smallest and largest key, computed by the database in one small query."""
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds", properties=properties)
    row = bounds.first()
    return (int(row["lo"] or 0), int(row["hi"] or 0))


def read_students(spark: SparkSession, url: str, properties: dict[str, str], partitions: int) -> DataFrame:
    """Read students back in `partitions` parallel key ranges of StudentID."""
    low, high = key_bounds(spark, url, properties, "students", "StudentID")
    return spark.read.jdbc(
        url,
        "students",
        column="StudentID",
        lowerBound=low,
        upperBound=high + 1,
        numPartitions=max(1, partitions),
        properties=properties,
    ).select(*[field.name for field in schemas.STUDENTS.fields])


def table_round_trip(
    spark: SparkSession, rooms: DataFrame, students: DataFrame, url: str, properties: dict[str, str], partitions: int
) -> DataFrame:
    """Write both tables to the database, then read students back by key range."""
    write_tables(rooms, students, url, properties)
    return read_students(spark, url, properties, partitions)
