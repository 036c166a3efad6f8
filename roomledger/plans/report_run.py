"""The whole job: ensure storage, load the delivered files, run and export the four room
reports, then lay the tables out by room for the next run.

Every step raises on failure; nothing is turned into an empty result.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from roomledger.operators import reports
from roomledger.operators.layout import cluster_tables
from roomledger.plans.load_job import incremental_load
from roomledger.sources.export import checked_format, export_result, read_export
from roomledger.sources.tables import ensure_storage, read_rooms, read_students


def report_run(
    spark: SparkSession,
    room_files: DataFrame,
    student_files: DataFrame,
    warehouse: str,
    output: str,
    export_format: str = "json",
    limit: int = 5,
    as_of: dt.date | str | None = None,
    database: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Run the job; returns one row per report with the number of rows it wrote. An unknown
    format is refused before anything is loaded."""
    fmt = checked_format(export_format)
    paths = ensure_storage(spark, warehouse, database)
    incremental_load(spark, room_files, student_files, warehouse, database)

    rooms = read_rooms(spark, paths["rooms"])
    students = read_students(spark, paths["students"])
    results = {
        "room_occupancy": reports.room_occupancy(rooms, students),
        "youngest_rooms": reports.youngest_rooms(rooms, students, limit, as_of),
        "widest_age_spread_rooms": reports.widest_age_spread_rooms(rooms, students, limit, as_of),
        "mixed_sex_rooms": reports.mixed_sex_rooms(rooms, students),
    }

    def export_and_count(name: str) -> tuple[str, int]:
        target = f"{output}/{name}.{fmt}"
        export_result(results[name], target, fmt)
        return name, read_export(spark, target, fmt, results[name].schema).count()

    # The four exports are independent Spark jobs: submit them together so the cluster
    # schedules their tasks side by side. Only the four counts come back to the driver.
    with ThreadPoolExecutor(max_workers=len(results)) as pool:
        written = list(pool.map(export_and_count, results))

    cluster_tables(spark, rooms, students, f"{warehouse}/clustered", database or "roomledger", buckets)
    return spark.createDataFrame(written, "report string, row_count bigint")
