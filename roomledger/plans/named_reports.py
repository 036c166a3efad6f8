"""Room reports under the names that people ask for them by, saved as one output each."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from roomledger.operators import reports
from roomledger.sources.export import FORMATS, export_result, read_export

DEFAULT_LIMIT = 5

REPORTS = {
    "rooms_students_count": lambda rooms, students, limit, as_of: reports.room_occupancy(rooms, students),
    "min_avg_age_rooms": reports.youngest_rooms,
    "max_age_difference_rooms": reports.widest_age_spread_rooms,
    "gender_mismatch_rooms": lambda rooms, students, limit, as_of: reports.mixed_sex_rooms(rooms, students),
}


def save_named_report(
    rooms: DataFrame, students: DataFrame, name: str, folder: str, limit: int = DEFAULT_LIMIT, as_of: str | None = None, export_format: str = "json"
) -> DataFrame:
    """Run report `name`, write it as `output.json` or `output.xml` in `folder`, and return it
    read back. `limit` and `as_of` (a date like 2024-06-15) bear on the two age reports.

    Arguments are checked before anything is written; a wrong one raises ValueError.
    """
    if name not in REPORTS:
        raise ValueError(f"unknown report {name!r}; there are {', '.join(REPORTS)}")
    if export_format not in FORMATS:
        raise ValueError(f"unknown format {export_format!r}; use json or xml")
    if isinstance(limit, bool) or not isinstance(limit, int) or limit < 0:
        raise ValueError(f"the limit must be a whole number from 0, not {limit!r}")
    date = dt.date.fromisoformat(as_of) if as_of is not None else None
    spark: SparkSession = rooms.sparkSession
    result = REPORTS[name](rooms, students, limit, date)
    target = f"{folder.rstrip('/')}/output.{export_format}"
    export_result(result, target, export_format)
    return read_export(spark, target, export_format, result.schema)
