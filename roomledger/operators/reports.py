"""Room reports over the stored rooms and students tables.

Every report first aggregates students per RoomID (partial aggregation runs before the
shuffle, so a room holding a large share of all students costs one partial row per task)
and only then joins the one-row-per-room result to rooms. The join is therefore
one-to-one on the key and can never be skewed by a crowded room.

Each report has a SQL statement beside it, over tables named `rooms` and `students`,
that states the same result for an independent engine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions.values import calendar_age, sex_key, truncated_mean, utf16_length
from roomledger.operators.skew import HOT_KEY_ROWS, split_hot_join
from roomledger.schemas import ROOM_NAME_LIMIT


def _check_limit(limit: int) -> int:
    if isinstance(limit, bool) or not isinstance(limit, int) or limit < 0:
        raise ValueError(f"limit must be an integer >= 0, got {limit!r}")
    return limit


def _housed(students: DataFrame) -> DataFrame:
    return students.where(F.col("RoomID").isNotNull())


def room_keys(rooms: DataFrame) -> DataFrame:
    return rooms.select("RoomID")


def age_stats(students: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Per room: StudentsCount, and AgeSum, AgeCount, MaxAge, MinAge over dated students."""
    age = calendar_age(F.col("Birthday"), as_of)
    return (
        _housed(students)
        .select("RoomID", age.alias("Age"))
        .groupBy("RoomID")
        .agg(
            F.count(F.lit(1)).alias("StudentsCount"),
            F.sum("Age").alias("AgeSum"),
            F.count("Age").alias("AgeCount"),
            F.max("Age").alias("MaxAge"),
            F.min("Age").alias("MinAge"),
        )
    )


def room_occupancy(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Students per room, every room included; an empty room counts 0."""
    counts = _housed(students).groupBy("RoomID").agg(F.count(F.lit(1)).alias("StudentsCount"))
    return room_keys(rooms).join(counts, "RoomID", "left").select(
        "RoomID", F.coalesce("StudentsCount", F.lit(0)).cast("bigint").alias("StudentsCount")
    )


ROOM_OCCUPANCY_SQL = """
SELECT r.RoomID, CAST(count(s.RoomID) AS BIGINT) AS StudentsCount
FROM rooms r LEFT JOIN students s ON r.RoomID = s.RoomID
GROUP BY r.RoomID
"""


def room_mean_age(rooms: DataFrame, students: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Integer mean age (truncated toward zero) and head count of every occupied room."""
    stats = age_stats(students, as_of)
    return room_keys(rooms).join(stats, "RoomID", "inner").select(
        "RoomID", truncated_mean("AgeSum", "AgeCount").alias("AvgAge"), "StudentsCount"
    )


def youngest_rooms(
    rooms: DataFrame, students: DataFrame, limit: int = 5, as_of: dt.date | str | None = None
) -> DataFrame:
    """The `limit` occupied rooms with the lowest integer mean age.

    Rooms without a dated student (null mean) come first, ties go by RoomID. The sort
    and limit plan as one top-k, so only `limit` rows per task reach the final merge.
    """
    _check_limit(limit)
    return (
        room_mean_age(rooms, students, as_of)
        .orderBy(F.col("AvgAge").asc_nulls_first(), F.col("RoomID").asc())
        .limit(limit)
        .select("RoomID", "AvgAge")
    )


def room_age_spread(rooms: DataFrame, students: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Oldest and youngest age and their difference for every occupied room."""
    stats = age_stats(students, as_of)
    return room_keys(rooms).join(stats, "RoomID", "inner").select(
        "RoomID",
        F.col("MaxAge").cast("int").alias("MaxAge"),
        F.col("MinAge").cast("int").alias("MinAge"),
        (F.col("MaxAge") - F.col("MinAge")).cast("int").alias("AgeDifference"),
    )


def widest_age_spread_rooms(
    rooms: DataFrame, students: DataFrame, limit: int = 5, as_of: dt.date | str | None = None
) -> DataFrame:
    """The `limit` occupied rooms with the largest age difference, nulls last, ties by RoomID.

    The current year cancels out of the difference, so the result does not depend on as_of.
    """
    _check_limit(limit)
    return (
        room_age_spread(rooms, students, as_of)
        .orderBy(F.col("AgeDifference").desc_nulls_last(), F.col("RoomID").asc())
        .limit(limit)
        .select("RoomID", "AgeDifference")
    )


def room_sex_count(rooms: DataFrame, students: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Distinct non-null sex values per occupied room (trailing spaces and case ignored)."""
    counts = (
        _housed(students)
        .select("RoomID", sex_key(F.col("Sex"), case_sensitive).alias("SexKey"))
        .groupBy("RoomID")
        .agg(F.count_distinct("SexKey").alias("SexCount"))
    )
    return room_keys(rooms).join(counts, "RoomID", "inner").select("RoomID", F.col("SexCount").cast("bigint"))


def mixed_sex_rooms(rooms: DataFrame, students: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Rooms whose students show at least two distinct non-null sex values.

    The distinct count runs as two hash aggregates: (room, value) pairs are deduplicated
    on the map side first, so even the most crowded room sends a handful of rows.
    """
    return room_sex_count(rooms, students, case_sensitive).where(F.col("SexCount") > 1).select("RoomID")


def room_profile(
    rooms: DataFrame, students: DataFrame, as_of: dt.date | str | None = None, case_sensitive: bool = False
) -> DataFrame:
    """All four room reports as one row per room, empty rooms included."""
    age = calendar_age(F.col("Birthday"), as_of)
    stats = (
        _housed(students)
        .select("RoomID", age.alias("Age"), sex_key(F.col("Sex"), case_sensitive).alias("SexKey"))
        .groupBy("RoomID")
        .agg(
            F.count(F.lit(1)).alias("StudentsCount"),
            F.sum("Age").alias("AgeSum"),
            F.count("Age").alias("AgeCount"),
            F.max("Age").alias("MaxAge"),
            F.min("Age").alias("MinAge"),
            F.count_distinct("SexKey").alias("SexCount"),
        )
    )
    sex_count = F.coalesce("SexCount", F.lit(0)).cast("bigint")
    return room_keys(rooms).join(stats, "RoomID", "left").select(
        "RoomID",
        F.coalesce("StudentsCount", F.lit(0)).cast("bigint").alias("StudentsCount"),
        truncated_mean("AgeSum", "AgeCount").alias("AvgAge"),
        (F.col("MaxAge") - F.col("MinAge")).cast("int").alias("AgeDifference"),
        sex_count.alias("SexCount"),
        (sex_count > 1).alias("Mixed"),
    )


def empty_rooms(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Rooms no student lives in. Student room keys are deduplicated before the shuffle."""
    occupied = _housed(students).select("RoomID").distinct()
    return rooms.join(occupied, "RoomID", "left_anti").select("RoomID", "RoomName")


def stored_orphans(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Stored students whose RoomID names no room: the foreign key the table does not enforce.

    These students are counted in no room report, so a non-empty result means the room
    reports undercount. Both sides meet the join straight from their shuffles, so adaptive
    execution can split a crowded room.
    """
    return _housed(students).join(rooms.select("RoomID"), "RoomID", "left_anti").select("StudentID", "RoomID")


def room_name_issues(rooms: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Stored room names that cannot label a room on their own: one row per room and issue.

    null_name (no name), empty_name (empty or only spaces), too_long (over 9 UTF-16 units
    after trailing spaces) and shared_name (another room has exactly the same name).
    Names are counted with a partial aggregate; a name shared by very many rooms is joined
    back through the crowded-key split.
    """
    counts = (
        rooms.where(F.col("RoomName").isNotNull())
        .groupBy("RoomName")
        .agg(F.count(F.lit(1)).alias("rooms_named"))
        .where(F.col("rooms_named") > 1)
        .select(F.col("RoomName").alias("shared_key"))
    )
    shared = split_hot_join(rooms, counts, "RoomName", "shared_key", "left_semi", hot_key_rows)
    issue = F.col("issue")
    flagged = rooms.select(
        "RoomID",
        "RoomName",
        F.explode(
            F.filter(
                F.array(
                    F.when(F.col("RoomName").isNull(), F.lit("null_name")),
                    F.when(F.rtrim("RoomName") == "", F.lit("empty_name")),
                    F.when(utf16_length(F.rtrim("RoomName")) > ROOM_NAME_LIMIT, F.lit("too_long")),
                ),
                lambda item: item.isNotNull(),
            )
        ).alias("issue"),
    )
    return flagged.unionByName(shared.select("RoomID", "RoomName", F.lit("shared_name").alias("issue"))).select(
        "RoomID", "RoomName", issue
    )


def student_ages(students: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Every student's age in calendar years as of `as_of` (UTC years; null birthday, null age)."""
    return students.select("StudentID", "RoomID", calendar_age(F.col("Birthday"), as_of).alias("Age"))


# The statements below state the reports at their defaults: as_of 2024-06-15 (so an age is
# 2024 minus the UTC birth year) and limit 5. Means divide integers, truncating toward zero.

ROOM_MEAN_AGE_SQL = """
SELECT r.RoomID,
       CAST(CASE WHEN count(a.Age) = 0 THEN NULL
                 WHEN sum(a.Age) >= 0 THEN sum(a.Age) // count(a.Age)
                 ELSE -((-sum(a.Age)) // count(a.Age)) END AS INTEGER) AS AvgAge,
       CAST(count(*) AS BIGINT) AS StudentsCount
FROM rooms r
JOIN (SELECT RoomID, CAST(2024 - year(Birthday AT TIME ZONE 'UTC') AS INTEGER) AS Age FROM students) a
  ON r.RoomID = a.RoomID
GROUP BY r.RoomID
"""

YOUNGEST_ROOMS_SQL = """
SELECT RoomID, AvgAge FROM (
    SELECT r.RoomID,
           CAST(CASE WHEN count(a.Age) = 0 THEN NULL
                     WHEN sum(a.Age) >= 0 THEN sum(a.Age) // count(a.Age)
                     ELSE -((-sum(a.Age)) // count(a.Age)) END AS INTEGER) AS AvgAge
    FROM rooms r
    JOIN (SELECT RoomID, CAST(2024 - year(Birthday AT TIME ZONE 'UTC') AS INTEGER) AS Age FROM students) a
      ON r.RoomID = a.RoomID
    GROUP BY r.RoomID
) m
ORDER BY AvgAge ASC NULLS FIRST, RoomID ASC
LIMIT 5
"""

ROOM_AGE_SPREAD_SQL = """
SELECT r.RoomID, max(a.Age) AS MaxAge, min(a.Age) AS MinAge,
       CAST(max(a.Age) - min(a.Age) AS INTEGER) AS AgeDifference
FROM rooms r
JOIN (SELECT RoomID, CAST(2024 - year(Birthday AT TIME ZONE 'UTC') AS INTEGER) AS Age FROM students) a
  ON r.RoomID = a.RoomID
GROUP BY r.RoomID
"""

WIDEST_AGE_SPREAD_ROOMS_SQL = """
SELECT RoomID, AgeDifference FROM (
    SELECT r.RoomID, CAST(max(a.Age) - min(a.Age) AS INTEGER) AS AgeDifference
    FROM rooms r
    JOIN (SELECT RoomID, CAST(2024 - year(Birthday AT TIME ZONE 'UTC') AS INTEGER) AS Age FROM students) a
      ON r.RoomID = a.RoomID
    GROUP BY r.RoomID
) m
ORDER BY AgeDifference DESC NULLS LAST, RoomID ASC
LIMIT 5
"""

ROOM_SEX_COUNT_SQL = """
SELECT r.RoomID, CAST(count(DISTINCT upper(rtrim(s.Sex, ' '))) AS BIGINT) AS SexCount
FROM rooms r JOIN students s ON r.RoomID = s.RoomID
GROUP BY r.RoomID
"""

MIXED_SEX_ROOMS_SQL = """
SELECT r.RoomID
FROM rooms r JOIN students s ON r.RoomID = s.RoomID
GROUP BY r.RoomID
HAVING count(DISTINCT upper(rtrim(s.Sex, ' '))) > 1
"""

ROOM_PROFILE_SQL = """
SELECT r.RoomID,
       CAST(count(a.RoomID) AS BIGINT) AS StudentsCount,
       CAST(CASE WHEN count(a.Age) = 0 THEN NULL
                 WHEN sum(a.Age) >= 0 THEN sum(a.Age) // count(a.Age)
                 ELSE -((-sum(a.Age)) // count(a.Age)) END AS INTEGER) AS AvgAge,
       CAST(max(a.Age) - min(a.Age) AS INTEGER) AS AgeDifference,
       CAST(count(DISTINCT a.SexKey) AS BIGINT) AS SexCount,
       count(DISTINCT a.SexKey) > 1 AS Mixed
FROM rooms r
LEFT JOIN (
    SELECT RoomID, CAST(2024 - year(Birthday AT TIME ZONE 'UTC') AS INTEGER) AS Age,
           upper(rtrim(Sex, ' ')) AS SexKey
    FROM students
) a ON r.RoomID = a.RoomID
GROUP BY r.RoomID
"""

EMPTY_ROOMS_SQL = """
SELECT r.RoomID, r.RoomName FROM rooms r
WHERE NOT EXISTS (SELECT 1 FROM students s WHERE s.RoomID = r.RoomID)
"""

STUDENT_AGES_SQL = """
SELECT StudentID, RoomID, CAST(2024 - year(Birthday AT TIME ZONE 'UTC') AS INTEGER) AS Age FROM students
"""

STORED_ORPHANS_SQL = """
SELECT s.StudentID, s.RoomID FROM students s
WHERE s.RoomID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rooms r WHERE r.RoomID = s.RoomID)
"""
