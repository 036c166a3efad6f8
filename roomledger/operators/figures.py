"""Figures of each room that add up: what the room reports need, without the students.

Figures of different students of one room merge by sums, extremes and unions, so new students
only bring their own. Birth years are kept instead of ages: reports for any date follow from
the same figures.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.functions.values import as_of_date, sex_key, truncated_mean, utc_year


def room_figures(students: DataFrame) -> DataFrame:
    """One row for each room of `students`: their number, how many have a birthday, the sum,
    first and last of their birth years, and the distinct sexes as they are compared."""
    housed = students.where(F.col("RoomID").isNotNull())
    return housed.select("RoomID", utc_year(F.col("Birthday")).alias("Year"), sex_key(F.col("Sex")).alias("SexKey")).groupBy("RoomID").agg(
        F.count(F.lit(1)).alias("Students"),
        F.count("Year").alias("Dated"),
        F.sum("Year").alias("YearSum"),
        F.min("Year").alias("FirstYear"),
        F.max("Year").alias("LastYear"),
        F.array_sort(F.collect_set("SexKey")).alias("Sexes"),
    )


def merged_figures(figures: DataFrame) -> DataFrame:
    """Figures of the same rooms brought together, one row for each room."""
    return figures.groupBy("RoomID").agg(
        F.sum("Students").alias("Students"),
        F.sum("Dated").alias("Dated"),
        F.sum("YearSum").alias("YearSum"),
        F.min("FirstYear").alias("FirstYear"),
        F.max("LastYear").alias("LastYear"),
        F.array_distinct(F.flatten(F.collect_set("Sexes"))).alias("Sexes"),
    )


def profile_from_figures(rooms: DataFrame, figures: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """All room reports in one row for each room, as `reports.room_profile` gives them, from
    figures in any number of rows a room."""
    year = F.lit(as_of_date(as_of).year)
    found = merged_figures(figures).withColumn("AgeSum", year * F.col("Dated") - F.coalesce("YearSum", F.lit(0)))
    sexes = F.coalesce(F.size("Sexes"), F.lit(0)).cast("bigint")
    return rooms.select("RoomID").join(found, "RoomID", "left").select(
        "RoomID",
        F.coalesce("Students", F.lit(0)).cast("bigint").alias("StudentsCount"),
        truncated_mean("AgeSum", "Dated").alias("AvgAge"),
        (F.col("LastYear") - F.col("FirstYear")).cast("int").alias("AgeDifference"),
        sexes.alias("SexCount"),
        (sexes > 1).alias("Mixed"),
    )
