"""What changed from run to run: versions of student records, and the state after each load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger import schemas
from roomledger.functions.values import sex_key

RECORD = ("Birthday", "Name", "RoomID", "Sex")
BEFORE_ALL_RUNS = -(2**31)


def student_history(students: DataFrame, rows: DataFrame) -> DataFrame:
    """Every version of each student's record, newer deliveries that a load skips included.

    `rows` are delivered rows (see `operators.load`). A run brings the values of a student's
    last acceptable element in it; values like those before are no new version. A student
    delivered very often is reduced to one row for each run before versions are compared.
    """
    order = F.struct("file_name", "arrived_at", "version", "pos")
    accepted = rows.where((F.col("kind") == schemas.STUDENT) & F.col("key_reason").isNull() & F.col("field_reason").isNull())
    by_run = accepted.groupBy(F.col("id").cast("bigint").alias("StudentID"), F.col("run_id").alias("from_run")).agg(
        F.max_by(F.struct("Birthday", "Name", F.col("RoomID").cast("bigint").alias("RoomID"), "Sex"), order).alias("record")
    )
    stored = students.distinct().select("StudentID", F.lit(None).cast("int").alias("from_run"), F.struct(*RECORD).alias("record"))
    in_time = Window.partitionBy("StudentID").orderBy(F.col("from_run").asc_nulls_first())
    states = stored.unionByName(by_run).withColumn("place", F.row_number().over(in_time)).withColumn("last", F.lag("record").over(in_time))
    changed = states.where((F.col("place") == 1) | ~F.col("record").eqNullSafe(F.col("last")))
    return changed.select(
        "StudentID", F.row_number().over(in_time).alias("version"), "from_run", F.lead("from_run").over(in_time).alias("to_run"), "record.*"
    )


def reports_by_run(rooms: DataFrame, students: DataFrame, resolved: DataFrame, runs: DataFrame) -> DataFrame:
    """Rooms, students, empty and mixed-sex rooms as they stand after each of `runs` (run_id).

    No state is rebuilt run by run: each room has the run it came with, the run of its first
    student and the run that brought a second sex, and the figures are running sums of how
    many rooms passed each of these points.
    """
    stored = resolved.where(F.col("outcome") == schemas.STORED)
    came = F.lit(BEFORE_ALL_RUNS).alias("run")
    all_rooms = rooms.select("RoomID", came).union(
        stored.where(F.col("kind") == schemas.ROOM).select(F.col("id").cast("bigint"), "run_id")
    )
    all_students = students.select("RoomID", "Sex", came).union(
        stored.where(F.col("kind") == schemas.STUDENT).select(F.col("RoomID").cast("bigint"), "Sex", "run_id")
    )
    housed = all_students.where(F.col("RoomID").isNotNull())
    by_sex = housed.groupBy("RoomID", sex_key(F.col("Sex")).alias("sex")).agg(F.min("run").alias("run"))
    # At most a few sex values remain of each room.
    second = F.get(F.array_sort(F.collect_list(F.when(F.col("sex").isNotNull(), F.col("run")))), F.lit(1))
    by_room = by_sex.groupBy("RoomID").agg(F.min("run").alias("lived_in"), second.alias("mixed"))
    # A null `passed` never happens to the room; nothing happens before the room is there.
    points = all_rooms.join(by_room, "RoomID", "left").select(
        F.explode(
            F.array(
                F.struct(F.lit("Rooms").alias("figure"), F.col("run").alias("passed")),
                F.struct(F.lit("LivedIn").alias("figure"), F.when(F.col("lived_in").isNotNull(), F.greatest("run", "lived_in")).alias("passed")),
                F.struct(F.lit("MixedRooms").alias("figure"), F.when(F.col("mixed").isNotNull(), F.greatest("run", "mixed")).alias("passed")),
            )
        ).alias("point")
    ).select("point.*").where(F.col("passed").isNotNull())
    points = points.union(all_students.select(F.lit("Students"), "run"))
    names = ["Rooms", "Students", "LivedIn", "MixedRooms"]
    count = lambda name: F.count_if(F.col("figure") == name).alias(name)
    steps = points.groupBy(F.col("passed").alias("run_id")).agg(*map(count, names))
    steps = runs.select("run_id").distinct().withColumn("asked", F.lit(True)).join(steps, "run_id", "full")
    # One row for each run is all that this window orders.
    until = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, 0)
    sums = steps.select("run_id", "asked", *[F.coalesce(F.sum(n).over(until), F.lit(0)).alias(n) for n in names])
    return sums.where("asked").select("run_id", "Rooms", "Students", (F.col("Rooms") - F.col("LivedIn")).alias("EmptyRooms"), "MixedRooms")
