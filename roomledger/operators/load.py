"""Insert-if-absent loading of delivered elements, decided for all runs in one plan.

Files are loaded in units (a run, or for a feed a single file) in a fixed order, and
within a unit element by element. An element's outcome, first match wins:

    bad_file       the whole file is not a JSON array of objects (one row, pos null)
    missing_field  the element has no id key
    null_key       the id is JSON null
    bad_type       the id is not a 32-bit integer
    skipped        the key was stored before this unit, or appeared earlier in this
                   unit (even if that earlier element was refused)
    missing_field  another required key is absent
    too_long       a text is longer than its column
    bad_type       a birthday or room of the wrong type
    orphan         a student's room is neither stored before nor by this or an earlier unit
    stored         otherwise

A key can only be stored by the first element of its unit, and it is stored in the
earliest unit whose first element passes every check. So the sequential load needs no
loop: per (key, unit) the first element, with its checks, is an aggregate (a
"candidate"); the unit that stores a key is a minimum over passing candidates; and
rooms are decided before students, whose orphan check reads the room's storing unit.
Every element is finally joined once, on its own identity, to its candidate's outcome.
No loop over units runs on the driver, every aggregate combines partially before its
shuffle (a key delivered very many times costs one partial row per task), and the only
joins on a key have one row per key on one side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger import schemas
from roomledger.functions.values import fit_to_limit
from roomledger.operators.validate import field_reason, key_reason, with_values
from roomledger.operators.skew import HOT_KEY_ROWS, split_hot_join
from roomledger.session import fresh_dir
from roomledger.sources.delivered import explode_all, parse_files
from roomledger.sources.tables import stage


def run_unit() -> Column:
    """Load unit of the batch load: one run. Rooms precede students inside a run."""
    return F.col("run_id").cast("long")


def delivered_rows(room_files: DataFrame | None, student_files: DataFrame | None) -> DataFrame:
    """Every delivered element of both kinds (or of one, if the other is None), typed, plus one row per unreadable file.

    Each body is parsed exactly once here. Columns: kind, file_name, run_id, arrived_at,
    bytes, readable, pos, fields, id, key_reason, field_reason and the stored values
    RoomName (rooms) and Birthday, Name, RoomID, Sex (students). An unreadable file has
    readable false, pos null and key_reason 'bad_file'.
    """
    given = [(room_files, schemas.ROOM), (student_files, schemas.STUDENT)]
    files = reduce(DataFrame.unionByName, [parse_files(files, kind) for files, kind in given if files is not None])
    keep = F.when(F.col("pos").isNull(), ~F.col("readable")).otherwise(F.lit(True))
    return typed_elements(explode_all(files).where(keep), "bytes", "readable")


def typed_elements(elements: DataFrame, *others: str) -> DataFrame:
    """Elements with the reasons that speak against them and their values as stored, and the
    columns `others` as they are."""
    rows = with_values(elements)
    is_room = F.col("kind") == schemas.ROOM
    is_student = F.col("kind") == schemas.STUDENT
    return rows.select(
        "kind",
        "file_name",
        "run_id",
        "arrived_at",
        "version",
        *others,
        "pos",
        "fields",
        "id",
        F.when(~F.col("readable"), F.lit(schemas.BAD_FILE)).otherwise(key_reason()).alias("key_reason"),
        F.when(is_room, field_reason(schemas.ROOM)).otherwise(field_reason(schemas.STUDENT)).alias("field_reason"),
        F.when(
            is_room, fit_to_limit(F.col("name_text"), schemas.ROOM_NAME_LIMIT, F.col("name_units"))
        ).alias("RoomName"),
        F.when(is_student, F.col("birthday_ts")).alias("Birthday"),
        F.when(
            is_student, fit_to_limit(F.col("name_text"), schemas.STUDENT_NAME_LIMIT, F.col("name_units"))
        ).alias("Name"),
        F.when(is_student, F.col("room_int")).alias("RoomID"),
        F.when(is_student, fit_to_limit(F.col("sex_text"), schemas.SEX_LIMIT, F.col("sex_units"))).alias("Sex"),
    )


ELEMENT_KEY = ["kind", "file_name", "run_id", "arrived_at", "version", "pos"]


def _candidates(rows: DataFrame) -> DataFrame:
    """One row per (kind, id, unit): its first keyed element and that element's checks.

    Within a unit files go by name (then arrival and text, should two have one name) and
    elements by position. A sort-based partial aggregate finds the first element before
    the shuffle, so a key delivered very many times costs one row per task.
    """
    first = F.min(F.struct("file_name", "arrived_at", "version", "pos", "run_id", "field_reason", "RoomID"))
    return (
        rows.where(F.col("key_reason").isNull())
        .groupBy("kind", "id", "unit")
        .agg(first.alias("first"))
        .select("kind", "id", "unit", "first.*")
    )


def _key_status(passing: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Per key: pre_stored (held before the load) or stored_unit, the earliest unit whose
    first element passes every check. Keys stored neither way are absent; one row per key."""
    before = stored_keys.select(F.col("key").cast("bigint").alias("id"), F.lit(True).alias("pre_stored"))
    both = before.unionByName(passing.select(F.col("id").cast("bigint").alias("id"), "unit"), allowMissingColumns=True)
    status = both.groupBy("id").agg(F.bool_or("pre_stored").alias("pre_stored"), F.min("unit").alias("stored_unit"))
    return status.withColumn("stored_unit", F.when(F.col("pre_stored").isNull(), F.col("stored_unit")))


def _with_room_check(student_candidates: DataFrame, room_status: DataFrame, hot_key_rows: int) -> DataFrame:
    """Add check_reason to student candidates: their field reason, else orphan when the
    room is neither held before nor stored by this or an earlier unit. Crowded rooms are
    looked up through a broadcast of their own status rows only."""
    rooms = room_status.select(
        F.col("id").alias("room_key"),
        F.col("pre_stored").alias("room_pre_stored"),
        F.col("stored_unit").alias("room_unit"),
    )
    room_ok = F.col("RoomID").isNull() | F.coalesce("room_pre_stored", F.lit(False)) | (
        F.col("room_unit") <= F.col("unit")
    )
    orphan = F.when(~F.coalesce(room_ok, F.lit(False)), F.lit(schemas.ORPHAN))
    return (
        split_hot_join(student_candidates, rooms, "RoomID", "room_key", "left", hot_key_rows)
        .withColumn("check_reason", F.coalesce(F.col("field_reason"), orphan))
        .drop("room_key", "room_pre_stored", "room_unit")
    )


def _decide(candidates: DataFrame, status: DataFrame) -> DataFrame:
    outcome = (
        F.when(F.coalesce("pre_stored", F.lit(False)), F.lit(schemas.SKIPPED))
        .when(F.col("stored_unit") < F.col("unit"), F.lit(schemas.SKIPPED))
        .when(F.col("check_reason").isNotNull(), F.col("check_reason"))
        .otherwise(F.lit(schemas.STORED))
    )
    return candidates.join(status, "id", "left").select(*ELEMENT_KEY, "unit", outcome.alias("first_outcome"))


def resolve_load(
    rows: DataFrame,
    rooms: DataFrame,
    students: DataFrame,
    unit: Column | None = None,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Outcome of every row of `delivered_rows`, loading into `rooms` and `students`.

    `unit` orders the load (default: one run per unit); it must compare across kinds, a
    room's unit being no later than the student units it serves. Keys and units are
    decided on candidate rows only (one per key and unit); every element is then joined
    once, on its own identity and unit, to the outcome of its candidate. Returns the input columns
    plus `unit` and `outcome`. Rooms with at least `hot_key_rows` candidate students
    are handled apart (see `operators.skew`).

    The candidates feed several branches, so they are written once to the session's
    shared folder (as are the students' candidates once their room is checked) and read
    back by each branch instead of being aggregated again.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("unit", run_unit() if unit is None else unit)
    candidates = stage(spark, _candidates(rows), fresh_dir(spark, "candidates"))

    room_candidates = candidates.where(F.col("kind") == schemas.ROOM).withColumn("check_reason", F.col("field_reason"))
    room_status = _key_status(
        room_candidates.where(F.col("check_reason").isNull()), rooms.select(F.col("RoomID").alias("key"))
    )
    student_candidates = stage(
        spark,
        _with_room_check(candidates.where(F.col("kind") == schemas.STUDENT), room_status, hot_key_rows),
        fresh_dir(spark, "student-candidates"),
    )
    student_status = _key_status(
        student_candidates.where(F.col("check_reason").isNull()), students.select(F.col("StudentID").alias("key"))
    )
    decided = _decide(room_candidates, room_status).unionByName(_decide(student_candidates, student_status))

    outcome = F.coalesce(F.col("key_reason"), F.col("first_outcome"), F.lit(schemas.SKIPPED))
    return rows.join(decided, [*ELEMENT_KEY, "unit"], "left").withColumn("outcome", outcome).drop("first_outcome")


def room_status(resolved: DataFrame) -> DataFrame:
    """Rooms the load stores: RoomID and stored_run, the run of the element that stores it."""
    stored = resolved.where((F.col("kind") == schemas.ROOM) & (F.col("outcome") == schemas.STORED))
    return stored.select(F.col("id").alias("RoomID"), F.col("run_id").alias("stored_run"))


def load_outcomes(resolved: DataFrame) -> DataFrame:
    """The report of a load: kind, file_name, pos, run_id, id and outcome, one row per
    element and per unreadable file."""
    return resolved.select("kind", "file_name", "pos", "run_id", F.col("id").cast("bigint").alias("id"), "outcome")


def added_rooms(resolved: DataFrame) -> DataFrame:
    """Room rows the load appends, in stored column order."""
    return resolved.where((F.col("kind") == schemas.ROOM) & (F.col("outcome") == schemas.STORED)).select(
        F.col("id").cast("bigint").alias("RoomID"), "RoomName"
    )


def added_students(resolved: DataFrame) -> DataFrame:
    """Student rows the load appends, in stored column order."""
    return resolved.where((F.col("kind") == schemas.STUDENT) & (F.col("outcome") == schemas.STORED)).select(
        "Birthday", F.col("id").cast("bigint").alias("StudentID"), "Name", F.col("RoomID").cast("bigint"), "Sex"
    )


def loaded_rooms(rooms: DataFrame, resolved: DataFrame) -> DataFrame:
    """The rooms table after the load: every old row unchanged plus the stored elements."""
    return rooms.select("RoomID", "RoomName").unionByName(added_rooms(resolved))


def loaded_students(students: DataFrame, resolved: DataFrame) -> DataFrame:
    """The students table after the load: every old row unchanged plus the stored elements."""
    return students.select(*[f.name for f in schemas.STUDENTS.fields]).unionByName(added_students(resolved))


def refused_elements(resolved: DataFrame) -> DataFrame:
    """Every refused element (and unreadable file) with its reason and its content as JSON
    text, so that it can be corrected and delivered again. Skipped and stored are not refusals."""
    refused = [
        schemas.BAD_FILE,
        schemas.MISSING_FIELD,
        schemas.NULL_KEY,
        schemas.BAD_TYPE,
        schemas.TOO_LONG,
        schemas.ORPHAN,
    ]
    return resolved.where(F.col("outcome").isin(refused)).select(
        "kind", "file_name", "run_id", "pos", "outcome", F.to_json("fields").alias("element")
    )


def reject_summary(outcomes: DataFrame) -> DataFrame:
    """Element counts by run, kind and outcome (an unreadable file counts as one)."""
    return outcomes.groupBy("run_id", "kind", "outcome").agg(F.count(F.lit(1)).alias("elements"))


def _pointing_students(resolved: DataFrame) -> DataFrame:
    return resolved.where(
        (F.col("kind") == schemas.STUDENT) & F.col("id").isNotNull() & F.col("RoomID").isNotNull()
    )


def check_foreign_key(resolved: DataFrame, rooms: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Room ids that keyed student elements point to but no room record provides.

    A room is known when it is in `rooms` or stored by the load, in any run. Per unknown
    room: `elements` pointing to it and `students`, their distinct ids.
    """
    known = (
        rooms.select("RoomID").unionByName(added_rooms(resolved).select("RoomID")).distinct()
        .select(F.col("RoomID").alias("room_key"))
    )
    pointing = _pointing_students(resolved).select(F.col("RoomID").cast("bigint").alias("RoomID"), "id")
    return (
        split_hot_join(pointing, known, "RoomID", "room_key", "left_anti", hot_key_rows)
        .groupBy("RoomID")
        .agg(F.count(F.lit(1)).alias("elements"), F.count_distinct("id").alias("students"))
    )


def late_room_refs(resolved: DataFrame, rooms: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Keyed student elements whose room (not held before) is first stored in a later run."""
    first_runs = room_status(resolved).join(rooms.select("RoomID"), "RoomID", "left_anti").select(
        F.col("RoomID").alias("room_key"), F.col("stored_run").alias("room_run")
    )
    pointing = _pointing_students(resolved).select(
        "file_name", "pos", F.col("id").cast("bigint").alias("StudentID"), F.col("RoomID").cast("bigint"), "run_id"
    )
    return (
        split_hot_join(pointing, first_runs, "RoomID", "room_key", "inner", hot_key_rows)
        .where(F.col("room_run") > F.col("run_id"))
        .select("file_name", "pos", "StudentID", "RoomID", "run_id", "room_run")
    )
