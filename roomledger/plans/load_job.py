"""The incremental load as a job that writes: stage, decide, then append.

1. Every delivered body is parsed once into a staged Parquet table.
2. Outcomes for all runs are decided against the tables as they stand, and written as
   the load's resolved table before any stored table changes (a run is never half
   validated when writing starts).
3. Stored rows are appended to rooms, then students; refused elements go to the
   quarantine table with their outcome; every outcome goes to the load log.

The appends read the written resolved table, never the tables being appended to.
Loaded files are recorded last in a file ledger (name, run, arrival and a digest of the
body), and files already in it are left out of later loads, so a rerun adds nothing
and a file is never loaded twice.

A load that breaks off before its decision is written leaves no trace in the tables. One
that breaks off later is finished by the next load from that decision, never decided anew:
quarantine, load log and ledger hold one partition for each load, which is replaced, and
rows are only appended to rooms and students if their key is not there yet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger import schemas
from roomledger.operators.load import (
    ELEMENT_KEY,
    added_rooms,
    added_students,
    delivered_rows,
    load_outcomes,
    resolve_load,
    typed_elements,
)
from roomledger.operators.skew import split_hot_join
from roomledger.operators.updates import latest_rooms, latest_students, with_latest
from roomledger.session import fresh_dir, in_small_tasks
from roomledger.sources.delivered import FILE, in_pieces
from roomledger.sources.json_array import read_json_array
from roomledger.sources.tables import append_rows, conform, ensure_storage, read_if_present, read_rooms, read_students, stage

REFUSED = [
    schemas.BAD_FILE,
    schemas.MISSING_FIELD,
    schemas.NULL_KEY,
    schemas.BAD_TYPE,
    schemas.TOO_LONG,
    schemas.ORPHAN,
]

RESOLVED_COLUMNS = [
    "kind",
    "file_name",
    "run_id",
    "arrived_at",
    "version",
    "pos",
    "fields",
    "id",
    "outcome",
    "RoomName",
    "Birthday",
    "Name",
    "RoomID",
    "Sex",
]


LEDGER = "kind string, file_name string, run_id int, arrived_at timestamp, digest string, load_id string"
LOAD_LOG = "kind string, file_name string, pos int, run_id int, id bigint, outcome string, load_id string"
RECEIPTS = "kind string, file_name string, run_id int, elements long, stored long, skipped long, refused long, load_id string"
QUARANTINED = ["kind", "file_name", "run_id", "arrived_at", "version", "pos", "fields", "outcome"]
# `sequence` orders loads, later ones higher.
LOADS = "load_id string, finished boolean, sequence long"


def _ledger_entries(files: DataFrame, kind: str) -> DataFrame:
    return files.select(
        F.lit(kind).alias("kind"), "file_name", "run_id", "arrived_at", F.sha2(F.col("body"), 256).alias("digest")
    )


def unloaded_files(spark: SparkSession, files: DataFrame, kind: str, ledger: str) -> DataFrame:
    """The file rows of `kind` not yet recorded in the ledger at `ledger`.

    Which files come up again is found by name, run and arrival, and written as a short list,
    so that Spark knows its size: only the texts on that list are hashed and compared.
    """
    recorded = read_if_present(spark, ledger, LEDGER)
    if recorded is None:
        return files
    done = recorded.where(F.col("kind") == kind).select(*FILE, "digest")
    again = stage(spark, files.select(*FILE).join(done, FILE, "left_semi").distinct(), fresh_dir(spark, "files-again"))
    compared = files.join(again, FILE, "left_semi").withColumn("digest", F.sha2(F.col("body"), 256))
    return files.join(again, FILE, "left_anti").unionByName(compared.join(done, [*FILE, "digest"], "left_anti").drop("digest"))


def file_receipts(decided: DataFrame, files: DataFrame) -> DataFrame:
    """One row for each loaded file: how many elements it had and what became of them.

    An unreadable file has null elements. `files` are the load's ledger entries; those
    without a row in the decision are empty arrays.
    """
    outcome = F.col("outcome")
    counted = decided.groupBy("kind", "file_name", "run_id", "arrived_at", "version").agg(
        F.count("pos").alias("elements"),
        F.count_if(outcome == schemas.STORED).alias("stored"),
        F.count_if(outcome == schemas.SKIPPED).alias("skipped"),
        F.count_if(~outcome.isin(schemas.STORED, schemas.SKIPPED, schemas.BAD_FILE)).alias("refused"),
        F.bool_or(outcome == schemas.BAD_FILE).alias("unreadable"),
    ).withColumn("elements", F.when(~F.col("unreadable"), F.col("elements")))
    identity = ["kind", "file_name", "run_id", "arrived_at"]
    seen = counted.groupBy(*identity).agg(F.count(F.lit(1)).alias("seen"))
    delivered = files.groupBy(*identity).agg(F.count(F.lit(1)).alias("files"))
    missing = delivered.join(seen, identity, "left").withColumn("missing", F.col("files") - F.coalesce("seen", F.lit(0)))
    empty = missing.where("missing > 0").select(*identity, F.explode(F.expr("sequence(1, missing)")).alias("one"))
    counts = ["elements", "stored", "skipped", "refused"]
    return counted.select("kind", "file_name", "run_id", *counts).unionByName(
        empty.select("kind", "file_name", "run_id", *[F.lit(0).cast("long").alias(c) for c in counts])
    )


def _write_load(df: DataFrame, path: str, load_id: str) -> None:
    """Write what one load adds to a table, in place of what it may have written before."""
    (
        df.withColumn("load_id", F.lit(load_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_id")
        .parquet(path)
    )


def _mark(spark: SparkSession, warehouse: str, load_id: str, finished: bool, sequence: int | None = None) -> None:
    spark.createDataFrame([(load_id, finished, sequence)], LOADS).coalesce(1).write.mode("append").parquet(f"{warehouse}/loads")


def _loads(spark: SparkSession, warehouse: str) -> DataFrame:
    """One row for each load that was decided: load_id, finished, sequence."""
    loads = read_if_present(spark, f"{warehouse}/loads", LOADS)
    if loads is None:
        loads = spark.createDataFrame([], LOADS)
    return loads.groupBy("load_id").agg(F.bool_or("finished").alias("finished"), F.coalesce(F.max("sequence"), F.lit(0)).alias("sequence"))


def _finish_loads(spark: SparkSession, warehouse: str) -> list[str]:
    """Finish loads that were decided but broke off; normally none, or the last one."""
    unfinished = _loads(spark, warehouse).where(~F.col("finished")).orderBy("sequence").collect()
    for row in unfinished:
        _apply(spark, warehouse, row.load_id, again=True)
    return [row.load_id for row in unfinished]


def _next_sequence(spark: SparkSession, warehouse: str) -> int:
    last = _loads(spark, warehouse).agg(F.max("sequence")).first()[0]
    return 0 if last is None else last + 1


def _append_absent(df: DataFrame, path: str, schema, key: str) -> None:
    stored = df.sparkSession.read.schema(schema).parquet(path).select(key)
    append_rows(df.join(stored, key, "left_anti"), path, schema)


def _apply(spark: SparkSession, warehouse: str, load_id: str, again: bool) -> None:
    """Write a decided load to the tables; `again` if part of it may be there already."""
    work = f"{warehouse}/_loads/{load_id}"
    updated = read_if_present(spark, f"{work}/updated_students", schemas.STUDENTS)
    if updated is not None:
        read_rooms(spark, f"{work}/updated_rooms").write.mode("overwrite").parquet(f"{warehouse}/rooms")
        updated.write.mode("overwrite").parquet(f"{warehouse}/students")
        _mark(spark, warehouse, load_id, finished=True)
        return
    decided = spark.read.parquet(f"{work}/resolved")
    append = _append_absent if again else lambda df, path, schema, key: append_rows(df, path, schema)
    append(added_rooms(decided), f"{warehouse}/rooms", schemas.ROOMS, "RoomID")
    append(added_students(decided), f"{warehouse}/students", schemas.STUDENTS, "StudentID")
    released = read_if_present(spark, f"{work}/released")
    if released is None:
        refused = decided.where(F.col("outcome").isin(REFUSED))
        _record(spark, warehouse, load_id, decided, refused, spark.read.parquet(f"{work}/files"))
    else:
        _write_load(load_outcomes(decided), f"{warehouse}/load_log", load_id)
        _release(spark, warehouse, released, f"{work}/remaining")
    _mark(spark, warehouse, load_id, finished=True)


def _record(spark: SparkSession, warehouse: str, load_id: str, decided: DataFrame, refused: DataFrame, files: DataFrame) -> None:
    """Write quarantine, load log, receipts and file ledger of a decided load."""
    _write_load(refused.select(*QUARANTINED), f"{warehouse}/quarantine", load_id)
    _write_load(load_outcomes(decided), f"{warehouse}/load_log", load_id)
    _write_load(file_receipts(decided, files), f"{warehouse}/receipts", load_id)
    _write_load(files, f"{warehouse}/file_log", load_id)


def _release(spark: SparkSession, warehouse: str, released: DataFrame, folder: str) -> None:
    """Take elements out of the quarantine. `released` names them and the loads they came with."""
    quarantine = f"{warehouse}/quarantine"
    held = spark.read.parquet(quarantine)
    touched = released.select("load_id").distinct()
    remaining = held.join(touched, "load_id", "left_semi").join(released, ["load_id", *ELEMENT_KEY], "left_anti")
    remaining = stage(spark, remaining, folder)
    remaining.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_id").parquet(quarantine)
    # A load of which nothing remains writes no partition, so its old one is emptied.
    for row in touched.join(remaining, "load_id", "left_anti").collect():
        held.drop("load_id").limit(0).write.mode("overwrite").parquet(f"{quarantine}/load_id={row.load_id}")


def _numbered(decided: DataFrame, sequence: int, retried: bool = False) -> DataFrame:
    """A decision with the place of its load among all, and whether it decides elements anew."""
    return decided.withColumn("sequence", F.lit(sequence).cast("long")).withColumn("retried", F.lit(retried))


def _load_rows(spark: SparkSession, warehouse: str, load_id: str, delivered: DataFrame) -> None:
    """Decide typed elements against the tables as they stand, then write them."""
    work, sequence = f"{warehouse}/_loads/{load_id}", _next_sequence(spark, warehouse)
    staged = stage(spark, delivered, f"{work}/delivered")
    resolved = resolve_load(staged, read_rooms(spark, f"{warehouse}/rooms"), read_students(spark, f"{warehouse}/students"))
    stage(spark, _numbered(resolved.select(*RESOLVED_COLUMNS), sequence), f"{work}/resolved")
    _mark(spark, warehouse, load_id, finished=False, sequence=sequence)
    _apply(spark, warehouse, load_id, again=False)


@in_small_tasks
def incremental_load(
    spark: SparkSession,
    room_files: DataFrame,
    student_files: DataFrame,
    warehouse: str,
    database: str | None = None,
) -> DataFrame:
    """Load delivered room and student files into the warehouse tables, inserting only
    unseen keys. Returns the outcome of every element, read back from the load log, those of
    a load that had broken off and is finished now included."""
    ensure_storage(spark, warehouse, database)
    loads = _finish_loads(spark, warehouse)
    # The prefix keeps Spark from reading the partition's name as a number.
    load_id = f"load-{uuid.uuid4().hex[:12]}"
    work = f"{warehouse}/_loads/{load_id}"

    ledger = f"{warehouse}/file_log"
    landed = fresh_dir(spark, "landed")
    room_files = in_pieces(unloaded_files(spark, room_files, schemas.ROOM, ledger), f"{landed}/rooms")
    student_files = in_pieces(unloaded_files(spark, student_files, schemas.STUDENT, ledger), f"{landed}/students")
    entries = _ledger_entries(room_files, schemas.ROOM).unionByName(_ledger_entries(student_files, schemas.STUDENT))
    stage(spark, entries.distinct(), f"{work}/files")

    _load_rows(spark, warehouse, load_id, delivered_rows(room_files, student_files))
    log = spark.read.schema(LOAD_LOG).parquet(f"{warehouse}/load_log")
    return log.where(F.col("load_id").isin([*loads, load_id])).drop("load_id")


@in_small_tasks
def load_file_pair(spark: SparkSession, room_file: str, student_file: str, warehouse: str, run_id: int = 0) -> DataFrame:
    """Load one JSON file of rooms and one of students as one run, rooms first. Returns kind,
    pos, id and outcome of every element.

    Each file holds one array of objects and may be larger than a worker's memory, or be a
    folder of parts that make one array in order of their names. Both are
    read and checked before anything is written; if one is damaged, ValueError is raised.
    A pair that is loaded again finds all its keys stored.
    """
    found = []
    for kind, path in ((schemas.ROOM, room_file), (schemas.STUDENT, student_file)):
        named = {"kind": F.lit(kind), "file_name": F.lit(path.rstrip("/").rsplit("/", 1)[-1]), "run_id": F.lit(run_id)}
        # Positions in the load's tables are 32-bit numbers.
        found.append(read_json_array(spark, path).withColumns(named).withColumn("pos", F.col("pos").cast("int")))
    same = {"arrived_at": F.current_timestamp(), "version": F.lit(0), "readable": F.lit(True)}
    ensure_storage(spark, warehouse)
    _finish_loads(spark, warehouse)
    load_id = f"load-{uuid.uuid4().hex[:12]}"
    stage(spark, spark.createDataFrame([], LEDGER).drop("load_id"), f"{warehouse}/_loads/{load_id}/files")
    _load_rows(spark, warehouse, load_id, typed_elements(found[0].unionByName(found[1]).withColumns(same), "readable"))
    log = spark.read.schema(LOAD_LOG).parquet(f"{warehouse}/load_log").where(F.col("load_id") == load_id)
    return log.select("kind", F.col("pos").cast("long").alias("pos"), "id", "outcome")


@in_small_tasks
def retry_orphans(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load quarantined students whose room was unknown and has come since. Returns them.

    Of elements with one id the first in load order is stored; the others stay in quarantine,
    as do students whose room is still unknown. Students already stored are left as they
    are, so a second call adds nothing. The call is a load of its own: it is decided before
    anything is written, and one that broke off is finished by the next load or call.
    """
    paths = ensure_storage(spark, warehouse)
    _finish_loads(spark, warehouse)
    load_id = f"load-{uuid.uuid4().hex[:12]}"
    work, sequence = f"{warehouse}/_loads/{load_id}", _next_sequence(spark, warehouse)
    held = read_if_present(spark, f"{warehouse}/quarantine")
    if held is None:
        return spark.createDataFrame([], schemas.STUDENTS)
    orphans = held.where((F.col("kind") == schemas.STUDENT) & (F.col("outcome") == schemas.ORPHAN))
    typed = typed_elements(orphans.withColumn("readable", F.lit(True)), "load_id")
    rooms = read_rooms(spark, paths["rooms"]).select("RoomID")
    stored = read_students(spark, paths["students"]).select(F.col("StudentID").alias("id"))
    order = F.struct("run_id", "file_name", "arrived_at", "version", "pos")
    ready = typed.join(rooms, "RoomID", "left_semi").groupBy("id").agg(F.min_by(F.struct("*"), order).alias("first")).select("first.*")
    ready = stage(spark, ready.join(stored, "id", "left_anti").withColumn("outcome", F.lit(schemas.STORED)), f"{work}/ready")
    stage(spark, ready.select("load_id", *ELEMENT_KEY), f"{work}/released")
    stage(spark, spark.createDataFrame([], LEDGER).drop("load_id"), f"{work}/files")
    decided = stage(spark, _numbered(ready.select(*RESOLVED_COLUMNS), sequence, retried=True), f"{work}/resolved")
    _mark(spark, warehouse, load_id, finished=False, sequence=sequence)
    _apply(spark, warehouse, load_id, again=False)
    return added_students(decided)


@in_small_tasks
def apply_updates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Bring stored rooms and students up to their latest delivered values, which loads skip.
    Returns the students table afterwards, with one row for each student.

    Of each key the last acceptable element in load order counts, whatever its outcome was,
    and its values are taken together. Students do not move into unknown rooms. No key comes
    or goes, so a second call changes nothing, and later loads insert what they would have
    inserted anyway.

    Both new tables are written whole before an old one is replaced. A call that breaks off
    while it replaces them is finished by the next load or call; until then readers may find
    a table incomplete. Deliveries are read from the loads' own folders under `_loads`.
    """
    paths = ensure_storage(spark, warehouse)
    _finish_loads(spark, warehouse)
    loads = [row.load_id for row in _loads(spark, warehouse).select("load_id").collect()]
    if not loads:
        return read_students(spark, paths["students"])
    load_id = f"load-{uuid.uuid4().hex[:12]}"
    work, sequence = f"{warehouse}/_loads/{load_id}", _next_sequence(spark, warehouse)
    history = spark.read.parquet(*[f"{warehouse}/_loads/{load}/resolved" for load in loads]).where(F.col("id").isNotNull())
    given = history.select(*ELEMENT_KEY, "fields", F.lit(True).alias("readable"))
    rows = stage(spark, typed_elements(given).drop("fields"), fresh_dir(spark, "deliveries"))
    rooms, students = read_rooms(spark, paths["rooms"]), read_students(spark, paths["students"])
    # An update decides no element and brings no file.
    stage(spark, _numbered(history.select(*RESOLVED_COLUMNS).limit(0), sequence), f"{work}/resolved")
    stage(spark, spark.createDataFrame([], LEDGER).drop("load_id"), f"{work}/files")
    stage(spark, conform(with_latest(rooms, latest_rooms(rows), "RoomID"), schemas.ROOMS), f"{work}/updated_rooms")
    stage(spark, conform(with_latest(students, latest_students(rows, rooms), "StudentID"), schemas.STUDENTS), f"{work}/updated_students")
    _mark(spark, warehouse, load_id, finished=False, sequence=sequence)
    _apply(spark, warehouse, load_id, again=False)
    return read_students(spark, paths["students"])


@in_small_tasks
def withdraw_run(spark: SparkSession, warehouse: str, run_id: int, target: str) -> dict[str, str]:
    """Take back every file of one run: writes to the new folder `target` the warehouse as if
    the run had never been delivered, and returns the paths of its rooms and students.

    What other runs delivered is decided again only where the run made a difference: for the
    keys that it stored, and for students who were to live in its rooms. All other rows,
    refusals and records are taken over. Students that `retry_orphans` stored stay as long as
    their element and their room do. The run's files do not count as loaded any more, so the
    run can be delivered again. The old warehouse is left as it is, and a withdrawal that
    breaks off has changed nothing; start it again with another folder.

    Decisions are read from the loads' own folders under `_loads`, so keep those for as long as
    a run may have to be withdrawn. After `apply_updates` the tables no longer tell which values
    they had before the run, so ValueError is raised: withdraw first, then update.
    """
    ensure_storage(spark, warehouse)
    _finish_loads(spark, warehouse)
    loads = [f"{warehouse}/_loads/{row.load_id}" for row in _loads(spark, warehouse).select("load_id").collect()]
    if any(read_if_present(spark, f"{load}/updated_students", schemas.STUDENTS) is not None for load in loads):
        raise ValueError("the tables hold later updates, from which no run can be withdrawn")
    rooms, students = read_rooms(spark, f"{warehouse}/rooms"), read_students(spark, f"{warehouse}/students")
    paths = {"rooms": f"{target}/rooms", "students": f"{target}/students"}
    if not loads:
        rooms.write.parquet(paths["rooms"])
        students.write.parquet(paths["students"])
        return paths

    load_id = f"load-{uuid.uuid4().hex[:12]}"
    work = f"{target}/_loads/{load_id}"
    history = spark.read.parquet(*[f"{load}/resolved" for load in loads])
    is_room, stored = F.col("kind") == schemas.ROOM, F.col("outcome") == schemas.STORED
    kept, withdrawn = history.where(F.col("run_id") != run_id), history.where((F.col("run_id") == run_id) & stored)

    lost_rooms = withdrawn.where(is_room).select(F.col("id").alias("lost_room"))
    housed = kept.where(~is_room & F.col("RoomID").isNotNull() & F.col("id").isNotNull()).select("kind", "id", "RoomID")
    hanging = split_hot_join(housed, lost_rooms, "RoomID", "lost_room", "left_semi").select("kind", "id")
    keys = stage(spark, withdrawn.select("kind", "id").union(hanging).distinct(), f"{work}/keys")

    again = stage(spark, kept.join(keys, ["kind", "id"], "left_semi"), f"{work}/again")
    # Rooms that stay are decided along with them, from the one element that stored each.
    known = kept.where(is_room & stored).join(keys, ["kind", "id"], "left_anti")
    known = known.join(again.select(F.col("RoomID").alias("id")).where("id IS NOT NULL").distinct(), "id", "left_semi")
    elements = again.withColumn("decide", F.lit(True)).unionByName(known.withColumn("decide", F.lit(False)))
    given = [*ELEMENT_KEY, "fields", "sequence", "retried", "decide", F.lit(True).alias("readable")]
    typed = stage(spark, typed_elements(elements.select(*given), "sequence", "retried", "decide"), f"{work}/delivered")
    loaded = history.where(stored).select("kind", "id").distinct()
    loaded_rooms, loaded_students = (loaded.where(F.col("kind") == kind).select(F.col("id").alias(key)) for kind, key in ((schemas.ROOM, "RoomID"), (schemas.STUDENT, "StudentID")))
    asked = keys.where(~is_room).select(F.col("id").alias("StudentID"))
    resolved = resolve_load(
        typed,
        rooms.join(loaded_rooms, "RoomID", "left_anti"),
        students.join(asked, "StudentID", "left_semi").join(loaded_students, "StudentID", "left_anti"),
        unit=F.struct("sequence", "run_id"),
    )
    # An element that a retry no longer stores is left as the load before had decided it.
    redone = resolved.where(F.col("decide") & (stored | ~F.col("retried"))).select(*RESOLVED_COLUMNS, "sequence", "retried")
    redone = stage(spark, redone, f"{work}/redone")
    decided = stage(spark, kept.join(keys, ["kind", "id"], "left_anti").unionByName(redone), f"{work}/resolved")

    files = spark.read.schema(LEDGER).parquet(*[f"{load}/files" for load in loads]).drop("load_id").where(F.col("run_id") != run_id)
    files = stage(spark, files, f"{work}/files")
    changed = keys.join(loaded, ["kind", "id"], "left_semi")
    for name, key, kind, frame, added, schema in (
        ("rooms", "RoomID", schemas.ROOM, rooms, added_rooms(redone), schemas.ROOMS),
        ("students", "StudentID", schemas.STUDENT, students, added_students(redone), schemas.STUDENTS),
    ):
        gone = changed.where(F.col("kind") == kind).select(F.col("id").alias(key))
        conform(frame.join(gone, key, "left_anti").unionByName(added), schema).write.parquet(paths[name])
    refused = decided.where(F.col("outcome").isin(REFUSED)).join(decided.where("retried").select(*ELEMENT_KEY), ELEMENT_KEY, "left_anti")
    _record(spark, target, load_id, decided.where("NOT retried"), refused, files)
    _mark(spark, target, load_id, finished=True, sequence=_next_sequence(spark, warehouse))
    return paths
