"""Loading room and student files continuously as they land, surviving restarts.

Both delivery folders are read as file streams and unioned. Each micro-batch is loaded
with the same rules as the batch load, but every file is its own load unit, taken in
order of arrival, room files before student files, then by name: a key is skipped when
it is already stored or appeared earlier in the same file, and a room file landing
late leaves the students that arrived before it as orphans.

Exactly-once on restart: every table the feed writes (rooms, students, figures of rooms,
quarantine, load log, file ledger) is partitioned by micro-batch id, and a batch replaces only its own
partition. The stored state a batch reads is the tables restricted to earlier batch
ids. So a batch replayed after a crash recomputes the same rows and overwrites whatever
it had half written; files already in the ledger of an earlier batch are never loaded
again. The stream's own checkpoint records which files each batch took.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomledger import schemas
from roomledger.operators.figures import profile_from_figures, room_figures
from roomledger.operators.load import added_rooms, added_students, delivered_rows, load_outcomes, resolve_load
from roomledger.plans.load_job import REFUSED, RESOLVED_COLUMNS
from roomledger.session import in_small_tasks
from roomledger.sources.delivered import in_pieces
from roomledger.sources.json_files import read_json_folder
from roomledger.sources.tables import conform, stage
from roomledger.streaming.pieces import BATCH, feed_table, layout, merge_batches, new_folder, replace_merged_batch

SEED_BATCH = -1


def feed_unit() -> Column:
    """Load unit of the feed: one file, ordered by arrival, rooms first, then name."""
    return F.struct(
        F.col("arrived_at").alias("arrived_at"),
        F.when(F.col("kind") == schemas.ROOM, F.lit(0)).otherwise(F.lit(1)).alias("kind_order"),
        F.col("file_name").alias("file_name"),
    )


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def _before(spark: SparkSession, warehouse: str, name: str, batch_id: int) -> DataFrame:
    """Rows that batches earlier than `batch_id` gave a table."""
    return feed_table(spark, warehouse, name).where(F.col(BATCH) < batch_id).drop(BATCH)


def seed_feed(spark: SparkSession, warehouse: str, rooms: DataFrame, students: DataFrame) -> None:
    """Start the feed's tables from existing rooms and students (written as the seed batch)."""
    _write_batch(conform(rooms, schemas.ROOMS), f"{warehouse}/rooms", SEED_BATCH)
    _write_batch(conform(students, schemas.STUDENTS), f"{warehouse}/students", SEED_BATCH)
    _write_batch(room_figures(students), f"{warehouse}/room_figures", SEED_BATCH)


def feed_rooms(spark: SparkSession, warehouse: str) -> DataFrame:
    return feed_table(spark, warehouse, "rooms").drop(BATCH)


def feed_students(spark: SparkSession, warehouse: str) -> DataFrame:
    return feed_table(spark, warehouse, "students").drop(BATCH)


def live_room_reports(spark: SparkSession, warehouse: str, as_of: dt.date | str | None = None) -> DataFrame:
    """All room reports as of now, one row for each room, from the figures that every batch
    leaves. Students are not read, so the cost does not grow with them."""
    return profile_from_figures(feed_rooms(spark, warehouse), feed_table(spark, warehouse, "room_figures").drop(BATCH), as_of)


def feed_lag(spark: SparkSession, warehouse: str) -> DataFrame:
    """For every file the feed has taken, how long it waited: loaded_at is the time of its
    micro-batch, and lag_seconds the whole seconds since it arrived."""
    ledger = feed_table(spark, warehouse, "file_log")
    waited = F.unix_micros("loaded_at") - F.unix_micros("arrived_at")
    lag = (waited - F.pmod(waited, F.lit(1_000_000))) / 1_000_000
    return ledger.select("kind", "file_name", "run_id", "arrived_at", "loaded_at", lag.cast("bigint").alias("lag_seconds"))


@in_small_tasks
def load_feed_batch(spark: SparkSession, files: DataFrame, batch_id: int, warehouse: str) -> None:
    """Load one micro-batch of landed files (`kind` plus the delivered-file columns)."""
    state = layout(spark, warehouse)
    merged_before = batch_id <= state.merged_to
    folder = new_folder("again") if merged_before else state.open
    done = _before(spark, warehouse, "file_log", batch_id)
    work = f"{warehouse}/_batches/{batch_id}"
    landed = in_pieces(files.select("kind", "file_name", "run_id", "arrived_at", "body"), f"{work}/landed")
    arrived = (
        landed.distinct()
        .withColumn("digest", F.sha2(F.col("body"), 256))
        .join(done.select("kind", "file_name", "run_id", "arrived_at", "digest"), ["kind", "file_name", "run_id", "arrived_at", "digest"], "left_anti")
    )
    arrived = stage(spark, arrived.withColumn("loaded_at", F.current_timestamp()), f"{work}/files")
    room_files = arrived.where(F.col("kind") == schemas.ROOM).drop("kind", "digest", "loaded_at")
    student_files = arrived.where(F.col("kind") == schemas.STUDENT).drop("kind", "digest", "loaded_at")

    rooms_before = _before(spark, warehouse, "rooms", batch_id)
    students_before = _before(spark, warehouse, "students", batch_id)
    staged = stage(spark, delivered_rows(room_files, student_files), f"{work}/delivered")
    resolved = resolve_load(staged, rooms_before, students_before, unit=feed_unit())
    decided = stage(spark, resolved.select(*RESOLVED_COLUMNS), f"{work}/resolved")

    refused = decided.where(F.col("outcome").isin(REFUSED)).select("kind", "file_name", "run_id", "pos", "fields", "outcome")
    added = {
        "rooms": added_rooms(decided),
        "students": added_students(decided),
        "room_figures": room_figures(added_students(decided)),
        "quarantine": refused,
        "load_log": load_outcomes(decided),
        "file_log": arrived.drop("body"),
    }
    for name, rows in added.items():
        _write_batch(rows, f"{warehouse}/{folder}/{name}", batch_id)
    if merged_before:
        replace_merged_batch(spark, warehouse, batch_id, folder)


def _file_stream(spark: SparkSession, source: str, kind: str, json_files: bool) -> DataFrame:
    if json_files:
        landed = read_json_folder(spark, source, stream=True)
    else:
        landed = spark.readStream.schema(schemas.DELIVERED_FILES).parquet(source)
    return landed.select(F.lit(kind).alias("kind"), "file_name", "run_id", "arrived_at", "body")


@in_small_tasks
def start_feed(
    spark: SparkSession,
    room_source: str,
    student_source: str,
    warehouse: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    json_files: bool = False,
    merge_every: int | None = None,
) -> StreamingQuery:
    """Start the feed over two landing folders (or globs) of delivered-file Parquet rows, or
    with `json_files` of the JSON files themselves (see `sources.json_files`).

    `available_now` loads what has landed and stops; otherwise the stream runs with
    `processing_time` triggers. Restarting with the same `checkpoint` resumes it.

    A batch takes everything that has landed in both folders since the last one, and orders
    it by arrival. The number of files is not capped: a cap holds for each folder apart, and
    students would be loaded before rooms that arrived sooner. With `merge_every` the stored
    batches are merged after that many of them. The stream keeps the settings it starts with, so
    its own reading of the texts runs in small tasks too.
    """
    landed = _file_stream(spark, room_source, schemas.ROOM, json_files).unionByName(
        _file_stream(spark, student_source, schemas.STUDENT, json_files)
    )

    def load(batch: DataFrame, batch_id: int) -> None:
        load_feed_batch(batch.sparkSession, batch, batch_id, warehouse)
        if merge_every and (batch_id + 1) % merge_every == 0:
            merge_batches(batch.sparkSession, warehouse)

    writer = landed.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
