"""Every job as a function of (spark, data_dir), over a folder holding one
`<table>.parquet` per table: rooms, students, room_files and student_files.

Read-only jobs return a lazy DataFrame. Jobs that must write (loads, exports, layouts)
write under a fresh folder in the session's shared checkpoint folder and return what
they wrote, read back. Parsed delivered files feed several branches of the load plans,
so those jobs stage them once as Parquet first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger import schemas
from roomledger.operators import history, keys, load, reports, validate
from roomledger.operators.layout import cluster_tables, clustered_students
from roomledger.plans.load_job import apply_updates as update_loaded
from roomledger.plans.load_job import incremental_load as run_load
from roomledger.plans.load_job import retry_orphans as retry_quarantined
from roomledger.plans.load_job import withdraw_run as withdraw_loaded_run
from roomledger.plans.named_reports import REPORTS as NAMED_REPORTS
from roomledger.plans.named_reports import save_named_report
from roomledger.plans.report_run import report_run as run_report_job
from roomledger.session import fresh_dir, in_small_tasks
from roomledger.sources import delivered
from roomledger.sources import export as exports
from roomledger.sources.tables import (
    append_rows,
    ensure_storage,
    read_files,
    read_rooms,
    read_students,
    stage,
    table_path,
)
from roomledger.streaming.feed import feed_lag as file_lag
from roomledger.streaming.feed import feed_students, seed_feed, start_feed


def _rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_rooms(spark, table_path(data_dir, "rooms"))


def _students(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_students(spark, table_path(data_dir, "students"))


def _room_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_files(spark, table_path(data_dir, "room_files"))


def _student_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_files(spark, table_path(data_dir, "student_files"))


def _elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivered.scan_delivered(_room_files(spark, data_dir), _student_files(spark, data_dir))


@in_small_tasks
def _resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load decision for the folder. Parsed rows are staged once, and so is the decision:
    it is made in tasks of bounded size, and each branch of a query scans it."""
    landed = fresh_dir(spark, "landed")
    room_files = delivered.in_pieces(_room_files(spark, data_dir), f"{landed}/rooms")
    student_files = delivered.in_pieces(_student_files(spark, data_dir), f"{landed}/students")
    staged = stage(spark, load.delivered_rows(room_files, student_files), fresh_dir(spark, "delivered"))
    decided = load.resolve_load(staged, _rooms(spark, data_dir), _students(spark, data_dir))
    return stage(spark, decided.drop("bytes", "readable", "key_reason", "field_reason"), fresh_dir(spark, "decided"))


# Room reports


def room_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.room_occupancy(_rooms(spark, data_dir), _students(spark, data_dir))


def youngest_rooms(spark: SparkSession, data_dir: str, limit: int = 5, as_of: str | None = None) -> DataFrame:
    return reports.youngest_rooms(_rooms(spark, data_dir), _students(spark, data_dir), limit, as_of)


def widest_age_spread_rooms(spark: SparkSession, data_dir: str, limit: int = 5, as_of: str | None = None) -> DataFrame:
    return reports.widest_age_spread_rooms(_rooms(spark, data_dir), _students(spark, data_dir), limit, as_of)


def mixed_sex_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mixed_sex_rooms(_rooms(spark, data_dir), _students(spark, data_dir))


def room_mean_age(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return reports.room_mean_age(_rooms(spark, data_dir), _students(spark, data_dir), as_of)


def room_age_spread(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return reports.room_age_spread(_rooms(spark, data_dir), _students(spark, data_dir), as_of)


def room_sex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.room_sex_count(_rooms(spark, data_dir), _students(spark, data_dir))


def room_profile(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return reports.room_profile(_rooms(spark, data_dir), _students(spark, data_dir), as_of)


def empty_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.empty_rooms(_rooms(spark, data_dir), _students(spark, data_dir))


def stored_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stored_orphans(_rooms(spark, data_dir), _students(spark, data_dir))


def room_name_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.room_name_issues(_rooms(spark, data_dir))


def calendar_age(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return reports.student_ages(_students(spark, data_dir), as_of)


# Delivered files


def scan_room_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivered.scan_files(_room_files(spark, data_dir), schemas.ROOM).select("file_name", "run_id", "pos", "fields")


def scan_student_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivered.scan_files(_student_files(spark, data_dir), schemas.STUDENT).select(
        "file_name", "run_id", "pos", "fields"
    )


def unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivered.unreadable_files(_room_files(spark, data_dir), _student_files(spark, data_dir))


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivered.late_files(_room_files(spark, data_dir), _student_files(spark, data_dir))


def project_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.project_rooms(delivered.scan_files(_room_files(spark, data_dir), schemas.ROOM))


def project_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.project_students(delivered.scan_files(_student_files(spark, data_dir), schemas.STUDENT))


def parse_birthday(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.parse_birthdays(delivered.scan_files(_student_files(spark, data_dir), schemas.STUDENT))


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.check_keys(_elements(spark, data_dir))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate.check_domains(_elements(spark, data_dir))


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.first_per_key(delivered.scan_files(_student_files(spark, data_dir), schemas.STUDENT))


def new_keys_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.new_keys_only(
        delivered.scan_files(_student_files(spark, data_dir), schemas.STUDENT), _students(spark, data_dir)
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    contents = delivered.element_contents(_room_files(spark, data_dir), schemas.ROOM).unionByName(
        delivered.element_contents(_student_files(spark, data_dir), schemas.STUDENT)
    )
    return keys.duplicate_keys(contents)


# Loading


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every delivered element, decided without writing the tables."""
    return load.load_outcomes(_resolved(spark, data_dir))


@in_small_tasks
def loaded_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rooms table after the load, written and read back. Student files are not read."""
    rows = stage(spark, load.delivered_rows(_room_files(spark, data_dir), None), fresh_dir(spark, "delivered"))
    resolved = load.resolve_load(rows, _rooms(spark, data_dir), spark.createDataFrame([], schemas.STUDENTS))
    return stage(spark, load.loaded_rooms(_rooms(spark, data_dir), resolved), f"{fresh_dir(spark, 'loaded')}/rooms")


def loaded_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """The students table after the load, written and read back."""
    loaded = load.loaded_students(_students(spark, data_dir), _resolved(spark, data_dir))
    return stage(spark, loaded, f"{fresh_dir(spark, 'loaded')}/students")


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.reject_summary(load.load_outcomes(_resolved(spark, data_dir)))


def refused_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.refused_elements(_resolved(spark, data_dir))


@in_small_tasks
def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown rooms that delivered students point to. The result is written, as its join and
    distinct counts would run in tasks of any size if they were left to the caller."""
    unknown = load.check_foreign_key(_resolved(spark, data_dir), _rooms(spark, data_dir))
    return stage(spark, unknown, fresh_dir(spark, "unknown-rooms"))


def late_room_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.late_room_refs(_resolved(spark, data_dir), _rooms(spark, data_dir))


def _loaded_warehouse(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    warehouse = fresh_dir(spark, "warehouse")
    paths = ensure_storage(spark, warehouse)
    append_rows(_rooms(spark, data_dir), paths["rooms"], schemas.ROOMS)
    append_rows(_students(spark, data_dir), paths["students"], schemas.STUDENTS)
    return warehouse, run_load(spark, _room_files(spark, data_dir), _student_files(spark, data_dir), warehouse)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files into a fresh warehouse seeded with the folder's stored
    tables, writing tables, quarantine and load log; returns the load's outcomes."""
    return _loaded_warehouse(spark, data_dir)[1]


def retry_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load everything, then the students whose room came after them; returns the latter."""
    return retry_quarantined(spark, _loaded_warehouse(spark, data_dir)[0])


def withdraw_run(spark: SparkSession, data_dir: str, run_id: int = 6) -> DataFrame:
    """Load everything, then take one run back; returns the students table afterwards."""
    paths = withdraw_loaded_run(spark, _loaded_warehouse(spark, data_dir)[0], run_id, fresh_dir(spark, "withdrawn"))
    return read_students(spark, paths["students"])


def apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load everything, then bring rooms and students up to their latest delivered values;
    returns the students table afterwards."""
    return update_loaded(spark, _loaded_warehouse(spark, data_dir)[0])


# Changes from run to run


def student_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each student's record over the runs."""
    return history.student_history(_students(spark, data_dir), load.delivered_rows(None, _student_files(spark, data_dir)))


def reports_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rooms, students, empty and mixed-sex rooms after the load of each run."""
    runs = _room_files(spark, data_dir).select("run_id").union(_student_files(spark, data_dir).select("run_id"))
    return history.reports_by_run(_rooms(spark, data_dir), _students(spark, data_dir), _resolved(spark, data_dir), runs)


def run_named_report(spark: SparkSession, data_dir: str, limit: int = 20, as_of: str = "2023-12-31") -> DataFrame:
    """All four reports saved under their usual names, read back as one table."""
    folder, found = fresh_dir(spark, "named-reports"), None
    values = {"rooms_students_count": "StudentsCount", "min_avg_age_rooms": "AvgAge", "max_age_difference_rooms": "AgeDifference"}
    for name in NAMED_REPORTS:
        rows = save_named_report(_rooms(spark, data_dir), _students(spark, data_dir), name, f"{folder}/{name}", limit, as_of)
        value = F.col(values[name]) if name in values else F.lit(None)
        rows = rows.select(F.lit(name).alias("report"), F.col("RoomID").cast("bigint"), value.cast("bigint").alias("value"))
        found = rows if found is None else found.union(rows)
    return found


# Exports


def _export_round_trip(spark: SparkSession, result: DataFrame, name: str, format_name: str) -> DataFrame:

    target = f"{fresh_dir(spark, 'export')}/{name}.{format_name.lower()}"
    exports.export_result(result, target, format_name)
    return exports.read_export(spark, target, format_name, result.schema)


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """youngest_rooms written as JSON array documents, then parsed back."""
    return _export_round_trip(spark, youngest_rooms(spark, data_dir), "youngest_rooms", "json")


def export_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """youngest_rooms written as XML documents, then parsed back."""
    return _export_round_trip(spark, youngest_rooms(spark, data_dir), "youngest_rooms", "xml")


def export_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """room_occupancy exported by a format name given in upper case, then parsed back."""
    return _export_round_trip(spark, room_occupancy(spark, data_dir), "room_occupancy", "JSON")


# Layout


def cluster_students(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """Rewrite rooms and students bucketed and sorted by room; returns the new students table."""

    cluster_tables(spark, _rooms(spark, data_dir), _students(spark, data_dir), fresh_dir(spark, "layout"), buckets=buckets)
    return clustered_students(spark)


# Continuous loading


def _fed_warehouse(spark: SparkSession, data_dir: str) -> str:
    work = fresh_dir(spark, "feed")
    seed_feed(spark, f"{work}/warehouse", _rooms(spark, data_dir), _students(spark, data_dir))
    query = start_feed(
        spark,
        table_path(data_dir, "room_files") + "*",
        table_path(data_dir, "student_files") + "*",
        f"{work}/warehouse",
        f"{work}/checkpoint",
    )
    query.awaitTermination()
    return f"{work}/warehouse"


def stream_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed the folder's delivered files through the streaming load, starting from its
    stored tables; returns the students table once everything landed is loaded."""
    return feed_students(spark, _fed_warehouse(spark, data_dir))


def feed_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each delivered file waited for the streaming load."""
    return file_lag(spark, _fed_warehouse(spark, data_dir))


# The whole job


def report_run(spark: SparkSession, data_dir: str, export_format: str = "json") -> DataFrame:
    """Run load, reports, exports and layout into a fresh warehouse seeded with the
    folder's stored tables; returns the row count each report wrote."""

    work = fresh_dir(spark, "report-run")
    paths = ensure_storage(spark, f"{work}/warehouse")
    append_rows(_rooms(spark, data_dir), paths["rooms"], schemas.ROOMS)
    append_rows(_students(spark, data_dir), paths["students"], schemas.STUDENTS)
    return run_report_job(
        spark, _room_files(spark, data_dir), _student_files(spark, data_dir), f"{work}/warehouse", f"{work}/output", export_format
    )
