"""The whole job: its written reports match the reports on the loaded tables."""

import glob
import json
import os
import xml.etree.ElementTree as ET

import pytest

from roomledger.operators import reports
from roomledger.plans import jobs
from roomledger.plans.report_run import report_run
from roomledger.sources.tables import append_rows, ensure_storage, read_files, read_rooms, read_students, table_path
from roomledger import schemas


@pytest.mark.parametrize("fmt", ["json", "XML"])
def test_report_run_writes_each_report_once(spark, smallest, scratch, fmt):
    paths = ensure_storage(spark, f"{scratch}/warehouse")
    append_rows(read_rooms(spark, table_path(smallest, "rooms")), paths["rooms"], schemas.ROOMS)
    append_rows(read_students(spark, table_path(smallest, "students")), paths["students"], schemas.STUDENTS)
    counts = report_run(
        spark,
        read_files(spark, table_path(smallest, "room_files")),
        read_files(spark, table_path(smallest, "student_files")),
        f"{scratch}/warehouse",
        f"{scratch}/out",
        fmt,
        database="pipeline_test",
    )
    got = {r.report: r.row_count for r in counts.collect()}
    rooms, students = jobs.loaded_rooms(spark, smallest), jobs.loaded_students(spark, smallest)
    assert got == {
        "room_occupancy": reports.room_occupancy(rooms, students).count(),
        "youngest_rooms": 5,
        "widest_age_spread_rooms": 5,
        "mixed_sex_rooms": reports.mixed_sex_rooms(rooms, students).count(),
    }
    for name in got:
        documents = glob.glob(f"{scratch}/out/{name}.{fmt.lower()}/part-*")
        if fmt == "json":
            assert sum(len(json.load(open(p))) for p in documents) == got[name]
        else:
            roots = [ET.parse(p).getroot() for p in documents]
            assert all(root.tag == "Records" for root in roots)
            assert sum(len(root.findall("Data")) for root in roots) == got[name]
    assert spark.table("pipeline_test.students_by_room").count() == students.count()
    assert spark.table("pipeline_test.students").count() == students.count()


def test_unknown_format_is_refused_before_loading(spark, scratch):
    files = spark.createDataFrame([], schemas.DELIVERED_FILES)
    with pytest.raises(ValueError):
        report_run(spark, files, files, f"{scratch}/warehouse", f"{scratch}/output", "csv")
    assert not os.path.exists(f"{scratch}/warehouse")
