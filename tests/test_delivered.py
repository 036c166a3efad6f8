"""Scanning and checking delivered files, against plain Python over the same rows."""

import json

import pandas as pd
import pytest

import brute_force as bf
from fixtures import file_rows
from roomledger import schemas
from roomledger.plans import jobs
from roomledger.sources import delivered
from roomledger.sources.tables import table_path

FOLDERS = ["smallest", "odd"]


def _files(folder, kind):
    return bf.distinct_files(pd.read_parquet(table_path(folder, f"{kind}_files")))


def _elements(folder):
    for kind in ("room", "student"):
        for row in _files(folder, kind):
            elements = bf.read_body(row["body"])
            for pos, element in enumerate(elements or []):
                yield kind, row, pos, element


def _text(value):
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    return json.dumps(value, separators=(",", ":"))


@pytest.mark.parametrize("which", FOLDERS)
def test_scan_matches_python_json(spark, request, which):
    folder = request.getfixturevalue(which)
    want = {
        (row["file_name"], row["run_id"], pos): {k: _text(v) for k, v in element.items()}
        for kind, row, pos, element in _elements(folder)
        if kind == "student"
    }
    got = {(r.file_name, r.run_id, r.pos): dict(r.fields) for r in jobs.scan_student_files(spark, folder).collect()}
    assert got == want
    rooms = jobs.scan_room_files(spark, folder).count()
    assert rooms == sum(1 for kind, *_ in _elements(folder) if kind == "room")


@pytest.mark.parametrize("which", FOLDERS)
def test_unreadable_files(spark, request, which):
    folder = request.getfixturevalue(which)
    want = sorted(
        (kind, row["file_name"], row["run_id"], len(row["body"].encode("utf-8")))
        for kind in ("room", "student")
        for row in _files(folder, kind)
        if bf.read_body(row["body"]) is None
    )
    got = sorted(tuple(r) for r in jobs.unreadable_files(spark, folder).collect())
    assert got == want and len(got) >= 4


def test_text_around_the_array_makes_a_file_unreadable(spark):
    # Damaged bodies made up for the test: brackets too many, joined files, text behind the array.
    one = '{"id": 1, "name": "A"}'
    good = ["[]", f"[{one}]", f" \n[{one}, {one}]\t", '[{"id": 1, "name": "]] junk ,["}]']
    bad = [f"[{one}]] junk", f"[{one}]],[[{one}]", f"[{one}]]", f"[{one}],[{one}]", f"[{one}][{one}]", f"[{one}],", f",[{one}]", f"[{one}] x", f"[[{one}]", f"[{one}", one, "", "null", "[1]", f"[{one}, null]"]
    bad += [f'[{one}],[{{"end":"x"}}]]', f'[{one}],[{{"end":"x"}}]]]']
    files = file_rows(spark, [(f"{k:02}", 1, body) for k, body in enumerate(good + bad)])
    rows = delivered.parse_files(files, "room").orderBy("file_name").collect()
    assert [r.readable for r in rows] == [True] * len(good) + [False] * len(bad)
    assert [len(r.elements) for r in rows[: len(good)]] == [0, 1, 2, 1]
    none = spark.createDataFrame([], schemas.DELIVERED_FILES)
    assert delivered.unreadable_files(files, none).count() == len(bad)
    assert delivered.element_contents(files, "room").count() == 4


@pytest.mark.parametrize("which", FOLDERS)
def test_late_files(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = [(kind, r) for kind in ("room", "student") for r in _files(folder, kind)]
    want = set()
    for kind, row in rows:
        later = [other["arrived_at"] for _, other in rows if other["run_id"] > row["run_id"]]
        if later and row["arrived_at"] > min(later):
            want.add((kind, row["file_name"], row["run_id"]))
    got = {(r.kind, r.file_name, r.run_id) for r in jobs.late_files(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("which", FOLDERS)
def test_check_keys(spark, request, which):
    folder = request.getfixturevalue(which)
    want = set()
    for kind, row, pos, element in _elements(folder):
        reason = bf.key_reason(element)
        if reason is None and any(key not in element for key in bf.REQUIRED[kind]):
            reason = "missing_field"
        if reason:
            want.add((kind, row["file_name"], pos, reason))
    got = {tuple(r) for r in jobs.check_keys(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("which", FOLDERS)
def test_check_domains(spark, request, which):
    folder = request.getfixturevalue(which)
    want = set()
    for kind, row, pos, element in _elements(folder):
        if bf.key_reason(element) is not None:
            continue
        name_limit = 9 if kind == "room" else 50
        if bf.too_long(element.get("name"), name_limit):
            want.add((kind, row["file_name"], pos, "name", "too_long"))
        if kind == "student":
            if bf.too_long(element.get("sex"), 1):
                want.add((kind, row["file_name"], pos, "sex", "too_long"))
            if element.get("birthday") is not None and bf.parse_instant(element["birthday"]) is None:
                want.add((kind, row["file_name"], pos, "birthday", "bad_type"))
            if element.get("room") is not None and bf.int32(element["room"]) is None:
                want.add((kind, row["file_name"], pos, "room", "bad_type"))
    got = {tuple(r) for r in jobs.check_domains(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("which", FOLDERS)
def test_first_per_key_and_new_keys(spark, request, which):
    folder = request.getfixturevalue(which)
    firsts, counts = {}, {}
    for kind, row, pos, element in _elements(folder):
        key = bf.int32(element["id"]) if kind == "student" and bf.key_reason(element) is None else None
        if key is None:
            continue
        place = (row["run_id"], row["file_name"], pos)
        firsts[key] = min(firsts.get(key, place), place)
        counts[key] = counts.get(key, 0) + 1
    got = {r.StudentID: ((r.run_id, r.file_name, r.pos), r.deliveries) for r in jobs.first_per_key(spark, folder).collect()}
    assert got == {key: (firsts[key], counts[key]) for key in firsts}
    stored = set(pd.read_parquet(table_path(folder, "students")).StudentID)
    new = {r.StudentID: (r.run_id, r.file_name, r.pos) for r in jobs.new_keys_only(spark, folder).collect()}
    assert new == {key: place for key, place in firsts.items() if key not in stored}


@pytest.mark.parametrize("which", FOLDERS)
def test_duplicate_keys(spark, request, which):
    folder = request.getfixturevalue(which)
    groups = {}
    for kind, row, pos, element in _elements(folder):
        if bf.key_reason(element) is None:
            groups.setdefault((kind, bf.int32(element["id"])), []).append((row["run_id"], element))
    want = {
        key: (len(items), len({json.dumps(e, sort_keys=True) for _, e in items}), len({run for run, _ in items}))
        for key, items in groups.items()
        if len(items) >= 2
    }
    got = {(r.kind, r.id): (r.deliveries, r.versions, r.runs) for r in jobs.duplicate_keys(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("which", FOLDERS)
def test_parse_birthday(spark, request, which):
    folder = request.getfixturevalue(which)
    texts = {e["birthday"] for kind, _, _, e in _elements(folder) if kind == "student" and isinstance(e.get("birthday"), str)}
    got = {r.birthday_text: (r.Birthday, r.ok) for r in jobs.parse_birthday(spark, folder).collect()}
    want = {}
    for text in texts:
        instant = bf.parse_instant(text)
        want[text] = (instant.replace(tzinfo=None) if instant else None, instant is not None)
    assert got == want


@pytest.mark.parametrize("which", FOLDERS)
def test_unreadable_files_match_sql(spark, request, which):
    import duckdb

    from roomledger.sources.delivered import UNREADABLE_FILES_SQL

    folder = request.getfixturevalue(which)
    con = duckdb.connect()
    for table in ("room_files", "student_files"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{table_path(folder, table)}')")
    want = sorted(tuple(r) for r in con.execute(UNREADABLE_FILES_SQL).fetchall())
    assert sorted(tuple(r) for r in jobs.unreadable_files(spark, folder).collect()) == want


@pytest.mark.parametrize("which", FOLDERS)
def test_first_and_new_keys_match_sql(spark, request, which):
    import duckdb

    from roomledger.operators.keys import FIRST_PER_KEY_SQL, NEW_KEYS_ONLY_SQL

    folder = request.getfixturevalue(which)
    con = duckdb.connect()
    for table in ("student_files", "students"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{table_path(folder, table)}')")
    for sql, job in ((FIRST_PER_KEY_SQL, jobs.first_per_key), (NEW_KEYS_ONLY_SQL, jobs.new_keys_only)):
        want = sorted(tuple(r) for r in con.execute(sql).fetchall())
        assert sorted(tuple(r) for r in job(spark, folder).collect()) == want


@pytest.mark.parametrize("which", FOLDERS)
def test_check_keys_match_sql(spark, request, which):
    import duckdb

    from roomledger.operators.validate import CHECK_KEYS_SQL

    folder = request.getfixturevalue(which)
    con = duckdb.connect()
    for table in ("room_files", "student_files"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{table_path(folder, table)}')")
    want = sorted(tuple(r) for r in con.execute(CHECK_KEYS_SQL).fetchall())
    assert sorted(tuple(r) for r in jobs.check_keys(spark, folder).collect()) == want


@pytest.mark.parametrize("which", FOLDERS)
def test_check_domains_match_sql(spark, request, which):
    import duckdb

    from roomledger.operators.validate import CHECK_DOMAINS_SQL

    folder = request.getfixturevalue(which)
    con = duckdb.connect()
    for table in ("room_files", "student_files"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{table_path(folder, table)}')")
    want = sorted(tuple(r) for r in con.execute(CHECK_DOMAINS_SQL).fetchall())
    assert sorted(tuple(r) for r in jobs.check_domains(spark, folder).collect()) == want


@pytest.mark.parametrize("which", FOLDERS)
def test_project_rooms_match_sql(spark, request, which):
    import duckdb

    from roomledger.operators.validate import PROJECT_ROOMS_SQL

    folder = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW room_files AS SELECT * FROM read_parquet('{table_path(folder, 'room_files')}')")
    want = sorted((tuple(r) for r in con.execute(PROJECT_ROOMS_SQL).fetchall()), key=repr)
    assert sorted((tuple(r) for r in jobs.project_rooms(spark, folder).collect()), key=repr) == want
