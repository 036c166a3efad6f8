"""Plain-Python, one-element-at-a-time statements of the load rules, for tests only.

These walk the files in load order exactly as the rules read, with Python's json module
and sets of keys, so they share no code or technique with the Spark operators.
"""

from __future__ import annotations

import datetime as dt
import json
import re

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1
REQUIRED = {"room": ("id", "name"), "student": ("birthday", "id", "name", "room", "sex")}
ISO = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?(Z|[+-]\d{2}:\d{2})?",
    re.ASCII,
)


def int32(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value if INT32_MIN <= value <= INT32_MAX else None
    if isinstance(value, str) and re.fullmatch(r"-?[0-9]+", value, re.ASCII):
        number = int(value)
        return number if INT32_MIN <= number <= INT32_MAX else None
    return None


def units16(text: str) -> int:
    return len(text.encode("utf-16-le")) // 2


def too_long(text, limit: int) -> bool:
    return text is not None and units16(text.rstrip(" ")) > limit


def fit(text, limit: int):
    if text is None or units16(text) <= limit:
        return text
    trimmed = text.rstrip(" ")
    if units16(trimmed) <= limit:
        return trimmed + " " * (limit - units16(trimmed))
    return text


def parse_instant(text):
    if not isinstance(text, str):
        return None
    match = ISO.fullmatch(text)
    if not match:
        return None
    y, mo, d, hh, mi, ss, frac, off = match.groups()
    try:
        micros = int((frac or "").ljust(6, "0")[:6])
        tz = dt.timezone.utc
        if off and off != "Z":
            sign = 1 if off[0] == "+" else -1
            tz = dt.timezone(sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6])))
        local = dt.datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0), micros, tzinfo=tz)
    except ValueError:
        return None
    return local.astimezone(dt.timezone.utc)


def read_body(body):
    """The list of element dicts, or None when the body is not a JSON array of objects."""
    try:
        value = json.loads(body)
    except (ValueError, TypeError):
        return None
    if not isinstance(value, list) or not all(isinstance(item, dict) for item in value):
        return None
    return value


def distinct_files(frame):
    """Rows of a file table as dicts, identical rows once."""
    seen, rows = set(), []
    for row in frame.to_dict("records"):
        key = (row["file_name"], row["run_id"], str(row["arrived_at"]), row["body"])
        if key not in seen:
            seen.add(key)
            rows.append(row)
    return rows


def key_reason(element):
    if "id" not in element:
        return "missing_field"
    if element["id"] is None:
        return "null_key"
    if int32(element["id"]) is None:
        return "bad_type"
    return None


def field_reason(kind, element, known_rooms):
    if any(key not in element for key in REQUIRED[kind] if key != "id"):
        return "missing_field"
    if kind == "room":
        return "too_long" if too_long(element["name"], 9) else None
    if too_long(element["name"], 50) or too_long(element["sex"], 1):
        return "too_long"
    if element["birthday"] is not None and parse_instant(element["birthday"]) is None:
        return "bad_type"
    if element["room"] is not None and int32(element["room"]) is None:
        return "bad_type"
    if element["room"] is not None and int32(element["room"]) not in known_rooms:
        return "orphan"
    return None


def load(units, stored_rooms, stored_students):
    """Walk `units` (a list of lists of (kind, file row)) in order, loading element by element.

    Returns (outcomes, added_rooms, added_students): outcomes maps (kind, file_name, run_id, pos)
    to (id, outcome); the added lists hold stored rows in column order.
    """
    stored = {"room": set(stored_rooms), "student": set(stored_students)}
    outcomes, new_rooms, new_students = {}, [], []
    for unit in units:
        seen = {"room": set(), "student": set()}
        for kind, row in unit:
            elements = read_body(row["body"])
            if elements is None:
                outcomes[(kind, row["file_name"], row["run_id"], None)] = (None, "bad_file")
                continue
            for pos, element in enumerate(elements):
                reason = key_reason(element)
                key = int32(element["id"]) if reason is None else None
                if reason is None and (key in stored[kind] or key in seen[kind]):
                    reason = "skipped"
                if reason is None:
                    seen[kind].add(key)
                    reason = field_reason(kind, element, stored["room"])
                if reason is None:
                    reason = "stored"
                    stored[kind].add(key)
                    if kind == "room":
                        new_rooms.append((key, fit(element["name"], 9)))
                    else:
                        new_students.append(
                            (
                                parse_instant(element["birthday"]),
                                key,
                                fit(element["name"], 50),
                                int32(element["room"]),
                                fit(element["sex"], 1),
                            )
                        )
                outcomes[(kind, row["file_name"], row["run_id"], pos)] = (key, reason)
    return outcomes, new_rooms, new_students


def run_units(room_rows, student_rows):
    """Batch order: by run, rooms before students, files by name."""
    runs = sorted({r["run_id"] for r in room_rows} | {r["run_id"] for r in student_rows})
    units = []
    for run in runs:
        unit = [("room", r) for r in sorted((r for r in room_rows if r["run_id"] == run), key=lambda r: (r["file_name"], r["arrived_at"]))]
        unit += [
            ("student", r) for r in sorted((r for r in student_rows if r["run_id"] == run), key=lambda r: (r["file_name"], r["arrived_at"]))
        ]
        units.append(unit)
    return units


def file_units(room_rows, student_rows):
    """Feed order: every file alone, by arrival, rooms before students, then file name."""
    tagged = [("room", r) for r in room_rows] + [("student", r) for r in student_rows]
    tagged.sort(key=lambda item: (item[1]["arrived_at"], 0 if item[0] == "room" else 1, item[1]["file_name"]))
    return [[item] for item in tagged]
