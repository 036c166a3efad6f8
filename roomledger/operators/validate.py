"""Typing and checking delivered elements.

An element is a map from JSON key to value text. These operators read it into the
stored column types and name what is wrong with it, without looking at other elements
or the stored tables; the load decides what a reason means for each element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger import schemas
from roomledger.functions.values import int32_from_text, parse_iso_instant, utf16_length


def raw(key: str) -> Column:
    """Value text of `key`; null when the key is absent or its value is JSON null."""
    return F.col("fields").getItem(key)


def has(key: str) -> Column:
    """True when the element carries `key`, even with a JSON null value."""
    return F.map_contains_key(F.col("fields"), key)


def element_id() -> Column:
    """The element's id as a 32-bit integer (JSON number or digit string), else null."""
    return int32_from_text(raw("id"))


def key_reason() -> Column:
    """Why the id cannot serve as a key, or null when it can: first match wins."""
    return (
        F.when(~has("id"), F.lit(schemas.MISSING_FIELD))
        .when(raw("id").isNull(), F.lit(schemas.NULL_KEY))
        .when(element_id().isNull(), F.lit(schemas.BAD_TYPE))
    )


def missing_other(kind: str) -> Column:
    """True when a required key other than id is absent (an explicit null is present)."""
    others = [key for key in schemas.REQUIRED_KEYS[kind] if key != "id"]
    absent = F.lit(False)
    for key in others:
        absent = absent | ~has(key)
    return absent


def with_values(elements: DataFrame) -> DataFrame:
    """Add the id and the typed values that checks and stored rows read, each computed once.

    id, name_text, sex_text, birthday_text, room_text (values as delivered),
    birthday_ts (the instant, or null), room_int (the room key, or null), and name_units
    / sex_units (UTF-16 length without trailing spaces).
    """
    return elements.select(
        "*",
        element_id().alias("id"),
        raw("name").alias("name_text"),
        raw("sex").alias("sex_text"),
        raw("birthday").alias("birthday_text"),
        raw("room").alias("room_text"),
        parse_iso_instant(raw("birthday")).alias("birthday_ts"),
        int32_from_text(raw("room")).alias("room_int"),
        utf16_length(F.rtrim(raw("name"))).alias("name_units"),
        utf16_length(F.rtrim(raw("sex"))).alias("sex_units"),
    )


def field_failures(kind: str) -> Column:
    """Array of (field, reason) structs for every value that would not fit its column.

    Reads the columns of `with_values`. too_long: a name or sex longer than its limit
    after trailing spaces; bad_type: a student birthday that is not an ISO date-first
    text, or a room that is not a 32-bit integer. Null and absent values never fail here.
    """

    def failure(field: str, reason: str, condition: Column) -> Column:
        return F.when(condition, F.struct(F.lit(field).alias("field"), F.lit(reason).alias("reason")))

    name_limit = schemas.ROOM_NAME_LIMIT if kind == schemas.ROOM else schemas.STUDENT_NAME_LIMIT
    checks = [failure("name", schemas.TOO_LONG, F.col("name_units") > name_limit)]
    if kind == schemas.STUDENT:
        checks += [
            failure("sex", schemas.TOO_LONG, F.col("sex_units") > schemas.SEX_LIMIT),
            failure("birthday", schemas.BAD_TYPE, F.col("birthday_text").isNotNull() & F.col("birthday_ts").isNull()),
            failure("room", schemas.BAD_TYPE, F.col("room_text").isNotNull() & F.col("room_int").isNull()),
        ]
    return F.filter(F.array(*checks), lambda item: item.isNotNull())


def field_reason(kind: str) -> Column:
    """The first reason a keyed element is refused for its other fields, or null.

    Reads the columns of `with_values`. Order: a missing required key, then any
    over-long text, then any value of the wrong type.
    """
    failures = field_failures(kind)
    return (
        F.when(missing_other(kind), F.lit(schemas.MISSING_FIELD))
        .when(F.exists(failures, lambda item: item["reason"] == schemas.TOO_LONG), F.lit(schemas.TOO_LONG))
        .when(F.size(failures) > 0, F.lit(schemas.BAD_TYPE))
    )


def project_rooms(elements: DataFrame) -> DataFrame:
    """Typed room records before any validation: name as given, id as an integer or null."""
    return elements.select("file_name", "pos", element_id().alias("RoomID"), raw("name").alias("RoomName"))


def project_students(elements: DataFrame) -> DataFrame:
    """Typed student records before any validation; unreadable values become null."""
    return elements.select(
        "file_name",
        "pos",
        parse_iso_instant(raw("birthday")).alias("Birthday"),
        element_id().alias("StudentID"),
        raw("name").alias("Name"),
        int32_from_text(raw("room")).alias("RoomID"),
        raw("sex").alias("Sex"),
    )


def check_keys(elements: DataFrame) -> DataFrame:
    """Elements refused for their key or for lacking a required field, with the reason.

    Takes elements of both kinds (column `kind`); elements passing every test are absent.
    """
    reason = F.coalesce(
        key_reason(),
        F.when(
            F.col("kind") == schemas.ROOM,
            F.when(missing_other(schemas.ROOM), F.lit(schemas.MISSING_FIELD)),
        ).otherwise(F.when(missing_other(schemas.STUDENT), F.lit(schemas.MISSING_FIELD))),
    )
    return (
        elements.select("kind", "file_name", "pos", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def check_domains(elements: DataFrame) -> DataFrame:
    """One row per keyed element and field whose value would not fit the stored column."""
    failures = F.when(F.col("kind") == schemas.ROOM, field_failures(schemas.ROOM)).otherwise(
        field_failures(schemas.STUDENT)
    )
    return (
        with_values(elements)
        .where(F.col("id").isNotNull())
        .select("kind", "file_name", "pos", F.explode(failures).alias("failure"))
        .select("kind", "file_name", "pos", "failure.field", "failure.reason")
    )


def parse_birthdays(student_elements: DataFrame) -> DataFrame:
    """Every distinct non-null birthday text with the instant it names, or ok false."""
    texts = student_elements.select(raw("birthday").alias("birthday_text")).where(
        F.col("birthday_text").isNotNull()
    ).distinct()
    instant = parse_iso_instant(F.col("birthday_text"))
    return texts.select("birthday_text", instant.alias("Birthday"), instant.isNotNull().alias("ok"))


# The same result for an engine with JSON functions, over tables room_files and
# student_files: a missing key has no JSON type, an explicit null has type NULL.
CHECK_KEYS_SQL = """
WITH files AS (
    SELECT DISTINCT 'room' AS kind, file_name, run_id, arrived_at, body FROM room_files
    UNION ALL
    SELECT DISTINCT 'student' AS kind, file_name, run_id, arrived_at, body FROM student_files
),
readable AS (
    SELECT kind, file_name, CAST(body AS JSON[]) AS items
    FROM files
    WHERE CASE
        WHEN NOT json_valid(body) THEN false
        WHEN json_type(body) <> 'ARRAY' THEN false
        ELSE coalesce(list_bool_and(list_transform(CAST(body AS JSON[]), lambda e: json_type(e) = 'OBJECT')), true)
    END
),
elements AS (
    SELECT kind, file_name, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS element
    FROM readable
),
typed AS (
    SELECT kind, file_name, pos, element,
           json_type(element, '$.id') AS id_type,
           CASE
               WHEN json_type(element, '$.id') IN ('BIGINT', 'UBIGINT', 'HUGEINT')
                   THEN TRY_CAST(json_extract(element, '$.id') AS HUGEINT)
               WHEN json_type(element, '$.id') = 'VARCHAR'
                    AND regexp_full_match(json_extract_string(element, '$.id'), '-?[0-9]+')
                   THEN TRY_CAST(json_extract_string(element, '$.id') AS HUGEINT)
           END AS id
    FROM elements
),
reasons AS (
    SELECT kind, file_name, CAST(pos AS INTEGER) AS pos,
           CASE
               WHEN id_type IS NULL THEN 'missing_field'
               WHEN id_type = 'NULL' THEN 'null_key'
               WHEN id IS NULL OR id NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_type'
               WHEN kind = 'room' AND json_type(element, '$.name') IS NULL THEN 'missing_field'
               WHEN kind = 'student' AND (json_type(element, '$.birthday') IS NULL
                                          OR json_type(element, '$.name') IS NULL
                                          OR json_type(element, '$.room') IS NULL
                                          OR json_type(element, '$.sex') IS NULL) THEN 'missing_field'
           END AS reason
    FROM typed
)
SELECT kind, file_name, pos, reason FROM reasons WHERE reason IS NOT NULL
"""

# The same result for an engine with JSON functions, over tables room_files and
# student_files. UTF-16 length is the character count plus one for each character
# outside the basic plane; an ISO text must match the pattern and name a real date and
# time of day.
CHECK_DOMAINS_SQL = r"""
WITH files AS (
    SELECT DISTINCT 'room' AS kind, file_name, run_id, arrived_at, body FROM room_files
    UNION ALL
    SELECT DISTINCT 'student' AS kind, file_name, run_id, arrived_at, body FROM student_files
),
readable AS (
    SELECT kind, file_name, CAST(body AS JSON[]) AS items
    FROM files
    WHERE CASE
        WHEN NOT json_valid(body) THEN false
        WHEN json_type(body) <> 'ARRAY' THEN false
        ELSE coalesce(list_bool_and(list_transform(CAST(body AS JSON[]), lambda e: json_type(e) = 'OBJECT')), true)
    END
),
elements AS (
    SELECT kind, file_name, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS element
    FROM readable
),
typed AS (
    SELECT kind, file_name, CAST(pos AS INTEGER) AS pos,
           CASE
               WHEN json_type(element, '$.id') IN ('BIGINT', 'UBIGINT', 'HUGEINT')
                   THEN TRY_CAST(json_extract(element, '$.id') AS HUGEINT)
               WHEN json_type(element, '$.id') = 'VARCHAR'
                    AND regexp_full_match(json_extract_string(element, '$.id'), '-?[0-9]+')
                   THEN TRY_CAST(json_extract_string(element, '$.id') AS HUGEINT)
           END AS id,
           rtrim(json_extract_string(element, '$.name'), ' ') AS name,
           rtrim(json_extract_string(element, '$.sex'), ' ') AS sex,
           json_extract_string(element, '$.birthday') AS birthday,
           json_type(element, '$.room') AS room_type,
           json_extract_string(element, '$.room') AS room
    FROM elements
),
checked AS (
    SELECT *,
           -- UTF-16 units: characters plus one more for each outside the basic plane.
           length(name) + length(regexp_replace(name, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS name_units,
           length(sex) + length(regexp_replace(sex, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS sex_units,
           regexp_extract(birthday,
               '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$',
               ['day', 'hh', 'mi', 'ss', 'fraction', 'offset']) AS parts
    FROM typed
    WHERE id BETWEEN -2147483648 AND 2147483647
),
failures AS (
    SELECT kind, file_name, pos, 'name' AS field, 'too_long' AS reason FROM checked
    WHERE name_units > CASE WHEN kind = 'room' THEN 9 ELSE 50 END
    UNION ALL
    SELECT kind, file_name, pos, 'sex', 'too_long' FROM checked WHERE kind = 'student' AND sex_units > 1
    UNION ALL
    SELECT kind, file_name, pos, 'birthday', 'bad_type' FROM checked
    WHERE kind = 'student' AND birthday IS NOT NULL AND NOT coalesce(
        parts.day <> ''
        AND TRY_CAST(parts.day AS DATE) IS NOT NULL
        AND coalesce(TRY_CAST(nullif(parts.hh, '') AS INTEGER), 0) < 24
        AND coalesce(TRY_CAST(nullif(parts.mi, '') AS INTEGER), 0) < 60
        AND coalesce(TRY_CAST(nullif(parts.ss, '') AS INTEGER), 0) < 60
        AND (parts.offset IN ('', 'Z') OR TRY_CAST(substr(parts.offset, 2, 2) AS INTEGER) <= 18), false)
    UNION ALL
    SELECT kind, file_name, pos, 'room', 'bad_type' FROM checked
    WHERE kind = 'student' AND room_type IS NOT NULL AND room_type <> 'NULL' AND NOT coalesce(
        CASE
            WHEN room_type IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST(room AS HUGEINT)
            WHEN room_type = 'VARCHAR' AND regexp_full_match(room, '-?[0-9]+') THEN TRY_CAST(room AS HUGEINT)
        END BETWEEN -2147483648 AND 2147483647, false)
)
SELECT kind, file_name, pos, field, reason FROM failures
"""

# The same result for an engine with JSON functions, over table room_files.
PROJECT_ROOMS_SQL = """
WITH files AS (
    SELECT DISTINCT file_name, run_id, arrived_at, body FROM room_files
),
readable AS (
    SELECT file_name, CAST(body AS JSON[]) AS items
    FROM files
    WHERE CASE
        WHEN NOT json_valid(body) THEN false
        WHEN json_type(body) <> 'ARRAY' THEN false
        ELSE coalesce(list_bool_and(list_transform(CAST(body AS JSON[]), lambda e: json_type(e) = 'OBJECT')), true)
    END
),
elements AS (
    SELECT file_name, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS element
    FROM readable
),
typed AS (
    SELECT file_name, CAST(pos AS INTEGER) AS pos,
           CASE
               WHEN json_type(element, '$.id') IN ('BIGINT', 'UBIGINT', 'HUGEINT')
                   THEN TRY_CAST(json_extract(element, '$.id') AS HUGEINT)
               WHEN json_type(element, '$.id') = 'VARCHAR'
                    AND regexp_full_match(json_extract_string(element, '$.id'), '-?[0-9]+')
                   THEN TRY_CAST(json_extract_string(element, '$.id') AS HUGEINT)
           END AS id,
           json_extract_string(element, '$.name') AS RoomName
    FROM elements
)
SELECT file_name, pos,
       CASE WHEN id BETWEEN -2147483648 AND 2147483647 THEN CAST(id AS BIGINT) END AS RoomID,
       RoomName
FROM typed
"""
