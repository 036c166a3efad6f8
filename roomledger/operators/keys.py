"""Key-level views of delivered elements: first arrival, keys not yet stored, repeats.

All of them are aggregates keyed by (kind, id). Spark combines them partially on the
map side, so a key that repeats across a large share of the input still shuffles one
row per task; no group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger import schemas
from roomledger.operators.validate import element_id


def _keyed_students(elements: DataFrame) -> DataFrame:
    return elements.where(F.col("kind") == schemas.STUDENT).select(
        element_id().alias("StudentID"), "run_id", "file_name", "pos"
    ).where(F.col("StudentID").isNotNull())


def first_per_key(elements: DataFrame) -> DataFrame:
    """Per delivered student key, its first element in load order (run_id, file_name, pos)
    and `deliveries`, the number of its elements. Stored tables are not consulted."""
    return (
        _keyed_students(elements)
        .groupBy("StudentID")
        .agg(
            F.min(F.struct("run_id", "file_name", "pos")).alias("first"),
            F.count(F.lit(1)).alias("deliveries"),
        )
        .select("StudentID", "first.run_id", "first.file_name", "first.pos", "deliveries")
    )


def new_keys_only(elements: DataFrame, students: DataFrame) -> DataFrame:
    """Delivered student keys the stored table does not hold, located at their first element.

    Keys are reduced to one row each before the anti join, so the join is one-to-one.
    """
    stored = students.select(F.col("StudentID").cast("bigint").alias("StudentID"))
    return (
        first_per_key(elements)
        .join(stored, "StudentID", "left_anti")
        .select("StudentID", "run_id", "file_name", "pos")
    )


def duplicate_keys(contents: DataFrame) -> DataFrame:
    """Keys delivered at least twice, per kind: element count, distinct contents, distinct runs.

    `contents` comes from `element_contents`. Contents are compared by their SHA-256
    digest, which keeps the distinct aggregation's shuffle small for long elements.
    """
    keyed = contents.select(
        "kind", element_id().alias("id"), "run_id", F.sha2(F.col("content"), 256).alias("digest")
    ).where(F.col("id").isNotNull())
    return (
        keyed.groupBy("kind", "id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("digest").alias("versions"),
            F.count_distinct("run_id").alias("runs"),
        )
        .where(F.col("deliveries") >= 2)
        .select("kind", "id", "deliveries", "versions", "runs")
    )


# The same results for an engine with JSON functions, over tables student_files and
# students: readable files once, elements by position, ids that are 32-bit integers.
FIRST_PER_KEY_SQL = """
WITH files AS (
    SELECT DISTINCT file_name, run_id, arrived_at, body FROM student_files
),
readable AS (
    SELECT file_name, run_id, CAST(body AS JSON[]) AS items
    FROM files
    WHERE CASE
        WHEN NOT json_valid(body) THEN false
        WHEN json_type(body) <> 'ARRAY' THEN false
        ELSE coalesce(list_bool_and(list_transform(CAST(body AS JSON[]), lambda e: json_type(e) = 'OBJECT')), true)
    END
),
elements AS (
    SELECT file_name, run_id, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS element
    FROM readable
),
keyed AS (
    SELECT file_name, run_id, pos,
           CASE
               WHEN json_type(element, '$.id') IN ('BIGINT', 'UBIGINT', 'HUGEINT')
                   THEN TRY_CAST(json_extract(element, '$.id') AS HUGEINT)
               WHEN json_type(element, '$.id') = 'VARCHAR'
                    AND regexp_full_match(json_extract_string(element, '$.id'), '-?[0-9]+')
                   THEN TRY_CAST(json_extract_string(element, '$.id') AS HUGEINT)
           END AS id
    FROM elements
)
SELECT CAST(id AS BIGINT) AS StudentID,
       min({'run_id': run_id, 'file_name': file_name, 'pos': pos}).run_id AS run_id,
       min({'run_id': run_id, 'file_name': file_name, 'pos': pos}).file_name AS file_name,
       CAST(min({'run_id': run_id, 'file_name': file_name, 'pos': pos}).pos AS INTEGER) AS pos,
       count(*) AS deliveries
FROM keyed
WHERE id BETWEEN -2147483648 AND 2147483647
GROUP BY id
"""

NEW_KEYS_ONLY_SQL = """
WITH files AS (
    SELECT DISTINCT file_name, run_id, arrived_at, body FROM student_files
),
readable AS (
    SELECT file_name, run_id, CAST(body AS JSON[]) AS items
    FROM files
    WHERE CASE
        WHEN NOT json_valid(body) THEN false
        WHEN json_type(body) <> 'ARRAY' THEN false
        ELSE coalesce(list_bool_and(list_transform(CAST(body AS JSON[]), lambda e: json_type(e) = 'OBJECT')), true)
    END
),
elements AS (
    SELECT file_name, run_id, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS element
    FROM readable
),
keyed AS (
    SELECT file_name, run_id, pos,
           CASE
               WHEN json_type(element, '$.id') IN ('BIGINT', 'UBIGINT', 'HUGEINT')
                   THEN TRY_CAST(json_extract(element, '$.id') AS HUGEINT)
               WHEN json_type(element, '$.id') = 'VARCHAR'
                    AND regexp_full_match(json_extract_string(element, '$.id'), '-?[0-9]+')
                   THEN TRY_CAST(json_extract_string(element, '$.id') AS HUGEINT)
           END AS id
    FROM elements
)
SELECT f.StudentID, f.run_id, f.file_name, f.pos
FROM (
    SELECT CAST(id AS BIGINT) AS StudentID,
           min({'run_id': run_id, 'file_name': file_name, 'pos': pos}).run_id AS run_id,
           min({'run_id': run_id, 'file_name': file_name, 'pos': pos}).file_name AS file_name,
           CAST(min({'run_id': run_id, 'file_name': file_name, 'pos': pos}).pos AS INTEGER) AS pos,
           count(*) AS deliveries
    FROM keyed
    WHERE id BETWEEN -2147483648 AND 2147483647
    GROUP BY id
) f
WHERE NOT EXISTS (SELECT 1 FROM students s WHERE s.StudentID = f.StudentID)
"""
