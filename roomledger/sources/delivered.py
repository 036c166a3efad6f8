"""Delivered room and student files: one table row per file, its whole JSON text in `body`.

A body is one JSON array of flat objects. An array cannot be split, so one file is parsed
by one task and parallelism comes from the number of files. Parsing is Spark's own
`from_json` into `array<map<string,string>>`: a missing key stays absent from the map
while an explicit JSON null becomes a null value, strings are unescaped and numbers keep
their digits, which is what the checks need to tell the cases apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomledger import schemas
from roomledger.session import fresh_dir
from roomledger.sources.tables import stage

ELEMENTS_TYPE = "array<map<string,string>>"
# Each element again, as variant values: keeps JSON types apart (12 is not "12") and
# renders an object with sorted keys, so equal contents give equal text.
VARIANT_ELEMENTS_TYPE = "array<variant>"
# Single quotes and NaN are not JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

FILE = ["file_name", "run_id", "arrived_at"]
# Row groups end by size after any row; by default they hold a hundred texts at least.
LARGE_ROWS = {"parquet.page.size.row.check.min": 1}


def in_pieces(files: DataFrame, folder: str) -> DataFrame:
    """File rows written to `folder` in small pieces and read back.

    One task may have to read all texts, as from a large row group. So it only copies them,
    and many tasks compare and parse the pieces.
    """
    return stage(files.sparkSession, files, folder, **LARGE_ROWS)


def distinct_files(files: DataFrame) -> DataFrame:
    """Identical file rows (a file delivered twice) count once.

    `version` numbers files that differ in nothing but their text, in the order of their
    texts; it is 0 for all others. Which files come up again is found by name, run and
    arrival alone and written as a short list, so that Spark knows its size: only the texts
    on that list are shuffled and compared, the others stay in the task that read them.
    """
    spark = files.sparkSession
    files = files.select(*FILE, "body")
    listed = files.groupBy(*FILE).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1).select(*FILE)
    listed = stage(spark, listed, fresh_dir(spark, "repeated-files"))
    by_text = Window.partitionBy(*FILE).orderBy("body")
    again = files.join(listed, FILE, "left_semi").distinct().withColumn("version", F.row_number().over(by_text) - 1)
    return files.join(listed, FILE, "left_anti").withColumn("version", F.lit(0)).unionByName(again)


def parse_array(body: Column, array_type: str) -> Column:
    """The one JSON array a text holds, or null.

    Spark's parser stops at the end of the first array and passes over what follows. So the
    text is read as the first of two elements, and the second, which names the text's own
    digest, must come out behind it: a bracket too many ends the outer array before that, and
    further text stands in between. The text is still parsed once.
    """
    digest = F.md5(body.cast("binary"))
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit(',[{"end":"'), digest, F.lit('"}]]')), f"array<{array_type}>", STRICT_JSON)
    last = lambda outer: F.get(F.get(outer, 1), 0)
    if array_type == ELEMENTS_TYPE:
        end = lambda outer: last(outer)["end"]
    else:
        end = lambda outer: F.try_variant_get(last(outer), "$.end", "string")
    complete = F.filter(F.array(parsed), lambda outer: (F.size(outer) == 2) & end(outer).eqNullSafe(digest))
    return F.get(complete, 0).getItem(0)


def parse_files(files: DataFrame, kind: str) -> DataFrame:
    """Deduplicate file rows and parse each body once.

    Returns kind, file_name, run_id, arrived_at, version, bytes, readable and `elements`, the
    array of key/value maps, null for an unreadable body. A body is readable when it is a
    JSON array whose elements are all objects; an empty array is readable.
    """
    return (
        distinct_files(files)
        .select(
            F.lit(kind).alias("kind"),
            *FILE,
            "version",
            F.octet_length("body").cast("bigint").alias("bytes"),
            parse_array(F.col("body"), ELEMENTS_TYPE).alias("parsed"),
        )
        .withColumn(
            "readable",
            F.col("parsed").isNotNull() & ~F.exists("parsed", lambda element: element.isNull()),
        )
        .select("kind", *FILE, "version", "bytes", "readable", F.when(F.col("readable"), F.col("parsed")).alias("elements"))
    )


# Predicates on parsed bodies are written against the generated position. A predicate on
# the parse itself (or the one Spark infers for an inner explode) would be pushed below the
# deduplication into the scan, copying the whole JSON parse into the filter; one that
# names `pos` has to stay above the generator, where each body has been parsed once.


def explode_all(parsed: DataFrame) -> DataFrame:
    """Every element of every file, plus a row with null pos for each file without any
    (an unreadable file, or an empty array)."""
    return parsed.select(
        "kind",
        "file_name",
        "run_id",
        "arrived_at",
        "version",
        "bytes",
        "readable",
        F.posexplode_outer("elements").alias("pos", "fields"),
    )


def explode_elements(parsed: DataFrame) -> DataFrame:
    """One row per element of each readable file: kind, file_name, run_id, arrived_at, pos, fields."""
    return (
        explode_all(parsed)
        .where(F.col("pos").isNotNull())
        .select("kind", *FILE, "version", "pos", "fields")
    )


def scan_files(files: DataFrame, kind: str) -> DataFrame:
    """Delivered elements of one kind, in file order (`pos` is the 0-based array position)."""
    return explode_elements(parse_files(files, kind))


def scan_delivered(room_files: DataFrame, student_files: DataFrame) -> DataFrame:
    """Elements of both kinds in one frame, told apart by `kind` ('room' or 'student')."""
    return scan_files(room_files, schemas.ROOM).unionByName(scan_files(student_files, schemas.STUDENT))


def element_contents(files: DataFrame, kind: str) -> DataFrame:
    """Each element of a readable file with `content`, a canonical JSON text of it.

    Two elements have the same content when they hold the same keys with the same values:
    key order, whitespace and escapes do not matter, but JSON types do, so the number 12
    and the string "12" differ. Objects the variant parser refuses (duplicate keys) fall
    back to the sorted key/value text of the map.
    """
    parsed = (
        distinct_files(files)
        .select(
            F.lit(kind).alias("kind"),
            *FILE,
            parse_array(F.col("body"), ELEMENTS_TYPE).alias("parsed"),
            parse_array(F.col("body"), VARIANT_ELEMENTS_TYPE).alias("variants"),
        )
        .withColumn(
            "parsed",
            F.when(~F.exists("parsed", lambda element: element.isNull()), F.col("parsed")),
        )
    )
    # Pair each map with its variant inside the file's row, so an exploded element carries
    # only its own pair and never the whole file's array.
    pairs = F.transform(
        "parsed", lambda fields, index: F.struct(fields.alias("fields"), F.get(F.col("variants"), index).alias("variant"))
    )
    exploded = parsed.select(
        "kind",
        "file_name",
        "run_id",
        "arrived_at",
        F.posexplode_outer(pairs).alias("pos", "pair"),
    ).where(F.col("pos").isNotNull()).select("kind", "file_name", "run_id", "arrived_at", "pos", "pair.fields", "pair.variant")
    # A list of pairs, as a map would refuse a repeated key.
    sorted_map_text = F.to_json(F.array_sort(F.map_entries("fields")))
    return exploded.select(
        "kind",
        "file_name",
        "run_id",
        "arrived_at",
        "pos",
        "fields",
        F.coalesce(F.to_json(F.col("variant")), sorted_map_text).alias("content"),
    )


def unreadable_files(room_files: DataFrame, student_files: DataFrame) -> DataFrame:
    """Files whose body is empty, not valid JSON, or not an array of objects only."""
    both = parse_files(room_files, schemas.ROOM).unionByName(parse_files(student_files, schemas.STUDENT))
    unreadable = F.when(F.col("pos").isNull(), ~F.col("readable")).otherwise(F.lit(False))
    return explode_all(both).where(unreadable).select("kind", "file_name", "run_id", "bytes")


# The same result for an engine with JSON functions, over tables room_files and student_files.
UNREADABLE_FILES_SQL = """
WITH files AS (
    SELECT DISTINCT 'room' AS kind, file_name, run_id, arrived_at, body FROM room_files
    UNION ALL
    SELECT DISTINCT 'student' AS kind, file_name, run_id, arrived_at, body FROM student_files
)
SELECT kind, file_name, run_id, CAST(octet_length(encode(body)) AS BIGINT) AS bytes
FROM files
WHERE NOT CASE
    WHEN NOT json_valid(body) THEN false
    WHEN json_type(body) <> 'ARRAY' THEN false
    ELSE coalesce(list_bool_and(list_transform(CAST(body AS JSON[]), lambda e: json_type(e) = 'OBJECT')), true)
END
"""


def late_files(room_files: DataFrame, student_files: DataFrame) -> DataFrame:
    """Files that landed after some file (of either kind) of a later run had landed.

    Only file metadata is read, so the bodies never leave the scan. The per-run earliest
    arrival is one row per run; the running minimum over later runs is taken on that
    small table and joined back on run_id.
    """
    meta = (
        room_files.select(F.lit(schemas.ROOM).alias("kind"), "file_name", "run_id", "arrived_at")
        .unionByName(student_files.select(F.lit(schemas.STUDENT).alias("kind"), "file_name", "run_id", "arrived_at"))
        .distinct()
    )
    later_runs = Window.orderBy(F.col("run_id").desc()).rowsBetween(Window.unboundedPreceding, -1)
    thresholds = (
        meta.groupBy("run_id")
        .agg(F.min("arrived_at").alias("first_arrival"))
        .select("run_id", F.min("first_arrival").over(later_runs).alias("later_run_first_arrival"))
    )
    return (
        meta.join(thresholds, "run_id")
        .where(F.col("arrived_at") > F.col("later_run_first_arrival"))
        .select("kind", "file_name", "run_id", "arrived_at")
    )
