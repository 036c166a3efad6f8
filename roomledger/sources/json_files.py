"""Real JSON files as delivered files.

A folder holds files as they were sent, in subfolders that name their run and arrival:
`run_id=3/arrived_at=2024-03-04 10%3A15%3A00/rooms.json` (a colon is written %3A). Files
are JSON arrays. A folder of JSON Lines files, one object in each line, is read with
`lines`; apart from that the form of a file changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary, run_id int, arrived_at timestamp"


def lines_as_array(text: Column) -> Column:
    """JSON Lines as the text of one array; blank lines do not count."""
    filled = F.filter(F.split(text, r"\r?\n"), lambda line: ~line.rlike(r"\A\s*\z"))
    return F.concat(F.lit("["), F.array_join(filled, ","), F.lit("]"))


def _plain(path: Column) -> Column:
    return F.regexp_replace(path, r"\A[a-z0-9]+:/+", "/")


def _unescaped(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _empty_files(found: DataFrame) -> DataFrame:
    """Files without a byte, which Spark lists but never reads, with an empty text."""
    spark = found.sparkSession
    listed = spark.createDataFrame([(path,) for path in found.inputFiles()], "path string").select(_plain(_unescaped(F.col("path"))).alias("path"))
    part = lambda name: _unescaped(F.regexp_extract("path", f"/{name}=([^/]*)/", 1))
    return listed.join(found.select(_plain(F.col("path")).alias("path")), "path", "left_anti").select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        part("run_id").try_cast("int").alias("run_id"),
        part("arrived_at").try_cast("timestamp").alias("arrived_at"),
        F.lit("").alias("body"),
    )


def read_json_folder(spark: SparkSession, folder: str, lines: bool = False, stream: bool = False) -> DataFrame:
    """Files under `folder` as rows of file_name, run_id, arrived_at and body.

    With `stream`, files are taken as they land; empty ones, which hold nothing to load, are
    then passed over.
    """
    reader = (spark.readStream if stream else spark.read).format("binaryFile").schema(FILE_SCHEMA)
    found = reader.load(folder)
    text = F.col("content").cast("string")
    files = found.select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        "run_id",
        "arrived_at",
        (lines_as_array(text) if lines else text).alias("body"),
    )
    return files if stream else files.unionByName(_empty_files(found))
