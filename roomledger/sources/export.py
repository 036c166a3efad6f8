"""Writing report results as JSON array documents or XML documents.

A target is a folder of part files written by the executors, each a whole document:
one JSON array of objects, or one `Records` root holding a `Data` element per row. No
result passes through the driver, so a report of any size can be exported.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

XML_ROOT = "Records"
XML_ROW = "Data"
XML_NULL = "None"
FORMATS = ("json", "xml")


def _write_documents(rows: DataFrame, target: str, opening: str, separator: str, closing: str) -> None:
    """Write the texts of column `value` as one framed document for each partition.

    Texts are streamed in Arrow batches, so no partition is held in memory. Partitions
    without rows give no document, but for the first, which then gives an empty one.
    """

    # Defined here so it is shipped with the task by value: executors need only pandas.
    def frame(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas
        from pyspark import TaskContext

        opened = False
        for batch in batches:
            if batch.empty:
                continue
            lines = batch["value"].reset_index(drop=True)
            prefix = pandas.Series([separator] * len(lines))
            if not opened:
                prefix.iloc[0] = opening
                opened = True
            yield pandas.DataFrame({"value": prefix + lines})
        if opened:
            yield pandas.DataFrame({"value": [closing]})
        elif TaskContext.get().partitionId() == 0:
            yield pandas.DataFrame({"value": [opening + closing]})

    rows.mapInPandas(frame, "value string").write.mode("overwrite").option("maxRecordsPerFile", 0).text(target)
    # A result with no partitions at all leaves no part file; write the empty document then.
    spark = rows.sparkSession
    if spark.read.text(target).limit(1).count() == 0:
        spark.createDataFrame([(opening + closing,)], "value string").coalesce(1).write.mode("overwrite").text(target)


def export_json(df: DataFrame, target: str) -> None:
    """Replace `target` with JSON array documents, one object per row, nulls written as null."""
    rows = df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value"))
    _write_documents(rows, target, "[", ",", "]")


def export_xml(df: DataFrame, target: str) -> None:
    """Replace `target` with UTF-8 XML documents: root Records, one Data per row, one child
    per column, `None` as the text of a null value; an empty result still has a root."""
    options = {"rowTag": XML_ROW, "nullValue": XML_NULL}
    rows = df.select(F.to_xml(F.struct(*df.columns), options).alias("value"))
    _write_documents(rows, target, f"<{XML_ROOT}>", "", f"</{XML_ROOT}>")


def checked_format(format_name: str) -> str:
    """The format's name in lower case; anything but json or xml is refused."""
    chosen = str(format_name).lower()
    if chosen not in FORMATS:
        raise ValueError(f"unsupported export format {format_name!r}; use json or xml")
    return chosen


def export_result(df: DataFrame, target: str, format_name: str) -> None:
    """Export by format name, compared ignoring case. Anything but json or xml, and an xml
    target whose name does not end in `.xml`, is refused before anything is written."""
    chosen = checked_format(format_name)
    if chosen == "xml" and not target.rstrip("/").endswith(".xml"):
        raise ValueError(f"an xml target must end in .xml, got {target!r}")
    (export_json if chosen == "json" else export_xml)(df, target)


def read_json_export(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The objects of every JSON array document under `target`, as rows."""
    return spark.read.schema(schema).option("multiLine", True).json(target)


def read_xml_export(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The Data elements of every XML document under `target`, `None` read as null."""
    return (
        spark.read.format("xml")
        .option("rowTag", XML_ROW)
        .option("nullValue", XML_NULL)
        .schema(schema)
        .load(target)
    )


def read_export(spark: SparkSession, target: str, format_name: str, schema: T.StructType) -> DataFrame:
    if str(format_name).lower() == "xml":
        return read_xml_export(spark, target, schema)
    return read_json_export(spark, target, schema)
