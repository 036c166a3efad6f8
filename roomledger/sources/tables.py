"""Stored tables: readers, storage creation and appends.

Tables are Parquet folders. Readers pass the fixed schema and select only what the
caller needs, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger import schemas


def read_rooms(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.ROOMS).parquet(path)


def read_students(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.STUDENTS).parquet(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """A delivered-files table (room_files or student_files)."""
    return spark.read.schema(schemas.DELIVERED_FILES).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Path of table `name` in a folder holding one `<name>.parquet` per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema) -> DataFrame:
    """Columns of `schema`, in its order and types (positional writers depend on order)."""
    return df.select(*[F.col(field.name).cast(field.dataType).alias(field.name) for field in schema.fields])


def missing_path(error: Exception) -> bool:
    """True when Spark refused to read because the path does not exist."""
    return isinstance(error, AnalysisException) and error.getCondition() == "PATH_NOT_FOUND"


def read_if_present(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at `path`, or None when nothing was ever written there."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if missing_path(error):
            return None
        raise


def ensure_table(spark: SparkSession, path: str, schema) -> None:
    """Create an empty Parquet table at `path` unless one is there already."""
    if read_if_present(spark, path, schema) is None:
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def ensure_storage(spark: SparkSession, warehouse: str, database: str | None = None) -> dict[str, str]:
    """Create the rooms and students tables (and the namespace, if named) when absent.

    Returns the table paths. With `database`, both are also registered in the session
    catalog as external tables over those paths, so SQL users can query them by name.
    """
    paths = {"rooms": f"{warehouse}/rooms", "students": f"{warehouse}/students"}
    ensure_table(spark, paths["rooms"], schemas.ROOMS)
    ensure_table(spark, paths["students"], schemas.STUDENTS)
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        for name, schema in (("rooms", schemas.ROOMS), ("students", schemas.STUDENTS)):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) "
                f"USING parquet LOCATION '{paths[name]}'"
            )
    return paths


def append_rows(df: DataFrame, path: str, schema) -> None:
    """Append rows to a Parquet table, columns conformed to its schema first."""
    conform(df, schema).write.mode("append").parquet(path)


def stage(spark: SparkSession, df: DataFrame, folder: str, **options: str | int) -> DataFrame:
    """Write `df` once as Parquet at `folder`, with the writer's `options`, and return it read back.

    Used where one expensive input (such as parsed JSON) feeds several branches of a
    plan: it is computed once, lineage is cut, and a lost executor costs a re-read of
    the written files instead of a recomputation from the raw input.
    """
    df.write.mode("overwrite").options(**options).parquet(folder)
    return spark.read.parquet(folder)
