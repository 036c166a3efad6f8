"""Spark session settings for the jobs, and the shared folder jobs write their tables to."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import SparkSession

# Settings the jobs are designed around: ages are read in UTC, AQE re-plans joins and
# splits skewed partitions at run time, and shuffle output is coalesced after the fact.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

# What one task of a load takes, in bytes of compressed files. Sorted, such rows need up to
# twenty times the room, so a load of more data has more tasks, not larger ones.
TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 32 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
    "parquet.block.size": 16 << 20,
}
# A shuffle can be read by so many tasks at most, and small parts are put together. With the
# session's own number, often meant for the cores at hand, tasks would grow with the data.
SHUFFLE_PARTS = ("spark.sql.adaptive.coalescePartitions.initialPartitionNum", 1000)
# A task reads so many rows of a table at once. Each may hold the text of a whole file, and
# Spark's 4,096 would then take gigabytes, or fail for more than two.
ROWS_AT_ONCE = ("spark.sql.parquet.columnarReaderBatchSize", 32)


def build_session(app_name: str = "roomledger", master: str | None = None, **conf: str) -> SparkSession:
    """Return a session with the recommended settings; keyword arguments override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Jobs that must write intermediate or output tables without a path from the caller put
    them here, never in a machine-local temporary folder.
    """
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) only carry the setting.
        folder = None
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach."
        )
    return folder.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession, default: int = 200) -> int:
    """The session's shuffle partition count, or `default` when it is not a number."""
    value = spark.conf.get("spark.sql.shuffle.partitions", str(default))
    return int(value) if str(value).isdigit() else default


def _bytes(value: str) -> int:
    """A size setting such as 16m, 64KB or 1024 in bytes."""
    number, unit = re.fullmatch(r"\s*(\d+)\s*([kmgtp]?)i?b?\s*", value.lower()).groups()
    return int(number) << 10 * " kmgtp".index(unit or " ")


def in_small_tasks(job: Callable) -> Callable:
    """Let what `job`, a function of a session, runs have tasks of TASK_BYTES at most, as long
    as SHUFFLE_PARTS of them suffice, which read ROWS_AT_ONCE. Settings of the session that make
    smaller tasks hold, and all are as before afterwards."""

    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        (parts, least), (rows, many) = SHUFFLE_PARTS, ROWS_AT_ONCE
        before = {name: spark.conf.get(name, None) for name in [*TASK_BYTES, parts, rows]}
        for name, most in TASK_BYTES.items():
            if before[name] is None or _bytes(before[name]) > most:
                spark.conf.set(name, str(most))
        spark.conf.set(parts, str(max(least, int(before[parts] or 0), shuffle_partitions(spark))))
        spark.conf.set(rows, str(min(many, int(before[rows] or many))))
        try:
            return job(spark, *args, **kwargs)
        finally:
            for name, value in before.items():
                spark.conf.unset(name) if value is None else spark.conf.set(name, value)

    return run
