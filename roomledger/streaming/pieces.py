"""Where the tables of a feed lie, and how its many small batches are merged.

A feed writes each micro-batch as a partition of its own. Merging copies them, with earlier
small pieces, into one piece, and then names it in the layout: a table of one row for each
state, of which the last counts. The row appears with a single file, so readers see the
tables either as they were or merged, with the same rows. A merge that breaks off before has
changed nothing. Merged folders are left in place, as readers may still be in them; whatever
the last row of the layout does not name can be deleted once they are gone.

A piece keeps the batch number of every row. If a batch that was merged is loaded again after
a stop, its new rows become a piece, and the layout says that older pieces count without it.
"""

from __future__ import annotations

import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.session import in_small_tasks
from roomledger.sources.tables import read_if_present

BATCH = "batch"
ROWS_PER_PIECE = 20_000_000

# The tables of a feed. Their schemas are never inferred: a batch may have stored no row at all.
TABLES = {
    "rooms": "RoomID long, RoomName string",
    "students": "Birthday timestamp, StudentID long, Name string, RoomID long, Sex string",
    "room_figures": "RoomID long, Students long, Dated long, YearSum long, FirstYear int, LastYear int, Sexes array<string>",
    "quarantine": "kind string, file_name string, run_id int, pos int, fields map<string,string>, outcome string",
    "load_log": "kind string, file_name string, pos int, run_id int, id long, outcome string",
    "file_log": "kind string, file_name string, run_id int, arrived_at timestamp, digest string, loaded_at timestamp",
}
LAYOUT = "version long, open string, merged_to long, pieces array<struct<folder:string,rows:long,without:array<long>>>"


class Piece(NamedTuple):
    """A folder with one part of every table; batches in `without` have moved elsewhere."""

    folder: str
    rows: int
    without: list[int]


class Layout(NamedTuple):
    """`open` is the folder that takes new batches, `merged_to` the last batch in a piece."""

    version: int
    open: str
    merged_to: int
    pieces: list[Piece]


def layout(spark: SparkSession, warehouse: str) -> Layout:
    """The current layout. Before the first merge all batches lie in the warehouse itself."""
    states = read_if_present(spark, f"{warehouse}/layout", LAYOUT)
    last = states.orderBy(F.desc("version")).first() if states is not None else None
    if last is None:
        return Layout(0, ".", -2, [])
    return Layout(last.version, last.open, last.merged_to, [Piece(*piece) for piece in last.pieces])


def _publish(spark: SparkSession, warehouse: str, state: Layout) -> None:
    spark.createDataFrame([state], LAYOUT).coalesce(1).write.mode("append").parquet(f"{warehouse}/layout")


def new_folder(label: str) -> str:
    return f"{label}-{uuid.uuid4().hex[:12]}"


def _part(spark: SparkSession, warehouse: str, folder: str, name: str, without: list[int]) -> DataFrame | None:
    rows = read_if_present(spark, f"{warehouse}/{folder}/{name}", f"{TABLES[name]}, {BATCH} long")
    return rows.where(~F.col(BATCH).isin(without)) if rows is not None and without else rows


def _union(spark: SparkSession, name: str, parts: list[DataFrame | None]) -> DataFrame:
    found = [part for part in parts if part is not None]
    if not found:
        return spark.createDataFrame([], f"{TABLES[name]}, {BATCH} long")
    return reduce(DataFrame.unionByName, found)


def feed_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Table `name` of the feed with the batch number of each row."""
    state = layout(spark, warehouse)
    parts = [_part(spark, warehouse, piece.folder, name, piece.without) for piece in state.pieces]
    return _union(spark, name, [*parts, _part(spark, warehouse, state.open, name, [])])


def rows_in(spark: SparkSession, warehouse: str, folder: str) -> int:
    """Rows of all tables in a folder, as the files' own figures give them."""
    parts = [_part(spark, warehouse, folder, name, []) for name in TABLES]
    return sum(part.count() for part in parts if part is not None)


def replace_merged_batch(spark: SparkSession, warehouse: str, batch_id: int, folder: str) -> None:
    """Let `folder` hold the rows of a batch that was merged before."""
    state = layout(spark, warehouse)
    older = [piece._replace(without=[*piece.without, batch_id]) for piece in state.pieces]
    again = Piece(folder, rows_in(spark, warehouse, folder), [])
    _publish(spark, warehouse, state._replace(version=state.version + 1, pieces=[*older, again]))


@in_small_tasks
def merge_batches(spark: SparkSession, warehouse: str, rows_per_piece: int = ROWS_PER_PIECE) -> bool:
    """Merge all batches since the last merge, and pieces that are still small, into one piece.

    Pieces of `rows_per_piece` rows or more stay as they are, so a merge copies little of a
    large feed, and the number of pieces follows the rows and not the batches. Returns whether
    there was anything to merge. Call it between batches, from the process that loads them.
    """
    state = layout(spark, warehouse)
    opened = {name: _part(spark, warehouse, state.open, name, []) for name in TABLES}
    small = [piece for piece in state.pieces if piece.rows < rows_per_piece]
    if all(part is None for part in opened.values()) and len(small) < 2:
        return False
    folder, merged_to = new_folder("merged"), state.merged_to
    for name, part in opened.items():
        parts = [_part(spark, warehouse, piece.folder, name, piece.without) for piece in small]
        # Rebalancing writes as few files as their size allows.
        _union(spark, name, [*parts, part]).hint("rebalance").write.parquet(f"{warehouse}/{folder}/{name}")
        if part is not None:
            merged_to = max(merged_to, part.agg(F.max(BATCH)).first()[0] or merged_to)
    kept = [piece for piece in state.pieces if piece not in small]
    pieces = [*kept, Piece(folder, rows_in(spark, warehouse, folder), [])]
    _publish(spark, warehouse, Layout(state.version + 1, new_folder("batches"), merged_to, pieces))
    return True
