"""One JSON array of objects in one file of any size, or in ordered parts, read by many tasks.

An array has no line to split at, and whether a brace ends an element depends on everything
before it: on open strings and open brackets. So the file is read as pieces that end with a
brace, each task taking the pieces of its byte ranges, in two passes. The first finds what
each range does to the state, whether it begins inside a string or not. With these few figures
a range's true state follows from those before it, and the second pass cuts out the elements.
An element that lies across ranges is put together from its parts; no other text is shuffled.

A folder counts as one file: the text of its files, one behind the other in order of their
names, as Spark writes them. A file may end anywhere but behind the backslash of an escape,
within an element or a string too.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.session import fresh_dir
from roomledger.sources.delivered import STRICT_JSON
from roomledger.sources.tables import stage

ESCAPED = re.compile(r"\\.", re.DOTALL)


def _walk(text: str, inside: int) -> tuple[int, int]:
    """Follow one piece and the brace behind it: whether it ends inside a string, and by how
    much the depth of brackets changes, if it begins inside a string or not."""
    parts = (ESCAPED.sub("", text) if "\\" in text else text).split('"')
    plain = "".join(parts[inside::2])
    inside = (inside + len(parts) - 1) % 2
    return inside, plain.count("{") + plain.count("[") - plain.count("]") - (not inside)


def _table(rows: Iterable[tuple], **kinds: pa.DataType) -> pa.RecordBatch:
    rows = list(rows)
    return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds.values())], list(kinds))


EFFECTS = "start long, stop long, flips long, outside long, inside long, bytes long, pieces long"


def _range_effects(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each range does: whether it flips between inside and outside of strings, and the
    change of depth if it begins outside or inside of one; with its bytes and pieces."""
    found: dict[tuple[int, int], list[int]] = {}
    for batch in batches:
        for start, stop, text in zip(*[batch.column(name).to_pylist() for name in ("start", "stop", "value")]):
            state = found.setdefault((start, stop), [0, 0, 0, 0, 0])
            flipped, state[2] = state[0], state[2] + _walk(text, 1 - state[0])[1]
            state[0], change = _walk(text, flipped)
            state[1], state[3], state[4] = state[1] + change, state[3] + len(text.encode()), state[4] + 1
    yield _table(((*place, *state) for place, state in found.items()), **dict.fromkeys(["start", "stop", "flips", "outside", "inside", "bytes", "pieces"], pa.int64()))


TEXTS = "start long, place long, text string, whole boolean, ended boolean"


def _element_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of elements, or what a range holds of them. `place` counts the elements that ended
    before in the range, `whole` ones are known to begin in it, `ended` ones end in it. `cut` is
    the number of the piece that has no brace behind it, as its file ends there, or else 0."""
    kinds = {"start": pa.int64(), "place": pa.int64(), "text": pa.string(), "whole": pa.bool_(), "ended": pa.bool_()}
    at, place, parts, whole, number = None, 0, [], True, 0
    for batch in batches:
        out = []
        for start, in_string, deep, cut, text in zip(*[batch.column(name).to_pylist() for name in ("start", "in_string", "depth", "cut", "value")]):
            if start != at:
                if parts:
                    out.append((at, place, "".join(parts), False, False))
                at, inside, depth, place, parts, whole, number = start, in_string, deep, 0, [], start == 0, 0
            number += 1
            if number == cut:
                parts.append(text)
                continue
            inside, change = _walk(text, inside)
            depth += change
            parts.append(text + "}")
            if depth == 1 and not inside:
                out.append((at, place, "".join(parts), whole, True))
                place, parts, whole = place + 1, [], True
        yield _table(out, **kinds)
    if parts:
        yield _table([(at, place, "".join(parts), False, False)], **kinds)


def _files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each file at `path`: where its text starts and stops among all of them."""
    metadata = F.col("_metadata")
    files = spark.read.format("binaryFile").load(path).select(metadata["file_path"].alias("file"), metadata["file_size"].alias("size"))
    return files.select("file", F.sum("size").over(Window.orderBy("file")).alias("stop"), "size").select("file", (F.col("stop") - F.col("size")).alias("offset"), "stop")


def read_json_array(spark: SparkSession, path: str) -> DataFrame:
    """The elements of the array in the file, or folder of parts, at `path`: pos from 0, and
    fields, the map of each key to its value as text. Raises ValueError if it holds anything
    but one JSON array of objects; then nothing is returned."""
    refusal, folder = ValueError(f"{path} is not one JSON array of objects"), fresh_dir(spark, "json-array")
    metadata = F.col("_metadata")
    files = stage(spark, _files(spark, path), f"{folder}/files")
    pieces = spark.read.option("lineSep", "}").text(path).select(metadata["file_path"].alias("file"), metadata["file_block_start"].alias("block"), "value")
    # A broadcast join leaves the pieces in their order.
    pieces = pieces.join(F.broadcast(files), "file").select((F.col("offset") + F.col("block")).alias("start"), "stop", "value")
    effects = stage(spark, pieces.mapInArrow(_range_effects, EFFECTS), f"{folder}/effects")

    # A file that does not end with a brace has one less than pieces, so with a brace behind
    # each piece it would be a byte longer. The last file must be such a one.
    ends = effects.groupBy("stop").agg(F.max("start").alias("start"), F.sum(F.col("bytes") + F.col("pieces")).alias("bytes"))
    ends = files.where("stop > offset").join(ends, "stop", "left").select("stop", "start", (F.col("bytes") - F.col("stop") + F.col("offset")).alias("over"))
    size = files.agg(F.max("stop")).first()[0]
    right = F.when(F.col("stop") == size, F.col("over") == 1).otherwise(F.col("over").isin(0, 1))
    if not size or ends.where(~F.coalesce(right, F.lit(False))).count():
        raise refusal

    # One row for each byte range, so these windows stay small.
    before = Window.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    until_now = lambda value: F.coalesce(F.sum(value).over(before), F.lit(0))
    cut = ends.where((F.col("stop") < size) & (F.col("over") == 1)).select("start", F.lit(True).alias("open"))
    states = effects.join(cut, "start", "left").withColumn("cut", F.when(F.col("open"), F.col("pieces")).otherwise(0))
    states = states.withColumn("in_string", until_now(F.col("flips")) % 2)
    # The brace that is missing was taken for a closing one, unless it would be in a string.
    missing = F.when((F.col("cut") > 0) & ((F.col("in_string") + F.col("flips")) % 2 == 0), 1).otherwise(0)
    states = states.withColumn("change", F.when(F.col("in_string") == 0, F.col("outside")).otherwise(F.col("inside")) + missing)
    states = states.select("start", "in_string", until_now(F.col("change")).alias("depth"), "cut")
    known = pieces.select("start", "value").join(F.broadcast(states), "start").select("start", "in_string", "depth", "cut", "value")
    texts = stage(spark, known.mapInArrow(_element_texts, TEXTS), f"{folder}/texts")

    ends = texts.groupBy("start").agg(F.count_if("ended").alias("ends")).select("start", "ends", until_now(F.col("ends")).alias("offset"))
    placed = texts.join(F.broadcast(ends), "start").select("start", "text", "whole", (F.col("offset") + F.col("place")).alias("pos"))
    in_order = F.array_sort(F.collect_list(F.struct("start", "text")))
    joined = placed.where("NOT whole").groupBy("pos").agg(F.array_join(F.transform(in_order, lambda part: part["text"]), "").alias("text"))
    count = texts.where("ended").count()

    every, space = placed.where("whole").select("pos", "text").unionByName(joined), F.lit(" \t\r\n")
    lead = F.btrim(F.substring_index("text", "{", 1), space)
    body = F.substr("text", F.char_length(F.substring_index("text", "{", 1)) + 1)
    fields = F.from_json(body, "map<string,string>", STRICT_JSON)
    separated = lead == F.when(F.col("pos") == 0, F.lit("[")).otherwise(F.lit(","))
    elements = stage(spark, every.where(F.col("pos") < count).select("pos", F.when(separated, fields).alias("fields")), f"{folder}/elements")
    # Behind the last element; the brace at its end is not in the file.
    rest = [row.text[:-1] for row in every.where(F.col("pos") >= count).select(F.substr("text", F.lit(1), F.lit(1000)).alias("text")).take(2)]
    closing = "]" if count else "[]"
    if len(rest) != 1 or "".join(rest[0].split()) != closing or elements.where("fields IS NULL").limit(1).count():
        raise refusal
    return elements
