"""Students stored more than once under different ids, found despite a slip in the name.

Two students are the same person if they were born on the same UTC date and their names are
equal or one slip apart: a character inserted, deleted or replaced, or two neighbours swapped.
Names are compared in lower case, without outer spaces and with single spaces inside.

No two names are ever compared. Two names that are one slip apart have a text in common: one
of them, or what is left of each without one character. The names of a date are gathered in one
group, which hashes these texts and only looks closer at names that share one. So the names
cross the network, and not their many texts.

A date on which very many were born is dealt out by halves of names: a slip is in one half, so
the names still have the beginning or the end in common, and meet in that group.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.session import fresh_dir, in_small_tasks
from roomledger.sources.tables import stage

DATE_NAMES = 100_000  # A date with more names than this is dealt out.
CHUNK = 1 << 20  # characters that are hashed at once
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)


def comparable_name(name: Column) -> Column:
    """The form names are compared in; null for null and blank names."""
    plain = F.btrim(F.regexp_replace(F.lower(name), " +", " "), F.lit(" "))
    return F.when(plain != "", plain)


def name_parts(name: Column) -> Column:
    """Beginnings and ends of a name, one of which it shares with any name one slip apart.

    Of two such names the shorter has n characters, and all but two of these, at most, stand
    before or behind the slip. A name may be the shorter or the longer one."""
    size = F.char_length(name)
    lengths = F.array_distinct(F.transform(F.array(size, size - 1), lambda n: F.greatest(F.lit(0), F.floor((n - 1) / 2)).cast("int")))
    part = lambda end, length, text: F.concat(F.lit(end), length.cast("string"), F.lit(":"), text)
    first = F.transform(lengths, lambda n: part("first", n, F.substr(name, F.lit(1), n)))
    last = F.transform(lengths, lambda n: part("last", n, F.substr(name, size - n + 1, n)))
    return F.concat(first, last)


def _text_hashes(names: list[str], length: int) -> np.ndarray:
    """For names of one length, a row each: hashes of the name without each of its characters,
    and of the name itself."""
    letters = np.array(names, f"U{length}").view(np.uint32).reshape(len(names), length).astype(np.uint64) + np.uint64(1)
    powers = np.cumprod(np.r_[np.uint64(1), np.full(length - 1, _BASE, np.uint64)], dtype=np.uint64)
    sums = np.zeros((len(names), length + 1), np.uint64)
    np.cumsum(letters * powers, axis=1, out=sums[:, 1:])
    whole = sums[:, -1:]
    return np.hstack([sums[:, :-1] + (whole - sums[:, 1:]) * np.uint64(_BACK), whole])


def shared_texts(names: list[str]) -> list[tuple[int, int]]:
    """Name and place of every text whose hash another name has too; the place of a name's own
    text is its length."""
    by_length = defaultdict(list)
    for k, name in enumerate(names):
        by_length[len(name)].append(k)
    hashes, owners, places = [], [], []
    for length, members in by_length.items():
        step = max(1, CHUNK // length)
        for start in range(0, len(members), step):
            some = members[start : start + step]
            hashes.append(_text_hashes([names[k] for k in some], length).ravel())
            owners.append(np.repeat(np.array(some, np.int32), length + 1))
            places.append(np.tile(np.arange(length + 1, dtype=np.int32), len(some)))
    hashes, owners, places = map(np.concatenate, (hashes, owners, places))
    order = np.argsort(hashes)
    hashes, owners = hashes[order], owners[order]
    starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
    # A name with a doubled letter has a text twice, which is no match.
    several = np.minimum.reduceat(owners, starts) < np.maximum.reduceat(owners, starts)
    kept = np.repeat(several, np.diff(np.r_[starts, len(hashes)]))
    return list(zip(owners[kept].tolist(), places[order][kept].tolist()))


def slip_keys(name: str, place: int) -> list[tuple]:
    """What names one slip apart have in common, for slips at `place` or beside it."""
    if place == len(name):
        return [("deleted", name)]
    text = name[:place] + name[place + 1 :]
    swaps = [(p, name[:p] + "".join(sorted(name[p : p + 2])) + name[p + 2 :]) for p in (place - 1, place) if 0 <= p < len(name) - 1]
    return [("deleted", text), ("replaced", place, text), *[("swapped", *swap) for swap in swaps]]


def _links(group: pa.Table) -> pa.Table:
    """Links of each name to the smallest node among those it shares a key with."""
    nodes, names = group.column("node").to_pylist(), group.column("name").to_pylist()
    holders, whole = defaultdict(set), set()
    for k, place in shared_texts(names) if len(names) > 1 else []:
        for key in slip_keys(names[k], place):
            holders[key].add(nodes[k])
        if place == len(names[k]):
            whole.add(("deleted", names[k]))
    # Two longer names with a text in common are linked only if that text is a name as well.
    linked = [found for key, found in holders.items() if len(found) > 1 and (key[0] != "deleted" or key in whole)]
    links = {(node, least) for found in linked for least in [min(found)] for node in found}
    return pa.table({"node": pa.array([a for a, _ in links], pa.int64()), "key": pa.array([b for _, b in links], pa.int64())})


@in_small_tasks
def _people(spark, students: DataFrame, date_names: int) -> DataFrame:
    folder = fresh_dir(spark, "same-person")
    born = F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("Birthday").cast("timestamp_ntz")))
    named = students.select("StudentID", born.alias("born"), comparable_name(F.col("Name")).alias("name")).where("born IS NOT NULL AND name IS NOT NULL")
    nodes = named.groupBy("born", "name").agg(F.min("StudentID").alias("node"), F.max("StudentID").alias("last"))
    nodes = stage(spark, nodes, f"{folder}/nodes")

    crowded = stage(spark, nodes.groupBy("born").agg(F.count("*").alias("names")).where(F.col("names") > date_names).select("born"), f"{folder}/crowded")
    alone = nodes.join(crowded, "born", "left_anti").select("born", F.lit("").alias("part"), "node", "name")
    dealt = nodes.join(crowded, "born", "left_semi").select("born", F.explode(name_parts(F.col("name"))).alias("part"), "node", "name")
    links = [some.groupBy("born", "part").applyInArrow(_links, "node long, key long") for some in (alone, dealt)]
    members = stage(spark, links[0].union(links[1].distinct()), f"{folder}/members")

    labels, step = members.select("node", F.col("node").alias("person")).distinct(), 0
    while True:
        least = members.join(labels, "node").groupBy("key").agg(F.min("person").alias("person"))
        found = members.join(least, "key").groupBy("node").agg(F.min("person").alias("person"))
        changed = found.join(labels.withColumnRenamed("person", "before"), "node")
        found, step = stage(spark, changed, f"{folder}/{step}"), step + 1
        labels = found.select("node", "person")
        if found.where("person < before").isEmpty():
            break
    # Only names stored under several ids are looked up among the students again.
    repeated = stage(spark, nodes.where("node < last").select("born", "name", "node"), f"{folder}/repeated")
    ids = named.join(repeated, ["born", "name"]).select("StudentID", "node").union(labels.select(F.col("node").alias("StudentID"), "node"))
    people = ids.join(labels, "node", "left").select("StudentID", F.coalesce("person", "node").alias("PersonID"))
    people = people.groupBy("StudentID").agg(F.min("PersonID").alias("PersonID"))
    several = people.groupBy("PersonID").agg(F.count(F.lit(1)).alias("ids")).where("ids > 1").select("PersonID")
    return stage(spark, people.join(several, "PersonID").select("StudentID", "PersonID"), f"{folder}/people")


def same_person(students: DataFrame, date_names: int = DATE_NAMES) -> DataFrame:
    """StudentID and PersonID, the smallest StudentID of the person, for every student whose
    person is stored under several ids. Students without birthday or name link to none.

    Students of one name and date are one node from the start. Nodes then take the smallest id
    among those they share a key with until nothing changes, which takes as many steps as the
    longest chain of slips; each step is written, so a lost executor repeats only that one.
    Dates with more than `date_names` names are dealt out to several tasks.
    """
    return _people(students.sparkSession, students, date_names)
