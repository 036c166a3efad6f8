"""A training mix that takes each source up to its target share, dealt out to shards.

Everything here is DataFrame and SQL expressions. Documents fall into blocks by a hash of
their id; a document that is large for its source is a block of its own. A source's target is
met by whole passes over its blocks, then by the large documents that fit into the rest, by
blocks in an order of their own, and at last by single documents of one more block. That fixes
how many blocks each source gives. A splitting tree deals them out: at each node the blocks of all
sources are divided between the two halves of the shards by drawing without replacement
(a multivariate hypergeometric draw), down to single shards. So every shard has its exact
number of blocks and, but for chance, the same mix. Drawing is by hashes: reruns agree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.session import fresh_dir
from roomledger.sources.tables import stage, table_path

WEIGHTS = (5, 2, 1)  # of the sources in order of their names, repeating
MOST_REPEATS = 3
SHARD_WORDS, LEAST_SHARDS = 10_000_000, 32
SHARD_BLOCKS = 16  # mean number of blocks of a shard
BLOCK_DOCUMENTS = 64  # least mean number of documents in a block
# A large document has over so many times its source's mean size, and over this part of the
# source: there are fewer than LARGE_PART of them.
LARGE_MEANS, LARGE_PART = 8, 500
WORD = r"[^\x20\x09-\x0D]+"

# Splits the blocks of a node (`counts`, one number for each source) between its two halves:
# each block in turn goes to the first half with the chance that is left for it.
FIRST_HALF = """
aggregate(
  counts,
  named_struct('left', total, 'room', room, 'source', 0, 'taken', cast(array() AS array<bigint>)),
  (state, many) -> aggregate(
    IF(many > 0, sequence(1L, many), cast(array() AS array<bigint>)),
    named_struct('left', state.left, 'room', state.room, 'drawn', 0L),
    (draw, i) -> IF(
      pmod(xxhash64(low, high, state.source, i), 1000003) / 1000003D * draw.left < draw.room,
      named_struct('left', draw.left - 1L, 'room', draw.room - 1L, 'drawn', draw.drawn + 1L),
      named_struct('left', draw.left - 1L, 'room', draw.room, 'drawn', draw.drawn)
    ),
    draw -> named_struct('left', draw.left, 'room', draw.room, 'source', state.source + 1, 'taken', concat(state.taken, array(draw.drawn)))
  ),
  state -> state.taken
)
"""

# Goes through documents in hash order and takes each that still fits into `needed` words.
FITTING = """
aggregate(
  array_sort(members),
  named_struct('room', needed, 'picked', cast(array() AS array<{kind}>)),
  (state, member) -> IF(
    member.size <= state.room,
    named_struct('room', state.room - member.size, 'picked', concat(state.picked, array(member.id))),
    state
  ),
  state -> state.picked
)
"""

# Goes through large documents from the largest, and takes the blocks of those that still fit.
FITTING_LARGE = """
aggregate(
  reverse(array_sort(large)),
  named_struct('room', rest, 'blocks', cast(array() AS array<bigint>)),
  (state, one) -> IF(
    one.words <= state.room,
    named_struct('room', state.room - one.words, 'blocks', concat(state.blocks, array(one.block))),
    state
  )
)
"""


@dataclass
class Mix:
    """`sources` has one row for each source with its size, target and number of blocks;
    `draws` one row for each block that is taken, with the shards that take it."""

    sources: DataFrame
    draws: DataFrame
    shards: int


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Add `number` (the source's place by name, null last) and `target` to rows of (source,
    source_size). Targets share the sum of all sizes by weight, but none passes `most` times
    its source's size: what is above goes to the others by weight."""
    # One row for each source is all that these windows order.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, weights))
    rows = sizes.withColumn("number", F.row_number().over(by_name) - 1)
    rows = rows.withColumn("weight", F.get(cycle, (F.col("number") % len(weights)).cast("int")).cast("double"))
    rows = rows.withColumn("most", F.col("source_size") * float(most)).withColumn("fills_at", F.col("most") / F.col("weight"))
    # If all sources that fill up sooner are full, this is what a weight of one gets.
    by_filling = Window.orderBy("fills_at", "number")
    before = F.coalesce(F.sum("most").over(by_filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    whole = F.sum("source_size").over(Window.partitionBy())
    share = (whole - before) / F.sum("weight").over(by_filling.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("share", share)
    level = F.max(F.when(F.col("share") <= F.col("fills_at"), F.col("share"))).over(Window.partitionBy())
    rows = rows.withColumn("level", level)
    return rows.select(*sizes.columns, "number", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def _block() -> Column:
    """The block of an `id`: from 0 by hash, or below 0 for one of the source's `large` ones."""
    place = F.coalesce(F.array_position("large", F.col("id")), F.lit(0))
    return F.when(place > 0, -place).otherwise(F.pmod(F.xxhash64(F.lit(3), "id"), "blocks"))


def plan_mix(sized: DataFrame, folder: str) -> Mix:
    """Decide the mix of documents given as (id, source, size)."""
    spark = sized.sparkSession
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("documents"))
    sources = stage(spark, source_targets(totals), f"{folder}/targets")
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    shards = max(LEAST_SHARDS, -(-words // SHARD_WORDS))
    block_words = max(1, words // (shards * SHARD_BLOCKS))
    # A block has enough documents for some of them to fit any amount closely.
    blocks = F.least(F.ceil(F.col("source_size") / block_words), F.floor(F.col("documents") / BLOCK_DOCUMENTS))
    least = F.greatest(F.col("source_size") / LARGE_PART, LARGE_MEANS * F.col("source_size") / F.greatest("documents", F.lit(1)))
    bounds = sources.select(F.col("source").alias("known"), "number", least.alias("least"))
    large = sized.join(bounds, F.col("source").eqNullSafe(F.col("known"))).where("size > least")
    large = large.groupBy("number").agg(F.array_sort(F.collect_set("id")).alias("large"))
    sources = sources.withColumn("blocks", F.greatest(F.lit(1), blocks).cast("long")).drop("documents")
    sources = stage(spark, sources.join(large, "number", "left"), f"{folder}/sources")

    located = sized.where("size > 0").join(sources, sized["source"].eqNullSafe(sources["source"])).select(
        "id", "size", "number", "target", "source_size", _block().alias("block")
    )
    blocks = located.groupBy("number", "block").agg(F.sum("size").alias("words"), F.first("target").alias("target"), F.first("source_size").alias("source_size"))
    passes = F.floor(F.col("target") / F.col("source_size"))
    blocks = blocks.withColumn("passes", passes).withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long"))
    fitting = blocks.where("block < 0").groupBy("number").agg(F.first("rest").alias("rest"), F.collect_list(F.struct("words", "block")).alias("large"))
    blocks = blocks.join(fitting.select("number", F.expr(FITTING_LARGE).alias("fitting")), "number", "left")
    # Large documents that fit stand before all blocks, those that do not behind the rest.
    order = Window.partitionBy("number", F.col("block") < 0).orderBy(F.xxhash64(F.lit(5), "number", "block"), "block")
    behind = F.when(F.array_contains("fitting.blocks", F.col("block")), F.lit(0)).otherwise(F.col("rest"))
    before = F.when(F.col("block") < 0, behind).otherwise(F.sum("words").over(order) - F.col("words"))
    blocks = blocks.withColumn("before", before).withColumn("rest", F.when(F.col("block") < 0, F.col("rest")).otherwise(F.coalesce("fitting.room", "rest")))
    blocks = stage(spark, blocks.drop("fitting"), f"{folder}/blocks")

    # The block in which the last pass ends gives single documents.
    last = blocks.where("before < rest AND before + words > rest").select("number", "block", (F.col("rest") - F.col("before")).alias("needed"))
    same = located.join(last, ["number", "block"]).groupBy("number", "block", "needed", "id").agg(F.sum("size").alias("size"))
    members = same.groupBy("number", "block", "needed").agg(F.collect_list(F.struct(F.xxhash64(F.lit(7), "id").alias("at"), "id", "size")).alias("members"))
    picked = members.select("number", "block", F.expr(FITTING.format(kind=sized.schema["id"].dataType.simpleString())).alias("picked"))

    whole = blocks.select("number", "block", F.explode(F.expr("filter(sequence(0L, passes), i -> i < passes OR before + words <= rest)")).alias("pass"))
    nothing = F.lit(None).cast(picked.schema["picked"].dataType)
    taken = whole.withColumn("picked", nothing).unionByName(picked.withColumn("pass", F.lit(-1).cast("long")))
    permuted = Window.partitionBy("number").orderBy(F.xxhash64(F.lit(11), "number", "block", "pass"), "block", "pass")
    taken = stage(spark, taken.withColumn("position", F.row_number().over(permuted).cast("long")), f"{folder}/taken")
    places = split_blocks(taken.groupBy("number").agg(F.count("*").alias("n")), shards)
    draws = taken.join(places, ["number", "position"]).groupBy("number", "block").agg(F.collect_list(F.struct("shard", "picked")).alias("draws"))
    return Mix(sources, stage(spark, draws, f"{folder}/draws"), shards)


def split_blocks(quotas: DataFrame, shards: int) -> DataFrame:
    """Deal the blocks of each source (number, n) out to shards: one row for each block with
    its position among its source's blocks, from 1, and its shard."""
    listed = F.array_sort(F.collect_list(F.struct("number", "n")))
    nodes = quotas.agg(listed.alias("quotas")).select(
        F.lit(0).cast("long").alias("low"), F.lit(shards).cast("long").alias("high"),
        F.col("quotas.number").alias("numbers"), F.col("quotas.n").alias("counts"),
    )
    for _ in range((shards - 1).bit_length()):
        total = F.expr("aggregate(counts, 0L, (sum, n) -> sum + n)")
        nodes = nodes.withColumn("middle", F.expr("low + (high - low) DIV 2")).withColumn("total", total)
        nodes = nodes.withColumn("room", F.expr("total * (middle - low) DIV (high - low)")).withColumn("first", F.expr(FIRST_HALF))
        halves = F.expr("""IF(high - low < 2, array(named_struct('low', low, 'high', high, 'counts', counts)), array(
            named_struct('low', low, 'high', middle, 'counts', first),
            named_struct('low', middle, 'high', high, 'counts', zip_with(counts, first, (n, taken) -> n - taken))))""")
        nodes = nodes.select("numbers", F.explode(halves).alias("half")).select("numbers", "half.*")
    leaves = nodes.select(F.col("low").alias("shard"), F.explode(F.arrays_zip("numbers", "counts")).alias("part")).select(
        "shard", F.col("part.numbers").alias("number"), F.col("part.counts").alias("n")
    )
    until = F.sum("n").over(Window.partitionBy("number").orderBy("shard"))
    ranges = leaves.withColumn("until", until).where("n > 0")
    return ranges.select("shard", "number", F.explode(F.expr("sequence(until - n + 1, until)")).alias("position"))


def _shards(documents: DataFrame, mix: Mix, source: Column) -> DataFrame:
    """Add `shards`, the shards that take a document (with repeats), to rows with an `id`."""
    known = mix.sources.withColumnRenamed("source", "known")
    placed = documents.join(known, source.eqNullSafe(F.col("known"))).withColumn("block", _block())
    fits = F.filter("draws", lambda d: d["picked"].isNull() | F.array_contains(d["picked"], F.col("id")))
    return placed.join(mix.draws, ["number", "block"], "left").withColumn("shards", F.coalesce(F.transform(fits, lambda d: d["shard"]), F.array().cast("array<long>")))


def mix_amounts(documents: DataFrame, text: str = "text", id_column: str = "doc_id", source: str = "source") -> DataFrame:
    """How much the mix takes of each document: id, size, source_size, target, taken (words,
    repeats counted) and shards. Null texts have size 0 and add nothing. Rows that share an
    id are taken together."""
    spark, folder = documents.sparkSession, fresh_dir(documents.sparkSession, "mix")
    sized = documents.select(F.col(id_column).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    sized = stage(spark, sized, f"{folder}/sizes")
    found = _shards(sized, plan_mix(sized, folder), F.col("source"))
    return found.select(F.col("id").alias(id_column), "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def mixed_documents(documents: DataFrame, text: str = "text", id_column: str = "doc_id", source: str = "source") -> DataFrame:
    """The mix itself: each document as often as it is taken, with its `shard`, dealt to
    partitions by shard and shuffled inside."""
    spark, folder = documents.sparkSession, fresh_dir(documents.sparkSession, "mix")
    sized = documents.select(F.col(id_column).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    mix = plan_mix(stage(spark, sized, f"{folder}/sizes"), folder)
    packed = documents.select(F.struct(*[F.col(c) for c in documents.columns if c != "shard"]).alias("row"), F.col(id_column).alias("id"))
    taken = _shards(packed, mix, F.col("row")[source]).select("row", "id", F.posexplode("shards").alias("copy", "shard"))
    dealt = taken.repartition(mix.shards, "shard").sortWithinPartitions("shard", F.xxhash64(F.lit(13), "id", "copy"))
    return dealt.select("row.*", "shard")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document."""
    return mix_amounts(spark.read.parquet(table_path(data_dir, "documents")))
