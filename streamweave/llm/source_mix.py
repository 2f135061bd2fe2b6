"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled into one stream of words and cut into blocks of equal
size. The mix is a row of slots; slot i takes its source where the i-th multiple of the
golden ratio falls among the cumulative targets, so that every stretch of the mix has the
sources in nearly their target shares. A source whose target would fill few slots has
smaller blocks of its own, spread evenly over the mix, so that it meets its target too.
The n-th slot of a source takes its n-th block, starting over at the end of the stream.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamweave.llm.storage import stored

# Slots that the larger sources share; they set how finely targets are met, whatever the mix's size.
SLOTS = 1 << 18
# Sources whose target would fill fewer slots get about so many smaller ones of their own.
OWN_SLOTS = 64
GOLDEN = 0.6180339887498949
_BINS = 1024
_SHUFFLE_BUCKETS = 1 << 12


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """(source, source_size, target) of each row (source, source_size).

    Sources in order, null last, weigh `weights` in turn and share `share` times all
    sizes. No target exceeds `most` times its source; what is above goes to the others by
    weight. With sources ordered by size to weight, those that reach their limit come
    first, so one running sum settles the limits.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (order % len(weights) + 1).cast("int")))
    by_ratio = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.sum("source_size").over(everything) * F.lit(share)
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    left = full - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    rest = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = weighed.withColumn("level", left / rest)
    free = F.col("source_size") * most >= F.col("level") * F.col("weight")
    settled = level.withColumn("settled", F.min(F.when(free, F.struct(F.col("source_size") / F.col("weight"), "level"))).over(everything)["level"])
    return settled.select("source", "source_size", F.least(
        F.col("source_size") * F.lit(float(most)), F.coalesce(F.col("settled") * F.col("weight"), F.lit(float("inf")))).alias("target"))


def schedule(targets: DataFrame, words: int, most: int) -> DataFrame:
    """(source, block, place): the block that each slot takes, and the slot's place in the mix, from 0 to 1.

    `targets` has the words of a source's blocks in a column `words`; sources whose blocks
    are smaller than `words` have slots of their own.
    """
    blocks = F.ceil(F.col("source_size") / F.col("words")).alias("blocks")
    small = targets.where((F.col("words") < words) & (F.col("target") >= 0.5)).select(
        "source", blocks, F.greatest(F.lit(1), F.round(F.col("target") / F.col("words"))).cast("long").alias("slots"))
    few = small.withColumn("rank", F.explode(F.expr("sequence(0L, slots - 1)"))).where(F.col("rank") < F.col("blocks") * most).select(
        "source", (F.col("rank") % F.col("blocks")).alias("block"), ((F.col("rank") + 0.5) / F.col("slots")).alias("place"))

    large = targets.where((F.col("words") == words) & (F.col("target") > 0))
    total = large.agg(F.sum("target")).first()[0] or 1.0
    count = round(total / words)
    high = F.sum("target").over(Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)) / total
    bounds = large.withColumn("high", high).select("source", blocks, (F.col("high") - F.col("target") / total).alias("low"), "high")
    bounds = bounds.withColumn("bin", F.explode(F.sequence(F.floor(F.col("low") * _BINS), F.floor(F.col("high") * _BINS)))).checkpoint()
    slots = targets.sparkSession.range(count).select(
        F.col("id").alias("slot"), ((F.col("id") + 0.5) * GOLDEN % 1.0).alias("point"))
    dealt = slots.withColumn("bin", F.floor(F.col("point") * _BINS)).join(bounds, "bin").where("point >= low and point < high")
    # A slot's rank in its source: counted within a chunk of slots, plus the chunks before.
    dealt = dealt.select("source", "slot", "blocks", F.shiftright("slot", 12).alias("chunk"))
    before = F.sum("count").over(Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
    chunks = dealt.groupBy("source", "chunk").count().select(
        F.col("source").alias("s"), F.col("chunk").alias("c"), F.coalesce(before, F.lit(0)).alias("before")).checkpoint()
    within = F.row_number().over(Window.partitionBy("source", "chunk").orderBy("slot")) - 1
    ranked = dealt.withColumn("within", within).join(chunks, F.expr("source <=> s and chunk = c"))
    rank = F.col("within") + F.col("before")
    return ranked.where(rank < F.col("blocks") * most).select(
        "source", (rank % F.col("blocks")).alias("block"), ((F.col("slot") + 0.5) / count).alias("place")).unionByName(few)


def mix_sources(docs: DataFrame, size: str, id_col: str = "doc_id", source_col: str = "source",
                weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2, seed: int = 1) -> DataFrame:
    """(id, size, source_size, target, taken) of every document of `docs`.

    `size` is the SQL expression of a document's words. `taken` counts the words that the
    mix takes of it, repeats included, at most `most` times its size. A source's taken
    words differ from its target by a few of the mix's `SLOTS` parts, and by a few of its
    own `OWN_SLOTS` parts if it has few words. A null source is a source like others; sizes that are null or 0 take nothing; an empty table gives no
    rows. The shuffle depends on `seed`, ids and sizes alone, so reruns agree.
    """
    rows = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.expr(size), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most).checkpoint()
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    words = max(1, math.ceil(total / SLOTS))
    targets = targets.withColumn("words", F.greatest(F.lit(1), F.least(F.lit(words), F.ceil(F.col("target") / OWN_SLOTS))).cast("long"))

    # Where each document starts in its source's stream: sums of buckets, then sums in a bucket.
    place = F.xxhash64("id", F.lit(seed))
    placed = rows.where("size > 0").withColumn("place", place).withColumn("bucket", F.pmod("place", F.lit(_SHUFFLE_BUCKETS)))
    before = F.sum("filled").over(Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    blocks = targets.select(F.col("source").alias("s"), "words")
    sums = placed.groupBy("source", "bucket").agg(F.sum("size").alias("filled")).join(blocks, F.expr("source <=> s")).select(
        "s", F.col("bucket").alias("b"), F.coalesce(before, F.lit(0)).alias("before"), "words").checkpoint()
    end = F.sum("size").over(Window.partitionBy("source", "bucket").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, 0))
    streams = stored(placed.withColumn("end", end).join(sums, F.expr("source <=> s and bucket = b")).select(
        "id", "source", "size", "words", (F.col("before") + F.col("end") - F.col("size")).alias("start")), "streams")

    pieces = streams.withColumn("block", F.explode(F.expr("sequence(start div words, (start + size - 1) div words)"))).withColumn(
        "part", F.expr("least(start + size, (block + 1) * words) - greatest(start, block * words)"))
    times = schedule(targets, words, most).groupBy("source", "block").agg(F.count("*").alias("times")).select(
        F.col("source").alias("s"), F.col("block").alias("b"), "times")
    taken = pieces.join(times, F.expr("source <=> s and block = b")).groupBy("source", "start").agg(
        F.sum(F.col("part") * F.col("times")).alias("taken")).select(F.col("source").alias("s"), F.col("start").alias("at"), "taken")
    mixed = streams.join(taken, F.expr("source <=> s and start = at"), "left").select("id", "source", "size", F.coalesce("taken", F.lit(0)).alias("taken"))
    rest = rows.where("size = 0").withColumn("taken", F.lit(0).cast("long"))
    return mixed.unionByName(rest).join(targets.withColumnRenamed("source", "s"), F.expr("source <=> s")).select(
        F.col("id").alias(id_col), "size", "source_size", "target", "taken")
