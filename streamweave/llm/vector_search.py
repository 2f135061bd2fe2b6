"""Search for the vectors with the largest inner product in a forest of hash prefixes.

Each tree gives every vector a 64-bit code, a bit for the side of each of 64 random planes
that it lies on, and keeps the codes in sorted arrays. A query descends to the entries
that share its longest prefixes. From the best products found there in all trees, it is
known how likely a better vector shares a prefix of a given length in some tree; all
trees then ascend together to the length at which few are missed. Queries amid close
neighbours stay near the leaves, isolated ones look at much of the array. Those that need
nearly all of it, or found too few vectors, ascend to the root, where one tree has all.

A tree's array is split by leading bits, and a part that is still large into blocks that
each see all of its queries, so the size of what a task holds is bounded. At the root,
the blocks are cut by id alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamweave.llm.batches import whole_groups
from streamweave.llm.storage import stored
from streamweave.llm.vectors import matrix, usable_vectors

TREES = 8
BITS = 64
# Trees are split by so many leading bits; queries that need no more than these go to the root.
TOP_BITS = 2
BLOCK_ROWS = 1 << 15
# Blocks at the root at least, so that several tasks share a small table.
ROOT_BLOCKS = 16


def _codes(x: np.ndarray, tree: int) -> np.ndarray:
    planes = np.random.default_rng([tree, x.shape[1]]).normal(size=(x.shape[1], BITS))
    return np.packbits(x @ planes > 0, axis=1).view(">u8").ravel().astype(np.uint64)


def _code_rows(longest: float):
    """Rows (tree, code) of items and queries; items get a coordinate that evens out lengths."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, asks = batch.column(1).value_lengths().to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == size)
                x = matrix(batch.column(1).take(pa.array(at)))
                spare = np.sqrt(np.maximum(0, longest**2 - (x**2).sum(axis=1)))
                spare[spare < 1e-3 * longest] = 0
                x = np.column_stack([x, np.where(asks[at], 0, spare)])
                rows = batch.take(pa.array(at))
                for tree in range(TREES):
                    yield pa.RecordBatch.from_arrays(
                        [*rows.columns, pa.array(np.full(len(at), tree)), pa.array(_codes(x, tree).view(np.int64))],
                        [*rows.schema.names, "tree", "code"])

    return read


def _search(count: int, deep: bool):
    """Each block's best items for each of its queries, among those that share enough leading bits."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block", 4096):
            keys = table["block"].to_numpy()
            heads = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
            for start, stop in zip(heads, [*heads[1:], len(keys)], strict=True):
                part = table.slice(start, stop - start)
                asks = part["asks"].to_numpy()
                codes, ids = part["code"].to_numpy().view(np.uint64), part["id"].to_numpy()
                items = np.flatnonzero(~asks)
                items = items[np.argsort(codes[items], kind="stable")]
                if not len(items) or not asks.any():
                    continue
                x, sorted_codes, item_ids = matrix(part["vector"].take(pa.array(items))), codes[items], ids[items]
                out = []
                queries = np.flatnonzero(asks)
                vectors = matrix(part["vector"].take(pa.array(queries)))
                bits = part["bits"].to_numpy()[queries]
                for query, vector, code, shared in zip(ids[queries].tolist(), vectors, codes[queries], bits.tolist(), strict=True):
                    if deep:
                        at = int(np.searchsorted(sorted_codes, code))
                        low, high = max(0, at - 2 * count), at + 2 * count
                    else:
                        mask = np.uint64((1 << (BITS - shared)) - 1)
                        low = np.searchsorted(sorted_codes, code & ~mask)
                        high = np.searchsorted(sorted_codes, code | mask, "right")
                    near = x[low:high] @ vector
                    if len(near) > count + 1:
                        near = np.flatnonzero(near >= np.partition(near, -count - 1)[-count - 1] - 1e-9 * (1 + np.abs(near).max()))
                    else:
                        near = np.arange(len(near))
                    near = near[item_ids[low:high][near] != query]
                    score = (x[low:high][near] * vector).sum(axis=1)  # equal vectors get equal sums
                    best = np.lexsort((item_ids[low:high][near], -score))[:count]
                    out.append((np.full(len(best), query), item_ids[low:high][near][best], score[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["query_id", "item", "score"])

    return read


def nearest_vectors(vectors: DataFrame, is_query: str, id_col: str = "vec_id", vector_col: str = "embedding",
                    count: int = 20, missed: float = 0.1) -> DataFrame:
    """(query_id, rank, id, score): up to `count` rows with the largest inner product with each query.

    Queries are the rows for which the SQL expression `is_query` holds; the row itself is
    no result. A query gets fewer only if the table has fewer. Ranks start at 1, equal
    scores go to the smaller id. `missed` is the share of true neighbours that a query may
    miss in all trees together. Vectors that are null, zero, or hold null or non-finite
    numbers take no part, and vectors of different lengths don't meet. Ids are integers;
    rows without one are left out. An empty table gives no rows.
    """
    rows = vectors.where(usable_vectors(vectors, vector_col)).where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.expr(is_query).alias("asks"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    longest = rows.agg(F.max(length)).first()[0] or 1.0
    both = rows.withColumn("asks", F.lit(False)).unionByName(rows.where("asks"))
    vector_type = vectors.schema[vector_col].dataType.simpleString()
    coded = both.select("id", "vector", "asks").mapInArrow(
        _code_rows(longest), f"id long, vector {vector_type}, asks boolean, tree long, code long")
    split = F.xxhash64("tree", F.size("vector"), F.shiftrightunsigned("code", BITS - TOP_BITS))
    counts = coded.where("not asks").groupBy(split.alias("part")).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")).checkpoint()

    def found_in(blocks: DataFrame, deep: bool) -> DataFrame:
        return blocks.repartition("block").sortWithinPartitions("block").mapInArrow(
            _search(count, deep), "query_id long, item long, score double")

    def at_root(far: DataFrame) -> DataFrame:
        """The best of all items for the queries `far`."""
        items, asks = (max(least, -(-some.count() // BLOCK_ROWS)) for some, least in ((rows, ROOT_BLOCKS), (far, 1)))
        every = [F.sequence(F.lit(0), F.lit(n - 1)) for n in (items, asks)]
        one = [F.array(F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")) for n in (items, asks)]
        placed = both.where("not asks").unionByName(both.where("asks").join(far, "id", "left_semi")).withColumn(
            "item_block", F.explode(F.when(F.col("asks"), every[0]).otherwise(one[0]))).withColumn(
            "ask_block", F.explode(F.when(F.col("asks"), one[1]).otherwise(every[1])))
        return found_in(placed.select(
            F.xxhash64(F.size("vector"), "item_block", "ask_block").alias("block"), "asks", "id",
            F.lit(0).cast("long").alias("code"), F.lit(0).alias("bits"), "vector"), False)

    def best(bits: DataFrame | None) -> DataFrame:
        levels = coded.withColumn("bits", F.lit(0)) if bits is None else coded.join(
            bits, "id", "left").where(F.expr(f"not asks or bits > {TOP_BITS}"))
        places = F.when(F.col("asks"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(
            F.array(F.pmod(F.xxhash64("id"), F.col("blocks"))))
        blocks = levels.withColumn("part", split).join(counts, "part").withColumn("place", F.explode(places)).select(
            F.xxhash64("part", "place").alias("block"), "asks", "id", "code", F.coalesce("bits", F.lit(0)).alias("bits"), "vector")
        found = found_in(blocks, bits is None)
        if bits is not None:
            found = found.unionByName(first).unionByName(at_root(bits.where(F.col("bits") <= TOP_BITS)))
        found = found.dropDuplicates(["query_id", "item"])
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "item")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    first = stored(best(None).drop("rank"), "first-neighbours")
    worst = first.groupBy("query_id").agg(F.min("score").alias("score"), F.count("*").alias("n"))
    own = rows.where("asks").select("id", length.alias("length"))
    # Chance that a vector as near as the worst one found lies on the query's side of a plane.
    side = 1 - F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("score") / F.col("length") / longest))) / np.pi
    needed = float(np.log(1 - missed ** (1 / TREES)))
    shared = F.least(F.lit(BITS - 1), F.floor(needed / F.log(F.least(side, F.lit(1 - 1e-9)))))
    bits = own.join(worst, own.id == worst.query_id, "left").select(
        "id", F.when(F.col("n") >= count, shared).otherwise(0).cast("int").alias("bits"))
    return stored(best(bits.checkpoint()), "neighbours").select("query_id", "rank", F.col("item").alias(id_col), "score")
