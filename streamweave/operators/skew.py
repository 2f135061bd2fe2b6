"""Split hot join keys over several tasks by salting.

When a few keys hold a large share of one side (one profile may own a third of all
transactions), a plain hash join sends each of them to a single task. Here the busy
side's rows of a hot key get a salt from a hash of the row, spreading them over
`salts` tasks, and the other side's rows of that key are copied once per salt.
Only hot keys are salted, so the copying is bounded by (hot keys x salts) rows of
the small side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_inner_join(busy: DataFrame, busy_key: str, other: DataFrame, other_key: str,
                      hot_keys: DataFrame, salts: int = 32) -> DataFrame:
    """Inner equi-join of `busy` and `other` with hot keys spread over `salts` tasks.

    `hot_keys` (column `key`) must have a proven bound, such as the output of
    `sketches.heavy_hitters`, which returns at most 1/(0.75 * share) keys; it is
    broadcast. The result equals `busy.join(other, busy_key == other_key)` with both
    sides' columns (the helper columns dropped).
    """
    hot = F.broadcast(hot_keys.select(F.col("key").alias("_hot")).distinct())
    b = busy.join(hot, busy[busy_key] == hot["_hot"], "left")
    b = b.withColumn(
        "_salt",
        F.when(F.col("_hot").isNotNull(), F.pmod(F.xxhash64(*[busy[c] for c in busy.columns]), F.lit(salts)))
        .otherwise(F.lit(0))
        .cast("int"),
    ).drop("_hot")
    o = other.join(hot, other[other_key] == hot["_hot"], "left")
    o = o.withColumn(
        "_salt",
        F.explode(F.when(F.col("_hot").isNotNull(), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
    ).drop("_hot")
    joined = b.alias("b").join(
        o.alias("o"), (F.col(f"b.{busy_key}") == F.col(f"o.{other_key}")) & (F.col("b._salt") == F.col("o._salt"))
    )
    return joined.drop(F.col("b._salt")).drop(F.col("o._salt"))
