"""Which of very many keys may be in a table, told by a bitmap of bounded size.

A bitmap lets some keys through that aren't there, ever more as the table grows, but never
stops one that is. So it only saves work: what it lets through is joined with the table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 64-bit words at most: 16 MB.
BITMAP_WORDS = 1 << 21
# Rows at most of the table that tells the same within DataFrame functions.
PARTS = 1 << 20


def bitmap_of(rows: DataFrame, key: str = "key") -> np.ndarray:
    """One bit for each key (a long); with few keys, about one bit in 16 is set."""
    size = min(BITMAP_WORDS, 1 << max(10, (rows.count() // 4).bit_length()))
    found = rows.groupBy(F.col(key).bitwiseAND(size - 1).alias("at")).agg(
        F.expr(f"bit_or(shiftleft(1L, int(shiftrightunsigned({key}, 58))))").alias("bits")).where("at is not null").toArrow()
    bitmap = np.zeros(size, np.uint64)
    bitmap[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bitmap


def may_be_in(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each of the keys (uint64) may be in the bitmap's table."""
    return (bitmap[keys & np.uint64(len(bitmap) - 1)] >> (keys >> np.uint64(58))) & np.uint64(1) == 1


def split_by_keys(rows: DataFrame, own: Column, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose key may be in a table, and the others, without a shuffle of either."""
    parts = F.broadcast(keys.select(F.pmod(key, F.lit(PARTS)).alias("part")).distinct().alias("parts"))
    same = F.pmod(own, F.lit(PARTS)) == F.col("parts.part")
    return rows.join(parts, same, "left_semi"), rows.join(parts, same, "left_anti")
