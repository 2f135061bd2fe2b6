"""Order-dependent operators that never gather one key's rows into one task.

A topic partition or a busy profile can hold a third of all rows, so per-key windows
over the whole key are avoided: rows are cut into bounded blocks, the window runs per
block, and only per-block summaries (a few rows per block) cross block borders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets per block when scanning a partition's offsets for gaps.
OFFSET_BLOCK = 1 << 20


def offset_gaps(positions: DataFrame, group: list[str], offset: str = "offset",
                block_size: int = OFFSET_BLOCK) -> DataFrame:
    """Maximal runs of missing offsets strictly inside each group's offset range.

    `positions` holds distinct (group..., offset) rows. Gaps inside a block come from
    a window bounded by the block size; gaps across blocks come from the block
    summaries (least and greatest offset per non-empty block).
    """
    blocked = positions.withColumn("_block", F.floor(F.col(offset) / F.lit(block_size)))
    inner_w = Window.partitionBy(*group, "_block").orderBy(offset)
    inside = (
        blocked.withColumn("_next", F.lead(offset).over(inner_w))
        .where(F.col("_next") - F.col(offset) > 1)
        .select(*group, (F.col(offset) + 1).alias("gap_start"), (F.col("_next") - 1).alias("gap_end"))
    )
    blocks = blocked.groupBy(*group, "_block").agg(
        F.min(offset).alias("_lo"), F.max(offset).alias("_hi")
    )
    across_w = Window.partitionBy(*group).orderBy("_block")
    across = (
        blocks.withColumn("_next_lo", F.lead("_lo").over(across_w))
        .where(F.col("_next_lo") - F.col("_hi") > 1)
        .select(*group, (F.col("_hi") + 1).alias("gap_start"), (F.col("_next_lo") - 1).alias("gap_end"))
    )
    return inside.unionByName(across).withColumn(
        "missing", F.col("gap_end") - F.col("gap_start") + 1
    )
