"""Bounded-memory summaries that merge across partitions."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Functions of this module run on executors; ship them by value so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _misra_gries(batches: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    """Misra-Gries summary of one partition: at most `capacity` counters.

    After each batch the counters are merged; when more than `capacity` remain, the
    (capacity+1)-th largest count is subtracted from all and non-positive ones drop.
    Each count undershoots the truth by at most n/(capacity+1) for the partition's n rows.
    """
    counts = pd.Series(dtype="int64")
    total = 0
    for batch in batches:
        keys = batch["key"].dropna()
        total += len(keys)
        counts = counts.add(keys.value_counts(), fill_value=0).astype("int64")
        if len(counts) > capacity:
            cut = counts.nlargest(capacity + 1).iloc[-1]
            counts = counts - cut
            counts = counts[counts > 0]
    yield pd.DataFrame({"key": counts.index.astype(str), "count": counts.values.astype("int64"),
                        "rows": [0] * len(counts)})
    yield pd.DataFrame({"key": [None], "count": [0], "rows": [total]})


def heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Keys holding more than `share` of the non-NULL values of `column`, in one pass.

    Each partition keeps a mergeable Misra-Gries summary of 4/`share` counters;
    summaries are added per key across partitions. An estimate undershoots by at
    most a quarter of `share`, so keys above `share` are always reported, keys below half of
    it never are.
    Returns key and est_messages.
    """
    capacity = math.ceil(4 / share)
    keys = df.select(F.col(column).cast("string").alias("key"))
    summaries = keys.mapInPandas(
        lambda it: _misra_gries(it, capacity), "key string, count long, rows long"
    )
    merged = summaries.groupBy("key").agg(F.sum("count").alias("count"), F.sum("rows").alias("rows"))
    # A key has a count and no rows, the total has rows and no count. Told apart by these sums, not
    # by the key, both need the same shuffle, which Spark then runs once, and so is the pass over the input.
    total = merged.where(F.col("count") == 0).select(F.sum("rows")).scalar()
    counters = merged.where(F.col("rows") == 0)
    # The threshold sits between share/2 and share, so every key above `share`
    # passes and, with the undershoot bound, none below share/2 does.
    threshold = total * F.lit(share * 0.75)
    return counters.where(F.col("count") > threshold).select(
        "key", F.col("count").cast("double").alias("est_messages")
    )
