"""Keep one version per key: the latest by an ordering, or a fixed choice among equals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest `order` tuple.

    An aggregation (max over a struct led by the ordering), so copies of one key are
    combined map-side before the shuffle and a key with many versions never lands
    whole in one task.
    """
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in order + values]
    )
