"""Per-key ordered computations split into time chunks.

A per-key window sends all of one key's rows to one task, and one profile may hold a
third of the feed. These operators cut each key's rows into chunks by time, run the
window inside each (key, chunk) group, and carry state across chunks with a small
per-chunk summary (one row per key and chunk). Results equal the plain per-key window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_US = 86_400_000_000


def _chunk(ts: str, width_us: int):
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(width_us)).cast("long")


def running_totals(df: DataFrame, key: str, order: list[str], value: str,
                   chunk_us: int = DAY_US) -> DataFrame:
    """Adds `seq` (1-based position within the key) and `running` (sum of `value` so far).

    `order[0]` must be the time column; later entries break ties.
    """
    chunked = df.withColumn("_chunk", _chunk(order[0], chunk_us))
    inside = Window.partitionBy(key, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = chunked.withColumn("_seq", F.row_number().over(Window.partitionBy(key, "_chunk").orderBy(*order))) \
        .withColumn("_run", F.sum(value).over(inside))
    totals = chunked.groupBy(key, "_chunk").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s")
    )
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(
        key,
        "_chunk",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n0"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s0"),
    )
    joined = within.join(prefix, [key, "_chunk"])
    return joined.withColumn("seq", (F.col("_n0") + F.col("_seq")).cast("int")).withColumn(
        "running", (F.col("_s0") + F.col("_run")).cast("long")
    ).drop("_chunk", "_seq", "_run", "_n0", "_s0")


def trailing_window(df: DataFrame, key: str, ts: str, value: str, width_us: int,
                    chunk_us: int = DAY_US) -> DataFrame:
    """Adds `window_count` and `window_amount` over the key's rows in (t - width, t].

    A row enters the window at its time and leaves it `width_us` later, so a window is the
    running total of what entered less what left. Each row is read twice, however many rows
    its window holds. Totals run inside chunks, and chunk summaries carry them on.
    """
    base = df.withColumn("_us", F.unix_micros(F.col(ts))).withColumn("_sign", F.lit(1))
    leaving = base.select(key, (F.col("_us") + width_us).alias("_us"), value, F.lit(-1).alias("_sign"))
    steps = base.unionByName(leaving, allowMissingColumns=True).withColumn(
        "_chunk", F.floor(F.col("_us") / F.lit(chunk_us)).cast("long")
    ).withColumn("_step", F.coalesce(F.col(value).cast("long"), F.lit(0)) * F.col("_sign"))
    # A range frame takes in all rows of the same instant.
    inside = Window.partitionBy(key, "_chunk").orderBy("_us").rangeBetween(Window.unboundedPreceding, 0)
    within = steps.withColumn("_n", F.sum("_sign").over(inside)).withColumn("_s", F.sum("_step").over(inside))
    totals = steps.groupBy(key, "_chunk").agg(F.sum("_sign").alias("_n"), F.sum("_step").alias("_s"))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(
        key, "_chunk",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n0"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s0"),
    )
    # NULL keys are a group of their own, as in a window.
    same = F.col(f"w.{key}").eqNullSafe(F.col(f"p.{key}")) & (F.col("w._chunk") == F.col("p._chunk"))
    return within.where("_sign = 1").alias("w").join(prefix.alias("p"), same).select(
        *[F.col(f"w.{c}").alias(c) for c in df.columns],
        (F.col("_n0") + F.col("_n")).alias("window_count"),
        (F.col("_s0") + F.col("_s")).alias("window_amount")
    )


def gap_sessions(df: DataFrame, key: str, ts: str, value: str, gap_us: int,
                 chunk_us: int = DAY_US) -> DataFrame:
    """Sessions of each key: a new one starts after more than `gap_us` without rows.

    Returns key, session_start, session_end, tx_count and amount_total. The previous
    row of a chunk's first row is the last row of the key's previous non-empty chunk;
    a row's session is named by the latest session start at or before it, carried
    across chunks by a running max over chunk summaries.
    """
    base = df.withColumn("_chunk", _chunk(ts, chunk_us)).withColumn("_us", F.unix_micros(F.col(ts)))
    in_chunk = Window.partitionBy(key, "_chunk").orderBy("_us")
    with_prev = base.withColumn("_prev", F.lag("_us").over(in_chunk))
    summary = base.groupBy(key, "_chunk").agg(F.max("_us").alias("_last"))
    over_chunks = Window.partitionBy(key).orderBy("_chunk")
    summary = summary.withColumn("_prev_last", F.lag("_last").over(over_chunks))
    rows = with_prev.join(summary.select(key, "_chunk", "_prev_last"), [key, "_chunk"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    rows = rows.withColumn(
        "_start", F.when(prev.isNull() | (F.col("_us") - prev > gap_us), F.col("_us"))
    )
    # A range frame takes in rows tied in time, so a tied session start is always seen.
    running = in_chunk.rangeBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_open", F.max("_start").over(running))
    starts = rows.groupBy(key, "_chunk").agg(F.max("_start").alias("_chunk_start"))
    carried = starts.withColumn(
        "_carry",
        F.max("_chunk_start").over(over_chunks.rowsBetween(Window.unboundedPreceding, -1)),
    )
    rows = rows.join(carried.select(key, "_chunk", "_carry"), [key, "_chunk"])
    rows = rows.withColumn("_session", F.coalesce(F.col("_open"), F.col("_carry")))
    return rows.groupBy(key, "_session").agg(
        F.min(ts).alias("session_start"),
        F.max(ts).alias("session_end"),
        F.count(F.lit(1)).alias("tx_count"),
        F.sum(F.col(value).cast("long")).alias("amount_total"),
    ).drop("_session")
