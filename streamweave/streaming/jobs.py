"""Streaming jobs over the feed: the consumer's stream and stream analytics.

Each job reads the topic as a stream, runs until its input is drained (or a
deadline passes), and returns its output table read back. Outputs and checkpoints
live in a fresh folder under the shared checkpoint folder unless one is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from streamweave.functions.payload import normalized_type
from streamweave.operators.latest import latest_per_key
from streamweave.operators.records import enriched, identified_profiles, transaction_rows
from streamweave.plans import inputs
from streamweave.plans.curated import current_rows
from streamweave.schemas import CONTACT_FIELDS, DEFAULT_TOPIC, TRANSACTION_FIELDS, TRANSACTION_TYPES
from streamweave.session import new_work_dir, use_disk_state, use_utc
from streamweave.sources.topic import TopicSource, once_in_stream, read_topic_stream
from streamweave.streaming.consumer import (
    OWNER_SALTS,
    busy_owners,
    enriched_topic,
    resolve_start,
    salted,
    start_positions,
    stream_to_folder,
)
from streamweave.streaming.runner import (
    DEFAULT_DEADLINE_S,
    DEFAULT_TRIGGER,
    guard_checkpoint,
    plan_fingerprint,
    run_bounded,
    start,
)


def feed_source(data_dir: str, topic: str = DEFAULT_TOPIC, max_files: int | None = None) -> TopicSource:
    """The landed feed table of a data folder, one file or a folder of them, read as a topic stream.

    A stream takes no single file as its path, but a pattern that only this table fits.
    """
    return TopicSource(topic=topic, format="parquet", path=f"{data_dir}/feed_messages.parque[t]",
                       max_per_trigger=max_files)


def _work(spark: SparkSession, name: str, work_dir: str | None) -> tuple[str, str]:
    use_utc(spark)
    base = work_dir or new_work_dir(spark, name)
    return f"{base}/output", f"{base}/checkpoint"


def topic_stream_source(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                        source: TopicSource | None = None) -> DataFrame:
    """The feed topic as an unbounded table, each message once, landed to a folder and read back."""
    out, ckpt = _work(spark, "topic_stream_source", work_dir)
    stream = once_in_stream(read_topic_stream(spark, source or feed_source(data_dir)))
    stream_to_folder(spark, stream, out, ckpt, "topic_stream_source")
    return spark.read.schema(stream.schema).parquet(out)


def enrich_feed_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       source: TopicSource | None = None, trigger: str | None = None) -> DataFrame:
    """The consumer as a streaming query: each matched pair emitted once, never retracted."""
    out, ckpt = _work(spark, "enrich_feed_stream", work_dir)
    stream = enriched_topic(spark, source or feed_source(data_dir), ckpt)
    stream_to_folder(spark, stream, out, ckpt, "enrich_feed_stream", trigger=trigger)
    return spark.read.schema(stream.schema).parquet(out)


def large_transaction_alerts_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                    source: TopicSource | None = None, min_amount: int = 90_000) -> DataFrame:
    """Alerts for enriched transactions of at least `min_amount`, as soon as both halves arrived."""
    out, ckpt = _work(spark, "large_transaction_alerts", work_dir)
    stream = enriched_topic(spark, source or feed_source(data_dir), ckpt, min_amount=min_amount)
    stream_to_folder(spark, stream, out, ckpt, "large_transaction_alerts_stream")
    return spark.read.schema(stream.schema).parquet(out)


def starting_offsets_latest(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                            start_time: dt.datetime = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc),
                            position: str | dict[int, int] = "latest") -> DataFrame:
    """First start at the latest offsets: messages already in the topic at `start_time` are skipped.

    With `position='earliest'` every message is read, and a map gives the start offset of
    each partition. The resolved positions are saved next to the checkpoint, and a restart
    reuses them.
    """
    out, ckpt = _work(spark, "starting_offsets_latest", work_dir)
    starts = resolve_start(spark, ckpt, start_positions(inputs.raw_feed(spark, data_dir), position, start_time))
    stream = enriched_topic(spark, feed_source(data_dir), ckpt, starts)
    stream_to_folder(spark, stream, out, ckpt, "starting_offsets_latest")
    return spark.read.schema(stream.schema).parquet(out)


def _transactions_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    return once_in_stream(transaction_rows(read_topic_stream(spark, source), keep=["timestamp"]))


def stream_dedupe_transactions(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                               source: TopicSource | None = None) -> DataFrame:
    """Each transaction id emitted once, when first seen, whatever copies follow.

    The seen ids are checkpointed dedupe state with no time bound, since copies may
    arrive arbitrarily late.
    """
    out, ckpt = _work(spark, "stream_dedupe_transactions", work_dir)
    # Copies of a position have the same id, so they need no state of their own.
    rows = transaction_rows(read_topic_stream(spark, source or feed_source(data_dir))).where(F.col("transaction_id").isNotNull())
    firsts = rows.dropDuplicates(["transaction_id"]).select(*TRANSACTION_FIELDS)
    stream_to_folder(spark, firsts, out, ckpt, "stream_dedupe_transactions")
    return spark.read.schema(firsts.schema).parquet(out)


def _keyed_updates(spark: SparkSession, stream: DataFrame, keys: list[str], out: str, ckpt: str, name: str,
                   trigger: str | None, deadline_s: float | None):
    """Run an aggregation in update mode, upserting changed rows into a keyed folder per batch."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(out)
        )

    use_disk_state(spark)
    guard_checkpoint(spark, ckpt, plan_fingerprint(name, stream, {"keys": keys}))
    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", ckpt).outputMode("update")
    run_bounded(start(spark, writer.queryName(name), trigger), deadline_s)
    schema = StructType(stream.schema.fields + [StructField("batch_id", LongType())])
    stored = spark.read.schema(schema).parquet(out)
    values = [c for c in stream.columns if c not in keys]
    return latest_per_key(stored, keys, ["batch_id"], values).select(*stream.columns)


def _valid_amount_rows(rows: DataFrame) -> DataFrame:
    kind = normalized_type(F.col("transaction_type"))
    return rows.where(F.col("amount").isNotNull() & kind.isin(TRANSACTION_TYPES)).withColumn(
        "transaction_type", kind
    )


def stream_profile_totals(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          source: TopicSource | None = None, trigger: str | None = None,
                          deadline_s: float | None = None) -> DataFrame:
    """Running per-profile totals of transaction messages, credits and debits, kept in a keyed table."""
    out, ckpt = _work(spark, "stream_profile_totals", work_dir)
    rows = _valid_amount_rows(
        _transactions_stream(spark, source or feed_source(data_dir)).where(F.col("profile_uuid").isNotNull())
    )
    amount = F.col("amount").cast("long")
    totals = rows.groupBy("profile_uuid").agg(
        F.count(F.lit(1)).alias("tx_messages"),
        F.sum(F.when(F.col("transaction_type") == "credit", amount).otherwise(0)).alias("credit_total"),
        F.sum(F.when(F.col("transaction_type") == "debit", amount).otherwise(0)).alias("debit_total"),
    )
    return _keyed_updates(spark, totals, ["profile_uuid"], out, ckpt, "stream_profile_totals", trigger, deadline_s)


def windowed_type_totals_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                source: TopicSource | None = None, trigger: str | None = None,
                                deadline_s: float | None = None) -> DataFrame:
    """Hourly totals per transaction type on message time, updated in a keyed table.

    No watermark: message times are not monotonic in stream order, and no row may
    be dropped as late. State holds one row per hour and type, so it grows with the
    covered time span, not with the number of messages.
    """
    out, ckpt = _work(spark, "windowed_type_totals", work_dir)
    rows = _valid_amount_rows(_transactions_stream(spark, source or feed_source(data_dir)))
    totals = rows.groupBy(F.window("timestamp", "1 hour").alias("w"), "transaction_type").agg(
        F.count(F.lit(1)).alias("tx_count"), F.sum(F.col("amount").cast("long")).alias("amount_total")
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "transaction_type", "tx_count", "amount_total",
    )
    return _keyed_updates(
        spark, totals, ["window_start", "transaction_type"], out, ckpt, "windowed_type_totals_stream",
        trigger, deadline_s,
    )


def stream_static_enrichment(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                             source: TopicSource | None = None) -> DataFrame:
    """Streamed transactions joined to a prepared current-profile table; no join state kept.

    The profile table is computed from the whole feed and written before the stream
    starts; the stream-static join reads that table, so only the stream side moves.
    """
    base = work_dir or new_work_dir(spark, "stream_static_enrichment")
    out, ckpt = _work(spark, "stream_static_enrichment", base)
    table_path = f"{base}/profiles"
    current_rows(spark, data_dir).select("uuid", *CONTACT_FIELDS).write.mode("overwrite").parquet(table_path)
    profiles = spark.read.parquet(table_path)
    rows = once_in_stream(transaction_rows(read_topic_stream(spark, source or feed_source(data_dir))))
    joined = rows.join(profiles, rows["profile_uuid"] == profiles["uuid"], "inner").select(
        "partition", "offset", "transaction_id", "amount", "transaction_date", "transaction_type", *CONTACT_FIELDS
    )
    stream_to_folder(spark, joined, out, ckpt, "stream_static_enrichment")
    return spark.read.schema(joined.schema).parquet(out)


def time_bounded_stream_join(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                             source: TopicSource | None = None, bound: str = "7 days",
                             lateness: str | None = None) -> DataFrame:
    """The consumer's join with bounded state: halves match only if sent within `bound` of each other.

    Both sides carry a watermark on message time (`lateness` behind the latest seen),
    and the join condition bounds the partner's time, so Spark drops a row's state
    once no partner within the bound can still arrive. The bound is on message time,
    never on transaction_date. No message is later than the span of all message times, so
    for a landed feed that is the `lateness`; for another source the caller has to know it.
    """
    if lateness is None:
        if source is not None:
            raise ValueError("give the greatest lateness of the source's messages")
        span = (F.unix_micros(F.max("timestamp")) - F.unix_micros(F.min("timestamp"))) / 1_000_000
        lateness = f"{int(inputs.raw_feed(spark, data_dir).agg(span).first()[0] or 0) + 1} seconds"
    out, ckpt = _work(spark, "time_bounded_stream_join", work_dir)
    source = source or feed_source(data_dir)
    messages = read_topic_stream(spark, source)
    busy = busy_owners(spark, source, ckpt)
    profiles = once_in_stream(identified_profiles(messages, keep=["timestamp"]))
    transactions = once_in_stream(transaction_rows(messages, keep=["timestamp"]).where(F.col("profile_uuid").isNotNull()))
    profiles, transactions = (side.withWatermark("timestamp", lateness) for side in salted(profiles, transactions, OWNER_SALTS, busy))
    p = profiles.alias("p")
    t = transactions.alias("t")
    cond = (
        (F.col("p.uuid") == F.col("t.profile_uuid"))
        & (F.col("p.salt") == F.col("t.salt"))
        & (F.col("p.timestamp") >= F.col("t.timestamp") - F.expr(f"INTERVAL {bound}"))
        & (F.col("p.timestamp") <= F.col("t.timestamp") + F.expr(f"INTERVAL {bound}"))
    )
    joined = p.join(t, cond, "inner").select(
        *[F.col(f"p.{c}").alias(c) for c in CONTACT_FIELDS],
        *[F.col(f"t.{c}").alias(c) for c in ["transaction_id", "amount", "transaction_date", "transaction_type"]],
    )
    stream_to_folder(spark, joined, out, ckpt, "time_bounded_stream_join")
    return spark.read.schema(joined.schema).parquet(out)


def bounded_run_deadline(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                         source: TopicSource | None = None, deadline_s: float = DEFAULT_DEADLINE_S,
                         trigger: str = DEFAULT_TRIGGER, stop_when_drained: bool = True) -> DataFrame:
    """Run the consumer with one-minute triggers for at most `deadline_s` seconds, then stop it.

    The run also ends once the input is drained, unless `stop_when_drained` is off, as for
    a topic with lulls. Returns the rows it delivered.
    """
    out, ckpt = _work(spark, "bounded_run", work_dir)
    stream = enriched_topic(spark, source or feed_source(data_dir), ckpt)
    stream_to_folder(spark, stream, out, ckpt, "bounded_run_deadline", trigger=trigger, deadline_s=deadline_s,
                     stop_when_drained=stop_when_drained)
    return spark.read.schema(stream.schema).parquet(out)
