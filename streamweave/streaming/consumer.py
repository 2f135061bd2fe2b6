"""The consumer: enrich the feed stream and deliver each micro-batch to both stores.

The stream join keeps both sides in state with no time bound, so a profile and a
transaction pair up whichever arrives first and however far apart; each pair is
emitted once, in the micro-batch where its later half arrives. Message
`transaction_date` is random within the year and is never used as event time.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from streamweave.functions.payload import TRANSACTION_MARKER, payload_text, routed
from streamweave.operators.records import enriched, identified_profiles, transaction_rows
from streamweave.operators.sketches import heavy_hitters
from streamweave.schemas import KEY_FIELD
from streamweave.session import use_disk_state
from streamweave.sinks.stores import AppendStore, AuditLog, KeyedStore, ensure_sink_tables, new_run, refresh_sink_tables
from streamweave.sources.topic import POSITION, TopicSource, once_in_stream, read_topic, read_topic_stream
from streamweave.streaming.runner import (
    DEFAULT_DEADLINE_S,
    DEFAULT_TRIGGER,
    guard_checkpoint,
    plan_fingerprint,
    run_bounded,
    run_sequence,
    start,
)

# Over how many state partitions the transactions of a busy owner spread.
OWNER_SALTS = 8
# The share of all transactions above which an owner is busy.
BUSY_SHARE = 0.005


def start_positions_latest(messages: DataFrame, start_time: dt.datetime) -> DataFrame:
    """Per topic partition, one past the greatest offset sent before `start_time`.

    This models a first start at 'latest' on a landed copy of the topic: what was in
    the topic when the consumer started is skipped. A partition with nothing before
    the start begins at its first offset.
    """
    before = F.when(F.col("timestamp") < F.lit(start_time), F.col("offset"))
    return messages.groupBy("partition").agg(
        F.coalesce(F.max(before) + 1, F.min("offset")).alias("start_offset")
    )


def start_positions(messages: DataFrame, position: str | dict[int, int], start_time: dt.datetime | None = None) -> DataFrame:
    """(partition, start_offset) for a landed topic: `earliest`, `latest` as of `start_time`, or given offsets.

    Partitions that a map of offsets leaves out are read from their first offset.
    """
    if isinstance(position, dict):
        return messages.sparkSession.createDataFrame(list(position.items()), "partition int, start_offset long")
    if position == "earliest":
        return messages.groupBy("partition").agg(F.min("offset").alias("start_offset"))
    if position == "latest" and start_time is not None:
        return start_positions_latest(messages, start_time)
    raise ValueError(f"a start is earliest, latest with a time, or offsets by partition, not {position!r}")


def resolve_start(spark: SparkSession, checkpoint: str, proposed: DataFrame) -> DataFrame:
    """The saved start positions of a checkpoint, or `proposed`, saved on first start.

    A restart with an existing checkpoint ignores any new start position.
    """
    path = f"{checkpoint}/_start_positions"
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        proposed.coalesce(1).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)


def positioned_stream(spark: SparkSession, source: TopicSource, starts: DataFrame | None) -> DataFrame:
    """The topic stream from the given per-partition start positions (all messages if None).

    The positions table has one row per topic partition at most, so it is broadcast. A
    partition without one, such as one added later, is read whole.
    """
    stream = read_topic_stream(spark, source)
    if starts is None:
        return stream
    joined = stream.join(F.broadcast(starts), "partition", "left")
    return joined.where(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))).drop("start_offset")


def busy_owners(spark: SparkSession, source: TopicSource, checkpoint: str, share: float = BUSY_SHARE) -> list[str]:
    """Owners with more than `share` of the transactions in the topic at a checkpoint's first start.

    There are at most 1/(0.75 * share). Join state is dealt by them, so they are saved and hold
    for later starts. They affect speed alone: an owner that gets busy later joins as any other.
    """
    path = f"{checkpoint}/_busy_owners"
    saved = spark.read.schema("key string")
    try:
        return sorted(r.key for r in saved.json(path).collect())
    except AnalysisException:
        text = payload_text("value")
        owners = read_topic(spark, source).where(routed(text, TRANSACTION_MARKER)).select(
            F.get_json_object(text, f"$.{TRANSACTION_MARKER}").alias("owner"))
        heavy_hitters(owners, "owner", share).select("key").coalesce(1).write.mode("overwrite").json(path)
        return sorted(r.key for r in saved.json(path).collect())


def salted(profiles: DataFrame, transactions: DataFrame, salts: int,
           busy: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Both sides of a stream join with a column `salt` that both must agree on.

    Streams get no adaptive splitting, and all rows of a key share one state partition. A
    transaction's salt comes from its position, and profiles, of which an owner has few, are
    copied to every salt; so one owner's transactions spread over `salts` partitions. With a
    list of `busy` owners, the others' rows have salt 0, and their profiles are kept once.
    """
    salt = F.pmod(F.xxhash64(*POSITION[1:]), F.lit(salts)).cast("int")
    copies = F.sequence(F.lit(0), F.lit(salts - 1))
    if busy is not None:
        salt = F.when(F.col("profile_uuid").isin(busy), salt).otherwise(F.lit(0))
        copies = F.when(F.col("uuid").isin(busy), copies).otherwise(F.array(F.lit(0)))
    return profiles.withColumn("salt", F.explode(copies)), transactions.withColumn("salt", salt)


def enriched_stream(messages: DataFrame, min_amount: int | None = None, salts: int = OWNER_SALTS,
                    repeats: bool = True, busy: list[str] | None = None) -> DataFrame:
    """The consumer's enrichment over a message stream, optionally only large amounts.

    Messages are parsed before repeated positions are dropped, so payloads aren't shuffled.
    A broker's topic has no repeats; without them, no positions are kept in state. Without a
    list of `busy` owners every owner is taken for one, which copies all profiles.
    """
    transactions = transaction_rows(messages).where(F.col("profile_uuid").isNotNull())
    if min_amount is not None:
        transactions = transactions.where(F.col("amount") >= F.lit(min_amount))
    profiles = identified_profiles(messages)
    if repeats:
        profiles, transactions = once_in_stream(profiles), once_in_stream(transactions)
    return enriched(*salted(profiles, transactions, salts, busy), also="salt")


def enriched_topic(spark: SparkSession, source: TopicSource, checkpoint: str, starts: DataFrame | None = None,
                   min_amount: int | None = None) -> DataFrame:
    """The enrichment of a topic's stream from given start positions, for the query of this checkpoint."""
    return enriched_stream(positioned_stream(spark, source, starts), min_amount, repeats=source.format != "kafka",
                           busy=busy_owners(spark, source, checkpoint))


@dataclass
class BothStores:
    """foreachBatch target: each micro-batch computed once, then appended, upserted and audited.

    The batch is persisted for its two writes and released afterwards; the first of them
    counts its rows. An audit row is written only after its store write succeeded. Rows with
    a NULL transaction_id go to the append table only and count as rejected by the keyed one.

    A run's batches replace those with the same run number and batch id. Without a number,
    every call is a run of its own and adds to what is stored.
    """

    append: AppendStore
    keyed: KeyedStore
    audit: AuditLog | None = None
    run: int | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run = new_run() if self.run is None else self.run
        counts = Observation()
        rows = batch.persist()
        try:
            counted = rows.observe(counts, F.count(F.lit(1)).alias("all"), F.count(KEY_FIELD).alias("keyed"))
            self.append.append(counted, batch_id, run)
            offered, keyed = counts.get.get("all", 0), counts.get.get("keyed", 0)
            if self.audit:
                self.audit.record(spark, "append", batch_id, offered, run)
            self.keyed.upsert(rows, batch_id, run)
            if self.audit:
                self.audit.record(spark, "keyed", batch_id, keyed, run, offered - keyed)
        finally:
            rows.unpersist()


def consume(
    spark: SparkSession,
    source: TopicSource,
    checkpoint: str,
    stores: BothStores,
    trigger: str | None = DEFAULT_TRIGGER,
    deadline_s: float | None = DEFAULT_DEADLINE_S,
    starts: DataFrame | None = None,
    name: str = "consume_to_both_stores",
    namespace: str | None = None,
):
    """Create absent tables, run the consumer into both stores, then stop it.

    Without a trigger it processes all that is there, however long that takes; with one
    it ends at the deadline, or once its input is drained. With a `namespace`, file-backed
    stores are also tables in it, which show the new rows afterwards. `starts` has the start
    position of partitions; those of the first start are saved and hold for later ones.
    """
    if namespace:
        ensure_sink_tables(spark, namespace, stores.append.path, stores.keyed.path)
    else:
        stores.append.ensure(spark)
        stores.keyed.ensure(spark)
    if starts is not None:
        starts = resolve_start(spark, checkpoint, starts)
    enriched_rows = enriched_topic(spark, source, checkpoint, starts)
    use_disk_state(spark)
    guard_checkpoint(spark, checkpoint, plan_fingerprint(name, enriched_rows))
    stores = replace(stores, run=run_sequence(spark, checkpoint))
    writer = enriched_rows.writeStream.foreachBatch(stores).option("checkpointLocation", checkpoint).queryName(name)
    try:
        return run_bounded(start(spark, writer.outputMode("append"), trigger), deadline_s if trigger else None)
    finally:
        if namespace:
            refresh_sink_tables(spark, namespace)


def stream_to_folder(
    spark: SparkSession,
    stream: DataFrame,
    path: str,
    checkpoint: str,
    name: str,
    trigger: str | None = None,
    deadline_s: float | None = None,
    output_mode: str = "append",
    stop_when_drained: bool = True,
):
    """Write a stream to a Parquet folder (exactly once via the sink's log) and run it bounded.

    A restart with another plan or folder is refused.
    """
    use_disk_state(spark)
    guard_checkpoint(spark, checkpoint, plan_fingerprint(name, stream, {"path": path, "mode": output_mode}))
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .queryName(name)
    )
    return run_bounded(start(spark, writer, trigger), deadline_s, stop_when_drained)
