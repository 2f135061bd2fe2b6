"""Account for what became of the feed's messages, and deliver again what is missing."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamweave.functions.payload import KIND_PROFILE, KIND_TRANSACTION
from streamweave.operators.records import enriched, once_per_position
from streamweave.plans import inputs
from streamweave.plans.curated import clean_transactions, current_rows, enrich_latest_profile
from streamweave.plans.feed import POSITION, validated
from streamweave.schemas import ENRICHED_FIELDS, KEY_FIELD
from streamweave.session import new_work_dir
from streamweave.sinks.stores import AppendStore, KeyedStore, new_run
from streamweave.sinks.tables import write_table
from streamweave.sources.tables import read_table
from streamweave.streaming.consumer import BothStores


def new_stores(spark: SparkSession, name: str) -> BothStores:
    """Both stores in a fresh folder."""
    base = new_work_dir(spark, name)
    return BothStores(AppendStore(f"{base}/append_store"), KeyedStore(f"{base}/keyed_store"))


def message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every message: one row per position with its outcome.

    `quarantined`; for transactions `enriched`, `no_owner` or `replaced` by a newer version;
    for profiles `current_profile` or `replaced`. Raises if a message is missing or counted twice.
    """
    bad = F.col("reason").isNotNull().alias("bad")
    judged = once_per_position(validated(spark, data_dir).select(*POSITION, "kind", bad))
    current = write_table(current_rows(spark, data_dir).select("uuid", *POSITION), "current_profiles")
    owners = current.select(F.col("uuid").alias("profile_uuid"), F.lit("enriched").alias("outcome"))
    transactions = clean_transactions(spark, data_dir).select(*POSITION, "profile_uuid").join(
        owners, "profile_uuid", "left")
    kept = transactions.select(
        *POSITION, F.lit(KIND_TRANSACTION).alias("kind"), F.coalesce("outcome", F.lit("no_owner")).alias("outcome")
    ).unionByName(current.select(*POSITION, F.lit(KIND_PROFILE).alias("kind"), F.lit("current_profile").alias("outcome")))
    outcome = F.when(F.col("bad"), F.lit("quarantined")).otherwise(F.coalesce("outcome", F.lit("replaced")))
    outcomes = write_table(
        judged.join(kept, [*POSITION, "kind"], "left").select(*POSITION, outcome.alias("outcome")), "message_outcomes")
    sent = inputs.raw_feed(spark, data_dir).select(*POSITION).distinct().count()
    if outcomes.count() != sent:
        raise ValueError(f"{outcomes.count()} outcomes for {sent} messages")
    return outcomes


def offset_ranges(spark: SparkSession, data_dir: str, since: str, until: str) -> dict[int, tuple[int, int]]:
    """Per topic partition, the first offset sent at or after each of two UTC times.

    One past the partition's last offset where nothing was sent so late.
    """
    def first_from(time: str) -> F.Column:
        late = F.when(F.col("timestamp") >= F.lit(time).cast("timestamp"), F.col("offset"))
        return F.coalesce(F.min(late), F.max("offset") + 1)

    ranges = inputs.raw_feed(spark, data_dir).groupBy("partition").agg(first_from(since), first_from(until))
    return {partition: (start, end) for partition, start, end in ranges.collect()}


def replay_offsets(spark: SparkSession, data_dir: str, ranges: dict[int, tuple[int, int]],
                   stores: BothStores | None = None) -> DataFrame:
    """Deliver the transactions sent in the given offsets once more, wherever their owners were sent.

    `ranges` holds, per topic partition, a start and an end offset, the end left out. Every
    replay adds to the stores, unless they have a run number to replace that run's rows.
    """
    inside = [(F.col("partition") == p) & (F.col("offset") >= start) & (F.col("offset") < end)
              for p, (start, end) in ranges.items()]
    transactions = inputs.transactions(spark, data_dir).where(reduce(or_, inside, F.lit(False)))
    profiles = inputs.profiles(spark, data_dir).where(F.col("uuid").isNotNull())
    rows = write_table(enriched(profiles, transactions.where(F.col("profile_uuid").isNotNull())), "replayed")
    (stores or new_stores(spark, "replay"))(rows, 0)
    return rows


def replay_offset_range(spark: SparkSession, data_dir: str, since: str = "2026-07-01",
                        until: str = "2026-08-01") -> DataFrame:
    """Deliver again what was sent from one UTC time until another, by offsets."""
    return replay_offsets(spark, data_dir, offset_ranges(spark, data_dir, since, until))


def missing_transactions(expected: DataFrame, append: DataFrame, keyed: DataFrame) -> DataFrame:
    """Expected rows whose transaction id one or both stores lack, and which: `missing_in`."""
    def ids(store: DataFrame, flag: str) -> DataFrame:
        return store.select(KEY_FIELD).distinct().withColumn(flag, F.lit(True))

    found = expected.join(ids(append, "_append"), KEY_FIELD, "left").join(ids(keyed, "_keyed"), KEY_FIELD, "left")
    missing_in = F.when(F.col("_append").isNull() & F.col("_keyed").isNull(), F.lit("both")).when(
        F.col("_append").isNull(), F.lit("append")).when(F.col("_keyed").isNull(), F.lit("keyed"))
    return found.select(*ENRICHED_FIELDS, missing_in.alias("missing_in")).where(F.col("missing_in").isNotNull())


def backfill_missing_transactions(spark: SparkSession, data_dir: str, stores: BothStores | None = None) -> DataFrame:
    """Deliver enriched transactions that never reached a store to each store that lacks them.

    `stores` are the targets, by default new ones that hold the missing rows alone. Every
    call adds to them, as a replay does.
    """
    missing = write_table(missing_transactions(
        enrich_latest_profile(spark, data_dir), read_table(spark, data_dir, "append_store"),
        read_table(spark, data_dir, "keyed_store")), "missing_transactions")
    stores = stores or new_stores(spark, "backfill")
    run = new_run() if stores.run is None else stores.run
    stores.append.append(missing.where("missing_in != 'keyed'"), 0, run)
    stores.keyed.upsert(missing.where("missing_in != 'append'"), 0, run)
    return missing
