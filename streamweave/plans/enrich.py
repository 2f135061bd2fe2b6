"""The consumer's enrichment over the whole feed, and the jobs built on its join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from streamweave.functions.payload import format_timestamp, to_json_object
from streamweave.operators.records import enriched, join_profiles
from streamweave.operators.sketches import heavy_hitters
from streamweave.operators.skew import salted_inner_join
from streamweave.plans import inputs
from streamweave.schemas import CONTACT_FIELDS, ENRICHED_FIELDS, ENRICHED_SCHEMA, TRANSACTION_FIELDS
from streamweave.session import new_work_dir

POSITION = ["partition", "offset"]


def _sides(spark: SparkSession, data_dir: str, keep: list[str] | None = None):
    profiles = inputs.profiles(spark, data_dir, keep).where(F.col("uuid").isNotNull())
    transactions = inputs.transactions(spark, data_dir, keep)
    return profiles, transactions


def enrich_feed_batch(spark: SparkSession, data_dir: str, hot_share: float | None = None,
                      salts: int = 32) -> DataFrame:
    """Every transaction row paired with every profile row of its owner, eight columns.

    Parsing and routing are narrow; each side is shuffled once to drop repeated
    positions and once by the owner id for the join, where adaptive execution
    splits a dominant owner's partition across tasks. With `hot_share`, owners
    holding more than that share of transactions are found first (one bounded-memory
    pass) and their rows are salted over `salts` tasks instead.
    """
    profiles, transactions = _sides(spark, data_dir)
    transactions = transactions.where(F.col("profile_uuid").isNotNull())
    if hot_share is None:
        return enriched(profiles, transactions)
    hot = heavy_hitters(transactions, "profile_uuid", hot_share)
    joined = salted_inner_join(
        transactions.select(*TRANSACTION_FIELDS), "profile_uuid",
        profiles.select("uuid", *CONTACT_FIELDS), "uuid", hot, salts,
    )
    return joined.select(*ENRICHED_FIELDS)


def enrich_keep_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrichment as a left outer join: unmatched transactions kept once with NULL contacts."""
    profiles, transactions = _sides(spark, data_dir)
    joined = join_profiles(
        profiles.select("uuid", *CONTACT_FIELDS), transactions.select(*TRANSACTION_FIELDS), how="right"
    )
    return joined.select(
        *[F.col(f"p.{c}").alias(c) for c in CONTACT_FIELDS],
        *[F.col(f"t.{c}").alias(c) for c in ENRICHED_FIELDS[4:]],
        F.col("p.uuid").isNotNull().alias("profile_found"),
    )


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction messages whose profile id matches no profile anywhere in the feed."""
    profiles, transactions = _sides(spark, data_dir)
    ids = profiles.select(F.col("uuid").alias("profile_uuid"))
    return transactions.where(F.col("profile_uuid").isNotNull()).join(ids, "profile_uuid", "left_anti").select(
        *POSITION, *TRANSACTION_FIELDS
    )


def profiles_without_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles no transaction refers to, with their message count and last sighting."""
    profiles, transactions = _sides(spark, data_dir, keep=["timestamp"])
    per_profile = profiles.groupBy("uuid").agg(
        F.count(F.lit(1)).alias("messages"), F.max("timestamp").alias("last_seen")
    )
    referenced = transactions.where(F.col("profile_uuid").isNotNull()).select(
        F.col("profile_uuid").alias("uuid")
    ).distinct()
    return per_profile.join(referenced, "uuid", "left_anti")


# Wait buckets: name and lower bound in seconds, the lower bound inclusive.
WAIT_BUCKETS = [
    ("under_1m", 0),
    ("1m_1h", 60),
    ("1h_1d", 3600),
    ("1d_7d", 86400),
    ("7d_30d", 7 * 86400),
    ("over_30d", 30 * 86400),
]


def join_wait_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the first half of each matched pair waited for its partner, bucketed."""
    profiles, transactions = _sides(spark, data_dir, keep=["timestamp"])
    joined = join_profiles(
        profiles.select("uuid", "timestamp"),
        transactions.where(F.col("profile_uuid").isNotNull()).select("profile_uuid", "timestamp"),
    )
    p_ts, t_ts = F.col("p.timestamp"), F.col("t.timestamp")
    wait_us = F.abs(F.unix_micros(p_ts) - F.unix_micros(t_ts))
    bucket = None
    for name, lower in reversed(WAIT_BUCKETS):
        cond = wait_us >= F.lit(lower * 1_000_000)
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    return (
        joined.select(bucket.alias("bucket"), (p_ts <= t_ts).alias("profile_first"))
        .groupBy("bucket", "profile_first")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )


def encode_enriched(rows: DataFrame) -> DataFrame:
    """Enriched rows as JSON text: explicit nulls, amount as integer, full-precision time text."""
    fields = [
        format_timestamp(F.col(c)).alias(c) if c == "transaction_date" else F.col(c)
        for c in ENRICHED_FIELDS
    ]
    return rows.select("transaction_id", to_json_object(*fields).alias("json"))


def encode_enriched_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched feed serialized to JSON text for downstream topics or files."""
    return encode_enriched(enrich_feed_batch(spark, data_dir))


def write_by_day(rows: DataFrame, path: str) -> None:
    """Write enriched rows partitioned by UTC transaction day, replacing only the days present.

    Rows with no date land in the NULL-day partition. Dynamic partition overwrite
    makes a rerun replace its own days and leave the others alone. Rows are gathered by
    day, and a day's data is split over as many writers as its size asks for.
    """
    (
        rows.withColumn("txn_day", F.to_date("transaction_date"))
        .hint("rebalance", "txn_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("txn_day")
        .parquet(path)
    )


def read_by_day(spark: SparkSession, path: str) -> DataFrame:
    schema = StructType(ENRICHED_SCHEMA.fields + [StructField("txn_day", DateType())])
    return spark.read.schema(schema).parquet(path)


def write_enriched_by_day(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Enrich the feed, write it as a day-partitioned folder table, and read the table back."""
    out_dir = out_dir or new_work_dir(spark, "enriched_by_day")
    write_by_day(enrich_feed_batch(spark, data_dir), out_dir)
    return read_by_day(spark, out_dir)
