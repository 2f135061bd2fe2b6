"""Curated tables from the feed: clean transactions, current profiles, profile history,
and the enrichments built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamweave.functions.payload import normalized_type
from streamweave.operators.latest import latest_per_key
from streamweave.plans import inputs
from streamweave.schemas import CONTACT_FIELDS, TRANSACTION_TYPES
from streamweave.sinks.tables import write_table

POSITION = ["partition", "offset"]
ORDER = ["timestamp", "partition", "offset"]
CLEAN_FIELDS = ["transaction_id", "profile_uuid", "amount", "transaction_date", "transaction_type"]


def valid_transactions(rows: DataFrame) -> DataFrame:
    """Typed transaction rows with every required field and a known type (normalized)."""
    kind = normalized_type(F.col("transaction_type"))
    return rows.where(
        F.col("transaction_id").isNotNull()
        & F.col("profile_uuid").isNotNull()
        & F.col("amount").isNotNull()
        & F.col("transaction_date").isNotNull()
        & kind.isin(TRANSACTION_TYPES)
    ).withColumn("transaction_type", kind)


def curate_transactions(rows: DataFrame) -> DataFrame:
    """Valid rows, one per transaction id: the latest message (time, partition, offset) wins.

    Validation runs first, so an invalid later version never hides a valid earlier one.
    """
    latest = latest_per_key(
        valid_transactions(rows),
        ["transaction_id"],
        ORDER,
        ["profile_uuid", "amount", "transaction_date", "transaction_type"],
    )
    return latest.select(*CLEAN_FIELDS, *POSITION, "timestamp")


def clean_transactions_with_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions plus `timestamp`, the send time of the kept message."""
    return curate_transactions(inputs.transactions(spark, data_dir, keep=["timestamp"]))


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated transactions every analytic job reads: typed, valid, latest per id."""
    return clean_transactions_with_time(spark, data_dir).drop("timestamp")


def clean_transactions(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write this run's table of curated transactions and return it."""
    return write_table(clean_rows(spark, data_dir), "clean_transactions", path)


def profile_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile row with an id, one per position, with its send time."""
    return inputs.profiles(spark, data_dir, keep=["timestamp"]).where(F.col("uuid").isNotNull())


def current_profiles(rows: DataFrame) -> DataFrame:
    """One row per profile id: latest contact fields and their message, counts, last sighting."""
    fields = F.struct(*CONTACT_FIELDS)
    latest = F.max(F.struct(*ORDER, *CONTACT_FIELDS)).alias("_best")
    grouped = rows.groupBy("uuid").agg(
        latest,
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct(fields).alias("versions"),
        F.max("timestamp").alias("last_seen"),
    )
    return grouped.select(
        "uuid", *[F.col(f"_best.{c}").alias(c) for c in CONTACT_FIELDS], "messages", "versions", "last_seen",
        *[F.col(f"_best.{c}").alias(c) for c in POSITION],
    )


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current profiles: one row per id, the most recently sent version winning."""
    return current_profiles(profile_versions(spark, data_dir))


def latest_profiles(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write this run's table of current profiles and return it."""
    return write_table(current_rows(spark, data_dir).drop(*POSITION), "latest_profiles", path)


def history_from_rows(rows: DataFrame) -> DataFrame:
    """Validity intervals of each profile's contact details, one row per change.

    A version starts at a profile's first row and wherever the four fields differ
    from the previous row (NULLs equal). The window is per profile id, whose rows
    are the few times that one profile was sent.
    """
    w = Window.partitionBy("uuid").orderBy(*ORDER)
    same = F.lit(True)
    for c in CONTACT_FIELDS:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    marked = rows.withColumn("_same", same).withColumn("_first", F.row_number().over(w) == 1)
    starts = marked.where(F.col("_first") | ~F.col("_same"))
    w2 = Window.partitionBy("uuid").orderBy(*ORDER)
    return starts.select(
        *POSITION,
        "uuid",
        F.col("timestamp").alias("valid_from"),
        F.lead("timestamp").over(w2).alias("valid_to"),
        *CONTACT_FIELDS,
    )


def profile_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full history of each profile's contact details as validity intervals."""
    return history_from_rows(profile_versions(spark, data_dir))


def enrich_latest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean transaction with its owner's current contact details, one row per id.

    Both sides are tables, so the join can split the rows of an owner who dominates.
    """
    tx = clean_transactions(spark, data_dir)
    profiles = latest_profiles(spark, data_dir).select("uuid", *CONTACT_FIELDS)
    joined = tx.join(profiles, tx["profile_uuid"] == profiles["uuid"], "inner")
    return joined.select(*CLEAN_FIELDS, *CONTACT_FIELDS)


def enrich_as_of_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean transaction with the profile version current when it was sent.

    Every profile row gets the interval until that profile's next row; a
    transaction matches the one interval holding its send time. The range join
    emits at most one row per transaction, so busy profiles never multiply rows.
    """
    tx = write_table(clean_transactions_with_time(spark, data_dir), "clean_transactions")
    w = Window.partitionBy("uuid").orderBy(*ORDER)
    versions = profile_versions(spark, data_dir).select(
        "uuid",
        F.col("timestamp").alias("profile_time"),
        F.lead("timestamp").over(w).alias("_until"),
        *CONTACT_FIELDS,
    )
    versions = write_table(versions, "profile_versions")
    cond = (
        (tx["profile_uuid"] == versions["uuid"])
        & (versions["profile_time"] <= tx["timestamp"])
        & (versions["_until"].isNull() | (tx["timestamp"] < versions["_until"]))
    )
    joined = tx.join(versions, cond, "left")
    return joined.select(*CLEAN_FIELDS, *CONTACT_FIELDS, "profile_time")


def duplicate_transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids sent in two or more messages, with disagreeing versions and amount spread."""
    rows = inputs.transactions(spark, data_dir, keep=["timestamp"]).where(
        F.col("transaction_id").isNotNull()
    )
    version = F.struct("profile_uuid", "amount", "transaction_date", "transaction_type")
    grouped = rows.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(version).alias("versions"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return grouped.where(F.col("copies") >= 2)


def transaction_date_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions dated after they were sent, or before the start of their send year."""
    rows = inputs.transactions(spark, data_dir, keep=["timestamp"]).where(
        F.col("transaction_date").isNotNull()
    )
    anomaly = F.when(F.col("transaction_date") > F.col("timestamp"), F.lit("future")).when(
        F.col("transaction_date") < F.date_trunc("year", "timestamp"), F.lit("before_year")
    )
    return rows.select(
        *POSITION,
        "transaction_id",
        "transaction_date",
        F.col("timestamp").alias("message_time"),
        anomaly.alias("anomaly"),
    ).where(F.col("anomaly").isNotNull())
