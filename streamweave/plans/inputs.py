"""Shared first steps of the jobs: the landed feed, decoded and parsed once per position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamweave.operators.records import (
    classified,
    once_per_position,
    profile_rows,
    transaction_rows,
)
from streamweave.schemas import DEFAULT_TOPIC
from streamweave.session import use_utc
from streamweave.sources.tables import read_table
from streamweave.sources.topic import feed_messages

FEED_TABLE = "feed_messages"


def raw_feed(spark: SparkSession, data_dir: str, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """The landed feed of one topic, copies of a position not yet removed."""
    use_utc(spark)
    feed = read_table(spark, data_dir, FEED_TABLE)
    if topic is not None:
        feed = feed.where(F.col("topic") == F.lit(topic))
    return feed


def messages(spark: SparkSession, data_dir: str, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """One row per message (position) of the topic."""
    use_utc(spark)
    return feed_messages(read_table(spark, data_dir, FEED_TABLE), topic)


def profiles(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Profile-routed rows, parsed, one per position.

    Routing and parsing are narrow, so they run before the dedupe shuffle, which then
    moves parsed fields instead of raw payloads.
    """
    return once_per_position(profile_rows(raw_feed(spark, data_dir), keep))


def transactions(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Transaction-routed rows, parsed, one per position."""
    return once_per_position(transaction_rows(raw_feed(spark, data_dir), keep))


def kinds(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Every landed message of the topic with its kind by field names.

    Copies of a position are still there: callers reduce the payload to what they need
    and drop copies then, so no payload is shuffled for it.
    """
    return classified(raw_feed(spark, data_dir), keep)
