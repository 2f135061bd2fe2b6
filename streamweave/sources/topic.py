"""The feed topic as a batch table or an unbounded stream.

A topic message has the columns of a Kafka source: key, value, topic, partition,
offset, timestamp, timestampType. A landed copy of the topic may hold one message
twice (a batch landed twice); such copies share (topic, partition, offset), so every
reader keeps one row per position.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamweave.schemas import DEFAULT_TOPIC, FEED_SCHEMA

POSITION = ["topic", "partition", "offset"]


def feed_messages(feed: DataFrame, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Messages of one topic (all topics if None), each position once.

    The topic filter reaches the Parquet scan. The copies of a position are equal
    rows, so `distinct` keeps one per position, planned as a hash aggregate.
    """
    if topic is not None:
        feed = feed.where(F.col("topic") == F.lit(topic))
    return feed.distinct()


def read_feed(spark: SparkSession, path: str, topic: str | None = DEFAULT_TOPIC) -> DataFrame:
    """Batch read of a landed feed table, one row per message of the topic."""
    return feed_messages(spark.read.parquet(path), topic)


@dataclass
class TopicSource:
    """Where a streaming job reads the feed from.

    format "kafka" subscribes to a broker topic (servers are required);
    any file format ("parquet", ...) reads a folder, or a pattern of folders and files, with the
    topic columns, the offline stand-in for a broker. A broker's topic is read from
    "earliest", "latest" or a map of offsets, which must name every partition (-2 is its
    first offset, -1 its end). `max_per_trigger` caps records (Kafka) or files (folders)
    per micro-batch.
    """

    topic: str = DEFAULT_TOPIC
    format: str = "parquet"
    path: str | None = None
    servers: str | None = None
    starting_offsets: str | dict[int, int] = "earliest"
    max_per_trigger: int | None = None
    options: dict = field(default_factory=dict)


def start_option(source: TopicSource) -> str:
    """The start positions as a broker's reader takes them."""
    if isinstance(source.starting_offsets, dict):
        return json.dumps({source.topic: {str(partition): offset for partition, offset in source.starting_offsets.items()}})
    if source.starting_offsets not in ("earliest", "latest"):
        raise ValueError(f"a topic starts at earliest, latest or given offsets, not at {source.starting_offsets!r}")
    return source.starting_offsets


def read_topic_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """The topic as an unbounded table with the seven message columns.

    A broker delivers each position once; a landed folder may repeat some. Rows derived
    from it drop them with `once_in_stream`, best after parsing, so that no payload is
    shuffled for it.
    """
    if source.format == "kafka":
        if not source.servers:
            raise ValueError("a kafka source needs bootstrap servers")
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source.servers)
            .option("subscribe", source.topic)
            .option("startingOffsets", start_option(source))
        )
        if source.max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(source.max_per_trigger))
        for key, value in source.options.items():
            reader = reader.option(key, value)
        return reader.load()
    if not source.path:
        raise ValueError("a folder source needs a path")
    if source.starting_offsets != "earliest":
        raise ValueError("a folder has no latest position; give start positions to positioned_stream instead")
    reader = spark.readStream.format(source.format).schema(FEED_SCHEMA)
    if source.max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(source.max_per_trigger))
    for key, value in source.options.items():
        reader = reader.option(key, value)
    return reader.load(source.path).where(F.col("topic") == F.lit(source.topic))


def read_topic(spark: SparkSession, source: TopicSource) -> DataFrame:
    """What is in the topic now, as a batch table; positions may repeat. An absent folder has no messages."""
    if source.format == "kafka":
        reader = spark.read.format("kafka").option("kafka.bootstrap.servers", source.servers).option("subscribe", source.topic)
        return reader.options(**source.options).load()
    try:
        found = spark.read.format(source.format).schema(FEED_SCHEMA).options(**source.options).load(source.path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        found = spark.createDataFrame([], FEED_SCHEMA)
    return found.where(F.col("topic") == F.lit(source.topic))


def once_in_stream(rows: DataFrame) -> DataFrame:
    """Drop rows of one topic whose position was seen before.

    The state is exact and has no time bound: message times are not monotonic, so a
    watermark would drop copies and late messages alike.
    """
    return rows.dropDuplicates(POSITION[1:])
