"""Start, bound and stop streaming queries; guard checkpoints against changed plans."""

from __future__ import annotations

import hashlib
import io
import json
import re
import time
from contextlib import redirect_stdout

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from streamweave.sinks.stores import new_run

# Trigger of the consumer: process whatever has arrived once a minute.
DEFAULT_TRIGGER = "1 minute"
# Wall-clock budget of one bounded run, in seconds.
DEFAULT_DEADLINE_S = 300.0
# State partitions for each core of the cluster at a query's first start.
PARTITIONS_PER_CORE = 3


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """A processing-time trigger such as '1 minute', or None to drain what is available and stop."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start(spark: SparkSession, writer: DataStreamWriter, trigger: str | None) -> StreamingQuery:
    """Start a query with at most a few state partitions per core.

    Every micro-batch opens and saves each partition of each stateful step, however few rows
    it has. A checkpoint keeps the number of its first start; the session keeps its own.
    """
    conf, key = spark.conf, "spark.sql.shuffle.partitions"
    before = conf.get(key)
    conf.set(key, min(int(before), PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism))
    try:
        return with_trigger(writer, trigger).start()
    finally:
        conf.set(key, before)


def run_bounded(query: StreamingQuery, deadline_s: float | None = DEFAULT_DEADLINE_S,
                stop_when_drained: bool = True, poll_s: float = 0.5) -> StreamingQuery:
    """Wait for the query until it ends, the deadline passes or (optionally) its input is drained.

    The query is always stopped before returning: waiting alone would leave it running.
    A failure inside the query is raised here.
    """
    started = time.monotonic()
    try:
        while query.isActive:
            if deadline_s is not None and time.monotonic() - started >= deadline_s:
                break
            status = query.status
            if (
                stop_when_drained
                and query.lastProgress is not None
                and not status["isDataAvailable"]
                and not status["isTriggerActive"]
            ):
                break
            query.awaitTermination(poll_s)
    finally:
        query.stop()
    error = query.exception()
    if error is not None:
        raise error
    return query


def run_sequence(spark: SparkSession, checkpoint: str) -> int:
    """The number of the run that a checkpoint belongs to; runs started later have greater ones."""
    marker = f"{checkpoint}/_run"
    try:
        return spark.read.schema("run_seq long").json(marker).first()["run_seq"]
    except AnalysisException:
        run = new_run()
        spark.createDataFrame([(run,)], "run_seq long").coalesce(1).write.mode("overwrite").json(marker)
        return run


def analyzed_plan(df: DataFrame) -> str:
    """What a query computes, as text that is the same in every session.

    Ids that Spark generates are left out, and so is where a stream comes from: a topic may
    move, and batch sizes may change, while its query goes on.
    """
    conf, limit = df.sparkSession.conf, "spark.sql.debug.maxToStringFields"
    before = conf.get(limit)
    conf.set(limit, str(2**31 - 1))
    try:
        with redirect_stdout(io.StringIO()) as out:
            df.explain(extended=True)
    finally:
        conf.set(limit, before)
    plan = out.getvalue().split("== Analyzed Logical Plan ==")[1].split("== Optimized Logical Plan ==")[0]
    return re.sub(r"(_\d+)?#\d+L?", "", re.sub(r"StreamingRelation.*", "StreamingRelation", plan))


def plan_fingerprint(name: str, stream: DataFrame, settings: dict | None = None) -> str:
    """A digest of what a checkpoint belongs to: the query's name and plan, and settings outside the plan."""
    text = json.dumps({"name": name, "plan": analyzed_plan(stream), "settings": settings or {}}, sort_keys=True)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def guard_checkpoint(spark: SparkSession, checkpoint: str, fingerprint: str) -> None:
    """Refuse to resume a checkpoint written by a different plan; record the plan on first start."""
    marker = f"{checkpoint}/_plan"
    try:
        stored = spark.read.json(marker).collect()
    except AnalysisException:
        stored = []
    if stored:
        if stored[0]["fingerprint"] != fingerprint:
            raise ValueError(f"checkpoint {checkpoint} belongs to a different query plan; use a new checkpoint")
        return
    spark.createDataFrame([(fingerprint,)], "fingerprint string").coalesce(1).write.mode("overwrite").json(marker)
