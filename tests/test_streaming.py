"""The stream join equals the batch join for any split and arrival order, and survives restarts."""

import datetime as dt
import json
import os
import threading
import time

import pytest
from pyspark.sql import functions as F

from streamweave.operators.records import transaction_rows
from streamweave.plans import enrich
from streamweave.schemas import ENRICHED_SCHEMA, FEED_SCHEMA
from streamweave.session import JOB_CONF, STATE_STORE, use_disk_state
from streamweave.sinks.stores import AppendStore, AuditLog, KeyedStore
from streamweave.sources.topic import TopicSource, once_in_stream, read_topic, read_topic_stream, start_option
from streamweave.streaming import jobs
from streamweave.streaming.consumer import (
    OWNER_SALTS,
    BothStores,
    busy_owners,
    consume,
    enriched_stream,
    salted,
    stream_to_folder,
)
from streamweave.streaming.runner import PARTITIONS_PER_CORE, plan_fingerprint

from tests.helpers import T0, bag, feed_frame, message, profile, transaction, write_feed


def _land(spark, folder, batches, start=0):
    """Write each batch of rows as its own file, one after another."""
    for i, rows in enumerate(batches, start=start):
        feed_frame(spark, rows).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"seg{i:04d}"))


def _run(spark, topic_dir, out, ckpt):
    source = TopicSource(format="parquet", path=f"{topic_dir}/*", max_per_trigger=1)
    stream = enriched_stream(read_topic_stream(spark, source))
    stream_to_folder(spark, stream, out, ckpt, "enrich_test")
    return spark.read.schema(ENRICHED_SCHEMA).parquet(out)


BATCHES = [
    [message(transaction("t1", "a"), offset=0), message(profile("b"), partition=1, offset=0)],
    [message(profile("a"), offset=1), message(transaction("t2", "b"), partition=1, offset=1),
     message(transaction("t1", "a"), offset=0)],  # a position delivered again
    [message(transaction("t3", "a", date="2025-01-01 00:00:00"), offset=2),
     message(profile("a", email="new@example.com"), offset=3), message(transaction("t4", "nobody"), offset=4)],
]


def test_stream_equals_batch_in_any_order(spark, scratch_dir):
    topic = os.path.join(scratch_dir, "topic")
    _land(spark, topic, BATCHES)
    streamed = _run(spark, topic, os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt"))
    flat = [r for b in BATCHES for r in b]
    batch = enrich.enrich_feed_batch(spark, write_feed(spark, flat, os.path.join(scratch_dir, "tables")))
    assert bag(streamed) == bag(batch)
    assert streamed.count() == 5


def test_restart_keeps_join_state(spark, scratch_dir):
    topic = os.path.join(scratch_dir, "topic")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _land(spark, topic, BATCHES[:1])
    first = _run(spark, topic, out, ckpt).count()
    assert first == 0
    _land(spark, topic, BATCHES[1:], start=1)
    total = _run(spark, topic, out, ckpt)
    assert total.count() == 5
    assert total.where(F.col("transaction_id") == "t1").count() == 2


def test_topic_source_drops_repeated_positions(spark, scratch_dir):
    topic = os.path.join(scratch_dir, "topic")
    _land(spark, topic, BATCHES)
    source = TopicSource(format="parquet", path=f"{topic}/*", max_per_trigger=1)
    out = os.path.join(scratch_dir, "raw")
    stream_to_folder(spark, once_in_stream(read_topic_stream(spark, source)), out, os.path.join(scratch_dir, "c"), "raw_test")
    got = spark.read.schema(FEED_SCHEMA).parquet(out)
    assert got.count() == 7
    assert got.select("partition", "offset").distinct().count() == 7


def test_a_busy_owner_spreads_over_state_partitions(spark):
    rows = [(0, i, "busy") for i in range(400)]
    transactions = spark.createDataFrame(rows, "partition int, offset long, profile_uuid string")
    profiles = spark.createDataFrame([("busy",), ("other",)], "uuid string")
    left, right = salted(profiles, transactions, OWNER_SALTS)
    assert left.groupBy("uuid").count().where(f"count = {OWNER_SALTS}").count() == 2
    shares = [r["count"] for r in right.groupBy("salt").count().collect()]
    assert len(shares) == OWNER_SALTS and max(shares) < 100
    assert left.join(right, (left.uuid == right.profile_uuid) & (left.salt == right.salt)).count() == 400


def test_only_busy_owners_are_copied(spark, scratch_dir):
    rows = [message(transaction(f"t{i}", "busy" if i % 2 else f"o{i}"), offset=i) for i in range(1000)]
    _land(spark, f"{scratch_dir}/topic", [rows])
    source, ckpt = TopicSource(path=f"{scratch_dir}/topic/*"), f"{scratch_dir}/ckpt"
    assert busy_owners(spark, source, ckpt) == ["busy"]
    transactions = transaction_rows(read_topic(spark, source))
    profiles = transactions.select(F.col("profile_uuid").alias("uuid")).distinct()
    left, right = salted(profiles, transactions, OWNER_SALTS, ["busy"])
    assert left.count() == 500 + OWNER_SALTS
    assert right.where("profile_uuid = 'busy'").select("salt").distinct().count() == OWNER_SALTS
    assert left.join(right, (left.uuid == right.profile_uuid) & (left.salt == right.salt)).count() == 1000
    # State is dealt by the first start's owners, so later messages don't change them.
    _land(spark, f"{scratch_dir}/topic", [[message(transaction(f"u{i}", "late"), offset=1000 + i) for i in range(1000)]], start=1)
    assert busy_owners(spark, source, ckpt) == ["busy"]
    assert busy_owners(spark, TopicSource(path=f"{scratch_dir}/none/*"), f"{scratch_dir}/other") == []


def test_stores_of_a_stream_do_not_share_their_write_memory(spark):
    session = spark.newSession()
    session.conf.unset(STATE_STORE)
    use_disk_state(session)
    rocksdb = "spark.sql.streaming.stateStore.rocksdb"
    assert session.conf.get(f"{rocksdb}.boundedMemoryUsage") == "false"
    assert int(session.conf.get(f"{rocksdb}.writeBufferSizeMB")) * int(session.conf.get(f"{rocksdb}.maxWriteBufferNumber")) <= 32


def test_state_is_on_disk_unless_the_session_names_a_store(spark):
    session = spark.newSession()
    use_disk_state(session)
    assert session.conf.get(STATE_STORE) == JOB_CONF[STATE_STORE]
    session.conf.set(STATE_STORE, "another")
    use_disk_state(session)
    assert session.conf.get(STATE_STORE) == "another"
    session.conf.unset(STATE_STORE)
    use_disk_state(session)
    assert session.conf.get(STATE_STORE) == JOB_CONF[STATE_STORE]


def test_a_join_keeps_both_sides_in_one_store(spark, scratch_dir):
    _land(spark, f"{scratch_dir}/topic", BATCHES[:1])
    stream = enriched_stream(read_topic_stream(spark, TopicSource(path=f"{scratch_dir}/topic/*")))
    query = stream_to_folder(spark, stream, f"{scratch_dir}/out", f"{scratch_dir}/ckpt", "one_store")
    steps = query.lastProgress["stateOperators"]
    assert [s["numStateStoreInstances"] for s in steps] == [s["numShufflePartitions"] for s in steps] == [8] * 3


def test_state_partitions_are_bounded_by_the_cores(spark, scratch_dir):
    session = spark.newSession()
    use_disk_state(session)
    session.conf.set("spark.sql.shuffle.partitions", 1000)
    _land(session, f"{scratch_dir}/topic", BATCHES[:1])
    stream = once_in_stream(read_topic_stream(session, TopicSource(path=f"{scratch_dir}/topic/*")))
    query = stream_to_folder(session, stream, f"{scratch_dir}/out", f"{scratch_dir}/ckpt", "few_partitions")
    most = PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    assert [s["numShufflePartitions"] for s in query.lastProgress["stateOperators"]] == [most]
    assert session.conf.get("spark.sql.shuffle.partitions") == "1000"


def test_no_payload_is_shuffled(spark, scratch_dir, capsys):
    feed_frame(spark, BATCHES[0]).write.parquet(f"{scratch_dir}/topic")
    enriched_stream(read_topic_stream(spark, TopicSource(path=f"{scratch_dir}/topic"))).explain()
    exchanges = sources = 0
    raw = False
    # Operators are printed above their inputs, so parsing must stand between an exchange and a source.
    for line in capsys.readouterr().out.splitlines():
        exchanges += "Exchange" in line
        raw = "Exchange" in line or (raw and "from_json" not in line)
        if "StreamingRelation" in line:
            sources += 1
            assert not raw
    assert sources == 2 and exchanges >= 4


def test_a_changed_plan_is_refused_and_an_equal_one_resumes(spark, scratch_dir):
    topic, out, ckpt = (f"{scratch_dir}/{name}" for name in ("topic", "out", "ckpt"))
    _land(spark, topic, BATCHES)

    def run(min_amount, files):
        source = TopicSource(path=f"{topic}/*", max_per_trigger=files)
        stream_to_folder(spark, enriched_stream(read_topic_stream(spark, source), min_amount), out, ckpt, "alerts")
        return spark.read.schema(ENRICHED_SCHEMA).parquet(out).count()

    assert run(1000, 1) == 5
    with pytest.raises(ValueError, match="different query plan"):
        run(1001, 1)  # the same columns, another filter
    assert run(1000, 2) == 5


def test_fingerprints_survive_a_new_session(spark):
    def plan(session):
        return plan_fingerprint("q", session.range(5).select((F.col("id") + 1).alias("x")).where("x > 2"))

    assert plan(spark) == plan(spark.newSession())


STARTS = [message(profile("a"), offset=3), message(transaction("t1", "a"), offset=4),
          message(transaction("t2", "a"), partition=1, offset=7), message(transaction("t3", "a"), offset=5, seconds=60),
          message(profile("a", name="Later"), offset=6, seconds=61)]


@pytest.mark.parametrize("position, names", [
    ("earliest", {"t1": 2, "t2": 2, "t3": 2}),
    ("latest", {"t2": 1, "t3": 1}),  # nothing was sent before in partition 1, by its one message's time
    ({0: 5, 1: 8}, {"t3": 1}),
    ({0: 6}, {"t2": 1}),
])
def test_a_start_is_a_word_or_offsets(spark, scratch_dir, position, names):
    rows = [r[:5] + (r[5] + dt.timedelta(seconds=90),) + r[6:] if r[3] == 1 else r for r in STARTS]
    write_feed(spark, rows, scratch_dir)
    start = (T0 + dt.timedelta(seconds=30)).replace(tzinfo=dt.timezone.utc)
    work = f"{scratch_dir}/work"
    got = jobs.starting_offsets_latest(spark, scratch_dir, work, start, position)
    assert {r.transaction_id: r["count"] for r in got.groupBy("transaction_id").count().collect()} == names
    # A restart keeps its first start, whatever it is given.
    again = jobs.starting_offsets_latest(spark, scratch_dir, work, start, {0: 100, 1: 100})
    assert bag(again) == bag(got)


def test_unknown_starts_raise(spark, scratch_dir):
    write_feed(spark, STARTS, scratch_dir)
    with pytest.raises(ValueError):
        jobs.starting_offsets_latest(spark, scratch_dir, position="newest")
    with pytest.raises(ValueError):
        start_option(TopicSource(format="kafka", starting_offsets="newest"))
    assert json.loads(start_option(TopicSource(topic="t", format="kafka", starting_offsets={0: 5, 1: -2}))) == {"t": {"0": 5, "1": -2}}


def _consume(spark, folder, trigger=None, deadline_s=None, **more):
    stores = BothStores(AppendStore(f"{folder}/append"), KeyedStore(f"{folder}/keyed"), AuditLog(f"{folder}/audit"))
    source = TopicSource(path=f"{folder}/topic/*", max_per_trigger=1)
    return stores, consume(spark, source, f"{folder}/ckpt", stores, trigger, deadline_s, **more)


def test_the_log_counts_written_and_rejected_rows_of_each_batch(spark, scratch_dir):
    _land(spark, f"{scratch_dir}/topic", [*BATCHES, [message(transaction(None, "b"), partition=1, offset=5)]])
    stores, _ = _consume(spark, scratch_dir)
    log = stores.audit.read(spark)
    assert log.select("run_seq").distinct().count() == 1
    sums = {r.sink: (r.written, r.rejected) for r in log.groupBy("sink").agg(
        F.sum("rows_written").alias("written"), F.sum("rows_rejected").alias("rejected")).collect()}
    assert sums == {"append": (6, 0), "keyed": (5, 1)}
    assert stores.append.read(spark).count() == 6
    per_batch = {r.batch_id: r["count"] for r in spark.read.parquet(f"{scratch_dir}/append").groupBy("batch_id").count().collect()}
    assert per_batch == {r.batch_id: r.rows_written for r in log.where("sink = 'append' and rows_written > 0").collect()}


def test_tables_are_there_before_the_first_batch(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/topic/seg0")
    feed_frame(spark, []).write.mode("append").parquet(f"{scratch_dir}/topic/seg0")
    stores, _ = _consume(spark, scratch_dir, namespace="consumer_tables")
    assert stores.append.read(spark).count() == stores.keyed.read(spark).count() == 0
    _land(spark, f"{scratch_dir}/topic", BATCHES)
    _consume(spark, scratch_dir, namespace="consumer_tables")
    assert spark.table("consumer_tables.append_store").count() == 5
    assert spark.table("consumer_tables.keyed_store").count() == 3


def test_a_timed_run_takes_several_batches_and_ends_at_its_deadline(spark, scratch_dir):
    """More messages land after a lull; the run waits for them and ends at its deadline."""
    topic, out, ckpt = (f"{scratch_dir}/{name}" for name in ("topic", "out", "ckpt"))
    _land(spark, topic, BATCHES[:1])
    stream = enriched_stream(read_topic_stream(spark, TopicSource(path=f"{topic}/*", max_per_trigger=1)))
    landing = threading.Timer(8, _land, (spark, topic, BATCHES[1:], 1))
    landing.start()
    began = time.monotonic()
    query = stream_to_folder(spark, stream, out, ckpt, "timed", trigger="1 second", deadline_s=25, stop_when_drained=False)
    landing.join()
    assert 25 <= time.monotonic() - began < 40
    assert not query.isActive and not spark.streams.active
    assert len({p["batchId"] for p in query.recentProgress if p["numInputRows"]}) == 3
    assert spark.read.schema(ENRICHED_SCHEMA).parquet(out).count() == 5
