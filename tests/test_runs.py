"""Runs that follow each other, feeds in several files, late halves, and strict payload rules."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from streamweave.functions.payload import message_kind, parse_transaction
from streamweave.operators.components import components, edge_components
from streamweave.plans import pipeline
from streamweave.sinks.stores import AppendStore, AuditLog, KeyedStore
from streamweave.sources.topic import TopicSource
from streamweave.streaming import jobs
from streamweave.streaming.consumer import BothStores, consume

from tests.helpers import bag, feed_frame, message, profile, transaction, write_feed


def test_a_new_checkpoint_keeps_earlier_rows(spark, scratch_dir):
    append, keyed = AppendStore(f"{scratch_dir}/append"), KeyedStore(f"{scratch_dir}/keyed")
    stores = BothStores(append, keyed, AuditLog(f"{scratch_dir}/audit"))
    for run, (tid, amount) in enumerate([("t1", 1), ("t1", 2), ("t2", 3)]):
        rows = [message(profile("a")), message(transaction(tid, "a", amount), offset=1)]
        write_feed(spark, rows, f"{scratch_dir}/topic{run}")
        consume(spark, TopicSource(path=f"{scratch_dir}/topic{run}/*"), f"{scratch_dir}/checkpoint{run}", stores, trigger=None)
    assert sorted((r.transaction_id, r.amount) for r in append.read(spark).collect()) == [("t1", 1), ("t1", 2), ("t2", 3)]
    assert sorted((r.transaction_id, r.amount) for r in keyed.read(spark).collect()) == [("t1", 2), ("t2", 3)]


def test_streams_read_a_table_in_several_files(spark, scratch_dir):
    rows = [message(profile(f"p{i}"), offset=2 * i) for i in range(6)]
    rows += [message(transaction(f"t{i}", f"p{i}", 95_000), offset=2 * i + 1) for i in range(6)]
    write_feed(spark, rows, f"{scratch_dir}/one")
    feed_frame(spark, rows).repartition(4).write.parquet(f"{scratch_dir}/many/feed_messages.parquet")
    for job in (jobs.enrich_feed_stream, jobs.large_transaction_alerts_stream, jobs.topic_stream_source):
        one, many = bag(job(spark, f"{scratch_dir}/one")), bag(job(spark, f"{scratch_dir}/many"))
        assert one == many and sum(many.values()) >= 6


def test_bounded_join_keeps_late_pairs(spark, scratch_dir):
    """The pair was sent within a minute, but lands after messages sent weeks later."""
    day = 86_400
    path = f"{scratch_dir}/feed_messages.parquet"
    for part in ([message(profile("a"))], [message(profile("z"), offset=1, seconds=30 * day)],
                 [message(profile("y"), offset=2, seconds=31 * day)], [message(transaction("t", "a"), offset=3, seconds=60)]):
        feed_frame(spark, part).coalesce(1).write.mode("append").parquet(path)
    assert jobs.time_bounded_stream_join(spark, scratch_dir).count() == 1


def test_folder_source_refuses_latest(spark, scratch_dir):
    with pytest.raises(ValueError):
        jobs.topic_stream_source(spark, scratch_dir, source=TopicSource(path=scratch_dir, starting_offsets="latest"))


def test_incomplete_dates_are_null(spark):
    dates = {"12:30": None, "2026": None, "202601": None, "2026-02-01 10:00:00": dt.datetime(2026, 2, 1, 10),
             "2026-02-01T10:00:00.5+01:00": dt.datetime(2026, 2, 1, 9, 0, 0, 500_000)}
    rows = spark.createDataFrame([(f'{{"transaction_date": "{d}"}}', d) for d in dates], "text string, d string")
    got = rows.select("d", parse_transaction(F.col("text"))["transaction_date"].cast("string").alias("t")).collect()
    assert {r.d: r.t and dt.datetime.fromisoformat(r.t) for r in got} == dates


def test_text_after_an_object_is_invalid(spark):
    rows = spark.createDataFrame([('{"uuid":"a"}',), ('{"uuid":"a"} tail',), ('{"uuid":"a"}{"uuid":"b"}',)], "text string")
    assert [r[0] for r in rows.select(message_kind(F.col("text"))).collect()] == ["profile", "invalid", "invalid"]


def test_a_long_chain_is_one_component(spark):
    nodes = spark.range(201).select(F.format_string("n%03d", "id").alias("node"))
    links = spark.range(200).select(F.explode(F.array(F.col("id"), F.col("id") + 1)).alias("n"), F.col("id").alias("link")).select(
        F.format_string("n%03d", "n").alias("node"), "link")
    assert {(r.label, r["count"]) for r in components(nodes, links).groupBy("label").count().collect()} == {("n000", 201)}


def test_components_of_a_small_graph_leave_few_files(spark):
    settings = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    known = set(folder.rglob("part-*"))
    edges = spark.range(50).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        assert {tuple(r) for r in edge_components(edges).collect()} == {(i, 0) for i in range(51)}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(set(folder.rglob("part-*")) - known) < 200


def test_tables_show_the_rows_of_every_run(spark, data_root, scratch_dir):
    counts = []
    for run in (3, 4):
        counts.append(pipeline.end_to_end_run(spark, f"{data_root}/sf0.001", run, f"{scratch_dir}/{run}", "two_runs").count())
    assert sum(counts) > 0
    assert spark.table("two_runs.append_store").count() == spark.table("two_runs.keyed_store").count() == sum(counts)
