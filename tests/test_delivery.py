"""What became of messages, replays and backfills, and the upkeep of stored tables, on small feeds."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamweave.operators.records import enrich_messages
from streamweave.plans import curated, delivery, enrich, inputs, synthetic, upkeep
from streamweave.schemas import CONTACT_FIELDS, ENRICHED_FIELDS, ENRICHED_SCHEMA, KEYED_FIELDS
from streamweave.sinks.stores import KeyedStore, new_run

from tests.helpers import T0, bag, feed_frame, message, profile, transaction, write_feed

HISTORY = "uuid string, valid_from timestamp, valid_to timestamp, last_seen timestamp, " + ", ".join(
    f"{c} string" for c in CONTACT_FIELDS)


@pytest.fixture()
def feed_dir(spark, scratch_dir):
    """Two versions of a profile and of a transaction, one without an owner, and a broken message."""
    values = [profile("a", email="old@example.com"), transaction("t1", "a", 1), transaction("t1", "a", 2),
              transaction("t2", "nobody"), "broken", profile("a", email="new@example.com"), transaction("t3", "a")]
    rows = [message(v, offset=i, seconds=i * 60) for i, v in enumerate(values)]
    return write_feed(spark, rows + rows[:2], scratch_dir)


def test_every_message_has_one_outcome(spark, feed_dir):
    got = {r.offset: r.outcome for r in delivery.message_outcomes(spark, feed_dir).collect()}
    assert got == {0: "replaced", 1: "replaced", 2: "enriched", 3: "no_owner", 4: "quarantined", 5: "current_profile",
                   6: "enriched"}


def test_adjoining_replays_give_the_whole_feed(spark, feed_dir):
    parts = [bag(delivery.replay_offsets(spark, feed_dir, {0: r})) for r in ((0, 2), (2, 6), (6, 7))]
    assert sum(parts, Counter()) == bag(enrich.enrich_feed_batch(spark, feed_dir))
    assert [sum(p.values()) for p in parts] == [2, 2, 2]
    ranges = delivery.offset_ranges(spark, feed_dir, "2026-03-01 12:01:30", "2026-04-01")
    assert ranges == {0: (2, 7)}


def test_backfill_finds_nothing_the_second_time(spark, feed_dir, scratch_dir):
    stored = spark.createDataFrame([("Ann", None, None, None, "t1", 5, T0, "credit")], ENRICHED_SCHEMA)
    stored.write.parquet(f"{scratch_dir}/append_store.parquet")
    stored.limit(0).select(*KEYED_FIELDS).write.parquet(f"{scratch_dir}/keyed_store.parquet")
    stores = delivery.new_stores(spark, "backfill-test")
    got = delivery.backfill_missing_transactions(spark, feed_dir, stores)
    assert {r.transaction_id: r.missing_in for r in got.collect()} == {"t1": "keyed", "t3": "both"}
    append = stores.append.read(spark).unionByName(stored)
    assert delivery.missing_transactions(got, append, stores.keyed.read(spark)).isEmpty()


def test_replays_add_up(spark, feed_dir):
    stores = delivery.new_stores(spark, "replay-test")
    one = delivery.replay_offsets(spark, feed_dir, {0: (0, 100)}, stores).count()
    two = delivery.replay_offsets(spark, feed_dir, {0: (0, 100)}, stores).count()
    assert one == two > 0
    assert stores.append.read(spark).count() == one + two
    assert stores.keyed.read(spark).count() == stores.append.read(spark).where("transaction_id is not null").select("transaction_id").distinct().count()


def test_refreshed_contacts_replace_those_of_a_later_run(spark, feed_dir, scratch_dir):
    rows = spark.createDataFrame([("Ann", "old@example.com", "1", None, "t1", 7, T0, "debit")], ENRICHED_SCHEMA)
    store = KeyedStore(f"{scratch_dir}/keyed")
    store.upsert(rows, 5, new_run())
    store.read(spark).write.parquet(f"{scratch_dir}/keyed_store.parquet")
    upkeep.refresh_keyed_contacts(spark, feed_dir, store)
    assert [(r.email, r.amount) for r in store.read(spark).collect()] == [("new@example.com", 7)]


def test_contacts_are_refreshed_once(spark, feed_dir, scratch_dir):
    rows = [("Ann", "old@example.com", "1", None, tid, 7, T0, "debit") for tid in ("t1", "unknown")]
    spark.createDataFrame(rows, ENRICHED_SCHEMA).select(*KEYED_FIELDS).write.parquet(f"{scratch_dir}/keyed_store.parquet")
    store = KeyedStore(f"{scratch_dir}/keyed")
    got = {r.transaction_id: (r.email, r.amount, r.refreshed) for r in
           upkeep.refresh_keyed_contacts(spark, feed_dir, store).collect()}
    assert got == {"t1": ("new@example.com", 7, True), "unknown": ("old@example.com", 7, False)}
    store.read(spark).write.parquet(f"{scratch_dir}/again/keyed_store.parquet")
    spark.read.parquet(f"{feed_dir}/feed_messages.parquet").write.parquet(f"{scratch_dir}/again/feed_messages.parquet")
    assert upkeep.refresh_keyed_contacts(spark, f"{scratch_dir}/again").where("refreshed").isEmpty()


def test_a_republished_feed_enriches_to_the_same_rows(spark, feed_dir):
    sent = synthetic.republish_clean_feed(spark, feed_dir).collect()
    assert sorted(r.position for r in sent) == list(range(4))
    assert max(r.position for r in sent if r.kind == "profile") < min(r.position for r in sent if r.kind == "transaction")
    again = enrich_messages(feed_frame(spark, [message(r.value, offset=r.position) for r in sent]))
    assert bag(again) == bag(curated.enrich_latest_profile(spark, feed_dir).select(*ENRICHED_FIELDS))


def _merged(history, rows):
    """The merge rule read plainly: sightings in time order, one version per run of equal details."""
    seen = {}
    for uuid, start, _, last, *details in history:
        for at in (start, last):
            seen.setdefault((uuid, at), []).append(((0, start, 0), details))
    for uuid, at, offset, *details in rows:
        seen.setdefault((uuid, at), []).append(((1, T0, offset), details))
    out = []
    for (uuid, at), found in sorted(seen.items()):
        details = max(found, key=lambda f: f[0])[1]
        if out and out[-1][0] == uuid and out[-1][4:] == details:
            out[-1][3] = at
            continue
        if out and out[-1][0] == uuid:
            out[-1][2] = at
        out.append([uuid, at, None, at, *details])
    return Counter(map(tuple, out))


def test_late_profiles_split_stored_versions(spark):
    draw = random.Random(5)
    rows = [(draw.choice("abc"), T0 + dt.timedelta(minutes=draw.randrange(40)), i, draw.choice(["Ann", None]),
             draw.choice(["x", "y"]), None, None) for i in range(90)]
    schema = "uuid string, timestamp timestamp, offset long, " + ", ".join(f"{c} string" for c in CONTACT_FIELDS)
    first, later = rows[:30], rows[30:]
    history = sorted(_merged([], first), key=str)
    fresh = spark.createDataFrame(later, schema).withColumn("partition", F.lit(0))
    merged = upkeep.merge_history(spark.createDataFrame(history, HISTORY), fresh)
    assert bag(merged) == _merged(history, later)
    upkeep.check_history(merged)
    assert bag(upkeep.merge_history(merged, fresh)) == bag(merged)
    with pytest.raises(ValueError):
        upkeep.check_history(merged.where("valid_to is not null"))


def test_a_connector_takes_the_keyed_rows(spark, scratch_dir):
    store = KeyedStore(format="parquet", options={"path": f"{scratch_dir}/connector"})
    store.upsert(spark.createDataFrame([("Ann", None, None, None, t, 1, T0, "credit") for t in ("t", None)], ENRICHED_SCHEMA), 0)
    assert [r.transaction_id for r in store.read(spark).collect()] == ["t"]


def test_messages_of_the_landed_feed_add_up(spark, sf_small):
    outcomes = delivery.message_outcomes(spark, sf_small)
    enriched = outcomes.where("outcome = 'enriched'").count()
    assert enriched == curated.enrich_latest_profile(spark, sf_small).count()
    assert outcomes.count() == inputs.messages(spark, sf_small).count()
