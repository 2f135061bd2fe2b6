"""The enrichment join against a brute-force reading of the same rules, on built and odd rows."""

import json
import os
from collections import Counter

import pyarrow.parquet as pq

from streamweave.operators.records import transaction_rows
from streamweave.plans import enrich
from streamweave.schemas import ENRICHED_FIELDS

from tests.helpers import bag, feed_frame, message, profile, transaction, write_feed


def _brute_force_pairs(rows, topic="acct_activity"):
    """Pairs (profile row, transaction row) by the consumer's rules, in plain Python."""
    positions = {}
    for key, value, top, partition, offset, _ts, _tt in rows:
        if top == topic:
            positions[(partition, offset)] = value
    profiles, transactions = [], []
    for value in positions.values():
        if value is None:
            continue
        try:
            text = value.decode("utf-8")
        except UnicodeDecodeError:
            continue
        try:
            doc = json.loads(text)
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            doc = {}
        if "uuid" in text and isinstance(doc.get("uuid"), str):
            profiles.append(doc)
        if "profile_uuid" in text and isinstance(doc.get("profile_uuid"), str):
            transactions.append(doc)
    out = Counter()
    for t in transactions:
        for p in profiles:
            if p["uuid"] == t["profile_uuid"]:
                out[(p.get("full_name"), p.get("email"), t.get("transaction_id"))] += 1
    return out


def test_join_rules_on_built_rows(spark, scratch_dir):
    rows = [
        message(profile("a", email="first@example.com"), offset=0),
        message(transaction("t1", "a"), offset=1),
        message(transaction("t1", "a"), offset=1),  # the same position landed twice
        message(profile("a", email="second@example.com"), offset=2),  # re-sent profile version
        message(transaction("t2", "A"), offset=3),  # id in other case: no match
        message(transaction("t3", None), offset=4),  # NULL owner never matches
        message(profile(None), offset=5),
        message(transaction("t4", "b"), partition=1, offset=0),  # arrives before its profile
        message(profile("b"), partition=1, offset=1),
        message(transaction("t5", "zzz"), partition=1, offset=2),  # profile never sent
        message('{"uuid": "a", "cut', partition=1, offset=3),
        message(None, partition=1, offset=4),
        message(profile("b"), topic="acct_activity_retry", offset=9),  # other topic
    ]
    folder = write_feed(spark, rows, scratch_dir)
    got = enrich.enrich_feed_batch(spark, folder)
    assert got.columns == ENRICHED_FIELDS
    assert bag(got, ["full_name", "email", "transaction_id"]) == _brute_force_pairs(rows)
    assert got.count() == 3


def test_join_on_odd_tables_matches_brute_force(spark, data_root):
    odd = os.path.join(data_root, "odd")
    table = pq.read_table(os.path.join(odd, "feed_messages.parquet")).to_pylist()
    rows = [(r["key"], r["value"], r["topic"], r["partition"], r["offset"], r["timestamp"], 0) for r in table]
    got = enrich.enrich_feed_batch(spark, odd)
    assert bag(got, ["full_name", "email", "transaction_id"]) == _brute_force_pairs(rows)


def test_keep_orphans_keeps_every_transaction(spark, scratch_dir):
    rows = [
        message(profile("a"), offset=0),
        message(transaction("t1", "a"), offset=1),
        message(transaction("t2", "x"), offset=2),
        message(transaction("t3", None), offset=3),
    ]
    folder = write_feed(spark, rows, scratch_dir)
    got = {r.transaction_id: r.profile_found for r in enrich.enrich_keep_orphans(spark, folder).collect()}
    assert got == {"t1": True, "t2": False, "t3": False}


def _python_kind(value):
    if value is None or value == b"":
        return "invalid"
    try:
        doc = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "invalid"
    if not isinstance(doc, dict):
        return "invalid"
    if "profile_uuid" in doc:
        return "transaction"
    return "profile" if "uuid" in doc else "other"


def test_salted_join_equals_plain_join(spark, data_root):
    odd = os.path.join(data_root, "odd")
    plain = enrich.enrich_feed_batch(spark, odd)
    salted = enrich.enrich_feed_batch(spark, odd, hot_share=0.01, salts=4)
    assert salted.columns == plain.columns
    assert bag(salted) == bag(plain)


def test_a_message_is_parsed_once_however_it_is_filtered(spark, capsys):
    transaction_rows(feed_frame(spark, [message(transaction("t1", "a"))])).where("profile_uuid is not null").explain()
    assert capsys.readouterr().out.count("from_json") == 1
