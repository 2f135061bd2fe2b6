"""Routing and parsing of message payloads, including damaged and oddly shaped messages."""

import datetime as dt

from pyspark.sql import functions as F

from streamweave.functions.payload import message_kind, parse_transaction, payload_text
from streamweave.operators.records import identified_profiles, profile_rows, transaction_rows

from tests.helpers import bag, feed_frame, message, profile, transaction

ROUTING = [
    ('{"uuid":"p1","full_name":"A"}', True, False, "profile"),
    ('{"transaction_id":"t1","profile_uuid":"p1"}', True, True, "transaction"),
    ('{"uuid":"p2","email":"profile_uuid@example.com"}', True, True, "profile"),
    ('{"note":"uuid"}', True, False, "other"),
    ('{"UUID":"p3"}', False, False, "other"),
    ('{"uuid":"p4",', True, False, "invalid"),
    ('[{"uuid":"x"}]', True, False, "invalid"),
    ("", False, False, "invalid"),
    (None, False, False, "invalid"),
    ('{"profile_uuid":null}', True, True, "transaction"),
]


def test_routes_and_kinds(spark):
    rows = [message(text, offset=i) for i, (text, *_rest) in enumerate(ROUTING)]
    feed = feed_frame(spark, rows)
    profiles = {r.offset for r in profile_rows(feed).collect()}
    transactions = {r.offset for r in transaction_rows(feed).collect()}
    kinds = {
        r.offset: r.kind
        for r in feed.select("offset", message_kind(payload_text("value")).alias("kind")).collect()
    }
    for i, (_text, as_profile, as_transaction, kind) in enumerate(ROUTING):
        assert (i in profiles) == as_profile, ROUTING[i]
        assert (i in transactions) == as_transaction, ROUTING[i]
        assert kinds[i] == kind, ROUTING[i]


def test_invalid_utf8_is_invalid_kind_and_never_fails(spark):
    feed = feed_frame(spark, [message(b'{"uuid":"\xff\xfe"}', offset=0)])
    kind = feed.select(message_kind(payload_text("value")).alias("k")).first().k
    assert kind == "invalid"
    assert profile_rows(feed).count() == 1


def test_field_names_are_read_once_to_classify_a_message(spark, capsys):
    feed = feed_frame(spark, [message('{"uuid":"p1"}')])
    feed.select(message_kind(payload_text("value")).alias("kind")).explain("codegen")
    code = [line for line in capsys.readouterr().out.splitlines() if line.startswith("/*")]
    assert sum("jsonObjectKeys(" in line for line in code) == 1


PARSES = [
    ('{"amount":5,"transaction_date":"2024-03-01 10:20:30"}', 5, dt.datetime(2024, 3, 1, 10, 20, 30)),
    ('{"amount":5,"transaction_date":"2024-03-01 10:20:30.123456"}', 5, dt.datetime(2024, 3, 1, 10, 20, 30, 123456)),
    ('{"amount":5,"transaction_date":"2024-03-01T10:20:30+07:00"}', 5, dt.datetime(2024, 3, 1, 3, 20, 30)),
    ('{"amount":5,"transaction_date":1700000000}', 5, dt.datetime(2023, 11, 14, 22, 13, 20)),
    ('{"amount":"5","transaction_date":"nope"}', None, None),
    ('{"amount":5.5,"transaction_date":"31/02/2026"}', None, None),
    ('{"amount":3000000000,"transaction_date":""}', None, None),
    ('{"amount":-7,"transaction_date":"2024-03-01"}', -7, dt.datetime(2024, 3, 1)),
]


def test_transaction_fields_null_per_field(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in PARSES], "j string")
    got = df.select(parse_transaction(F.col("j")).alias("t")).select("t.amount", "t.transaction_date").collect()
    for (text, amount, date), row in zip(PARSES, got):
        assert row.amount == amount, text
        assert row.transaction_date == date, text


def test_profile_non_string_values_kept_as_json_text(spark):
    # Made-up profile whose fields hold a number and an object.
    feed = feed_frame(spark, [message('{"uuid":"p","full_name":7,"email":{"a":[1,2]},"phone":null}')])
    row = profile_rows(feed).first()
    assert (row.uuid, row.full_name, row.email, row.phone, row.address) == ("p", "7", '{"a":[1,2]}', None, None)


def test_only_texts_that_can_hold_an_id_are_parsed_as_profiles(spark, capsys):
    # Made-up texts: plain, escaped and single-quoted names, and transactions.
    texts = ['{"uuid": "a"}', '{"\\u0075uid": "b", "note": "uuid"}', "{'uuid': 'c'}", '{ "uuid" : null}', '{"profile_uuid": "d"}',
             '{"profile_uuid": "e", "uuid": "f"}', '{"note": "uuid"}', '"uuid"', '{"uuid": "g"} x', None]
    feed = feed_frame(spark, [message(text, offset=i) for i, text in enumerate(texts)])
    found = identified_profiles(feed)
    assert bag(found) == bag(profile_rows(feed).where("uuid is not null"))
    assert {"a", "b", "f"} <= {r.uuid for r in found.collect()}
    found.explain()
    plan = capsys.readouterr().out
    assert "Contains" in plan and '"uuid"' in plan
