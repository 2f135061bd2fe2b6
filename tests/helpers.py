"""Helpers to build feed messages in tests and compare results as bags."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from streamweave.schemas import FEED_SCHEMA

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def message(value, partition=0, offset=0, seconds=0, topic="acct_activity", key=None):
    """A feed row. `value` may be a dict (encoded as JSON), text, bytes or None."""
    if isinstance(value, dict):
        value = json.dumps(value).encode("utf-8")
    elif isinstance(value, str):
        value = value.encode("utf-8")
    if isinstance(key, str):
        key = key.encode("utf-8")
    return (key, value, topic, partition, offset, T0 + dt.timedelta(seconds=seconds), 0)


def profile(uuid, name="Ann Lee", email="ann@example.com", phone="555-0100", address="1 Main St\nTown"):
    """A made-up profile record for tests."""
    return {"uuid": uuid, "full_name": name, "email": email, "phone": phone, "address": address}


def transaction(tid, owner, amount=1500, date="2026-02-01 10:00:00", kind="credit"):
    """A made-up transaction record for tests."""
    return {
        "transaction_id": tid,
        "profile_uuid": owner,
        "amount": amount,
        "transaction_date": date,
        "transaction_type": kind,
    }


def feed_frame(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def bag(df, columns=None):
    """Rows of a DataFrame as a multiset of tuples."""
    columns = columns or df.columns
    return Counter(tuple(r[c] for c in columns) for r in df.select(*columns).collect())


def write_feed(spark, rows, folder, name="feed_messages"):
    """Write rows as `<folder>/<name>.parquet` so jobs can read them as a table folder."""
    feed_frame(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
