"""Contact rules, identity components, the heavy-hitter summary and the synthetic generator."""

import datetime as dt
import re

from pyspark.sql import functions as F

from streamweave.functions.contacts import email_norm, mask_email, mask_phone, name_norm, phone_digits
from streamweave.operators.components import components
from streamweave.operators.sketches import heavy_hitters
from streamweave.plans import synthetic


def test_contact_rules(spark):
    # Made-up contact details for the test.
    rows = [
        ("  Zoë  van\n Dijk ", "  Ann@Example.COM ", "+1 (555) 123-4567 x89"),
        ("   ", "a@b@c", "555-1234"),
        (None, "no-at-sign", "1-555-123-4567"),
    ]
    df = spark.createDataFrame(rows, "n string, e string, p string")
    got = df.select(
        name_norm("n").alias("n"), email_norm(F.col("e")).alias("e"), phone_digits(F.col("p")).alias("p")
    ).collect()
    assert (got[0].n, got[0].e, got[0].p) == ("Zoë van Dijk", "ann@example.com", "5551234567")
    assert (got[1].n, got[1].e, got[1].p) == (None, None, None)
    assert (got[2].n, got[2].e, got[2].p) == (None, None, "5551234567")
    masked = df.select(mask_email(email_norm(F.col("e"))).alias("m"), mask_phone(phone_digits(F.col("p"))).alias("q")).first()
    assert (masked.m, masked.q) == ("a***@example.com", "***-***-4567")


def test_components_follow_links_transitively(spark):
    nodes = spark.createDataFrame([(n,) for n in "abcdefg"], "node string")
    links = spark.createDataFrame(
        [("a", "x"), ("b", "x"), ("b", "y"), ("d", "y"), ("e", "z"), ("f", "z"), ("c", None)], "node string, link string"
    ).where(F.col("link").isNotNull())
    got = {r.node: r.label for r in components(nodes, links).collect()}
    assert got == {"a": "a", "b": "a", "d": "a", "c": "c", "e": "e", "f": "e", "g": "g"}


def test_heavy_hitters_bounds(spark):
    keys = ["hot"] * 500 + ["warm"] * 30 + [f"k{i}" for i in range(2000)]
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(6)
    got = {r.key: r.est_messages for r in heavy_hitters(df, "key", 0.01).collect()}
    n = len(keys)
    assert "hot" in got and abs(got["hot"] - 500) <= n / 201
    assert all(k in ("hot", "warm") for k in got)


def test_heavy_hitters_read_their_input_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(key):
        read.add(1)
        return key

    keys = [None] * 50 + ["hot"] * 40 + [str(i) for i in range(60)]
    df = spark.createDataFrame([(k,) for k in keys], "key string").select(counted("key").alias("key"))
    assert [tuple(r) for r in heavy_hitters(df, "key", 0.1).collect()] == [("hot", 40.0)]
    assert read.value == len(keys)
    assert heavy_hitters(df.where("key is null"), "key", 0.1).count() == 0


UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def test_generator_invariants_and_partition_independence(spark):
    runs = spark.createDataFrame(
        [(1, 0, dt.datetime(2026, 3, 1), 11), (2, 1, dt.datetime(2026, 3, 1), 12), (3, 300, dt.datetime(2026, 6, 30, 12), 13)],
        "run_id long, num_profiles int, as_of timestamp, draw_key long",
    )
    profiles = synthetic.profiles_of_runs(runs)
    p = profiles.collect()
    assert sorted(r.run_id for r in p).count(1) == 0 and [r.run_id for r in p].count(2) == 1
    assert all(UUID4.match(r.uuid) and r.email.count("@") == 1 and "\n" in r.address for r in p)
    tx = synthetic.transactions_of_profiles(profiles).collect()
    as_of = {r.run_id: r.as_of for r in runs.collect()}
    assert all(dt.datetime(2026, 1, 1) <= t.transaction_date <= as_of[t.run_id] for t in tx)
    assert len({t.transaction_date.month for t in tx}) == 6
    per_profile = {}
    for t in tx:
        per_profile[t.profile_uuid] = per_profile.get(t.profile_uuid, 0) + 1
        assert 1000 <= t.amount <= 100000 and t.transaction_type in ("credit", "debit")
        assert UUID4.match(t.transaction_id)
    assert set(per_profile) == {r.uuid for r in p} and set(per_profile.values()) <= {1, 2, 3}
    assert len({t.transaction_id for t in tx}) == len(tx)
    again = synthetic.profiles_of_runs(runs.repartition(5)).select("uuid", "email").collect()
    assert sorted(again) == sorted((r.uuid, r.email) for r in p)
    messages = synthetic.run_messages(runs).where(F.col("run_id") == 3).collect()
    seqs = sorted(m.seq for m in messages)
    assert seqs == list(range(len(messages)))
    assert all(m.kind == "profile" for m in messages if m.seq < 300)
