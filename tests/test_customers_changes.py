"""Jobs about customers and stored batches, on small tables and by laws over the odd ones."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from streamweave.plans import analytics, contacts, curated, customers
from streamweave.schemas import ENRICHED_SCHEMA, KEYED_FIELDS

from tests.helpers import T0, message, profile, transaction, write_feed

BATCHED = "run_seq long, batch_id long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ENRICHED_SCHEMA.fields)


@pytest.fixture()
def odd(data_root):
    return f"{data_root}/odd"


def test_customers_merge_their_profiles(spark, scratch_dir):
    """Invented people: a and b share a phone, b and c an email, d stands alone."""
    rows = [profile("c", "Ann  Lee", "x@example.com", None, "new"), profile("b", None, "X@example.com", "555-010-0100", None),
            profile("a", "A. Lee", None, "555-010-0100", "old"), profile("d", "Dan", "d@example.com", None, None)]
    sent = [message(r, offset=i, seconds=-60 * i) for i, r in enumerate(rows)]
    sent += [message(transaction(f"t{i}", owner, 10 * i, kind=kind), offset=10 + i)
             for i, (owner, kind) in enumerate([("a", "credit"), ("c", "credit"), ("b", "debit"), ("nobody", "debit")])]
    master = customers.customer_master(spark, write_feed(spark, sent, scratch_dir), f"{scratch_dir}/out")
    names = {r.uuid: r.name_norm for r in contacts.normalize_contacts(spark, scratch_dir).collect()}
    got = {r.customer_id: tuple(r)[1:] for r in master.collect()}
    assert got["a"][0] == 3 and got["a"][1] == names["c"] and got["a"][2] == "x@example.com"
    assert got["a"][4:] == ("new", 3, 10 - 20) and got["d"][4:] == (None, 0, 0)
    members = spark.read.parquet(f"{scratch_dir}/out/members")
    assert {r.uuid: r.customer_id for r in members.collect()} == {"a": "a", "b": "a", "c": "a", "d": "d"}


def test_customers_of_the_odd_feed(spark, odd):
    master = customers.customer_master(spark, odd)
    assert master.agg(F.sum("profiles")).first()[0] == curated.latest_profiles(spark, odd).count()
    for contact in ("email", "phone"):
        assert master.where(f"{contact} is not null").groupBy(contact).count().where("count > 1").isEmpty()


def test_statements_follow_on_and_end_with_the_net(spark, odd, scratch_dir):
    rows = customers.monthly_statements(spark, odd, f"{scratch_dir}/statements")
    sums = Counter()
    for r in curated.clean_transactions(spark, odd).collect():
        sums[r.profile_uuid, r.transaction_date.date().replace(day=1), r.transaction_type] += r.amount
    by_owner = {}
    for r in rows.collect():
        assert (r.credits, r.debits) == tuple(sums[r.profile_uuid, r.month, kind] for kind in ("credit", "debit"))
        by_owner.setdefault(r.profile_uuid, []).append(r)
    net = {r.profile_uuid: r.net for r in analytics.profile_spend_summary(spark, odd).collect()}
    assert set(net) == set(by_owner)
    for owner, months in by_owner.items():
        months.sort(key=lambda r: r.month)
        balance = 0
        for before, r in zip([None, *months], months):
            assert before is None or (before.month + dt.timedelta(days=31)).replace(day=1) == r.month
            assert r.opening_balance == balance
            balance = r.closing_balance
        assert balance == net[owner]
    assert spark.read.parquet(f"{scratch_dir}/statements/month=2026-02-01").count() == rows.where("month = '2026-02-01'").count()
    with pytest.raises(ValueError):
        customers.check_balances(rows.withColumn("opening_balance", F.col("opening_balance") + 1))


def _tables(spark, folder, stored, history=()):
    """Stores with the same invented rows, and a history of (uuid, contact details)."""
    stored = spark.createDataFrame(stored, ENRICHED_SCHEMA)
    stored.write.parquet(f"{folder}/append_store.parquet")
    stored.where("transaction_id is not null").select(*KEYED_FIELDS).write.parquet(f"{folder}/keyed_store.parquet")
    spark.createDataFrame([(*h, T0) for h in history], "uuid string, full_name string, email string, phone string, address string, valid_from timestamp"
                          ).write.parquet(f"{folder}/profile_history.parquet")


def test_owner_ids_come_back(spark, scratch_dir):
    ann, bob, twin = ("Ann", "a@x.org", "1", "x"), ("Bob", "b@x.org", "2", "y"), ("Eve", "e@x.org", "3", "z")
    write_feed(spark, [message(transaction("t1", "a")), message(profile("b", *bob), offset=1), message(profile("b", *ann), offset=2),
                       message(profile("e1", *twin), offset=3)], scratch_dir)
    rows = [(*c, tid, 1, T0, "debit") for tid, c in {"t1": bob, "t2": bob, "t3": twin, "t4": ("Bob", None, "2", "y"), "t5": ann}.items()]
    _tables(spark, scratch_dir, rows, [("e2", *twin), ("b", *bob), ("b", *bob)])
    got = {r.transaction_id: (r.profile_uuid, r.matched_by) for r in customers.restore_owner_ids(spark, scratch_dir, f"{scratch_dir}/out").collect()}
    assert got == {"t1": ("a", "transaction"), "t2": ("b", "contact"), "t3": (None, "ambiguous"), "t4": (None, "none"), "t5": ("b", "contact")}
    assert {r.matched_by: r["count"] for r in spark.read.parquet(f"{scratch_dir}/out/matches").collect()} == Counter(m for _, m in got.values())


def test_erased_profiles_leave_both_stores_and_the_history(spark, scratch_dir):
    write_feed(spark, [message(transaction("t1", "a")), message(transaction("t2", "b"), offset=1),
                       message(profile("a", email="now@mail.test"), offset=2), message(profile("a", email="Once@x.org"), offset=0, partition=1, seconds=-9),
                       message(profile("b", email="b@x.org"), offset=3)], scratch_dir)
    # t1 is theirs; t2 is another's, whatever its address; t3 and the row without an id have an old address of theirs.
    rows = [("N", email, "1", "x", tid, 5, T0, "debit") for tid, email in
            [("t1", "b@x.org"), ("t2", "once@x.org"), ("t3", " ONCE@x.org"), (None, "past@x.org"), ("t4", None)]]
    _tables(spark, scratch_dir, rows, [("a", "N", "past@x.org", None, None), ("b", "N", "b@x.org", None, None)])
    out = f"{scratch_dir}/out"
    keyed = customers.erase_customers(spark, scratch_dir, out)
    assert {r.transaction_id: r.erased for r in keyed.collect()} == {"t1": True, "t2": False, "t3": True, "t4": False}
    append = spark.read.parquet(f"{out}/append_store")
    assert {r.transaction_id: r.full_name for r in append.collect()} == {"t1": None, "t2": "N", "t3": None, None: None, "t4": "N"}
    assert append.where("amount = 5").count() == 5
    assert [r.uuid for r in spark.read.parquet(f"{out}/profile_history").collect()] == ["b"]
