"""Write rules of the append and keyed tables, provisioning, and store reconciliation."""

import datetime as dt

from pyspark.sql import functions as F

from streamweave.plans.stores import duplicate_rows, reconcile
from streamweave.schemas import ENRICHED_SCHEMA, KEYED_FIELDS
from streamweave.sinks.stores import AppendStore, KeyedStore, describe_sink_tables, ensure_sink_tables, rejected_count

T = dt.datetime(2026, 5, 1, 10, 0, 0, 123456)


def _rows(spark, rows):
    return spark.createDataFrame(rows, ENRICHED_SCHEMA)


def _row(tid, amount=100, email="a@example.com", ts=T):
    return ("Ann", email, "555", "1 Main St\nTown", tid, amount, ts, "credit")


def test_append_keeps_duplicates_and_replay_replaces_its_batch(spark, scratch_dir):
    store = AppendStore(path=f"{scratch_dir}/append")
    store.load_existing(_rows(spark, [_row("t0")]))
    batch = _rows(spark, [_row("t1"), _row("t1"), _row(None)])
    store.append(batch, 0)
    store.append(batch, 0)  # the same batch replayed
    got = store.read(spark)
    assert got.count() == 4
    assert got.where(F.col("transaction_id") == "t1").count() == 2
    assert got.where(F.col("transaction_date") == T).count() == 4  # microseconds kept


def test_keyed_upsert_later_batch_wins_and_null_keys_rejected(spark, scratch_dir):
    store = KeyedStore(f"{scratch_dir}/keyed")
    store.load_existing(_rows(spark, [_row("t0"), _row("t1", amount=1)]).select(*KEYED_FIELDS))
    batch = _rows(spark, [_row("t1", amount=2), _row("T1", amount=3), _row(None)])
    store.upsert(batch, 0)
    store.upsert(batch, 0)
    got = {r.transaction_id: r for r in store.read(spark).collect()}
    assert set(got) == {"t0", "t1", "T1"}
    assert got["t1"].amount == 2
    assert got["t1"].transaction_date == T.replace(microsecond=123000)
    assert rejected_count(batch).first().rejected == 1
    assert store.read(spark).columns == KEYED_FIELDS


def test_a_replaced_batch_is_written_by_one_task(spark, scratch_dir):
    """Else the files would be as many as batches times tasks."""
    batched = _rows(spark, [_row(f"t{i}") for i in range(240)]).repartition(8)
    batched = batched.withColumn("run_seq", F.lit(1).cast("long")).withColumn("batch_id", F.expr("int(substr(transaction_id, 2)) % 6").cast("long"))
    for store in (AppendStore(f"{scratch_dir}/append"), KeyedStore(f"{scratch_dir}/keyed")):
        store.replace_batches(batched)
        assert store.read(spark).count() == 240
        assert len(spark.read.parquet(store.path).inputFiles()) == 6


def test_ensure_tables_is_idempotent_and_keeps_rows(spark, scratch_dir):
    append = AppendStore(path=f"{scratch_dir}/a")
    append.load_existing(_rows(spark, [_row("t0")]))
    ensure_sink_tables(spark, "sinks_test", append.path, f"{scratch_dir}/k")
    ensure_sink_tables(spark, "sinks_test", append.path, f"{scratch_dir}/k")
    assert append.read(spark).count() == 1
    desc = {(r.table_name, r.column_name): (r.position, r.data_type, r.is_key) for r in describe_sink_tables(spark, "sinks_test").collect()}
    assert desc[("keyed_store", "transaction_id")] == (5, "string", True)
    assert desc[("append_store", "transaction_id")] == (5, "string", False)
    assert desc[("append_store", "transaction_date")][1] == "timestamp"


def test_reconcile_classifies_ids(spark):
    append = _rows(spark, [_row("eq"), _row("eq"), _row("diff", amount=1), _row("aonly"), _row(None)])
    keyed = _rows(spark, [
        _row("eq", ts=T.replace(microsecond=123000)), _row("diff", amount=2), _row("konly"),
    ]).select(*KEYED_FIELDS)
    got = {r.transaction_id: (r.append_rows, r.in_keyed, r.status) for r in reconcile(append, keyed).collect()}
    assert got == {
        "eq": (2, True, "both_equal"),
        "diff": (1, True, "both_differ"),
        "aonly": (1, False, "append_only"),
        "konly": (0, True, "keyed_only"),
        None: (1, False, "no_key"),
    }
    dups = duplicate_rows(append).collect()
    assert [(r.transaction_id, r.copies) for r in dups] == [("eq", 2)]
