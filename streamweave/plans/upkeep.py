"""Keep stored tables in order: profile history, contact details, batch partitions, write log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamweave.operators.latest import latest_per_key
from streamweave.plans.curated import clean_transactions, latest_profiles, profile_versions
from streamweave.schemas import CONTACT_FIELDS, KEY_FIELD, KEYED_FIELDS
from streamweave.session import new_work_dir, use_utc
from streamweave.sinks.stores import BASE_BATCH, BATCH, RUN, KeyedStore, new_run
from streamweave.sinks.tables import write_table
from streamweave.sources.tables import read_table


def merge_history(history: DataFrame, rows: DataFrame) -> DataFrame:
    """Merge profile rows, late ones included, into a history of contact details.

    Every stored version was seen at its `valid_from` and its `last_seen`, every new row at
    its `timestamp`. A version lasts while successive sightings agree, so a late row may split
    a stored one. At one instant the row with the greatest (partition, offset) counts, and a
    stored version only without such a row. The windows hold one profile's sightings each.
    """
    details = F.struct(*CONTACT_FIELDS).alias("details")
    none = F.lit(None).cast("timestamp")
    seen = rows.select("uuid", F.col("timestamp").alias("at"), F.lit(1).alias("fresh"), none.alias("since"),
                       "partition", "offset", details)
    for column in ("valid_from", "last_seen"):
        seen = seen.unionByName(history.select(
            "uuid", F.col(column).alias("at"), F.lit(0).alias("fresh"), F.col("valid_from").alias("since"),
            F.lit(0).alias("partition"), F.lit(0).alias("offset"), details))
    seen = latest_per_key(seen, ["uuid", "at"], ["fresh", "since", "partition", "offset"], ["details"])
    in_time = Window.partitionBy("uuid").orderBy("at")
    changed = ~F.col("details").eqNullSafe(F.lag("details").over(in_time))
    versions = seen.withColumn("changed", changed.cast("int")).withColumn(
        "version", F.sum("changed").over(in_time)).groupBy("uuid", "version").agg(
        F.min("at").alias("valid_from"), F.max("at").alias("last_seen"), F.first("details").alias("details"))
    until = F.lead("valid_from").over(Window.partitionBy("uuid").orderBy("valid_from"))
    return versions.select("uuid", "valid_from", until.alias("valid_to"), "last_seen", "details.*")


def check_history(history: DataFrame) -> None:
    """Raise unless closed intervals end where the next begins and each profile has one open."""
    ends = history.where(F.col("valid_to").isNotNull()).select("uuid", F.col("valid_to").alias("valid_from"))
    open_ones = history.groupBy("uuid").agg(F.count_if(F.col("valid_to").isNull()).alias("n")).where("n != 1")
    if not ends.join(history, ["uuid", "valid_from"], "left_anti").isEmpty() or not open_ones.isEmpty():
        raise ValueError("the history has gaps, or a profile without exactly one open interval")


def profile_history_merge(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the stored profile history with the feed's profiles merged in, and return it."""
    rows = profile_versions(spark, data_dir)
    merged = write_table(merge_history(read_table(spark, data_dir, "profile_history"), rows), "profile_history", path)
    check_history(merged)
    return merged


def refresh_keyed_contacts(spark: SparkSession, data_dir: str, store: KeyedStore | None = None,
                           run: int | None = None) -> DataFrame:
    """The keyed table with its owners' current contact details; `refreshed` tells what changed.

    The feed's curated transactions tell who owns a row. Changed rows are written to `store`
    as a batch of the given run, by default a new one, so that they replace what earlier runs
    wrote. Without a store they go to a new one.
    """
    use_utc(spark)
    owners = clean_transactions(spark, data_dir).select(KEY_FIELD, "profile_uuid")
    owned = write_table(read_table(spark, data_dir, "keyed_store").join(owners, KEY_FIELD, "left"), "owned_rows")
    now = latest_profiles(spark, data_dir).select(
        F.col("uuid").alias("profile_uuid"), F.struct(*CONTACT_FIELDS).alias("now"))
    joined = owned.join(now, "profile_uuid", "left")
    found = F.col("now").isNotNull()
    fields = [F.when(found, F.col(f"now.{c}")).otherwise(F.col(c)).alias(c) if c in CONTACT_FIELDS else F.col(c)
              for c in KEYED_FIELDS]
    changed = found & ~F.col("now").eqNullSafe(F.struct(*CONTACT_FIELDS))
    rows = write_table(joined.select(*fields, changed.alias("refreshed")), "refreshed_contacts")
    (store or KeyedStore(new_work_dir(spark, "keyed_store"))).upsert(
        rows.where("refreshed"), 0, new_run() if run is None else run)
    return rows


def differing_rows(one: DataFrame, other: DataFrame) -> DataFrame:
    """Keys whose rows differ between two readings of the keyed table, or stand in one only."""
    row = F.struct(*KEYED_FIELDS)
    sides = one.select(KEY_FIELD, row.alias("a")).join(other.select(KEY_FIELD, row.alias("b")), KEY_FIELD, "full")
    return sides.where(~F.col("a").eqNullSafe(F.col("b"))).select(KEY_FIELD)


def keyed_store_compaction(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fold the keyed table's base and later batches into the base of a new table.

    The new table is compared with the old reading row by row, and an error raised if they
    differ. Old partitions stay: they can go once readers use the new table.
    """
    use_utc(spark)
    base = read_table(spark, data_dir, "keyed_store").withColumn(RUN, F.lit(-1)).withColumn(BATCH, F.lit(BASE_BATCH))
    batches = base.unionByName(read_table(spark, data_dir, "keyed_batches"))
    values = [c for c in KEYED_FIELDS if c != KEY_FIELD]
    before = latest_per_key(batches, [KEY_FIELD], [RUN, BATCH], values).select(*KEYED_FIELDS)
    store = KeyedStore(path or new_work_dir(spark, "keyed_store"))
    store.load_existing(before)
    after = store.read(spark)
    if not differing_rows(before, after).isEmpty():
        raise ValueError(f"the compacted table in {store.path} reads differently")
    return after


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows logged and rows present for every batch, in either store, and how they compare."""
    batch = [RUN, BATCH]
    none, sinks = F.lit(None).cast("long"), ("append", "keyed")
    counts = read_table(spark, data_dir, "batch_audit").select(
        "sink", *batch, F.col("rows_written").alias("audited"), F.lit(0).cast("long").alias("present"))
    for sink in sinks:
        present = read_table(spark, data_dir, f"{sink}_batches").groupBy(*batch).agg(F.count("*").alias("present"))
        counts = counts.unionByName(present.select(F.lit(sink).alias("sink"), *batch, none.alias("audited"), "present"))
    per_sink = [F.struct(F.lit(sink).alias("sink"),
                         F.max(F.when(F.col("sink") == sink, F.col("audited"))).alias("rows_audited"),
                         F.coalesce(F.max(F.when(F.col("sink") == sink, F.col("present"))), F.lit(0)).alias("rows_present"))
                for sink in sinks]
    rows = counts.groupBy(*batch).agg(F.array(*per_sink).alias("sinks")).select(*batch, F.explode("sinks").alias("s"))
    logged, held = F.col("rows_audited"), F.col("rows_present")
    status = (F.when(logged.isNull(), F.when(held == 0, F.lit("absent")).otherwise(F.lit("not_audited")))
              .when(held == logged, F.lit("equal")).when(held < logged, F.lit("fewer")).otherwise(F.lit("more")))
    return rows.select("s.sink", *batch, "s.rows_audited", "s.rows_present").withColumn("status", status)


# Two of these results stated in SQL (DuckDB dialect) over the same tables.
KEYED_STORE_COMPACTION_SQL = """
WITH rows AS (
  SELECT -1 AS run_seq, -1 AS batch_id, * FROM keyed_store
  UNION ALL BY NAME SELECT * FROM keyed_batches),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY run_seq DESC, batch_id DESC) AS place FROM rows)
SELECT transaction_id, address, amount, email, full_name, phone, transaction_date, transaction_type
FROM ranked WHERE place = 1
"""

AUDIT_RECONCILIATION_SQL = """
WITH present AS (
  SELECT 'append' AS sink, run_seq, batch_id, count(*) AS n FROM append_batches GROUP BY ALL
  UNION ALL SELECT 'keyed', run_seq, batch_id, count(*) FROM keyed_batches GROUP BY ALL),
logged AS (SELECT DISTINCT sink, run_seq, batch_id, rows_written FROM batch_audit),
batches AS (
  SELECT run_seq, batch_id FROM present UNION SELECT run_seq, batch_id FROM logged),
wanted AS (SELECT sink, run_seq, batch_id FROM batches, (VALUES ('append'), ('keyed')) AS sinks(sink))
SELECT sink, run_seq, batch_id, rows_written AS rows_audited, coalesce(n, 0) AS rows_present,
       CASE WHEN rows_written IS NULL AND n IS NULL THEN 'absent'
            WHEN rows_written IS NULL THEN 'not_audited'
            WHEN coalesce(n, 0) = rows_written THEN 'equal'
            WHEN coalesce(n, 0) < rows_written THEN 'fewer'
            ELSE 'more' END AS status
FROM wanted LEFT JOIN logged USING (sink, run_seq, batch_id) LEFT JOIN present USING (sink, run_seq, batch_id)
"""
