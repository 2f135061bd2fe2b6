"""Jobs on the output tables: reconcile them, find replayed rows, rebuild the keyed table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamweave.functions.payload import truncate_to_millis
from streamweave.schemas import ENRICHED_FIELDS, KEY_FIELD
from streamweave.session import new_work_dir, use_utc
from streamweave.sinks.stores import KeyedStore, rejected_count
from streamweave.sources.tables import read_table

LOG = logging.getLogger(__name__)


def reconcile(append: DataFrame, keyed: DataFrame) -> DataFrame:
    """Classify each transaction_id: append_only, keyed_only, both_equal, both_differ; NULL ids as no_key.

    Append rows are first counted per distinct row (time cut to the millisecond), so
    replayed copies collapse before the join with the keyed table.
    """
    values = [c for c in ENRICHED_FIELDS if c != KEY_FIELD]
    a = append.withColumn("transaction_date", truncate_to_millis(F.col("transaction_date")))
    distinct_rows = a.where(F.col(KEY_FIELD).isNotNull()).groupBy(KEY_FIELD, *values).agg(
        F.count(F.lit(1)).alias("_n")
    )
    k = keyed.select(KEY_FIELD, *[F.col(c).alias(f"_k_{c}") for c in values], F.lit(True).alias("_in_keyed"))
    joined = distinct_rows.join(k, KEY_FIELD, "full")
    equal = F.lit(True)
    for c in values:
        equal = equal & F.col(c).eqNullSafe(F.col(f"_k_{c}"))
    per_id = joined.groupBy(KEY_FIELD).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("append_rows"),
        F.coalesce(F.max("_in_keyed"), F.lit(False)).alias("in_keyed"),
        F.max(F.when(F.col("_n").isNotNull() & ~equal, 1).otherwise(0)).alias("_differs"),
    )
    status = (
        F.when(~F.col("in_keyed"), F.lit("append_only"))
        .when(F.col("append_rows") == 0, F.lit("keyed_only"))
        .when(F.col("_differs") == 1, F.lit("both_differ"))
        .otherwise(F.lit("both_equal"))
    )
    keyed_out = per_id.select(KEY_FIELD, "append_rows", "in_keyed", status.alias("status"))
    no_key = (
        append.where(F.col(KEY_FIELD).isNull())
        .agg(F.count(F.lit(1)).alias("append_rows"))
        .where(F.col("append_rows") > 0)
        .select(
            F.lit(None).cast("string").alias(KEY_FIELD),
            "append_rows",
            F.lit(False).alias("in_keyed"),
            F.lit("no_key").alias("status"),
        )
    )
    return keyed_out.unionByName(no_key)


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the append table with the keyed table per transaction id."""
    use_utc(spark)
    return reconcile(read_table(spark, data_dir, "append_store"), read_table(spark, data_dir, "keyed_store"))


def duplicate_rows(rows: DataFrame) -> DataFrame:
    """Rows held two or more times, with their count (NULLs equal, text exact)."""
    return rows.groupBy(*ENRICHED_FIELDS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def append_store_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the append-only table holds more than once, such as replayed batches."""
    use_utc(spark)
    return duplicate_rows(read_table(spark, data_dir, "append_store").select(*ENRICHED_FIELDS))


def rebuild_keyed_from_append(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write a keyed table recovered from the append table: one row per non-NULL transaction id.

    The log tells how many rows had no id and were left out.
    """
    use_utc(spark)
    rows = read_table(spark, data_dir, "append_store")
    keyed = KeyedStore(path or new_work_dir(spark, "keyed_store"))
    keyed.load_existing(rows)
    LOG.info("%d rows without a transaction id left out", rejected_count(rows).first()["rejected"])
    return keyed.read(spark)


# The same result stated in SQL (DuckDB dialect) over the append table.
APPEND_STORE_DUPLICATES_SQL = """
SELECT full_name, email, phone, address, transaction_id, amount, transaction_date, transaction_type,
       count(*) AS copies
FROM append_store
GROUP BY full_name, email, phone, address, transaction_id, amount, transaction_date, transaction_type
HAVING count(*) >= 2
"""

# The store reconciliation stated in SQL (DuckDB dialect) over both tables.
RECONCILE_STORES_SQL = """
WITH a AS (
  SELECT full_name, email, phone, address, transaction_id, amount,
         date_trunc('millisecond', transaction_date) AS transaction_date, transaction_type
  FROM append_store WHERE transaction_id IS NOT NULL),
per_id AS (
  SELECT a.transaction_id, count(*) AS append_rows,
         bool_or(NOT (a.full_name IS NOT DISTINCT FROM k.full_name AND a.email IS NOT DISTINCT FROM k.email
                  AND a.phone IS NOT DISTINCT FROM k.phone AND a.address IS NOT DISTINCT FROM k.address
                  AND a.amount IS NOT DISTINCT FROM k.amount
                  AND a.transaction_date IS NOT DISTINCT FROM k.transaction_date
                  AND a.transaction_type IS NOT DISTINCT FROM k.transaction_type)) AS differs
  FROM a LEFT JOIN keyed_store k ON a.transaction_id = k.transaction_id
  GROUP BY a.transaction_id)
SELECT coalesce(per_id.transaction_id, k.transaction_id) AS transaction_id,
       coalesce(per_id.append_rows, 0) AS append_rows,
       k.transaction_id IS NOT NULL AS in_keyed,
       CASE WHEN k.transaction_id IS NULL THEN 'append_only'
            WHEN per_id.transaction_id IS NULL THEN 'keyed_only'
            WHEN per_id.differs THEN 'both_differ'
            ELSE 'both_equal' END AS status
FROM per_id FULL JOIN keyed_store k ON per_id.transaction_id = k.transaction_id
UNION ALL
SELECT NULL, count(*), false, 'no_key' FROM append_store WHERE transaction_id IS NULL HAVING count(*) > 0
"""
