"""The two output tables of the consumer and their write rules.

The append table is a bag: every delivered row is kept, duplicates too. The keyed
table holds one row per transaction_id, a later write replacing an earlier one.
Both accept one micro-batch at a time with its run and batch id: batch ids start over
with every new checkpoint, so a run's sequence number, saved with its checkpoint, tells
its batches from those of other runs.

File-backed tables keep each batch in its own `run_seq=R/batch_id=N` partition and write it
with dynamic partition overwrite, so replaying a batch after a failure replaces
that batch's rows instead of adding them again. The keyed table is read as the
latest batch's row per key: writes stay cheap appends, and `compact` folds the
batches into one base partition when the history grows. A relational append target
is reached through Spark's JDBC writer with caller-supplied connection details;
such an append is at-least-once, since a replayed batch cannot be recognized.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from streamweave.functions.payload import truncate_to_millis
from streamweave.operators.latest import latest_per_key
from streamweave.schemas import ENRICHED_FIELDS, ENRICHED_SCHEMA, KEY_FIELD, KEYED_FIELDS, KEYED_SCHEMA

RUN, BATCH = "run_seq", "batch_id"
# Batch id under which rows that predate the first micro-batch are kept.
BASE_BATCH = -1


def new_run() -> int:
    """A number for a run of its own; runs started later have greater ones."""
    return time.time_ns() // 1_000_000


def _with_batch(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField(RUN, LongType()), StructField(BATCH, LongType())])


def _write_batch(df: DataFrame, path: str, batch_id: int, run: int = 0) -> None:
    _write_batches(df.withColumn(RUN, F.lit(run).cast("long")).withColumn(BATCH, F.lit(batch_id).cast("long")), path)


def _by_batch(df: DataFrame) -> DataFrame:
    """Rows of many batches brought together, or each task would write a file to every batch."""
    return df.hint("rebalance", RUN, BATCH)


def _write_batches(df: DataFrame, path: str) -> None:
    """Replace the batches that `df` has rows of; others stay."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(RUN, BATCH)
        .parquet(path)
    )


@dataclass
class AppendStore:
    """The append-only table: a Parquet folder (`path`) or a JDBC table (`jdbc_url`, `table`)."""

    path: str | None = None
    jdbc_url: str | None = None
    table: str | None = None
    jdbc_options: dict = field(default_factory=dict)
    connections: int = 4
    batch_size: int = 1000

    def append(self, rows: DataFrame, batch_id: int, run: int = 0) -> None:
        """Add the batch's rows, every duplicate kept; a replay of the run's batch replaces it."""
        rows = rows.select(*ENRICHED_FIELDS)
        if self.jdbc_url:
            (
                rows.write.format("jdbc")
                .option("url", self.jdbc_url)
                .option("dbtable", self.table)
                .option("numPartitions", str(self.connections))
                .option("batchsize", str(self.batch_size))
                .options(**self.jdbc_options)
                .mode("append")
                .save()
            )
            return
        _write_batch(rows, self.path, batch_id, run)

    def replace_batches(self, rows: DataFrame) -> None:
        """Write whole batches, told apart by their run and batch id; a folder is needed."""
        _write_batches(_by_batch(rows.select(*ENRICHED_FIELDS, RUN, BATCH)), self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.jdbc_url:
            return (
                spark.read.format("jdbc")
                .option("url", self.jdbc_url)
                .option("dbtable", self.table)
                .options(**self.jdbc_options)
                .load()
                .select(*ENRICHED_FIELDS)
            )
        return spark.read.schema(_with_batch(ENRICHED_SCHEMA)).parquet(self.path).select(*ENRICHED_FIELDS)

    def ensure(self, spark: SparkSession) -> None:
        """Create the table if it is absent; rows in it stay."""
        self.append(spark.createDataFrame([], ENRICHED_SCHEMA), BASE_BATCH)

    def load_existing(self, rows: DataFrame) -> None:
        """Import rows that predate the first micro-batch, as the base batch."""
        self.append(rows, BASE_BATCH)


def keyed_rows(rows: DataFrame) -> DataFrame:
    """Rows as the keyed table stores them: non-NULL key, one row per key, time in milliseconds.

    Among differing rows of one key, a fixed one (the greatest) is kept, so writing
    the same batch twice stores the same row.
    """
    stored = rows.where(F.col(KEY_FIELD).isNotNull()).withColumn(
        "transaction_date", truncate_to_millis(F.col("transaction_date"))
    )
    values = [c for c in KEYED_FIELDS if c != KEY_FIELD]
    one = stored.groupBy(KEY_FIELD).agg(F.max(F.struct(*values)).alias("_row"))
    return one.select(KEY_FIELD, *[F.col(f"_row.{c}").alias(c) for c in values])


@dataclass
class KeyedStore:
    """The keyed table, one row per transaction_id when read: a Parquet folder (`path`), or a
    store behind a Spark connector (`format`, `options`) that itself replaces rows by key, as
    wide-column stores do."""

    path: str | None = None
    format: str | None = None
    options: dict = field(default_factory=dict)

    def upsert(self, rows: DataFrame, batch_id: int, run: int = 0) -> None:
        """Write the batch's rows; NULL keys are not stored. A replay replaces the batch."""
        if self.format:
            keyed_rows(rows).write.format(self.format).options(**self.options).mode("append").save()
            return
        _write_batch(keyed_rows(rows), self.path, batch_id, run)

    def replace_batches(self, rows: DataFrame) -> None:
        """Write whole batches, one row per key in each, told apart by their run and batch id; a folder is needed."""
        _write_batches(_by_batch(rows.select(*KEYED_FIELDS, RUN, BATCH)), self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table: for every key, its row from the latest run and batch that wrote it."""
        if self.format:
            return spark.read.format(self.format).options(**self.options).load().select(*KEYED_FIELDS)
        stored = spark.read.schema(_with_batch(KEYED_SCHEMA)).parquet(self.path)
        values = [c for c in KEYED_FIELDS if c != KEY_FIELD]
        latest = latest_per_key(stored, [KEY_FIELD], [RUN, BATCH], values)
        return latest.select(*KEYED_FIELDS)

    def ensure(self, spark: SparkSession) -> None:
        """Create the table if it is absent; rows in it stay."""
        self.upsert(spark.createDataFrame([], ENRICHED_SCHEMA), BASE_BATCH)

    def load_existing(self, rows: DataFrame) -> None:
        """Import a keyed table's rows as the base batch."""
        self.upsert(rows.select(*KEYED_FIELDS), BASE_BATCH)

    def compact(self, spark: SparkSession, path: str) -> "KeyedStore":
        """Write the current table as the base batch of a new folder and return that store."""
        target = KeyedStore(path)
        _write_batch(self.read(spark), path, BASE_BATCH)
        return target


def rejected_count(rows: DataFrame) -> DataFrame:
    """Rows a keyed write refuses: those with a NULL key (one-row frame with `rejected`)."""
    return rows.agg(F.count(F.when(F.col(KEY_FIELD).isNull(), 1)).alias("rejected"))


@dataclass
class AuditLog:
    """One row per completed (sink, run, batch id) write: the rows written, and those the store rejected.

    Each entry is its own partition, written with dynamic overwrite, so a replayed
    batch leaves one entry.
    """

    path: str

    SCHEMA = StructType(
        [
            StructField("sink", StringType()),
            StructField(RUN, LongType()),
            StructField(BATCH, LongType()),
            StructField("rows_written", LongType()),
            StructField("rows_rejected", LongType()),
        ]
    )

    def record(self, spark: SparkSession, sink: str, batch_id: int, rows: int, run: int = 0, rejected: int = 0) -> None:
        entry = spark.createDataFrame([(sink, int(run), int(batch_id), int(rows), int(rejected))], self.SCHEMA)
        (
            entry.coalesce(1)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("sink", RUN, BATCH)
            .parquet(self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.SCHEMA).parquet(self.path).select(*self.SCHEMA.fieldNames())


# Names of the two output tables in a catalog namespace.
APPEND_TABLE = "append_store"
KEYED_TABLE = "keyed_store"
# The keyed table's batches; KEYED_TABLE itself is a view of the latest row per key.
KEYED_BATCHES = "keyed_store_batches"


def _ddl_columns(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def ensure_sink_tables(spark: SparkSession, namespace: str, append_path: str, keyed_path: str) -> None:
    """Create the namespace and both output tables if absent; existing ones are left alone.

    The append table and the keyed table's batches are Parquet, partitioned by run and
    batch; the keyed table is a view of them with one row per key, which it records in a
    property. Rows already in the folders are found. A failing statement raises.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{APPEND_TABLE}` "
        f"({_ddl_columns(_with_batch(ENRICHED_SCHEMA))}) USING parquet "
        f"PARTITIONED BY (`{RUN}`, `{BATCH}`) LOCATION '{append_path}'"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{KEYED_BATCHES}` "
        f"({_ddl_columns(_with_batch(KEYED_SCHEMA))}) USING parquet "
        f"PARTITIONED BY (`{RUN}`, `{BATCH}`) LOCATION '{keyed_path}'"
    )
    values = ", ".join(f"`{c}`" for c in KEYED_FIELDS if c != KEY_FIELD)
    latest = ", ".join(KEY_FIELD if c == KEY_FIELD else f"latest.`{c}`" for c in KEYED_FIELDS)
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS `{namespace}`.`{KEYED_TABLE}` TBLPROPERTIES ('primary_key' = '{KEY_FIELD}') AS "
        f"SELECT {latest} FROM (SELECT {KEY_FIELD}, max_by(struct({values}), struct({RUN}, {BATCH})) AS latest "
        f"FROM `{namespace}`.`{KEYED_BATCHES}` GROUP BY {KEY_FIELD})"
    )
    for path, schema in zip(sink_locations(spark, namespace), (ENRICHED_SCHEMA, KEYED_SCHEMA), strict=True):
        # No rows, but the folder is there, which looking for partitions needs.
        spark.createDataFrame([], _with_batch(schema)).write.mode("append").partitionBy(RUN, BATCH).parquet(path)
    refresh_sink_tables(spark, namespace)


def refresh_sink_tables(spark: SparkSession, namespace: str) -> None:
    """Let the tables see batches that were written to their folders since."""
    for table in (APPEND_TABLE, KEYED_BATCHES):
        spark.sql(f"ALTER TABLE `{namespace}`.`{table}` RECOVER PARTITIONS")
        spark.catalog.refreshTable(f"`{namespace}`.`{table}`")


def sink_locations(spark: SparkSession, namespace: str) -> tuple[str, str]:
    """The folders of the append table and of the keyed table's batches."""
    found = []
    for table in (APPEND_TABLE, KEYED_BATCHES):
        rows = spark.sql(f"DESCRIBE FORMATTED `{namespace}`.`{table}`").where("col_name = 'Location'")
        found.append(rows.first()["data_type"])
    return found[0], found[1]


def describe_sink_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """One row per data column of the two tables: position in the enriched order, type, key flag.

    The batch id partition column is the tables' bookkeeping and is not listed.
    """
    rows = []
    for table in (APPEND_TABLE, KEYED_TABLE):
        props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES `{namespace}`.`{table}`").collect()}
        key = props.get("primary_key")
        types = {c.name: c.dataType for c in spark.catalog.listColumns(f"`{namespace}`.`{table}`")}
        for position, name in enumerate(ENRICHED_FIELDS, start=1):
            rows.append((table, position, name, types[name], name == key))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, is_key boolean"
    )
