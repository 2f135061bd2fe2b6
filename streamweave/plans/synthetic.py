"""Synthetic linked profiles and transactions at any size, and their publication as messages.

Each `synth_runs` row (run_id, num_profiles, as_of, draw_key) defines one run. Rows
are generated in chunks: a run first becomes one row per chunk, the chunks are
spread over tasks, and each task expands its chunks into rows, so a large run is
generated in parallel. Every value is a hash draw of (draw_key, run_id, field, row),
so a run repeats exactly for any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamweave.functions.draws import pick, uniform_int, uuid4, draw32
from streamweave.functions.payload import (
    KIND_PROFILE,
    KIND_TRANSACTION,
    format_timestamp,
    message_kind,
    payload_text,
    to_json_object,
)
from streamweave.operators.positions import with_index
from streamweave.plans.curated import clean_transactions, latest_profiles
from streamweave.schemas import DEFAULT_TOPIC, FEED_SCHEMA, PROFILE_FIELDS, TRANSACTION_FIELDS, TRANSACTION_TYPES
from streamweave.session import new_work_dir, use_utc
from streamweave.sources.tables import read_table

CHUNK = 100_000

# Invented word lists for names, streets and places.
FIRST_NAMES = [
    "Ada", "Bram", "Cleo", "Dario", "Edda", "Falk", "Greta", "Hollis", "Ines", "Joren",
    "Kaia", "Lenz", "Mira", "Nils", "Orla", "Piet", "Quilla", "Rune", "Sela", "Tobin",
    "Ulla", "Vero", "Wim", "Xena", "Yara", "Zeno", "Émile", "Søren", "Zoë", "Ana-Lúcia",
]
LAST_NAMES = [
    "Ashdown", "Brinley", "Corrow", "Dunmore", "Ellery", "Fairbank", "Galloway", "Hartwell",
    "Ingram", "Jessop", "Kestrel", "Lowther", "Marlow", "Northcote", "Oakhurst", "Pemberton",
    "Quarry", "Rothwell", "Stanmore", "Thackery", "Upton", "Vance", "Whitlock", "Yardley",
    "Müller", "Ødegaard", "Núñez", "Kovač",
]
STREETS = ["Alder", "Birch", "Cedar", "Elm", "Hazel", "Juniper", "Laurel", "Maple", "Oak", "Rowan", "Willow"]
STREET_KINDS = ["St", "Ave", "Rd", "Ln", "Way", "Ct", "Pl", "Terrace"]
CITIES = ["Ashford", "Brookvale", "Coldwater", "Deepdale", "Eastmere", "Fernhill", "Greystone", "Highcliff"]
REGIONS = ["AA", "BB", "CC", "DD", "EE", "FF"]
EMAIL_DOMAINS = ["example.com", "example.org", "example.net", "mail.test", "inbox.invalid"]
HANDLES = ["amber", "blue", "coral", "dune", "ember", "frost", "glade", "harbor", "iris", "jade"]


def _rows(runs: DataFrame) -> DataFrame:
    """One row per (run, row number) for row numbers 0..num_profiles-1, generated in chunks."""
    n = F.col("num_profiles")
    chunk_ids = F.when(n > 0, F.sequence(F.lit(0).cast("long"), F.ceil(n / F.lit(CHUNK)).cast("long") - 1))
    chunks = runs.withColumn("_chunk", F.explode(chunk_ids))
    spread = chunks.repartition("run_id", "_chunk")
    lo = F.col("_chunk") * F.lit(CHUNK)
    hi = F.least(F.col("num_profiles").cast("long"), lo + F.lit(CHUNK)) - 1
    return spread.withColumn("row", F.explode(F.sequence(lo.cast("long"), hi.cast("long"))))


def _profile_columns(key: list) -> list:
    number = uniform_int(1, 99999, *key, F.lit("house"))
    return [
        uuid4(*key, F.lit("uuid")).alias("uuid"),
        F.concat_ws(" ", pick(FIRST_NAMES, *key, F.lit("first")), pick(LAST_NAMES, *key, F.lit("last"))).alias(
            "full_name"
        ),
        F.concat(
            pick(HANDLES, *key, F.lit("handle")),
            uniform_int(1, 9999, *key, F.lit("handle_n")).cast("string"),
            F.lit("@"),
            pick(EMAIL_DOMAINS, *key, F.lit("domain")),
        ).alias("email"),
        F.format_string(
            "%03d-%03d-%04d",
            uniform_int(100, 999, *key, F.lit("area")),
            uniform_int(100, 999, *key, F.lit("exchange")),
            uniform_int(0, 9999, *key, F.lit("line")),
        ).alias("phone"),
        F.concat(
            number.cast("string"), F.lit(" "), pick(STREETS, *key, F.lit("street")), F.lit(" "),
            pick(STREET_KINDS, *key, F.lit("street_kind")), F.lit("\n"), pick(CITIES, *key, F.lit("city")),
            F.lit(", "), pick(REGIONS, *key, F.lit("region")), F.lit(" "),
            F.lpad(uniform_int(0, 99999, *key, F.lit("zip")).cast("string"), 5, "0"),
        ).alias("address"),
    ]


def _key(*extra):
    return [F.col("draw_key"), F.col("run_id"), F.lit("p"), F.col("row"), *extra]


def profiles_of_runs(runs: DataFrame) -> DataFrame:
    """Profiles of each run: run_id, row, the five profile fields (plus run columns)."""
    rows = _rows(runs)
    return rows.select("run_id", "draw_key", "as_of", "_chunk", "row", *_profile_columns(_key()))


def transactions_of_profiles(profiles: DataFrame) -> DataFrame:
    """One to three transactions per profile with uniform amounts, dates and types."""
    k = uniform_int(1, 3, *_key(F.lit("k")))
    with_k = profiles.withColumn("_k", k)
    exploded = with_k.withColumn("_j", F.explode(F.sequence(F.lit(1), F.col("_k"))))
    tkey = _key(F.lit("t"), F.col("_j"))
    start = F.unix_seconds(F.date_trunc("year", F.col("as_of")))
    span = F.unix_seconds(F.col("as_of")) - start
    when = F.timestamp_seconds(start + F.pmod(draw32(*tkey, F.lit("date")), span + 1))
    return exploded.select(
        "run_id", "_chunk", "row", "_k", "_j",
        uuid4(*tkey, F.lit("id")).alias("transaction_id"),
        F.col("uuid").alias("profile_uuid"),
        uniform_int(1000, 100000, *tkey, F.lit("amount")).alias("amount"),
        when.alias("transaction_date"),
        pick(TRANSACTION_TYPES, *tkey, F.lit("type")).alias("transaction_type"),
    )


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "synth_runs")


def generate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """num_profiles invented profiles for every synth_runs row, reproducible per run."""
    return profiles_of_runs(_runs(spark, data_dir)).select("run_id", *PROFILE_FIELDS)


def generate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One to three invented transactions per generated profile."""
    tx = transactions_of_profiles(profiles_of_runs(_runs(spark, data_dir)))
    return tx.select("run_id", *TRANSACTION_FIELDS)


def run_messages(runs: DataFrame) -> DataFrame:
    """Each run's records as JSON messages: profiles at seq 0..n-1, then its transactions.

    A transaction's seq is n plus the transactions of earlier profiles plus its own
    place among its profile's. The count of earlier profiles' transactions comes
    from per-chunk totals (a few rows per run) plus a running sum inside the chunk.
    """
    profiles = profiles_of_runs(runs)
    tx = transactions_of_profiles(profiles)
    p_msgs = profiles.select(
        "run_id", F.col("row").alias("seq"), F.lit("profile").alias("kind"),
        to_json_object(*PROFILE_FIELDS).alias("value"),
    )
    per_profile = profiles.select("run_id", "_chunk", "row", uniform_int(1, 3, *_key(F.lit("k"))).alias("_k"))
    chunk_totals = per_profile.groupBy("run_id", "_chunk").agg(F.sum("_k").alias("_chunk_k"))
    before = Window.partitionBy("run_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_start = chunk_totals.select(
        "run_id", "_chunk", F.coalesce(F.sum("_chunk_k").over(before), F.lit(0)).alias("_chunk_start")
    )
    in_chunk = Window.partitionBy("run_id", "_chunk").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    profile_start = per_profile.withColumn("_before", F.coalesce(F.sum("_k").over(in_chunk), F.lit(0)))
    sizes = runs.select("run_id", F.col("num_profiles").cast("long").alias("_n"))
    located = (
        tx.join(profile_start.select("run_id", "_chunk", "row", "_before"), ["run_id", "_chunk", "row"])
        .join(chunk_start, ["run_id", "_chunk"])
        .join(F.broadcast(sizes), "run_id")
    )
    t_value = to_json_object(
        "transaction_id", "profile_uuid", "amount",
        format_timestamp(F.col("transaction_date")).alias("transaction_date"), "transaction_type",
    )
    t_msgs = located.select(
        "run_id",
        (F.col("_n") + F.col("_chunk_start") + F.col("_before") + F.col("_j") - 1).cast("long").alias("seq"),
        F.lit("transaction").alias("kind"),
        t_value.alias("value"),
    )
    return p_msgs.unionByName(t_msgs)


def publish(messages: DataFrame, topic: str, path: str | None = None, servers: str | None = None,
            order: str = "seq", partition: str | None = None) -> None:
    """Publish messages (columns `kind` and `value`) as keyless messages to a topic.

    With `servers`, Spark's Kafka writer sends all profiles, then all transactions; a failed
    send fails the job. Otherwise they are appended to a folder with the topic's columns,
    where offsets follow the `order` column, within each number of the `partition` column.
    """
    payload = [F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value")]
    if servers:
        for kind in (KIND_PROFILE, KIND_TRANSACTION):
            out = messages.where(F.col("kind") == kind).select(*payload)
            out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
        return
    out = messages.select(
        *payload,
        F.lit(topic).alias("topic"),
        (F.col(partition) if partition else F.lit(0)).cast("int").alias("partition"),
        F.col(order).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    out.write.mode("append").parquet(path)


def published(spark: SparkSession, path: str) -> DataFrame:
    """The records of a topic folder: partition, place, kind, record id and JSON text."""
    text = payload_text("value")
    kind = message_kind(text)
    record_id = F.when(kind == KIND_PROFILE, F.get_json_object(text, "$.uuid")).otherwise(
        F.get_json_object(text, "$.transaction_id"))
    return spark.read.schema(FEED_SCHEMA).parquet(path).select(
        "partition", F.col("offset").alias("position"), kind.alias("kind"), record_id.alias("record_id"),
        text.alias("value"))


def generate_and_publish(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                         path: str | None = None) -> DataFrame:
    """Publish every synth_runs row's profiles and transactions; return what the topic holds.

    Each run is a partition of its own, so its profiles stay before its transactions.
    """
    path = path or new_work_dir(spark, "topic")
    publish(run_messages(_runs(spark, data_dir)), topic, path, partition="run_id")
    return published(spark, path).select(
        F.col("partition").cast("long").alias("run_id"), F.col("position").alias("seq"), "kind", "value")


def outbound_messages(profiles: DataFrame, transactions: DataFrame) -> DataFrame:
    """Held records as one keyless feed: each record encoded first, all profiles before transactions."""
    p = profiles.select(
        F.col("uuid").alias("record_id"), F.lit("profile").alias("kind"), to_json_object(*PROFILE_FIELDS).alias("value")
    )
    t = transactions.select(
        F.col("transaction_id").alias("record_id"), F.lit("transaction").alias("kind"),
        to_json_object(*TRANSACTION_FIELDS).alias("value"),
    )
    n_profiles = p.select(F.count(F.lit(1))).scalar()
    p_pos = with_index(p, "position")
    t_pos = with_index(t, "_i").withColumn("position", (F.col("_i") + n_profiles).cast("long")).drop("_i")
    return p_pos.unionByName(t_pos).select("record_id", "kind", "position", "value")


def publish_records(profiles: DataFrame, transactions: DataFrame, topic: str, path: str | None = None) -> DataFrame:
    """Publish records to a topic folder, all profiles first, and return what it holds."""
    path = path or new_work_dir(profiles.sparkSession, "topic")
    publish(outbound_messages(profiles, transactions), topic, path, order="position")
    return published(profiles.sparkSession, path).select("record_id", "kind", "position", "value")


def publish_outbound_records(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                             path: str | None = None) -> DataFrame:
    """Publish the held outbound profiles and transactions as positioned JSON messages."""
    use_utc(spark)
    return publish_records(
        read_table(spark, data_dir, "outbound_profiles"), read_table(spark, data_dir, "outbound_transactions"),
        topic, path)


def republish_clean_feed(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC,
                         path: str | None = None) -> DataFrame:
    """Publish current profiles, then curated transactions, as a topic without repeats.

    A new consumer can start from it instead of reading the whole feed.
    """
    transactions = clean_transactions(spark, data_dir).withColumn(
        "transaction_date", format_timestamp(F.col("transaction_date")))
    return publish_records(latest_profiles(spark, data_dir), transactions, topic, path)
