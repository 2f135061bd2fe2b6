"""The whole scheduled run: provision tables, generate and publish data, consume into both stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamweave.operators.latest import latest_per_key
from streamweave.plans.synthetic import publish, run_messages
from streamweave.schemas import DEFAULT_TOPIC, KEY_FIELD, KEYED_FIELDS
from streamweave.session import new_work_dir, use_utc
from streamweave.sinks.stores import (
    BATCH,
    KEYED_BATCHES,
    RUN,
    AppendStore,
    AuditLog,
    KeyedStore,
    ensure_sink_tables,
    refresh_sink_tables,
    sink_locations,
)
from streamweave.sources.tables import read_table
from streamweave.sources.topic import TopicSource
from streamweave.streaming.consumer import BothStores, consume
from streamweave.streaming.runner import run_sequence

NAMESPACE = "feed_sinks"


def end_to_end_run(spark: SparkSession, data_dir: str, run_id: int = 1, work_dir: str | None = None,
                   namespace: str = NAMESPACE) -> DataFrame:
    """Ensure the tables, publish one synthetic run, consume it from earliest into both stores.

    Consuming starts at the earliest offset, so nothing is lost to start-up timing,
    and stops when the topic is drained. Later runs add to the tables that the first one
    made, wherever their own folder is. Returns the rows the run added to the keyed table.
    """
    use_utc(spark)
    base = work_dir or new_work_dir(spark, "end_to_end_run")
    topic_path = f"{base}/topic"
    ensure_sink_tables(spark, namespace, f"{base}/append_store", f"{base}/keyed_store")
    append_path, keyed_path = sink_locations(spark, namespace)
    runs = read_table(spark, data_dir, "synth_runs").where(F.col("run_id") == F.lit(run_id))
    publish(run_messages(runs), DEFAULT_TOPIC, path=topic_path)
    stores = BothStores(AppendStore(append_path), KeyedStore(keyed_path), AuditLog(f"{base}/audit"))
    source = TopicSource(topic=DEFAULT_TOPIC, format="parquet", path=topic_path, starting_offsets="earliest")
    consume(spark, source, f"{base}/checkpoint", stores, trigger=None)
    refresh_sink_tables(spark, namespace)
    own = spark.table(f"`{namespace}`.`{KEYED_BATCHES}`").where(
        F.col(RUN) == run_sequence(spark, f"{base}/checkpoint"))
    values = [c for c in KEYED_FIELDS if c != KEY_FIELD]
    return latest_per_key(own, [KEY_FIELD], [BATCH], values).select(
        "transaction_id", "full_name", "email", "phone", "address", "amount", "transaction_date", "transaction_type"
    )

