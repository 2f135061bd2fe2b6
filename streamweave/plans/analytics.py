"""Analytic jobs over the curated transactions and the parsed feed."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamweave.operators.chunked import gap_sessions, running_totals, trailing_window
from streamweave.operators.sketches import heavy_hitters
from streamweave.plans import inputs
from streamweave.plans.curated import clean_rows, clean_transactions_with_time
from streamweave.session import shared_dir

MINUTE_US = 60_000_000
DAY_US = 86_400_000_000


def _credit(amount="amount"):
    return F.when(F.col("transaction_type") == "credit", F.col(amount).cast("long")).otherwise(F.lit(0))


def _debit(amount="amount"):
    return F.when(F.col("transaction_type") == "debit", F.col(amount).cast("long")).otherwise(F.lit(0))


def daily_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and amounts per UTC day and type."""
    tx = clean_rows(spark, data_dir)
    return tx.groupBy(F.to_date("transaction_date").alias("day"), "transaction_type").agg(
        F.count(F.lit(1)).alias("tx_count"), F.sum(F.col("amount").cast("long")).alias("amount_total")
    )


def monthly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits, debits, net flow and active profiles per UTC month."""
    tx = clean_rows(spark, data_dir)
    month = F.trunc(F.to_date("transaction_date"), "month").alias("month")
    out = tx.groupBy(month).agg(
        F.sum(_credit()).alias("credit_total"),
        F.sum(_debit()).alias("debit_total"),
        F.count_distinct("profile_uuid").alias("active_profiles"),
    )
    return out.select(
        "month", "credit_total", "debit_total",
        (F.col("credit_total") - F.col("debit_total")).alias("net"), "active_profiles",
    )


def profile_totals(tx: DataFrame) -> DataFrame:
    """Per profile: count, credit and debit totals, net, first and last transaction time."""
    out = tx.groupBy("profile_uuid").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum(_credit()).alias("credit_total"),
        F.sum(_debit()).alias("debit_total"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    return out.select(
        "profile_uuid", "tx_count", "credit_total", "debit_total",
        (F.col("credit_total") - F.col("debit_total")).alias("net"), "first_date", "last_date",
    )


def profile_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile's transaction count, credit and debit totals, net flow and date range."""
    return profile_totals(clean_rows(spark, data_dir))


def top_profiles_by_volume(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The profiles with the largest total amount, ranked 1..top (ties by id).

    The top rows are taken per partition and merged (no global sort or window over
    all profiles); ranks are numbered over those few rows only.
    """
    tx = clean_rows(spark, data_dir)
    totals = tx.groupBy("profile_uuid").agg(
        F.sum(F.col("amount").cast("long")).alias("total_amount"), F.count(F.lit(1)).alias("tx_count")
    )
    best = totals.orderBy(F.desc("total_amount"), F.asc("profile_uuid")).limit(top)
    w = Window.orderBy(F.desc("total_amount"), F.asc("profile_uuid"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "profile_uuid", "total_amount", "tx_count")


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile's balance after every transaction, in time order (ties by id)."""
    tx = clean_rows(spark, data_dir).withColumn(
        "signed_amount",
        F.when(F.col("transaction_type") == "credit", F.col("amount").cast("long")).otherwise(
            -F.col("amount").cast("long")
        ),
    )
    out = running_totals(tx, "profile_uuid", ["transaction_date", "transaction_id"], "signed_amount")
    return out.select(
        "transaction_id", "profile_uuid", "transaction_date", "seq", "signed_amount",
        F.col("running").alias("balance"),
    )


def rolling_7day_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction, its profile's count and amount over the seven days ending at it."""
    tx = clean_rows(spark, data_dir)
    out = trailing_window(tx, "profile_uuid", "transaction_date", "amount", 7 * DAY_US)
    return out.select("transaction_id", "profile_uuid", "transaction_date", "window_count", "window_amount")


def transaction_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each profile's activity sessions, split where more than the gap passes without activity."""
    tx = clean_rows(spark, data_dir)
    return gap_sessions(tx, "profile_uuid", "transaction_date", "amount", gap_minutes * MINUTE_US)


def activity_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles active again N months after their first active month, per cohort."""
    tx = clean_rows(spark, data_dir)
    active = tx.select("profile_uuid", F.trunc(F.to_date("transaction_date"), "month").alias("month")).distinct()
    first = active.groupBy("profile_uuid").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = active.join(first, "profile_uuid").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("month_offset"),
    )
    counts = offsets.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_profiles"))
    return counts.join(sizes, "cohort_month").select("cohort_month", "month_offset", "active_profiles", "cohort_size")


def amount_outliers(spark: SparkSession, data_dir: str, limit_sd: float = 3.0) -> DataFrame:
    """Transactions more than three population standard deviations from their type's mean.

    The per-type statistics have one row per transaction type (two values), so they
    are broadcast to the transactions.
    """
    tx = clean_rows(spark, data_dir)
    stats = tx.groupBy("transaction_type").agg(
        F.avg("amount").alias("type_mean"), F.stddev_pop("amount").alias("type_stddev")
    )
    joined = tx.join(F.broadcast(stats), "transaction_type")
    z = (F.col("amount") - F.col("type_mean")) / F.col("type_stddev")
    return joined.where(
        (F.col("type_stddev") > 0)
        & (F.abs(F.col("amount") - F.col("type_mean")) > F.lit(limit_sd) * F.col("type_stddev"))
    ).select("transaction_id", "profile_uuid", "transaction_type", "amount", "type_mean", "type_stddev", z.alias("z"))


def arrival_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per UTC send month: transaction count and approximate delay quantiles (seconds)."""
    tx = clean_transactions_with_time(spark, data_dir)
    delay = (F.unix_micros("timestamp") - F.unix_micros("transaction_date")) / F.lit(1e6)
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    out = tx.groupBy(F.trunc(F.to_date("timestamp"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return out.select("month", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])])


def approx_distinct_profiles_daily(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct profiles sending transactions per UTC day (HyperLogLog++)."""
    rows = inputs.transactions(spark, data_dir, keep=["timestamp"]).where(F.col("profile_uuid").isNotNull())
    return rows.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("profile_uuid", rsd).cast("double").alias("est_profiles")
    )


def approx_heavy_profiles(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Profiles holding more than 1% of transaction messages, from mergeable summaries."""
    rows = inputs.transactions(spark, data_dir).where(F.col("profile_uuid").isNotNull())
    return heavy_hitters(rows, "profile_uuid", share).select(
        F.col("key").alias("profile_uuid"), "est_messages"
    )


def hot_key_report(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The profile ids with the most transaction messages and their share of the whole feed."""
    rows = inputs.transactions(spark, data_dir).where(F.col("profile_uuid").isNotNull())
    positions = inputs.raw_feed(spark, data_dir).select("partition", "offset").distinct()
    total = positions.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("profile_uuid").agg(F.count(F.lit(1)).alias("messages"))
    best = counts.orderBy(F.desc("messages"), F.asc("profile_uuid")).limit(top)
    w = Window.orderBy(F.desc("messages"), F.asc("profile_uuid"))
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "profile_uuid",
        "messages",
        (F.col("messages") / total).cast("double").alias("share"),
    )


def _signed_log(c: str):
    """log(1 + |x|) with the sign of x: totals may be negative when amounts are."""
    return F.signum(c) * F.log1p(F.abs(F.col(c)))


def spend_segments(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Spending segments learned by k-means on per-profile summaries.

    Features are signed-log-scaled count, credit and debit totals, standardized; the model
    trains on the distributed summary table. Segments are numbered by mean net flow
    so the labels are stable across runs.
    """
    totals = profile_totals(clean_rows(spark, data_dir))
    feats = totals.select(
        "profile_uuid", "tx_count", "credit_total", "debit_total", "net",
        _signed_log("tx_count").alias("f_count"),
        _signed_log("credit_total").alias("f_credit"),
        _signed_log("debit_total").alias("f_debit"),
    )
    # k-means passes over its input many times: cut the lineage once, in the shared
    # checkpoint folder, instead of re-reading and re-parsing the feed per pass.
    shared_dir(spark)
    feats = feats.checkpoint(eager=True)
    vec = VectorAssembler(inputCols=["f_count", "f_credit", "f_debit"], outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    labelled = model.transform(scaled)
    order = labelled.groupBy("cluster").agg(F.avg("net").alias("_mean_net"))
    ranks = order.select(
        "cluster", F.row_number().over(Window.orderBy("_mean_net", "cluster")).cast("int").alias("segment")
    )
    return labelled.join(F.broadcast(ranks), "cluster").select(
        "profile_uuid", "segment", "tx_count", "credit_total", "debit_total", "net"
    )
