"""Jobs about customers: who they are, what they own, their statements, and their right to be forgotten.

`path` is a folder for a job's tables; without one, they go to a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamweave.functions.contacts import email_norm
from streamweave.plans.contacts import normalize_contacts, profile_identity_clusters, standardized
from streamweave.plans.curated import clean_transactions, current_rows, latest_profiles, profile_versions
from streamweave.schemas import CONTACT_FIELDS, ENRICHED_FIELDS, KEY_FIELD, KEYED_FIELDS
from streamweave.session import new_work_dir, use_utc
from streamweave.sinks.tables import write_table
from streamweave.sources.tables import read_table

# Stand-in for customers who asked to be forgotten: those with a test address.
ERASED_DOMAIN = "@mail.test"


def _signed(amount: Column) -> Column:
    amount = amount.cast("long")
    return F.when(F.col("transaction_type") == "credit", amount).otherwise(-amount)


def customer_master(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One record per customer, merged from the profiles that share an email or phone.

    Every detail is the most recently seen one that isn't missing. `customers` holds the
    records, and `members` leads from each profile id to its customer.
    """
    path = path or new_work_dir(spark, "customer_master")
    members = write_table(profile_identity_clusters(spark, data_dir).select("uuid", F.col("cluster_id").alias("customer_id")),
                          "members", f"{path}/members")
    profiles = current_rows(spark, data_dir)
    known = profiles.select("uuid", "last_seen", "address").join(standardized(profiles), "uuid")
    fields = {"full_name": "name_norm", "email": "email_norm", "phone": "phone_digits", "address": "address"}
    age = -F.unix_micros("last_seen")
    newest = [F.min(F.when(F.col(source).isNotNull(), F.struct(age, "uuid", F.col(source).alias("value"))))["value"].alias(name)
              for name, source in fields.items()]
    owned = clean_transactions(spark, data_dir).groupBy(F.col("profile_uuid").alias("uuid")).agg(
        F.count("*").alias("tx_count"), F.sum(_signed(F.col("amount"))).alias("net"))
    totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("tx_count", "net")]
    merged = members.join(known, "uuid").join(owned, "uuid", "left").groupBy("customer_id").agg(
        F.count("*").alias("profiles"), *newest, *totals)
    return write_table(merged, "customers", f"{path}/customers")


def statements(transactions: DataFrame) -> DataFrame:
    """(profile_uuid, month, opening_balance, credits, debits, closing_balance, tx_count) of clean transactions.

    Amounts are summed by month first, so the running balance only passes over a profile's months.
    """
    month = F.trunc("transaction_date", "month")
    by_type = [F.coalesce(F.sum(F.when(F.col("transaction_type") == kind, F.col("amount").cast("long"))), F.lit(0)).alias(name)
               for kind, name in (("credit", "credits"), ("debit", "debits"))]
    active = transactions.groupBy("profile_uuid", month.alias("month")).agg(*by_type, F.count("*").alias("tx_count"))
    span = F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))
    months = active.groupBy("profile_uuid").agg(span.alias("months")).select("profile_uuid", F.explode("months").alias("month"))
    rows = months.join(active, ["profile_uuid", "month"], "left").fillna(0, ["credits", "debits", "tx_count"])
    up_to = Window.partitionBy("profile_uuid").orderBy("month")
    closing = F.sum(F.col("credits") - F.col("debits")).over(up_to)
    return rows.withColumn("closing_balance", closing).withColumn(
        "opening_balance", F.col("closing_balance") - F.col("credits") + F.col("debits"))


def check_balances(rows: DataFrame) -> None:
    """Raise if a statement doesn't open with the balance that the month before closed with."""
    before = F.lag("closing_balance", 1, 0).over(Window.partitionBy("profile_uuid").orderBy("month"))
    if not rows.withColumn("_before", before).where("opening_balance <> _before").isEmpty():
        raise ValueError("a statement doesn't open with the last closing balance")


def monthly_statements(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Each profile's account statement for every month from its first transaction to its last.

    The table is partitioned by month, so that one month can be read alone.
    """
    use_utc(spark)
    owners = latest_profiles(spark, data_dir).select(F.col("uuid").alias("profile_uuid"), "full_name", "address")
    rows = statements(clean_transactions(spark, data_dir)).join(owners, "profile_uuid", "left").select(
        "profile_uuid", "month", "full_name", "address", "opening_balance", "credits", "debits", "closing_balance", "tx_count")
    written = write_table(rows, "monthly_statements", path, partition_by="month")
    check_balances(written)
    return written


def known_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(uuid and contact details) of every profile row in the feed and in the stored history."""
    columns = ["uuid", *CONTACT_FIELDS]
    return profile_versions(spark, data_dir).select(*columns).unionByName(
        read_table(spark, data_dir, "profile_history").where("uuid is not null").select(*columns)).distinct()


def restore_owner_ids(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The keyed table's transactions with the profile id that delivery drops, and how it was found.

    By the transaction in the feed, or else by contact details that only one profile ever had.
    `transactions` holds the rows, `matches` how many each way has found.
    """
    use_utc(spark)
    path = path or new_work_dir(spark, "restore_owner_ids")
    stored = read_table(spark, data_dir, "keyed_store")
    owners = clean_transactions(spark, data_dir).select(KEY_FIELD, F.col("profile_uuid").alias("_owner"))
    one, other = F.min("uuid").alias("_one"), F.max("uuid").alias("_other")
    contacts = known_versions(spark, data_dir).dropna(subset=CONTACT_FIELDS).groupBy(*CONTACT_FIELDS).agg(one, other)
    found = stored.join(owners, KEY_FIELD, "left").join(contacts, CONTACT_FIELDS, "left")
    matched_by = (F.when(F.col("_owner").isNotNull(), "transaction").when(F.col("_one") == F.col("_other"), "contact")
                  .when(F.col("_one").isNotNull(), "ambiguous").otherwise("none"))
    owner = F.coalesce("_owner", F.when(F.col("_one") == F.col("_other"), F.col("_one")))
    rows = write_table(found.select(
        KEY_FIELD, owner.alias("profile_uuid"), matched_by.alias("matched_by"), "amount", "transaction_date", "transaction_type"),
        "transactions", f"{path}/transactions")
    write_table(rows.groupBy("matched_by").count(), "matches", f"{path}/matches")
    return rows


def erased_rows(store: DataFrame, requested: DataFrame, owners: DataFrame, emails: DataFrame) -> DataFrame:
    """A store's rows without the contact details of requested profiles; `erased` tells which.

    `requested` has column uuid, `owners` transaction_id and profile_uuid. Rows whose owner
    they don't tell go by the normalized email, if it is among `emails` (column email_norm).
    """
    asked = owners.join(requested.select(F.col("uuid").alias("profile_uuid"), F.lit(True).alias("_asked")), "profile_uuid", "left")
    asked = asked.select(KEY_FIELD, F.coalesce("_asked", F.lit(False)).alias("_asked"))
    rows = store.withColumn("email_norm", email_norm(F.col("email"))).join(asked, KEY_FIELD, "left").join(
        emails.withColumn("_email", F.lit(True)), "email_norm", "left")
    erased = F.coalesce("_asked", "_email", F.lit(False))
    return rows.select(*[F.when(~erased, F.col(c)).alias(c) if c in CONTACT_FIELDS else F.col(c) for c in store.columns],
                       erased.alias("erased"))


def erase_profiles(spark: SparkSession, data_dir: str, requested: DataFrame, path: str | None = None) -> DataFrame:
    """Write both stores and the profile history without the details of the requested profiles (column uuid).

    Transactions stay for the books. Returns the keyed table; the tables written are
    `keyed_store`, `append_store` and `profile_history`.
    """
    use_utc(spark)
    path = path or new_work_dir(spark, "erase_customers")
    requested = write_table(requested.select("uuid").where("uuid is not null").distinct(), "requested", f"{path}/requested")
    owners = clean_transactions(spark, data_dir).select(KEY_FIELD, "profile_uuid")
    emails = write_table(known_versions(spark, data_dir).join(requested, "uuid", "left_semi").select(
        email_norm(F.col("email")).alias("email_norm")).where("email_norm is not null").distinct(), "emails", f"{path}/emails")
    written = []
    for name, columns in (("keyed_store", KEYED_FIELDS), ("append_store", ENRICHED_FIELDS)):
        rows = erased_rows(read_table(spark, data_dir, name).select(*columns), requested, owners, emails)
        written.append(write_table(rows, name, f"{path}/{name}"))
        kept = F.coalesce(*[F.col(c) for c in CONTACT_FIELDS]).isNotNull()
        if not written[-1].where(F.col("erased") & kept).isEmpty():
            raise ValueError(f"erased rows in {path}/{name} still have contact details")
    history = read_table(spark, data_dir, "profile_history").join(requested, "uuid", "left_anti")
    write_table(history, "profile_history", f"{path}/profile_history")
    return written[0]


def erase_customers(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Erase the profiles with a test address from both stores and the profile history."""
    requested = normalize_contacts(spark, data_dir).where(F.col("email_norm").endswith(ERASED_DOMAIN))
    return erase_profiles(spark, data_dir, requested, path)
