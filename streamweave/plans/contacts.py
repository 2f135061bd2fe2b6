"""Jobs on current profiles' contact details: standardize, score, link and mask them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamweave.functions.contacts import blank, email_norm, mask_email, mask_phone, name_norm, phone_digits
from streamweave.operators.components import components
from streamweave.plans.curated import current_rows, enrich_latest_profile
from streamweave.schemas import CONTACT_FIELDS
from streamweave.session import shared_dir
from streamweave.sinks.tables import write_table


def standardized(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        "uuid",
        name_norm(F.col("full_name")).alias("name_norm"),
        email_norm(F.col("email")).alias("email_norm"),
        phone_digits(F.col("phone")).alias("phone_digits"),
    )


def normalize_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current profile's name, email and phone in a standard form for matching."""
    return standardized(current_rows(spark, data_dir))


def _contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    norm = normalize_contacts(spark, data_dir)
    return norm.select(
        "uuid",
        F.explode(
            F.array(
                F.struct(F.lit("email").alias("contact_type"), F.col("email_norm").alias("contact_value")),
                F.struct(F.lit("phone").alias("contact_type"), F.col("phone_digits").alias("contact_value")),
            )
        ).alias("c"),
    ).select("uuid", "c.contact_type", "c.contact_value").where(F.col("contact_value").isNotNull())


def shared_contact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized emails and phones used by two or more profiles, with the profiles."""
    contacts = _contacts(spark, data_dir).distinct()
    grouped = contacts.groupBy("contact_type", "contact_value").agg(
        F.count(F.lit(1)).alias("profiles"), F.sort_array(F.collect_list("uuid")).alias("uuids")
    )
    return grouped.where(F.col("profiles") >= 2)


def profile_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles linked by a shared normalized email or phone, grouped into connected components."""
    shared_dir(spark)
    norm = normalize_contacts(spark, data_dir).checkpoint(eager=True)
    nodes = norm.select(F.col("uuid").alias("node"))
    links = norm.select(
        F.col("uuid").alias("node"),
        F.explode(
            F.array(F.concat(F.lit("e:"), "email_norm"), F.concat(F.lit("p:"), "phone_digits"))
        ).alias("link"),
    ).where(F.col("link").isNotNull())
    labels = components(nodes, links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("uuid"), F.col("label").alias("cluster_id"), "cluster_size"
    )


def profile_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current profile: missing contact fields and whether email and phone are usable."""
    profiles = current_rows(spark, data_dir)
    missing = sum(blank(F.col(c)).cast("int") for c in CONTACT_FIELDS)
    return profiles.select(
        "uuid",
        missing.cast("int").alias("missing_fields"),
        email_norm(F.col("email")).isNotNull().alias("valid_email"),
        phone_digits(F.col("phone")).isNotNull().alias("valid_phone"),
    )


def masked_enriched_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write and return enriched transactions for analysts: contact data masked, no names or addresses."""
    rows = enrich_latest_profile(spark, data_dir).select(
        "transaction_id", "profile_uuid", "amount", "transaction_date", "transaction_type",
        email_norm(F.col("email")).alias("_email"), phone_digits(F.col("phone")).alias("_phone"),
    )
    masked = rows.select(
        "transaction_id", "profile_uuid", "amount", "transaction_date", "transaction_type",
        mask_email(F.col("_email")).alias("email_masked"), mask_phone(F.col("_phone")).alias("phone_masked"),
    )
    return write_table(masked, "masked_export", path)
