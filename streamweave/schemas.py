"""Schemas shared by every job: the topic's message columns, the two record kinds and
the enriched output, declared once so that all tables derive from the same types."""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Columns of a message as a topic source delivers it.
FEED_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

PROFILE_FIELDS = ["uuid", "full_name", "email", "phone", "address"]
PROFILE_SCHEMA = StructType([StructField(name, StringType()) for name in PROFILE_FIELDS])

TRANSACTION_FIELDS = [
    "transaction_id",
    "profile_uuid",
    "amount",
    "transaction_date",
    "transaction_type",
]
TRANSACTION_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("profile_uuid", StringType()),
        StructField("amount", IntegerType()),
        StructField("transaction_date", TimestampType()),
        StructField("transaction_type", StringType()),
    ]
)

# The enriched row: four contact fields of the profile, four fields of the transaction.
CONTACT_FIELDS = ["full_name", "email", "phone", "address"]
ENRICHED_FIELDS = CONTACT_FIELDS + ["transaction_id", "amount", "transaction_date", "transaction_type"]
ENRICHED_SCHEMA = StructType(
    [StructField(name, StringType()) for name in CONTACT_FIELDS]
    + [
        StructField("transaction_id", StringType()),
        StructField("amount", IntegerType()),
        StructField("transaction_date", TimestampType()),
        StructField("transaction_type", StringType()),
    ]
)

# The keyed table lists its key first and the other columns by name, as a
# wide-column store does.
KEY_FIELD = "transaction_id"
KEYED_FIELDS = [KEY_FIELD] + sorted(f for f in ENRICHED_FIELDS if f != KEY_FIELD)
KEYED_SCHEMA = StructType([ENRICHED_SCHEMA[name] for name in KEYED_FIELDS])

# Values the record kinds use.
TRANSACTION_TYPES = ["credit", "debit"]
DEFAULT_TOPIC = "acct_activity"
