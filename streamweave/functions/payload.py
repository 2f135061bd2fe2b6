"""Column expressions over a message payload.

All of them are built-in Spark expressions, so they run inside the JVM on whole
columns and apply equally to batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamweave.schemas import PROFILE_SCHEMA, TRANSACTION_SCHEMA

# Substrings the consumer routes by: any text containing "uuid" is treated as a
# profile and any text containing "profile_uuid" as a transaction. The first marker
# is part of the second, so every transaction is also routed as a profile.
PROFILE_MARKER = "uuid"
TRANSACTION_MARKER = "profile_uuid"

# Message kinds when classifying by top-level field names.
KIND_PROFILE = "profile"
KIND_TRANSACTION = "transaction"
KIND_OTHER = "other"
KIND_INVALID = "invalid"


def payload_text(value: Column | str = "value") -> Column:
    """The payload as text. A cast never fails; a NULL payload stays NULL.

    Unlike `decode(value, 'UTF-8')`, the cast does not reject invalid UTF-8, so a
    damaged message still yields a row.
    """
    return F.col(value).cast("string") if isinstance(value, str) else value.cast("string")


def routed(text: Column, marker: str) -> Column:
    """True when the text contains the marker, case-sensitively, anywhere."""
    return text.contains(marker)


# Date and time with an optional fraction and offset. A date or a time alone doesn't fit.
TIMESTAMP_FORMAT = (
    "yyyy-MM-dd['T'][' '][HH:mm:ss][.SSSSSS][.SSSSS][.SSSS][.SSS][.SS][.S][XXX]"
)


def is_single_value(text: Column) -> Column:
    """Whether the text is one JSON value with nothing after it."""
    return F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1


def parse_profile(text: Column) -> Column:
    """Lenient parse into the five profile fields (a struct).

    Field names match exactly; a missing field or JSON null gives NULL; other JSON
    values are kept as compact JSON text; text that is not an object gives NULLs.
    """
    return F.when(is_single_value(text), F.from_json(text, PROFILE_SCHEMA))


def parse_transaction(text: Column) -> Column:
    """Lenient, typed parse into the five transaction fields (a struct).

    A mistyped value becomes NULL for its field only: amount must be a JSON integer
    within 32 bits; transaction_date accepts date and time text (zone-less text is
    UTC, an offset is converted) and integers as epoch seconds.
    """
    return F.when(
        is_single_value(text), F.from_json(text, TRANSACTION_SCHEMA, {"timestampFormat": TIMESTAMP_FORMAT})
    )


def top_level_keys(text: Column) -> Column:
    """Top-level field names of a JSON object, escapes resolved; NULL if not an object."""
    return F.json_object_keys(text)


def message_kind(text: Column) -> Column:
    """Classify by top-level field names rather than substrings.

    'invalid' for NULL, empty, invalid UTF-8 or text that is not one JSON object;
    then 'transaction' if the object has profile_uuid, 'profile' if it has uuid,
    else 'other'. A field counts even when its value is JSON null.
    """
    keys = top_level_keys(text)
    # One condition for all that is invalid: every branch then asks for the names, and Spark reads them once.
    usable = (text != F.lit("")) & F.is_valid_utf8(text) & keys.isNotNull() & is_single_value(text)
    return (
        F.when(~F.coalesce(usable, F.lit(False)), F.lit(KIND_INVALID))
        .when(F.array_contains(keys, TRANSACTION_MARKER), F.lit(KIND_TRANSACTION))
        .when(F.array_contains(keys, PROFILE_MARKER), F.lit(KIND_PROFILE))
        .otherwise(F.lit(KIND_OTHER))
    )


def normalized_type(transaction_type: Column) -> Column:
    """transaction_type trimmed of white space and lower-cased."""
    return F.lower(F.regexp_replace(transaction_type, r"(?U)^\s+|\s+$", ""))


def format_timestamp(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS', plus '.' and six digits when the microseconds are not zero."""
    return F.when(
        F.date_format(ts, "SSSSSS") == F.lit("000000"),
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
    ).otherwise(F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS"))


def to_json_object(*cols: Column | str) -> Column:
    """One JSON object of the given columns, with NULLs written as JSON null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def truncate_to_millis(ts: Column) -> Column:
    """Cut a timestamp to the millisecond, toward the past, as a millisecond store keeps it."""
    return F.date_trunc("millisecond", ts)
