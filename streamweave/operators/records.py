"""Turn topic messages into typed profile and transaction rows, and join them.

These are the consumer's steps: decode the payload, route by substring, parse
leniently, inner-join on the profile id and drop both keys. Each function takes and
returns a DataFrame, batch or streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamweave.functions.payload import (
    PROFILE_MARKER,
    TRANSACTION_MARKER,
    message_kind,
    parse_profile,
    parse_transaction,
    payload_text,
    routed,
)
from streamweave.schemas import ENRICHED_FIELDS, TRANSACTION_FIELDS

POSITION = ["partition", "offset"]


def decoded(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The payload as text (`json_value`) with the message position and any kept columns."""
    keep = keep if keep is not None else []
    return messages.select(*POSITION, *keep, payload_text("value").alias("json_value"))


def routed_messages(messages: DataFrame, marker: str, keep: list[str] | None = None) -> DataFrame:
    """Decoded messages whose text contains the marker; NULL and empty text never match."""
    text = decoded(messages, keep)
    return text.where(routed(F.col("json_value"), marker))


def _parsed(rows: DataFrame, record: Column, keep: list[str] | None) -> DataFrame:
    """The record's fields as columns. As a generator's output they are computed once a row;
    those of a plain projection would be parsed again by every filter on them."""
    return rows.select(*POSITION, *(keep or []), F.inline(F.array(record)))


def profile_rows(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Profile-routed messages parsed into uuid and the four contact fields."""
    return _parsed(routed_messages(messages, PROFILE_MARKER, keep), parse_profile(F.col("json_value")), keep)


def identified_profiles(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The profile rows that have an id, parsing only texts that can hold one.

    Transactions are routed as profiles too, and there are more of them. A field's name stands
    in quotes as it is, unless it is escaped.
    """
    text = payload_text("value")
    possible = text.contains('"uuid"') | text.contains("'uuid'") | text.contains("\\")
    return profile_rows(messages.where(possible), keep).where(F.col("uuid").isNotNull())


def transaction_rows(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Transaction-routed messages parsed into the five typed transaction fields."""
    return _parsed(routed_messages(messages, TRANSACTION_MARKER, keep), parse_transaction(F.col("json_value")), keep)


def classified(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decoded messages with their kind by top-level field names."""
    return decoded(messages, keep).withColumn("kind", message_kind(F.col("json_value")))


def once_per_position(rows: DataFrame) -> DataFrame:
    """Keep one row per (partition, offset): a landed copy repeats a message exactly.

    Every column here is the position or derived from the message itself, so copies
    are equal rows and `distinct` keeps exactly one per position. Grouping by all
    columns plans as a hash aggregate (no sort, no per-column `first`).
    """
    return rows.distinct()


def join_profiles(
    profiles: DataFrame,
    transactions: DataFrame,
    how: str = "inner",
    also: str | None = None,
) -> DataFrame:
    """Pair every transaction row with every profile row of the same id.

    Ids compare exactly and NULL never matches. Both join keys are dropped, as the
    consumer does. Repeated profile rows multiply the output; that is the
    consumer's rule and is kept. Spark infers NOT NULL on the keys, so NULL ids
    are filtered before the shuffle. Rows pair up only if they have the same value in the
    column `also`, where one is given.
    """
    p = profiles.alias("p")
    t = transactions.alias("t")
    same = F.col("p.uuid") == F.col("t.profile_uuid")
    return p.join(t, same & (F.col(f"p.{also}") == F.col(f"t.{also}")) if also else same, how)


def enriched(profiles: DataFrame, transactions: DataFrame, also: str | None = None) -> DataFrame:
    """The consumer's enrichment: eight columns, both keys dropped."""
    extra = [also] if also else []
    joined = join_profiles(
        profiles.select("uuid", "full_name", "email", "phone", "address", *extra),
        transactions.select(*TRANSACTION_FIELDS, *extra),
        also=also,
    )
    return joined.select(
        *[F.col(f"p.{c}").alias(c) for c in ["full_name", "email", "phone", "address"]],
        *[F.col(f"t.{c}").alias(c) for c in ENRICHED_FIELDS[4:]],
    )


def enrich_messages(messages: DataFrame, min_amount: int | None = None) -> DataFrame:
    """Messages (one row per position) to enriched transactions.

    With `min_amount`, only transactions of at least that amount are joined; the
    filter runs before the join, so small transactions never enter join state.
    """
    profiles = identified_profiles(messages)
    transactions = transaction_rows(messages).where(F.col("profile_uuid").isNotNull())
    if min_amount is not None:
        transactions = transactions.where(F.col("amount") >= F.lit(min_amount))
    return enriched(profiles, transactions)
