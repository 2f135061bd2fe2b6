"""Rules that standardize and mask contact details."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# The name rule runs on executors; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _clean_name(name: str | None) -> str | None:
    if name is None:
        return None
    collapsed = " ".join(unicodedata.normalize("NFC", name).split())
    return collapsed or None


@pandas_udf(StringType())
def name_norm(names: pd.Series) -> pd.Series:
    """Unicode NFC, trimmed, each run of white space (line breaks too) as one space; NULL if empty.

    Spark has no built-in Unicode normalization, so this small rule runs vectorized
    over Arrow batches.
    """
    return names.map(_clean_name)


def email_norm(email: Column) -> Column:
    """Trimmed and lower-cased; NULL unless it holds exactly one '@' with text on both sides."""
    cleaned = F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+$", ""))
    valid = cleaned.rlike(r"^[^@]+@[^@]+$")
    return F.when(valid, cleaned)


def phone_digits(phone: Column) -> Column:
    """Digits of the number before any extension; a leading 1 of 11 digits dropped; NULL unless 10 remain."""
    body = F.regexp_replace(phone, r"(?s)[xX].*$", "")
    digits = F.regexp_replace(body, r"[^0-9]", "")
    national = F.when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)).otherwise(
        digits
    )
    return F.when(F.length(national) == 10, national)


def mask_email(normalized: Column) -> Column:
    """First character of the local part, '***@', then the domain."""
    local = F.substring_index(normalized, "@", 1)
    domain = F.substring_index(normalized, "@", -1)
    return F.when(normalized.isNotNull(), F.concat(F.substring(local, 1, 1), F.lit("***@"), domain))


def mask_phone(digits: Column) -> Column:
    """'***-***-' and the last four digits."""
    return F.when(digits.isNotNull(), F.concat(F.lit("***-***-"), F.substring(digits, -4, 4)))


def blank(text: Column) -> Column:
    """NULL, or empty after trimming white space."""
    return text.isNull() | (F.regexp_replace(text, r"(?U)^\s+|\s+$", "") == F.lit(""))
