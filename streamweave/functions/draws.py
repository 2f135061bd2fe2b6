"""Reproducible pseudo-random draws from column expressions.

A draw is a hash of (draw key, run, field, row), so the same run gives the same
values for any partitioning, and no random state lives in a task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digest(*parts: Column | str) -> Column:
    """md5 hex of the parts joined by ':'."""
    return F.md5(F.concat_ws(":", *[F.col(p) if isinstance(p, str) else p for p in parts]))


def draw32(*parts: Column | str) -> Column:
    """An unsigned 32-bit draw (0 .. 2^32-1) as BIGINT."""
    return F.conv(F.substring(digest(*parts), 1, 8), 16, 10).cast("long")


def uniform_int(lo: int, hi: int, *parts: Column | str) -> Column:
    """Uniform integer in [lo, hi] as INT."""
    return (F.lit(lo) + F.pmod(draw32(*parts), F.lit(hi - lo + 1))).cast("int")


def pick(values: list[str], *parts: Column | str) -> Column:
    """Uniform choice from a list of strings."""
    index = (F.pmod(draw32(*parts), F.lit(len(values))) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def uuid4(*parts: Column | str) -> Column:
    """Version-4 UUID text from an md5 digest: version digit 4, variant digit 8..b."""
    h = digest(*parts)
    variant = F.lower(F.conv((F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4 + 8).cast("string"), 10, 16))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )
