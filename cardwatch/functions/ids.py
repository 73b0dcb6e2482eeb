"""Derived identifiers.

Risk events, alerts and submitted transactions get ids derived from their
parent's id instead of random ones, so a replayed message produces the same
child id and insert-if-absent loading can recognise it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 8-4-4-4-12 hexadecimal digits, either case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def derived_uuid(prefix: str, *parts: Column) -> Column:
    """UUID-shaped md5 of `prefix:part1:part2...`; null when any part is null."""
    text = F.concat_ws(":", F.lit(prefix), *parts)
    h = F.md5(text)
    uuid = F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
    any_null = None
    for p in parts:
        any_null = p.isNull() if any_null is None else (any_null | p.isNull())
    return uuid if any_null is None else F.when(~any_null, uuid)


def is_uuid(col: Column) -> Column:
    """True when the text is 8-4-4-4-12 hex digits; false for null."""
    return F.coalesce(col.rlike(UUID_PATTERN), F.lit(False))
