"""Reproducible random draws.

Each draw is its own hash of (seed, draw name, row identity). Unlike
`rand(seed)`, the value depends only on the row, never on how the data is
partitioned or ordered, so a rerun with the same seed plants the same rows on
any cluster size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def hash_draw(seed: int | str, name: str, *identity: Column) -> Column:
    """Uniform double in [0, 1) from md5(seed:name:identity...)."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(name), *[c.cast("string") for c in identity])
    first32 = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return first32.cast("double") / F.lit(_TWO_POW_32)


def pick(draw: Column, values: Sequence[str]) -> Column:
    """One of `values`, uniformly, chosen by a draw in [0, 1)."""
    arr = F.array(*[F.lit(v) for v in values])
    idx = (F.floor(draw * len(values)) + 1).cast("int")
    return F.element_at(arr, idx)


def uniform_cents(draw: Column, low: float, high: float) -> Column:
    """Amount uniform in [low, high] in whole cents, as a double."""
    lo = int(round(low * 100))
    hi = int(round(high * 100))
    cents = F.floor(draw * (hi - lo + 1)).cast("bigint") + F.lit(lo)
    return (cents.cast("decimal(18,0)") / F.lit(100)).cast("decimal(18,2)").cast("double")
