"""Joins that stay balanced when one key holds a large share of the rows.

A per-key table (one row per card, say) joined back to the event rows puts
all rows of a hot key into one reduce task. `salted_join` finds the hot keys
from the per-key counts, spreads each hot key's event rows over `buckets`
salt values drawn from the row identity, and repeats the hot keys' per-key
rows once per salt. Cold keys keep salt 0, so they cost nothing extra.

The hot-key list is broadcast. Its size is bounded by construction: a key is
hot only when it holds at least `fraction` of all rows, so there are at most
1 / fraction hot keys whatever the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import materialize

DEFAULT_HOT_FRACTION = 0.001
DEFAULT_BUCKETS = 64


def hot_keys(per_key: DataFrame, key: str, count_col: str, fraction: float = DEFAULT_HOT_FRACTION) -> DataFrame:
    """Keys holding at least `fraction` of all counted rows (at most 1/fraction keys)."""
    total = per_key.select(F.sum(count_col)).scalar()
    return per_key.where(F.col(count_col) >= total * F.lit(float(fraction))).select(key)


def _join_with_salt(
    big: DataFrame, small: DataFrame, key: str, hot: DataFrame, row_id: Sequence[str], how: str, buckets: int
) -> DataFrame:
    """Spread the rows of hot keys over `buckets` salts; copy their small-side row per salt."""
    flags = F.broadcast(hot.select(key).withColumn("_hot", F.lit(True)))
    salt = F.when(F.col("_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in row_id]), F.lit(buckets))).otherwise(
        F.lit(0).cast("bigint")
    )
    big_salted = big.join(flags, on=key, how="left").withColumn("_salt", salt).drop("_hot")
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0).cast("bigint"), F.lit(buckets - 1).cast("bigint"))).otherwise(
        F.array(F.lit(0).cast("bigint"))
    )
    small_salted = small.join(flags, on=key, how="left").withColumn("_salt", F.explode(copies)).drop("_hot")
    return big_salted.join(small_salted, on=[key, "_salt"], how=how).drop("_salt")


def salted_join(
    big: DataFrame,
    per_key: DataFrame,
    key: str,
    row_id: Sequence[str],
    count_col: str,
    how: str = "inner",
    fraction: float = DEFAULT_HOT_FRACTION,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """`big.join(per_key, key, how)` with hot keys spread over `buckets` tasks.

    `row_id` columns identify a row of `big` (the salt is their hash, so a
    retried task salts identically); `count_col` in `per_key` counts the rows
    each key has in `big`. `how` is inner or left.
    """
    hot = hot_keys(per_key, key, count_col, fraction)
    return _join_with_salt(big, per_key, key, hot, row_id, how, buckets)


def skew_safe_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    row_id: Sequence[str],
    how: str = "inner",
    fraction: float = DEFAULT_HOT_FRACTION,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """`big.join(small, key, how)` for a `small` side with one row per key.

    Hot keys are counted on `big` itself (a scan of the key column only, with
    map-side partial counts) and the short list is written once, then the join
    is salted as in `salted_join`.
    """
    counts = big.groupBy(key).agg(F.count(F.lit(1)).alias("_key_rows"))
    hot = materialize(hot_keys(counts, key, "_key_rows", fraction))
    return _join_with_salt(big, small, key, hot, row_id, how, buckets)
