"""Planting known fraud patterns into a transaction table for back-testing.

Each pattern is a DataFrame -> DataFrame transform that changes a random
subset of rows and adds a boolean saying whether it fired. Every draw is a
hash of (seed, draw name, row identity), so the planted rows do not depend on
partitioning or task order and a rerun with the same seed plants the same
fraud on any cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_PATTERNS, FraudPatterns
from cardwatch.functions.draws import hash_draw, pick, uniform_cents
from cardwatch.operators.scoring import home_devices
from cardwatch.operators.skew import salted_join
from cardwatch.session import materialize

ROW_ID = ("partition", "offset")


def _draw(seed, name: str, row_id: Sequence[str]) -> Column:
    return hash_draw(seed, name, *[F.col(c) for c in row_id])


def inject_high_value(
    rows: DataFrame, seed, patterns: FraudPatterns = DEFAULT_PATTERNS, flag: str = "fired", row_id=ROW_ID
) -> DataFrame:
    """High-value purchases: new amount, type and (separately drawn) merchant."""
    fired = _draw(seed, "high_value", row_id) < F.lit(patterns.high_value_rate)
    lo, hi = patterns.high_value_amount
    return rows.withColumns(
        {
            "amount": F.when(fired, uniform_cents(_draw(seed, "high_value_amount", row_id), lo, hi)).otherwise(
                F.col("amount")
            ),
            "transaction_type": F.when(
                fired, pick(_draw(seed, "high_value_type", row_id), patterns.high_value_types)
            ).otherwise(F.col("transaction_type")),
            "merchant_category": F.when(
                fired, pick(_draw(seed, "high_value_merchant", row_id), patterns.high_value_merchants)
            ).otherwise(F.col("merchant_category")),
            flag: fired,
        }
    )


def inject_foreign(
    rows: DataFrame, seed, patterns: FraudPatterns = DEFAULT_PATTERNS, flag: str = "fired", row_id=ROW_ID
) -> DataFrame:
    """Foreign transactions: a country drawn from the foreign list."""
    fired = _draw(seed, "foreign", row_id) < F.lit(patterns.foreign_rate)
    country = pick(_draw(seed, "foreign_country", row_id), patterns.foreign_countries)
    return rows.withColumns({"country": F.when(fired, country).otherwise(F.col("country")), flag: fired})


POOL_BUCKETS = 64


def indexed_devices(devices: DataFrame, buckets: int = POOL_BUCKETS) -> DataFrame:
    """Device pool numbered 1..N, computed without sending the pool to one task.

    Devices are spread over `buckets` by an md5 prefix of their id and
    numbered within their bucket; each bucket's offset is the running total
    of the smaller buckets, a window over at most `buckets` rows.
    """
    pool = devices.select("device_id").where(F.col("device_id").isNotNull()).distinct()
    bucket = (F.conv(F.substring(F.md5("device_id"), 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")
    keyed = pool.withColumn("_bucket", bucket)
    local = keyed.withColumn("_local", F.row_number().over(Window.partitionBy("_bucket").orderBy("device_id")))
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return local.join(F.broadcast(offsets.select("_bucket", "_offset")), on="_bucket").select(
        "device_id", (F.col("_offset") + F.col("_local")).cast("int").alias("device_index")
    )


def inject_new_device(
    rows: DataFrame,
    seed,
    devices: DataFrame,
    homes: DataFrame | None = None,
    patterns: FraudPatterns = DEFAULT_PATTERNS,
    flag: str = "fired",
    row_id=ROW_ID,
) -> DataFrame:
    """Transactions from a pool device other than the card's home device.

    `homes` (card_id, home_device_id) defaults to the home devices of `rows`.
    The replacement is uniform over the pool without the home device: draw an
    index among N-1 (or N when the home device is not in the pool) and step
    over the home device's index. Only the rows drawn for a new device are
    joined: to the per-card table with hot cards salted, then to the pool on the
    index. All others pass by. The pool size is one scalar counted up front.
    """
    pool = indexed_devices(devices)
    pool_size = pool.count()
    if homes is None:
        homes = home_devices(rows)
    home_idx = materialize(
        homes.select("card_id", "home_device_id", "message_count").join(
            pool.select(F.col("device_id").alias("home_device_id"), F.col("device_index").alias("_home_index")),
            on="home_device_id",
            how="left",
        ).select("card_id", "_home_index", "message_count")
    )
    drawn = F.coalesce(_draw(seed, "new_device", row_id) < F.lit(patterns.new_device_rate), F.lit(False))
    with_home = salted_join(rows.where(drawn), home_idx, "card_id", row_id=row_id, count_col="message_count", how="left")
    choices = F.lit(pool_size) - F.when(F.col("_home_index").isNotNull(), 1).otherwise(0)
    raw_idx = (F.floor(_draw(seed, "new_device_pick", row_id) * choices) + 1).cast("int")
    idx = F.when(F.col("_home_index").isNotNull() & (raw_idx >= F.col("_home_index")), raw_idx + 1).otherwise(raw_idx)
    replaced = with_home.withColumn("_pick", F.when(choices > 0, idx)).join(
        pool.select(F.col("device_index").alias("_pick"), F.col("device_id").alias("_new_device")), on="_pick", how="left"
    ).withColumns({"device_id": F.coalesce("_new_device", "device_id"), flag: F.col("_new_device").isNotNull()})
    columns = [*rows.columns, *([flag] if flag not in rows.columns else [])]
    return rows.where(~drawn).withColumn(flag, F.lit(False)).select(*columns).unionByName(replaced.select(*columns))


def inject_atm_anomaly(
    rows: DataFrame, seed, patterns: FraudPatterns = DEFAULT_PATTERNS, flag: str = "fired", row_id=ROW_ID
) -> DataFrame:
    """Large ATM withdrawals; half of them also moved abroad."""
    fired = _draw(seed, "atm_anomaly", row_id) < F.lit(patterns.atm_rate)
    abroad = fired & (_draw(seed, "atm_abroad", row_id) < F.lit(patterns.atm_foreign_rate))
    lo, hi = patterns.atm_amount
    return rows.withColumns(
        {
            "transaction_type": F.when(fired, F.lit(patterns.atm_type)).otherwise(F.col("transaction_type")),
            "merchant_category": F.when(fired, F.lit(patterns.atm_merchant)).otherwise(F.col("merchant_category")),
            "amount": F.when(fired, uniform_cents(_draw(seed, "atm_amount", row_id), lo, hi)).otherwise(
                F.col("amount")
            ),
            "country": F.when(
                abroad, pick(_draw(seed, "atm_country", row_id), patterns.foreign_countries)
            ).otherwise(F.col("country")),
            flag: fired,
        }
    )


def inject_fraud_patterns(
    rows: DataFrame, seed, devices: DataFrame, patterns: FraudPatterns = DEFAULT_PATTERNS, row_id=ROW_ID
) -> DataFrame:
    """All four patterns in order, each with its own draws; later ones overwrite.

    The new-device pattern compares with home devices of the original input.
    Flags high_value, foreign, new_device and atm_anomaly stay true even when
    a later pattern overwrote the fields.
    """
    homes = home_devices(rows)
    out = inject_high_value(rows, seed, patterns, flag="high_value", row_id=row_id)
    out = inject_foreign(out, seed, patterns, flag="foreign", row_id=row_id)
    out = inject_new_device(out, seed, devices, homes, patterns, flag="new_device", row_id=row_id)
    return inject_atm_anomaly(out, seed, patterns, flag="atm_anomaly", row_id=row_id)
