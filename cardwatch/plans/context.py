"""What a card did before an alert told to block it.

A busy card can have very many transactions in each window, and many alerts
whose windows overlap, so the two are never paired in full. Each card's
transactions are summed up by the hour once; an alert adds up the full hours of
its window and reads single transactions only in the hours that it shares with
the time outside: the first, the last, and that of its own transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.sources.tables import read_table

HOUR = 3_600_000_000  # microseconds
DAY_SECONDS = 86_400


def _totals(rows: DataFrame, *by: str) -> DataFrame:
    """Sum up transactions, or sums of them, by some columns."""
    distinct = lambda name: F.array_distinct(F.flatten(F.collect_set(name))).alias(name)
    return rows.groupBy(*by).agg(
        F.sum("transactions").alias("transactions"), F.sum("amount").cast("decimal(22,2)").alias("amount"),
        distinct("devices"), distinct("countries"), F.max("latest").alias("latest"),
    )


def prior_activity(blocks: DataFrame, transactions: DataFrame, window_seconds: int = DAY_SECONDS) -> DataFrame:
    """Each alert of `blocks` with a summary of its card's transactions in the window before it.

    The window holds its start but not the alert's own time, and the alert's own
    transaction does not count. Alert ids must be unique.
    """
    rows = transactions.select(
        "event_id", "card_id", F.unix_micros("transaction_timestamp").alias("latest"),
        F.lit(1).cast("long").alias("transactions"), "amount",
        F.array_compact(F.array("device_id")).alias("devices"), F.array_compact(F.array("country")).alias("countries"),
    ).withColumn("hour", F.floor(F.col("latest") / HOUR))
    end = F.unix_micros("created_at")
    windows = blocks.select("alert_id", "card_id", "transaction_event_id", end.alias("end"), (end - window_seconds * 1_000_000).alias("start"))
    own = rows.select(F.col("event_id").alias("transaction_event_id"), F.col("hour").alias("own_hour"))
    first, last = F.floor(F.col("start") / HOUR), F.floor(F.col("end") / HOUR)
    hours = windows.join(own, "transaction_event_id", "left").withColumn("hour", F.explode(F.sequence(first, last)))
    single = F.col("hour").isin(first, last) | F.coalesce(F.col("hour") == F.col("own_hour"), F.lit(False))

    full = hours.where(~single).select("alert_id", "card_id", "hour").join(_totals(rows, "card_id", "hour"), ["card_id", "hour"])
    inside = (F.col("latest") >= F.col("start")) & (F.col("latest") < F.col("end"))
    others = ~F.col("event_id").eqNullSafe(F.col("transaction_event_id"))
    edges = hours.where(single).join(rows, ["card_id", "hour"]).where(inside & others)
    parts = full.select("alert_id", "transactions", "amount", "devices", "countries", "latest")
    totals = _totals(parts.union(edges.select(parts.columns)), "alert_id")
    count = lambda column: F.coalesce(column, F.lit(0)).cast("long")
    return blocks.select("alert_id", "card_id", "created_at").join(totals, "alert_id", "left").select(
        "alert_id", "card_id", "created_at",
        count(F.col("transactions")).alias("prior_transactions"),
        F.coalesce("amount", F.lit(0).cast("decimal(22,2)")).alias("prior_amount"),
        count(F.size("devices")).alias("prior_devices"),
        count(F.size("countries")).alias("prior_countries"),
        F.timestamp_micros("latest").alias("last_transaction_at"),
    )


def block_context(spark: SparkSession, folder: str, window_seconds: int = DAY_SECONDS) -> DataFrame:
    """For every alert that told to block a card: what the card did in the day before."""
    blocks = read_table(spark, folder, "alert_store").where("action = 'BLOCK_CARD'")
    return prior_activity(blocks, read_table(spark, folder, "txn_store"), window_seconds)


# Equivalent SQL, which pairs every alert with its transactions.
BLOCK_CONTEXT_SQL = """
SELECT a.alert_id, a.card_id, a.created_at, count(t.event_id) AS prior_transactions,
       coalesce(sum(t.amount), 0) AS prior_amount, count(DISTINCT t.device_id) AS prior_devices,
       count(DISTINCT t.country) AS prior_countries, max(t.transaction_timestamp) AS last_transaction_at
FROM alert_store a LEFT JOIN txn_store t
  ON t.card_id = a.card_id AND t.event_id <> a.transaction_event_id
 AND t.transaction_timestamp >= a.created_at - INTERVAL 24 HOUR AND t.transaction_timestamp < a.created_at
WHERE a.action = 'BLOCK_CARD'
GROUP BY a.alert_id, a.card_id, a.created_at
"""
