"""Audit reports and lookups over the three stored tables.

These are the documented operator reports (row counts, newest critical
alerts, the audit trail) and the index-style lookups (by card, by time
range, by transaction, by severity). Lookups are filters or semi-joins that
reach the Parquet scan, so a cluster reads only the row groups it needs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.config import STORE_TABLE_NAMES
from cardwatch.functions.text import iso_timestamp
from cardwatch.session import written
from cardwatch.sources.tables import Stores, read_table

AUDIT_COLUMNS = ("event_id", "card_id", "amount", "country", "risk_score", "risk_label", "severity", "action")


def _stores(spark: SparkSession, folder: str):
    return (
        read_table(spark, folder, "txn_store"),
        read_table(spark, folder, "risk_store"),
        read_table(spark, folder, "alert_store"),
    )


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each stored table; an empty table counts 0.

    Each table gets its own global count (a partial count per task, then one
    tiny merge), so an empty table still yields its row.
    """
    parts = []
    for report_name, file_name in STORE_TABLE_NAMES:
        counted = read_table(spark, folder, file_name).agg(F.count(F.lit(1)).alias("count"))
        parts.append(counted.select(F.lit(report_name).alias("table_name"), "count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def recent_critical_alerts(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n newest CRITICAL alerts, ties broken by alert id."""
    alerts = read_table(spark, folder, "alert_store")
    return (
        alerts.where(F.col("severity") == F.lit("CRITICAL"))
        .orderBy(F.col("created_at").desc(), F.col("alert_id").asc())
        .limit(n)
        .select("alert_id", "card_id", "severity", "action", "created_at")
    )


def audit_rows(txn: DataFrame, risk: DataFrame, alerts: DataFrame) -> DataFrame:
    """Transactions joined to risk rows and to alerts, both on the transaction id.

    Both joins share the key, so the first join's output partitioning feeds
    the second without another shuffle of the joined rows.
    """
    return _with_alerts(_with_risk(_audited(txn), risk), alerts)


def _audited(txn: DataFrame) -> DataFrame:
    return txn.select("event_id", "card_id", "amount", "country", "transaction_timestamp")


def _with_risk(rows: DataFrame, risk: DataFrame) -> DataFrame:
    return rows.join(risk.select(F.col("transaction_event_id").alias("event_id"), "risk_score", "risk_label"), "event_id")


def _with_alerts(rows: DataFrame, alerts: DataFrame) -> DataFrame:
    return rows.join(alerts.select(F.col("transaction_event_id").alias("event_id"), "severity", "action"), "event_id")


def audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored transaction with each of its risk rows and each of its alerts."""
    return audit_rows(*_stores(spark, folder)).select(*AUDIT_COLUMNS)


def recent_audit_trail(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n audit rows with the newest transaction time.

    The newest transactions are taken first, with all others of the same time,
    and only they are joined. If they give fewer than n rows, more are taken;
    if thousands of times n do not suffice, all are.
    """
    stores = _stores(spark, folder)
    rows = next((found for found in _newest_audit_rows(*stores, n) if found.count() >= n), None)
    ordered = (audit_rows(*stores) if rows is None else rows).orderBy(
        F.col("transaction_timestamp").desc(),
        *[F.col(c).asc_nulls_first() for c in ("event_id", "risk_score", "risk_label", "severity", "action")],
    )
    return ordered.limit(n).select(*AUDIT_COLUMNS)


def _newest_audit_rows(txn: DataFrame, risk: DataFrame, alerts: DataFrame, n: int) -> Iterator[DataFrame]:
    """The audit rows of ever more of the newest transactions, while older ones remain.

    The transactions taken and their risk rows are written tables, whose size
    the planner knows: while they are few, the stores are scanned, not shuffled.
    """
    for reach in (16 * n, 256 * n, 4096 * n):
        newest = txn.select("transaction_timestamp").orderBy(F.col("transaction_timestamp").desc()).limit(reach)
        taken, oldest = newest.agg(F.count(F.lit(1)), F.unix_micros(F.min("transaction_timestamp"))).first()
        if taken < reach or oldest is None:
            return
        picked = txn.where(F.col("transaction_timestamp") >= F.timestamp_micros(F.lit(oldest)))
        scored = written(_with_risk(written(_audited(picked), "newest-transactions"), risk), "newest-scored")
        yield written(_with_alerts(scored, alerts), "newest-audit-rows")


def _match_set(df: DataFrame, column: str, values, value_column: str) -> DataFrame:
    """Rows whose `column` is in `values`.

    A Python collection becomes an IN list pushed to the scan. A table of values
    is semi-joined as it is: both sides are plain shuffles then, so adaptive
    execution can split a card that holds a large share of the rows.
    """
    if isinstance(values, DataFrame):
        return df.join(values.select(F.col(value_column).alias(column)), on=column, how="left_semi").select(*df.columns)
    return df.where(F.col(column).isin(sorted(set(values))))


def events_for_cards(spark: SparkSession, folder: str, cards: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Everything stored for a set of cards (default: every registered card)."""
    if cards is None:
        cards = read_table(spark, folder, "cards")
    txn, risk, alerts = _stores(spark, folder)
    parts = [
        ("transactions", txn, "event_id", "transaction_timestamp"),
        ("risk_scores", risk, "risk_event_id", "evaluated_at"),
        ("alerts", alerts, "alert_id", "created_at"),
    ]
    out = None
    for name, df, key, when in parts:
        picked = _match_set(df.select(key, "card_id", when, "raw_event"), "card_id", cards, "card_id")
        shaped = picked.select(
            F.lit(name).alias("table_name"),
            F.col(key).alias("row_id"),
            "card_id",
            F.col(when).alias("event_time"),
            "raw_event",
        )
        out = shaped if out is None else out.unionByName(shaped)
    return out


def _instant(value) -> Column:
    """A UTC instant from a datetime (naive means UTC) or ISO-8601 text."""
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        micros = (value - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)
        return F.timestamp_micros(F.lit(micros))
    return iso_timestamp(F.lit(str(value)))


def transactions_between(spark: SparkSession, folder: str, start=None, end=None, additions: str | None = None) -> DataFrame:
    """Stored transactions with start <= transaction_timestamp < end.

    Bounds are UTC instants (datetime or ISO-8601 text with offset); a
    missing bound is open. Rows that loads wrote to `additions` count too. The
    range filter reaches the Parquet scan, and loaded files of other days are
    not opened.
    """
    bounds = (None if bound is None else _instant(bound) for bound in (start, end))
    return Stores(folder, additions).read_range(spark, "txn_store", *bounds)


def risk_for_transactions(
    spark: SparkSession, folder: str, transaction_ids: Iterable[str] | DataFrame | None = None
) -> DataFrame:
    """Stored risk rows of a set of transactions (default: every stored transaction)."""
    if transaction_ids is None:
        transaction_ids = read_table(spark, folder, "txn_store").select(F.col("event_id"))
    risk = read_table(spark, folder, "risk_store")
    return _match_set(risk, "transaction_event_id", transaction_ids, "event_id" if isinstance(
        transaction_ids, DataFrame) and "event_id" in transaction_ids.columns else "transaction_event_id")


def alerts_by_severity(spark: SparkSession, folder: str, severity: str = "CRITICAL") -> DataFrame:
    """Stored alerts of one severity, matched exactly."""
    return read_table(spark, folder, "alert_store").where(F.col("severity") == F.lit(severity))


def ranked(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """First k rows by `order`, numbered 1..k. The limit runs first, so the
    numbering window sees only k rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


# Equivalent SQL (DuckDB dialect, stored tables as views under their file names),
# used by the tests to check the DataFrame plans above.

TABLE_COUNTS_SQL = """
SELECT 'transactions' AS table_name, count(*) AS count FROM txn_store
UNION ALL SELECT 'risk_scores', count(*) FROM risk_store
UNION ALL SELECT 'alerts', count(*) FROM alert_store
"""

RECENT_CRITICAL_ALERTS_SQL = """
SELECT alert_id, card_id, severity, action, created_at
FROM alert_store WHERE severity = 'CRITICAL'
ORDER BY created_at DESC, alert_id ASC LIMIT 10
"""

AUDIT_TRAIL_SQL = """
SELECT t.event_id, t.card_id, t.amount, t.country, r.risk_score, r.risk_label, a.severity, a.action
FROM txn_store t
JOIN risk_store r ON r.transaction_event_id = t.event_id
JOIN alert_store a ON a.transaction_event_id = t.event_id
"""

RECENT_AUDIT_TRAIL_SQL = """
SELECT t.event_id, t.card_id, t.amount, t.country, r.risk_score, r.risk_label, a.severity, a.action
FROM txn_store t
JOIN risk_store r ON r.transaction_event_id = t.event_id
JOIN alert_store a ON a.transaction_event_id = t.event_id
ORDER BY t.transaction_timestamp DESC, t.event_id ASC NULLS FIRST, r.risk_score ASC NULLS FIRST,
         r.risk_label ASC NULLS FIRST, a.severity ASC NULLS FIRST, a.action ASC NULLS FIRST
LIMIT 10
"""

EVENTS_FOR_REGISTERED_CARDS_SQL = """
SELECT 'transactions' AS table_name, event_id AS row_id, card_id, transaction_timestamp AS event_time, raw_event
FROM txn_store WHERE card_id IN (SELECT card_id FROM cards)
UNION ALL
SELECT 'risk_scores', risk_event_id, card_id, evaluated_at, raw_event
FROM risk_store WHERE card_id IN (SELECT card_id FROM cards)
UNION ALL
SELECT 'alerts', alert_id, card_id, created_at, raw_event
FROM alert_store WHERE card_id IN (SELECT card_id FROM cards)
"""

ALL_TRANSACTIONS_BETWEEN_SQL = "SELECT * FROM txn_store"

RISK_FOR_STORED_TRANSACTIONS_SQL = """
SELECT * FROM risk_store WHERE transaction_event_id IN (SELECT event_id FROM txn_store)
"""

CRITICAL_ALERTS_SQL = "SELECT * FROM alert_store WHERE severity = 'CRITICAL'"
