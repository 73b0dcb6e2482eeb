"""Store reports checked against equivalent SQL run by DuckDB on the same tables."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
import pandas as pd
import pytest

from cardwatch.plans import audit, context, reports

TABLES = ("txn_store", "risk_store", "alert_store", "cards", "alert_policy")

CASES = [
    (reports.table_counts, reports.TABLE_COUNTS_SQL, False),
    (reports.recent_critical_alerts, reports.RECENT_CRITICAL_ALERTS_SQL, True),
    (reports.audit_trail, reports.AUDIT_TRAIL_SQL, False),
    (reports.recent_audit_trail, reports.RECENT_AUDIT_TRAIL_SQL, True),
    (reports.events_for_cards, reports.EVENTS_FOR_REGISTERED_CARDS_SQL, False),
    (reports.transactions_between, reports.ALL_TRANSACTIONS_BETWEEN_SQL, False),
    (reports.risk_for_transactions, reports.RISK_FOR_STORED_TRANSACTIONS_SQL, False),
    (reports.alerts_by_severity, reports.CRITICAL_ALERTS_SQL, False),
    (audit.apply_alert_policy, audit.APPLY_ALERT_POLICY_SQL, False),
    (audit.card_risk_summary, audit.CARD_RISK_SUMMARY_SQL, False),
    (audit.cards_to_block, audit.CARDS_TO_BLOCK_SQL, False),
    (audit.lineage_gaps, audit.LINEAGE_GAPS_SQL, False),
    (audit.multi_scored_transactions, audit.MULTI_SCORED_TRANSACTIONS_SQL, False),
    (audit.alert_latency, audit.ALERT_LATENCY_SQL, False),
    (audit.transactions_after_block, audit.TRANSACTIONS_AFTER_BLOCK_SQL, False),
    (audit.hourly_alert_volume, audit.HOURLY_ALERT_VOLUME_SQL, False),
    (audit.correlate_alerts, audit.CORRELATE_ALERTS_SQL, False),
    (audit.card_product_risk, audit.CARD_PRODUCT_RISK_SQL, False),
    (context.block_context, context.BLOCK_CONTEXT_SQL, False),
    (audit.score_drift, audit.SCORE_DRIFT_SQL, False),
]


def _norm(value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _rows(records, ordered: bool):
    rows = [tuple(_norm(v) for v in r) for r in records]
    return rows if ordered else sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module")
def duck(sf_mid):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_mid}/{t}.parquet')")
    return con


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, sf_mid, duck, job, sql, ordered):
    got = job(spark, sf_mid)
    want = duck.execute(sql).fetchall()
    got_rows = [tuple(r) for r in got.collect()]
    assert len(got.columns) == len(duck.description)
    assert _rows(got_rows, ordered) == _rows(want, ordered)


def test_store_load_lag_against_exact_quantiles(spark, sf_mid, duck):
    want = {(r[0], r[1]): r for r in duck.execute(audit.STORE_LOAD_LAG_SQL).fetchall()}
    got = {(r["table_name"], r["day"]): r for r in audit.store_load_lag(spark, sf_mid).collect()}
    assert set(got) == set(want)
    for k, g in got.items():
        w = want[k]
        assert g["rows"] == w[2] and abs(g["max_seconds"] - w[5]) < 1e-6
        lows = duck.execute(
            "SELECT min(lag), max(lag) FROM (" + audit.STORE_LOAD_LAG_SQL.split("SELECT table_name")[0]
            + "SELECT lag FROM lags WHERE table_name = ? AND day = ?)", [k[0], k[1]]
        ).fetchone()
        assert lows[0] <= g["p50_seconds"] <= lows[1] and lows[0] <= g["p99_seconds"] <= lows[1]
