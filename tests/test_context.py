"""Activity before a block: window edges, the alert's own transaction, and a busy card."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from cardwatch.plans.context import prior_activity

NOON = datetime(2026, 3, 2, 12, tzinfo=timezone.utc)
TINY = timedelta(microseconds=1)
DAY = timedelta(days=1)


def _blocks(spark, *rows):
    return spark.createDataFrame(rows, "alert_id string, transaction_event_id string, card_id string, created_at timestamp")


def _transactions(spark, rows):
    columns = "event_id string, card_id string, transaction_timestamp timestamp, amount decimal(12,2), country string, device_id string"
    return spark.createDataFrame([(i, card, at, Decimal(amount), country, device) for i, card, at, amount, country, device in rows], columns)


def _summary(row):
    return row.prior_transactions, str(row.prior_amount), row.prior_devices, row.prior_countries, row.last_transaction_at


def test_window_edges_and_own_transaction(spark):
    half = timedelta(minutes=30)
    transactions = _transactions(spark, [
        ("too old", "a", NOON + half - DAY - TINY, "1", "US", "d1"),
        ("first", "a", NOON + half - DAY, "2", "US", "d1"),
        ("full hour", "a", NOON - timedelta(hours=5), "4", "us", None),
        ("own", "a", NOON - timedelta(hours=5), "8", "FR", "d9"),
        ("last", "a", NOON + half - TINY, "16", None, "d2"),
        ("at the alert", "a", NOON + half, "32", "DE", "d3"),
        ("other card", "A", NOON, "64", "IT", "d4"),
    ])
    found = {r.alert_id: r for r in prior_activity(_blocks(
        spark, ("x", "own", "a", NOON + half), ("y", "unknown", "a", NOON + half), ("none", "own", "b", NOON), ("whole", "last", "a", NOON),
    ), transactions).collect()}
    last = (NOON + half - TINY).replace(tzinfo=None)
    assert _summary(found["x"]) == (3, "22.00", 2, 2, last)
    assert _summary(found["y"]) == (4, "30.00", 3, 3, last)
    assert _summary(found["none"]) == (0, "0.00", 0, 0, None)
    assert found["whole"].prior_transactions == 4


def test_busy_card_equals_pairing(spark):
    rows = [(str(i), "busy" if i % 3 == 0 else f"c{i % 50}", NOON + timedelta(minutes=7 * i), "1.25", "US" if i % 4 else None, f"d{i % 11}") for i in range(900)]
    alerts = [(f"a{i}", i, card, at + timedelta(seconds=i_ % 5)) for i_, (i, card, at, *_) in enumerate(rows) if i_ % 6 == 0]
    found = prior_activity(_blocks(spark, *alerts), _transactions(spark, rows), window_seconds=5 * 3600).collect()
    assert len(found) == len(alerts)
    own = {a[0]: a for a in alerts}
    for row in found:
        _, tid, card, at = own[row.alert_id]
        prior = [r for r in rows if r[1] == card and r[0] != tid and at - timedelta(hours=5) <= r[2] < at]
        assert row.prior_transactions == len(prior) and row.prior_amount == Decimal("1.25") * len(prior)
        assert row.prior_devices == len({r[5] for r in prior}) and row.prior_countries == len({r[4] for r in prior} - {None})
