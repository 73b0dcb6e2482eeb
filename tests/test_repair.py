"""Gaps between the stores are closed once; stored columns are held against their messages.

Ids, cards and messages are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone
from decimal import Decimal

from cardwatch.plans.repair import repair_lineage, store_payload_audit
from cardwatch.schemas import ALERT_STORE, RISK_STORE, TXN_STORE

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _txn(txn_id, device="d1", amount="10.00", **changed):
    """A stored transaction; `changed` fields differ in the message beside it."""
    message = {"event_id": txn_id, "timestamp": "2026-03-02T00:00:00Z", "card_id": "c1", "amount": float(amount),
               "transaction_type": "pos_purchase", "country": "US", "device_id": device}
    return (txn_id, "c1", T0, Decimal(amount), "US", device, T0, json.dumps(message | changed))


def _risk(risk_id, event_id, label):
    body = {"risk_event_id": risk_id, "transaction_event_id": event_id, "card_id": "c1", "risk_score": 0.4,
            "risk_label": label, "reasons": ["HIGH_AMOUNT"], "evaluated_at": "2026-03-02T00:00:00+00:00"}
    return (risk_id, event_id, "c1", Decimal("0.40"), label, T0, T0, json.dumps(body))


def _write(spark, folder, txn, risk, alerts=()):
    for name, rows, schema in (("txn_store", txn, TXN_STORE), ("risk_store", risk, RISK_STORE), ("alert_store", alerts, ALERT_STORE)):
        spark.createDataFrame(list(rows), schema).write.parquet(f"{folder}/{name}.parquet")


def test_gaps_are_closed_once(spark, workdir):
    alerted = ("a1", "r1", "t1", "c1", "WARNING", "REVIEW_TRANSACTION", T0, T0, "{}")
    broken = ("t4", "c1", T0, Decimal("1.00"), "US", "d1", T0, "no message")
    _write(
        spark, workdir, [_txn("t1"), _txn("t2", device="d2", amount="900.00"), _txn("t3"), broken],
        [_risk("r1", "t1", "MEDIUM"), _risk("r3", "t3", "LOW"), _risk("r5", "gone", "HIGH"), _risk("r6", "t1", "SEVERE")],
        [alerted],
    )
    added = sorted(tuple(r) for r in repair_lineage(spark, workdir, additions=f"{workdir}/more").collect())
    # The device of t1, which is scored already, is still the card's home device.
    assert added == [
        ("alerts", "gone", "c1", Decimal("0.40"), "HIGH", "CRITICAL", "BLOCK_CARD"),
        ("alerts", "t2", "c1", Decimal("0.60"), "MEDIUM", "WARNING", "REVIEW_TRANSACTION"),
        ("alerts", "t3", "c1", Decimal("0.40"), "LOW", "INFO", "LOG_ONLY"),
        ("risk_scores", "t2", "c1", Decimal("0.60"), "MEDIUM", None, None),
    ]
    assert repair_lineage(spark, workdir, additions=f"{workdir}/more").count() == 0


def test_columns_that_differ_from_their_message(spark, workdir):
    txn = [
        _txn("ab")[:-1] + (json.dumps({"event_id": "AB", "card_id": "c1", "timestamp": "2026-03-02 01:00:00+01:00",
                                        "amount": "9.995", "country": "US", "device_id": "d1"}),),
        _txn("b", country="us", device_id=None),
        _txn("c", timestamp="yesterday")[:3] + (Decimal("11.00"),) + _txn("c", timestamp="yesterday")[4:],
        ("d", "c1", T0, Decimal("1.00"), None, None, T0, '{"event_id": "d"} and more'),
    ]
    # In the first row the amount is text and rounds to the stored one.
    _write(spark, workdir, txn, [_risk("r1", "ab", "LOW")])
    rows = store_payload_audit(spark, workdir, f"{workdir}/report").collect()
    got = {(r.table_name, r.column_name): (r.rows_checked, r.differing_rows, r.example_id) for r in rows}
    assert len(got) == len(rows) == 19
    assert {c: v for (t, c), v in got.items() if t == "transactions"} == {
        "event_id": (4, 1, "d"), "card_id": (4, 1, "d"), "transaction_timestamp": (4, 2, "c"), "amount": (4, 2, "c"),
        "country": (4, 2, "b"), "device_id": (4, 2, "b"),
    }
    assert all(v == (1, 0, None) for (t, _), v in got.items() if t == "risk_scores")
    assert all(v == (0, 0, None) for (t, _), v in got.items() if t == "alerts")
    assert spark.read.parquet(f"{workdir}/report").count() == 10
