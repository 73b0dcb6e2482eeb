"""Edge cases of the store reports on small tables built here.

Ids, cards and times are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from cardwatch.plans import audit, reports
from cardwatch.schemas import ALERT_STORE, CARDS, RISK_STORE, TXN_STORE

T0 = datetime(2026, 2, 10, 12, 0, 0, tzinfo=timezone.utc)


def _id(n: int) -> str:
    return f"00000000-0000-4000-8000-{n:012d}"


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def _txn(n, card="card1", ts=T0, source=None):
    body = {"event_id": _id(n), "card_id": card, "amount": 10.0}
    if source:
        body["source"] = source
    return (_id(n), card, ts, Decimal("10.00"), "US", "device_0001", ts, json.dumps(body))


def _risk(n, txn, label="LOW", card="card1"):
    return (_id(n), _id(txn), card, Decimal("0.00"), label, T0, T0, "{}")


def _alert(n, risk, txn, at, severity="INFO", action="LOG_ONLY", card="card1"):
    body = json.dumps({"alert_id": _id(n), "risk_score": 0.3, "reasons": ["FOREIGN_COUNTRY"]})
    return (_id(n), _id(risk), _id(txn), card, severity, action, at, at, body)


def test_empty_tables_count_zero(spark, workdir):
    for name, schema in (("txn_store", TXN_STORE), ("risk_store", RISK_STORE), ("alert_store", ALERT_STORE)):
        _write(spark, workdir, name, [], schema)
    got = {r["table_name"]: r["count"] for r in reports.table_counts(spark, workdir).collect()}
    assert got == {"transactions": 0, "risk_scores": 0, "alerts": 0}


def test_audit_trail_joins_both_on_transaction(spark, workdir):
    _write(spark, workdir, "txn_store", [_txn(1), _txn(2)], TXN_STORE)
    _write(spark, workdir, "risk_store", [_risk(11, 1), _risk(12, 1, "MEDIUM"), _risk(13, 2)], RISK_STORE)
    _write(spark, workdir, "alert_store", [_alert(21, 11, 1, T0), _alert(22, 12, 1, T0), _alert(23, 99, 99, T0)],
           ALERT_STORE)
    rows = reports.audit_trail(spark, workdir).collect()
    assert len(rows) == 4 and {r["event_id"] for r in rows} == {_id(1)}
    multi = audit.multi_scored_transactions(spark, workdir).collect()
    assert [(m["risk_rows"], m["alert_rows"], m["audit_rows"], m["labels_differ"]) for m in multi] == [(2, 2, 4, True)]
    gaps = {(r["kind"], r["row_id"]) for r in audit.lineage_gaps(spark, workdir).collect()}
    assert ("orphan_alert", _id(23)) in gaps and ("missing_alert", _id(13)) in gaps


def test_correlation_window_is_half_open(spark, workdir):
    txns = [_txn(1, source="ui"), _txn(2, source="ui"), _txn(3, source="ui"), _txn(4, source="ui"), _txn(5)]
    alerts = [
        _alert(21, 11, 1, T0 + timedelta(seconds=5)),
        _alert(22, 12, 2, T0 + timedelta(seconds=30)),
        _alert(23, 13, 4, T0 + timedelta(seconds=20), "CRITICAL", "BLOCK_CARD"),
        _alert(24, 14, 4, T0 + timedelta(seconds=10), "WARNING", "REVIEW_TRANSACTION"),
        _alert(25, 15, 5, T0 + timedelta(seconds=1)),
    ]
    _write(spark, workdir, "txn_store", txns, TXN_STORE)
    _write(spark, workdir, "alert_store", alerts, ALERT_STORE)
    got = {r["event_id"]: r for r in audit.correlate_alerts(spark, workdir).collect()}
    assert set(got) == {_id(1), _id(2), _id(3), _id(4)}
    assert got[_id(1)]["matched"] and got[_id(1)]["alert_id"] == _id(21)
    assert not got[_id(2)]["matched"] and got[_id(2)]["alert_id"] is None
    assert not got[_id(3)]["matched"]
    assert got[_id(4)]["alert_id"] == _id(24)
    verdicts = {r["event_id"]: r for r in audit.stored_submission_verdicts(spark, workdir).collect()}
    assert verdicts[_id(1)]["outcome"] == "accepted" and verdicts[_id(1)]["reasons"] == ["FOREIGN_COUNTRY"]
    assert verdicts[_id(2)]["outcome"] == "timed_out" and verdicts[_id(2)]["reasons"] is None
    assert verdicts[_id(4)]["outcome"] == "flagged"


def test_blocks_and_registration(spark, workdir):
    _write(spark, workdir, "txn_store", [_txn(1, ts=T0 - timedelta(hours=1)), _txn(2, ts=T0 + timedelta(hours=1))],
           TXN_STORE)
    _write(spark, workdir, "alert_store", [
        _alert(21, 11, 9, T0, "CRITICAL", "BLOCK_CARD"),
        _alert(22, 12, 8, T0, "CRITICAL", "BLOCK_CARD"),
        _alert(23, 13, 7, T0 + timedelta(minutes=5), "CRITICAL", "BLOCK_CARD", card="ghost"),
    ], ALERT_STORE)
    _write(spark, workdir, "cards", [("card1", "debit", T0)], CARDS)
    blocks = {r["card_id"]: r for r in audit.cards_to_block(spark, workdir).collect()}
    assert blocks["card1"]["first_alert_id"] == _id(21) and blocks["card1"]["block_alerts"] == 2
    assert blocks["card1"]["registered"] and not blocks["ghost"]["registered"]
    after = audit.transactions_after_block(spark, workdir).collect()
    assert [(r["event_id"], r["seconds_after_block"]) for r in after] == [(_id(2), 3600.0)]
