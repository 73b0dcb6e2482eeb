"""Form requests: validation, de-duplication, device memory carried from the topic.

Requests, cards and devices are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from cardwatch.operators.decode import decode_transactions, valid_transactions
from cardwatch.operators.submissions import submission_verdicts, unique_requests, validate_submissions
from cardwatch.plans.submissions import publish_submissions
from cardwatch.schemas import CARDS, DEVICES, FORM_REQUESTS
from tests.conftest import envelopes

T0 = datetime(2026, 3, 3, tzinfo=timezone.utc)


def _req(rid, card, ttype, merchant, amount, country, device, minutes=0):
    return (rid, card, ttype, merchant, amount, country, device, T0 + timedelta(minutes=minutes))


def _tables(spark):
    cards = spark.createDataFrame([("card1", "debit", T0), ("card2", "credit", T0)], CARDS)
    devices = spark.createDataFrame([(f"device_{i:04d}", "ios", T0) for i in range(1, 4)], DEVICES)
    return cards, devices


def test_validation_lists_every_broken_limit(spark):
    cards, devices = _tables(spark)
    reqs = spark.createDataFrame([
        _req("r1", "card1", "pos_purchase", "grocery", 10.0, "US", "device_0001"),
        _req("r2", "CARD1", "pos_purchase", "atm", 0.004, "us", "device_9999"),
        _req("r3", None, "teleport", None, None, None, None),
        _req("r4", "card2", "atm_withdrawal", "atm", float("nan"), "GB", "device_0002"),
    ], FORM_REQUESTS)
    got = {r["request_id"]: r["violations"] for r in validate_submissions(reqs, cards, devices).collect()}
    assert got["r1"] == []
    assert got["r2"] == ["unknown_card", "merchant_mismatch", "bad_amount", "unknown_country", "unknown_device"]
    assert got["r3"] == ["unknown_card", "unknown_type", "bad_amount", "unknown_country", "unknown_device"]
    assert got["r4"] == ["bad_amount"]


def test_verdicts_use_topic_device_memory(spark):
    cards, devices = _tables(spark)
    topic = envelopes(spark, [(0, 0, json.dumps({
        "event_id": "00000000-0000-4000-8000-000000000001", "card_id": "card1", "amount": 5.0, "country": "US",
        "device_id": "device_0001", "transaction_type": "pos_purchase"}).encode())])
    reqs = spark.createDataFrame([
        _req("a", "card1", "pos_purchase", "grocery", 20.0, "US", "device_0002", 1),
        _req("a", "card1", "pos_purchase", "grocery", 20.0, "US", "device_0002", 1),
        _req("b", "card1", "high_value_retail", "jewelry", 900.0, "GB", "device_0001", 2),
        _req("c", "card2", "pos_purchase", "grocery", 20.0, "US", "device_0003", 3),
        _req("d", "card2", "pos_purchase", "grocery", 20.0, "US", "device_0002", 4),
        _req("e", "card2", "pos_purchase", "grocery", -1.0, "US", "device_0002", 5),
    ], FORM_REQUESTS)
    valid_topic = valid_transactions(decode_transactions(topic))
    checked = validate_submissions(unique_requests(reqs), cards, devices)
    got = {r["request_id"]: r for r in submission_verdicts(checked, valid_topic).collect()}
    assert set(got) == {"a", "b", "c", "d", "e"}
    assert (got["a"]["outcome"], got["a"]["reasons"]) == ("accepted", ["NEW_DEVICE"])
    assert (got["b"]["outcome"], got["b"]["action"]) == ("blocked", "BLOCK_CARD")
    assert got["c"]["reasons"] == [] and got["d"]["reasons"] == ["NEW_DEVICE"]
    assert got["e"]["outcome"] == "invalid" and got["e"]["severity"] is None
    assert len({r["event_id"] for r in got.values()}) == 5


def test_published_requests_decode_to_their_values(spark, workdir):
    cards, devices = _tables(spark)
    reqs = spark.createDataFrame([
        _req("a", "card1", "pos_purchase", "grocery", 20.5, "US", "device_0002", 1),
        _req("a", "card1", "pos_purchase", "grocery", 99.0, "US", "device_0002", 2),
        _req("b", "card1", "pos_purchase", "grocery", float("inf"), "US", "device_0001", 2),
        _req("c", "nobody", "pos_purchase", "grocery", 1.0, "US", "device_0001", 3),
    ], FORM_REQUESTS)
    for name, table in (("form_requests", reqs), ("cards", cards), ("devices", devices)):
        table.write.parquet(f"{workdir}/{name}.parquet")
    messages = publish_submissions(spark, workdir, f"{workdir}/bus")
    got = decode_transactions(messages, keep=("request_id", "key", "topic")).collect()
    assert [(r.request_id, bytes(r.key), r.topic, r.amount, r.source, r.reject_reason) for r in got] == [
        ("a", b"card1", "transactions", 20.5, "ui", None)
    ]
    assert got[0].timestamp.replace(tzinfo=timezone.utc) == T0 + timedelta(minutes=1)
    report = {r.request_id: r.violations for r in spark.read.parquet(f"{workdir}/bus/invalid_requests").collect()}
    assert report == {"b": ["infinite_amount"], "c": ["unknown_card"]}
