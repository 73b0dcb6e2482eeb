"""Texts that are not exactly one JSON object are undecodable. All bodies are made up for the tests."""

from __future__ import annotations

import json

import pytest
from cardwatch.operators.decode import decode_transactions
from tests.conftest import envelopes

GOOD = {
    "event_id": "0b9f4c1e-1111-4222-8333-444455556666", "timestamp": "2026-03-02T10:00:00Z", "card_id": "card1",
    "transaction_type": "online_purchase", "merchant_category": "electronics", "amount": 12.5, "country": "US",
    "device_id": "device_0001",
}
TEXT = json.dumps(GOOD)


def test_one_object_with_odd_fields_is_kept(spark):
    texts = [TEXT, f" {TEXT}\n", TEXT.replace("12.5", "NaN"), TEXT.replace("12.5", '"12.5"')]
    rows = decode_transactions(envelopes(spark, [(0, i, t.encode()) for i, t in enumerate(texts)])).orderBy("offset").collect()
    assert [r.reject_reason for r in rows] == [None, None, "bad_amount", "bad_amount"]
    assert all(r.card_id == "card1" and r.device_id == "device_0001" for r in rows)
