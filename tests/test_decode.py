"""Decoding dirty messages: reasons, field values, constraints.

The message bodies are made up for the tests, including the corrupted ones.
"""

from __future__ import annotations

from datetime import datetime, timezone
from cardwatch.operators.decode import decode_transactions
from tests.conftest import envelopes

GOOD_ID = "0c0ffee0-0000-4000-8000-000000000001"


def _full(**over):
    fields = {
        "event_id": GOOD_ID,
        "timestamp": "2026-03-02T10:00:00.123456+00:00",
        "card_id": "card1",
        "transaction_type": "pos_purchase",
        "merchant_category": "grocery",
        "amount": 12.5,
        "country": "US",
        "device_id": "device_0001",
    }
    fields.update(over)
    return fields


def _text(fields: dict) -> bytes:
    import json

    return json.dumps(fields).encode()


CASES = [
    # offset, body, expected reject reason
    (0, _text(_full()), None),
    (1, None, "undecodable"),
    (2, b"", "undecodable"),
    (3, b"\xff\xfe{}", "undecodable"),
    (4, b'{"event_id": "abc", "timest', "undecodable"),
    (5, b"[1, 2]", "undecodable"),
    (6, _text({k: v for k, v in _full().items() if k != "country"}), "missing_key"),
    (7, _text(_full(card_id=None)), "null_required"),
    (8, _text(_full(amount=None)), "null_required"),
    (9, _text(_full(amount="274.12")), "bad_amount"),
    (10, _text(_full()).replace(b"12.5", b"NaN"), "bad_amount"),
    (11, _text(_full(country=None, device_id=None)), None),
    (12, _text(_full(timestamp="03/09/2026 10:11:12")), None),
    (13, _text({k: v for k, v in _full().items() if k != "transaction_type"}), "missing_key"),
    (14, _text(_full(note="ünïcödé " * 500, channel="ivr")), None),
]


def test_reject_reasons(spark):
    decoded = decode_transactions(envelopes(spark, [(0, o, b) for o, b, _ in CASES]))
    got = {r["offset"]: r["reject_reason"] for r in decoded.collect()}
    assert got == {o: reason for o, _, reason in CASES}


def test_fields_keep_text_and_parse_times(spark):
    rows = [
        (0, 0, _text(_full(country=" US", card_id=" card1"))),
        (0, 1, _text(_full(timestamp="2026-03-08T22:17:27.867028Z"))),
        (0, 2, _text(_full(timestamp="2026-03-05 05:21:17"))),
        (0, 3, _text(_full(timestamp="2026-03-09T21:10:36-05:00"))),
        (0, 4, _text(_full(timestamp="2026-03-09"))),
        (0, 5, _text(_full(amount=1e10))),
    ]
    got = {r["offset"]: r for r in decode_transactions(envelopes(spark, rows)).collect()}
    assert got[0]["country"] == " US" and got[0]["card_id"] == " card1"
    as_utc = {k: (v["timestamp"].replace(tzinfo=timezone.utc) if v["timestamp"] else None) for k, v in got.items()}
    assert as_utc[1] == datetime(2026, 3, 8, 22, 17, 27, 867028, tzinfo=timezone.utc)
    assert as_utc[2] == datetime(2026, 3, 5, 5, 21, 17, tzinfo=timezone.utc)
    assert as_utc[3] == datetime(2026, 3, 10, 2, 10, 36, tzinfo=timezone.utc)
    assert as_utc[4] is None
    assert got[5]["amount"] == 1e10 and got[5]["reject_reason"] is None
