"""Rings of cards that share devices. Cards and devices are made up for the test."""

from __future__ import annotations

import json

from cardwatch.plans.topic_reports import device_rings
from tests.conftest import envelopes


def test_rings_follow_chains_of_any_length(spark, workdir):
    chain = [(f"k{i:02d}", f"d{i + j}") for i in range(20) for j in (0, 1)]
    uses = chain + [("x", ""), ("y", ""), ("x", "only x"), ("alone", "own"), ("k00", None), ("x", None)]
    once = [("alone", "d3"), ("y", "d3")]
    rows = []
    for number, (card, device) in enumerate(uses * 2 + once + once):
        event = number if number < 2 * len(uses) else (card, device)  # delivered twice, so still one event
        rows.append((0, number, json.dumps({"event_id": str(event), "card_id": card, "amount": 1.0, "country": "US",
                                            "device_id": device, "transaction_type": "pos_purchase"}).encode()))
    envelopes(spark, rows).write.parquet(f"{workdir}/txn_topic.parquet")
    got = {r.card_id: tuple(r)[1:] for r in device_rings(spark, workdir).collect()}
    assert got == {f"k{i:02d}": ("k00", 20, 21, 2) for i in range(20)} | {"x": ("x", 2, 2, 2), "y": ("x", 2, 2, 1)}
