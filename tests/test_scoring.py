"""Scoring rules, reason order, device memory and partition independence.

Cards, devices and amounts below are made up for the tests.
"""

from __future__ import annotations

import itertools
from datetime import datetime, timedelta, timezone
from cardwatch.operators.decode import decode_transactions, valid_transactions
from cardwatch.operators.scoring import score_transactions
from tests.conftest import body, envelopes

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _msg(seq, card, ttype, amount, country, device, **extra):
    fields = {
        "event_id": f"00000000-0000-4000-8000-{seq:012d}",
        # Descending event times: ordering by event time instead of arrival would fail.
        "timestamp": (T0 - timedelta(minutes=seq)).isoformat(),
        "card_id": card,
        "transaction_type": ttype,
        "merchant_category": "x",
        "amount": amount,
        "country": country,
        "device_id": device,
    }
    fields.update(extra)
    return (0, seq, body(**fields))


SEQUENCE = [
    (1, "card9", "online_purchase", 1245.50, "NG", "device_012", 0.7, "HIGH", ["HIGH_AMOUNT", "FOREIGN_COUNTRY"]),
    (2, "card1", "pos_purchase", 799.999, "US", "device_001", 0.0, "LOW", []),
    (3, "card1", "pos_purchase", 800.00, "US", "device_001", 0.4, "MEDIUM", ["HIGH_AMOUNT"]),
    (4, "card1", "atm_withdrawal", 499.99, "US", "device_002", 0.2, "LOW", ["NEW_DEVICE"]),
    (5, "card1", "atm_withdrawal", 500.00, "US", "device_002", 0.5, "MEDIUM", ["NEW_DEVICE", "ATM_ANOMALY"]),
    (6, "card1", "atm_withdrawal", 800.00, "US", "device_001", 0.7, "HIGH", ["HIGH_AMOUNT", "ATM_ANOMALY"]),
    (7, "card1", "atm_withdrawal", 2000.00, "GB", "device_003", 1.0, "HIGH",
     ["HIGH_AMOUNT", "FOREIGN_COUNTRY", "NEW_DEVICE", "ATM_ANOMALY"]),
    (8, "card2", "international_purchase", 50.00, "US", "device_002", 0.0, "LOW", []),
    (9, "card2", "pos_purchase", 50.00, "us", "device_002", 0.3, "MEDIUM", ["FOREIGN_COUNTRY"]),
    (10, "card2", "pos_purchase", 50.00, None, None, 0.5, "MEDIUM", ["FOREIGN_COUNTRY", "NEW_DEVICE"]),
    (11, "card3", "subscription", 9.99, "US", None, 0.0, "LOW", []),
    (12, "card3", "subscription", 9.99, "US", "device_001", 0.2, "LOW", ["NEW_DEVICE"]),
    (13, "card3", "subscription", 9.99, "US", None, 0.0, "LOW", []),
]


def _scored(spark, messages):
    return score_transactions(valid_transactions(decode_transactions(messages)))


def test_scoring_sequence_matches_rules(spark):
    messages = envelopes(spark, [_msg(s, c, t, a, co, d) for s, c, t, a, co, d, *_ in SEQUENCE])
    got = {r["offset"]: r for r in _scored(spark, messages).collect()}
    for seq, *_, score, label, reasons in SEQUENCE:
        assert got[seq]["risk_score"] == score, seq
        assert got[seq]["risk_label"] == label, seq
        assert got[seq]["reasons"] == reasons, seq


def test_all_sixteen_signal_combinations(spark):
    rows, expected = [], {}
    seq = 100
    for high, foreign, new, atm in itertools.product([0, 1], repeat=4):
        card = f"combo{high}{foreign}{new}{atm}"
        rows.append(_msg(seq, card, "pos_purchase", 10.0, "US", "home"))
        seq += 1
        amount = 900.0 if high else (600.0 if atm else 10.0)
        rows.append(_msg(seq, card, "atm_withdrawal" if atm else "pos_purchase", amount,
                         "DE" if foreign else "US", "other" if new else "home"))
        points = min(40 * high + 30 * foreign + 20 * new + 30 * atm, 100)
        label = "HIGH" if points >= 70 else "MEDIUM" if points >= 30 else "LOW"
        names = [n for n, f in zip(["HIGH_AMOUNT", "FOREIGN_COUNTRY", "NEW_DEVICE", "ATM_ANOMALY"],
                                   [high, foreign, new, atm]) if f]
        expected[seq] = (points / 100, label, names)
        seq += 1
    got = {r["offset"]: r for r in _scored(spark, envelopes(spark, rows)).collect()}
    for off, (score, label, names) in expected.items():
        assert (got[off]["risk_score"], got[off]["risk_label"], got[off]["reasons"]) == (score, label, names)


def test_new_device_matches_brute_force(spark, sf_mid):
    """Salted join result equals a per-card walk in arrival order."""
    messages = spark.read.parquet(f"{sf_mid}/txn_topic.parquet")
    valid = valid_transactions(decode_transactions(messages))
    got = {(r["partition"], r["offset"]): "NEW_DEVICE" in r["reasons"] for r in score_transactions(valid).collect()}
    rows = valid.select("partition", "offset", "card_id", "device_id").toPandas().sort_values(["partition", "offset"])
    homes, want = {}, {}
    for r in rows.itertuples():
        if r.card_id not in homes:
            homes[r.card_id] = r.device_id
        home = homes[r.card_id]
        same = (home is None and r.device_id is None) or (home == r.device_id)
        want[(r.partition, r.offset)] = not same
    assert got == want


def test_scores_do_not_depend_on_partitioning(spark, sf_mid):
    messages = spark.read.parquet(f"{sf_mid}/txn_topic.parquet")
    a = _scored(spark, messages).drop("evaluated_at")
    b = _scored(spark, messages.repartition(7, "offset")).drop("evaluated_at")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_invalid_messages_never_set_home_device(spark):
    rows = [
        (0, 1, body(event_id="00000000-0000-4000-8000-000000000001", card_id="cardX", amount="12",
                    country="US", device_id="bad-device", transaction_type="pos_purchase")),
        _msg(2, "cardX", "pos_purchase", 10.0, "US", "good-device"),
        _msg(3, "cardX", "pos_purchase", 10.0, "US", "bad-device"),
    ]
    got = {r["offset"]: r["reasons"] for r in _scored(spark, envelopes(spark, rows)).collect()}
    assert set(got) == {2, 3}
    assert got[2] == [] and got[3] == ["NEW_DEVICE"]
