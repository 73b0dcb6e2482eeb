"""Property test: Spark scoring equals a plain-Python walk of the rules.

Messages are generated; cards, devices and amounts are made up.
"""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardwatch.operators.decode import decode_transactions, valid_transactions
from cardwatch.operators.scoring import score_transactions
from tests.conftest import envelopes

message = st.fixed_dictionaries(
    {
        "card_id": st.sampled_from(["c1", "c2", "c3"]),
        "device_id": st.sampled_from(["d1", "d2", "d3", None]),
        "amount": st.sampled_from([0.0, 12.5, 499.99, 500.0, 799.999, 800.0, 2000.0]),
        "country": st.sampled_from(["US", "us", " US", "GB", None]),
        "transaction_type": st.sampled_from(["atm_withdrawal", "pos_purchase", "international_purchase"]),
        "partition": st.integers(0, 2),
    }
)


def _expected(msgs):
    homes, out = {}, {}
    for off, m in sorted(enumerate(msgs), key=lambda x: (x[1]["partition"], x[0])):
        card = m["card_id"]
        if card not in homes:
            homes[card] = m["device_id"]
        high = m["amount"] >= 800
        foreign = m["country"] != "US"
        new = m["device_id"] != homes[card]
        atm = m["transaction_type"] == "atm_withdrawal" and m["amount"] >= 500
        pts = min(40 * high + 30 * foreign + 20 * new + 30 * atm, 100)
        label = "HIGH" if pts >= 70 else "MEDIUM" if pts >= 30 else "LOW"
        names = [n for n, f in zip(["HIGH_AMOUNT", "FOREIGN_COUNTRY", "NEW_DEVICE", "ATM_ANOMALY"],
                                   [high, foreign, new, atm]) if f]
        out[(m["partition"], off)] = (pts / 100, label, names)
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(message, min_size=1, max_size=25))
def test_scoring_matches_python(spark, msgs):
    rows = []
    for off, m in enumerate(msgs):
        body = {k: v for k, v in m.items() if k != "partition"}
        body["event_id"] = f"00000000-0000-4000-8000-{off:012d}"
        rows.append((m["partition"], off, json.dumps(body).encode()))
    scored = score_transactions(valid_transactions(decode_transactions(envelopes(spark, rows))))
    got = {(r["partition"], r["offset"]): (r["risk_score"], r["risk_label"], r["reasons"]) for r in scored.collect()}
    assert got == _expected(msgs)
    for score, label, _ in got.values():
        assert 0.0 <= score <= 1.0


REQUIRED = ["event_id", "card_id", "amount", "country", "device_id", "transaction_type"]
value = st.one_of(st.none(), st.sampled_from(["x", "US", " US", "ünï"]), st.integers(-5, 5))
amount = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=32), st.sampled_from(["12.5", "abc"]))


def _expected_reason(body: dict):
    import math

    if any(k not in body for k in REQUIRED):
        return "missing_key"
    if body["event_id"] is None or body["card_id"] is None or body["amount"] is None:
        return "null_required"
    a = body["amount"]
    if isinstance(a, str) or not math.isfinite(a):
        return "bad_amount"
    return None


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sets(st.sampled_from(REQUIRED)), value, amount), min_size=1, max_size=20))
def test_decode_reasons_match_python(spark, specs):
    """Generated bodies; the writer's lenient JSON (bare NaN) included."""
    rows, want = [], {}
    for off, (keys, v, a) in enumerate(specs):
        body = {k: (a if k == "amount" else v) for k in keys}
        rows.append((0, off, json.dumps(body).encode()))
        want[off] = _expected_reason(body)
    from cardwatch.operators.decode import decode_transactions as decode

    got = {r["offset"]: r["reject_reason"] for r in decode(envelopes(spark, rows)).collect()}
    assert got == want
