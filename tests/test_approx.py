"""Sketch-based reports stay within their stated error of the exact answer."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cardwatch.plans import topic_reports
from cardwatch.plans.topic_reports import BROKER_TIME, valid_messages
from cardwatch.functions.timeutil import utc_date
from tests.conftest import body, envelopes


def test_devices_per_card(spark, sf_mid):
    exact = {r["card_id"]: r["n"] for r in valid_messages(spark, sf_mid).groupBy("card_id").agg(
        F.count_distinct("device_id").alias("n")).collect()}
    approx = {r["card_id"]: r["approx_devices"] for r in topic_reports.approx_devices_per_card(spark, sf_mid).collect()}
    assert set(approx) == set(exact)
    close = [abs(approx[c] - n) <= max(1, 0.05 * n) for c, n in exact.items()]
    assert sum(close) >= 0.99 * len(close)
    assert all((approx[c] == 0) == (n == 0) for c, n in exact.items())


def test_empty_device_id_counts(spark, workdir):
    fields = {"timestamp": "2026-03-02T10:00:00Z", "transaction_type": "online_purchase", "merchant_category": "x", "amount": 1.0, "country": "US"}
    rows = [(0, i, body(event_id=f"0b9f4c1e-1111-4222-8333-44445555666{i}", card_id=card, device_id=device, **fields))  # made-up messages
            for i, (card, device) in enumerate([("a", ""), ("b", None), ("c", ""), ("c", "d")])]
    envelopes(spark, rows).write.parquet(f"{workdir}/txn_topic.parquet")
    found = {r.card_id: r.approx_devices for r in topic_reports.approx_devices_per_card(spark, workdir).collect()}
    assert found == {"a": 1, "b": 0, "c": 2}


def test_daily_active_cards(spark, sf_mid):
    rows = valid_messages(spark, sf_mid).withColumn("day", utc_date(F.col(BROKER_TIME)))
    exact = {r["day"]: r["n"] for r in rows.groupBy("day").agg(F.count_distinct("card_id").alias("n")).collect()}
    approx = {r["day"]: r["approx_cards"] for r in topic_reports.approx_daily_active_cards(spark, sf_mid).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - n) <= 0.05 * n for d, n in exact.items())


def test_amount_quantiles(spark, sf_mid):
    values = {}
    for r in valid_messages(spark, sf_mid).select("transaction_type", "amount").collect():
        values.setdefault(r["transaction_type"], []).append(r["amount"])
    for r in topic_reports.approx_amount_quantiles(spark, sf_mid).collect():
        xs = np.sort(np.array(values[r["transaction_type"]]))
        assert r["rows"] == len(xs)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = np.quantile(xs, max(0.0, q - 0.01), method="inverted_cdf")
            hi = np.quantile(xs, min(1.0, q + 0.01), method="inverted_cdf")
            assert lo <= got <= hi and got in set(xs)
