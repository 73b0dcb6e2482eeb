"""Planted fraud: rates, determinism, and independence from partitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cardwatch.operators.scoring import home_devices
from cardwatch.plans import backtest


def _within(share, p, n, k=4.0):
    return abs(share - p) <= k * math.sqrt(p * (1 - p) / n)


def test_pattern_rates_and_flags(spark, sf_mid):
    planted = backtest.inject_fraud_patterns(spark, sf_mid, seed=11).cache()
    n = planted.count()
    rates = planted.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in
                          ("high_value", "foreign", "new_device", "atm_anomaly")]).first()
    for col, p in (("high_value", 0.10), ("foreign", 0.08), ("new_device", 0.06), ("atm_anomaly", 0.04)):
        assert _within(rates[col], p, n), col
    atm = planted.where("atm_anomaly")
    assert atm.where("transaction_type != 'atm_withdrawal' or amount < 500 or amount > 2000").count() == 0
    assert planted.where("high_value and not atm_anomaly and (amount < 800 or amount > 2500)").count() == 0


def test_new_device_never_keeps_home(spark, sf_mid):
    planted = backtest.inject_new_device(spark, sf_mid, seed=5)
    original = backtest._transactions(spark, sf_mid)
    homes = home_devices(original).select("card_id", "home_device_id")
    fired = planted.where("fired").join(homes, "card_id")
    assert fired.count() > 0
    assert fired.where(F.col("device_id").eqNullSafe(F.col("home_device_id"))).count() == 0


def test_draws_do_not_depend_on_partitioning(spark, sf_mid):
    from cardwatch.operators import injection

    rows = backtest._transactions(spark, sf_mid)
    a = injection.inject_foreign(rows, 3)
    b = injection.inject_foreign(rows.repartition(5), 3)
    assert a.exceptAll(b).count() == 0


def test_backtest_counts_are_consistent(spark, sf_mid):
    report = {r["pattern"]: r for r in backtest.backtest_rules(spark, sf_mid, seed=2).collect()}
    assert set(report) == {"high_value", "foreign", "new_device", "atm_anomaly", "none"}
    for r in report.values():
        assert r["high_rows"] + r["medium_rows"] + r["low_rows"] == r["planted_rows"]
    assert report["high_value"]["low_rows"] == 0
