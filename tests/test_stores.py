"""Stored tables by day, batches published whole, and keys read from a database in ranges.

Rows and ids are made up for the tests.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from cardwatch.plans.reports import AUDIT_COLUMNS, audit_trail, recent_audit_trail, transactions_between
from cardwatch.schemas import ALERT_STORE, RISK_STORE, TXN_STORE
from cardwatch.sources.tables import Stores

MIDNIGHT = datetime(2026, 3, 2, tzinfo=timezone.utc)
TINY = timedelta(microseconds=1)
DAY = timedelta(days=1)


def _transactions(spark, times):
    return spark.createDataFrame([(i, "card", at, Decimal(1), "US", "d", at, "{}") for i, at in times.items()], TXN_STORE)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_range_opens_only_the_files_of_its_days(spark, workdir, zone):
    _transactions(spark, {"given": MIDNIGHT, "given later": MIDNIGHT + DAY}).write.parquet(f"{workdir}/txn_store.parquet")
    stores = Stores(workdir, f"{workdir}/added")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        added = stores.append(_transactions(spark, {
            "before": MIDNIGHT - TINY, "first": MIDNIGHT, "last": MIDNIGHT + DAY - TINY, "after": MIDNIGHT + DAY,
        }), "txn_store")
        assert added.columns == TXN_STORE.fieldNames() and added.count() == 4
        assert stores.read(spark, "txn_store").count() == 6
        # Not a Parquet file: reading it would fail.
        broken = next(os.path.join(at, "part-broken.parquet") for at, _, _ in os.walk(f"{workdir}/added") if at.endswith("event_day=2026-03-01"))
        with open(broken, "w") as file:
            file.write("broken on purpose")
        day = transactions_between(spark, workdir, MIDNIGHT, MIDNIGHT + DAY, f"{workdir}/added")
        assert {row.event_id for row in day.collect()} == {"given", "first", "last"}
        later = transactions_between(spark, workdir, start="2026-03-02T23:59:59Z", additions=f"{workdir}/added")
        assert {row.event_id for row in later.collect()} == {"given later", "last", "after"}
        with pytest.raises(Exception, match="part-broken"):
            stores.read(spark, "txn_store").select("event_id").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_range_without_additions_yet(spark, workdir):
    _transactions(spark, {"given": MIDNIGHT}).write.parquet(f"{workdir}/txn_store.parquet")
    assert transactions_between(spark, workdir, MIDNIGHT, None, f"{workdir}/none").count() == 1


def _audit_tables(spark, folder, silent):
    """Two old audited transactions of one time, one older, and `silent` newer ones without any alert."""
    times = {f"silent {i}": MIDNIGHT + timedelta(seconds=i) for i in range(silent)}
    times |= {"b": MIDNIGHT - DAY, "a": MIDNIGHT - DAY, "older": MIDNIGHT - 2 * DAY, "timeless": None}
    _transactions(spark, times).write.parquet(f"{folder}/txn_store.parquet")
    risks = [(f"r{i}", t, "card", Decimal(score), "HIGH", MIDNIGHT, MIDNIGHT, "{}") for i, (t, score) in enumerate(
        [(t, "0.50") for t in times] + [("a", "0.25")])]
    spark.createDataFrame(risks, RISK_STORE).write.parquet(f"{folder}/risk_store.parquet")
    alerts = [(f"x{t}{s}", "r", t, "card", s, "BLOCK", MIDNIGHT, MIDNIGHT, "{}") for t in ("a", "b", "older", "timeless") for s in ("HIGH", "LOW")]
    spark.createDataFrame(alerts, ALERT_STORE).write.parquet(f"{folder}/alert_store.parquet")


@pytest.mark.parametrize("silent", [0, 12, 40, 5000])
def test_recent_audit_rows_equal_the_full_join(spark, workdir, silent):
    _audit_tables(spark, workdir, silent)
    expected = [("a", "0.25", "HIGH"), ("a", "0.25", "LOW"), ("a", "0.50", "HIGH"), ("a", "0.50", "LOW"),
                ("b", "0.50", "HIGH"), ("b", "0.50", "LOW"), ("older", "0.50", "HIGH"), ("older", "0.50", "LOW"),
                ("timeless", "0.50", "HIGH"), ("timeless", "0.50", "LOW")]
    assert audit_trail(spark, workdir).count() == len(expected)
    for n in (1, 5, 20):
        found = recent_audit_trail(spark, workdir, n)
        assert found.columns == list(AUDIT_COLUMNS)
        assert [(r.event_id, str(r.risk_score), r.severity) for r in found.collect()] == expected[:n]
