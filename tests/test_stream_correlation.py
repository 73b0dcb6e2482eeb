"""The correlation stream equals the batch job for late rows, any split and a restart."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from cardwatch.plans.audit import CORRELATE_COLUMNS, correlated_alerts
from cardwatch.schemas import ALERT_STORE, TXN_STORE
from cardwatch.streaming import correlate
from cardwatch.streaming.correlate import ALERT, close_open_submissions, current_verdicts, start_correlate_alerts

DAY = datetime(2026, 3, 2, 12)
FORM = '{"source": "ui"}'  # made-up message body


def _txn(spark, *rows):
    return spark.createDataFrame([(i, "card1", DAY + timedelta(seconds=s), Decimal("1.00"), "US", "d", DAY, FORM) for i, s in rows], TXN_STORE)


def _alerts(spark, *rows):
    return spark.createDataFrame(
        [(f"a-{i}-{s}", "r", i, "card1", "INFO", "LOG_ONLY", DAY + timedelta(seconds=s), DAY, "{}") for i, s in rows], ALERT_STORE
    )


def test_late_rows_and_restart_equal_batch(spark, workdir):
    days = 86_400
    batches = [
        (_txn(spark, ("A", 0), ("B", 10), ("E", 20)), _alerts(spark, ("A", 5), ("B", 40), ("LATE", 3 - 4 * days))),
        (_txn(spark, ("C", 5 * days), ("A", 0)), _alerts(spark, ("C", 5 * days + 100), ("Z", 1))),
        # LATE comes four days late and finds its alert; E has timed out and is matched after all.
        (_txn(spark, ("LATE", -4 * days), ("OLD", -4 * days)), _alerts(spark, ("E", 49), ("E", 50))),
    ]
    state, seen = f"{workdir}/state", []
    for txn, alerts in batches:
        txn.coalesce(1).write.mode("append").parquet(f"{workdir}/txn")
        alerts.coalesce(1).write.mode("append").parquet(f"{workdir}/alerts")
        start_correlate_alerts(spark, f"{workdir}/txn", f"{workdir}/alerts", state, f"{workdir}/ckpt").awaitTermination()
        seen.append({r.event_id: r.matched for r in current_verdicts(spark, state).collect()})
    assert seen[0] == {"A": True}
    assert seen[1] == {"A": True, "B": False, "E": False}
    assert seen[2] == {"A": True, "B": False, "E": True, "LATE": True, "OLD": False}
    close_open_submissions(spark, state)
    txn = spark.read.parquet(f"{workdir}/txn").dropDuplicates(["event_id"])
    want = correlated_alerts(txn, spark.read.parquet(f"{workdir}/alerts")).select(*CORRELATE_COLUMNS)
    assert sorted(current_verdicts(spark, state).collect()) == sorted(want.collect())


def test_batches_read_only_days_near_their_rows(spark, workdir):
    days = [DAY.date() + timedelta(days=i) for i in range(3)]
    alerts = spark.createDataFrame([(f"t{i}", "a", "INFO", "LOG_ONLY", DAY + timedelta(days=i)) for i in range(3)], ALERT)
    correlate._write(alerts, workdir, "alerts", 0)
    assert correlate._days(alerts.limit(1), "alerts", -1, 1) == {days[0] + timedelta(days=i) for i in (-1, 0, 1)}
    near = correlate._table(spark, workdir, "alerts", 1, days[1:])
    assert {r.tid for r in near.collect()} == {"t1", "t2"} and len(near.inputFiles()) <= 3
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch" in plan and "day#" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
    assert correlate._table(spark, workdir, "alerts", 1, set()).count() == 0
