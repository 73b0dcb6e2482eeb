"""Replay-safe loading by stream and into a JDBC database."""

from __future__ import annotations
from cardwatch.plans import audit


def _drain(q):
    for x in q if isinstance(q, list) else [q]:
        x.awaitTermination()
        assert x.exception() is None


def test_rescore_backfill_once_per_version(spark, sf_small, workdir):
    n = audit.rescore_backfill(spark, sf_small, "v9", additions=workdir).count()
    assert n > 0
    assert audit.rescore_backfill(spark, sf_small, "v9", additions=workdir).count() == 0
    assert audit.rescore_backfill(spark, sf_small, "v10", additions=workdir).count() == n
