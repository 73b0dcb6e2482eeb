"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from cardwatch.plans import reports


def test_time_range_bounds_are_instants(spark, sf_small):
    a = reports.transactions_between(spark, sf_small, "2026-02-10T00:00:00Z", "2026-02-11T00:00:00+00:00").count()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        b = reports.transactions_between(spark, sf_small, "2026-02-10T00:00:00Z", "2026-02-11T00:00:00+00:00").count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert a == b
