"""Shared fixtures: one local Spark session and the test data folder."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from cardwatch.schemas import ENVELOPE


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cardwatch-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cardwatch-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sf_mid(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="cardwatch-work-")


def body(**fields) -> bytes:
    """A transaction message body as the bus carries it."""
    return json.dumps(fields).encode("utf-8")


def envelopes(spark, rows):
    """Envelope rows from (partition, offset, value-bytes-or-None[, timestamp]) tuples."""
    from datetime import datetime, timezone

    base = datetime(2026, 3, 2, tzinfo=timezone.utc)
    data = []
    for r in rows:
        p, o, v = r[0], r[1], r[2]
        ts = r[3] if len(r) > 3 else base
        data.append((None, bytearray(v) if v is not None else None, "transactions", p, o, ts))
    return spark.createDataFrame(data, ENVELOPE)
