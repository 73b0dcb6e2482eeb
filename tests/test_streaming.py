"""Streams equal batch, whatever the micro-batch split, across a restart."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F


def _split_topic(spark, folder, target, parts):
    """Write the topic as `parts` files in arrival order (offset ranges per file)."""
    topic = spark.read.parquet(f"{folder}/txn_topic.parquet")
    bounds = topic.agg(F.max("offset")).first()[0] + 1
    step = bounds // parts + 1
    for i in range(parts):
        chunk = topic.where((F.col("offset") >= i * step) & (F.col("offset") < (i + 1) * step))
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{target}/part={i:03d}")
    return target


def _drain(queries):
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        assert q.exception() is None


def test_home_table_keeps_first_device_across_batches_and_replays(spark, workdir):
    from cardwatch.streaming.state import attach_from_home_table

    schema = "partition int, offset bigint, card_id string, device_id string"
    homes = f"{workdir}/homes"
    # Cards and devices are made up for the test.
    first = spark.createDataFrame([(0, 2, "c1", "dB"), (0, 1, "c1", "dA"), (0, 3, "c2", None)], schema)
    second = spark.createDataFrame([(0, 4, "c1", "dC"), (0, 5, "c3", "dZ"), (0, 6, "c2", "dY")], schema)

    def run(batch):
        rows = attach_from_home_table(batch, homes).collect()
        return {r["offset"]: r["home_device_id"] for r in rows}

    assert run(first) == {1: "dA", 2: "dA", 3: None}
    assert run(second) == {4: "dA", 5: "dZ", 6: None}
    assert run(first) == {1: "dA", 2: "dA", 3: None}
    table = spark.read.parquet(homes)
    assert table.count() == table.select("card_id").distinct().count() == 3


def test_saved_devices_never_replace_those_of_the_checkpoint(spark, workdir):
    from cardwatch.streaming.state import save_home_devices

    for device in ("first", "second"):
        save_home_devices(spark.createDataFrame([("c1", device)], "card_id string, home_device_id string"), f"{workdir}/homes")
    assert [tuple(r) for r in spark.read.parquet(f"{workdir}/homes").collect()] == [("c1", "first")]
