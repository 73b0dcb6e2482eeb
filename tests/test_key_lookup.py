"""Few new keys are looked up in a store without shuffling it."""

from __future__ import annotations

from cardwatch.session import written
from cardwatch.sources.tables import record_once, rows_not_stored, stored_among


def test_store_is_scanned_but_not_shuffled(spark, workdir):
    spark.range(200_000).selectExpr("CAST(id AS string) AS id", "id AS x").write.parquet(f"{workdir}/store")
    store = spark.read.parquet(f"{workdir}/store")
    rows = spark.createDataFrame([("5", "a"), ("x", "b"), (None, "c")], "id string, name string")
    assert sorted(r.name for r in rows_not_stored(rows, store, ["id"]).collect()) == ["b", "c"]
    plan = stored_among(written(rows, "rows"), store, ["id"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_recording_again_adds_nothing(spark, workdir):
    rows = spark.createDataFrame([(1, 2, "a"), (1, 2, "a"), (1, 3, "b")], "partition int, offset long, text string")
    for _ in range(2):
        record_once(rows, f"{workdir}/log", ("partition", "offset"))
    record_once(rows.where("offset < 0"), f"{workdir}/log", ("partition", "offset"))
    assert spark.read.parquet(f"{workdir}/log").count() == 2
