"""Session-level helpers: scratch locations for checkpoints and written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in `spark.checkpoint.dir`.

    Jobs that cut lineage or keep streaming state write below it; it must be
    on storage every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        # A single-machine session without the setting gets a private folder.
        root = tempfile.mkdtemp(prefix="cardwatch-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path below the checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register `spark.checkpoint.dir` with the context for `DataFrame.checkpoint()`."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def materialize(df):
    """Compute a small intermediate table once and cut its lineage.

    The table is checkpointed to the folder named by `spark.checkpoint.dir`,
    so a lost executor does not force recomputing it. Use it for tables that
    are read more than once and are much smaller than their inputs: one row
    per card, or narrow derived rows such as scores without message bodies.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df, name: str):
    """Write a table below the checkpoint folder and read it back.

    Cuts the lineage like `materialize`. The planner then sees the real size of
    the table instead of an estimate that multiplies with every join, which
    matters in loops.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
