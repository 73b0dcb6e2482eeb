"""Intermediate tables on the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.session import materialize, scratch_path

__all__ = ["materialize", "read", "written"]


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` below the checkpoint folder and read it back.

    Cuts the lineage like a checkpoint. The planner then knows the table's
    size in bytes, so it broadcasts the table in a join only if it is small.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The table `<folder>/<table>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
