"""Reading the stored tables and lookup tables of a data folder, and adding to them.

Each table is one Parquet dataset `<folder>/<name>.parquet`, read with its
declared schema so column pruning and filter pushdown reach the scan. A load
writes a folder of its own inside the dataset, with a folder for each day of its
rows; readers look through all of them, or only through the days they ask for.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwatch.functions.timeutil import utc_date
from cardwatch.schemas import TABLE_SCHEMAS
from cardwatch.session import scratch_path, written

#: The time of a stored row that names its day.
DAY_OF = {"txn_store": "transaction_timestamp", "risk_store": "evaluated_at", "alert_store": "created_at"}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` from `folder` with its declared schema."""
    reader = spark.read.option("recursiveFileLookup", "true")
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def in_range(time: str, start: Column | None = None, end: Column | None = None) -> Column:
    """Whether a stored row has start <= `time` < end, where a missing bound is open.

    The day in a file's path is compared too, before the file is opened, so
    files of other days are not read. Files without a day in their path are.
    """
    day = F.regexp_extract("_metadata.file_path", r"/event_day=(\d{4}-\d{2}-\d{2})/", 1)
    asked, near = F.lit(True), F.lit(True)
    if start is not None:
        asked, near = asked & (F.col(time) >= start), near & (day >= utc_date(start).cast("string"))
    if end is not None:
        asked, near = asked & (F.col(time) < end), near & (day <= utc_date(end).cast("string"))
    return asked & ((day == "") | near)


def read_topic(spark: SparkSession, folder: str, name: str = "txn_topic") -> DataFrame:
    """The message table of a data folder."""
    return read_table(spark, folder, name)


def read_if_written(spark: SparkSession, path: str, schema: StructType, condition: Column | None = None) -> DataFrame:
    """The dataset at `path`, or its rows that meet a condition; no rows while nothing has been written there."""
    try:
        rows = spark.read.option("recursiveFileLookup", "true").schema(schema).parquet(path)
        return rows if condition is None else rows.where(condition)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stored_among(rows: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The stored keys that also occur in `rows`, a written table.

    The planner knows how large a written table is. If its keys are few they
    are sent to the stored rows, which are then scanned but not shuffled.
    """
    return stored.select(*keys).join(rows.select(*keys), list(keys), "left_semi")


def rows_not_stored(rows: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose keys the stored rows lack, whatever the size of the store.

    Rows with a null key are never stored. The rows are written once, so they
    are not computed again for the second comparison.
    """
    rows = written(rows, "candidates")
    known = written(stored_among(rows, stored, keys), "known-keys")
    return rows.join(known, list(keys), "left_anti")


def record_once(rows: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append the rows whose `keys` the dataset at `path` lacks, each key once.

    The keys must not be null. Recording the same rows again adds nothing.
    """
    known = read_if_written(rows.sparkSession, path, rows.schema)
    rows_not_stored(rows.dropDuplicates(list(keys)), known, keys).write.mode("append").parquet(path)


@dataclass(frozen=True)
class Stores:
    """The three stored tables: those of `folder`, and rows added to them since.

    Added rows go to the tables below `additions`, so `folder` is only read.
    Without `additions` they go into the tables of `folder` themselves, which
    must then be Parquet folders.
    """

    folder: str
    additions: str | None = None

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """All rows of a table, given and added."""
        return self.read_range(spark, name)

    def read_range(self, spark: SparkSession, name: str, start: Column | None = None, end: Column | None = None) -> DataFrame:
        """The rows of a table, given and added, from the time `start` up to `end`, by the time that names their day."""
        asked = None if start is None and end is None else in_range(DAY_OF[name], start, end)
        given = read_table(spark, self.folder, name)
        given = given if asked is None else given.where(asked)
        if self.additions is None:
            return given
        return given.unionByName(read_if_written(spark, table_path(self.additions, name), TABLE_SCHEMAS[name], asked))

    def append(self, rows: DataFrame, name: str) -> DataFrame:
        """Add rows to a table, in a folder for each of their days, and return them as written.

        Rebalancing gives a day with few rows one file and a day with many rows several.
        """
        path = f"{table_path(self.additions or self.folder, name)}/{uuid.uuid4().hex}"
        by_day = rows.withColumn("event_day", utc_date(F.col(DAY_OF[name]))).hint("rebalance", "event_day")
        by_day.write.partitionBy("event_day").parquet(path)
        return rows.sparkSession.read.option("recursiveFileLookup", "true").schema(TABLE_SCHEMAS[name]).parquet(path)


def scratch_stores(spark: SparkSession, folder: str, additions: str | None, job: str) -> Stores:
    """The stores of `folder`, with `additions` or else a fresh folder for the rows a job adds."""
    return Stores(folder, additions or scratch_path(spark, job))
