"""Durable card device memory for streams.

The home device of a card is the device of its first valid message. A stream
keeps it in a table (card_id, home_device_id) beside its checkpoint, so the work
of each micro-batch is ordinary joins: no card's rows have to meet in one task,
and a restart resumes with the memory it had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cardwatch.operators.scoring import home_devices
from cardwatch.operators.skew import skew_safe_join
from cardwatch.session import written
from cardwatch.sources.tables import read_if_written, record_once

HOME_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("card_id", T.StringType()),
        T.StructField("home_device_id", T.StringType()),
    ]
)


def save_home_devices(homes: DataFrame, homes_path: str) -> None:
    """Add the home devices of cards that the table does not know yet."""
    record_once(homes.select("card_id", "home_device_id"), homes_path, ["card_id"])


def attach_from_home_table(valid_batch: DataFrame, homes_path: str) -> DataFrame:
    """Add `home_device_id` to one micro-batch from a device-memory table, growing it.

    Cards the table lacks take the device of their first row in the batch
    (arrival order) and are appended, so replaying a batch finds the same
    devices. The table is scanned once for the batch's cards, and only those
    are joined to the rows.
    """
    spark = valid_batch.sparkSession
    cards = written(home_devices(valid_batch).select("card_id", "home_device_id"), "batch-cards")
    stored = read_if_written(spark, homes_path, HOME_TABLE_SCHEMA)
    known = written(stored.join(cards.select("card_id"), "card_id", "left_semi"), "known-cards")
    new = cards.join(known, "card_id", "left_anti")
    new.write.mode("append").parquet(homes_path)
    return skew_safe_join(valid_batch, known.unionByName(new), "card_id", row_id=("partition", "offset"))
