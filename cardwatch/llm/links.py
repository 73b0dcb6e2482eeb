"""Cells of rows to compare, and joining pairwise links into groups inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.storage import written


def whole_cells(frames: Iterator[pd.DataFrame], key: str, rows: int = 100_000) -> Iterator[pd.DataFrame]:
    """Regroup frames sorted by `key` so that no cell is cut in two.

    Many small cells come together in one frame of about `rows` rows; a larger
    cell comes whole, so callers bound the size of their cells.
    """
    held: list[pd.DataFrame] = []
    size = 0
    for frame in frames:
        held.append(frame)
        size += len(frame)
        if size >= rows and frame[key].iloc[-1] != held[0][key].iloc[0]:
            together = pd.concat(held, ignore_index=True)
            cut = int(together[key].searchsorted(together[key].iloc[-1]))
            yield together.iloc[:cut].reset_index(drop=True)
            held = [together.iloc[cut:]]
            size = len(together) - cut
    if size:
        yield pd.concat(held, ignore_index=True)


def join_groups(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the groups of `a[i]` and `b[i]` in place.

    `labels[x]` is the smallest index in the group of x.
    """
    while True:
        first, second = labels[a], labels[b]
        apart = first != second
        if not apart.any():
            return
        a, b, first, second = a[apart], b[apart], first[apart], second[apart]
        np.minimum.at(labels, np.maximum(first, second), np.minimum(first, second))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def split_large_cells(rows: DataFrame, keys: list[str], item: str, block_rows: int) -> DataFrame:
    """Add a `cell` number so that all pairs of rows with equal `keys` share a cell.

    A key with more than `block_rows` rows is cut into blocks by a hash of
    `item`, and each pair of blocks becomes a cell. No cell then holds more
    than about two blocks, however many rows a key has.
    """
    large = written(
        rows.groupBy(*keys).count().where(F.col("count") > block_rows)
        .select(*keys, F.ceil(F.col("count") / block_rows).cast("int").alias("_blocks")),
        "large-cells",
    )
    blocks = F.coalesce("_blocks", F.lit(1))
    return (
        rows.join(large, keys, "left")
        .withColumn("_own", F.pmod(F.xxhash64(F.lit(7), item), blocks).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("cell", F.xxhash64(*keys, F.least("_own", "_other"), F.greatest("_own", "_other")))
        .drop("_blocks", "_own", "_other")
    )
