"""Near-duplicate vectors by spherical k-means cells and blocked cosine products."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.links import join_groups, whole_cells
from cardwatch.llm.storage import materialize, read, written
from cardwatch.llm.vectors import hashed_sample, matrix, usable
from cardwatch.operators.components import connected_components

#: Vectors that the cell centres are fitted on, at most.
SAMPLE = 32_768
#: Aimed at vectors per cell, and sampled vectors per cell at least.
CELL_ROWS, CELL_SAMPLE = 2048, 32
#: Vectors that meet as many others in one piece, at most, and the components they may have together.
BLOCK_ROWS, BLOCK_PARTS = 32_768, 1 << 21
#: Vectors that are multiplied with each other, or placed, at once.
STEP = 1024
#: Allowance for rounding in distances between centres and rows.
ROUNDING = 1e-7


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, first by their largest part so that no square overflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(rows: np.ndarray, cells: int, rounds: int = 12) -> np.ndarray:
    """Centres of length 1 that maximise the cosine of unit rows to their centre."""
    centres = rows[:cells].copy()
    for _ in range(rounds):
        home = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, rows)
        filled = np.linalg.norm(sums, axis=1) > 1e-9
        centres[filled] = unit(sums[filled])
    return centres


def visited_cells(rows: np.ndarray, centres: np.ndarray, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """The home cell of each unit row, and a matrix of the cells it has to be compared in.

    If a vector at an angle t of x lives in cell c, then the cosine of x to its
    own centre is at most sin(t) * |c - home| above that to c. With `slack` =
    sin(t) no pair within that angle is missed. Of two cells, only rows of the
    first visit the second, so each pair of rows meets once.
    """
    near = rows @ centres.T
    home = near.argmax(axis=1)
    between = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    visits = near.max(axis=1, keepdims=True) - near <= slack * between[home] + ROUNDING
    visits &= np.arange(len(centres)) >= home[:, None]
    visits[np.arange(len(rows)), home] = True
    return home, visits


def neighbouring_cells(centres: np.ndarray, sizes: np.ndarray, rows: float) -> list[np.ndarray]:
    """Cells in groups of at most `rows` rows, or single ones: halved along their widest direction."""
    waiting, groups = [np.arange(len(centres))], []
    while waiting:
        cells = waiting.pop()
        if len(cells) == 1 or sizes[cells].sum() <= rows:
            groups.append(cells)
            continue
        spread = centres[cells] - centres[cells].mean(axis=0)
        cells = cells[np.argsort(spread @ np.linalg.svd(spread, full_matrices=False)[2][0], kind="stable")]
        filled = np.cumsum(sizes[cells])
        half = min(max(int(np.searchsorted(filled, filled[-1] / 2)), 1), len(cells) - 1)
        waiting += [cells[half:], cells[:half]]
    return groups


def near_duplicates(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", cosine: float = 0.9, slack: float | None = None
) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for every row of `vectors`.

    Two vectors are linked if their cosine, in double precision, is at least
    `cosine`. `n_links` counts the other vectors linked directly,
    `component_id` is the smallest vec_id reachable over links, and `kept`
    marks the row that represents its group. Equal vectors are compared once
    and counted as often as they occur. Vectors that are null, all zero or hold
    a null or non-finite part have no links. Vectors of different lengths are
    compared as if the shorter one ended in zeros. Other columns are ignored.
    By default `slack`, the margin of `visited_cells`, is the smallest that misses no link.
    """
    if slack is None:
        slack = math.sqrt(1 - min(max(cosine, 0.0), 1.0) ** 2)
    good = usable("v") & F.exists("v", lambda x: x != 0)
    given = vectors.select(vectors[vec_id].cast("long").alias("vec_id"), vectors[vector].alias("v"))
    kind = "array<float>" if given.schema["v"].dataType.simpleString() == "array<float>" else "array<double>"
    rows = given.select("vec_id", F.when(good, F.col("v").cast(kind)).alias("v"))
    # Two independent 64-bit hashes name a vector.
    marks = [F.when(F.col("v").isNotNull(), F.xxhash64(F.lit(i), "v")).alias(f"mark{i}") for i in (0, 1)]
    rows = rows.select("vec_id", "v", *marks)
    classes = materialize(
        rows.where("v IS NOT NULL").groupBy("mark0", "mark1")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("v").alias("v"))
    )
    total, width = classes.agg(F.count("*"), F.max(F.size("v"))).first()
    width = width or 1
    cells = max(1, min(total // CELL_ROWS, SAMPLE // CELL_SAMPLE))
    # Larger blocks copy each vector to fewer of them; smaller ones keep more tasks busy.
    block_rows = max(1, min(BLOCK_ROWS, BLOCK_PARTS // width, max(CELL_ROWS, total // 16)))
    sample = hashed_sample(classes.select("id", "v"), "id", min(SAMPLE, 64 * cells + 64))
    centres, starts = np.zeros((1, width)), np.zeros(1, np.int64)
    if total:
        units = unit(matrix(sample["v"], width))
        centres = spherical_kmeans(units, cells)
        sizes = np.bincount((units @ centres.T).argmax(axis=1), minlength=len(centres))
        groups = neighbouring_cells(centres, sizes, block_rows * len(units) / total)
        centres = centres[np.concatenate(groups)]
        starts = np.cumsum([0] + [len(group) for group in groups[:-1]])

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), STEP):
                part = frame.iloc[start : start + STEP]
                home, visits = visited_cells(unit(matrix(part["v"], width)), centres, slack)
                # Later cells lie in the same group of cells or in a later one.
                visits = np.logical_or.reduceat(visits, starts, axis=1)
                yield part.assign(home=np.searchsorted(starts, home, side="right") - 1, places=[np.flatnonzero(x) for x in visits])

    placed = materialize(classes.select("id", "copies", "v").mapInPandas(
        place, f"id long, copies long, v {kind}, home int, places array<int>"
    ))
    homes = placed.groupBy(F.col("home").alias("place")).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("homes"))
    guests = placed.select(F.explode("places").alias("place")).groupBy("place").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("guests"))
    sizes = written(homes.join(guests, "place"), "cell-sizes")
    pieces = sizes.agg(F.sum(F.col("homes") * F.col("guests"))).first()[0] or 1
    block = lambda blocks: F.pmod(F.xxhash64(F.lit(5), "id"), blocks)
    sizes = F.broadcast(sizes)  # one row per group of cells, at most SAMPLE / CELL_SAMPLE
    visiting = placed.select("id", "copies", "v", "home", F.explode("places").alias("place")).join(sizes, "place")
    visiting = visiting.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("homes") - 1))).withColumn("j", block(F.col("guests")))
    hosting = placed.withColumn("place", F.col("home")).join(sizes, "place")
    hosting = hosting.withColumn("i", block(F.col("homes"))).withColumn("j", F.explode(F.sequence(F.lit(0), F.col("guests") - 1)))
    columns = [
        F.xxhash64("place", F.col("i").cast("long"), F.col("j").cast("long")).alias("cell"),
        "id", "copies", (F.col("home") == F.col("place")).alias("home"), "v",
    ]
    dealt = visiting.select(*columns, F.lit(False).alias("host")).union(hosting.select(*columns, F.lit(True).alias("host")))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_cells(frames, "cell", rows=8192):
            for _, cell in frame.groupby("cell", sort=False):
                yield compare_cell(cell, width, cosine)

    found = materialize(
        dealt.repartition(pieces, "cell").sortWithinPartitions("cell").mapInPandas(compare, "id long, links long, low long")
    )
    linked = found.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "of")
    groups = connected_components(found.where("low != id"), "id", "low")
    classes = (
        classes.select("mark0", "mark1", F.col("id").alias("class"), "copies")
        .join(linked, F.col("class") == F.col("of"), "left")
        .join(groups, F.col("class") == F.col("id"), "left")
        .select("mark0", "mark1", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "class").alias("group"))
    )
    component = F.coalesce("group", "vec_id")
    return rows.drop("v").join(classes, ["mark0", "mark1"], "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def compare_cell(cell: pd.DataFrame, width: int, cosine: float) -> pd.DataFrame:
    """Count the links between guests and hosts, and give each linked id the smallest id of its group here.

    Guests at home in this cell are hosts too and meet each other from both
    sides; links of other guests are counted for both ends at once. A vector's
    links to its own copies are not counted here.
    """
    ids, index = np.unique(cell["id"].to_numpy(), return_inverse=True)
    rows, host, home = unit(matrix(cell["v"], width)), cell["host"].to_numpy(), cell["home"].to_numpy()
    guests, hosts = np.flatnonzero(~host), np.flatnonzero(host)
    copies = cell["copies"].to_numpy()
    links, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for first in range(0, len(hosts), STEP):
        met = hosts[first : first + STEP]
        others = rows[met].T
        for start in range(0, len(guests), STEP):
            part = guests[start : start + STEP]
            a, b = np.nonzero(rows[part] @ others >= cosine)
            a, b = part[a], met[b]
            apart = index[a] != index[b]
            a, b = a[apart], b[apart]
            np.add.at(links, index[a], copies[b])
            away = ~home[a]
            np.add.at(links, index[b[away]], copies[a[away]])
            join_groups(labels, index[a], index[b])
    linked = (links > 0) | (labels != np.arange(len(ids)))  # hosts join groups too where others count their links
    return pd.DataFrame({"id": ids[linked], "links": links[linked], "low": ids[labels[linked]]})


def vector_groups(spark, folder: str) -> DataFrame:
    """Links, group and representative of every embedding at cosine 0.9."""
    return near_duplicates(read(spark, folder, "embeddings"), cosine=0.9)
