"""Exact top-k search by inner product, with distances to pivots as bounds.

Every vector stores its distances to a few pivots. For a query q and a
candidate x, the largest |d(q, p) - d(x, p)| over the pivots p is a lower bound
of d(q, x), and so |q|^2 + |x|^2 - bound^2 is an upper bound of twice their
inner product. Candidates are scored from the highest bound down until no bound
reaches the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.links import whole_cells
from cardwatch.llm.storage import materialize, read
from cardwatch.llm.vectors import hashed_sample, matrix, usable

PIVOTS = 24
#: Candidates and queries that one task compares at a time.
CANDIDATES, QUERIES = 16_384, 2048
#: Candidates that are scored before the first look at the bounds; each next step has four times as many.
STEP = 512
LONG_MAX = 2**63 - 1


def spread_pivots(rows: np.ndarray, count: int) -> np.ndarray:
    """Pick pivots far from each other: each next one is farthest from those picked."""
    picked = [0]
    apart = np.full(len(rows), np.inf)
    for _ in range(min(count, len(rows)) - 1):
        apart = np.minimum(apart, np.linalg.norm(rows - rows[picked[-1]], axis=1))
        picked.append(int(apart.argmax()))
    return rows[picked]


def search(
    query: np.ndarray, query_pivots: np.ndarray, own: int, rows: np.ndarray, pivots: np.ndarray,
    squares: np.ndarray, ids: np.ndarray, k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best rows for one query; ties go to the smaller id.

    `pivots` has a line per pivot with its distance to every row.
    """
    bound = np.zeros(len(rows))
    for apart, query_apart in zip(pivots, query_pivots):
        np.maximum(bound, np.abs(apart - query_apart), out=bound)
    size = float(query.astype(np.float64) @ query)
    highest = (size + squares - bound**2) / 2
    highest += 1e-9 * (size + squares) + 1e-6  # for rounding
    order = np.argsort(-highest)
    best_ids, best = np.empty(0, np.int64), np.empty(0, rows.dtype)
    start, step = 0, STEP
    while start < len(order) and (len(best) < k or best[-1] <= highest[order[start]]):
        part = order[start : start + step]
        score = rows[part] @ query
        good = ids[part] != own
        if len(best) == k:
            good &= score >= best[-1]
        best, best_ids = np.append(best, score[good]), np.append(best_ids, ids[part[good]])
        top = np.lexsort((best_ids, -best))[:k]
        best, best_ids = best[top], best_ids[top]
        start, step = start + step, 4 * step
    return best_ids, best


def top_k(vectors: DataFrame, vec_id: str, vector: str, is_query: str, k: int) -> DataFrame:
    """Return query_id, rank, vec_id and score of the `k` best rows for each query.

    `vector` holds whole numbers that a double holds exactly, and the score is their exact inner product.
    `is_query` is a SQL condition on `vectors`; every row is a candidate for
    every query but itself. Ties go to the smaller id, and a query with fewer
    than `k` candidates gets all. Vectors that are null or hold a null take no
    part; shorter vectors count as ending in zeros. Rows that repeat an id are
    candidates each. Components beyond 2^62 count as that, and scores beyond the
    largest long as that. Other columns are ignored.
    """
    rows = vectors.select(
        vectors[vec_id].cast("long").alias("id"), vectors[vector].cast("array<double>").alias("v"),
        F.coalesce(F.expr(is_query), F.lit(False)).alias("query"),
    ).where(usable("v"))
    total, queries, width, largest = rows.agg(
        F.count("*"), F.count_if("query"), F.max(F.size("v")), F.max(F.array_max(F.transform("v", F.abs)))
    ).first()
    width = max(1, width or 0)
    # The smallest type in which the scores are exact; Python's own integers have no end.
    kinds = {2**24: np.float32, 2**53: np.float64, 2**63: np.int64}
    exact = next((kind for end, kind in kinds.items() if width * (largest or 0) ** 2 < end), object)
    sample = matrix(hashed_sample(rows.select("id", "v"), "id", 40 * PIVOTS)["v"], width)
    pivots = spread_pivots(sample, PIVOTS) if total else np.zeros((1, width))

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            v = matrix(frame["v"], width)
            apart = np.stack([np.linalg.norm(v - p, axis=1) for p in pivots], axis=1)
            yield frame.assign(v=list(v), pivots=list(apart))

    table = materialize(rows.mapInPandas(measure, "id long, v array<double>, query boolean, pivots array<double>"))
    row_blocks, query_blocks = -(-total // CANDIDATES) or 1, -(-queries // QUERIES) or 1
    block = lambda count: F.pmod(F.xxhash64(F.lit(9), "id"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    columns = [F.concat_ws("/", "i", "j").alias("cell"), "id", "v", "pivots", "query"]
    asked = table.where("query").withColumn("i", every(row_blocks)).withColumn("j", block(query_blocks))
    offered = table.withColumn("query", F.lit(False)).withColumn("i", block(row_blocks)).withColumn("j", every(query_blocks))

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_cells(frames, "cell", rows=1):
            for _, cell in frame.groupby("cell", sort=False):
                v, apart = matrix(cell["v"], width), np.array(cell["pivots"].tolist())
                v = (np.clip(v, -(2.0**62), 2.0**62).astype(np.int64) if exact is object else v).astype(exact)
                ids, asks = cell["id"].to_numpy(), cell["query"].to_numpy()
                row_v, row_apart, row_ids = v[~asks], np.ascontiguousarray(apart[~asks].T), ids[~asks]
                squares = (row_v.astype(np.float64) ** 2).sum(axis=1)
                for q in np.flatnonzero(asks):
                    found, score = search(v[q], apart[q], ids[q], row_v, row_apart, squares, row_ids, k)
                    yield pd.DataFrame({"query_id": ids[q], "vec_id": found, "score": np.clip(score, -LONG_MAX, LONG_MAX).astype(np.int64)})

    found = (
        asked.select(columns).union(offered.select(columns))
        .repartition("cell").sortWithinPartitions("cell").mapInPandas(find, "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark, folder: str) -> DataFrame:
    """The five best rows for every fiftieth embedding, over components in steps of 1/256."""
    rows = read(spark, folder, "embeddings").where(usable("embedding"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return top_k(rows.select("vec_id", steps.alias("steps")), "vec_id", "steps", "vec_id % 50 = 0", 5)
