"""Clusters equal those of a plain computation in Python's whole numbers."""

import hashlib
import math
import random

import pytest

from cardwatch.llm import centroids


def plain_clusters(rows, clusters, rounds, width, seed):
    """(vec_id, cluster, distance, centroid) of each usable row, in order."""
    kept = [
        (i, [math.floor(256 * x) for x in v]) for i, v in rows
        if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)
    ]
    starts = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in starts[:clusters]]
    place = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        homes = [place(v)[1] for _, v in kept]
        for n in set(homes):
            own = [v for (_, v), home in zip(kept, homes) if home == n]
            centres[n] = [sum(x) // len(own) for x in zip(*own)]
    return [(i, place(v)[1], place(v)[0], centres[place(v)[1]]) for i, v in kept]


ODD = [
    (900, None), (901, []), (902, [1.0, 2.0]), (903, [1.0, None, 0.0]), (904, [float("nan"), 0.0, 0.0]),
    (905, [float("-inf"), 0.0, 0.0]), (None, [0.5, 0.5, 0.5]), (7, [0.25, -0.25, 0.0]), (7, [0.25, -0.25, 0.0]),
]


@pytest.mark.parametrize("outlier", [1.0, 1e6, 3e14])
def test_clusters_equal_plain_computation(spark, outlier):
    rng = random.Random(3)
    rows = [(i, [rng.choice((-1, 0, 1)) + rng.gauss(0, 0.2) for _ in range(3)]) for i in range(200)] + ODD + [(950, [outlier, -outlier, 0.0])]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster int, v string")
    found = centroids.cluster(table, clusters=6, rounds=4, width=3, seed=2).collect()
    wanted = plain_clusters(rows, 6, 4, 3, 2)
    largest = 2**63 - 1
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(((r.vec_id, r.cluster, r.distance, r.centroid) for r in found), key=key) == sorted(
        ((i, n, min(d, largest), c) for i, n, d, c in wanted), key=key
    )
    for row in found:
        assert row.cluster_inertia == min(sum(d for _, n, d, _ in wanted if n == row.cluster), largest)
        assert row.inertia == min(sum(w[2] for w in wanted), largest)


def test_few_and_equal_vectors(spark):
    table = spark.createDataFrame([(i, [1.0, 1.0]) for i in range(3)], "vec_id long, embedding array<float>")
    assert {(r.cluster, r.distance) for r in centroids.cluster(table, clusters=5, rounds=2, width=2).collect()} == {(0, 0)}
    assert centroids.cluster(table.limit(0), clusters=5, rounds=2, width=2).count() == 0


def test_embedding_clusters(spark, sf_small):
    found = centroids.embedding_clusters(spark, sf_small).collect()
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf_small}/embeddings.parquet").collect()]
    wanted = {
        (i, n, d, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, n, d, c in plain_clusters(rows, 40, 5, 64, 2)
    }
    assert {(r.vec_id, r.cluster, r.distance, r.centroid_sha256) for r in found} == wanted and len(found) == len(wanted)
