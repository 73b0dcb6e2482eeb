"""Clustering vectors around centroids in whole numbers, with Spark's own expressions.

The centroids are literal arrays in the plan. `zip_with` and `aggregate` give
each vector's distances to them, `array_min` over (distance, number) its
cluster, and one sum per component the next centroids. Only those sums reach
the driver: one row per cluster, whatever the number of vectors.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.storage import read, written

LONG_MAX = 2**63 - 1
WIDE = "decimal(38,0)"


def whole_numbers(vector: Column, width: int, scale: int) -> Column:
    """floor(scale * x) of each component; null unless the vector has exactly `width` finite ones.

    Numbers are cut off where `width` squares of differences would pass 38 digits.
    """
    end = float(isqrt(10**38 // (4 * width)))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    number = lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(end)), F.lit(-end)))
    return F.when((F.size(vector) == width) & F.forall(vector, finite), F.transform(vector, number))


def nearest(vector: str, centroids: list[list[int]], kind: str) -> Column:
    """The distance (squared, of type `kind`) and number of the nearest centroid; the first of equals."""
    table = ", ".join(f"array({', '.join(f'{x}L' for x in centroid)})" for centroid in centroids)
    distance = lambda centroid: F.aggregate(
        F.zip_with(vector, centroid, lambda a, b: a - b), F.lit(0).cast(kind), lambda total, d: (total + d * d).cast(kind)
    )
    options = F.transform(
        F.expr(f"CAST(array({table}) AS array<array<{kind}>>)"),
        lambda centroid, number: F.struct(distance(centroid).alias("distance"), number.alias("cluster")),
    )
    return F.array_min(options)


def moved(vectors: DataFrame, centroids: list[list[int]], kind: str, sum_kind: str) -> list[list[int]]:
    """Each centroid at the floor of its vectors' mean; those without vectors stay."""
    sums = [F.sum(F.col("v")[i].cast(sum_kind)).alias(f"sum{i}") for i in range(len(centroids[0]))]
    moved = list(centroids)
    for cluster, count, *totals in (
        vectors.select("v", nearest("v", centroids, kind)["cluster"].alias("cluster"))
        .groupBy("cluster").agg(F.count("*"), *sums).collect()
    ):
        moved[cluster] = [int(total) // count for total in totals]
    return moved


def cluster(
    vectors: DataFrame, clusters: int, rounds: int, width: int, scale: int = 256, seed: int = 0,
    vec_id: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """Return vec_id, cluster, distance, cluster_inertia, inertia and centroid for each usable vector.

    Components are taken as floor(`scale` * x). Vectors that are null, of
    another length than `width` or hold a null or non-finite component are left
    out. The first centroids are the vectors with the smallest sha256 of
    `<seed>:<vec_id>`; with fewer vectors than `clusters` there are fewer
    clusters. A vector belongs to the nearest centroid, the first of equals.
    `distance` is squared; `cluster_inertia` and `inertia` sum it over the
    cluster and over all. Distances and sums beyond the largest long are given
    as that. Repeated rows count as often as they occur, and rows without an id
    are clustered like others. Other columns are ignored.
    """
    rows = vectors.select(vectors[vec_id].alias("vec_id"), whole_numbers(vectors[vector], width, scale).alias("v"))
    rows = written(rows.where("v IS NOT NULL"), "whole-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = [row.v for row in rows.orderBy(order, "v").limit(clusters).collect()] or [[0] * width]
    count, largest = rows.agg(F.count("*"), F.max(F.greatest(F.array_max("v"), -F.array_min("v")))).first()
    largest = largest or 0
    kind = "bigint" if 4 * width * largest**2 <= LONG_MAX else WIDE
    for _ in range(rounds):
        before, centroids = centroids, moved(rows, centroids, kind, "bigint" if count * largest <= LONG_MAX else WIDE)
        if centroids == before:
            break

    near = written(rows.select("vec_id", nearest("v", centroids, kind).alias("near")).select("vec_id", "near.*"), "clusters")
    inertia = {row[0]: int(row[1]) for row in near.groupBy("cluster").agg(F.sum(F.col("distance").cast(WIDE))).collect()}
    about = [
        (number, min(inertia.get(number, 0), LONG_MAX), min(sum(inertia.values()), LONG_MAX), centroid)
        for number, centroid in enumerate(centroids)
    ]
    about = rows.sparkSession.createDataFrame(about, "number int, cluster_inertia long, inertia long, centroid array<long>")
    return near.join(F.broadcast(about), F.col("cluster") == F.col("number")).select(  # one row per cluster
        "vec_id", "cluster", F.least("distance", F.lit(LONG_MAX)).cast("long").alias("distance"),
        "cluster_inertia", "inertia", "centroid",
    )


def embedding_clusters(spark, folder: str) -> DataFrame:
    """40 clusters of the embeddings with 64 components, with a digest of each one's centroid."""
    found = cluster(read(spark, folder, "embeddings"), clusters=40, rounds=5, width=64, seed=2)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
