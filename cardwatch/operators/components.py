"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.skew import salted_join
from cardwatch.session import written


def _with_lowest(links: DataFrame) -> DataFrame:
    """Each link (id, low) with the smallest `low` of its id; much linked ids are spread over tasks."""
    lowest = written(
        links.groupBy("id").agg(F.min("low").alias("lowest"), F.count(F.lit(1)).alias("_links")), "lowest-neighbours"
    )
    return salted_join(links, lowest, "id", row_id=("low",), count_col="_links").drop("_links")


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row (id, component) per linked id; `component` is the smallest id of its group.

    Each pass links every id to the smallest one that it or its neighbours know,
    first among larger ids, then among smaller ones, until nothing changes. The
    number of passes grows with the logarithm of the longest chain.
    """
    one, other = F.col(a), F.col(b)
    stars = written(
        links.where(one != other).select(F.greatest(one, other).alias("id"), F.least(one, other).alias("low")).distinct(), "links"
    )
    before = None
    while (mark := stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "low"))).first()) != before:
        before = mark
        both = stars.union(stars.select("low", "id"))
        larger = _with_lowest(both).where("low > id").select(F.col("low").alias("id"), F.least("lowest", "id").alias("low"))
        smaller = _with_lowest(written(larger.distinct(), "larger-links")).select(
            F.when(F.col("low") == F.col("lowest"), F.col("id")).otherwise(F.col("low")).alias("id"),
            F.col("lowest").alias("low"),
        )
        stars = written(smaller.distinct(), "links")
    roots = stars.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return stars.withColumnRenamed("low", "component").unionByName(roots)
