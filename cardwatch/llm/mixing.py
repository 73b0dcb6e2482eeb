"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens to the power of an exponent
between 0 (all sources alike) and 1 (as they come). The exponent is bisected to
the most even mix that repeats no source more often than allowed, or that has a
given entropy. The weights are then realised in blocks of documents: a source
runs through as many passes as its budget pays for, each pass in an order of
its own, and its last pass stops where the budget ends.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.storage import read, written

#: Blocks per source: its budget is met to about one part in this many.
BLOCKS = 1024


def token_count(text: Column) -> Column:
    """White-space separated tokens and one end mark, so no document counts zero."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")) + 1


def mix_exponent(sources: DataFrame, repeats: float, entropy: float | None = None) -> float:
    """Bisect the exponent over `sources` (source, tokens).

    Without `entropy`: the smallest exponent at which no source is passed more
    than `repeats` times when the largest is passed once. With `entropy` (in
    nats): the one at which the weights have it, or that for `repeats` if larger.
    """
    total, largest, smallest = sources.agg(F.sum("tokens"), F.max("tokens"), F.min("tokens")).first()
    if not total or largest == smallest:
        return 1.0

    def fits(exponent: float) -> bool:
        if (largest / smallest) ** (1 - exponent) > repeats:
            return False
        if entropy is None:
            return True
        log_share = F.log(F.col("tokens") / total)
        power = F.exp(exponent * log_share)
        scale, logs = sources.agg(F.sum(power), F.sum(power * exponent * log_share)).first()
        return math.log(scale) - logs / scale <= entropy

    low, high = 0.0, 1.0
    if fits(low):
        return low
    for _ in range(30):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def mix_sources(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", repeats: float = 2.0,
    entropy: float | None = None, budget: float | None = None, seed: int = 17,
) -> DataFrame:
    """Repeat the rows of `docs` so that each source has its target weight in tokens.

    Adds `weight` (of the source), `pass` (from 1) and `place` (the block's turn
    in that pass, so sorting by pass and place gives the mixed order). Without
    `budget`, a number of tokens, it is the smallest that passes every source in
    full at least once, so no row is lost. Null sources are one source; null ids
    and texts are allowed, and repeated rows are mixed like others. Columns of
    `docs` with these names are replaced.
    """
    block = F.pmod(F.xxhash64(F.lit(seed), docs[doc_id]), F.lit(BLOCKS)).cast("int")
    blocks = written(
        docs.select(docs[source].cast("string").alias("of"), block.alias("block"), token_count(docs[text]).alias("tokens"))
        .groupBy("of", "block").agg(F.sum("tokens").alias("tokens")),
        "source-blocks",
    )
    sources = blocks.groupBy("of").agg(F.sum("tokens").alias("tokens"))
    sources = written(sources, "sources")
    exponent = mix_exponent(sources, repeats, entropy)
    scale = sources.agg(F.sum(F.pow(F.col("tokens").cast("double"), F.lit(exponent)))).first()[0] or 1.0
    weight = F.pow(F.col("tokens").cast("double"), F.lit(exponent)) / scale
    if budget is None:
        budget = sources.agg(F.max(F.col("tokens") / weight)).first()[0] or 0.0
    passes = sources.select(
        F.col("of").alias("named"), weight.alias("weight"), F.col("tokens").alias("all_tokens"),
        F.round(budget * weight / F.col("tokens"), 9).alias("passes"),
    )
    turns = (
        blocks.join(passes, F.col("of").eqNullSafe(F.col("named")))
        .withColumn("pass", F.explode(F.sequence(F.lit(1), F.greatest(F.ceil("passes"), F.lit(1)).cast("int"))))
        .withColumn("order", F.xxhash64(F.lit(seed), "of", "pass", "block"))
    )
    in_order = Window.partitionBy("of", "pass").orderBy("order", "block")  # BLOCKS rows at most
    before = F.sum("tokens").over(in_order) - F.col("tokens")
    paid = (F.col("passes") - F.col("pass") + 1) * F.col("all_tokens")
    plan = written(
        turns.select("of", "block", "weight", "pass", F.row_number().over(in_order).alias("place"), (before + F.col("tokens") / 2).alias("middle"), paid.alias("paid"))
        .where("middle <= paid").select(F.col("of").alias("_of"), F.col("block").alias("_block"), F.struct("weight", "pass", "place").alias("_turn")),
        "mixing-plan",
    )
    kept = [c for c in docs.columns if c not in ("weight", "pass", "place")]
    return docs.join(plan, docs[source].cast("string").eqNullSafe(plan["_of"]) & (block == plan["_block"])).select(
        *[docs[c] for c in kept], plan["_turn"]["weight"].alias("weight"), plan["_turn"]["pass"].alias("pass"),
        plan["_turn"]["place"].alias("place"),
    )


def mixed_documents(spark, folder: str) -> DataFrame:
    """Every document of the mix, once per pass, with its source's weight and its place."""
    docs = read(spark, folder, "documents")
    return mix_sources(docs).select("doc_id", "source", "weight", "pass", "place")
