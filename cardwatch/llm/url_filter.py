"""Allowing or blocking pages by rules and, where no rule fits, by who links to whom.

Trust starts at hosts with allowed pages and flows along links; distrust starts
at hosts with blocked pages and flows against them, since a page answers for
what it links to. Both are personalised PageRanks over the graph of hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.storage import materialize, written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([a-z][a-z0-9+.-]*://[^"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty if it is null or has no `://`."""
    whole = F.coalesce(url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(whole, pattern, 1), UPPER, LOWER), F.regexp_extract(whole, pattern, 2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (`host/path`) that fits a url, or null.

    A rule fits its host and all subdomains if the url's path starts with its own.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        of, slash, below = rule.partition("/")
        fits = ((host == of) | host.endswith(f".{of}")) & path.startswith(slash + below)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_edges(pages: DataFrame, html: str) -> DataFrame:
    """Links between different hosts as (source, target, links), from `host` and the page's html."""
    target = host_and_path(F.col("url"))[0]
    return (
        pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all(html, F.lit(LINK), F.lit(1))).alias("url"))
        .select("source", target.alias("target")).where("source != target AND source != '' AND target != ''")
        .groupBy("source", "target").agg(F.count("*").alias("links"))
    )


def propagate(edges: DataFrame, seeds: DataFrame, rounds: int, damping: float) -> DataFrame:
    """Trust along and distrust against `edges`, from `seeds` (host, trust, distrust)."""
    given = edges.groupBy("source").agg(F.sum("links").alias("given")).withColumnRenamed("source", "giver")
    taken = edges.groupBy("target").agg(F.sum("links").alias("taken")).withColumnRenamed("target", "taker")
    flows = (
        edges.join(given, F.col("source") == F.col("giver")).join(taken, F.col("target") == F.col("taker"))
        .select(F.inline(F.array(
            F.struct(F.col("source").alias("start"), F.col("target").alias("end"), (damping * F.col("links") / F.col("given")).alias("trust_share"), F.lit(0.0).alias("distrust_share")),
            F.struct(F.col("target").alias("start"), F.col("source").alias("end"), F.lit(0.0).alias("trust_share"), (damping * F.col("links") / F.col("taken")).alias("distrust_share")),
        )))
    )
    flows = written(flows, "host-flows")
    source = seeds.select("host", ((1 - damping) * F.col("trust")).alias("trust"), ((1 - damping) * F.col("distrust")).alias("distrust"))
    ranks = seeds
    for done in range(1, rounds + 1):
        moved = ranks.join(flows, F.col("host") == F.col("start")).select(
            F.col("end").alias("host"), (F.col("trust") * F.col("trust_share")).alias("trust"),
            (F.col("distrust") * F.col("distrust_share")).alias("distrust"),
        )
        ranks = moved.union(source).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        if done % 4 == 0:  # keeps the plan short
            ranks = materialize(ranks)
    return ranks


def filter_urls(
    pages: DataFrame, rules: dict[str, str], page_id: str = "page_id", url: str = "url", html: str = "html",
    rounds: int = 12, damping: float = 0.85, tolerance: float = 1.0,
) -> DataFrame:
    """Return page_id, host, path, rule, verdict, trust and distrust for every row of `pages`.

    `rules` maps `host/path` to `allow` or `block`. Where none fits, a host is
    blocked if its distrust is more than `tolerance` times its trust, each as a
    share of all of its kind. Hosts that no seed reaches are allowed. Null urls
    have an empty host and path; null html has no links. Other columns are ignored.
    """
    host, path = host_and_path(pages[url])
    split = pages.select(pages[page_id].alias("page_id"), host.alias("host"), path.alias("path"), pages[html].alias("html"))
    ruled = split.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    said = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        said = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(said)
    judged = ruled.withColumn("said", said)

    hosts = written(
        judged.where("host != ''").groupBy("host")
        .agg(F.count_if(F.col("said") == "allow").alias("trust"), F.count_if(F.col("said") == "block").alias("distrust")),
        "host-seeds",
    )
    trusted, blocked = hosts.agg(F.sum("trust"), F.sum("distrust")).first()
    seeds = hosts.select("host", (F.col("trust") / (trusted or 1)).alias("trust"), (F.col("distrust") / (blocked or 1)).alias("distrust"))
    edges = written(host_edges(split, "html"), "host-edges")
    ranks = written(propagate(edges, seeds, rounds, damping), "host-ranks").withColumnRenamed("host", "ranked")
    return judged.drop("html").join(ranks, F.col("host") == F.col("ranked"), "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("said", F.when(F.col("distrust") > tolerance * F.col("trust"), "block"), F.lit("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
