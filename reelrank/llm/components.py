"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a`` and ``b``) can reach: ``node``, ``root``.

    Alternates two steps until nothing changes: link every larger neighbour of a node to
    the smallest one, then every smaller neighbour.  Each step is a grouped minimum
    and a join, so a node with very many edges is spread like any other skewed
    key, and each round is written out, which keeps the lineage short.
    """
    links = stored(_ordered(edges), "links")
    state = _fingerprint(links)
    while state[0]:
        links = stored(_small_star(_large_star(links)), "links")
        before, state = state, _fingerprint(links)
        if state == before:
            break
    roots = links.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return roots.union(links.select("low", "low")).distinct()


def _ordered(edges: DataFrame) -> DataFrame:
    return (edges.where("a != b")
            .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("high").alias("node"), F.col("low").alias("near")).union(
        links.select(F.col("low").alias("node"), F.col("high").alias("near")))
    least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
    return (both.where("near > node").join(least, "node")
            .select(F.col("near").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first())
