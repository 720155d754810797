"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.tables import checkpointed


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node linked to the node's smallest neighbour (or the node)."""
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Every smaller neighbour of a node, and the node, linked to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    others = links.join(least, "high").where("low > least").select("low", "least")
    return others.union(least).toDF("high", "low").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest reachable node) for each node of ``links`` (a, b).

    Alternates the two star operations until the links no longer change; each
    round is a few joins over at most as many links as there were. A node with
    very many links is aggregated before the shuffle, and its join partition
    can be split. Roots themselves have no row; without links the result is empty.
    """
    a, b = links.columns
    links = checkpointed(links.where(f"{a} <> {b}").select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    state = _state(links)
    while True:
        links = checkpointed(_small_star(_large_star(links)))
        state, before = _state(links), state
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
