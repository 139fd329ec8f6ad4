"""Connected components of a table of links, without gathering links or groups anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.session import reliable


def connected_components(links: DataFrame, left: str = "a", right: str = "b", most_rounds: int = 60) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    Returns (node, component); nodes without a link are absent, null ends and
    self-links are ignored.  Alternates the two star operations: each node hands
    its larger, then its smaller neighbours to the smallest one, until every
    component is a star.  The number of rounds grows with the logarithm of the
    longest chain; links that are stars already need none.  Every round is
    written to the shared checkpoint folder, so a lost executor repeats one
    round at most.
    """
    edges = reliable(links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
                     .filter(f"{left} is not null and {right} is not null and u <> v").distinct())
    for _ in range(most_rounds):
        if _all_stars(edges):
            return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        wide = (both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                .filter("u <> v"))
        lowest = wide.groupBy("u").agg(F.min("v").alias("low"))
        near = wide.join(lowest, "u")
        edges = reliable(near.select(F.col("v").alias("u"), F.col("low").alias("v"))
                         .unionByName(near.select("u", F.col("low").alias("v"))).filter("u <> v").distinct())
    raise RuntimeError(f"components did not settle in {most_rounds} rounds")


def _all_stars(edges: DataFrame) -> bool:
    """Whether every larger end ``u`` has one link only and is nobody's smaller end ``v``."""
    ends = (edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .unionByName(edges.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))))
    return ends.groupBy("node").agg((F.sum("up") + F.max("down")).alias("roles"), F.max("up").alias("up")) \
        .filter("up = 1 and roles > 1").count() == 0


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Few links that connect what a symmetric boolean matrix connects: each component's first node with every other."""
    unseen = np.ones(len(linked), dtype=bool)
    chosen: list[tuple[int, int]] = []
    for start in range(len(linked)):
        if not unseen[start]:
            continue
        unseen[start] = False
        stack = [start]
        while stack:
            node = stack.pop()
            found = np.flatnonzero(linked[node] & unseen)
            unseen[found] = False
            chosen += [(start, int(x)) for x in found]
            stack += found.tolist()
    return chosen
