"""Connected components of graphs of any size, by alternating star rewrites.

Each round rewrites the link table twice.  First every node hands its larger
neighbours to the smallest node it knows; then every node and its smaller
neighbours do the same.  Each rewrite keeps components as they are, and the
links settle as one star around the smallest node of every component.  Long
chains shrink by a constant factor per round, so the number of rounds grows
with the logarithm of the chain's length, not with the length.

The smallest neighbour is a grouped minimum, which Spark combines before the
shuffle, and it is joined back to the links by a plain equi-join, which
adaptive execution can split where one node has a large share of all links.
Links are checkpointed every round to keep the plan short; only a count and a
checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.session import ensure_checkpoint_dir


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links ``(node, other)`` with the smallest of each node and its others as ``hub``."""
    hubs = links.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("hub"))
    return links.join(hubs, "node")


def _hand_over_larger(links: DataFrame) -> DataFrame:
    both_ways = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    moved = _to_smallest(both_ways).where(F.col("other") > F.col("node"))
    return moved.select(F.col("other").alias("node"), F.col("hub").alias("other"))


def _hand_over_smaller(links: DataFrame) -> DataFrame:
    """For links whose ``node`` is the larger end."""
    moved = _to_smallest(links)
    return (
        moved.select(F.col("other").alias("node"), F.col("hub").alias("other"))
        .where(F.col("node") != F.col("other"))
        .unionByName(moved.select("node", F.col("hub").alias("other")))
    )


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node with a link; the component is its smallest node.

    Links with a NULL end and links of a node to itself are ignored, repeated
    links count once, and nodes without links get no row.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = F.greatest(left, right).alias("node"), F.least(left, right).alias("other")
    stars = links.where(F.col(left) != F.col(right)).select(*ends).distinct().checkpoint()
    seen = None
    while True:
        stars = _hand_over_smaller(_hand_over_larger(stars).distinct()).distinct().checkpoint()
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other") % (2**31))).first()
        if state == seen:
            break
        seen = state
    hubs = stars.select(F.col("other").alias("node")).distinct()
    return stars.select("node", F.col("other").alias("component")).unionByName(
        hubs.select("node", F.col("node").alias("component"))
    )


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Component label (smallest left id) of every left and every right node.

    ``edges`` holds one row per link with non-NULL ``left`` and ``right``.
    Returns ``(left_labels, right_labels)`` with columns ``(node, label)``.
    """
    # One number space for both sides: left ids are even and right ids are odd.
    links = edges.select((F.col(left) * 2).alias("l"), (F.col(right) * 2 + 1).alias("r"))
    nodes = connected_components(links, "l", "r").withColumn("is_left", F.pmod("node", F.lit(2)) == 0)
    labels = nodes.groupBy("component").agg(
        F.min(F.when(F.col("is_left"), F.shiftright("node", 1))).alias("label")
    )
    named = nodes.join(labels, "component").select(
        F.shiftright("node", 1).alias("node"), "label", "is_left"
    )
    return named.where("is_left").drop("is_left"), named.where("not is_left").drop("is_left")
