"""Connected components of a graph, with rounds that grow with the logarithm of its longest path.

Every round first links all larger neighbours of a node to its smallest neighbour, then does the
same for its smaller neighbours. Long chains fold in half each time, until each component is
a star around its smallest node and a round changes nothing. Both steps are an aggregation that
combines before the shuffle and a join that Spark can split where one node has very many
links. The links are checkpointed in the shared checkpoint folder after every round, so a lost
executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _linked_to_smallest(links: DataFrame) -> DataFrame:
    """Per link (node, other): the node's smallest neighbour, itself included, as ``smallest``."""
    smallest = links.groupBy("node").agg(F.min("other").alias("smallest"))
    return links.join(smallest, "node").withColumn("smallest", F.least("node", "smallest"))


def _pairs(links: DataFrame, node: str, other: str) -> DataFrame:
    return links.select(F.col(node).alias("node"), F.col(other).alias("other")).where(F.col("node") != F.col("other"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())


def link_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node in ``links``; the component is its smallest node.

    Links have no direction. Nodes must be orderable; rows with a NULL are ignored, and a node
    linked only to itself is its own component. Needs a checkpoint folder.
    """
    links = links.select(F.col(left).alias("node"), F.col(right).alias("other")).dropna().distinct().checkpoint()
    nodes = links.select("node").union(links.select("other")).distinct()
    stars, before = _pairs(links, "node", "other").distinct().checkpoint(), None
    while (now := _fingerprint(stars)) != before:
        before = now
        both = stars.union(stars.select("other", "node")).distinct()
        larger = _pairs(_linked_to_smallest(both).where(F.col("other") > F.col("node")), "other", "smallest").distinct()
        smaller = _linked_to_smallest(larger)
        stars = _pairs(smaller, "other", "smallest").union(_pairs(smaller, "node", "smallest")).distinct().checkpoint()
    found = stars.groupBy("node").agg(F.min("other").alias("component"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def connected_components(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """(node, component) where nodes that share a group are linked, directly or through others.

    Each group becomes a star around its smallest node, so its links are as many as its members.
    """
    members = memberships.select(F.col(node).alias("node"), F.col(group).alias("_group")).dropna().distinct().checkpoint()
    centres = members.groupBy("_group").agg(F.min("node").alias("centre"))
    found = link_components(members.join(centres, "_group"), "node", "centre")
    return found.withColumnRenamed("node", node)
