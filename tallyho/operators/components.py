"""Connected components of records linked through shared keys.

Links are given as memberships (node, key...): every node holding the same key is
linked. Each key group becomes a star on its lowest node (``hub``), found by a
grouped ``min`` that combines map-side, so a key held by a third of all rows never
lands whole in one task.

Components come from alternating two rewrites of the edge list until it stops
changing. *Large star* links every higher neighbour of a node to the lowest node
around it; *small star* links the node and its lower neighbours to the lowest of
them. Neither adds edges nor splits a component, and long chains shrink
geometrically, so the number of rounds grows with the logarithm of their length.
Each round is two grouped minimums and two equi-joins on pairs of longs; a hot node
only skews one side of a join, which adaptive execution splits. Edges are
checkpointed each round to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.functions.records import key_digest
from tallyho.operators.joins import join_null_safe
from tallyho.session import checkpoint_root


def star_edges(memberships: DataFrame, node: str, keys: list[str]) -> DataFrame:
    """(node, hub) for every membership, hub being the lowest node holding the same key."""
    hubs = memberships.groupBy(*keys).agg(F.min(node).alias("hub"))
    return join_null_safe(memberships, hubs, keys).select(F.col(node).alias("node"), "hub").distinct()


def links_between(memberships: DataFrame, node: str, keys: list[str]) -> DataFrame:
    """``star_edges`` between different nodes only: nodes that share no key don't appear.

    Keys are shuffled as digests, whatever the length of their texts."""
    held = memberships.select(F.col(node).alias("node"), key_digest(keys).alias("key"))
    hubs = held.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("__last")).where("hub < __last").drop("__last")
    return held.join(hubs, "key").select("node", "hub").where("node <> hub")


def _large_star(edges: DataFrame) -> DataFrame:
    around = edges.select(F.explode(F.array(F.struct("node", "hub"), F.struct(F.col("hub").alias("node"), F.col("node").alias("hub")))).alias("e")).select("e.*")
    lowest = around.groupBy("node").agg(F.min("hub").alias("low")).select("node", F.least("node", "low").alias("low"))
    return around.where("hub > node").join(lowest, "node").select(F.col("hub").alias("node"), F.col("low").alias("hub"))


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("node").agg(F.min("hub").alias("low"))
    others = edges.join(lowest, "node").where("hub <> low").select(F.col("hub").alias("node"), F.col("low").alias("hub"))
    return others.union(lowest.select("node", F.col("low").alias("hub"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    mixed = F.xxhash64("node", "hub").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mixed)).first())


def component_labels(edges: DataFrame, on_round=None) -> DataFrame:
    """(node, label) for every node of the links (node, hub), two longs; label is the lowest node
    of its component. Links of a node to itself only make it appear. ``on_round`` is called
    after each round."""
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.greatest("node", "hub").alias("node"), F.least("node", "hub").alias("hub")).distinct().checkpoint()
    links = edges.where("node <> hub")
    before = _fingerprint(links)
    while before[0]:
        links = _small_star(_large_star(links)).checkpoint()
        now = _fingerprint(links)
        if on_round:
            on_round()
        if now == before:
            break
        before = now
    nodes = edges.select(F.explode(F.array("node", "hub")).alias("node")).select("node", F.col("node").alias("hub"))
    return nodes.union(links).groupBy("node").agg(F.min("hub").alias("label"))


def connected_components(memberships: DataFrame, node: str, keys: list[str]) -> DataFrame:
    """(node, label) for every node in ``memberships``; label is the lowest node of its component."""
    return component_labels(star_edges(memberships, node, keys))
