"""Connected components, and the co-play graph of accounts.

Accounts are linked when they play on the same side of a match.  Each team
contributes a star (every member linked to the team's smallest id), which
keeps the same connectivity as all member pairs with one edge per member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators.accounts import side_accounts
from matchlake.session import reliable_checkpoint


def _rank(node: str) -> Column:
    """A fixed random order of nodes, which keeps chains of merges short."""
    return F.struct(F.xxhash64(node).alias("order"), F.col(node).alias("node"))


def component_labels(links: DataFrame) -> DataFrame:
    """(node, label) for every node of links (a, b); nodes of a component share a label.

    Each round merges every node into the lowest-ranked of itself and its
    neighbours and contracts the links, until none is left; the number of rounds
    grows with the logarithm of the graph.  Rounds are written to the checkpoint
    folder, so a lost executor costs no more than one of them, and joins read
    written tables, which lets adaptive execution split a node with very many
    links.  An empty table gives an empty result.
    """
    edges = reliable_checkpoint(links.select("a", "b").where("a <> b").distinct())
    merges: list[DataFrame] = []
    while not merges or not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min(_rank("b")).alias("lowest"))
        parents = reliable_checkpoint(
            lowest.select(F.col("a").alias("node"), F.least(_rank("a"), "lowest").getField("node").alias("label"))
        )
        merges.append(parents)
        left = parents.select(F.col("node").alias("a"), F.col("label").alias("to_a"))
        right = parents.select(F.col("node").alias("b"), F.col("label").alias("to_b"))
        moved = edges.join(left, "a").join(right, "b").where("to_a <> to_b")
        edges = reliable_checkpoint(
            moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct()
        )
    labels = merges.pop()
    for finer in reversed(merges):
        later = labels.select(F.col("node").alias("label"), F.col("label").alias("final"))
        labels = finer.join(later, "label", "left").select("node", F.coalesce("final", "label").alias("label"))
    return labels


def coplay_edges(matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): named accounts with a positive id, and star edges per team."""
    sides = side_accounts(matches.select("players"), min_account=0).select("accounts")
    nodes = sides.select(F.explode("accounts").alias("v")).distinct()
    edges = sides.where(F.size("accounts") >= 2).select(
        F.col("accounts")[0].alias("u"),
        F.explode(F.slice("accounts", F.lit(2), F.size("accounts"))).alias("v"),
    )
    return nodes, edges


def _sized_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    labels = component_labels(edges.select(F.col("u").alias("a"), F.col("v").alias("b")))
    labelled = reliable_checkpoint(
        nodes.join(labels, nodes["v"] == labels["node"], "left").select("v", F.coalesce("label", "v").alias("label"))
    )
    # Both sides are written tables, so the join can split a component that holds most accounts.
    named = reliable_checkpoint(
        labelled.groupBy("label").agg(F.min("v").alias("component"), F.count(F.lit(1)).alias("size"))
    )
    return labelled.join(named, "label").select("v", "component", "size")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(v, component): component is the smallest id reachable from v."""
    return _sized_components(nodes, edges).select("v", "component")


def account_coplay_components(matches: DataFrame) -> DataFrame:
    """Each named account with its component (smallest linked id) and its size."""
    nodes, edges = coplay_edges(matches)
    return _sized_components(nodes, edges).select(F.col("v").alias("account_id"), "component", "size")
