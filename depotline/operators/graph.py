"""Connected components of very large graphs.

The graph is a table of links.  Each round points every node's links at the
smallest node it knows of, first for the neighbours above it and then for those
below it, so paths shrink by a constant factor per round and long chains end
after a number of rounds that grows with the logarithm of their length.  Every
round is an aggregate that each task combines before the shuffle and a join that
adaptive execution can split, so no node's neighbours ever meet in one task.
Links are checkpointed to the shared checkpoint folder after every round: the
lineage stays short and a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.session import checkpoint_dir


def _state(links: DataFrame) -> tuple:
    """A fingerprint of a set of links, to see whether a round changed it."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")),
                           F.bit_xor(F.xxhash64("low", "high", "high"))).first())


def linked_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """``(node, component)`` for every node that a link joins to another one.

    ``component`` is the smallest node reachable.  Links may repeat and point
    either way; links from a node to itself or to null are ignored.
    """
    checkpoint_dir(links.sparkSession)
    current = (links.where(F.col(left) != F.col(right))
               .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
               .distinct().checkpoint())
    state = _state(current)
    while state[0]:
        # Neighbours above a node are linked to the smallest node around it.
        both = current.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            current.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        raised = (both.where(F.col("other") > F.col("node")).join(least, "node")
                  .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
                  .distinct())
        # Neighbours below a node, and the node itself, are linked to the smallest of them.
        lowest = raised.groupBy("high").agg(F.min("low").alias("least"))
        lowered = (raised.join(lowest, "high").where(F.col("low") != F.col("least"))
                   .select(F.col("low").alias("high"), F.col("least").alias("low")))
        current = lowered.union(lowest.select("high", F.col("least").alias("low"))).distinct().checkpoint()
        before, state = state, _state(current)
        if state == before:
            break
    return (current.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(current.select(F.col("low"), F.col("low")).distinct()))


def connected_components(membership: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """``(node, component)`` for every node of ``membership``, where nodes sharing a
    key (an email, a phone number) are linked; the component is the smallest node
    reachable.  Each node is linked to the smallest node of each of its keys
    instead of to every other node."""
    checkpoint_dir(membership.sparkSession)
    members = (membership.select(F.col(node).alias("_node"), F.col(key).alias("_key"))
               .distinct().checkpoint())
    first = members.groupBy("_key").agg(F.min("_node").alias("_first"))
    found = linked_components(members.join(first, "_key"), "_node", "_first")
    return (members.select("_node").distinct().join(found, F.col("_node") == F.col("node"), "left")
            .select(F.col("_node").alias(node), F.coalesce("component", "_node").alias("component")))
