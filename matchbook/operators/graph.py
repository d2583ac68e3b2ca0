"""Connected components with DataFrames, by repeated contraction.

In each round every node points at the first of its neighbours in a hashed
order, if that one comes before itself.  Links are then redrawn between the
nodes pointed at, and equal or closed links vanish.  Because the order is
hashed, a fixed share of the nodes disappears in each round whatever the shape
of the graph, so the number of rounds grows with the logarithm of the graph's
size, long chains included.  There is no limit on rounds.

Each round's tables are written to the shared checkpoint folder: lineage stays
short, a lost executor repeats one step at most, and both sides of each join
are plain scans, whose hot keys adaptive execution can split.  Joins are sort-merge
joins, since a compressed table that looks small may not fit the driver as a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchbook.session import Workspace, stored


def _place(node: Column) -> Column:
    """A node's place in the hashed order."""
    return F.struct(F.xxhash64(node).alias("place"), node.alias("id"))


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)``: each linked node with the least node it can reach.

    ``left`` and ``right`` hold nodes of one type.  Links with a NULL end are
    ignored; a node linked only to itself is its own component.
    """
    with Workspace(links.sparkSession) as work:
        ends = links.select(F.col(left).alias("a"), F.col(right).alias("b")).dropna()
        links = work.stored(ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                       .distinct(), "links")
        labels = None
        while not links.isEmpty():
            both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            first = both.groupBy("a").agg(F.min(_place(F.col("b"))).alias("first"))
            hooks = work.stored(first.select(
                F.col("a").alias("node"),
                F.least(F.col("first"), _place(F.col("a")))["id"].alias("to")), "hooks")
            labels = work.stored(hooks if labels is None else labels.join(
                hooks.select(F.col("node").alias("to"), F.col("to").alias("next")).hint("merge"), "to", "left")
                .select("node", F.coalesce("next", "to").alias("to")), "labels")
            ahead = hooks.select(F.col("node").alias("to"), F.col("to").alias("next"))
            chains = hooks.join(ahead.hint("merge"), "to").select(F.col("to").alias("a"), F.col("next").alias("b"))
            moved = links.join(hooks.select(F.col("node").alias("a"), F.col("to").alias("x")).hint("merge"), "a") \
                .join(hooks.select(F.col("node").alias("b"), F.col("to").alias("y")).hint("merge"), "b") \
                .select(F.col("x").alias("a"), F.col("y").alias("b"))
            links = work.stored(moved.unionByName(chains).where("a != b")
                           .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                           .distinct(), "links")
        if labels is None:
            labels = links.select(F.col("a").alias("node"), F.col("b").alias("to"))
        least = work.stored(labels.groupBy("to").agg(F.min("node").alias("component")), "components")
        return stored(labels.join(least.hint("merge"), "to").select("node", "component"), "components")


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Label every node with the least left id of its component.

    Returns ``(left_labels, right_labels)`` with columns ``(left, "label")``
    and ``(right, "label")``.  NULL ends of an edge are ignored.  Each left node
    is linked to the least left node that shares a right node with it, so the
    links number no more than the edges.
    """
    e = stored(edges.select(left, right).dropna().distinct(), "edges")
    least = stored(e.groupBy(right).agg(F.min(left).alias("least")), "least")
    components = connected_components(e.join(least.hint("merge"), right), left, "least")
    left_labels = components.select(F.col("node").alias(left), F.col("component").alias("label"))
    right_labels = least.join(components.hint("merge"), least["least"] == components["node"]) \
        .select(right, F.col("component").alias("label"))
    return left_labels, right_labels


def component_sizes(left_labels: DataFrame, right_labels: DataFrame, left: str,
                    right: str) -> DataFrame:
    """Per left node: its component label and the component's left and right node counts."""
    n_left = left_labels.groupBy("label").agg(F.count(F.lit(1)).alias("left_nodes"))
    n_right = right_labels.groupBy("label").agg(F.count(F.lit(1)).alias("right_nodes"))
    sizes = stored(n_left.join(n_right.hint("merge"), "label", "left"), "sizes")
    return left_labels.join(sizes.hint("merge"), "label") \
        .select(left, "label", "left_nodes",
                F.coalesce("right_nodes", F.lit(0)).cast("long").alias("right_nodes"))
