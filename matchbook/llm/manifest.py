"""A Merkle manifest of a table: one root that proves every row, with few stored nodes.

Rows are the leaves.  Each group of rows has a tree of its own, in the order of an id; the
roots of the groups, in the order of their names, are the leaves of a last tree.  Every 16
consecutive nodes have one parent: the SHA-256 of their digests.

Only every second level is stored, as blocks: aligned subtrees of up to 256 nodes.  Proofs
are extracted from the top down.  A block's missing level is computed again from its
stored nodes, gives the siblings of the nodes below it, and is discarded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHILDREN = 16
BLOCK = CHILDREN**2

#: Stores a table under a name and returns it as read back.
Store = Callable[[DataFrame, str], DataFrame]


def digest(*parts: Column) -> Column:
    """The SHA-256 of all parts in a row, as lowercase hexadecimal text."""
    return F.sha2(F.concat(*[p.cast("binary") for p in parts]), 256)


def row_digest(columns: Sequence[Column]) -> Column:
    """A leaf: each value as its number of UTF-8 bytes, a colon and the value; null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                    for t in texts])


def number_rows(rows: DataFrame, group: str, order: Sequence[str], store: Store) -> DataFrame:
    """Add ``place``, from 0 in each group, and ``many``, the group's number of rows.

    Rows are sorted in ranges, so a group of any size is spread over many tasks.
    """
    place = F.monotonically_increasing_id()  # counts rows inside a range in its low 33 bits
    ranged = store(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                   .withColumn("place", place), f"{group}-ranges")
    part = F.shiftright("place", 33)
    runs = ranged.groupBy(F.col(group).alias("run_group"), part.alias("run")) \
        .agg(F.min("place").alias("first"), F.count("*").alias("rows"))  # a few for each range
    group_rows = Window.partitionBy("run_group")
    before = group_rows.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("run_group", "run", F.sum("rows").over(group_rows).alias("many"),
                       (F.col("first") - F.coalesce(F.sum("rows").over(before), F.lit(0))).alias("shift"))
    return ranged.join(runs, (F.col(group) == F.col("run_group")) & (part == F.col("run"))) \
        .withColumn("place", F.col("place") - F.col("shift")).drop("run_group", "run", "shift")


@dataclass
class Tree:
    """Stored blocks of every second level, leaves first, and each group's root.

    A block has ``tree`` (the group), ``block`` (its place), ``many`` (nodes of the whole
    level) and ``nodes``: structs of ``place``, ``digest`` and, for leaves, other columns.
    ``roots`` has ``tree`` and ``digest``.
    """

    levels: list[DataFrame]
    roots: DataFrame


def _parents(nodes: Column) -> Column:
    """The digests of the parents of a block's nodes."""
    return F.transform(F.sequence(F.lit(0), F.ceil(F.size(nodes) / CHILDREN).cast("int") - 1), lambda i: F.sha2(
        F.array_join(F.slice(nodes["digest"], i * CHILDREN + 1, CHILDREN), ""), 256))


def build_tree(leaves: DataFrame, store: Store) -> Tree:
    """Build a tree for each value of ``tree`` from leaves with ``place``, ``many`` and ``digest``."""
    levels, roots, nodes = [], [], leaves
    while True:
        own = [c for c in nodes.columns if c not in ("tree", "many", "place")]
        blocks = store(nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(
            F.max("many").alias("many"),
            F.array_sort(F.collect_list(F.struct("place", *own))).alias("nodes")), f"level-{2 * len(levels)}")
        levels.append(blocks)
        roots.append(blocks.where("many = 1").select("tree", F.col("nodes")[0]["digest"].alias("digest")))
        rest = blocks.where("many > 1")
        if rest.isEmpty():
            return Tree(levels, reduce(DataFrame.unionByName, roots))
        nodes = rest.withColumn("parents", _parents(F.col("nodes"))).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("many") / BLOCK).alias("many"),
            F.when(F.col("many") <= CHILDREN, F.col("parents")[0])
            .otherwise(F.sha2(F.array_join("parents", ""), 256)).alias("digest"))


def _siblings(digests: Column, at: Column) -> Column:
    """What stands before and behind the digest at place ``at`` of a run."""
    return F.array(F.struct(F.array_join(F.slice(digests, F.lit(1), at), "").alias("before"),
                            F.array_join(F.slice(digests, at + 2, CHILDREN), "").alias("after")))


def extract_proofs(tree: Tree, above: DataFrame) -> DataFrame:
    """Each leaf with its columns and ``proof``: the siblings on its way to the last root.

    ``above`` has ``tree`` and the ``proof`` of each group's root.
    """
    proofs = None
    for blocks in reversed(tree.levels):
        found = blocks.where("many = 1").join(above, "tree")
        if proofs is not None:  # of this level's blocks with more than one node
            below = proofs.select("tree", F.col("place").alias("block"), "proof")
            found = found.unionByName(blocks.where("many > 1").join(below, ["tree", "block"]))
        runs = found.withColumn("parents", _parents(F.col("nodes"))).select(
            "tree", "many", "nodes", "parents", "proof",
            F.explode(F.sequence(F.lit(0), F.size("parents") - 1)).alias("run"))
        runs = runs.select(
            "tree", "many", F.slice("nodes", F.col("run") * CHILDREN + 1, CHILDREN).alias("nodes"),
            F.when(F.col("many") <= CHILDREN, F.col("proof")).otherwise(
                F.concat(_siblings(F.col("parents"), F.col("run")), "proof")).alias("proof"))
        each = runs.select("tree", "many", F.col("nodes")["digest"].alias("digests"), "proof",
                           F.posexplode("nodes").alias("at", "node"))
        proofs = each.select("tree", "node.*", F.when(F.col("many") == 1, F.col("proof")).otherwise(
            F.concat(_siblings(F.col("digests"), F.col("at")), "proof")).alias("proof"))
    return proofs


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """The SHA-256 of all siblings of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def prove_rows(rows: DataFrame, group_col: str, order_cols: Sequence[str], leaf_col: str,
               store: Store) -> DataFrame:
    """Build the manifest of ``rows`` and give each row its ``subroot``, ``root`` and ``proof``.

    ``leaf_col`` holds the rows' digests (see :func:`row_digest`); other columns are kept.
    Groups are ordered by the bytes of their name, null first, and rows by ``order_cols``,
    null first; rows equal in all of these are ordered by their digest.  ``proof`` lists the
    siblings from leaf to root.  An empty table gives no rows.  ``store`` writes the
    manifest's tables to shared storage; the result reads them.
    """
    names = {c: f"_{i}" for i, c in enumerate(rows.columns)}
    kept = [F.col(c).alias(n) for c, n in names.items()]
    # A text that is never null and sorts like the group's name, which may be null.
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(*kept, F.col(leaf_col).alias("digest"), tree.alias("tree"))
    groups = build_tree(number_rows(leaves, "tree", [*[names[c] for c in order_cols], "digest"], store), store)
    whole = lambda df, name: store(df, f"groups-{name}")
    subroots = number_rows(groups.roots.select(F.lit("all").alias("tree"), F.col("tree").alias("group"), "digest"),
                           "tree", ["group"], whole)
    top = build_tree(subroots, whole)
    start = top.roots.select("tree", F.expr("CAST(array() AS array<struct<before: string, after: string>>)").alias("proof"))
    ways = store(extract_proofs(top, start).join(top.roots.select("tree", F.col("digest").alias("root")), "tree").select(
        F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"), "subroots")
    found = extract_proofs(groups, ways.select("tree", "proof")).join(ways.drop("proof"), "tree")
    return found.select(*[F.col(n).alias(c) for c, n in names.items()], "subroot", "root", "proof")
