"""Merkle manifest: one digest for a whole dataset, and a proof for each of its rows.

Each row is a leaf, the SHA-256 of its values.  The leaves of a group (a language, say) form a
tree in which every 8 consecutive nodes share a parent, the digest of their digests.  The
groups' roots are the leaves of one more tree, whose root stands for the dataset.

The tree is persistent.  A changed leaf makes a new version of it that copies only the leaf's
ancestors (`copied_path`) and shares every other node with the first version.  Trees are cut
into aligned blocks of `BLOCK` leaves, one task's work each.  The blocks' roots are the next
layer's leaves, so each layer is `BLOCK` times smaller.  A block is sent the siblings of its
own ancestors, with which its versions go on up to the root; no two versions ever meet.

Null values have a digest of their own, apart from that of empty texts.  Rows with a null group
form the first tree; null ids come first in theirs.  Rows that share an id are ordered by
digest, so equal rows may change places.  A group of one row is its own root.  An empty table
gives an empty manifest.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FAN_OUT = 8
BLOCK_LEVELS = 3
BLOCK = FAN_OUT ** BLOCK_LEVELS
NODE = "tree string, id string, digest string, changed string, place long"


def encoded(value: Column) -> Column:
    """`-` for null, else the value as text after its length in bytes."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    """Digest of a row's values; different rows never encode alike."""
    return F.sha2(F.concat(*map(encoded, values)), 256)


def copied_path(leaf: Column, proof: Column) -> Column:
    """The nodes that a version of the tree with this leaf copies: the leaf and its ancestors.

    All others are shared with the first version.  The last one is the version's root.
    """
    return F.aggregate(proof, F.array(leaf), lambda path, step: F.array_append(path, F.sha2(
        F.concat(step["before"], F.element_at(path, -1), step["after"]), 256)))


def manifest(rows: DataFrame, group: str, id: str, leaf: str, changed: str | None = None) -> DataFrame:
    """Columns id, leaf, subroot (its group's root), root, proof and copied of every row.

    `proof` has one step per level from the leaf up, through the group's root to the root: the
    digests before and after the row's own node among its parent's children.

    `changed` names a column of new leaves, null where a row stays as it is.  Each makes a
    version in which that leaf alone differs; `copied` holds the version's own nodes, its root
    last.  That root is the manifest's only if the leaf is unchanged, which proves a row.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("-"))
    leaves = numbered(rows.select(
        name.alias("tree"), F.col(f"`{id}`").alias("id"), F.col(f"`{leaf}`").alias("digest"),
        (F.col(f"`{changed}`") if changed else F.lit(None).cast("string")).alias("changed")))
    layers = layers_above(leaves)
    subroots = numbered(layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest", "changed"))
    upper = layers_above(subroots)
    none = F.array().cast("array<string>")
    above = upper[-1].select("tree", "place", none.alias("before"), none.alias("after"),
                             F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for layer in reversed(upper[:-1] or upper):
        above = proofs(layer, above)
    above = above.withColumn("tree", F.col("id")).withColumn("place", F.lit(0)).withColumn(
        "subroot", F.col("digest"))
    for layer in reversed(layers[:-1] or layers):
        above = proofs(layer, above)
    return above.withColumn("proof", F.arrays_zip("before", "after")).select(
        F.col("id").cast(rows.schema[id].dataType).alias("id"), F.col("digest").alias("leaf"), "subroot", "root",
        "proof", copied_path(F.coalesce("changed", "digest"), F.col("proof")).alias("copied"))


def numbered(nodes: DataFrame) -> DataFrame:
    """`nodes` (tree, id, digest, changed) with their place in their tree, in order, and its size.

    Nodes are sorted over all tasks; a tree's count before each task comes from prefix sums
    over the tasks, so a tree that holds most rows is spread like any other.
    """
    order = ["tree", "id", "digest"]
    nodes = nodes.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    # The number's upper bits are those of the partition.
    nodes = nodes.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33))
    runs = nodes.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("at").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("n").over(tree).alias("size"))
    return nodes.join(runs, ["tree", "part"]).select(
        "tree", F.col("id").cast("string").alias("id"), "digest", "changed",
        (F.col("at") + F.col("shift")).alias("place"), "size")


def in_blocks(nodes: DataFrame):
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).groupBy("tree", "block")


def layers_above(nodes: DataFrame) -> list[DataFrame]:
    """`nodes`, then their blocks' roots, and so on until each tree has a single node."""
    layers = [nodes]
    size = nodes.agg(F.max("size")).first()[0] or 0
    while size > 1:
        roots = in_blocks(layers[-1].select("tree", "place", "size", "digest")).applyInPandas(
            block_root, f"{NODE}, size long")
        layers.append(roots.checkpoint())
        size = -(-size // BLOCK)
    return layers


def levels(digests: list[str], size: int) -> list[list[str]]:
    """A block's nodes level by level, for a tree of `size` leaves."""
    found = [digests]
    while size > 1 and len(found) <= BLOCK_LEVELS:
        below = found[-1]
        found.append([sha256("".join(below[i:i + FAN_OUT]).encode()).hexdigest()
                      for i in range(0, len(below), FAN_OUT)])
        size = -(-size // FAN_OUT)
    return found


def block_root(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
    tree, block = key
    size = int(nodes["size"].iloc[0])
    root, = levels(nodes.sort_values("place")["digest"].tolist(), size)[-1]
    return pd.DataFrame({"tree": [tree], "id": None, "digest": root, "changed": None, "place": block,
                         "size": -(-size // BLOCK)})


def proofs(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """`nodes` with the digests beside their path to the root, given those of their blocks."""
    blocks = above.select(F.col("tree").alias("tree"), F.col("place").cast("long").alias("block"),
                          "before", "after", "subroot", "root")
    return in_blocks(nodes).cogroup(blocks.groupBy("tree", "block")).applyInPandas(
        block_proofs, f"{NODE}, before array<string>, after array<string>, subroot string, root string")


def block_proofs(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("place")
    tree = levels(nodes["digest"].tolist(), int(nodes["size"].iloc[0]))
    further = above.iloc[0]
    beside = [list(siblings(tree, leaf)) for leaf in range(len(nodes))]
    return nodes[["tree", "id", "digest", "changed", "place"]].assign(
        before=[[*(before for before, _ in steps), *further["before"]] for steps in beside],
        after=[[*(after for _, after in steps), *further["after"]] for steps in beside],
        subroot=further["subroot"], root=further["root"])


def siblings(tree: list[list[str]], leaf: int) -> Iterator[tuple[str, str]]:
    """The digests before and after the leaf's node in its run, level by level."""
    for nodes in tree[:-1]:
        first = leaf - leaf % FAN_OUT
        yield "".join(nodes[first:leaf]), "".join(nodes[leaf + 1:first + FAN_OUT])
        leaf //= FAN_OUT
