"""Merkle manifest of a table: one hash vouches for every row.

The rows of each group (a language, say) are the leaves of a tree in which up
to eight neighbours share a parent; the roots of the groups are the leaves of
one more tree, whose root stands for the whole table.

A tree is stored as aligned subtrees of four levels, one row each, so no task
and no group holds a whole tree.  Inside a subtree the nodes lie in van Emde
Boas order: it is split at half its height, first the top part and then the
parts below it from left to right, each laid out in the same way.  A path from
leaf to root therefore touches few memory blocks, whatever their size, and a
node's place follows from its depth and number by arithmetic alone.  The roots
of the subtrees are the leaves of the next layer of subtrees.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import staged

FANOUT = 8
BLOCK_LEVELS = 4  # of parents in a stored subtree: 4,096 leaves
TASK_BITS = 33  # of monotonically_increasing_id: the task's number stands above them
HEX = 64
PATH = "array<struct<before:string,after:string>>"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def node_digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values in a row: ``-`` for null, else the number of UTF-8
    bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(
        F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def subtree_nodes(levels: int) -> int:
    """Nodes of a full tree with so many levels of nodes."""
    return (FANOUT ** levels - 1) // (FANOUT - 1)


def addresses(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Places of the nodes ``index`` at ``depth`` (root: 0) in van Emde Boas
    order, in a tree with ``levels`` levels of nodes."""
    place = np.zeros(len(index), np.int64)
    while levels > 1:
        top = levels // 2
        if depth < top:
            levels = top
            continue
        part, index = np.divmod(index, FANOUT ** (depth - top))
        place += subtree_nodes(top) + part * subtree_nodes(levels - top)
        depth, levels = depth - top, levels - top
    return place


class Subtree:
    """Digests of an aligned subtree; ``heights`` counts its levels of parents."""

    def __init__(self, heights: int, n_leaves: int, nodes: bytes | None = None):
        self.heights = heights
        self.counts = [-(-n_leaves // FANOUT ** (heights - d)) for d in range(heights + 1)]
        size = subtree_nodes(heights + 1)
        self.nodes = (np.zeros((size, HEX // 2), np.uint8) if nodes is None
                      else np.frombuffer(nodes, np.uint8).reshape(size, HEX // 2))

    @classmethod
    def build(cls, leaves: list[str], heights: int) -> Subtree:
        tree = cls(heights, len(leaves))
        level = leaves
        for depth in range(heights, -1, -1):
            where = addresses(depth, np.arange(len(level)), heights + 1)
            tree.nodes[where] = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, HEX // 2)
            if depth:
                level = [node_digest(run) for run in tree.runs(depth)]
        return tree

    def runs(self, depth: int) -> list[str]:
        """Digests of the children of each node above ``depth``, joined."""
        where = addresses(depth, np.arange(self.counts[depth]), self.heights + 1)
        text = self.nodes[where].tobytes().hex()
        return [text[i:i + FANOUT * HEX] for i in range(0, len(text), FANOUT * HEX)]

    def root(self) -> str:
        return self.nodes[0].tobytes().hex()

    def paths(self, above: list[dict]) -> list[list[dict]]:
        """Siblings before and after each leaf and its ancestors, up to the
        subtree's root and then along ``above``."""
        paths = [above]
        for depth in range(1, self.heights + 1):
            runs = self.runs(depth)
            paths = [[{"before": run[:k], "after": run[k + HEX:]}, *path]
                     for run, path in zip(runs, paths) for k in range(0, len(run), HEX)]
        return paths


def fold(leaf: str, path: list[dict]) -> str:
    """The root that follows from a leaf and its siblings."""
    for step in path:
        leaf = node_digest(step["before"] + leaf + step["after"])
    return leaf


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Number the rows of each ``tree`` (``place``) and count them (``size``).

    Rows are sorted in ranges; only the counts per range are added up.
    """
    rows = staged(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("row", F.monotonically_increasing_id())
                  .withColumn("range", F.shiftright("row", TASK_BITS)), "sorted-leaves")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = staged(rows.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first")).select(
        "tree", "range", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size")), "leaf-counts")
    return rows.join(counts, ["tree", "range"]).withColumn("place", F.col("row") + F.col("shift")).drop(
        "row", "range", "shift")


def _subtrees(layer: int, levels: int):
    def build(key: tuple, leaves: pd.DataFrame) -> pd.DataFrame:
        leaves = leaves.sort_values("place")
        size, heights = int(leaves["size"].iloc[0]), -layer * levels
        while size > 1:
            size, heights = -(-size // FANOUT), heights + 1
        heights = min(heights, levels)
        tree = Subtree.build(leaves["leaf"].tolist(), heights)
        return pd.DataFrame({"tree": [key[0]], "block": [key[1]], "size": [leaves["size"].iloc[0]],
                             "heights": [heights], "n_leaves": [len(leaves)], "nodes": [tree.nodes.tobytes()],
                             "root": [tree.root()]})

    return build


def _layers(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """Subtrees over ``leaves`` (``tree``, ``place``, ``size``, ``leaf``), over
    their roots, and so on up to one subtree for each tree."""
    largest, layers, width = leaves.agg(F.max("size")).first()[0] or 0, [], FANOUT ** levels
    while not layers or largest > width ** len(layers):
        layers.append(staged(leaves.withColumn("block", F.floor(F.col("place") / width))
                             .select("tree", "block", "place", "size", "leaf").groupBy("tree", "block").applyInPandas(
            _subtrees(len(layers), levels), "tree string, block long, size long, heights int, n_leaves long, nodes binary, "
                                    "root string"), "subtrees"))
        leaves = layers[-1].where(F.col("size") > width ** len(layers)).select(
            "tree", F.col("block").alias("place"), "size", F.col("root").alias("leaf"))
    return layers


def _leaf_paths(subtrees: DataFrame, levels: int) -> DataFrame:
    """Paths of the leaves of subtrees that know their own; a leaf's place is
    the ``block`` of the layer below."""
    def expand(pdf: pd.DataFrame) -> pd.DataFrame:
        row = pdf.iloc[0]
        paths = Subtree(row["heights"], row["n_leaves"], row["nodes"]).paths(list(row["path"]))
        return pd.DataFrame({"tree": row["tree"], "block": row["block"] * FANOUT ** levels + np.arange(len(paths)),
                             "subroot": row["subroot"], "path": paths})

    return subtrees.groupBy("tree", "block").applyInPandas(
        expand, f"tree string, block long, subroot string, path {PATH}")


def _topmost(layer: DataFrame, number: int, levels: int) -> DataFrame:
    """The subtrees of a layer that end their tree."""
    width = FANOUT ** levels
    ends = layer.where(F.col("size") <= width ** (number + 1))
    return ends.where(F.col("size") > width ** number) if number else ends


def _downward(layers: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """Paths from each subtree of the lowest layer to the root of the table,
    given those of the trees (``tree``, ``subroot``, ``path``)."""
    paths = None
    for number in range(len(layers) - 1, -1, -1):
        highest = _topmost(layers[number], number, levels).select("tree", "block").join(tops, "tree")
        paths = highest if paths is None else highest.unionByName(paths)
        if number:
            paths = staged(_leaf_paths(layers[number].join(paths, ["tree", "block"]), levels), "subtree-paths")
    return paths


@dataclass
class Manifest:
    """``root`` of the table (None: no rows), its ``leaves`` (``tree``,
    ``block``, ``place`` and the columns given), the ``subtrees`` over them,
    and the ``paths`` from the subtrees to the root."""

    root: str | None
    leaves: DataFrame
    subtrees: DataFrame
    paths: DataFrame


def build_manifest(rows: DataFrame, group_col: str, id_col: str, leaf_col: str = "leaf",
                   levels: int = BLOCK_LEVELS) -> Manifest:
    """Hash trees over ``leaf_col``, one for each value of ``group_col``.

    Leaves ascend by id, nulls first, and by digest where ids repeat; groups
    ascend bytewise, null first.  ``levels`` of parents share a stored subtree.
    """
    group = F.col(group_col).cast("string")
    named = rows.select(F.when(group.isNull(), "-").otherwise(F.concat(F.lit("="), group)).alias("tree"),
                        F.col(id_col).alias("id"), F.col(leaf_col).alias("leaf"),
                        *[c for c in rows.columns if c not in (group_col, id_col, leaf_col)])
    leaves = staged(_placed(staged(named, "leaves"), "id", "leaf")
                    .withColumn("block", F.floor(F.col("place") / FANOUT ** levels)), "placed-leaves")
    layers = _layers(leaves, levels)
    subroots = reduce(DataFrame.unionByName, [_topmost(layer, i, levels).select("tree", "root")
                                              for i, layer in enumerate(layers)])
    subroots = staged(_placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"),
                                              F.col("root").alias("leaf")), "group"), "subroots")
    above = _layers(subroots, levels)
    top = above[-1].select("root").first()
    start = rows.sparkSession.createDataFrame([("", "", [])], f"tree string, subroot string, path {PATH}")
    groups = _leaf_paths(above[0].join(_downward(above, start, levels), ["tree", "block"]), levels)
    tops = groups.select(F.col("block").alias("place"), "path").join(
        subroots.select("place", F.col("group").alias("tree"), F.col("leaf").alias("subroot")), "place")
    paths = _downward(layers, staged(tops.select("tree", "subroot", "path"), "tree-paths"), levels)
    return Manifest(top and top["root"], leaves, layers[0], staged(paths, "block-paths"))


def audit(manifest: Manifest, received_col: str = "received") -> DataFrame:
    """Check the digest in ``received_col`` of every leaf against the root.

    Returns ``id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (hash of
    all siblings on the way up), ``folded_root`` (what the received digest and
    the stored siblings lead to) and ``verified``.
    """
    root = manifest.root

    def check(leaves: pd.DataFrame, subtree: pd.DataFrame) -> pd.DataFrame:
        row = subtree.iloc[0]
        paths = Subtree(row["heights"], row["n_leaves"], row["nodes"]).paths(list(row["path"]))
        leaves = leaves.sort_values("place")
        folded = [fold(leaf, path) for leaf, path in zip(leaves["received"], paths)]
        return pd.DataFrame({
            "id": leaves["id"], "leaf": leaves["leaf"], "subroot": row["subroot"], "root": root,
            "proof_sha256": [node_digest("".join(s["before"] + s["after"] for s in path)) for path in paths],
            "folded_root": folded, "verified": [f == root for f in folded]})

    leaves = manifest.leaves.select("tree", "block", "place", F.col("id").cast("string").alias("id"), "leaf",
                                    F.col(received_col).alias("received"))
    subtrees = manifest.subtrees.join(manifest.paths, ["tree", "block"])
    checked = leaves.groupBy("tree", "block").cogroup(subtrees.groupBy("tree", "block")).applyInPandas(
        check, "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
               "verified boolean")
    return checked.withColumn("id", F.col("id").cast(manifest.leaves.schema["id"].dataType))


def audited_documents(docs: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of ``docs`` by language and audit a damaged copy.

    In the copy, the text of every third document (by a checksum of its id) has
    lost its capitals A-Z.  Returns what ``audit`` does, the id as ``doc_id``.
    Null values have a digest of their own, equal rows keep one leaf each, and
    an empty table gives an empty result.
    """
    def digest(text: Column) -> Column:
        return row_digest(docs["doc_id"], docs["source"], docs["lang"], docs["n_chars"], text)

    damaged = F.crc32(F.coalesce(docs["doc_id"].cast("string"), F.lit("")).cast("binary")) % 3 == 0
    leaf = digest(docs["text"])
    received = F.when(damaged, digest(F.translate(docs["text"], UPPER, UPPER.lower()))).otherwise(leaf)
    rows = docs.select(docs["doc_id"], docs["lang"], leaf.alias("leaf"), received.alias("received"))
    return audit(build_manifest(rows, "lang", "doc_id", levels=levels)).withColumnRenamed("id", "doc_id")
