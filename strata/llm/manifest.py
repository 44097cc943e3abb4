"""A manifest that proves which records a dataset holds: a hash tree over all records, group by group.

Every record is a leaf. Within a group (a language, say) leaves are in the order
of their key, and eight neighbours at a time become one node until one is left,
the group's subroot. The subroots become the root in the same way. A record's
proof is what stands beside its nodes on the way up: whoever has the record and
the proof can compute the root, and any other record gives another one.

Leaves are dealt in blocks of 4096 neighbours. Each block is first reduced to its
top. Tops are nodes of a smaller tree, for which the same is done, up to the
root. Then, on the way down, each block meets the nodes that stand beside its
own path (two tables cogrouped by block), and one task finishes its subtree,
joins the proofs and folds the received leaves. No task sees more than a block.
"""

from __future__ import annotations

import math
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from strata.session import scratch_path

FANOUT = 8
ROWS_A_PART = 250_000

_NODES = "tree long, position long, size long, node string"
_PATHS = "tree long, block long, path array<string>, subroot string, root string, node string"


def record_hash(*columns: Column) -> Column:
    """The hex SHA-256 of a record: per value its length in bytes, a colon and the value, or a dash for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(nodes: list[str], size: int, height: int) -> list[list[str]]:
    """A block's nodes from below to its top. ``size`` counts the nodes of the whole tree: a larger tree goes on above."""
    levels = [nodes]
    while len(levels) <= height if size > FANOUT**height else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_hash("".join(below[i: i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def _beside(levels: list[list[str]], place: int) -> list[str]:
    """What stands to the left and to the right of a node's path, level by level."""
    path = []
    for nodes in levels[:-1]:
        first = place - place % FANOUT
        path += ["".join(nodes[first: place]), "".join(nodes[place + 1: first + FANOUT])]
        place //= FANOUT
    return path


def fold(leaf: str, path: list[str]) -> str:
    """The root that follows from a leaf and its proof."""
    for left, right in zip(path[::2], path[1::2], strict=True):
        leaf = _hash(left + leaf + right)
    return leaf


def _written(rows: DataFrame, name: str) -> DataFrame:
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _in_order(rows: DataFrame, *keys: str) -> DataFrame:
    """Written rows with their number in the order of the keys (from 0, nulls first) as ``position``, without one task for all."""
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_A_PART))
    rows = _written(rows.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).withColumn(
        "_at", F.monotonically_increasing_id()), "ordered").withColumn("_part", F.shiftright("_at", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each partition
    starts = rows.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return rows.join(F.broadcast(starts), "_part").withColumn(
        "position", F.col("_start") + F.col("_at").bitwiseAND(F.lit(2**33 - 1))).drop("_part", "_at", "_start")


def _whole_paths(nodes: pd.DataFrame, above: pd.DataFrame, height: int) -> list[list[str]]:
    """For each node of a block, in order, what stands beside it up to the root."""
    levels = _levels(nodes["node"].tolist(), int(nodes["size"].iloc[0]), height)
    rest = list(above["path"].iloc[0])
    return [_beside(levels, i) + rest for i in range(len(nodes))]


def _with_outer_nodes(nodes: DataFrame, largest: int, trees: int | None, height: int) -> PandasCogroupedOps:
    """Blocks of nodes, each beside the path from its top to the root.

    ``largest`` is the size of the largest tree. ``trees`` counts the groups;
    it is None for the one tree that joins their subroots.
    """
    block = FANOUT**height

    def top(nodes: pd.DataFrame) -> pd.DataFrame:
        """A block's top, as a node of the smaller tree above."""
        nodes = nodes.sort_values("position")
        tree, position, size = (int(nodes[c].iloc[0]) for c in ("tree", "position", "size"))
        return pd.DataFrame({"tree": [tree], "position": [position // block], "size": [math.ceil(size / block)],
                             "node": [_levels(nodes["node"].tolist(), size, height)[-1][0]]})

    nodes = nodes.withColumn("block", F.expr(f"position div {block}"))
    tops = nodes.select("tree", "block", "position", "size", "node").groupBy("tree", "block").applyInPandas(top, _NODES)
    if largest > block:
        above = _paths(tops, math.ceil(largest / block), trees, height)
    elif trees is None:
        above = tops.select("tree", F.col("position").alias("block"), F.array().cast("array<string>").alias("path"),
                            F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"), "node")
    else:
        subroots = tops.select(F.lit(-1).cast("long").alias("tree"), F.col("tree").alias("position"),
                               F.lit(trees).cast("long").alias("size"), "node")
        above = _paths(subroots, trees, None, height).select(
            F.col("block").alias("tree"), F.lit(0).cast("long").alias("block"), "path", F.col("node").alias("subroot"), "root", "node")
    return nodes.groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))


def _paths(nodes: DataFrame, largest: int, trees: int | None, height: int) -> DataFrame:
    """The path to the root of every node, which is the top of a block of the tree below."""

    def join(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("position")
        return pd.DataFrame({
            "tree": nodes["tree"], "block": nodes["position"], "path": _whole_paths(nodes, above, height),
            "subroot": above["subroot"].iloc[0], "root": above["root"].iloc[0], "node": nodes["node"]})

    return _with_outer_nodes(nodes, largest, trees, height).applyInPandas(join, _PATHS)


def prove_records(records: DataFrame, group: str, key: str, leaf: str, received: str, with_proofs: bool = False,
                  height: int = 4) -> DataFrame:
    """Build the tree over all records, and fold what was received for each of them up to the root.

    ``leaf`` names the column with each record's hash, ``received`` the one with
    the hash of the record to be verified. Returns key, leaf, subroot, root,
    proof_sha256 (the hash of all nodes of the proof, from below, left to right)
    and folded_root, which equals root only if the right record was received.
    ``with_proofs`` adds the proof itself: for each level what stands to the left
    of the path and to its right. A block has 8 ** ``height`` leaves.

    A null group is a group of its own, the first one. Within a group, records
    without a key come first, and equal keys are in the order of their hashes, so
    repeated rows are leaves of their own. An empty table has no root and no rows.
    """
    kind = dict(records.dtypes)[key]
    rows = _in_order(_written(records.select(
        F.col(f"`{group}`").alias("group"), F.col(f"`{key}`").alias("key"), F.col(f"`{leaf}`").alias("node"),
        F.col(f"`{received}`").alias("received")), "leaves"), "group", "key", "node", "received")
    trees = _in_order(_written(rows.groupBy("group").agg(F.min("position").alias("first"), F.count("*").alias("size")), "groups"), "first")
    trees = trees.select(F.col("group").alias("name"), "first", "size", F.col("position").alias("tree"))
    largest, number = trees.agg(F.coalesce(F.max("size"), F.lit(0)), F.count("*")).first()
    nodes = rows.join(trees, F.col("group").eqNullSafe(F.col("name"))).select(
        "tree", (F.col("position") - F.col("first")).alias("position"), "size", "node", "received", F.col("key").cast("string").alias("key"))

    def finish(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("position")
        paths = _whole_paths(nodes, above, height)
        out = pd.DataFrame({
            "key": nodes["key"], "leaf": nodes["node"], "subroot": above["subroot"].iloc[0], "root": above["root"].iloc[0],
            "proof_sha256": [_hash("".join(p)) for p in paths],
            "folded_root": [fold(leaf, p) for leaf, p in zip(nodes["received"], paths, strict=True)]})
        return out.assign(proof=paths) if with_proofs else out

    columns = "key string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    proven = _with_outer_nodes(nodes, largest, number, height).applyInPandas(finish, columns + ", proof array<string>" * with_proofs)
    return proven.withColumn("key", F.col("key").cast(kind))
