"""Merkle manifest of a dataset: one hash for all rows, and for each row the proof that it belongs to it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Children of a node, and levels of the tree that are nested in one row: 4,096 leaves.
FANOUT, LEVELS = 8, 4
BLOCK = FANOUT**LEVELS


def row_digest(values: Sequence[str | Column]) -> Column:
    """SHA-256 over the values as text, each behind its length in bytes; NULL is ``-``."""
    parts = []
    for value in values:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def numbered(rows: DataFrame, group: str, order: Sequence[Column]) -> DataFrame:
    """Rows with their ``position`` (from 0) in the order of their ``group`` and the group's ``size``.

    Rows are sorted in ranges. What one range holds of a group is counted, so the position
    is a row's place in its range plus the counts of the ranges before; a group of any size
    spreads over many tasks. ``group`` must not be NULL.
    """
    keys = [F.col(group), *order]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    placed = placed.withColumn("_range", F.shiftright("_at", 33)).checkpoint()
    runs = placed.groupBy(group, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = W.partitionBy(group).orderBy("_range").rowsBetween(W.unboundedPreceding, -1)
    runs = runs.select(
        group, "_range", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(W.partitionBy(group)).alias("size"),
    )
    return placed.join(runs, [group, "_range"]).withColumn("position", F.col("_at") + F.col("_shift")).drop("_at", "_range", "_shift")


def _several(level: int) -> Column:
    """Whether a tree over ``size`` leaves has more than one node ``level`` levels above them."""
    return F.col("size") > FANOUT**level


def nest(nodes: DataFrame) -> DataFrame:
    """Blocks of up to 4,096 neighbours as one nested ``node`` each.

    ``nodes`` hold ``tree``, ``position``, ``size`` and ``node``, a struct that starts with
    the position and a ``hash``. Each step groups away the last digit of the position: up to
    eight neighbours become the children of a new node, which hashes their hashes. Rows
    of a block lie in one partition from the start, so only the first step shuffles.
    """
    blocks = nodes.withColumn("block", F.floor(F.col("position") / BLOCK)).repartition("tree", "block")
    for level in range(LEVELS):
        parent = F.floor(F.col("position") / FANOUT)
        children = F.sort_array(F.collect_list("node"))
        blocks = blocks.withColumn("position", parent).groupBy("tree", "block", "size", "position").agg(children.alias("children"))
        joined = F.sha2(F.concat_ws("", F.col("children.hash")), 256)
        own = F.when(_several(level), joined).otherwise(F.col("children")[0]["hash"])
        blocks = blocks.select("tree", "block", "size", "position", F.struct("position", own.alias("hash"), "children").alias("node"))
    return blocks.drop("position")


def unfold(blocks: DataFrame) -> DataFrame:
    """One row per leaf ``node`` of nested blocks; ``path`` gains the siblings met on the way down."""
    kept = [c for c in blocks.columns if c not in ("node", "path")]
    for level in reversed(range(LEVELS)):
        hashes = F.col("node.children.hash")

        def step(child: Column, at: Column) -> Column:
            left, right = F.slice(hashes, F.lit(1), at), F.slice(hashes, at + 2, F.lit(FANOUT))
            return F.struct(child.alias("node"), F.struct(F.concat_ws("", left).alias("left"), F.concat_ws("", right).alias("right")).alias("step"))

        opened = blocks.select(*kept, "path", F.explode(F.transform("node.children", step)).alias("_child"))
        path = F.when(_several(level), F.concat(F.array("_child.step"), "path")).otherwise(F.col("path"))
        blocks = opened.select(*kept, path.alias("path"), F.col("_child.node").alias("node"))
    return blocks


def _no_steps() -> Column:
    return F.array().cast("array<struct<left:string,right:string>>")


def climb(nodes: DataFrame, largest: int) -> DataFrame:
    """``tree``, ``position``, ``path`` and ``top`` hash for every node of trees with up to ``largest`` of them."""
    blocks = nest(nodes)
    if largest <= BLOCK:
        blocks = blocks.withColumns({"top": F.col("node.hash"), "path": _no_steps()})
    else:
        blocks = blocks.checkpoint()
        blocks = blocks.join(climb(_as_nodes(blocks), -(-largest // BLOCK)).withColumnRenamed("position", "block"), ["tree", "block"])
    return unfold(blocks).select("tree", F.col("node.position").alias("position"), "path", "top")


def _as_nodes(blocks: DataFrame) -> DataFrame:
    """Nested blocks as the leaves of the tree above them."""
    return blocks.select(
        "tree", F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"),
        F.struct(F.col("block").alias("position"), F.col("node.hash").alias("hash")).alias("node"),
    )


def manifest(rows: DataFrame, key: str, group: str, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Every row's ``leaf`` hash, its group's ``subroot``, the dataset's ``root`` and the ``path`` between them.

    A leaf hashes the ``fields`` of a row. Leaves of a ``group`` ascend by ``key``; as long
    as several nodes remain, every eight neighbours (the last run may be shorter) become
    the hash of their hashes. The groups' subroots, ordered by group, give the root in the
    same way. ``path`` lists the siblings of each level from the leaf to the root, as the
    text of the hashes to the ``left`` and to the ``right``. The result has ``key`` and the
    columns in ``keep`` besides.

    NULL is a value of its own in fields, group and key, and comes first. Rows that repeat
    a key are ordered by their leaf; full copies are leaves of their own. Texts count
    whole. An empty table gives no rows. Columns that aren't named play no part.

    A nested block joins the few hashes above it as one row; from there on leaves are
    unfolded without a join.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = rows.select(
        tree.alias("tree"), F.col(group).alias("member"), F.col(key).alias("key"), row_digest(fields).alias("hash"),
        F.struct(*keep).alias("kept") if keep else F.lit(None).alias("kept"),
    )
    leaves = numbered(leaves, "tree", [F.col("key").asc_nulls_first(), F.col("hash")])
    node = F.struct("position", "hash", "key", "kept", "member")
    blocks = nest(leaves.select("tree", "position", "size", node.alias("node"))).checkpoint()
    largest = blocks.agg(F.max("size")).first()[0] or 0

    below = climb(_as_nodes(blocks), -(-largest // BLOCK)).withColumnRenamed("top", "subroot").checkpoint()
    member = blocks.where("block = 0").select("tree", F.expr("node" + ".children[0]" * LEVELS + ".member").alias("member"))
    subroots = below.where("position = 0").join(member, "tree").select(F.lit("").alias("all"), "tree", "member", "subroot")
    subroots = numbered(subroots, "all", [F.col("member").asc_nulls_first()]).checkpoint()
    nodes = subroots.select(F.col("all").alias("tree"), "position", "size", F.struct("position", F.col("subroot").alias("hash")).alias("node"))
    above = climb(nodes, subroots.count()).select("position", F.col("path").alias("above"), F.col("top").alias("root"))
    above = above.join(subroots.select("tree", "position"), "position").drop("position")

    tops = below.join(above, "tree").select("tree", F.col("position").alias("block"), F.concat("path", "above").alias("path"), "subroot", "root")
    found = unfold(blocks.join(tops, ["tree", "block"]))
    return found.select(
        F.col("node.key").alias(key), *[F.col("node.kept")[c].alias(c) for c in keep],
        F.col("node.hash").alias("leaf"), "subroot", "root", "path",
    )


def folded(leaf: str | Column, path: str | Column) -> Column:
    """The root that follows from a leaf and the siblings on its path; it differs if the leaf was altered."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda own, step: F.sha2(F.concat(step["left"], own, step["right"]), 256))


def siblings(path: str | Column) -> Column:
    """All hashes of a proof as one text, from the leaf's siblings to those of its subroot."""
    return F.concat_ws("", F.transform(path, lambda step: F.concat(step["left"], step["right"])))
