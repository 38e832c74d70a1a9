"""A Merkle tree over a dataset: one root for all rows, and a proof for every row.

Each row is a leaf. The leaves of a group are hashed upwards in runs of ``fanout``
nodes until one is left, the group's root; the roots of all groups form a tree of
their own. A row is checked by hashing it together with its siblings up to the root.

An aligned block of nodes is one row of a table and keeps each level as a single
string of hex digests, 64 characters a node. Parents are hashes of substrings, and
the siblings of a node are the substrings beside it. The roots of the blocks are
the nodes of the next, much smaller, table of blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import stage
from ledgerline.llm.places import same_values, with_places

DIGEST = 64  # hex characters of a SHA-256
SIBLINGS = "array<struct<before: string, after: string>>"
# The fields of a document that its leaf covers.
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


@dataclass(frozen=True)
class Shape:
    """``fanout`` nodes have one parent; a block holds ``levels`` levels below its root."""

    fanout: int = 2
    levels: int = 10

    @property
    def width(self) -> int:
        return self.fanout**self.levels


def leaf_hash(fields: Sequence[Column]) -> Column:
    """SHA-256 over the fields, each ``-`` when null, else its length in bytes, ``:`` and its text."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _nodes(level: Column, first: Column, count: Column) -> Column:
    """``count`` digests of a level from node ``first`` on; nodes past the end are left out."""
    return F.substring(level, (first * DIGEST + 1).cast("int"), (count * DIGEST).cast("int"))


def _parents(level: Column, fanout: int) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / (DIGEST * fanout)).cast("int"))
    hashes = F.transform(runs, lambda run: F.sha2(_nodes(level, run * fanout, F.lit(fanout)), 256))
    return F.array_join(hashes, "").cast("binary")


def _heights(tree_rows: Column, shape: Shape) -> Column:
    """The widths (1, fanout, ...) of the nodes on each level below the root of a block."""
    widths = [shape.fanout**level for level in range(shape.levels)]
    return F.filter(F.array(*[F.lit(width).cast("long") for width in widths]), lambda width: width < tree_rows)


def _blocks(nodes: DataFrame, shape: Shape) -> DataFrame:
    """Blocks of ``nodes`` (tree, tree_rows, place, node, item) with all their ``levels``."""
    block = F.floor(F.col("place") / shape.width).cast("long")
    grouped = nodes.groupBy("tree", "tree_rows", block.alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", "node", "item"))).alias("nodes")
    )
    # Bytes, as a substring of text is searched for from its start.
    lowest = F.array_join(F.transform("nodes", lambda n: n["node"]), "").cast("binary")
    levels = F.aggregate(
        _heights(F.col("tree_rows"), shape),
        F.array(lowest),
        lambda done, _: F.array_append(done, _parents(F.element_at(done, -1), shape.fanout)),
    )
    return grouped.withColumn("levels", levels)


def _climb(nodes: DataFrame, shape: Shape) -> DataFrame:
    """Blocks with the siblings ``above`` their root and the ``top`` of their tree."""
    blocks = stage(_blocks(nodes, shape), "manifest_blocks")
    root = F.element_at("levels", -1).cast("string")
    if (blocks.agg(F.max("tree_rows")).first()[0] or 0) <= shape.width:
        return blocks.withColumns({"above": F.array().cast(SIBLINGS), "top": root})
    roots = blocks.select(
        "tree",
        F.ceil(F.col("tree_rows") / shape.width).cast("long").alias("tree_rows"),
        F.col("block").alias("place"),
        root.alias("node"),
        F.lit(None).cast("string").alias("item"),
    )
    upper = _members(_climb(roots, shape), shape).select(
        F.col("tree").alias("upper_tree"), F.col("place").alias("upper_place"), F.col("siblings").alias("above"), "top"
    )
    return blocks.join(upper, same_values(blocks, upper, {"tree": "upper_tree", "block": "upper_place"})).drop(
        "upper_tree", "upper_place"
    )


def _members(blocks: DataFrame, shape: Shape) -> DataFrame:
    """One row per node of the blocks, with its ``siblings`` on every level up to the top."""

    def siblings(place: Column) -> Column:
        def beside(width: Column, level: Column) -> Column:
            at = F.floor((place % shape.width) / width)
            run = at - at % shape.fanout
            nodes = F.get("levels", level)
            return F.struct(
                _nodes(nodes, run, at - run).cast("string").alias("before"),
                _nodes(nodes, at + 1, run + shape.fanout - 1 - at).cast("string").alias("after"),
            )

        return F.transform(_heights(F.col("tree_rows"), shape), beside)

    nodes = F.transform(
        "nodes",
        lambda n: F.struct(
            n["place"].alias("place"), n["node"].alias("node"), n["item"].alias("item"), siblings(n["place"]).alias("own")
        ),
    )
    return blocks.select("tree", "top", "above", F.inline(nodes)).select(
        "tree", "top", "place", "node", "item", F.concat("own", "above").alias("siblings")
    )


def fold(node: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(siblings, node, lambda at, s: F.sha2(F.concat(s["before"], at, s["after"]), 256))


def proof_hash(siblings: Column) -> Column:
    """One digest for all siblings, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def manifest(
    docs: DataFrame,
    received: Mapping[str, str] | None = None,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group: str = "lang",
    key: str = "doc_id",
    shape: Shape = Shape(),
) -> DataFrame:
    """Leaf, group root, dataset root and proof of every row, and whether the row as received fits.

    ``received`` names, for fields that came back from a copy of the dataset, the
    column with the value to check; all other fields are taken as they are. Returns
    ``key``, ``leaf``, ``subroot``, ``root``, ``siblings``, ``proof_sha256``,
    ``folded_root`` (from the row as received) and ``verified``.

    Leaves of a group ascend by key, nulls first. Rows that repeat a key ascend by
    leaf, so that equal data give equal roots. Null groups are a group of their own,
    before all others. Other columns are ignored; an empty table gives no rows.
    """
    received = received or {}
    leaf = leaf_hash([F.col(name) for name in fields])
    unchanged = F.lit(True)
    for name, column in received.items():
        unchanged &= F.col(name).eqNullSafe(F.col(column))
    as_received = leaf_hash([F.col(received.get(name, name)) for name in fields])
    leaves = stage(
        docs.select(
            F.col(group).alias("tree"),
            F.col(key).alias("key"),
            leaf.alias("node"),
            F.when(~unchanged, as_received).alias("changed"),
        ),
        "manifest_leaves",
    )
    ordered = with_places(leaves, [F.asc_nulls_first("key"), F.asc("node")], "tree", "manifest_order")
    nodes = ordered.select(
        "tree", F.col("group_rows").alias("tree_rows"), "place", "node", F.struct("key", "changed").alias("item")
    )
    blocks = _climb(nodes, shape)

    roots = blocks.where("block = 0").select(F.struct("tree").alias("item"), F.col("top").alias("node"))
    groups = with_places(roots, [F.asc_nulls_first("item.tree")], name="manifest_groups").select(
        F.lit(0).alias("tree"), F.col("group_rows").alias("tree_rows"), "place", "node", "item"
    )
    groups = _members(_climb(groups, shape), shape).select(
        F.col("item.tree").alias("group"), F.col("siblings").alias("group_siblings"), F.col("top").alias("root")
    )
    with_root = blocks.join(groups, same_values(blocks, groups, {"tree": "group"}))
    rows = _members(
        with_root.withColumns(
            {"above": F.concat("above", "group_siblings"), "top": F.struct(F.col("top").alias("subroot"), "root")}
        ),
        shape,
    )
    return rows.select(
        F.col("item.key").alias(key),
        F.col("node").alias("leaf"),
        "top.subroot",
        "top.root",
        "siblings",
        proof_hash(F.col("siblings")).alias("proof_sha256"),
        fold(F.coalesce("item.changed", "node"), F.col("siblings")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
