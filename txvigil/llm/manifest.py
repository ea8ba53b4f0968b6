"""A Merkle manifest: one digest for a whole dataset, and a short proof for every row.

Rows are the leaves of one tree for each part of the dataset, and the digests of
these trees are the leaves of a last one.  A level is built by a pivot: conditional
aggregates spread the children of each parent into ``fanout`` slot columns.  All slot
columns together give the parent's digest; without a child's own slot they give its
siblings.  Siblings are handed down from the root, so a document meets its proof in
the row of its parent and is never joined with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txvigil.llm.order import with_place
from txvigil.llm.store import stored

FANOUT = 16
PIECE = 1000  # rows of a part that look up its size together, so that a large part is no hot key
PATH = "array<struct<left: string, right: string>>"


def leaf_digest(columns: list[Column]) -> Column:
    """SHA-256 over all values, each led by its length in bytes so that none runs
    into the next; a null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts)), 256)


def _parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """One row for every ``fanout`` consecutive nodes of a tree, with a column for
    each slot."""
    slot = F.pmod("place", F.lit(fanout))
    slots = [F.max(F.when(slot == k, F.col("node"))).alias(f"slot_{k}") for k in range(fanout)]
    rows = nodes.groupBy("tree", "size", F.floor(F.col("place") / fanout).alias("place")).agg(*slots)
    digests = [F.col(f"slot_{k}.digest") for k in range(fanout)]
    return rows.withColumn("digest", F.sha2(F.concat_ws("", *digests), 256))


def _children(parents: DataFrame, paths: DataFrame, fanout: int) -> DataFrame:
    """The nodes in the slots of ``parents``, each with its path to the root: the
    digests to its left and right on every level."""
    digests = [F.col(f"slot_{k}.digest") for k in range(fanout)]
    slots = [
        F.struct(
            (F.col("place") * fanout + k).alias("place"),
            F.col(f"slot_{k}").alias("node"),
            F.struct(F.concat_ws("", *digests[:k]).alias("left"), F.concat_ws("", *digests[k + 1 :]).alias("right")).alias("step"),
        )
        for k in range(fanout)
    ]
    rows = parents.join(paths, ["tree", "place"]).select("tree", "subroot", "root", "path", F.explode(F.array(*slots)).alias("child"))
    rows = rows.where("child.node is not null")
    return rows.select("tree", "child.place", "child.node", "subroot", "root", F.concat(F.array("child.step"), "path").alias("path"))


def _grow(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels above ``nodes``, and the last node of each tree with its height."""
    levels, tops = [], []
    while True:
        tops.append(nodes.where("size = 1").select("tree", F.lit(len(levels)).alias("height"), "node.digest"))
        parents = stored(_parents(nodes.where("size > 1"), fanout), "manifest-level")
        if parents.isEmpty():
            break
        levels.append(parents)
        nodes = parents.select("tree", F.ceil(F.col("size") / fanout).alias("size"), "place", F.struct("digest").alias("node"))
    found = tops[0]
    for more in tops[1:]:
        found = found.unionByName(more)
    return levels, stored(found, "manifest-tops")


def _prove(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """Every node with its path, starting from those of the ``tops``."""
    paths = None
    for height in range(len(levels), -1, -1):
        own = tops.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("place"), "subroot", "root", "path")
        if not height:
            alone = nodes.where("size = 1").select("tree", "place", "node").join(own, ["tree", "place"])
            return alone if paths is None else paths.unionByName(alone)
        known = own if paths is None else paths.select(own.columns).unionByName(own)
        paths = _children(levels[height - 1], known, fanout)


def manifest(rows: DataFrame, part: str, order: list[str], digest: str, fanout: int = FANOUT) -> DataFrame:
    """All columns of ``rows`` and ``subroot``, ``root`` and ``path`` (columns of
    these names are replaced).

    The rows of each ``part`` are leaves in the order of ``order`` and then of
    ``digest``, the column with their digests.  While a tree has several nodes, each
    run of ``fanout`` becomes one, whose digest is that of theirs.  The last one is
    the part's ``subroot``, and a lone leaf its own.  The subroots make a tree in
    the same way, in byte order of ``part``, a null first; its last node is ``root``.
    Repeated rows are leaves of their own, and an empty table gives an empty result.
    """
    rows = rows.drop("subroot", "root", "path")
    # An order-preserving name for each part, also for null.
    tree = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    placed = with_place(rows.withColumn("_tree", tree), [F.col(c) for c in ("_tree", *order, digest)], "_place")
    placed = placed.withColumn("_piece", F.floor(F.col("_place") / PIECE))
    pieces = placed.groupBy("_tree", "_piece").agg(F.min("_place").alias("_least"), F.count(F.lit(1)).alias("_n"))
    trees = pieces.groupBy("_tree").agg(F.min("_least").alias("_first"), F.sum("_n").alias("size"))
    trees = pieces.select("_tree", "_piece").join(trees, "_tree")
    others = [c for c in rows.columns if c != digest]
    leaf = F.struct(F.col(digest).alias("digest"), F.struct(*others).alias("row"))
    leaves = placed.join(trees, ["_tree", "_piece"]).select(F.col("_tree").alias("tree"), "size", (F.col("_place") - F.col("_first")).alias("place"), leaf.alias("node"))
    levels, tops = _grow(leaves, fanout)

    parts = tops.count()
    last = with_place(tops.select(F.col("tree").alias("_tree"), "height", "digest"), [F.col("_tree")], "place")
    last = last.select(F.lit("").alias("tree"), F.lit(parts).cast("long").alias("size"), "place", F.struct("digest", "_tree", "height").alias("node"))
    last_levels, top = _grow(last, fanout)
    top = top.select("tree", "height", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    known = stored(_prove(last, last_levels, top, fanout).select(F.col("node._tree").alias("tree"), "node.height", F.col("node.digest").alias("subroot"), "root", "path"), "manifest-parts")
    proved = _prove(leaves, levels, known, fanout)
    return proved.select("node.row.*", F.col("node.digest").alias(digest), "subroot", "root", "path").select(*rows.columns, "subroot", "root", "path")


def siblings_digest(path: Column) -> Column:
    """One digest over all siblings on a path, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to.  It equals the manifest's if the row is
    unchanged."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))
