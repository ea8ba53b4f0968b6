"""Groups of documents that share most of their word shingles.

A document is the set of its five-word shingles.  Shingles are hashed to groups,
and the number in each group makes the document a point.  Two sets have at most the
sum of the smaller counts in common, so a tree of boxes over such points (an R-tree)
finds every document whose bound allows a link; what it finds is verified on the
sets themselves.

One tree over all documents would not scale.  Trees are built for cells instead:
each document has ``CELLS`` cells, each named by the exact shingles that fall into a
small share of all hash values.  Documents at the least similarity agree in a cell
with a chance of almost one half, so they meet in none of them less than once in ten
million times.

Within a cell only the best links of a spanning forest are passed on, so a group of
near copies never becomes all its pairs.  Links that the forest missed can only run
between two of the groups found, and a second pass looks for exactly those.

A cell of many members is dealt into parts by chance for the first pass.  Near copies
meet in many cells, each dealt anew, so together the parts connect them.  For the
second pass such a cell is cut into blocks in the order of the groups.  Two blocks
meet if they hold different groups and their boxes allow a link, each pair in a
search of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txvigil.llm.components import connected_components
from txvigil.llm.store import HashFilter, join_marks, stored, text_batches, with_row_key
from txvigil.llm.text import Texts, mix, span_hashes

SHINGLE = 5
BATCH = 1 << 20  # bytes of text at a time
SHARE = 80  # least similarity in per cent
CELLS = 32
POINT = 256  # coordinates of a small set; others have one for every PER_COORDINATE shingles
PER_COORDINATE = 4
SEARCHED = 1 << 23  # coordinates that one search holds
LEAF = 32
MOST = 2048  # members that are searched together
LOTS = 16  # tasks that compare the boxes of one cell
_SEEDS = [np.uint64(x) for x in (0x8CB92BA72F3D8DD7, 0xABC98388FB8FAC03, 0x9E3779B97F4A7C15)]


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, one text after the other and ascending, and
    where each text's begin.  A text with fewer words has its whole sequence."""
    at, hashes = texts.windows(SHINGLE)
    owner = texts.text_of_word[at]
    few = np.flatnonzero((texts.n_words > 0) & (texts.n_words < SHINGLE))
    hashes = np.concatenate([hashes, span_hashes(texts.word_hashes, texts.first_word[few], texts.first_word[few + 1])])
    owner = np.concatenate([owner, few])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])][: len(hashes)]
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _cells(shingles: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Owner and name of every cell.

    A cell takes the shingles in 1 of ``2**level`` parts of the hash values, about
    two of them.  Documents a little above the size at which the level changes also
    have the cells of the level below, where slightly smaller ones are.
    """
    size = np.diff(bounds)
    level = np.maximum(np.floor(np.log2(np.maximum(size, 1) / 1.5)), 0).astype(np.int64)
    lower = np.maximum(np.floor(np.log2(np.maximum(size * SHARE / 100, 1) / 1.5)), 0).astype(np.int64)
    owner = np.repeat(np.arange(len(size)), size)
    owners, names = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    divisions = mix(np.arange(CELLS, dtype=np.uint64) + _SEEDS[0])
    for which, used in ((level, size > 0), (lower, (size > 0) & (lower < level))):
        rows = used[owner]
        own, value = owner[rows], shingles[rows]
        for first in range(CELLS):  # small sets divide anew after each 2**level cells
            rows = first % (1 << np.minimum(which, 5))[own] == 0
            if not rows.any():
                continue
            own_now, value_now = (own, value) if first == 0 else (own[rows], value[rows])
            depth = which[own_now]
            part = mix(value_now ^ divisions[first]) & ((np.uint64(1) << depth.astype(np.uint64)) - np.uint64(1))
            inside = part < np.uint64(CELLS)
            cell = own_now[inside] * CELLS + first + part[inside].astype(np.int64)
            order = np.argsort(cell, kind="stable")
            cell = cell[order]
            if not len(cell):
                continue
            head = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
            total, cell = np.add.reduceat(mix(value_now[inside][order] + _SEEDS[1]), head), cell[head]
            of = cell // CELLS
            owners.append(of)
            names.append(mix(total + mix((cell % CELLS + which[of] * 64).astype(np.uint64))))
    return np.concatenate(owners), np.concatenate(names)


def count_points(shingles: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """The shingles of each set, counted in groups of hash values.

    The number of groups is a power of two times ``POINT`` and grows with the set, so
    that sets with little in common also have little in common by their counts.
    """
    size = np.diff(bounds)
    groups = POINT << np.ceil(np.log2(np.maximum(size / (POINT * PER_COORDINATE), 1))).astype(np.int64)
    out = np.empty(len(size), object)
    for width in np.unique(groups).tolist():
        which = np.flatnonzero(groups == width)
        own = np.concatenate([shingles[bounds[k] : bounds[k + 1]] for k in which])
        row = np.repeat(np.arange(len(which)), size[which])
        counts = np.bincount(row * width + (own % np.uint64(width)).astype(np.int64), minlength=len(which) * width)
        out[which] = [c.astype("<u2").tobytes() for c in counts.reshape(-1, width)]
    return out.tolist()


def stacked(points: list[bytes]) -> np.ndarray:
    """Points as rows with the coordinates of the smallest one.  Larger ones are
    folded, which keeps the bound on what two sets have in common."""
    width = min(map(len, points)) // 2
    while width > POINT and width * len(points) > SEARCHED:
        width //= 2
    return np.stack([np.frombuffer(p, "<u2").reshape(-1, width).sum(axis=0, dtype=np.int32) for p in points])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches, BATCH):
        texts = Texts.of(batch.column("text"), lower=True)
        shingles, bounds = shingle_sets(texts)
        n = len(texts)
        size = np.diff(bounds)
        sums = np.r_[np.uint64(0), np.cumsum(mix(shingles + _SEEDS[2]))]
        key = mix((sums[bounds[1:]] - sums[bounds[:-1]]) + size.astype(np.uint64))
        of, names = _cells(shingles, bounds)
        order = np.argsort(of, kind="stable")
        cells = pa.ListArray.from_arrays(pa.array(np.searchsorted(of[order], np.arange(n + 1)).astype(np.int32)), pa.array(names[order].view(np.int64)))
        points = pa.array(count_points(shingles, bounds), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("_at"), batch.column("_row"), pa.array(size), pa.array(key.view(np.int64)), points, cells], names=["_at", "_row", "size", "key", "point", "cells"])


def needed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least overlap at which sets of these sizes link."""
    return -(-SHARE * (a + b) // (100 + SHARE))


class Tree:
    """Points in leaves of similar size, each with the box of its largest counts."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.points, self.sizes = points, sizes
        self.starts = np.arange(0, len(points), LEAF)
        self.boxes = np.maximum.reduceat(points, self.starts)
        self.small = np.minimum.reduceat(sizes, self.starts)

    def search(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Points that may link with point ``k``, and the bounds on similarity."""
        bound = np.minimum(self.boxes, self.points[k]).sum(axis=1)
        leaves = np.flatnonzero(bound >= needed(self.small, self.sizes[k]))
        at = (self.starts[leaves][:, None] + np.arange(LEAF)).ravel()
        at = at[at < len(self.points)]
        common = np.minimum(self.points[at], self.points[k]).sum(axis=1)
        good = common >= needed(self.sizes[at], self.sizes[k])
        at, common = at[good], common[good]
        return at, common / (self.sizes[at] + self.sizes[k] - common)


def forest(tree: Tree) -> list[tuple[int, int]]:
    """The most similar links that connect all points a bound allows to connect."""
    n = len(tree.points)
    best, source, waiting, links = np.zeros(n), np.full(n, -1), np.ones(n, bool), []
    for _ in range(n):
        k = int(np.where(waiting, best, -1).argmax())
        if source[k] >= 0:
            links.append((k, int(source[k])))
        waiting[k] = False
        at, likeness = tree.search(k)
        better = waiting[at] & (likeness > best[at])
        best[at[better]], source[at[better]] = likeness[better], k
    return links


def across(tree: Tree, groups: np.ndarray) -> list[tuple[int, int]]:
    """All links that a bound allows between different groups."""
    found = []
    for k in range(len(groups)):
        at, _ = tree.search(k)
        found += [(k, int(j)) for j in at[(at < k) & (groups[at] != groups[k])]]
    return found


def _pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Possible links from members sorted by cell; a cell may span two frames."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        last = frame["cell"].searchsorted(frame["cell"].iloc[-1]) if len(frame) else 0
        yield _cell_pairs(frame[:last])
        rest = frame[last:]
    if rest is not None:
        yield _cell_pairs(rest)


def _cell_pairs(frame: pd.DataFrame) -> pd.DataFrame:
    cell, key, size, group = (frame[c].to_numpy() for c in ("cell", "key", "size", "component"))
    edges = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1], True]) if len(cell) else np.zeros(1, int)
    found: set[tuple[int, int]] = set()
    for a, b in zip(edges, edges[1:], strict=False):
        if b - a == 2 and (min(key[a], key[a + 1]), max(key[a], key[a + 1])) in found:
            continue
        tree = Tree(stacked(frame["point"].iloc[a:b].tolist()), size[a:b])
        first_pass = group[a] == -1 and (group[a:b] == -1).all()
        found |= {tuple(sorted((int(key[a + i]), int(key[a + j])))) for i, j in (forest(tree) if first_pass else across(tree, group[a:b]))}
    table = np.array(sorted(found), np.int64).reshape(-1, 2)
    return pd.DataFrame({"a": table[:, 0], "b": table[:, 1]})


def split_cells(members: DataFrame, large: DataFrame, most: int) -> DataFrame:
    """``members`` with the cells in ``large`` (``cell`` and ``n``) dealt into parts of
    about half of ``most`` members, each a cell of its own."""
    part = F.pmod(F.xxhash64("key", "cell"), F.ceil(2 * F.col("n") / most))
    cell = F.when(F.col("n").isNull(), F.col("cell")).otherwise(F.xxhash64("cell", part))
    return members.join(F.broadcast(large), "cell", "left").withColumn("cell", cell).drop("n")


def block_pairs(members: DataFrame, most: int) -> DataFrame:
    """Cells of at most ``most`` members in which all members of one cell of
    ``members`` meet that a box allows to link and that are in different groups.

    ``members`` has ``cell``, ``key``, ``component``, ``size`` and ``point``.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for cell, own in frame.groupby("cell", sort=False):
                for start in range(0, len(own), most // 2):
                    block = own.iloc[start : start + most // 2]
                    box = stacked(block["point"].tolist()).max(axis=0).astype("<u2")
                    keys, groups = block["key"].to_numpy(), block["component"].to_numpy()
                    rows.append((cell, keys[0], groups.min(), groups.max(), block["size"].min(), box.tobytes(), keys, groups))
            yield pd.DataFrame(rows, columns=["cell", "block", "low", "high", "least", "box", "keys", "components"])

    order = ["cell", "component", "size", "key"]
    ordered = members.repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = stored(ordered.mapInPandas(cut, "cell long, block long, low long, high long, least long, box binary, keys array<long>, components array<long>"), "cell-blocks")

    @F.pandas_udf("boolean")
    def allowed(a: pd.Series, b: pd.Series, least_a: pd.Series, least_b: pd.Series) -> pd.Series:
        common = np.array([np.minimum(*stacked([x, y])).sum() for x, y in zip(a, b, strict=True)], np.int64)
        return pd.Series(common >= needed(least_a.to_numpy(), least_b.to_numpy()))

    one = blocks.select("cell", "block", "low", "high", "least", "box", F.pmod(F.xxhash64("block"), F.lit(LOTS)).cast("int").alias("lot"))
    other = blocks.select("cell", *(F.col(c).alias(f"{c}_2") for c in ("block", "low", "high", "least", "box")), F.explode(F.sequence(F.lit(0), F.lit(LOTS - 1))).alias("lot"))
    met = one.join(other, ["cell", "lot"]).where("block <= block_2 and least(low, low_2) < greatest(high, high_2)")
    pairs = met.where(allowed("box", "box_2", "least", "least_2")).select("cell", F.xxhash64("cell", "block", "block_2").alias("pair"), F.explode(F.array_distinct(F.array("block", "block_2"))).alias("block"))
    filled = pairs.join(blocks.select("cell", "block", F.arrays_zip("keys", "components").alias("members")), ["cell", "block"])
    return filled.select(F.col("pair").alias("cell"), F.explode("members").alias("m")).select("cell", F.col("m.keys").alias("key"), F.col("m.components").alias("component"))


def near_duplicate_groups(docs: DataFrame, most: int = MOST) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``_row`` of every row, and
    ``_keeper``: the ``_row`` of the one document that stands for its group.

    A to Z count as small letters.  Two documents link if they share ``SHARE`` per
    cent of their joint shingles; ``component_id`` is the smallest id that links
    reach.  A text that is null or has no word has no shingles and links with
    nothing.  A null id counts as the smallest of all and stays null.  ``most``
    bounds the documents that one search holds; the groups do not depend on it.
    """
    docs = with_row_key(docs.select("doc_id", "text")).select("_at", "_row", "text")
    described = stored(docs.mapInArrow(_describe, "_at long, _row long, size long, key long, point binary, cells array<long>"), "shingle-points")
    classes = described.where("size > 0").groupBy("key").agg(F.min(F.struct("_at", "_row")).alias("head")).select("key", "head", "head._row")
    placed = described.select("key", F.explode("cells").alias("cell"))
    shared = placed.groupBy("cell").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high").select("cell")
    members = stored(placed.where(HashFilter(shared, "cell").column("cell")).distinct().join(shared, "cell"), "shingle-cells")
    met = HashFilter(members, "key").column("key")
    points = stored(described.where(met).select("key", "size", "point").dropDuplicates(["key"]), "cell-points")
    large = stored(members.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most), "large-cells")
    unknown = split_cells(members, large, most).withColumn("component", F.lit(-1).cast("long"))

    def possible(rows: DataFrame) -> DataFrame:
        met = rows.join(points, "key").select("cell", "key", "size", "component", "point").repartition("cell").sortWithinPartitions("cell", "size", "key")
        return stored(met.mapInPandas(_pairs, "a long, b long").distinct(), "possible-links")

    def verified(pairs: DataFrame) -> DataFrame:
        ends = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct().join(classes, "key").select("_row", "key")
        wanted = HashFilter(ends, "_row")

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_batches(batches, BATCH):
                batch = batch.filter(pa.array(wanted(batch.column("_row").to_numpy().view(np.uint64))))
                shingles, bounds = shingle_sets(Texts.of(batch.column("text"), lower=True))
                sets = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("_row"), sets], names=["_row", "shingles"])

        sets = stored(docs.select("_row", "text").mapInArrow(read, "_row long, shingles array<long>").join(ends, "_row").dropDuplicates(["key"]).select("key", "shingles"), "shingle-sets")

        @F.pandas_udf("boolean")
        def link(a: pd.Series, b: pd.Series) -> pd.Series:
            def linked(x: np.ndarray, y: np.ndarray) -> bool:
                common = len(x) + len(y) - len(np.union1d(x, y))
                return 100 * common >= SHARE * (len(x) + len(y) - common)

            return pd.Series([linked(x, y) for x, y in zip(a, b, strict=True)], dtype=bool)

        met = pairs.join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("x")), "a").join(sets.select(F.col("key").alias("b"), F.col("shingles").alias("y")), "b")
        return stored(met.where(link("x", "y")).select("a", "b"), "verified-links")

    links = verified(possible(unknown))
    groups = connected_components(links).withColumnRenamed("id", "key")
    grouped = members.join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    mixed = grouped.groupBy("cell").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("cell")
    again = grouped.join(mixed.join(large, "cell", "left_anti"), "cell")
    if not large.isEmpty():
        crowded = grouped.join(F.broadcast(large.select("cell").join(mixed, "cell")), "cell")
        again = again.unionByName(block_pairs(crowded.join(points, "key"), most))
    more = verified(possible(again))
    if not more.isEmpty():
        known = groups.select(F.col("key").alias("a"), F.col("component").alias("b"))
        groups = connected_components(known.unionByName(more)).withColumnRenamed("id", "key")
    whole = classes.join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    heads = whole.groupBy("component").agg(F.min("head").alias("first"))
    found = described.select("_at", "_row", "size", "key").join(whole.join(heads, "component").select("key", "first"), "key", "left")
    own = lambda c: F.when(F.col(c) != -(2**63), F.col(c))
    return found.select(
        own("_at").alias("doc_id"), F.col("size").alias("n_shingles"),
        F.when(F.col("size") == 0, own("_at")).otherwise(own("first._at")).alias("component_id"),
        "_row", F.when(F.col("size") == 0, F.col("_row")).otherwise(F.col("first._row")).alias("_keeper"),
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents whose group another one stands for: the
    smallest id stays.  Of rows with the same id and text, one stays.  Documents
    without words stay."""
    keyed = with_row_key(docs).drop("_at")
    rows = near_duplicate_groups(docs).groupBy("_row").agg(F.count(F.lit(1)).alias("_n"), F.min("_keeper").alias("_keeper"))
    marks = stored(rows.where("_n > 1 or _keeper <> _row"), "near-duplicates")
    joined = join_marks(keyed, marks, "_row")
    once = joined.where("_n is null").select(docs.columns)
    again = joined.where("_n > 1 and _keeper = _row").dropDuplicates(["_row"]).select(docs.columns)
    return once.unionByName(again)
