"""Sharding that keeps linked documents together and shard sizes even.

Documents with the same link value are neighbours.  Large groups of neighbours are
few, so they are placed first, one after the other: whole if any shard has room,
and otherwise over as few shards as possible.  Every other document starts with a
random shard as its label.  In every round, groups look at the labels of their
members and propose to gather in the shard where most are, if it has room.  Each
shard accepts proposals up to its room.  Then the documents that still wait take new
labels: where a shard has become too full for the group, they take the label that
most of their neighbours have in shards with room, or a new one if there is none.  What no shard could take whole is dealt out last, in order, to fill
every shard exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txvigil.llm.store import ranked, stored

LARGE = 8  # groups of more than one in so many rows of a shard are placed one by one


def fill_shards(sizes: list[int], room: list[int]) -> list[list[tuple[int, int]]]:
    """Place groups, given from large to small, and take their rows from ``room``.

    Each group gets the shards it goes to, each with the number of the group's rows
    that are placed by then.  A group is cut only if no shard can take it whole.
    """
    places = []
    for size in sizes:
        done, own = 0, []
        while done < size:
            fits = [s for s, free in enumerate(room) if free >= size - done]
            s = min(fits, key=room.__getitem__) if fits else max(range(len(room)), key=room.__getitem__)
            taken = min(room[s], size - done)
            done, room[s] = done + taken, room[s] - taken
            own.append((done, s))
        places.append(own)
    return places


def _position(ends: list[int], at: Column) -> Column:
    """The part that row ``at`` lies in, if parts end before ``ends``."""
    return F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= at))


def _accepted(wish: DataFrame, room: list[int]) -> DataFrame:
    """The proposals that fit, about from large to small.  Sums are made in buckets
    first, so that no task has all proposals of a shard."""
    keys = ["shard", "_level", "_bucket"]
    queue = wish.withColumns({"_level": -F.floor(F.log2("_size")), "_bucket": F.pmod(F.xxhash64("_block"), F.lit(64))})
    before = Window.partitionBy("shard").orderBy("_level", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = queue.groupBy(*keys).agg(F.sum("_size").alias("n")).select(*keys, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, 0)
    taken = queue.withColumn("_taken", F.sum("_size").over(inside)).join(starts, keys)
    return taken.where(F.col("_start") + F.col("_taken") <= F.get(F.array(*map(F.lit, room)), "shard")).select("_block", "shard", "_size")


def _relabelled(waiting: DataFrame, room: list[int]) -> DataFrame:
    """The labels of waiting groups after their members in shards that are too full
    have followed most of their neighbours in other shards.  ``waiting`` has one row
    for each group and label, so no group is held whole."""
    fits = F.col("_size") <= F.get(F.array(*map(F.lit, room)), "shard")
    most = waiting.groupBy("_block").agg(F.max(F.when(fits, F.struct("n", "shard"))).alias("_most"))
    moved = waiting.join(most, "_block").withColumn("shard", F.when(fits, F.col("shard")).otherwise(F.coalesce("_most.shard", "shard")))
    return moved.groupBy("_block", "_size", "shard").agg(F.sum("n").alias("n"))


def balanced_shards(docs: DataFrame, link: str, order: list[str], shards: int = 40, rounds: int = 4) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each
    shard) to every row; row counts of two shards differ by one at most.

    A null ``link`` has no neighbours.  ``order`` names columns that tell rows
    apart; rows equal in them are interchangeable.  The driver sees one number for
    each shard and round, and the sizes of the large groups, of which there are at
    most ``2 * LARGE`` for each shard.
    """
    total = docs.count()
    room = [total // shards + (s < total % shards) for s in range(shards)]
    sizes = stored(docs.where(F.col(link).isNotNull()).groupBy(link).agg(F.count(F.lit(1)).alias("_size")).where("_size > 1"), "shard-groups")
    is_large = F.col("_size") * LARGE > total // shards
    large = sizes.where(is_large).orderBy(F.desc("_size"), link).collect()
    places = fill_shards([r["_size"] for r in large], room)
    parts = T.ArrayType(T.StructType([T.StructField("end", T.LongType()), T.StructField("shard", T.IntegerType())]))
    table = docs.sparkSession.createDataFrame([(r[link], own) for r, own in zip(large, places, strict=True)], T.StructType([docs.schema[link], T.StructField("_parts", parts)]))
    known = docs.join(F.broadcast(table), link, "left").select(*docs.columns, "_parts")
    whole = known.where(F.size("_parts") == 1).select(*docs.columns, F.col("_parts")[0]["shard"].alias("shard"))
    cut = ranked(known.where(F.size("_parts") > 1), [link], order, "_place")
    cut = cut.select(*docs.columns, F.filter("_parts", lambda part: part["end"] > F.col("_place"))[0]["shard"].alias("shard"))

    others = known.where("_parts is null").select(docs.columns)
    linked = others.where(F.col(link).isNotNull()).join(sizes.where(~is_large), link, "left")
    block = F.when(F.col("_size").isNotNull(), F.xxhash64(link))
    marked = linked.select(*docs.columns, block.alias("_block"), "_size").unionByName(others.where(F.col(link).isNull()), allowMissingColumns=True)
    marked = stored(marked, "shard-blocks")
    start = F.pmod(F.xxhash64(*order), F.lit(shards)).cast("int")
    waiting = stored(marked.where("_block is not null").groupBy("_block", "_size", start.alias("shard")).agg(F.count(F.lit(1)).alias("n")), "shard-labels")
    settled = None
    for turn in range(rounds):
        fits = F.col("_size") <= F.get(F.array(*map(F.lit, room)), "shard")
        tie = F.xxhash64("_block", "shard", F.lit(turn))
        ends = [sum(room[: s + 1]) for s in range(shards)]
        new = _position(ends, F.pmod(F.xxhash64("_block", F.lit(turn)), F.lit(max(1, ends[-1])))).cast("int")
        best = waiting.groupBy("_block", "_size").agg(F.max(F.when(fits, F.struct("n", tie.alias("tie"), "shard"))).alias("w"))
        wish = best.select("_block", "_size", F.coalesce("w.shard", new).alias("shard"))
        accepted = stored(_accepted(wish, room), "shard-moves")
        for r in accepted.groupBy("shard").agg(F.sum("_size").alias("n")).collect():
            room[r.shard] -= r.n
        settled = accepted if settled is None else settled.unionByName(accepted)
        if turn + 1 < rounds:
            waiting = stored(_relabelled(waiting.join(accepted.select("_block"), "_block", "left_anti"), room), "shard-labels")
    gathered = marked.where("_block is not null").join(settled.select("_block", "shard"), "_block", "left")
    placed = stored(gathered.unionByName(marked.where("_block is null"), allowMissingColumns=True), "shard-members")
    rest = placed.where("shard is null").withColumn("_near", F.coalesce("_block", F.xxhash64(*order)))
    rest = ranked(rest, [], ["_near", *order], "_turn", together=["_near"], buckets=256)
    rest = rest.withColumn("shard", _position([sum(room[: s + 1]) for s in range(shards)], F.col("_turn")))
    columns = [*docs.columns, "shard"]
    done = placed.where("shard is not null").select(columns).unionByName(rest.select(columns)).unionByName(whole).unionByName(cut)
    return ranked(stored(done, "shard-members"), ["shard"], order, "slot")
