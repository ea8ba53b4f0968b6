"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txvigil.llm.store import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each ``a`` with its neighbours ``b`` and the smallest id among all of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(least, "a")


def _pairs(edges: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """Several pairs of columns of each row, as rows of ``a`` and ``b``."""
    return edges.select(F.inline(F.array(*(F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in pairs))))


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for every id in ``links``.

    ``links`` has the long columns ``a`` and ``b``, in any direction and number.
    In turn, every id links its larger neighbours and then its smaller ones to the
    smallest id around it.  After a number of rounds that grows with the logarithm
    of the links, each component is a star.
    """
    edges, before = stored(links.where("a <> b").select("a", "b").distinct(), "links"), None
    while True:
        large = _to_smallest(_pairs(edges, ("a", "b"), ("b", "a"))).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
        small = _pairs(_to_smallest(down), ("b", "m"), ("a", "m"))
        edges = stored(small.where("a <> b").distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            own = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            return own.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = state
