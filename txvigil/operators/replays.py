"""Replay removal on the reading side of the report topics.

Kafka producers retry, so a report can be published more than once.  Each
published record carries the identity of the source record it was built from
(``source_ref``, ``topic:partition:offset``); readers keep one copy per
``source_ref``: the earliest on the broker, ties to the least output
position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUT_ID = ("out_topic", "out_partition", "out_offset")


def drop_replays(feed: DataFrame, ref_col: str = "source_ref") -> DataFrame:
    """One record per source reference, with ``n_copies``.

    A grouped aggregate with ``min_by`` keeps the copy; Spark combines it on
    the map side, so replays of one reference never gather in one task.
    """
    order = F.struct("broker_ts", *OUT_ID)
    kept = feed.groupBy(ref_col).agg(
        F.min_by(F.struct(*OUT_ID, "broker_ts", "value"), order).alias("k"),
        F.count(F.lit(1)).alias("n_copies"),
    )
    return kept.select(ref_col, *[F.col(f"k.{c}").alias(c) for c in (*OUT_ID, "broker_ts", "value")], "n_copies")


def with_source_identity(feed: DataFrame, ref_col: str = "source_ref") -> DataFrame:
    """Add the source record's topic, partition and offset, read from its reference.
    Any other reference counts as a topic of its own."""
    part = r"^(.*):([0-9]{1,9}):([0-9]{1,18})$"
    ref = F.col(ref_col)
    known = ref.rlike(part)
    return feed.withColumns({
        "src_topic": F.when(known, F.regexp_extract(ref, part, 1)).otherwise(F.coalesce(ref, F.lit(""))),
        "src_partition": F.when(known, F.regexp_extract(ref, part, 2).try_cast("int")).otherwise(-1),
        "src_offset": F.when(known, F.regexp_extract(ref, part, 3).try_cast("bigint")).otherwise(0),
    })
