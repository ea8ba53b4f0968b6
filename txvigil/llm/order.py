"""Places of rows in one order over the whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txvigil.llm.store import stored

ROWS = 50_000  # in a range; up to MOST_RANGES ranges, then each holds more
MOST_RANGES = 10_000


def with_place(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: every row's gapless place from 0 in ``order``.

    Rows are dealt out in ranges of the order, so a value that many rows share
    spreads over several tasks if a later column of ``order`` tells them apart.
    Each range is sorted and stored, and starts where the one before it ended;
    the table of starts has one row for each range.  Rows equal in ``order`` are
    interchangeable.  ``df`` is read three times.
    """
    least = df.sparkSession.sparkContext.defaultParallelism
    ranges = min(max(least, df.count() // ROWS), MOST_RANGES)
    dealt = df.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    # The id holds the number of the range and, in its lower 33 bits, the row's place there.
    kept = stored(dealt.withColumn("_id", F.monotonically_increasing_id()), "in-order")
    split = kept.withColumns({"_range": F.shiftright("_id", 33), "_inside": F.col("_id").bitwiseAND((1 << 33) - 1)})
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = split.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return split.join(F.broadcast(starts), "_range").select(*df.columns, (F.col("_start") + F.col("_inside")).alias(name))
