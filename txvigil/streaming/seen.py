"""Counting each source record once in a stream, with a small memory.

Offsets of a topic partition grow by one, so the records seen so far are kept as
ranges of offsets.  A record may arrive late by any time and still counts once; the
memory grows with the gaps between ranges, not with the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txvigil.operators.parse import SOURCE_ID
from txvigil.streaming.batches import BatchFn, BatchState, run_available

BLOCK = 1 << 16  # offsets that one task compares, so that a large partition is shared out
PARTITION = SOURCE_ID[:2]
RANGES = "src_topic string, src_partition int, first bigint, last bigint"


def offset_ranges(records: DataFrame) -> DataFrame:
    """The offsets of ``records`` as ranges, cut at every ``BLOCK``."""
    offsets = records.select(*SOURCE_ID, F.floor(F.col("src_offset") / BLOCK).alias("_block")).distinct()
    place = F.row_number().over(Window.partitionBy(*PARTITION, "_block").orderBy("src_offset"))
    runs = offsets.withColumn("_run", F.col("src_offset") - place).groupBy(*PARTITION, "_block", "_run")
    return runs.agg(F.min("src_offset").alias("first"), F.max("src_offset").alias("last")).select(*PARTITION, "first", "last")


def by_block(ranges: DataFrame) -> DataFrame:
    """``ranges`` cut at every ``BLOCK``, with the number of their ``_block``."""
    blocks = F.sequence(F.floor(F.col("first") / BLOCK), F.floor(F.col("last") / BLOCK))
    start = F.col("_block") * BLOCK
    return ranges.withColumn("_block", F.explode(blocks)).select(
        *PARTITION, "_block", F.greatest("first", start).alias("first"), F.least("last", start + (BLOCK - 1)).alias("last")
    )


def _joined(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Join ranges that touch or overlap and are equal in ``keys``."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("_new", (before.isNull() | (F.col("first") > before + 1)).cast("int"))
    runs = starts.withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy(*keys, "_run")
    return runs.agg(F.min("first").alias("first"), F.max("last").alias("last")).select(*PARTITION, "first", "last")


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Join ranges that touch or overlap.

    They are joined inside blocks first.  Only ranges at the edge of a block can go on
    in the next one, so no task holds all ranges of a topic partition with many gaps.
    """
    inside = _joined(by_block(ranges), [*PARTITION, "_block"])
    edge = (F.pmod("first", F.lit(BLOCK)) == 0) | (F.pmod("last", F.lit(BLOCK)) == BLOCK - 1)
    return _joined(inside.where(edge), list(PARTITION)).unionByName(inside.where(~edge))


def mark_repeated(records: DataFrame, seen: DataFrame, order: tuple[str, ...] = ()) -> DataFrame:
    """Add ``repeated``: whether the record's identity lies in a ``seen`` range or
    stands earlier in ``records``, in the order of the ``order`` columns."""
    block = F.floor(F.col("src_offset") / BLOCK)
    rows = records.withColumns({"_block": block, "_last": F.lit(None).cast("bigint")})
    # Only blocks of this batch are looked up.
    known = by_block(seen).join(rows.select(*PARTITION, "_block").distinct(), [*PARTITION, "_block"])
    known = known.select(*PARTITION, "_block", F.col("first").alias("src_offset"), F.col("last").alias("_last"))
    within = Window.partitionBy(*PARTITION, "_block").orderBy("src_offset", F.col("_last").desc_nulls_last(), *order)
    reach = F.max("_last").over(within.rowsBetween(Window.unboundedPreceding, 0))
    again = F.lag("src_offset").over(within) == F.col("src_offset")
    marked = rows.unionByName(known.withColumn("_known", F.lit(True)), allowMissingColumns=True)
    marked = marked.withColumn("repeated", F.coalesce(reach >= F.col("src_offset"), F.lit(False)) | F.coalesce(again, F.lit(False)))
    return marked.where("_known is null").select(*records.columns, "repeated")


def run_once_each(
    stream: DataFrame, fn: BatchFn, checkpoint: str, order: tuple[str, ...] = (), name: str | None = None, every: str | None = None
) -> None:
    """Process a stream of records with their source identity through ``fn``, which
    gets each batch with ``repeated``.

    The ranges are kept in the checkpoint.  A batch that runs again after a failure
    starts from the same ranges and so gives the same result.
    """
    state = BatchState(stream.sparkSession, f"{checkpoint}/seen", RANGES)

    def process(batch: DataFrame, batch_id: int) -> None:
        seen = state.before(batch_id)
        marked = mark_repeated(batch, seen, order).persist()
        fn(marked, batch_id)
        state.write(merge_ranges(seen.unionByName(offset_ranges(marked.where("not repeated")))), batch_id)
        marked.unpersist()

    run_available(stream, process, checkpoint, name, every)
