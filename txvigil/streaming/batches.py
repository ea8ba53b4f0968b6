"""Running a stream batch by batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txvigil.sinks.files import LastFolders, matching_names

BatchFn = Callable[[DataFrame, int], None]


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def run_available(stream: DataFrame, fn: BatchFn, checkpoint: str, name: str | None = None, every: str | None = None) -> None:
    """Process the stream through ``fn``; a restart with the same checkpoint
    resumes after the last committed batch.

    Without ``every`` it stops when the available input is done.  With a
    processing time such as ``5 seconds`` it starts a batch that often and runs
    until it is stopped.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()


class BatchState:
    """A small table that every batch of a stream replaces.

    Each batch writes its own copy, so one that runs again after a failure finds the
    table as it was before it.  Only the last two copies that a run wrote stay.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema, self.last = spark, root, schema, LastFolders(spark)

    def before(self, batch_id: int | None = None) -> DataFrame:
        """The table as it was before a batch, or after the last one."""
        ids = [int(path.split("/")[-2].split("=")[1]) for path in matching_names(self.spark, f"{self.root}/batch_id=*/_SUCCESS")]
        last = max((i for i in ids if batch_id is None or i < batch_id), default=None)
        return self.spark.createDataFrame([], self.schema) if last is None else self.spark.read.schema(self.schema).parquet(batch_dir(self.root, last))

    def write(self, table: DataFrame, batch_id: int) -> DataFrame:
        path = batch_dir(self.root, batch_id)
        table.hint("rebalance").write.mode("overwrite").parquet(path)
        self.last.wrote(path)
        return self.spark.read.schema(self.schema).parquet(path)
