"""How long reports take from the input topic to their report topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txvigil.operators.parse import SOURCE_ID
from txvigil.sinks.topics import source_ref


def publish_delay(kept: DataFrame, records: DataFrame) -> DataFrame:
    """Delays in milliseconds per report topic and hour, from published records
    (first copies) and the input records.

    Equal delays are counted together before they are put in order, so an hour
    with any number of reports sorts only its distinct delays.
    """
    inputs = records.select(source_ref().alias("source_ref"), F.col("broker_ts").alias("input_ts"), *SOURCE_ID).dropDuplicates(list(SOURCE_ID))
    joined = kept.select("source_ref", "out_topic", "broker_ts").join(inputs.select("source_ref", "input_ts"), "source_ref", "left")
    micros = F.unix_micros("broker_ts") - F.unix_micros("input_ts")
    delays = joined.select("out_topic", F.date_trunc("hour", "broker_ts").alias("hour"), ((micros - micros % 1000) / 1000).cast("bigint").alias("ms"))
    counted = delays.groupBy("out_topic", "hour", "ms").agg(F.count(F.lit(1)).alias("n"))
    hour = Window.partitionBy("out_topic", "hour")
    known = F.when(F.col("ms").isNotNull(), F.col("n"))
    placed = counted.withColumns({
        "total": F.sum(known).over(hour),
        "upto": F.sum(known).over(hour.orderBy("ms").rowsBetween(Window.unboundedPreceding, 0)),
    })

    def at(percent: int):
        """The delay at the place of this percentage, rounded up."""
        return F.min(F.when(100 * F.col("upto") >= percent * F.col("total"), F.col("ms")))

    return placed.groupBy("out_topic", "hour").agg(
        F.sum("n").alias("n_reports"), F.coalesce(F.sum(F.when(F.col("ms").isNull(), F.col("n"))), F.lit(0)).alias("n_no_input"),
        at(50).alias("p50_ms"), at(95).alias("p95_ms"), F.max("ms").alias("max_ms"),
    )
