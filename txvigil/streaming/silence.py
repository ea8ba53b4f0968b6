"""Alerts while a registered system has stopped sending.

What a stream has heard of a system is kept as ranges of time without a silence.  A
late record may join two ranges and so disprove an alert.  The memory grows with the
silences, not with the messages, and does not depend on the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txvigil.operators.parse import parse_metrics
from txvigil.operators.registry import match_systems
from txvigil.streaming.batches import BatchState, batch_dir, run_available

HEARD = "system_code string, first timestamp, last timestamp"
ALERT = ["system_code", "last_heard", "alert_at", "heard_again"]


def heard_ranges(messages: DataFrame, minutes: int) -> DataFrame:
    """When each system was heard, as short ranges; the range of a null system spans
    the time of all records, matched or not.  Messages of one piece of time, which is
    as long as a silence, are put together before anything is moved."""
    piece = F.floor(F.unix_micros("broker_ts") / (minutes * 60_000_000))
    pieces = messages.groupBy("system_code", piece).agg(F.min("broker_ts").alias("first"), F.max("broker_ts").alias("last"))
    heard = pieces.where("system_code is not null").select("system_code", "first", "last")
    return heard.unionByName(pieces.agg(F.lit(None).cast("string").alias("system_code"), F.min("first").alias("first"), F.max("last").alias("last")).where("last is not null"))


def merge_heard(ranges: DataFrame, minutes: int) -> DataFrame:
    """Join ranges of a system with less than a silence between them."""
    order = Window.partitionBy("system_code").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.unix_micros("first") - F.unix_micros(before)
    new = before.isNull() | (F.col("system_code").isNotNull() & (gap >= minutes * 60_000_000))
    runs = ranges.withColumn("_new", new.cast("int")).withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("system_code", "_run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_run")


def silences(heard: DataFrame, minutes: int) -> DataFrame:
    """One row for every silence: after which message, when it became an alert, and
    when the system was heard again, if it was."""
    now = heard.where("system_code is null").agg(F.max("last").alias("now"))
    again = F.lead("first").over(Window.partitionBy("system_code").orderBy("first"))
    ends = heard.where("system_code is not null").select("system_code", F.col("last").alias("last_heard"), again.alias("heard_again"))
    alert = F.col("last_heard") + F.make_dt_interval(mins=F.lit(minutes))
    rows = ends.withColumn("alert_at", alert).join(F.broadcast(now))  # one row: the latest time
    return rows.where("heard_again is not null or now >= alert_at").select(*ALERT)


def alert_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What to tell about alerts: ``raised``, ``cleared`` when the system is heard
    again, or ``withdrawn`` when a late record shows that it never was silent."""
    keys = ["system_code", "last_heard"]
    old = before.select(*keys, F.col("heard_again").alias("_again"), F.lit(True).alias("_old"))
    both = after.withColumn("_new", F.lit(True)).join(old, keys, "full_outer")
    change = (
        F.when(F.col("_new").isNull(), "withdrawn").when(F.col("_old").isNull() & F.col("heard_again").isNull(), "raised")
        .when(F.col("heard_again").isNotNull() & F.col("_again").isNull() & F.col("_old").isNotNull(), "cleared")
    )
    return both.select(*ALERT, change.alias("change")).where("change is not null")


def silence_alerts(records: DataFrame, live: DataFrame, out: str, checkpoint: str, minutes: int = 30, every: str | None = None) -> None:
    """Follow a record stream and write the changes of alerts after each batch to
    ``out``.  A restart goes on from the ranges in the checkpoint and repeats none."""
    state = BatchState(records.sparkSession, f"{checkpoint}/heard", HEARD)

    def process(batch: DataFrame, batch_id: int) -> None:
        before = state.before(batch_id)
        after = state.write(merge_heard(before.unionByName(heard_ranges(batch, minutes)), minutes), batch_id)
        alert_changes(silences(before, minutes), silences(after, minutes)).write.mode("overwrite").parquet(batch_dir(out, batch_id))

    matched = match_systems(parse_metrics(records, keep=("broker_ts",)), live, how="left")
    run_available(matched.select("system_code", "broker_ts"), process, checkpoint, every=every)
