"""Streaming jobs over a landing folder.

The landed topic dumps are read as file streams, processed with an
available-now trigger and checkpointed.  Each job returns its output table read
back.  With the ``root`` of an earlier run it goes on where that one stopped;
without one it starts anew under the session's shared checkpoint folder.
:func:`run_monitor` is the standing job, from a broker's topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txvigil.functions.rules import SHIPPED_RULE, check_rule
from txvigil.jobs.profiles import rule_case, usable_registry
from txvigil.operators import registry as reg
from txvigil.operators.parse import SOURCE_ID
from txvigil.plans import monitor as mon
from txvigil.session import broadcast_if_small, fresh_dir, use_utc
from txvigil.sinks.versions import read_version
from txvigil.sources.tables import read_table, stream_table
from txvigil.sources.topic import read_kafka_stream
from txvigil.streaming import tables as st
from txvigil.streaming.batches import BatchState
from txvigil.streaming.silence import HEARD, silence_alerts, silences
from txvigil.streaming.monitor import monitor_stream, read_output, read_topic_stream, flat_report_stream


def read_topic_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The input topic streamed once per source record, read back."""
    use_utc(spark)
    root = root or fresh_dir(spark, "read_topic")
    read_topic_stream(stream_table(spark, folder, "metric_records"), f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out").select(*SOURCE_ID, "broker_ts", "value")


def run_monitor(
    spark: SparkSession,
    registry: DataFrame,
    root: str,
    landed: str | None = None,
    brokers: str | None = None,
    topic: str | None = None,
    group: str | None = None,
    starting_offsets: str = "earliest",
    every: str | None = None,
    rule: str = SHIPPED_RULE,
    institution: str = mon.DEFAULT_INSTITUTION,
) -> None:
    """The monitor over a topic: from ``brokers``, to which reports also go, or from
    a folder of ``landed`` tables.

    Outputs and checkpoint lie under ``root``; a restart with the same one goes on
    where the last run stopped.  With ``every`` it runs until it is stopped.
    """
    use_utc(spark)
    check_rule(spark, rule)
    if brokers:
        records = read_kafka_stream(spark, brokers, topic, starting_offsets=starting_offsets, group=group)
    else:
        records = stream_table(spark, landed, "metric_records")
    monitor_stream(
        spark, records, reg.live_registry(registry), f"{root}/out", f"{root}/checkpoint", rule, institution,
        bootstrap_servers=brokers, name="monitor", every=every,
    )


def monitor_stream_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The whole monitor as a restartable stream; returns its report output."""
    root = root or fresh_dir(spark, "monitor_stream")
    run_monitor(spark, read_table(spark, folder, "system_registry"), root, landed=folder)
    return read_output(spark, f"{root}/out", "reports").select(*SOURCE_ID, *mon.FLAT_REPORT_COLUMNS)


def monitor_run_log_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """What each batch of the monitor read, reported, rejected and warned about."""
    root = root or fresh_dir(spark, "monitor_run_log")
    run_monitor(spark, read_table(spark, folder, "system_registry"), root, landed=folder)
    log = read_output(spark, f"{root}/out", "log", numbered=True)
    return log.select(F.col("batch_id").cast("bigint").alias("batch_id"), *(c for c in log.columns if c != "batch_id"))


def dedup_report_stream_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Report records streamed without replays, read back."""
    use_utc(spark)
    root = root or fresh_dir(spark, "dedup_reports")
    st.dedup_report_stream(stream_table(spark, folder, "report_feed"), f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out").select(
        "out_topic", "out_partition", "out_offset", "broker_ts", "source_ref", "value"
    )


def _report_stream(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    check_rule(spark, SHIPPED_RULE)
    live = reg.live_registry(read_table(spark, folder, "system_registry"))
    records = stream_table(spark, folder, "metric_records")
    return flat_report_stream(records, live, SHIPPED_RULE, mon.DEFAULT_INSTITUTION)


def latest_status_upsert_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Current-status table per system maintained from the report stream."""
    root = root or fresh_dir(spark, "latest_status")
    st.status_upsert(_report_stream(spark, folder), f"{root}/table", f"{root}/checkpoint")
    current = read_version(spark, f"{root}/table")
    return current.select(*st.STATUS_COLUMNS)


def health_windows_stream_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Five-minute health windows per system maintained from the report stream."""
    use_utc(spark)
    check_rule(spark, SHIPPED_RULE)
    root = root or fresh_dir(spark, "health_windows")
    live = reg.live_registry(read_table(spark, folder, "system_registry"))
    # Records without a report come along: without them, the offsets seen would have a gap for each.
    records = mon.assess(stream_table(spark, folder, "metric_records"), live)
    st.health_windows(records, f"{root}/partials", f"{root}/checkpoint")
    return st.read_health_windows(spark, f"{root}/partials")


def silence_alerts_job(spark: SparkSession, folder: str, root: str | None = None, minutes: int = 30) -> DataFrame:
    """Every silence of a registered system, found while records stream in."""
    use_utc(spark)
    root = root or fresh_dir(spark, "silence_alerts")
    live = reg.live_registry(read_table(spark, folder, "system_registry"))
    silence_alerts(stream_table(spark, folder, "metric_records"), live, f"{root}/alerts", f"{root}/checkpoint", minutes)
    return silences(BatchState(spark, f"{root}/checkpoint/heard", HEARD).before(), minutes)


SWITCHED = ("profile_id", "topic", "time", "institution", "system_code", "healthy_biz", "RV", "RS", "RD", "RR")


def switch_profile_job(
    spark: SparkSession, folder: str, root: str | None = None, old: int = 9_000_000_000, new: int = 9_000_001_644, at: str = "2026-03-05 00:00:00"
) -> DataFrame:
    """The monitor across a switch from one deployment profile to another.

    Records that reached the broker before ``at`` belong to the old profile, whenever
    they are read, and the others to the new one.  So a run with both profiles goes on
    from the checkpoint of one with the old profile alone.  A new profile that is not
    usable is refused: the old one keeps all records.
    """
    use_utc(spark)
    root = root or fresh_dir(spark, "switch_profile")
    registry, rules = usable_registry(read_table(spark, folder, "monitor_settings"))
    live = registry.where(F.col("profile_id").isin(old, new)).drop("source_topic")
    refused = live.where(F.col("profile_id") == new).isEmpty()
    owner = F.lit(old) if refused else F.when(F.col("broker_ts") < F.lit(at).cast("timestamp"), old).otherwise(new)
    records = stream_table(spark, folder, "metric_records").withColumn("profile_id", owner.cast("bigint"))
    monitor_stream(
        spark, records, broadcast_if_small(live.cache()), f"{root}/out", f"{root}/checkpoint",
        rule=rule_case(list(enumerate(rules))), institution=F.col("institution"), by=("profile_id",),
    )
    return read_output(spark, f"{root}/out", "reports").select(*SOURCE_ID, *SWITCHED)
