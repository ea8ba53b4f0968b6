"""Jobs over a landing folder: the monitor's parsing, registry, labelling,
indicator, report and routing steps, each as a table a team can query.

Each job takes a session and the folder holding the landed tables, and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txvigil.functions.rules import SHIPPED_RULE, check_rule
from txvigil.operators import registry as reg
from txvigil.operators.health import flag_zero_indicators
from txvigil.operators.parse import SOURCE_ID, parse_metrics
from txvigil.operators.reports import (
    build_reports,
    encode_reports,
    position_routes,
    route_by_position,
)
from txvigil.plans import monitor as mon
from txvigil.session import fresh_dir, use_utc
from txvigil.sinks.monitor import write_tables
from txvigil.sources.tables import read_table

PARSED_COLUMNS = (
    "ts_date",
    "event_time",
    "host",
    "spv",
    "intf",
    "trans_count_total",
    "succ_count_total",
    "resp_count_total",
    "duration_avg",
    "succ_p",
    "resp_p",
    "bad_measure",
)


def _records(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "metric_records", spread_by=SOURCE_ID)


def _live(spark: SparkSession, folder: str) -> DataFrame:
    return reg.live_registry(read_table(spark, folder, "system_registry"))


def parse_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed metrics, one row per source record; text that is not a JSON
    object gives no row."""
    parsed = parse_metrics(_records(spark, folder))
    return (
        parsed.where(~F.col("malformed"))
        .select(*SOURCE_ID, *PARSED_COLUMNS)
        .dropDuplicates(list(SOURCE_ID))
    )


def build_registry_job(spark: SparkSession, folder: str) -> DataFrame:
    """The live system dimension: one registration per message key."""
    return reg.build_registry(read_table(spark, folder, "system_registry")).select(*reg.REGISTRY_COLUMNS)


def registry_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Message keys registered more than once and the live registration."""
    return reg.registry_conflicts(read_table(spark, folder, "system_registry"))


def match_systems_job(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of registered systems with their code, name and topic."""
    parsed = parse_metrics(_records(spark, folder)).where(~F.col("malformed"))
    matched = reg.match_systems(parsed, _live(spark, folder))
    return matched.select(*SOURCE_ID, "system_code", "system_name", "topic", "event_time").dropDuplicates(
        list(SOURCE_ID)
    )


def reject_bad_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined records: raw text and the reason they cannot be used."""
    return mon.rejected_records(_records(spark, folder), _live(spark, folder))


def message_accounting_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct source record with exactly one outcome."""
    c = mon.classify(_records(spark, folder), _live(spark, folder))
    return c.select(*SOURCE_ID, "outcome").dropDuplicates(list(SOURCE_ID))


def unregistered_senders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that send metrics but are not registered, with volumes and span.

    Partial aggregation runs before the shuffle, so a hot sender key costs
    one small row per task.
    """
    c = mon.classify(_records(spark, folder), _live(spark, folder))
    unreg = c.where(F.col("outcome") == mon.UNREGISTERED).select(*SOURCE_ID, "host", "spv", "intf", "event_time")
    once = unreg.dropDuplicates(list(SOURCE_ID))
    return once.groupBy("host", "spv", "intf").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def _reported(spark: SparkSession, folder: str, rule: str = SHIPPED_RULE) -> DataFrame:
    check_rule(spark, rule)
    return mon.monitor_reports(_records(spark, folder), _live(spark, folder), rule=rule)


def label_health_job(spark: SparkSession, folder: str, rule: str = SHIPPED_RULE) -> DataFrame:
    """Business health of each reported message under a boolean rule."""
    return _reported(spark, folder, rule).select(*SOURCE_ID, "healthy_biz")


def derive_indicators_job(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, success-rate, latency and response-rate indicators."""
    return _reported(spark, folder).select(*SOURCE_ID, "RV", "RS", "RD", "RR")


def flag_zero_indicators_job(spark: SparkSession, folder: str) -> DataFrame:
    """Warnings: reported messages with a zero or unrepresentable indicator."""
    assessed = mon.assessed_records(_records(spark, folder), _live(spark, folder))
    flagged = flag_zero_indicators(assessed.where(F.col("outcome") == mon.REPORTED)).where(F.col("zero_flag"))
    return flagged.select(*SOURCE_ID, "system_code", "raw", "RV", "RS", "RD", "RR")


def _nested_reports(
    spark: SparkSession, folder: str, rule: str = SHIPPED_RULE, institution: str = mon.DEFAULT_INSTITUTION
) -> DataFrame:
    flat = mon.monitor_reports(_records(spark, folder), _live(spark, folder), rule=check_rule(spark, rule), institution=institution)
    nested = flat.select(*SOURCE_ID, "topic", "event_time", "system_code", "healthy_biz", "RV", "RS", "RD", "RR")
    return build_reports(nested, institution, SOURCE_ID)


def build_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """The nested status report of every reported message."""
    return _nested_reports(spark, folder)


def route_reports_by_position_job(spark: SparkSession, folder: str) -> DataFrame:
    """Three-way routing by list position, as the original deployment does."""
    cleaned = reg.clean_registry(read_table(spark, folder, "system_registry"))
    c0, c1, topics = position_routes(cleaned)
    routed = route_by_position(_nested_reports(spark, folder), c0, c1, topics)
    return routed.select(*SOURCE_ID, "system_code", "route")


def route_reports_by_registry_job(spark: SparkSession, folder: str) -> DataFrame:
    """Routing to the topic of each report's live registration."""
    return _nested_reports(spark, folder).select(*SOURCE_ID, "system_code", F.col("topic").alias("route"))


def encode_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """The outbound JSON text of every report."""
    return encode_reports(_nested_reports(spark, folder), SOURCE_ID)


def assess_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed record once, with its outcome and report columns."""
    return mon.assessed_records(_records(spark, folder), _live(spark, folder), extra=("broker_ts",))


def monitor_batch_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The monitor over a landed topic dump: flat reports with route and
    zero-indicator flag, one row per reported source record.

    Writes the tables ``reports``, ``rejects`` and ``warnings`` under ``out`` (by
    default a new working folder), which must not hold them yet.
    """
    check_rule(spark, SHIPPED_RULE)
    out = out or fresh_dir(spark, "monitor_batch")
    assessed = assess_records(spark, folder).persist()
    write_tables(assessed, lambda table: f"{out}/{table}")
    assessed.unpersist()
    return spark.read.parquet(f"{out}/reports").select(*SOURCE_ID, *mon.FLAT_REPORT_COLUMNS)
