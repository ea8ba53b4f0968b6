"""Health analytics jobs over a landing folder.

They all start from the monitor's flat reports (shipped rule, default
institution) computed in the same plan, so one scan and one shuffle feed each
summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txvigil.functions.rules import SHIPPED_RULE, check_rule
from txvigil.jobs.core import unregistered_senders_job
from txvigil.operators import registry as reg
from txvigil.operators.parse import MEASURES, SOURCE_ID, parse_metrics
from txvigil.plans import analytics as an
from txvigil.plans import coverage
from txvigil.plans import monitor as mon
from txvigil.plans.fields import field_drift
from txvigil.plans.together import failing_together
from txvigil.session import use_utc
from txvigil.sources.tables import read_table

BUSINESS_FIRST_DAY = "2026-03-02"
BUSINESS_LAST_DAY = "2026-03-08"
BACKTEST_RULE_B = "resp_p > 0.95 AND succ_p > 0.9"


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    records = read_table(spark, folder, "metric_records", spread_by=SOURCE_ID)
    live = reg.live_registry(read_table(spark, folder, "system_registry"))
    return records, live


def _reports(spark: SparkSession, folder: str, extra: tuple[str, ...] = ()) -> DataFrame:
    records, live = _inputs(spark, folder)
    return mon.monitor_reports(records, live, rule=check_rule(spark, SHIPPED_RULE), extra=extra)


def top_slowest_systems_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten slowest systems of each day by mean latency indicator."""
    return an.top_slowest_systems(_reports(spark, folder))


def route_volume_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reports, unhealthy reports and volume per destination and day."""
    return an.route_volume_by_day(_reports(spark, folder))


def system_health_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily health summary of each system."""
    return an.system_health_by_day(_reports(spark, folder))


def status_transitions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Moments each system's business health flips."""
    return an.status_transitions(_reports(spark, folder))


def unhealthy_streaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive unhealthy minutes per system."""
    return an.unhealthy_streaks(_reports(spark, folder))


def silent_systems_job(
    spark: SparkSession, folder: str, first_day: str = BUSINESS_FIRST_DAY, last_day: str = BUSINESS_LAST_DAY
) -> DataFrame:
    """Minutes without reports for every registered system and day."""
    records, live = _inputs(spark, folder)
    reports = mon.monitor_reports(records, live)
    return an.silent_systems(reports, live, first_day, last_day)


def duplicate_minutes_job(spark: SparkSession, folder: str) -> DataFrame:
    """System-minutes reported more than once and whether copies agree."""
    return an.duplicate_minutes(_reports(spark, folder))


def late_arrivals_job(spark: SparkSession, folder: str, late_after_s: int = 300) -> DataFrame:
    """Broker lateness of reported metrics per system and day."""
    return an.late_arrivals(_reports(spark, folder, extra=("broker_ts",)), late_after_s)


def approx_latency_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and tail latency per system."""
    return an.approx_latency_quantiles(_reports(spark, folder))


def approx_distinct_senders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct sender keys per day, registered or not."""
    use_utc(spark)
    parsed = parse_metrics(read_table(spark, folder, "metric_records", spread_by=SOURCE_ID)).where(~F.col("malformed"))
    once = parsed.select(*SOURCE_ID, "event_time", "host", "spv", "intf").dropDuplicates(list(SOURCE_ID))
    return an.approx_distinct_senders(once)


def rule_backtest_job(
    spark: SparkSession, folder: str, rule_a: str = SHIPPED_RULE, rule_b: str = BACKTEST_RULE_B
) -> DataFrame:
    """Two candidate health rules compared over the same reported messages."""
    check_rule(spark, rule_a)
    check_rule(spark, rule_b)
    records, live = _inputs(spark, folder)
    reported = mon.classify(records, live).where(F.col("outcome") == mon.REPORTED)
    once = reported.select(*SOURCE_ID, "system_code", *MEASURES).dropDuplicates(list(SOURCE_ID))
    return an.rule_backtest(once, rule_a, rule_b)


def reject_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected input records per reason and broker hour."""
    records, live = _inputs(spark, folder)
    return an.reject_summary(mon.rejected_records(records, live, extra=("broker_ts",)))


def redelivery_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Redelivered and re-sent records per input topic partition."""
    return an.redelivery_audit(read_table(spark, folder, "metric_records", spread_by=SOURCE_ID))


def monitor_rejects_by_system_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages per registered system and day, to find a noisy collector."""
    return coverage.rejects_by_system(*_inputs(spark, folder))


def registry_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of the input that registered systems send, and the unregistered
    keys that send most."""
    return coverage.registry_coverage(*_inputs(spark, folder))


def near_miss_senders_job(spark: SparkSession, folder: str) -> DataFrame:
    """Unregistered senders that are probably registered systems with a misspelt key."""
    live = reg.live_registry(read_table(spark, folder, "system_registry"))
    return coverage.near_miss_senders(unregistered_senders_job(spark, folder), live)


def volume_against_usual_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly volume of each system beside its usual volume at that hour."""
    _, live = _inputs(spark, folder)
    return coverage.volume_against_usual(_reports(spark, folder), live, BUSINESS_FIRST_DAY, BUSINESS_LAST_DAY)


def input_field_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields and value types the raw messages carry, and since when."""
    use_utc(spark)
    return field_drift(read_table(spark, folder, "metric_records", spread_by=SOURCE_ID))


def systems_failing_together_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much more often than by chance two systems are unhealthy in one minute."""
    return failing_together(_reports(spark, folder))
