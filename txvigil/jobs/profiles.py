"""Jobs over deployment profiles: live settings, per-profile registries, list
and rule checks, and the monitor run for every profile in one job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txvigil.functions.rules import normalize_rule, rule_problem
from txvigil.operators import settings as st
from txvigil.operators.health import indicator_columns, zero_flag
from txvigil.operators.parse import SOURCE_ID, parse_metrics
from txvigil.operators.reports import report_minute
from txvigil.plans.profile_diff import profile_report_diff
from txvigil.session import broadcast_if_small, use_utc
from txvigil.sources.tables import read_table


def _effective(spark: SparkSession, folder: str, mask: bool) -> DataFrame:
    return st.effective_settings(read_table(spark, folder, "monitor_settings"), mask=mask)


def effective_settings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each profile's live settings, credentials masked."""
    return _effective(spark, folder, mask=True)


def settings_to_registry_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable profile's system registry from its setting lists."""
    return st.settings_registry(_effective(spark, folder, mask=False))


def invalid_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles whose system lists cannot form a registry."""
    return st.invalid_profiles(_effective(spark, folder, mask=False))


RULE_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("problem", T.StringType()),
        T.StructField("usable_rule", T.StringType()),
    ]
)


def rule_checks(spark: SparkSession, profile_rules: DataFrame) -> DataFrame:
    """Validate each distinct rule text once against the measure schema.

    Validation is analysis only (no data is read); the distinct rule texts of
    the configuration are few.  ``valid`` says whether the text is a boolean
    Spark SQL expression as written; ``usable_rule`` is the text, or its
    ``AND``/``OR`` rewrite of ``&&``/``||``, when that is valid.
    """
    texts = [r["rule"] for r in profile_rules.select("rule").distinct().collect()]
    rows = []
    for text in texts:
        problem = rule_problem(spark, text)
        usable = None
        if problem is None:
            usable = text
        elif text is not None and normalize_rule(text) != text and rule_problem(spark, normalize_rule(text)) is None:
            usable = normalize_rule(text)
        rows.append((text, problem is None, problem, usable))
    return spark.createDataFrame(rows, RULE_CHECK_SCHEMA)


def check_health_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each profile's health rule checked before start: whether it is a valid
    boolean expression over the six measures, why not, and the usable form."""
    eff = _effective(spark, folder, mask=False)
    profiles = st.profile_values(eff, ("trigger_condition",)).select("profile_id", F.col("trigger_condition").alias("rule"))
    checks = rule_checks(spark, profiles)
    return profiles.join(broadcast_if_small(checks), profiles["rule"].eqNullSafe(checks["rule"]), "left").select(
        "profile_id", profiles["rule"], "valid", "problem", "usable_rule"
    )


def rule_case(rules: list[tuple[int, str]]) -> Column:
    out = None
    for rule_id, text in rules:
        branch = F.col("rule_id") == F.lit(rule_id)
        out = F.when(branch, F.expr(text)) if out is None else out.when(branch, F.expr(text))
    return out if out is not None else F.lit(None).cast("boolean")


def usable_registry(settings_lines: DataFrame) -> tuple[DataFrame, list[str]]:
    """The registry rows of all profiles with usable lists and a usable rule, with
    each profile's ``rule_id``, ``institution`` and ``source_topic``, and the rules."""
    spark = settings_lines.sparkSession
    eff = st.effective_settings(settings_lines, mask=False)
    values = st.profile_values(eff, ("trigger_condition", "institution", "source_kafka_topic"))
    checks = rule_checks(spark, values.select(F.col("trigger_condition").alias("rule")))
    usable = checks.where(F.col("usable_rule").isNotNull()).select("rule", "usable_rule").collect()
    rule_ids = spark.createDataFrame([(i, r["rule"]) for i, r in enumerate(usable)], "rule_id int, trigger_condition string")
    profiles = values.join(broadcast_if_small(rule_ids), "trigger_condition").select(
        "profile_id", "rule_id", "institution", F.col("source_kafka_topic").alias("source_topic")
    )
    return st.settings_registry(eff).join(profiles, "profile_id"), [r["usable_rule"] for r in usable]


def profile_report_diff_job(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that two usable profiles would report with another health, system
    code or topic."""
    use_utc(spark)
    registry, rules = usable_registry(read_table(spark, folder, "monitor_settings"))
    return profile_report_diff(read_table(spark, folder, "metric_records", spread_by=SOURCE_ID), registry.cache(), rules)


def monitor_all_profiles(records: DataFrame, settings_lines: DataFrame) -> DataFrame:
    """Reports for every profile with a usable registry and rule, in one job.

    Each profile's registry, source topic, institution and rule come from its
    settings.  The union of all registries is configuration-sized and joined
    by broadcast when small; rules are evaluated through one ``CASE`` over the
    distinct rule texts.  A message matching several profiles yields one
    report per profile.
    """
    registry, rules = usable_registry(settings_lines)
    reg_all = broadcast_if_small(
        registry.select(
            "profile_id",
            "rule_id",
            "institution",
            "source_topic",
            *[F.col(k).alias(f"_reg_{k}") for k in ("host", "spv", "intf")],
            "system_code",
            "topic",
        ).cache()
    )
    parsed = parse_metrics(records).where(~F.col("malformed"))
    cond = (
        (F.col("host") == F.col("_reg_host"))
        & (F.col("spv") == F.col("_reg_spv"))
        & (F.col("intf") == F.col("_reg_intf"))
        & (F.col("src_topic") == F.col("source_topic"))
    )
    matched = parsed.join(reg_all, cond).where(~F.col("bad_measure"))
    healthy = F.when(rule_case(list(enumerate(rules))), F.lit("true")).otherwise(F.lit("false"))
    rv, rs, rd, rr = indicator_columns()
    reports = matched.select(
        "profile_id",
        *SOURCE_ID,
        F.col("topic").alias("route"),
        "topic",
        report_minute(F.col("event_time")).alias("time"),
        "institution",
        "system_code",
        healthy.alias("healthy_biz"),
        F.lit("true").alias("healthy_sys"),
        rv.alias("RV"),
        rs.alias("RS"),
        rd.alias("RD"),
        rr.alias("RR"),
    ).withColumn("zero_flag", zero_flag())
    return reports.dropDuplicates(["profile_id", *SOURCE_ID])


def monitor_all_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """The monitor for every deployment profile with its own settings."""
    use_utc(spark)
    return monitor_all_profiles(read_table(spark, folder, "metric_records", spread_by=SOURCE_ID), read_table(spark, folder, "monitor_settings"))
