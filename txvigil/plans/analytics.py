"""Health analytics over flat reports.

All summaries are grouped aggregates, so Spark combines partial results on
the map side before shuffling and a hot system costs one small row per task.
Per-system sequences (health flips, unhealthy streaks) are computed without
putting a whole system into one task: rows are first grouped by system and
minute, and only the per-minute summaries, one row per system and minute,
are ordered per system.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txvigil.operators.parse import SOURCE_ID

DAY_LEN = 10


def report_day(time_col: Column | None = None) -> Column:
    """The ``yyyy-MM-dd`` day of a report minute text (column ``time`` by default)."""
    return F.substring(F.col("time") if time_col is None else time_col, 1, DAY_LEN)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def top_slowest_systems(reports: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` systems of each day by mean latency indicator."""
    daily = (
        reports.where(F.col("time").isNotNull() & F.col("RD").isNotNull())
        .groupBy(report_day().alias("day"), "system_code")
        .agg(F.avg("RD").alias("avg_rd"), F.count(F.lit(1)).alias("n_reports"))
    )
    w = Window.partitionBy("day").orderBy(F.col("avg_rd").desc(), F.col("system_code").asc())
    ranked = daily.withColumn("day_rank", F.row_number().over(w))
    return ranked.where(F.col("day_rank") <= top_n).select("day", "day_rank", "system_code", "avg_rd", "n_reports")


def route_volume_by_day(reports: DataFrame) -> DataFrame:
    """Reports, unhealthy reports and volume per destination and day."""
    return reports.groupBy("route", report_day().alias("day")).agg(
        F.count(F.lit(1)).alias("n_reports"),
        _count_if(F.col("healthy_biz") == "false").alias("n_unhealthy"),
        F.sum(F.col("RV").cast("bigint")).alias("sum_rv"),
    )


def system_health_by_day(reports: DataFrame) -> DataFrame:
    """Daily health of each system: counts, volume and indicator averages."""
    return (
        reports.where(F.col("time").isNotNull())
        .groupBy("system_code", report_day().alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_reports"),
            _count_if(F.col("healthy_biz") == "false").alias("n_unhealthy"),
            _count_if(F.col("zero_flag")).alias("n_zero"),
            F.sum(F.col("RV").cast("bigint")).alias("sum_rv"),
            F.avg("RS").alias("avg_rs"),
            F.avg("RR").alias("avg_rr"),
            F.avg("RD").alias("avg_rd"),
            F.max("RD").alias("max_rd"),
        )
    )


def status_transitions(reports: DataFrame) -> DataFrame:
    """Reports whose business health differs from the system's previous report
    (ordered by minute, then source identity)."""
    ids = [F.col(c) for c in SOURCE_ID]
    r = reports.where(F.col("time").isNotNull()).select("system_code", "time", *SOURCE_ID, "healthy_biz")
    in_minute = Window.partitionBy("system_code", "time").orderBy(*ids)
    r = r.withColumn("prev_in_minute", F.lag("healthy_biz").over(in_minute)).withColumn(
        "first_in_minute", F.row_number().over(in_minute) == 1
    )
    minutes = r.groupBy("system_code", "time").agg(
        F.max_by("healthy_biz", F.struct(*ids)).alias("last_state")
    )
    by_system = Window.partitionBy("system_code").orderBy("time")
    minutes = minutes.select(
        "system_code", "time", F.lag("last_state").over(by_system).alias("prev_minute_state")
    )
    joined = r.join(minutes, ["system_code", "time"])
    prev = F.when(F.col("first_in_minute"), F.col("prev_minute_state")).otherwise(F.col("prev_in_minute"))
    flips = joined.withColumn("from_state", prev).where(
        F.col("from_state").isNotNull() & (F.col("from_state") != F.col("healthy_biz"))
    )
    return flips.select("system_code", "time", "from_state", F.col("healthy_biz").alias("to_state"), *SOURCE_ID)


def minute_index(time_col: Column) -> Column:
    """Minutes since the epoch of a ``yyyy-MM-dd HH:mm`` text."""
    return (F.unix_timestamp(F.to_timestamp(time_col, "yyyy-MM-dd HH:mm")) / 60).cast("bigint")


def unhealthy_streaks(reports: DataFrame) -> DataFrame:
    """Maximal runs of consecutive unhealthy minutes per system."""
    minutes = (
        reports.where(F.col("time").isNotNull())
        .groupBy("system_code", "time")
        .agg(F.max((F.col("healthy_biz") == "false").cast("int")).alias("unhealthy"))
        .where(F.col("unhealthy") == 1)
        .withColumn("m", minute_index(F.col("time")))
    )
    w = Window.partitionBy("system_code").orderBy("m")
    grouped = minutes.withColumn("run", F.col("m") - F.row_number().over(w))
    return grouped.groupBy("system_code", "run").agg(
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
        F.count(F.lit(1)).alias("n_minutes"),
    ).drop("run")


def silent_systems(reports: DataFrame, live: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Minutes without any report for every live system and day in a range.

    The system-by-day frame is generated from the registry with ``sequence``
    (one row per code and day), not with a join.
    """
    days = F.explode(F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))).alias("d")
    grid = (
        live.select("system_code")
        .distinct()
        .select("system_code", days)
        .select("system_code", F.date_format("d", "yyyy-MM-dd").alias("day"))
    )
    in_range = reports.where(F.col("time").isNotNull()).withColumn("day", report_day())
    in_range = in_range.where((F.col("day") >= first_day) & (F.col("day") <= last_day))
    counts = in_range.groupBy("system_code", "day").agg(F.count_distinct("time").alias("reported_minutes"))
    out = grid.join(counts, ["system_code", "day"], "left")
    reported = F.coalesce(F.col("reported_minutes"), F.lit(0)).cast("bigint")
    return out.select(
        "system_code", "day", reported.alias("reported_minutes"), (F.lit(1440) - reported).cast("bigint").alias("silent_minutes")
    )


def duplicate_minutes(reports: DataFrame) -> DataFrame:
    """System-minutes reported more than once and how many variants exist."""
    variant = F.struct("healthy_biz", "RV", "RS", "RD", "RR")
    return (
        reports.where(F.col("time").isNotNull())
        .groupBy("system_code", "time")
        .agg(F.count(F.lit(1)).alias("n_reports"), F.count_distinct(variant).alias("n_variants"))
        .where(F.col("n_reports") >= 2)
    )


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated toward zero."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return ((micros - micros % F.lit(1_000_000)) / F.lit(1_000_000)).cast("bigint")


def late_arrivals(reports: DataFrame, late_after_s: int = 300) -> DataFrame:
    """How late reported metrics reach the broker, per system and day."""
    r = reports.where(F.col("event_time").isNotNull()).withColumn(
        "lateness", seconds_between(F.col("broker_ts"), F.col("event_time"))
    )
    return r.groupBy("system_code", F.date_format("event_time", "yyyy-MM-dd").alias("day")).agg(
        F.count(F.lit(1)).alias("n_reports"),
        _count_if(F.col("lateness") > late_after_s).alias("n_late"),
        F.max("lateness").alias("max_lateness_s"),
    )


def approx_latency_quantiles(reports: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and tail latency per system from mergeable quantile sketches
    (rank error at most n / accuracy)."""
    rd = reports.where(F.col("RD").isNotNull())
    q = F.percentile_approx("RD", [0.5, 0.95, 0.99], accuracy)
    agg = rd.groupBy("system_code").agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
    return agg.select(
        "system_code",
        "n_values",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p95"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_distinct_senders(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sender keys per day (HyperLogLog++), with exact
    message counts.  ``parsed`` holds one row per source record."""
    p = parsed.where(
        F.col("event_time").isNotNull() & F.col("host").isNotNull() & F.col("spv").isNotNull() & F.col("intf").isNotNull()
    )
    return p.groupBy(F.date_format("event_time", "yyyy-MM-dd").alias("day")).agg(
        F.approx_count_distinct(F.struct("host", "spv", "intf"), rsd).alias("n_keys"),
        F.count(F.lit(1)).alias("n_messages"),
    )


def rule_backtest(messages: DataFrame, rule_a: str | Column, rule_b: str | Column) -> DataFrame:
    """Compare two health rules over the same reported messages, per system."""
    a = F.coalesce(F.expr(rule_a) if isinstance(rule_a, str) else rule_a, F.lit(False))
    b = F.coalesce(F.expr(rule_b) if isinstance(rule_b, str) else rule_b, F.lit(False))
    labelled = messages.select("system_code", a.alias("a"), b.alias("b"))
    return labelled.groupBy("system_code").agg(
        F.count(F.lit(1)).alias("n_messages"),
        _count_if(F.col("a")).alias("n_healthy_a"),
        _count_if(F.col("b")).alias("n_healthy_b"),
        _count_if(F.col("a") != F.col("b")).alias("n_disagree"),
    )


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Rejected records per reason and broker hour."""
    return rejects.groupBy("reason", F.date_trunc("hour", "broker_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_records")
    )


def redelivery_audit(records: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct records, records landed more than
    once, and records whose exact text also appears under another identity.

    Texts are compared through their SHA-256 digest so that the shuffle moves
    32 bytes per record instead of the message text.  Frequent texts (such as
    the same malformed payload) are counted with partial aggregation, and the
    join back to the records lets adaptive execution split a hot digest.
    """
    per_id = records.groupBy(*SOURCE_ID).agg(
        F.count(F.lit(1)).alias("n_copies"), F.first(F.sha2(F.col("value"), 256)).alias("digest")
    )
    shared = (
        per_id.groupBy("digest").agg(F.count(F.lit(1)).alias("n_ids")).where(F.col("n_ids") >= 2).select("digest")
    )
    flagged = per_id.join(shared.withColumn("resent", F.lit(1)), "digest", "left")
    return flagged.groupBy("src_topic", "src_partition").agg(
        F.sum("n_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_records"),
        _count_if(F.col("n_copies") > 1).alias("n_redelivered"),
        _count_if(F.col("resent").isNotNull()).alias("n_resent"),
        F.min("src_offset").alias("min_offset"),
        F.max("src_offset").alias("max_offset"),
    )
