"""The monitor: from raw metric records to routed status reports.

Plan shape (batch): scan -> parse JSON once -> broadcast lookup of the live
registry -> classify -> rule, indicators and report columns -> one shuffle
that keeps each source record once.  Everything before the shuffle is a
single narrow stage; the shuffle carries only the narrow output columns, and
the raw text only for rows that need it (rejects and warnings).

Every record ends in exactly one outcome:

* ``rejected``: the text is not one JSON object (``malformed``), or it comes
  from a registered system and a measure is unusable (``bad_measure``);
* ``unregistered``: it parses but its key is not a live registration;
* ``reported``: a status report is published for it.

Late and repeated messages of the same system and minute are reported like
any other: there is no watermark and no per-minute deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txvigil.functions.rules import SHIPPED_RULE, healthy_text
from txvigil.operators.health import indicator_columns, zero_flag
from txvigil.operators.parse import SOURCE_ID, parse_metrics
from txvigil.operators.registry import KEY, match_systems
from txvigil.operators.reports import report_minute

DEFAULT_INSTITUTION = "INST-1"

REPORTED = "reported"
UNREGISTERED = "unregistered"
REJECTED = "rejected"

FLAT_REPORT_COLUMNS = (
    "route",
    "topic",
    "time",
    "institution",
    "system_code",
    "healthy_biz",
    "healthy_sys",
    "RV",
    "RS",
    "RD",
    "RR",
    "zero_flag",
)


def classify(records: DataFrame, live: DataFrame, keep: tuple[str, ...] = SOURCE_ID, key: tuple[str, ...] = KEY) -> DataFrame:
    """Parse records, look up the live registry and add ``outcome`` and
    ``reason``.  One row per input row (copies are not removed here)."""
    parsed = parse_metrics(records, keep=keep)
    matched = match_systems(parsed, live, "left", key)
    registered = F.col("system_code").isNotNull()
    outcome = (
        F.when(F.col("malformed"), F.lit(REJECTED))
        .when(~registered, F.lit(UNREGISTERED))
        .when(F.col("bad_measure"), F.lit(REJECTED))
        .otherwise(F.lit(REPORTED))
    )
    reason = F.when(F.col("malformed"), F.lit("malformed")).when(registered & F.col("bad_measure"), F.lit("bad_measure"))
    return matched.withColumn("outcome", outcome).withColumn("reason", reason)


def report_values(rule: str | Column, institution: str | Column) -> dict[str, Column]:
    """Flat report columns of a reported message (registry routing), by name."""
    rv, rs, rd, rr = indicator_columns()
    return {
        "route": F.col("topic"),
        "topic": F.col("topic"),
        "time": report_minute(F.col("event_time")),
        "institution": F.lit(institution),
        "system_code": F.col("system_code"),
        "healthy_biz": healthy_text(rule),
        "healthy_sys": F.lit("true"),
        "RV": rv,
        "RS": rs,
        "RD": rd,
        "RR": rr,
    }


def flat_reports(reported: DataFrame, rule: str | Column, institution: str, keep: tuple[str, ...]) -> DataFrame:
    """Flat reports with ``zero_flag`` from reported messages (not deduplicated)."""
    values = report_values(rule, institution)
    with_ind = reported.select(*[F.col(c) for c in keep], *[v.alias(k) for k, v in values.items()])
    return with_ind.withColumn("zero_flag", zero_flag())


def monitor_reports(
    records: DataFrame,
    live: DataFrame,
    rule: str | Column = SHIPPED_RULE,
    institution: str = DEFAULT_INSTITUTION,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """One flat report per distinct source record that is reported.

    ``extra`` names further input columns to carry (e.g. ``broker_ts``).
    """
    keep = SOURCE_ID + tuple(extra)
    reported = classify(records, live, keep).where(F.col("outcome") == REPORTED)
    flat = flat_reports(reported, rule, institution, keep + ("event_time",))
    return flat.dropDuplicates(list(SOURCE_ID)).select(*keep, *FLAT_REPORT_COLUMNS, "event_time")


def assess(
    records: DataFrame,
    live: DataFrame,
    rule: str | Column = SHIPPED_RULE,
    institution: str | Column = DEFAULT_INSTITUTION,
    extra: tuple[str, ...] = (),
    key: tuple[str, ...] = KEY,
) -> DataFrame:
    """Every record with its outcome, rejection reason, report columns (reported
    rows) and raw text (rejected and flagged rows only).  Copies stay."""
    keep = SOURCE_ID + tuple(extra) + ("value",)
    c = classify(records, live, keep, key)
    reported = F.col("outcome") == REPORTED
    cols = [F.when(reported, v).alias(k) for k, v in report_values(rule, institution).items()]
    out = c.select(*[F.col(k) for k in SOURCE_ID + tuple(extra)], "outcome", "reason", "event_time", *cols, "value")
    out = out.withColumn("zero_flag", F.when(reported, zero_flag()))
    return out.withColumn("raw", F.when((F.col("outcome") == REJECTED) | F.col("zero_flag"), F.col("value"))).drop("value")


def assessed_records(records: DataFrame, live: DataFrame, *args, **kw) -> DataFrame:
    """:func:`assess` for every distinct source record."""
    return assess(records, live, *args, **kw).dropDuplicates(list(SOURCE_ID))


def rejected_records(records: DataFrame, live: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rejected source records with raw text and reason, each once."""
    keep = SOURCE_ID + tuple(extra) + ("value",)
    c = classify(records, live, keep).where(F.col("outcome") == REJECTED)
    return c.select(*SOURCE_ID, *extra, F.col("value").alias("raw"), "reason").dropDuplicates(list(SOURCE_ID))
