"""Status reports: assembly, routing, JSON encoding and flattening.

A report carries ``topic``, ``time`` (the message minute), ``institution``,
``system_code``, ``healthy_biz``, ``healthy_sys`` (always 'true'), a
``status`` object with the four indicators and ``faults``, always a list of
one empty object.  The encoded JSON leaves a null ``time`` out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txvigil.functions.numbers import lenient_double
from txvigil.operators.parse import parse_single_value
from txvigil.session import broadcast_if_small

REPORT_FIELDS = ("topic", "time", "institution", "system_code", "healthy_biz", "healthy_sys", "status", "faults")
ARCHIVE_FIELDS = (
    "time",
    "institution",
    "system_code",
    "healthy_biz",
    "healthy_sys",
    "RV",
    "RS",
    "RD",
    "RR",
    "faults",
)
MINUTE_FORMAT = "yyyy-MM-dd HH:mm"


def empty_faults() -> Column:
    """``[{}]``: one empty fault, as an empty string map (Parquet-safe)."""
    return F.array(F.create_map().cast(T.MapType(T.StringType(), T.StringType())))


def report_minute(event_time: Column) -> Column:
    return F.date_format(event_time, MINUTE_FORMAT)


def build_reports(labelled: DataFrame, institution: str | Column, keep: tuple[str, ...]) -> DataFrame:
    """Assemble nested reports from messages that carry the registry's
    ``topic`` and ``system_code``, ``event_time``, ``healthy_biz`` and the four
    indicators."""
    return labelled.select(
        *[F.col(c) for c in keep],
        F.col("topic"),
        report_minute(F.col("event_time")).alias("time"),
        F.lit(institution).alias("institution"),
        F.col("system_code"),
        F.col("healthy_biz"),
        F.lit("true").alias("healthy_sys"),
        F.struct("RV", "RS", "RD", "RR").alias("status"),
        empty_faults().alias("faults"),
    )


def position_routes(registry: DataFrame) -> tuple[str | None, str | None, list[str]]:
    """Codes at list positions 0 and 1 and topics at positions 0, 1 and 2 of a
    space-cleaned registry list.  Five configuration values reach the driver."""
    wanted = registry.where(F.col("ordinal").isin(0, 1, 2)).agg(
        *[F.max(F.when(F.col("ordinal") == i, F.col("system_code"))).alias(f"c{i}") for i in (0, 1)],
        *[F.max(F.when(F.col("ordinal") == i, F.col("topic"))).alias(f"t{i}") for i in (0, 1, 2)],
    )
    row = wanted.first()
    topics = [row[f"t{i}"] for i in (0, 1, 2)]
    if any(t is None for t in topics):
        raise ValueError("routing by position needs at least three registered topics")
    return row["c0"], row["c1"], topics


def route_by_position(reports: DataFrame, c0: str | None, c1: str | None, topics: list[str]) -> DataFrame:
    """``route``: the first topic for the first code, the second for the
    second, and the third for every other system."""
    code = F.col("system_code")
    route = (
        F.when(code == F.lit(c0), F.lit(topics[0]))
        .when(code == F.lit(c1), F.lit(topics[1]))
        .otherwise(F.lit(topics[2]))
    )
    return reports.withColumn("route", route)


def route_by_registry(reports: DataFrame) -> DataFrame:
    """``route``: the topic named by the report's live registration."""
    return reports.withColumn("route", F.col("topic"))


def encode_report(cols: tuple[str, ...] = REPORT_FIELDS) -> Column:
    """Report JSON text; null fields are left out."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def encode_flat_report() -> Column:
    """The same text from flat report columns."""
    status, faults = F.struct("RV", "RS", "RD", "RR").alias("status"), empty_faults().alias("faults")
    return F.to_json(F.struct(*REPORT_FIELDS[:-2], status, faults))


def encode_reports(reports: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    return reports.select(*[F.col(c) for c in keep], encode_report().alias("value"))


STATUS_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("RV", "RS", "RD", "RR")])
REPORT_TEXT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("topic", "time", "institution", "system_code", "healthy_biz", "healthy_sys", "faults")]
    + [T.StructField("status", STATUS_TEXT_SCHEMA)]
)


def _integral(text: Column) -> Column:
    value, _ = lenient_double(text)
    return F.when(value == F.floor(value), value.try_cast("int"))


def parse_report_values(feed: DataFrame, keep: tuple[str, ...], value_col: str = "value") -> DataFrame:
    """Parse published report JSON; adds ``is_report`` (the value is one JSON
    object) and the report fields as text in ``report``."""
    parsed = parse_single_value(feed, value_col, REPORT_TEXT_SCHEMA, keep)
    return parsed.select(*keep, F.col("j").alias("report"), F.col("j").isNotNull().alias("is_report"))


def flat_report_fields() -> dict[str, Column]:
    """Archive columns of a parsed ``report``, by name."""
    fields = {c: F.col(f"report.{c}") for c in ("time", "institution", "system_code", "healthy_biz", "healthy_sys", "faults")}
    fields |= {c: _integral(F.col(f"report.status.{c}")) for c in ("RV", "RD")}
    return fields | {c: lenient_double(F.col(f"report.status.{c}"))[0] for c in ("RS", "RR")}


def flatten_reports(feed: DataFrame, keep: tuple[str, ...], value_col: str = "value") -> DataFrame:
    """Ten-column archive rows from published report records.

    Text fields are copied (null if absent); indicators come from the ``status``
    object and are null when absent, not numeric or outside the column type;
    ``faults`` is re-encoded as compact JSON text.  Records whose value is not
    a JSON object give no row; ``topic`` is not kept.  A ``status`` that is no
    object leaves the other fields as they are.
    """
    parsed = parse_report_values(feed, keep, value_col).where(F.col("is_report"))
    fields = flat_report_fields()
    return parsed.select(*keep, *(fields[c].alias(c) for c in ARCHIVE_FIELDS))


def route_by_map(records: DataFrame, routes: DataFrame, default: str) -> DataFrame:
    """``route``: the topic that ``routes`` (``system_code``, ``route``; one row for
    each code) names for the record's system code, else ``default``."""
    found = records.join(broadcast_if_small(routes.withColumnRenamed("route", "_route")), "system_code", "left")
    return found.select(*records.columns, F.coalesce("_route", F.lit(default)).alias("route"))
