"""The system registry: which message keys belong to which system, and where
their reports go.

A message key is the triple (host, spv, intf).  Registrations are cleaned of
stray spaces; when a key is registered more than once the registration with
the highest ordinal is the live one.  Matching compares the three parts
separately and exactly, so keys whose concatenations collide never match and
a null part never matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txvigil.session import broadcast_if_small

KEY = ("host", "spv", "intf")
CLEANED = ("system_code", "host", "spv", "intf", "topic")
REGISTRY_COLUMNS = ("host", "spv", "intf", "ordinal", "system_name", "system_code", "topic")


def strip_spaces(c: Column) -> Column:
    """Remove every U+0020 space anywhere in the text."""
    return F.regexp_replace(c, " ", "")


def clean_registry(registry: DataFrame) -> DataFrame:
    """Registry rows with spaces removed from codes, key parts and topics; the
    display name keeps its spaces."""
    return registry.select(
        *[strip_spaces(F.col(c)).alias(c) if c in CLEANED else F.col(c) for c in REGISTRY_COLUMNS]
    )


def build_registry(registry: DataFrame) -> DataFrame:
    """One live registration per message key: the row with the highest ordinal."""
    cleaned = clean_registry(registry)
    live = cleaned.groupBy(*KEY).agg(
        F.max_by(F.struct(*[F.col(c) for c in ("ordinal", "system_name", "system_code", "topic")]), F.col("ordinal")).alias(
            "r"
        )
    )
    return live.select(*KEY, "r.ordinal", "r.system_name", "r.system_code", "r.topic")


def registry_conflicts(registry: DataFrame) -> DataFrame:
    """Message keys registered more than once, with the live registration."""
    cleaned = clean_registry(registry)
    grouped = cleaned.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_list("ordinal")).alias("ordinals"),
        F.max("ordinal").alias("live_ordinal"),
        F.max_by(F.struct("system_code", "topic"), F.col("ordinal")).alias("live"),
        F.count_distinct("system_code").alias("n_codes"),
    )
    return grouped.where(F.col("n_rows") >= 2).select(
        *KEY,
        "n_rows",
        "ordinals",
        "live_ordinal",
        F.col("live.system_code").alias("live_code"),
        F.col("live.topic").alias("live_topic"),
        "n_codes",
    )


def live_registry(registry: DataFrame, max_broadcast_rows: int | None = None) -> DataFrame:
    """The live registry, materialized once and marked for broadcast when its
    size is within the bound (registries are configuration, so they usually
    are); a larger one is joined with a shuffle instead."""
    live = build_registry(registry).cache()
    if max_broadcast_rows is None:
        return broadcast_if_small(live)
    return broadcast_if_small(live, max_broadcast_rows)


def match_systems(messages: DataFrame, live: DataFrame, how: str = "inner", key: tuple[str, ...] = KEY) -> DataFrame:
    """Attach ``system_code``, ``system_name``, ``topic`` (and ``ordinal``) of
    the live registration to each message whose key parts all equal a live
    key exactly, and further columns of ``live``.  ``how='left'`` keeps unmatched
    messages with null codes."""
    others = [F.col(c).alias("reg_ordinal" if c == "ordinal" else c) for c in live.columns if c not in key]
    reg = live.select(*[F.col(k).alias(f"_reg_{k}") for k in key], *others)
    cond = None
    for k in key:
        part = F.col(k) == F.col(f"_reg_{k}")
        cond = part if cond is None else cond & part
    joined = messages.join(reg, cond, how)
    return joined.drop(*[f"_reg_{k}" for k in key])
