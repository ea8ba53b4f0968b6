"""Reports that would change if one deployment profile replaced another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txvigil.functions.rules import healthy_text
from txvigil.operators.parse import KEY_FIELDS, SOURCE_ID, parse_metrics
from txvigil.session import broadcast_if_small


def profile_pairs(registry: DataFrame) -> DataFrame:
    """For every message key, each two profiles that register it and could report it
    differently: their rules, codes or topics are not all the same.

    ``registry`` has one row for each profile and key, with ``rule_id``,
    ``system_code`` and ``topic``.  Its size follows the settings, not the messages.
    """
    sides = [registry.select(*KEY_FIELDS, *(F.col(c).alias(f"{c}_{side}") for c in ("profile_id", "rule_id", "system_code", "topic"))) for side in "ab"]
    pairs = sides[0].join(sides[1], list(KEY_FIELDS)).where("profile_id_a < profile_id_b")
    same = F.col("system_code_a").eqNullSafe(F.col("system_code_b")) & F.col("topic_a").eqNullSafe(F.col("topic_b"))
    return pairs.withColumn("same_target", same).where(~same | (F.col("rule_id_a") != F.col("rule_id_b")))


def profile_report_diff(records: DataFrame, registry: DataFrame, rules: list[str]) -> DataFrame:
    """One row for each usable message and each two profiles that would report it
    with another health, system code or topic.

    Each message is parsed once and labelled once by each of ``rules`` (``rule_id``
    is a place in that list).  Pairs then form within the message, and only those
    that differ come out.
    """
    pairs = profile_pairs(registry)
    keys = broadcast_if_small(pairs.select(*KEY_FIELDS).distinct())
    parsed = parse_metrics(records).where(~F.col("malformed") & ~F.col("bad_measure"))
    labels = F.array(*(healthy_text(rule) for rule in rules)) if rules else F.array().cast("array<string>")
    once = parsed.join(keys, list(KEY_FIELDS)).select(*SOURCE_ID, *KEY_FIELDS, labels.alias("healthy")).dropDuplicates(list(SOURCE_ID))
    judged = once.join(broadcast_if_small(pairs), list(KEY_FIELDS)).withColumns({f"healthy_biz_{side}": F.get("healthy", F.col(f"rule_id_{side}")) for side in "ab"})
    changed = judged.where(~F.col("same_target") | (F.col("healthy_biz_a") != F.col("healthy_biz_b")))
    names = [f"{c}_{side}" for c in ("healthy_biz", "system_code", "topic") for side in "ab"]
    return changed.select(F.col("profile_id_a").alias("profile_a"), F.col("profile_id_b").alias("profile_b"), *SOURCE_ID, *names)
