"""Deployment settings: one properties file per profile, landed as lines.

The live value of a key is the one on the latest line that sets it.  A
profile's registry comes from six comma lists aligned by position; profiles
whose lists cannot be aligned are reported before any job starts, instead of
silently producing an empty registry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txvigil.operators.registry import strip_spaces

MASK = "****"

# The six comma lists that make up a profile's registry, in list order.
LIST_KEYS = ("system", "system_code", "system_host", "system_spv", "system_intf", "sink_kafka_topic")
ALIGNED_KEYS = LIST_KEYS[:5]


def effective_settings(lines: DataFrame, mask: bool = True) -> DataFrame:
    """One row per (profile_id, setting_key): the value of the greatest line
    number, the number of lines setting the key, and credentials masked."""
    live = lines.groupBy("profile_id", "setting_key").agg(
        F.max_by("setting_value", "line_no").alias("setting_value"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    if mask:
        secret = F.lower(F.col("setting_key")).contains("password")
        live = live.withColumn("setting_value", F.when(secret, F.lit(MASK)).otherwise(F.col("setting_value")))
    return live.select("profile_id", "setting_key", "setting_value", "n_lines")


def profile_values(effective: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per profile with one column per requested key (null when the
    profile does not set it)."""
    return effective.groupBy("profile_id").agg(
        *[F.max(F.when(F.col("setting_key") == k, F.col("setting_value"))).alias(k) for k in keys]
    )


def _items(text: Column) -> Column:
    return F.split(text, ",", -1)


def profile_lists(effective: DataFrame) -> DataFrame:
    """Per profile, the six lists split at commas (spaces removed from all but
    the system names), their item counts and the reason they are unusable."""
    wide = profile_values(effective, LIST_KEYS)
    lists = wide.select(
        "profile_id",
        *[(_items(F.col(k)) if k == "system" else _items(strip_spaces(F.col(k)))).alias(k) for k in LIST_KEYS],
        F.col("system").alias("system_text"),
    )
    sizes = {k: F.size(F.col(k)) for k in LIST_KEYS}
    missing = F.lit(False)
    for k in LIST_KEYS:
        missing = missing | F.col(k).isNull()
    missing = missing | (F.trim(F.col("system_text")) == "")
    unequal = F.lit(False)
    for k in ALIGNED_KEYS[1:]:
        unequal = unequal | (sizes[k] != sizes["system"])
    short = sizes["sink_kafka_topic"] < sizes["system"]
    reason = (
        F.when(missing, F.lit("missing_list"))
        .when(unequal, F.lit("unequal_lists"))
        .when(short, F.lit("short_topics"))
    )
    n_systems = F.when(F.col("system_text").isNull(), F.lit(None).cast("int")).when(
        F.trim(F.col("system_text")) == "", F.lit(0)
    ).otherwise(sizes["system"])
    return lists.withColumn("reason", reason).withColumn("n_systems", n_systems.cast("int"))


def invalid_profiles(effective: DataFrame) -> DataFrame:
    """Profiles whose system lists cannot form a registry, with the reason."""
    return profile_lists(effective).where(F.col("reason").isNotNull()).select("profile_id", "reason", "n_systems")


def settings_registry(effective: DataFrame) -> DataFrame:
    """Each usable profile's registry: one row per list position, reduced to
    the highest position per (profile, host, spv, intf)."""
    lists = profile_lists(effective).where(F.col("reason").isNull())
    zipped = lists.select(
        "profile_id",
        "n_systems",
        F.posexplode(F.arrays_zip(*[F.col(k) for k in LIST_KEYS])).alias("ordinal", "e"),
    ).where(F.col("ordinal") < F.col("n_systems"))
    rows = zipped.select(
        "profile_id",
        F.col("e.system_host").alias("host"),
        F.col("e.system_spv").alias("spv"),
        F.col("e.system_intf").alias("intf"),
        F.col("ordinal").cast("int").alias("ordinal"),
        F.col("e.system").alias("system_name"),
        F.col("e.system_code").alias("system_code"),
        F.col("e.sink_kafka_topic").alias("topic"),
    )
    live = rows.groupBy("profile_id", "host", "spv", "intf").agg(
        F.max_by(F.struct("ordinal", "system_name", "system_code", "topic"), "ordinal").alias("r")
    )
    return live.select(
        "profile_id", "host", "spv", "intf", *[F.col(f"r.{c}").alias(c) for c in ("ordinal", "system_name", "system_code", "topic")]
    )
