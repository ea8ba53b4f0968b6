"""Systems that are unhealthy in the same minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def failing_together(reports: DataFrame) -> DataFrame:
    """For every two systems, the minutes both reported, those in which each and both
    were unhealthy, and how much more often than by chance they were so together.

    Each system's hour becomes two numbers with a bit for each minute.  Two systems
    then meet once an hour, not once a minute, and shared minutes are counted as
    shared bits.  The number of pairs follows the registry, not the reports.
    """
    minute = F.substring("time", 15, 2).cast("int")
    bit = F.expr("shiftleft(1L, cast(substring(time, 15, 2) as int))")
    timed = reports.where(F.col("time").isNotNull() & minute.isNotNull())
    hours = timed.groupBy("system_code", F.substring("time", 1, 13).alias("hour")).agg(
        F.bit_or(bit).alias("seen"), F.bit_or(F.when(F.col("healthy_biz") == "false", bit).otherwise(F.lit(0).cast("bigint"))).alias("bad")
    )
    a, b = (hours.select("hour", F.col("system_code").alias(f"system_{s}"), F.col("seen").alias(f"seen_{s}"), F.col("bad").alias(f"bad_{s}")) for s in "ab")
    pairs = a.join(b, "hour").where("system_a < system_b")
    both = F.col("seen_a").bitwiseAND(F.col("seen_b"))
    shared = {"n_common": both, "n_a": both.bitwiseAND(F.col("bad_a")), "n_b": both.bitwiseAND(F.col("bad_b")), "n_both": F.col("bad_a").bitwiseAND(F.col("bad_b"))}
    counted = pairs.groupBy("system_a", "system_b").agg(*(F.sum(F.bit_count(bits)).alias(name) for name, bits in shared.items()))
    chance = F.col("n_a") * F.col("n_b")
    lift = F.when(chance > 0, (F.col("n_both") * F.col("n_common")).cast("double") / chance)
    return counted.where("n_common > 0").withColumn("lift", lift)
