"""What the monitor misses: rejected, unregistered and misspelt senders, and
volumes that are unusual although every single report looks healthy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txvigil.operators.parse import SOURCE_ID
from txvigil.operators.registry import KEY, strip_spaces
from txvigil.plans import monitor as mon

TOP_KEYS = 10


def _messages(records: DataFrame, live: DataFrame) -> DataFrame:
    """Every readable message once, with its key, system and day of arrival."""
    readable = mon.classify(records, live, SOURCE_ID + ("broker_ts",)).where(~F.col("malformed"))
    day = F.date_format("broker_ts", "yyyy-MM-dd").alias("day")
    return readable.select(*SOURCE_ID, *KEY, "system_code", "bad_measure", day).dropDuplicates(list(SOURCE_ID))


def rejects_by_system(records: DataFrame, live: DataFrame) -> DataFrame:
    """Messages with unusable measures for each system and day that has any."""
    known = _messages(records, live).where("system_code is not null")
    counted = known.groupBy("system_code", "day").agg(F.count_if("bad_measure").alias("n_rejected"), F.count(F.lit(1)).alias("n_messages"))
    return counted.where("n_rejected > 0")


def registry_coverage(records: DataFrame, live: DataFrame) -> DataFrame:
    """Daily counts of registered and unregistered messages, with the unregistered
    keys that send most.

    Keys are counted before they are ranked, so a hot key is one row.  Both uses of
    the counts read the same shuffle.
    """
    registered = F.col("system_code").isNotNull().alias("registered")
    keys = _messages(records, live).groupBy("day", registered, *KEY).agg(F.count(F.lit(1)).alias("n_messages"))
    most = Window.partitionBy("day", "registered").orderBy(F.desc("n_messages"), *[F.asc_nulls_first(k) for k in KEY])
    top = keys.withColumn("place", F.row_number().over(most)).where(F.col("place") <= TOP_KEYS)
    listed = F.collect_list(F.when(~F.col("registered"), F.struct("place", *KEY, "n_messages")))
    top = top.groupBy(F.col("day").alias("top_day")).agg(F.array_sort(listed).alias("top"))
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("n_messages"))), F.lit(0))
    days = keys.groupBy("day").agg(total(F.col("registered")).alias("n_registered"), total(~F.col("registered")).alias("n_unregistered"))
    return days.join(top, F.col("day").eqNullSafe(F.col("top_day"))).select(
        "day", "n_registered", "n_unregistered",
        (F.col("n_registered") / (F.col("n_registered") + F.col("n_unregistered"))).alias("registered_share"),
        F.transform("top", lambda x: F.struct(*[x[c].alias(c) for c in (*KEY, "n_messages")])).alias("top_unregistered"),
    )


def near_miss_senders(senders: DataFrame, live: DataFrame) -> DataFrame:
    """Unregistered senders whose key is a live one but for case, spaces or the
    place where its parts are divided."""
    registered = live.select(*[F.col(k).alias(f"live_{k}") for k in KEY], "system_code")
    senders = senders.dropna(subset=list(KEY))

    def plain(name: str) -> Column:
        return F.lower(strip_spaces(F.col(name)))

    alike = [plain(k) == plain(f"live_{k}") for k in KEY]
    joined = F.concat(*KEY) == F.concat(*[f"live_{k}" for k in KEY])
    found = [senders.join(registered, on).withColumn("cause", F.lit(cause)) for cause, on in (("case_or_space", alike), ("shifted_parts", joined))]
    return found[0].unionByName(found[1]).select(*KEY, *[f"live_{k}" for k in KEY], "system_code", "cause", "n_messages")


def volume_against_usual(reports: DataFrame, live: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Each system's volume in every hour of the days, beside its mean volume at
    the same hour of the other days.  Hours without reports have no volume."""
    first, last = F.lit(first_day).cast("timestamp"), F.lit(last_day).cast("timestamp") + F.expr("interval 23 hours")
    hours = live.select("system_code").distinct().withColumn("hour", F.explode(F.sequence(first, last, F.expr("interval 1 hour"))))
    hour = F.date_trunc("hour", F.to_timestamp("time", "yyyy-MM-dd HH:mm")).alias("hour")
    sums = reports.groupBy("system_code", hour).agg(F.sum("RV").alias("volume"))
    filled = hours.join(sums, ["system_code", "hour"], "left").withColumn("volume", F.coalesce("volume", F.lit(0)))
    same_hour = Window.partitionBy("system_code", F.hour("hour"))
    others = F.count(F.lit(1)).over(same_hour) - 1
    usual = F.try_divide(F.sum("volume").over(same_hour) - F.col("volume"), others)
    compared = filled.withColumn("usual_volume", usual)
    return compared.withColumn("ratio", F.when(F.col("usual_volume") != 0, F.col("volume") / F.col("usual_volume")))
