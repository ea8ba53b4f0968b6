"""Stream-maintained tables: replay-free report feeds, current status per
system and five-minute health windows.

The status table is a small versioned table (one row per system): each
micro-batch merges its newest reports into the latest version and writes the
next version, so an older report never replaces a newer one and the result
does not depend on batch boundaries.  Health windows grow with time, so each
micro-batch appends only its partial sums and the table is their sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txvigil.operators.parse import SOURCE_ID
from txvigil.operators.replays import OUT_ID, with_source_identity
from txvigil.sinks.files import LastFolders
from txvigil.sinks.versions import next_version, read_version
from txvigil.streaming.batches import batch_dir, run_available
from txvigil.streaming.monitor import land_new
from txvigil.streaming.seen import run_once_each

STATUS_COLUMNS = ("system_code", "time", "healthy_biz", "RV", "RS", "RD", "RR", *SOURCE_ID)


def dedup_report_stream(feed: DataFrame, out: str, checkpoint: str) -> None:
    """Land report records without replays: of each source record, the first report
    to arrive and, within a batch, the earliest."""
    land_new(with_source_identity(feed), out, checkpoint, tuple(feed.columns), order=("broker_ts", *OUT_ID))


def newest_per_system(reports: DataFrame) -> DataFrame:
    order = F.struct("time", *SOURCE_ID)
    latest = reports.where(F.col("time").isNotNull()).groupBy("system_code").agg(
        F.max_by(F.struct(*STATUS_COLUMNS[1:]), order).alias("s")
    )
    return latest.select("system_code", *[F.col(f"s.{c}").alias(c) for c in STATUS_COLUMNS[1:]])


def status_upsert(reports: DataFrame, table_root: str, checkpoint: str) -> None:
    """Maintain the current-status table from a stream of flat reports."""
    spark = reports.sparkSession
    last = LastFolders(spark)

    def merge(batch: DataFrame, batch_id: int) -> None:
        incoming = newest_per_system(batch.select(*STATUS_COLUMNS))
        current = read_version(spark, table_root)
        merged = incoming if current is None else newest_per_system(current.select(*STATUS_COLUMNS).unionByName(incoming))
        path = next_version(spark, table_root)
        merged.write.parquet(path)
        last.wrote(path)

    run_available(reports, merge, checkpoint)


WINDOW = "5 minutes"


def window_partials(reports: DataFrame) -> DataFrame:
    ts = F.to_timestamp(F.col("time"), "yyyy-MM-dd HH:mm")
    w = F.window(ts, WINDOW)
    return reports.where(F.col("time").isNotNull()).groupBy("system_code", w.start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count(F.when(F.col("healthy_biz") == "false", F.lit(1))).alias("n_unhealthy"),
        F.sum("RR").alias("sum_rr"),
        F.count("RR").alias("n_rr"),
    )


def health_windows(records: DataFrame, partials_root: str, checkpoint: str) -> None:
    """Append each micro-batch's five-minute window sums (idempotent per
    batch id); no report is dropped for lateness.  Records without a report have a
    null ``time``."""

    def append(batch: DataFrame, batch_id: int) -> None:
        window_partials(batch.where("not repeated")).write.mode("overwrite").parquet(batch_dir(partials_root, batch_id))

    run_once_each(records.select(*SOURCE_ID, "system_code", "time", "healthy_biz", "RR"), append, checkpoint)


def read_health_windows(spark: SparkSession, partials_root: str) -> DataFrame:
    """Five-minute health windows: the sum of all appended partials."""
    p = spark.read.option("basePath", partials_root).parquet(f"{partials_root}/batch_id=*")
    agg = p.groupBy("system_code", "window_start").agg(
        F.sum("n_reports").alias("n_reports"),
        F.sum("n_unhealthy").alias("n_unhealthy"),
        (F.sum("sum_rr") / F.sum("n_rr")).alias("avg_rr"),
    )
    return agg.select(
        "system_code",
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 5 MINUTES")).alias("window_end"),
        F.col("n_reports").cast("bigint"),
        F.col("n_unhealthy").cast("bigint"),
        "avg_rr",
    )
