"""Device telemetry and delimited user-line jobs.

Telemetry batches are JSON arrays of devices, each with a map of metric
readings; they are flattened to one row per device entry and metric.  User
lines are ``id,name,age`` texts loaded into a typed table.  Both land with
repeats: a re-sent batch counts once (earliest receipt), and the latest
tables keep the newest reading or line per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txvigil.operators.parse import (
    TELEMETRY_COLUMNS,
    explode_devices,
    parse_by_layout,
    parse_delimited,
    telemetry_devices,
)
from txvigil.session import fresh_dir, use_utc
from txvigil.sinks import tables as sink_tables
from txvigil.sinks.versions import read_version, write_version
from txvigil.sources.tables import read_table


def first_receipt(batches: DataFrame) -> DataFrame:
    """One row per ``batch_id``: the earliest receipt, ties to the least
    payload text (an aggregate, so a hot batch id is combined map-side)."""
    first = batches.groupBy("batch_id").agg(
        F.min_by(F.struct("received_at", "payload"), F.struct("received_at", "payload")).alias("b")
    )
    return first.select("batch_id", F.col("b.received_at").alias("received_at"), F.col("b.payload").alias("payload"))


def telemetry_rows(batches: DataFrame) -> DataFrame:
    """Flattened readings of de-duplicated batches."""
    parsed = telemetry_devices(first_receipt(batches))
    return explode_devices(parsed)


def explode_telemetry_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per telemetry batch, device entry and metric."""
    use_utc(spark)
    return telemetry_rows(read_table(spark, folder, "telemetry_batches", spread_by=("batch_id",))).select("batch_id", *TELEMETRY_COLUMNS)


def _keyed_readings(spark: SparkSession, folder: str) -> DataFrame:
    rows = explode_telemetry_job(spark, folder)
    return rows.where(F.col("deviceid").isNotNull() & F.col("timestamp").isNotNull())


READING_FIELDS = ("timestamp", "value", "type", "error", "batch_id", "device_pos")


def latest_readings(readings: DataFrame) -> DataFrame:
    """Newest reading per (deviceid, metric); ties to the greatest batch id,
    then device position.  An aggregate, so a hot device is combined on the
    map side."""
    order = F.struct("timestamp", "batch_id", "device_pos")
    latest = readings.groupBy("deviceid", "metric").agg(F.max_by(F.struct(*READING_FIELDS), order).alias("r"))
    return latest.select("deviceid", "metric", *[F.col(f"r.{c}").alias(c) for c in READING_FIELDS])


def merge_latest_readings(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert into the latest-reading table (which keeps ``device_pos`` for
    tie-breaks): the result is the same whatever the batch boundaries, and an
    older reading never replaces a newer one."""
    cols = ["deviceid", "metric", *READING_FIELDS]
    fresh = incoming.select(*cols)
    both = fresh if current is None else current.select(*cols).unionByName(fresh)
    return latest_readings(both)


def telemetry_latest_readings_job(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge the readings into the versioned table at ``table`` (by default a new
    one), which holds each device's newest value per metric."""
    table = table or fresh_dir(spark, "latest_readings")
    latest = write_version(merge_latest_readings(read_version(spark, table), _keyed_readings(spark, folder)), table)
    return latest.select("deviceid", "metric", "timestamp", "value", "type", "error", "batch_id")


def telemetry_daily_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily minimum, maximum and mean of each device metric, with errors."""
    r = _keyed_readings(spark, folder)
    day = F.date_format(F.timestamp_seconds(F.col("timestamp")), "yyyy-MM-dd")
    return r.groupBy("deviceid", "metric", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
        F.count(F.when(F.col("error").isNotNull() & (F.col("error") != ""), F.lit(1))).alias("n_errors"),
    )


def load_telemetry(batches: DataFrame, table_path: str, rejects_path: str) -> None:
    """Append flattened readings to the readings table, once per batch id
    (batches already stored add nothing), and malformed payloads to rejects."""
    first = first_receipt(batches)
    parsed = telemetry_devices(first, keep=("batch_id", "payload")).cache()
    readings = explode_devices(parsed).withColumn("create_time", F.unix_timestamp(F.current_timestamp()))
    spark = batches.sparkSession
    stored = sink_tables.read_parquet_table(spark, table_path)
    if stored is not None:
        readings = readings.join(stored.select("batch_id").distinct(), "batch_id", "left_anti")
    readings.write.mode("append").parquet(table_path)
    bad = parsed.where(F.col("j").isNull()).select("batch_id", F.col("payload"))
    sink_tables.append_new(bad, rejects_path, ["batch_id"])
    parsed.unpersist()


def telemetry_to_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Telemetry loaded into a flat readings table, read back."""
    use_utc(spark)
    root = fresh_dir(spark, "telemetry_table")
    load_telemetry(read_table(spark, folder, "telemetry_batches"), f"{root}/readings", f"{root}/rejects")
    return spark.read.parquet(f"{root}/readings").select("batch_id", *TELEMETRY_COLUMNS, "create_time")


def parse_delimited_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed id,name,age rows with a validity flag, one per line."""
    return parse_delimited(read_table(spark, folder, "user_lines"))


def latest_users(valid: DataFrame) -> DataFrame:
    """Each id's most recently received valid line, with its line count."""
    order = F.struct("received_at", "line_id")
    latest = valid.groupBy("id").agg(
        F.max_by(F.struct("name", "age", "received_at", "line_id"), order).alias("u"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    return latest.select("id", *[F.col(f"u.{c}").alias(c) for c in ("name", "age", "received_at", "line_id")], "n_lines")


def merge_latest_users(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert by id: the later line stays.  A landing folder keeps its lines, so
    every load counts them anew and the larger ``n_lines`` is the right one."""
    if current is None:
        return incoming
    order = F.struct("received_at", "line_id")
    both = current.unionByName(incoming).groupBy("id").agg(F.max_by(F.struct("name", "age", "received_at", "line_id"), order).alias("u"), F.max("n_lines").alias("n_lines"))
    return both.select("id", "u.*", "n_lines")


def user_latest_per_id_job(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge the lines into the versioned user table at ``table`` (by default a new
    one), which holds the latest valid line of each id."""
    use_utc(spark)
    parsed = parse_delimited(read_table(spark, folder, "user_lines"), keep=("line_id", "received_at"))
    table = table or fresh_dir(spark, "latest_users")
    return write_version(merge_latest_users(read_version(spark, table), latest_users(parsed.where(F.col("valid")))), table)


def load_user_lines(lines: DataFrame, table_path: str, rejects_path: str) -> None:
    """Append valid lines to the user table and unreadable ones to rejects,
    each line once (keyed by line id)."""
    parsed = parse_delimited(lines, keep=("line_id", "line")).cache()
    sink_tables.append_new(parsed.where(F.col("valid")).select("line_id", "id", "name", "age"), table_path, ["line_id"])
    sink_tables.append_new(parsed.where(~F.col("valid")).select("line_id", "line"), rejects_path, ["line_id"])
    parsed.unpersist()


def lines_to_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """User lines loaded into a typed table, read back."""
    root = fresh_dir(spark, "user_table")
    load_user_lines(read_table(spark, folder, "user_lines"), f"{root}/users", f"{root}/rejects")
    return spark.read.parquet(f"{root}/users").select("line_id", "id", "name", "age")


def load_lines(lines: DataFrame, layout: T.StructType, out: str) -> DataFrame:
    """Load comma-separated ``line``s of any layout: readable ones as typed rows into
    ``out``/rows, which are returned, the others unchanged into ``out``/rejects."""
    parsed = parse_by_layout(lines, layout)
    parsed.where("readable").select("row.*").write.parquet(f"{out}/rows")
    parsed.where("not readable").select(*lines.columns).write.parquet(f"{out}/rejects")
    return lines.sparkSession.read.parquet(f"{out}/rows")
