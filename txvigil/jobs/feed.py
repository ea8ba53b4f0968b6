"""Jobs on the outbound side: publishing reports, and reading the landed
report topics back (flattening, replay removal, audits, archive)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txvigil.operators import registry as reg
from txvigil.operators.parse import SOURCE_ID
from txvigil.operators.replays import OUT_ID, drop_replays
from txvigil.operators.reports import (
    ARCHIVE_FIELDS,
    build_reports,
    encode_flat_report,
    encode_report,
    flatten_reports,
    parse_report_values,
    position_routes,
    route_by_map,
)
from txvigil.plans import analytics as an
from txvigil.plans import monitor as mon
from txvigil.plans.delays import publish_delay
from txvigil.plans.files import LINE_ID, assess_lines
from txvigil.plans.reconcile import published_fields, reconcile
from txvigil.session import fresh_dir, use_utc
from txvigil.sinks import tables as sink_tables
from txvigil.sinks import topics
from txvigil.sinks.versions import next_version
from txvigil.sources.tables import read_table


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "report_feed", spread_by=("source_ref",))


def flatten_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-column archive rows of every published report record."""
    return flatten_reports(_feed(spark, folder), OUT_ID)


def drop_replays_job(spark: SparkSession, folder: str) -> DataFrame:
    """One published record per source record, with its copy count."""
    return drop_replays(_feed(spark, folder))


def _kept(spark: SparkSession, folder: str) -> DataFrame:
    return drop_replays(_feed(spark, folder))


def archive_rows(kept: DataFrame) -> DataFrame:
    """Archive rows (source_ref plus the ten archive columns) of kept records."""
    flat = flatten_reports(kept, ("source_ref",))
    return flat.select("source_ref", *ARCHIVE_FIELDS)


def archive_reports_job(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Archive every published report once per source record into a table.

    The append skips source references already archived, so rerunning the
    job adds nothing; the table is returned as stored.
    """
    path = table_path or fresh_dir(spark, "report_archive")
    rows = archive_rows(_kept(spark, folder))
    sink_tables.append_new(rows, path, ["source_ref"])
    return spark.read.schema(rows.schema).parquet(path)


def expected_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The reports that the landed input calls for, by ``source_ref``."""
    use_utc(spark)
    records = read_table(spark, folder, "metric_records", spread_by=SOURCE_ID)
    live = reg.live_registry(read_table(spark, folder, "system_registry"))
    return mon.monitor_reports(records, live).withColumn("source_ref", topics.source_ref()).drop(*SOURCE_ID)


def reconcile_reports_job(spark: SparkSession, folder: str, out: str | None = None, bootstrap_servers: str | None = None) -> DataFrame:
    """Published reports beside those the input calls for; missing ones are
    published to their topics.

    With the same ``out``, a rerun publishes none of them again.
    """
    out = out or fresh_dir(spark, "reconcile_reports")
    found = reconcile(expected_reports(spark, folder), published_fields(_kept(spark, folder)))
    path = fresh_dir(spark, "reconciled")
    found.write.parquet(path)
    found = spark.read.schema(found.schema).parquet(path)
    missing = found.where(F.col("outcome") == "missing").select("source_ref", "report.*")
    encoded = build_reports(missing, mon.DEFAULT_INSTITUTION, ("source_ref", "route")).select("source_ref", "route", encode_report().alias("value"))
    topics.publish_once(topics.topic_records(encoded, keep=("source_ref",), source=F.col("source_ref")), out, bootstrap_servers)
    return found.drop("report")


def reroute_feed(kept: DataFrame, routes: DataFrame, default: str) -> DataFrame:
    """Published records with the ``route`` that a map from system codes to topics
    gives them, or the default; value and former topic are unchanged."""
    parsed = parse_report_values(kept, ("source_ref", "out_topic", "value"))
    coded = parsed.select("source_ref", "out_topic", F.col("report.system_code").alias("system_code"), "value")
    return route_by_map(coded, routes, default).select("source_ref", "out_topic", "system_code", "route", "value")


def reroute_feed_job(
    spark: SparkSession, folder: str, routes: dict[str, str] | None = None, default: str | None = None,
    out: str | None = None, bootstrap_servers: str | None = None,
) -> DataFrame:
    """Republish the report history by a map from system codes to topics.

    Without ``routes``, each code of the live registry goes to its topic (with
    several keys, to that of the last one).  The default topic is by default the
    third of the registry's list.
    """
    registry = read_table(spark, folder, "system_registry")
    if routes is None:
        table = reg.build_registry(registry).groupBy("system_code").agg(F.max_by("topic", "ordinal").alias("route"))
    else:
        table = spark.createDataFrame(list(routes.items()), "system_code string, route string")
    if default is None:
        default = position_routes(reg.clean_registry(registry))[2][2]
    routed = reroute_feed(_kept(spark, folder), table, default)
    path = out or fresh_dir(spark, "rerouted")
    records = topics.topic_records(routed, keep=("source_ref", "out_topic", "system_code"), source=F.col("source_ref"))
    if bootstrap_servers:
        topics.publish_kafka(records, bootstrap_servers)
        return routed
    topics.publish_folder(records, path)
    back = topics.read_folder(spark, path, "source_ref string, out_topic string, system_code string")
    return back.select("source_ref", "out_topic", "system_code", F.col("topic").alias("route"), "value")


def publish_delay_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delay from the input topic to each report topic, per hour."""
    return publish_delay(_kept(spark, folder), read_table(spark, folder, "metric_records"))


def backfill_from_files_job(spark: SparkSession, folder: str, out: str | None = None, bootstrap_servers: str | None = None) -> DataFrame:
    """Reports from landed files for every system and minute that the topic's records
    do not cover; they are published to their topics.

    Lines of equal text are one message, the first by file and line.  With the same
    ``out``, a rerun publishes none again.
    """
    use_utc(spark)
    live = reg.live_registry(read_table(spark, folder, "system_registry"))
    covered = mon.monitor_reports(read_table(spark, folder, "metric_records", spread_by=SOURCE_ID), live).select("system_code", "time").distinct()
    landed = read_table(spark, folder, "landed_files", spread_by=LINE_ID)
    reports = assess_lines(landed, live, digest=True).where((F.col("outcome") == mon.REPORTED) & F.col("time").isNotNull())
    columns = [c for c in reports.columns if c != "digest"]
    first = reports.groupBy("digest").agg(F.min_by(F.struct(*columns), F.struct(*LINE_ID)).alias("r")).select("r.*")
    path = fresh_dir(spark, "backfill")
    first.join(covered, ["system_code", "time"], "left_anti").write.parquet(path)
    found = spark.read.parquet(path)
    nested = found.select(*LINE_ID, "route", encode_flat_report().alias("value"))
    topics.publish_once(topics.topic_records(nested, keep=LINE_ID, source=F.concat_ws(":", *LINE_ID)), out or fresh_dir(spark, "backfilled"), bootstrap_servers)
    return found.select(*LINE_ID, "route", "time", "system_code", "healthy_biz", "RV", "RS", "RD", "RR")


def feed_health_by_topic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Published reports per topic and day, as consumers see them."""
    kept = _kept(spark, folder)
    flat = flatten_reports(kept, ("source_ref", "out_topic"))
    return flat.groupBy("out_topic", an.report_day().alias("day")).agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count(F.when(F.col("healthy_biz") == "false", F.lit(1))).alias("n_unhealthy"),
        F.count_distinct("system_code").alias("n_systems"),
        F.avg("RR").alias("avg_rr"),
    )


def feed_routing_audit(kept: DataFrame, live: DataFrame) -> DataFrame:
    """Published reports with an unknown system or in the wrong topic.

    The live registry is reduced to one row per system code with the set of
    its topics (bounded by the registry) and looked up by code.
    """
    topics_by_code = live.groupBy("system_code").agg(F.collect_set("topic").alias("code_topics"))
    parsed = parse_report_values(kept, ("source_ref", "out_topic"))
    with_fields = parsed.select(
        "source_ref", "out_topic", "is_report", F.col("report.topic").alias("topic_field"), F.col("report.system_code").alias("system_code")
    )
    joined = with_fields.join(topics_by_code, "system_code", "left")
    issue = (
        F.when(~F.col("is_report"), F.lit("bad_value"))
        .when(~F.col("topic_field").eqNullSafe(F.col("out_topic")), F.lit("topic_field_mismatch"))
        .when(F.col("code_topics").isNull(), F.lit("unknown_system"))
        .when(~F.array_contains(F.col("code_topics"), F.col("out_topic")), F.lit("wrong_topic"))
    )
    return joined.select("source_ref", "out_topic", "system_code", issue.alias("issue")).where(F.col("issue").isNotNull())


def feed_routing_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of kept report records against the live registry."""
    live = reg.live_registry(read_table(spark, folder, "system_registry"))
    return feed_routing_audit(_kept(spark, folder), live)


def _encoded_with_route(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    records = read_table(spark, folder, "metric_records", spread_by=SOURCE_ID)
    live = reg.live_registry(read_table(spark, folder, "system_registry"))
    flat = mon.monitor_reports(records, live)
    nested = build_reports(flat, mon.DEFAULT_INSTITUTION, SOURCE_ID + ("route",))
    return nested.select(*SOURCE_ID, "route", "time", encode_report().alias("value"))


def write_topics_job(spark: SparkSession, folder: str, bootstrap_servers: str | None = None) -> DataFrame:
    """Publish each encoded report, without a key, to its route topic with
    the source identity as a header.  Without a broker the records go to a
    folder per topic, which is read back."""
    records = topics.topic_records(_encoded_with_route(spark, folder))
    if bootstrap_servers:
        topics.publish_kafka(records, bootstrap_servers)
        return records.select(*SOURCE_ID, "topic", "value")
    path = fresh_dir(spark, "topics")
    topics.publish_folder(records, path)
    return topics.read_folder(spark, path).select(*SOURCE_ID, "topic", "value")


REPORT_FOLDER_SCHEMA = "src_topic string, src_partition int, src_offset bigint, value string, route string, day string"


def write_report_folders(encoded: DataFrame, path: str) -> str:
    """Write reports as JSON lines under ``route=…/day=…`` folders; a report
    without a time goes to the default (unknown day) folder.

    The output is the next version under ``path``.  Readers take the newest complete
    one, so they never see a part, and a rerun never adds rows.  Returns its folder.
    """
    out = encoded.select(*SOURCE_ID, "value", "route", an.report_day().alias("day"))
    part = F.pmod(F.xxhash64(*SOURCE_ID), F.lit(topics.FILES_PER_TOPIC))
    version = next_version(encoded.sparkSession, path)
    out.repartition("route", "day", part).write.partitionBy("route", "day").json(version)
    return version


def write_report_folders_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Report feed written per destination and day, read back."""
    version = write_report_folders(_encoded_with_route(spark, folder), path or fresh_dir(spark, "report_folders"))
    back = spark.read.schema(REPORT_FOLDER_SCHEMA).json(version)
    return back.select(*SOURCE_ID, "route", "day", "value")
