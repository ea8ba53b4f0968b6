"""Streams over input that arrives as many files, out of broker-time order."""

import os

import pytest
from pyspark.sql import functions as F

from txvigil.jobs import core, streams
from txvigil.operators import registry as reg
from txvigil.operators.parse import parse_metrics
from txvigil.plans.monitor import DEFAULT_INSTITUTION
from txvigil.functions.rules import SHIPPED_RULE
from txvigil.operators.replays import with_source_identity
from txvigil.sources.topic import kafka_source_options
from txvigil.streaming import tables
from txvigil.streaming.seen import RANGES, mark_repeated, merge_ranges, offset_ranges
from txvigil.streaming.monitor import flat_report_stream, monitor_stream, read_output, read_topic_stream


@pytest.fixture(scope="module")
def many_files(spark, small, tmp_path_factory):
    """The landed tables with one file for each partition; later files hold earlier
    records, so a watermark would lose them."""
    root = str(tmp_path_factory.mktemp("landing"))
    for name in ("metric_records", "report_feed"):
        df = spark.read.parquet(f"{small}/{name}.parquet")
        df.repartitionByRange(6, F.desc("broker_ts")).write.parquet(f"{root}/{name}.parquet")
    return root


def one_file_at_a_time(spark, folder, name):
    path = f"{folder}/{name}.parquet"
    return spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", 1).parquet(path)


def test_monitor_reports_every_record(spark, small, many_files, scratch):
    live = reg.live_registry(spark.read.parquet(f"{small}/system_registry.parquet"))
    want = core.monitor_batch_job(spark, small).count()
    for _ in range(2):  # a restart adds nothing
        monitor_stream(spark, one_file_at_a_time(spark, many_files, "metric_records"), live, f"{scratch}/out", f"{scratch}/checkpoint")
        assert read_output(spark, f"{scratch}/out", "reports").count() == want


def test_topic_keeps_every_identity(spark, many_files, scratch):
    read_topic_stream(one_file_at_a_time(spark, many_files, "metric_records"), f"{scratch}/out", f"{scratch}/checkpoint")
    want = spark.read.parquet(f"{many_files}/metric_records.parquet").select("src_topic", "src_partition", "src_offset").distinct().count()
    assert spark.read.parquet(f"{scratch}/out").count() == want


def test_reports_keep_every_reference(spark, many_files, scratch):
    tables.dedup_report_stream(one_file_at_a_time(spark, many_files, "report_feed"), f"{scratch}/out", f"{scratch}/checkpoint")
    want = spark.read.parquet(f"{many_files}/report_feed.parquet").select("source_ref").distinct().count()
    assert spark.read.parquet(f"{scratch}/out").select("source_ref").distinct().count() == want


def test_windows_count_every_report(spark, small, many_files, scratch):
    live = reg.live_registry(spark.read.parquet(f"{small}/system_registry.parquet"))
    reports = flat_report_stream(one_file_at_a_time(spark, many_files, "metric_records"), live, SHIPPED_RULE, DEFAULT_INSTITUTION)
    tables.health_windows(reports, f"{scratch}/partials", f"{scratch}/checkpoint")
    counted = tables.read_health_windows(spark, f"{scratch}/partials").agg(F.sum("n_reports")).first()[0]
    assert counted == core.monitor_batch_job(spark, small).where("time is not null").count()


def test_text_after_the_object_is_malformed(spark):
    # Made-up messages; the last three are broken on purpose.
    values = ['{"host":"a"}', "{'host':'a'}", '{"host":"a"} ', '{"host":"a"} trailing', '{"host":"a"}{"host":"b"}', "[{}]"]
    rows = [("t", 0, k, v) for k, v in enumerate(values)]
    df = spark.createDataFrame(rows, "src_topic string, src_partition int, src_offset long, value string")
    found = {r.src_offset: (r.malformed, r.host) for r in parse_metrics(df).collect()}
    assert [found[k] for k in range(6)] == [(False, "a")] * 3 + [(True, None)] * 3


def test_log_accounts_for_every_row(spark, small, many_files, scratch):
    live = reg.live_registry(spark.read.parquet(f"{small}/system_registry.parquet"))
    for _ in range(2):
        monitor_stream(spark, one_file_at_a_time(spark, many_files, "metric_records"), live, f"{scratch}/out", f"{scratch}/checkpoint")
        log = read_output(spark, f"{scratch}/out", "log", numbered=True)
        sums = log.agg(*(F.sum(c).alias(c) for c in log.columns), F.count("batch_id").alias("n")).first()
        outcomes = {r.outcome: r["count"] for r in core.message_accounting_job(spark, small).groupBy("outcome").count().collect()}
        assert {o: sums[f"n_{o}"] for o in outcomes} == outcomes
        assert sums.n_rows == spark.read.parquet(f"{small}/metric_records.parquet").count() == sums.n_repeated + sum(outcomes.values())
        assert sums.n_warnings == core.flag_zero_indicators_job(spark, small).count()
        assert sums.n == 6
    ranges = spark.read.parquet(f"{scratch}/checkpoint/seen/batch_id=5")
    partitions = ranges.select("src_topic", "src_partition").distinct().count()
    assert ranges.count() == partitions  # all offsets have arrived, so one range is left
    assert not os.path.exists(f"{scratch}/checkpoint/seen/batch_id=3")


def test_late_records_count_once(spark):
    seen = merge_ranges(spark.createDataFrame([("t", 0, 0, 9), ("t", 0, 10, 12), ("t", 0, 20, 70_000), ("t", 1, 5, 5)], RANGES))
    assert sorted(map(tuple, seen.collect())) == [("t", 0, 0, 12), ("t", 0, 20, 70_000), ("t", 1, 5, 5)]
    rows = [(0, 12), (0, 13), (0, 13), (0, 19), (0, 65_536), (0, 70_001), (1, 4), (1, 5), (2, 5)]
    records = spark.createDataFrame([("t", p, o, f"{k}") for k, (p, o) in enumerate(rows)], "src_topic string, src_partition int, src_offset bigint, value string")
    marked = mark_repeated(records, seen, ("value",))
    assert {r.value for r in marked.where("repeated").collect()} == {"0", "2", "4", "7"}
    after = merge_ranges(seen.unionByName(offset_ranges(marked.where("not repeated"))))
    assert sorted(map(tuple, after.collect())) == [("t", 0, 0, 13), ("t", 0, 19, 70_001), ("t", 1, 4, 5), ("t", 2, 5, 5)]


def test_health_windows_remember_few_ranges(spark, small, scratch):
    streams.health_windows_stream_job(spark, small, scratch)
    seen = spark.read.parquet(f"{scratch}/checkpoint/seen/batch_id=0")
    assert seen.count() == seen.select("src_topic", "src_partition").distinct().count()


def test_ranges_with_gaps_meet_at_the_edges_of_blocks(spark):
    rows = [("t", 0, 65_530, 65_535), ("t", 0, 65_536, 65_540), ("t", 0, 65_542, 65_542), ("t", 0, 131_071, 131_071), ("t", 0, 131_073, 200_000)]
    merged = merge_ranges(spark.createDataFrame(rows, RANGES))
    assert sorted(map(tuple, merged.collect())) == [("t", 0, 65_530, 65_540), *rows[2:]]


def test_odd_references_count_once_each(spark):
    feed = spark.createDataFrame([("t:0:5",), ("a:b:1:7",), ("free text",), ("t:0:" + "9" * 30,), (None,)], "source_ref string")
    found = {r.source_ref: (r.src_topic, r.src_partition, r.src_offset) for r in with_source_identity(feed).collect()}
    assert found == {"t:0:5": ("t", 0, 5), "a:b:1:7": ("a:b", 1, 7), "free text": ("free text", -1, 0), "t:0:" + "9" * 30: ("t:0:" + "9" * 30, -1, 0), None: ("", -1, 0)}


def test_kafka_options():
    options = kafka_source_options("b1:9092,b2:9092", "metrics", "latest", group="monitor")
    assert options["subscribe"] == "metrics" and options["startingOffsets"] == "latest"
    assert options["kafka.group.id"] == "monitor" and options["kafka.isolation.level"] == "read_committed"
