"""Silence alerts while records arrive late and in any order."""

from datetime import datetime, timedelta

import small_landing
from pyspark.sql import functions as F

from txvigil.operators.registry import live_registry
from txvigil.streaming.silence import silence_alerts


def at(minute):
    return datetime(2026, 3, 2) + timedelta(minutes=minute)


def changes(spark, path):
    rows = spark.read.option("basePath", path).parquet(f"{path}/batch_id=*").orderBy("batch_id", "last_heard").collect()
    return [(r.batch_id, r.change, (r.last_heard - at(0)).seconds // 60, r.heard_again and (r.heard_again - at(0)).seconds // 60) for r in rows]


def test_alerts_are_raised_cleared_and_withdrawn(spark, scratch):
    live = live_registry(spark.createDataFrame(small_landing.REGISTRY, "ordinal int, system_name string, system_code string, host string, spv string, intf string, topic string"))
    schema = "src_topic string, src_partition int, src_offset bigint, broker_ts timestamp, value string"

    def arrive(*messages):
        rows = [("t", 0, 0, at(m), small_landing.message(host, "20260302000000")) for host, m in messages]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        records = spark.readStream.schema(schema).parquet(f"{scratch}/in")
        silence_alerts(records, live, f"{scratch}/alerts", f"{scratch}/checkpoint")  # each call is a restart
        return changes(spark, f"{scratch}/alerts")

    # Minutes of made-up messages; host-x is not registered, but shows that time goes on.
    assert arrive(("host-b", 0), ("host-b", 29), ("host-x", 58)) == []
    raised = [(1, "raised", 29, None)]
    assert arrive(("host-x", 59)) == raised
    assert arrive(("host-x", 70), ("host-x", 70)) == raised
    assert arrive(("host-b", 45)) == [*raised, (3, "withdrawn", 29, None)]
    assert arrive(("host-x", 75)) == (later := [*raised, (3, "withdrawn", 29, None), (4, "raised", 45, None)])
    assert arrive(("host-b", 80)) == [*later, (5, "cleared", 45, 80)]
