"""Senders and volumes that the monitor's single reports do not show, and tables
that are merged again.  All messages are made up for the tests."""

import json
from datetime import datetime

from txvigil.jobs import core, devices
from txvigil.operators.registry import build_registry
from txvigil.plans import coverage
from txvigil.plans import monitor as mon

GOOD = {"trans_count_total": 10, "succ_count_total": 9, "resp_count_total": 9, "duration_avg": 0.1, "succ_p": 0.9, "resp_p": 0.95}
REGISTRY = [(0, "Cards", "SYS-A", "ab", "c", "d", "t1"), (1, "Loans", "SYS-B", "h", "s", "i", "t2")]


def _inputs(spark, rows):
    """Records from (day, key or None, changes) and the live registry."""
    records = []
    for n, (day, key, changes) in enumerate(rows):
        body = dict(zip(("host", "spv", "intf"), key or (), strict=False)) | {"tsDate": f"202603{day:02}101500"} | GOOD | changes
        records.append(("in", 0, n, datetime(2026, 3, day, 12), json.dumps(body) if key else "{broken"))
    records.append(records[0])  # landed twice
    live = build_registry(spark.createDataFrame(REGISTRY, "ordinal int, system_name string, system_code string, host string, spv string, intf string, topic string"))
    return spark.createDataFrame(records, "src_topic string, src_partition int, src_offset long, broker_ts timestamp, value string"), live


A, B = ("ab", "c", "d"), ("h", "s", "i")
BAD = {"resp_p": "none"}


def test_rejects_by_system(spark):
    found = coverage.rejects_by_system(*_inputs(spark, [(2, A, BAD), (2, A, {}), (3, A, {}), (3, B, BAD), (3, None, {}), (3, ("x", "y", "z"), BAD)]))
    assert sorted(map(tuple, found.collect())) == [("SYS-A", "2026-03-02", 1, 2), ("SYS-B", "2026-03-03", 1, 1)]


def test_registry_coverage(spark):
    others = [(2, (f"x{k:02}", "y", "z"), {}) for k in range(11)]
    rows = [(2, A, {}), (2, B, BAD), *others, (2, ("x10", "y", "z"), {}), (2, ("x10", "y"), {}), (3, A, {}), (3, None, {})]
    first, second = coverage.registry_coverage(*_inputs(spark, rows)).orderBy("day").collect()
    assert (first.day, first.n_registered, first.n_unregistered, first.registered_share) == ("2026-03-02", 2, 13, 2 / 15)
    keys = [tuple(k) for k in first.top_unregistered]
    assert keys == [("x10", "y", "z", 2), *[(f"x{k:02}", "y", "z", 1) for k in range(9)]]
    assert tuple(second) == ("2026-03-03", 1, 0, 1.0, [])


def test_near_miss_senders(spark):
    _, live = _inputs(spark, [(2, A, {})])
    senders = [("AB ", "c", "D", 3), ("a", "bc", "d", 2), ("a", "b", "c", 1), (None, "s", "i", 9), ("H", "si", "", 1)]
    found = coverage.near_miss_senders(spark.createDataFrame(senders, "host string, spv string, intf string, n_messages long"), live)
    assert sorted(map(tuple, found.collect())) == [
        ("AB ", "c", "D", "ab", "c", "d", "SYS-A", "case_or_space", 3),
        ("a", "bc", "d", "ab", "c", "d", "SYS-A", "shifted_parts", 2),
    ]


def test_volume_against_usual(spark):
    records, live = _inputs(spark, [(2, A, {}), (2, A, {"trans_count_total": 20}), (3, A, {}), (9, A, {})])
    found = coverage.volume_against_usual(mon.monitor_reports(records, live), live, "2026-03-02", "2026-03-08").collect()
    assert len(found) == 2 * 168
    ten = {r.hour.day: (r.volume, r.usual_volume, r.ratio) for r in found if r.system_code == "SYS-A" and r.hour.hour == 10}
    assert ten[2] == (30, 10 / 6, 30 / (10 / 6)) and ten[3] == (10, 5.0, 2.0) and ten[4] == (0, 40 / 6, 0.0)
    assert all((r.volume, r.usual_volume, r.ratio) == (0, 0.0, None) for r in found if r.system_code == "SYS-B")


def test_monitor_writes_its_tables(spark, small, scratch):
    core.monitor_batch_job(spark, small, f"{scratch}/out")
    stored = {name: spark.read.parquet(f"{scratch}/out/{name}").count() for name in ("reports", "rejects", "warnings")}
    assert stored["rejects"] == core.reject_bad_messages_job(spark, small).count()
    assert stored["warnings"] == core.flag_zero_indicators_job(spark, small).count()


def _land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_older_readings_change_nothing(spark, scratch):
    def batch(name, number, time, value):
        payload = json.dumps([{"deviceCode": "d1", "properties": {"temp": {"time": time * 1000, "value": value}}}])
        return _land(spark, f"{scratch}/{name}", "telemetry_batches", [(number, datetime(2026, 3, 2), payload)], "batch_id long, received_at timestamp, payload string")

    def merged(folder):
        return [(r.deviceid, r.metric, r.timestamp, r.value, r.batch_id) for r in devices.telemetry_latest_readings_job(spark, folder, f"{scratch}/table").collect()]

    assert merged(batch("new", 1, 200, 2.0)) == [("d1", "temp", 200, 2.0, 1)]
    assert merged(batch("old", 2, 100, 1.0)) == [("d1", "temp", 200, 2.0, 1)]
    assert merged(batch("newer", 3, 300, 3.0)) == [("d1", "temp", 300, 3.0, 3)]


def test_older_users_change_nothing(spark, scratch):
    def lines(name, *rows):
        return _land(spark, f"{scratch}/{name}", "user_lines", [(n, datetime(2026, 3, day), line) for n, day, line in rows], "line_id long, received_at timestamp, line string")

    def merged(folder):
        return [(r.id, r.name, r.age, r.line_id, r.n_lines) for r in devices.user_latest_per_id_job(spark, folder, f"{scratch}/table").orderBy("id").collect()]

    assert merged(lines("new", (5, 3, "1,ann,30"), (6, 3, "2,bob,40"))) == [(1, "ann", 30, 5, 1), (2, "bob", 40, 6, 1)]
    assert merged(lines("old", (1, 2, "1,amy,29"))) == [(1, "ann", 30, 5, 1), (2, "bob", 40, 6, 1)]
    assert merged(lines("later", (9, 4, "2,rob,41")))[1] == (2, "rob", 41, 9, 1)
