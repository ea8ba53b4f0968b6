"""Results of the jobs over the made-up landing folder, worked out by hand."""

import json
from datetime import datetime

import pytest
import small_landing

from txvigil.jobs import analytics, core, dates, devices, feed, landing, profiles, streams
from txvigil.plans.files import RefusedFiles
from txvigil.sinks import topics

D2, D3 = "2026-03-02", "2026-03-03"
ROUTES = [(k, "SYS-D", "topic_d") for k in range(5)] + [(5, "SYS-B", "topic_b"), (9, "SYS-B", "topic_b")]
ALWAYS = [(f, "string") for f in ("tsDate", "host", "spv", "intf")] + [(f, "number") for f in ("trans_count_total", "succ_count_total", "resp_count_total", "duration_avg", "succ_p")]
FIRST, LAST = datetime(2026, 3, 2, 10, 1), datetime(2026, 3, 3, 5, 30)

# Job, columns to compare (all if none are named), rows.
VALUES = [
    (analytics.status_transitions_job, "system_code time from_state to_state src_offset", [
        ("SYS-D", f"{D2} 10:01", "true", "false", 1), ("SYS-D", f"{D2} 10:04", "false", "true", 3), ("SYS-D", f"{D2} 10:04", "true", "false", 4)]),
    (analytics.unhealthy_streaks_job, "", [("SYS-D", f"{D2} 10:01", f"{D2} 10:02", 2), ("SYS-D", f"{D2} 10:04", f"{D2} 10:04", 1)]),
    (analytics.top_slowest_systems_job, "", [(D2, 1, "SYS-D", 240.0, 5), (D3, 1, "SYS-B", 0.0, 1)]),
    (analytics.route_volume_by_day_job, "", [("topic_d", D2, 5, 3, 500), ("topic_b", D3, 1, 0, 100), ("topic_b", None, 1, 0, 100)]),
    (analytics.system_health_by_day_job, "", [("SYS-B", D3, 1, 0, 1, 100, 50.0, 99.0, 0.0, 0), ("SYS-D", D2, 5, 3, 0, 500, 99.0, 69.6, 240.0, 400)]),
    (analytics.duplicate_minutes_job, "", [("SYS-D", f"{D2} 10:04", 2, 2)]),
    (analytics.late_arrivals_job, "", [("SYS-B", D3, 1, 0, -5), ("SYS-D", D2, 5, 1, 900)]),
    (analytics.approx_distinct_senders_job, "", [(D2, 1, 5), (D3, 2, 3)]),
    (analytics.rule_backtest_job, "", [("SYS-B", 2, 2, 1, 1), ("SYS-D", 5, 2, 2, 0)]),
    (analytics.reject_summary_job, "", [("malformed", datetime(2026, 3, 3, 5), 2), ("bad_measure", datetime(2026, 3, 3), 1)]),
    (analytics.silent_systems_job, "", [
        (s, f"2026-03-0{d}", n := {("SYS-D", 2): 4, ("SYS-B", 3): 1}.get((s, d), 0), 1440 - n) for s in ("SYS-B", "SYS-C", "SYS-D") for d in range(2, 9)]),
    (analytics.input_field_drift_job, "", [(f, t, 9, FIRST, LAST) for f, t in ALWAYS] + [
        ("resp_p", "number", 6, FIRST, LAST), ("resp_p", "string", 3, datetime(2026, 3, 2, 10, 2, 30), datetime(2026, 3, 3, 0, 1))]),
    (core.route_reports_by_position_job, "src_offset system_code route", [(k, s, "topic_c" if s == "SYS-D" else t) for k, s, t in ROUTES]),
    (core.route_reports_by_registry_job, "src_offset system_code route", ROUTES),
    (core.registry_conflicts_job, "", [("host-a", "app", "i1", 2, [0, 3], 3, "SYS-D", "topic_d", 2)]),
    (core.unregistered_senders_job, "", [("host-x", "app", "i1", 1, datetime(2026, 3, 3, 0, 1), datetime(2026, 3, 3, 0, 1))]),
    (core.message_accounting_job, "src_offset outcome", [(k, "reported") for k, *_ in ROUTES] + [(6, "rejected"), (7, "unregistered"), (8, "rejected"), (10, "rejected")]),
    (feed.feed_routing_audit_job, "", [
        ("t:0:2", "topic_a", "SYS-D", "topic_field_mismatch"), ("t:0:5", "topic_b", None, "bad_value"),
        ("t:0:77", "topic_b", "SYS-A", "unknown_system"), ("t:0:78", "topic_c", "SYS-B", "wrong_topic")]),
    (feed.archive_reports_job, "source_ref time healthy_biz RV RS RD RR faults", [
        ("t:0:0", f"{D2} 10:00", "true", 100, 99.0, 200, 99.0, "[{}]"), ("t:0:1", f"{D2} 10:01", "true", 100, 99.0, 200, 50.0, "[{}]"),
        ("t:0:2", f"{D2} 10:02", "false", 100, 99.0, 200, 99.0, "[{}]"), ("t:0:77", None, "true", 100, 99.0, 200, 99.0, "[{}]"),
        ("t:0:78", f"{D3} 00:00", "true", None, None, None, None, "[{}]")]),
    (feed.feed_health_by_topic_job, "", [
        ("topic_c", D3, 1, 0, 1, None), ("topic_a", D2, 1, 1, 1, 99.0), ("topic_d", D2, 2, 0, 1, 74.5), ("topic_b", None, 1, 0, 1, 99.0)]),
    (feed.reconcile_reports_job, "", [
        ("t:0:0", "same", []), ("t:0:1", "differs", ["healthy_biz"]), ("t:0:2", "differs", ["topic", "RD", "RR"]),
        ("t:0:3", "missing", None), ("t:0:4", "missing", None), ("t:0:9", "missing", None),
        ("t:0:5", "differs", ["time", "system_code", "healthy_biz", "healthy_sys", "RV", "RS", "RD", "RR"]),
        ("t:0:77", "unexpected", None), ("t:0:78", "unexpected", None)]),
    (feed.reroute_feed_job, "source_ref out_topic system_code route", [
        ("t:0:0", "topic_d", "SYS-D", "topic_d"), ("t:0:1", "topic_d", "SYS-D", "topic_d"), ("t:0:2", "topic_a", "SYS-D", "topic_d"),
        ("t:0:5", "topic_b", None, "topic_c"), ("t:0:77", "topic_b", "SYS-A", "topic_c"), ("t:0:78", "topic_c", "SYS-B", "topic_b")]),
    (feed.publish_delay_job, "", [
        ("topic_a", datetime(2026, 3, 2, 10), 1, 0, 90_000, 90_000, 90_000), ("topic_b", datetime(2026, 3, 2, 10), 2, 1, -50_095_000, -50_095_000, -50_095_000),
        ("topic_c", datetime(2026, 3, 2, 10), 1, 1, None, None, None), ("topic_d", datetime(2026, 3, 2, 10), 2, 0, 60_000, 90_000, 90_000)]),
    (feed.backfill_from_files_job, "", [("/landing/x/part-0.json", 0, "topic_d", f"{D2} 10:30", "SYS-D", "true", 100, 99.0, 200, 99.0)]),
    (streams.silence_alerts_job, "", [
        ("SYS-B", datetime(2026, 3, 3, 0, 1), datetime(2026, 3, 3, 0, 31), datetime(2026, 3, 3, 5, 30)),
        ("SYS-D", datetime(2026, 3, 2, 10, 19, 30), datetime(2026, 3, 2, 10, 49, 30), None)]),
    (landing.load_files_strict_job, "", [
        ("/landing/x/part-0.json", True, 2, 1, None, None), ("/landing/x/part-1.json", False, 3, 0, 1, "malformed"),
        ("/landing/y/part-0.json", False, 1, 0, 0, "bad_measure"), ("/landing/y/part-2.json", True, 0, 0, None, None)]),
    (profiles.settings_to_registry_job, "profile_id host ordinal system_name system_code topic", [
        (p, host, k, name, f"P{k + 1}", topic) for p, last in ((1, "topic_c"), (2, "topic_x"), (4, "topic_c"))
        for k, (host, name, topic) in enumerate([("host-a", "Counter", "topic_a"), ("host-c", "Core", last)])]),
    (profiles.invalid_profiles_job, "", [(3, "unequal_lists", 2), (5, "missing_list", 1), (6, "short_topics", 2)]),
    (profiles.check_health_rules_job, "profile_id valid usable_rule", [(2, False, "resp_p > 0.9 AND duration_avg < 0.1"), (4, False, None)] + [(p, True, "resp_p>0.9") for p in (1, 3, 5, 6)]),
    (profiles.monitor_all_profiles_job, "profile_id src_offset institution system_code healthy_biz", [
        (p, k, i, "P1", "true" if p == 1 and k in (0, 3) else "false") for p, i in ((1, "ONE"), (2, "TWO")) for k in range(5)]),
    (profiles.profile_report_diff_job, "", [(1, 2, "t", 0, k, "true", "false", "P1", "P1", "topic_a", "topic_a") for k in (0, 3)]),
    (devices.telemetry_daily_stats_job, "", [("d1@s", "temp", D2, 1, 20.0, 20.0, 20.0, 0), ("d1@s", "state", D2, 1, None, None, None, 1)]),
    (devices.telemetry_to_table_job, "batch_id device_pos metric deviceid timestamp value type error", [
        (1, 0, "temp", "d1@s", 1772445600, 20.0, "n", None), (1, 0, "state", "d1@s", 1772445600, None, None, "E1"),
        (1, 1, "temp", "d1", None, 7.0, None, None), (1, 1, "text", "d1", None, 0.0, None, None)]),
    (devices.lines_to_table_job, "", [(0, 1, "Ann", 30), (2, 3, "", 40), (5, 1, "Ann", 31)]),
    (dates.date_style_counts_job, "", [(None, 4, 0.5), ("yyyy-MM-dd HH:mm:ss", 2, 0.25), ("yyyy/MM/dd", 1, 0.125), ("yyyyMMdd", 1, 0.125)]),
    (dates.reformat_times_job, "", [(0, "20260302100000"), (1, "20260302090507")] + [(k, None) for k in range(2, 8)]),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return small_landing.write_landing(spark, str(tmp_path_factory.mktemp("landing")))


def in_order(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("job, columns, rows", VALUES, ids=[job.__name__ for job, *_ in VALUES])
def test_values(spark, folder, job, columns, rows):
    found = job(spark, folder)
    assert in_order(map(tuple, found.select(*(columns.split() or found.columns)).collect())) == in_order(rows)


@pytest.mark.parametrize("job, place, day", [(feed.write_topics_job, "topic", None), (feed.write_report_folders_job, "route", "day")])
def test_published_text(spark, folder, job, place, day):
    found = {r.src_offset: r for r in job(spark, folder).collect()}
    assert [(k, json.loads(r.value)["system_code"], r[place]) for k, r in sorted(found.items())] == ROUTES
    assert json.loads(found[2].value) == {
        "topic": "topic_d", "time": f"{D2} 10:02", "institution": "INST-1", "system_code": "SYS-D", "healthy_biz": "false",
        "healthy_sys": "true", "status": {"RV": 100, "RS": 99.0, "RD": 400, "RR": 50.0}, "faults": [{}],
    }
    assert "time" not in json.loads(found[9].value)
    assert day is None or [found[k][day] for k in (4, 5, 9)] == [D2, D3, None]


def test_missing_reports_are_published_once(spark, folder, scratch):
    for _ in range(2):
        feed.reconcile_reports_job(spark, folder, out=scratch)
        sent = topics.read_folder(spark, f"{scratch}/topics", "source_ref string").collect()
        assert in_order((r.source, r.topic) for r in sent) == [("t:0:3", "topic_d"), ("t:0:4", "topic_d"), ("t:0:9", "topic_b")]


def test_any_map_routes_the_feed(spark, folder):
    found = feed.reroute_feed_job(spark, folder, routes={"SYS-A": "new", "SYS-D": "newer"}, default="rest").collect()
    assert in_order((r.source_ref, r.route) for r in found) == [("t:0:0", "newer"), ("t:0:1", "newer"), ("t:0:2", "newer"), ("t:0:5", "rest"), ("t:0:77", "new"), ("t:0:78", "rest")]


def test_refused_files_yield_no_report(spark, folder, scratch):
    landing.load_files_strict_job(spark, folder, out=f"{scratch}/a")
    assert [(r.file_path, r.line_no, r.route) for r in spark.read.parquet(f"{scratch}/a/reports").collect()] == [("/landing/x/part-0.json", 0, "topic_d")]
    with pytest.raises(RefusedFiles, match="2 files refused; /landing/x/part-1.json, line 1: malformed"):
        landing.load_files_strict_job(spark, folder, out=f"{scratch}/b", must_be_complete=True)


@pytest.mark.parametrize("new, institutions", [(2, ["ONE", "ONE", "TWO", "TWO", "TWO"]), (3, ["ONE"] * 5)])
def test_profiles_switch_by_broker_time(spark, folder, scratch, new, institutions):
    """The third profile's lists are unequal, so the first keeps all records."""
    for _ in range(2):  # a restart adds nothing
        found = streams.switch_profile_job(spark, folder, scratch, 1, new, f"{D2} 10:02:00").collect()
        assert [r.institution for r in sorted(found, key=lambda r: r.src_offset)] == institutions
    assert {(r.profile_id, r.healthy_biz) for r in found if r.src_offset == 3} == {(2, "false") if new == 2 else (1, "true")}
