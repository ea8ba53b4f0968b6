"""Message-level behaviour of the monitor: parsing, matching, health rule,
indicators and report fields, on small messages built here."""

import json

import pytest
from pyspark.sql import functions as F

from txvigil.operators.registry import build_registry
from txvigil.plans import monitor as mon

BASE = {
    "tsDate": "20240105093059",
    "host": "host-click",
    "spv": "app0",
    "intf": "if1",
    "trans_count_total": 250.0,
    "succ_count_total": 245.0,
    "resp_count_total": 248.0,
    "duration_avg": 0.1412,
    "succ_p": 0.98791,
    "resp_p": 0.992,
}

REGISTRY = [
    (0, "Counter", "SYS-A", "host-click", "app0", "if1", "topic_a"),
    (1, "Online", "SYS-B", "host-view", "app1", "if1", "topic_b"),
    (2, "Core", "SYS-C", "host-purchase", "app0", "if1", "topic_c"),
    (3, "Cards", "SYS-D", "host-signup", "app1", "if2", "topic_d"),
]
REG_SCHEMA = "ordinal int, system_name string, system_code string, host string, spv string, intf string, topic string"

# (override, time, healthy_biz, RV, RS, RD, RR, zero_flag)
CASES = [
    ({}, "2024-01-05 09:30", "true", 250, 98.79, 141, 99.2, False),
    ({"resp_p": 0.9}, "2024-01-05 09:30", "false", 250, 98.79, 141, 90.0, False),
    ({"resp_p": 0.90001}, "2024-01-05 09:30", "true", 250, 98.79, 141, 90.0, False),
    ({"succ_p": 0.12345}, "2024-01-05 09:30", "true", 250, 12.35, 141, 99.2, False),
    ({"succ_p": 0.28745}, "2024-01-05 09:30", "true", 250, 28.74, 141, 99.2, False),
    ({"succ_p": 1.2}, "2024-01-05 09:30", "true", 250, 120.0, 141, 99.2, False),
    ({"trans_count_total": 9.9}, "2024-01-05 09:30", "true", 9, 98.79, 141, 99.2, False),
    ({"duration_avg": 0.0004}, "2024-01-05 09:30", "true", 250, 98.79, 0, 99.2, True),
    ({"duration_avg": -0.0015}, "2024-01-05 09:30", "true", 250, 98.79, -1, 99.2, False),
    ({"resp_p": None}, "2024-01-05 09:30", "false", 250, 98.79, 141, 0.0, True),
    ({"resp_p": "0.95"}, "2024-01-05 09:30", "true", 250, 98.79, 141, 95.0, False),
    ({"tsDate": 20240105093059}, "2024-01-05 09:30", "true", 250, 98.79, 141, 99.2, False),
    ({"tsDate": "20240230093000"}, None, "true", 250, 98.79, 141, 99.2, False),
    ({"extra": 1}, "2024-01-05 09:30", "true", 250, 98.79, 141, 99.2, False),
    ({"trans_count_total": 3e9}, "2024-01-05 09:30", "true", None, 98.79, 141, 99.2, True),
]


def _records(spark, values):
    rows = [("t", 0, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "src_topic string, src_partition int, src_offset bigint, value string")


def _live(spark):
    return build_registry(spark.createDataFrame(REGISTRY, REG_SCHEMA))


def _message(override):
    m = dict(BASE)
    m.update(override)
    return json.dumps(m)


def test_indicator_and_label_cases(spark):
    values = [_message(o) for o, *_ in CASES]
    out = mon.monitor_reports(_records(spark, values), _live(spark)).orderBy("src_offset").collect()
    assert len(out) == len(CASES)
    for row, (override, time, healthy, rv, rs, rd, rr, zero) in zip(out, CASES):
        got = (row.time, row.healthy_biz, row.RV, row.RS, row.RD, row.RR, row.zero_flag)
        assert got == (time, healthy, rv, rs, rd, rr, zero), override
        assert row.institution == "INST-1" and row.healthy_sys == "true"


def test_single_quoted_message_is_the_base_message(spark):
    quoted = str(BASE)  # Python repr: single-quoted keys and strings
    out = mon.monitor_reports(_records(spark, [quoted]), _live(spark)).collect()
    assert [(r.RV, r.RS, r.RD, r.RR, r.route) for r in out] == [(250, 98.79, 141, 99.2, "topic_a")]


def test_outcomes_of_unusable_and_unregistered_messages(spark):
    values = [
        "{bad",
        "",
        "null",
        "[{}]",
        '{"host":"gw-001","spv":"svc1"',
        _message({"resp_p": "abc"}),
        _message({"resp_p": "NaN"}),
        _message({"host": "other"}),
        _message({"host": "HOST-CLICK"}),
        _message({"host": None}),
        _message({"host": "host-clicka", "spv": "pp0"}),
        _message({"host": "other", "resp_p": "abc"}),
        _message({}),
    ]
    c = mon.classify(_records(spark, values), _live(spark)).orderBy("src_offset").collect()
    outcomes = [(r.outcome, r.reason) for r in c]
    assert outcomes == [
        ("rejected", "malformed"),
        ("rejected", "malformed"),
        ("rejected", "malformed"),
        ("rejected", "malformed"),
        ("rejected", "malformed"),
        ("rejected", "bad_measure"),
        ("rejected", "bad_measure"),
        ("unregistered", None),
        ("unregistered", None),
        ("unregistered", None),
        ("unregistered", None),
        ("unregistered", None),
        ("reported", None),
    ]


def test_copies_of_a_record_count_once_but_resends_are_reported(spark):
    base = _message({})
    rows = [("t", 0, 1, base), ("t", 0, 1, base), ("t", 0, 2, base)]
    df = spark.createDataFrame(rows, "src_topic string, src_partition int, src_offset bigint, value string")
    out = mon.monitor_reports(df, _live(spark)).collect()
    assert sorted(r.src_offset for r in out) == [1, 2]


def test_registry_last_entry_wins_and_spaces_are_removed(spark):
    rows = REGISTRY + [(4, "Counter new", " SYS-A2 ", " host-click", "app0 ", "if1", " topic_x")]
    live = build_registry(spark.createDataFrame(rows, REG_SCHEMA)).where(F.col("host") == "host-click").collect()
    assert [(r.ordinal, r.system_code, r.topic, r.system_name) for r in live] == [(4, "SYS-A2", "topic_x", "Counter new")]


@pytest.mark.parametrize(
    "rule,expected",
    [
        ("resp_p > 0.9", "true"),
        ("resp_p > 0.9 AND succ_p > 0.99", "false"),
        ("resp_p > 0.999 OR duration_avg < 0.2", "true"),
    ],
)
def test_rules_over_raw_measures(spark, rule, expected):
    out = mon.monitor_reports(_records(spark, [_message({})]), _live(spark), rule=rule).collect()
    assert out[0].healthy_biz == expected
