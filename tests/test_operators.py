"""Operators on small rows built here: rules, reports, telemetry, delimited
lines and dates."""

import itertools
import json
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txvigil.functions.rules import InvalidRule, check_rule, normalize_rule
from txvigil.operators import dates as dt
from txvigil.operators.parse import explode_devices, parse_by_layout, parse_delimited, telemetry_devices
from txvigil.operators.reports import build_reports, encode_reports, flatten_reports
from txvigil.plans.together import failing_together


def test_rule_checks(spark):
    assert check_rule(spark, "resp_p > 0.9") == "resp_p > 0.9"
    for bad in ("resp_p + 1", "money > 3", "resp_p > 0.9 && succ_p > 0.99", ""):
        with pytest.raises(InvalidRule):
            check_rule(spark, bad)
    assert normalize_rule("resp_p>0.999||duration_avg<0.2") == "resp_p>0.999 OR duration_avg<0.2"


def test_rule_on_other_columns(spark):
    df = spark.createDataFrame([(2100, 11), (1000, 11)], "money int, age int")
    out = df.select(F.expr("money BETWEEN 2000 AND 4000 AND age = 11").alias("r")).collect()
    assert [r.r for r in out] == [True, False]


def _report_rows(spark):
    rows = [
        ("t", 0, 1, "topic_a", "2024-01-05 09:30:59", "SYS-A", "true", 250, 98.79, 141, 99.2),
        ("t", 0, 2, "topic_b", None, "SYS-B", "false", None, 0.0, -1, 12.35),
    ]
    schema = (
        "src_topic string, src_partition int, src_offset bigint, topic string, event_time string, "
        "system_code string, healthy_biz string, RV int, RS double, RD int, RR double"
    )
    df = spark.createDataFrame(rows, schema).withColumn("event_time", F.to_timestamp("event_time"))
    return build_reports(df, "INST-1", ("src_topic", "src_partition", "src_offset"))


def test_encoded_report_matches_the_published_shape(spark):
    enc = encode_reports(_report_rows(spark), ("src_offset",)).orderBy("src_offset").collect()
    first = json.loads(enc[0].value)
    assert first == {
        "topic": "topic_a",
        "time": "2024-01-05 09:30",
        "institution": "INST-1",
        "system_code": "SYS-A",
        "healthy_biz": "true",
        "healthy_sys": "true",
        "status": {"RV": 250, "RS": 98.79, "RD": 141, "RR": 99.2},
        "faults": [{}],
    }
    assert "time" not in json.loads(enc[1].value)


def test_encode_then_flatten_round_trip(spark):
    enc = encode_reports(_report_rows(spark), ("src_offset",))
    flat = flatten_reports(enc, ("src_offset",)).orderBy("src_offset").collect()
    assert [(r.time, r.system_code, r.RV, r.RS, r.RD, r.RR, r.faults) for r in flat] == [
        ("2024-01-05 09:30", "SYS-A", 250, 98.79, 141, 99.2, "[{}]"),
        (None, "SYS-B", None, 0.0, -1, 12.35, "[{}]"),
    ]


def test_flatten_skips_values_that_are_not_objects(spark):
    feed = spark.createDataFrame([(1, "[{}]"), (2, "{bad"), (3, '{"status":{"RV":3000000000,"RS":"x"}}')], "k int, value string")
    out = flatten_reports(feed, ("k",)).collect()
    assert [(r.k, r.RV, r.RS, r.faults) for r in out] == [(3, None, None, None)]


TELEMETRY = (
    '[{"deviceCode":"d1","subDeviceId":"","properties":{"t":{"time":1700000000999,"value":21.5,"type":"double","error":""},'
    '"r":{"time":1700000001000,"value":"7","type":"int"}}},'
    '{"deviceCode":"d1","subDeviceId":"s2","properties":{"t":{"time":1700000002500,"type":"double","error":"E1"}}}]'
)


def test_telemetry_batch_flattens_per_device_and_metric(spark):
    batches = spark.createDataFrame(
        [(1, TELEMETRY), (2, "[]"), (3, '[{"deviceCode":"d2","properties":{}}]'), (4, "{bad"), (5, '{"deviceCode":"d9","properties":{"t":{"time":5}}}')],
        "batch_id long, payload string",
    )
    out = explode_devices(telemetry_devices(batches)).orderBy("batch_id", "device_pos", "metric").collect()
    got = [(r.deviceid, r.metric, r.timestamp, r.value, r.type, r.error) for r in out]
    assert got == [
        ("d1", "r", 1700000001, 7.0, "int", None),
        ("d1", "t", 1700000000, 21.5, "double", ""),
        ("d1@s2", "t", 1700000002, 0.0, "double", "E1"),
    ]


def test_delimited_lines(spark):
    lines = ["1,ann,30", "2,bo,41,extra", "3,,22", "4,cy", "x,di,5", '5,"e,f",6', "", " 7 , sp ,8 ", "9,big,99999999999"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    out = parse_delimited(df).orderBy("line_id").collect()
    assert [(r.id, r.name, r.age, r.valid) for r in out] == [
        (1, "ann", 30, True),
        (2, "bo", 41, True),
        (3, "", 22, True),
        (None, None, None, False),
        (None, None, None, False),
        (None, None, None, False),
        (None, None, None, False),
        (7, " sp ", 8, True),
        (None, None, None, False),
    ]


def _texts(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "text_id long, raw string")


def test_detect_styles(spark):
    values = ["2024-03", "202403", "2024/03", "2024年03月", "20240305100000", "2024-3-5 7:05", "10:30", "03-05",
              "2024-02-30", "2024-03-05x", None, " 2024-03-05", "1970-01-01", "2024年03月05日 10:30:00"]
    out = dt.normalize_dates(_texts(spark, values), "raw", ("text_id",)).orderBy("text_id").collect()
    got = [(r.is_date, r.style, r.ts.strftime("%Y-%m-%d %H:%M:%S") if r.ts else None) for r in out]
    assert got == [
        (True, "yyyy-MM", "2024-03-01 00:00:00"),
        (True, "yyyyMM", "2024-03-01 00:00:00"),
        (True, "yyyy/MM", "2024-03-01 00:00:00"),
        (True, "yyyy年MM月", "2024-03-01 00:00:00"),
        (True, "yyyyMMddHHmmss", "2024-03-05 10:00:00"),
        (True, "yyyy-MM-dd HH:mm", "2024-03-05 07:05:00"),
        (False, None, None),
        (False, None, None),
        (False, None, None),
        (False, None, None),
        (False, None, None),
        (False, None, None),
        (True, "yyyy-MM-dd", "1970-01-01 00:00:00"),
        (True, "yyyy年MM月dd日 HH:mm:ss", "2024-03-05 10:30:00"),
    ]


def test_shift_keeps_style_and_clamps(spark):
    norm = dt.normalize_dates(_texts(spark, ["2024-01-31 10:00", "2024/02/29", "2024-03-05"]), "raw", ("text_id",))
    month = dt.shift_times(norm.where("text_id = 0"), "month", 1, ("text_id",)).collect()[0].shifted
    year = dt.shift_times(norm.where("text_id = 1"), "year", 1, ("text_id",)).collect()[0].shifted
    hours = dt.shift_times(norm.where("text_id = 2"), "hour", 5, ("text_id",)).collect()[0].shifted
    assert (month, year, hours) == ("2024-02-29 10:00", "2025/02/28", "2024-03-05")


def test_calendar_and_elapsed(spark):
    norm = dt.normalize_dates(_texts(spark, ["2024-01-07"]), "raw", ("text_id",))
    cal = dt.add_calendar(norm, ("text_id",)).collect()[0]
    assert (cal.weekday, cal.weekday_en, cal.weekday_short, cal.weekday_cn) == (7, "Sunday", "Sun.", "星期日")
    pairs = spark.createDataFrame([(0, "2024-01-02 00:01", "2024-01-01 23:59"), (1, "2024-01-01 23:59", "2024-01-02 00:01")], "text_id long, a string, b string")
    gaps = [r.gap_days for r in dt.add_elapsed(pairs, "a", "b", "2026-03-09", ("text_id",)).orderBy("text_id").collect()]
    assert gaps == [1, 1]
    age = dt.add_elapsed(spark.createDataFrame([(0, "x", "2025-02-02")], "text_id long, a string, b string"), "a", "b", "2026-03-09", ("text_id",)).collect()[0]
    assert (age.gap_days, age.age_years, age.age_months, age.age_days, age.age_label) == (None, 1, 1, 5, "1岁1个月5天")


def test_partial_styles(spark):
    df = _texts(spark, ["03-23 20:06", "02-30 10:00", "3-5 7:5", "x"])
    out = dt.parse_named_styles(df, "raw", "MM-dd HH:mm", 2026, ("text_id",)).orderBy("text_id").collect()
    assert [r.ts.strftime("%Y-%m-%d %H:%M") if r.ts else None for r in out] == ["2026-03-23 20:06", None, "2026-03-05 07:05", None]


@pytest.mark.parametrize("layout, lines, rows", [
    ("id int not null, name string, score double", ["1,Ann,1.5", "2,, ", "3, Bo ,abc", ",Cy,1", "99999999999,Di,1", "4,Ed", "5,,,more", " 6 ,x,1e3"], {
        0: (1, "Ann", 1.5), 6: (5, None, None), 7: (6, "x", 1000.0)}),
    ("code string not null, day date, price decimal(5,2), big bigint", ["a,2026-03-02,1.25,99999999999", ",,,", "b,2026-02-30,1,1", "c,,1000000,1", "d,2026-03-02,NaN,1"], {
        0: ("a", date(2026, 3, 2), Decimal("1.25"), 99999999999), 1: ("", None, None, None)}),
])
def test_lines_of_any_layout(spark, layout, lines, rows):
    parsed = parse_by_layout(spark.createDataFrame(list(enumerate(lines)), "line_no int, line string"), T.StructType.fromDDL(layout))
    found = parsed.collect()
    assert {r.line_no: tuple(r.row) for r in found if r.readable} == rows
    assert all(r.row is None for r in found if not r.readable)


def test_failing_together_matches_pairs_of_minutes(spark):
    r = random.Random(2)
    rows = [(r.choice("abcde"), f"2026-03-02 {r.randrange(9, 11):02}:{r.randrange(60):02}", r.choice(["true", "false"])) for _ in range(500)] + [("a", None, "false")]
    bad = {}
    for code, time, healthy in rows[:-1]:
        bad[code, time] = bad.get((code, time), False) or healthy == "false"
    want = {}
    for a, b in itertools.combinations("abcde", 2):
        common = [(bad[a, t], bad[b, t]) for code, t in bad if code == a and (b, t) in bad]
        n_a, n_b, both = (sum(x) for x in zip(*((p, q, p and q) for p, q in common)))
        want[a, b] = (len(common), n_a, n_b, both, both * len(common) / (n_a * n_b) if n_a * n_b else None)
    found = failing_together(spark.createDataFrame(rows, "system_code string, time string, healthy_biz string")).collect()
    assert {(r.system_a, r.system_b): (r.n_common, r.n_a, r.n_b, r.n_both, r.lift) for r in found} == want
