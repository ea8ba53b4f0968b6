"""Values that are only partly readable keep their good parts.

The messages are made up for the tests.
"""

import json

from txvigil.operators.parse import explode_devices, parse_metrics, telemetry_devices
from txvigil.operators.reports import flatten_reports


def _readings(spark, *payloads):
    batches = spark.createDataFrame(list(enumerate(payloads)), "batch_id long, payload string")
    rows = explode_devices(telemetry_devices(batches)).collect()
    return sorted((r.batch_id, r.device_pos, r.metric, r.deviceid, r.timestamp, r.value, r.type) for r in rows)


def test_a_bad_reading_leaves_the_others_of_its_device(spark):
    good = {"time": 1700000000123, "value": "2.5", "type": "float"}
    payload = json.dumps([{"deviceCode": "d", "subDeviceId": "s", "properties": {"t": 5, "u": good, "v": "x", "w": None}}])
    assert _readings(spark, payload) == [
        (0, 0, "t", "d@s", None, 0.0, None),
        (0, 0, "u", "d@s", 1700000000, 2.5, "float"),
        (0, 0, "v", "d@s", None, 0.0, None),
        (0, 0, "w", "d@s", None, 0.0, None),
    ]


def test_payloads_that_are_no_array_of_objects_give_no_readings(spark):
    good = '[{"deviceCode":"d","properties":{"u":{"value":1}}}]'
    assert _readings(spark, good + " trailing", good[1:-1], "[1]", "", "null", "[]") == []
    assert len(_readings(spark, good, good.replace('"', "'"))) == 2


def test_a_report_with_an_unusable_status_keeps_its_other_fields(spark):
    values = ['{"time":"x","status":"none"}', '{"time":"y","status":{"RV":7,"RS":"bad","RR":1.5},"faults":[{}]}', '{"time":"z"} more', "[{}]", "null", None]
    feed = spark.createDataFrame(list(enumerate(values)), "n int, value string")
    rows = flatten_reports(feed, ("n",)).orderBy("n").collect()
    assert [(r.n, r.time, r.RV, r.RS, r.RD, r.RR, r.faults) for r in rows] == [(0, "x", None, None, None, None, None), (1, "y", 7, None, None, 1.5, "[{}]")]


def test_a_time_written_as_a_fraction_reads_as_its_digits(spark):
    records = spark.createDataFrame([(1, '{"tsDate":20260302010203.0}'), (2, '{"tsDate":20260302010203}')], "n int, value string")
    rows = parse_metrics(records, keep=("n",)).collect()
    assert {(r.ts_date, str(r.event_time)) for r in rows} == {("20260302010203", "2026-03-02 01:02:03")}
