"""A made-up landing folder of a few rows, small enough to work out by hand."""

import json
from datetime import datetime, timedelta

REGISTRY = [
    # The last row registers the key of the first again, with stray spaces.
    (0, "Counter", "SYS-A", "host-a", "app", "i1", "topic_a"),
    (1, "Online", "SYS-B", "host-b", "app", "i1", "topic_b"),
    (2, "Core", "SYS-C", "host-c", "app", "i1", "topic_c"),
    (3, "Counter", "SYS-D", " host-a", "app", "i1", " topic_d"),
]


def message(host, time, **changes):
    fields = {
        "tsDate": time, "host": host, "spv": "app", "intf": "i1", "trans_count_total": 100, "succ_count_total": 99,
        "resp_count_total": 99, "duration_avg": 0.2, "succ_p": 0.99, "resp_p": 0.99,
    }
    return json.dumps(fields | changes)


# Offset, seconds from the message's time to the broker, text.
RECORDS = [
    (0, 30, message("host-a", "20260302100030")),
    (1, 30, message("host-a", "20260302100100", resp_p=0.5)),
    (2, 30, message("host-a", "20260302100200", resp_p="0.5", duration_avg=0.4)),
    (3, 30, message("host-a", "20260302100400")),
    (3, 30, message("host-a", "20260302100400")),
    (4, 900, message("host-a", "20260302100430", resp_p=0.5)),
    (5, -5, message("host-b", "20260303000000", succ_p=0.5, duration_avg=0)),
    (6, 0, message("host-b", "20260303000100", resp_p="abc")),
    (7, 0, message("host-x", "20260303000100", resp_p="abc")),
    (8, 0, "{bad"),
    (9, 0, message("host-b", "20260230000000")),
    (10, 0, message("host-b", "20260303000200") + ',"x":1'),
]


def broker_time(text, lag):
    try:
        return datetime.strptime(json.loads(text)["tsDate"], "%Y%m%d%H%M%S") + timedelta(seconds=lag)
    except ValueError:
        return datetime(2026, 3, 3, 5, 30)


def report(topic, code, time, healthy="true", **changes):
    fields = {
        "topic": topic, "time": time, "institution": "INST-1", "system_code": code, "healthy_biz": healthy, "healthy_sys": "true",
        "status": {"RV": 100, "RS": 99.0, "RD": 200, "RR": 99.0}, "faults": [{}],
    }
    return json.dumps({k: v for k, v in (fields | changes).items() if v is not None})


AT = datetime(2026, 3, 2, 10, 2)
# Topic, offset, minutes after AT, source, text.
FEED = [
    ("topic_d", 0, 0, "t:0:0", report("topic_d", "SYS-D", "2026-03-02 10:00")),
    ("topic_d", 1, 1, "t:0:0", report("topic_d", "SYS-D", "2026-03-02 10:00")),
    ("topic_d", 2, 1, "t:0:1", report("topic_d", "SYS-D", "2026-03-02 10:01", status={"RV": 100, "RS": 99.0, "RD": 200, "RR": 50.0})),
    ("topic_a", 0, 2, "t:0:2", report("topic_d", "SYS-D", "2026-03-02 10:02", "false")),
    ("topic_b", 0, 3, "t:0:77", report("topic_b", "SYS-A", None)),
    ("topic_b", 1, 3, "t:0:5", "{bad"),
    ("topic_c", 0, 3, "t:0:78", report("topic_c", "SYS-B", "2026-03-03 00:00", status='{"RV": 7}')),
]

LANDED = [
    ("/landing/x/part-0.json", 0, message("host-a", "20260302103000")),
    ("/landing/x/part-0.json", 1, message("host-x", "20260302100000", resp_p="abc")),
    ("/landing/x/part-1.json", 0, message("host-a", "20260302103000")),
    ("/landing/x/part-1.json", 1, " "),
    ("/landing/x/part-1.json", 2, message("host-a", "20260302100000", resp_p="abc")),
    ("/landing/y/part-0.json", 0, message("host-b", "20260302100000", resp_p="NaN")),
    ("/landing/y/part-2.json", None, None),
    ("/landing/y/_SUCCESS", None, None),
    ("/landing/y/.part-9.crc", 0, "{bad"),
]

LISTS = {"system": "Counter,Core", "system_code": "P1,P2", "system_host": "host-a,host-c", "system_spv": "app,app", "system_intf": "i1,i1", "sink_kafka_topic": "topic_a,topic_c"}
PROFILES = {
    1: LISTS | {"trigger_condition": "resp_p>0.9", "institution": "ONE", "source_kafka_topic": "t"},
    # Stricter, and with another topic for the second system.
    2: LISTS | {"trigger_condition": "resp_p > 0.9 && duration_avg < 0.1", "sink_kafka_topic": "topic_a,topic_x", "institution": "TWO", "source_kafka_topic": "t"},
    3: LISTS | {"trigger_condition": "resp_p>0.9", "system_code": "P1", "source_kafka_topic": "t"},
    4: LISTS | {"trigger_condition": "java_method('a','b') = 'c'", "source_kafka_topic": "t"},
    5: {"system": "Counter", "trigger_condition": "resp_p>0.9"},
    6: LISTS | {"trigger_condition": "resp_p>0.9", "sink_kafka_topic": "topic_a"},
}

DEVICES = [
    {"deviceCode": "d1", "subDeviceId": "s", "properties": {"temp": {"time": 1772445600000, "value": 20, "type": "n"}, "state": {"time": "1772445600999", "value": "on", "error": "E1"}}},
    {"deviceCode": "d1", "properties": {"temp": {"value": "7"}, "text": '{"value":5}'}},
]
BATCHES = [
    (1, 0, json.dumps(DEVICES)), (1, 9, json.dumps(DEVICES)), (2, 0, "[]"), (3, 0, "{}"), (4, 0, json.dumps(DEVICES) + ",[]"),
]

LINES = ["1,Ann,30", "2, Bo ,x", " 3 ,,40,more", "4,Cy", "", "1,Ann,31"]
TIMES = ["2026-03-02 10:00:00", "2026-3-2 9:5:7", "2026/03/02", "20260302", "2026-02-30 10:00:00", "2026-03-02 10:00:00 x", "", None]


def write_landing(spark, root):
    tables = {
        "metric_records": ([("t", 0, o, broker_time(v, lag), v) for o, lag, v in RECORDS], "src_topic string, src_partition int, src_offset bigint, broker_ts timestamp, value string"),
        "system_registry": (REGISTRY, "ordinal int, system_name string, system_code string, host string, spv string, intf string, topic string"),
        "report_feed": ([(t, 0, o, AT + timedelta(minutes=m), r, v) for t, o, m, r, v in FEED], "out_topic string, out_partition int, out_offset bigint, broker_ts timestamp, source_ref string, value string"),
        "landed_files": ([(p, AT, k, v) for p, k, v in LANDED], "file_path string, file_mtime timestamp, line_no int, line string"),
        "monitor_settings": ([(p, k, key, v) for p, own in PROFILES.items() for k, (key, v) in enumerate(own.items(), 1)], "profile_id bigint, line_no int, setting_key string, setting_value string"),
        "telemetry_batches": ([(b, AT + timedelta(minutes=m), p) for b, m, p in BATCHES], "batch_id bigint, received_at timestamp, payload string"),
        "user_lines": ([(k, AT, v) for k, v in enumerate(LINES)], "line_id bigint, received_at timestamp, line string"),
        "time_texts": ([(k, "SYS-A", v, v) for k, v in enumerate(TIMES)], "text_id bigint, system_code string, raw_time string, raw_ref string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root
