"""Jobs over the smallest landed tables: reference SQL comparisons, laws,
plan shape, streaming against batch, and folder jobs."""

import os
import time

import duckdb
import pandas as pd
from pyspark.sql import functions as F

from txvigil.jobs import analytics, core, devices, feed, landing, profiles, streams
from txvigil.reference_sql import reference_sql

TABLES = ("metric_records", "system_registry", "monitor_settings", "report_feed", "user_lines", "landed_files")


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(df, key):
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif df[c].dtype == object:
            df[c] = df[c].where(df[c].notna(), None)
    return df.sort_values(key).reset_index(drop=True)


def _same(spark_df, duck_df, key):
    left = _norm(spark_df.toPandas(), key)
    right = _norm(duck_df[list(spark_df.columns)], key)
    assert len(left) == len(right)
    for c in left.columns:
        a, b = left[c].tolist(), right[c].tolist()
        assert [None if pd.isna(x) else x for x in a] == [None if pd.isna(x) else x for x in b], c


def test_against_reference_sql(spark, small):
    cases = [
        (core.build_registry_job, "live_registry", ["host", "spv", "intf"]),
        (profiles.effective_settings_job, "live_settings", ["profile_id", "setting_key"]),
        (feed.drop_replays_job, "first_report_copies", ["source_ref"]),
        (devices.parse_delimited_job, "delimited_users", ["line_id"]),
        (landing.landing_freshness_job, "landing_directory_freshness", ["directory"]),
        (analytics.redelivery_audit_job, "topic_redelivery", ["src_topic", "src_partition"]),
    ]
    for job, sql_name, key in cases:
        _same(job(spark, small), _duck(small, reference_sql(sql_name)), key)


def test_every_record_has_one_outcome(spark, small):
    acc = core.message_accounting_job(spark, small)
    n_ids = spark.read.parquet(f"{small}/metric_records.parquet").select("src_topic", "src_partition", "src_offset").distinct().count()
    assert acc.count() == n_ids
    counts = {r.outcome: r["count"] for r in acc.groupBy("outcome").count().collect()}
    reports = core.monitor_batch_job(spark, small)
    rejects = core.reject_bad_messages_job(spark, small)
    assert counts["reported"] == reports.count()
    assert counts["rejected"] == rejects.count()
    assert reports.where(F.col("route").isNull()).count() == 0
    ids = ["src_topic", "src_partition", "src_offset"]
    assert acc.where("outcome = 'reported'").select(*ids).exceptAll(reports.select(*ids)).count() == 0


def test_monitor_plan_parses_once_and_broadcasts(spark, small):
    plan = core.assess_records(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_stream_equals_batch_and_restart_adds_nothing(spark, small, scratch):
    from txvigil.operators import registry as reg
    from txvigil.sources.tables import stream_table
    from txvigil.streaming.monitor import monitor_stream, read_output

    live = reg.live_registry(spark.read.parquet(f"{small}/system_registry.parquet"))
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    monitor_stream(spark, stream_table(spark, small, "metric_records"), live, out, ckpt)
    first = read_output(spark, out, "reports").drop("event_time")
    batch = core.monitor_batch_job(spark, small)
    assert first.count() == batch.count()
    assert first.select(*batch.columns).exceptAll(batch).count() == 0
    monitor_stream(spark, stream_table(spark, small, "metric_records"), live, out, ckpt)
    assert read_output(spark, out, "reports").count() == batch.count()


def test_status_table_matches_batch_latest(spark, small):
    current = streams.latest_status_upsert_job(spark, small)
    reports = core.monitor_batch_job(spark, small).where("time IS NOT NULL")
    expect = reports.groupBy("system_code").agg(F.max_by("time", F.struct("time", "src_topic", "src_partition", "src_offset")).alias("t"))
    got = current.select("system_code", F.col("time").alias("t"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expect.collect()))


def test_windows_match_batch_aggregate(spark, small):
    win = streams.health_windows_stream_job(spark, small)
    reports = core.monitor_batch_job(spark, small).where("time IS NOT NULL")
    expect = reports.groupBy("system_code", F.window(F.to_timestamp("time", "yyyy-MM-dd HH:mm"), "5 minutes").start.alias("window_start")).count()
    got = win.select("system_code", "window_start", F.col("n_reports").alias("count"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expect.collect()))


def test_quantiles_within_rank_error(spark, small):
    q = {r.system_code: r for r in analytics.approx_latency_quantiles_job(spark, small).collect()}
    values = {}
    for r in core.monitor_batch_job(spark, small).where("RD IS NOT NULL").select("system_code", "RD").collect():
        values.setdefault(r.system_code, []).append(r.RD)
    for code, vs in values.items():
        vs.sort()
        n = len(vs)
        assert q[code].n_values == n
        for qq, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            import math

            target = math.ceil(qq * n)
            tol = max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(vs) if v == q[code][col]]
            assert any(abs(p - target) <= tol for p in positions), (code, col)


def _write_tree(root, files):
    for path, (lines, mtime) in files.items():
        full = root + path
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8") as fh:
            for line in lines:
                fh.write(line + "\n")
        os.utime(full, (mtime, mtime))


def test_folder_jobs(spark, scratch):
    t0 = time.time() - 3600
    files = {
        "/landing/txm/feed=a/dt=1/part-000-00001.json": (["a1", "", "a3"], t0),
        "/landing/txm/feed=a/dt=1/part-000-00002.json": (["b1"], t0 + 10),
        "/landing/txm/feed=a/dt=1/part-000-00003.json": ([], t0 + 20),
        "/landing/txm/feed=a/dt=1/_SUCCESS": ([], t0 + 30),
        "/landing/txm/feed=a/dt=2/part-000-00004.json": (["c1"], t0 + 5),
        "/landing/txm/feed=a/dt=2/part-000-00005.json": (["d1", "d2"], t0 + 5),
        "/landing/txm/feed=a/dt=2/other.txt": (["e1"], t0),
    }
    _write_tree(scratch, files)
    lines = landing.read_lines(spark, scratch).collect()
    got = sorted((r.file_path.rsplit("/", 1)[-1], r.line_no, r.line) for r in lines)
    assert got == [
        ("part-000-00001.json", 0, "a1"),
        ("part-000-00001.json", 1, ""),
        ("part-000-00001.json", 2, "a3"),
        ("part-000-00002.json", 0, "b1"),
        ("part-000-00004.json", 0, "c1"),
        ("part-000-00005.json", 0, "d1"),
        ("part-000-00005.json", 1, "d2"),
    ]
    snap = landing.latest_snapshot(spark, scratch).collect()
    assert sorted((r.directory, r.line) for r in snap) == [
        ("/landing/txm/feed=a/dt=1", "b1"),
        ("/landing/txm/feed=a/dt=2", "d1"),
        ("/landing/txm/feed=a/dt=2", "d2"),
    ]
    out = f"{scratch}/compacted"
    compacted = landing.compact_files(spark, scratch, out=out, files_per_dir=4)
    assert sorted((r.directory, r.line) for r in compacted.collect()) == sorted(
        [("/landing/txm/feed=a/dt=1", x) for x in ("a1", "", "a3", "b1")]
        + [("/landing/txm/feed=a/dt=2", x) for x in ("c1", "d1", "d2", "e1")]
    )
    assert os.path.exists(scratch + "/landing/txm/feed=a/dt=1/part-000-00001.json")
    assert sorted(os.listdir(f"{out}/landing/txm/feed=a")) == ["dt=1", "dt=2"]
    assert all(len([f for f in os.listdir(f"{out}/landing/txm/feed=a/{d}") if f[0] != "."]) <= 4 for d in ("dt=1", "dt=2"))
    try:
        landing.compact_files(spark, scratch, out=out)
        raised = False
    except Exception:
        raised = True
    assert raised


def test_large_files_are_numbered_across_splits(spark, scratch):
    """Made-up files of many lines, read in splits of about 1,000 bytes."""
    files = {f"/in/{name}.txt": ([f"{name}{k}" * (k % 7) for k in range(n)], 1_700_000_000) for name, n in (("a", 3000), ("b", 1), ("c", 900))}
    _write_tree(scratch, files)
    wanted = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        found = landing.read_lines(spark, scratch, "/in/", "*.txt")
        assert found.rdd.getNumPartitions() > 10
        rows = sorted((r.file_path, r.line_no, r.line) for r in found.collect())
    finally:
        for key in wanted:
            spark.conf.unset(key)
    assert rows == [(path, k, line) for path, (lines, _) in files.items() for k, line in enumerate(lines)]
