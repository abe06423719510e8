"""The gated incremental job on small landed files: batches, empty runs, failed gates,
crash and retry, lineage and run state."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from logtally.plans.incremental import IncrementalLogJob, JobOutputs
from logtally.plans.replay import replay_arrivals
from logtally.schemas import RUN_STATE_SCHEMA
from logtally.sources.jsonl import read_landed_files

CONTRACT_FIELDS = [
    ("timestamp", "string"), ("service", "string"), ("level", "string"),
    ("response_time_ms", "bigint"), ("user_id", "bigint"), ("request_id", "string"),
]


def line(ts, service="auth", level="INFO", ms=100, user=1, rid="r"):
    """A JSON log line made up for the test."""
    return json.dumps({"timestamp": ts, "service": service, "level": level, "response_time_ms": ms, "user_id": user, "request_id": rid})


def day(d, n, **kw):
    return [line(f"2024-01-0{d}T00:00:{i:02d}", rid=f"d{d}-{i}", **kw) for i in range(n)]


@pytest.fixture()
def env(spark):
    contracts = spark.createDataFrame(
        [(1, "v1", [{"name": n, "type": t, "nullable": True} for n, t in CONTRACT_FIELDS])],
        "contract_id bigint, version string, fields array<struct<name:string,type:string,nullable:boolean>>",
    )
    users = spark.createDataFrame([(1, "free"), (2, "pro")], "user_id bigint, plan string")
    root = tempfile.mkdtemp(prefix="logtally-job-")
    return contracts, users, root


def lines_df(spark, files):
    rows = []
    for i, (name, arrived, content) in enumerate(files):
        for no, text in enumerate(content, start=1):
            rows.append((name, no, arrived, text))
    return spark.createDataFrame(rows, "file_name string, line_no bigint, arrived_at timestamp, line string")


def make_job(spark, env, **kw):
    contracts, users, root = env
    return IncrementalLogJob(spark, JobOutputs(root), contracts, users, **kw)


T0 = dt.datetime(2024, 1, 2)


def test_two_batches_then_no_data(spark, env):
    job = make_job(spark, env)
    first = [("a.jsonl", T0, day(1, 5))]
    r1 = job.run(lines_df(spark, first))
    assert (r1.status, r1.batch_id, r1.total_rows, r1.next_watermark) == ("succeeded", "1970-01-01T00:00:00", 5, "2024-01-01T00:00:04")
    both = first + [("b.jsonl", T0 + dt.timedelta(days=1), day(2, 3) + [line("2024-01-01T00:00:00", rid="late")])]
    r2 = job.run(lines_df(spark, both))
    # The late row's time is not after the watermark, so no run ever takes it.
    assert (r2.status, r2.batch_id, r2.total_rows, r2.next_watermark) == ("succeeded", "2024-01-01T00:00:04", 3, "2024-01-02T00:00:02")
    r3 = job.run(lines_df(spark, both))
    assert (r3.status, r3.total_rows, r3.next_watermark) == ("no_data", 0, "2024-01-02T00:00:02")
    sm = {(r["batch_id"], r["service"]): r["total_logs"] for r in job.read_service_metrics().collect()}
    assert sm == {("1970-01-01T00:00:00", "auth"): 5, ("2024-01-01T00:00:04", "auth"): 3}
    state = job.read_state().orderBy("run_id").collect()
    assert [(s["run_id"], s["status"], s["last_processed_timestamp"]) for s in state] == [
        (1, "succeeded", "2024-01-01T00:00:04"),
        (2, "succeeded", "2024-01-02T00:00:02"),
    ]


def test_failed_gate_writes_only_the_report(spark, env):
    job = make_job(spark, env)
    files = [("a.jsonl", T0, day(1, 5) + [line("2024-01-01T00:01:00", ms=-5, level="DEBUG", rid="bad")])]
    r = job.run(lines_df(spark, files))
    assert r.status == "failed_gate"
    assert r.failed_checks == ["negative_response_time_count", "invalid_level_count"]
    assert r.next_watermark == r.batch_id == "1970-01-01T00:00:00"
    report = job.read_quality_report().collect()
    assert len(report) == 1 and report[0]["total_rows"] == 6 and report[0]["quality_passed"] is False
    assert job.read_service_metrics().count() == 0
    assert job.read_plan_metrics().count() == 0
    assert job.read_state().count() == 0
    # The next run sees the same rows again and fails again.
    assert job.run(lines_df(spark, files)).status == "failed_gate"


def test_schema_drift_fails_the_gate(spark, env):
    job = make_job(spark, env)
    drifted = [json.dumps({"timestamp": "2024-01-01T00:00:01", "service": "a", "level": "INFO", "response_time_ms": "12ms", "user_id": 1, "request_id": "x"})]
    r = job.run(lines_df(spark, [("a.jsonl", T0, drifted)]))
    assert r.status == "failed_gate" and r.failed_checks == ["schema_ok"]
    report = job.read_quality_report().first()
    assert report["type_mismatch_fields"] == ["response_time_ms"]


def test_crash_after_service_metrics_then_retry(spark, env):
    job = make_job(spark, env)
    files = lines_df(spark, [("a.jsonl", T0, day(1, 4) + day(1, 2, user=2, level="ERROR"))])
    crashed = job.run(files, stop_after="service_metrics")
    assert crashed.stopped_after == "service_metrics" and job.read_state().count() == 0
    retry = job.run(files)
    assert retry.status == "succeeded" and retry.batch_id == crashed.batch_id
    sm = job.read_service_metrics().collect()
    assert [(r["batch_id"], r["service"], r["total_logs"], r["error_count"]) for r in sm] == [("1970-01-01T00:00:00", "auth", 6, 2)]
    pm = {r["plan"]: r["total_logs"] for r in job.read_plan_metrics().collect()}
    assert pm == {"free": 4, "pro": 2}
    assert job.read_state().count() == 1
    lineage = {(r["input_name"], r["output_name"]): (r["input_rows"], r["output_rows"]) for r in job.read_lineage().collect()}
    assert lineage == {("raw_logs", "service_metrics"): (6, 1), ("raw_logs", "plan_metrics"): (6, 2), ("users", "plan_metrics"): (2, 2)}
    catalog = job.read_catalog().where(F.col("dataset") == "plan_metrics").collect()
    assert {r["column_name"] for r in catalog} == {"plan", "total_logs", "avg_response_time_ms", "error_count", "error_rate"}


def test_saved_state_seeds_the_watermark(spark, env):
    seed = spark.createDataFrame(
        [(7, "log_metrics_daily", T0, T0, "succeeded", "2024-01-01T00:00:02"),
         (8, "log_metrics_daily", T0, None, "crashed", None),
         (9, "other_job", T0, T0, "succeeded", "2024-01-09T00:00:00")],
        RUN_STATE_SCHEMA,
    )
    job = make_job(spark, env, seed_state=seed)
    r = job.run(lines_df(spark, [("a.jsonl", T0, day(1, 5))]))
    assert (r.batch_id, r.total_rows) == ("2024-01-01T00:00:02", 2)
    assert job.read_state().first()["run_id"] == 10


def test_replay_once_per_arrival_partitions_valid_rows(spark, env):
    job = make_job(spark, env)
    files = [
        ("a.jsonl", T0, day(1, 3)),
        ("b.jsonl", T0 + dt.timedelta(hours=1), day(2, 2) + [line("2024-01-01T00:00:01", rid="late")]),
        ("c.jsonl", T0 + dt.timedelta(hours=2), day(3, 4)),
    ]
    results = replay_arrivals(job, lines_df(spark, files))
    assert [(r.status, r.total_rows) for r in results] == [("succeeded", 3), ("succeeded", 2), ("succeeded", 4)]
    assert sum(r["total_logs"] for r in job.read_service_metrics().collect()) == 9


def test_each_file_is_summarized_once(spark, env):
    job = make_job(spark, env)
    files = [("a.jsonl", T0, day(1, 3)), ("b.jsonl", T0 + dt.timedelta(hours=1), day(2, 2))]
    job.run(lines_df(spark, files[:1]))
    job.run(lines_df(spark, files))
    job.run(lines_df(spark, files))
    markers = spark.read.parquet(job.outputs.file_summaries).where("key IS NULL").collect()
    assert sorted((m["file_name"], m["present_lines"], m["latest_time"]) for m in markers) == [
        ("a.jsonl", 3, "2024-01-01T00:00:02"),
        ("b.jsonl", 2, "2024-01-02T00:00:01"),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_daily_run_matches_sql_over_raw_lines(spark, folder):
    from logtally import queries
    from logtally.sql_equivalents import DAILY_RUN_SERVICE_METRICS_SQL
    from tests.conftest import assert_same_rows, data_dir, duck_for

    root = data_dir(folder)
    got = queries.incremental_run(spark, root).collect()
    expected = duck_for(root).execute(DAILY_RUN_SERVICE_METRICS_SQL).fetchall()
    assert_same_rows(got, expected, ["batch_id", "service", "total_logs", "avg", "p95", "errors", "rate"])
    retried = queries.incremental_run_retry(spark, root).collect()
    assert_same_rows(retried, expected, ["batch_id", "service", "total_logs", "avg", "p95", "errors", "rate"])


def test_failed_gate_matches_sql_over_raw_lines(spark):
    from logtally.plans.incremental import IncrementalLogJob, JobOutputs
    from logtally.plans.workspace import fresh_output_dir
    from logtally.sources.tables import read_table
    from logtally.sql_equivalents import DAILY_RUN_SERVICE_METRICS_SQL
    from tests.conftest import data_dir, duck_for

    root = data_dir("sf0.01")
    con = duck_for(root)
    con.execute(f"CREATE OR REPLACE VIEW run_history AS SELECT * FROM read_parquet('{root}/run_history.parquet') WHERE false")
    assert con.execute(DAILY_RUN_SERVICE_METRICS_SQL).fetchall() == []
    job = IncrementalLogJob(
        spark, JobOutputs(fresh_output_dir(spark, "fresh")), read_table(spark, root, "schema_contracts"), read_table(spark, root, "user_accounts")
    )
    result = job.run(read_table(spark, root, "raw_log_lines"))
    assert result.status == "failed_gate" and job.read_service_metrics().count() == 0


def brute_force_replay(files):
    """The daily schedule in plain Python: one run per arrival over the lines arrived so far."""
    w = "1970-01-01T00:00:00"
    out, statuses = {}, []
    for _, arrived, _ in sorted(files, key=lambda f: f[1]):
        seen = [json.loads(t) for _, a, content in files if a <= arrived for t in content]
        batch = [r for r in seen if _valid(r.get("timestamp")) and r["timestamp"] > w]
        if not batch:
            statuses.append("no_data")
            continue
        n = len(batch)
        fails = (
            sum(r.get("service") is None for r in batch) / n > 0.005
            or sum(r.get("response_time_ms") is None for r in batch) / n > 0.005
            or any((r.get("response_time_ms") or 0) < 0 or (r.get("response_time_ms") or 0) > 10000 for r in batch)
            or any(r.get("level") not in (None, "INFO", "WARN", "ERROR") for r in batch)
        )
        if fails:
            statuses.append("failed_gate")
            continue
        for r in batch:
            if r.get("service") is not None and r.get("response_time_ms") is not None:
                out[(w, r["service"])] = out.get((w, r["service"]), 0) + 1
        statuses.append("succeeded")
        w = max(r["timestamp"] for r in batch)
    return statuses, out


def _valid(ts):
    try:
        return isinstance(ts, str) and len(ts) == 19 and dt.datetime.strptime(ts, "%Y-%m-%dT%H:%M:%S") is not None
    except ValueError:
        return False


def test_replay_recovers_after_a_diluted_failure(spark, env):
    job = make_job(spark, env)
    nulls = [json.dumps({"timestamp": f"2024-01-02T00:00:{i:02d}", "service": None, "level": "INFO", "response_time_ms": 5, "user_id": 1, "request_id": f"n{i}"}) for i in range(2)]
    files = [
        ("a.jsonl", T0, day(1, 50)),
        ("b.jsonl", T0 + dt.timedelta(hours=1), day(2, 60) + nulls),
        ("c.jsonl", T0 + dt.timedelta(hours=2), [line(f"2024-01-03T00:{m:02d}:{s:02d}", rid=f"c{m}-{s}") for m in range(6) for s in range(60)]),
        ("d.jsonl", T0 + dt.timedelta(hours=3), day(1, 3) + day(4, 5)),
        ("e.jsonl", T0 + dt.timedelta(hours=4), day(1, 2)),
    ]
    results = replay_arrivals(job, lines_df(spark, files))
    statuses, expected = brute_force_replay(files)
    assert [r.status for r in results] == statuses == ["succeeded", "failed_gate", "succeeded", "succeeded", "no_data"]
    got = {(r["batch_id"], r["service"]): r["total_logs"] for r in job.read_service_metrics().collect()}
    assert got == expected


def test_replay_leaves_what_single_runs_leave(spark, env, monkeypatch):
    monkeypatch.setattr("logtally.plans.replay.RUNS_AT_ONCE", 2)  # so that runs also depend on earlier groups
    hours = [T0 + dt.timedelta(hours=h) for h in range(5)]
    files = lines_df(spark, [
        ("a.jsonl", hours[0], ["not json"]),
        ("b.jsonl", hours[1], day(1, 2) + [line("2024-01-01T00:00:09", service=None)]),
        ("c.jsonl", hours[2], [line(f"2024-01-02T00:{m:02d}:{s:02d}") for m in range(5) for s in range(60)]),
        ("d.jsonl", hours[3], day(1, 2) + [json.dumps(json.loads(t) | {"later": 1}) for t in day(3, 2, user=2)]),
        ("e.jsonl", hours[4], day(4, 2, level="DEBUG")),
    ])
    contracts, users, root = env
    single, together = (IncrementalLogJob(spark, JobOutputs(f"{root}/{name}"), contracts, users) for name in ("single", "together"))
    tracker = spark.sparkContext.statusTracker()
    try:
        spark.sparkContext.setJobGroup(f"{root}-single", "one run per arrival")
        expected = [single.run(files.where(F.col("arrived_at") <= F.lit(h))) for h in hours]
        spark.sparkContext.setJobGroup(f"{root}-together", "all arrivals together")
        assert replay_arrivals(together, files) == expected
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [r.status for r in expected] == ["no_data", "failed_gate", "succeeded", "succeeded", "failed_gate"]
    assert 0 < len(tracker.getJobIdsForGroup(f"{root}-together")) < len(tracker.getJobIdsForGroup(f"{root}-single"))
    for name in ("read_quality_report", "read_service_metrics", "read_plan_metrics", "read_catalog", "read_lineage", "read_state"):
        left, right = (sorted(map(repr, getattr(job, name)().drop("started_at", "finished_at").collect())) for job in (single, together))
        assert left == right, name


def test_unusual_keys_stay_extra_fields(spark, env):
    job = make_job(spark, env)
    # Keys made up for the test: some clash with columns, and many occur once.
    odd = {"Level": 1, "file_name": "x", "line_no": 2, "http.method": "GET", "keys": None, "batch_id": "b"}
    many = [json.dumps(json.loads(t) | odd | {f"id-{i}-{k}": k for k in range(1000)}) for i, t in enumerate(day(1, 20))]
    result = job.run(lines_df(spark, [("a.jsonl", T0, many)]))
    assert (result.status, result.total_rows) == ("succeeded", 20)
    extra = job.read_quality_report().first()["extra_fields"]
    assert len(extra) == 20_000 + len(odd) and set(odd) < set(extra)
    columns = {r["column_name"] for r in job.read_catalog().where("dataset = 'raw_logs'").collect()}
    assert columns == {n for n, _ in CONTRACT_FIELDS}


def test_a_watermark_set_back_reads_earlier_files_again(spark, env):
    job = make_job(spark, env)
    files = lines_df(spark, [("a.jsonl", T0, day(1, 5))])
    assert job.run(files).status == "succeeded"
    row = (99, "log_metrics_daily", T0, T0, "succeeded", "2024-01-01T00:00:01")
    spark.createDataFrame([row], RUN_STATE_SCHEMA).write.mode("append").parquet(job.outputs.run_state)
    again = job.run(files)
    assert (again.batch_id, again.total_rows) == ("2024-01-01T00:00:01", 3)


def test_a_landing_folder_feeds_the_job(spark, env, tmp_path):
    job = make_job(spark, env)
    for k, name in enumerate(["a.jsonl", "b.jsonl"], start=1):
        (tmp_path / name).write_text("\n".join(day(k, 3)) + "\n", encoding="utf-8")
        os.utime(tmp_path / name, (1_700_000_000 + k, 1_700_000_000 + k))
        # Each run sees all files landed so far and takes only the new one.
        result = job.run(read_landed_files(spark, str(tmp_path)))
        assert (result.status, result.total_rows) == ("succeeded", 3)
    arrivals = read_landed_files(spark, str(tmp_path)).select(F.unix_timestamp("arrived_at")).distinct().collect()
    assert sorted(r[0] for r in arrivals) == [1_700_000_001, 1_700_000_002]


def test_empty_or_junk_landing_is_no_data(spark, env):
    job = make_job(spark, env)
    empty = spark.createDataFrame([], "file_name string, line_no bigint, arrived_at timestamp, line string")
    assert job.run(empty).status == "no_data"
    # Lines made up for the test: nothing in them is a JSON object with a time.
    junk = lines_df(spark, [("j.jsonl", T0, ["", "   ", "Traceback (most recent call last): worker restarted", "[1, 2]"])])
    result = job.run(junk)
    assert (result.status, result.total_rows, result.next_watermark) == ("no_data", 0, "1970-01-01T00:00:00")
    assert job.read_quality_report().count() == 0 and job.read_state().count() == 0
