"""Watermark state, the distributed prefix scan, late rows and history repair, checked
against brute-force computations."""

import datetime as dt
import json
import random

import pytest

from logtally.operators import history, watermark
from logtally.sources.tables import read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_max_before_matches_brute_force(spark, buckets):
    rng = random.Random(7)
    keys = rng.sample(range(10_000), 300)
    rows = [(k, rng.choice([None, rng.randint(0, 1000)])) for k in keys]
    df = spark.createDataFrame(rows, "k bigint, v bigint")
    got = {r["k"]: r["max_before"] for r in watermark.max_before(df, "k", "v", buckets=buckets).collect()}
    for k, _ in rows:
        earlier = [v for kk, v in rows if kk < k and v is not None]
        assert got[k] == (max(earlier) if earlier else None), k


def _valid(ts):
    try:
        return isinstance(ts, str) and len(ts) == 19 and dt.datetime.strptime(ts, "%Y-%m-%dT%H:%M:%S") is not None
    except ValueError:
        return False


def brute_force_late_rows(rows):
    per_file = {}
    latest_by_arrival = {}
    for file_name, arrived, line in rows:
        try:
            obj = json.loads(line) if line and line.strip() else None
        except ValueError:
            obj = None
        ts = obj.get("timestamp") if isinstance(obj, dict) else None
        ts = ts if _valid(ts) else None
        per_file.setdefault((file_name, arrived), []).append(ts)
        if ts is not None:
            latest_by_arrival[arrived] = max(latest_by_arrival.get(arrived, ts), ts)
    out = {}
    for (file_name, arrived), times in per_file.items():
        earlier = [t for a, t in latest_by_arrival.items() if a < arrived]
        wm = max(earlier) if earlier else "1970-01-01T00:00:00"
        valid = [t for t in times if t is not None]
        out[file_name] = (len(valid), sum(t <= wm for t in valid))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_rows_match_brute_force(spark, folder):
    lines = read_table(spark, data_dir(folder), "raw_log_lines")
    rows = [(r["file_name"], r["arrived_at"], r["line"]) for r in lines.collect()]
    got = {r["file_name"]: (r["rows"], r["late_rows"]) for r in watermark.late_rows_report(lines).collect()}
    assert got == brute_force_late_rows(rows)


def test_late_rows_on_hand_written_files(spark):
    t0 = dt.datetime(2026, 3, 3)
    # Lines made up for the test; b lands later with one row older than a's latest row.
    rows = [
        ("a", t0, '{"timestamp":"2026-03-02T10:00:00"}'),
        ("a", t0, '{"timestamp":"2026-03-02T12:00:00"}'),
        ("b", t0 + dt.timedelta(hours=1), '{"timestamp":"2026-03-02T12:00:00"}'),
        ("b", t0 + dt.timedelta(hours=1), '{"timestamp":"2026-03-02T13:00:00"}'),
        ("b", t0 + dt.timedelta(hours=1), '{"timestamp":"2026-03-02 14:00:00"}'),
        ("c", t0 + dt.timedelta(hours=2), "not json"),
    ]
    df = spark.createDataFrame(rows, "file_name string, arrived_at timestamp, line string")
    got = {r["file_name"]: (r["rows"], r["late_rows"]) for r in watermark.late_rows_report(df).collect()}
    assert got == {"a": (2, 0), "b": (2, 1), "c": (0, 0)}


def test_current_watermarks(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [
        (1, "daily", t, t, "succeeded", "2026-03-01T00:00:00"),
        (2, "daily", t, t, "succeeded", "2026-03-02T00:00:00"),
        (3, "daily", t, None, "crashed", None),
        (4, "daily", t, t, "failed_gate", None),
        (5, "backfill", t, t, "succeeded", "2026-03-04 12:00:00"),
        (6, "fresh", t, t, "no_data", None),
    ]
    df = spark.createDataFrame(rows, "run_id bigint, job_name string, started_at timestamp, finished_at timestamp, status string, last_processed_timestamp string")
    got = {r["job_name"]: (r["last_run_id"], r["watermark"], r["watermark_valid"]) for r in watermark.current_watermarks(df).collect()}
    assert got == {
        "daily": (2, "2026-03-02T00:00:00", True),
        "backfill": (5, "2026-03-04 12:00:00", False),
        "fresh": (None, "1970-01-01T00:00:00", True),
    }
    with pytest.raises(ValueError):
        watermark.job_watermark(df, "backfill")


def test_history_dedup_prefers_latest_then_larger(spark):
    t1, t2 = dt.datetime(2026, 2, 27, 1), dt.datetime(2026, 2, 27, 3)
    rows = [
        ("b1", "svc", 10, 1.0, 5, 1, 0.1, t1),
        ("b1", "svc", 12, 2.0, 6, 2, 0.2, t2),
        ("b2", "svc", 7, 1.0, 5, None, None, t1),
        ("b2", "svc", 7, 3.0, 5, 0, 0.0, t1),
        ("b2", "svc", 5, 9.0, 5, 9, 1.8, t1),
        ("b2", "Svc", 1, 1.0, 1, 0, 0.0, t1),
    ]
    df = spark.createDataFrame(rows, "batch_id string, service string, total_logs bigint, avg_response_time_ms double, p95_response_time_ms bigint, error_count bigint, error_rate double, written_at timestamp")
    got = {(r["batch_id"], r["service"]): (r["total_logs"], r["avg_response_time_ms"], r["error_count"]) for r in history.dedup_metric_history(df).collect()}
    assert got == {("b1", "svc"): (12, 2.0, 2), ("b2", "svc"): (7, 3.0, 0), ("b2", "Svc"): (1, 1.0, 0)}
    roll = {r["service"]: r for r in history.rollup_metric_history(history.dedup_metric_history(df)).collect()}
    assert roll["svc"]["batches"] == 2 and roll["svc"]["total_logs"] == 19
    assert abs(roll["svc"]["avg_response_time_ms"] - (12 * 2.0 + 7 * 3.0) / 19) < 1e-12
    assert roll["svc"]["error_count"] == 2 and abs(roll["svc"]["error_rate"] - 2 / 19) < 1e-12
