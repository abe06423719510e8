"""The clean log table, the metrics restated from it, and stored latency summaries."""

import datetime as dt
import json

import pytest

from logtally.operators import latency_summaries, restatement
from logtally.plans.clean_logs import CleanLogs
from logtally.sources.sinks import write_batch

UTC = dt.timezone.utc
LINES = "file_name string, line_no long, arrived_at timestamp, line string"


def landed(name, arrived, *records):
    """A made-up file: each record is a dict of fields or the text of a line."""
    return [(name, k + 1, arrived, r if isinstance(r, str) else json.dumps(r)) for k, r in enumerate(records)]


def log(time, service="login", latency=100, level="INFO", **more):
    return {"timestamp": time, "service": service, "response_time_ms": latency, "level": level} | more


def day(n, hour=12):
    return dt.datetime(2026, 3, n, hour, tzinfo=UTC)


@pytest.fixture
def clean(spark, tmp_path):
    return CleanLogs(spark, str(tmp_path))


def stored_files(folder):
    return {p: p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_redeliveries_once_and_faulty_lines_with_reasons(spark, clean):
    row = log("2026-03-02T10:00:00", request_id="a", user_id=7, trace_id="t", extra=1)
    same = '{"user_id": 7, "trace_id": "t", "level": "INFO", "response_time_ms": 100, "request_id": "\\u0061", "service": "login", "timestamp": "2026-03-02T10:00:00"}'
    lines = landed("one", day(3), row, row | {"response_time_ms": 101}, "", "  ", "not json", '{"service": "login"} {}')
    lines += landed("two", day(2), same, log("2026-03-02T10:00:00", None, -1, "info"), log("2026-02-30T10:00:00", latency=10_001), log("2026-03-02T10:00:00", latency="5"), log("2026-03-02T10:00:01", level=None))
    clean.add(spark.createDataFrame(lines, LINES))
    rows = {(r.timestamp, r.response_time_ms, r.level, r.arrived_at.astimezone(UTC)) for r in clean.read().collect()}
    assert rows == {("2026-03-02T10:00:00", 100, "INFO", day(2)), ("2026-03-02T10:00:00", 101, "INFO", day(3)), ("2026-03-02T10:00:01", 100, None, day(2))}
    nothing = ["not_an_object", "service_missing", "latency_missing", "time_invalid"]
    assert {(r.file_name, r.line_no): r.reasons for r in clean.read_quarantine().collect()} == {
        ("one", 5): nothing,
        ("one", 6): nothing,
        ("two", 2): ["service_missing", "latency_out_of_range", "level_unknown"],
        ("two", 3): ["latency_out_of_range", "time_invalid"],
        ("two", 4): ["latency_missing"],
    }


def test_adding_files_twice_or_in_parts_gives_the_same_table(spark, clean, tmp_path):
    first = spark.createDataFrame(landed("one", day(2), log("2026-03-01T10:00:00"), log("2026-03-02T10:00:00"), "x"), LINES)
    late = spark.createDataFrame(landed("two", day(4), log("2026-03-02T11:00:00"), log("2026-03-02T10:00:00"), "y"), LINES)
    clean.add(first)
    untouched = stored_files(tmp_path / "logs" / "day=2026-03-01")
    for lines in (late, late, first.where("false")):
        clean.add(lines)
    assert stored_files(tmp_path / "logs" / "day=2026-03-01") == untouched
    whole = CleanLogs(spark, str(tmp_path / "whole"))
    whole.add(first.unionByName(late))
    for read in (CleanLogs.read, CleanLogs.read_quarantine):
        assert sorted(map(str, read(clean).collect())) == sorted(map(str, read(whole).collect()))
    assert clean.read().count() == 3 and clean.read_quarantine().count() == 2


def test_late_rows_restate_only_their_day_and_service(spark, clean, tmp_path):
    early = landed("one", day(2, 23), *[log("2026-03-02T10:00:00", latency=n, request_id=str(n)) for n in range(1, 20)], log("2026-03-02T10:00:00", "inbox"), log("2026-03-02T09:00:00", "media", level=None))
    late = landed("two", day(3, 0), log("2026-03-02T22:00:00", latency=5000, level="ERROR"), log("2026-03-02T10:00:00", "inbox"), log("2026-03-02T10:00:00", "billing", 7, None))
    clean.add(spark.createDataFrame(early + late, LINES))
    rows = clean.read()
    got = {r.service: tuple(r)[2:] for r in restatement.restated_days(rows).collect()}
    # A repeat of a row that was there in time changes nothing, so inbox isn't restated.
    assert got == {"login": (19, 10.0, 0.0, 20, 259.5, 19, 1, 0.05), "billing": (0, None, None, 1, 7.0, 7, None, None)}

    stored = str(tmp_path / "daily")
    write_batch(restatement.daily_metrics(rows, published_only=True), stored, partition_col="day")
    for _ in range(2):
        restatement.restate(spark, stored, restatement.restated_days(rows))
        now = {r.service: (r.total_logs, r.p95_response_time_ms) for r in spark.read.parquet(stored).collect()}
        assert now == {"login": (20, 19), "billing": (1, 7), "inbox": (1, 100), "media": (1, 100)}


def test_running_p95_from_stored_summaries(spark, tmp_path):
    logs = [(f"2026-03-0{1 + i % 5}T10:00:00", "login" if i % 3 else "inbox", i * 7919 % 5003) for i in range(30_000)]
    frame = spark.createDataFrame(logs + [("junk", "login", 1), ("2026-03-01T10:00:00", None, 1), ("2026-03-01T10:00:00", "login", None)], "timestamp string, service string, response_time_ms int")
    for days in ("45", "123", "4"):  # in any order, and one day again
        latency_summaries.store_latency_summaries(frame.where(f"substr(timestamp, 10, 1) RLIKE '[{days}]'"), str(tmp_path / "summaries"))
    rows = latency_summaries.running_latency_p95(spark, str(tmp_path / "summaries")).collect()
    assert len(rows) == 10
    for r in rows:
        so_far = sorted(n for t, s, n in logs if s == r.service and t[:10] <= str(r.day))
        assert r.day_logs == sum(s == r.service and t[:10] == str(r.day) for t, s, _ in logs) and r.total_logs == len(so_far)
        rank = -(-95 * len(so_far) // 100)
        allowed = so_far[max(rank - 1 - len(so_far) // 200, 0) : rank + len(so_far) // 200]
        assert allowed[0] <= r.p95_response_time_ms <= allowed[-1] and r.p95_response_time_ms in so_far
