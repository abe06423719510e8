"""The stream form of the gated run: one micro-batch per landed file, a failed gate stops
the stream uncommitted, and a restart from the checkpoint neither skips nor repeats."""

import contextlib
import datetime as dt
import io
import json
import os
import tempfile

from pyspark.sql import types as T

from logtally.plans.incremental import JobOutputs
from logtally.streaming.gated_stream import GatedLogStream

V1 = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("response_time_ms", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("request_id", T.StringType()),
    ]
)


def land(folder, name, arrived, lines):
    # Log lines made up for the test, landed with the arrival time as modification time.
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    stamp = arrived.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))


def rows(day, n, ms=100, level="INFO", extra=()):
    """JSON log lines made up for the test."""
    out = [json.dumps({"timestamp": f"2026-03-0{day}T00:00:{i:02d}", "service": "auth", "level": level, "response_time_ms": ms, "user_id": 1, "request_id": f"{day}-{i}"}) for i in range(n)]
    return out + list(extra)


def make(spark, base):
    users = spark.createDataFrame([(1, "free")], "user_id bigint, plan string")
    outputs = JobOutputs(f"{base}/out")
    stream = GatedLogStream(spark, f"{base}/landing", outputs, users, V1, f"{base}/ckpt")
    return stream, outputs


def test_stream_stops_on_failed_gate_and_restarts(spark):
    base = tempfile.mkdtemp(prefix="logtally-stream-")
    stream, reader = make(spark, base)
    landing = f"{base}/landing"
    land(landing, "a.jsonl", dt.datetime(2026, 3, 3, 1), rows(2, 3, extra=["not json", "", '{"timestamp":"bad"}']))
    land(landing, "b.jsonl", dt.datetime(2026, 3, 3, 2), rows(1, 2))
    assert not stream.run_available().stopped_by_gate
    got = sorted((r["batch_id"], r["total_logs"]) for r in reader.read_service_metrics(spark).collect())
    # Late rows (day 1 after day 2) are accepted; each landed file is its own batch.
    assert got == [("2026-03-03T01:00:00", 3), ("2026-03-03T02:00:00", 2)]

    land(landing, "c.jsonl", dt.datetime(2026, 3, 3, 3), rows(3, 2, ms=-1))
    land(landing, "d.jsonl", dt.datetime(2026, 3, 3, 4), rows(4, 2))
    outcome = stream.run_available()
    assert outcome.stopped_by_gate and "negative_response_time_count" in outcome.message
    # The failing batch is retried after a restart, fails again, and d is never reached.
    assert stream.run_available().stopped_by_gate
    assert sorted(r["batch_id"] for r in reader.read_service_metrics(spark).collect()) == ["2026-03-03T01:00:00", "2026-03-03T02:00:00"]
    reports = {r["batch_id"]: r["quality_passed"] for r in reader.read_quality_report(spark).collect()}
    assert reports == {"2026-03-03T01:00:00": True, "2026-03-03T02:00:00": True, "2026-03-03T03:00:00": False}
    assert {r["batch_id"] for r in reader.read_plan_metrics(spark).collect()} == {"2026-03-03T01:00:00", "2026-03-03T02:00:00"}


def test_all_files_of_one_arrival_are_one_batch(spark):
    base = tempfile.mkdtemp(prefix="logtally-stream-")
    stream, reader = make(spark, base)
    for k, name in enumerate(["a.jsonl", "b.jsonl", "c.jsonl"]):
        land(f"{base}/landing", name, dt.datetime(2026, 3, 3, 1), rows(k + 1, 3))
    land(f"{base}/landing", "old.jsonl", dt.datetime(1999, 3, 3, 1), rows(5, 2))
    assert not stream.run_available().stopped_by_gate
    got = sorted((r["batch_id"], r["total_logs"]) for r in reader.read_service_metrics(spark).collect())
    assert got == [("1999-03-03T01:00:00", 2), ("2026-03-03T01:00:00", 9)]


def test_jobs_do_not_grow_with_arrivals(spark):
    def jobs(arrivals):
        base = tempfile.mkdtemp(prefix="logtally-stream-")
        stream, reader = make(spark, base)
        for k in range(arrivals):
            land(f"{base}/landing", f"{k}.jsonl", dt.datetime(2026, 3, 3, k), rows(k % 9 + 1, 2))
        tracker = spark.sparkContext.statusTracker()
        seen = []
        process = stream.process

        def counted(lines, epoch_id):
            spark.sparkContext.setJobGroup(base, "one micro-batch")
            process(lines, epoch_id)
            seen.extend(tracker.getJobIdsForGroup(base))

        stream.process = counted
        assert not stream.run_available().stopped_by_gate
        assert reader.read_service_metrics(spark).count() == arrivals
        assert seen
        return len(seen)

    assert jobs(12) <= jobs(2) + 2


def test_an_arrival_without_usable_rows_has_a_report_and_no_metrics(spark):
    base = tempfile.mkdtemp(prefix="logtally-stream-")
    stream, reader = make(spark, base)
    land(f"{base}/landing", "a.jsonl", dt.datetime(2026, 3, 3, 1), ["not json"])
    land(f"{base}/landing", "b.jsonl", dt.datetime(2026, 3, 3, 2), rows(2, 3))
    assert not stream.run_available().stopped_by_gate
    reports = {(r["batch_id"], r["total_rows"], r["quality_passed"]) for r in reader.read_quality_report(spark).collect()}
    assert reports == {("2026-03-03T01:00:00", 0, True), ("2026-03-03T02:00:00", 3, True)}
    assert [r["batch_id"] for r in reader.read_plan_metrics(spark).collect()] == ["2026-03-03T02:00:00"]


def test_lines_are_parsed_once_and_not_again_in_a_filter(spark):
    base = tempfile.mkdtemp(prefix="logtally-stream-")
    stream, _ = make(spark, base)
    land(f"{base}/landing", "a.jsonl", dt.datetime(2026, 3, 3, 1), rows(1, 3))
    plans = io.StringIO()
    write = stream._write

    def explained(written, path):
        with contextlib.redirect_stdout(plans):
            written.explain()
        write(written, path)

    stream._write = explained
    assert not stream.run_available().stopped_by_gate
    parsing = [line for line in plans.getvalue().splitlines() if "parseJson" in line]
    assert parsing and all("Project [" in line and line.count("parseJson") == 1 for line in parsing)
