"""Lines as real producers write them: joined records, stray keys, wrong types, withdrawn files."""

import datetime as dt
import json
import tempfile

from logtally.plans.full_refresh import full_refresh, read_refreshed_metrics
from logtally.plans.incremental import IncrementalLogJob, JobOutputs
from logtally.sources import jsonl

LINES = "file_name string, line_no long, arrived_at timestamp, line string"
CONTRACT = [("timestamp", "string"), ("service", "string"), ("level", "string"), ("response_time_ms", "bigint"), ("user_id", "bigint"), ("request_id", "string")]


def table(spark, files):
    # Log lines made up for the test.
    return spark.createDataFrame([(f, k, dt.datetime(2026, 3, 9), line) for f, lines in files.items() for k, line in enumerate(lines, 1)], LINES)


def record(second, **more):
    return json.dumps({"timestamp": f"2026-03-05T00:00:{second:02d}", "service": "login", "level": "INFO", "response_time_ms": 10, "user_id": 1, "request_id": "r"} | more)


def test_only_one_complete_object_is_a_record(spark):
    good = ['{"a":1}', ' {"a":[1,{"b":"},{"}]} ', "{}"]
    bad = ['{"a":1} xyz', '{"a":1}]', '{"a":1}{"b":2}', '{"a":1},0]', '{"a":1},0]}', '{"a":1},{"b":2}', "[1]", "1", '{"a":1', '{"a":1,"a":2}', "text"]
    corrupt = jsonl.corrupt_lines(table(spark, {"f": good + bad}))
    assert sorted(r.line for r in corrupt.collect()) == sorted(bad)


def job(spark):
    contract = spark.createDataFrame([(1, "v1", [(n, t, True) for n, t in CONTRACT])], "contract_id long, version string, fields array<struct<name string, type string, nullable boolean>>")
    users = spark.createDataFrame([(1, "free")], "user_id long, plan string")
    return IncrementalLogJob(spark, JobOutputs(tempfile.mkdtemp(prefix="logtally-odd-")), contract, users)


def test_keys_that_clash_with_columns_do_not_stop_a_run(spark):
    odd = {"Level": "x", "file_name": "x", "line_no": 3, "http.method": "GET"}
    run = job(spark)
    result = run.run(table(spark, {"f": [record(1), record(2, **odd)]}))
    assert (result.status, result.total_rows) == ("succeeded", 2)
    assert sorted(run.read_quality_report().first().extra_fields) == sorted(odd)


def test_a_withdrawn_file_leaves_nothing_behind(spark):
    run = job(spark)
    bad = table(spark, {"bad": [record(1, response_time_ms=-5)]})
    assert run.run(bad).status == "failed_gate"
    assert run.run(bad.where("false")).status == "no_data"
    good = table(spark, {"good": [record(2)]})
    assert run.run(good, stop_after="plan_metrics").status == "stopped"
    assert run.run(good.where("false")).status == "no_data"
    for rows in (run.read_service_metrics(), run.read_plan_metrics(), run.read_quality_report(), run.read_state()):
        assert rows.collect() == []


def test_full_refresh_reads_wrong_types_and_missing_keys_as_null(spark):
    lines = table(spark, {"f": [record(1, response_time_ms="12ms"), record(2), '{"service":"login","response_time_ms":30,"Level":"x"}']})
    for rows, want in ((lines, [("login", 2, 20.0, 30, 0)]), (lines.where("false"), [])):
        result = full_refresh(spark, rows, tempfile.mkdtemp(prefix="logtally-odd-"))
        assert [tuple(r)[:5] for r in read_refreshed_metrics(spark, result).collect()] == want
