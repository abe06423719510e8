"""JSON-lines parsing checked against a brute-force parser built on Python's json module."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.sources import jsonl
from logtally.sources.tables import read_table
from tests.conftest import data_dir

# Lines made up for the test: compact, spaced and padded objects, escaped and raw Unicode,
# JSON nulls and absent keys, mixed value types, truncated JSON, plain text, blank lines.
ODD_LINES = [
    '{"timestamp":"2026-03-02T00:00:01","service":"login","level":"INFO","response_time_ms":12,"user_id":7,"request_id":"a"}',
    '  {"timestamp": "2026-03-02T00:00:02", "service": "b\\u00edlling", "level": "WARN", "response_time_ms": null, "user_id": 8}  ',
    '{"timestamp":"2026-03-02T00:00:03","service":"bílling","level":"ERROR","response_time_ms":-1,"request_id":"c","trace_id":42}',
    '{"timestamp":"2026-03-02T00:00:04","service":null,"level":"info ","response_time_ms":10001,"user_id":9,"trace_id":"t-1"}',
    '{"timestamp":"junk","service":"inbox\\u200b","response_time_ms":5,"status_code":200,"extra":1.5}',
    '{"timestamp":"2026-03-02T00:00:05","service":"media","extra":{"x":1},"status_code":404}',
    '{"timestamp":"2026-03-02T00:00:06","service":"login","level":"INFO","response_time_ms":7',
    "Traceback (most recent call last): worker restarted",
    "",
    "    ",
    "[1, 2, 3]",
    "{}",
]


def brute_force(lines):
    objects = []
    for no, line in enumerate(lines, start=1):
        if line is None or line.strip() == "":
            continue
        try:
            obj = json.loads(line)
        except ValueError:
            obj = None
        objects.append((no, line, obj if isinstance(obj, dict) else None))
    keys = {}
    for _, _, obj in objects:
        for k, v in (obj or {}).items():
            keys.setdefault(k, []).append(v)
    types = {
        k: "bigint" if any(v is not None for v in vs) and all(v is None or (isinstance(v, int) and not isinstance(v, bool)) for v in vs) else "string"
        for k, vs in keys.items()
    }
    return objects, types


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def lines_frame(spark, lines, file_name="f.jsonl"):
    rows = [(file_name, i, line) for i, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def expected_rows(lines, schema_types=None, strict=False):
    objects, types = brute_force(lines)
    types = schema_types or types
    out = {}
    for no, line, obj in objects:
        values = {}
        for k, t in types.items():
            v = None if obj is None else obj.get(k)
            if t == "bigint":
                ok = isinstance(v, int) and not isinstance(v, bool)
                values[k] = v if ok else None
            elif strict:
                values[k] = v if isinstance(v, str) else None
            else:
                values[k] = as_text(v)
        values["corrupt_line"] = line if obj is None else None
        out[no] = values
    return out, types


@pytest.mark.parametrize("strict", [False, True])
def test_parse_matches_brute_force_on_odd_lines(spark, strict):
    declared = None
    schema_types = None
    if strict:
        declared = T.StructType(
            [T.StructField("timestamp", T.StringType()), T.StructField("service", T.StringType()),
             T.StructField("response_time_ms", T.LongType()), T.StructField("trace_id", T.StringType()),
             T.StructField("status_code", T.LongType())]
        )
        schema_types = {"timestamp": "string", "service": "string", "response_time_ms": "bigint", "trace_id": "string", "status_code": "bigint"}
    want, types = expected_rows(ODD_LINES, schema_types, strict)
    got = jsonl.parse_log_lines(lines_frame(spark, ODD_LINES), declared, strict=strict).collect()
    assert {r["line_no"] for r in got} == set(want)
    for r in got:
        for k in list(types) + ["corrupt_line"]:
            assert r[k] == want[r["line_no"]][k], (r["line_no"], k)
    if not strict:
        inferred = jsonl.infer_log_schema(lines_frame(spark, ODD_LINES))
        assert {f.name: f.dataType.simpleString() for f in inferred.fields} == types
        assert inferred.fieldNames()[:4] == ["timestamp", "service", "level", "response_time_ms"]


def test_schema_table_counts(spark):
    objects, types = brute_force(ODD_LINES)
    parsed = [obj for _, _, obj in objects if obj is not None]
    got = {r["field"]: r for r in jsonl.infer_schema_table(lines_frame(spark, ODD_LINES)).collect()}
    assert set(got) == set(types)
    for k, r in got.items():
        assert r["data_type"] == types[k]
        assert r["nullable"] is True
        assert r["present_lines"] == sum(k in o for o in parsed)
        assert r["null_values"] == sum(o.get(k) is None for o in parsed)


def test_corrupt_lines_are_the_non_objects(spark):
    got = sorted(r["line_no"] for r in jsonl.corrupt_lines(lines_frame(spark, ODD_LINES)).collect())
    assert got == [7, 8, 11]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_lines_match_brute_force(spark, folder):
    lines = read_table(spark, data_dir(folder), "raw_log_lines")
    raw = lines.select("file_name", "line_no", "line").collect()
    got = {(r["file_name"], r["line_no"]): r for r in jsonl.parse_log_lines(lines).collect()}
    by_file = {}
    for r in raw:
        by_file.setdefault(r["file_name"], []).append(r)
    all_lines = [r["line"] for r in raw]
    _, types = brute_force(all_lines)
    schema = jsonl.infer_log_schema(lines)
    assert {f.name: f.dataType.simpleString() for f in schema.fields} == types
    checked = 0
    for file_name, rows in by_file.items():
        for r in rows:
            line = r["line"]
            if line is None or line.strip() == "":
                assert (file_name, r["line_no"]) not in got
                continue
            try:
                obj = json.loads(line)
            except ValueError:
                obj = None
            obj = obj if isinstance(obj, dict) else None
            row = got[(file_name, r["line_no"])]
            assert row["corrupt_line"] == (line if obj is None else None)
            for k, t in types.items():
                v = None if obj is None else obj.get(k)
                assert row[k] == (v if t == "bigint" else as_text(v)), (file_name, r["line_no"], k)
            checked += 1
    assert checked == len(got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_file_summaries_add_up_to_the_inferred_schema(spark, folder):
    lines = read_table(spark, data_dir(folder), "raw_log_lines")
    summaries = jsonl.summarize_files(jsonl.snapshot_of_lines(lines))
    assert jsonl.schema_of_table(jsonl.schema_table_of_summaries(summaries)) == jsonl.infer_log_schema(lines)


def test_file_reader_keeps_malformed_lines(spark, tmp_path):
    path = tmp_path / "landed.jsonl"
    path.write_text("\n".join(ODD_LINES[:8]) + "\n", encoding="utf-8")
    inferred = jsonl.scan_jsonl_files(spark, str(path))
    assert "corrupt_line" in inferred.columns
    bad = {r["corrupt_line"] for r in inferred.where("corrupt_line IS NOT NULL").collect()}
    assert ODD_LINES[6] in bad and ODD_LINES[7] in bad
    declared = T.StructType([T.StructField("timestamp", T.StringType()), T.StructField("response_time_ms", T.LongType())])
    rows = jsonl.scan_jsonl_files(spark, str(path), declared).collect()
    assert len(rows) == 8 and rows[0]["response_time_ms"] == 12


def test_landed_files_have_exact_line_numbers_across_splits(spark, tmp_path):
    # Made-up files, one of them read in many splits.
    files = {
        "dt=2026-03-02/a b+c%41é.jsonl": "x\n\n{}\r\n  y \nlast without an end",
        "dt=2026-03-02/hr=01/big.jsonl": "".join(f"line {i}\n" if i % 7 else "\n" for i in range(20_000)),
        "one empty line": "\n",
        "empty": "",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = jsonl.read_landed_files(spark, str(tmp_path)).select("file_name", "line_no", "line", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = {(name, i + 1, line) for name, text in files.items() for i, line in enumerate(text.removesuffix("\n").split("\n")) if text}
    assert {tuple(r)[:3] for r in rows} == expected and len(rows) == len(expected)
    assert len({r.task for r in rows if "big" in r.file_name}) > 3
