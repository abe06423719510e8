"""Reports over landed lines checked against brute-force Python over the same lines."""

import json

import pytest

from logtally import queries
from logtally.sources.tables import read_table
from tests.conftest import data_dir

V1 = [("timestamp", str), ("service", str), ("level", str), ("response_time_ms", int), ("user_id", int), ("request_id", str)]


def parsed_lines(spark, folder):
    out = []
    for r in read_table(spark, data_dir(folder), "raw_log_lines").collect():
        line = r["line"]
        if line is None or line.strip() == "":
            obj, blank = None, True
        else:
            blank = False
            try:
                obj = json.loads(line)
            except ValueError:
                obj = None
            obj = obj if isinstance(obj, dict) else None
        out.append((r, obj, blank))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_declared_read(spark, folder):
    got = {(r["file_name"], r["line_no"]): r for r in queries.jsonl_ingest_declared(spark, data_dir(folder)).collect()}
    expected = 0
    for r, obj, blank in parsed_lines(spark, folder):
        if blank:
            continue
        expected += 1
        row = got[(r["file_name"], r["line_no"])]
        for name, typ in V1:
            v = None if obj is None else obj.get(name)
            ok = isinstance(v, typ) and not isinstance(v, bool)
            assert row[name] == (v if ok else None), (r["file_name"], r["line_no"], name)
    assert expected == len(got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corrupt_lines_and_drift(spark, folder):
    lines = parsed_lines(spark, folder)
    corrupt = sorted((r["file_name"], r["line_no"]) for r, obj, blank in lines if not blank and obj is None)
    got = sorted((r["file_name"], r["line_no"]) for r in queries.corrupt_line_quarantine(spark, data_dir(folder)).collect())
    assert got == corrupt

    keys = {}
    for r, obj, blank in lines:
        if obj is not None:
            keys.setdefault(r["file_name"], set()).update(obj)
    v1 = [n for n, _ in V1]
    want = {f: ([n for n in v1 if n not in ks], sorted(k for k in ks if k not in v1)) for f, ks in keys.items()}
    drift = {r["file_name"]: (r["missing_fields"], r["extra_fields"]) for r in queries.file_schema_drift(spark, data_dir(folder)).collect()}
    assert drift == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_raw_null_profile(spark, folder):
    lines = [(obj) for _, obj, blank in parsed_lines(spark, folder) if not blank]
    row = queries.raw_null_profile(spark, data_dir(folder)).first()
    assert row["total_rows"] == len(lines)
    for name in ["timestamp", "service", "level", "response_time_ms", "user_id", "request_id", "endpoint", "status_code", "trace_id", "message"]:
        assert row[name] == sum(1 for obj in lines if obj is None or obj.get(name) is None), name
