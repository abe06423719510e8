"""Contract checks: missing, extra, mistyped and wrongly nullable fields."""

from pyspark.sql import types as T

from logtally.operators.schema_check import schema_contract_diff, schema_fields_literal, schema_summary

FIELDS = "array<struct<name:string,type:string,nullable:boolean>>"

TABLE = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("response_time_ms", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("endpoint", T.StringType()),
    ]
)


def f(name, typ, nullable=True):
    return {"name": name, "type": typ, "nullable": nullable}


BASE = [f("timestamp", "string"), f("service", "string"), f("level", "string"), f("response_time_ms", "bigint"), f("user_id", "bigint"), f("request_id", "string")]


def run(spark, contracts):
    df = spark.createDataFrame(contracts, f"contract_id bigint, version string, fields {FIELDS}")
    diff = {(r["contract_id"], r["field"], r["issue"]): (r["version"], r["expected"], r["actual"]) for r in schema_contract_diff(df, schema_fields_literal(TABLE)).collect()}
    summary = {r["contract_id"]: r for r in schema_summary(df, schema_fields_literal(TABLE)).collect()}
    return diff, summary


def test_contract_scenarios(spark):
    contracts = [
        (1, "v1", BASE),
        (2, "v2", BASE + [f("status_code", "bigint")]),
        (3, None, [f("user_id", "string"), f("response_time_ms", "long"), f("service", None)]),
        (4, "strict", [f("service", "string", False), f("Request_Id", "string")]),
        (5, "empty", None),
    ]
    diff, summary = run(spark, contracts)
    assert diff[(1, "endpoint", "extra")] == ("v1", None, "string")
    assert summary[1]["schema_ok"] and summary[1]["extra_fields"] == ["endpoint"]
    assert diff[(2, "status_code", "missing")] == ("v2", "bigint", None)
    assert not summary[2]["schema_ok"] and summary[2]["missing_fields"] == ["status_code"]
    assert diff[(3, "user_id", "type_mismatch")] == ("unknown", "string", "bigint")
    assert diff[(3, "response_time_ms", "type_mismatch")] == ("unknown", "long", "bigint")
    assert diff[(3, "service", "type_mismatch")] == ("unknown", None, "string")
    assert summary[3]["type_mismatch_fields"] == ["user_id", "response_time_ms", "service"]
    assert diff[(4, "service", "nullable_mismatch")] == ("strict", "false", "true")
    assert diff[(4, "Request_Id", "missing")] == ("strict", "string", None)
    assert (4, "request_id", "extra") in diff
    assert summary[5]["extra_fields"] == [x.name for x in TABLE.fields] and summary[5]["schema_ok"]
    assert not any(k[0] == 1 and k[2] != "extra" for k in diff)
