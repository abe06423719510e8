"""Metrics, filters and rules on hand-written rows with every kind of odd value."""

import pytest
from pyspark.sql import functions as F

from logtally.functions.logtime import parse_log_time, validate_watermark
from logtally.operators import filters, metrics, quality, users, watermark
from tests.conftest import assert_same_rows

LOG_SCHEMA = "timestamp string, service string, level string, response_time_ms bigint, user_id bigint, request_id string"

# Log rows made up for the test: one of each NULL, case variant, boundary latency and bad time.
EDGE_LOGS = [
    ("2024-01-01T00:00:00", "auth", "INFO", 100, 1, "r1"),
    ("2024-01-01T00:00:01", "auth", "ERROR", 300, 1, "r2"),
    ("2024-01-01T00:00:01", "auth", None, 0, 2, "r3"),
    ("2024-01-01T00:00:02", "auth", "WARN", None, 2, "r4"),
    ("2024-01-01T00:00:03", None, "ERROR", 50, 3, "r5"),
    ("2024-01-01T00:00:04", "feed", "error", 10000, 99, "r6"),
    ("2024-01-01T00:00:05", "feed", "INFO", 10001, None, "r7"),
    ("2024-01-01T00:00:06", "search", None, -1, 4, "r8"),
    ("junk", "auth", "INFO", 200, 1, "r9"),
    (None, "auth", "INFO", 400, 1, "r10"),
]

EDGE_USERS = [(1, "free"), (2, "pro"), (3, "pro"), (4, None), (5, "enterprise")]


@pytest.fixture(scope="module")
def logs(spark):
    return spark.createDataFrame(EDGE_LOGS, LOG_SCHEMA)


@pytest.fixture(scope="module")
def clean_logs(logs):
    return logs.where(F.col("request_id").isin([f"r{i}" for i in range(1, 9)]))


def ids(df):
    return sorted(r["request_id"] for r in df.select("request_id").collect())


def test_epoch_watermark_keeps_every_parseable_row(logs):
    assert ids(filters.logs_since(logs, "1970-01-01T00:00:00")) == sorted(f"r{i}" for i in range(1, 9))


def test_bound_is_strict_in_whole_seconds(logs):
    assert ids(filters.logs_since(logs, "2024-01-01T00:00:01")) == ["r4", "r5", "r6", "r7", "r8"]


def test_no_watermark_means_no_filter(logs):
    assert filters.logs_since(logs, None).count() == 10
    assert filters.logs_since(logs, "").count() == 10


def test_bad_watermark_is_refused(logs):
    for bad in ["2026-03-04 12:00:00", "2026-02-30T00:00:00", "junk", "2026-03-04T12:00:00Z"]:
        with pytest.raises(ValueError):
            filters.logs_since(logs, bad)
    assert validate_watermark("2024-02-29T23:59:59") == "2024-02-29T23:59:59"


def test_next_watermark_ignores_junk(logs):
    assert watermark.high_water_mark(logs).first()[0] == "2024-01-01T00:00:06"


def test_time_parsing_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame(
        [("2026-03-08T02:30:00",), ("2026-03-02T00:00:33.5",), ("2026-03-02T00:00:33Z",), ("2026-03-02 00:00:33",), ("",)],
        "t string",
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        epochs = [r[0] for r in df.select(F.unix_timestamp(parse_log_time("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert epochs == [1772937000, None, None, None, None]


def test_service_metrics_on_edge_rows(clean_logs):
    got = metrics.service_metrics(clean_logs).collect()
    want = [
        ("auth", 3, 400 / 3, 300, 1, 1 / 3),
        ("feed", 2, 10000.5, 10001, 0, 0.0),
        ("search", 1, -1.0, -1, None, None),
    ]
    assert_same_rows(got, want, ["service", "total_logs", "avg", "p95", "errors", "rate"], ordered=True)


def test_plan_metrics_on_edge_rows(spark, clean_logs):
    dim = spark.createDataFrame(EDGE_USERS, "user_id bigint, plan string")
    got = metrics.plan_metrics(clean_logs, dim).collect()
    want = [
        (None, 3, 20000 / 3, 0, 0.0),
        ("pro", 3, 25.0, 1, 1 / 3),
        ("free", 2, 200.0, 1, 0.5),
    ]
    assert_same_rows(got, want, ["plan", "total_logs", "avg", "errors", "rate"], ordered=False)


def test_repeated_account_rows_multiply_log_rows(spark, clean_logs):
    dim = spark.createDataFrame(EDGE_USERS + [(1, "pro"), (1, "free")], "user_id bigint, plan string")
    by_plan = {r["plan"]: r["total_logs"] for r in metrics.plan_metrics(clean_logs, dim).collect()}
    joined = users.enrich_with_users(clean_logs, dim)
    assert joined.count() == 8 + 2 * 2
    assert by_plan == {r["plan"]: r["count"] for r in joined.groupBy("plan").count().collect()}


def test_each_gate_rule_counts_exactly_one(clean_logs):
    row = quality.quality_profile(clean_logs).first()
    assert row["total_rows"] == 8
    for c in quality.PROFILE_COUNTS:
        assert row[c] == 1, c


def test_gate_limits_are_inclusive(spark):
    def rows(n_null):
        return [("2024-01-01T00:00:00", None if i < n_null else "a", "INFO", 1, 1, str(i)) for i in range(1000)]

    five = quality.with_gate(quality.quality_profile(spark.createDataFrame(rows(5), LOG_SCHEMA))).first()
    six = quality.with_gate(quality.quality_profile(spark.createDataFrame(rows(6), LOG_SCHEMA))).first()
    assert five["quality_passed"] and five["service_null_rate"] == 0.005
    assert not six["quality_passed"] and six["failed_checks"] == ["service_nulls_rate"]


def test_empty_batch_counts_are_zero(spark):
    row = quality.with_gate(quality.quality_profile(spark.createDataFrame([], LOG_SCHEMA))).first()
    assert row["total_rows"] == 0 and all(row[c] == 0 for c in quality.PROFILE_COUNTS)
    assert row["quality_passed"] and row["service_null_rate"] == 0.0


def test_missing_column_is_not_evaluated(spark):
    df = spark.createDataFrame([("2024-01-01T00:00:00", "INFO", 5)], "timestamp string, level string, response_time_ms bigint")
    row = quality.quality_profile(df).first()
    assert row["service_nulls"] is None and row["response_time_ms_nulls"] == 0


def test_quarantine_reasons_in_rule_order(logs):
    got = {r["request_id"]: r["reasons"] for r in quality.invalid_rows(logs).collect()}
    assert got == {
        "r4": ["null_response_time_ms"],
        "r5": ["null_service"],
        "r6": ["invalid_level"],
        "r7": ["response_time_over_10s"],
        "r8": ["negative_response_time"],
        "r9": ["unparseable_timestamp"],
        "r10": ["unparseable_timestamp"],
    }


def test_orphans_and_duplicate_accounts(spark, logs):
    dim = spark.createDataFrame(EDGE_USERS + [(2, "pro"), (3, None), (5, "Enterprise")], "user_id bigint, plan string")
    orphans = {r["reason"]: (r["log_rows"], r["distinct_users"]) for r in users.orphan_user_logs(logs, dim).collect()}
    assert orphans == {"null_user_id": (1, 0), "unknown_user": (1, 1)}
    dups = {r["user_id"]: (r["row_count"], r["plan_count"], r["conflicting"]) for r in users.duplicate_user_accounts(dim).collect()}
    assert dups == {2: (2, 1, False), 3: (2, 1, True), 5: (2, 2, True)}
