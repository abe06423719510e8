"""Column names, rule limits and output schemas shared by the whole library."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a log table as it lands in columns, in their stored order.
LOG_COLUMNS = [
    "request_id",
    "timestamp",
    "service",
    "level",
    "response_time_ms",
    "user_id",
    "endpoint",
    "status_code",
    "message",
]

# Order in which parsed JSON log fields are laid out: the six fields of the base log
# contract, then the HTTP fields, then tracing and free text.  Keys outside this list
# follow in ascending order.
LOG_FIELD_ORDER = [
    "timestamp",
    "service",
    "level",
    "response_time_ms",
    "user_id",
    "request_id",
    "endpoint",
    "status_code",
    "trace_id",
    "message",
]

# Types of those fields; the other ones are text.
LOG_INTEGER_FIELDS = ("response_time_ms", "user_id", "status_code")

STANDARD_LOG_SCHEMA = T.StructType(
    [T.StructField(n, T.LongType() if n in LOG_INTEGER_FIELDS else T.StringType(), True) for n in LOG_FIELD_ORDER]
)

# Log levels the quality gate accepts; compared exactly, case and spaces included.
VALID_LEVELS = ["INFO", "WARN", "ERROR"]

# Default limits of the quality gate.
NULL_RATE_LIMIT = 0.005
MIN_LATENCY_MS = 0
MAX_LATENCY_MS = 10_000

# Watermark of a job that has never saved one.
EPOCH_WATERMARK = "1970-01-01T00:00:00"

# Names of the gate's checks, in the order they are evaluated and reported.
GATE_CHECKS = [
    "schema_ok",
    "service_nulls_rate",
    "response_time_ms_nulls_rate",
    "negative_response_time_count",
    "response_time_over_10s_count",
    "invalid_level_count",
]

# What the metric columns hold, recorded in the column catalog.
METRIC_DESCRIPTIONS = {
    "service_metrics": {
        "total_logs": "Rows that have both a service and a latency; repeats count",
        "avg_response_time_ms": "Mean latency in milliseconds over those rows",
        "p95_response_time_ms": "Observed latency near rank 95 % of those rows, within one rank in 10,000",
        "error_count": "Rows whose level is exactly ERROR; NULL if no row has a level",
        "error_rate": "error_count / total_logs; NULL where error_count is",
    },
    "plan_metrics": {
        "total_logs": "Log rows times the account rows that match their user; unmatched rows have a NULL plan",
        "avg_response_time_ms": "Mean of the latencies that are not NULL, in milliseconds",
        "error_count": "Rows whose level is exactly ERROR; NULL if no row has a level",
        "error_rate": "error_count / total_logs; NULL where error_count is",
    },
}

SERVICE_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("service", T.StringType(), True),
        T.StructField("total_logs", T.LongType(), False),
        T.StructField("avg_response_time_ms", T.DoubleType(), True),
        T.StructField("p95_response_time_ms", T.LongType(), True),
        T.StructField("error_count", T.LongType(), True),
        T.StructField("error_rate", T.DoubleType(), True),
    ]
)

PLAN_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("plan", T.StringType(), True),
        T.StructField("total_logs", T.LongType(), False),
        T.StructField("avg_response_time_ms", T.DoubleType(), True),
        T.StructField("error_count", T.LongType(), True),
        T.StructField("error_rate", T.DoubleType(), True),
    ]
)

QUALITY_REPORT_COLUMNS = [
    "schema_version",
    "schema_ok",
    "missing_fields",
    "extra_fields",
    "type_mismatch_fields",
    "nullable_mismatch_fields",
    "total_rows",
    "service_nulls",
    "response_time_ms_nulls",
    "negative_response_time_count",
    "response_time_over_10s_count",
    "invalid_level_count",
    "service_null_rate",
    "response_time_ms_null_rate",
    "quality_passed",
    "failed_checks",
]

RUN_STATE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("job_name", T.StringType(), False),
        T.StructField("started_at", T.TimestampType(), False),
        T.StructField("finished_at", T.TimestampType(), True),
        T.StructField("status", T.StringType(), False),
        T.StructField("last_processed_timestamp", T.StringType(), True),
    ]
)


def with_batch_id(schema: T.StructType) -> T.StructType:
    """The schema with every field nullable and a trailing ``batch_id`` string, as batch
    outputs are stored (partitioned by ``batch_id``)."""
    return T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in schema.fields]
        + [T.StructField("batch_id", T.StringType(), True)]
    )
