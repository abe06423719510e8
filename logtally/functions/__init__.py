"""Column expressions: strict log-time parsing and the metric aggregates."""

from logtally.functions.logtime import (
    is_valid_log_time,
    log_day,
    parse_log_time,
    valid_log_time_text,
    validate_watermark,
)
from logtally.functions.aggregates import error_count, p95_latency

__all__ = [
    "error_count",
    "is_valid_log_time",
    "log_day",
    "p95_latency",
    "parse_log_time",
    "valid_log_time_text",
    "validate_watermark",
]
