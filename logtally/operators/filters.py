"""Row filters: cleaning, the incremental batch bound and extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.logtime import is_valid_log_time, validate_watermark


def drop_incomplete(df: DataFrame, required: tuple[str, ...] = ("service", "response_time_ms")) -> DataFrame:
    """Remove rows where any required column is NULL; empty text is kept."""
    return df.dropna(subset=list(required))


def logs_since(df: DataFrame, watermark: str | None, time_col: str = "timestamp") -> DataFrame:
    """Rows whose valid log time is strictly after ``watermark``.

    NULL or empty ``watermark`` means no filter.  The comparison is on the text, which
    for valid times is the time order and lets Spark push ``timestamp > bound`` into the
    Parquet scan; rows with unparseable times are dropped.
    """
    if watermark is None or watermark == "":
        return df
    bound = validate_watermark(watermark)
    return df.where((F.col(time_col) > F.lit(bound)) & is_valid_log_time(time_col))


def logs_until(df: DataFrame, watermark: str, time_col: str = "timestamp") -> DataFrame:
    """Rows whose valid log time is at or before ``watermark``."""
    bound = validate_watermark(watermark)
    return df.where((F.col(time_col) <= F.lit(bound)) & is_valid_log_time(time_col))


def error_logs(df: DataFrame, level_col: str = "level") -> DataFrame:
    """Rows whose level is exactly ERROR, whole rows and whole messages."""
    return df.where(F.col(level_col) == F.lit("ERROR"))


def service_logs(df: DataFrame, service: str, service_col: str = "service") -> DataFrame:
    """Rows of one service, compared exactly as text; NULL never matches."""
    return df.where(F.col(service_col) == F.lit(service))
