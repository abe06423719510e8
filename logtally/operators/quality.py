"""Data-quality rules, the gate and the quality report.

All row checks of a batch come from **one** aggregate, so a batch is scanned once
however many rules there are.  Grouping columns give the same checks per day (or per
any key) in the same single pass.

Rules (limits are parameters with these defaults):

* required columns ``service`` and ``response_time_ms``: NULL rate at most 0.005,
  compared unrounded, so exactly 0.005 passes;
* latency below 0 or above 10,000 ms breaks a rule; 0 and 10,000 pass; NULL is not
  counted here;
* a non-NULL level other than exactly INFO, WARN or ERROR breaks a rule;
* the schema must match the contract (see :mod:`logtally.operators.schema_check`).

Counts are 0, not NULL, on an empty batch.  A rule whose column is absent is not
evaluated (its count is NULL); the schema check reports the missing column instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.functions.logtime import is_valid_log_time, log_day, valid_log_time_text
from logtally.schemas import MAX_LATENCY_MS, MIN_LATENCY_MS, NULL_RATE_LIMIT, QUALITY_REPORT_COLUMNS, VALID_LEVELS

PROFILE_COUNTS = [
    "service_nulls",
    "response_time_ms_nulls",
    "negative_response_time_count",
    "response_time_over_10s_count",
    "invalid_level_count",
]


def _has(df: DataFrame, c: str) -> bool:
    return c in df.columns


def _numeric(df: DataFrame, c: str) -> Column:
    """The column as a number; text that drifted into it (e.g. ``"12ms"``) reads as NULL
    instead of failing the check, and the schema check reports the drift."""
    if isinstance(df.schema[c].dataType, T.NumericType):
        return F.col(c)
    return F.col(c).try_cast("bigint")


def _count_if(df: DataFrame, c: str, cond, numeric: bool = False) -> Column:
    if not _has(df, c):
        return F.lit(None).cast("long")
    return F.count_if(cond(_numeric(df, c) if numeric else F.col(c)))


def rule_counts(
    df: DataFrame,
    min_latency: int = MIN_LATENCY_MS,
    max_latency: int = MAX_LATENCY_MS,
    valid_levels: list[str] = VALID_LEVELS,
) -> list[Column]:
    """The gate's row counts as aggregate expressions, in report order."""
    levels = [F.lit(v) for v in valid_levels]
    return [
        F.count(F.lit(1)).alias("total_rows"),
        _count_if(df, "service", lambda c: c.isNull()).alias("service_nulls"),
        _count_if(df, "response_time_ms", lambda c: c.isNull()).alias("response_time_ms_nulls"),
        _count_if(df, "response_time_ms", lambda c: c < F.lit(min_latency), True).alias("negative_response_time_count"),
        _count_if(df, "response_time_ms", lambda c: c > F.lit(max_latency), True).alias("response_time_over_10s_count"),
        _count_if(df, "level", lambda c: c.isNotNull() & ~c.isin(*levels)).alias("invalid_level_count"),
    ]


def quality_profile(df: DataFrame, group_by: list[str | Column] | None = None, time_col: str | None = None, **limits) -> DataFrame:
    """One row (per group) of rule counts; with ``time_col`` also ``max_timestamp``,
    the latest valid log time, so the next watermark costs no extra scan."""
    aggs = rule_counts(df, **limits)
    if time_col is not None:
        aggs.append(F.max(valid_log_time_text(time_col)).alias("max_timestamp"))
    if group_by:
        return df.groupBy(*group_by).agg(*aggs)
    return df.agg(*aggs)


def null_counts(df: DataFrame) -> DataFrame:
    """One row: total_rows and, per column, a bigint count of its NULLs under the same name."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns],
    )


def _raw_rate(nulls: str) -> Column:
    return F.col(nulls).cast("double") / F.greatest(F.col("total_rows"), F.lit(1)).cast("double")


def with_null_rates(profile: DataFrame) -> DataFrame:
    """Add the two NULL rates, each over all rows (over 1 when there are none), rounded
    half away from zero to 6 decimals."""
    return profile.withColumn("service_null_rate", F.round(_raw_rate("service_nulls"), 6)).withColumn(
        "response_time_ms_null_rate", F.round(_raw_rate("response_time_ms_nulls"), 6)
    )


def with_gate(profile: DataFrame, limit: float = NULL_RATE_LIMIT, schema_ok: Column | None = None) -> DataFrame:
    """Add quality_passed, failed_checks (every failed check, in gate order),
    null_rate_threshold and the rounded rates.  ``schema_ok`` defaults to the column of
    that name, or to true when the schema is not checked."""
    ok = schema_ok if schema_ok is not None else (F.col("schema_ok") if "schema_ok" in profile.columns else F.lit(True))
    lim = F.lit(float(limit))
    checks = F.array_compact(
        F.array(
            F.when(~F.coalesce(ok, F.lit(False)), F.lit("schema_ok")),
            F.when(_raw_rate("service_nulls") > lim, F.lit("service_nulls_rate")),
            F.when(_raw_rate("response_time_ms_nulls") > lim, F.lit("response_time_ms_nulls_rate")),
            F.when(F.col("negative_response_time_count") > 0, F.lit("negative_response_time_count")),
            F.when(F.col("response_time_over_10s_count") > 0, F.lit("response_time_over_10s_count")),
            F.when(F.col("invalid_level_count") > 0, F.lit("invalid_level_count")),
        )
    )
    return (
        with_null_rates(profile)
        .withColumn("failed_checks", checks)
        .withColumn("quality_passed", F.size("failed_checks") == 0)
        .withColumn("null_rate_threshold", lim)
    )


def quality_report(profile: DataFrame, schema: DataFrame, limit: float = NULL_RATE_LIMIT) -> DataFrame:
    """The full one-row report: contract findings, counts, rates and verdict.

    ``profile`` is :func:`quality_profile` of the batch and ``schema`` the one-row
    :func:`~logtally.operators.schema_check.schema_summary` of its contract; both are
    one row, joined by broadcast.
    """
    joined = profile.join(F.broadcast(schema.drop("contract_id")), how="inner")
    return with_gate(joined, limit).select(*QUALITY_REPORT_COLUMNS)


def gate_result(report: DataFrame) -> DataFrame:
    return report.select(
        "quality_passed", "failed_checks", F.lit(NULL_RATE_LIMIT).alias("null_rate_threshold"),
        "service_null_rate", "response_time_ms_null_rate",
    )


def daily_quality_gate(
    df: DataFrame, schema: DataFrame, time_col: str = "timestamp", limit: float = NULL_RATE_LIMIT
) -> DataFrame:
    """Gate each UTC calendar day separately in one pass; unparseable times are left out.

    The schema check is the same for every day: it is one row, joined by broadcast.
    """
    dated = df.withColumn("day", log_day(time_col)).where(F.col("day").isNotNull())
    per_day = quality_profile(dated, group_by=["day"])
    joined = per_day.join(F.broadcast(schema.select("schema_ok")), how="inner")
    return with_gate(joined, limit).select("day", "total_rows", "quality_passed", "failed_checks")


def with_reasons(df: DataFrame, time_col: str = "timestamp", **limits) -> DataFrame:
    """Add ``reasons``: every rule the row breaks, in rule order."""
    min_latency = limits.get("min_latency", MIN_LATENCY_MS)
    max_latency = limits.get("max_latency", MAX_LATENCY_MS)
    levels = [F.lit(v) for v in limits.get("valid_levels", VALID_LEVELS)]
    lat = _numeric(df, "response_time_ms")
    level = F.col("level")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("service").isNull(), F.lit("null_service")),
            F.when(lat.isNull(), F.lit("null_response_time_ms")),
            F.when(lat < F.lit(min_latency), F.lit("negative_response_time")),
            F.when(lat > F.lit(max_latency), F.lit("response_time_over_10s")),
            F.when(level.isNotNull() & ~level.isin(*levels), F.lit("invalid_level")),
            F.when(~is_valid_log_time(time_col), F.lit("unparseable_timestamp")),
        )
    )
    return df.withColumn("reasons", reasons)


def invalid_rows(df: DataFrame, time_col: str = "timestamp", **limits) -> DataFrame:
    """Rows that break at least one rule, each with its reasons."""
    return with_reasons(df, time_col, **limits).where(F.size("reasons") > 0)


def unparseable_timestamps(df: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """One row: total_rows, null_timestamps and invalid_timestamps (non-NULL but unusable)."""
    t = F.col(time_col)
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(t.isNull()).alias("null_timestamps"),
        F.count_if(t.isNotNull() & ~is_valid_log_time(t)).alias("invalid_timestamps"),
    )
