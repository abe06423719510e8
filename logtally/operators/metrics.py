"""Volume, latency and error metrics over log rows.

All metrics are one ``groupBy`` with partial (map-side) aggregation, so a key holding a
large share of the rows is combined inside each task before the shuffle and does not
skew the reduce side.  The p95 sketch merges the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.aggregates import P95_ACCURACY, error_count, p95_latency
from logtally.functions.logtime import is_valid_log_time, log_day, parse_log_time
from logtally.operators.filters import drop_incomplete

LATENCY = "response_time_ms"


def _with_error_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("error_rate", F.try_divide(F.col("error_count").cast("double"), F.col("total_logs")))


def keyed_latency_metrics(
    df: DataFrame, keys: list[str], accuracy: int = P95_ACCURACY, with_p95: bool = True
) -> DataFrame:
    """total_logs, mean and p95 latency, error count and rate per key, rows with a NULL
    key or latency dropped first."""
    aggs = [F.count(F.lit(1)).alias("total_logs"), F.avg(LATENCY).alias("avg_response_time_ms")]
    if with_p95:
        aggs.append(p95_latency(LATENCY, accuracy).alias("p95_response_time_ms"))
    aggs.append(error_count().alias("error_count"))
    clean = drop_incomplete(df, tuple(keys) + (LATENCY,))
    return _with_error_rate(clean.groupBy(*keys).agg(*aggs))


def exact_latency_metrics(df: DataFrame, keys: list[str]) -> DataFrame:
    """The same metrics with the exact p95, the least latency that 95 % of a group's rows don't exceed.

    Rows are first counted by latency, so a busy group is small before it is sorted.
    """
    counted = drop_incomplete(df, tuple(keys) + (LATENCY,)).groupBy(*keys, LATENCY).agg(F.count(F.lit(1)).alias("_n"), error_count().alias("_errors"))
    group = Window.partitionBy(*keys)
    ranked = counted.withColumn("_upto", F.sum("_n").over(group.orderBy(LATENCY))).withColumn("_all", F.sum("_n").over(group))
    return _with_error_rate(
        ranked.groupBy(*keys).agg(
            F.sum("_n").alias("total_logs"),
            F.try_divide(F.sum(F.col(LATENCY) * F.col("_n")).cast("double"), F.sum("_n")).alias("avg_response_time_ms"),
            F.min(F.when(100 * F.col("_upto") >= 95 * F.col("_all"), F.col(LATENCY))).alias("p95_response_time_ms"),
            F.sum("_errors").alias("error_count"),
        )
    )


def service_metrics(df: DataFrame, key: str = "service", accuracy: int = P95_ACCURACY) -> DataFrame:
    """The flagship per-service metrics, ordered by total_logs descending then key.

    Services are grouped exactly as text: case, spaces and Unicode variants are
    separate groups.  The final sort runs over one row per service.
    """
    return keyed_latency_metrics(df, [key], accuracy).orderBy(F.desc("total_logs"), F.asc(key))


def in_metric_order(df: DataFrame, key: str = "service") -> DataFrame:
    """Metric rows in report order: by batch (when present), then total_logs descending,
    then key.  Used on metric tables read back from storage, which keeps no order."""
    batch = [F.asc("batch_id")] if "batch_id" in df.columns else []
    return df.orderBy(*batch, F.desc("total_logs"), F.asc(key))


def endpoint_stats(df: DataFrame, accuracy: int = P95_ACCURACY) -> DataFrame:
    """Service metrics keyed by endpoint; raw paths with query strings are their own groups."""
    return keyed_latency_metrics(df, ["endpoint"], accuracy)


def daily_service_metrics(df: DataFrame, time_col: str = "timestamp", accuracy: int = P95_ACCURACY) -> DataFrame:
    """Service metrics per UTC calendar day; rows with an unparseable time are left out."""
    dated = df.withColumn("day", log_day(time_col)).where(F.col("day").isNotNull())
    return keyed_latency_metrics(dated, ["day", "service"], accuracy)


def hourly_service_metrics(df: DataFrame, time_col: str = "timestamp", accuracy: int = P95_ACCURACY) -> DataFrame:
    """Service metrics per UTC hour; rows with an unparseable time are left out.

    The hour is cut from the valid time text and parsed as UTC, so a session time zone
    with a half-hour offset cannot shift hour boundaries.
    """
    hour = parse_log_time(F.concat(F.substring(time_col, 1, 13), F.lit(":00:00")))
    stamped = df.withColumn("hour", F.when(is_valid_log_time(time_col), hour)).where(F.col("hour").isNotNull())
    return keyed_latency_metrics(stamped, ["hour", "service"], accuracy)


def latency_p95(df: DataFrame, key: str = "service", accuracy: int = P95_ACCURACY) -> DataFrame:
    """p95 over each key's non-NULL latencies; a NULL key is its own group."""
    return df.groupBy(key).agg(
        F.count(LATENCY).alias("latency_count"),
        p95_latency(LATENCY, accuracy).alias("p95_response_time_ms"),
    )


def service_volume(df: DataFrame, key: str = "service") -> DataFrame:
    """Row count and mean latency per service without cleaning; NULL service is a group."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_logs"), F.avg(LATENCY).alias("avg_response_time_ms")
    )


def value_distribution(df: DataFrame, key: str) -> DataFrame:
    """Rows per distinct value of ``key`` (NULL its own value) and their share of all rows.

    The total is the sum of the per-value counts, a one-row aggregate joined back by
    broadcast; both sides come from the same shuffle, so the table is read once and the
    per-value counts stay distributed.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("log_count"))
    total = counts.agg(F.sum("log_count").alias("_all_rows"))
    return counts.join(F.broadcast(total), how="inner").select(
        key, "log_count", F.try_divide(F.col("log_count").cast("double"), F.col("_all_rows")).alias("share")
    )


def level_stats(df: DataFrame) -> DataFrame:
    return value_distribution(df, "level")


def status_stats(df: DataFrame) -> DataFrame:
    return value_distribution(df, "status_code")


def per_user_totals(df: DataFrame, user_col: str = "user_id", by: tuple[str, ...] = ()) -> DataFrame:
    """Additive partial aggregates of log rows per user, and per value of the columns ``by``.

    Collapsing logs to one row per user before the join with the user dimension makes
    the join as large as the user table instead of the log table, and removes the skew
    of a user that sends a large share of all rows.
    """
    return df.groupBy(*by, user_col).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(LATENCY).alias("_latency_sum"),
        F.count(LATENCY).alias("_latency_n"),
        error_count().alias("_errors"),
    )


def plan_metrics(
    logs: DataFrame, users: DataFrame, user_col: str = "user_id", plan_col: str = "plan", by: tuple[str, ...] = ()
) -> DataFrame:
    """Per-plan metrics of logs left-joined to the user dimension, without cleaning.

    With ``by``, columns of the logs such as ``batch_id``, there are metrics for each of their values.

    Equivalent to joining every log row and grouping by plan: each log row is counted
    once per account row of its user (repeated accounts multiply it); unknown users,
    NULL user ids and NULL plans form the NULL group; the mean skips NULL latencies while
    the count includes them.  The logs are first reduced to additive per-user totals,
    which are exact under that multiplication.
    """
    totals = per_user_totals(logs, user_col, by)
    dim = users.select(user_col, plan_col)
    joined = totals.join(dim, user_col, "left")
    agg = joined.groupBy(*by, plan_col).agg(
        # Every group holds at least one row; coalesce keeps the column NOT NULL like a count.
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("total_logs"),
        F.try_divide(F.sum("_latency_sum").cast("double"), F.sum("_latency_n")).alias("avg_response_time_ms"),
        F.sum("_errors").alias("error_count"),
    )
    return _with_error_rate(agg).orderBy(*by, F.desc("total_logs"), F.asc(plan_col))
