"""Reports that an on-call rota and fault analysis start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.logtime import is_valid_log_time, parse_log_time


def latency_slo_breaches(logs: DataFrame, p95_limit_ms: int = 500, error_rate_limit: float = 0.05) -> DataFrame:
    """Per UTC hour and service, whether p95 latency or the error rate is above its objective.

    Rows need a valid time, a service and a latency.  p95 is exact: the smallest latency that
    at least 95 % of the hour's rows do not exceed.  It is found on one row per distinct
    latency, so a busy service costs no more than a quiet one once its rows are counted.
    """
    # Cut from the text of a valid time: in a session zone with a half-hour offset, hours begin elsewhere.
    hour = parse_log_time(F.concat(F.substring("timestamp", 1, 13), F.lit(":00:00")))
    timed = logs.withColumn("hour", F.when(is_valid_log_time("timestamp"), hour))
    counted = (
        timed.where("hour IS NOT NULL AND service IS NOT NULL AND response_time_ms IS NOT NULL")
        .groupBy("hour", "service", "response_time_ms")
        .agg(F.count(F.lit(1)).alias("n"), F.count("level").alias("levels"), F.count_if(F.col("level") == "ERROR").alias("errors"))
    )
    group = Window.partitionBy("hour", "service")
    ranked = counted.withColumn("total", F.sum("n").over(group)).withColumn("upto", F.sum("n").over(group.orderBy("response_time_ms")))
    rate = F.when(F.sum("levels") > 0, F.sum("errors") / F.sum("n"))
    return (
        ranked.groupBy("hour", "service")
        .agg(
            F.sum("n").alias("total_logs"),
            F.min(F.when(100 * F.col("upto") >= 95 * F.col("total"), F.col("response_time_ms"))).alias("p95_response_time_ms"),
            rate.alias("error_rate"),
        )
        .withColumn("latency_breach", F.col("p95_response_time_ms") > p95_limit_ms)
        .withColumn("error_rate_breach", F.coalesce(F.col("error_rate") > error_rate_limit, F.lit(False)))
    )


def error_signature_report(logs: DataFrame) -> DataFrame:
    """ERROR rows grouped by service and by the first line of their message, numbers left out.

    ``affected_users`` is exact; ``first_seen`` and ``last_seen`` are over valid times only.
    """
    signature = F.regexp_replace(F.substring_index("message", "\n", 1), "[0-9]+", "#")
    time = parse_log_time("timestamp")
    return (
        logs.where(F.col("level") == "ERROR")
        .groupBy("service", signature.alias("signature"))
        .agg(
            F.count(F.lit(1)).alias("log_count"),
            F.count_distinct("user_id").alias("affected_users"),
            F.min(time).alias("first_seen"),
            F.max(time).alias("last_seen"),
        )
    )
