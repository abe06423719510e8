"""Daily metrics as they were published, and as they are now that late rows have arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.functions.logtime import parse_log_time
from logtally.schemas import SERVICE_METRICS_SCHEMA
from logtally.sources.sinks import merge_partitions

DAILY_METRICS_SCHEMA = T.StructType([T.StructField("day", T.DateType(), True), *SERVICE_METRICS_SCHEMA.fields])
RESTATED_COLUMNS = DAILY_METRICS_SCHEMA.fieldNames()


def _published() -> Column:
    """Whether a row had arrived at 00:00 UTC after its day, when the day's metrics were published."""
    midnight = parse_log_time(F.concat(F.date_add("day", 1).cast("string"), F.lit("T00:00:00")))
    return F.col("arrived_at") < midnight


def daily_metrics(rows: DataFrame, published_only: bool = False) -> DataFrame:
    """Metrics per day and service of clean log rows (``CleanLogs.read``), with exact p95."""
    return _daily(rows.where(_published()) if published_only else rows).select(*RESTATED_COLUMNS)


def restated_days(rows: DataFrame) -> DataFrame:
    """Days and services with rows that arrived after publication: the published figures and the true ones.

    ``published_logs``, ``published_avg_response_time_ms`` and ``published_error_rate`` are over the
    rows there at publication: 0, NULL and NULL if there were none. An error count is NULL if
    all levels are.
    """
    return _daily(rows).where("published_logs < total_logs").select(
        "day", "service", "published_logs", "published_avg_response_time_ms", "published_error_rate", *RESTATED_COLUMNS[2:]
    )


def restate(spark: SparkSession, path: str, restated: DataFrame) -> None:
    """Replace the rows of stored daily metrics (partitioned by day) that ``restated`` has figures for.

    Other services of these days, and all other days, stay as published.
    """
    keys = ["day", "service"]
    new = restated.select(*RESTATED_COLUMNS)

    def replaced(rows: DataFrame) -> DataFrame:
        return rows.join(new.select(*keys), keys, "left_anti").unionByName(new)

    merge_partitions(spark, path, DAILY_METRICS_SCHEMA, new, replaced)


def _daily(rows: DataFrame) -> DataFrame:
    """Both views in one pass: rows are first counted by latency, so a busy service is small too."""
    there, error = _published(), (F.col("level") == "ERROR").cast("long")
    counted = rows.groupBy("day", "service", "response_time_ms").agg(
        F.count("*").alias("n"), F.sum(error).alias("errors"), F.count_if(there).alias("there"), F.sum(F.when(there, error)).alias("there_errors")
    )
    group = Window.partitionBy("day", "service")
    ranked = counted.withColumn("upto", F.sum("n").over(group.orderBy("response_time_ms"))).withColumn("total", F.sum("n").over(group))
    mean = lambda n: F.try_divide(F.sum(F.col("response_time_ms") * F.col(n)).cast("double"), F.sum(n))
    return ranked.groupBy("day", "service").agg(
        F.sum("there").alias("published_logs"),
        mean("there").alias("published_avg_response_time_ms"),
        F.try_divide(F.sum("there_errors").cast("double"), F.sum("there")).alias("published_error_rate"),
        F.sum("n").alias("total_logs"),
        mean("n").alias("avg_response_time_ms"),
        F.min(F.when(100 * F.col("upto") >= 95 * F.col("total"), F.col("response_time_ms"))).alias("p95_response_time_ms"),
        F.sum("errors").alias("error_count"),
        F.try_divide(F.sum("errors").cast("double"), F.sum("n")).alias("error_rate"),
    )
