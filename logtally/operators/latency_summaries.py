"""Latency percentiles over any span of days, from one small stored summary per day and service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.functions.logtime import log_day
from logtally.sources.sinks import read_output, write_batch

#: Size of a summary. Ranks are off by about one in a thousand rows, however many days are combined.
SUMMARY_SIZE = 4000

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType(), True),
        T.StructField("service", T.StringType(), True),
        T.StructField("day_logs", T.LongType(), True),
        T.StructField("summary", T.BinaryType(), True),
    ]
)


def store_latency_summaries(logs: DataFrame, path: str) -> None:
    """Summarize each day and service of ``logs``, and replace the stored summaries of these days.

    Rows need a valid time, a service and a latency. A day must be given whole: when it is
    processed again, nothing of its earlier summaries stays.
    """
    days = logs.select(log_day("timestamp").alias("day"), "service", F.col("response_time_ms").cast("long").alias("latency"))
    summary = F.call_function("kll_sketch_agg_bigint", F.col("latency"), F.lit(SUMMARY_SIZE))
    summaries = days.dropna().groupBy("day", "service").agg(F.count("*").alias("day_logs"), summary.alias("summary"))
    write_batch(summaries.repartition("day"), path, partition_col="day")


def running_latency_p95(spark: SparkSession, path: str) -> DataFrame:
    """For each stored day and service: rows, rows of all days so far, and their p95 latency.

    Only the summaries are read. A service's last row has its all-time p95, an observed latency
    whose rank is off by about one in a thousand rows.
    """
    so_far = Window.partitionBy("service").orderBy("day")
    merged = F.call_function("kll_merge_agg_bigint", F.col("summary"), F.lit(SUMMARY_SIZE)).over(so_far)
    running = read_output(spark, path, SUMMARY_SCHEMA).withColumn("total_logs", F.sum("day_logs").over(so_far)).withColumn("summary", merged)
    p95 = F.call_function("kll_sketch_get_quantile_bigint", F.col("summary"), F.lit(0.95))
    return running.select("day", "service", "day_logs", "total_logs", p95.alias("p95_response_time_ms"))
