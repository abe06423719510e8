"""Repairing and rolling up the appended per-batch metrics history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTORY_VALUE_COLUMNS = [
    "total_logs",
    "avg_response_time_ms",
    "p95_response_time_ms",
    "error_count",
    "error_rate",
    "written_at",
]


def dedup_metric_history(history: DataFrame) -> DataFrame:
    """One row per (batch_id, service): the latest write wins.

    Ties on ``written_at`` go to the greatest ``total_logs``, then the greatest
    ``error_count`` (NULL lowest).  This is a ``max`` of a struct whose leading fields are
    those keys, an aggregate with map-side combine: no sort and no per-group collection,
    however many copies a batch has.
    """
    best = F.max(
        F.struct(
            F.col("written_at"),
            F.col("total_logs"),
            F.col("error_count"),
            F.col("avg_response_time_ms"),
            F.col("p95_response_time_ms"),
            F.col("error_rate"),
        )
    ).alias("best")
    picked = history.groupBy("batch_id", "service").agg(best)
    return picked.select("batch_id", "service", *[F.col(f"best.{c}").alias(c) for c in HISTORY_VALUE_COLUMNS])


def rollup_metric_history(deduped: DataFrame) -> DataFrame:
    """All-time per-service totals from deduplicated batch rows.

    The mean is the batch means weighted by their row counts; error figures use only
    batches whose error count is known.  Batch p95 values cannot be combined and are
    left out.
    """
    known_avg = F.col("avg_response_time_ms").isNotNull()
    known_err = F.col("error_count").isNotNull()
    agg = deduped.groupBy("service").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("total_logs").alias("total_logs"),
        F.try_divide(
            F.sum(F.col("avg_response_time_ms") * F.col("total_logs")),
            F.sum(F.when(known_avg, F.col("total_logs"))).cast("double"),
        ).alias("avg_response_time_ms"),
        F.sum("error_count").alias("error_count"),
        F.sum(F.when(known_err, F.col("total_logs"))).alias("_err_base"),
    )
    return agg.select(
        "service",
        "batches",
        "total_logs",
        "avg_response_time_ms",
        "error_count",
        F.try_divide(F.col("error_count").cast("double"), F.col("_err_base")).alias("error_rate"),
    )
