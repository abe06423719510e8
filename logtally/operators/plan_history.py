"""Which plan a user had when: the changes of the product database as intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.logtime import parse_log_time


def plan_change_history(changes: DataFrame) -> DataFrame:
    """Each change with the interval in which its plan was in force.

    A change delivered again counts once.  A user's changes follow one another by time, and
    by ``change_id`` at the same instant.  ``valid_to`` is NULL for the current one.
    """
    following = Window.partitionBy("user_id").orderBy("updated_at", "change_id")
    return (
        changes.dropDuplicates(["change_id"])
        .withColumn("valid_to", F.lead("updated_at").over(following))
        .withColumn("is_current", F.lead("change_id").over(following).isNull())
        .select("change_id", "user_id", "plan", F.col("updated_at").alias("valid_from"), "valid_to", "is_current")
    )


def plan_metrics_at_event_time(logs: DataFrame, changes: DataFrame) -> DataFrame:
    """Volume, mean latency and errors per plan, each row under its user's plan at its time.

    Rows without a user, a valid time or a change that early are under the NULL plan.  Logs are
    counted per user and second before the join, and adaptive execution can split a busy user.
    """
    counted = logs.groupBy("user_id", parse_log_time("timestamp").alias("time")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("response_time_ms").alias("latencies"),
        F.sum("response_time_ms").alias("latency"),
        F.count("level").alias("levels"),
        F.count_if(F.col("level") == "ERROR").alias("errors"),
    )
    history = plan_change_history(changes).select(F.col("user_id").alias("_user"), "plan", "valid_from", "valid_to")
    in_force = (
        (F.col("user_id") == F.col("_user"))
        & (F.col("time") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("time") < F.col("valid_to")))
    )
    error_count = F.when(F.sum("levels") > 0, F.sum("errors"))
    return (
        counted.join(history, in_force, "left")
        .groupBy("plan")
        .agg(
            F.sum("n").alias("total_logs"),
            F.try_divide(F.sum("latency").cast("double"), F.sum("latencies")).alias("avg_response_time_ms"),
            error_count.alias("error_count"),
            (error_count / F.sum("n")).alias("error_rate"),
        )
    )
