"""Logs against the user dimension: enrichment and key hygiene."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.operators.metrics import per_user_totals


def enrich_with_users(logs: DataFrame, users: DataFrame, user_col: str = "user_id", plan_col: str = "plan") -> DataFrame:
    """Each log row once per account row of its user, carrying that row's plan.

    Logs without a match, or with a NULL user id, are kept once with plan NULL.  Only
    the key and the plan are taken from the dimension.  Spark picks a broadcast join when
    the dimension's measured size is under the broadcast limit and a sort-merge join
    otherwise; adaptive execution splits a skewed user's partition.
    """
    dim = users.select(user_col, plan_col)
    joined = logs.join(dim, user_col, "left")
    return joined.select(*logs.columns, plan_col)


def orphan_user_logs(logs: DataFrame, users: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Log rows that get no plan: NULL user ids, and ids with no account row.

    Logs are reduced to one row per user, each is tagged by a left join with the distinct
    account ids, and the tags are counted: one pass over the logs.
    """
    totals = per_user_totals(logs, user_col).select(user_col, "_rows")
    known = users.select(user_col).where(F.col(user_col).isNotNull()).distinct().withColumn("_known", F.lit(True))
    user = F.col(user_col)
    reason = F.when(user.isNull(), F.lit("null_user_id")).when(F.col("_known").isNull(), F.lit("unknown_user"))
    counted = (
        totals.join(known, user_col, "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.sum("_rows").alias("log_rows"), F.count_if(user.isNotNull()).alias("distinct_users"))
    )
    # Both reasons are always reported, with 0 when no row has them.
    labels = logs.sparkSession.createDataFrame([("null_user_id",), ("unknown_user",)], "reason string")
    return labels.join(counted, "reason", "left").select(
        "reason",
        F.coalesce(F.col("log_rows"), F.lit(0)).cast("long").alias("log_rows"),
        F.coalesce(F.col("distinct_users"), F.lit(0)).cast("long").alias("distinct_users"),
    )


def duplicate_user_accounts(users: DataFrame, user_col: str = "user_id", plan_col: str = "plan") -> DataFrame:
    """User ids with two or more account rows, with their distinct plans and whether they conflict."""
    grouped = users.where(F.col(user_col).isNotNull()).groupBy(user_col).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(plan_col).alias("plan_count"),
        F.count(plan_col).alias("_with_plan"),
    )
    return grouped.where(F.col("row_count") >= 2).select(
        user_col,
        "row_count",
        "plan_count",
        (
            (F.col("plan_count") > 1)
            | ((F.col("_with_plan") > 0) & (F.col("_with_plan") < F.col("row_count")))
        ).alias("conflicting"),
    )
