"""How much each column's values of a day differ from those of all days before.

A day is summarized once, as the number of rows of each value. These profiles are stored by day and
add up, so later days are compared with them and old logs are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.functions.logtime import log_day
from logtally.sources.sinks import read_output, write_batch

CATEGORIES = ("service", "level", "endpoint", "status_code")
MEASURES = ("response_time_ms",)

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType(), True),
        T.StructField("column_name", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("n", T.LongType(), True),
    ]
)


def store_value_profiles(logs: DataFrame, path: str) -> None:
    """Count the values of each day of ``logs``, and replace the stored profiles of these days.

    Rows without a valid time are left out. A day must be given whole.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in CATEGORIES + MEASURES])
    dated = logs.select(log_day("timestamp").alias("day"), F.inline(values)).dropna(subset=["day"])
    write_batch(dated.groupBy("day", "column_name", "value").agg(F.count("*").alias("n")).repartition("day"), path, partition_col="day")


def value_drift(spark: SparkSession, path: str) -> DataFrame:
    """For each stored day and column: rows, share of NULLs, different values, and drift against all earlier days.

    Drift goes from 0, the same distribution, to 1, nothing in common. For text and codes it is half the
    summed difference of the values' shares, NULL being a value; for latencies the greatest
    difference of the shares up to any latency, without NULLs. It is NULL where one side has no rows.
    """
    profiles = read_output(spark, path, PROFILE_SCHEMA)
    key = ["day", "column_name"]
    days = profiles.groupBy(*key).agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
    )
    compared = F.when(F.col("column_name").isin(*MEASURES), F.col("row_count") - F.col("nulls")).otherwise(F.col("row_count"))
    before = Window.partitionBy("column_name").orderBy("day")
    # Days are numbered by column, as far as there are any: a stray date far away makes no gap to fill.
    days = days.withColumn("here", compared).select(
        "*", F.sum("here").over(before.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"), F.row_number().over(before).alias("day_no")
    )
    drift = _category_drift(profiles, days).unionByName(_measure_drift(profiles, days))
    return days.join(drift, key, "left").select(
        *key, "row_count", (F.col("nulls") / F.col("row_count")).alias("null_rate"), "distinct_values",
        F.when((F.col("here") > 0) & (F.col("earlier") > 0), F.col("drift")).alias("drift"),
    )


def _category_drift(profiles: DataFrame, days: DataFrame) -> DataFrame:
    """What two distributions don't share: only values of the day itself can be shared."""
    so_far = Window.partitionBy("column_name", "value").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = profiles.where(F.col("column_name").isin(*CATEGORIES)).withColumn("n_before", F.coalesce(F.sum("n").over(so_far), F.lit(0)))
    shared = F.least(F.try_divide("n", "here"), F.try_divide("n_before", "earlier"))
    return known.join(days.select("day", "column_name", "here", "earlier"), ["day", "column_name"]).groupBy("day", "column_name").agg(
        F.greatest(F.lit(0.0), 1 - F.sum(shared)).alias("drift")
    )


def _measure_drift(profiles: DataFrame, days: DataFrame) -> DataFrame:
    """The greatest distance of the two cumulative distributions, at every value seen up to the day."""
    numbered = days.select("day", "column_name", "day_no", "here", "earlier")
    values = profiles.where(F.col("column_name").isin(*MEASURES)).dropna(subset=["value"]).join(numbered, ["day", "column_name"])
    of_value = Window.partitionBy("column_name", "value").orderBy("day_no")
    last = numbered.groupBy("column_name").agg(F.max("day_no").alias("last_no"))
    # A value's rows so far stay the same until the next day that has it.
    until = F.coalesce(F.lead("day_no").over(of_value) - 1, F.col("last_no"))
    counted = values.join(last, "column_name").select(
        "column_name", F.col("value").cast("double").alias("value"), "n", "day_no", F.sum("n").over(of_value).alias("upto"), until.alias("until")
    )
    filled = counted.select("column_name", "value", F.col("day_no").alias("seen_no"), "n", "upto", F.explode(F.sequence("day_no", "until")).alias("day_no"))
    here = F.when(F.col("seen_no") == F.col("day_no"), F.col("n")).otherwise(F.lit(0))
    sides = filled.select("column_name", "day_no", "value", here.alias("n"), (F.col("upto") - here).alias("n_before"))
    below = Window.partitionBy("column_name", "day_no").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = sides.select("column_name", "day_no", F.sum("n").over(below).alias("n"), F.sum("n_before").over(below).alias("n_before"))
    apart = F.abs(F.try_divide("n", "here") - F.try_divide("n_before", "earlier"))
    return cumulative.join(numbered, ["column_name", "day_no"]).groupBy("day", "column_name").agg(F.max(apart).alias("drift"))
