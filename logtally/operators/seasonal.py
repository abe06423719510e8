"""Hours in which a service's traffic or error rate is not what it usually is at that hour of the week.

Usual is the median of the same hour in the weeks before, and the median distance from it says how
much the figure varies. One earlier outage or holiday moves neither, and a quiet weekend is compared
with quiet weekends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.aggregates import error_count
from logtally.functions.logtime import parse_log_time

HOUR_SECONDS = 3_600
WEEK_HOURS = 7 * 24
#: Earlier weeks that an hour is compared with.
WEEKS = 7
#: How many median distances a figure may be away from its median.
SPREADS = 5
#: Differences that never count as unusual: rows an hour, the share of the usual rows, and the error rate.
LEAST_ROWS, LEAST_SHARE, LEAST_RATE = 10, 0.25, 0.05


def hourly_traffic(logs: DataFrame) -> DataFrame:
    """Rows and errors per service and UTC hour; rows without a valid time or service are left out.

    The hour is counted from 1970 (``hour_no``). Errors are NULL if every level is. The result is
    small and adds up over batches, so a job can store it and check each new hour against it.
    """
    hour = F.floor(F.unix_seconds(parse_log_time("timestamp")) / HOUR_SECONDS).alias("hour_no")
    return logs.select(hour, "service", "level").dropna(subset=["hour_no", "service"]).groupBy("service", "hour_no").agg(
        F.count("*").alias("total_logs"), error_count().alias("errors")
    )


def seasonal_check(traffic: DataFrame, first_hour: str, last_hour: str) -> DataFrame:
    """Each service's hours from ``first_hour`` to ``last_hour`` (log times) against the same hours of seven weeks before.

    ``traffic`` is that of :func:`hourly_traffic`. Every service in it has a row for every hour, so an
    outage that logs nothing shows. Traffic is unusual if it is further from its median than 5
    median distances, 10 rows and a quarter of the median; an error rate if it is above its median by
    more than 5 median distances and 0.05. Hours without known levels have no error rate.
    """
    hour_no = lambda time: F.floor(F.unix_seconds(parse_log_time(F.lit(time))) / HOUR_SECONDS)
    hours = F.explode(F.sequence(hour_no(first_hour), hour_no(last_hour)))
    # Each hour's figures go to the hours that they are compared with, and an empty row to each hour that is checked.
    weeks = F.explode(F.sequence(F.lit(0), F.lit(WEEKS)))
    seen = traffic.select("service", "hour_no", "total_logs", "errors", weeks.alias("week")).withColumn("hour_no", F.col("hour_no") + F.col("week") * WEEK_HOURS)
    wanted = seen.where(F.col("hour_no").between(hour_no(first_hour), hour_no(last_hour)))
    empty = traffic.select("service").distinct().select("service", hours.alias("hour_no"), F.lit(0).cast("long").alias("total_logs"), F.lit(None).cast("long").alias("errors"), F.lit(0).alias("week"))
    of_week = lambda column, k: F.sum(F.when(F.col("week") == k, F.col(column)))
    by_week = wanted.unionByName(empty).groupBy("hour_no", "service").agg(
        F.array(*[F.coalesce(of_week("total_logs", k), F.lit(0)) for k in range(WEEKS + 1)]).alias("logs"),
        F.array(*[of_week("errors", k) for k in range(WEEKS + 1)]).alias("errors"),
    )
    rates = F.transform(F.arrays_zip("logs", "errors"), lambda w: F.try_divide(w.errors.cast("double"), w.logs))
    figures = by_week.withColumn("rates", rates).select(
        F.timestamp_seconds(F.col("hour_no") * HOUR_SECONDS).alias("hour"),
        "service",
        F.get("logs", F.lit(0)).alias("total_logs"),
        F.slice("logs", 2, WEEKS).cast("array<double>").alias("earlier_logs"),
        F.get("rates", F.lit(0)).alias("error_rate"),
        F.slice("rates", 2, WEEKS).alias("earlier_rates"),
    )
    usual = figures.withColumn("usual_logs", median("earlier_logs")).withColumn("usual_error_rate", median("earlier_rates"))
    off = F.abs(F.col("total_logs") - F.col("usual_logs"))
    above = F.col("error_rate") - F.col("usual_error_rate")
    traffic_limit = F.greatest(SPREADS * spread("earlier_logs", "usual_logs"), F.lit(float(LEAST_ROWS)), LEAST_SHARE * F.col("usual_logs"))
    rate_limit = F.greatest(SPREADS * spread("earlier_rates", "usual_error_rate"), F.lit(LEAST_RATE))
    return usual.select(
        "hour", "service", "total_logs", "usual_logs", "error_rate", "usual_error_rate",
        (off > traffic_limit).alias("traffic_unusual"),
        F.coalesce(above > rate_limit, F.lit(False)).alias("errors_unusual"),
    )


def median(values: str | Column) -> Column:
    """The median of an array's values without its NULLs; NULL if there are none."""
    known = F.array_sort(F.array_compact(values))
    at = lambda k: F.get(known, F.floor(k).cast("int"))
    return (at((F.size(known) - 1) / 2) + at(F.size(known) / 2)) / 2


def spread(values: str, middle: str) -> Column:
    """The median distance of an array's values from their median."""
    return median(F.transform(values, lambda v: F.abs(v - F.col(middle))))
