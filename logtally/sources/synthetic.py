"""Generated log tables for load tests, and defect injection for testing the gate.

Every random draw is a hash of ``(seed, row key, field)``, so the rows do not depend on
how Spark partitions the work and can be regenerated exactly on any cluster size.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Service names, level weights and latency distribution of the generated logs.
SYNTHETIC_SERVICES = ["auth", "payment", "search", "feed", "profile"]
LEVEL_WEIGHTS = [("INFO", 0.92), ("WARN", 0.06), ("ERROR", 0.02)]
LATENCY_MEAN_MS = 180.0
LATENCY_STDDEV_MS = 60.0
MAX_USER_ID = 200_000
SECONDS_PER_WEEK = 7 * 24 * 3600

# Defect rates: NULL latency, NULL service, and a 5000 ms outlier that wins over a NULL.
NULL_LATENCY_RATE = 0.002
NULL_SERVICE_RATE = 0.001
OUTLIER_RATE = 0.001
OUTLIER_MS = 5000

_UNIT = float(2**53)


def uniform_draw(seed: int, key: Column, field: str) -> Column:
    """A uniform number in [0, 1) determined by the seed, the row key and the field name."""
    h = F.xxhash64(F.lit(seed), key, F.lit(field))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_UNIT)


def _log_time_text(seconds: Column) -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss`` of epoch seconds, computed from the day number and the
    second of the day, so the session time zone plays no part."""
    day = F.date_add(F.lit(dt.date(1970, 1, 1)), F.floor(seconds / 86400).cast("int"))
    second = F.pmod(seconds, F.lit(86400))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        F.date_format(day, "yyyy-MM-dd"),
        F.lit("T"),
        two(F.floor(second / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(second, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(second, F.lit(60))),
    )


def synthetic_logs(
    spark: SparkSession, n: int, start: dt.datetime, seed: int = 0, num_partitions: int | None = None
) -> DataFrame:
    """``n`` log rows: one per second from ``start`` (UTC), wrapping after seven days;
    uniform services and users; levels at 92/6/2 %; latency ``max(1, int(N(180, 60)))``."""
    start_s = int(start.replace(tzinfo=dt.timezone.utc).timestamp())
    ids = spark.range(0, n, numPartitions=num_partitions) if num_partitions else spark.range(0, n)
    key = F.col("id")
    services = F.array(*[F.lit(s) for s in SYNTHETIC_SERVICES])
    pick = F.floor(uniform_draw(seed, key, "service") * len(SYNTHETIC_SERVICES)).cast("int") + 1
    u_level = uniform_draw(seed, key, "level")
    level = F.when(u_level < LEVEL_WEIGHTS[0][1], F.lit(LEVEL_WEIGHTS[0][0]))
    bound = LEVEL_WEIGHTS[0][1]
    for name, weight in LEVEL_WEIGHTS[1:-1]:
        bound += weight
        level = level.when(u_level < bound, F.lit(name))
    level = level.otherwise(F.lit(LEVEL_WEIGHTS[-1][0]))
    # Box-Muller: two uniforms give one standard normal draw.
    u1 = F.lit(1.0) - uniform_draw(seed, key, "latency_radius")
    u2 = uniform_draw(seed, key, "latency_angle")
    normal = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    latency = F.greatest(F.lit(1), (F.lit(LATENCY_MEAN_MS) + F.lit(LATENCY_STDDEV_MS) * normal).cast("long"))
    return ids.select(
        _log_time_text(F.lit(start_s) + F.pmod(key, F.lit(SECONDS_PER_WEEK))).alias("timestamp"),
        F.element_at(services, pick).alias("service"),
        level.alias("level"),
        latency.cast("long").alias("response_time_ms"),
        (F.floor(uniform_draw(seed, key, "user") * MAX_USER_ID) + 1).cast("long").alias("user_id"),
        F.concat(F.lit("req_"), key.cast("string")).alias("request_id"),
    )


def inject_defects(
    df: DataFrame,
    seed: int = 0,
    key_col: str = "request_id",
    null_latency_rate: float = NULL_LATENCY_RATE,
    null_service_rate: float = NULL_SERVICE_RATE,
    outlier_rate: float = OUTLIER_RATE,
    outlier_ms: int = OUTLIER_MS,
) -> DataFrame:
    """Replace latencies by NULL and services by NULL at the given rates, then set some
    latencies to ``outlier_ms`` (which can replace a NULL).  Draws are keyed by
    ``key_col``; a NULL key draws as the key NULL."""
    key = F.col(key_col)
    lat = F.col("response_time_ms")
    lat = F.when(uniform_draw(seed, key, "null_latency") < null_latency_rate, F.lit(None).cast("long")).otherwise(lat)
    lat = F.when(uniform_draw(seed, key, "outlier") < outlier_rate, F.lit(outlier_ms).cast("long")).otherwise(lat)
    service = F.when(uniform_draw(seed, key, "null_service") < null_service_rate, F.lit(None).cast("string")).otherwise(
        F.col("service")
    )
    return df.withColumns({"response_time_ms": lat, "service": service})
