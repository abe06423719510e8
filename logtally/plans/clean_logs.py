"""The table of clean logs: what later analysis reads instead of the landed files.

Redelivered rows are stored once, and faulty lines go to a quarantine, so that they no longer hold
up anything else. Both tables are partitioned by day. Adding files rewrites only the days that
their rows are of, and adding the same files again changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.functions.logtime import is_valid_log_time, log_day
from logtally.plans.workspace import fresh_output_dir
from logtally.schemas import LOG_FIELD_ORDER, MAX_LATENCY_MS, MIN_LATENCY_MS, STANDARD_LOG_SCHEMA, VALID_LEVELS
from logtally.sources.jsonl import parse_log_lines
from logtally.sources.sinks import merge_partitions, read_output

CLEAN_SCHEMA = T.StructType(
    [T.StructField("day", T.DateType(), True), *STANDARD_LOG_SCHEMA.fields, T.StructField("arrived_at", T.TimestampType(), True)]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("arrival_day", T.DateType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("reasons", T.ArrayType(T.StringType()), True),
    ]
)


def fault_reasons() -> Column:
    """Why a parsed row can't be analysed, as an array of names; empty for a good row."""
    latency, level = F.col("response_time_ms"), F.col("level")
    checks = {
        "not_an_object": F.col("corrupt_line").isNotNull(),
        "service_missing": F.col("service").isNull(),
        "latency_missing": latency.isNull(),
        "latency_out_of_range": (latency < MIN_LATENCY_MS) | (latency > MAX_LATENCY_MS),
        "level_unknown": ~level.isin(*VALID_LEVELS),
        "time_invalid": ~is_valid_log_time("timestamp"),
    }
    return F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks.items()]))


@dataclass
class CleanLogs:
    """The clean logs and their quarantine below ``root``."""

    spark: SparkSession
    root: str

    def add(self, lines: DataFrame) -> None:
        """Add the rows of landed lines (``file_name``, ``line_no``, ``arrived_at``, ``line``).

        Fields have their standard types, and a value of another type counts as missing. A row is
        faulty if it lacks a service or latency, its latency is outside 0 to 10,000 ms, its level is
        neither NULL nor a known one, or its time is not valid. Rows that are equal in all
        fields are one delivery, whichever files hold them, and ``arrived_at`` is the earliest of
        their arrivals. Blank lines are skipped.
        """
        keep = ("file_name", "line_no", "arrived_at")
        parsed = parse_log_lines(lines, STANDARD_LOG_SCHEMA, keep=keep, strict=True).withColumn("reasons", fault_reasons())
        # Parsed once; both tables are made from this copy.
        at = fresh_output_dir(self.spark, "clean_logs")
        parsed.write.parquet(at)
        parsed = self.spark.read.schema(parsed.schema).parquet(at)
        good = parsed.where(F.size("reasons") == 0).select(log_day("timestamp").alias("day"), *LOG_FIELD_ORDER, "arrived_at")
        fields = [f.name for f in CLEAN_SCHEMA.fields[:-1]]
        once = lambda rows: rows.groupBy(*fields).agg(F.min("arrived_at").alias("arrived_at"))
        merge_partitions(self.spark, f"{self.root}/logs", CLEAN_SCHEMA, good, once)
        faulty = parsed.where(F.size("reasons") > 0).select(_utc_day("arrived_at").alias("arrival_day"), "file_name", "line_no", "reasons")
        merge_partitions(self.spark, f"{self.root}/quarantine", QUARANTINE_SCHEMA, faulty, lambda rows: rows.distinct())

    def read(self) -> DataFrame:
        """The clean rows, with the day of their time and when they first arrived."""
        return read_output(self.spark, f"{self.root}/logs", CLEAN_SCHEMA)

    def read_quarantine(self) -> DataFrame:
        """The faulty lines, with where they were and the reasons."""
        return read_output(self.spark, f"{self.root}/quarantine", QUARANTINE_SCHEMA)


def _utc_day(at: str) -> Column:
    """The UTC day of an instant, whatever the session's time zone; 1970-01-01 if it is unknown."""
    return F.date_from_unix_date(F.coalesce(F.floor(F.unix_seconds(at) / 86_400), F.lit(0)).cast("int"))
