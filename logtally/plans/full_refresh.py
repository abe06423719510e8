"""Full refresh: no gate and no watermark; everything is recomputed and replaced."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from logtally.functions.aggregates import P95_ACCURACY
from logtally.operators.metrics import service_metrics
from logtally.operators.quality import null_counts
from logtally.schemas import SERVICE_METRICS_SCHEMA, STANDARD_LOG_SCHEMA
from logtally.sources.jsonl import (
    fields_from_objects,
    non_blank_lines,
    with_objects,
)
from logtally.sources.sinks import overwrite_table, read_output


@dataclass
class FullRefreshResult:
    profile: dict
    metrics_path: str
    profile_path: str


def full_refresh(
    spark: SparkSession, lines: DataFrame, output_root: str, fmt: str = "parquet", accuracy: int = P95_ACCURACY
) -> FullRefreshResult:
    """Parse every landed line, profile the rows, compute service metrics over all of them
    and replace the outputs.

    The standard log fields are read with their usual types: a missing key, and a latency
    that is not a number, give NULL.

    Unparseable lines count as rows whose fields are all NULL; blank lines give no row.
    Running twice leaves one copy of each output.
    """
    # Every line is parsed once; both outputs read the kept objects,
    # and a lost block is recomputed from the scan of the (unchanging) landed lines.
    objects = with_objects(non_blank_lines(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    profile_path = f"{output_root.rstrip('/')}/raw_profile"
    metrics_path = f"{output_root.rstrip('/')}/service_metrics"
    try:
        parsed = fields_from_objects(objects, STANDARD_LOG_SCHEMA, keep=(), corrupt_col=None)
        overwrite_table(null_counts(parsed).coalesce(1), profile_path, fmt)
        overwrite_table(service_metrics(parsed, accuracy=accuracy), metrics_path, fmt)
    finally:
        objects.unpersist()
    profile = spark.read.format(fmt).load(profile_path).first().asDict()
    return FullRefreshResult(profile, metrics_path, profile_path)


def read_refreshed_metrics(spark: SparkSession, result: FullRefreshResult, fmt: str = "parquet") -> DataFrame:
    return read_output(spark, result.metrics_path, SERVICE_METRICS_SCHEMA, fmt=fmt)
