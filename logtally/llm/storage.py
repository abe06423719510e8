"""Intermediate tables in the shared folder, so that a lost executor costs no finished work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.plans.workspace import fresh_output_dir


def stored(spark: SparkSession, frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written as Parquet to a folder of its own, and read back."""
    path = fresh_output_dir(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
