"""Output tables that are safe to rewrite.

* :func:`overwrite_table` replaces a table completely (full refresh).
* :func:`write_batch` replaces the partition of one named batch, also with no rows at
  all, or else the partitions of the batches it holds rows of.  A retried batch so
  replaces its own rows instead of duplicating them, and readers prune to the batches
  they need.
* :func:`merge_partitions` merges new rows into the partitions that they belong to.
* :func:`append_rows` appends, for logs such as run state and lineage whose rows are
  never rewritten.

``fmt`` is the name of one of Spark's file formats.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.plans.workspace import fresh_output_dir

#: Files that a merged partition is written to at most.
FILES_PER_PARTITION = 16


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    df.write.format(fmt).mode("overwrite").save(path)


def write_batch(
    df: DataFrame, path: str, partition_col: str = "batch_id", fmt: str = "parquet", batch_id: str | None = None
) -> None:
    """Write rows partitioned by ``partition_col``, replacing what their batches held.

    With ``batch_id`` (a log time) all rows are of that batch, and having none empties it.
    """
    if batch_id is not None:
        folder = f"{path.rstrip('/')}/{partition_col}={batch_id.replace(':', '%3A')}"
        df.drop(partition_col).write.format(fmt).mode("overwrite").save(folder)
        return
    (
        df.write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .save(path)
    )


def merge_partitions(
    spark: SparkSession, path: str, schema: T.StructType, new: DataFrame, merged: Callable[[DataFrame], DataFrame]
) -> None:
    """Replace the partitions that ``new`` has rows of by ``merged(their old rows and the new ones)``.

    The first column of ``schema``, such as a day, is the partition; only its values in ``new``
    reach the driver. The result is written elsewhere first, as a partition can't be read
    while it is replaced. A run that fails on the way leaves each partition whole, and repeating it
    completes the rest.
    """
    names = schema.fieldNames()
    touched = [r[0] for r in new.select(names[0]).distinct().collect()]
    old = read_output(spark, path, schema).where(F.col(names[0]).isin(*touched))
    at = fresh_output_dir(spark, "merged-partitions")
    merged(old.unionByName(new.select(*names))).select(*names).write.parquet(at)
    # A few files for each partition, also where one has most of the rows.
    part = F.pmod(F.xxhash64(*names[1:]), F.lit(FILES_PER_PARTITION))
    write_batch(spark.read.schema(schema).parquet(at).repartition(names[0], part), path, partition_col=names[0])


def append_rows(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    df.write.format(fmt).mode("append").save(path)


def read_output(
    spark: SparkSession, path: str, schema: T.StructType, columns: list[str] | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Read an output back with its declared schema.

    Declaring the schema keeps partition values such as ``2026-03-04T23:59:59`` as text
    instead of letting partition discovery turn them into timestamps.  A table that was
    never written reads as empty.
    """
    try:
        df = spark.read.format(fmt).schema(schema).load(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        df = spark.createDataFrame([], schema)
    return df.select(*(columns or schema.fieldNames()))
