"""Watermarks: saved run state, batch bounds and rows a watermark never processes.

The watermark is a bookmark between batch runs (the latest log time a successful run
processed), not a streaming watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.logtime import is_valid_log_time, valid_log_time_text, validate_watermark
from logtally.operators.filters import logs_since
from logtally.schemas import EPOCH_WATERMARK


def current_watermarks(run_state: DataFrame) -> DataFrame:
    """Per job: the run that set its watermark and the watermark itself.

    Only succeeded runs with a saved value count; the latest by ``run_id`` wins.  With
    none the watermark is the epoch.  ``watermark_valid`` flags a saved value that is not
    a valid log time, which must stop a run rather than read as "no new data".
    """
    saved = (F.col("status") == F.lit("succeeded")) & F.col("last_processed_timestamp").isNotNull()
    best = F.max(F.when(saved, F.struct(F.col("run_id"), F.col("last_processed_timestamp")))).alias("best")
    per_job = run_state.groupBy("job_name").agg(best)
    wm = F.coalesce(F.col("best.last_processed_timestamp"), F.lit(EPOCH_WATERMARK))
    return per_job.select(
        "job_name",
        F.col("best.run_id").alias("last_run_id"),
        wm.alias("watermark"),
        is_valid_log_time(wm).alias("watermark_valid"),
    )


def job_watermark(run_state: DataFrame, job_name: str) -> str:
    """The saved watermark of one job (epoch if it never succeeded), validated."""
    row = current_watermarks(run_state.where(F.col("job_name") == F.lit(job_name))).first()
    return validate_watermark(row["watermark"] if row is not None else EPOCH_WATERMARK)


def high_water_mark(logs: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """One row: the latest valid log time as text; junk never wins however it sorts."""
    return logs.agg(F.max(valid_log_time_text(time_col)).alias("max_timestamp"))


def batch_is_empty(logs: DataFrame, watermark: str, time_col: str = "timestamp") -> DataFrame:
    """One row: rows with a valid time after ``watermark`` and whether there are none."""
    n = logs_since(logs, watermark, time_col).agg(F.count(F.lit(1)).alias("new_rows"))
    return n.select("new_rows", (F.col("new_rows") == 0).alias("is_empty"))


def watermark_progress(logs: DataFrame, job_name: str, previous: str, time_col: str = "timestamp") -> DataFrame:
    """One row: the batch after ``previous`` and the watermark it would save."""
    batch = logs_since(logs, previous, time_col)
    agg = batch.agg(F.count(F.lit(1)).alias("batch_rows"), F.max(time_col).alias("_latest"))
    return agg.select(
        F.lit(job_name).alias("job_name"),
        F.lit(previous).alias("previous_watermark"),
        "batch_rows",
        F.coalesce(F.col("_latest"), F.lit(previous)).alias("next_watermark"),
    )


def record_progress(run_state: DataFrame, progress: DataFrame, state_path: str) -> None:
    """Append a succeeded run-state row carrying ``next_watermark`` when the batch had rows.

    Called after every other output of the run is written: the state row is the commit
    marker, so a run that stops earlier leaves the watermark where it was.
    """
    from logtally.sources.sinks import append_rows

    next_id = run_state.agg(F.max("run_id").alias("m"))
    now = F.current_timestamp()
    row = progress.where(F.col("batch_rows") > 0).join(F.broadcast(next_id), how="inner").select(
        (F.coalesce(F.col("m"), F.lit(0)) + 1).cast("long").alias("run_id"),
        "job_name",
        now.alias("started_at"),
        now.alias("finished_at"),
        F.lit("succeeded").alias("status"),
        F.col("next_watermark").alias("last_processed_timestamp"),
    )
    append_rows(row.coalesce(1), state_path)


def max_before(keyed: DataFrame, order_col: str, value_col: str, buckets: int = 256) -> DataFrame:
    """For each row (one per distinct ``order_col``): the max of ``value_col`` over rows
    with a strictly smaller ``order_col``, as ``max_before``.

    A distributed prefix scan.  Rows are cut into ``buckets`` ranges of the order key
    (bounds from one approximate-quantile aggregate); each range is scanned by its own
    window, and the maximum carried in from earlier ranges comes from a table with one
    row per range.  No task ever holds more than one range, and equal keys always fall
    in the same range.
    """
    qs = [i / buckets for i in range(1, buckets)]
    bounds = keyed.agg(F.percentile_approx(order_col, qs, 10_000).alias("_bounds"))
    key = F.col(order_col)
    ranged = keyed.join(F.broadcast(bounds), how="inner").withColumn(
        "_range", F.size(F.filter("_bounds", lambda b: b < key))
    ).drop("_bounds")
    per_range = ranged.groupBy("_range").agg(F.max(value_col).alias("_range_max"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select("_range", F.max("_range_max").over(earlier).alias("_carry"))
    within = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    scanned = ranged.withColumn("_within", F.max(value_col).over(within))
    return (
        scanned.join(F.broadcast(carry), "_range", "left")
        .withColumn("max_before", F.greatest(F.col("_carry"), F.col("_within")))
        .drop("_range", "_carry", "_within")
    )


def late_rows_report(lines: DataFrame, time_key: str = "timestamp") -> DataFrame:
    """Per landed file: valid-time rows, and those at or before the watermark in force.

    Files are taken in arrival order, and every earlier run is taken to have passed.  The
    watermark in force for a file is then the latest valid time among lines that arrived
    strictly earlier (the epoch if none).

    Lines are parsed once and counted per ``(file, arrival, time)`` with map-side partial
    aggregation.  Times are whole seconds, so even a file or arrival holding a large share
    of all lines shrinks to at most one row per distinct second.  The counts are written as
    a Parquet table in a fresh folder of the shared checkpoint folder and read twice: for
    the per-arrival maximum and for the final sums.  The prefix scan runs over one row per
    arrival.
    """
    from logtally.plans.workspace import fresh_output_dir
    from logtally.sources.jsonl import with_objects

    spark = lines.sparkSession
    counted_at = fresh_output_dir(spark, "late_rows")
    files = ("file_name", "arrived_at")
    # Each step is a projection of its own, so that neither the object nor its time is computed again.
    objects = with_objects(lines, files)
    times = objects.select(*files, F.try_variant_get(F.col("_obj")[time_key], "$", "string").alias("_text"))
    (
        times.select(*files, valid_log_time_text("_text").alias("_t"))
        .groupBy(*files, "_t")
        .agg(F.count(F.lit(1)).alias("_n"))
        .write.parquet(counted_at)
    )
    per_time = spark.read.parquet(counted_at)
    per_arrival = per_time.groupBy("arrived_at").agg(F.max("_t").alias("_latest")).checkpoint()
    in_force = max_before(per_arrival, "arrived_at", "_latest").select(
        "arrived_at", F.coalesce(F.col("max_before"), F.lit(EPOCH_WATERMARK)).alias("_wm")
    )
    valid = F.col("_t").isNotNull()
    return (
        per_time.join(in_force, "arrived_at", "left")
        .groupBy("file_name", "arrived_at")
        .agg(
            F.coalesce(F.sum(F.when(valid, F.col("_n"))), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum(F.when(valid & (F.col("_t") <= F.col("_wm")), F.col("_n"))), F.lit(0))
            .cast("long")
            .alias("late_rows"),
        )
        .select("file_name", "arrived_at", "rows", "late_rows")
    )
