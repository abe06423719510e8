"""Service metrics per five minutes, kept up to date while log files land.

A window takes rows until one day after its end, by when their file landed; it is final from then
on. As each row is judged by its own arrival, the figures don't depend on how the stream cuts
its micro-batches, and a row whose clock runs ahead can't close windows of others.

What the stream remembers is a table of slim rows by hour. A micro-batch rewrites only the hours its
rows are of, so one that is repeated after a failure leaves the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.functions.logtime import log_day, parse_log_time
from logtally.operators.metrics import exact_latency_metrics
from logtally.plans.clean_logs import fault_reasons
from logtally.plans.workspace import fresh_output_dir
from logtally.schemas import LOG_FIELD_ORDER, SERVICE_METRICS_SCHEMA, STANDARD_LOG_SCHEMA
from logtally.sources.jsonl import parse_log_lines
from logtally.sources.sinks import merge_partitions, read_output
from logtally.streaming.gated_stream import MAX_FILE_AGE

MEASURES = [f.name for f in SERVICE_METRICS_SCHEMA.fields if f.name != "service"]
WINDOW_SECONDS = 300
#: How long after a window's end its rows may still arrive.
GRACE_SECONDS = 86_400

ROWS_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.StringType(), True),
        T.StructField("row_digest", T.StringType(), True),
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("service", T.StringType(), True),
        T.StructField("response_time_ms", T.LongType(), True),
        T.StructField("level", T.StringType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
    ]
)
LATE_SCHEMA = T.StructType(
    [T.StructField("day", T.DateType(), True), *STANDARD_LOG_SCHEMA.fields, T.StructField("arrived_at", T.TimestampType(), True)]
)
LIVE_METRICS_SCHEMA = T.StructType(
    [T.StructField("day", T.DateType(), True), T.StructField("window_start", T.TimestampType(), True), *SERVICE_METRICS_SCHEMA.fields]
)


def window_start(time_col: str) -> Column:
    """When the five minutes that a valid log time lies in begin."""
    seconds = F.unix_seconds(parse_log_time(time_col))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(WINDOW_SECONDS)))


def is_late() -> Column:
    """Whether a row arrived when its window was already final."""
    final = (F.unix_seconds("window_start") + WINDOW_SECONDS + GRACE_SECONDS) * 1_000_000
    return F.coalesce(F.unix_micros("arrived_at") > final, F.lit(False))


@dataclass
class LiveServiceMetrics:
    """The stream over ``landing_dir``, with its tables and its progress below ``root``.

    Files are JSON lines, and rows are those that ``CleanLogs`` takes: faulty lines are left out, and
    rows equal in all fields count once, when they first arrived.
    """

    spark: SparkSession
    landing_dir: str
    root: str

    def run_available(self) -> None:
        """Process all files landed since the last run, then stop."""
        lines = (
            self.spark.readStream.format("text")
            .option("maxFileAge", MAX_FILE_AGE)
            .option("lineSep", "\n")
            .load(self.landing_dir)
            .select(F.col("value").alias("line"), F.col("_metadata.file_modification_time").alias("arrived_at"))
        )
        query = lines.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.root}/progress")
        query.trigger(availableNow=True).start().awaitTermination()

    def process(self, lines: DataFrame, epoch_id: int) -> None:
        """Bring the tables up to date with one micro-batch of ``line`` and ``arrived_at``."""
        parsed = parse_log_lines(lines, STANDARD_LOG_SCHEMA, keep=("arrived_at",), strict=True)
        # Kept before the filter, which Spark would otherwise move below the parser and parse each line again for every field in it.
        parsed = parsed.select(*LOG_FIELD_ORDER, "arrived_at", (F.size(fault_reasons()) == 0).alias("good")).persist(StorageLevel.MEMORY_AND_DISK)
        good = parsed.where("good").groupBy(*LOG_FIELD_ORDER).agg(F.min("arrived_at").alias("arrived_at"))
        stamped = good.select(
            "*",
            F.substring("timestamp", 1, 13).alias("hour"),
            window_start("timestamp").alias("window_start"),
            F.sha2(F.to_json(F.struct(*LOG_FIELD_ORDER)), 256).alias("row_digest"),
        ).withColumn("late", is_late())
        # Parsed once; all tables are made from this copy.
        at = fresh_output_dir(self.spark, "live_metrics")
        stamped.write.parquet(at)
        parsed.unpersist()
        stamped = self.spark.read.schema(stamped.schema).parquet(at)
        in_time = stamped.where("NOT late")
        self._remember(in_time)
        self._set_aside(stamped.where("late"))
        self._measure(in_time)

    def read(self) -> DataFrame:
        """Metrics of every window and service so far, open windows included."""
        return read_output(self.spark, f"{self.root}/metrics", LIVE_METRICS_SCHEMA).drop("day")

    def read_late_rows(self) -> DataFrame:
        """Rows that came too late to count, with the day of their time and when they arrived."""
        return read_output(self.spark, f"{self.root}/late_rows", LATE_SCHEMA)

    def _counted(self, hours_of: DataFrame) -> DataFrame:
        """The remembered rows of the hours that a micro-batch has rows of; only these hours reach the driver."""
        hours = [r.hour for r in hours_of.select("hour").distinct().collect()]
        return read_output(self.spark, f"{self.root}/rows", ROWS_SCHEMA).where(F.col("hour").isin(*hours))

    def _remember(self, in_time: DataFrame) -> None:
        first = lambda rows: rows.groupBy(*ROWS_SCHEMA.fieldNames()[:-1]).agg(F.min("arrived_at").alias("arrived_at"))
        merge_partitions(self.spark, f"{self.root}/rows", ROWS_SCHEMA, in_time, first)

    def _set_aside(self, late: DataFrame) -> None:
        """Keep late rows, but for those that are copies of a row that counts."""
        new = late.join(self._counted(late), ["hour", "row_digest"], "left_anti").withColumn("day", log_day("timestamp"))
        first = lambda rows: rows.groupBy("day", *LOG_FIELD_ORDER).agg(F.min("arrived_at").alias("arrived_at"))
        merge_partitions(self.spark, f"{self.root}/late_rows", LATE_SCHEMA, new, first)

    def _measure(self, in_time: DataFrame) -> None:
        """Replace the metrics of the windows and services that a micro-batch has rows of."""
        keys = ["window_start", "service"]
        rows = self._counted(in_time).join(in_time.select("hour", *keys).distinct(), ["hour", *keys], "left_semi")
        day = F.substring("hour", 1, 10).cast("date")
        new = exact_latency_metrics(rows.withColumn("day", day), ["day", *keys])
        # Rows are only ever added to a window, so the newest figures have the most rows.
        replaced = lambda stored: stored.groupBy("day", *keys).agg(F.max_by(F.struct(*MEASURES), "total_logs").alias("m")).select("day", *keys, "m.*")
        merge_partitions(self.spark, f"{self.root}/metrics", LIVE_METRICS_SCHEMA, new, replaced)
