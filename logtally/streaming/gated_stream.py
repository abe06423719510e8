"""The gated run as a stream over a landing folder of JSON-lines files.

A batch is all files that landed at one time (their modification time), however many there
are.  A micro-batch holds every file landed since the last one. All its arrivals are
checked and written together, up to the first one that fails.
Lines are parsed with the declared contract schema, rows without a valid log time are
dropped, and the row and NULL-rate rules of the quality gate are applied to the batch.
A passing batch writes its quality report, service metrics and plan metrics, all
partitioned by ``batch_id`` (its arrival time as ``yyyy-MM-dd'T'HH:mm:ss``).  A failing
batch writes its report and raises, which stops the stream *before* Spark commits the
micro-batch.

Progress lives in the checkpoint folder, so a restart resumes after the last committed
micro-batch; a micro-batch that was running when the stream stopped (or failed the gate)
is processed again, and its partitions are replaced rather than appended.  The stream
tracks files, not event time, so rows arriving late are accepted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.functions.aggregates import P95_ACCURACY
from logtally.functions.logtime import is_valid_log_time
from logtally.operators.metrics import keyed_latency_metrics, plan_metrics
from logtally.operators.quality import PROFILE_COUNTS, quality_profile, with_gate
from logtally.plans.incremental import JobOutputs
from logtally.schemas import NULL_RATE_LIMIT
from logtally.sources.jsonl import parse_log_lines
from logtally.sources.sinks import write_batch

# Older files than this would be skipped, so it is longer than any time can differ.
MAX_FILE_AGE = "100000000d"

GATE_FAILURE = "QUALITY_GATE_FAILED"

# Tasks that write the batches of one micro-batch.
WRITERS = 16


def _time_text(seconds: str) -> Column:
    """Seconds since 1970 as a UTC log time, whatever the session's time zone is."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.replace((epoch + F.make_dt_interval(secs=F.col(seconds))).cast("string"), F.lit(" "), F.lit("T"))


class GateFailed(RuntimeError):
    """Raised inside a micro-batch whose rows fail the quality gate."""


@dataclass
class StreamOutcome:
    stopped_by_gate: bool
    message: str = ""


class GatedLogStream:
    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        outputs: JobOutputs,
        users: DataFrame,
        declared_schema: T.StructType,
        checkpoint_dir: str,
        null_rate_limit: float = NULL_RATE_LIMIT,
        accuracy: int = P95_ACCURACY,
    ):
        self.spark = spark
        self.landing_dir = landing_dir
        self.outputs = outputs
        self.users = users.select("user_id", "plan")
        self.schema = declared_schema
        self.checkpoint_dir = checkpoint_dir
        self.limit = null_rate_limit
        self.accuracy = accuracy

    def source(self) -> DataFrame:
        return (
            self.spark.readStream.format("text")
            .option("maxFileAge", MAX_FILE_AGE)
            .load(self.landing_dir)
            .select(F.col("value").alias("line"), F.col("_metadata.file_modification_time").alias("arrived_at"))
        )

    def process(self, lines: DataFrame, epoch_id: int) -> None:
        """Gate and write all arrivals of a micro-batch together, up to the first that fails.

        The number of Spark jobs doesn't depend on how many arrivals there are.
        """
        timed = lines.withColumn("arrival", F.unix_timestamp("arrived_at"))
        parsed = parse_log_lines(timed, self.schema, keep=("arrival",), strict=True, corrupt_col=None)
        # The micro-batch is parsed once and read for the gate and the metrics; a lost
        # block is recomputed from the micro-batch's files. Rows are filtered only after that, as
        # Spark would move the filter below the parser and parse each line again for every use of its time.
        parsed = parsed.withColumn("usable", is_valid_log_time("timestamp")).persist(StorageLevel.MEMORY_AND_DISK)
        rows = parsed.where("usable").drop("usable").withColumn("batch_id", _time_text("arrival"))
        # An arrival without a usable row has a report too.
        profile = timed.select("arrival").distinct().join(quality_profile(rows, group_by=["arrival"]), "arrival", "left")
        profile = profile.fillna(0, ["total_rows", *PROFILE_COUNTS]).withColumn("batch_id", _time_text("arrival"))
        report = with_gate(profile, self.limit, schema_ok=F.lit(True)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            failed = report.where(~F.col("quality_passed")).orderBy("arrival").select("arrival", "batch_id", "failed_checks").first()
            reached = report if failed is None else report.where(F.col("arrival") <= failed["arrival"])
            self._write(reached.drop("arrival"), self.outputs.quality_report)
            passed = rows if failed is None else rows.where(F.col("arrival") < failed["arrival"])
            self._write(keyed_latency_metrics(passed, ["batch_id", "service"], self.accuracy), self.outputs.service_metrics)
            self._write(plan_metrics(passed, self.users, by=("batch_id",)), self.outputs.plan_metrics)
        finally:
            report.unpersist()
            parsed.unpersist()
        if failed is not None:
            raise GateFailed(f"{GATE_FAILURE} batch {failed['batch_id']}: {list(failed['failed_checks'])}")

    def _write(self, rows: DataFrame, path: str) -> None:
        """Replace the batches in ``rows``, each by one file; several tasks share the many small files."""
        write_batch(rows.repartition(WRITERS, "batch_id"), path, fmt=self.outputs.fmt)

    def run_available(self) -> StreamOutcome:
        """Process every file landed so far, one micro-batch at a time, then stop.

        Returns whether the stream stopped on a failed gate; any other failure raises.
        """
        query = (
            self.source()
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        except StreamingQueryException as exc:
            if GATE_FAILURE in str(exc):
                return StreamOutcome(True, str(exc).split(GATE_FAILURE, 1)[1].split("\n", 1)[0])
            raise
        return StreamOutcome(False)
