"""The gated incremental run.

One run takes the log lines newer than the job's saved watermark, checks them against a
schema contract and the quality rules, and, only if they pass, writes service metrics,
plan metrics, the column catalog and lineage, and finally records the run and its new
watermark.  Steps, in order:

1. **start watermark**: the last succeeded run of this job with a saved value (the
   epoch if none), validated;
2. **stage**: parse the lines of every file that may hold rows of the batch, once, into
   the staging table, and summarize each of these files (its keys' types and latest valid
   time).  A file that an earlier batch has read holds none once its latest time is not
   after the watermark.  The schema all lines imply, which the contract check needs, is an
   aggregate of the summaries.  The batch is the staged rows with a valid time strictly
   after the watermark; every later step reads them, so the batch cannot change between
   steps;
3. **profile**: one aggregate gives the gate's counts and the batch's latest valid time;
   an empty batch ends the run with nothing written;
4. **report**: the quality report is written for every non-empty batch, pass or fail; a
   failed gate ends the run there, leaving the watermark where it was;
5. **service_metrics**, 6. **plan_metrics**, 7. **catalog** (column catalog and lineage);
8. **commit**: the run-state row with the new watermark is appended last and is the
   commit marker.

Every output is partitioned by ``batch_id`` (the start watermark) and written with
dynamic partition overwrite.  A run that crashes part-way leaves no state row, so its
retry starts from the same watermark, derives the same ``batch_id`` and replaces the
partitions the crashed attempt wrote: each output holds the batch exactly once.  This
assumes one writer per job; readers that need a consistent view keep only batches present
in the run state.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.functions.aggregates import P95_ACCURACY
from logtally.operators.catalog import column_catalog
from logtally.operators.filters import logs_since
from logtally.operators.metrics import plan_metrics, service_metrics
from logtally.operators.quality import PROFILE_COUNTS, quality_profile, quality_report
from logtally.operators.schema_check import schema_fields_from_table, schema_summary
from logtally.functions.logtime import validate_watermark
from logtally.operators.watermark import job_watermark
from logtally.schemas import (
    EPOCH_WATERMARK,
    LOG_FIELD_ORDER,
    METRIC_DESCRIPTIONS,
    with_batch_id,
    NULL_RATE_LIMIT,
    PLAN_METRICS_SCHEMA,
    RUN_STATE_SCHEMA,
    SERVICE_METRICS_SCHEMA,
    STANDARD_LOG_SCHEMA,
)
from logtally.sources.contracts import select_contract
from logtally.sources.jsonl import (
    FILE_SUMMARY_SCHEMA,
    SNAPSHOT_SCHEMA,
    schema_of_table,
    schema_table_of_summaries,
    snapshot_of_lines,
    summarize_files,
)
from logtally.sources.sinks import append_rows, read_output, write_batch

# Fields that the gate, the metrics and the batch filter use, read as NULL where no line has them.
GATE_FIELDS = ("timestamp", "service", "level", "response_time_ms", "user_id")

STEPS = ["stage", "report", "service_metrics", "plan_metrics", "catalog", "commit"]

BATCH = T.StructField("batch_id", T.StringType(), True)

LINEAGE_SCHEMA = T.StructType(
    [
        T.StructField("input_name", T.StringType(), True),
        T.StructField("output_name", T.StringType(), True),
        T.StructField("input_rows", T.LongType(), True),
        T.StructField("output_rows", T.LongType(), True),
        T.StructField("schema_version", T.StringType(), True),
        T.StructField("input_path", T.StringType(), True),
        T.StructField("output_path", T.StringType(), True),
        T.StructField("output_format", T.StringType(), True),
        T.StructField("created_at", T.TimestampType(), True),
        BATCH,
    ]
)

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType(), True),
        T.StructField("total_rows", T.LongType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("quality_passed", T.BooleanType(), True),
        T.StructField("failed_checks", T.ArrayType(T.StringType()), True),
        T.StructField("service_rows_written", T.LongType(), True),
        T.StructField("plan_rows_written", T.LongType(), True),
        T.StructField("next_watermark", T.StringType(), True),
    ]
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("schema_version", T.StringType(), True),
        T.StructField("schema_ok", T.BooleanType(), True),
        T.StructField("missing_fields", T.ArrayType(T.StringType()), True),
        T.StructField("extra_fields", T.ArrayType(T.StringType()), True),
        T.StructField("type_mismatch_fields", T.ArrayType(T.StringType()), True),
        T.StructField("nullable_mismatch_fields", T.ArrayType(T.StringType()), True),
        T.StructField("total_rows", T.LongType(), True),
        T.StructField("service_nulls", T.LongType(), True),
        T.StructField("response_time_ms_nulls", T.LongType(), True),
        T.StructField("negative_response_time_count", T.LongType(), True),
        T.StructField("response_time_over_10s_count", T.LongType(), True),
        T.StructField("invalid_level_count", T.LongType(), True),
        T.StructField("service_null_rate", T.DoubleType(), True),
        T.StructField("response_time_ms_null_rate", T.DoubleType(), True),
        T.StructField("quality_passed", T.BooleanType(), True),
        T.StructField("failed_checks", T.ArrayType(T.StringType()), True),
        BATCH,
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType(), True),
        T.StructField("column_name", T.StringType(), True),
        T.StructField("data_type", T.StringType(), True),
        T.StructField("nullable", T.BooleanType(), True),
        T.StructField("row_count", T.LongType(), True),
        T.StructField("null_count", T.LongType(), True),
        T.StructField("description", T.StringType(), True),
        BATCH,
    ]
)


SUMMARY_SCHEMA = with_batch_id(FILE_SUMMARY_SCHEMA)

STAGED_SCHEMA = with_batch_id(SNAPSHOT_SCHEMA)


@dataclass
class JobOutputs:
    """Locations of a job's outputs under one root folder."""

    root: str
    fmt: str = "parquet"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def staging(self) -> str:
        return self.path("staged_batches")

    @property
    def service_metrics(self) -> str:
        return self.path("service_metrics")

    @property
    def plan_metrics(self) -> str:
        return self.path("plan_metrics")

    @property
    def quality_report(self) -> str:
        return self.path("quality_report")

    @property
    def column_catalog(self) -> str:
        return self.path("column_catalog")

    @property
    def lineage(self) -> str:
        return self.path("lineage")

    @property
    def run_state(self) -> str:
        return self.path("run_state")

    @property
    def file_summaries(self) -> str:
        return self.path("file_summaries")

    def read_service_metrics(self, spark: SparkSession) -> DataFrame:
        cols = ["batch_id"] + SERVICE_METRICS_SCHEMA.fieldNames()
        return read_output(spark, self.service_metrics, with_batch_id(SERVICE_METRICS_SCHEMA), cols, self.fmt)

    def read_plan_metrics(self, spark: SparkSession) -> DataFrame:
        cols = ["batch_id"] + PLAN_METRICS_SCHEMA.fieldNames()
        return read_output(spark, self.plan_metrics, with_batch_id(PLAN_METRICS_SCHEMA), cols, self.fmt)

    def read_quality_report(self, spark: SparkSession) -> DataFrame:
        return read_output(spark, self.quality_report, REPORT_SCHEMA, None, self.fmt)

    def read_lineage(self, spark: SparkSession) -> DataFrame:
        cols = ["batch_id", "input_name", "output_name", "input_rows", "output_rows", "schema_version"]
        return read_output(spark, self.lineage, LINEAGE_SCHEMA, cols, self.fmt)

    def read_catalog(self, spark: SparkSession) -> DataFrame:
        return read_output(spark, self.column_catalog, CATALOG_SCHEMA, None, self.fmt)

    def read_state(self, spark: SparkSession) -> DataFrame:
        return read_output(spark, self.run_state, RUN_STATE_SCHEMA, None, self.fmt)


@dataclass
class RunResult:
    """What a run did, returned instead of an exit code."""

    batch_id: str
    total_rows: int
    status: str
    quality_passed: bool
    failed_checks: list[str] = field(default_factory=list)
    service_rows_written: int = 0
    plan_rows_written: int = 0
    next_watermark: str = ""
    stopped_after: str | None = None

    def as_dataframe(self, spark: SparkSession) -> DataFrame:
        row = (
            self.batch_id,
            self.total_rows,
            self.status,
            self.quality_passed,
            list(self.failed_checks),
            self.service_rows_written,
            self.plan_rows_written,
            self.next_watermark,
        )
        return spark.createDataFrame([row], STATUS_SCHEMA)


def typed_fields(implied: dict[str, T.StructField]) -> list[Column]:
    """The gate's fields and those that lines have, read from staged text with the types that the lines imply."""
    fields = [implied.get(f.name, f) for f in STANDARD_LOG_SCHEMA.fields if f.name in GATE_FIELDS or f.name in implied]
    return [F.col(f.name) if f.name == "timestamp" else F.col(f.name).try_cast(f.dataType).alias(f.name) for f in fields]


class IncrementalLogJob:
    """A gated incremental job over a table of landed log lines.

    ``lines`` has ``file_name``, ``line_no``, ``arrived_at`` and ``line``.  ``users`` is the
    user dimension (any frame with ``user_id`` and ``plan``, e.g. from
    :func:`logtally.sources.jdbc.load_users_jdbc`).  ``seed_state`` is run state kept
    elsewhere before this job's own state table existed (same columns as
    :data:`logtally.schemas.RUN_STATE_SCHEMA`).
    """

    def __init__(
        self,
        spark: SparkSession,
        outputs: JobOutputs,
        contracts: DataFrame,
        users: DataFrame,
        job_name: str = "log_metrics_daily",
        contract_id: int = 1,
        seed_state: DataFrame | None = None,
        null_rate_limit: float = NULL_RATE_LIMIT,
        accuracy: int = P95_ACCURACY,
        input_path: str = "raw_log_lines",
    ):
        self.spark = spark
        self.outputs = outputs
        self.contracts = contracts
        self.users = users.select("user_id", "plan")
        self.job_name = job_name
        self.contract_id = contract_id
        self.seed_state = seed_state
        self.limit = null_rate_limit
        self.accuracy = accuracy
        self.input_path = input_path

    # -- state -------------------------------------------------------------------------
    def state(self) -> DataFrame:
        own = read_output(self.spark, self.outputs.run_state, RUN_STATE_SCHEMA, fmt=self.outputs.fmt)
        if self.seed_state is None:
            return own
        seed = self.seed_state.select(*[F.col(f.name).cast(f.dataType) for f in RUN_STATE_SCHEMA.fields])
        return seed.unionByName(own)

    def start_watermark(self) -> str:
        return job_watermark(self.state(), self.job_name)

    def _read_state(self) -> tuple[str, int]:
        """The job's start watermark (validated) and the highest run id so far, from one
        aggregate over the run state."""
        saved = (
            (F.col("job_name") == F.lit(self.job_name))
            & (F.col("status") == F.lit("succeeded"))
            & F.col("last_processed_timestamp").isNotNull()
        )
        row = (
            self.state()
            .agg(
                F.max("run_id").alias("last_id"),
                F.max(F.when(saved, F.struct(F.col("run_id"), F.col("last_processed_timestamp")))).alias("best"),
            )
            .first()
        )
        best = row["best"]
        watermark = best["last_processed_timestamp"] if best is not None else EPOCH_WATERMARK
        return validate_watermark(watermark), int(row["last_id"] or 0)

    def _commit(self, started: dt.datetime, watermark: str, last_run_id: int) -> None:
        row = (
            last_run_id + 1,
            self.job_name,
            started,
            dt.datetime.now(dt.timezone.utc),
            "succeeded",
            watermark,
        )
        state_row = self.spark.createDataFrame([row], RUN_STATE_SCHEMA).coalesce(1)
        append_rows(state_row, self.outputs.run_state, fmt=self.outputs.fmt)

    # -- steps -------------------------------------------------------------------------
    def unread_lines(self, lines: DataFrame, landed: DataFrame, watermark: str) -> DataFrame:
        """Lines of the files that may hold rows after ``watermark``.

        These are all but the files that an earlier batch has summarized and whose latest
        time is not after it.  Landed files are immutable (a resend lands under a new name).
        ``landed`` has each file's name and arrival; the earliest arrival of an unread file
        bounds the scan, so Parquet skips the text of older files.
        """
        latest = F.col("latest_time")
        done = (
            self._summaries()
            .where((F.col("batch_id") != F.lit(watermark)) & F.col("key").isNull())
            .where(latest.isNull() | (latest <= F.lit(watermark)))
            .select("file_name")
            .distinct()
        )
        since = landed.join(done, "file_name", "left_anti").agg(F.min(F.unix_micros("arrived_at"))).first()[0]
        arrived = F.col("arrived_at")
        recent = arrived.isNull() if since is None else arrived.isNull() | (arrived >= F.timestamp_micros(F.lit(since)))
        return lines.where(recent).join(done, "file_name", "left_anti")

    def _summaries(self) -> DataFrame:
        return read_output(self.spark, self.outputs.file_summaries, SUMMARY_SCHEMA, fmt=self.outputs.fmt)

    def stage(self, lines: DataFrame, watermark: str) -> tuple[DataFrame, DataFrame]:
        """Write the lines that may belong to the batch to the staging table, parsed; return
        the batch's rows and the schema that all ``lines`` imply, one row per key."""
        landed = lines.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            staged = self._stage_lines(lines, landed, watermark)
            schema = schema_table_of_summaries(self._summaries().join(landed, "file_name", "left_semi"))
            # Other keys only matter to the schema check; as columns they could clash with these.
            implied = {f.name: f for f in schema_of_table(schema.where(F.col("field").isin(LOG_FIELD_ORDER))).fields}
        finally:
            landed.unpersist()
        rows = logs_since(staged, watermark).select("file_name", "line_no", "arrived_at", *typed_fields(implied), "batch_id")
        return rows, schema

    def _stage_lines(self, lines: DataFrame, landed: DataFrame, watermark: str) -> DataFrame:
        fmt = self.outputs.fmt
        write_batch(snapshot_of_lines(self.unread_lines(lines, landed, watermark)), self.outputs.staging, fmt=fmt, batch_id=watermark)
        staged = read_output(self.spark, self.outputs.staging, STAGED_SCHEMA, fmt=fmt).where(F.col("batch_id") == F.lit(watermark))
        write_batch(summarize_files(staged), self.outputs.file_summaries, fmt=fmt, batch_id=watermark)
        return staged

    def _clear_outputs(self, batch_id: str) -> None:
        """Empty what a crashed or failed run wrote for a batch that has turned out to have no rows."""
        out = self.outputs
        written = {
            out.quality_report: REPORT_SCHEMA,
            out.service_metrics: with_batch_id(SERVICE_METRICS_SCHEMA),
            out.plan_metrics: with_batch_id(PLAN_METRICS_SCHEMA),
            out.column_catalog: CATALOG_SCHEMA,
            out.lineage: LINEAGE_SCHEMA,
        }
        for path, schema in written.items():
            rows = read_output(self.spark, path, schema, fmt=out.fmt).where(F.col("batch_id") == F.lit(batch_id))
            if not rows.isEmpty():
                write_batch(self.spark.createDataFrame([], schema), path, fmt=out.fmt, batch_id=batch_id)

    def run(self, lines: DataFrame, stop_after: str | None = None) -> RunResult:
        """Run the job once.  ``stop_after`` names a step after which to stop, for
        running part of the job (e.g. only staging and the report)."""
        if stop_after is not None and stop_after not in STEPS:
            raise ValueError(f"unknown step {stop_after!r}; steps are {STEPS}")
        started = dt.datetime.now(dt.timezone.utc)
        w, last_run_id = self._read_state()
        staged, schema = self.stage(lines, w)
        profile_row = quality_profile(staged, time_col="timestamp").first().asDict()
        total = int(profile_row["total_rows"])
        if total == 0:
            self._clear_outputs(w)
            return RunResult(w, 0, "no_data", True, [], 0, 0, w)
        if stop_after == "stage":
            return RunResult(w, total, "stopped", False, [], 0, 0, w, "stage")

        contract = select_contract(self.contracts, self.contract_id)
        summary = schema_summary(contract, schema_fields_from_table(schema))
        counts = ["total_rows", *PROFILE_COUNTS]
        profile = self.spark.createDataFrame(
            [tuple(profile_row[c] for c in counts)], T.StructType([T.StructField(c, T.LongType(), True) for c in counts])
        )
        report = quality_report(profile, summary, self.limit).withColumn("batch_id", F.lit(w))
        write_batch(report.coalesce(1), self.outputs.quality_report, fmt=self.outputs.fmt, batch_id=w)
        verdict = (
            read_output(self.spark, self.outputs.quality_report, REPORT_SCHEMA, fmt=self.outputs.fmt)
            .where(F.col("batch_id") == F.lit(w))
            .select("quality_passed", "failed_checks", "schema_version")
            .first()
        )
        if verdict is None:
            raise ValueError(f"contract {self.contract_id} not found")
        passed, failed, version = bool(verdict[0]), list(verdict[1]), verdict[2]
        if not passed:
            return RunResult(w, total, "failed_gate", False, failed, 0, 0, w)
        if stop_after == "report":
            return RunResult(w, total, "stopped", True, [], 0, 0, w, "report")

        sm = service_metrics(staged, accuracy=self.accuracy).withColumn("batch_id", F.lit(w))
        write_batch(sm, self.outputs.service_metrics, fmt=self.outputs.fmt, batch_id=w)
        sm_written = self.read_service_metrics().where(F.col("batch_id") == F.lit(w))
        n_service = sm_written.count()
        if stop_after == "service_metrics":
            return RunResult(w, total, "stopped", True, [], n_service, 0, w, "service_metrics")

        pm = plan_metrics(staged, self.users).withColumn("batch_id", F.lit(w))
        write_batch(pm, self.outputs.plan_metrics, fmt=self.outputs.fmt, batch_id=w)
        pm_written = self.read_plan_metrics().where(F.col("batch_id") == F.lit(w))
        n_plan = pm_written.count()
        if stop_after == "plan_metrics":
            return RunResult(w, total, "stopped", True, [], n_service, n_plan, w, "plan_metrics")

        raw = staged.drop("batch_id", "file_name", "line_no", "arrived_at")
        catalog = column_catalog(
            {
                "raw_logs": raw,
                "service_metrics": sm_written.drop("batch_id"),
                "plan_metrics": pm_written.drop("batch_id"),
            },
            METRIC_DESCRIPTIONS,
        ).withColumn("batch_id", F.lit(w))
        write_batch(catalog.coalesce(1), self.outputs.column_catalog, fmt=self.outputs.fmt, batch_id=w)
        n_users = self.users.count()
        now = dt.datetime.now(dt.timezone.utc)
        fmt = self.outputs.fmt
        edges = [
            ("raw_logs", "service_metrics", total, n_service, version, self.input_path, self.outputs.service_metrics, fmt, now, w),
            ("raw_logs", "plan_metrics", total, n_plan, version, self.input_path, self.outputs.plan_metrics, fmt, now, w),
            ("users", "plan_metrics", n_users, n_plan, version, "users", self.outputs.plan_metrics, fmt, now, w),
        ]
        write_batch(self.spark.createDataFrame(edges, LINEAGE_SCHEMA).coalesce(1), self.outputs.lineage, fmt=fmt, batch_id=w)
        if stop_after == "catalog":
            return RunResult(w, total, "stopped", True, [], n_service, n_plan, w, "catalog")

        new_w = profile_row["max_timestamp"] or w
        self._commit(started, new_w, last_run_id)
        return RunResult(w, total, "succeeded", True, [], n_service, n_plan, new_w)

    # -- outputs -------------------------------------------------------------------------
    def read_service_metrics(self) -> DataFrame:
        return self.outputs.read_service_metrics(self.spark)

    def read_plan_metrics(self) -> DataFrame:
        return self.outputs.read_plan_metrics(self.spark)

    def read_quality_report(self) -> DataFrame:
        return self.outputs.read_quality_report(self.spark)

    def read_lineage(self) -> DataFrame:
        return self.outputs.read_lineage(self.spark)

    def read_catalog(self) -> DataFrame:
        return self.outputs.read_catalog(self.spark)

    def read_state(self) -> DataFrame:
        return self.outputs.read_state(self.spark)
