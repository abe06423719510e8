"""Ready-made jobs over a folder of tables, one function per report.

Each function takes a SparkSession and the folder holding the tables (``app_logs``,
``user_accounts``, ``raw_log_lines``, ``schema_contracts``, ``run_history``,
``metric_history`` as Parquet) and returns a DataFrame.  Jobs that write outputs write
them under a fresh folder inside the cluster's shared checkpoint folder and return what
they wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.functions.logtime import parse_log_time
from logtally.operators import filters, history, metrics, quality, users, watermark
from logtally.operators import latency_summaries, plan_history, restatement, service_levels
from logtally.operators import value_drift as drift
from logtally.operators.catalog import column_catalog as build_column_catalog
from logtally.operators.schema_check import (
    schema_contract_diff as contract_diff,
    schema_fields_from_table,
    schema_fields_literal,
    schema_summary,
)
from logtally.plans.clean_logs import CleanLogs
from logtally.plans.full_refresh import full_refresh as run_full_refresh
from logtally.plans.full_refresh import read_refreshed_metrics
from logtally.plans.incremental import IncrementalLogJob, JobOutputs
from logtally.plans.replay import replay_arrivals
from logtally.plans.workspace import fresh_output_dir
from logtally.schemas import (
    EPOCH_WATERMARK,
    LOG_COLUMNS,
    LOG_FIELD_ORDER,
    METRIC_DESCRIPTIONS,
    SERVICE_METRICS_SCHEMA,
    STANDARD_LOG_SCHEMA,
    with_batch_id,
)
from logtally.sources import jsonl
from logtally.sources.contracts import contract_schema, select_contract
from logtally.sources.sinks import overwrite_table, read_output, write_batch
from logtally.sources.tables import read_table

# Parameters of the standard reports.
SPLIT_WATERMARK = "2026-03-04T23:59:59"
LAST_WATERMARK = "2026-03-08T23:59:59"
EXTRACT_SERVICE = "checkout"
GATE_CONTRACT_ID = 1
DAILY_JOB = "log_metrics_daily"
FRESH_JOB = "log_metrics_fresh"
BASE_CONTRACT_VERSION = "v1"
# Every standard field as text: whether a value is NULL does not depend on its type.
RAW_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in LOG_FIELD_ORDER])


def _logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "app_logs")


def _users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_accounts").select("user_id", "plan")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_log_lines")


def _contracts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "schema_contracts")


# -- clean logs and what is made from them ---------------------------------------------
def _clean_logs(spark: SparkSession, root: str) -> CleanLogs:
    clean = CleanLogs(spark, fresh_output_dir(spark, "clean_log_table"))
    clean.add(_lines(spark, root))
    return clean


def clean_log_table(spark: SparkSession, root: str) -> DataFrame:
    """All landed lines as clean log rows: redeliveries once, faulty lines left to the quarantine."""
    return _clean_logs(spark, root).read().drop("arrived_at")


def late_data_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Days and services whose published metrics late files have made wrong.

    The published metrics are stored first, and then only the restated rows of them are replaced.
    """
    clean = _clean_logs(spark, root)
    published = f"{clean.root}/daily_metrics"
    figures = restatement.daily_metrics(clean.read(), published_only=True)
    write_batch(figures.repartition("day"), published, partition_col="day")
    at = f"{clean.root}/restated_days"
    overwrite_table(restatement.restated_days(clean.read()), at)
    restated = spark.read.parquet(at)
    restatement.restate(spark, published, restated)
    return restated


def latency_summary_history(spark: SparkSession, root: str) -> DataFrame:
    """p95 latency per service over all days so far, from one stored summary per day."""
    summaries = fresh_output_dir(spark, "latency_summaries")
    latency_summaries.store_latency_summaries(_logs(spark, root), summaries)
    return latency_summaries.running_latency_p95(spark, summaries)


def column_value_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each day's values of a column are from those of all earlier days, from stored profiles."""
    profiles = fresh_output_dir(spark, "value_profiles")
    drift.store_value_profiles(_logs(spark, root), profiles)
    return drift.value_drift(spark, profiles)


# -- metrics over the log table -------------------------------------------------------
def service_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-service volume, mean and p95 latency, error count and rate, in report order."""
    return metrics.service_metrics(_logs(spark, root))


def plan_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-plan volume, mean latency and error figures of logs left-joined to the users."""
    return metrics.plan_metrics(_logs(spark, root), _users(spark, root))


def latency_slo_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Service hours against their objectives; the breached ones are also written as an alert list."""
    hours = fresh_output_dir(spark, "latency_slo") + "/hours"
    overwrite_table(service_levels.latency_slo_breaches(_logs(spark, root)), hours)
    found = spark.read.parquet(hours)
    overwrite_table(found.where("latency_breach OR error_rate_breach"), hours.replace("/hours", "/alerts"))
    return found


def error_signature_report(spark: SparkSession, root: str) -> DataFrame:
    """Error logs grouped by what went wrong, with users hit and first and last time seen."""
    return service_levels.error_signature_report(_logs(spark, root))


def plan_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Each plan change with the interval in which the plan was in force."""
    return plan_history.plan_change_history(read_table(spark, root, "account_changes"))


def plan_metrics_at_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Plan metrics that count each log row once, under its user's plan at that time."""
    return plan_history.plan_metrics_at_event_time(_logs(spark, root), read_table(spark, root, "account_changes"))


def latency_p95(spark: SparkSession, root: str) -> DataFrame:
    """p95 latency and latency count per service; a NULL service is its own group."""
    return metrics.latency_p95(_logs(spark, root))


def endpoint_stats(spark: SparkSession, root: str) -> DataFrame:
    """Service metrics keyed by endpoint."""
    return metrics.endpoint_stats(_logs(spark, root))


def daily_service_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Service metrics per UTC day of the valid log time."""
    return metrics.daily_service_metrics(_logs(spark, root))


def hourly_service_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Service metrics per UTC hour of the valid log time."""
    return metrics.hourly_service_metrics(_logs(spark, root))


def level_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share of all rows per level value."""
    return metrics.level_stats(_logs(spark, root))


def status_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share of all rows per HTTP status code."""
    return metrics.status_stats(_logs(spark, root))


def service_volume(spark: SparkSession, root: str) -> DataFrame:
    """Uncleaned row count and mean latency per service."""
    return metrics.service_volume(_logs(spark, root))


# -- row filters and extracts ----------------------------------------------------------
def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Log rows that have both a service and a latency."""
    return filters.drop_incomplete(_logs(spark, root))


def logs_since(spark: SparkSession, root: str) -> DataFrame:
    """Log rows with a valid time after the split watermark."""
    return filters.logs_since(_logs(spark, root), SPLIT_WATERMARK)


def service_logs(spark: SparkSession, root: str) -> DataFrame:
    """Log rows of the extracted service, compared exactly."""
    return filters.service_logs(_logs(spark, root), EXTRACT_SERVICE)


def error_logs(spark: SparkSession, root: str) -> DataFrame:
    """Error rows written as their own table, returned from that table."""
    out = fresh_output_dir(spark, "error_logs")
    overwrite_table(filters.error_logs(_logs(spark, root)), out)
    return spark.read.parquet(out).select(*LOG_COLUMNS)


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Each row's time text and its UTC instant, NULL when unparseable."""
    return _logs(spark, root).select("request_id", "timestamp", parse_log_time("timestamp").alias("event_time"))


def unparseable_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Counts of rows whose time is NULL or unusable."""
    return quality.unparseable_timestamps(_logs(spark, root))


def inject_defects(spark: SparkSession, root: str) -> DataFrame:
    """The log table with NULL latencies, NULL services and 5000 ms outliers injected at
    the generator's rates, for rehearsing the quality gate on real rows."""
    from logtally.sources.synthetic import inject_defects as inject

    return inject(_logs(spark, root))


# -- users ---------------------------------------------------------------------------------
def enrich_with_users(spark: SparkSession, root: str) -> DataFrame:
    """Each log row with its user's plan (once per account row)."""
    return users.enrich_with_users(_logs(spark, root), _users(spark, root))


def orphan_user_logs(spark: SparkSession, root: str) -> DataFrame:
    """Log rows that get no plan: NULL user ids and users with no account."""
    return users.orphan_user_logs(_logs(spark, root), _users(spark, root))


def duplicate_user_accounts(spark: SparkSession, root: str) -> DataFrame:
    """User ids with several account rows and whether their plans conflict."""
    return users.duplicate_user_accounts(_users(spark, root))


# -- quality -------------------------------------------------------------------------------
def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count and NULL count per column of the log table."""
    return quality.null_counts(_logs(spark, root))


def _rule_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_profile(_logs(spark, root))


def dq_required_nulls(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of service and latency."""
    return _rule_counts(spark, root).select("service_nulls", "response_time_ms_nulls")


def dq_negative_latency(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a negative latency."""
    return _rule_counts(spark, root).select("negative_response_time_count")


def dq_excessive_latency(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a latency above ten seconds."""
    return _rule_counts(spark, root).select("response_time_over_10s_count")


def dq_invalid_level(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a level other than INFO, WARN or ERROR."""
    return _rule_counts(spark, root).select("invalid_level_count")


def dq_null_rates(spark: SparkSession, root: str) -> DataFrame:
    """NULL rates of service and latency over all rows."""
    rates = quality.with_null_rates(_rule_counts(spark, root))
    return rates.select("total_rows", "service_null_rate", "response_time_ms_null_rate")


def _logs_schema_summary(spark: SparkSession, root: str, logs: DataFrame) -> DataFrame:
    contract = select_contract(_contracts(spark, root), GATE_CONTRACT_ID)
    return schema_summary(contract, schema_fields_literal(logs.schema))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The one-row report, written as a table row (kept when the gate fails) and read back."""
    logs = _logs(spark, root)
    report = quality.quality_report(quality.quality_profile(logs), _logs_schema_summary(spark, root, logs))
    out = fresh_output_dir(spark, "quality_report")
    overwrite_table(report.coalesce(1), out)
    return spark.read.parquet(out).select(*report.columns)


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """The gate's verdict on the log table against contract 1."""
    logs = _logs(spark, root)
    report = quality.quality_report(quality.quality_profile(logs), _logs_schema_summary(spark, root, logs))
    return quality.gate_result(report)


def daily_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """The gate's verdict per UTC day."""
    logs = _logs(spark, root)
    return quality.daily_quality_gate(logs, _logs_schema_summary(spark, root, logs))


def invalid_row_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rule-breaking rows with their reasons, written as their own table and read back."""
    bad = quality.invalid_rows(_logs(spark, root))
    out = fresh_output_dir(spark, "invalid_rows")
    overwrite_table(bad, out)
    return spark.read.parquet(out).select(*bad.columns)


def schema_contract_diff(spark: SparkSession, root: str) -> DataFrame:
    """Findings of the log table's schema against every contract."""
    logs = _logs(spark, root)
    return contract_diff(_contracts(spark, root), schema_fields_literal(logs.schema))


# -- watermarks ----------------------------------------------------------------------------
def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """The latest valid log time."""
    return watermark.high_water_mark(_logs(spark, root))


def batch_is_empty(spark: SparkSession, root: str) -> DataFrame:
    """Whether any row is newer than the last watermark of the week."""
    return watermark.batch_is_empty(_logs(spark, root), LAST_WATERMARK)


def current_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Each job's saved watermark and whether it is valid."""
    return watermark.current_watermarks(read_table(spark, root, "run_history"))


def watermark_progress(spark: SparkSession, root: str) -> DataFrame:
    """The next watermark of the daily job; its state row is written after the progress
    row, and only when the batch has rows."""
    history_df = read_table(spark, root, "run_history")
    previous = watermark.job_watermark(history_df, DAILY_JOB)
    out = fresh_output_dir(spark, "watermark_progress")
    progress = watermark.watermark_progress(_logs(spark, root), DAILY_JOB, previous)
    overwrite_table(progress.coalesce(1), f"{out}/progress")
    written = spark.read.parquet(f"{out}/progress").select(*progress.columns)
    watermark.record_progress(history_df, written, f"{out}/run_state")
    return written


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file, the rows a watermark-based run never processes."""
    return watermark.late_rows_report(_lines(spark, root))


# -- metric history ------------------------------------------------------------------------
def metric_history_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The appended metric history with crashed-run duplicates removed."""
    return history.dedup_metric_history(read_table(spark, root, "metric_history"))


def metric_history_rollup(spark: SparkSession, root: str) -> DataFrame:
    """All-time per-service totals from the repaired history."""
    return history.rollup_metric_history(history.dedup_metric_history(read_table(spark, root, "metric_history")))


# -- sinks ---------------------------------------------------------------------------------
def metrics_sink_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Service metrics written twice to a table each run replaces; one copy remains."""
    out = fresh_output_dir(spark, "service_metrics_overwrite")
    for _ in range(2):
        overwrite_table(metrics.service_metrics(_logs(spark, root)), out)
    return metrics.in_metric_order(read_output(spark, out, SERVICE_METRICS_SCHEMA))


def metrics_append_batches(spark: SparkSession, root: str) -> DataFrame:
    """Two batches written by partition, the second twice; each batch appears once."""
    out = fresh_output_dir(spark, "service_metrics_batches")
    logs = _logs(spark, root)
    first = metrics.service_metrics(filters.logs_until(logs, SPLIT_WATERMARK)).withColumn("batch_id", F.lit(EPOCH_WATERMARK))
    second = metrics.service_metrics(filters.logs_since(logs, SPLIT_WATERMARK)).withColumn(
        "batch_id", F.lit(SPLIT_WATERMARK)
    )
    for batch in (first, second, second):
        write_batch(batch, out)
    columns = ["batch_id"] + SERVICE_METRICS_SCHEMA.fieldNames()
    return metrics.in_metric_order(read_output(spark, out, with_batch_id(SERVICE_METRICS_SCHEMA), columns))


# -- catalog -------------------------------------------------------------------------------
def column_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Type, nullability, row and NULL counts and meaning of each column."""
    logs = _logs(spark, root)
    datasets = {
        "raw_logs": logs,
        "service_metrics": metrics.service_metrics(logs),
        "plan_metrics": metrics.plan_metrics(logs, _users(spark, root)),
    }
    return build_column_catalog(datasets, METRIC_DESCRIPTIONS)


# -- landed JSON lines ---------------------------------------------------------------------
def _standard_schema(lines: DataFrame):
    return jsonl.with_standard_fields(jsonl.infer_log_schema(lines))


def jsonl_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines parsed with the schema all lines imply; corrupt lines kept visible."""
    lines = _lines(spark, root)
    return jsonl.parse_log_lines(lines, _standard_schema(lines))


def jsonl_ingest_declared(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines parsed with the v1 contract as the declared schema."""
    declared = contract_schema(_contracts(spark, root), version=BASE_CONTRACT_VERSION)
    return jsonl.parse_log_lines(_lines(spark, root), declared, strict=True, corrupt_col=None)


def corrupt_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Parsed rows and corrupt lines written side by side; the corrupt lines are returned."""
    lines = _lines(spark, root)
    out = fresh_output_dir(spark, "jsonl_ingest")
    parsed = jsonl.parse_log_lines(lines, STANDARD_LOG_SCHEMA, keep=("file_name", "line_no", "arrived_at"))
    rows = parsed.withColumn("corrupt", F.col("corrupt_line").isNotNull())
    rows.write.partitionBy("corrupt").parquet(out)
    corrupt = spark.read.schema(rows.schema).parquet(out).where("corrupt")
    return corrupt.select("file_name", "line_no", "arrived_at", F.col("corrupt_line").alias("line"))


def raw_schema_inference(spark: SparkSession, root: str) -> DataFrame:
    """The schema landed lines imply, with key presence and NULL counts."""
    return jsonl.infer_schema_table(_lines(spark, root))


def raw_schema_contract_diff(spark: SparkSession, root: str) -> DataFrame:
    """Findings of the inferred raw schema against every contract."""
    inferred = schema_fields_from_table(jsonl.infer_schema_table(_lines(spark, root)))
    return contract_diff(_contracts(spark, root), inferred)


def file_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file, contract fields it lacks and keys the contract lacks."""
    lines = _lines(spark, root)
    base = select_contract(_contracts(spark, root), version=BASE_CONTRACT_VERSION).select(
        F.transform("fields", lambda f: f["name"]).alias("contract_fields")
    )
    joined = jsonl.file_key_sets(lines).join(F.broadcast(base), how="inner")
    cf = F.col("contract_fields")
    k = F.col("keys")
    return joined.select(
        "file_name",
        "arrived_at",
        F.filter(cf, lambda f: ~F.array_contains(k, f)).alias("missing_fields"),
        F.array_sort(F.filter(k, lambda x: ~F.array_contains(cf, x))).alias("extra_fields"),
    )


def raw_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count and NULL counts of the raw log read."""
    lines = _lines(spark, root)
    return quality.null_counts(jsonl.parse_log_lines(lines, RAW_TEXT_SCHEMA, keep=(), corrupt_col=None))


# -- jobs ----------------------------------------------------------------------------------
def _daily_job(spark: SparkSession, root: str, purpose: str, job_name: str = DAILY_JOB) -> IncrementalLogJob:
    return IncrementalLogJob(
        spark,
        JobOutputs(fresh_output_dir(spark, purpose)),
        _contracts(spark, root),
        _users(spark, root),
        job_name=job_name,
        contract_id=GATE_CONTRACT_ID,
        seed_state=read_table(spark, root, "run_history"),
    )


def incremental_run(spark: SparkSession, root: str) -> DataFrame:
    """Service metrics written by one gated run of the daily job."""
    job = _daily_job(spark, root, "incremental_run")
    job.run(_lines(spark, root))
    return metrics.in_metric_order(job.read_service_metrics())


def incremental_run_status(spark: SparkSession, root: str) -> DataFrame:
    """What one gated run of the daily job did, as one row."""
    job = _daily_job(spark, root, "incremental_run")
    return job.run(_lines(spark, root)).as_dataframe(spark)


def incremental_first_run(spark: SparkSession, root: str) -> DataFrame:
    """What the first run of a job without saved state does, as one row."""
    job = _daily_job(spark, root, "incremental_first_run", job_name=FRESH_JOB)
    return job.run(_lines(spark, root)).as_dataframe(spark)


def incremental_run_retry(spark: SparkSession, root: str) -> DataFrame:
    """A run stopped right after its service metrics, then a complete retry."""
    job = _daily_job(spark, root, "incremental_run_retry")
    lines = _lines(spark, root)
    job.run(lines, stop_after="service_metrics")
    job.run(lines)
    return metrics.in_metric_order(job.read_service_metrics())


def incremental_run_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Service metrics appended by the daily job replayed once per arrival."""
    job = IncrementalLogJob(
        spark,
        JobOutputs(fresh_output_dir(spark, "incremental_run_sequence")),
        _contracts(spark, root),
        _users(spark, root),
        job_name=DAILY_JOB,
        contract_id=GATE_CONTRACT_ID,
    )
    replay_arrivals(job, _lines(spark, root))
    return metrics.in_metric_order(job.read_service_metrics())


def batch_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The quality report the daily run writes for its batch."""
    job = _daily_job(spark, root, "incremental_run")
    job.run(_lines(spark, root), stop_after="report")
    return job.read_quality_report().drop("batch_id")


def batch_plan_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Plan metrics the daily run writes for its batch."""
    job = _daily_job(spark, root, "incremental_run")
    job.run(_lines(spark, root))
    return metrics.in_metric_order(job.read_plan_metrics(), "plan")


def dataset_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Lineage edges the daily run records, with rows read and written."""
    job = _daily_job(spark, root, "incremental_run")
    job.run(_lines(spark, root))
    return job.read_lineage()


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Service metrics over every landed line, written with overwrite and read back."""
    out = fresh_output_dir(spark, "full_refresh")
    result = run_full_refresh(spark, _lines(spark, root), out)
    return metrics.in_metric_order(read_refreshed_metrics(spark, result))
