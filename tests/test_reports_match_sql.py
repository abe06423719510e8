"""Every report with a plain-SQL statement returns exactly what the statement returns,
on the regular tables and on the copy with NULLs, repeated rows and repeated keys."""

import pytest

from logtally import queries, sql_equivalents as sql
from tests.conftest import assert_same_rows, data_dir, duck_for

CASES = {
    "service_metrics": (queries.service_metrics, sql.SERVICE_METRICS_SQL, True),
    "plan_metrics": (queries.plan_metrics, sql.PLAN_METRICS_SQL, True),
    "latency_p95": (queries.latency_p95, sql.LATENCY_P95_SQL, False),
    "endpoint_stats": (queries.endpoint_stats, sql.ENDPOINT_STATS_SQL, False),
    "daily_service_metrics": (queries.daily_service_metrics, sql.DAILY_SERVICE_METRICS_SQL, False),
    "hourly_service_metrics": (queries.hourly_service_metrics, sql.HOURLY_SERVICE_METRICS_SQL, False),
    "service_volume": (queries.service_volume, sql.SERVICE_VOLUME_SQL, False),
    "level_stats": (queries.level_stats, sql.LEVEL_STATS_SQL, False),
    "status_stats": (queries.status_stats, sql.STATUS_STATS_SQL, False),
    "drop_incomplete": (queries.drop_incomplete, sql.DROP_INCOMPLETE_SQL, False),
    "logs_since": (queries.logs_since, sql.LOGS_SINCE_SQL, False),
    "service_logs": (queries.service_logs, sql.SERVICE_LOGS_SQL, False),
    "error_logs": (queries.error_logs, sql.ERROR_LOGS_SQL, False),
    "unparseable_timestamps": (queries.unparseable_timestamps, sql.UNPARSEABLE_TIMESTAMPS_SQL, False),
    "enrich_with_users": (queries.enrich_with_users, sql.ENRICH_WITH_USERS_SQL, False),
    "orphan_user_logs": (queries.orphan_user_logs, sql.ORPHAN_USER_LOGS_SQL, False),
    "duplicate_user_accounts": (queries.duplicate_user_accounts, sql.DUPLICATE_USER_ACCOUNTS_SQL, False),
    "null_profile": (queries.null_profile, sql.NULL_PROFILE_SQL, False),
    "dq_required_nulls": (queries.dq_required_nulls, sql.DQ_REQUIRED_NULLS_SQL, False),
    "dq_negative_latency": (queries.dq_negative_latency, sql.DQ_NEGATIVE_LATENCY_SQL, False),
    "dq_excessive_latency": (queries.dq_excessive_latency, sql.DQ_EXCESSIVE_LATENCY_SQL, False),
    "dq_invalid_level": (queries.dq_invalid_level, sql.DQ_INVALID_LEVEL_SQL, False),
    "dq_null_rates": (queries.dq_null_rates, sql.DQ_NULL_RATES_SQL, False),
    "high_water_mark": (queries.high_water_mark, sql.HIGH_WATER_MARK_SQL, False),
    "batch_is_empty": (queries.batch_is_empty, sql.BATCH_IS_EMPTY_SQL, False),
    "current_watermark": (queries.current_watermark, sql.CURRENT_WATERMARK_SQL, False),
    "watermark_progress": (queries.watermark_progress, sql.WATERMARK_PROGRESS_SQL, False),
    "metric_history_dedup": (queries.metric_history_dedup, sql.METRIC_HISTORY_DEDUP_SQL, False),
    "metric_history_rollup": (queries.metric_history_rollup, sql.METRIC_HISTORY_ROLLUP_SQL, False),
    "metrics_sink_overwrite": (queries.metrics_sink_overwrite, sql.METRICS_SINK_OVERWRITE_SQL, True),
    "metrics_append_batches": (queries.metrics_append_batches, sql.METRICS_APPEND_BATCHES_SQL, False),
    "quality_gate": (queries.quality_gate, sql.QUALITY_GATE_SQL, False),
    "daily_quality_gate": (queries.daily_quality_gate, sql.DAILY_QUALITY_GATE_SQL, False),
    "invalid_row_quarantine": (queries.invalid_row_quarantine, sql.INVALID_ROW_QUARANTINE_SQL, False),
    "schema_contract_diff": (queries.schema_contract_diff, sql.SCHEMA_CONTRACT_DIFF_SQL, False),
    "parse_timestamps": (queries.parse_timestamps, sql.PARSE_TIMESTAMPS_SQL, False),
    "quality_report": (queries.quality_report, sql.QUALITY_REPORT_SQL, False),
    "jsonl_ingest_declared": (queries.jsonl_ingest_declared, sql.JSONL_INGEST_DECLARED_SQL, False),
    "corrupt_line_quarantine": (queries.corrupt_line_quarantine, sql.CORRUPT_LINE_QUARANTINE_SQL, False),
    "raw_schema_inference": (queries.raw_schema_inference, sql.RAW_SCHEMA_INFERENCE_SQL, False),
    "file_schema_drift": (queries.file_schema_drift, sql.FILE_SCHEMA_DRIFT_SQL, False),
    "late_rows_report": (queries.late_rows_report, sql.LATE_ROWS_REPORT_SQL, False),
    "raw_null_profile": (queries.raw_null_profile, sql.RAW_NULL_PROFILE_SQL, False),
    "raw_schema_contract_diff": (queries.raw_schema_contract_diff, sql.RAW_SCHEMA_CONTRACT_DIFF_SQL, False),
    "full_refresh": (queries.full_refresh, sql.FULL_REFRESH_SQL, True),
    "incremental_run": (queries.incremental_run, sql.DAILY_RUN_SERVICE_METRICS_SQL, False),
    "batch_plan_metrics": (queries.batch_plan_metrics, sql.DAILY_RUN_PLAN_METRICS_SQL, False),
    "incremental_run_status": (queries.incremental_run_status, sql.DAILY_RUN_STATUS_SQL, False),
    "incremental_first_run": (queries.incremental_first_run, sql.FRESH_RUN_STATUS_SQL, False),
    "batch_quality_report": (queries.batch_quality_report, sql.DAILY_RUN_QUALITY_REPORT_SQL, False),
    "dataset_lineage": (queries.dataset_lineage, sql.DAILY_RUN_LINEAGE_SQL, False),
    "column_catalog": (queries.column_catalog, sql.COLUMN_CATALOG_SQL, False),
    "clean_log_table": (queries.clean_log_table, sql.CLEAN_LOG_TABLE_SQL, False),
    "late_data_restatement": (queries.late_data_restatement, sql.LATE_DATA_RESTATEMENT_SQL, False),
    "column_value_drift": (queries.column_value_drift, sql.COLUMN_VALUE_DRIFT_SQL, False),
    "incremental_run_sequence": (queries.incremental_run_sequence, sql.REPLAY_SERVICE_METRICS_SQL, False),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, folder):
    run, statement, ordered = CASES[name]
    root = data_dir(folder)
    df = run(spark, root)
    con = duck_for(root)
    cur = con.execute(statement)
    expected_cols = [d[0] for d in cur.description]
    expected = cur.fetchall()
    assert df.columns == expected_cols
    assert_same_rows(df.collect(), expected, df.columns, ordered=ordered)
