"""Plain-SQL statements of what several reports return.

Each constant is standard SQL over the tables as views under their own names
(``app_logs``, ``user_accounts``, ``run_history``, ...), written for DuckDB.  They state
the results exactly, without any of the distributed-execution choices of the Spark
code, and the test suite compares every report with its statement.  The 95th
percentile is the nearest-rank value (``quantile_disc``), which the Spark sketch
matches within its stated rank tolerance.
"""

# Text that is exactly yyyy-MM-dd'T'HH:mm:ss and names a real second.
_VALID = (
    "(regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "AND try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S') IS NOT NULL)"
)

_METRICS = """
  count(*) AS total_logs,
  avg(response_time_ms) AS avg_response_time_ms,
  quantile_disc(response_time_ms, 0.95) AS p95_response_time_ms,
  CAST(sum(CAST(level = 'ERROR' AS INTEGER)) AS BIGINT) AS error_count,
  CAST(sum(CAST(level = 'ERROR' AS INTEGER)) AS DOUBLE) / count(*) AS error_rate
"""

SERVICE_METRICS_SQL = f"""
SELECT service, {_METRICS}
FROM app_logs
WHERE service IS NOT NULL AND response_time_ms IS NOT NULL
GROUP BY service
ORDER BY total_logs DESC, service
"""

ENDPOINT_STATS_SQL = f"""
SELECT endpoint, {_METRICS}
FROM app_logs
WHERE endpoint IS NOT NULL AND response_time_ms IS NOT NULL
GROUP BY endpoint
"""

DAILY_SERVICE_METRICS_SQL = f"""
SELECT CAST(substr(timestamp, 1, 10) AS DATE) AS day, service, {_METRICS}
FROM app_logs
WHERE service IS NOT NULL AND response_time_ms IS NOT NULL AND {_VALID}
GROUP BY 1, 2
"""

HOURLY_SERVICE_METRICS_SQL = f"""
SELECT strptime(substr(timestamp, 1, 13), '%Y-%m-%dT%H') AS hour, service, {_METRICS}
FROM app_logs
WHERE service IS NOT NULL AND response_time_ms IS NOT NULL AND {_VALID}
GROUP BY 1, 2
"""

PLAN_METRICS_SQL = """
SELECT u.plan,
       count(*) AS total_logs,
       avg(l.response_time_ms) AS avg_response_time_ms,
       CAST(sum(CAST(l.level = 'ERROR' AS INTEGER)) AS BIGINT) AS error_count,
       CAST(sum(CAST(l.level = 'ERROR' AS INTEGER)) AS DOUBLE) / count(*) AS error_rate
FROM app_logs l LEFT JOIN user_accounts u ON l.user_id = u.user_id
GROUP BY u.plan
ORDER BY total_logs DESC, u.plan NULLS FIRST
"""

LATENCY_P95_SQL = """
SELECT service, count(response_time_ms) AS latency_count,
       quantile_disc(response_time_ms, 0.95) AS p95_response_time_ms
FROM app_logs GROUP BY service
"""

SERVICE_VOLUME_SQL = """
SELECT service, count(*) AS total_logs, avg(response_time_ms) AS avg_response_time_ms
FROM app_logs GROUP BY service
"""

LEVEL_STATS_SQL = """
SELECT level, count(*) AS log_count, count(*) / (SELECT count(*) FROM app_logs) AS share
FROM app_logs GROUP BY level
"""

STATUS_STATS_SQL = """
SELECT status_code, count(*) AS log_count, count(*) / (SELECT count(*) FROM app_logs) AS share
FROM app_logs GROUP BY status_code
"""

_LOG_COLUMNS = "request_id, timestamp, service, level, response_time_ms, user_id, endpoint, status_code, message"

DROP_INCOMPLETE_SQL = f"""
SELECT {_LOG_COLUMNS} FROM app_logs WHERE service IS NOT NULL AND response_time_ms IS NOT NULL
"""

LOGS_SINCE_SQL = f"""
SELECT {_LOG_COLUMNS} FROM app_logs
WHERE {_VALID} AND strptime(timestamp, '%Y-%m-%dT%H:%M:%S') > TIMESTAMP '2026-03-04 23:59:59'
"""

SERVICE_LOGS_SQL = f"SELECT {_LOG_COLUMNS} FROM app_logs WHERE service = 'checkout'"

ERROR_LOGS_SQL = f"SELECT {_LOG_COLUMNS} FROM app_logs WHERE level = 'ERROR'"

UNPARSEABLE_TIMESTAMPS_SQL = f"""
SELECT count(*) AS total_rows,
       count_if(timestamp IS NULL) AS null_timestamps,
       count_if(timestamp IS NOT NULL AND NOT {_VALID}) AS invalid_timestamps
FROM app_logs
"""

ENRICH_WITH_USERS_SQL = f"""
SELECT l.request_id, l.timestamp, l.service, l.level, l.response_time_ms, l.user_id,
       l.endpoint, l.status_code, l.message, u.plan
FROM app_logs l LEFT JOIN user_accounts u ON l.user_id = u.user_id
"""

ORPHAN_USER_LOGS_SQL = """
SELECT 'null_user_id' AS reason, count(*) AS log_rows, CAST(0 AS BIGINT) AS distinct_users
FROM app_logs WHERE user_id IS NULL
UNION ALL
SELECT 'unknown_user', count(*), count(DISTINCT user_id)
FROM app_logs l
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_accounts u WHERE u.user_id = l.user_id)
"""

DUPLICATE_USER_ACCOUNTS_SQL = """
SELECT user_id, count(*) AS row_count, count(DISTINCT plan) AS plan_count,
       count(DISTINCT plan) > 1 OR (count(plan) > 0 AND count(plan) < count(*)) AS conflicting
FROM user_accounts WHERE user_id IS NOT NULL
GROUP BY user_id HAVING count(*) >= 2
"""

NULL_PROFILE_SQL = """
SELECT count(*) AS total_rows,
       count_if(request_id IS NULL) AS request_id, count_if(timestamp IS NULL) AS timestamp,
       count_if(service IS NULL) AS service, count_if(level IS NULL) AS level,
       count_if(response_time_ms IS NULL) AS response_time_ms, count_if(user_id IS NULL) AS user_id,
       count_if(endpoint IS NULL) AS endpoint, count_if(status_code IS NULL) AS status_code,
       count_if(message IS NULL) AS message
FROM app_logs
"""

DQ_REQUIRED_NULLS_SQL = """
SELECT count_if(service IS NULL) AS service_nulls, count_if(response_time_ms IS NULL) AS response_time_ms_nulls
FROM app_logs
"""

DQ_NEGATIVE_LATENCY_SQL = "SELECT count_if(response_time_ms < 0) AS negative_response_time_count FROM app_logs"

DQ_EXCESSIVE_LATENCY_SQL = "SELECT count_if(response_time_ms > 10000) AS response_time_over_10s_count FROM app_logs"

DQ_INVALID_LEVEL_SQL = """
SELECT count_if(level IS NOT NULL AND level NOT IN ('INFO', 'WARN', 'ERROR')) AS invalid_level_count FROM app_logs
"""

DQ_NULL_RATES_SQL = """
SELECT count(*) AS total_rows,
       round(count_if(service IS NULL) / greatest(count(*), 1), 6) AS service_null_rate,
       round(count_if(response_time_ms IS NULL) / greatest(count(*), 1), 6) AS response_time_ms_null_rate
FROM app_logs
"""

HIGH_WATER_MARK_SQL = f"SELECT max(CASE WHEN {_VALID} THEN timestamp END) AS max_timestamp FROM app_logs"

BATCH_IS_EMPTY_SQL = f"""
SELECT count(*) AS new_rows, count(*) = 0 AS is_empty FROM app_logs
WHERE {_VALID} AND strptime(timestamp, '%Y-%m-%dT%H:%M:%S') > TIMESTAMP '2026-03-08 23:59:59'
"""

CURRENT_WATERMARK_SQL = """
WITH best AS (
  SELECT job_name, max(run_id) FILTER (WHERE status = 'succeeded' AND last_processed_timestamp IS NOT NULL) AS last_run_id
  FROM run_history GROUP BY job_name
)
SELECT b.job_name, b.last_run_id,
       coalesce(r.last_processed_timestamp, '1970-01-01T00:00:00') AS watermark,
       coalesce(regexp_full_match(coalesce(r.last_processed_timestamp, '1970-01-01T00:00:00'),
                '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                AND try_strptime(coalesce(r.last_processed_timestamp, '1970-01-01T00:00:00'), '%Y-%m-%dT%H:%M:%S') IS NOT NULL,
                false) AS watermark_valid
FROM best b LEFT JOIN run_history r ON r.run_id = b.last_run_id
"""

WATERMARK_PROGRESS_SQL = f"""
WITH prev AS (
  SELECT coalesce(max_by(last_processed_timestamp, run_id), '1970-01-01T00:00:00') AS w
  FROM run_history
  WHERE job_name = 'log_metrics_daily' AND status = 'succeeded' AND last_processed_timestamp IS NOT NULL
), batch AS (
  SELECT timestamp FROM app_logs, prev WHERE {_VALID} AND timestamp > prev.w
)
SELECT 'log_metrics_daily' AS job_name, prev.w AS previous_watermark,
       (SELECT count(*) FROM batch) AS batch_rows,
       coalesce((SELECT max(timestamp) FROM batch), prev.w) AS next_watermark
FROM prev
"""

METRIC_HISTORY_DEDUP_SQL = """
SELECT batch_id, service, total_logs, avg_response_time_ms, p95_response_time_ms, error_count, error_rate, written_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, service
                               ORDER BY written_at DESC, total_logs DESC, error_count DESC NULLS LAST) AS rn
  FROM metric_history
) WHERE rn = 1
"""

METRIC_HISTORY_ROLLUP_SQL = f"""
WITH d AS ({METRIC_HISTORY_DEDUP_SQL})
SELECT service, count(*) AS batches, sum(total_logs) AS total_logs,
       sum(avg_response_time_ms * total_logs) / sum(total_logs) FILTER (WHERE avg_response_time_ms IS NOT NULL)
         AS avg_response_time_ms,
       sum(error_count) AS error_count,
       sum(error_count) / sum(total_logs) FILTER (WHERE error_count IS NOT NULL) AS error_rate
FROM d GROUP BY service
"""

METRICS_APPEND_BATCHES_SQL = f"""
SELECT CASE WHEN timestamp <= '2026-03-04T23:59:59' THEN '1970-01-01T00:00:00'
            ELSE '2026-03-04T23:59:59' END AS batch_id,
       service, {_METRICS}
FROM app_logs
WHERE service IS NOT NULL AND response_time_ms IS NOT NULL AND {_VALID}
GROUP BY 1, 2
"""

_GATE_COUNTS = """
  count(*) AS total_rows,
  count_if(service IS NULL) AS service_nulls,
  count_if(response_time_ms IS NULL) AS response_time_ms_nulls,
  count_if(response_time_ms < 0) AS negative_response_time_count,
  count_if(response_time_ms > 10000) AS response_time_over_10s_count,
  count_if(level IS NOT NULL AND level NOT IN ('INFO', 'WARN', 'ERROR')) AS invalid_level_count
"""

# app_logs has every field of contract 1 with the same type and nullability, so its
# schema check passes; the gate then depends on the counts alone.
_FAILED_CHECKS = """
  list_filter([
    CASE WHEN service_nulls / greatest(total_rows, 1) > 0.005 THEN 'service_nulls_rate' END,
    CASE WHEN response_time_ms_nulls / greatest(total_rows, 1) > 0.005 THEN 'response_time_ms_nulls_rate' END,
    CASE WHEN negative_response_time_count > 0 THEN 'negative_response_time_count' END,
    CASE WHEN response_time_over_10s_count > 0 THEN 'response_time_over_10s_count' END,
    CASE WHEN invalid_level_count > 0 THEN 'invalid_level_count' END], lambda x: x IS NOT NULL)
"""

QUALITY_GATE_SQL = f"""
WITH c AS (SELECT {_GATE_COUNTS} FROM app_logs), g AS (SELECT *, {_FAILED_CHECKS} AS failed_checks FROM c)
SELECT len(failed_checks) = 0 AS quality_passed, failed_checks, 0.005 AS null_rate_threshold,
       round(service_nulls / greatest(total_rows, 1), 6) AS service_null_rate,
       round(response_time_ms_nulls / greatest(total_rows, 1), 6) AS response_time_ms_null_rate
FROM g
"""

DAILY_QUALITY_GATE_SQL = f"""
WITH c AS (
  SELECT CAST(substr(timestamp, 1, 10) AS DATE) AS day, {_GATE_COUNTS}
  FROM app_logs WHERE {_VALID} GROUP BY 1
), g AS (SELECT *, {_FAILED_CHECKS} AS failed_checks FROM c)
SELECT day, total_rows, len(failed_checks) = 0 AS quality_passed, failed_checks FROM g
"""

INVALID_ROW_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT {_LOG_COLUMNS},
         list_filter([
           CASE WHEN service IS NULL THEN 'null_service' END,
           CASE WHEN response_time_ms IS NULL THEN 'null_response_time_ms' END,
           CASE WHEN response_time_ms < 0 THEN 'negative_response_time' END,
           CASE WHEN response_time_ms > 10000 THEN 'response_time_over_10s' END,
           CASE WHEN level IS NOT NULL AND level NOT IN ('INFO', 'WARN', 'ERROR') THEN 'invalid_level' END,
           CASE WHEN NOT coalesce({_VALID}, false) THEN 'unparseable_timestamp' END], lambda x: x IS NOT NULL) AS reasons
  FROM app_logs
) WHERE len(reasons) > 0
"""

# The schema of app_logs as Spark reports it: name, simple type name, nullable.
_APP_LOGS_SCHEMA = """
  SELECT * FROM (VALUES (1, 'request_id', 'string', true), (2, 'timestamp', 'string', true),
    (3, 'service', 'string', true), (4, 'level', 'string', true), (5, 'response_time_ms', 'bigint', true),
    (6, 'user_id', 'bigint', true), (7, 'endpoint', 'string', true), (8, 'status_code', 'int', true),
    (9, 'message', 'string', true)) AS t(pos, name, type, nullable)
"""

SCHEMA_CONTRACT_DIFF_SQL = f"""
WITH s AS ({_APP_LOGS_SCHEMA}),
cf AS (SELECT contract_id, coalesce(version, 'unknown') AS version, unnest(fields) AS f FROM schema_contracts),
c AS (SELECT contract_id, version, f.name AS name, f.type AS type, f.nullable AS nullable FROM cf),
k AS (SELECT contract_id, coalesce(version, 'unknown') AS version FROM schema_contracts)
SELECT c.contract_id, c.version, c.name AS field, 'missing' AS issue, c.type AS expected, NULL AS actual
FROM c WHERE c.name NOT IN (SELECT name FROM s)
UNION ALL
SELECT k.contract_id, k.version, s.name, 'extra', NULL, s.type
FROM k, s WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.contract_id = k.contract_id AND c.name = s.name)
UNION ALL
SELECT c.contract_id, c.version, c.name, 'type_mismatch', c.type, s.type
FROM c JOIN s ON c.name = s.name WHERE c.type IS DISTINCT FROM s.type
UNION ALL
SELECT c.contract_id, c.version, c.name, 'nullable_mismatch', CAST(c.nullable AS VARCHAR), CAST(s.nullable AS VARCHAR)
FROM c JOIN s ON c.name = s.name WHERE c.nullable IS DISTINCT FROM s.nullable
"""

METRICS_SINK_OVERWRITE_SQL = SERVICE_METRICS_SQL



def _run_ctes(job_name: str) -> str:
    """CTEs of one gated run over the landed lines: objects, the schema inferred from all
    lines checked against contract 1, the start watermark of ``job_name``, the batch and
    the gate's verdict on it."""
    return f"""
WITH objects AS (
  SELECT line FROM raw_log_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), keyed AS (
  SELECT unnest(json_keys(line)) AS k, line FROM objects
), inferred AS (
  SELECT k,
         CASE WHEN count_if(json_type(line, '$."' || k || '"') <> 'NULL') > 0
               AND count_if(json_type(line, '$."' || k || '"') NOT IN ('NULL', 'BIGINT', 'UBIGINT')) = 0
              THEN 'bigint' ELSE 'string' END AS t
  FROM keyed GROUP BY k
), contract AS (
  SELECT unnest(fields) AS f, generate_subscripts(fields, 1) AS pos FROM schema_contracts WHERE contract_id = 1
), schema_check AS (
  SELECT coalesce(bool_and(coalesce(i.t = c.f.type AND c.f.nullable, false)), true) AS ok
  FROM contract c LEFT JOIN inferred i ON i.k = c.f.name
), w AS (
  SELECT coalesce(max_by(last_processed_timestamp, run_id), '1970-01-01T00:00:00') AS w FROM run_history
  WHERE job_name = '{job_name}' AND status = 'succeeded' AND last_processed_timestamp IS NOT NULL
), parsed AS (
  SELECT json_extract_string(line, '$.timestamp') AS timestamp, json_extract_string(line, '$.service') AS service,
         json_extract_string(line, '$.level') AS level,
         TRY_CAST(json_extract(line, '$.response_time_ms') AS BIGINT) AS response_time_ms,
         TRY_CAST(json_extract(line, '$.user_id') AS BIGINT) AS user_id
  FROM objects
), batch AS (
  SELECT parsed.* FROM parsed, w WHERE {_VALID} AND timestamp > w.w
), profile AS (
  SELECT count(*) AS total_rows,
         count_if(service IS NULL) AS service_nulls,
         count_if(response_time_ms IS NULL) AS response_time_ms_nulls,
         count_if(response_time_ms < 0) AS negative_response_time_count,
         count_if(response_time_ms > 10000) AS response_time_over_10s_count,
         count_if(level IS NOT NULL AND level NOT IN ('INFO', 'WARN', 'ERROR')) AS invalid_level_count,
         max(timestamp) AS latest
  FROM batch
), verdict AS (
  SELECT *, list_filter([
    CASE WHEN NOT (SELECT ok FROM schema_check) THEN 'schema_ok' END,
    CASE WHEN service_nulls / greatest(total_rows, 1) > 0.005 THEN 'service_nulls_rate' END,
    CASE WHEN response_time_ms_nulls / greatest(total_rows, 1) > 0.005 THEN 'response_time_ms_nulls_rate' END,
    CASE WHEN negative_response_time_count > 0 THEN 'negative_response_time_count' END,
    CASE WHEN response_time_over_10s_count > 0 THEN 'response_time_over_10s_count' END,
    CASE WHEN invalid_level_count > 0 THEN 'invalid_level_count' END], lambda x: x IS NOT NULL) AS failed_checks
  FROM profile
), outcome AS (
  SELECT *, total_rows > 0 AND len(failed_checks) = 0 AS passed FROM verdict
), service_out AS (
  SELECT (SELECT w FROM w) AS batch_id, service, {_METRICS}
  FROM batch, outcome
  WHERE outcome.passed AND service IS NOT NULL AND response_time_ms IS NOT NULL
  GROUP BY service
), plan_out AS (
  SELECT (SELECT w FROM w) AS batch_id, u.plan,
         count(*) AS total_logs,
         avg(b.response_time_ms) AS avg_response_time_ms,
         CAST(sum(CAST(b.level = 'ERROR' AS INTEGER)) AS BIGINT) AS error_count,
         CAST(sum(CAST(b.level = 'ERROR' AS INTEGER)) AS DOUBLE) / count(*) AS error_rate
  FROM batch b LEFT JOIN user_accounts u ON b.user_id = u.user_id, outcome
  WHERE outcome.passed
  GROUP BY u.plan
)"""


def _run_status(job_name: str) -> str:
    return _run_ctes(job_name) + """
SELECT (SELECT w FROM w) AS batch_id, total_rows,
       CASE WHEN total_rows = 0 THEN 'no_data' WHEN passed THEN 'succeeded' ELSE 'failed_gate' END AS status,
       total_rows = 0 OR passed AS quality_passed,
       CASE WHEN total_rows = 0 THEN [] ELSE failed_checks END AS failed_checks,
       (SELECT count(*) FROM service_out) AS service_rows_written,
       (SELECT count(*) FROM plan_out) AS plan_rows_written,
       CASE WHEN passed THEN latest ELSE (SELECT w FROM w) END AS next_watermark
FROM outcome
"""


# Known log fields in their usual order; other keys follow by name (the column order of
# the schema inferred from landed lines).
_FIELD_ORDER = "['timestamp', 'service', 'level', 'response_time_ms', 'user_id', 'request_id', 'endpoint', 'status_code', 'trace_id', 'message']"

_VERSION = "(SELECT coalesce(any_value(version), 'unknown') FROM schema_contracts WHERE contract_id = 1)"


def _run_report(job_name: str) -> str:
    return _run_ctes(job_name) + f"""
, lists AS (
  SELECT
    coalesce((SELECT list(c.f.name ORDER BY c.pos) FROM contract c LEFT JOIN inferred i ON i.k = c.f.name
              WHERE i.k IS NULL), []) AS missing_fields,
    coalesce((SELECT list(i.k ORDER BY coalesce(nullif(list_position({_FIELD_ORDER}, i.k), 0), 100), i.k)
              FROM inferred i WHERE i.k NOT IN (SELECT c.f.name FROM contract c)), []) AS extra_fields,
    coalesce((SELECT list(c.f.name ORDER BY c.pos) FROM contract c JOIN inferred i ON i.k = c.f.name
              WHERE c.f.type IS DISTINCT FROM i.t), []) AS type_mismatch_fields,
    coalesce((SELECT list(c.f.name ORDER BY c.pos) FROM contract c JOIN inferred i ON i.k = c.f.name
              WHERE c.f.nullable IS DISTINCT FROM true), []) AS nullable_mismatch_fields
)
SELECT {_VERSION} AS schema_version, (SELECT ok FROM schema_check) AS schema_ok,
       missing_fields, extra_fields, type_mismatch_fields, nullable_mismatch_fields,
       total_rows, service_nulls, response_time_ms_nulls, negative_response_time_count,
       response_time_over_10s_count, invalid_level_count,
       round(service_nulls / greatest(total_rows, 1), 6) AS service_null_rate,
       round(response_time_ms_nulls / greatest(total_rows, 1), 6) AS response_time_ms_null_rate,
       passed AS quality_passed, failed_checks
FROM outcome, lists WHERE total_rows > 0
"""


def _run_lineage(job_name: str) -> str:
    return _run_ctes(job_name) + f"""
SELECT (SELECT w FROM w) AS batch_id, e.input_name, e.output_name, e.input_rows, e.output_rows, {_VERSION} AS schema_version
FROM outcome, (
  SELECT 'raw_logs' AS input_name, 'service_metrics' AS output_name, (SELECT total_rows FROM profile) AS input_rows,
         (SELECT count(*) FROM service_out) AS output_rows
  UNION ALL SELECT 'raw_logs', 'plan_metrics', (SELECT total_rows FROM profile), (SELECT count(*) FROM plan_out)
  UNION ALL SELECT 'users', 'plan_metrics', (SELECT count(*) FROM user_accounts), (SELECT count(*) FROM plan_out)
) AS e
WHERE outcome.passed
"""


# The gated daily run: its service metrics, plan metrics, quality report, lineage and
# status, and the status of a first run of a job with no saved state.
DAILY_RUN_SERVICE_METRICS_SQL = _run_ctes("log_metrics_daily") + "\nSELECT * FROM service_out\n"
DAILY_RUN_PLAN_METRICS_SQL = _run_ctes("log_metrics_daily") + "\nSELECT * FROM plan_out\n"
DAILY_RUN_STATUS_SQL = _run_status("log_metrics_daily")
DAILY_RUN_QUALITY_REPORT_SQL = _run_report("log_metrics_daily")
DAILY_RUN_LINEAGE_SQL = _run_lineage("log_metrics_daily")
FRESH_RUN_STATUS_SQL = _run_status("log_metrics_fresh")

FULL_REFRESH_SQL = f"""
WITH parsed AS (
  SELECT json_extract_string(line, '$.service') AS service, json_extract_string(line, '$.level') AS level,
         TRY_CAST(json_extract(line, '$.response_time_ms') AS BIGINT) AS response_time_ms
  FROM raw_log_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'
)
SELECT service, {_METRICS}
FROM parsed WHERE service IS NOT NULL AND response_time_ms IS NOT NULL
GROUP BY service ORDER BY total_logs DESC, service
"""

USERS_JDBC_LOAD_SQL = "SELECT user_id, plan FROM user_accounts"

PARSE_TIMESTAMPS_SQL = f"""
SELECT request_id, timestamp, CASE WHEN {_VALID} THEN strptime(timestamp, '%Y-%m-%dT%H:%M:%S') END AS event_time
FROM app_logs
"""

QUALITY_REPORT_SQL = f"""
WITH s AS ({_APP_LOGS_SCHEMA}),
cf AS (SELECT unnest(fields, recursive := false) AS f, generate_subscripts(fields, 1) AS pos, version
       FROM schema_contracts WHERE contract_id = 1),
c AS (SELECT f.name AS name, f.type AS type, f.nullable AS nullable, pos, version FROM cf),
lists AS (
  SELECT
    coalesce((SELECT list(name ORDER BY pos) FROM c WHERE name NOT IN (SELECT name FROM s)), []) AS missing_fields,
    coalesce((SELECT list(name ORDER BY pos) FROM s WHERE name NOT IN (SELECT name FROM c)), []) AS extra_fields,
    coalesce((SELECT list(c.name ORDER BY c.pos) FROM c JOIN s ON c.name = s.name WHERE c.type IS DISTINCT FROM s.type), []) AS type_mismatch_fields,
    coalesce((SELECT list(c.name ORDER BY c.pos) FROM c JOIN s ON c.name = s.name WHERE c.nullable IS DISTINCT FROM s.nullable), []) AS nullable_mismatch_fields
), counts AS (SELECT {_GATE_COUNTS} FROM app_logs),
g AS (
  SELECT *, len(missing_fields) + len(type_mismatch_fields) + len(nullable_mismatch_fields) = 0 AS schema_ok FROM lists, counts
), f AS (
  SELECT *, list_filter([
    CASE WHEN NOT schema_ok THEN 'schema_ok' END,
    CASE WHEN service_nulls / greatest(total_rows, 1) > 0.005 THEN 'service_nulls_rate' END,
    CASE WHEN response_time_ms_nulls / greatest(total_rows, 1) > 0.005 THEN 'response_time_ms_nulls_rate' END,
    CASE WHEN negative_response_time_count > 0 THEN 'negative_response_time_count' END,
    CASE WHEN response_time_over_10s_count > 0 THEN 'response_time_over_10s_count' END,
    CASE WHEN invalid_level_count > 0 THEN 'invalid_level_count' END], lambda x: x IS NOT NULL) AS failed_checks
  FROM g
)
SELECT coalesce((SELECT any_value(version) FROM schema_contracts WHERE contract_id = 1), 'unknown') AS schema_version,
       schema_ok, missing_fields, extra_fields, type_mismatch_fields, nullable_mismatch_fields,
       total_rows, service_nulls, response_time_ms_nulls, negative_response_time_count,
       response_time_over_10s_count, invalid_level_count,
       round(service_nulls / greatest(total_rows, 1), 6) AS service_null_rate,
       round(response_time_ms_nulls / greatest(total_rows, 1), 6) AS response_time_ms_null_rate,
       len(failed_checks) = 0 AS quality_passed, failed_checks
FROM f
"""

# Landed lines: blank lines give no row; a line that is not one JSON object has NULL fields.
_LINES = """
  SELECT file_name, line_no, arrived_at, line,
         CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_object
  FROM raw_log_lines WHERE line IS NOT NULL AND NOT regexp_full_match(line, '\\s*')
"""

JSONL_INGEST_DECLARED_SQL = f"""
WITH l AS ({_LINES})
SELECT file_name, line_no,
  CASE WHEN is_object AND json_type(line, '$.timestamp') = 'VARCHAR' THEN json_extract_string(line, '$.timestamp') END AS timestamp,
  CASE WHEN is_object AND json_type(line, '$.service') = 'VARCHAR' THEN json_extract_string(line, '$.service') END AS service,
  CASE WHEN is_object AND json_type(line, '$.level') = 'VARCHAR' THEN json_extract_string(line, '$.level') END AS level,
  CASE WHEN is_object AND json_type(line, '$.response_time_ms') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(line, '$.response_time_ms') AS BIGINT) END AS response_time_ms,
  CASE WHEN is_object AND json_type(line, '$.user_id') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(line, '$.user_id') AS BIGINT) END AS user_id,
  CASE WHEN is_object AND json_type(line, '$.request_id') = 'VARCHAR' THEN json_extract_string(line, '$.request_id') END AS request_id
FROM l
"""

CORRUPT_LINE_QUARANTINE_SQL = f"""
WITH l AS ({_LINES}) SELECT file_name, line_no, arrived_at, line FROM l WHERE NOT is_object
"""

RAW_SCHEMA_INFERENCE_SQL = f"""
WITH l AS ({_LINES}), o AS (SELECT line FROM l WHERE is_object),
keyed AS (SELECT unnest(json_keys(line)) AS k, line FROM o)
SELECT k AS field,
       CASE WHEN count_if(json_type(line, '$."' || k || '"') <> 'NULL') > 0
             AND count_if(json_type(line, '$."' || k || '"') NOT IN ('NULL', 'BIGINT', 'UBIGINT')) = 0
            THEN 'bigint' ELSE 'string' END AS data_type,
       true AS nullable,
       count(*) AS present_lines,
       (SELECT count(*) FROM o) - count_if(json_type(line, '$."' || k || '"') <> 'NULL') AS null_values
FROM keyed GROUP BY k
"""

FILE_SCHEMA_DRIFT_SQL = f"""
WITH l AS ({_LINES}),
keys AS (SELECT file_name, arrived_at, unnest(json_keys(line)) AS k FROM l WHERE is_object),
files AS (SELECT DISTINCT file_name, arrived_at FROM l WHERE is_object),
per_file AS (
  SELECT f.file_name, f.arrived_at, coalesce((SELECT list(DISTINCT k) FROM keys WHERE keys.file_name = f.file_name), []) AS ks
  FROM files f
),
v1 AS (
  SELECT list(f.name ORDER BY pos) AS names FROM (
    SELECT unnest(fields) AS f, generate_subscripts(fields, 1) AS pos
    FROM schema_contracts WHERE contract_id = (SELECT min(contract_id) FROM schema_contracts WHERE version = 'v1'))
)
SELECT file_name, arrived_at,
       list_filter(v1.names, lambda n: NOT list_contains(ks, n)) AS missing_fields,
       list_sort(list_filter(ks, lambda k: NOT list_contains(v1.names, k))) AS extra_fields
FROM per_file, v1
"""

LATE_ROWS_REPORT_SQL = f"""
WITH l AS (
  SELECT file_name, arrived_at,
         CASE WHEN regexp_full_match(coalesce(line, ''), '\\s*') OR NOT json_valid(line) THEN NULL
              WHEN json_type(line) = 'OBJECT' THEN json_extract_string(line, '$.timestamp') END AS timestamp
  FROM raw_log_lines
), v AS (SELECT file_name, arrived_at, CASE WHEN {_VALID} THEN timestamp END AS t FROM l),
per_arrival AS (SELECT arrived_at, max(t) AS latest FROM v GROUP BY arrived_at),
in_force AS (
  SELECT arrived_at,
         coalesce(max(latest) OVER (ORDER BY arrived_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                  '1970-01-01T00:00:00') AS wm
  FROM per_arrival
)
SELECT v.file_name, v.arrived_at, count(t) AS rows, count_if(t <= wm) AS late_rows
FROM v JOIN in_force USING (arrived_at) GROUP BY v.file_name, v.arrived_at
"""

RAW_NULL_PROFILE_SQL = f"""
WITH l AS ({_LINES})
SELECT count(*) AS total_rows,
""" + ",\n".join(
    f"  count_if(CASE WHEN is_object THEN coalesce(json_type(line, '$.{n}'), 'NULL') = 'NULL' ELSE true END) AS {n}"
    for n in ["timestamp", "service", "level", "response_time_ms", "user_id", "request_id", "endpoint", "status_code", "trace_id", "message"]
) + "\nFROM l\n"

RAW_SCHEMA_CONTRACT_DIFF_SQL = f"""
WITH s AS (SELECT field AS name, data_type AS type, nullable FROM ({RAW_SCHEMA_INFERENCE_SQL})),
cf AS (SELECT contract_id, coalesce(version, 'unknown') AS version, unnest(fields) AS f FROM schema_contracts),
c AS (SELECT contract_id, version, f.name AS name, f.type AS type, f.nullable AS nullable FROM cf),
k AS (SELECT contract_id, coalesce(version, 'unknown') AS version FROM schema_contracts)
SELECT c.contract_id, c.version, c.name AS field, 'missing' AS issue, c.type AS expected, NULL AS actual
FROM c WHERE c.name NOT IN (SELECT name FROM s)
UNION ALL
SELECT k.contract_id, k.version, s.name, 'extra', NULL, s.type
FROM k, s WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.contract_id = k.contract_id AND c.name = s.name)
UNION ALL
SELECT c.contract_id, c.version, c.name, 'type_mismatch', c.type, s.type
FROM c JOIN s ON c.name = s.name WHERE c.type IS DISTINCT FROM s.type
UNION ALL
SELECT c.contract_id, c.version, c.name, 'nullable_mismatch', CAST(c.nullable AS VARCHAR), CAST(s.nullable AS VARCHAR)
FROM c JOIN s ON c.name = s.name WHERE c.nullable IS DISTINCT FROM s.nullable
"""


def _catalog_sql() -> str:
    from logtally.schemas import METRIC_DESCRIPTIONS, PLAN_METRICS_SCHEMA, SERVICE_METRICS_SCHEMA

    def text(v):
        return "NULL" if v is None else "'" + v.replace("'", "''") + "'"

    raw = [("request_id", "string"), ("timestamp", "string"), ("service", "string"), ("level", "string"),
           ("response_time_ms", "bigint"), ("user_id", "bigint"), ("endpoint", "string"), ("status_code", "int"),
           ("message", "string")]
    parts = [
        f"SELECT 'raw_logs' AS dataset, '{c}' AS column_name, '{t}' AS data_type, true AS nullable, "
        f"count(*) AS row_count, count_if({c} IS NULL) AS null_count, CAST(NULL AS VARCHAR) AS description FROM app_logs"
        for c, t in raw
    ]
    for name, schema, source in [("service_metrics", SERVICE_METRICS_SCHEMA, "sm"), ("plan_metrics", PLAN_METRICS_SCHEMA, "pm")]:
        for f in schema.fields:
            desc = METRIC_DESCRIPTIONS[name].get(f.name)
            parts.append(
                f"SELECT '{name}', '{f.name}', '{f.dataType.simpleString()}', {str(f.nullable).lower()}, "
                f"count(*), count_if({f.name} IS NULL), {text(desc)} FROM {source}"
            )
    body = "\nUNION ALL\n".join(parts)
    return f"""
WITH sm AS ({SERVICE_METRICS_SQL}), pm AS ({PLAN_METRICS_SQL})
{body}
"""


COLUMN_CATALOG_SQL = _catalog_sql()


# The daily schedule replayed from empty state, one run per arrival time: a recursive
# query carries the watermark from run to run; each run's schema is inferred from the
# lines arrived so far and its gate decides whether the watermark moves.
REPLAY_SERVICE_METRICS_SQL = f"""
WITH RECURSIVE objects AS (
  SELECT arrived_at, line FROM raw_log_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), arrivals AS (
  SELECT row_number() OVER (ORDER BY arrived_at) AS k, arrived_at FROM (SELECT DISTINCT arrived_at FROM raw_log_lines)
), keyed AS (
  SELECT arrived_at, unnest(json_keys(line)) AS key, line FROM objects
), key_arrival AS (
  SELECT arrived_at, key,
         count_if(json_type(line, '$."' || key || '"') <> 'NULL') AS nn,
         count_if(json_type(line, '$."' || key || '"') NOT IN ('NULL', 'BIGINT', 'UBIGINT')) AS ni
  FROM keyed GROUP BY ALL
), prefix_types AS (
  SELECT a.k, ka.key, CASE WHEN sum(ka.nn) > 0 AND sum(ka.ni) = 0 THEN 'bigint' ELSE 'string' END AS t
  FROM arrivals a JOIN key_arrival ka ON ka.arrived_at <= a.arrived_at GROUP BY a.k, ka.key
), contract AS (
  SELECT unnest(fields) AS f FROM schema_contracts WHERE contract_id = 1
), schema_ok AS (
  SELECT a.k, coalesce(bool_and(coalesce(p.t = c.f.type AND c.f.nullable, false)), true) AS ok
  FROM arrivals a CROSS JOIN contract c LEFT JOIN prefix_types p ON p.k = a.k AND p.key = c.f.name
  GROUP BY a.k
), rows AS (
  SELECT o.arrived_at, p.* FROM objects o, LATERAL (
    SELECT json_extract_string(o.line, '$.timestamp') AS timestamp, json_extract_string(o.line, '$.service') AS service,
           json_extract_string(o.line, '$.level') AS level,
           TRY_CAST(json_extract(o.line, '$.response_time_ms') AS BIGINT) AS response_time_ms) p
), valid_rows AS (SELECT * FROM rows WHERE {_VALID}),
runs(k, w_before, w_after, passed) AS (
  SELECT 0, '1970-01-01T00:00:00', '1970-01-01T00:00:00', false
  UNION ALL
  SELECT r.k + 1, r.w_after,
         CASE WHEN r.g.n > 0 AND so.ok AND r.g.fails = 0 THEN r.g.latest ELSE r.w_after END,
         r.g.n > 0 AND so.ok AND r.g.fails = 0
  FROM (
    SELECT r.*, a.arrived_at AS a_at, (
      SELECT {{'n': count(*), 'latest': max(v.timestamp),
              'fails': (count_if(v.service IS NULL) / greatest(count(*), 1) > 0.005)::INT
                     + (count_if(v.response_time_ms IS NULL) / greatest(count(*), 1) > 0.005)::INT
                     + (count_if(v.response_time_ms < 0) > 0)::INT + (count_if(v.response_time_ms > 10000) > 0)::INT
                     + (count_if(v.level IS NOT NULL AND v.level NOT IN ('INFO', 'WARN', 'ERROR')) > 0)::INT}}
      FROM valid_rows v WHERE v.arrived_at <= a.arrived_at AND v.timestamp > r.w_after) AS g
    FROM runs r JOIN arrivals a ON a.k = r.k + 1
  ) r JOIN schema_ok so ON so.k = r.k + 1
)
SELECT r.w_before AS batch_id, v.service,
  count(*) AS total_logs,
  avg(v.response_time_ms) AS avg_response_time_ms,
  quantile_disc(v.response_time_ms, 0.95) AS p95_response_time_ms,
  CAST(sum(CAST(v.level = 'ERROR' AS INTEGER)) AS BIGINT) AS error_count,
  CAST(sum(CAST(v.level = 'ERROR' AS INTEGER)) AS DOUBLE) / count(*) AS error_rate
FROM runs r JOIN arrivals a ON a.k = r.k JOIN valid_rows v ON v.arrived_at <= a.arrived_at AND v.timestamp > r.w_before
WHERE r.passed AND v.service IS NOT NULL AND v.response_time_ms IS NOT NULL
GROUP BY r.w_before, v.service
"""

CLEAN_ROWS_SQL = f"""
SELECT CAST(substr(timestamp, 1, 10) AS DATE) AS day, timestamp, service, level, response_time_ms, user_id, request_id,
       endpoint, status_code, trace_id, message, min(arrived_at) AS arrived_at
FROM (
  SELECT arrived_at,
    {", ".join(
      f"CASE WHEN json_type(line, '$.{name}') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(line, '$.{name}') AS BIGINT) END AS {name}"
      if name in ("response_time_ms", "user_id", "status_code")
      else f"CASE WHEN json_type(line, '$.{name}') = 'VARCHAR' THEN json_extract_string(line, '$.{name}') END AS {name}"
      for name in ("timestamp", "service", "level", "response_time_ms", "user_id", "request_id", "endpoint", "status_code", "trace_id", "message")
    )}
  FROM ({_LINES}) WHERE is_object
)
WHERE {_VALID} AND service IS NOT NULL AND response_time_ms BETWEEN 0 AND 10000
  AND (level IS NULL OR level IN ('INFO', 'WARN', 'ERROR'))
GROUP BY ALL
"""

CLEAN_LOG_TABLE_SQL = f"SELECT * EXCLUDE (arrived_at) FROM ({CLEAN_ROWS_SQL})"

LATE_DATA_RESTATEMENT_SQL = f"""
WITH rows AS (SELECT *, arrived_at < CAST(day + 1 AS TIMESTAMP) AT TIME ZONE 'UTC' AS there FROM ({CLEAN_ROWS_SQL}))
SELECT day, service,
  count(*) FILTER (there) AS published_logs,
  avg(response_time_ms) FILTER (there) AS published_avg_response_time_ms,
  CAST(sum(CAST(level = 'ERROR' AS INTEGER)) FILTER (there) AS DOUBLE) / nullif(count(*) FILTER (there), 0) AS published_error_rate,
  {_METRICS}
FROM rows GROUP BY day, service
HAVING count(*) FILTER (there) < count(*)
"""

COLUMN_VALUE_DRIFT_SQL = f"""
WITH cells AS (
  SELECT CAST(substr(timestamp, 1, 10) AS DATE) AS day, unnest([
    {{'name': 'service', 'text': service, 'number': NULL::BIGINT}}, {{'name': 'level', 'text': level, 'number': NULL}},
    {{'name': 'endpoint', 'text': endpoint, 'number': NULL}}, {{'name': 'status_code', 'text': status_code::VARCHAR, 'number': NULL}},
    {{'name': 'response_time_ms', 'text': response_time_ms::VARCHAR, 'number': response_time_ms}}]) AS c
  FROM app_logs WHERE {_VALID}
), days AS (
  SELECT day, c.name AS name, count(*) AS n, count(c.text) AS known, count(DISTINCT c.text) AS different FROM cells GROUP BY ALL
), counts AS (
  SELECT day, c.name AS name, c.text AS text, c.number AS number, count(*) AS n FROM cells GROUP BY ALL
), sides AS (
  SELECT d.day, d.name, c.text, c.number, coalesce(sum(c.n) FILTER (c.day = d.day), 0) AS here, coalesce(sum(c.n) FILTER (c.day < d.day), 0) AS before
  FROM days d JOIN counts c ON c.name = d.name AND c.day <= d.day
  WHERE d.name <> 'response_time_ms' OR c.text IS NOT NULL GROUP BY ALL
), shares AS (
  SELECT *, here / nullif(sum(here) OVER (PARTITION BY day, name), 0) AS p, before / nullif(sum(before) OVER (PARTITION BY day, name), 0) AS q FROM sides
), apart AS (
  SELECT day, name, abs(p - q) AS each, abs(sum(p - q) OVER (PARTITION BY day, name ORDER BY number)) AS upto FROM shares
), drift AS (
  SELECT day, name, CASE WHEN name = 'response_time_ms' THEN max(upto) ELSE sum(each) / 2 END AS drift FROM apart GROUP BY day, name
)
SELECT day, name AS column_name, n AS row_count, (n - known) / n AS null_rate, different AS distinct_values, drift
FROM days LEFT JOIN drift USING (day, name)
"""
