"""Physical plans: built-in expressions only, pushed filters, one scan per profile, and
aggregation before the dimension join."""

import contextlib
import io
import re

from logtally import queries
from logtally.operators import quality
from logtally.sources.tables import read_table
from tests.conftest import data_dir


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_no_python_evaluation_anywhere(spark):
    root = data_dir("sf0.01")
    for run in [queries.service_metrics, queries.plan_metrics, queries.jsonl_ingest, queries.daily_quality_gate, queries.late_rows_report, queries.invalid_row_quarantine]:
        text = plan_text(run(spark, root))
        assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", text), run.__name__


def test_batch_bound_reaches_the_scan(spark):
    text = plan_text(queries.logs_since(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThan(timestamp,2026-03-04T23:59:59)]" in text


def test_profile_is_one_scan_with_pruned_columns(spark):
    logs = read_table(spark, data_dir("sf0.01"), "app_logs")
    text = plan_text(quality.quality_profile(logs, time_col="timestamp"))
    assert text.count("FileScan parquet") == 1
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "message" not in read_schema and "endpoint" not in read_schema


def test_plan_metrics_aggregate_before_the_join(spark):
    text = plan_text(queries.plan_metrics(spark, data_dir("sf0.01")))
    join = text.find("Join")
    assert join > 0
    # The log side is aggregated by user before it reaches the join.
    assert re.search(r"HashAggregate\(keys=\[user_id", text[join:])


def test_later_runs_read_only_the_text_of_recent_files(spark, tmp_path):
    import datetime as dt
    import json

    from logtally.plans.incremental import IncrementalLogJob, JobOutputs

    # Log lines made up for the test; the second file holds no record at all.
    record = lambda day: json.dumps({"timestamp": f"2026-03-0{day}T00:00:00", "service": "media", "level": "INFO", "response_time_ms": 5, "user_id": 1, "request_id": "r"})
    rows = [("a", 1, dt.datetime(2026, 3, 2), record(1)), ("blank", 1, dt.datetime(2026, 3, 2), " "), ("b", 1, dt.datetime(2026, 3, 4), record(3))]
    spark.createDataFrame(rows, "file_name string, line_no bigint, arrived_at timestamp, line string").write.parquet(f"{tmp_path}/lines")
    lines = spark.read.parquet(f"{tmp_path}/lines")
    root = data_dir("sf0.01")
    job = IncrementalLogJob(spark, JobOutputs(f"{tmp_path}/out"), read_table(spark, root, "schema_contracts"), read_table(spark, root, "user_accounts"))
    assert job.run(lines.where("file_name <> 'b'")).status == "succeeded"
    unread = job.unread_lines(lines, lines.select("file_name", "arrived_at"), job.start_watermark())
    assert [r["file_name"] for r in unread.collect()] == ["b"]
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        unread.explain(mode="formatted")
    assert "GreaterThanOrEqual(arrived_at,2026-03-04" in out.getvalue()


def test_hot_user_is_split_by_adaptive_execution(spark):
    from pyspark.sql import functions as F

    from logtally.operators.users import enrich_with_users

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # Log rows made up for the test: user 1 sends a third of them.
        logs = spark.range(30_000).select(
            F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 997 + 2).cast("long").alias("user_id"),
            F.col("id").cast("string").alias("request_id"),
        )
        users = spark.range(1, 1000).select(F.col("id").alias("user_id"), F.lit("free").alias("plan"))
        joined = enrich_with_users(logs, users)
        assert joined.count() == 30_000
        joined.collect()
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            joined.explain()
        assert "isSkew=true" in out.getvalue() or "skew=true" in out.getvalue()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
