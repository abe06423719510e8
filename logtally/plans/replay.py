"""The incremental job run once per arrival time, for many arrivals together.

A schedule that runs the job after each arrival gives one batch per run, and each run depends on
those before it: only a passing run moves the watermark. Run one by one, that is dozens of
Spark jobs for each arrival. Here the lines are parsed once and counted by arrival and second.
From these counts a few Spark jobs decide a whole group of runs, for every watermark that each
could start from. Then the batches of all passing runs are written together.

Only arrival times, the types of the known log fields and one verdict per run and possible
watermark of a group reach Spark's driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.operators.catalog import column_catalog
from logtally.operators.filters import logs_since
from logtally.operators.metrics import keyed_latency_metrics, plan_metrics
from logtally.operators.quality import PROFILE_COUNTS, quality_profile, with_gate
from logtally.operators.schema_check import schema_fields_from_table, schema_summary
from logtally.plans.incremental import LINEAGE_SCHEMA, IncrementalLogJob, RunResult, typed_fields
from logtally.schemas import LOG_FIELD_ORDER, METRIC_DESCRIPTIONS, QUALITY_REPORT_COLUMNS, RUN_STATE_SCHEMA
from logtally.sources.contracts import select_contract
from logtally.sources.sinks import append_rows, write_batch

#: Runs that are decided together.
RUNS_AT_ONCE = 64
#: Tasks that write the batches.
WRITERS = 16

COUNTS = ["total_rows", *PROFILE_COUNTS]


def replay_arrivals(job: IncrementalLogJob, lines: DataFrame) -> list[RunResult]:
    """What running the job once per distinct arrival time gives, ascending, each run seeing the
    lines that had arrived by then, as a daily schedule would.

    Reports, metrics, catalog, lineage and run state end as after the single runs. The staging
    table holds all lines under the first run's watermark.
    """
    spark, started = job.spark, dt.datetime.now(dt.timezone.utc)
    watermark, last_run_id = job._read_state()
    lines = lines.where(F.col("arrived_at").isNotNull())
    landed = lines.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at")).persist(StorageLevel.MEMORY_AND_DISK)
    held = [landed]
    try:
        staged = job._stage_lines(lines, landed, watermark).withColumn("arrival", F.unix_micros("arrived_at"))
        arrivals = [r[0] for r in lines.select(F.unix_micros("arrived_at").alias("a")).distinct().orderBy("a").collect()]
        if not arrivals:
            return []
        runs = spark.createDataFrame(list(enumerate(arrivals)), "run int, arrival bigint")
        rows = logs_since(staged, watermark).join(F.broadcast(runs), "arrival")
        seconds = quality_profile(rows, group_by=["run", "timestamp"]).repartitionByRange("run").persist(StorageLevel.MEMORY_AND_DISK)
        fields = _field_history(job, staged, landed, watermark).persist(StorageLevel.MEMORY_AND_DISK)
        held += [seconds, fields]
        contract = select_contract(job.contracts, job.contract_id)
        if contract.isEmpty() and not seconds.isEmpty():
            raise ValueError(f"contract {job.contract_id} not found")
        names = contract.select(F.explode("fields.name").alias("field")).unionByName(spark.createDataFrame([("timestamp",)], "field string"))
        checked = _schema_findings(runs, fields.join(F.broadcast(names), "field", "left_semi"), contract).select("run", "schema_ok")
        checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
        held.append(checked)
        results, counts = _decide(job, seconds, checked, len(arrivals), watermark)
        if results[-1].status == "no_data":
            job._clear_outputs(results[-1].batch_id)
        if counts:
            # A batch has one report, that of its last run.
            profile = spark.createDataFrame([(run, w, *c) for w, (run, c) in counts.items()], f"run int, batch_id string, {', '.join(f'{c} bigint' for c in COUNTS)}")
            findings = _schema_findings(profile.select("run").join(runs, "run"), fields, contract).drop("contract_id")
            report = with_gate(profile.join(findings, "run"), job.limit).select(*QUALITY_REPORT_COLUMNS, "batch_id")
            _write(job, report, job.outputs.quality_report)
        _write_batches(job, rows, fields, arrivals, results, started, last_run_id)
        return results
    finally:
        for frame in held:
            frame.unpersist()


def _write(job: IncrementalLogJob, rows: DataFrame, path: str) -> None:
    write_batch(rows.repartition(WRITERS, "batch_id"), path, fmt=job.outputs.fmt)


def _field_history(job: IncrementalLogJob, staged: DataFrame, landed: DataFrame, watermark: str) -> DataFrame:
    """Per key of the lines, the arrival at which it first stood there, had a value, and had one that is no integer."""
    new = staged.select("arrival", F.inline("keys")).select(
        "key", "arrival", F.col("integer").isNotNull().alias("value"), F.coalesce(~F.col("integer"), F.lit(False)).alias("text")
    )
    earlier = job._summaries().where((F.col("batch_id") != F.lit(watermark)) & F.col("key").isNotNull())
    earlier = earlier.join(landed, "file_name").select(
        "key", F.unix_micros("arrived_at").alias("arrival"), (F.col("non_null") > 0).alias("value"), (F.col("non_integer") > 0).alias("text")
    )
    return new.unionByName(earlier).groupBy(F.col("key").alias("field")).agg(
        F.min("arrival").alias("seen"),
        F.min(F.when(F.col("value"), F.col("arrival"))).alias("valued"),
        F.min(F.when(F.col("text"), F.col("arrival"))).alias("worded"),
    )


def _schema_findings(runs: DataFrame, fields: DataFrame, contract: DataFrame) -> DataFrame:
    """The contract check of each run, against the schema that all lines arrived by then imply."""
    integers = (F.col("valued") <= F.col("arrival")) & ~F.coalesce(F.col("worded") <= F.col("arrival"), F.lit(False))
    schema = runs.join(fields, F.col("seen") <= F.col("arrival")).select(
        "run", "field", F.when(integers, F.lit("bigint")).otherwise(F.lit("string")).alias("data_type"), F.lit(True).alias("nullable")
    )
    with_contract = schema_fields_from_table(schema, by=("run",)).join(F.broadcast(contract), how="inner")
    return schema_summary(with_contract, F.col("table_fields"), keep=("run",))


def _decide(
    job: IncrementalLogJob, seconds: DataFrame, checked: DataFrame, n: int, watermark: str
) -> tuple[list[RunResult], dict[str, tuple[int, tuple]]]:
    """What each run comes to, and for each batch its last run and the gate's counts there."""
    latest = dict(seconds.groupBy("run").agg(F.max("timestamp")).collect())
    results, counts, held = [], {}, (0,) * len(COUNTS)
    for first in range(0, n, RUNS_AT_ONCE):
        group = range(first, min(first + RUNS_AT_ONCE, n))
        # The watermark before the group, and after each of its runs if that one passes.
        marks = [watermark]
        for run in group:
            marks.append(max(marks[-1], latest.get(run, "")))
        verdicts = _verdicts(job, seconds, checked, group, marks, held)
        at = 0
        for run in group:
            total, *_ = c = tuple(verdicts[at, run][k] for k in COUNTS)
            if total == 0:
                results.append(RunResult(watermark, 0, "no_data", True, [], 0, 0, watermark))
                continue
            counts[watermark] = (run, c)
            if verdicts[at, run]["quality_passed"]:
                at = run - first + 1
                results.append(RunResult(watermark, total, "succeeded", True, [], 0, 0, marks[at]))
                watermark = marks[at]
            else:
                results.append(RunResult(watermark, total, "failed_gate", False, list(verdicts[at, run]["failed_checks"]), 0, 0, watermark))
        held = tuple(verdicts[at, group[-1]][k] for k in COUNTS) if at < len(group) else (0,) * len(COUNTS)
    return results, counts


def _verdicts(job: IncrementalLogJob, seconds: DataFrame, checked: DataFrame, group: range, marks: list[str], held: tuple) -> dict:
    """The gate of each run of a group for each watermark ``marks[at]`` that it could start from.

    ``held`` are the counts of earlier lines after the first of these watermarks.
    """
    first = group[0]
    below = F.size(F.filter(F.array(*map(F.lit, marks[:-1])), lambda mark: mark < F.col("timestamp")))
    sums = [F.sum(c).alias(c) for c in COUNTS]
    new = seconds.where(F.col("run").between(first, group[-1]) & (F.col("timestamp") > F.lit(marks[0]))).withColumn("below", below)
    new = new.groupBy("run", "below").agg(*sums)
    starts = F.sequence(F.lit(0), F.least(F.col("below") - 1, F.col("run") - F.lit(first)))
    new = new.withColumn("at", F.explode(starts)).groupBy("at", "run").agg(*sums)
    grid = job.spark.range(first, group[-1] + 1).select(F.col("id").cast("int").alias("run"))
    grid = grid.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("run") - F.lit(first))))
    so_far = Window.partitionBy("at").orderBy("run")
    profile = grid.join(new, ["at", "run"], "left").select(
        "at", "run", *[(F.coalesce(F.sum(c).over(so_far), F.lit(0)) + F.when(F.col("at") == 0, F.lit(h)).otherwise(F.lit(0))).alias(c) for c, h in zip(COUNTS, held)]
    )
    gated = with_gate(profile.join(checked, "run", "left"), job.limit)
    return {(r["at"], r["run"]): r for r in gated.select("at", "run", *COUNTS, "quality_passed", "failed_checks").collect()}


def _write_batches(
    job: IncrementalLogJob, rows: DataFrame, fields: DataFrame, arrivals: list[int], results: list[RunResult], started: dt.datetime, last_run_id: int
) -> None:
    """Metrics, catalog, lineage and run state of the passing runs, which also get their numbers of rows."""
    spark, out = job.spark, job.outputs
    known = fields.where(F.col("field").isin(LOG_FIELD_ORDER)).collect()
    # A field's type changes twice at most, so there are few groups of batches with the same types.
    typed: dict[tuple, list[tuple[int, str]]] = {}
    before = -1
    for run, result in enumerate(results):
        if result.status != "succeeded":
            continue
        now = arrivals[run]
        types = tuple(
            (f.field, f.valued is not None and f.valued <= now and not (f.worded is not None and f.worded <= now)) for f in known if f.seen <= now
        )
        typed.setdefault(types, []).extend((k, result.batch_id) for k in range(before + 1, run + 1))
        before = run
    if not typed:
        return
    for types, taken in typed.items():
        batches = F.broadcast(spark.createDataFrame(taken, "run int, batch_id string"))
        implied = {name: T.StructField(name, T.LongType() if integer else T.StringType(), True) for name, integer in types}
        # Late lines, at or before their batch's watermark, belong to no batch.
        batch = rows.drop("batch_id").join(batches, "run").where(F.col("timestamp") > F.col("batch_id")).select(*typed_fields(implied), "batch_id")
        _write(job, keyed_latency_metrics(batch, ["batch_id", "service"], job.accuracy), out.service_metrics)
        _write(job, plan_metrics(batch, job.users, by=("batch_id",)), out.plan_metrics)
        ids = F.broadcast(spark.createDataFrame(sorted({(w,) for _, w in taken}), "batch_id string"))
        written = {name: read.join(ids, "batch_id", "left_semi") for name, read in (("service_metrics", job.read_service_metrics()), ("plan_metrics", job.read_plan_metrics()))}
        _write(job, column_catalog({"raw_logs": batch, **written}, METRIC_DESCRIPTIONS, by=("batch_id",)), out.column_catalog)
    services, plans = (dict(t.groupBy("batch_id").count().collect()) for t in (job.read_service_metrics(), job.read_plan_metrics()))
    version = select_contract(job.contracts, job.contract_id).select(F.coalesce("version", F.lit("unknown"))).first()[0]
    n_users, now, edges, state = job.users.count(), dt.datetime.now(dt.timezone.utc), [], []
    for result in results:
        if result.status != "succeeded":
            continue
        w = result.batch_id
        result.service_rows_written, result.plan_rows_written = services.get(w, 0), plans.get(w, 0)
        for source, path, target, n_in, n_out, to in (
            ("raw_logs", job.input_path, "service_metrics", result.total_rows, result.service_rows_written, out.service_metrics),
            ("raw_logs", job.input_path, "plan_metrics", result.total_rows, result.plan_rows_written, out.plan_metrics),
            ("users", "users", "plan_metrics", n_users, result.plan_rows_written, out.plan_metrics),
        ):
            edges.append((source, target, n_in, n_out, version, path, to, out.fmt, now, w))
        state.append((last_run_id + len(state) + 1, job.job_name, started, now, "succeeded", result.next_watermark))
    _write(job, spark.createDataFrame(edges, LINEAGE_SCHEMA), out.lineage)
    # The run state comes last: without it, a repeated replay starts from the same watermark.
    append_rows(spark.createDataFrame(state, RUN_STATE_SCHEMA).coalesce(1), out.run_state, fmt=out.fmt)
