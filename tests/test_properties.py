"""Properties over generated rows: batches partition the valid rows, totals add up, and
the per-user pre-aggregation of plan metrics equals the row-level join."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logtally.functions.logtime import is_valid_log_time
from logtally.operators import filters, metrics

LOG_SCHEMA = "timestamp string, service string, level string, response_time_ms bigint, user_id bigint, request_id string"

times = st.one_of(
    st.sampled_from(["2026-03-02T00:00:00", "2026-03-04T23:59:59", "2026-03-05T00:00:00", "2026-02-30T00:00:00", "junk", ""]),
    st.none(),
    st.builds(lambda d, h, s: f"2026-03-0{d}T{h:02d}:00:{s:02d}", st.integers(2, 8), st.integers(0, 23), st.integers(0, 59)),
)
services = st.sampled_from(["checkout", "Checkout", " checkout", "login", None])
levels = st.sampled_from(["INFO", "WARN", "ERROR", "error", None])
latencies = st.one_of(st.none(), st.integers(-1, 30000))
user_ids = st.one_of(st.none(), st.integers(1, 6))
rows = st.lists(st.tuples(times, services, levels, latencies, user_ids), min_size=0, max_size=40)
accounts = st.lists(st.tuples(st.integers(1, 8), st.sampled_from(["free", "pro", "Pro", None])), max_size=12)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, data):
    return spark.createDataFrame([(*r, f"r{i}") for i, r in enumerate(data)], LOG_SCHEMA)


@SETTINGS
@given(data=rows)
def test_batches_partition_the_valid_rows(spark, data):
    logs = frame(spark, data)
    bound = "2026-03-04T23:59:59"
    before = {r[0] for r in filters.logs_until(logs, bound).select("request_id").collect()}
    after = {r[0] for r in filters.logs_since(logs, bound).select("request_id").collect()}
    valid = {r[0] for r in logs.where(is_valid_log_time("timestamp")).select("request_id").collect()}
    assert before.isdisjoint(after) and before | after == valid


@SETTINGS
@given(data=rows)
def test_service_totals_equal_the_cleaned_rows(spark, data):
    logs = frame(spark, data)
    got = metrics.service_metrics(logs).agg(F.sum("total_logs")).first()[0] or 0
    assert got == filters.drop_incomplete(logs).count()


@SETTINGS
@given(data=rows, dim=accounts)
def test_plan_metrics_equal_the_row_level_join(spark, data, dim):
    logs = frame(spark, data)
    users = spark.createDataFrame(dim, "user_id bigint, plan string")
    joined = logs.join(users, "user_id", "left")
    want = {
        r["plan"]: (r["n"], r["avg"], r["err"])
        for r in joined.groupBy("plan")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("response_time_ms").alias("avg"),
            F.sum((F.col("level") == "ERROR").cast("long")).alias("err"),
        )
        .collect()
    }
    got = {r["plan"]: (r["total_logs"], r["avg_response_time_ms"], r["error_count"]) for r in metrics.plan_metrics(logs, users).collect()}
    assert got.keys() == want.keys()
    for k, (n, avg, err) in want.items():
        g = got[k]
        assert g[0] == n and g[2] == err
        assert (g[1] is None and avg is None) or abs(g[1] - avg) < 1e-9
    unique = users.dropDuplicates(["user_id"])
    total = metrics.plan_metrics(logs, unique).agg(F.sum("total_logs")).first()[0] or 0
    assert total == logs.count()
