"""Generated logs and injected defects: distributions, determinism and the gate."""

import datetime as dt

from logtally.operators import quality
from logtally.sources.synthetic import inject_defects, synthetic_logs

START = dt.datetime(2026, 3, 2)


def test_generated_rows_do_not_depend_on_partitioning(spark):
    a = synthetic_logs(spark, 5000, START, seed=3, num_partitions=1)
    b = synthetic_logs(spark, 5000, START, seed=3, num_partitions=7)
    assert sorted(a.collect()) == sorted(b.collect())
    assert sorted(a.collect()) != sorted(synthetic_logs(spark, 5000, START, seed=4).collect())


def test_generated_distribution(spark):
    n = 200_000
    rows = synthetic_logs(spark, n, START, seed=1)
    stats = rows.selectExpr(
        "min(timestamp) AS first", "max(timestamp) AS last", "count_if(level = 'ERROR') / count(*) AS err",
        "count_if(level = 'WARN') / count(*) AS warn", "avg(response_time_ms) AS mean", "min(response_time_ms) AS lo",
        "count(DISTINCT service) AS services", "min(user_id) AS u0", "max(user_id) AS u1", "count(DISTINCT timestamp) AS times",
    ).first()
    assert stats["first"] == "2026-03-02T00:00:00" and stats["last"] == "2026-03-04T07:33:19"
    assert stats["times"] == n
    assert abs(stats["err"] - 0.02) < 0.003 and abs(stats["warn"] - 0.06) < 0.005
    assert abs(stats["mean"] - 180) < 2 and stats["lo"] >= 1
    assert stats["services"] == 5 and stats["u0"] >= 1 and stats["u1"] <= 200_000
    wrapped = synthetic_logs(spark, 604_801, START).selectExpr("max_by(timestamp, request_id = 'req_604800')").first()[0]
    assert wrapped == "2026-03-02T00:00:00"


def test_default_defects_pass_the_gate_and_heavier_ones_fail(spark):
    rows = synthetic_logs(spark, 100_000, START, seed=2)
    light = quality.with_gate(quality.quality_profile(inject_defects(rows, seed=2))).first()
    assert light["quality_passed"]
    assert 100 < light["response_time_ms_nulls"] < 300 and 40 < light["service_nulls"] < 170
    heavy = quality.with_gate(quality.quality_profile(inject_defects(rows, seed=2, null_service_rate=0.01))).first()
    assert heavy["failed_checks"] == ["service_nulls_rate"]
    outliers = inject_defects(rows, seed=2).where("response_time_ms = 5000").count()
    assert 50 < outliers < 160
