"""Hand-made rows with hand-worked answers."""

import datetime as dt

from logtally.operators.plan_history import plan_change_history, plan_metrics_at_event_time
from logtally.operators.service_levels import error_signature_report, latency_slo_breaches


def at(day, hour=0, minute=0):
    return dt.datetime(2026, 3, day, hour, minute)


def changes(spark):
    rows = [(1, 7, "free", at(1)), (3, 7, "team", at(3)), (2, 7, "pro", at(3)), (3, 7, "team", at(3)), (4, 8, None, at(2))]
    return spark.createDataFrame(rows, "change_id long, user_id long, plan string, updated_at timestamp")


def test_each_change_has_its_interval(spark):
    got = {tuple(r) for r in plan_change_history(changes(spark)).collect()}
    assert got == {(1, 7, "free", at(1), at(3), False), (2, 7, "pro", at(3), at(3), False), (3, 7, "team", at(3), None, True), (4, 8, None, at(2), None, True)}


def test_logs_count_under_the_plan_of_their_time(spark):
    rows = [
        (7, "2026-03-01T00:00:00", 10, "INFO"), (7, "2026-03-02T23:59:59", None, "ERROR"), (7, "2026-03-03T00:00:00", 30, None), (7, "2026-02-01T00:00:00", 5, "INFO"),
        (8, "2026-03-04T00:00:00", 15, "INFO"), (None, "2026-03-04T00:00:00", 1, "ERROR"), (7, "junk", 3, "INFO"), (9, "2026-03-04T00:00:00", 6, "INFO"),
    ]
    logs = spark.createDataFrame(rows, "user_id long, timestamp string, response_time_ms long, level string")
    got = {r.plan: tuple(r)[1:] for r in plan_metrics_at_event_time(logs, changes(spark)).collect()}
    assert got == {"free": (2, 10.0, 1, 0.5), "team": (1, 30.0, None, None), None: (5, 6.0, 1, 0.2)}


def test_objectives_per_service_hour(spark):
    day = "2026-03-02T"
    rows = [("a", day + "01:00:00", 500, "INFO")] * 19 + [("a", day + "01:59:59", 9000, "ERROR")]
    rows += [("a", day + "02:00:00", 501, None), ("b", day + "02:00:00", 1, "ERROR"), ("b", "2026-03-02 02:00:00", 1, "ERROR"), (None, day + "02:00:00", 1, "INFO")]
    logs = spark.createDataFrame(rows, "service string, timestamp string, response_time_ms long, level string")
    got = {(r.hour, r.service): tuple(r)[2:] for r in latency_slo_breaches(logs).collect()}
    assert got == {(at(2, 1), "a"): (20, 500, 0.05, False, False), (at(2, 2), "a"): (1, 501, None, True, False), (at(2, 2), "b"): (1, 1, 1.0, False, True)}


def test_errors_by_signature(spark):
    # Messages made up for the test.
    rows = [("a", "ERROR", "timeout after 30 ms\n at x", 1, "2026-03-02T01:00:00"), ("a", "ERROR", "timeout after 7 ms", 1, "junk"), ("a", "ERROR", "timeout after 7 ms", None, "2026-03-01T01:00:00"), ("a", "error", "x", 2, None), (None, "ERROR", None, 2, None)]
    logs = spark.createDataFrame(rows, "service string, level string, message string, user_id long, timestamp string")
    assert {tuple(r) for r in error_signature_report(logs).collect()} == {("a", "timeout after # ms", 3, 1, at(1, 1), at(2, 1)), (None, None, 1, 1, None, None)}
