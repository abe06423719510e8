"""Planted outages and shifts are found, and ordinary weekends and days are not."""

import datetime as dt

from logtally.operators.seasonal import hourly_traffic, seasonal_check
from logtally.operators.value_drift import store_value_profiles, value_drift

LOGS = "timestamp string, service string, level string, endpoint string, status_code long, response_time_ms long"


def week_of(monday, busy, quiet, errors=0):
    """Made-up logs of one service at 10:00 on the Monday and the Saturday of a week."""
    for day, n in ((monday, busy), (monday + dt.timedelta(days=5), quiet)):
        yield from ((f"{day}T10:{k % 60:02d}:00", "login", "ERROR" if k < errors else "INFO", "/", 200, 5) for k in range(n))


def test_an_outage_is_unusual_and_a_quiet_weekend_is_not(spark):
    monday = dt.date(2026, 3, 2)
    rows = [r for k in range(1, 8) for r in week_of(monday - dt.timedelta(weeks=k), 100 + k, 10)]
    rows += week_of(monday, 0, 10, errors=5)
    rows += [("2026-03-02T10:00:00", None, "INFO", "/", 200, 5), ("junk", "login", "INFO", "/", 200, 5), ("2026-03-03T10:00:00", "cart", None, "/", 200, 5)]
    found = seasonal_check(hourly_traffic(spark.createDataFrame(rows, LOGS)), "2026-03-02T00:00:00", "2026-03-08T23:00:00").collect()
    assert len(found) == 2 * 7 * 24
    at = {(r.service, r.hour.strftime("%d %H")): r for r in found}
    assert tuple(at["login", "02 10"])[2:] == (0, 104.0, None, 0.0, True, False)
    assert tuple(at["login", "07 10"])[2:] == (10, 10.0, 0.5, 0.0, False, True)
    assert tuple(at["cart", "03 10"])[2:] == (1, 0.0, None, None, False, False)
    assert [k for k, r in at.items() if r.traffic_unusual] == [("login", "02 10")]


def test_the_shifted_column_is_named_and_a_day_stored_again_counts_once(spark, tmp_path):
    day = lambda d, latency, service: [(f"{d}T10:00:00", service if k % 2 else "login", "INFO", None, 200, latency + k) for k in range(100)]
    # The first day is far away, and response times of the last are NULL.
    rows = day("1970-01-01", 0, "cart") + day("2026-03-02", 0, "cart") + day("2026-03-03", 50, "cart") + day("2026-03-04", 0, "search")
    rows += [(f"2026-03-05T10:00:0{k}", "cart", "INFO", None, 200, None) for k in range(3)]
    logs = spark.createDataFrame(rows, LOGS)
    store_value_profiles(logs, str(tmp_path))
    store_value_profiles(logs.where("timestamp LIKE '2026-03-03%'"), str(tmp_path))
    found = {(str(r.day), r.column_name): r for r in value_drift(spark, str(tmp_path)).collect()}
    assert len(found) == 5 * 5
    drift = lambda d, c: None if found[d, c].drift is None else round(found[d, c].drift, 9)
    assert {drift("1970-01-01", c) for c in ("service", "level", "endpoint", "status_code", "response_time_ms")} == {None}
    assert [drift("2026-03-02", c) for c in ("service", "response_time_ms")] == [0, 0]
    assert [drift("2026-03-03", c) for c in ("service", "endpoint", "response_time_ms")] == [0, 0, 0.5]
    assert drift("2026-03-04", "service") == 0.5
    assert (drift("2026-03-05", "response_time_ms"), found["2026-03-05", "response_time_ms"].null_rate) == (None, 1.0)
    assert value_drift(spark, str(tmp_path / "none")).collect() == []
