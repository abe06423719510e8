"""Five-minute metrics of landing files: late rows, copies, and restarts at any place."""

import datetime as dt
import json
import os

import pytest

from logtally.streaming.live_metrics import LiveServiceMetrics

UTC = dt.timezone.utc


def land(folder, name, arrived, *records):
    """A made-up log file that landed at ``arrived``."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.writelines((r if isinstance(r, str) else json.dumps(r)) + "\n" for r in records)
    os.utime(path, (arrived.timestamp(), arrived.timestamp()))


def log(time, latency=100, level="INFO", service="login", **more):
    return {"timestamp": f"2026-03-02T{time}", "service": service, "response_time_ms": latency, "level": level} | more


FILES = [
    # 10:04:59 belongs to the window that ends at 10:05, and 10:05:00 to the next.
    ("a", dt.datetime(2026, 3, 2, 11, tzinfo=UTC), [log("10:04:59"), log("10:04:59"), log("10:05:00", 7, "ERROR"), "junk", log("10:00:00", -1), log("10:01:00", 5, None, "cart")]),
    # The last moment for the first window, which also gets a copy.
    ("b", dt.datetime(2026, 3, 3, 10, 5, tzinfo=UTC), [log("10:00:00", 900, "ERROR"), log("10:04:59")]),
    # Too late for the first window, in time for the second; the copy of a counted row isn't late.
    ("c", dt.datetime(2026, 3, 3, 10, 5, 1, tzinfo=UTC), [log("10:02:00", 50), log("10:09:00", 9), log("10:04:59")]),
    # A row with a clock that runs ahead closes nothing.
    ("d", dt.datetime(2026, 3, 3, 10, 10, tzinfo=UTC), [log("10:08:00", 11) | {"timestamp": "2031-01-01T00:00:00"}, log("10:02:00", 50), log("10:06:00", 8)]),
]
WANT = {
    ("2026-03-02 10:00", "login"): (2, 500.0, 900, 1, 0.5),
    ("2026-03-02 10:00", "cart"): (1, 5.0, 5, None, None),
    ("2026-03-02 10:05", "login"): (3, 8.0, 9, 1, 1 / 3),
    ("2031-01-01 00:00", "login"): (1, 11.0, 11, 0, 0.0),
}


@pytest.mark.parametrize("stops", [(), (1, 2, 3), (2,)])
def test_figures_do_not_depend_on_where_the_stream_stops(spark, tmp_path, stops):
    live = LiveServiceMetrics(spark, str(tmp_path / "landing"), str(tmp_path / "live"))
    for k, (name, arrived, records) in enumerate(FILES):
        if k in stops:
            live.run_available()
        land(live.landing_dir, name, arrived, *records)
    live.run_available()
    live.run_available()
    got = {(r.window_start.astimezone(UTC).strftime("%Y-%m-%d %H:%M"), r.service): tuple(r)[2:] for r in live.read().collect()}
    assert got == WANT
    assert [(r.timestamp, r.response_time_ms, r.arrived_at.astimezone(UTC)) for r in live.read_late_rows().collect()] == [("2026-03-02T10:02:00", 50, FILES[2][1])]


def test_repeating_a_micro_batch_changes_nothing(spark, tmp_path):
    live = LiveServiceMetrics(spark, str(tmp_path / "landing"), str(tmp_path / "live"))
    rows = [(json.dumps(r), arrived) for _, arrived, records in FILES for r in records if isinstance(r, dict)]
    lines = spark.createDataFrame(rows, "line string, arrived_at timestamp")
    live.process(lines, 0)
    first = sorted(map(str, live.read().collect())), live.read_late_rows().count()
    live.process(lines, 0)
    assert (sorted(map(str, live.read().collect())), live.read_late_rows().count()) == first
    assert len(first[0]) == len(WANT) and first[1] == 1
