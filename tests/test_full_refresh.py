"""The full refresh replaces its outputs: running it twice leaves one copy."""

from logtally.plans.full_refresh import full_refresh, read_refreshed_metrics
from logtally.sources.tables import read_table
from tests.conftest import data_dir


def test_running_twice_leaves_one_copy(spark, tmp_path):
    lines = read_table(spark, data_dir("sf0.01"), "raw_log_lines")
    first = full_refresh(spark, lines, str(tmp_path))
    once = sorted(map(tuple, read_refreshed_metrics(spark, first).collect()))
    second = full_refresh(spark, lines, str(tmp_path))
    twice = sorted(map(tuple, read_refreshed_metrics(spark, second).collect()))
    assert once == twice and len({r[0] for r in twice}) == len(twice)
    assert second.profile["total_rows"] == lines.where("trim(line) <> ''").count()
    assert spark.read.parquet(second.profile_path).count() == 1
