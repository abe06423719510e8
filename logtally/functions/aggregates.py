"""Aggregate expressions shared by the metric operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative accuracy of the p95 sketch.  Its rank error is at most n / accuracy, so the
# returned latency is an observed value within ceil(n / 10000) ranks of the nearest-rank
# 95th percentile, at a memory cost that does not grow with the group.
P95_ACCURACY = 20_000


def p95_latency(col: str = "response_time_ms", accuracy: int = P95_ACCURACY) -> Column:
    """Approximate 95th percentile; returns an observed value, NULLs ignored."""
    return F.percentile_approx(F.col(col), 0.95, accuracy)


def error_count(level_col: str = "level") -> Column:
    """Rows whose level is exactly ERROR.

    Written as a sum of a 0/1 indicator on purpose: a group whose levels are all NULL
    gets NULL, not 0, which marks that its error figures are unknown.
    """
    return F.sum((F.col(level_col) == F.lit("ERROR")).cast("long"))
