"""Comparing the members of proposed groups within tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparison_tasks(members: DataFrame, weight: str, limit: int) -> DataFrame:
    """``members`` (columns ``component``, ``node`` and others) with the ``task`` that compares them.

    A component whose ``weight`` adds up to at most ``limit`` is one task. A heavier one is
    dealt into blocks of half that, and each pair of blocks is a task of its own, so that all
    its members still meet while no task holds more. Its rows then repeat, once for each block.
    """
    blocks = members.groupBy("component").agg(F.ceil(2 * F.sum(weight) / limit).cast("long").alias("_blocks"))
    blocks = blocks.select("component", F.when(F.col("_blocks") <= 2, F.lit(1).cast("long")).otherwise(F.col("_blocks")).alias("_blocks"))
    return (
        members.join(blocks, "component")
        .withColumn("_own", F.pmod(F.xxhash64("node"), F.col("_blocks")))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
        .withColumn("task", F.xxhash64("component", F.least("_own", "_other"), F.greatest("_own", "_other")))
        .drop("_blocks", "_own", "_other", "component")
    )


def spanning_links(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Links that connect all of ``n`` items that are connected over similar pairs.

    ``similar(i, rest)`` tells which of the items ``rest`` are similar to item ``i``. Each item
    is compared with those that nothing has reached yet, so that a group of copies costs one
    comparison for each, and only unrelated items are compared in pairs.
    """
    rest, links = np.arange(n), []
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            i = reached.pop()
            hit = similar(i, rest)
            if hit.any():
                links.append(np.column_stack([np.full(np.count_nonzero(hit), i), rest[hit]]))
                reached.extend(rest[hit])
                rest = rest[~hit]
    return np.concatenate(links) if links else np.zeros((0, 2), np.int64)
