"""Bit tables that tell which keys another table may have, small enough to send to every task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A table has at least 2**16 bits, at most 2**27 (16 MB), and in between 32 for each key.
LEAST_BITS, MOST_BITS = 16, 27


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bit table with all keys of ``keys`` (column ``key``, evenly spread bigints), and few others.

    It only saves work: what passes by chance must be dropped later, by a join. Beyond four million
    keys more passes, as the table doesn't grow further.
    """
    keys = keys.distinct()
    size = min(max((32 * keys.count() - 1).bit_length(), LEAST_BITS), MOST_BITS)
    slot = F.shiftrightunsigned("key", 64 - size)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(slot, F.lit(64)).cast("int"))
    words = keys.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << size - 6, np.int64)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return table.view(np.uint64)


def passes(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the keys the table may have."""
    slot = keys >> np.uint64(64 - (len(table) * 64 - 1).bit_length())
    return (table[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
