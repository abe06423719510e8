"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along a Hilbert curve; several random
projections and shifts give several orderings. Each is cut into ranges of its keys. A query
looks at its own range and the two beside it, in every ordering, and what it finds there is
ranked by exact cosine on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.hilbert import hilbert_keys
from logtally.llm.storage import stored

#: Vectors that the borders of the ranges are taken from, at most.
BORDER_SAMPLE = 20_000
#: Vectors that a range holds at least, on average; a small table is a single range.
RANGE_VECTORS = 300
#: Vectors that one task holds.
TASK_VECTORS = 20_000


@dataclass(frozen=True)
class Ordering:
    """One Hilbert ordering: how vectors are projected, scaled and shifted, and its ranges."""

    projection: np.ndarray
    low: np.ndarray
    scale: np.ndarray
    bits: int
    borders: np.ndarray

    def keys(self, units: np.ndarray) -> np.ndarray:
        cells = np.clip((units @ self.projection - self.low) * self.scale, 0, 1) * (2**self.bits - 1)
        return hilbert_keys(cells.astype(np.int64), self.bits)

    def ranges(self, units: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.borders, self.keys(units), "right")


def fitted_orderings(sample: np.ndarray, orderings: int, ranges: int, dimensions: int = 6, bits: int = 8, seed: int = 3) -> list[Ordering]:
    """Orderings whose ranges hold about as many vectors of ``sample`` each."""
    random, out = np.random.default_rng(seed), []
    for _ in range(orderings):
        size = min(dimensions, sample.shape[1])
        projection = np.linalg.qr(random.normal(size=(sample.shape[1], size)))[0]
        seen = sample @ projection
        low, high = seen.min(axis=0), seen.max(axis=0)
        width = np.maximum(high - low, 1e-9) * 2  # the curve is shifted by up to the width of the data
        plain = Ordering(projection, low - random.random(size) * width / 2, 1 / width, bits, np.zeros(0, np.int64))
        borders = np.unique(np.quantile(plain.keys(sample), np.linspace(0, 1, ranges + 1)[1:-1], method="nearest"))
        out.append(Ordering(projection, plain.low, plain.scale, bits, borders))
    return out


def nearest_vectors(
    spark: SparkSession, embeddings: DataFrame, is_query: str = "vec_id % 50 = 0", nearest: int = 5, orderings: int = 8, ranges: int = 10
) -> DataFrame:
    """The ``nearest`` other vectors found for each query, by largest cosine.

    ``embeddings`` needs ``vec_id`` and ``embedding``, an array of numbers; ``is_query`` says which
    rows are queries, and all rows are candidates. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the cosine in double precision; ties go to the smaller id. Rows
    with a NULL id, and vectors that are NULL, zero, hold NULL or non-finite numbers or are not
    of the most common length, take no part. Rows that share an id are one vector, the best
    match of any. An empty table gives an empty table.

    ``ranges`` and ``orderings`` set how much of the table a query sees; there are fewer ranges
    if they would hold under 300 vectors each, so that a query sees all of a small table. Vectors without any
    structure need most of it to reach a recall of 0.9; clustered ones far less.
    """
    vectors = F.col("embedding").cast("array<double>")
    good = (
        embeddings.select(F.col("vec_id").cast("long"), vectors.alias("vector"))
        .where("vec_id IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0")
        .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0))
        .select("vec_id", "vector", F.expr(is_query).alias("query"))
    )
    usual = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if usual is None:
        return spark.createDataFrame([], schema)
    good = good.where(F.size("vector") == usual.n)
    sample = _units(np.array([r.vector for r in good.select("vector").limit(BORDER_SAMPLE).collect()]))
    fitted = fitted_orderings(sample, orderings, max(1, min(ranges, usual["count"] // RANGE_VECTORS)))
    ranged = stored(spark, good.mapInArrow(lambda batches: _ranged(batches, fitted), "vec_id long, vector array<double>, query boolean, at array<int>"), "vector-search")
    placed = ranged.select("vec_id", "vector", "query", F.posexplode("at").alias("ordering", "range"))
    # A range that holds more than a task should is dealt into parts; its queries see each of them.
    parts = placed.groupBy("ordering", "range").agg(F.ceil(F.count("*") / TASK_VECTORS).cast("int").alias("parts"))
    held = placed.join(parts, ["ordering", "range"]).select(
        "ordering", "range", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int").alias("part"), F.lit(False).alias("asks"), "vec_id", "vector"
    )
    asked = (
        placed.where("query")
        .withColumn("range", F.explode(F.array(F.col("range") - 1, F.col("range"), F.col("range") + 1)))
        .join(parts, ["ordering", "range"])
        .select("ordering", "range", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("asks"), "vec_id", "vector")
    )
    found = (
        held.unionByName(asked)
        .withColumn("task", F.xxhash64("ordering", "range", "part"))
        .repartition("task")
        .sortWithinPartitions("task", "asks", "vec_id")
        .select("task", "asks", "vec_id", "vector")
        .mapInArrow(lambda batches: _answers(batches, nearest), "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _ranged(batches: Iterator[pa.RecordBatch], orderings: list[Ordering]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            units = _units(_matrix(batch.column("vector")))
            at = np.column_stack([o.ranges(units) for o in orderings]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(at), pa.list_(pa.int32()))], ["vec_id", "vector", "query", "at"])


def _answers(batches: Iterator[pa.RecordBatch], nearest: int) -> Iterator[pa.RecordBatch]:
    """The best of each range for each of its queries; a range's vectors come before its queries."""
    task, ids, units = None, [], []
    for batch in batches:
        tasks, asks = batch.column("task").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
        turns = np.flatnonzero((tasks[1:] != tasks[:-1]) | (asks[1:] != asks[:-1])) + 1
        for a, b in zip([0, *turns], [*turns, len(tasks)]):
            if a == b:
                continue
            part = batch.slice(a, b - a)
            if tasks[a] != task:
                task, ids, units = tasks[a], [], []
            own, own_ids = _units(_matrix(part.column("vector"))), part.column("vec_id").to_numpy()
            if not asks[a]:
                ids.append(own_ids)
                units.append(own)
            elif ids:
                ids, units = [np.concatenate(ids)], [np.concatenate(units)]
                for k in range(0, len(own), 256):
                    yield _best(own_ids[k : k + 256], own[k : k + 256], ids[0], units[0], nearest)


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, units: np.ndarray, nearest: int) -> pa.RecordBatch:
    rough = queries @ units.T
    rough[query_ids[:, None] == ids[None, :]] = -2
    border = np.partition(rough, -min(nearest, len(ids)), axis=1)[:, -min(nearest, len(ids))]
    out = []
    for query, q, row, least in zip(query_ids, queries, rough, border):
        near = np.flatnonzero(row >= max(least - 1e-9, -1.5))
        score = np.einsum("ij,j->i", units[near], q)
        order = np.lexsort((ids[near], -score))[:nearest]
        out.append((np.full(len(order), query), ids[near][order], score[order]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])
