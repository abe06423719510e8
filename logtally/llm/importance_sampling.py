"""Drawing the documents that look most like a target text, by hashed word features."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.batches import bounded_slices
from logtally.llm.checksums import span_crcs
from logtally.llm.storage import stored
from logtally.llm.words import spaced_words

#: Features whose checksums are computed in one go.
FEATURES_AT_ONCE = 500_000


def importance_sample(
    spark: SparkSession, documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest_run: int = 1, buckets: int = 10_000, seed: int = 2024
) -> DataFrame:
    """``percent`` per cent of the documents, drawn by how much likelier their words are in ``target``.

    A word is a run of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z. The
    features of a text are its runs of 1 to ``longest_run`` words, counted by the CRC-32 of their
    bytes modulo ``buckets``. Each bucket has a gain, the logarithm of its share in ``target`` over
    that in ``documents`` (both with 1 added to all counts), in thousandths and rounded down. A
    document's ``weight`` is the mean gain of its features, rounded down. Adding noise that
    depends only on ``seed`` and the id gives its ``score``; the highest scores are then a sample
    without replacement in which the chances follow the weights.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row. Documents of
    ``least_words`` words or more take part; the drawn ones are ranked from 1, by score and then
    by smaller id, and the others have no rank. NULL counts as empty text, with weight 0; an
    empty target still has its share of 1 in each bucket. Rows that repeat an id are scored each for
    itself. Only ``buckets`` counts of each side reach the driver, whatever the size of the tables.
    """
    here, there = (_bucket_counts(t, longest_run, buckets) for t in (documents, target))
    gains = _gains(here, there)
    texts = documents.select("doc_id", "text")
    scored = stored(spark, texts.mapInArrow(_scorer(gains, longest_run, seed), "doc_id long, n_words long, n_features long, weight long, score long"), "importance-scores")
    return _ranked(scored, percent, least_words)


def _features(texts: pa.Array, longest_run: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Features of several texts, in parts: their number of words, the place of each one's text, and its checksum."""
    data, starts, ends, text_of = spaced_words(texts)
    for size in range(1, longest_run + 1):
        for shift in range(size):  # every size-th run, as these don't overlap
            first = np.arange(shift, len(starts) - size + 1, size)
            first = first[text_of[first] == text_of[first + size - 1]]
            for i in range(0, len(first), FEATURES_AT_ONCE):
                part = first[i : i + FEATURES_AT_ONCE]
                yield size, text_of[part], span_crcs(data, starts[part], ends[part + size - 1])


def _bucket_counts(texts: DataFrame, longest_run: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in bounded_slices(batches, "text"):
            for _, _, crcs in _features(batch.column("text"), longest_run):
                counts += np.bincount(crcs % buckets, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def _gains(here: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over its share here."""
    all_here, all_there, n = float(here.sum()), float(there.sum()), len(here)
    ratio = lambda s, t: ((t + 1.0) * (all_here + n)) / ((s + 1.0) * (all_there + n))
    return np.array([math.floor(1000 * math.log(ratio(float(s), float(t)))) for s, t in zip(here, there)], np.int64)


def _scorer(gains: np.ndarray, longest_run: int, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            words, features, total = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            for size, text_of, crcs in _features(batch.column("text"), longest_run):
                found = np.bincount(text_of, minlength=batch.num_rows)
                features += found
                words += found * (size == 1)
                total += np.bincount(text_of, gains[crcs % len(gains)], batch.num_rows).astype(np.int64)
            weight = total // np.maximum(features, 1)
            ids = batch.column("doc_id").cast(pa.int64())
            noise = np.array([_noise(seed, i) for i in ids.to_pylist()], np.int64)
            yield pa.record_batch([ids, *map(pa.array, (words, features, weight, weight + noise))], ["doc_id", "n_words", "n_features", "weight", "score"])

    return scored


def _noise(seed: int, doc_id: int | None) -> int:
    """A draw from the standard Gumbel distribution, in thousandths and rounded down."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def _ranked(scored: DataFrame, percent: int, least_words: int) -> DataFrame:
    """Scores with the ranks of the drawn documents.

    Scores are whole numbers in a narrow range, and the noise spreads the documents over them. So
    the number of documents above each score is a running sum over a short table, and only
    documents of equal score are sorted by id.
    """
    scored = scored.withColumn("takes_part", F.col("n_words") >= least_words)
    levels = scored.where("takes_part").groupBy("score").agg(F.count("*").alias("n"))
    above = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select(F.lit(True).alias("takes_part"), "score", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("above"), F.sum("n").over(Window.partitionBy()).alias("all"))
    among_equals = F.row_number().over(Window.partitionBy("takes_part", "score").orderBy(F.col("doc_id").asc_nulls_last()))
    rank = F.col("above") + F.col("among_equals")
    drawn = rank <= F.floor(F.col("all") * percent / 100)
    ranked = scored.withColumn("among_equals", among_equals).join(levels, ["takes_part", "score"], "left")
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(drawn, rank).alias("rank"))
