"""Finding documents that contain passages of a benchmark, by winnowed fingerprints.

Of the runs of ``PRINT_WORDS`` words in each window, only the one with the least hash is its
fingerprint. Neighbouring windows mostly share it, so few fingerprints stand for a text, and two
texts that share a whole window always share its fingerprint. Fingerprints that both sides have
are then extended to the whole window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.batches import bounded_slices, group_bounds
from logtally.llm.checksums import span_crcs
from logtally.llm.filters import key_filter, passes
from logtally.llm.shingles import mixed
from logtally.llm.storage import stored
from logtally.llm.words import spaced_words

#: Words in a fingerprint.
PRINT_WORDS = 5
_PLACE = np.random.Generator(np.random.PCG64(77)).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def contaminated_documents(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Which words of each document lie in passages of ``window`` words that a benchmark item also has.

    A word is a run of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z. An item
    of fewer words than ``window`` must occur whole.

    Returns one row per row of ``documents``: ``doc_id``, ``n_words``, ``n_hit`` (words in shared
    passages), ``items`` (ids of the items they are from, as sorted distinct strings) and
    ``contaminated``. NULL and texts without words are clean, on either side. An item without an id
    counts for ``n_hit`` but isn't listed. Rows that repeat an id are each judged by their own
    text. Other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    passages = stored(spark, items.mapInArrow(_item_windows(window), "item_id string, length int, print long, passage binary").distinct(), "benchmark-passages")
    shorter = sorted(r.length for r in passages.where(F.col("length") < window).select("length").distinct().collect())
    search = _document_windows(window, shorter, key_filter(passages.select(F.col("print").alias("key"))))
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stored(spark, texts.mapInArrow(search, "row long, doc_id long, n_words long, start long, length int, print long, passage binary"), "document-passages")

    same = ["print", "length", "passage"]
    shared = found.where("start IS NOT NULL").drop("doc_id", "n_words")
    hit = _words_hit(shared.join(passages, same, "left_semi"))
    sources = shared.select("row", *same).distinct().join(passages.where("item_id IS NOT NULL"), same).groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    listed = F.coalesce("items", F.array().cast("array<string>"))
    judged = found.where("start IS NULL").select("row", "doc_id", "n_words").join(hit, "row", "left").join(sources, "row", "left")
    return judged.select("doc_id", "n_words", n_hit.alias("n_hit"), listed.alias("items"), (n_hit > 0).alias("contaminated"))


def _words_hit(shared: DataFrame) -> DataFrame:
    """The words that the passages of each row cover, overlaps counted once."""
    end = F.col("start") + F.col("length")
    earlier = Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    new = end - F.greatest("start", F.coalesce(F.max(end).over(earlier), F.lit(0)))
    return shared.select("row", F.greatest(new, F.lit(0)).alias("new")).groupBy("row").agg(F.sum("new").alias("n_hit"))


def _runs(codes: np.ndarray, words: int) -> np.ndarray:
    """The hash of each run of so many words."""
    out = np.full(max(0, len(codes) - words + 1), words, np.uint64)
    for k in range(words):
        out += codes[k : k + len(out)] * _PLACE[k]
    return mixed(out)


def _window_prints(codes: np.ndarray, window: int) -> np.ndarray:
    """The fingerprint of each window of words: the least hash of the runs in it."""
    runs = _runs(codes, min(PRINT_WORDS, window))
    size = window - min(PRINT_WORDS, window) + 1
    out = runs[: max(0, len(runs) - size + 1)].copy()
    for k in range(1, size):
        np.minimum(out, runs[k : k + len(out)], out=out)
    return out


def _item_windows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            data, starts, ends, text_of = spaced_words(batch.column("text"))
            codes = span_crcs(data, starts, ends).astype(np.uint64)
            bounds = np.searchsorted(text_of, np.arange(batch.num_rows + 1))
            whole = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < window))
            for i in whole:  # an item that is shorter than a window
                a, b = bounds[i], bounds[i + 1]
                yield _passages(batch, ["item_id"], data, starts, ends, text_of, np.array([a]), int(b - a), _runs(codes[a:b], int(b - a))).drop_columns(["start"])
            prints = _window_prints(codes, window)
            first = np.flatnonzero(text_of[: len(prints)] == text_of[window - 1 :])
            yield _passages(batch, ["item_id"], data, starts, ends, text_of, first, window, prints[first]).drop_columns(["start"])

    return windows


def _document_windows(window: int, shorter: list[int], table: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            data, starts, ends, text_of = spaced_words(batch.column("text"))
            codes = span_crcs(data, starts, ends).astype(np.uint64)
            words = np.bincount(text_of, minlength=batch.num_rows)
            batch = batch.drop_columns(["text"]).append_column("n_words", pa.array(words))
            nothing = [pa.nulls(batch.num_rows, t) for t in (pa.int64(), pa.int32(), pa.int64(), pa.binary())]
            yield pa.record_batch([*batch.columns, *nothing], [*batch.schema.names, "start", "length", "print", "passage"])
            for length in (*shorter, window):
                if length == window:
                    prints = _window_prints(codes, window)
                    runs = group_bounds(prints)  # neighbouring windows with one fingerprint are looked up once
                    likely = np.repeat(passes(table, prints[runs[:-1]]), np.diff(runs))
                else:  # such a short passage may have no fingerprint, so each run of its length is looked up
                    prints = _runs(codes, length)
                    likely = passes(table, prints)
                first = np.flatnonzero(likely & (text_of[: len(prints)] == text_of[length - 1 :]))
                for i in range(0, len(first), 50_000):
                    part = first[i : i + 50_000]
                    yield _passages(batch, ["row", "doc_id", "n_words"], data, starts, ends, text_of, part, length, prints[part])

    return windows


def _passages(
    batch: pa.RecordBatch, keys: list[str], data: np.ndarray, starts: np.ndarray, ends: np.ndarray, text_of: np.ndarray, first: np.ndarray, length: int, prints: np.ndarray
) -> pa.RecordBatch:
    """Passages of ``length`` words from the words ``first`` on, each with a digest of all its bytes."""
    content = memoryview(data)
    digests = [hashlib.blake2b(content[a:b], digest_size=16).digest() for a, b in zip(starts[first], ends[first + length - 1])]
    texts = text_of[first]
    place = first - np.searchsorted(text_of, texts)
    known = [batch.column(k).take(pa.array(texts)) for k in keys]
    found = [pa.array(place), pa.repeat(pa.scalar(length, pa.int32()), len(first)), pa.array(prints.view(np.int64)), pa.array(digests, pa.binary())]
    return pa.record_batch([*known, *found], [*keys, "start", "length", "print", "passage"])
