"""Removal of every byte that repeats an earlier passage of a given length.

Equal windows of ``length`` bytes contain the same anchor: of their short substrings, the one
with the smallest hash. Neighbouring windows mostly share it, so that a text falls into runs of
windows with one anchor, and equal windows can only lie in runs with equal anchors. Runs that
equal an earlier one repeat as a whole. What is left are different runs with one anchor, which
may still share some windows.

Those are sorted by breadth-first backward extension, as on a Burrows-Wheeler transform: all
places whose next n bytes are equal form an interval. Putting the byte before each place in
front divides every interval into those of n + 1 bytes. Intervals of one place are dropped, and
after ``length`` steps what is left are the repeated windows.

A line that many different texts share gives one such run for each of them. The windows of so crowded
an anchor don't go to one task: Spark deals them out by a hash of their bytes, which keeps equal
ones together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.batches import bounded_slices, text_bytes, whole_groups
from logtally.llm.shingles import mixed, powers
from logtally.llm.storage import stored

#: Bytes of an anchor.
ANCHOR = 32
#: Windows in a run at most, so that a run's text is short even where one byte repeats.
RUN_WINDOWS = 1_024
#: Windows of one anchor that a task sorts at once at most.
CROWD = 1_000_000

_BYTE = np.random.Generator(np.random.PCG64(91)).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0xD6E8FEB86659FD93


def without_repeated_passages(spark: SparkSession, documents: DataFrame, length: int = 100, crowd: int = CROWD) -> DataFrame:
    """Each document's text without the bytes that repeat an earlier passage.

    ``documents`` needs ``doc_id`` and ``text``, taken as UTF-8 bytes. A byte goes if a string of
    ``length`` bytes that covers it also starts earlier: in a document with a smaller id, or
    further to the front of the same one. Strings don't cross documents, may overlap, and are
    judged on the texts as given. Returns one row per input row: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (unbroken runs of removed bytes) and ``kept``, the remaining bytes,
    which may cut a character. NULL counts as empty text. Of rows that share an id, equal
    places count as one, so that an exact repeat of a row changes nothing. Rows without an id
    stay whole. An empty table gives an empty table. ``crowd`` bounds a task's memory and changes no
    result: anchors with more windows in different runs are spread over tasks.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    runs = (
        texts.where("doc_id IS NOT NULL")
        .mapInArrow(lambda batches: _runs(batches, length), "anchor long, content long, doc_id long, start int, windows int, again boolean")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "content", "doc_id", "start")
        .mapInArrow(_met_runs, "anchor long, doc_id long, start int, windows int, repeated boolean")
    )
    met = stored(spark, runs, "repeated-passages")
    different = met.where("NOT repeated")
    crowded = different.groupBy("anchor").agg(F.sum("windows").alias("all")).where(F.col("all") > crowd).select("anchor", F.lit(True).alias("crowded"))
    open_runs = different.join(crowded, "anchor", "left").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "windows", "crowded")).alias("runs"))
    parts = (
        texts.join(open_runs, "doc_id")
        .select("doc_id", F.col("text").cast("binary").alias("bytes"), F.explode("runs").alias("run"))
        .select("run.anchor", "doc_id", "run.start", F.expr(f"substring(bytes, run.start + 1, run.windows + {length - 1})").alias("part"), "run.crowded")
    )
    parts = stored(spark, parts, "repeated-passages")
    sorted_out = (
        parts.where("crowded IS NULL")
        .drop("crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "start")
        .mapInArrow(lambda batches: _repeated_windows(batches, length), "doc_id long, start int, windows int")
    )
    dealt_out = (
        parts.where("crowded")
        .mapInArrow(lambda batches: _single_windows(batches, length), "anchor long, content long, doc_id long, start int, windows int, again boolean")
        .repartition("anchor", "content")
        .sortWithinPartitions("anchor", "content", "doc_id", "start")
        .mapInArrow(_met_runs, "anchor long, doc_id long, start int, windows int, repeated boolean")
        .where("repeated")
        .select("doc_id", "start", "windows")
    )
    repeats = (
        met.where("repeated")
        .select("doc_id", "start", "windows")
        .unionByName(sorted_out)
        .unionByName(dealt_out)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "windows")).alias("repeats"))
    )
    return texts.join(repeats, "doc_id", "left").mapInArrow(
        lambda batches: _remaining(batches, length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def _slid(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The smallest or largest value of every ``width`` neighbouring ones."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[: len(values) - step], values[step:])
        done += step
    return values


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    names = ["anchor", "content", "doc_id", "start", "windows", "again"]
    short = min(ANCHOR, length)
    for batch in bounded_slices(batches, "text", 2 << 20):
        data, offsets = text_bytes(batch.column("text"))
        if len(data) < length:
            continue
        sums = np.r_[np.uint64(0), np.cumsum(_BYTE[data] * powers(len(data), _BASE), dtype=np.uint64)]
        inverse = powers(len(data), pow(_BASE, -1, 1 << 64))
        hashes = mixed((sums[short:] - sums[:-short]) * inverse[: len(data) - short + 1])
        least = _slid(hashes, length - short + 1, np.minimum)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
        inside = np.arange(len(least)) + length <= offsets[text + 1]
        turn = np.r_[True, (least[1:] != least[:-1]) | (text[1:] != text[:-1])]
        starts = np.flatnonzero(turn & inside)
        stops = np.minimum(np.r_[np.flatnonzero(turn)[1:], len(least)][np.cumsum(turn)[starts] - 1], offsets[text[starts] + 1] - length + 1)
        while (stops - starts).max(initial=0) > RUN_WINDOWS:
            long = stops - starts > RUN_WINDOWS
            starts, stops = np.r_[starts, starts[long] + RUN_WINDOWS], np.r_[np.where(long, starts + RUN_WINDOWS, stops), stops[long]]
        if not len(starts):
            continue
        # A run in which the anchor occurs twice may repeat windows of its own.
        anchor = least[starts]
        tops = _slid(np.r_[np.zeros(length - short, np.uint64), least, np.zeros(length - short, np.uint64)], length - short + 1, np.maximum)
        places = np.flatnonzero(hashes == tops)
        first, last = np.searchsorted(places, starts), np.searchsorted(places, stops + length - short)
        count = np.zeros(len(starts), int)
        for k in range(8):
            at = np.minimum(first + k, len(places) - 1)
            count += (first + k < last) & (hashes[places[at]] == anchor)
        content = mixed((sums[stops + length - 1] - sums[starts]) * inverse[starts] + (stops - starts).astype(np.uint64))
        owner = text[starts]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(anchor.view(np.int64)),
                pa.array(content.view(np.int64)),
                batch.column("doc_id").take(pa.array(owner)),
                pa.array((starts - offsets[owner]).astype(np.int32)),
                pa.array((stops - starts).astype(np.int32)),
                pa.array((count > 1) | (last - first > 8)),
            ],
            names,
        )


def _met_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs that equal an earlier one, and the first of each kind where an anchor has several.

    Rows come sorted and are compared with the row before, so nothing of a group is held but
    its last row.
    """
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in batch.schema.names}
        if held is not None:
            columns = {n: np.r_[held[n], c] for n, c in columns.items()}
        anchor, content = columns["anchor"], columns["content"]
        new = np.r_[True, (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])]
        firsts = np.flatnonzero(new)
        together = anchor[firsts[1:]] == anchor[firsts[:-1]]
        several = columns["again"][firsts] | np.r_[False, together] | np.r_[together, False]
        if held is not None:
            several[0] |= held["several"][0]
        # The last kind's first row waits for what follows; it was given out if it had to be.
        lead = firsts[np.cumsum(new) - 1]
        later = ~new & ((columns["doc_id"] != columns["doc_id"][lead]) | (columns["start"] != columns["start"][lead]))
        keep = np.r_[firsts[:-1][several[:-1]], np.flatnonzero(later)]
        yield _met_batch(columns, keep, ~new[keep])
        last = firsts[-1]
        held = {n: c[last : last + 1] for n, c in columns.items() if n != "several"} | {"several": several[-1:]}
        columns = held
    if held is not None and held["several"][0]:
        yield _met_batch(held, np.array([0]), np.array([False]))


def _met_batch(columns: dict[str, np.ndarray], rows: np.ndarray, repeated: np.ndarray) -> pa.RecordBatch:
    names = ["anchor", "doc_id", "start", "windows"]
    return pa.RecordBatch.from_arrays([*[pa.array(columns[n][rows]) for n in names], pa.array(repeated)], [*names, "repeated"])


def repeated_places(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``data`` whose next ``length`` bytes occur more than once, with their interval.

    ``ends`` are the ends of the texts in ``data``; a string doesn't cross them.
    """
    begins = np.r_[0, ends[:-1]]
    floor = np.repeat(begins, ends - begins)
    # A place is the end of a string that grows to the front, and has to find room for all of it.
    places = np.arange(1, len(data) + 1)
    places = places[places - length >= floor]
    group = np.zeros(len(places), np.int64)
    for step in range(1, length + 1):
        before = data[places - step]
        order = np.argsort(before, kind="stable")
        places, group, before = places[order], group[order], before[order]
        new = np.r_[True, (before[1:] != before[:-1]) | (group[1:] != group[:-1])]
        alone = new & np.r_[new[1:], True]
        group = np.cumsum(new)[~alone]
        places = places[~alone]
        if not len(places):
            break
    return places - length, group


def _repeated_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "anchor", rows=4_000):
        data, offsets = text_bytes_of_binary(table["part"])
        ids, starts = table["doc_id"].to_numpy(), table["start"].to_numpy()
        places, group = repeated_places(data, offsets[1:], length)
        part = np.searchsorted(offsets, places, "right") - 1
        at = starts[part] + places - offsets[part]
        order = np.lexsort((at, ids[part], group))
        group, doc, at = group[order], ids[part][order], at[order]
        first = np.r_[True, group[1:] != group[:-1]][: len(group)]
        # The earliest place stays, under whichever run it was found.
        lead = np.flatnonzero(first)[np.cumsum(first) - 1] if len(group) else np.zeros(0, int)
        later = (doc != doc[lead]) | (at != at[lead])
        doc, at = doc[later], at[later]
        order = np.lexsort((at, doc))
        doc, at = doc[order], at[order]
        new = np.r_[True, (doc[1:] != doc[:-1]) | (at[1:] > at[:-1] + 1)][: len(doc)]
        begin = np.flatnonzero(new)
        end = np.r_[begin[1:], len(doc)] - 1 if len(begin) else begin
        yield pa.RecordBatch.from_arrays([pa.array(doc[begin]), pa.array(at[begin].astype(np.int32)), pa.array((at[end] - at[begin] + 1).astype(np.int32))], ["doc_id", "start", "windows"])


def _single_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Every window of the given parts as a run of its own."""
    for batch in bounded_slices(batches, "part", 1 << 20):
        data, offsets = text_bytes_of_binary(batch.column("part"))
        if len(data) < length:
            continue
        sums = np.r_[np.uint64(0), np.cumsum(_BYTE[data] * powers(len(data), _BASE), dtype=np.uint64)]
        content = mixed((sums[length:] - sums[:-length]) * powers(len(data), pow(_BASE, -1, 1 << 64))[: len(data) - length + 1])
        places = np.arange(len(content))
        part = np.searchsorted(offsets, places, "right") - 1
        inside = places + length <= offsets[part + 1]
        places, part = places[inside], part[inside]
        starts = batch.column("start").to_numpy(zero_copy_only=False)[part] + places - offsets[part]
        rows = pa.array(part)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("anchor").take(rows),
                pa.array(content[places].view(np.int64)),
                batch.column("doc_id").take(rows),
                pa.array(starts.astype(np.int32)),
                pa.array(np.ones(len(places), np.int32)),
                pa.array(np.zeros(len(places), bool)),
            ],
            ["anchor", "content", "doc_id", "start", "windows", "again"],
        )


def text_bytes_of_binary(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values as one byte array, and the offset at which each begins."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.uint8), np.r_[0, np.cumsum([len(v) for v in values], dtype=np.int64)]


def _remaining(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in bounded_slices(batches, "text"):
        rows = []
        for text, repeats in zip(batch.column("text").to_pylist(), batch.column("repeats")):
            data = np.frombuffer(text.encode(), np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            if repeats.is_valid:
                starts, windows = (repeats.values.field(n).to_numpy() for n in ("start", "windows"))
                fits = starts + windows + length - 1 <= len(data)  # rows that share an id may differ in length
                np.add.at(change, starts[fits], 1)
                np.add.at(change, starts[fits] + windows[fits] + length - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + bool(len(gone) and gone[0])
            rows.append((len(data), int(np.count_nonzero(gone)), int(spans), data[~gone].tobytes()))
        columns = list(zip(*rows))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        )
