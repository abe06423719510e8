"""Packing of token sequences into fixed-length training sequences with little padding.

Only the histogram of piece lengths decides the packing: it has at most one entry for each
length, however many documents there are. Lengths are placed longest first, each into the
shortest open sequences while it fits there, and for many pieces of that length at once. The
resulting patterns are then joined back to the pieces by their rank among the pieces of equal
length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.batches import bounded_slices
from logtally.llm.bpe import word_encoder
from logtally.llm.storage import stored

#: Parts into which the pieces of one length are dealt for ranking.
RANK_PARTS = 256


def packing_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """How many sequences of which lengths hold all pieces of ``histogram`` (length: count).

    Longest lengths first, each piece goes into the shortest sequence there is, or into a new one
    if it doesn't fit there.
    """
    open_patterns: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    rooms: list[int] = []  # the negative room of each kind of open sequence, as a heap

    def put(count: int, pattern: tuple[int, ...]) -> None:
        room = capacity - sum(pattern)
        if not open_patterns[room]:
            heappush(rooms, -room)
        open_patterns[room].append((count, pattern))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left and rooms and -rooms[0] >= length:
            room = -rooms[0]
            count, pattern = open_patterns[room].pop()
            if not open_patterns[room]:
                heappop(rooms)
            used = min(count, left)
            if count > used:
                put(count - used, pattern)
            put(used, (*pattern, length))
            left -= used
        # A new sequence stays the shortest one until it is full.
        each = capacity // length
        if left >= each:
            put(left // each, (length,) * each)
        if left % each:
            put(1, (length,) * (left % each))
    return [p for room in sorted(open_patterns) for p in open_patterns[room]]


def packed(spark: SparkSession, documents: DataFrame, tokenizer_json: str, end_id: int = 2, capacity: int = 4096) -> DataFrame:
    """Where the tokens of each document lie in sequences of ``capacity`` tokens.

    ``documents`` needs ``doc_id`` and ``text``. A document is its token ids followed by
    ``end_id``, so a NULL or empty text is that id alone. It is cut into pieces of
    ``capacity`` tokens and a rest. Returns one row per piece: ``doc_id``, ``start`` and
    ``length`` within the document, ``ids_crc32`` of the piece's ids (little-endian unsigned
    32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence, and
    ``padded_length``: what the sequence is padded to, which is its own length if that is a
    power of two, and else ``capacity``. Repeated rows are packed as often as they occur. An
    empty table gives an empty table.
    """
    pieces = stored(
        spark,
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            lambda batches: _pieces(batches, tokenizer_json, end_id, capacity),
            "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int",
        ),
        "packing",
    )
    # The counts of each length and part; at most capacity times RANK_PARTS rows.
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("pieces"))
    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    firsts = counts.select("length", "part", F.coalesce(before, F.lit(0)).alias("first"))
    histogram = {r.length: r.pieces for r in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    places = spark.createDataFrame(
        _places(packing_patterns(histogram, capacity)),
        "length long, rank_from long, sequences long, slots long, sequence_from long, offset_from long, filled long",
    )
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")) - 1
    ranked = pieces.withColumn("rank", rank).join(firsts, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("first"))
    # A length's places are few and ordered: the piece's is the last that begins at or before its rank.
    by_length = places.groupBy("length").agg(
        F.sort_array(F.collect_list(F.struct("rank_from", "sequences", "slots", "sequence_from", "offset_from", "filled"))).alias("places")
    )
    place = F.element_at(F.filter("places", lambda p: p.rank_from <= F.col("rank")), -1)
    within = F.col("rank") - F.col("place.rank_from")
    power_of_two = F.expr("place.filled & (place.filled - 1)") == 0
    return (
        ranked.join(F.broadcast(by_length), "length")
        .withColumn("place", place)
        .select(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            (F.col("place.sequence_from") + F.expr("(rank - place.rank_from) div place.slots")).alias("sequence_id"),
            (F.col("place.offset_from") + within % F.col("place.slots") * F.col("length")).alias("offset"),
            F.when(power_of_two, F.col("place.filled")).otherwise(F.lit(capacity).cast("long")).alias("padded_length"),
        )
    )


def _places(patterns: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, ...]]:
    """For each pattern and length in it, which ranks of that length it takes and where they lie."""
    taken: dict[int, int] = defaultdict(int)
    out, sequence = [], 0
    for count, pattern in patterns:
        offset = 0
        for length in sorted(set(pattern), reverse=True):
            slots = pattern.count(length)
            out.append((length, taken[length], count, slots, sequence, offset, sum(pattern)))
            taken[length] += count * slots
            offset += slots * length
        sequence += count
    return out


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(tokenizer_json)
    end = end_id.to_bytes(4, "little")
    for batch in bounded_slices(batches, "text"):
        rows = []
        for doc_id, words in zip(batch.column("doc_id").to_pylist(), encoder.lookup([t or "" for t in batch.column("text").to_pylist()])):
            ids = b"".join(map(encoder.known.__getitem__, words)) + end
            total = len(ids) // 4
            for start in range(0, total, capacity):
                piece = ids[4 * start : 4 * (start + capacity)]
                rows.append((doc_id, start, len(piece) // 4, crc := crc32(piece), total, (crc ^ (doc_id or 0)) % RANK_PARTS))
        columns = list(zip(*rows))
        kinds = [pa.int64()] * 5 + [pa.int32()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part"])
