"""Removal of lines that occur elsewhere in nearly the same words.

Lines are normalized and described by a SimHash of their short runs of bytes. Its bits are cut into
blocks: of two lines that differ in few bits, some two blocks are equal, and under these the lines
meet. The lines themselves are cut into three blocks too: one typo or changed word leaves two
of them as they are. Lines of one language have close SimHashes by chance, and the more lines, the
more such pairs. So each line also carries a sample of its longer runs: similar lines agree in most of
it, unlike ones in little. The rest are compared by the edit distance of their normalized forms,
which decides. One occurrence of each connected group stays.

How many bits an edit moves depends on the share of the runs that it touches. So nearly all lines
with one changed place meet, but of lines with a twentieth of their characters changed all over,
fewer than half. That doesn't depend on the size of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from logtally.llm.batches import bounded_slices, text_bytes, whole_groups
from logtally.llm.components import connected_components
from logtally.llm.filters import key_filter, passes
from logtally.llm.shingles import mixed, range_hashes, word_hashes
from logtally.llm.storage import stored

#: Bits of a SimHash, and how many of them similar lines differ in at most.
BITS, MOST_DIFFERENT = 112, 20
#: How many more of them short lines that share two thirds of their text may differ in, as one change moves more of theirs.
MORE_IF_SHORT = 16
#: The first bits are cut into blocks of so many bits, and each of these pairs of blocks is a key.
BLOCK_BITS = 12
BLOCK_PAIRS = np.array([(i, (i + 1) % 8) for i in range(8)])
#: Runs of so many bytes are dealt into samples by their hash; of each, two bits of the least hash are kept.
RUN_BYTES, SAMPLES = 5, 28
#: How many samples similar lines differ in at most: of unlike lines that otherwise seem close, nine in ten differ in more.
MOST_SAMPLES_DIFFERENT = 16
#: The last 24 bits of a key hold samples, so that a line under its keys takes no more room.
KEY_SHIFT = 24
#: Hashed features of a line, and lines that are described at a time.
FEATURES, LINES_AT_ONCE = 512, 2_000
#: Bytes of text whose lines are described at a time; describing them takes many times as much memory.
DESCRIBED_BYTES = 1 << 20
#: Lines of about this many bytes are described by runs of 2 bytes, twice as long ones by 3, and four times by 4.
SHORT_LINE = 80
#: Lengths that a third of a line is rounded down to, so that lines of nearly one length are cut alike.
THIRDS = np.unique((3 * 1.5 ** np.arange(48)).astype(np.int64))

_DIRECTIONS = np.random.Generator(np.random.PCG64(7)).standard_normal((FEATURES, BITS)).astype(np.float32)

#: ASCII letters in lower case, digits as 0, and everything between words but line feeds as a space.
_PLAIN = np.array([b if b == 10 or b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 48 if chr(b).isdigit() else 32 for b in range(256)], np.uint8)


def normalized(line: str) -> str:
    """Letters A-Z in lower case, every digit as 0, and one space between words."""
    return " ".join(line.encode().translate(_PLAIN.tobytes()).decode().split())


def without_repeated_lines(spark: SparkSession, documents: DataFrame, similarity: float = 0.9, min_chars: int = 2) -> DataFrame:
    """``documents`` with each line kept at its first occurrence only, by ``doc_id`` and place.

    ``documents`` needs ``doc_id`` and ``text``; all columns are kept. ``n_lines`` and ``n_removed`` are
    added, and replace columns of these names. Two lines are the same if the edit distance of
    their normalized forms is at most 1 - ``similarity`` of the longer one's length; and so on over
    further lines. Equal forms are always found; the module's description says how many of the
    others are. Lines whose normalized form has fewer than ``min_chars`` characters, such as a lone
    bracket, always stay. A NULL text stays NULL, with no lines. Rows that share an id are one
    document with several texts: a line at the same place in both stays in both. Rows
    without an id stay as they are. An empty table gives an empty table.
    """
    documents = documents.drop("n_lines", "n_removed").withColumn("text", F.col("text").cast("string"))
    texts = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = texts.mapInArrow(lambda batches: _described_lines(batches, min_chars), "doc_id long, line_no int, line long, size int, sketch binary")
    lines = stored(spark, described, "lines")
    first = F.min(F.struct("doc_id", "line_no")).alias("first")
    firsts = stored(spark, lines.groupBy("line").agg(first, F.count("*").alias("times"), F.min("size").alias("size"), F.min("sketch").alias("sketch")), "first-lines")
    same = connected_components(spark, _similar_lines(spark, texts, firsts, similarity))
    # Only lines with other occurrences matter: those of a group take its first place.
    placed = firsts.join(same, firsts.line == same.node, "left").where("node IS NOT NULL OR times > 1")
    placed = placed.select("line", "first", F.coalesce("component", "line").alias("component"))
    leads = placed.groupBy("component").agg(F.min("first").alias("lead"))
    kept = placed.join(leads, "component").select("line", "lead")
    elsewhere = (F.col("doc_id") != F.col("lead.doc_id")) | (F.col("line_no") != F.col("lead.line_no"))
    removed = lines.select("doc_id", "line_no", "line").join(kept, "line").where(elsewhere).groupBy(F.col("doc_id").alias("_l_id")).agg(F.collect_set("line_no").alias("_l_removed"))
    joined = documents.join(removed, F.col("doc_id").cast("long") == F.col("_l_id"), "left").drop("_l_id")
    counts = [StructField(c, LongType()) for c in ("n_lines", "n_removed")]
    return joined.mapInArrow(_without_removed, StructType([*documents.schema.fields, *counts]))


def _similar_lines(spark: SparkSession, texts: DataFrame, firsts: DataFrame, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` between different lines with a small edit distance, which connect all such lines that meet.

    First each line is compared with its nearest neighbours under each key. Most groups of similar
    lines are then connected. Between lines that aren't, all other pairs that meet are compared too.
    """
    sketched = firsts.where(F.col("size") * (1 - similarity) >= 1 - 1e-9).select("line", F.col("line").alias("part"), "sketch")
    pairs = stored(spark, _meeting(sketched, _close_lines(similarity, every=False)), "close-lines")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct().join(firsts, "line").select("line", "sketch", "first.*")
    # Reading the documents again costs less than moving all of them to the few lines that are wanted.
    table = key_filter(wanted.select("doc_id", "line_no").mapInArrow(_placed, "key long"))
    forms = texts.mapInArrow(_forms(table), "line long, form string").join(wanted, "line", "left_semi").dropDuplicates(["line"])
    forms = stored(spark, forms, "line-forms")
    links = stored(spark, _within_distance(pairs, forms, similarity), "line-links")
    parts = connected_components(spark, links)
    apart = wanted.join(parts, wanted.line == parts.node, "left").select("line", F.coalesce("component", "line").alias("part"), "sketch")
    others = _meeting(apart, _close_lines(similarity, every=True)).join(pairs, ["a", "b"], "left_anti")
    return links.unionByName(_within_distance(others, forms, similarity))


def _meeting(sketched: DataFrame, met: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """The pairs that ``met`` finds among the lines under each key."""
    keyed = sketched.mapInArrow(_under_keys, "key long, line long, part long, high long, low long, letters long, runs int")
    # The rows are many, so the two columns travel as one.
    dealt = keyed.withColumn("key", F.shiftleft("key", KEY_SHIFT).bitwiseOR(F.col("runs").cast("long"))).drop("runs").repartition(F.shiftright("key", KEY_SHIFT))
    apart = dealt.withColumn("runs", F.col("key").bitwiseAND((1 << KEY_SHIFT) - 1).cast("int")).withColumn("key", F.shiftright("key", KEY_SHIFT))
    return apart.sortWithinPartitions("key", "part", "line").mapInArrow(met, "a long, b long").distinct()


def _within_distance(pairs: DataFrame, forms: DataFrame, similarity: float) -> DataFrame:
    a, b = (forms.select(F.col("line").alias(x), F.col("form").alias(f"{x}_form")) for x in "ab")
    most = F.floor((1 - similarity) * F.greatest(F.length("a_form"), F.length("b_form")) + 1e-9).cast("int")
    likely = pairs.join(a, "a").join(b, "b").mapInArrow(_worth_comparing(similarity), "a long, b long, a_form string, b_form string, at_most int")
    # The distance takes time with the square of a line's length, so it is left out where its upper bound is low enough.
    return likely.where((F.col("at_most") <= most) | (F.call_function("levenshtein", "a_form", "b_form", most) >= 0)).select("a", "b")


def _lines(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The plain bytes of all texts, where their lines begin (and the last one ends), and each line's text and number.

    An empty last line is left out.
    """
    data, offsets = text_bytes(column)
    data = _PLAIN[data]
    # A line begins where a text does and after each line feed; both are word borders.
    feeds = np.flatnonzero(data == 10) + 1
    begins = np.sort(np.r_[offsets[:-1], feeds], kind="stable")
    text = np.searchsorted(offsets[:-1], begins, "right") - 1
    inside = begins < offsets[text + 1]
    begins, text = begins[inside], text[inside]
    numbers = np.searchsorted(feeds, begins, "right") - np.searchsorted(feeds, offsets[text], "right")
    return data, np.r_[begins, len(data)], text, numbers


def _line_hashes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of the words of each line and their order."""
    hashes, firsts = word_hashes(data, bounds)
    places = np.arange(len(hashes)) - np.repeat(firsts[:-1], np.diff(firsts))
    total = np.r_[np.uint64(0), np.cumsum(mixed(hashes + places.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), dtype=np.uint64)]
    return mixed(total[firsts[1:]] - total[firsts[:-1]])


def _described_lines(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """Each line that is long enough: its place, a hash of its normalized form, its length and its sketch."""
    for batch in bounded_slices(batches, "text", DESCRIBED_BYTES):
        data, bounds, text, numbers = _lines(batch.column("text"))
        whole = _line_hashes(data, bounds)
        data, bounds = _single_spaced(data, bounds)
        sizes = np.diff(np.r_[0, np.cumsum((data & 0xC0) != 0x80)][bounds])
        keep = np.flatnonzero(sizes >= max(1, min_chars))
        once, of = np.unique(whole[keep], return_index=True, return_inverse=True)[1:]  # repeated lines are described once
        sketches = line_sketches(data, bounds[keep[once]], bounds[keep[once] + 1])[of]
        columns = [
            batch.column("doc_id").take(pa.array(text[keep])),
            pa.array(numbers[keep].astype(np.int32)),
            pa.array(whole[keep].view(np.int64)),
            pa.array(sizes[keep].astype(np.int32)),
            pa.array([s.tobytes() for s in sketches], pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line_no", "line", "size", "sketch"])


def _single_spaced(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines with one space between words and none around them, and where each then begins."""
    word = (data != 32) & (data != 10)
    keep = word.copy()
    starts = np.flatnonzero(word[1:] & ~word[:-1]) + 1
    before = np.r_[0, np.cumsum(word)]
    line = np.searchsorted(bounds, starts, "right") - 1
    keep[starts[before[starts] > before[bounds[line]]] - 1] = True
    return data[keep], np.r_[0, np.cumsum(keep)][bounds]


def line_sketches(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each line, thirteen 32-bit numbers: four with its SimHash and length, six with hashes of two thirds of it, one with its letter counts and two with samples of its runs."""
    out = np.zeros((len(starts), 13), np.uint32)
    runs = np.zeros(len(data), np.uint64)
    grams = {}
    for n in range(RUN_BYTES):
        runs[: len(data) - n] |= data[n:].astype(np.uint64) << np.uint64(8 * n)
        if n:
            grams[n + 1] = mixed(runs, n)
    for i in range(0, len(starts), LINES_AT_ONCE):
        a, b = starts[i : i + LINES_AT_ONCE], ends[i : i + LINES_AT_ONCE]
        bits = np.zeros((len(a), 128), bool)
        bits[:, :BITS] = _features(grams, a, b) @ _DIRECTIONS > 0
        out[i : i + len(a), :4] = np.packbits(bits, axis=1, bitorder="little").view(np.uint32)
        out[i : i + len(a), 10] = _letter_counts(data, a, b)
        out[i : i + len(a), 11:] = _run_samples(grams[RUN_BYTES], a, b).view(np.uint32).reshape(-1, 2)
    characters = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    out[:, 3] |= np.minimum(characters[ends] - characters[starts], 65535).astype(np.uint32) << np.uint32(16)
    if len(starts):
        out[:, 4:10] = _part_hashes(data, starts, ends)
    return out


def _places(starts: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first ``times`` places from each start on, and which start each belongs to."""
    line = np.repeat(np.arange(len(starts)), times)
    return np.arange(len(line)) + np.repeat(starts - np.cumsum(times) + times, times), line


def _letter_counts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many characters of each line are in each of eight classes, modulo 16; the last byte of a character gives its class."""
    at, line = _places(starts, ends - starts)
    last = np.r_[(data[1:] & 0xC0) != 0x80, True][at]
    counts = np.bincount((line * 8 + (data[at] & 7))[last], minlength=len(starts) * 8).reshape(-1, 8)
    return ((counts & 15) << np.arange(0, 32, 4)).sum(axis=1).astype(np.uint32)


def _run_samples(runs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Two bits for each part of a line's runs: lines agree in them as far as they share their runs, and in a quarter by chance."""
    at, line = _places(starts, np.maximum(ends - starts - RUN_BYTES + 1, 0))
    least = np.full(len(starts) * SAMPLES, 1 << 32, np.int64)
    run = runs[at]
    np.minimum.at(least, line * SAMPLES + ((run >> np.uint64(32)) * np.uint64(SAMPLES) >> np.uint64(32)).astype(np.int64), (run & np.uint64(0xFFFFFFFF)).astype(np.int64))
    bits = mixed(least.view(np.uint64)).reshape(-1, SAMPLES) & np.uint64(3)
    return (bits << np.arange(0, 2 * SAMPLES, 2, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def _features(grams: dict[int, np.ndarray], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashed counts of the short runs of each line, frequent ones damped.

    The longer a line, the longer the runs, as chance makes long lines share the short ones.
    """
    sizes = ends - starts
    length = np.log2(np.maximum(sizes, 1) / SHORT_LINE)
    weights = {2: np.clip(1 - length, 0, 1), 3: np.clip(1 - np.abs(length - 1), 0, 1), 4: np.clip(length - 1, 0, 1)}
    counts = np.zeros(len(starts) * FEATURES)
    for n, weight in weights.items():
        times = np.where(weight > 0, np.maximum(sizes - n + 1, 0), 0)
        at, line = _places(starts, times)
        gram = grams[n][at]
        sign = np.where(gram >> np.uint64(63), -1.0, 1.0) * np.sqrt(weight)[line]
        counts += np.bincount(line * FEATURES + (gram & np.uint64(FEATURES - 1)).astype(np.int64), sign, len(counts))
    counts = counts.astype(np.float32).reshape(-1, FEATURES)
    return counts / np.sqrt(np.abs(counts) + np.float32(1))


def _part_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of each line without its last, its first and its middle third.

    Lines little longer than a step of ``THIRDS`` also have those of the step before, where slightly shorter lines are; others have 0 there.
    """
    sizes = ends - starts
    out = np.zeros((len(starts), 6), np.uint32)
    step = np.searchsorted(THIRDS, sizes // 3, "right") - 1
    lower = np.searchsorted(THIRDS, (sizes * 0.9).astype(np.int64) // 3, "right") - 1
    cut = []
    for column, steps, fits in ((0, step, step >= 0), (3, lower, (lower >= 0) & (lower < step))):
        a, b, third = starts[fits], ends[fits], THIRDS[steps[fits]]
        cut.append((column, fits, third, [(a, a + third), (b - third, b), (a, a + 2 * third), (b - 2 * third, b)]))
    # All ranges at once, as each call sums up the whole text.
    ranges = [r for *_, of_step in cut for r in of_step]
    hashes = range_hashes(data, *(np.concatenate(side) for side in zip(*ranges)))
    hashes = iter(np.split(hashes, np.cumsum([len(a) for a, _ in ranges])[:-1]))
    for column, fits, third, _ in cut:
        first, last, *parts = (next(hashes) for _ in range(4))
        for k, part in enumerate([*parts, first * np.uint64(3) + last]):
            out[fits, column + k] = (mixed(part + third.astype(np.uint64), k) >> np.uint64(32)) | np.uint64(1)
    return out


def _under_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line under its keys, with its SimHash, length, letter counts and samples of runs; keys of its text are odd, those of its SimHash even."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint32).reshape(-1, 13)
        both, letters = (np.ascontiguousarray(x).view(np.int64) for x in (sketch[:, :4], sketch[:, 10:12]))
        bits = np.unpackbits(np.ascontiguousarray(sketch[:, :3]).view(np.uint8), axis=1, bitorder="little").reshape(len(sketch), 8, BLOCK_BITS)
        blocks = (bits * (1 << np.arange(BLOCK_BITS))).sum(axis=2).astype(np.uint64)
        pairs = blocks[:, BLOCK_PAIRS[:, 0]] << np.uint64(20) | blocks[:, BLOCK_PAIRS[:, 1]] << np.uint64(8) | np.arange(len(BLOCK_PAIRS), dtype=np.uint64)
        of_parts, part = np.nonzero(sketch[:, 4:10])
        parts = sketch[of_parts, 4 + part].astype(np.uint64) << np.uint64(8) | (part % 3).astype(np.uint64)
        at = np.r_[np.repeat(np.arange(len(sketch)), len(BLOCK_PAIRS)), of_parts]
        keys = np.r_[mixed(pairs.ravel()) & ~np.uint64(1 << KEY_SHIFT), mixed(parts) | np.uint64(1 << KEY_SHIFT)].view(np.int64) >> KEY_SHIFT
        columns = [keys, *(batch.column(c).to_numpy()[at] for c in ("line", "part")), both[at, 0], both[at, 1], letters[at, 0], sketch[at, 12].astype(np.int32)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "line", "part", "high", "low", "letters", "runs"])


def _close_lines(similarity: float, every: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each line with others under its key that are of another part and whose SimHash, length, letters and runs are close.

    These are all later ones, or else only the next and the last one before it. So a group of similar
    lines is a chain, however large it is, and every line with a close one is in a pair.
    """

    def close_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper = np.uint64(48)
        for table in whole_groups(batches, "key", rows=200_000):
            key, line, part, high, low = (table[c].to_numpy().view(np.uint64) for c in ("key", "line", "part", "high", "low"))
            both = table["letters"].to_numpy().view(np.uint64)
            letters = (both[:, None] >> np.arange(0, 32, 4, dtype=np.uint64) & np.uint64(15)).astype(np.int8)
            runs = both >> np.uint64(32) | table["runs"].to_numpy().astype(np.uint64) << np.uint64(32)
            size, low = (low >> upper).astype(np.int64), low & np.uint64((1 << 48) - 1)
            short = np.clip(2 - size / SHORT_LINE, 0, 1) * (key & np.uint64(1))
            most = MOST_DIFFERENT + MORE_IF_SHORT * short
            # Lines of one part stand together, so each line's search begins beyond its own part.
            bounds = np.r_[0, np.flatnonzero((key[1:] != key[:-1]) | (part[1:] != part[:-1])) + 1, len(key)]
            begin, end = (np.repeat(side, np.diff(bounds)) for side in (bounds[:-1], bounds[1:]))
            for start, way in ((end, 1), (begin - 1, -1)) if not every else ((end, 1),):
                active, step = np.arange(len(key)), 0
                while len(active):
                    other = start[active] + way * step
                    inside = (other >= 0) & (other < len(key))
                    active, other = active[inside], other[inside]
                    inside = key[active] == key[other]
                    active, other = active[inside], other[inside]
                    close = np.bitwise_count(high[active] ^ high[other]).astype(np.int64) + np.bitwise_count(low[active] ^ low[other]) <= most[active]
                    # An edit changes the length by one character at most, and two of the letter counts, so no similar line is ruled out.
                    edits = (1 - similarity) * np.maximum(size[active], size[other]) + 1e-9
                    close &= np.abs(size[active] - size[other]) <= edits
                    near = np.flatnonzero(close)
                    moved = np.abs(letters[active[near]] - letters[other[near]])
                    close[near] = np.minimum(moved, 16 - moved).sum(axis=1) <= 2 * edits[near]
                    near = np.flatnonzero(close)
                    differ = runs[active[near]] ^ runs[other[near]]
                    close[near] = np.bitwise_count((differ | differ >> np.uint64(1)) & np.uint64(0x5555555555555555)) <= MOST_SAMPLES_DIFFERENT
                    if close.any():
                        a, b = line[active[close]].view(np.int64), line[other[close]].view(np.int64)
                        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
                    if not every:
                        active = active[~close]
                    step += 1

    return close_lines


def _place_keys(doc_ids: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    return mixed(mixed(doc_ids.astype(np.int64).view(np.uint64)) + numbers.astype(np.uint64))


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = _place_keys(batch.column("doc_id").to_numpy(), batch.column("line_no").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], ["key"])


def _forms(table: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The normalized forms of the lines at the places in the filter."""

    def forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            data, bounds, text, numbers = _lines(batch.column("text"))
            hit = np.flatnonzero(passes(table, _place_keys(batch.column("doc_id").to_numpy()[text], numbers)))
            found = pa.array([" ".join(data[a:b].tobytes().decode().split()) for a, b in zip(bounds[hit], bounds[hit + 1])], pa.string())
            hashes = _line_hashes(*text_bytes(found))
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), found], ["line", "form"])

    return forms


def _worth_comparing(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of forms without those that their short runs of bytes prove to be too far apart.

    An edit of a character of ``w`` bytes takes away ``w + 2`` runs of three bytes at most, and adds as
    many; of five bytes, ``w + 4``. That is much cheaper to check than the edit distance, and no similar
    pair is lost. An upper bound of the distance is added as ``at_most``.
    """

    def near(part: pa.RecordBatch, length: int, bins: int) -> np.ndarray:
        (runs, width, size), (other_runs, other_width, other_size) = (_run_counts(part.column(c), length, bins) for c in ("a_form", "b_form"))
        edits = np.floor((1 - similarity) * np.maximum(size, other_size) + 1e-9)
        return np.abs(runs - other_runs).sum(axis=1) <= 2 * (np.maximum(width, other_width) + length - 1) * edits

    def worth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1_000):
                part = batch.slice(i, 1_000)
                part = part.filter(pa.array(near(part, 3, 1 << 10)))
                # Long lines of one language share most runs of three bytes, but few of five.
                for j in range(0, part.num_rows, 100):
                    few = part.slice(j, 100)
                    few = few.filter(pa.array(near(few, 5, 1 << 13)))
                    bounds = [_distance_at_most(a, b) for a, b in zip(few.column("a_form").to_pylist(), few.column("b_form").to_pylist())]
                    yield few.append_column("at_most", pa.array(bounds, pa.int32()))

    return worth


def _distance_at_most(a: str, b: str) -> int:
    """An upper bound of the edit distance, near it if ``a`` and ``b`` differ in some places only.

    Both are cut at pairs of words that they have in the same order, and ``b`` only once. What differs in between is replaced.
    """
    ours, others = ([f"{word} " for word in form.split(" ")] for form in (a, b))
    once: dict[tuple[str, str], int] = {}
    for j, words in enumerate(zip(others, others[1:])):
        once[words] = -1 if words in once else j
    total = i_done = j_done = 0
    for i, words in enumerate([*zip(ours, ours[1:]), None]):
        i, j = (i, once.get(words, -1)) if words else (len(ours), len(others))
        if j >= j_done:
            if ours[i_done:i] != others[j_done:j]:
                x, y = "".join(ours[i_done:i]), "".join(others[j_done:j])
                start = len(commonprefix([x, y]))
                x, y = x[start:][::-1], y[start:][::-1]
                total += max(len(x), len(y)) - len(commonprefix([x, y]))
            i_done, j_done = i + 1, j + 1
    return total


def _run_counts(forms: pa.Array, length: int, bins: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each form, hashed counts of its runs of ``length`` bytes, its widest character in bytes, and its characters."""
    data, offsets = text_bytes(forms)
    form = np.repeat(np.arange(len(forms)), np.diff(offsets))
    runs = np.zeros(max(0, len(data) - length + 1), np.uint64)
    for k in range(length):
        runs |= data[k : k + len(runs)].astype(np.uint64) << np.uint64(8 * k)
    whole = form[: len(runs)] == form[length - 1 :]
    counts = np.bincount((form[: len(runs)] * bins + (mixed(runs) & np.uint64(bins - 1)).astype(np.int64))[whole], minlength=len(forms) * bins).reshape(-1, bins)
    width = np.ones(len(forms), np.int64)
    for least, size in ((0xC0, 2), (0xE0, 3), (0xF0, 4)):
        width[form[data >= least]] = size
    return counts, width, np.bincount(form[(data & 0xC0) != 0x80], minlength=len(forms))


def _without_removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_slices(batches, "text"):
        texts, counts, gone = batch.column("text").to_pylist(), [], []
        for i, removed in enumerate(batch.column("_l_removed").to_pylist()):
            parts = [] if texts[i] is None else texts[i].split("\n")
            stay = parts
            if removed and parts:
                removed = set(removed)
                stay = [p for k, p in enumerate(parts) if k not in removed]
                texts[i] = "\n".join(stay)
            counts.append(len(parts))
            gone.append(len(parts) - len(stay))
        batch = batch.drop_columns(["_l_removed"])
        batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
        yield batch.append_column("n_lines", pa.array(counts, pa.int64())).append_column("n_removed", pa.array(gone, pa.int64()))
