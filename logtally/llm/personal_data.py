"""Personal data in documents: exact formats, and scored candidates for what they miss.

Broad patterns propose candidates, which may overlap. Boosted trees score each from its own
format and from what stands around it. Those above a threshold, calibrated on rows that the
trees didn't see, are added to the matches of the exact formats.

Nobody labels the candidates by hand. The trees learn from matches of the exact formats, rewritten
where they stand as people also write them: a phone number without its plus, an address with
"(at)". Against these stand the candidates that nothing confirms, such as order numbers and dates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm.batches import bounded_slices
from logtally.llm.boosting import BoostedTrees
from logtally.llm.storage import stored

#: Share of the chosen held-out candidates that must be right.
PRECISION = 0.98
#: Steps that probabilities are rounded down to when the threshold is chosen.
SCORE_STEPS = 10_000

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
BANK_ACCOUNT = re.compile(r"[A-Z]{2}[0-9]{2}(\x20?[A-Z0-9]{4}){2,7}(\x20?[A-Z0-9]{1,3})?")
#: The order in which kinds are listed.
KINDS = ("email", "ip", "card", "phone", "likely")

#: Broad patterns: groups of digits, anything around an at sign, and bank account numbers.
CANDIDATES = (
    re.compile(r"[+(]?[0-9](?:[\x20().\-/]{0,2}[0-9]){6,}"),
    re.compile(r"[^\s@]{1,64}(?:@|\x20?[(\[]at[)\]]\x20?)[^\s@]{1,255}"),
    BANK_ACCOUNT,
)
HINTS = re.compile(r"(?i)\b(?:tel|phone|call|fax|mobile|mail|contact|address|card|visa|iban|account|konto|ssn|passport)\b")


@dataclass(frozen=True)
class Selector:
    """Fitted trees and the probability from which a candidate is taken for personal data."""

    trees: BoostedTrees
    threshold: float


def luhn_valid(digits: str) -> bool:
    """Whether the last digit checks the others, as in card numbers."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of the exact formats' matches, by kind and then by start.

    Matches of a kind are leftmost and don't overlap; one that fails its kind's test is dropped.
    """
    out = []
    if "@" in text:
        out += [("email", *m.span()) for m in _leftmost(EMAIL, text)]
    if not _DIGITS.search(text):
        return out
    for m in ADDRESS.finditer(text):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m.group().split(".")):
            out.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn_valid(digits):
            out.append(("card", *m.span()))
    if "+" in text:
        out += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdecimal() for c in m.group()) <= 15]
    return out


_DIGITS = re.compile(r"[0-9]")
_EMAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]+\Z")


def _leftmost(pattern: re.Pattern, text: str) -> Iterator[re.Match]:
    """The matches of ``EMAIL``, tried only where a name ends in an at sign."""
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in _NAME_CHARACTERS:
            begin -= 1
        if begin < at and (m := pattern.match(text, begin)):
            yield m
            done = m.end()
        at = text.find("@", max(at + 1, done))


_NAME_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def candidates(text: str) -> list[tuple[int, int]]:
    """Spans that any of the broad patterns proposes, in order and without repeats."""
    if not _DIGITS.search(text) and "@" not in text and "at" not in text:
        return []
    return sorted({m.span() for p in CANDIDATES for m in p.finditer(text)})


def features(text: str, start: int, end: int) -> list[float]:
    """A candidate's format, and what stands around it."""
    span, before, after = text[start:end], text[max(0, start - 24) : start], text[end : end + 8]
    n = end - start
    groups = re.findall(r"[0-9]+", span)
    digits = sum(map(len, groups))
    return [
        n,
        digits,
        digits / n,
        len(groups),
        max(map(len, groups), default=0),
        min(map(len, groups), default=0),
        sum(c.isupper() for c in span) / n,
        span.count("."),
        span.count("-"),
        span.count(" "),
        span.count("("),
        span.startswith("+"),
        "@" in span,
        span.rpartition("@")[2].count("."),
        len(before) - len(before.rstrip()),
        before[-1:].isalnum(),
        before.rstrip()[-1:] in ("=", ":", "#"),
        before[-1:] in ('"', "'"),
        after[:1].isalnum(),
        HINTS.search(before) is not None,
    ]


def valid_account(span: str) -> bool:
    """Whether a candidate is a bank account number whose checksum is right."""
    plain = span.replace(" ", "")
    return bool(BANK_ACCOUNT.fullmatch(span)) and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def rewritten(kind: str, span: str) -> list[str]:
    """A mail address or phone number in forms that the exact formats miss; none for other kinds."""
    if kind == "email":
        return [span.replace("@", at) for at in (" (at) ", "(at)", " [at] ", "[at]")]
    if kind == "phone":
        plain = span[1:]
        return [plain, "00" + plain, re.sub(r"[^0-9]+", " ", plain), re.sub(r"[^0-9]+", "-", plain)]
    return []


def labelled_candidates(text: str) -> Iterator[tuple[list[float], bool]]:
    """Features of candidates that the exact formats miss, and whether they are personal data."""
    spans = exact_spans(text)
    for a, b in _untouched(text, spans):
        yield features(text, a, b), valid_account(text[a:b])
    for kind, start, end in spans:
        forms = rewritten(kind, text[start:end])
        if not forms:
            continue
        form = forms[(start + end) % len(forms)]
        before = text[max(0, start - 40) : start]
        near = before + form + text[end : end + 40]
        here, there = len(before), len(before) + len(form)
        yield from ((features(near, a, b), True) for a, b in _untouched(near, exact_spans(near)) if a <= here and there <= b)


def fitted_selector(documents: DataFrame) -> Selector | None:
    """Trees fitted on all candidates of ``documents``; None if they hold no personal data to learn from.

    A quarter of the candidates is held out, and all of these calibrate the threshold.
    """
    spark = documents.sparkSession

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            # The text itself decides what is held out, wherever Spark puts it.
            rows = [(*r, (crc32(t.encode()) + i) % 4 == 3) for t in batch.column("text").to_pylist() if t for i, r in enumerate(labelled_candidates(t))]
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.list_(pa.float64()), pa.bool_(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays(columns, ["features", "label", "held"])

    found = documents.select(F.col("text").cast("string")).mapInArrow(described, "features array<double>, label boolean, held boolean")
    found = stored(spark, found, "personal-data-candidates")
    kinds = {(r.held, r.label) for r in found.select("held", "label").distinct().collect()}
    if not {(True, True), (False, True), (False, False)} <= kinds:
        return None
    trees = BoostedTrees().fit(spark, found.where("NOT held"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                features = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
                steps = np.floor(trees.probability(features) * SCORE_STEPS).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(steps), batch.column("label")], ["step", "label"])

    steps = found.where("held").mapInArrow(scored, "step long, label boolean").groupBy("step").agg(F.count("*").alias("taken"), F.count_if("label").alias("right"))
    step, taken, right = np.array(steps.orderBy(F.desc("step")).collect()).T
    enough = np.flatnonzero(right.cumsum() >= PRECISION * taken.cumsum())
    return Selector(trees, float(step[enough[-1]] / SCORE_STEPS)) if len(enough) else None


def personal_data(documents: DataFrame, selector: Selector | None) -> DataFrame:
    """The spans of personal data in each document.

    ``documents`` needs ``doc_id`` and ``text``. Returns one row per input row: ``doc_id`` and
    ``found``, an array of ``kind``, ``start`` and ``end`` (characters, end exclusive) by kind and
    then start. Matches of the exact formats are always there; candidates that the selector
    takes and that touch none of them are of the kind ``likely``. NULL and empty texts have
    none. An empty table gives an empty table.
    """

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in bounded_slices(batches, "text"):
            found = []
            for text in batch.column("text").to_pylist():
                spans = exact_spans(text or "")
                if selector is not None and text:
                    spans += [("likely", a, b) for a, b in _added(text, spans, selector)]
                found.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "found"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        searched, "doc_id long, found array<struct<kind:string,start:int,end:int>>"
    )


def _untouched(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Candidates that touch none of the exact formats' matches."""
    return [(a, b) for a, b in candidates(text) if not any(a < d and c < b for _, c, d in spans)]


def _added(text: str, spans: list[tuple[str, int, int]], selector: Selector) -> list[tuple[int, int]]:
    free = _untouched(text, spans)
    if not free:
        return []
    scores = selector.trees.probability(np.array([features(text, a, b) for a, b in free], float))
    out: list[tuple[int, int]] = []
    for k in sorted(range(len(free)), key=lambda k: (-scores[k], free[k])):
        if scores[k] >= selector.threshold and not any(free[k][0] < b and a < free[k][1] for a, b in out):
            out.append(free[k])
    return sorted(out)
