"""How the wording of each source differs from the other sources of its language.

Each partition folds whole documents into stripes: for every term, the documents that hold it
and its occurrences, by source. Spark merges the stripes by term. The merged stripes hold all
that the divergences need, so no document is read twice.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.batches import bounded_slices
from logtally.llm.storage import stored

#: A task passes its stripes on when they have this many counts, so that its memory is bounded.
HELD_COUNTS = 400_000
#: More than the occurrences that a task can hold.
ONE_DOCUMENT = 1 << 40
#: Long texts are split into terms by pieces of about this many bytes.
PIECE_BYTES = 1 << 20
#: The stripe of this term, which no text has, says which sources there are.
NO_TERM = ""

#: ASCII letters as a-z, bytes of other characters as they are, and all else as spaces.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

_STRIPES = "lang string, term string, source string, documents long, occurrences long"


def source_divergences(spark: SparkSession, documents: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """What sets each source of a language apart, as whole numbers in billionths.

    A term is a run of letters; A-Z count as a-z, and every character beyond ASCII is a letter.
    A language keeps the terms that at least ``least_documents`` of its documents hold. Within a
    source or a whole language, a kept term has the share ``p = 1 + floor(10^9 (count + 2) / (N + 2V))``,
    for ``V`` kept terms with ``N`` occurrences. Two shares diverge by ``floor((p - q)^2 / (p + q))``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` has each
    other source of the language, with the divergences of all kept terms added up. Part ``term`` has
    the ``top_terms`` terms that the source uses more than its language does and that diverge
    most. Ranks begin at 1 in each part of each source; equal values go by item.

    NULL in ``text``, ``lang`` or ``source`` counts as empty text, repeated rows count as often
    as they occur, and other columns are ignored. A source without terms still has its pairs.
    An empty table gives an empty result.
    """
    counts = stored(spark, _kept_counts(documents, least_documents), "source-counts")
    sources = stored(spark, _source_totals(counts), "source-totals")
    kept = counts.where(F.col("term") != NO_TERM).join(sources, ["lang", "source"])
    kept = kept.withColumn("p", _share(F.col("n"), "total"))
    value = F.col("value").desc()
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(value, "item")).alias("rank")
    pairs = _pair_values(kept, sources).select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank)
    terms = _term_values(kept).select("lang", "source", F.lit("term").alias("part"), "item", "value", rank)
    return pairs.unionByName(terms.where(F.col("rank") <= top_terms))


def _kept_counts(documents: DataFrame, least_documents: int) -> DataFrame:
    """Occurrences ``n`` of each kept term in each source that has it, and ``n_lang`` in all of them.

    Each source also has a row for NO_TERM, with no occurrences.
    """
    texts = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    stripes = texts.mapInArrow(_folded, _STRIPES)
    # Both groupings need the same rows together, so they share this one shuffle.
    merged = stripes.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("n"))
    whole = merged.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n_lang"), F.collect_list(F.struct("source", "n")).alias("stripe"))
    kept = whole.where((F.col("documents") >= least_documents) | (F.col("term") == NO_TERM))
    return kept.select("lang", "term", "n_lang", F.inline("stripe"))


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stripes: dict[str, dict[bytes, dict[str, int]]] = {}
    held = 0
    for batch in bounded_slices(batches, "text"):
        for text, lang, source in zip(*[batch.column(c).to_pylist() for c in ("text", "lang", "source")]):
            held += _fold(stripes.setdefault(lang, {}), source, _terms(text))
            if held >= HELD_COUNTS:
                yield from _rows(stripes)
                stripes, held = {}, 0
    yield from _rows(stripes)


def _fold(stripes: dict[bytes, dict[str, int]], source: str, terms: Counter) -> int:
    """Add one document to the stripes of its language; returns how many counts are new.

    One number holds both counts of a source: its documents in units of ``ONE_DOCUMENT``, and
    below them the occurrences.
    """
    new = 0
    for term, n in terms.items():
        stripe = stripes.get(term)
        if stripe is None:
            stripes[term] = {source: n + ONE_DOCUMENT}
            new += 1
        elif source in stripe:
            stripe[source] += n + ONE_DOCUMENT
        else:
            stripe[source] = n + ONE_DOCUMENT
            new += 1
    return new


def _terms(text: str) -> Counter:
    plain = text.encode().translate(TERM_BYTES)
    terms = Counter({NO_TERM.encode(): 0})
    start = 0
    while start < len(plain):
        end = plain.find(b" ", start + PIECE_BYTES)
        end = len(plain) if end < 0 else end
        terms.update(plain[start:end].split())
        start = end
    return terms


def _rows(stripes: dict[str, dict[bytes, dict[str, int]]]) -> Iterator[pa.RecordBatch]:
    for lang, terms in stripes.items():
        names, stripe_of = list(terms), list(terms.values())
        for i in range(0, len(names), 20_000):
            part = stripe_of[i : i + 20_000]
            term = pa.array(names[i : i + 20_000], pa.binary()).cast(pa.string()).take(pa.array(np.repeat(np.arange(len(part)), [len(s) for s in part])))
            source = pa.array([s for stripe in part for s in stripe], pa.string())
            counts = np.array([n for stripe in part for n in stripe.values()], np.int64)
            columns = [pa.repeat(lang, len(counts)), term, source, pa.array(counts // ONE_DOCUMENT), pa.array(counts % ONE_DOCUMENT)]
            yield pa.record_batch(columns, ["lang", "term", "source", "documents", "occurrences"])


def _source_totals(counts: DataFrame) -> DataFrame:
    """For each source: its kept terms, and the divisors of its and its language's shares."""
    is_term = F.col("term") != NO_TERM
    own = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.count_if(is_term).alias("terms"))
    kept = counts.where(is_term).select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("lang_terms"))
    whole = own.groupBy("lang").agg(F.sum("n").alias("lang_n"))
    terms = F.coalesce("lang_terms", F.lit(0))
    return own.join(whole, "lang").join(kept, "lang", "left").select(
        "lang", "source", "terms", terms.alias("lang_terms"), (F.col("n") + 2 * terms).alias("total"), (F.col("lang_n") + 2 * terms).alias("lang_total")
    )


def _share(count: Column, total: str) -> Column:
    """The share of a term with ``count`` occurrences, without rounding on the way."""
    scaled = (count + 2).cast("decimal(19,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.call_function("div", scaled, F.nullif(F.col(total), F.lit(0)).cast("decimal(19,0)")) + 1


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _term_values(kept: DataFrame) -> DataFrame:
    q = _share(F.col("n_lang"), "lang_total")
    return kept.withColumn("q", q).where("p > q").select("lang", "source", F.col("term").alias("item"), _divergence(F.col("p"), F.col("q")).alias("value"))


def _pair_values(kept: DataFrame, sources: DataFrame) -> DataFrame:
    """The divergence of each two sources of a language, over all its kept terms.

    Most sources lack most terms. So each pair first gets what it would have if no term were in
    both, which takes only the counts of equal shares in each source. Each stripe then
    corrects this for the pairs of sources that it holds.
    """
    # The share of a term that the source lacks.
    absent = _share(F.lit(0), "total")
    own = sources.select("lang", "source", "terms", "lang_terms", absent.alias("absent"))
    other = own.select("lang", F.col("source").alias("item"), F.col("terms").alias("item_terms"), F.col("absent").alias("item_absent"))
    apart = F.col("source") != F.col("item")
    neither = F.col("lang_terms") - F.col("terms") - F.col("item_terms")
    base = own.join(other, "lang").where(apart).select("lang", "source", "item", F.coalesce(neither * _divergence(F.col("absent"), F.col("item_absent")), F.lit(0)).alias("value"))

    shares = kept.groupBy("lang", "source", "p").agg(F.count("*").alias("times"))
    single = shares.join(other, "lang").where(apart).groupBy("lang", "source", "item").agg(F.sum(F.col("times") * _divergence(F.col("p"), F.col("item_absent"))).alias("value"))
    mirrored = single.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")

    stripes = kept.withColumn("absent", absent).groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "absent")).alias("stripe"))
    both = stripes.where(F.size("stripe") > 1).select("lang", "stripe", F.explode("stripe").alias("a")).select("lang", "a", F.explode("stripe").alias("b")).where("a.source != b.source")
    a, b, a0, b0 = F.col("a.p"), F.col("b.p"), F.col("a.absent"), F.col("b.absent")
    corrected = _divergence(a, b) - _divergence(a, b0) - _divergence(a0, b) + _divergence(a0, b0)
    shared = both.select("lang", F.col("a.source").alias("source"), F.col("b.source").alias("item"), corrected.alias("value"))

    parts = base.unionByName(single).unionByName(mirrored).unionByName(shared)
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
