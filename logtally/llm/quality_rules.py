"""Quality rules: does a document look like text of one of the known languages?

A document's distribution over classes of characters, and over the most common words of each
language, is compared with the same distributions of all documents of that language. The
comparison is the Jensen-Shannon distance. All work is done by built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.storage import stored

#: Frequent function words of each known language.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "nicht"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "as", "was", "with", "be"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui"],
}
#: Of all documents, those of a language must be this share to say what it looks like.
LEAST_SHARE = 0.01
#: Classes of characters, by a pattern for runs of them; the rest is its own class.
CHARACTER_CLASSES = {"lower": r"[\p{Ll}]+", "upper": r"[\p{Lu}]+", "digit": r"[0-9]+", "space": r"[\x20\x09-\x0D]+", "point": r"[.,;:'!?-]+"}
#: Symbols that mark up or separate rather than punctuate.
SYMBOLS = r"[#*$%&|<>]"

WORD_SPACE = r"[\x20\x09-\x0D]+"


def quality_measures(documents: DataFrame) -> DataFrame:
    """``documents`` with what the rules look at, computed from each whole ``text``.

    Words are runs of characters other than space and the control characters 9 to 13.
    ``n_words``; ``word_chars`` (characters in words); ``n_symbols``; ``n_dup_lines`` (lines with
    a word that equal an earlier line); ``n_repeat_words`` (words in windows of three words
    that occur twice or more in the text); ``classes`` (number of characters in each class);
    ``commons`` (for each known language, how often each of its common words occurs). NULL
    counts as empty text. All other columns are kept.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split(text, WORD_SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    parts = documents.withColumn("_q_words", words).withColumn("_q_lines", lines)
    n = F.size("_q_words")
    hashed = F.when(
        n >= 3,
        F.transform(
            F.slice(F.col("_q_words"), F.lit(1), n - 2),
            lambda w, i: F.xxhash64(w, F.get("_q_words", i + 1), F.get("_q_words", i + 2)),
        ),
    )
    parts = parts.withColumn("_q_hashes", hashed)
    # Equal windows sort side by side. Most texts repeat none; only the others are sorted.
    placed = F.when(
        F.size(F.array_distinct("_q_hashes")) < F.size("_q_hashes"),
        F.sort_array(F.transform("_q_hashes", lambda h, i: F.struct(h.alias("window"), i.cast("long").alias("place")))),
    )
    parts = parts.withColumn("_q_placed", placed)
    again = F.filter(
        "_q_placed",
        lambda x, i: (x["window"] == F.get("_q_placed", i + 1)["window"]) | ((i > 0) & (x["window"] == F.get("_q_placed", F.greatest(i - 1, F.lit(0)))["window"])),
    )
    parts = parts.withColumn("_q_again", F.sort_array(F.transform(again, lambda x: x["place"])))
    covered = F.aggregate(
        "_q_again",
        F.struct(F.lit(0).cast("long").alias("count"), F.lit(-3).cast("long").alias("last")),
        lambda a, x: F.struct((a["count"] + F.least(x - a["last"], F.lit(3).cast("long"))).alias("count"), x.alias("last")),
        lambda a: a["count"],
    )
    size = F.length(text)
    classes = _class_sizes(text)
    spaces = F.get(classes, F.lit(list(CHARACTER_CLASSES).index("space"))).cast("long")
    return parts.select(
        *documents.columns,
        n.cast("long").alias("n_words"),
        (size - spaces).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_q_lines") - F.size(F.array_distinct("_q_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        _shares(classes).alias("classes"),
        _shares(_common_counts(F.col("_q_words"))).alias("commons"),
    )


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _class_sizes(text: Column) -> Column:
    """How many characters each class has, and the rest; each class is looked for in what is left."""
    left = F.aggregate(
        F.array(*map(F.lit, CHARACTER_CLASSES.values())),
        F.struct(text.alias("text"), F.array().cast("array<int>").alias("sizes")),
        lambda a, p: F.struct(F.regexp_replace(a["text"], p, F.lit("")).alias("text"), F.array_append(a["sizes"], F.length(a["text"])).alias("sizes")),
        lambda a: F.array_append(a["sizes"], F.length(a["text"])),
    )
    return _bound(left, lambda sizes: F.transform(sizes, lambda n, i: (n - F.coalesce(F.get(sizes, i + 1), F.lit(0))).cast("double")))


def _common_counts(words: Column) -> Column:
    """How often each common word of any language occurs, in lower case or capitalized."""
    known = sorted({w for ws in COMMON_WORDS.values() for w in ws})
    common = F.transform(F.filter(words, lambda w: w.isin(*known, *[w.capitalize() for w in known])), F.lower)
    return _bound(common, lambda found: F.transform(F.array(*map(F.lit, known)), lambda w: (F.size(found) - F.size(F.array_remove(found, w))).cast("double")))


def _shares(counts: Column) -> Column:
    """Counts as shares of their sum; all 0 if that is 0."""
    total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda a, x: a + x)
    return _bound(counts, lambda xs: _bound(F.greatest(total(xs), F.lit(1.0)), lambda n: F.transform(xs, lambda x: x / n)))


def quality_verdicts(
    spark: SparkSession,
    documents: DataFrame,
    columns: list[str] | None = None,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_class_distance: float = 0.3,
    max_word_distance: float = 0.8,
) -> DataFrame:
    """The measures of each document and whether it is worth keeping.

    ``documents`` needs ``text`` and ``lang``; ``columns`` of it are returned (all by default)
    with the counts of ``quality_measures`` and two verdicts, which replace columns of the same
    names. ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` %
    of them in repeated windows. ``kept``: not so, and near a language of the corpus.

    A text is near a language with known common words if both its classes of characters and
    these words are distributed as in that language. It is held against each of them, so a
    wrong or NULL ``lang`` doesn't count against it. If ``lang`` is another language, the classes alone
    may do, as in all documents of that ``lang``. Nothing is rejected for a language that fewer than
    one in ``1 / LEAST_SHARE`` documents have, as they say too little about it. Rows are judged one by
    one, repeated ones too. An empty table gives an empty table.
    """
    results = [*MEASURES, "base_failed", "kept", "class_distance", "word_distance"]
    documents = documents.drop(*results, "classes", "commons")
    columns = [c for c in (documents.columns if columns is None else columns) if c not in results]
    measures = quality_measures(documents.select(*documents.columns, F.col("lang").cast("string").alias("_q_lang")))
    measured = stored(spark, measures.select(*columns, *MEASURES, "_q_lang", "classes", "commons"), "quality-rules")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    references = _references(measured.where(F.col("n_words") >= min_words))
    known = [r for lang, r in references.items() if lang in COMMON_WORDS]
    nearest = lambda name: F.array_min(F.array(*[_distance(name, r[name]) for r in known])) if known else F.lit(None).cast("double")
    own = F.lit(None).cast("double")
    for lang, r in references.items():
        if lang not in COMMON_WORDS:
            own = F.when(F.col("_q_lang") == lang, _distance("classes", r["classes"])).otherwise(own)
    both = F.struct(nearest("classes").alias("classes"), nearest("commons").alias("words"), own.alias("own"))
    measured = measured.withColumn("_q", _bound(both, lambda d: F.struct(d["classes"].alias("classes"), d["words"].alias("words"), d["own"].alias("own"))))
    distance = F.col("_q")
    other = F.col("_q_lang").isNotNull() & ~F.col("_q_lang").isin(*COMMON_WORDS)
    near = F.coalesce((distance["classes"] <= max_class_distance) & (distance["words"] <= max_word_distance), F.lit(not known))
    near_own = other & F.coalesce(distance["own"] <= max_class_distance, F.lit(True))
    return measured.select(
        *columns,
        *MEASURES,
        failed.alias("base_failed"),
        (~failed & (near | near_own)).alias("kept"),
        F.coalesce(distance["own"], distance["classes"]).alias("class_distance"),
        distance["words"].alias("word_distance"),
    )


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _references(measured: DataFrame) -> dict[str, dict[str, list[float]]]:
    """The distributions over all documents of each language that at least ``LEAST_SHARE`` of them have.

    Each document counts alike, however long it is. There are at most 1 / ``LEAST_SHARE`` rows.
    """
    share = lambda name, i: F.avg(F.get(name, F.lit(i)))
    sizes = {"classes": len(CHARACTER_CLASSES) + 1, "commons": len({w for ws in COMMON_WORDS.values() for w in ws})}
    averages = [F.coalesce(share(name, i), F.lit(0.0)).alias(f"{name}{i}") for name, n in sizes.items() for i in range(n)]
    by_lang = measured.groupBy("_q_lang").agg(F.count("*").alias("documents"), *averages)
    everything = F.sum("documents").over(Window.partitionBy())
    rows = by_lang.withColumn("all", everything).where(F.col("_q_lang").isNotNull() & (F.col("documents") >= LEAST_SHARE * F.col("all"))).orderBy("_q_lang").collect()
    return {r["_q_lang"]: {name: [r[f"{name}{i}"] for i in range(n)] for name, n in sizes.items()} for r in rows}


def _distance(name: str, reference: list[float]) -> Column:
    """The Jensen-Shannon distance (0 to 1) of a column of shares from a distribution; 1 if all are 0."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(name, F.array(*[F.lit(float(r)) for r in reference]), lambda p, q: part(p, (p + q) / 2) + part(q, (p + q) / 2))
    distance = F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))
    return F.when(F.exists(name, lambda x: x > 0), distance).otherwise(1.0)
