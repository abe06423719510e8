"""Secret scan: find credentials in documents through an index of trigrams.

Each rule is a regular expression. Its mandatory trigrams are derived from the expression as
alternatives, each a set of trigrams that must all occur. The documents' postings for those
trigrams are intersected, and only documents that some alternative allows are searched for
the rule. A rule without mandatory trigrams is searched for in all documents. All work on
documents is done by built-in functions.
"""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Alternatives that one rule's trigram query may have; longer ones are cut to fewer trigrams.
ALTERNATIVES = 64


@dataclass(frozen=True)
class Rule:
    """What to look for. Group ``group`` of a match must have ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: The kinds that every scan reports, in the order in which equal starts are listed.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)
#: Published formats of keys and tokens.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"[a-z]+://[A-Za-z0-9_.-]+:[^\s:@/]{6,}@"),
)
RULES = BASE_RULES + FORMAT_RULES


def mandatory_trigrams(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams: a match's text has all trigrams of one of them.

    An empty list means that the expression has no mandatory trigrams.
    """
    texts = _literals(re._parser.parse(pattern))
    queries = {frozenset(t[i : i + 3] for run in runs for t in [run.lower()] for i in range(len(t) - 2)) for runs in texts}
    return [] if frozenset() in queries else sorted(queries, key=sorted)


def _literals(parsed) -> list[tuple[str, ...]]:
    """Alternatives of unbroken texts that a match must hold, in order."""
    found: list[tuple[str, ...]] = [("",)]
    for name, value in parsed:
        name = str(name)
        if name == "LITERAL":
            parts = [(chr(value),)]
        elif name == "IN" and len(value) <= 8 and all(str(k) == "LITERAL" for k, _ in value):
            parts = [(chr(v),) for _, v in value]
        elif name == "SUBPATTERN":
            parts = _literals(value[-1])
        elif name == "BRANCH":
            parts = [runs for branch in value[1] for runs in _literals(branch)]
        elif name in ("MAX_REPEAT", "MIN_REPEAT") and value[:2] == (0, 1) and len(inner := _literals(value[2])) < 4 and all(len(r) == 1 for r in inner):
            parts = [("",), *inner]
        elif name in ("MAX_REPEAT", "MIN_REPEAT") and value[0] > 0:
            parts = [(*runs, "") for runs in _literals(value[2])]
        else:
            parts = [("", "")]
        if len(found) * len(parts) > ALTERNATIVES:
            parts = [("", "")]
        found = [(*a[:-1], a[-1] + b[0], *b[1:]) for a, b in itertools.product(found, parts)]
    return found


def secret_spans(spark: SparkSession, documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with a column ``secrets``, in place of any there is: the spans of all rules' matches in ``text``.

    A span has ``start`` and ``end`` in characters, end exclusive, and ``kind``. Matches of a
    kind are leftmost and don't overlap; one whose group is too short is dropped. Spans are
    ordered by start, then by the order of the rules. ``documents`` needs ``doc_id`` and
    ``text``. A document without secrets, or with NULL text, has an empty array. Rows that share
    an id, or have none, are scanned for what any of them may hold. All other columns are kept.
    """
    documents = documents.drop("secrets")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    queries = {r.kind: mandatory_trigrams(r.pattern) for r in rules}
    allowed = _candidates(spark, documents.select(F.col("doc_id").cast("long").alias("_s_id"), text.alias("_s_text")), queries)
    joined = documents.withColumn("_s_text", text).join(allowed, F.col("doc_id").cast("long").eqNullSafe(F.col("_s_id")), "left")
    spans = []
    for order, rule in enumerate(rules):
        found = _matches(F.col("_s_text"), rule, order)
        if queries[rule.kind]:
            spans.append(F.when(F.array_contains("_s_kinds", rule.kind), found))
        elif rule.least > 1:
            # One pass without captures tells whether the rule occurs at all.
            spans.append(F.when(F.col("_s_text").rlike(rule.pattern[:-1] + f"{{{rule.least},}}") if _is_one_run(rule) else F.lit(True), found))
        else:
            spans.append(found)
    empty = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    every = F.sort_array(F.concat(*[F.coalesce(s, empty) for s in spans]))
    return joined.select(*[joined[c] for c in documents.columns], F.transform(every, lambda s: F.struct(s.start, s.end, s.kind)).alias("secrets"))


def _is_one_run(rule: Rule) -> bool:
    return rule.group == 0 and re.fullmatch(r"\[[^\]]+\]\+", rule.pattern) is not None


def _candidates(spark: SparkSession, texts: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """For each document with a candidate, the kinds whose trigram query its postings meet."""
    grams = sorted({g for query in queries.values() for grams in query for g in grams})
    low = texts.select("_s_id", F.lower("_s_text").alias("low"))
    postings = low.select("_s_id", F.explode(F.array_compact(F.array(*[F.when(F.contains("low", F.lit(g)), F.lit(k)) for k, g in enumerate(grams)]))).alias("gram"))
    # Postings of one document meet in one row; an alternative is a set of trigrams that it must hold.
    held = postings.groupBy("_s_id").agg(F.collect_set("gram").alias("grams"))

    def met(query: list[frozenset[str]]) -> Column:
        each = [F.size(F.array_intersect("grams", F.array(*[F.lit(grams.index(g)) for g in sorted(need)]))) == len(need) for need in query]
        out = each[0]
        for x in each[1:]:
            out = out | x
        return out

    kinds = F.array_compact(F.array(*[F.when(met(query), F.lit(kind)) for kind, query in queries.items() if query]))
    return held.select("_s_id", kinds.alias("_s_kinds")).where(F.size("_s_kinds") > 0)


def _matches(text: Column, rule: Rule, order: int) -> Column:
    """The spans of a rule's matches: the text between them gives where each begins."""
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    held = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length) if rule.group else whole
    rows = F.arrays_zip(between.alias("gap"), whole.alias("whole"), held.alias("held"))
    placed = F.aggregate(
        rows,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>").alias("spans")),
        lambda a, r: F.struct(
            (a["at"] + r["gap"] + F.coalesce(r["whole"], F.lit(0))).alias("at"),
            F.when(
                r["held"] >= rule.least,
                F.array_append(
                    a["spans"],
                    F.struct((a["at"] + r["gap"]).alias("start"), F.lit(order).alias("order"), (a["at"] + r["gap"] + r["whole"]).alias("end"), F.lit(rule.kind).alias("kind")),
                ),
            )
            .otherwise(a["spans"])
            .alias("spans"),
        ),
        lambda a: a["spans"],
    )
    return placed


def masked(spans: Column, text: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    done = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda a, s: F.when(
            s["start"] >= a["at"],
            F.struct(
                s["end"].alias("at"),
                F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit("["), s["kind"], F.lit("]")).alias("out"),
            ),
        ).otherwise(F.struct(F.greatest(a["at"], s["end"]).alias("at"), a["out"].alias("out"))),
    )
    return F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
