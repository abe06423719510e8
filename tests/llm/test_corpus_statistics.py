"""Operators that compare documents with a whole corpus or benchmark, held against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from logtally.llm import source_divergence
from logtally.llm.checksums import span_crcs
from logtally.llm.decontamination import contaminated_documents
from logtally.llm.importance_sampling import importance_sample
from logtally.llm.source_divergence import source_divergences

LOWER = {c: c + 32 for c in range(65, 91)}
ODD = [None, "", " \n\t ", "...", "a", "É é ß 日本語 🙂 x²y", "ONE two\x00three\x7ffour", "x" * 3000 + " y", "long " * 40_000]


def words(text, pattern=r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"):
    return re.findall(pattern, (text or "").translate(LOWER))


def made_up_texts(seed, n):
    draw = random.Random(seed)
    vocabulary = [f"{a}{b}{len(a + b)}{b}" for a in "mnopqr" for b in "abcdefghij"] + ["The", "of,", "Über", "日本", "x-y", "I'm"]
    return [draw.choice(["", "  ", "- "]) + " ".join(draw.choice(vocabulary[: draw.randint(3, 66)]) for _ in range(draw.randint(1, 90))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    made = made_up_texts(3, 150)
    return ODD + made + made[:20]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, ["en", "de", None][i % 3], [None, "", "a", "b"][i * i % 4], 1, "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row int, score string").repartition(3)


def test_span_checksums_equal_the_library():
    draw = np.random.default_rng(5)
    data = draw.integers(0, 256, 60_000, dtype=np.uint8)
    for longest in (1, 7, 255, 256, 257, 9000):
        cuts = np.cumsum(draw.integers(1, longest + 1, 2 * len(data) // longest))
        cuts = cuts[cuts < len(data)]
        starts, ends = cuts[:-1:2], cuts[1::2]
        starts = starts[: len(ends)]
        assert span_crcs(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]


def expected_sample(rows, target, percent=10, least=20, longest=1, buckets=10_000):
    def features(text):
        w = words(text)
        return [zlib.crc32(" ".join(w[i : i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    here, there = (Counter(b for _, t in side for b in features(t)) for side in (rows, target))
    s_all, t_all = here.total(), there.total()
    gain = lambda b: math.floor(1000 * math.log((there[b] + 1) * (s_all + buckets) / ((here[b] + 1) * (t_all + buckets))))
    out = []
    for i, text in rows:
        f = features(text)
        weight = sum(map(gain, f)) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    eligible = sorted((r for r, (_, t) in zip(out, rows) if len(words(t)) >= least), key=lambda r: (-r[3], r[0]))
    for k, r in enumerate(eligible[: percent * len(eligible) // 100]):
        r[4] = k + 1
    return sorted(map(tuple, out))


@pytest.mark.parametrize("longest, percent", [(1, 10), (3, 50)])
def test_importance_sample_equals_plain_python(spark, documents, texts, longest, percent):
    target = [(i, t) for i, t in enumerate(made_up_texts(9, 12) + [None, ""])]
    got = importance_sample(spark, documents, spark.createDataFrame(target, "item_id long, text string"), percent=percent, longest_run=longest)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect())) == expected_sample(list(enumerate(texts)), target, percent, longest=longest)


def test_importance_sample_of_empty_tables(spark, documents):
    none = documents.where("false")
    assert importance_sample(spark, none, documents).collect() == []
    drawn = importance_sample(spark, documents, none, percent=100, least_words=0).collect()
    assert sorted(r["rank"] for r in drawn) == list(range(1, len(drawn) + 1))


def expected_contamination(rows, items, window=10):
    known = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1)) if w else []:
            known.setdefault(tuple(w[i : i + window]), set()).add(item)
    out = []
    for i, text in rows:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in known}:
            for a in range(len(w) - n + 1):
                if tuple(w[a : a + n]) in known:
                    hit.update(range(a, a + n))
                    found |= known[tuple(w[a : a + n])]
        out.append((i, len(w), len(hit), sorted(str(x) for x in found if x is not None), bool(hit)))
    return sorted(out)


def test_contamination_equals_plain_python(spark, documents, texts):
    long_texts = [t for t in texts if t and len(words(t)) > 40]
    quoted = [" ".join(words(t)[5:30]).upper() for t in long_texts[:6]]
    items = list(enumerate(quoted + ["ma2a MB2B", "the", "日本", None, "", "not in any of them at all, as far as known here"])) + [(None, quoted[0]), (3, quoted[1]), (11, quoted[2])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = expected_contamination(list(enumerate(texts)), items)
    assert 20 < sum(r[4] for r in expected) < len(texts)
    assert sorted(tuple(r) for r in contaminated_documents(spark, documents, benchmark).collect()) == expected
    clean = contaminated_documents(spark, documents, benchmark.where("false")).collect()
    assert len(clean) == len(texts) and not any(r.contaminated for r in clean)
    assert contaminated_documents(spark, documents.where("false"), benchmark).collect() == []


@pytest.mark.parametrize("shared", [10, 14, 33])
def test_every_shared_window_is_found(spark, shared):
    """Passages at the edges and in the middle of otherwise unlike texts."""
    draw = random.Random(shared)
    word = lambda: "".join(draw.choices("abcdefghij", k=6))
    rows, items = [], []
    for i in range(120):
        passage = [word() for _ in range(shared)]
        items.append((i, " ".join([*(word() for _ in range(draw.choice([0, 3, 20]))), *passage, word()])))
        rows.append((i, " ".join([*(word() for _ in range(draw.choice([0, 1, 40]))), *passage, *(word() for _ in range(draw.choice([0, 25])))])))
        rows.append((1000 + i, " ".join([word(), *passage[:9], word(), *passage[-9:]])))
    frames = [spark.createDataFrame(r, f"{name} long, text string") for r, name in ((rows, "doc_id"), (items, "item_id"))]
    found = {r.doc_id: r for r in contaminated_documents(spark, *frames).collect()}
    assert all(found[i].items == [str(i)] and found[i].n_hit >= shared and not found[1000 + i].contaminated for i in range(120))


def expected_divergences(rows, least, top):
    documents, counts = {}, {}
    for text, lang, source in rows:
        w = words(text, r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
        documents.setdefault(lang or "", Counter()).update(set(w))
        counts.setdefault((lang or "", source or ""), Counter()).update(w)
    divergence, out = lambda p, q: (p - q) ** 2 // (p + q), []
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]
        own = {s: c for (l, s), c in counts.items() if l == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}
        q, p = share(sum(own.values(), Counter())), {s: share(c) for s, c in own.items()}
        for s in own:
            pairs = sorted((-sum(divergence(p[s][t], p[o][t]) for t in kept), o.encode()) for o in own if o != s)
            terms = sorted((-divergence(p[s][t], q[t]), t.encode()) for t in kept if own[s][t] and p[s][t] > q[t])[:top]
            for part, found in (("pair", pairs), ("term", terms)):
                out += [(lang, s, part, item.decode(), -v, k + 1) for k, (v, item) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("least", [1, 10, 10_000])
def test_source_divergences_equal_plain_python(spark, documents, least):
    rows = [tuple(r) for r in documents.select("text", "lang", "source").collect()]
    got = source_divergences(spark, documents, least_documents=least, top_terms=7)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == expected_divergences(rows, least, 7)


def test_stripes_that_are_passed_on_early_add_up_to_the_same(texts, monkeypatch):
    batch = pa.record_batch([pa.array([t or "" for t in texts]), pa.array(["en", "de"] * 100)[: len(texts)], pa.array(["a", "b", "c"] * 70)[: len(texts)]], ["text", "lang", "source"])

    def totals():
        out, parts = Counter(), 0
        for part in source_divergence._folded(iter([batch.slice(0, 90), batch.slice(90)])):
            parts += 1
            for r in part.to_pylist():
                out[r["lang"], r["term"], r["source"], "documents"] += r["documents"]
                out[r["lang"], r["term"], r["source"], "occurrences"] += r["occurrences"]
        return out, parts

    whole, parts = totals()
    monkeypatch.setattr(source_divergence, "HELD_COUNTS", 20)
    monkeypatch.setattr(source_divergence, "PIECE_BYTES", 50)
    split, more_parts = totals()
    assert split == whole and more_parts > parts


def test_source_divergences_of_an_empty_table(spark, documents):
    assert source_divergences(spark, documents.where("false")).collect() == []
