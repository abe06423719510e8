import random

import numpy as np
import pyarrow as pa

from logtally.llm import line_dedup
from logtally.llm.components import connected_components
from logtally.llm.line_dedup import without_repeated_lines
from logtally.llm.vector_search import nearest_vectors


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j + 1] + 1, new[j] + 1, row[j] + (x != y)))
        row = new
    return row[-1]


def changed_lines(draw, line):
    """A line with one typo, with one changed word, and with a few characters changed all over."""
    words, at = line.split(" "), draw.randrange(len(line))
    words[draw.randrange(len(words))] = "other"
    scattered = list(line)
    for i in draw.sample(range(len(line)), len(line) // 40):
        scattered[i] = "q"
    return line[:at] + "z" + line[at + draw.choice([0, 1]) :], " ".join(words), "".join(scattered)


def test_groups_of_lines_nearly_equal_those_of_all_pairs(spark):
    # Lines of made-up words, some of them from few words, so that unlike lines are not far apart.
    draw = random.Random(2)
    vocabulary = ["".join(draw.choice("aeioubcdfgklmnprst") for _ in range(draw.randint(2, 9))) for _ in range(150)]
    lines = []
    for k in range(28):
        line = " ".join(draw.choice(vocabulary[: 40 if k % 3 else 150]) for _ in range(draw.randint(6, 30)))
        lines += [line, *changed_lines(draw, line)]
    draw.shuffle(lines)
    expected = set()
    for i, x in enumerate(lines):
        if not any(plain_distance(x, y) <= 0.1 * max(len(x), len(y)) for y in lines[:i] if abs(len(x) - len(y)) <= 0.1 * max(len(x), len(y))):
            expected.add(x)
    frame = spark.createDataFrame([(i, x, "a", True) for i, x in enumerate(lines)], "doc_id long, text string, n_lines string, n_removed boolean")
    got = {r.text for r in without_repeated_lines(spark, frame).where("n_removed = 0").collect()}
    assert len(lines) - len(got) >= 0.9 * (len(lines) - len(expected))
    # Groups are connected over further lines, so no more lines stay than those without an earlier similar one.
    assert len(got - expected) <= 0.1 * (len(lines) - len(expected))


def test_no_similar_pair_is_ruled_out_before_its_distance_is_known():
    draw = random.Random(7)
    rows = []
    for _ in range(1500):
        letters = draw.choice(["abcdefgh ", "aéüß b", "文字行a", "🙂é文a"])
        a = "".join(draw.choice(letters) for _ in range(draw.randint(1, 60)))
        b = list(a)
        for _ in range(draw.randint(0, 8)):
            at = draw.randrange(len(b) + 1)
            b[at : at + draw.randint(0, 1)] = draw.choice(["", draw.choice(letters)])
        rows.append((a, "".join(b)))
    batch = pa.record_batch([pa.array(range(len(rows))), pa.array([a for a, _ in rows]), pa.array([b for _, b in rows])], ["a", "a_form", "b_form"])
    kept = {i for part in line_dedup._worth_comparing(0.9)(iter([batch])) for i in part.column("a").to_pylist()}
    near = {i for i, (a, b) in enumerate(rows) if plain_distance(a, b) <= 0.1 * max(len(a), len(b))}
    assert near <= kept and len(kept) < len(rows)


def test_unlike_lines_that_meet_are_told_apart_before_they_are_paired():
    # Lines of a few made-up syllables, all under one key and with equal SimHashes.
    draw = random.Random(5)
    word = lambda: "".join(draw.choice(["th", "on", "er", "in", "ea", "ti", "ñé", "文"]) for _ in range(draw.randint(1, 5)))
    lines = [" ".join(word() for _ in range(draw.randint(6, 16))) for _ in range(200)]
    lines += [changed_lines(draw, x)[draw.randrange(3)] for x in lines]
    data = np.frombuffer("".join(lines).encode(), np.uint8)
    ends = np.cumsum([len(x.encode()) for x in lines])
    sketches = line_dedup.line_sketches(data, np.r_[0, ends[:-1]], ends)
    numbers = pa.array(range(len(lines)), pa.int64())
    keyed = next(line_dedup._under_keys(iter([pa.record_batch([numbers, numbers, pa.array([s.tobytes() for s in sketches])], ["line", "part", "sketch"])])))
    rows = {r["line"]: r | {"key": 2, "high": 0, "low": r["low"] >> 48 << 48} for r in keyed.to_pylist()}
    batch = pa.RecordBatch.from_pylist([rows[i] for i in range(len(lines))], keyed.schema)
    met = {(r["a"], r["b"]) for part in line_dedup._close_lines(0.9, every=True)(iter([batch])) for r in part.to_pylist()}
    near = {(i, j) for j in range(200, 400) for i in (j - 200, *range(0, 200, 20)) if plain_distance(lines[i], lines[j]) <= 0.1 * max(len(lines[i]), len(lines[j]))}
    assert len(near) > 100 and near <= met
    assert len(met) < 0.05 * len(lines) ** 2 / 2


def test_long_unlike_lines_of_one_language_are_told_apart_before_they_are_paired():
    # Long lines of a few made-up syllables, which have nearly the same letters, with equal SimHashes.
    draw = random.Random(6)
    syllables = ["th", "on", "er", "in", "ea", "ti", "st", "an", "re", "ou", "ly", "ha", "nd", "es"]
    word = lambda: "".join(draw.choice(syllables) for _ in range(draw.randint(1, 4)))
    lines = [" ".join(word() for _ in range(120)) for _ in range(100)]
    lines += [changed_lines(draw, x)[k % 3] for k, x in enumerate(lines)]
    data, ends = np.frombuffer("".join(lines).encode(), np.uint8), np.cumsum([len(x) for x in lines])
    sketches = line_dedup.line_sketches(data, np.r_[0, ends[:-1]], ends)
    numbers = pa.array(range(len(lines)), pa.int64())
    keyed = next(line_dedup._under_keys(iter([pa.record_batch([numbers, numbers, pa.array([s.tobytes() for s in sketches])], ["line", "part", "sketch"])])))
    rows = {r["line"]: r | {"key": 2, "high": 0, "low": r["low"] >> 48 << 48} for r in keyed.to_pylist()}
    batch = pa.RecordBatch.from_pylist([rows[i] for i in range(len(lines))], keyed.schema)
    met = {(r["a"], r["b"]) for part in line_dedup._close_lines(0.9, every=True)(iter([batch])) for r in part.to_pylist()}
    assert {(i, i + 100) for i in range(100)} <= met
    assert len(met) < 0.25 * len(lines) ** 2 / 2


def test_upper_bound_of_the_distance_is_never_below_it():
    draw = random.Random(9)
    words, exact = ["a", "bb", "abc", "xy", "q", "zz0", "ñé"], 0
    for _ in range(1000):
        a = [draw.choice(words) for _ in range(draw.randint(1, 14))]
        b = list(a)
        for _ in range(draw.randint(0, 3)):
            at = draw.randrange(len(b))
            b[at : at + draw.randint(0, 1)] = [draw.choice(["new", "bb"])]
        a, b = " ".join(a), " ".join(b)
        bound = line_dedup._distance_at_most(a, b)
        assert bound >= plain_distance(a, b)
        exact += bound == plain_distance(a, b)
    assert exact > 500


def test_lines_are_the_same_whatever_else_is_in_the_table(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 9)))
    lines = [" ".join(word() for _ in range(20)) for _ in range(50)]
    pairs = [(i, f"{x}\n" + "\n".join(changed_lines(draw, x))) for i, x in enumerate(lines)]
    others = [(1000 + i, " ".join(word() for _ in range(20))) for i in range(3000)]
    kept = lambda rows: {r.doc_id: r.text for r in without_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.doc_id < 1000}
    assert kept(pairs) == kept(pairs + others)


def test_lines_with_one_typo_are_removed_at_every_length(spark):
    # Lines of made-up words.
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(draw.randint(2, 9)))
    lines = [" ".join(word() for _ in range(n)) for n in range(2, 31) for _ in range(10)]
    lines = [x for x in lines if len(x) >= 10]
    typos = []
    for x in lines:
        at = draw.choice([i for i, c in enumerate(x) if c != " "])
        typos.append(x[:at] + draw.choice("éßø") + x[at + 1 :])
    frame = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(typos))], "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in without_repeated_lines(spark, frame).collect()}
    assert got[1] == 0 and got[2] >= 0.99 * len(lines)


def test_short_lines_and_lines_without_spaces_are_removed(spark):
    line = "这一行文字在每个文件里都会重复出现一次"
    rows = [(1, f"{line}\nRead more\n}}\n目录"), (2, f"read more!\n{line}\n}}\n目录\nown"), (3, line.replace("文字", "文子"))]
    got = {r.doc_id: r.text for r in without_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "}\nown", 3: ""}


def test_components(spark):
    draw = random.Random(6)
    links = [(draw.randrange(-200, 200), draw.randrange(-200, 200)) for _ in range(180)] + [(1000 + i, 1001 + i) for i in range(60)]
    group = {x: x for pair in links for x in pair}
    for _ in range(len(links)):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    linked = {x for a, b in links if a != b for x in (a, b)}
    got = connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted((x, group[x]) for x in linked)


def test_lines_stay_where_they_first_occur(spark):
    line = "It was the year 1999 when all of the lines were copied again and again by hand, " * 3
    rows = [
        (5, f"first\n{line}\nlast", 1),
        (3, f"{line.upper().replace('1999', '2004')}\nown words of the third text stand here", 2),
        (7, line.replace("copied", "copjed", 1), 3),
        (8, "short\nshort\nshort line", 4),
        (9, "", 5),
        (10, None, 6),
        (11, "a b c d e f\nx\na  b c-d e F!", 7),
        (None, line, 8),
    ]
    frame = spark.createDataFrame(rows, "doc_id long, text string, line int")
    got = {r.line: (r.text, r.n_lines, r.n_removed) for r in without_repeated_lines(spark, frame).collect()}
    assert got[1] == ("first\nlast", 3, 1)
    assert got[2] == (rows[1][1], 2, 0)
    assert got[3] == ("", 1, 1)
    assert got[4] == ("short\nshort line", 3, 1)
    assert (got[5], got[6]) == (("", 1, 0), (None, 0, 0))
    assert got[7] == ("a b c d e f\nx", 3, 1)
    assert got[8] == (line, 1, 0)
    assert without_repeated_lines(spark, frame.where("false")).collect() == []


def exact_neighbours(ids, vectors, queries, nearest=5):
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    out = {}
    for q in queries:
        score = units @ units[ids.index(q)]
        out[q] = [i for _, i in sorted((-round(s, 12), i) for s, i in zip(score, ids) if i != q)][:nearest]
    return out


def test_neighbours_of_random_vectors_reach_the_recall(spark):
    vectors = np.random.default_rng(2).normal(size=(3000, 32))
    ids = list(range(3000))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>")
    want = exact_neighbours(ids, vectors, ids[::50])
    got = {}
    for r in nearest_vectors(spark, frame).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got.keys() == want.keys() and all(len(v) == 5 for v in got.values())
    assert np.mean([len(set(got[q]) & set(want[q])) / 5 for q in want]) >= 0.9


def test_odd_vectors_take_no_part_and_ties_go_to_the_smaller_id(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (50, [0.0, 2.0]), (3, [1.0, 1.0]), (2, [2.0, 2.0]), (9, None), (10, [0.0, 0.0]), (11, [nan, 1.0]), (12, [inf, 1.0]), (13, [None, 1.0]), (14, [1.0]), (None, [1.0, 1.0]), (100, None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [(r.query_id, r["rank"], r.vec_id, round(r.score, 9)) for r in nearest_vectors(spark, frame).orderBy("query_id", "rank").collect()]
    half = round(0.5**0.5, 9)
    assert got == [(0, 1, 2, half), (0, 2, 3, half), (0, 3, 50, 0.0), (50, 1, 2, half), (50, 2, 3, half), (50, 3, 0, 0.0)]
    assert nearest_vectors(spark, frame.where("false")).collect() == []


def test_queries_see_all_of_a_small_table(spark):
    vectors = np.random.default_rng(7).normal(size=(40, 16))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_vectors(spark, frame, is_query="true", nearest=39).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == exact_neighbours(list(range(40)), vectors, range(40), 39)


def test_a_similar_line_is_found_behind_others_that_only_look_close(spark):
    rng = np.random.default_rng(3)

    def letters(n):
        return "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz "), n))

    rows = []
    for _ in range(30):
        # Lines made up for the test: one with a typo, and eight whose ends differ too much.
        line = letters(160)
        others = [line[:130] + letters(20) + line[150:] for _ in range(8)]
        rows += [line, *others, line[:140] + "#9" + line[142:]]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    removed = {r.doc_id for r in without_repeated_lines(spark, table).where("n_removed > 0").collect()}
    assert {10 * k + 9 for k in range(30)} <= removed
