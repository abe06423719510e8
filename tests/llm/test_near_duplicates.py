import random

import numpy as np

from logtally.llm import near_duplicates as nd


def expected(rows, words=5):
    """Groups by comparing all pairs of sets."""

    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i : i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set())

    sets = [(i, shingles(t)) for i, t in rows]
    group = {i: i for i, _ in rows}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for k, (i, x) in enumerate(sets):
        for j, y in sets[:k]:
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return sorted((i, len(s), root(i), root(i) == i) for i, s in sets)


def made_up_rows():
    draw = random.Random(5)
    vocabulary = [f"w{k}" for k in range(400)]
    rows, texts = [], []
    for i in range(60):
        texts.append([draw.choice(vocabulary) for _ in range(draw.randint(20, 200))])
    for i in range(260):
        text = list(draw.choice(texts))
        for _ in range(draw.choice([0, 0, 1, 2, 3, 5, 9])):
            text[draw.randrange(len(text))] = draw.choice(vocabulary)
        rows.append((1000 - i, draw.choice([" ", "\n", "\t "]).join(text)))
    return rows + [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one  TWO"), (6, "one two three"), (7, "É é"), (8, "é é"), (9, "a " * 3000), (10, "a " * 40)]


def test_groups_equal_all_pairs_comparison(spark):
    rows = made_up_rows()
    frame = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, node int")
    assert sorted(map(tuple, nd.near_duplicates(spark, frame).collect())) == expected(rows)


def test_crowded_nodes_and_blocks_give_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr(nd, "NODE_ROWS", 8)
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", 900)
    monkeypatch.setattr(nd, "LEVELS", 2)
    rows = made_up_rows()
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, nd.near_duplicates(spark, frame).collect())) == expected(rows)


def test_trees_reach_the_recall_where_every_level_is_crowded():
    draw, trees = np.random.default_rng(4), 40_000
    nodes, tree = np.arange(trees, dtype=np.uint64), np.arange(trees)
    for _ in range(nd.LEVELS):
        twice = np.isin(nodes, nd._chosen_tokens(nodes, 0.75)[0][len(nodes) :])
        tree = np.r_[tree, tree[twice]]
        tree = tree[draw.random(len(tree)) < 0.75]
        nodes = draw.integers(0, 1 << 63, len(tree), dtype=np.uint64)
    missed = 1 - len(np.unique(tree)) / trees
    assert missed ** nd._trees(0.75, 0.9999) <= 0.00012


def test_empty_table_repeated_ids_and_null_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicates(spark, empty).collect() == []
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "x y z x y z"), (3, "x y z x y z"), (None, "a b c d e f")]
    got = nd.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, False), (1, 1, True), (2, 1, False), (2, 1, False), (3, 1, False)]
