import random

from logtally.llm.repeated_passages import without_repeated_passages


def expected(rows, length):
    """Every window held against all earlier ones."""
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            window = data[i : i + length]
            if window in seen:
                gone[i : i + length] = [True] * length
            seen.add(window)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def made_up_rows():
    draw = random.Random(2)
    passages = ["".join(draw.choice("abcdé fgh\n") for _ in range(draw.randint(80, 500))) for _ in range(12)]
    rows = []
    for i in range(90):
        text = "".join(draw.choice([draw.choice(passages), "".join(draw.choice("xyzü w") for _ in range(draw.randint(0, 150)))]) for _ in range(draw.randint(1, 6)))
        if text and draw.random() < 0.5:
            k = draw.randrange(len(text))
            text = text[:k] + "#" + text[k + 1 :]
        rows.append((500 - 3 * i, text))
    return rows + [(1000, None), (1001, ""), (1002, "a" * 5000), (1003, "ab" * 700), (1004, "a" * 99), (1005, "a" * 100), (1006, rows[0][1]), (1007, "abcabcabd" * 60)]


def test_equals_window_by_window_search(spark):
    rows = made_up_rows()
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    for length in (100, 40):
        got = sorted(tuple(r)[:4] + (bytes(r.kept),) for r in without_repeated_passages(spark, frame, length).collect())
        assert got == expected(rows, length)


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = "made up words that go on for a while " * 2 + "and then some more of them, up to a hundred bytes and over"
    frame = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in without_repeated_passages(spark, frame).collect())
    assert got == [(0, 0), (1, 0), (1, 0), (2, len(text))]
    assert without_repeated_passages(spark, frame.where("false")).collect() == []


def test_a_line_shared_by_different_texts_is_spread_over_tasks(spark):
    draw = random.Random(4)
    letters = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    # Made-up texts around one line of 90 bytes; every tenth also has the words around it.
    line, around = letters(90), letters(40)
    rows = [(i, letters(60) + (around if i % 10 == 0 else letters(40)) + line + letters(60)) for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    want = expected(rows, 100)
    assert sum(r[2] for r in want) >= 29 * 130  # more where the next letters are equal by chance
    for crowd in (1_000, 0):
        got = sorted(tuple(r)[:4] + (bytes(r.kept),) for r in without_repeated_passages(spark, frame, crowd=crowd).collect())
        assert got == want
    rows = made_up_rows()
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r)[:4] + (bytes(r.kept),) for r in without_repeated_passages(spark, frame, 40, crowd=0).collect()) == expected(rows, 40)
