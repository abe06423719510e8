"""The whole corpus pipeline over a few made-up documents."""

import random

import corpus_pipeline


def made_up_documents():
    draw = random.Random(6)
    common = "the of and to in a is that for it as was with be".split()
    word = lambda: draw.choice(common) if draw.random() < 0.5 else "".join(draw.choice("abcdefghilmnoprstu") for _ in range(draw.randint(3, 8)))
    text = lambda: "\n".join(" ".join(word() for _ in range(25)) for _ in range(6))
    clean = [text() for _ in range(30)]
    footer = "All of the pages on this site are made up for a test and belong to nobody at all"
    rows = [(i, f"{t}\n{footer}") for i, t in enumerate(clean)]
    rows += [(100, clean[3].replace(" the ", " one ", 1)), (101, clean[4])]
    # An invented credential.
    rows += [(102, text() + "\npassword = hunter2hunter2 is in a text"), (103, "#|# " * 200), (104, None), (105, "")]
    return rows


def test_each_stage_does_its_work_and_keeps_the_columns(spark, tmp_path):
    rows = [(i, t, "en", "web", len(t or ""), "x", 1, None) for i, t in made_up_documents()]
    columns = "doc_id long, text string, lang string, source string, n_chars int, secrets string, n_words int, n_lines string"
    docs = spark.createDataFrame(rows, columns)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        done = stage(spark, docs, str(tmp_path))
        assert done.dtypes == docs.dtypes, name
        docs = spark.createDataFrame(done.collect(), docs.schema)
        left[name] = {r.doc_id: r.text for r in docs.collect()}
        assert all(r.n_chars == len(r.text) and r.secrets == "x" and r.n_words == 1 for r in docs.collect())
    assert set(left["quality rules"]) == {*range(30), 100, 101, 102}
    assert sum("belong to nobody" in t for t in left["line dedup"].values()) == 1
    assert set(left["near duplicates"]) == {*range(30), 102}
    assert "hunter2" not in left["secret scan"][102] and "is in a text" in left["secret scan"][102]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {*range(30), 102}


def test_an_empty_table_gives_no_sequences(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
