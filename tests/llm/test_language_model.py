import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.llm import language_model

SCHEMA = "doc_id long, text string, held_out boolean, score double, block int"


def tokens(text):
    for space in "\t\n\x0b\f\r":
        text = (text or "").replace(space, " ")
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in text.split(" ") if w] + [None]


def base(rows):
    counts = Counter(t for _, text, held_out in rows if not held_out for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    return {i: (held_out, len(own := tokens(text)), sum(counts[t] > 0 for t in own), n,
                pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own))) for i, text, held_out in rows}


def run(spark, rows):
    docs = spark.createDataFrame([(i, t, h, 0.5, 1) for i, t, h in rows], SCHEMA)
    return {r.doc_id: r for r in language_model.score_texts(docs).collect()}


def test_counts_and_base_scores_for_any_number_of_blocks(spark, monkeypatch):
    rows = [(i, f"The cat É{i % 7} sat\ton the {'mat' if i % 2 else 'Mat'} \n w{i}", i % 5 == 0) for i in range(80)]
    rows += [(100, None, False), (101, "", True), (102, "new words only", True), (103, "long text " * 50_000, False)]
    whole = run(spark, rows)
    assert {i: tuple(r)[1:6] for i, r in whole.items()} == base(rows)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 100_000)
    cut = run(spark, rows)
    assert {i: tuple(r)[1:6] for i, r in cut.items()} == base(rows)
    assert {i: r.score for i, r in cut.items()} == {i: pytest.approx(r.score) for i, r in whole.items()}


def test_likelier_texts_score_higher(spark):
    """Made-up texts: after "red" comes "fox" more often than "hen"."""
    rows = [(i, "red fox" if i % 4 else "red hen", False) for i in range(60)]
    rows += [(100 + i, t, True) for i, t in enumerate(["red fox", "red hen", "fox red", "red cow"])]
    got = [run(spark, rows)[100 + i].score for i in range(4)]
    assert got[0] > got[1] > max(got[2:])
    assert 10 ** got[0] + 10 ** got[1] < 1


def test_beats_the_base_on_held_out_documents(spark, sf001):
    got = language_model.language_model_scores(spark, sf001)
    total = got.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert got.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert total[0] > total[1]


def test_nothing_to_learn_from(spark):
    assert all(r.score < 0 and r.n_known == 0 for r in run(spark, [(1, "a b", True), (2, None, True)]).values())
    assert run(spark, []) == {}
