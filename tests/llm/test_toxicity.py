import random

import pytest
from pyspark.sql import functions as F

from tessera.llm import toxicity

SCHEMA = "doc_id long, text string, score double, terms string, words string, label int"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, 0.5, "x", "y", y) for i, (t, y) in enumerate(rows)], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: only an insult together with a group makes a text toxic."""
    rng = random.Random(3)
    plain = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(10)]
    out = []
    for i in range(1200):
        body = rng.sample(plain, 15) + [["grumbles"], ["islanders"], ["grumbles", "islanders"], []][i % 4]
        rng.shuffle(body)
        out.append((" ".join(body), int(i % 4 == 2)))
    return out


def test_learns_pairs_that_no_single_term_shows(spark, rows):
    model = toxicity.fit_toxicity(docs(spark, rows[:800]), vocabulary_size=50)
    held_out = docs(spark, rows[800:])
    got = model.score(held_out).select("row.label", "score").collect()
    right = sum((r.score >= toxicity.THRESHOLD) == (r.label == 1) for r in got)
    assert right / len(got) > 0.97


def test_odd_rows_get_a_score_and_keep_their_columns(spark, rows):
    model = toxicity.fit_toxicity(docs(spark, rows[:800]), vocabulary_size=50)
    odd = docs(spark, [(None, None), ("", None), ("!!", 0), ("grumbles islanders " * 50_000, 1)])
    scored = model.score(odd)
    assert all(0 <= r.score <= 1 for r in scored.collect())
    assert scored.select("row.*").columns == odd.columns
    assert model.score(odd.limit(0)).count() == 0


def test_one_label_or_no_rows_score_zero(spark, rows):
    quiet = docs(spark, [r for r in rows[:50] if not r[1]])
    for train in (quiet, quiet.limit(0)):
        scores = toxicity.fit_toxicity(train).score(quiet).agg(F.max("score")).first()
        assert scores[0] == 0


def test_held_out_documents_of_the_table(spark, sf001):
    got = toxicity.toxicity_scores(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "toxic")
    assert got.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    rate = got.where("held_out").join(labels, "doc_id").agg(F.avg(F.expr("int(predicted = toxic)"))).first()[0]
    assert rate > 0.93
