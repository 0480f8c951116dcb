import random

import pytest
from pyspark.sql import functions as F

from tessera.llm import quality

SCHEMA = "doc_id long, text string, score double, votes int, features string, label int"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up prose, and the same prose damaged in four ways."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(3_000)]
    damage = [lambda w: w.upper() + "!!", lambda w: w + rng.choice(["###", "$$$"]), lambda w: f"{w} |", lambda w: f"{w} {w} {w}"]
    rows = []
    for i in range(600):
        text = [w.capitalize() if j % 9 == 0 else w + "." * (j % 9 == 8) for j, w in enumerate(rng.sample(words, 60))]
        if i % 5 == 0:
            text = [damage[i // 5 % 4](w) for w in text]
        rows.append((i, " ".join(text), 0.5, 1, "x", int(i % 5 != 0)))
    return spark.createDataFrame(rows, SCHEMA)


def test_finds_damaged_texts_without_labels(docs):
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(600) if i % 5]


def test_odd_texts(spark, docs):
    model = quality.fit_quality(docs)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "Short one."), (5, "same " * 200_000), (6, "x" * 300_000)],
                                "doc_id long, text string")
    scores = {r.row.doc_id: r.score for r in quality.score_quality(odd, model).collect()}
    assert [scores[i] for i in (1, 2, 3)] == [0.0] * 3
    assert scores[4] > 0.5 > scores[5]
    assert 0 <= scores[6] <= 1
    for nothing in (odd.limit(0), odd.where("doc_id < 4")):
        assert quality.fit_quality(nothing) is None
        assert quality.keep_good(nothing).count() == 0


def test_posteriors_weigh_rules_by_their_accuracy():
    """Rules 0 and 1 agree with each other; rule 2 votes at random."""
    counts = {}
    for good, n in ((1, 800), (0, 200)):
        for noise in (0, 1):
            counts[good + 3 * good + 9 * noise] = n // 2
    posterior = quality.pattern_posteriors(counts, 3)
    assert all((p > 0.9) == (pattern % 3 == 1) for pattern, p in posterior.items())


def test_agrees_with_hand_made_labels(spark, sf001):
    got = quality.quality_scores(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    assert got.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert got.join(labels, "doc_id").agg(F.avg(F.expr("int(int(kept) = quality)"))).first()[0] > 0.97
