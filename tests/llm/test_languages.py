import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import languages

SCHEMA = "doc_id long, text string, label string, language string, score double"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, y, "x", 0.5) for i, (t, y) in enumerate(rows)], SCHEMA)


def texts(n, seed):
    """Made-up languages that differ in their syllables."""
    rng = random.Random(seed)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["strä", "wun", "erd"], "cc": ["ка", "ло", "ми"]}
    return [(" ".join("".join(rng.choices(syllables[y], k=3)) for _ in range(12)), y) for y in syllables for _ in range(n)]


@pytest.fixture(scope="module")
def filters(spark):
    return languages.fit_languages(docs(spark, texts(40, 1)))


def test_predicts_held_out_texts(spark, filters):
    held_out = docs(spark, texts(60, 2))
    got = languages.identify(held_out, filters)
    assert got.where(F.col("row.label") != F.col("language")).count() == 0
    assert got.select("row.*").columns == held_out.columns


def test_odd_texts(spark, filters):
    odd = docs(spark, [(None, None), ("", None), ("12 !?\n", None), ("漢字", None), ("kalomi " * 400_000, None), ("K", None)])
    got = [(r.language, r.score) for r in languages.identify(odd, filters).orderBy("row.doc_id").collect()]
    assert got[:3] == [("und", 0.0)] * 3
    assert got[3] == ("aa", 0.0)
    assert got[4][0] == "aa" and 0 < got[4][1] <= 1
    assert languages.identify(odd.limit(0), filters).count() == 0
    none = languages.fit_languages(odd.limit(0))
    assert {r.language for r in languages.identify(odd, none).collect()} == {"und"}


def test_chunks_do_not_change_the_ngrams(monkeypatch):
    words = ["Überall some Words,  and\nmore", None, "a", "b c " * 50]

    def counted():
        parts = list(languages.grams(words))
        return sorted(zip(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]), strict=True))

    whole = counted()
    monkeypatch.setattr(languages, "CHUNK", 7)
    assert counted() == whole


def test_filters_hold_every_member():
    rng = np.random.default_rng(1)
    members = {f"l{i:03}": rng.integers(0, 2**63, 50).astype("uint64") for i in range(70)}
    filters = languages.LanguageFilters(members)
    for i, hashes in enumerate(members.values()):
        rows = [filters.table[i // 64, at] for at in filters._slots(hashes)]
        assert all(filters._bit(rows[0] & rows[1] & rows[2], i) == 1)


def test_held_out_documents_of_the_table(spark, sf001):
    got = languages.language_predictions(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    assert got.count() == truth.count()
    assert got.where("held_out").join(truth, "doc_id").agg(F.avg(F.expr("int(lang_pred = lang)"))).first()[0] > 0.98
