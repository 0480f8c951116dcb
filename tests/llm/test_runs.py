import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tessera.llm.runs import landed_run_report, periodic_runs, run_report


def brute_force(words):
    found = {}
    n = len(words)
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            if i > start and i - start + q >= max(12, 2 * q):
                found.setdefault((start, i - start + q), q)
            i += 1
    return sorted((s, length, q) for (s, length), q in found.items())


def made_up_texts():
    """Random words from few letters, repeated phrases of all lengths, and odd texts."""
    rng = random.Random(7)
    texts = [None, "", " \n\t", "one", "a " * 11, "a " * 12, "b b\tb\nb b b b b b b b b c", "x y " * 12, "A a " * 6, "a " * 3000]
    for _ in range(250):
        letters = "ab" if rng.random() < 0.5 else "abcdefgh"
        texts.append(" ".join(rng.choice(letters) for _ in range(rng.randrange(1, 120))))
    for _ in range(250):
        parts = []
        for _ in range(rng.randrange(1, 4)):
            phrase = [str(rng.randrange(30)) for _ in range(rng.randrange(1, 40))]
            many = phrase * rng.randrange(1, 6)
            parts += many[:rng.randrange(1, len(many) + 1)]
        texts.append(" ".join(parts))
    texts.append(" ".join((["a"] * 70 + ["b"]) * 5))
    return texts


def test_runs_match_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    rows = {r.doc_id: r for r in periodic_runs(docs.repartition(3)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^ \t\n\x0b\f\r]+", text or "")
        runs = brute_force(words)
        assert [tuple(r) for r in rows[i].runs] == runs, text
        dropped = {j for s, n, q in runs for j in range(s + q, s + n)}
        assert rows[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in dropped)
        assert rows[i].n_words == len(words)


def test_report_names_the_longest_run(spark):
    text = "a b " * 6 + "c " + "d " * 12
    rows = {r.doc_id: r for r in run_report(spark.createDataFrame([(1, text), (2, None), (2, "a")], "doc_id long, text string")).collect()}
    one = rows[1]
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 0, 12, 2, 6000)
    assert one.runs_sha256 == hashlib.sha256(b"0,12,2\n13,12,1\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"a b c d").hexdigest()
    assert rows[2].n_runs == 0 and rows[2].start is None and rows[2].exponent_milli is None


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("words", [200_000])
def test_one_long_text_of_one_word(spark, words):
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a "), words).alias("text"))
    assert [tuple(r) for r in periodic_runs(docs).first().runs] == [(0, words, 1)]


def test_landed_documents(spark, sf0001):
    assert landed_run_report(spark, sf0001).where("runs_sha256 IS NULL OR collapsed_sha256 IS NULL").count() == 0
