import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tessera.llm.quality_rules import judge, learn_rules, rule_report, text_statistics
from tessera.sources.files import read_landed


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^ \t\n\x0b\f\r]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^ \t\n\x0b\f\r]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_statistics_match_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n ", "one", "a b", "a b c", "a a a a", "x\n\n x\nx\n", "é# <b> |\n", "a b c " * 400]
    texts += ["".join(rng.choice(["a", "b", "c", " ", " ", "\n", "#", "\t", "ß"]) for _ in range(rng.randrange(200))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, n_words int")
    for r in text_statistics(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_force(texts[r.doc_id])


def test_rules_find_planted_conjunctions(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        a, b, c = rng.random(), rng.random(), rng.random()
        rows.append((i, int(not (a > 0.8 and b > 0.5 or c > 0.9)), a, b, c, *[rng.random()] * 6))
    names = "word_length symbols_per_word capitals_per_character digits_per_character marks_per_word echoes_per_word repeated_words repeated_lines words_per_line"
    data = spark.createDataFrame(rows, "doc_id int, label int, " + ", ".join(f"{n} double" for n in names.split()))
    rules = learn_rules(data)
    assert rules.rules and rules.default == 1
    assert data.where(F.expr(rules.sql()) != F.col("label")).count() < 0.07 * len(rows)


def test_no_labels_keep_what_passes(spark):
    docs = spark.createDataFrame([(1, "good words " + " ".join(map(str, range(60)))), (2, "short"), (3, None)], "doc_id long, text string")
    judged, rules = judge(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert rules.sql() == "1"
    assert {r.doc_id: r.kept for r in judged.collect()} == {1: True, 2: False, 3: False}


def test_held_out_documents_are_judged_like_their_labels(spark, sf001):
    docs, labels = read_landed(spark, sf001, "documents"), read_landed(spark, sf001, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 0
    judged, rules = judge(docs, labels.where(~held_out))
    seen = judged.where("NOT base_failed").join(labels.where(held_out), "doc_id")
    right = seen.where(F.col("kept").cast("int") == F.col("quality")).count()
    assert right >= 0.95 * seen.count(), rules.sql()


def test_report_has_every_document(spark, sf0001):
    assert rule_report(spark, sf0001).count() == read_landed(spark, sf0001, "documents").count()
