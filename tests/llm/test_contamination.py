import random
import re

import pytest
from pyspark.sql import functions as F

from tessera.llm import contamination

SCHEMA = "doc_id long, text string, words string, similarity double, item_id long"


@pytest.fixture(scope="module")
def rng():
    return random.Random(8)


def prose(rng, n):
    return [f"{rng.choice(['ka', 'lo', 'Mü'])}{rng.randrange(3_000)}" for _ in range(n)]


def shingles(words):
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize("broadcast_rows", [contamination.MAX_BROADCAST_ROWS, 0])
def test_finds_exact_and_changed_passages(spark, rng, monkeypatch, broadcast_rows):
    """Made-up items in made-up documents, some with one changed word; the similarity is counted by hand."""
    monkeypatch.setattr(contamination, "MAX_BROADCAST_ROWS", broadcast_rows)
    items = [prose(rng, n) for n in [13, 14, 15, 17, 21, 22, 23, 30, 48, 59, 80, 150] * 3]
    rows, want = [], {}
    for i, item in enumerate(items):
        for change in range(3):
            passage = list(item)
            if change:
                passage[rng.randrange(len(item)) if change == 1 else -1] = "changed"
            doc_id = 10 * i + change
            body = prose(rng, rng.randrange(60)) + passage + prose(rng, rng.randrange(60))
            rows.append((doc_id, (", " if i % 2 else "\n").join(body).upper(), "x", 0.5, 3))
            a, b = shingles(item), shingles(passage)
            if len(a & b) >= 0.8 * len(a | b):
                want[doc_id, i] = round(len(a & b) / len(a | b), 6)
    rows += [(5_000 + i, " ".join(prose(rng, 200)), "x", 0.5, 3) for i in range(50)]
    docs = spark.createDataFrame(rows, SCHEMA)
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): round(r.similarity, 6) for r in contamination.leaks(docs, benchmark).collect()}
    assert got == want
    kept = contamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - {doc_id for doc_id, _ in want}


def test_items_that_share_text_are_found_when_changed(spark, rng):
    """Made-up items: one under two ids, one under twenty, and ten with the same first 30 of 50 words."""
    twice, often, template = prose(rng, 59), prose(rng, 59), prose(rng, 30)
    items = [twice] * 2 + [often] * 20 + [template + prose(rng, 20) for _ in range(10)]
    passages = [twice[:29] + ["changed"] + twice[30:], often[:-1] + ["changed"], items[22][:10] + ["changed"] + items[22][11:]]
    docs = spark.createDataFrame([(i, " ".join(prose(rng, 20) + p), "x", 0.5, 3) for i, p in enumerate(passages)], SCHEMA)
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): round(r.similarity, 6) for r in contamination.leaks(docs, benchmark).collect()}
    assert got.keys() == {(0, 0), (0, 1), *((1, i) for i in range(2, 22)), (2, 22)}
    assert {got[0, 0], got[0, 1]} == {round(50 / 60, 6)}


def test_no_words_are_shuffled_to_a_large_index(spark, rng, monkeypatch):
    monkeypatch.setattr(contamination, "MAX_BROADCAST_ROWS", 0)
    item = " ".join(prose(rng, 30))
    docs = spark.createDataFrame([(1, item, "x", 0.5, 3)], SCHEMA)
    found = contamination.leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    plan = found._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    shuffled = re.findall(r"Exchange\nInput \[\d+\]: \[(.*?)\]\nArguments: hashpartitioning\(part#", plan)
    assert len(shuffled) == 2
    assert not any("words#" in columns for columns in shuffled)


def test_finds_short_items_word_for_word(spark, rng):
    """Made-up questions of 1 to 12 words, and some in scripts without spaces."""
    items = [" ".join(prose(rng, n)) for n in range(1, 13)] + ["水の沸点は何度ですか", "น้ำเดือดที่กี่องศา", "中国的首都是哪座城市？它在哪一年成为首都？"]
    rows = [(i, f"{' '.join(prose(rng, 30))}, {item.upper()}! {' '.join(prose(rng, 30))}", "x", 0.5, 3) for i, item in enumerate(items[:12])]
    rows += [(i, f"今日は{item}と聞いた", "x", 0.5, 3) for i, item in enumerate(items[12:], 12)]
    rows += [(100 + i, " ".join(["other", *item.split()[1:]]), "x", 0.5, 3) for i, item in enumerate(items[:12])]
    rows += [(200, "นำเดือดที่กี่องศา", "x", 0.5, 3)]
    docs = spark.createDataFrame(rows, SCHEMA)
    benchmark = spark.createDataFrame([*enumerate(items), (50, "?!")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.similarity) for r in contamination.leaks(docs, benchmark).collect()}
    assert got == {(i, i, 1.0) for i in range(len(items))}


def test_index_finds_every_fingerprint_within_the_radius(spark, rng):
    numbers = [rng.getrandbits(56) for _ in range(300)]
    flipped = [n ^ sum(1 << b for b in rng.sample(range(56), rng.randint(0, 3))) for n in numbers]
    df = spark.createDataFrame(list(zip(numbers, flipped, strict=True)), "a long, b long")
    shared = F.arrays_overlap(*[contamination._parts(F.col(c), F.lit(8)) for c in "ab"])
    assert df.where(~shared).count() == 0


def test_fingerprint_bits_are_majorities(spark, rng):
    words = prose(rng, 40)
    df = spark.createDataFrame([(words,)], "words array<string>")
    pairs = [r[0] for r in spark.createDataFrame(list(zip(words, words[1:])), "a string, b string").select(F.xxhash64("a", "b")).collect()]
    for stride in (1, 4):
        windows = contamination.fingerprints(df, stride).first().windows
        assert {w.at % stride for w in windows} == {0}
        for w in windows:
            inside = pairs[w.at:w.at + w.size]
            assert w.print == sum(1 << b for b in range(56) if sum(p >> b & 1 for p in inside) > w.size / 2)


def test_odd_rows(spark):
    item = " ".join(f"word{i}" for i in range(20))
    docs = spark.createDataFrame([(1, None, "", None, 1), (2, "", "", None, 1), (None, item, "", None, 1), (3, "a b", "", None, 1),
                                  (4, item, "", None, 1), (4, item, "", None, 1), (5, "long " * 100_000 + item, "", None, 1)], SCHEMA)
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "short item"), (None, item)], "item_id long, text string")
    got = contamination.leaks(docs, benchmark.where("item_id IS NOT NULL")).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(4, 7), (5, 7)]
    assert contamination.leaks(docs, benchmark.limit(0)).count() == 0
    assert contamination.leaks(docs.limit(0), benchmark).count() == 0
    assert {r.doc_id for r in contamination.drop_contaminated(docs, benchmark).collect()} == {None, 1, 2, 3}
