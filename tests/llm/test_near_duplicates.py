import random

import pytest

from tessera.llm import near_duplicates as near
from tessera.llm.components import connected_components
from tessera.llm.near_duplicates import keep_first, near_duplicate_groups, near_duplicates

SCHEMA = "doc_id long, text string, band string, component_id string, whole int"


def shingles(text, words):
    found = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\x0b\f\r":
        found = found.replace(space, " ")
    found = [w for w in found.split(" ") if w]
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def expected(rows, words):
    """Components by comparing all pairs."""
    sets = {i: shingles(t, words) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


def made_up_rows():
    rng = random.Random(6)
    vocabulary = [f"w{i}é" for i in range(4_000)]
    rows = [None, "", " \n", "one", "ONE", "one two", "a b c d", "a b c d e", "a b c d e f"]
    for _ in range(12):
        base = rng.sample(vocabulary, rng.choice([30, 80, 200]))
        rows.append(" ".join(base))
        for _ in range(rng.randint(0, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 20))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(rng.choice([" ", "\n", "  "]).join(copy).upper().replace("É", "é"))
    passage = " ".join(rng.sample(vocabulary, 60))
    rows += [passage + " " + " ".join(rng.sample(vocabulary, 10 + i)) for i in range(25)]
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_matches_comparison_of_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in rows], SCHEMA)
    for words in (4, 5):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, words).collect()}
        assert got == expected(rows, words)


@pytest.mark.parametrize("texts,shingles", [(40, 10**6), (10**6, 5_000)])
def test_crowded_buckets_match_comparison_of_all_pairs(spark, monkeypatch, texts, shingles):
    """Made-up copies of one text with so many changes that about half of the pairs link."""
    monkeypatch.setattr(near, "CROWD", 3)
    monkeypatch.setattr(near, "TILE", texts)
    monkeypatch.setattr(near, "TILE_SHINGLES", shingles)
    rng = random.Random(7)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(150):
        copy = list(base)
        for _ in range(rng.randint(1, 7)):
            copy[rng.randrange(150)] = f"v{rng.randrange(9_000)}"
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, 4).collect()}
    want = expected(rows, 4)
    assert got == want and len({c for _, c in want.values()}) > 5


def test_keeps_one_of_each_group_and_all_columns(spark):
    text = "the same nine words are in each of these"
    rows = [(i, text, "x", None, i) for i in range(3, 300)] + [(1, None, None, None, None), (2, "", "", "", 2), (None, text, "", "", 3)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3]
    assert keep_first(docs.limit(0)).count() == 0


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 200)] + [(500, 900), (900, 700), (5, 5), (500, 900)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(201)} | {500: 500, 700: 500, 900: 500}


def test_groups_of_the_table(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(spark, sf0001).collect()}
    assert got == expected(rows, 4)
