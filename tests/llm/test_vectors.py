import os

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string, n_links long"


def expected(rows, min_cosine=0.98):
    """Links and components by comparing all pairs."""
    usable = {}
    for i, v, label in rows:
        if i is not None and label is not None and v and None not in v and np.isfinite(v).all() and np.any(v):
            x = np.array(v, "float32").astype(float)
            usable[i] = (label, x / np.linalg.norm(x))
    root, links = {i: i for i, *_ in rows}, {i: 0 for i, *_ in rows}
    pairs = [(a, b) for a, (la, x) in usable.items() for b, (lb, y) in usable.items()
             if a < b and la == lb and len(x) == len(y) and x @ y >= min_cosine]
    for a, b in pairs:
        links[a] += 1
        links[b] += 1
    for _ in rows:
        before = dict(root)
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
        if before == root:
            break
    return {i: (links[i], root[i]) for i in root}


def test_matches_comparison_of_all_pairs(spark, monkeypatch):
    """Made-up vectors: close groups, chains of close vectors, exact copies, scaled copies and odd ones."""
    monkeypatch.setattr(vectors, "TILE", 16)
    rng = np.random.default_rng(3)
    found = []
    for size in (64, 10, 3, 1):
        for _ in range(12):
            x = rng.standard_normal(size)
            for _ in range(rng.integers(1, 20)):
                found.append(x.tolist())
                x = x + rng.standard_normal(size) * rng.choice([0, 0.05, 0.15])
    found += [(2 * np.array(found[0])).tolist(), [0.0] * 64, None, [], [1.0, None], [float("nan")] * 64, [float("inf")] * 64]
    rows = [(i, v, int(rng.integers(0, 2)) if i % 40 else None) for i, v in enumerate(found)]
    df = spark.createDataFrame([(*r, "x", 5) for r in rows], SCHEMA)
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.linked_vectors(df).collect()}
    assert got == expected(rows)
    assert vectors.linked_vectors(df.limit(0)).count() == 0


def test_landed_vectors(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicate_vectors(spark, sf001).collect()}
    assert got == expected(rows)


def test_vectors_travel_to_few_tasks(spark):
    """Made-up vectors of one label; what the search writes to disk stays near their own size."""
    folders = [str(f) for f in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]

    def files():
        return {path: os.path.getsize(path) for top in folders for at, _, names in os.walk(top) for name in names
                if os.path.exists(path := os.path.join(at, name))}

    embedding = F.array(*[F.randn(seed) for seed in range(64)]).cast("array<float>").alias("embedding")
    df = spark.range(20_000).select(F.col("id").alias("vec_id"), embedding, F.lit(1).alias("label"))
    before = files()
    assert vectors.linked_vectors(df).where("n_links = 0").count() == 20_000
    assert sum(size for path, size in files().items() if path not in before) < 6 * 20_000 * 64 * 4
