"""Near-copies among embedding vectors of one label, found by comparing blocks of vectors.

The vectors of a label are dealt into blocks, and every two blocks meet once, in a
task of their own.  A block holds as many vectors as a task can compare in memory,
so a vector travels to few tasks.  Every pair is judged by its cosine in double
precision.

Two blocks report sums and a spanning set of links, not pairs, so a large group of
near-copies yields no more rows than it has vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.session import ensure_checkpoint_dir
from tessera.sources.files import read_landed

TILE = 32_768  # vectors of a block, if they have up to TILE_SIZE numbers; longer ones make smaller blocks
TILE_SIZE = 64
ROWS, COLUMNS = 1024, 4096  # cosines held at once


def _prepare(kind: str):
    """Each vector as bytes, with a digest that copies share; both are null for a vector without a direction."""
    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for row in batch["embedding"]:
                vector = None if row.values is None or row.values.null_count else row.values.to_numpy(zero_copy_only=False).astype(kind)
                usable = vector is not None and len(vector) and np.isfinite(vector).all() and vector.any()
                packed.append(vector.tobytes() if usable else None)
            digests = [v and blake2b(v, digest_size=16).digest() for v in packed]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(digests, pa.binary()), pa.array(packed, pa.binary())],
                                             ["vec_id", "label", "digest", "vector"])

    return prepare


def _units(vectors: pa.ChunkedArray, kind: str) -> np.ndarray:
    """Vectors of one length, scaled to length 1."""
    found = np.frombuffer(b"".join(vectors.to_pylist()), kind).reshape(len(vectors), -1).astype(float)
    found /= np.abs(found).max(1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _join(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``parent``, each row's smallest known relative, after linking the rows ``a`` with the rows ``b``."""
    while (apart := parent[a] != parent[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b]))
        while (parent != (higher := parent[parent])).any():
            parent = higher
    return parent


def _compare(kind: str, min_cosine: float):
    """Links of the vectors in two blocks (or within one), and the smallest id they lead to there."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, copies, block = (table[c].to_numpy() for c in ("id", "copies", "block"))
        units, links, parent = _units(table["vector"], kind), np.zeros(len(ids), "int64"), np.arange(len(ids))
        within = table["x"][0] == table["y"][0]
        left, right = np.flatnonzero(block == table["x"][0].as_py()), np.flatnonzero(block == table["y"][0].as_py())
        for i in range(0, len(left), ROWS):
            a = left[i:i + ROWS]
            for j in range(i if within else 0, len(right), COLUMNS):
                b = right[j:j + COLUMNS]
                near = units[a] @ units[b].T >= min_cosine
                if within and j == i:
                    near = np.triu(near, 1)
                x, y = a[(found := np.nonzero(near))[0]], b[found[1]]
                np.add.at(links, x, copies[y])
                np.add.at(links, y, copies[x])
                parent = _join(parent, x, y)
        return pa.table({"id": ids, "links": links, "root": ids[parent]}).filter(pa.array(links > 0))

    return compare


def linked_vectors(vectors: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row of ``vectors``.

    Vectors link if they have the same label and length and a cosine of at least
    ``min_cosine``; ``component_id`` is the smallest id that links lead to, the
    row's own included.  Rows with a null id or label, and vectors that are null,
    empty, zero or hold a null or a number that is not finite, have no links.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    kind, sent = ("float32", "array<float>") if single else ("float64", "array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast(sent).alias("embedding"))
    packed = rows.mapInArrow(_prepare(kind), "vec_id long, label string, digest binary, vector binary")
    usable = packed.where("vec_id IS NOT NULL AND label IS NOT NULL AND digest IS NOT NULL")
    ready = usable.groupBy("label", "digest").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"),
                                                  F.first("vector").alias("vector")).checkpoint()

    group = ["label", "size"]
    sized = ready.select("id", "copies", "label", F.octet_length("vector").alias("size"), "vector")
    room = F.greatest(F.lit(1), F.floor(F.lit(TILE) / F.greatest(F.lit(1), F.col("size") / (np.dtype(kind).itemsize * TILE_SIZE))))
    blocks = sized.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).select(*group, F.ceil(F.col("n") / room).alias("blocks"))
    dealt = (sized.join(blocks, group).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    pairs = dealt.select("id", "copies", "vector", "block", *group, F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
    found = pairs.groupBy(*group, "x", "y").applyInArrow(_compare(kind, min_cosine), "id long, links long, root long").checkpoint()

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    component = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    member = (ready.select("label", "digest", "id", "copies").join(links, "id", "left").join(component, "id", "left")
              .select("label", "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    # A row without an id belongs to no group, whatever its vector.
    keyed = packed.select("vec_id", "label", F.when(F.col("vec_id").isNotNull(), F.col("digest")).alias("digest"))
    return keyed.join(member, ["label", "digest"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed vector: its links, its group, and whether it is the one to keep."""
    found = linked_vectors(read_landed(spark, data_dir, "embeddings"))
    return found.select("*", (F.col("vec_id") == F.col("component_id")).alias("kept"))
