"""Groups of near-copies of texts, found with circulant MinHash and confirmed exactly.

All signature coordinates come from two permutations: the first places the
shingles on a ring, the second is read at that place shifted by the number of
the coordinate.  Texts whose coordinates agree in a band become candidates, and
a link is only drawn after comparing whole shingle sets.

No group is expanded into pairs.  Equal sets are compared once, and every bucket
first links its members to its smallest one.  Only buckets that still hold
several components are compared in full: small ones pair by pair, crowded ones
in tiles that report a spanning set of links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tessera.llm.components import connected_components
from tessera.llm.text import read_documents
from tessera.llm.words import mix, shingle_sets
from tessera.session import ensure_checkpoint_dir

BANDS, ROWS = 28, 5  # finds a pair of similarity 0.8 with probability 0.99998
MIN_PERCENT = 80
CROWD = 32  # members of a bucket that is compared in tiles
TILE, TILE_SHINGLES = 1024, 1_000_000  # most texts, and about the most shingles, of a tile
MIN_SKETCH_MATCHES = BANDS * ROWS * 6 // 10  # similarity 0.8 agrees less once in 10**8 pairs


def signature(shingles: np.ndarray) -> np.ndarray:
    """``BANDS * ROWS`` MinHash coordinates of a non-empty shingle set."""
    ring = (shingles >> np.uint64(32)).astype("uint32")
    shifts = np.arange(BANDS * ROWS, dtype="uint32")[:, None]
    out = np.full(len(shifts), 0xFFFFFFFF, "uint32")
    for start in range(0, len(ring), 512):
        x = ring[start:start + 512] + shifts
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x7FEB352D)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x846CA68B)
        x ^= x >> np.uint32(16)
        np.minimum(out, x.min(axis=1), out=out)
    return out


def _signatures(words: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch["text"].to_pylist(), words):
                if not len(shingles):
                    rows.append((0, None, None, None))
                    continue
                coordinates = signature(shingles)
                bands = np.zeros(BANDS, "uint64")
                for column in coordinates.reshape(BANDS, ROWS).T:
                    bands = mix(bands + column)
                bands = mix(bands + np.arange(BANDS, dtype="uint64"))
                place = mix(shingles + np.uint64(1))
                whole = np.array([shingles.sum(), place.sum()], "uint64").tobytes()
                rows.append((len(shingles), whole, bands.view("int64"), (coordinates & 0xFF).astype("uint8").tobytes()))
            size, whole, bands, sketch = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(size, pa.int64()), pa.array(whole, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketch, pa.binary())],
                ["doc_id", "n_shingles", "whole", "bands", "sketch"])

    return describe


def _sets(words: int):
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch["text"].to_pylist(), words)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    return collect


@F.arrow_udf(BooleanType())
def _sketches_agree(a: pa.Array, b: pa.Array) -> pa.Array:
    both = [np.frombuffer(b"".join(x.to_pylist()), "uint8").reshape(-1, BANDS * ROWS) for x in (a, b)]
    return pa.array((both[0] == both[1]).sum(axis=1) >= MIN_SKETCH_MATCHES)


@F.arrow_udf(BooleanType())
def _sets_similar(a: pa.Array, b: pa.Array) -> pa.Array:
    out = []
    for x, y in zip(a, b, strict=True):
        x, y = (np.frombuffer(s.as_buffer(), "uint64") for s in (x, y))
        shared = len(np.intersect1d(x, y, assume_unique=True))
        out.append(100 * shared >= MIN_PERCENT * (len(x) + len(y) - shared))
    return pa.array(out, pa.bool_())


def _crowd_links(table: pa.Table) -> pa.Table:
    """Links within two tiles of a bucket, as each member's smallest connected id."""
    ids = table["doc_id"].to_numpy()
    sets = [np.frombuffer(x.as_buffer(), "uint64") for x in table["shingles"]]
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(ids)), sizes)
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = holders[column] > 1
    owner, (columns, column) = owner[several], np.unique(column[several], return_inverse=True)
    shared = np.zeros((len(ids), len(ids)), "float32")
    order = np.argsort(column, kind="stable")
    cuts = np.searchsorted(column[order], np.arange(0, len(columns) + 4096, 4096))
    for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
        holds = np.zeros((len(ids), 4096), "float32")
        part = order[start:end]
        holds[owner[part], column[part] - 4096 * i] = 1
        shared += holds @ holds.T
    linked = 100 * shared >= MIN_PERCENT * (sizes[:, None] + sizes - shared)
    roots, before = ids.copy(), None
    while before is None or (roots != before).any():
        before, roots = roots, np.where(linked, roots, ids[:, None]).min(axis=1)
    return pa.table({"a": roots, "b": ids}).filter(pa.array(roots != ids))


def _beside(column: str, values: DataFrame, value: str) -> DataFrame:
    return values.select(F.col("doc_id").alias(column), F.col(value).alias(f"{value}_{column}"))


def _likely(pairs: DataFrame, described: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose signatures agree often enough."""
    sketched = pairs.join(_beside("a", described, "sketch"), "a").join(_beside("b", described, "sketch"), "b")
    return sketched.where(_sketches_agree("sketch_a", "sketch_b")).select("a", "b").checkpoint()


def _sets_of(ids: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    return docs.join(ids.distinct(), "doc_id", "left_semi").mapInArrow(_sets(words), "doc_id long, shingles binary").checkpoint()


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole shingle sets are similar enough."""
    full = pairs.join(_beside("a", sets, "shingles"), "a").join(_beside("b", sets, "shingles"), "b")
    return full.where(_sets_similar("shingles_a", "shingles_b")).select("a", "b").checkpoint()


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))


def near_duplicates(docs: DataFrame, words: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Texts are linked if their sets of ``words``-word shingles (A-Z lower-cased)
    have a similarity of at least ``MIN_PERCENT`` percent; ``component_id`` is the
    smallest id that links lead to, the row's own included.  Null texts and texts
    without words have no shingles and no links.  Rows without id keep a null
    component; rows that share an id must share their text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = texts.mapInArrow(
        _signatures(words), "doc_id long, n_shingles long, whole binary, bands array<long>, sketch binary").checkpoint()
    known = described.where(F.col("doc_id").isNotNull() & F.col("whole").isNotNull())

    first = known.groupBy("whole").agg(F.min("doc_id").alias("first"))
    leaders = known.join(first, (known["doc_id"] == first["first"]) & (known["whole"] == first["whole"]), "left_semi")
    leaders = leaders.select("doc_id", "n_shingles", "bands", "sketch").dropDuplicates(["doc_id"])
    member = leaders.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    lowest = member.groupBy("band").agg(F.min("doc_id").alias("low"), F.count(F.lit(1)).alias("n")).where("n > 1")
    member = member.join(lowest, "band").select("band", "doc_id", "n_shingles", "low").checkpoint()

    star = member.where("doc_id > low").select(F.col("low").alias("a"), F.col("doc_id").alias("b")).distinct()
    likely = _likely(star, leaders)
    links = _similar(likely, _sets_of(_ends(likely), texts, words))

    open_member = _members_of_open_buckets(member, connected_components(links)).checkpoint()
    crowd = open_member.where(F.col("n") > CROWD)
    likely = _likely(_pairs(open_member.where(F.col("n") <= CROWD)).join(star, ["a", "b"], "left_anti"), leaders)
    sets = _sets_of(_ends(likely).union(crowd.select("doc_id")), texts, words)
    links = links.union(_similar(likely, sets)).union(_tile_pairs(crowd).join(sets, "doc_id").groupBy("band", "x", "y")
                                                      .applyInArrow(_crowd_links, "a long, b long"))

    component = connected_components(links)
    group = (first.join(component, F.col("first") == F.col("id"), "left")
             .select("whole", F.coalesce("component", "first").alias("found")))
    return (described.join(group, "whole", "left")
            .select("doc_id", "n_shingles", F.coalesce("found", "doc_id").alias("component_id")))


def _members_of_open_buckets(member: DataFrame, component: DataFrame) -> DataFrame:
    """Members of the buckets that hold several components, with that of each, their number ``n`` and all their shingles."""
    placed = (member.join(component, F.col("doc_id") == F.col("id"), "left")
              .select("band", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")))
    still_open = (placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y"),
                                              F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("shingles"))
                  .where("x < y").select("band", "n", "shingles"))
    return placed.drop("n_shingles").join(still_open, "band")


def _pairs(member: DataFrame) -> DataFrame:
    """Pairs that share a bucket but not a component."""
    a, b = (member.select("band", F.col("doc_id").alias(c), F.col("component").alias(f"{c}_in")) for c in "ab")
    return a.join(b, "band").where("a < b AND a_in != b_in").select("a", "b").distinct()


def _tile_pairs(crowd: DataFrame) -> DataFrame:
    """``doc_id`` in every pair of tiles ``x`` <= ``y`` of its bucket that it takes part in."""
    tiles = F.greatest(F.ceil(F.col("n") / TILE), F.ceil(F.col("shingles") / TILE_SHINGLES)).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), tiles).cast("int")
    other = crowd.select("band", "doc_id", own.alias("own"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
    return other.select("band", "doc_id", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))


def keep_first(docs: DataFrame, words: int = 5) -> DataFrame:
    """``docs`` without near-copies: of each group the row with the smallest id stays."""
    found = near_duplicates(docs, words)
    copies = found.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: size of its set of four-word shingles, its group, and whether it is the one to keep."""
    found = near_duplicates(read_documents(spark, data_dir), words=4)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
