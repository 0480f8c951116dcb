"""A hash tree over a table of documents, and proofs that single documents belong to it.

Every document is a leaf.  The leaves of a source, in order of their ids, form a
tree; the roots of all sources form the tree above it.  With the root published,
anyone who holds one document and its proof can tell whether it was changed.

No tree passes through one task.  Consecutive nodes are folded by superblocks,
each to the one node that stands for it a few levels higher, and so on until one
node is left.  On the way back, the nodes of a superblock meet the few nodes
outside it that their proofs need, and one function folds, proves and verifies.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.text import read_documents
from tessera.session import ensure_checkpoint_dir

FANOUT = 16
LEVELS = 3  # folded at once: superblocks of 4,096 nodes
#: Per level, from the leaf's up, the hashes before and after one's own in its run.
PATH = "array<struct<before:string,after:string>>"
NODE = "tree string, place bigint, hash string, total bigint"
PROVED = f"tree string, place bigint, root string, path {PATH}"


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of the values, each written as its length in bytes, a colon and its text; a null is a dash."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)).cast("binary"), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _fold(nodes: pd.DataFrame, height: int) -> list[list[str]]:
    """The nodes of a superblock, level by level, up to the one that stands for them all.

    Part of a larger tree always rises ``height`` levels; a whole tree stops at its root.
    """
    levels = [nodes["hash"].tolist()]
    whole = nodes["total"].iloc[0] <= FANOUT**height
    while len(levels[-1]) > 1 if whole else len(levels) <= height:
        below = levels[-1]
        levels.append([_hash("".join(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def _path(levels: list[list[str]], i: int) -> list[dict[str, str]]:
    out = []
    for nodes in levels[:-1]:
        first = i - i % FANOUT
        out.append({"before": "".join(nodes[first:i]), "after": "".join(nodes[i + 1:first + FANOUT])})
        i //= FANOUT
    return out


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with each one's ``place`` in its ``tree`` and the tree's ``total``.

    Rows are sorted by ranges, so a large tree spreads over many tasks; only the
    counts per range and tree are added up.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).checkpoint()
    at = ordered.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33))
    count = at.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offset = count.select("tree", "part", (before - F.col("first")).alias("offset"), F.sum("n").over(tree).alias("total"))
    return at.join(offset, ["tree", "part"]).withColumn("place", F.col("at") + F.col("offset")).drop("at", "part", "offset")


def _block(height: int) -> Column:
    return F.floor(F.col("place") / FANOUT**height).alias("block")


def _heights(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes, and those of every ``height``-th level above, up to the roots of all trees."""
    size = FANOUT**height

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "place": block["place"].iloc[:1] // size,
                             "hash": _fold(block, height)[-1][0], "total": -(-block["total"].iloc[:1] // size)})

    heights = [nodes]
    most = nodes.agg(F.max("total")).first()[0] or 0
    while most > 1 or len(heights) == 1:
        heights.append(heights[-1].select("tree", "place", "hash", "total").groupBy("tree", _block(height))
                       .applyInPandas(reduce, NODE).checkpoint())
        most = -(-most // size)
    return heights


def _exchange(nodes: DataFrame, outer: DataFrame, function: Callable, schema: str, height: int) -> DataFrame:
    """Bring every superblock together with the proof of the node that stands for it."""
    outer = outer.withColumn("block", F.col("place"))
    return nodes.groupBy("tree", _block(height)).cogroup(outer.groupBy("tree", "block")).applyInPandas(function, schema)


def _prove(nodes: DataFrame, outer: DataFrame, height: int) -> DataFrame:
    """Proofs of ``nodes``: inside their superblock, then on from the node that stands for it."""
    def prove(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        levels, above = _fold(block, height), list(outer["path"].iloc[0])
        return pd.DataFrame({"tree": block["tree"], "place": block["place"], "root": outer["root"].iloc[0],
                             "path": [_path(levels, i) + above for i in range(len(block))]})

    return _exchange(nodes.select("tree", "place", "hash", "total"), outer, prove, PROVED, height).checkpoint()


def _verify(leaves: DataFrame, outer: DataFrame, height: int) -> DataFrame:
    """Fold every leaf, as listed and as received, up to the root."""
    def verify(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        levels, above, root = _fold(block, height), list(outer["path"].iloc[0]), outer["root"].iloc[0]
        proofs, folded = [], []
        for i, node in enumerate(block["received"]):
            path = _path(levels, i) + above
            proofs.append(_hash("".join(step["before"] + step["after"] for step in path)))
            for step in path:
                node = _hash(step["before"] + node + step["after"])
            folded.append(node)
        return pd.DataFrame({"doc_id": block["doc_id"], "leaf": block["hash"], "subroot": outer["subroot"].iloc[0], "root": root,
                             "proof_sha256": proofs, "folded_root": folded, "verified": [f == root for f in folded]})

    kind = leaves.schema["doc_id"].dataType.simpleString()
    return _exchange(leaves, outer, verify, f"doc_id {kind}, leaf string, subroot string, root string, "
                     "proof_sha256 string, folded_root string, verified boolean", height)


def verify_documents(docs: DataFrame, received: str = "text", height: int = LEVELS) -> DataFrame:
    """Build the tree over ``docs`` and check the text that was received for each document.

    Leaves cover ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``.  The column
    ``received`` holds the text of the copy to check.  One task folds ``height`` levels
    at a time.  Returns for every row
    ``doc_id``, its ``leaf``, the ``subroot`` of its source, the ``root``,
    ``proof_sha256`` (digest of the hashes that prove it), ``folded_root`` (what the
    copy and the proof lead to) and ``verified``.

    Sources go by their bytes, null first, and ids within a source likewise; rows with
    the same id go by their hashes.  An empty table has no rows and no root.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    about = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    # A letter before each source keeps the empty one apart from null, which comes first.
    tree = F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), "doc_id", leaf_hash(*about, F.col("text")).alias("hash"),
                         leaf_hash(*about, F.col(received)).alias("received")).checkpoint()
    heights = _heights(_placed(leaves, ["doc_id", "hash"]), height)
    subroots = heights[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "hash")
    above = _heights(_placed(subroots, ["source"]), height)

    proved = above[-1].select("tree", "place", F.col("hash").alias("root"), F.array().cast(PATH).alias("path"))
    for nodes in reversed(above[:-1]):
        proved = _prove(nodes, proved, height)
    subroot = above[0].select("place", F.col("source").alias("tree"), F.col("hash").alias("subroot"))
    proved = subroot.join(proved.drop("tree"), "place").select("tree", F.lit(0).cast("bigint").alias("place"), "root", "path")
    for nodes in reversed(heights[1:-1]):
        proved = _prove(nodes, proved, height)
    return _verify(heights[0], proved.join(subroot.drop("place"), "tree"), height)


def landed_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree over the landed documents, each proved with its own text."""
    return verify_documents(read_documents(spark, data_dir))
