"""Items held by the same groups, such as movies rated by the same users."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import bounded_broadcast, top_k_per_group
from tessera.session import ensure_checkpoint_dir

MIN_SLICES, SLICE_ROWS = 16, 1_000_000
BATCH_ROWS = 100_000


def _count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per pair of items ``a`` < ``b``, the number of this slice's groups that hold both."""
    rows = [(b["holder"].to_numpy(), b["item"].to_numpy()) for b in batches if b.num_rows]
    if not rows:
        return
    holder, item = (np.concatenate(x) for x in zip(*rows, strict=True))
    ids, item = np.unique(item, return_inverse=True)
    order = np.lexsort((item, holder))
    holder, item = holder[order], item[order]
    ends = np.append(np.flatnonzero(np.diff(holder)) + 1, len(holder))
    end = np.repeat(ends, np.diff(ends, prepend=0))
    by_item = np.argsort(item, kind="stable")
    cuts = np.searchsorted(item[by_item], np.arange(len(ids) + 1))
    found, size = [], 0
    for i in range(len(ids)):
        at = by_item[cuts[i]:cuts[i + 1]]
        greater = end[at] - at - 1  # rows of the same holder that follow, all with greater items
        places = np.repeat(at + 1 - np.cumsum(greater) + greater, greater) + np.arange(greater.sum())
        counts = np.bincount(item[places])
        others = np.flatnonzero(counts)
        found.append((np.full(len(others), ids[i]), ids[others], counts[others]))
        size += len(others)
        if size >= BATCH_ROWS or i == len(ids) - 1:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["a", "b", "shared"])
            found, size = [], 0


def most_overlapping(rows: DataFrame, item: str, holder: str, k: int) -> DataFrame:
    """For each ``item`` the ``k`` others whose holders overlap most with its own.

    Returns ``item``, ``position``, ``other``, ``shared`` (holders of both) and
    ``overlap`` (``shared`` as a part of the holders of either).  Ties go to the greater
    ``shared``, then to the smaller item.  Both columns are whole numbers; rows with a
    null in one of them are left out, and repeated rows count once.

    Holders are dealt into slices of about ``SLICE_ROWS`` rows.  Each slice counts its
    pairs of items before any pair is shuffled, so busy holders and items cost
    counting, not rows.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    held = rows.select(F.col(item).alias("item"), F.col(holder).alias("holder")).dropna().distinct().checkpoint()
    kind = held.schema["item"].dataType.simpleString()
    shared = (held.repartition(MIN_SLICES + held.count() // SLICE_ROWS, "holder")
              .mapInArrow(_count_shared, f"a {kind}, b {kind}, shared long")
              .groupBy("a", "b").agg(F.sum("shared").alias("shared")))
    holders = bounded_broadcast(held.groupBy("item").agg(F.count(F.lit(1)).alias("holders")))
    a, b = (holders.select(F.col("item").alias(x), F.col("holders").alias(f"holders_{x}")) for x in "ab")
    overlap = F.col("shared") / (F.col("holders_a") + F.col("holders_b") - F.col("shared"))
    sides = F.array(F.struct(F.col("a").alias("item"), F.col("b").alias("other")), F.struct(F.col("b").alias("item"), F.col("a").alias("other")))
    both = shared.join(a, "a").join(b, "b").select(F.inline(sides), "shared", overlap.alias("overlap"))
    order = [F.col("overlap").desc(), F.col("shared").desc(), F.col("other")]
    return top_k_per_group(both, ["item"], order, k, "position").select("item", "position", "other", "shared", "overlap")
