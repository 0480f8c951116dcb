"""Window operators and row numbering that scale past one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def position_in_group(df: DataFrame, by: Sequence[str], order: Sequence[str | Column], name: str = "position") -> DataFrame:
    """1-based position within each group."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))


def previous_value(df: DataFrame, column: str, by: Sequence[str], order: Sequence[str | Column],
                   name: str, default=None) -> DataFrame:
    """Previous value of ``column`` within each group, or ``default``."""
    return df.withColumn(name, F.lag(column, 1, default).over(Window.partitionBy(*by).orderBy(*order)))


def next_value(df: DataFrame, column: str, by: Sequence[str], order: Sequence[str | Column],
               name: str, default=None) -> DataFrame:
    """Next value of ``column`` within each group, or ``default``."""
    return df.withColumn(name, F.lead(column, 1, default).over(Window.partitionBy(*by).orderBy(*order)))


def offset_from_start(df: DataFrame, column: str, by: Sequence[str], name: str) -> DataFrame:
    """``column`` minus its group minimum."""
    return df.withColumn(name, F.col(column) - F.min(column).over(Window.partitionBy(*by)))


def dense_row_ids(df: DataFrame, order: Sequence[str], name: str = "row_id",
                  num_partitions: int | None = None) -> DataFrame:
    """Number rows 1..n consecutively in ``order`` without a single-task window.

    Rows are range-partitioned on the order keys (plus a per-row
    tie-breaker, so one very frequent key is split over several partitions)
    and sorted within each partition, then checkpointed so the layout is
    fixed.  A per-partition count (one row per partition) gives each
    partition its starting offset, and a row's id is that offset plus its
    index inside the partition, read from ``monotonically_increasing_id``
    (partition index in the upper bits, row index in the lower 33 bits).
    All work stays distributed; only the offsets table, bounded by the
    partition count, is broadcast.
    """
    # A per-row tie-breaker lets the range partitioner split a key that holds
    # very many rows over several partitions (equal keys may take any order).
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    keys = [F.col(k) for k in order] + [F.col("_tie")]
    ranged = tied.repartitionByRange(num_partitions, *keys) if num_partitions else tied.repartitionByRange(*keys)
    ranged = ranged.sortWithinPartitions(*keys).drop("_tie").checkpoint(eager=True)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_mid"), 33))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna({"_offset": 0})
    out = tagged.join(F.broadcast(offsets), "_part")
    local = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    return out.withColumn(name, (F.col("_offset") + local + 1).cast("bigint")).drop("_mid", "_part", "_offset")


def assign_row_ids(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Unique (not consecutive) 64-bit ids without any shuffle."""
    return df.withColumn(name, F.monotonically_increasing_id())
