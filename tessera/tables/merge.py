"""Tables that take stream batches by key: newest row per key, or each row once.

Both kinds of table may see a batch twice, after a failure.  A batch therefore
never changes what it reads: it writes to folders of its own and ignores what an
earlier attempt of itself, or a later batch, has left.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.expressions import row_digest
from tessera.streaming.streams import BATCH_COLUMN

BUCKETS = 64


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    """The files below ``path``, or None where nothing was written yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/*=*"))
    return spark.read.parquet(path) if found else None


def _newest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One whole row per key: the greatest by ``order``, where null is lowest."""
    rest = [c for c in rows.columns if c not in (*keys, *order)]
    return rows.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_row")).select(*keys, "_row.*")


def _current(stored: DataFrame, before: int | None = None) -> DataFrame:
    """Per bucket, the side that was written last (by a batch below ``before``); one row per bucket."""
    written = stored if before is None else stored.where(F.col(BATCH_COLUMN) < before)
    return written.groupBy("bucket").agg(F.max_by("side", BATCH_COLUMN).alias("side"))


def _on_side(sides: dict[int, int]) -> Column:
    """Rows on the given side of each bucket; only those folders are read."""
    zero, one = ([b for b, s in sides.items() if s == side] for side in (0, 1))
    return (F.col("side") == 0) & F.col("bucket").isin(zero) | (F.col("side") == 1) & F.col("bucket").isin(one)


def newest_row_writer(path: str, keys: Sequence[str], order: Sequence[str],
                      buckets: int = BUCKETS) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that merges each batch into a table of one row per key.

    The row that is greatest by ``order`` stays, whatever order the rows arrive in;
    rows that tie go by their other columns.  Keys are dealt into ``buckets``, and
    a batch rewrites only the buckets it has keys for.  Every bucket has two sides;
    the new rows replace the older side, so the newer one is whole at any time and
    a failed batch can be repeated.  More buckets suit a larger table.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
        rows = _newest(batch, keys, order).withColumn("bucket", bucket).persist()
        try:
            stored, merged, side = _read(batch.sparkSession, path), rows, F.lit(0)
            # At most one row per bucket.
            sides = {} if stored is None else {r.bucket: r.side for r in _current(stored, batch_id).collect()}
            if sides:
                touched = {r.bucket for r in rows.select("bucket").distinct().collect()}
                old = stored.where(_on_side({b: s for b, s in sides.items() if b in touched})).select(rows.columns)
                merged = _newest(old.unionByName(rows), [*keys, "bucket"], order)
                side = F.coalesce(F.create_map(*[F.lit(x) for b, s in sides.items() for x in (b, 1 - s)])[F.col("bucket")], F.lit(0))
            (merged.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).withColumn("side", side).repartition("bucket")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "side").parquet(path))
        finally:
            rows.unpersist()

    return merge


def read_newest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table that :func:`newest_row_writer` keeps at ``path``, with the columns of ``schema``."""
    stored = _read(spark, path)
    if stored is None:
        return spark.createDataFrame([], schema)
    current = {r.bucket: r.side for r in _current(stored).collect()}
    return stored.where(_on_side(current)).select(*spark.createDataFrame([], schema).columns)


def new_row_writer(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that appends the rows a table does not hold yet.

    Rows are equal if all their columns are, nulls included.  Only digests of the
    stored rows are read for the comparison, so long texts cost little.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        new = batch.withColumn("digest", row_digest(*batch.columns)).dropDuplicates(["digest"])
        stored = _read(batch.sparkSession, path)
        if stored is not None:
            new = new.join(stored.where(F.col(BATCH_COLUMN) < batch_id).select("digest"), "digest", "left_anti")
        new.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    return append


def read_rows_once(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table that :func:`new_row_writer` keeps at ``path``."""
    stored = _read(spark, path)
    empty = spark.createDataFrame([], schema)
    return empty if stored is None else stored.select(*empty.columns)
