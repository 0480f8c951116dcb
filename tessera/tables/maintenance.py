"""Maintenance of partitioned Parquet tables: erase, compact, cluster, audit.

Erasing and compacting rewrite only the partitions they must; clustering
rewrites all.  Each rewrite is staged as Parquet in the shared checkpoint folder,
swapped in with Spark's dynamic partition overwrite, and the staged copy is then
deleted, so no erased row stays behind in it.  A partition left with no rows is
removed by a static ``INSERT OVERWRITE ... PARTITION`` of no rows.

A swap deletes each old partition before it moves the new one in.  If it is cut off
in between, the staged copy is the only one.  It then stays, and the next job on the
same table first puts back the partitions that are missing, so every job is safe
to rerun after a failure.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import bounded_broadcast
from tessera.session import ensure_checkpoint_dir, scratch_path

log = logging.getLogger(__name__)


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """Partition columns of a catalog table."""
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def _sql_literal(value) -> str:
    if value is None:
        raise ValueError("null partition values are not supported here")
    if isinstance(value, (int, float)):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


RESTORED = "restored"


def _files(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The file system of ``path``, and the path for it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def restore_partitions(spark: SparkSession, table: str) -> int:
    """Put back the partitions of ``table`` that an interrupted swap has lost; their number.

    Only partitions that hold no rows now are taken from a staged copy, and each copy
    is looked at once.  The copy itself stays, for whoever looks into the failure.
    """
    part_cols = partition_columns(spark, table)
    files, pattern = _files(spark, f"{scratch_path(spark, 'staged_partitions', table)}/*/_SUCCESS")
    restored = 0
    for found in files.globStatus(pattern) or []:
        folder = found.getPath().getParent().toString()
        done = _files(spark, f"{folder}/_{RESTORED}")[1]
        if files.exists(done):
            continue
        staged = spark.read.parquet(folder)
        present = spark.table(table).select(*part_cols).distinct()
        lost = staged.select(*part_cols).distinct().join(present, part_cols, "left_anti").checkpoint()
        if n := lost.count():
            _overwrite_partitions(spark, table, staged.join(lost, part_cols, "left_semi"))
            log.warning("put %d partitions of %s back from %s", n, table, folder)
        files.create(done).close()
        restored += n
    return restored


@contextmanager
def _staged(table: str, rows: DataFrame) -> Iterator[DataFrame]:
    """``rows`` as files of their own while the table's files are replaced; deleted once that is done."""
    spark = rows.sparkSession
    path = scratch_path(spark, "staged_partitions", table, unique=True)
    rows.write.parquet(path)
    try:
        yield spark.read.schema(rows.schema).parquet(path)
    except Exception as error:
        error.add_note(f"the rows to write are still in {path}")
        raise
    files, folder = _files(spark, path)
    files.delete(folder, True)


def _overwrite_partitions(spark: SparkSession, table: str, staged: DataFrame, max_rows_per_file: int = 0) -> None:
    """Replace exactly the partitions present in ``staged`` with its rows."""
    cols = spark.table(table).columns
    # Catalog inserts take these settings from the session, not from writer
    # options; set them for this statement only.
    wanted = {"spark.sql.sources.partitionOverwriteMode": "dynamic", "spark.sql.files.maxRecordsPerFile": str(max_rows_per_file)}
    previous = {key: spark.conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        staged.select(*cols).write.insertInto(table, overwrite=True)
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def _drop_partitions(spark: SparkSession, table: str, part_cols: Sequence[str], values: Sequence[tuple]) -> None:
    """Remove partitions (and their files) by overwriting them with no rows."""
    if not values:
        return
    data_cols = [c for c in spark.table(table).columns if c not in part_cols]
    empty = spark.createDataFrame([], spark.table(table).select(*data_cols).schema)
    view = f"_empty_{abs(hash(table))}"
    empty.createOrReplaceTempView(view)
    select = ", ".join(f"`{c}`" for c in data_cols)
    try:
        for vals in values:
            spec = ", ".join(f"`{c}` = {_sql_literal(v)}" for c, v in zip(part_cols, vals))
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT {select} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def _near_partitions(df: DataFrame, part_cols: Sequence[str], values: Sequence[tuple]) -> DataFrame:
    """Rows of ``df`` whose partition columns each have one of their ``values``, though maybe not together.

    The values of each partition column are few even where partitions are many; they keep
    most other files from being read.
    """
    for column, found in zip(part_cols, zip(*values)):
        known = [v for v in set(found) if v is not None]
        within = F.col(column).isin(known)
        df = df.where(within | F.col(column).isNull() if None in found else within)
    return df


def _in_partitions(df: DataFrame, part_cols: Sequence[str], affected: DataFrame, values: Sequence[tuple]) -> DataFrame:
    """Rows of ``df`` in the ``affected`` partitions, whose ``values`` are also given."""
    names = [f"_affected_{c}" for c in part_cols]
    same = [F.col(c).eqNullSafe(F.col(n)) for c, n in zip(part_cols, names)]
    return _near_partitions(df, part_cols, values).join(bounded_broadcast(affected.toDF(*names)), same, "left_semi")


def erase_subjects(spark: SparkSession, table: str, key: str | Column, ids: Sequence | DataFrame) -> int:
    """Remove every row whose ``key`` is one of ``ids``; rows with a null key stay.

    ``ids`` is a list of values or a one-column DataFrame of them (for bulk
    erasures, matched by a semi/anti join instead of a literal list).  Only
    partitions holding a subject are rewritten; partitions left empty are
    removed.  Returns the number of partitions touched.
    """
    ensure_checkpoint_dir(spark)
    restore_partitions(spark, table)
    part_cols = partition_columns(spark, table)
    key_col = F.col(key) if isinstance(key, str) else key
    df = spark.table(table)
    if not part_cols:
        raise ValueError(f"{table} is not partitioned")
    if isinstance(ids, DataFrame):
        subjects = bounded_broadcast(ids.select(ids.columns[0]).distinct().toDF("_subject"))
        df = df.withColumn("_key", key_col)
        hits = df.join(subjects, df["_key"] == subjects["_subject"], "left_semi")
    else:
        subject = key_col.isin(list(ids))
        hits = df.where(subject)

    def kept(partitions: DataFrame, values: Sequence[tuple]) -> DataFrame:
        rows = _in_partitions(df, part_cols, partitions, values)
        if isinstance(ids, DataFrame):
            return rows.join(subjects, rows["_key"] == subjects["_subject"], "left_anti").drop("_key")
        return rows.where(~F.coalesce(subject, F.lit(False)))

    # In a file of hits only, there are as many of them as the number of the last one says.
    only_hits = F.count(F.lit(1)) > F.max("_metadata.row_index")
    found = (hits.groupBy(*part_cols, "_metadata.file_name").agg(only_hits.alias("_only_hits"))
             .groupBy(*part_cols).agg(F.every("_only_hits").alias("_only_hits")).checkpoint())
    # One row per affected partition: bounded by the partition count.
    affected = {tuple(values): only for *values, only in found.collect()}
    if not affected:
        return 0
    emptied = [values for values, only in affected.items() if only]
    if emptied:
        # Other rows may still follow the last hit, or be in other files.
        others = kept(found.where("_only_hits").select(*part_cols), emptied).select(*part_cols).distinct()
        remaining = {tuple(r) for r in others.collect()}
        emptied = [values for values in emptied if values not in remaining]
    with _staged(table, kept(found.select(*part_cols), list(affected))) as staged:
        _overwrite_partitions(spark, table, staged)
        _drop_partitions(spark, table, part_cols, emptied)
    spark.catalog.refreshTable(table)
    return len(affected)


def audit_table_files(spark: SparkSession, table: str) -> DataFrame:
    """Data files and rows per partition, from the hidden file-metadata column."""
    part_cols = partition_columns(spark, table)
    df = spark.table(table)
    return (df.select(*part_cols, F.col("_metadata.file_path").alias("file_path"))
              .groupBy(*part_cols, "file_path").agg(F.count(F.lit(1)).alias("row_count")))


def compact_table(spark: SparkSession, table: str, max_rows_per_file: int | None = None) -> DataFrame:
    """Rewrite small files so each partition holds one file.

    With ``max_rows_per_file`` no file holds more rows than that, and a large
    partition is written by several tasks, into at most twice as many files as
    it needs.  Only partitions that are not in that shape yet are rewritten.
    Returns the audit after.
    """
    ensure_checkpoint_dir(spark)
    restore_partitions(spark, table)
    part_cols = partition_columns(spark, table)
    per_part = audit_table_files(spark, table).groupBy(*part_cols).agg(
        F.count(F.lit(1)).alias("files"), F.sum("row_count").alias("rows"), F.max("row_count").alias("largest"))
    if max_rows_per_file:
        per_part = per_part.withColumn("target", F.ceil(F.col("rows") / max_rows_per_file).cast("int"))
        todo = per_part.where((F.col("largest") > max_rows_per_file) | (F.col("files") > 2 * F.col("target")))
    else:
        todo = per_part.withColumn("target", F.lit(1)).where("files > 1")
    todo = todo.select(*part_cols, "target").checkpoint()
    # One row per partition to rewrite: bounded by the partition count.
    if values := [tuple(r) for r in todo.select(*part_cols).collect()]:
        data_cols = [F.col(c) for c in spark.table(table).columns if c not in part_cols]
        bucket = F.pmod(F.xxhash64(*data_cols), F.col("target"))
        small = _near_partitions(spark.table(table), part_cols, values).join(bounded_broadcast(todo), part_cols)
        with _staged(table, small.withColumn("_bucket", bucket)) as staged:
            _overwrite_partitions(spark, table, staged.repartition(*part_cols, "_bucket"), max_rows_per_file or 0)
        spark.catalog.refreshTable(table)
    return audit_table_files(spark, table)


def cluster_table(spark: SparkSession, table: str, by: Sequence[str], tie_breakers: Sequence[str] = (),
                  num_partitions: int | None = None) -> DataFrame:
    """Rewrite each partition so files hold disjoint, ordered ranges of ``by``.

    Rows are range-partitioned on (partition columns, ``by``, tie breakers),
    so one hot key may spill over adjacent files but never interleave with
    others, and sorted within files so Parquet min/max statistics let
    lookups and deletes on ``by`` skip files.
    """
    ensure_checkpoint_dir(spark)
    restore_partitions(spark, table)
    part_cols = partition_columns(spark, table)
    keys = [F.col(c) for c in [*part_cols, *by, *tie_breakers]]
    with _staged(table, spark.table(table)) as staged:
        ranged = staged.repartitionByRange(num_partitions, *keys) if num_partitions else staged.repartitionByRange(*keys)
        _overwrite_partitions(spark, table, ranged.sortWithinPartitions(*keys))
    spark.catalog.refreshTable(table)
    return spark.table(table)
