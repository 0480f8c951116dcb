"""File writers.  All are Spark writes: executors write their own files."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from tessera.operators.cleaning import sanitize_columns, sanitize_name
from tessera.session import job_database
from tessera.sources.files import FILE_FORMATS, scan_file

WRITE_MODES = ("error", "errorifexists", "overwrite", "append", "ignore")


def write_file(df: DataFrame, path: str, fmt: str, mode: str = "overwrite", **options) -> None:
    """Write CSV, JSON, Parquet or ORC to a directory."""
    fmt = fmt.lower()
    if fmt not in FILE_FORMATS:
        raise ValueError(f"unsupported file format {fmt!r}")
    df.write.format(fmt).mode(mode).options(**{k: str(v) for k, v in options.items()}).save(path)


def write_parquet(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Parquet output that fails when the target exists unless ``overwrite``."""
    df.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)


def flatten_for_csv(df: DataFrame) -> DataFrame:
    """CSV cannot hold nested values: arrays, maps and structs become JSON text."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            out.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite") -> None:
    """CSV with a header; nested columns become JSON text."""
    flatten_for_csv(df).write.mode(mode).option("header", header).csv(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet",
                      mode: str = "overwrite") -> None:
    """One directory per value of ``by``.

    Rows are rebalanced on the partition columns so each task writes few
    partition directories; AQE splits a partition value that holds too many
    rows over several tasks instead of sending it to one.
    """
    df.hint("rebalance", *by).write.format(fmt).mode(mode).partitionBy(*by).save(path)


def write_repartitioned(df: DataFrame, path: str, n: int, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Exactly ``n`` output partitions (round-robin; row order is not kept)."""
    df.repartition(n).write.format(fmt).mode(mode).save(path)


def convert_format(spark: SparkSession, src: str, src_fmt: str, dst: str, dst_fmt: str,
                   schema: StructType | None = None, header: bool = True, mode: str = "overwrite") -> DataFrame:
    """Convert between CSV, JSON, Parquet and ORC; return the written data read back."""
    read_opts = {"header": header} if src_fmt.lower() == "csv" else {}
    write_opts = {"header": header} if dst_fmt.lower() == "csv" else {}
    df = scan_file(spark, src, src_fmt, schema=schema, **read_opts)
    write_file(df, dst, dst_fmt, mode=mode, **write_opts)
    return scan_file(spark, dst, dst_fmt, schema=df.schema if dst_fmt.lower() in ("csv", "json") else None,
                     **write_opts)


def csv_table_name(path: str) -> str:
    """Table name from a file stem: spaces become '_' and '-' is removed."""
    stem = os.path.splitext(os.path.basename(path.rstrip("/")))[0]
    return stem.replace(" ", "_").replace("-", "")


def stage_directory(spark: SparkSession, folder: str, database: str, mode: str = "overwrite") -> list[str]:
    """Save every CSV in ``folder`` as its own managed table with SQL-friendly names.

    A CSV is a file, or a folder of part files, whose name ends in ``.csv``.  Returns
    the qualified names of the tables, in the order of the file names.
    """
    job_database(spark, database)
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/*.[cC][sS][vV]")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    created = []
    for path in sorted(f.getPath().toString() for f in found):
        name = f"`{database}`.`{sanitize_name(csv_table_name(path))}`"
        df = sanitize_columns(spark.read.csv(path, header=True, inferSchema=True))
        df.write.mode(mode).saveAsTable(name)
        created.append(name)
    return created
