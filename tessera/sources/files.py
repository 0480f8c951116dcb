"""File and catalog readers.

Each reader returns a lazy DataFrame; filters and projections applied later
are pushed into the scan by Catalyst.  Declared schemas are preferred: they
avoid an inference pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Schema = StructType | str

FILE_FORMATS = ("csv", "json", "parquet", "orc", "text")


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, data_dir: str, name: str, schema: Schema | None = None) -> DataFrame:
    """Read a landed Parquet table, optionally through a declared schema."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def scan_csv_inferred(spark: SparkSession, path: str | Sequence[str], header: bool = True) -> DataFrame:
    """CSV with inferred column types, with or without a header line."""
    return spark.read.csv(path, header=header, inferSchema=True)


def scan_csv_typed(spark: SparkSession, path: str | Sequence[str], schema: Schema,
                   header: bool = True, null_value: str | None = None) -> DataFrame:
    """CSV bound by position to a declared schema; empty fields read as null."""
    reader = spark.read.schema(schema).option("header", header)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def scan_json_inferred(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """JSON lines with every column's type inferred."""
    return spark.read.json(path)


def scan_json_typed(spark: SparkSession, path: str | Sequence[str], schema: Schema) -> DataFrame:
    """JSON lines through a declared schema: undeclared fields ignored, absent ones null."""
    return spark.read.schema(schema).json(path)


def scan_parquet(spark: SparkSession, path: str | Sequence[str], schema: Schema | None = None) -> DataFrame:
    """Parquet file, directory or glob."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    paths = [path] if isinstance(path, str) else list(path)
    return reader.parquet(*paths)


def scan_file(spark: SparkSession, path: str | Sequence[str], fmt: str,
              schema: Schema | None = None, **options) -> DataFrame:
    """Read CSV, JSON, Parquet, ORC or text chosen at run time."""
    fmt = fmt.lower()
    if fmt not in FILE_FORMATS:
        raise ValueError(f"unsupported file format {fmt!r}; expected one of {FILE_FORMATS}")
    reader = spark.read.format(fmt).options(**{k: str(v) for k, v in options.items()})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def scan_text(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One ``value`` row per line; lines end at \\n, \\r\\n or \\r."""
    return spark.read.text(path)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table or view as a DataFrame."""
    return spark.table(name)


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Name columns in order (for header-less files)."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)
