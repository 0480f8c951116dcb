"""Relational database writer over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType


def varchar_columns(df: DataFrame, length: int = 1024) -> str:
    """``createTableColumnTypes`` value storing text as VARCHAR, so the database can compare it."""
    return ", ".join(f"{f.name} VARCHAR({length})" for f in df.schema.fields if isinstance(f.dataType, StringType))


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", max_connections: int = 8,
               properties: dict[str, str] | None = None, varchar_length: int = 1024) -> None:
    """Write ``df`` to ``table`` with at most ``max_connections`` concurrent writers.

    Spark coalesces to ``numPartitions`` before writing, which caps the
    number of open connections.  Overwrite replaces the table.
    """
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("numPartitions", max_connections))
    text_types = varchar_columns(df, varchar_length)
    if text_types:
        writer = writer.option("createTableColumnTypes", text_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
