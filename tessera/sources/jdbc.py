"""Relational database readers over JDBC.

Credentials travel as connection properties, never inside the URL.  Queries
run inside the database; only their result crosses the connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Run ``query`` inside the database and read back only its result."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def scan_jdbc_partitioned(spark: SparkSession, url: str, table: str, column: str, lower: int = 1,
                          upper: int = 10_000, partitions: int = 12,
                          properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table in ``partitions`` parallel slices of a numeric ``column``.

    The bounds only place slice edges: rows outside them are still read, by
    the first and last slices.
    """
    if not column:
        raise ValueError("a partition column is required for a parallel read")
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=dict(properties or {}))
