"""Extension points for users' own Python functions.

Built-in expressions are always preferred (they stay in generated JVM code);
these helpers register user logic as Arrow-batched Python UDFs when it has no
native equivalent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def register_scalar_udf(spark: SparkSession, name: str, fn: Callable, return_type: DataType | str):
    """Register ``fn`` (1 to 10 arguments, row values in, one value out) for SQL and DataFrames.

    Rows are exchanged with Python in Arrow batches.  Returns the UDF for
    use in column expressions.
    """
    udf = F.udf(fn, return_type, useArrow=True)
    spark.udf.register(name, udf)
    return udf


def apply_struct_udf(df: DataFrame, fn: Callable[..., pd.DataFrame], schema: StructType | str,
                     columns: Sequence[str], output: str = "result") -> DataFrame:
    """Apply a vectorised function returning several values and expand them into columns.

    ``fn`` receives one pandas Series per input column and returns a pandas
    DataFrame with the fields of ``schema``.
    """
    vectorised = F.pandas_udf(fn, schema)
    return df.withColumn(output, vectorised(*[F.col(c) for c in columns])).select("*", f"{output}.*").drop(output)


def apply_inline_udf(df: DataFrame, fn: Callable, return_type: DataType | str, column: str,
                     output: str | None = None) -> DataFrame:
    """Apply an unregistered one-argument function to ``column``."""
    return df.withColumn(output or column, F.udf(fn, return_type, useArrow=True)(F.col(column)))


def call_registered(name: str, *columns: str | Column) -> Column:
    """Call a function registered by name (Python UDF or SQL function)."""
    return F.call_function(name, *[F.col(c) if isinstance(c, str) else c for c in columns])
