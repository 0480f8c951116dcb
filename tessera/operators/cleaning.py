"""Projections, filters, casts and splits (DataFrame -> DataFrame)."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tessera.functions.expressions import try_number


def project(df: DataFrame, columns: Sequence[str] | dict[str, str]) -> DataFrame:
    """Column subset; a dict maps output name to source column."""
    if isinstance(columns, dict):
        return df.select(*[F.col(src).alias(dst) for dst, src in columns.items()])
    return df.select(*columns)


def project_nested(df: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Lift struct fields by dotted path; ``paths`` maps output name to path."""
    return df.select(*[F.col(p).alias(name) for name, p in paths.items()])


# Characters removed from column and table names to make them SQL friendly.
SANITIZE_REMOVED = "-,(){}"


def sanitize_name(name: str) -> str:
    """Spaces become '_' and the characters - , ( ) { } are removed; case is kept."""
    return re.sub("[" + re.escape(SANITIZE_REMOVED) + "]", "", name.replace(" ", "_"))


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`sanitize_name`; raise when two collide."""
    names = [sanitize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, cleaned in zip(df.columns, names):
        if cleaned in seen:
            raise ValueError(f"columns {seen[cleaned]!r} and {original!r} both clean to {cleaned!r}")
        seen[cleaned] = original
    return df.toDF(*names)


def tag_constant(df: DataFrame, name: str, value) -> DataFrame:
    """Add a provenance column holding one value."""
    return df.withColumn(name, F.lit(value))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove helper or vector columns."""
    return df.drop(*names)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` (a pushed-down point lookup)."""
    return df.where(F.col(column) == F.lit(value))


def filter_any_of(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose ``column`` equals one of ``values``."""
    return df.where(F.col(column).isin(list(values)))


def exclude_entity(df: DataFrame, columns: Sequence[str], value, how: str = "and") -> DataFrame:
    """Rows where every (``how='and'``) or some (``'or'``) role differs from ``value``.

    Comparisons are SQL inequalities, so a null role makes the row drop.
    """
    conds = [F.col(c) != F.lit(value) for c in columns]
    cond = conds[0]
    for c in conds[1:]:
        cond = (cond & c) if how == "and" else (cond | c)
    return df.where(cond)


def filter_not_null(df: DataFrame, column: str | Column) -> DataFrame:
    """Rows where ``column`` is not null."""
    c = F.col(column) if isinstance(column, str) else column
    return df.where(c.isNotNull())


def filter_not_nan(df: DataFrame, column: str) -> DataFrame:
    """Drop NaN and null values of a numeric column."""
    return df.where(F.col(column).isNotNull() & ~F.isnan(F.col(column)))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a null (or NaN) in any of ``subset``."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def cast_numeric(df: DataFrame, columns: Sequence[str], to: str = "double") -> DataFrame:
    """Bulk cast; text that is not a number becomes null instead of failing."""
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.withColumns({c: (try_number(c) if c in text else F.col(c)).try_cast(to) for c in columns})


def fill_missing(df: DataFrame, value: float = 0, subset: Sequence[str] | None = None) -> DataFrame:
    """Replace nulls and NaNs in numeric columns; text columns are untouched."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    cols = [c for c in (subset or numeric) if c in numeric]
    return df.na.fill(value, subset=cols) if cols else df


def null_if_equals(df: DataFrame, token: str = "NA") -> DataFrame:
    """In every text column, turn cells exactly equal to ``token`` into null."""
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select(*[
        F.when(F.col(c) == F.lit(token), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
        if c in text_cols else F.col(c)
        for c in df.columns
    ])


def replace_values(df: DataFrame, old, new, subset: Sequence[str] | None = None) -> DataFrame:
    """Replace whole cell values only (not substrings)."""
    return df.replace(old, new, subset=list(subset) if subset else None)


def split_by_key(df: DataFrame, keys: Sequence[str], weights: Sequence[float], seed: int,
                 names: Sequence[str] | None = None, column: str = "split") -> DataFrame:
    """Label rows with a split chosen only from their key and a seed.

    The split is a pure function of the key, so it is the same in every run,
    partitioning and row order.  Uses 64-bit hashing into 1,000,000 buckets.
    """
    names = list(names or [f"part{i}" for i in range(len(weights))])
    total = float(sum(weights))
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(1_000_000)) / 1_000_000.0
    expr = None
    acc = 0.0
    for name, w in zip(names[:-1], weights[:-1]):
        acc += w / total
        expr = F.when(bucket < acc, F.lit(name)) if expr is None else expr.when(bucket < acc, F.lit(name))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(column, expr)


def split_dataset(df: DataFrame, weights: Sequence[float], seed: int) -> list[DataFrame]:
    """Seeded random disjoint split (depends on the input's partitioning)."""
    return df.randomSplit(list(weights), seed=seed)
