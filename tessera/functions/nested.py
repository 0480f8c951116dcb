"""Generators and nested-data helpers: arrays, structs and maps to rows and columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Schema = StructType | str


def explode_field(df: DataFrame, id_col: str, path: str, alias: str) -> DataFrame:
    """One row per element of the array at ``path`` (or a field taken through it).

    A null or empty array gives no row.
    """
    return df.select(F.col(id_col), F.explode(F.col(path)).alias(alias))


def explode_structs(df: DataFrame, id_col: str, path: str, fields: dict[str, str]) -> DataFrame:
    """Child table from an array of structs: ``fields`` maps output name to struct field."""
    exploded = df.select(F.col(id_col), F.explode(F.col(path)).alias("_item"))
    return exploded.select(F.col(id_col), *[F.col(f"_item.{src}").alias(dst) for dst, src in fields.items()])


def widen_map(df: DataFrame, column: str, keys: Sequence[str], prefix: str = "") -> DataFrame:
    """One column per map key (null when the key is absent); the map is dropped."""
    widened = {f"{prefix}{k}": F.try_element_at(F.col(column), F.lit(k)) for k in keys}
    return df.withColumns(widened).drop(column)


def flatten_api_payloads(df: DataFrame, body: str, records_field: str, schema: Schema,
                         keep: Sequence[str] = ()) -> DataFrame:
    """Landed JSON responses to one row per record, keeping request parameters.

    ``schema`` describes the response body; bodies that do not parse, or carry
    no records, give no rows.
    """
    parsed = df.select(*[F.col(k) for k in keep], F.from_json(F.col(body), schema).alias("_body"))
    return parsed.select(*[F.col(k) for k in keep], F.inline(F.col(f"_body.{records_field}")))
