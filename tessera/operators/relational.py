"""Joins, aggregations, top-k and unions.

Joins never name a physical strategy unless the small side has a proven size
bound: :func:`bounded_broadcast` checks the row count of a lookup (reading at
most ``max_rows + 1`` rows) and only then hints a broadcast; beyond the bound
the join stays a shuffle join, where AQE splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Lookups are broadcast to every task only when they provably hold at most
# this many rows and this many bytes of column data.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def _row_bytes(df: DataFrame) -> Column:
    """Bytes of a row's values: text and binary by length, everything else 8 bytes."""
    sizes = []
    for f in df.schema.fields:
        kind = f.dataType.typeName()
        if kind in ("string", "binary"):
            sizes.append(F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0)))
        elif kind in ("array", "map", "struct"):
            sizes.append(F.coalesce(F.octet_length(F.to_json(F.col(f"`{f.name}`"))), F.lit(0)))
        else:
            sizes.append(F.lit(8))
    return reduce(lambda a, b: a + b, sizes, F.lit(0))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast only when ``df`` provably fits the row and byte bounds.

    One pass over at most ``max_rows + 1`` rows measures both; beyond either
    bound the frame is returned unhinted and the join stays a shuffle join.
    """
    probe = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(df)).alias("b")).first()
    fits = probe["n"] <= max_rows and (probe["b"] or 0) <= max_bytes
    return F.broadcast(df) if fits else df


def join_inner(left: DataFrame, right: DataFrame, condition: Column | str | Sequence[str]) -> DataFrame:
    """Inner join on ``condition``; both key columns survive."""
    return left.join(right, condition, "inner")


def join_using(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Inner join on same-named keys; one copy of each key survives."""
    return left.join(right, key if isinstance(key, list) else [key] if isinstance(key, str) else list(key))


def enrich_on_nested_key(facts: DataFrame, dim: DataFrame, path: str, key: str,
                         max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Inner join of a struct field to a dimension key; unknown keys drop out."""
    dim = bounded_broadcast(dim, max_broadcast_rows)
    return facts.join(dim, F.col(path) == dim[key], "inner")


def flag_membership(df: DataFrame, lookup: DataFrame, key: str, lookup_key: str, flag: str,
                    max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Add a never-null boolean: true when ``key`` occurs in ``lookup``.

    Lookup keys are deduplicated first so a key listed twice cannot multiply
    rows.  Implemented as a left join to the distinct keys.
    """
    keys = lookup.select(F.col(lookup_key).alias("_member_key")).where(F.col("_member_key").isNotNull()).distinct()
    keys = bounded_broadcast(keys, max_broadcast_rows).withColumn("_member", F.lit(True))
    joined = df.join(keys, df[key] == keys["_member_key"], "left")
    return joined.withColumn(flag, F.coalesce(F.col("_member"), F.lit(False))).drop("_member_key", "_member")


def drop_members(df: DataFrame, lookup: DataFrame, key: str, lookup_key: str,
                 max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Rows whose ``key`` is not in ``lookup`` (null keys are kept)."""
    keys = lookup.select(F.col(lookup_key).alias("_member_key")).distinct()
    keys = bounded_broadcast(keys, max_broadcast_rows)
    return df.join(keys, df[key] == keys["_member_key"], "left_anti")


def normalize_roles(facts: DataFrame, lookup: DataFrame, roles: Sequence[str], raw_key: str,
                    code_col: str, name_col: str, how: str = "inner",
                    name_suffix: str = "_name") -> DataFrame:
    """Replace each role column's raw code with the lookup's canonical code and name.

    The lookup is reduced to one line per raw code and joined once per role.
    It is a hand-kept table of fixed size, so it is broadcast after a bounded
    size check.
    """
    one_per_code = lookup.groupBy(raw_key).agg(F.min(F.struct(code_col, name_col)).alias("_v")).select(
        raw_key, F.col(f"_v.{code_col}").alias(code_col), F.col(f"_v.{name_col}").alias(name_col))
    small = bounded_broadcast(one_per_code)
    out = facts
    for role in roles:
        lk = small.select(F.col(raw_key).alias(f"_{role}_raw"),
                          F.col(code_col).alias(f"_{role}_code"),
                          F.col(name_col).alias(f"_{role}_name"))
        out = out.join(lk, out[role] == lk[f"_{role}_raw"], how)
        out = out.withColumn(role, F.col(f"_{role}_code")).withColumn(f"{role}{name_suffix}", F.col(f"_{role}_name"))
        out = out.drop(f"_{role}_raw", f"_{role}_code", f"_{role}_name")
    return out


def count_rows(df: DataFrame) -> DataFrame:
    """One row holding the row count."""
    return df.agg(F.count(F.lit(1)).alias("count"))


def count_by(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Rows per key combination; null is its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def rating_summary(df: DataFrame, item: str, user: str, rating: str,
                   count_name: str = "userCount", avg_name: str = "avgRating") -> DataFrame:
    """Per item: rows with a non-null user (not distinct users) and mean rating."""
    return df.groupBy(item).agg(F.count(F.col(user)).alias(count_name), F.avg(F.col(rating)).alias(avg_name))


def weekly_distinct(df: DataFrame, key: str, ts: str, name: str = "WAU") -> DataFrame:
    """Exact distinct non-null ``key`` values per ISO week (week-based year and week number).

    Planned as two aggregations: (week, key) pairs are combined map-side
    first, so a key with very many rows costs one row per week.
    """
    week_year = F.extract(F.lit("YEAROFWEEK"), F.col(ts)).cast("int")
    return (df.groupBy(week_year.alias("year"), F.weekofyear(ts).alias("week"))
              .agg(F.count_distinct(F.col(key)).alias(name)))


def calendar_averages(df: DataFrame, keys: Sequence[str], ts: Column, measures: dict[str, Column]) -> DataFrame:
    """Means of ``measures`` (output name to expression) per key and calendar hour.

    Groups are (keys, hour, day, month, year) of ``ts`` in the session zone;
    nulls in keys or time form groups of their own.
    """
    parts = {"hour": F.hour(ts), "day": F.dayofmonth(ts), "month": F.month(ts), "year": F.year(ts)}
    grouped = df.groupBy(*[F.col(k) for k in keys], *[v.alias(k) for k, v in parts.items()])
    return grouped.agg(*[F.avg(expr).alias(name) for name, expr in measures.items()])


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``columns``."""
    return df.select(*columns).distinct()


def build_dimension(df: DataFrame, id_col: str, attributes: Sequence[str]) -> DataFrame:
    """Distinct id-to-attributes table (nulls compare equal)."""
    return df.select(id_col, *attributes).distinct()


def sort_by(df: DataFrame, keys: Sequence[str], ascending: Sequence[bool] | bool = True) -> DataFrame:
    """Global sort with per-key directions."""
    return df.orderBy(*keys, ascending=ascending if isinstance(ascending, bool) else list(ascending))


def first_rows(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in ``order`` (planned as a top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group (row_number; planned with a group limit)."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_rated_items(summary: DataFrame, items: DataFrame, key: str, count_col: str, avg_col: str,
                    k: int = 20) -> DataFrame:
    """Top ``k`` by count, then mean, then key; attach item attributes; order by mean."""
    top = summary.orderBy(F.col(count_col).desc(), F.col(avg_col).desc(), F.col(key).asc()).limit(k)
    return top.join(items, key, "inner").orderBy(F.col(avg_col).desc(), F.col(key).asc())


def align_types(frames: Sequence[DataFrame]) -> list[DataFrame]:
    """Cast a column to text in every frame where frames disagree on its type.

    Files read with inferred types can disagree (a number column holding
    'NA' in one file); text keeps every value instead of failing a cast.
    """
    types: dict[str, set[str]] = {}
    for df in frames:
        for name, dtype in df.dtypes:
            types.setdefault(name, set()).add(dtype)
    mixed = {name for name, seen in types.items() if len(seen) > 1}
    if not mixed:
        return list(frames)
    return [df.withColumns({c: F.col(c).cast("string") for c in df.columns if c in mixed}) for df in frames]


def union_all(frames: Sequence[DataFrame], by_name: bool = True) -> DataFrame:
    """Concatenate frames keeping duplicates, by column name or by position."""
    if by_name:
        return reduce(lambda a, b: a.unionByName(b), align_types(frames))
    return reduce(lambda a, b: a.union(b), frames)


def union_aligned(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate by name, null-filling columns a frame lacks."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
