"""Matching rows by time: the latest earlier one, and how many are near.

Both cut time into stretches, so that a key with very many rows is spread over
tasks; what crosses the edge of a stretch is passed on as one row or a few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000
DAY = 86_400


def latest_before(rows: DataFrame, by: Sequence[str], at: str, values: Sequence[str], valid: Column, name: str,
                  stretch_seconds: int = 30 * DAY) -> DataFrame:
    """``rows`` with ``name``: time and ``values`` of the latest ``valid`` row of the same ``by`` before each.

    Rows at the same instant are not before each other.  Among several at the latest
    instant the greatest ``values`` count.  Rows without an earlier match, time or key
    have a null there.
    """
    rows = rows.withColumn("_at", F.unix_micros(at)).withColumn("_stretch", F.floor(F.col("_at") / (stretch_seconds * MICROS)))
    match = F.when(valid & F.col(at).isNotNull(), F.struct(F.col(at), *values))
    near = Window.partitionBy(*by, "_stretch").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    last = rows.groupBy(*by, "_stretch").agg(F.max(match).alias("_last"))
    earlier = Window.partitionBy(*by).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.withColumn("_carried", F.max("_last").over(earlier)).drop("_last").where("_carried IS NOT NULL")
    found = rows.withColumn(name, F.max(match).over(near)).join(carried, [*by, "_stretch"], "left")
    return found.withColumn(name, F.when(F.col(at).isNotNull(), F.coalesce(name, "_carried"))).drop("_at", "_stretch", "_carried")


def count_near(instants: DataFrame, by: Sequence[str], at: str, n: str, seconds: int, name: str,
               stretch_seconds: int = DAY) -> DataFrame:
    """``instants`` with ``name``: the sum of ``n`` over those of the same ``by`` at most ``seconds`` away, itself included.

    ``instants`` has one row per ``by`` and ``at``.  An instant is also shown to the
    next stretch of time if it is near enough to the edge.
    """
    def stretch(shift: int) -> Column:
        return F.floor((F.unix_micros(at) + shift * seconds * MICROS) / (stretch_seconds * MICROS))

    shown = (instants.withColumn("_own", stretch(0))
             .withColumn("_stretch", F.explode(F.array_distinct(F.array(stretch(-1), stretch(0), stretch(1))))))
    around = Window.partitionBy(*by, "_stretch").orderBy(F.unix_micros(at)).rangeBetween(-seconds * MICROS, seconds * MICROS)
    return shown.withColumn(name, F.sum(n).over(around)).where("_own = _stretch").drop("_own", "_stretch")
