"""Fantasy-point projections against the points scored, from landed API responses.

Responses that cannot be read are set aside with the reason, in the same pass
that extracts the points from the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.expressions import DECIMAL_PATTERN, decimal_text
from tessera.session import scratch_path
from tessera.sources.files import read_landed


def checked_responses(responses: DataFrame) -> DataFrame:
    """``responses`` with ``players`` and, where a response is unreadable, the ``reason``.

    The parser stops at the end of the first JSON value.  The body is therefore parsed
    as the first of two elements, the second being its length: text after the object
    leaves no such pair.
    """
    length = F.length("body")
    pair = F.try_parse_json(F.concat(F.lit("["), "body", F.lit(","), length.cast("string"), F.lit("]")))
    parsed = responses.withColumn("_pair", pair)
    whole = (F.size(F.try_variant_get("_pair", "$", "array<variant>")) == 2) & (F.try_variant_get("_pair", "$[1]", "bigint") == length)
    players = F.try_variant_get("_pair", "$[0].players", "array<variant>")
    reason = (F.when(~F.col("status").eqNullSafe(F.lit(200)), "status is not 200")
              .when(~F.coalesce(whole, F.lit(False)), "body is not valid JSON")
              .when(players.isNull(), "body has no list of players"))
    return parsed.withColumn("players", players).withColumn("reason", reason).drop("_pair")


def _points(player: Column, field: str) -> Column:
    return decimal_text(F.try_variant_get(player, f"$.{field}", "string"))


def sort_responses(responses: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``responses`` below ``path``; return the readable ones and the quarantined ones.

    Readable ones have ``records``, the points and projected points of each player;
    quarantined ones keep their body and have a ``reason``.  Raises an error if the two
    do not add up to the input.
    """
    records = F.transform("players", lambda p: F.struct(_points(p, "weekPts").alias("points"),
                                                        _points(p, "weekProjectedPts").alias("projected")))
    readable = F.col("reason").isNull()
    (checked_responses(responses).withColumn("records", F.when(readable, records)).drop("players")
     .withColumn("body", F.when(~readable, F.col("body"))).withColumn("readable", readable)
     .write.mode("overwrite").partitionBy("readable").parquet(path))
    written = responses.sparkSession.read.schema(
        f"{_ddl(responses)}, reason STRING, records ARRAY<STRUCT<points: DOUBLE, projected: DOUBLE>>, readable BOOLEAN").parquet(path)
    good, bad = written.where("readable").drop("reason", "body", "readable"), written.where("NOT readable").drop("records", "readable")
    counts = responses.count(), good.count(), bad.count()
    if counts[0] != counts[1] + counts[2]:
        raise RuntimeError("%d responses, but %d readable and %d quarantined" % counts)
    return good, bad


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def projection_errors(readable: DataFrame) -> DataFrame:
    """Per season and position: records, mean points, mean projection and mean absolute error.

    Of several responses to the same request the latest counts.
    """
    latest = readable.groupBy("season", "week", "position").agg(F.max_by("records", F.struct("fetched_at", "request_id")).alias("records"))
    record = latest.select("season", "position", F.inline("records")).where("points IS NOT NULL AND projected IS NOT NULL")
    return record.groupBy("season", "position").agg(
        F.count(F.lit(1)).alias("records"), F.avg("points").alias("avg_points"), F.avg("projected").alias("avg_projected"),
        F.avg(F.abs(F.col("points") - F.col("projected"))).alias("avg_error"))


def projection_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far projections were from the points scored; unreadable responses go to a quarantine table."""
    path = f"{scratch_path(spark, 'projection_accuracy', data_dir)}/responses"
    readable, _ = sort_responses(read_landed(spark, data_dir, "player_weeks"), path)
    return projection_errors(readable)


# Reference SQL (DuckDB dialect) over the landed tables registered as views.
PROJECTION_ACCURACY_SQL = f"""
WITH readable AS (
  SELECT * FROM player_weeks WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body, '$.players') = 'ARRAY' END),
latest AS (
  SELECT * FROM readable
  QUALIFY row_number() OVER (PARTITION BY season, week, position ORDER BY fetched_at DESC NULLS LAST, request_id DESC) = 1),
players AS (SELECT season, position, unnest(CAST(json_extract(body, '$.players') AS JSON[])) AS p FROM latest),
texts AS (SELECT season, position, p->>'$.weekPts' AS points, p->>'$.weekProjectedPts' AS projected FROM players),
numbers AS (
  SELECT season, position, CAST(points AS DOUBLE) AS points, CAST(projected AS DOUBLE) AS projected FROM texts
  WHERE regexp_matches(points, '{DECIMAL_PATTERN}') AND regexp_matches(projected, '{DECIMAL_PATTERN}'))
SELECT season, position, count(*) AS records, avg(points) AS avg_points, avg(projected) AS avg_projected,
       avg(abs(points - projected)) AS avg_error
FROM numbers GROUP BY season, position
"""
