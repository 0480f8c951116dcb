"""In-app purchases beside the score changes that came before them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_path, use_utc
from tessera.sources import schemas
from tessera.streaming.streams import read_updates, run_to_completion, stream_files, stream_replace_files, stream_to_files

KEY = ["device_id", "purchase_time"]
LATENESS = "14 days"  # older events are forgotten
MATCHES = "device_id STRING, purchase_time TIMESTAMP, scoreAdjustment INT"


def _hour(at: str) -> Column:
    return F.floor(F.unix_seconds(at) / 3600)


def match_purchases(spark: SparkSession, source_dir: str, glob: str, path: str, checkpoint: str, fmt: str = "parquet") -> DataFrame:
    """Match every unseen purchase with the device's score changes of the hour before, whichever arrives first.

    Two streams keep what they find below ``path``: purchases per device and instant,
    and one row for each score change near such an instant.  The second joins two
    streams whose events wait for each other until they are older than ``LATENESS``.
    Devices are dealt by the hour, so a busy one is spread over tasks.
    """
    use_utc(spark)

    def arriving(name: str, at: str) -> DataFrame:
        events = stream_files(spark, source_dir, fmt, schemas.GAME_EVENTS, glob=glob).where(F.col("eventName") == name)
        return events.select("eventParams.device_id", F.col("eventParams.client_event_time").alias(at), "eventParams.amount",
                             "eventParams.scoreAdjustment").where(f"device_id IS NOT NULL AND {at} IS NOT NULL").withWatermark(at, LATENESS)

    purchases = arriving("inAppPurchase", "purchase_time")
    sums = purchases.groupBy(*KEY).agg(F.count(F.lit(1)).alias("purchases"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"))
    run_to_completion(stream_replace_files(sums, f"{path}/purchases", f"{checkpoint}/purchases", mode="update"))

    instants = purchases.select(*KEY).dropDuplicates(KEY).withColumn("hour", _hour("purchase_time"))
    changes = arriving("scoreAdjustment", "changed_at").select(
        F.col("device_id").alias("changed_by"), "changed_at", "scoreAdjustment",
        F.explode(F.array(_hour("changed_at"), _hour("changed_at") + 1)).alias("changed_hour"))
    near = F.expr("device_id = changed_by AND hour = changed_hour AND changed_at <= purchase_time "
                  "AND changed_at >= purchase_time - INTERVAL 1 HOUR")
    run_to_completion(stream_to_files(instants.join(changes, near).select(*KEY, "scoreAdjustment"), f"{path}/matches", f"{checkpoint}/matches"))

    matched = spark.read.schema(MATCHES).parquet(f"{path}/matches").groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("adjustments"), F.sum("scoreAdjustment").alias("score_change"))
    return (read_updates(spark, f"{path}/purchases", KEY).join(matched, KEY, "left")
            .select(*KEY, "purchases", "revenue", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("adjustments", "score_change")]))


def purchases_after_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and instant with a purchase: what was bought, and the score changes of the hour before."""
    root = scratch_path(spark, "purchases_after_scores", data_dir)
    return match_purchases(spark, data_dir.rstrip("/"), "game_events.parquet", root, f"{root}/_checkpoint")


# Reference SQL (DuckDB dialect) over the landed tables registered as views.
PURCHASES_AFTER_SCORES_SQL = """
WITH e AS (
  SELECT eventName, eventParams.device_id AS device_id, timezone('UTC', eventParams.client_event_time) AS moment,
         eventParams.amount AS amount, eventParams.scoreAdjustment AS change
  FROM game_events WHERE eventParams.device_id IS NOT NULL AND eventParams.client_event_time IS NOT NULL),
p AS (
  SELECT device_id, moment AS purchase_time, count(*) AS purchases, coalesce(sum(amount), 0) AS revenue
  FROM e WHERE eventName = 'inAppPurchase' GROUP BY ALL)
SELECT p.device_id, purchase_time, purchases, revenue, count(a.device_id) AS adjustments, CAST(coalesce(sum(a.change), 0) AS BIGINT) AS score_change
FROM p LEFT JOIN (FROM e WHERE eventName = 'scoreAdjustment') a
  ON a.device_id = p.device_id AND a.moment BETWEEN purchase_time - INTERVAL 1 HOUR AND purchase_time
GROUP BY ALL
"""
