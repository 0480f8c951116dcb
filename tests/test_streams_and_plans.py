import re

import pytest
from pyspark.sql import functions as F

from tessera.plans import  movies, plays, posts, sensors


def test_incremental_ingest_loads_each_file_once(spark, sf001, scratch):
    raw = posts.read_posts(spark, sf001)
    first, second = raw.where(F.col("id") % 2 == 0), raw.where((F.col("id") % 2 == 1) | F.col("id").isNull())
    args = (f"{scratch}/target", f"{scratch}/ckpt", "flat_posts_ingest_test")
    # the stream watches one folder; each drop lands new files into it
    src = f"{scratch}/src"
    first.write.parquet(src)
    n1 = posts.ingest_incremental(spark, src, "*.parquet", *args)
    assert n1 == first.count()
    assert posts.ingest_incremental(spark, src, "*.parquet", *args) == n1
    second.write.mode("append").parquet(src)
    n2 = posts.ingest_incremental(spark, src, "*.parquet", *args)
    assert n2 == n1 + second.where(F.col("id").isNotNull()).count()
    assert not spark.streams.active


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("job", [
    posts.post_urls, posts.top_domains_per_hour, posts.drop_blocklisted_posts, posts.dense_post_ids,
    plays.play_ratings, plays.player_dimension, plays.play_features_cleaned, plays.exclude_team_plays,
    movies.rating_summary_job, movies.top_rated_movies, sensors.convert_sensor_temperatures,
     posts.sql_url_domain_function,
])
def test_plans_stay_native_and_pruned(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    for scan in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        assert scan.count(":") < 40  # no full-width scans of wide tables
