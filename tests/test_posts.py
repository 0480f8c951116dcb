import pytest
from pyspark.sql import functions as F

from tessera.plans import posts
from tests.oracle import assert_matches

CASES = [
    (posts.normalize_posts, posts.POST_TABLE_SQL),
    (posts.post_accounts, posts.POST_ACCOUNTS_SQL),
    (posts.post_hashtags, posts.POST_HASHTAGS_SQL),
    (posts.post_urls, posts.POST_URLS_SQL),
    (posts.trending_domains, posts.TRENDING_DOMAINS_SQL),
    (posts.top_domains_per_hour, posts.TOP_DOMAINS_PER_HOUR_SQL),
    (posts.flag_blocklisted_posts, posts.FLAG_BLOCKLISTED_POSTS_SQL),
    (posts.drop_blocklisted_posts, posts.DROP_BLOCKLISTED_POSTS_SQL),
    (posts.sql_url_domain_function, posts.SQL_URL_DOMAIN_FUNCTION_SQL),
    (posts.dense_post_ids, posts.DENSE_POST_IDS_SQL),
    (posts.ingest_posts_incremental, posts.INGEST_POSTS_INCREMENTAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_post_jobs_match_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


def test_url_domain_edge_cases(spark):
    from tessera.functions.expressions import url_domain
    # made-up links covering each part of the domain rule
    rows = [
        ("https://www.a.com/x", "a.com"), ("http://sub.a.com:8080?q", "sub.a.com:8080"),
        ("https://a.com#frag", "a.com"), ("a.com/x", None), ("HTTPS://a.com", None),
        ("x http://www.www.b.org", "www.b.org"), (None, None), ("https://m.c.net", "m.c.net"),
    ]
    df = spark.createDataFrame(rows, "u string, want string")
    got = df.select(url_domain("u").alias("d"), "want").collect()
    assert all(r.d == r.want for r in got), got


def test_post_time_applies_offset_and_tolerates_junk(spark):
    from tessera.functions.expressions import parse_post_time
    # made-up timestamps, one deliberately malformed
    df = spark.createDataFrame([("Tue Mar 05 10:11:12 +0130 2024",), ("garbage",), (None,)], "c string")
    got = [r.t for r in df.select(parse_post_time("c").alias("t")).collect()]
    assert str(got[0]) == "2024-03-05 08:41:12" and got[1] is None and got[2] is None


def test_dense_ids_are_consecutive_over_many_partitions(spark):
    from tessera.operators.windows import dense_row_ids
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("k")).repartition(13)
    out = dense_row_ids(df, ["k"], num_partitions=7).collect()
    ids = sorted(r.row_id for r in out)
    assert ids == list(range(1, 5001))
    by_id = sorted(out, key=lambda r: r.row_id)
    assert [r.k for r in by_id] == sorted(r.k for r in out)


def test_ingest_rerun_adds_nothing(spark, sf001):
    first = posts.ingest_posts_incremental(spark, sf001).count()
    again = posts.ingest_posts_incremental(spark, sf001).count()
    assert first == again > 0


def test_post_model_from_json_lines(spark, sf001, scratch):
    raw = posts.read_posts(spark, sf001)
    raw.write.json(f"{scratch}/landing")
    from_json = posts.read_post_files(spark, f"{scratch}/landing")
    assert posts.post_table(from_json).exceptAll(posts.post_table(raw)).count() == 0
    paths = posts.write_post_model(from_json, f"{scratch}/model")
    assert set(paths) == {"post", "account", "hashtag", "url"}
    with pytest.raises(Exception):
        posts.write_post_model(from_json, f"{scratch}/model")


def test_readings_from_json_lines(spark, sf001, scratch):
    from tessera.plans import sensors
    raw = sensors.read_readings(spark, sf001)
    raw.write.json(f"{scratch}/readings")
    back = sensors.read_readings_files(spark, f"{scratch}/readings")
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_url_domain_function_same_from_sql_and_columns(spark, sf001):
    via_api = posts.sql_url_domain_function(spark, sf001)
    posts.url_table(posts.read_posts(spark, sf001)).createOrReplaceTempView("post_links")
    via_sql = spark.sql("SELECT tweetID, expandedURL, url_domain(expandedURL) AS domain FROM post_links")
    assert via_api.exceptAll(via_sql).count() == 0 and via_sql.exceptAll(via_api).count() == 0


def test_dense_ids_split_a_hot_key(spark):
    from tessera.operators.windows import dense_row_ids
    # made-up ids: one value holds a third of all rows
    df = spark.range(0, 3000).select(F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"))
    out = dense_row_ids(df, ["k"], num_partitions=6)
    rows = out.collect()
    assert sorted(r.row_id for r in rows) == list(range(1, 3001))
    ordered = [r.k for r in sorted(rows, key=lambda r: r.row_id)]
    assert ordered == sorted(ordered)
    sizes = out.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in sizes) < 1000


def test_jobs_pin_utc_whatever_the_session_zone(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_matches(posts.trending_domains(spark, sf001), sf001, posts.TRENDING_DOMAINS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
