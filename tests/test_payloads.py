from pyspark.sql import functions as F

from tessera.plans import plays
from tests.oracle import assert_matches


def test_player_week_stats_match_sql(spark, sf001):
    assert_matches(plays.player_week_stats(spark, sf001), sf001, plays.PLAYER_WEEK_STATS_SQL)


def test_latest_poll_wins_and_bad_bodies_drop(spark):
    # made-up API responses: a re-poll, an error response, a cut-off body and a good poll before a cut-off one
    rows = [
        (1, 2020, 1, "WR", "2020-01-01 00:00:00", 200, '{"players":[{"id":"1","stats":{"1":"2.5"}}]}'),
        (2, 2020, 1, "WR", "2020-01-02 00:00:00", 200, '{"players":[{"id":"1","stats":{"1":"3.5","90":"x"}}]}'),
        (3, 2020, 2, "WR", "2020-01-02 00:00:00", 503, '{}'),
        (4, 2020, 3, "WR", "2020-01-02 00:00:00", 200, '{"players":[{"id":"7","stats":{"1":'),
        (5, 2020, 4, "WR", "2020-01-01 00:00:00", 200, '{"players":[{"id":"8","stats":{"1":"1.5"}}]}'),
        (6, 2020, 4, "WR", "2020-01-02 00:00:00", 200, '{"players":[{"id":"8","stats":{"1":'),
    ]
    df = spark.createDataFrame(rows, "request_id BIGINT, season INT, week INT, position STRING, "
                                     "fetched_at STRING, status INT, body STRING")
    df = df.withColumn("fetched_at", F.to_timestamp("fetched_at"))
    out = plays.player_week_rows(df).collect()
    assert [(r.request_id, r.id, r.stat_1, r.stat_90, r.stat_2) for r in sorted(out)] == [
        (2, "1", 3.5, None, None), (5, "8", 1.5, None, None)]
