import pytest
from pyspark.sql import functions as F

from tessera.plans import plays
from tests.oracle import assert_matches

CASES = [
    (plays.play_features_cleaned, plays.PLAY_FEATURES_CLEANED_SQL),
    (plays.play_ratings, plays.PLAY_RATINGS_SQL),
    (plays.player_dimension, plays.PLAYER_DIMENSION_SQL),
    (plays.play_situation_dimension, plays.PLAY_SITUATION_DIMENSION_SQL),
    (plays.exclude_team_plays, plays.EXCLUDE_TEAM_PLAYS_SQL),
    (plays.distinct_play_types, plays.DISTINCT_PLAY_TYPES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_play_jobs_match_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


def test_bucket_weight_is_right_closed(spark):
    from tessera.functions.expressions import bucket_weight
    values = [-1, 0, 1, 5, 6, 10, 11, 25, 26, 50, 51, None]
    want = [0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5, None]
    df = spark.createDataFrame([(v,) for v in values], "y int")
    assert [r.w for r in df.select(bucket_weight("y").alias("w")).collect()] == want


def test_composite_key_separates_shifted_and_null_parts(spark):
    from tessera.functions.expressions import composite_key
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("a", None), (None, "a"), ("ab", "c")], "a string, b string")
    ids = [r.k for r in df.select(composite_key("a", "b").alias("k")).collect()]
    assert len(set(ids[:4])) == 4 and ids[0] == ids[4]


def test_split_is_stable_and_near_seventy(spark, sf001):
    a = plays.split_plays(spark, sf001)
    b = plays.split_plays(spark, sf001).repartition(7)
    assert a.exceptAll(b).count() == 0
    share = a.where(F.col("split") == "train").count() / a.count()
    assert abs(share - 0.7) <= 0.02


def test_classifier_beats_majority_and_reloads(spark, sf001):
    features = plays.play_features_cleaned(spark, sf001)
    predictions = plays.train_play_classifier(spark, sf001)
    rows = predictions.collect()
    acc = sum(r.play_type == r.prediction for r in rows) / len(rows)
    majority = max(sum(r.play_type == t for r in rows) for t in ("pass", "run")) / len(rows)
    assert acc >= majority + 0.02
    scored = plays.score_plays_with_saved_model(spark, sf001)
    assert scored.count() == features.count()
    bad = scored.where((F.abs(F.col("probability_pass") + F.col("probability_run") - 1) > 1e-9)
                       | ((F.col("probability_pass") > F.col("probability_run")) != (F.col("prediction") == "pass")))
    assert bad.count() == 0


def test_split_share_per_season_at_larger_scale(spark):
    import os
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    keyed = plays.split_plays(spark, data).join(
        plays.read_plays(spark, data).select("game_id", "play_id", "season").distinct(), ["game_id", "play_id"])
    share = F.avg((F.col("split") == "train").cast("double"))
    assert abs(keyed.agg(share).first()[0] - 0.7) <= 0.02
    for row in keyed.groupBy("season").agg(F.count(F.lit(1)).alias("n"), share.alias("s")).collect():
        if row.n >= 1000:
            assert abs(row.s - 0.7) <= 0.05


def test_recommendations_rank_streamed_scores(spark, sf001, scratch):
    out = plays.recommend_play_situations(spark, plays.read_plays(spark, sf001), sf001, "plays.parquet",
                                          f"{scratch}/scores", f"{scratch}/ckpt", k=3)
    got = {(r.uniquePlayTypeID, r.uniquePlayerID): (r.rank, r.predicted_rating) for r in out.collect()}
    scores = spark.read.parquet(f"{scratch}/scores").toPandas()
    means = scores.groupby(["uniquePlayTypeID", "uniquePlayerID"], as_index=False)["prediction"].mean()
    want = {}
    for situation, group in means.groupby("uniquePlayTypeID"):
        ordered = group.sort_values(["prediction", "uniquePlayerID"], ascending=[False, True]).head(3)
        for rank, row in enumerate(ordered.itertuples(), start=1):
            want[(situation, row.uniquePlayerID)] = (rank, row.prediction)
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-9 for k in got)
    assert not spark.streams.active


def test_recommender_scores_only_plays_it_never_saw(spark, sf001, scratch):
    landed = plays.read_plays(spark, sf001)
    out = plays.recommend_play_situations(spark, landed, sf001, "plays.parquet", f"{scratch}/scores", f"{scratch}/checkpoint", ranks=(4,))
    rows = out.collect()
    assert rows and all(1 <= r["rank"] <= 10 and r.play_type in ("run", "pass") for r in rows)
    assert any(r.passer_player_name for r in rows)
    trained = plays.held_out(landed).where("split = 'train'")
    scored = spark.read.parquet(f"{scratch}/scores")
    assert scored.count() > 0 and scored.join(trained, ["game_id", "play_id"], "left_semi").count() == 0
