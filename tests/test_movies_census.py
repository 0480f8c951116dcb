import pytest
from pyspark.sql import functions as F

from tessera.plans import census, movies
from tests.oracle import assert_matches

CASES = [
    (movies.rating_summary_job, movies.RATING_SUMMARY_SQL),
    (movies.top_rated_movies, movies.TOP_RATED_MOVIES_SQL),
    (census.census_features, census.CENSUS_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


def test_top_rated_movies_are_ordered_by_mean(spark, sf001):
    means = [r.avgRating for r in movies.top_rated_movies(spark, sf001).collect()]
    assert means == sorted(means, reverse=True) and len(means) <= 20


def test_recommender_picks_lowest_validation_rmse_and_beats_mean(spark, sf001):
    report = movies.movie_recommender(spark, sf001).collect()
    assert [r["rank"] for r in report] == [4, 8, 12]
    chosen = [r for r in report if r.chosen]
    assert len(chosen) == 1
    assert chosen[0].validation_rmse == min(r.validation_rmse for r in report)
    assert all(r.test_rmse is None for r in report if not r.chosen)
    train, test, _ = movies.split_ratings(movies.read_ratings(spark, sf001))
    mean = train.agg(F.avg("rating")).first()[0]
    from tessera.ml.models import fit_biased_als, regression_rmse
    model = fit_biased_als(train, "userID", "movieID", "rating", chosen[0]["rank"], seed=movies.ALS_SEED)
    scored = model.transform(test)
    assert abs(regression_rmse(scored, "rating") - chosen[0].test_rmse) < 1e-9
    baseline = regression_rmse(scored.withColumn("prediction", F.lit(mean)), "rating")
    assert chosen[0].test_rmse < baseline


def test_split_is_disjoint_and_complete(spark, sf001):
    ratings = movies.read_ratings(spark, sf001)
    parts = movies.split_ratings(ratings)
    assert sum(p.count() for p in parts) == ratings.count()


def test_stream_scores_only_seen_pairs(spark, sf001):
    out = movies.stream_score_ratings(spark, sf001)
    assert out.where(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0
    assert 0 < out.count() <= movies.read_ratings(spark, sf001).count()
    assert not spark.streams.active


def test_income_classifier_beats_majority(spark, sf001):
    rows = census.income_classifier(spark, sf001).collect()
    yes = sum(r.correct == "Yes" for r in rows) / len(rows)
    majority = max(sum(r.income == v for r in rows) for v in {r.income for r in rows}) / len(rows)
    assert yes >= majority + 0.02
    assert all(0.5 <= r.probability <= 1 for r in rows)
    assert all((r.correct == "Yes") == (r.prediction == r.income) for r in rows)


def test_stream_scores_equal_batch_scores(spark, sf001, scratch):
    from tessera.ml.models import fit_biased_als
    from tessera.streaming.streams import run_to_completion, stream_files, stream_to_files
    from tessera.sources import schemas
    ratings = movies.read_ratings(spark, sf001)
    train, test, _ = movies.split_ratings(ratings)
    model = fit_biased_als(train, "userID", "movieID", "rating", 4, seed=movies.ALS_SEED)
    test.write.parquet(f"{scratch}/landing")
    stream = stream_files(spark, f"{scratch}/landing", "parquet", schemas.RATINGS, glob="*.parquet")
    run_to_completion(stream_to_files(movies.score_rating_stream(model, stream), f"{scratch}/out", f"{scratch}/ckpt"))
    cols = ["userID", "movieID", "rating", "timestamp", "prediction"]
    streamed = spark.read.parquet(f"{scratch}/out").select(*cols)
    batch = movies.score_rating_stream(model, test).select(*cols)
    key = lambda r: (r.userID, r.movieID, r.rating, r.timestamp)
    s, b = sorted(streamed.collect(), key=key), sorted(batch.collect(), key=key)
    assert len(s) == len(b) > 0
    assert all(key(x) == key(y) and abs(x.prediction - y.prediction) < 1e-6 for x, y in zip(s, b))
