"""Movie-rating jobs: summaries, top movies, rank search for ALS, stream scoring."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.ml.models import BiasedFactorModel, fit_biased_als, regression_rmse, score_pairs, select_als_rank, top_picks
from tessera.operators.cleaning import split_by_key
from tessera.operators.overlap import most_overlapping
from tessera.operators.relational import bounded_broadcast, rating_summary, top_rated_items
from tessera.session import scratch_path
from tessera.sources import schemas
from tessera.sources.files import read_landed
from tessera.streaming.streams import run_to_completion, stream_files, stream_to_files

log = logging.getLogger(__name__)

RATING_COLUMNS = ("userID", "movieID", "rating", "timestamp")
SPLIT_SEED = 42
ALS_SEED = 42
RANKS = (4, 8, 12)


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed ratings through the declared schema."""
    return read_landed(spark, data_dir, "ratings", schemas.RATINGS)


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed movie titles and genres."""
    return read_landed(spark, data_dir, "movies", schemas.MOVIES)


def movie_rating_summary(ratings: DataFrame) -> DataFrame:
    """Rating count (non-null users) and mean rating per movie."""
    return rating_summary(ratings, "movieID", "userID", "rating")


def rating_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count and mean rating per movie."""
    return movie_rating_summary(read_ratings(spark, data_dir))


def top_rated_movies(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The twenty most rated movies with titles, ordered by mean rating."""
    summary = movie_rating_summary(read_ratings(spark, data_dir))
    top = top_rated_items(summary, read_movies(spark, data_dir), "movieID", "userCount", "avgRating", k)
    return top.select("movieID", "title", "genre", "userCount", "avgRating")


def split_ratings(ratings: DataFrame, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Seeded disjoint 60/20/20 train, test and validation split, independent of layout."""
    labelled = split_by_key(ratings, RATING_COLUMNS, [0.6, 0.2, 0.2], seed, ["train", "test", "validation"])
    train, test, validation = (labelled.where(F.col("split") == name).drop("split")
                               for name in ("train", "test", "validation"))
    return train, test, validation


def recommender_report(spark: SparkSession, ratings: DataFrame, movies: DataFrame | None = None,
                       ranks=RANKS, scored_path: str | None = None) -> DataFrame:
    """One row per rank: validation RMSE, whether it won, and the winner's test RMSE."""
    train, test, validation = split_ratings(ratings)
    search = select_als_rank(train, validation, "userID", "movieID", "rating", ranks, seed=ALS_SEED)
    scored_test = search.best_model.transform(test)
    test_rmse = regression_rmse(scored_test, "rating")
    train_mean = train.agg(F.avg("rating")).first()[0]
    baseline = regression_rmse(scored_test.withColumn("prediction", F.lit(train_mean)), "rating")
    log.info("ALS rank %s test RMSE %s; train-mean baseline %s", search.best_rank, test_rmse, baseline)
    if scored_path and movies is not None:
        score_pairs(search.best_model, test, movies, "movieID").write.mode("overwrite").parquet(scored_path)
    rows = [(int(r), search.validation_rmse[r], r == search.best_rank, test_rmse if r == search.best_rank else None)
            for r in ranks]
    return spark.createDataFrame(rows, "rank INT, validation_rmse DOUBLE, chosen BOOLEAN, test_rmse DOUBLE")


def movie_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test error of rank-4, 8 and 12 factorisations; the best rank is marked."""
    root = scratch_path(spark, "movie_recommender", data_dir)
    return recommender_report(spark, read_ratings(spark, data_dir), read_movies(spark, data_dir),
                              scored_path=f"{root}/scored_test")


def picks(ratings: DataFrame, movies: DataFrame, rank: int, k: int = 10) -> DataFrame:
    """For every user the ``k`` movies with a title that they have not rated and would rate highest."""
    model = fit_biased_als(ratings, "userID", "movieID", "rating", rank, seed=ALS_SEED)
    titles = movies.dropDuplicates(["movieID"])
    return top_picks(model, ratings, titles, k).join(titles, "movieID").select(
        "userID", "movieID", "position", "title", "genre", "prediction")


def movie_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten movies for every user, by the rank that predicts held-out ratings best, fitted on all ratings."""
    ratings = read_ratings(spark, data_dir)
    train, _, validation = split_ratings(ratings)
    search = select_als_rank(train, validation, "userID", "movieID", "rating", RANKS, seed=ALS_SEED)
    return picks(ratings, read_movies(spark, data_dir), search.best_rank)


def related_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every movie the ``k`` others whose audience overlaps most with its own."""
    related = most_overlapping(read_ratings(spark, data_dir), "movieID", "userID", k)
    titles = bounded_broadcast(read_movies(spark, data_dir).select(F.col("movieID").alias("other"), F.col("title").alias("relatedTitle")))
    return related.join(titles, "other", "left").select(
        F.col("item").alias("movieID"), "position", F.col("other").alias("relatedID"), "relatedTitle", "shared", "overlap")


def score_rating_stream(model: BiasedFactorModel, stream: DataFrame) -> DataFrame:
    """Apply a fitted factorisation to streamed pairs; unseen users or movies drop out."""
    return model.transform(stream).where(F.col("prediction").isNotNull() & ~F.isnan("prediction"))


def stream_score_ratings(spark: SparkSession, data_dir: str, rank: int = 8) -> DataFrame:
    """Fit on the training split, then score every landed rating as a stream.

    The model is refitted on every run, so each run scores the stream from
    its start with a checkpoint of its own.
    """
    root = scratch_path(spark, "stream_score_ratings", data_dir, unique=True)
    train, _, _ = split_ratings(read_ratings(spark, data_dir))
    model = fit_biased_als(train, "userID", "movieID", "rating", rank, seed=ALS_SEED)
    stream = stream_files(spark, data_dir.rstrip("/"), "parquet", schemas.RATINGS, glob="ratings.parquet")
    scored = score_rating_stream(model, stream)
    run_to_completion(stream_to_files(scored, f"{root}/scores", f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/scores")


def movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies as a lookup, broadcast when provably small."""
    return bounded_broadcast(read_movies(spark, data_dir))


# Reference SQL (DuckDB dialect) over the landed tables registered as views.
RATING_SUMMARY_SQL = """
SELECT movieID, count(userID) AS userCount, avg(rating) AS avgRating FROM ratings GROUP BY movieID
"""

TOP_RATED_MOVIES_SQL = f"""
WITH top AS (SELECT * FROM ({RATING_SUMMARY_SQL}) ORDER BY userCount DESC, avgRating DESC, movieID LIMIT 20)
SELECT t.movieID, m.title, m.genre, t.userCount, t.avgRating
FROM top t JOIN movies m ON t.movieID = m.movieID ORDER BY t.avgRating DESC
"""

RELATED_MOVIES_SQL = """
WITH r AS (SELECT DISTINCT userID, movieID FROM ratings),
n AS (SELECT movieID, count(*) AS users FROM r GROUP BY movieID),
pairs AS (SELECT a.movieID, b.movieID AS relatedID, count(*) AS shared FROM r a JOIN r b USING (userID) WHERE a.movieID <> b.movieID GROUP BY ALL),
rated AS (
  SELECT p.*, shared / (x.users + y.users - shared) AS overlap
  FROM pairs p JOIN n x ON x.movieID = p.movieID JOIN n y ON y.movieID = relatedID)
SELECT r.movieID, position, relatedID, title AS relatedTitle, shared, overlap
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY movieID ORDER BY overlap DESC, shared DESC, relatedID) AS INTEGER) AS position FROM rated) r
LEFT JOIN movies m ON m.movieID = relatedID WHERE position <= 10
"""
