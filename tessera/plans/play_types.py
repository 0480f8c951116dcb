"""Missing play types, filled in from the words of the play's description."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cleaning import split_by_key
from tessera.operators.text import word_tokens
from tessera.plans.plays import CLASSIFIER_SEED, PLAY_KEY, read_plays

log = logging.getLogger(__name__)

VOCABULARY = 20_000  # the most frequent words; bounds the model, which the driver holds


def described_plays(plays: DataFrame) -> DataFrame:
    """Key, play type and words of each play; a play without description has no words."""
    words = F.coalesce(word_tokens(F.col("desc")), F.array().cast("array<string>"))
    return plays.select(*PLAY_KEY, "play_type", words.alias("words"))


def fit_play_types(train: DataFrame, vocabulary: int = VOCABULARY) -> PipelineModel:
    """Naive Bayes on word counts; a play without known words gets the most frequent type."""
    label = StringIndexer(inputCol="play_type", outputCol="label", handleInvalid="keep")
    known = label.fit(train)
    return Pipeline(stages=[
        CountVectorizer(inputCol="words", outputCol="counts", vocabSize=vocabulary),
        known, NaiveBayes(featuresCol="counts", labelCol="label", predictionCol="index"),
        IndexToString(inputCol="index", outputCol="prediction", labels=known.labels)]).fit(train)


def predicted_play_types(plays: DataFrame, seed: int = CLASSIFIER_SEED) -> DataFrame:
    """Type and predicted type of the plays held out from training and of those without a type."""
    split = split_by_key(described_plays(plays), PLAY_KEY, [0.7, 0.3], seed, ["train", "test"])
    in_training = F.col("play_type").isNotNull() & (F.col("split") == "train")
    model = fit_play_types(split.where(in_training))
    return model.transform(split.where(~in_training)).select(*PLAY_KEY, "play_type", "prediction")


def fill_play_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted types of untyped and held-out plays; logs the share predicted right on the latter."""
    found = predicted_play_types(read_plays(spark, data_dir))
    right = found.where("play_type IS NOT NULL").agg(F.avg((F.col("play_type") == F.col("prediction")).cast("int"))).first()[0]
    log.info("play types predicted right on held-out plays: %s", right)
    return found
