"""Census income jobs: automatic feature encoding and a logistic-regression classifier."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.expressions import label_correctness
from tessera.ml.features import assemble_features, auto_featurize, index_categories, split_columns_by_type
from tessera.ml.models import classification_accuracy, fit_logistic
from tessera.operators.cleaning import split_by_key
from tessera.sources.files import read_landed, rename_positional, scan_csv_inferred
from tessera.sources.schemas import CENSUS_COLUMNS

log = logging.getLogger(__name__)

LABEL = "income"
SPLIT_SEED = 100


def read_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed census table."""
    return read_landed(spark, data_dir, "census")


def read_census_csv(spark: SparkSession, path: str) -> DataFrame:
    """Header-less census CSV with inferred types, named by position."""
    return rename_positional(scan_csv_inferred(spark, path, header=False), CENSUS_COLUMNS)


def feature_pipeline(df: DataFrame, label: str = LABEL) -> Pipeline:
    """Frequency index and one-hot (k-1 slots) every text column, then numeric columns as doubles."""
    categorical, numeric = split_columns_by_type(df, exclude=[label])
    stages = [
        StringIndexer(inputCol=label, outputCol="label", stringOrderType="frequencyDesc"),
        index_categories(categorical, handle_invalid="error"),
        OneHotEncoder(inputCols=[f"{c}_index" for c in categorical], outputCols=[f"{c}_vec" for c in categorical],
                      dropLast=True),
        assemble_features([f"{c}_vec" for c in categorical] + numeric),
    ]
    return Pipeline(stages=stages)


def census_feature_vectors(census: DataFrame) -> DataFrame:
    """Frequency-indexed one-hot categories then numeric columns, fitted on all rows, as plain arrays."""
    model = feature_pipeline(census).fit(census)
    return model.transform(census).select(vector_to_array("features").alias("features"), F.col("label"))


def census_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vector and label index for every census row."""
    return census_feature_vectors(read_census(spark, data_dir))


def income_predictions(census: DataFrame, seed: int = SPLIT_SEED) -> tuple[DataFrame, dict[str, float]]:
    """Fit encoders and a default logistic regression on 70% of rows; label the other 30%."""
    labelled = split_by_key(census, census.columns, [0.7, 0.3], seed, ["train", "test"])
    train = labelled.where(F.col("split") == "train").drop("split").cache()
    test = labelled.where(F.col("split") == "test").drop("split")
    try:
        features = auto_featurize(train, LABEL).fit(train)
        model = fit_logistic(features.transform(train))
    finally:
        train.unpersist()
    label_model = features.stages[0]
    scored = model.transform(features.transform(test))
    metrics = classification_accuracy(scored)
    log.info("income classifier accuracy %.4f", metrics["accuracy"])
    decoded = IndexToString(inputCol="prediction", outputCol="predicted_income",
                            labels=label_model.labelsArray[0]).transform(scored)
    probs = vector_to_array("probability")
    out = decoded.select(
        F.col(LABEL),
        F.col("predicted_income").alias("prediction"),
        F.array_max(probs).alias("probability"),
        label_correctness(F.col("predicted_income"), F.col(LABEL)).alias("correct"),
    )
    return out, metrics


def income_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows of the income classifier with prediction, its probability and a correctness label."""
    return income_predictions(read_census(spark, data_dir))[0]


def _one_hot_sql(col: str) -> str:
    return (f"list_transform(range((SELECT k FROM k_{col}) - 1), "
            f"lambda j: CASE WHEN j = i_{col} THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END)")


def census_features_sql(categorical=("workclass", "education", "marital_status", "occupation",
                                     "relationship", "race", "sex", "native_country"),
                        numeric=("age", "fnlwgt", "education_num", "capital_gain", "capital_loss",
                                 "hours_per_week")) -> str:
    """Reference SQL (DuckDB dialect) for :func:`census_features`."""
    ctes = []
    for c in (*categorical, LABEL):
        ctes.append(f"r_{c} AS (SELECT {c} AS v, row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS i "
                    f"FROM census GROUP BY {c})")
        ctes.append(f"k_{c} AS (SELECT count(*) AS k FROM r_{c})")
    joins = " ".join(f"JOIN r_{c} ON census.{c} = r_{c}.v" for c in (*categorical, LABEL))
    idx = ", ".join(f"r_{c}.i AS i_{c}" for c in (*categorical, LABEL))
    slots = " || ".join(_one_hot_sql(c) for c in categorical)
    nums = ", ".join(f"CAST({c} AS DOUBLE)" for c in numeric)
    return (f"WITH {', '.join(ctes)}, rows AS (SELECT census.*, {idx} FROM census {joins}) "
            f"SELECT {slots} || [{nums}] AS features, CAST(i_{LABEL} AS DOUBLE) AS label FROM rows")


CENSUS_FEATURES_SQL = census_features_sql()
