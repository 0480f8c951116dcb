"""Distributed image featurisation and classification.

A caller supplies ``make_model``: a function that builds a deterministic
model mapping a batch of pixel vectors to feature vectors.  It runs in an
iterator pandas UDF, so rows reach it in Arrow batches and the model is built
once per task, not per row.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tessera.ml.models import classification_accuracy, fit_multinomial
from tessera.operators.cleaning import split_by_key

log = logging.getLogger(__name__)

IMAGES_PER_TASK = 10_000

ModelFactory = Callable[[], Callable[[np.ndarray], np.ndarray]]


def scaled_pixels() -> Callable[[np.ndarray], np.ndarray]:
    """Default model: pixel values divided by 255."""
    def predict(batch: np.ndarray) -> np.ndarray:
        return batch.astype(np.float64) / 255.0
    return predict


def featurize_images(df: DataFrame, make_model: ModelFactory = scaled_pixels, output: str = "features") -> DataFrame:
    """Apply a caller-supplied model to every image's pixels in parallel.

    Pixels travel to Python as bytes in Arrow batches; the model is built once
    per task and applied to each batch as one (rows x pixels) array.
    """
    @F.pandas_udf(ArrayType(DoubleType()))
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = make_model()
        for pixels in batches:
            rows = [np.frombuffer(p, np.uint8).astype(np.float64) for p in pixels]
            if rows and len({r.shape for r in rows}) == 1:
                out = list(np.asarray(model(np.stack(rows)), dtype=np.float64))
            else:
                out = [np.asarray(model(r[None, :]), dtype=np.float64)[0] for r in rows]
            yield pd.Series(out)

    return df.withColumn(output, array_to_vector(apply("data")))


def classify_images(images: DataFrame, make_model: ModelFactory = scaled_pixels, seed: int = 42,
                    test_share: float = 0.4, key: str = "vec_id") -> tuple[DataFrame, float]:
    """Multinomial logistic regression on model features; a keyed, seeded 60/40 split.

    Returns (test predictions with the predicted label text, accuracy).
    """
    features = featurize_images(images, make_model)
    labelled = split_by_key(features, [key], [1 - test_share, test_share], seed, ["train", "test"])
    train = labelled.where(F.col("split") == "train").cache()
    try:
        # Unseen test labels get an extra index, so they count as errors.
        indexer = StringIndexer(inputCol="image_label", outputCol="label", stringOrderType="frequencyDesc",
                                handleInvalid="keep").fit(train)
        # Small image files are read by very many tasks; training, which passes over the rows again and again, needs few.
        tasks = train.sparkSession.sparkContext.defaultParallelism + train.count() // IMAGES_PER_TASK
        model = fit_multinomial(indexer.transform(train).coalesce(tasks))
    finally:
        train.unpersist()
    test = labelled.where(F.col("split") == "test")
    scored = model.transform(indexer.transform(test))
    accuracy = classification_accuracy(scored)["accuracy"]
    log.info("image classifier accuracy %.4f", accuracy)
    decoded = IndexToString(inputCol="prediction", outputCol="predicted_label",
                            labels=indexer.labelsArray[0]).transform(scored)
    return decoded.select(key, "image_label", F.col("predicted_label").alias("prediction")), accuracy
