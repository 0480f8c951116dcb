"""Model fitting, selection, scoring and evaluation with MLlib.

Fits are distributed MLlib jobs.  Inputs of repeated fits are cached for the
duration of the search and released afterwards.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import top_k_per_group

log = logging.getLogger(__name__)


def fit_logistic(train: DataFrame, features: str = "features", label: str = "label", **params):
    """Binary (or multinomial) logistic regression with default settings."""
    return LogisticRegression(featuresCol=features, labelCol=label, **params).fit(train)


def fit_multinomial(train: DataFrame, features: str = "features", label: str = "label",
                    max_iter: int = 20, reg: float = 0.05, elastic_net: float = 0.3):
    """Elastic-net multinomial logistic regression."""
    lr = LogisticRegression(featuresCol=features, labelCol=label, maxIter=max_iter, regParam=reg,
                            elasticNetParam=elastic_net, family="multinomial")
    return lr.fit(train)


def random_forest(features: str = "features", label: str = "label", trees: int = 10, bins: int = 40,
                  seed: int = 42) -> RandomForestClassifier:
    """Random-forest classifier with a fixed seed."""
    return RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=trees, maxBins=bins, seed=seed)


def fit_random_forest(train: DataFrame, features: str = "features", label: str = "label", trees: int = 10,
                      bins: int = 40, seed: int = 42):
    """Random-forest classifier; ``bins`` must cover the largest categorical feature."""
    return random_forest(features, label, trees, bins, seed).fit(train)


def als(user: str, item: str, rating: str, rank: int, max_iter: int = 5, reg: float = 0.1, seed: int = 42) -> ALS:
    """Explicit-feedback factorisation; cold-start rows are dropped at scoring."""
    return ALS(userCol=user, itemCol=item, ratingCol=rating, rank=rank, maxIter=max_iter, regParam=reg,
               seed=seed, coldStartStrategy="drop", nonnegative=False)


def fit_als(train: DataFrame, user: str, item: str, rating: str, rank: int, **kw) -> ALSModel:
    """Fit an explicit-feedback ALS model."""
    return als(user, item, rating, rank, **kw).fit(train)


@dataclass
class RatingBiases:
    """Baseline predictor: global mean plus damped per-user and per-item offsets."""

    mean: float
    user_bias: DataFrame
    item_bias: DataFrame


def fit_rating_biases(train: DataFrame, user: str, item: str, rating: str, damping: float = 5.0) -> RatingBiases:
    """Global mean, then user offsets, then item offsets of what remains.

    Offsets are shrunk toward zero by ``damping`` pseudo-ratings, so users and
    items with few ratings stay close to the mean.  Each step is one grouped
    aggregate; the offset tables hold one row per user or item.
    """
    mean = train.agg(F.avg(rating)).first()[0]
    users = train.groupBy(user).agg(
        (F.sum(F.col(rating) - F.lit(mean)) / (F.count(F.lit(1)) + F.lit(damping))).alias("_user_bias"))
    rest = train.join(users, user).select(item, (F.col(rating) - F.lit(mean) - F.col("_user_bias")).alias("_r"))
    items = rest.groupBy(item).agg((F.sum("_r") / (F.count(F.lit(1)) + F.lit(damping))).alias("_item_bias"))
    return RatingBiases(mean, users.cache(), items.cache())


@dataclass
class BiasedFactorModel:
    """Explicit-feedback ALS fitted on the residuals of a :class:`RatingBiases` baseline."""

    factors: ALSModel
    biases: RatingBiases
    user: str
    item: str

    def transform(self, df: DataFrame) -> DataFrame:
        """Predict pairs; pairs with a user or item unseen in training drop out."""
        scored = self.factors.transform(df)
        scored = scored.join(self.biases.user_bias, self.user, "left").join(self.biases.item_bias, self.item, "left")
        prediction = (F.col("prediction") + F.lit(self.biases.mean)
                      + F.coalesce(F.col("_user_bias"), F.lit(0.0)) + F.coalesce(F.col("_item_bias"), F.lit(0.0)))
        return scored.withColumn("prediction", prediction).drop("_user_bias", "_item_bias")


def _residuals(train: DataFrame, biases: RatingBiases, user: str, item: str, rating: str) -> DataFrame:
    joined = train.join(biases.user_bias, user).join(biases.item_bias, item)
    return joined.withColumn("_residual", F.col(rating) - F.lit(biases.mean) - F.col("_user_bias") - F.col("_item_bias"))


def fit_biased_als(train: DataFrame, user: str, item: str, rating: str, rank: int,
                   biases: RatingBiases | None = None, **kw) -> BiasedFactorModel:
    """Baseline offsets plus an ALS factorisation of what they leave unexplained."""
    biases = biases or fit_rating_biases(train, user, item, rating)
    factors = fit_als(_residuals(train, biases, user, item, rating), user, item, "_residual", rank, **kw)
    return BiasedFactorModel(factors, biases, user, item)


@dataclass
class RankSearch:
    """Outcome of :func:`select_als_rank`."""

    best_rank: int
    best_model: BiasedFactorModel
    validation_rmse: dict[int, float]


def regression_rmse(df: DataFrame, label: str, prediction: str = "prediction") -> float | None:
    """RMSE over rows with a non-NaN prediction; None when no row is scored."""
    scored = df.where(F.col(prediction).isNotNull() & ~F.isnan(F.col(prediction)))
    row = scored.agg(F.sqrt(F.avg((F.col(label) - F.col(prediction)) ** 2)).alias("rmse"),
                     F.count(F.lit(1)).alias("n")).first()
    return None if row["n"] == 0 else float(row["rmse"])


def select_als_rank(train: DataFrame, validation: DataFrame, user: str, item: str, rating: str,
                    ranks: Sequence[int] = (4, 8, 12), **kw) -> RankSearch:
    """Fit one model per rank on ``train``; the lowest validation RMSE wins (first on ties).

    The baseline offsets are fitted once and shared by every rank; the
    residual training table is cached for the search and released after.
    When no validation row has a seen user and item, the first rank is kept.
    """
    biases = fit_rating_biases(train, user, item, rating)
    residuals = _residuals(train, biases, user, item, rating).cache()
    try:
        best, models, scores = None, {}, {}
        for r in ranks:
            factors = fit_als(residuals, user, item, "_residual", r, **kw)
            models[r] = BiasedFactorModel(factors, biases, user, item)
            rmse = regression_rmse(models[r].transform(validation), rating)
            scores[r] = rmse
            log.info("ALS rank %d validation RMSE %s", r, rmse)
            if rmse is not None and (best is None or rmse < scores[best]):
                best = r
        best = ranks[0] if best is None else best
        return RankSearch(best, models[best], scores)
    finally:
        residuals.unpersist()


USER_BLOCK, ITEM_BLOCK = 10_000, 4_096


def top_picks(model: BiasedFactorModel, rated: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items that each user has not rated and that ``model`` rates highest, with ``prediction`` and ``position``.

    ``rated`` holds the pairs to leave out, and ``items`` those to choose from.  Users
    and items meet in blocks: one task multiplies the factors of two blocks and keeps
    ``k`` items per user, so the table of all pairs is never built.  Ties go to the
    smaller item id.
    """
    user, item = model.user, model.item

    def described(factors: DataFrame, bias: DataFrame, key: str, value: str) -> DataFrame:
        return (factors.withColumnRenamed("id", key).join(bias, key)
                .select(key, "features", F.col(value).alias("bias"), F.xxhash64(key).alias("hash")))

    users = described(model.factors.userFactors, model.biases.user_bias, user, "_user_bias")
    items = described(model.factors.itemFactors, model.biases.item_bias, item, "_item_bias").join(items.select(item).distinct(), item)
    seen = rated.groupBy(user).agg(F.collect_set(item).alias("seen"))
    user_blocks, item_blocks = (-(-max(1, df.count()) // size) for df, size in ((users, USER_BLOCK), (items, ITEM_BLOCK)))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, beside every block of the other side."""
        return (df.withColumn(own, F.pmod("hash", F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    def best(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({user: [], item: [], "prediction": []})
        right = right.sort_values(item)
        ids = right[item].to_numpy()
        factors, bias = np.stack(right["features"]).astype(float).T, right["bias"].to_numpy()
        rows = []
        for who, own, offset, known in zip(left[user], left["features"], left["bias"], left["seen"], strict=True):
            scores = own.astype(float) @ factors + bias + (offset + mean)
            scores[np.isin(ids, known)] = -np.inf
            # Everything that ties with the k-th best takes part, then the smaller ids win.
            least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
            chosen = np.flatnonzero((scores >= least) & (scores > -np.inf))
            chosen = chosen[np.argsort(-scores[chosen], kind="stable")][:k]
            rows.append((np.full(len(chosen), who), ids[chosen], scores[chosen]))
        return pd.DataFrame(dict(zip((user, item, "prediction"), map(np.concatenate, zip(*rows, strict=True)), strict=True)))

    mean = model.biases.mean
    left = dealt(users.join(seen, user), "ub", user_blocks, "ib", item_blocks)
    right = dealt(items, "ib", item_blocks, "ub", user_blocks)
    found = left.groupBy("ub", "ib").cogroup(right.groupBy("ub", "ib")).applyInPandas(
        best, f"{user} int, {item} int, prediction double")
    return top_k_per_group(found, [user], [F.col("prediction").desc(), F.col(item)], k, "position")


def score_pairs(model, pairs: DataFrame, dim: DataFrame | None = None, key: str | None = None) -> DataFrame:
    """Predict user-item pairs (unseen users or items drop out) and attach item attributes."""
    scored = model.transform(pairs)
    return scored.join(dim, key) if dim is not None and key else scored


def classification_accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> dict[str, float]:
    """Accuracy and test error of predictions against labels."""
    evaluator = MulticlassClassificationEvaluator(labelCol=label, predictionCol=prediction, metricName="accuracy")
    acc = evaluator.evaluate(df)
    return {"accuracy": acc, "test_error": 1.0 - acc}


def rmse_evaluator(label: str, prediction: str = "prediction") -> RegressionEvaluator:
    """RMSE evaluator over a label and a prediction column."""
    return RegressionEvaluator(labelCol=label, predictionCol=prediction, metricName="rmse")


def persist_and_score(model, path: str, df: DataFrame) -> DataFrame:
    """Save a fitted pipeline model (overwriting), reload it and score ``df`` with the reloaded copy."""
    from pyspark.ml import PipelineModel

    model.write().overwrite().save(path)
    return PipelineModel.load(path).transform(df)


def export_predictions(scored: DataFrame, path: str, columns: list[str], labels: list[str] | None = None,
                       probability: str = "probability") -> None:
    """Flat CSV of predictions: vectors become one plain column per class probability."""
    from pyspark.ml.functions import vector_to_array

    probs = vector_to_array(F.col(probability))
    names = labels or [str(i) for i in range(len(scored.select(probability).first()[0]))]
    flat = scored.select(*columns, *[probs[i].alias(f"probability_{n}") for i, n in enumerate(names)])
    flat.write.mode("overwrite").option("header", True).csv(path)


def stream_score(model, stream: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Apply a fitted model to a stream; rows it cannot score (NaN or null) are dropped."""
    scored = model.transform(stream)
    return scored.where(F.col(prediction).isNotNull() & ~F.isnan(F.col(prediction)))
