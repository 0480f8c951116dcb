"""Text quality learned without hand-made labels.

Several simple rules vote on each text, or abstain.  Expectation-maximisation
over the counts of all vote patterns estimates how often each rule is right and
so how likely each pattern is a good text.  These posteriors are the labels of a
linear scorer over hashed token shapes, which also judges texts on which the
rules abstain.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import read_documents, whole_row

BAD, GOOD, ABSTAIN = 0, 1, 2
RULES = 6
MAX_TRAINING_ROWS = 20_000
MIN_SCORE = 0.5


def vote_patterns(texts: DataFrame) -> DataFrame:
    """``text`` and ``votes``: the rules' votes as one number in base 3.

    The rules look at capitals, symbols, echoed words, plain words, sentence
    ends and variety; the last two abstain on texts of fewer than 20 words.
    """
    def share(pattern: str, of: str) -> Column:
        return F.regexp_count("text", F.lit(pattern)) / F.greatest(of, F.lit(1))

    def vote(bad: Column, good: Column) -> Column:
        return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)

    sized = (texts.select("text", F.split("text", r"\s+").alias("words"))
             .select("text", F.char_length("text").alias("chars"), F.size("words").alias("n"),
                     F.size(F.array_distinct("words")).alias("distinct")))
    measured = sized.select(
        "text", "n", (F.col("distinct") / F.col("n")).alias("variety"),
        share(r"\p{Lu}", "chars").alias("capitals"),
        share(r"[^\p{L}\p{N}\s.,;:'\"!?()-]", "chars").alias("symbols"),
        share(r"(?<!\S)(\S++)\s++(?=\1(?!\S))", "n").alias("echoes"),
        share(r"(?<!\S)[\p{L}\p{N}'-]++[.,;:!?]?+(?!\S)", "n").alias("plain"),
        share(r"[.!?](?!\S)", "n").alias("sentences"))
    capitals, symbols, echoes, plain, sentences, variety, long = (
        F.col(c) for c in ("capitals", "symbols", "echoes", "plain", "sentences", "variety", "n"))
    votes = [
        vote(capitals > 0.4, capitals < 0.2),
        vote(symbols > 0.04, symbols < 0.02),
        vote(echoes > 0.2, echoes < 0.05),
        vote(plain < 0.8, plain > 0.95),
        vote((long >= 20) & ((sentences > 0.5) | (sentences < 0.005)), (long >= 20) & sentences.between(0.02, 0.3)),
        vote((long >= 20) & (variety < 0.35), (long >= 20) & (variety > 0.5)),
    ]
    return measured.select("text", sum((v * 3**i for i, v in enumerate(votes)), F.lit(0)).cast("int").alias("votes"))


def pattern_posteriors(counts: dict[int, int], rules: int = RULES, rounds: int = 200) -> dict[int, float]:
    """Probability that a text with each vote pattern is good, by expectation-maximisation.

    The model has a share of good texts and, for each rule, the chance of every
    vote on a good and on a bad text; abstaining says nothing.  It starts with
    every text that a rule faults as probably bad.
    """
    seen = np.array(sorted(counts))
    weight = np.array([counts[p] for p in seen], float)
    cast = seen[:, None] // 3 ** np.arange(rules) % 3
    one_hot = cast[:, :, None] == np.array([BAD, GOOD])
    good = ((cast == GOOD).sum(1) + 0.5) / ((cast != ABSTAIN).sum(1) + 1)
    good = np.where((cast == BAD).any(1), good / 5, 0.95)
    for _ in range(rounds):
        classes = np.stack([1 - good, good]) * weight
        prior = classes.sum(1) / weight.sum()
        chance = np.einsum("cp,prv->crv", classes, one_hot) + 0.1
        chance /= chance.sum(2, keepdims=True)
        likelihood = np.einsum("crv,prv->cp", np.log(chance), one_hot) + np.log(np.maximum(prior, 1e-12))[:, None]
        good = 1 / (1 + np.exp(np.clip(likelihood[0] - likelihood[1], -50, 50)))
    return dict(zip(seen.tolist(), good.tolist(), strict=True))


def shapes(text: Column) -> Column:
    """The tokens of a text with their letters blurred: ``w``, ``Ww.``, ``W!!``, ``w###``; ``=`` for an echo."""
    echo = F.regexp_replace(text, r"(?<!\S)(\S++)(?=\s++\1(?!\S))", "=")
    blurred = F.regexp_replace(F.regexp_replace(echo, r"\p{Lu}{2,}", "W"), r"[\p{L}&&[^\p{Lu}]]+", "w")
    return F.split(F.regexp_replace(blurred, r"\p{N}+", "9"), r"\s+")


def fit_quality(docs: DataFrame, buckets: int = 1 << 12) -> PipelineModel | None:
    """Fit a scorer of ``text``; None if no row has words.

    Vote patterns are counted over all rows; the linear scorer is fitted on
    about ``MAX_TRAINING_ROWS`` of them, chosen by a hash of the text.
    """
    texts = docs.select("text").where(F.col("text").rlike(r"\S"))
    counts = {r.votes: r["count"] for r in vote_patterns(texts).groupBy("votes").count().collect()}
    if not counts:
        return None
    posterior = pattern_posteriors(counts)
    share = min(1.0, MAX_TRAINING_ROWS / sum(counts.values()))
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    good = F.create_map(*[F.lit(x) for pair in posterior.items() for x in pair])[F.col("votes")]
    judged = vote_patterns(chosen).select("text", good.alias("good"))
    train = judged.select(shapes(F.col("text")).alias("shapes"), (F.col("good") >= 0.5).cast("double").alias("label"),
                          F.abs(2 * F.col("good") - 1).alias("weight"))
    if train.isEmpty():
        return None
    return Pipeline(stages=[
        HashingTF(inputCol="shapes", outputCol="counts", numFeatures=buckets),
        Normalizer(inputCol="counts", outputCol="features", p=1.0),
        LogisticRegression(weightCol="weight", maxIter=50, regParam=1e-3),
    ]).fit(train)


def score_quality(docs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``row`` (the input row) and ``score``, the probability that its text is good.

    Null and blank texts score 0.
    """
    rows = docs.select(whole_row(docs))
    if model is None:
        return rows.withColumn("score", F.lit(0.0))
    scored = model.transform(rows.withColumn("shapes", shapes(F.coalesce("row.text", F.lit("")))))
    score = F.when(F.col("row.text").rlike(r"\S"), vector_to_array("probability")[1]).otherwise(0.0)
    return scored.select("row", score.alias("score"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``MIN_SCORE``, with the same columns."""
    return score_quality(docs, fit_quality(docs)).where(F.col("score") >= MIN_SCORE).select("row.*")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its quality score and whether a corpus should keep it."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs))
    return scored.select("row.doc_id", "score", (F.col("score") >= MIN_SCORE).alias("kept"))
