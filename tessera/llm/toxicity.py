"""Toxicity scores from a factorization machine over hashed terms.

A factorization machine adds to each term's own weight a learned weight for
every pair of terms, so an insult can count for more beside the mention of a
group than the two do alone.
"""

from __future__ import annotations

from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.sampling import labelled_sample
from tessera.llm.text import fold, read_documents, whole_row
from tessera.sources.files import read_landed

FOLDS, HELD_OUT = 3, 1
MAX_ROWS_PER_LABEL = 8_000
THRESHOLD = 0.7
PREFIXES = (4, 5, 6)


def words(text: Column) -> Column:
    """The distinct lower-case words of a text."""
    return F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"))


def terms(found: Column) -> list[Column]:
    """Arrays of the terms in an array of words: the words, and their beginnings.

    Beginnings catch inflected and compounded forms of an insult.
    """
    def beginnings(letters: int) -> Column:
        return F.transform(found, lambda word: F.left(word, F.lit(letters)))

    return [found, *map(beginnings, PREFIXES)]


def known_terms(found: Column, vocabulary: list[str]) -> Column:
    return F.array_distinct(F.concat(*[F.filter(t, lambda term: term.isin(vocabulary)) for t in terms(found)]))


class ToxicityModel:
    """A fitted scorer: the terms it looks at, and the factorization machine."""

    def __init__(self, vocabulary: list[str], hashing: HashingTF, machine: FMClassificationModel | None) -> None:
        self.vocabulary = vocabulary
        self.hashing = hashing
        self.machine = machine

    def score(self, docs: DataFrame) -> DataFrame:
        """``row`` (the input row) and ``score``, the probability that its text is toxic.

        Null and empty texts are scored like a text without known terms.
        """
        rows = docs.select(whole_row(docs))
        if self.machine is None:
            return rows.withColumn("score", F.lit(0.0))
        found = rows.withColumn("words", words(F.col("row.text")))
        hashed = self.hashing.transform(found.select("row", known_terms(F.col("words"), self.vocabulary).alias("terms")))
        return self.machine.transform(hashed).select("row", vector_to_array("probability")[1].alias("score"))


def telling_terms(train: DataFrame, size: int, min_z: float = 4.0) -> list[str]:
    """At most ``size`` terms whose presence differs most between toxic and other texts.

    They are ordered by a z score, damped so that a term in a few texts stays below ``min_z``.
    """
    total = F.broadcast(train.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("n_toxic")))
    found = train.select("label", words(F.col("text")).alias("words"))
    counts = (found.select("label", F.explode(F.array_distinct(F.concat(*terms(F.col("words"))))).alias("term"))
              .groupBy("term").agg(F.count(F.lit(1)).alias("docs"), F.sum("label").alias("toxic"))
              .where(F.col("docs") > 2).crossJoin(total))
    expected = F.col("docs") * F.col("n_toxic") / F.col("n")
    z = F.abs(F.col("toxic") - expected) / F.sqrt(expected * (1 - F.col("n_toxic") / F.col("n")) + 3)
    chosen = counts.withColumn("z", z).where(F.col("z") >= min_z).orderBy(F.col("z").desc(), "term").limit(size)
    return [r.term for r in chosen.select("term").collect()]


def fit_toxicity(train: DataFrame, vocabulary_size: int = 200, buckets: int = 1 << 13,
                 factors: int = 4, iterations: int = 60) -> ToxicityModel:
    """Fit on ``text`` and ``label`` (1 toxic, 0 not).

    Training data with fewer than two labels gives a model that scores every text 0.
    """
    train = train.select("text", F.col("label").cast("double").alias("label"))
    hashing = HashingTF(inputCol="terms", outputCol="features", numFeatures=buckets, binary=True)
    if train.select("label").distinct().count() < 2:
        return ToxicityModel([], hashing, None)
    vocabulary = telling_terms(train, vocabulary_size)
    found = train.select("label", words(F.col("text")).alias("words"))
    hashed = hashing.transform(found.select("label", known_terms(F.col("words"), vocabulary).alias("terms")))
    machine = FMClassifier(factorSize=factors, maxIter=iterations, stepSize=0.3, regParam=1e-3, seed=7)
    return ToxicityModel(vocabulary, hashing, machine.fit(hashed.select("label", "features")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; learn from the labelled ones outside the held-out fold.

    At most ``MAX_ROWS_PER_LABEL`` texts of each label are used for fitting.
    """
    docs = read_documents(spark, data_dir)
    held_out = fold(F.col("doc_id"), FOLDS) == HELD_OUT
    labels = read_landed(spark, data_dir, "labels").where(~held_out)
    sample = labelled_sample(labels, "toxic", MAX_ROWS_PER_LABEL)
    train = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    scored = fit_toxicity(train).score(docs)
    return scored.select("row.doc_id", (fold(F.col("row.doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
