"""The corpus pipeline: from landed documents to tokens for training.

Each stage takes ``(spark, docs, data_dir)`` and works on the documents that the
stage before it kept.  ``run`` writes each stage's result as Parquet below the
session's shared checkpoint folder and reads it back, so a failure costs one
stage and no stage recomputes another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import contamination, lines, near_duplicates, pieces, quality
from tessera.llm.text import read_documents
from tessera.session import scratch_path
from tessera.sources.files import read_landed


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read like prose go on; damaged ones are dropped."""
    return quality.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that many documents share stay in one of them."""
    return lines.clean_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-copies stays."""
    return near_duplicates.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark are dropped."""
    return contamination.drop_contaminated(docs, read_landed(spark, data_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Per document: its token ids, their number, and the text they decode to."""
    return pieces.tokenize(docs.select("doc_id", "text")).select(
        "row.doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.col("decoded").alias("text"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenization", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the landed documents and return the last one's result."""
    docs = read_documents(spark, data_dir)
    folder = scratch_path(spark, "corpus_pipeline", data_dir, unique=True)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
