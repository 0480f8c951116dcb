"""Language identification with bit-sliced Bloom filters of letter n-grams.

Every language has a Bloom filter of its commonest n-grams.  The filters are
stored side by side: a slot of the table holds one bit per language, so the AND
of an n-gram's slots is the set of all languages that contain it.  A text's
n-grams are counted per language, less the hits that chance explains.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.sampling import labelled_sample
from tessera.llm.text import fold, read_documents, whole_row

FOLDS, HELD_OUT = 4, 2
MAX_ROWS_PER_LANGUAGE = 2_000
UNKNOWN = "und"
CHUNK = 1 << 20  # characters handled at once
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], "uint64")
SHIFTS = (0, 21, 42)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def grams(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all letter trigrams with the index of their text, chunk by chunk.

    The middle character is a letter; anything else around it counts as a space.
    """
    owners: list[int] = []
    parts: list[str] = []
    size = 0
    for i, text in enumerate(texts):
        padded = f"\n{text}\n" if text else ""
        for start in range(0, len(padded) - 2, CHUNK):
            owners.append(i)
            parts.append(padded[start:start + CHUNK + 2].lower())  # with a neighbour on either side
            size += len(parts[-1])
            if size >= CHUNK:
                yield _hashes(owners, parts)
                owners, parts, size = [], [], 0
    if parts:
        yield _hashes(owners, parts)


def _hashes(owners: list[int], parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "replace"), "uint32")
    letter = _letters()[codes]
    codes = np.where(letter, codes, 32).astype("uint64")
    sizes = [len(p) for p in parts]
    ends = np.cumsum(sizes)
    letter[ends - 1] = letter[ends - sizes] = False
    middle = np.flatnonzero(letter)
    mixed = codes[middle - 1] * FACTORS[0] + codes[middle] * FACTORS[1] + codes[middle + 1] * FACTORS[2]
    mixed = (mixed ^ (mixed >> np.uint64(29))) * FACTORS[1]
    return np.repeat(owners, sizes)[middle], mixed ^ (mixed >> np.uint64(32))


class LanguageFilters:
    """Bloom filters of all languages, one bit each per slot."""

    def __init__(self, members: dict[str, np.ndarray], slots: int = 1 << 18) -> None:
        self.languages = list(members)
        self.table = np.zeros((max(1, -(-len(members) // 64)), slots), "uint64")
        for i, hashes in enumerate(members.values()):
            for at in self._slots(hashes):
                self.table[i // 64, at] |= np.uint64(1 << i % 64)
        filled = [np.mean(self._bit(self.table[i // 64], i)) for i in range(len(members))]
        self.chance = np.array(filled) ** len(SHIFTS)

    def _slots(self, hashes: np.ndarray) -> list[np.ndarray]:
        return [(hashes >> np.uint64(s)) & np.uint64(self.table.shape[1] - 1) for s in SHIFTS]

    @staticmethod
    def _bit(words: np.ndarray, i: int) -> np.ndarray:
        return (words >> np.uint64(i % 64)) & np.uint64(1)

    def predict(self, texts: pa.Array) -> pa.Array:
        """``language`` and ``score`` of each text (see ``identify``)."""
        hits, total = np.zeros((len(self.languages), len(texts))), np.zeros(len(texts))
        for owner, hashes in grams(texts.to_pylist()):
            slots = self._slots(hashes)
            total += np.bincount(owner, minlength=len(texts))
            for w, row in enumerate(self.table):
                sets = row[slots[0]] & row[slots[1]] & row[slots[2]]
                for i in range(64 * w, min(64 * w + 64, len(self.languages))):
                    hits[i] += np.bincount(owner, self._bit(sets, i), len(texts))
        names = [UNKNOWN] * len(texts)
        score = np.zeros(len(texts))
        if self.languages:
            real = np.maximum(0, hits - total * self.chance[:, None]) / (1 - self.chance[:, None])
            best = real.argmax(axis=0)
            names = [self.languages[b] if n else UNKNOWN for b, n in zip(best, total, strict=True)]
            score = real.max(axis=0) / np.maximum(real.sum(axis=0), 1)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], ["language", "score"])


def fit_languages(train: DataFrame, grams_per_language: int = 400) -> LanguageFilters:
    """Filters of the commonest n-grams per ``label`` of ``text``; at most 1 % of a filter fills up."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, owners = np.unique(batch["label"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            for owner, hashes in grams(batch["text"].to_pylist()):
                for i, label in enumerate(labels):
                    own, counts = np.unique(hashes[owners[owner] == i], return_counts=True)
                    yield pa.RecordBatch.from_pydict({
                        "label": pa.array([label] * len(own), pa.string()), "gram": own.view("int64"), "n": counts})

    counted = train.select("label", "text").mapInArrow(count, "label string, gram long, n long")
    order = Window.partitionBy("label").orderBy(F.col("n").desc(), "gram")
    common = (counted.groupBy("label", "gram").agg(F.sum("n").alias("n"))
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= grams_per_language))
    found = common.groupBy("label").agg(F.collect_list("gram").alias("grams")).orderBy("label").collect()
    return LanguageFilters({r.label: np.array(r.grams, "int64").view("uint64") for r in found})


def language_column(text: Column, filters: LanguageFilters) -> Column:
    @F.arrow_udf("struct<language string, score double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield filters.predict(texts)

    return predict(text)


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``row`` (the input row), ``language`` and ``score`` (its share of all languages' hits).

    Null texts, texts without a letter and all texts under filters that know no
    language are ``und``.  A text whose n-grams no language has gets the first
    language with score 0, as do ties.
    """
    found = docs.select(whole_row(docs)).withColumn("found", language_column(F.col("row.text"), filters))
    return found.select("row", "found.language", "found.score")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; learn from those outside the held-out fold.

    At most ``MAX_ROWS_PER_LANGUAGE`` texts of each language are used for fitting.
    """
    docs = read_documents(spark, data_dir)
    labelled = docs.select("doc_id", "lang").where(fold(F.col("doc_id"), FOLDS) != HELD_OUT)
    sample = labelled_sample(labelled, "lang", MAX_ROWS_PER_LANGUAGE)
    train = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    predicted = identify(docs.select("doc_id", "text"), fit_languages(train))
    return predicted.select("row.doc_id", (fold(F.col("row.doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
                            F.col("language").alias("lang_pred"), "score")
