"""Stretches of text that repeat themselves with a period, word by word.

A run whose words recur every ``lag`` words holds a phrase that stands again
``lag`` words later.  Short phrases (seeds) are therefore indexed, their
occurrences in the same document are paired, and each pair is extended along its
diagonal, the places that lie one lag apart.

Longer lags guarantee longer repeated stretches, so their seeds grow with them:
a stretch of ``2 * g - 1`` repeated words always holds a seed of ``g`` words that
starts at a multiple of ``g``.  Only those starts are paired, and only with
occurrences within the lags that the seed's length is meant for.  That keeps the
number of pairs near the number of words, even where one word fills a document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import WORD, read_documents

MIN_LENGTH = 12
BLOCK = 1 << 21  # bytes of text whose words are compared at once; a longer text is a block of its own
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _scales() -> Iterator[tuple[int, int, int]]:
    """Seed length, and the shortest and longest lag that it serves."""
    yield 3, 1, 7
    seed = 4
    while True:
        yield seed, 2 * seed, 4 * seed - 1
        seed *= 2


def _names(keys: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """Per place the number of its key, and -1 where no other place has the same key."""
    out = np.full(size, -1, "int64")
    _, number, count = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = count[number] > 1
    out[places[repeated]] = number[repeated]
    return out


def _joined(names: np.ndarray, step: int) -> np.ndarray:
    """Names of the phrases made of a named phrase and the one ``step`` words later."""
    places = np.flatnonzero((names[:-step] >= 0) & (names[step:] >= 0)) if len(names) > step else np.zeros(0, "int64")
    return _names(names[places] * len(names) + names[places + step], places, len(names))


def _pairs(names: np.ndarray, seed: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Seeds at multiples of their length, and the lags at which they occur again."""
    size = len(names) + 1
    places = np.flatnonzero(names >= 0)
    index = np.sort(names[places] * size + places)
    starts = places[places % seed == 0]
    own = names[starts] * size
    first = np.searchsorted(index, own + np.minimum(starts + low, size - 1))
    count = np.searchsorted(index, own + np.minimum(starts + high + 1, size - 1)) - first
    start = np.repeat(starts, count)
    at = np.arange(len(start)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
    return start, index[at] % size - start


def _matches(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of ``a`` and ``b`` are equal."""
    at, step, size = 0, 32, min(len(a), len(b))
    while at < size:
        differ = a[at:at + step] != b[at:at + step][:len(a[at:at + step])]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 2
    return size


def find_runs(words: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Every run as a row (start, length, period), by start and period.

    ``words`` numbers the words of all documents, each of which ends with a number
    of its own; ``documents`` is the document of each word.  A run keeps its
    smallest period, is at least ``MIN_LENGTH`` words and two periods long, and no
    neighbouring word continues it.
    """
    size = len(words)
    longest = int(np.bincount(documents).max(initial=0)) if size else 0
    found: dict[tuple[int, int], int] = {}
    run_end, run_period = np.zeros(size, "int64"), np.ones(size, "int64")
    single = _names(documents * (int(words.max(initial=0)) + 1) + words, np.arange(size), size)
    names = double = _joined(single, 1)
    for seed, low, high in _scales():
        if 2 * low > longest or not (names >= 0).any():
            break
        if seed == 3:
            both = np.flatnonzero((double[:-1] >= 0) & (double[1:] >= 0))
            seeds = _names(double[both] * size + double[both + 1], both, size)
        else:
            seeds = names = _joined(names, seed // 2)
        start, lag = _pairs(seeds, seed, low, high)
        # Inside a known run, a multiple of its period only leads back to that run.
        new = (start + lag + seed > run_end[start]) | (lag % run_period[start] != 0)
        start, lag = start[new], lag[new]
        order = np.lexsort((start, lag))
        start, lag = start[order], lag[order]
        covered: dict[int, int] = {}  # per lag, how far its last extension reached
        # Of adjoining seeds on one diagonal, only the first can be outside the last extension.
        head = np.flatnonzero(np.diff(start, prepend=-1) != seed) if len(start) else start
        head = np.union1d(head, np.flatnonzero(np.diff(lag, prepend=-1)))
        for at, end in zip(head.tolist(), np.append(head[1:], len(start)).tolist()):
            q, left, right = int(lag[at]), int(start[at]), int(start[end - 1]) + seed
            if left < covered.get(q, 0):
                continue
            back = _matches(words[max(0, left - seed):left][::-1], words[max(0, left - seed) + q:left + q][::-1])
            right += _matches(words[right:size - q], words[right + q:])
            covered[q] = right
            left -= back
            length = right - left + q
            if length >= max(MIN_LENGTH, 2 * q) and found.setdefault((left, length), q) == q:
                run_end[left:left + length] = left + length
                run_period[left:left + length] = q
    return np.array(sorted((s, n, q) for (s, n), q in found.items()), "int64").reshape(-1, 3)


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``BLOCK`` bytes of text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype("int64"))
    cuts = np.flatnonzero(np.diff(ends // BLOCK, prepend=0))
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ends)], strict=True):
        if end > start:
            yield batch.slice(start, end - start)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    split = re.compile(WORD).findall
    for batch in (part for whole in batches for part in _blocks(whole)):
        texts = [split(t) if t else [] for t in batch["text"].to_pylist()]
        ends = np.cumsum([len(t) + 1 for t in texts])
        numbers = pa.array([w for t in texts for w in t], pa.string()).dictionary_encode().indices.to_numpy()
        last = np.zeros(ends[-1], bool)
        last[ends - 1] = True
        words = np.empty(len(last), "int64")
        words[~last] = numbers
        words[last] = int(numbers.max(initial=-1)) + 1 + np.arange(len(texts))
        starts = ends - [len(t) + 1 for t in texts]
        runs = find_runs(words, np.repeat(np.arange(len(texts)), ends - starts))

        document = np.searchsorted(ends, runs[:, 0], "right")
        inside = np.zeros(len(words) + 1, "int64")
        np.add.at(inside, runs[:, 0] + runs[:, 2], 1)
        np.add.at(inside, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(inside)[:-1] == 0
        for d in np.unique(document).tolist():
            texts[d] = [texts[d][i] for i in np.flatnonzero(kept[starts[d]:ends[d] - 1]).tolist()]
        fields = pa.StructArray.from_arrays(
            [pa.array(runs[:, 0] - starts[document]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"])
        offsets = np.searchsorted(document, np.arange(len(texts) + 1)).astype("int32")
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(np.diff(starts, append=ends[-1]) - 1, pa.int64()),
             pa.ListArray.from_arrays(pa.array(offsets), fields), pa.array([" ".join(t) for t in texts], pa.string())],
            ["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` of every row of ``docs``.

    ``runs`` lists start (word number), length and period of each run, by start and
    period.  ``collapsed`` is the text, its words joined by one space, with only the
    first period of each run left.  Words are compared exactly.  Null and blank texts
    have no words and no runs; rows that share an id are described one by one.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _describe, f"doc_id {kind}, n_words bigint, runs {RUNS}, collapsed string")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: number of runs, the longest one, and digests of all runs and of the collapsed text.

    Among runs of equal length the first counts, then the one with the shorter period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        _sha256(F.array_join(lines, "")).alias("runs_sha256"), _sha256(F.col("collapsed")).alias("collapsed_sha256"))


def landed_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run report of the landed documents."""
    return run_report(read_documents(spark, data_dir))
