"""Text scores from a bigram model with deleted interpolation.

The probability of a word mixes its share after the previous word, its share in
the corpus and a uniform floor.  The mixture depends on how often the previous
word was seen.  Its weights come from expectation-maximisation over training
words, each predicted from counts without itself.

Counts cover the whole corpus and are never gathered in one place.  Documents
are dealt into blocks, once, as numbered words; the texts themselves are read a
single time and never shuffled.  A block sends its distinct words and pairs, by
ranges of their hashes, to be summed over all blocks, and gets back only the sums
it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import fold, read_documents
from tessera.llm.words import STEP, blocks, mix, word_hashes
from tessera.session import ensure_checkpoint_dir

FOLDS, HELD_OUT = 7, 2
BLOCK_BYTES = 16 << 20
END = np.uint64(0x5851F42D4C957F2D)
LEVELS = 2
FREQUENCIES = 24  # classes of the previous word's count, by powers of two
GRID = 2  # steps per power of two when events are counted for the mixture weights
TOKENS = "block long, doc_id array<long>, held_out array<boolean>, sizes binary, words binary, at binary"
CODEC = pa.Codec("zstd", compression_level=1)
COUNTS = "level int, range int, block long, keys binary, counts binary"
SUMS = "level int, range int, block long, sums binary, tokens long, types long"


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers in as many bytes as the largest needs, compressed; bytes of one place lie together."""
    width = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    places = numbers.astype(">u8").view("uint8").reshape(-1, 8)[:, -width:].T.tobytes()
    return bytes([width]) + len(numbers).to_bytes(8, "big") + CODEC.compress(places, asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    width, size = packed[0], int.from_bytes(packed[1:9], "big")
    out = np.zeros((size, 8), "uint8")
    if size:
        out[:, -width:] = np.frombuffer(CODEC.decompress(packed[9:], width * size), "uint8").reshape(width, size).T
    return out.view(">u8").ravel().astype("uint64")


def _packed_block(number: int, parts: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """One row with the documents of a block: their numbered words, and an end after each document."""
    rows = pa.Table.from_batches([batch for batch, _, _ in parts])
    sizes = np.concatenate([counts for _, _, counts in parts]) + 1
    tokens = np.full(int(sizes.sum()), END, "uint64")
    is_word = np.ones(len(tokens), bool)
    is_word[np.cumsum(sizes) - 1] = False
    tokens[is_word] = np.concatenate([hashes for _, hashes, _ in parts])
    words, at, n = np.unique(tokens, return_inverse=True, return_counts=True)
    order = np.argsort(-n, kind="stable")  # small numbers for frequent words take little room
    return pa.RecordBatch.from_pylist([{
        "block": number, "doc_id": rows["doc_id"].to_pylist(), "held_out": rows["held_out"].to_pylist(), "sizes": _pack(sizes),
        "words": _pack(words[order]), "at": _pack(np.argsort(order)[at])}],
        pa.schema([("block", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
                   ("sizes", pa.binary()), ("words", pa.binary()), ("at", pa.binary())]))


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of about ``BLOCK_BYTES`` of text."""
    number, size, parts = TaskContext.get().partitionId() << 33, 0, []
    for batch in batches:
        for first, texts in blocks(batch["text"].to_pylist()):
            parts.append((batch.slice(first, len(texts)).select(["doc_id", "held_out"]), *word_hashes(texts)))
            size += sum(map(len, texts))
            if size >= BLOCK_BYTES:
                yield _packed_block(number, parts)
                number, size, parts = number + 1, 0, []
    if parts:
        yield _packed_block(number, parts)


class Block:
    """The tokens of some documents, and how often each word and pair occurs among them."""

    def __init__(self, row: dict, key_bits: int) -> None:
        self.number, self.doc_id, self.held_out = row["block"], row["doc_id"], np.array(row["held_out"], bool)
        self.sizes = _unpack(row["sizes"]).astype("int64")
        self.ends = np.cumsum(self.sizes)
        words, place = np.unique(_unpack(row["words"]), return_inverse=True)
        at = place[_unpack(row["at"]).astype("int64")]
        self.previous = np.concatenate([[np.searchsorted(words, END)], at[:-1]])
        pairs, pair_at = np.unique(mix(words[self.previous] * STEP + words[at]) >> np.uint64(64 - key_bits), return_inverse=True)
        self.learned = np.repeat(~self.held_out, self.sizes)
        self.keys, self.at = [words, pairs], [at, pair_at]
        self.counts = [np.bincount(a, self.learned, len(k)).astype("uint64") for a, k in zip(self.at, self.keys, strict=True)]

    def probabilities(self, sums: list[np.ndarray], tokens: int, types: int, without: int) -> tuple[np.ndarray, ...]:
        """Class of the previous word, and the two estimates; ``without`` 1 leaves each token itself out."""
        seen, pair, after = sums[0][self.at[0]], sums[1][self.at[1]], sums[0][self.previous]
        after = np.maximum(after - without, 0)
        level = np.minimum(np.log2(after + 1).astype(int), FREQUENCIES - 1)
        return level, np.maximum(pair - without, 0) / np.maximum(after, 1), np.maximum(seen - without, 0) / max(1, tokens - without)


def _single_rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for i in range(batch.num_rows))


def _counts(key_bits: int, ranges: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (Block(row.to_pylist()[0], key_bits) for batch in batches for row in _single_rows(batch)):
            rows = []
            for level, (keys, counts) in enumerate(zip(block.keys, block.counts, strict=True)):
                shift = np.uint64((64 if level == 0 else key_bits) - (ranges - 1).bit_length())
                place = (keys >> shift).astype("int64") if ranges > 1 else np.zeros(len(keys), "int64")
                cuts = np.searchsorted(place, np.arange(ranges + 1))
                for r in np.flatnonzero(np.diff(cuts)).tolist():
                    part = slice(cuts[r], cuts[r + 1])
                    rows.append({"level": level, "range": r, "block": block.number,
                                 "keys": _pack(np.diff(keys[part], prepend=np.uint64(0))), "counts": _pack(counts[part])})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("level", pa.int32()), ("range", pa.int32()), ("block", pa.int64()),
                                                              ("keys", pa.binary()), ("counts", pa.binary())]))

    return count


def _sum_range(table: pa.Table) -> pa.Table:
    """Sum the counts of one range of keys over all blocks; answer every block in its own order."""
    keys = [np.cumsum(_unpack(k), dtype="uint64") for k in table["keys"].to_pylist()]
    counts = np.concatenate([_unpack(c) for c in table["counts"].to_pylist()])
    _, at = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.bincount(at, counts)
    answers = np.split(sums[at], np.cumsum([len(k) for k in keys])[:-1])
    first = np.arange(len(keys)) == 0
    return pa.table({"level": table["level"], "range": table["range"], "block": table["block"],
                     "sums": pa.array([_pack(a) for a in answers], pa.binary()),
                     "tokens": pa.array(first * int(sums.sum())), "types": pa.array(first * int((sums > 0).sum()))})


def _block_sums(table: pa.Table) -> list[np.ndarray]:
    table = table.sort_by([("level", "ascending"), ("range", "ascending")])
    level = table["level"].to_numpy()
    parts = [_unpack(s).astype(float) for s in table["sums"].to_pylist()]
    return [np.concatenate([p for p, x in zip(parts, level, strict=True) if x == n]) for n in range(LEVELS)]


def mixture_weights(events: np.ndarray, types: int, rounds: int = 50) -> np.ndarray:
    """Weights of pair share, word share and floor per class, from rows of (class, pair, word, n).

    ``pair`` and ``word`` are shares of one event and ``n`` is how often it occurred.
    A class without events gets the weights of all events together.
    """
    def maximise(rows: np.ndarray) -> np.ndarray:
        shares = np.stack([rows[:, 1], rows[:, 2], np.full(len(rows), 1 / (types + 1))])
        weights = np.full(3, 1 / 3)
        for _ in range(rounds):
            part = weights[:, None] * shares
            weights = (part / part.sum(0) * rows[:, 3]).sum(1) + 1e-3
            weights /= weights.sum()
        return weights

    if not len(events):
        return np.full((FREQUENCIES, 3), 1 / 3)
    default = maximise(events)
    return np.array([maximise(own) if len(own := events[events[:, 0] == k]) else default for k in range(FREQUENCIES)])


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores of the rows of ``docs`` (``doc_id``, ``text``, ``held_out``), learned from those not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (tokens that training texts have), ``train_tokens``, ``base_score`` (add-one
    word model) and ``score``, both log10 probabilities of the text.  Null texts
    count as empty.  With nothing to learn from, every token has the floor's share.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    ranges = 1 << (max(1, -(-size // BLOCK_BYTES)) - 1).bit_length()
    key_bits = min(64, max(40, size.bit_length() + 22))  # a pair meets another's key once in millions
    dealt = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "held_out").mapInArrow(_deal, TOKENS)
             .checkpoint())
    counts = dealt.mapInArrow(_counts(key_bits, ranges), COUNTS)
    sums = counts.groupBy("level", "range").applyInArrow(_sum_range, SUMS).checkpoint()
    tokens, types = (x or 0 for x in sums.where("level = 0").agg(F.sum("tokens"), F.sum("types")).first())

    def events(_: tuple, table: pa.Table, found: pa.Table) -> pa.Table:
        block = Block(table.to_pylist()[0], key_bits)
        level, pair, word = (x[block.learned] for x in block.probabilities(_block_sums(found), tokens, types, 1))
        steps = [np.round(GRID * np.log2(np.maximum(x, 2.0**-60))).astype(int) for x in (pair, word)]
        rows, n = np.unique(np.stack([level, *steps]), axis=1, return_counts=True)
        return pa.table({"level": rows[0], "pair": rows[1], "word": rows[2], "n": n})

    def score(_: tuple, table: pa.Table, found: pa.Table) -> pa.Table:
        block, own = Block(table.to_pylist()[0], key_bits), _block_sums(found)
        level, pair, word = block.probabilities(own, tokens, types, 0)
        seen = own[0][block.at[0]]
        mixed = weights[level, 0] * pair + weights[level, 1] * word + weights[level, 2] / (types + 1)
        starts = block.ends - block.sizes

        def total(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, starts)

        return pa.table({"doc_id": pa.array(block.doc_id, pa.int64()), "held_out": block.held_out, "n_tokens": block.sizes,
                         "n_known": total((seen > 0).astype("int64")), "train_tokens": np.full(len(starts), tokens, "int64"),
                         "base_score": total(np.log10((seen + 1) / (tokens + types + 1))), "score": total(np.log10(mixed))})

    grid = (dealt.groupBy("block").cogroup(sums.groupBy("block"))
            .applyInArrow(events, "level long, pair long, word long, n long")
            .groupBy("level", "pair", "word").agg(F.sum("n").alias("n")))
    counted = np.array([tuple(r) for r in grid.collect()], float).reshape(-1, 4)
    counted[:, 1:3] = np.where(counted[:, 1:3] <= -60 * GRID, 0, 2 ** (counted[:, 1:3] / GRID))
    weights = mixture_weights(counted, types)
    return dealt.groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every landed document; learn from those outside the held-out fold."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return score_texts(docs.withColumn("held_out", fold(F.col("doc_id"), FOLDS) == HELD_OUT))
