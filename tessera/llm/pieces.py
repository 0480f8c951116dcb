"""Encoding texts to the ids of a SentencePiece merge vocabulary, and back.

A text is cut where no piece of the vocabulary can reach across, mostly before
spaces.  The adjacent symbol pairs of each new segment are merged, best score
first, leftmost first among equals: from a heap, or for the usual short
segments in one array, thousands side by side.  The result is compared with
the sentencepiece library's before it is remembered, so every distinct segment
is checked when a worker first meets it.  Should they ever differ, the
library's ids are used, and the difference is counted.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import read_documents, whole_row

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
SHORT = 40  # characters
SIDE_BY_SIDE = 4_096  # short segments merged in one array
COMPARED = 50_000  # segments merged before they are compared with the library
IN_ONE_TEXT = 64  # segments that the library encodes as one text
LOOKED_UP = 1_000_000  # characters whose segments are held at once
SYMBOL_BITS = 21  # enough for all ids and characters
NOTHING = (1 << SYMBOL_BITS) - 1
NEVER = float("inf")
MAX_REMEMBERED = 400_000  # segments; bounds a worker's memory, about 120 MB


class MergeVocabulary:
    """The pieces of a byte-fallback BPE model without text normalisation."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        names = [self.library.id_to_piece(i) for i in ids]
        self.bytes = {names[i]: i for i in ids if self.library.is_byte(i)}
        special = {i for i in ids if self.library.is_control(i) or self.library.is_unknown(i)}
        self.ids = {names[i]: i for i in ids if i not in special and not self.library.is_byte(i)}
        self.scores = {p: -self.library.get_score(i) for p, i in self.ids.items()}
        self.surfaces = [self._surface(i, names[i], i in special) for i in ids]
        self.spaced = {i for p, i in self.ids.items() if p[0] == SPACE}
        self.characters = len(ids) + np.arange(0x110000)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        self.pairs = self._pairs()
        self.segments: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.differing = 0  # segments that the library encoded differently
        self.pattern, self.separator = self._pattern()

    def _surface(self, i: int, piece: str, special: bool) -> bytes:
        if self.library.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        if special:
            return self.library.decode([i]).encode()
        return piece.replace(SPACE, " ").encode()

    def _pattern(self) -> tuple[re.Pattern, str]:
        """Where texts can be cut: around characters that no longer piece holds, and before spaces."""
        long = [p for p in self.ids if len(p) > 1]
        held = set(chain.from_iterable(long))
        alone = "".join(c for c in map(chr, range(128)) if c not in held)
        if any(SPACE in p.lstrip(SPACE) for p in long) or "\n" not in alone:
            return re.compile(r"(?s:.+)"), ""
        lone = re.escape(alone)
        return re.compile(f"[{lone}]|{SPACE}+[^{SPACE}{lone}]*|[^{SPACE}{lone}]+"), "\n"

    def _symbol(self, text: str) -> int | None:
        """The id of a piece, or a number beyond all ids for any other character."""
        return self.ids.get(text, len(self.surfaces) + ord(text) if len(text) == 1 else None)

    def _pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted pairs of symbols that make a piece, with its score and id; the last entry stands for all others."""
        made = [(np.iinfo("int64").max, NEVER, 0)]
        for piece, i in self.ids.items():
            halves = ((self._symbol(piece[:n]), self._symbol(piece[n:])) for n in range(1, len(piece)))
            made += [(a << SYMBOL_BITS | b, self.scores[piece], i) for a, b in halves if a is not None and b is not None]
        keys, scores, ids = zip(*sorted(made))
        return np.array(keys), np.array(scores), np.array(ids)

    def merge(self, segments: list[str]) -> list[bytes]:
        """32-bit ids of each segment, whose spaces are already written as pieces write them."""
        out = [b""] * len(segments)
        order = sorted(range(len(segments)), key=lambda i: len(segments[i]))
        short = [i for i in order if len(segments[i]) <= SHORT]
        for start in range(0, len(short), SIDE_BY_SIDE):
            part = short[start:start + SIDE_BY_SIDE]
            for row, symbols in self._merge_short([segments[i] for i in part]):
                out[part[row]] = symbols
        for i in order[len(short):]:
            out[i] = self._ids_of([self._symbol(s) for s in self._merge_long(segments[i])])
        return out

    def _ids_of(self, symbols: list[int]) -> bytes:
        """Ids of symbols; characters that are no pieces become their bytes."""
        known, ids = len(self.surfaces), array("i")
        for s in symbols:
            ids.extend([s] if s < known else [self.bytes[f"<0x{b:02X}>"] for b in chr(s - known).encode()])
        return ids.tobytes()

    def _merge_short(self, segments: list[str]) -> Iterator[tuple[int, bytes]]:
        """Number and ids of each segment.  Segments are rows of one array; each step merges the best pair of every row."""
        keys, scores, made = self.pairs

        def pairs_of(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            key = left << SYMBOL_BITS | right
            at = keys.searchsorted(key)
            return np.where(keys[at] == key, at, len(keys) - 1)

        lengths = np.array([len(s) for s in segments])
        column = np.arange(lengths.max() + 2)
        rows = np.full((len(segments), len(column)), NOTHING)
        rows[(column > 0) & (column <= lengths[:, None])] = self.characters[np.frombuffer("".join(segments).encode("utf-32-le"), "uint32")]
        pairs, number = pairs_of(rows[:, :-1], rows[:, 1:]), np.arange(len(segments))
        while len(number):
            best = scores[pairs].argmin(axis=1)  # the leftmost among equals
            pair = pairs[np.arange(len(number)), best]
            done = pair == len(keys) - 1
            if done.any():
                final = rows[done]
                real, odd = final != NOTHING, ((final >= len(self.surfaces)) & (final != NOTHING)).any(axis=1)
                ids, ends = final[real].astype("int32"), real.sum(axis=1).cumsum().tolist()
                data = ids.tobytes()
                for row, start, end, unknown in zip(number[done].tolist(), [0, *ends], ends, odd.tolist()):
                    yield row, self._ids_of(ids[start:end].tolist()) if unknown else data[4 * start:4 * end]
                rows, pairs, number, best, pair = (x[~done] for x in (rows, pairs, number, best, pair))
            column, each = column[:-1], np.arange(len(number))
            rows[each, best] = made[pair]
            rows = rows[np.arange(rows.shape[1]) != best[:, None] + 1].reshape(len(number), len(column))
            pairs = pairs[column != best[:, None]].reshape(len(number), len(column) - 1)
            pairs[each, best - 1] = pairs_of(rows[each, best - 1], rows[each, best])
            pairs[each, best] = pairs_of(rows[each, best], rows[each, best + 1])

    def _merge_long(self, segment: str) -> list[str]:
        scores, symbols, n = self.scores, list(segment), len(segment)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(scores[p], i, p) for i, p in enumerate(map(str.__add__, symbols, symbols[1:])) if p in scores]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            if right >= n or not symbols[left] or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = following = after[right]
            if following < n:
                before[following] = left
                new = pair + symbols[following]
                if new in scores:
                    heappush(agenda, (scores[new], left, new))
            previous = before[left]
            if previous >= 0:
                new = symbols[previous] + pair
                if new in scores:
                    heappush(agenda, (scores[new], previous, new))
        return [s for s in symbols if s]

    def learn(self, segments: Iterable[str]) -> None:
        """Remember segments again, or merge those that are new and compare them with the library."""
        missing = set(segments)
        self.segments.update((s, self.older[s]) for s in missing if s in self.older)
        new = [s for s in missing if s not in self.older]
        for start in range(0, len(new), COMPARED):
            part = new[start:start + COMPARED]
            self.segments.update(zip(part, self._compared(part, self.merge(part)), strict=True))

    def _compared(self, segments: list[str], ours: list[bytes]) -> list[bytes]:
        """``ours``, or the library's ids where they differ."""
        # The library puts a space before each text; segments therefore follow a separator.
        lead = array("i", self.library.encode(self.separator)) if self.separator else array("i")
        if lead:
            parts = range(0, len(segments), IN_ONE_TEXT)
            texts = ["".join(self.separator + s for s in segments[i:i + IN_ONE_TEXT]) for i in parts]
            want = [lead[:-1].tobytes() + b"".join(lead[-1:].tobytes() + s for s in ours[i:i + IN_ONE_TEXT]) for i in parts]
            if all(array("i", ids).tobytes() == w for ids, w in zip(self.library.encode(texts, num_threads=1), want, strict=True)):
                return ours
        texts = [self.separator + s if self.separator else s[1:] for s in segments]
        theirs = [array("i", ids[len(lead):]).tobytes() for ids in self.library.encode(texts, num_threads=1)]
        self.differing += sum(map(bytes.__ne__, ours, theirs))
        return theirs

    def encode(self, texts: pa.Array) -> pa.Array:
        """One list of ids per text; null for null."""
        found, sizes, waiting, characters = [], [], [], 0

        def look_up() -> None:
            if len(self.segments) > MAX_REMEMBERED // 2:  # what has not been met since the last time is forgotten
                self.older, self.segments = self.segments, {}
            self.learn(filterfalse(self.segments.__contains__, chain.from_iterable(waiting)))
            joined = [b"".join(map(self.segments.__getitem__, segments)) for segments in waiting]
            sizes.extend(len(each) // 4 for each in joined)
            found.append(b"".join(joined))
            waiting.clear()

        for text in texts.to_pylist():
            waiting.append(self.pattern.findall(SPACE + text.replace(" ", SPACE)) if text else [])
            characters += len(text or "")
            if characters > LOOKED_UP:
                look_up()
                characters = 0
        look_up()
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes], dtype="int32")), pa.array(np.frombuffer(b"".join(found), "int32")),
                                        mask=texts.is_null() if texts.null_count else None)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids; null for null."""
        out = []
        for each in ids:
            if not each.is_valid:
                out.append(None)
                continue
            own = each.values.to_numpy().tolist()
            text = b"".join(map(self.surfaces.__getitem__, own))
            try:
                out.append(text.decode()[bool(own) and own[0] in self.spaced:])
            except UnicodeDecodeError:  # ids that no text has
                out.append(self.library.decode(own))
        return pa.array(out, pa.string())


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> MergeVocabulary:
    return MergeVocabulary(model)


def coded_column(text: Column, model: bytes) -> Column:
    """Token ids of a text column and the text that they decode to, as ``ids`` and ``decoded``."""
    @F.arrow_udf("ids array<int>, decoded string")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = vocabulary(model)
        for texts in batches:
            ids = pieces.encode(texts)
            yield pa.StructArray.from_arrays([ids, pieces.decode(ids)], ["ids", "decoded"])

    return code(text)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def tokenize(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``row`` (the input row), ``ids`` and ``decoded``; a null text counts as empty.

    The model is read where this is called and sent to the tasks, so executors
    need no copy of the file.
    """
    model = Path(model_path or default_model()).read_bytes()
    rows = docs.select(whole_row(docs))
    coded = rows.withColumn("coded", coded_column(F.coalesce("row.text", F.lit("")), model))
    return coded.select("row", "coded.ids", "coded.decoded")


def token_report(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Per document: number of tokens, and SHA-256 of its ids and of the text they decode to."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return tokenize(docs, model_path).select(
        "row.doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
