"""Hashes of the words and word shingles of many texts at once, with numpy.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
Everything works on the UTF-8 bytes of a block of texts, so the cost per word
is a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK = 1 << 21  # bytes hashed at once; a longer text is a block of its own
_rng = np.random.Generator(np.random.PCG64(20))
BYTES = _rng.integers(1, 2**63, 256).astype("uint64") * np.uint64(2) + np.uint64(1)
BYTES[65:91] = BYTES[97:123]
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as bytes, about ``BLOCK`` bytes at a time, with the index of the first."""
    first, size, block = 0, 0, []
    for i, text in enumerate(texts):
        block.append((text or "").encode("utf-8", "replace"))
        size += len(block[-1])
        if size >= BLOCK:
            yield first, block
            first, size, block = i + 1, 0, []
    if block:
        yield first, block


def word_hashes(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text."""
    data = np.frombuffer(b" " + b" ".join(block) + b" ", "uint8")
    inside = ~SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(b) + 1 for b in block])
    counts = np.diff(np.searchsorted(starts, text_ends, "right"), prepend=0)
    if not len(starts):
        return np.zeros(0, "uint64"), counts
    sizes = ends - starts
    powers = np.full(sizes.max(), STEP, "uint64")
    powers[0] = 1
    powers = np.cumprod(powers)
    letters = np.flatnonzero(inside)
    firsts = np.cumsum(sizes) - sizes
    place = np.arange(len(letters)) - np.repeat(firsts, sizes)
    sums = np.add.reduceat(BYTES[data[letters]] * powers[place], firsts)
    return mix(sums + sizes.astype("uint64")), counts


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words.

    A text with fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    for _, block in blocks(texts):
        hashes, counts = word_hashes(block)
        runs = chain_hashes(hashes, words)
        start = 0
        for n in counts.tolist():
            if n >= words:
                yield np.unique(runs[start:start + n - words + 1])
            else:
                yield chain_hashes(hashes[start:start + n], n)
            start += n


def chain_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive hashes."""
    n = max(0, len(hashes) - length + 1) if length else 0
    out = np.full(n, length, "uint64")
    for i in range(length if n else 0):
        out = mix(out * STEP + hashes[i:i + n])
    return out
