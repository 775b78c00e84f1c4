"""Vectorised words and shingles of whole texts, for code that runs inside Spark tasks.

A word is a maximal run of characters outside space and U+0009..U+000D; A-Z
count as a-z.  Words are represented by 64-bit hashes that are the same on
every machine and in every run, computed with numpy straight from Arrow's
UTF-8 buffers, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

# Texts are processed in blocks of about this many bytes; one longer text is a
# block of its own.  It bounds the working memory of a task.
BLOCK_BYTES = 2 << 20

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range (one-to-one)."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit numbers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


@cache
def _byte_values() -> np.ndarray:
    table = constants(256, 1)
    table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1]
    return table


@cache
def _powers(n: int) -> np.ndarray:
    base = np.full(n, constants(1, 2)[0], dtype=np.uint64)
    base[0] = 1
    return np.multiply.accumulate(base)


class Words:
    """The words of several texts in one flat array.

    ``hashes[bounds[i]:bounds[i + 1]]`` are the words of text ``i`` in order;
    ``starts`` and ``ends`` are their byte positions in ``data``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _WHITE):
        self.data = data
        self.offsets = offsets
        white = separators[data]
        self.letters = data[~white]
        before = np.ones(len(data) + 1, dtype=bool)
        before[1:] = white
        after = np.ones(len(data) + 1, dtype=bool)
        after[:-1] = white
        before[offsets] = True  # a text's first word never continues the previous text
        after[offsets] = True
        inside = ~white
        self.starts = np.flatnonzero(inside & before[:-1])
        self.ends = np.flatnonzero(inside & after[1:]) + 1
        self.bounds = np.searchsorted(self.starts, offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        lengths = self.ends - self.starts
        first = np.cumsum(lengths) - lengths
        place = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
        size = 1 << int(lengths.max()).bit_length()
        return mix(np.add.reduceat(_byte_values()[self.letters] * _powers(size)[place], first))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES,
                separators: np.ndarray = _WHITE) -> Iterator[tuple[int, int, Words]]:
    """Yield (first row, end row, words) for consecutive runs of ``texts``; null counts as empty.

    ``separators`` says for each byte value whether it separates words.
    """
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, index, data = texts.buffers()
    offsets = np.frombuffer(index, dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end, Words(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], separators)
        row = end


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct ``size``-word shingles of one text.

    A text with fewer words is one shingle; a text without words has none.
    """
    if not len(words):
        return words
    return np.unique(runs(words, min(size, len(words))))


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive words, in order."""
    factors = constants(size, 3 + size)
    count = len(words) - size + 1
    total = words[:count] * factors[0]
    for k in range(1, size):
        total = total + words[k:k + count] * factors[k]
    return mix(total)
