"""Word hashing over Arrow text columns, without a Python object per word.

A word is a run of bytes other than space and the control characters tab to
carriage return. The words of many texts are found and hashed together: a
polynomial over the bytes, taken from running sums, gives every word its
64-bit hash from two array reads. Equal words always get equal hashes, on
every machine and in every run; two different words share one with a chance
of about one in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
# every ASCII byte that is neither a letter nor a digit
NOT_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, one to one."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_VALUE_LOWER = _BYTE_VALUE[_LOWER]
_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _POWERS or len(_POWERS[0]) < n:
        size, powers = 1 << n.bit_length(), []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            powers.append(np.cumprod(factors))
        _POWERS[:] = powers
    return _POWERS[0], _POWERS[1]


class Words(NamedTuple):
    """Words of consecutive texts: where each is and what it hashes to."""

    first: int            # row of the first text within the column
    counts: np.ndarray    # words of each text
    hashes: np.ndarray    # uint64, in text order
    starts: np.ndarray    # byte offsets within ``data``
    ends: np.ndarray
    data: np.ndarray      # the texts' bytes, one after the other
    bounds: np.ndarray    # where each text starts in ``data``, and the end
    sums: np.ndarray      # running sums behind the hashes

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of any stretches of bytes, the same as for words of these bytes."""
        return mix((self.sums[ends] - self.sums[starts]) * _powers(len(self.data))[1][starts])

    def rows(self) -> np.ndarray:
        """For each word, its text's place within the chunk."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a text column; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), offsets


def word_chunks(column: pa.Array, lower: bool = False, separators: np.ndarray = SPACE,
                chunk_bytes: int = CHUNK_BYTES) -> Iterator[Words]:
    """Hash the words of every text, about ``chunk_bytes`` of text at a time.

    A text is never divided: one that is longer makes a chunk of its own. ``lower`` folds the letters A to Z; ``separators`` says of each byte
    value whether it parts words.
    """
    if not len(column):
        return
    data, offsets = text_buffers(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1)
        end = min(end, len(column))
        yield _hash_words(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], row, lower, separators)
        row = end


def _hash_words(data: np.ndarray, bounds: np.ndarray, first: int, lower: bool,
                separators: np.ndarray) -> Words:
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = ~separators[data]
    opens = word[1:-1] & ~word[:-2]
    closes = word[1:-1] & ~word[2:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]   # a text's end also ends its last word
    opens[inner] |= word[inner + 1]
    closes[inner - 1] |= word[inner]
    starts, last = np.flatnonzero(opens), np.flatnonzero(closes)
    power = _powers(len(data))[0]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_BYTE_VALUE_LOWER if lower else _BYTE_VALUE)[data] * power[:len(data)], out=sums[1:])
    counts = np.diff(np.searchsorted(starts, bounds))
    found = Words(first, counts, starts, starts, last + 1, data, bounds, sums)
    return found._replace(hashes=found.hash_spans(starts, last + 1))


def hash_word(word: str) -> int:
    """Hash of a single word, as the column functions give it."""
    return int(next(word_chunks(pa.array([word]))).hashes[0])
