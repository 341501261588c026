"""Words, word hashes and word windows of many texts at once, as NumPy arrays.

The jobs of this package read whole texts in Arrow batches. They find the words of a slice of
texts with a few array operations on its UTF-8 bytes, so no Python loop runs over words.
A word is a longest run of bytes other than the space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of at most so many bytes, or one text if it is longer. A slice takes
#: about 50 times its size in arrays.
SLICE_BYTES = (1 << 20) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one (the finaliser of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Everything in ASCII but letters and digits, for jobs that overlook punctuation.
PUNCTUATION = np.array([not chr(c).isalnum() and c < 128 for c in range(256)])
_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@lru_cache(maxsize=2)
def _powers(base: int, bits: int) -> np.ndarray:
    """The powers of an odd base modulo 2**64, as many as 2**bits."""
    out = np.ones(1, np.uint64)
    for k in range(bits):
        out = np.concatenate([out, out * np.uint64(pow(base, 1 << k, 1 << 64))])
    return out


@dataclass(frozen=True)
class Words:
    """The words of a run of texts: byte ranges in `data`, and where each text's words begin."""

    data: np.ndarray  # UTF-8 bytes of all texts, one after another
    offsets: np.ndarray  # texts + 1 byte positions
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # texts + 1 word positions

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def _sums(self) -> np.ndarray:
        bits = max(20, int(len(self.data)).bit_length())
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_CODE[self.data] * _powers(_BASE, bits)[: len(self.data)], out=sums[1:])
        return sums

    def hash_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range, equal for equal bytes wherever they stand."""
        bits = max(20, int(len(self.data)).bit_length())
        raw = (self._sums[ends] - self._sums[starts]) * _powers(_INVERSE, bits)[starts]
        return mix(raw + (ends - starts).astype(np.uint64))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.hash_bytes(self.starts, self.ends)

    def fits(self, size: int) -> np.ndarray:
        """Whether `size` words of the same text begin at each word."""
        left = np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))
        return left >= size

    def runs(self, size: int) -> np.ndarray:
        """A hash of the `size` words that begin at each word; of no use where they don't fit."""
        return run_hashes(self.hashes, size)


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of `size` neighbouring values from each position on, padded with zeros."""
    out = np.zeros(len(hashes), np.uint64)
    for k in range(min(size, len(hashes))):
        part = hashes[k:] * np.uint64(pow(_BASE, k + 1, 1 << 64))
        out[: len(part)] += part
    return mix(out)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of `width` neighbours from each position on (fewer at the end)."""
    out, done = values.copy(), 1
    while done < width:
        step = min(done, width - done)
        if step >= len(out):
            break
        out[:-step] = np.minimum(out[:-step], out[step:])
        done += step
    return out


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes and byte offsets of a text column; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False, breaks: np.ndarray = _SPACE) -> Words:
    """Find the words of texts that follow one another in `data`.

    `lower` changes A-Z to a-z; `breaks` says which bytes separate words.
    """
    if lower:
        data = _LOWER[data]
    inside = ~breaks[data]
    edge = np.zeros(len(data) + 1, bool)  # a text begins here, so a word that goes on is another
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def byte_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of successive slices of a text column, of at most `size` bytes."""
    data, offsets = texts_of(column)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(len(column), max(end, row + 1))
        at = offsets[row : end + 1]
        yield row, end, data[at[0] : at[-1]], at - at[0]
        row = end


def slices(column: pa.Array, lower: bool = False, breaks: np.ndarray = _SPACE, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, Words]]:
    """(first row, end row, words) of successive slices of a text column."""
    for row, end, data, offsets in byte_slices(column, size):
        yield row, end, split_words(data, offsets, lower, breaks)
