"""Words of whole columns of text as numpy arrays, for use inside Arrow batches.

A word is a run of characters other than space, tab, newline, vertical tab, form feed and
carriage return. These are single bytes in UTF-8 and never part of a longer character, so
words are found on the bytes of a batch at once, without a Python loop over them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 20
#: Rows handled at once.
SLICE_ROWS = 4096

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Lower case, and a space for each ASCII character that is neither letter nor digit.
_PLAIN = np.array([_LOWER[b] if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_powers = {_BASE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1), modulo 2 ** 64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + SLICE_ROWS), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.cumprod(known)
    return known[:n]


class Words(NamedTuple):
    """The words of some texts. ``data`` holds each word's bytes followed by one space."""

    data: np.ndarray
    #: Where each word starts in ``data``, and the end of the last.
    start: np.ndarray
    #: Index of each text's first word, and the number of words.
    first: np.ndarray

    @property
    def row(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        size = len(self.data)
        if not size:
            return np.zeros(0, np.uint64)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[self.data] * _power(_BASE, size), out=sums[1:])
        inverse = _power(pow(_BASE, -1, 2**64), size)
        return mix((sums[self.start[1:]] - sums[self.start[:-1]]) * inverse[self.start[:-1]])

    def binary(self) -> pa.Array:
        """The words as an Arrow column, each with its space."""
        return pa.Array.from_buffers(pa.large_binary(), len(self.start) - 1, [None, pa.py_buffer(self.start.astype(np.int64)), pa.py_buffer(self.data)])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each starts; a null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def split_words(column: pa.Array, lower: bool = False, plain: bool = False) -> Words:
    """Words of each text of a string or binary column.

    ``lower`` turns A-Z into a-z; ``plain`` also takes ASCII punctuation for white space.
    """
    raw, offsets = text_bytes(column)
    n = len(column)
    # A separator after each text keeps words of two texts apart.
    data = np.full(len(raw) + n, 32, np.uint8)
    own = np.ones(len(data), bool)
    own[offsets[1:] + np.arange(n)] = False
    data[own] = _PLAIN[raw] if plain else _LOWER[raw] if lower else raw
    space = SEPARATOR[data]
    before = np.concatenate([[True], space[:-1]])
    begins, ends = np.flatnonzero(~space & before), np.flatnonzero(space & ~before)
    kept = ~space
    kept[ends] = True
    data[ends] = 32
    start = np.zeros(len(begins) + 1, np.int64)
    np.cumsum(ends - begins + 1, out=start[1:])
    return Words(data[kept], start, np.searchsorted(begins, offsets + np.arange(n + 1)))


def runs(hashes: np.ndarray, length: int, seed: int = 1) -> np.ndarray:
    """A hash of each run of ``length`` values in a row; texts are not told apart."""
    factor = int(mix(np.array([seed], np.uint64))[0]) | 1
    done, joined, have = None, hashes, 1
    left = length
    total = 0
    while left:
        if left & 1:
            if done is None:
                done, total = joined, have
            else:
                n = min(len(done), len(joined) - total)
                done = done[: max(n, 0)] * np.uint64(pow(factor, have, 2**64)) + joined[total : total + max(n, 0)]
                total += have
        left >>= 1
        if left:
            n = max(len(joined) - have, 0)
            joined = joined[:n] * np.uint64(pow(factor, have, 2**64)) + joined[have : have + n]
            have *= 2
    return mix(done[: max(len(hashes) - length + 1, 0)])


def within(words: Words, length: int) -> np.ndarray:
    """Of the runs of ``length`` words, whether each lies within one text."""
    inside = np.ones(max(len(words.start) - length, 0), bool)
    for k in range(1, length):
        at = words.first[1:-1] - k
        inside[at[(at >= 0) & (at < len(inside))]] = False
    return inside


def slices(batch: pa.RecordBatch, text: int = 1, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts (its column ``text``) have a bounded size together."""
    sizes = np.diff(text_bytes(batch.column(text))[1])
    at, size = 0, 0
    for i, more in enumerate(sizes):
        if i > at and (size + more > most or i - at >= SLICE_ROWS):
            yield batch.slice(at, i - at)
            at, size = i, 0
        size += more
    if at < batch.num_rows:
        yield batch.slice(at)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``start ... start + size - 1`` of each span, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)
