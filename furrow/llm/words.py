"""The words of many texts at once, as arrays of places and hashes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes hashed in one step; arrays of this length stay in the processor's cache.
BLOCK = 1 << 18

_BYTE = np.arange(256)
_IS_SPACE = (_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13))
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE)
_BYTE_VALUES = np.random.default_rng(2).integers(1, 1 << 63, 256, np.uint64)[_LOWER]
_OTHER_VALUES = np.random.default_rng(3).integers(1, 1 << 63, 256, np.uint64)[_LOWER]


def _powers(base: int) -> np.ndarray:
    factors = np.full(BLOCK, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_BASE = 0x9E3779B97F4A7C15
_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


class Words(NamedTuple):
    """The words of a batch of texts in order.

    ``data`` has the texts' bytes, ``begins`` and ``ends`` each word's place in them, and
    ``hashes`` a 64-bit hash of each word with A-Z in lower case. The words of text i are those
    from ``texts[i]`` up to ``texts[i + 1]``.
    """

    data: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    texts: np.ndarray


def slices(batch: pa.RecordBatch, column: str, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``size`` bytes of text; a longer text is in a part of its own size."""
    steps = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False).astype(np.int64)) // size
    cuts = [0, *(np.flatnonzero(steps[1:] > steps[:-1]) + 1), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def text_words(batch: pa.Array, is_space: np.ndarray = _IS_SPACE) -> Words:
    """The words of texts, none of which is null; ``is_space`` says which bytes separate them."""
    column = batch.cast(pa.large_binary())
    offsets = np.zeros(1, np.int64)
    if len(column):
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~is_space[data]
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    # A text's first and last characters are borders, whatever stands beside them.
    first, last = offsets[:-1][offsets[:-1] < len(data)], offsets[1:][offsets[1:] > 0] - 1
    begin[first], end[last] = inside[first], inside[last]
    begins, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    return Words(data, begins, ends, _hashes(data, begins, ends), np.searchsorted(begins, offsets))


def other_hashes(words: Words) -> np.ndarray:
    """A second 64-bit hash of each word, independent of the first."""
    return _hashes(words.data, words.begins, words.ends, _OTHER_VALUES)


def _hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """Polynomial hashes, as differences of running sums over whole blocks of text."""
    out = np.empty(len(begins), np.uint64)
    sums = np.zeros(BLOCK + 1, np.uint64)
    at = 0
    while at < len(begins):
        start = begins[at]
        to = int(np.searchsorted(ends, start + BLOCK, "right"))
        if to <= at:  # a word longer than a block
            out[at] = xxhash.xxh3_64_intdigest(_LOWER.astype(np.uint8)[data[start : ends[at]]].tobytes(), int(values[0] != _BYTE_VALUES[0]))
            at += 1
            continue
        many = ends[to - 1] - start
        np.cumsum(values[data[start : start + many]] * _POWERS[:many], out=sums[1 : many + 1])
        places = begins[at:to] - start
        out[at:to] = (sums[ends[at:to] - start] - sums[places]) * _INVERSES[places]
        at = to
    return out
