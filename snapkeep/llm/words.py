"""Words of many texts at once, as 64-bit fingerprints in numpy arrays.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return;
A-Z count as a-z.  Fingerprints are the same on every machine and in every run.  Two different words share one
with a probability of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Bytes of text hashed in one go; the arrays for a slice take about 40 times as much memory.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection, the usual xor-shift-multiply finish)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]
_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


@cache
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, end to end, and the n + 1 offsets of its texts; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes; a longer text comes alone."""
    first = 0
    while first < len(offsets) - 1:
        after = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, after
        first = after


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in ``data``, and the number of words of each text."""
    word = np.empty(len(data) + 2, bool)
    word[0] = word[-1] = False
    np.logical_not(_SPACE[data], out=word[1:-1])
    begins, ends = word[1:] & ~word[:-1], word[:-1] & ~word[1:]
    inner = offsets[1:-1]
    touching = inner[word[inner] & word[inner + 1]]  # a text that ends in a word, right before one that starts with one
    begins[touching] = ends[touching] = True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.diff(np.searchsorted(starts, offsets))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words of the texts, in order, and the number of words of each text."""
    starts, ends, counts = word_spans(data, offsets)
    return span_hashes(data, starts, ends, _FOLDED_VALUE), counts


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _BYTE_VALUE) -> np.ndarray:
    """Fingerprints of the byte strings between ``starts`` and ``ends``, from differences of one running sum."""
    size = 1 << max(20, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _powers(_BASE, size)[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, size)[starts])


def rolling(hashes: np.ndarray, n: int) -> np.ndarray:
    """Fingerprints of every run of ``n`` neighbouring hashes; empty if there are fewer."""
    size = max(0, len(hashes) - n + 1)
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + hashes[k:k + size]
    return mix(total)


def firsts(counts: np.ndarray) -> np.ndarray:
    """Where each group starts when groups of these sizes lie end to end; one entry more than groups."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + count]``, end to end."""
    return values[np.repeat(starts - firsts(counts)[:-1], counts) + np.arange(counts.sum())]
