"""Posting lists in compressed blocks, searched with Block-Max MaxScore.

A list holds the rows that a term occurs in, each with the value it adds to a row's score.  The largest value of every list
and of every part of a list that lies in one block is known without decompressing anything.  A search goes through its lists
from the one that can add most to the one that can add least.  Once the rest of them together can't lift a new row into the
best ones, they are no longer essential: they only add to rows already found, and blocks in which no such row can still get
far enough stay compressed.  The result is exact.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import zstandard

#: Postings compressed together.  A long list covers several blocks, and short ones share a block.
BLOCK_POSTINGS = 256


@dataclass
class BlockMaxIndex:
    """``terms`` is sorted; part ``i`` of the lists covers the postings ``parts[i]`` to ``parts[i + 1]``, all in one block."""

    rows: int
    terms: np.ndarray
    starts: np.ndarray  # first posting of each term's list, and the end of the last
    parts: np.ndarray
    tops: np.ndarray  # largest value in each part
    lows: np.ndarray  # first and last row in each part
    highs: np.ndarray
    blocks: list[bytes]
    kind: str  # numpy type of the values
    opened: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict, repr=False)

    @classmethod
    def build(cls, terms: np.ndarray, rows: np.ndarray, values: np.ndarray, n_rows: int) -> BlockMaxIndex:
        """From postings in order of term, then row, with no pair twice; values are above zero."""
        n = len(terms)
        heads = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]][:n])
        parts = np.union1d(heads, np.arange(0, n, BLOCK_POSTINGS))
        ends = np.append(parts, n)[1:]
        pack = zstandard.ZstdCompressor(level=1).compress
        rows = rows.astype(np.uint32)
        steps = np.diff(rows, prepend=np.uint32(0))  # wraps around where a new list begins, and back when summed
        steps[::BLOCK_POSTINGS] = rows[::BLOCK_POSTINGS]
        blocks = [pack(steps[at:at + BLOCK_POSTINGS].tobytes() + values[at:at + BLOCK_POSTINGS].tobytes()) for at in range(0, n, BLOCK_POSTINGS)]
        return cls(n_rows, terms[heads], np.append(heads, n), np.append(parts, n), np.maximum.reduceat(values, parts) if n else values,
                   rows[parts], rows[ends - 1], blocks, values.dtype.str)

    def _open(self, part: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and values of one part of a list."""
        first, after = self.parts[part], self.parts[part + 1]
        block, offset = divmod(int(first), BLOCK_POSTINGS)
        if block not in self.opened:
            data = zstandard.ZstdDecompressor().decompress(self.blocks[block])
            n = len(data) // (4 + np.dtype(self.kind).itemsize)
            self.opened[block] = np.cumsum(np.frombuffer(data, np.uint32, n), dtype=np.uint32), np.frombuffer(data, self.kind, n, 4 * n)
        rows, values = self.opened[block]
        return rows[offset:offset + after - first], values[offset:offset + after - first]

    def search(self, terms: np.ndarray, weights: np.ndarray, wanted: int, least: float = 0) -> tuple[np.ndarray, np.ndarray]:
        """Rows with the ``wanted`` highest sums of weight times value, and these sums.

        Only sums above zero and not below ``least`` count.  Rows that tie with the last one are all returned.
        """
        if not len(self.terms) or not len(terms):
            return np.zeros(0, np.int64), np.zeros(0, weights.dtype)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        at, weights = at[known], weights[known]
        first, after = np.searchsorted(self.parts, self.starts[at]), np.searchsorted(self.parts, self.starts[at + 1])
        most = np.array([self.tops[a:b].max() for a, b in zip(first, after, strict=True)], weights.dtype) * weights
        order = np.argsort(-most, kind="stable")
        left = np.append(np.cumsum(most[order][::-1])[::-1], 0)  # what the lists from here on can add together
        sums = np.zeros(self.rows, weights.dtype)
        slack = 0 if weights.dtype.kind == "i" else 1e-9 * float(left[0])  # for sums that rounding made smaller
        for step, i in enumerate(order.tolist()):
            parts = np.arange(first[i], after[i])
            if left[step] + slack < least:  # not essential
                near = np.flatnonzero(sums + left[step] + slack >= least)
                there = np.minimum(np.searchsorted(self.highs[parts], near), len(parts) - 1)
                reach = sums[near] + weights[i] * self.tops[parts[there]] + left[step + 1] + slack
                parts = parts[np.unique(there[(reach >= least) & (self.lows[parts[there]] <= near) & (near <= self.highs[parts[there]])])]
            for part in parts.tolist():
                rows, values = self._open(part)
                sums[rows] += weights[i] * values
            if len(sums) > wanted and sums.max() > max(least, left[step + 1]):
                least = max(least, np.partition(sums, -wanted)[-wanted])
        found = np.flatnonzero((sums > 0) & (sums + slack >= least))
        return found, sums[found]


def postings(terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """From the terms of several rows, end to end, and their number in each: term, row and occurrences, in that order."""
    rows = np.repeat(np.arange(len(counts)), counts)
    order = np.argsort(terms, kind="stable")
    terms, rows = terms[order], rows[order]
    heads = np.flatnonzero(np.r_[True, (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])][:len(terms)])
    return terms[heads], rows[heads], np.diff(np.append(heads, len(terms)))
