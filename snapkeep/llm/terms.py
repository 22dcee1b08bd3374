"""Search terms of texts: runs of letters, and of digits where wanted; only A-Z are lower-cased.

Every character outside ASCII counts as a letter, so texts of all scripts have terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

#: Bytes of a long text that are split into terms at a time.
PIECE_BYTES = 1 << 20


@cache
def folding(digits: bool) -> bytes:
    """For every byte: itself, lower-cased, if it belongs to a term, or else a space."""
    table = np.full(256, ord(" "), np.uint8)
    table[0x80:] = np.arange(0x80, 0x100)
    table[ord("a"):ord("z") + 1] = table[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    if digits:
        table[ord("0"):ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
    return table.tobytes()


def text_terms(text: str | None, digits: bool) -> Iterator[list[bytes]]:
    """The terms of a text in order, a list for every piece of it; null has none."""
    data, start = (text or "").encode().translate(folding(digits)), 0
    while start < len(data):
        end = data.find(b" ", start + PIECE_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end
