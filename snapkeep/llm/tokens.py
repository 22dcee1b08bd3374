"""Token ids of many texts at once: every distinct word is encoded a single time.

Both tokenizers here never join characters across the white space between two words, so a text's ids are those of its
words, end to end.  Words are looked up by fingerprint in numpy arrays; only new ones reach the encoder.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cache

import numpy as np
from pyspark.sql import SparkSession

from snapkeep.llm.words import firsts, gather, span_hashes

#: Distinct words a worker remembers before it starts afresh.
KNOWN_WORDS = 1 << 20


class WordCache:
    """Ids of byte strings, remembered between calls.

    ``encode`` takes a list of byte strings and returns their ids end to end and how many each has.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.starts = self.counts = np.zeros(0, np.int64)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the strings between ``starts`` and ``ends``, end to end, and how many each has."""
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        hashes, first, at = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > KNOWN_WORDS:
            self._forget()
        new = np.ones(len(hashes), bool)
        if len(self.hashes):
            place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            new = self.hashes[place] != hashes
        if new.any():
            raw = data.tobytes()
            words = [raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)]
            ids, counts = self.encode(words)
            every = np.concatenate([self.hashes, hashes[new]])
            order = np.argsort(every, kind="stable")
            self.starts = np.concatenate([self.starts, firsts(counts)[:-1] + len(self.ids)])[order]
            self.counts, self.hashes = np.concatenate([self.counts, counts])[order], every[order]
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        place = np.searchsorted(self.hashes, hashes)[at]
        return gather(self.ids, self.starts[place], self.counts[place]), self.counts[place]


def tokenizer_file(spark: SparkSession, name: str, folder: str | None = None):
    """A tokenizer's file, sent to the executors; ``folder`` defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


@cache
def byte_letters() -> str:
    """The printable character that byte-level vocabularies write for each byte, in order of the bytes.

    Printable Latin-1 characters stand for themselves; the others are numbered on from U+0100.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in plain else next(others)) for b in range(256))
