"""Packing of documents into training sequences of a fixed number of tokens, by best-fit decreasing.

Documents longer than a sequence are cut into full pieces and one shorter one; shorter documents stay whole.  Pieces go
longest first into the open sequence that they fill best.  A segment tree over the remaining capacities finds it in
logarithmic time.  As pieces of equal length are alike, they are placed in runs, and a plan for any number of pieces has
a size that depends on the sequence length only.  The plan is made from one count per length, over all documents; every
piece then finds its place by its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapkeep.llm.storage import stored
from snapkeep.llm.tokens import WordCache, byte_letters, tokenizer_file
from snapkeep.llm.words import firsts, slices, utf8, word_spans

SEQUENCE_TOKENS = 1024
END_ID = 2
TOKENIZER = "byte_bpe_50k.json"
#: The split of byte-level vocabularies with a leading space: contractions, letters, digits, other signs, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SLICE_BYTES = 1 << 22


class Capacities:
    """Which remaining capacities have open sequences: a segment tree of truth values."""

    def __init__(self, largest: int):
        self.size = 1 << largest.bit_length()
        self.any = [False] * (2 * self.size)

    def set(self, capacity: int, open_: bool) -> None:
        node = self.size + capacity
        self.any[node] = open_
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def tightest(self, needed: int) -> int | None:
        """The smallest open capacity of at least ``needed``."""
        node = self.size + needed
        while not self.any[node]:  # up, to the nearest subtree on the right that has any
            while node > 1 and (node & 1 or not self.any[node + 1]):
                node //= 2
            if node == 1:
                return None
            node += 1
        while node < self.size:
            node = 2 * node + (not self.any[2 * node])
        return node - self.size


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing for ``counts[length]`` pieces of each length.

    Returns runs as rows of (length, rank of the first piece among its length, pieces, pieces per sequence, first sequence,
    offset in the sequence).  Sequences are numbered from 0.
    """
    tree, free, runs, opened = Capacities(capacity), {}, [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, n = capacity, -(-left // (capacity // length))
                free[room] = [(opened, n)]
                opened += n
            sequence, n = free[room].pop()
            each = min(left, room // length)
            used = min(n, left // each)
            runs.append((length, rank, used * each, each, sequence, capacity - room))
            if n > used:
                free[room].append((sequence + used, n - used))
            free.setdefault(room - each * length, []).append((sequence, used))
            for changed in (room, room - each * length):
                tree.set(changed, bool(free[changed]))
            rank, left = rank + used * each, left - used * each
    return np.array(runs, np.int64).reshape(-1, 6)


def place(runs: np.ndarray, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of pieces, by their length and their rank among the pieces of that length."""
    order = np.lexsort((runs[:, 1], runs[:, 0]))
    runs = runs[order]
    span = int(max(runs[:, 1].max(initial=0), ranks.max(initial=0))) + 1
    run = runs[np.searchsorted(runs[:, 0] * span + runs[:, 1], lengths * span + ranks, "right") - 1]
    at = ranks - run[:, 1]
    return run[:, 4] + at // run[:, 3], run[:, 5] + at % run[:, 3] * lengths


def ranks_by_length(lengths: np.ndarray) -> np.ndarray:
    """For each piece, how many earlier ones have its length."""
    order = np.argsort(lengths, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(lengths[order]) != 0])
    found = np.empty(len(lengths), np.int64)
    found[order] = np.arange(len(lengths)) - np.repeat(starts, np.diff(np.append(starts, len(lengths))))
    return found


class ByteTokenizer:
    """Ids of texts under a byte-level vocabulary, read from a tokenizer's JSON file."""

    #: Texts where white space isn't one ASCII character between two words, or that hold a special token, go whole.
    UNUSUAL = (r"[ \t\n\v\f\r][ \t\n\v\f\r]|^[ \t\n\v\f\r]|[ \t\n\v\f\r]$|"
               r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

    def __init__(self, file: bytes):
        settings = json.loads(file)
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        self.special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): rank for token, rank in settings["model"]["vocab"].items() if token not in self.special}
        self.divider = "<|word|>"
        self.divider_id = max(*ranks.values(), *self.special.values()) + 1
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens={**self.special, self.divider: self.divider_id})
        self.words = WordCache(self._encode_words)

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = self.encoding.encode_to_numpy((self.divider.encode().join(words) + self.divider.encode()).decode(), allowed_special={self.divider})
        ends = np.flatnonzero(ids == self.divider_id)
        return ids[ids != self.divider_id], np.diff(ends, prepend=-1) - 1

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, end to end, and how many each has; null counts as empty."""
        data, offsets = utf8(texts)
        unusual = pc.match_substring_regex(texts, self.UNUSUAL)
        for special in (*self.special, self.divider):
            unusual = pc.or_(unusual, pc.match_substring(texts, special))
        whole = np.flatnonzero(unusual.fill_null(False).to_numpy(zero_copy_only=False))
        starts, ends, words = word_spans(data, offsets)
        owners = np.repeat(np.arange(len(words)), words)
        inner = np.r_[False, owners[1:] == owners[:-1]] if len(owners) else np.zeros(0, bool)
        usual = ~np.isin(owners, whole)
        ids, sizes = self.words(data, (starts - inner)[usual], ends[usual])  # with the white space before it
        counts = np.bincount(owners[usual], weights=sizes, minlength=len(words)).astype(np.int64)
        if not len(whole):
            return ids, counts
        own = {i: self.encoding.encode_to_numpy(texts[i].as_py(), allowed_special=set(self.special), disallowed_special=()) for i in whole.tolist()}
        at = firsts(counts)
        parts = [own[i] if i in own else ids[at[i]:at[i + 1]] for i in range(len(words))]
        return np.concatenate(parts), np.array([len(p) for p in parts])


@cache
def _tokenizer(file: bytes) -> ByteTokenizer:
    return ByteTokenizer(file)


def _cut(counts: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Document, number, start and length of all pieces; of a long document the first piece takes the odd length."""
    pieces = -(-counts // capacity)
    owner = np.repeat(np.arange(len(counts)), pieces)
    piece = np.arange(len(owner)) - firsts(pieces)[owner]
    first = counts - (pieces - 1) * capacity
    start = np.where(piece == 0, 0, first[owner] + (piece - 1) * capacity)
    return owner, piece, start, np.where(piece == 0, first[owner], capacity)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``; other columns are ignored) and pack them into sequences.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (ids of its document before it), ``length``, ``ids`` (little-
    endian unsigned 32-bit), ``sequence_id`` and ``offset`` in the sequence.  Every document ends in ``end_id``; a null or
    empty text is just that.  ``tokenizer`` is the folder of the vocabulary file.
    """
    file = tokenizer_file(docs.sparkSession, TOKENIZER, tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, number = _tokenizer(file.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch.column("text")
            for first, after in slices(utf8(texts)[1], SLICE_BYTES):
                ids, counts = encode(texts.slice(first, after - first))
                ids, counts = np.insert(ids, firsts(counts)[1:], end_id), counts + 1
                owner, piece, start, length = _cut(counts, capacity)
                owner = batch.column("doc_id").slice(first, after - first).take(pa.array(owner))
                yield _rows(owner, piece, start, length, ids, (task << 16) + number)
                number += 1

    pieces = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack, "doc_id long, piece int, start long, length long, ids binary, batch long, rank long"), "pieces")
    full = F.col("length") == capacity
    tally = pieces.where(~full).groupBy("length", "batch").agg(F.count("*").alias("n"))
    runs = best_fit({row["length"]: row["n"] for row in tally.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sequence, offset = place(runs, batch.column("length").to_numpy(), batch.column("rank").to_numpy())
                yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(2 * sequence + 1), pa.array(offset)], fields)

    # Full pieces have a sequence of their own and stay where they are; its number is even, those of the plan are odd.
    fields = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    alone = pieces.where(full).select(*fields[:5], F.shiftleft((F.shiftleft("batch", 20) + F.col("rank")), 1).alias("sequence_id"),
                                      F.lit(0).cast("long").alias("offset"))
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("batch")) - F.col("n")
    ranked = (pieces.where(~full).join(tally.select("length", "batch", earlier.alias("earlier")), ["length", "batch"])
              .select(*fields[:5], (F.col("rank") + F.col("earlier")).alias("rank")))
    return alone.union(ranked.mapInArrow(settle, alone.schema))


def _rows(docs: pa.Array, piece: np.ndarray, start: np.ndarray, length: np.ndarray, ids: np.ndarray, batch: int) -> pa.RecordBatch:
    at = (firsts(length) * 4).astype(np.int32)
    return pa.RecordBatch.from_arrays([
        docs, pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
        pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(at), pa.py_buffer(ids.astype("<u4"))]),
        pa.array(np.full(len(length), batch)), pa.array(ranks_by_length(length)),
    ], ["doc_id", "piece", "start", "length", "ids", "batch", "rank"])


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
