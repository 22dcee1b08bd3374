"""How probable texts are under word-pair statistics of a corpus, by deleted interpolation.

The probability of a word mixes three estimates: its share among the words after the previous word, its share of the corpus,
and a uniform one for words never seen.  The weights depend on how often the previous word was seen.  Expectation-
maximisation learns them from the training texts, each occurrence held out from the counts in its turn.

The counts cover all distinct words and pairs and grow with the corpus, so no task holds them all.  Texts are coded in
blocks; each block asks for the counts of its own distinct words and pairs.  The questions are dealt out by hash, so that
every question about a word or pair meets in one task, which adds up the counts and answers each block.  Questions and
answers travel as packed arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.llm.storage import stored
from snapkeep.llm.words import firsts, mix, slices, utf8, word_hashes

#: Text coded as one block.
BLOCK_BYTES = 1 << 23
#: Tokens whose questions one task answers, at most about; each needs some 50 bytes of memory there.
SHARE_TOKENS = 1 << 23
#: Fingerprints of words and pairs are cut to 56 bits to save space.
_CUT = np.uint64(8)
_END = np.uint64(0x1F83D9ABFB41BD6B)
_PAIR = np.uint64(0x9E3779B97F4A7C15)
#: Steps of a binary logarithm that the estimates are rounded to while the weights are learned.
_STEPS, _SIDE = 2, 128


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0, compressed byte by byte of equal weight."""
    size = next(n for n in (1, 2, 4, 8) if int(values.max(initial=0)) < 1 << 8 * n)
    planes = values.astype(f"<u{size}").view(np.uint8).reshape(-1, size).T
    return bytes([size]) + zstandard.compress(planes.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(data[0], -1)
    return np.ascontiguousarray(planes.T).view(f"<u{data[0]}").ravel().astype(np.uint64)


def _pairs(words: np.ndarray) -> np.ndarray:
    """Fingerprints of each word with the one before it; before the first is an end."""
    return mix(np.concatenate([[_END >> _CUT], words[:-1]]).astype(np.uint64) * _PAIR + words) >> _CUT


def _code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts: documents, their token counts, distinct words and the word number of every token."""
    task, number = TaskContext.get().partitionId(), 0
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        for first, after in slices(offsets, BLOCK_BYTES):
            parts = []
            for a, b in slices(offsets[first:after + 1]):
                start, end = offsets[first + a], offsets[first + b]
                hashes, counts = word_hashes(data[start:end], offsets[first + a:first + b + 1] - start)
                parts.append((np.insert(hashes, firsts(counts)[1:], _END) >> _CUT, counts + 1))
            tokens, sizes = (np.concatenate(x) for x in zip(*parts, strict=True))
            words, codes = np.unique(tokens, return_inverse=True)
            docs = batch.slice(first, after - first)
            yield pa.RecordBatch.from_pydict({
                "block": [(task << 24) + number], "doc_ids": [docs.column("doc_id")], "learn": [docs.column("learn")], "sizes": [sizes],
                "words": [pack(np.diff(words, prepend=np.uint64(0)))], "codes": [pack(codes)]}, pa.schema([
                    ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("learn", pa.list_(pa.bool_())),
                    ("sizes", pa.list_(pa.int64())), ("words", pa.binary()), ("codes", pa.binary())]))
            number += 1


def _tokens(row) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words, word numbers and fingerprints of the tokens, and which are learned from."""
    words, codes = np.cumsum(unpack(row.words)), unpack(row.codes).astype(np.int64)
    return words, codes, words[codes], np.repeat(np.asarray(row.learn, bool), row.sizes)


def share_count(tokens: int, tasks: int) -> int:
    """Ranges to deal the questions about ``tokens`` tokens over: a power of two, enough for ``tasks`` and for each to stay small."""
    return 1 << (max(tasks, -(-tokens // SHARE_TOKENS)) - 1).bit_length()


def _ask(batches: Iterator[pd.DataFrame], shares: int) -> Iterator[pd.DataFrame]:
    """A block's distinct words and pairs with its own counts, dealt over ``shares`` ranges of fingerprints."""
    edges = (np.arange(1, shares, dtype=np.uint64) << np.uint64(56 - shares.bit_length() + 1))
    for rows in batches:
        for row in rows.itertuples():
            words, codes, tokens, learn = _tokens(row)
            pairs, at = np.unique(_pairs(tokens), return_inverse=True)
            found = {"share": np.arange(shares), "block": row.block}
            for name, keys, numbers in (("word", words, codes), ("pair", pairs, at)):
                counts = np.bincount(numbers, weights=learn, minlength=len(keys)).astype(np.uint64)
                cuts = np.searchsorted(keys, edges)
                found[f"{name}s"] = [pack(np.diff(k, prepend=np.uint64(0))) for k in np.split(keys, cuts)]
                found[f"{name}_counts"] = [pack(c) for c in np.split(counts, cuts)]
            yield pd.DataFrame(found)


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    """Total counts for all questions about one range of fingerprints."""
    found = {"share": rows["share"], "block": rows["block"]}
    for name in ("word", "pair"):
        keys = [np.cumsum(unpack(k)) for k in rows[f"{name}s"]]
        every, cuts = np.concatenate(keys), firsts(np.array([len(k) for k in keys]))[1:-1]
        order = np.argsort(every, kind="stable")
        starts = np.flatnonzero(np.r_[True, np.diff(every[order]) != 0])[:len(every)]
        counts = np.concatenate([unpack(c) for c in rows[f"{name}_counts"]])[order]
        sums = np.add.reduceat(counts, starts) if len(starts) else counts
        totals = np.empty(len(every), np.uint64)
        totals[order] = np.repeat(sums, np.diff(np.append(starts, len(every))))
        found[f"{name}_counts"] = [pack(t) for t in np.split(totals, cuts)]
        if name == "word":
            found["known_words"] = np.where(np.arange(len(rows)) == 0, int((sums > 0).sum()), 0)
    return pd.DataFrame(found)


def _settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of every token and its pair, and how often each case of the held-out estimates came up."""
    for rows in batches:
        for row in rows.itertuples():
            _, codes, tokens, learn = _tokens(row)
            answers = sorted(row.answers, key=lambda a: a["share"])
            seen = np.concatenate([unpack(a["word_counts"]) for a in answers])[codes]
            at = np.unique(_pairs(tokens), return_inverse=True)[1]
            paired = np.concatenate([unpack(a["pair_counts"]) for a in answers])[at]
            before = _contexts(seen, row.sizes)
            cases = _case(*(x[learn].astype(np.int64) - 1 for x in (before, paired, seen)))
            case, n = np.unique(cases, return_counts=True)
            yield pd.DataFrame({"doc_ids": [row.doc_ids], "learn": [row.learn], "sizes": [row.sizes], "seen": [pack(seen)], "paired": [pack(paired)],
                                "known_words": [sum(a["known_words"] for a in answers)], "cases": [case], "n": [n]})


def _contexts(seen: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How often the token before each was seen; before a text stands the end of another, as after every text."""
    ends = firsts(np.asarray(sizes))[1:] - 1
    before = np.concatenate([seen[ends[:1]], seen[:-1]])
    return before


def _bucket(before: np.ndarray) -> np.ndarray:
    """Frequency bucket of a context: 0 if it was never seen, then one per power of two."""
    return np.frexp(before.astype(np.float64))[1]


def _case(before: np.ndarray, paired: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Bucket and rounded estimates in one number; 0 stands for an estimate of 0."""
    steps = lambda share: np.where(share > 0, 1 + np.round(-_STEPS * np.log2(np.maximum(share, 1e-18))), 0).clip(0, _SIDE - 1).astype(np.int64)
    return (_bucket(before) * _SIDE + steps(paired / np.maximum(before, 1))) * _SIDE + np.where(
        seen > 0, 1 + np.round(_STEPS * np.log2(np.maximum(seen, 1))), 0).clip(0, _SIDE - 1).astype(np.int64)


@dataclass(frozen=True)
class Mixture:
    """Totals of the corpus, and weights (pair, word, uniform) by frequency bucket of the previous word."""

    tokens: int
    words: int
    weights: np.ndarray

    def log_probabilities(self, before: np.ndarray, paired: np.ndarray, seen: np.ndarray) -> np.ndarray:
        weights = self.weights[_bucket(before)]
        return np.log10(weights[:, 0] * paired / np.maximum(before, 1) + weights[:, 1] * seen / max(1, self.tokens) + weights[:, 2] / (self.words + 1))


def fit_mixture(cases: np.ndarray, n: np.ndarray, tokens: int, words: int, rounds: int = 60) -> Mixture:
    """Weights by expectation-maximisation over the cases of held-out tokens."""
    weights = np.tile([0.4, 0.4, 0.2], (64, 1))
    weights[0] = [0, 0.7, 0.3]
    bucket, pair, word = cases // _SIDE ** 2, cases // _SIDE % _SIDE, cases % _SIDE
    shares = np.stack([np.where(pair > 0, 2.0 ** ((1 - pair) / _STEPS), 0), np.where(word > 0, 2.0 ** ((word - 1) / _STEPS), 0) / max(1, tokens - 1),
                       np.full(len(cases), 1 / (words + 1))], axis=1)
    for _ in range(rounds):
        parts = weights[bucket] * shares
        parts *= (n / parts.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket, weights=parts[:, k], minlength=64) for k in range(3)], axis=1) + 0.1 * weights
        weights = sums / sums.sum(axis=1, keepdims=True)
    return Mixture(tokens, words, weights)


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``), learning from those where ``learn`` holds.

    Tokens are words (A-Z as a-z) and one end per text; a null text is just an end.  Returns ``doc_id``, ``learned`` (whether
    the text was learned from), ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (sum of
    log10 of add-one word shares) and ``score``, the model's log10 probability of the text.
    """
    spark = docs.sparkSession
    blocks = stored(docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(learn, F.lit(False)).alias("learn")).mapInArrow(
        _code, "block long, doc_ids array<long>, learn array<boolean>, sizes array<long>, words binary, codes binary"), "text-blocks")
    tokens = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda total, size: total + size))).first()[0] or 0
    shares = share_count(tokens, int(spark.conf.get("spark.sql.shuffle.partitions")))
    questions = blocks.mapInPandas(lambda rows: _ask(rows, shares), "share int, block long, words binary, word_counts binary, pairs binary, pair_counts binary")
    answers = questions.groupBy("share").applyInPandas(_answer, "share int, block long, word_counts binary, known_words long, pair_counts binary")
    by_block = answers.groupBy("block").agg(F.collect_list(F.struct("share", "word_counts", "pair_counts", "known_words")).alias("answers"))
    counted = stored(blocks.join(by_block, "block").mapInPandas(
        _settle, "doc_ids array<long>, learn array<boolean>, sizes array<long>, seen binary, paired binary, known_words long, cases array<long>, n array<long>"), "text-counts")
    cases = counted.select(F.explode(F.arrays_zip("cases", "n")).alias("x")).groupBy("x.cases").agg(F.sum("x.n").alias("n")).toPandas()
    words = counted.agg(F.sum("known_words")).first()[0] or 0
    mixture = fit_mixture(cases["cases"].to_numpy(np.int64), cases["n"].to_numpy(np.float64), int(cases["n"].sum()), words)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for row in rows.itertuples():
                seen, paired, starts = unpack(row.seen), unpack(row.paired), firsts(np.asarray(row.sizes))[:-1]
                add = lambda values: np.add.reduceat(values, starts)
                yield pd.DataFrame({
                    "doc_id": row.doc_ids, "learned": row.learn, "n_tokens": row.sizes, "n_known": add((seen > 0).astype(np.int64)), "train_tokens": mixture.tokens,
                    "base_score": add(np.log10((seen + 1.0) / (mixture.tokens + mixture.words + 1))),
                    "score": add(mixture.log_probabilities(_contexts(seen, row.sizes), paired, seen))})

    return counted.select("doc_ids", "learn", "sizes", "seen", "paired").mapInPandas(
        score, "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_log_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability of every document under a model of six sevenths of them; ``held_out`` marks the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scored = score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
