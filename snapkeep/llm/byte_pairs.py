"""Byte-pair encoding by dynamic programming over prefixes, for vocabularies of lower-case words with marked word ends.

Merging pairs in order of rank leaves every prefix of a word with exactly one possible last token.  It is the vocabulary
entry that ends there and is compatible with the last token before it: encoding the two side by side must leave the
boundary between them alone.  An automaton lists the entries that end at each character; the last token of each prefix is
stored, and following them back from the end of the word gives the ids.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.llm.tokens import WordCache, byte_letters, tokenizer_file
from snapkeep.llm.words import firsts, slices, utf8, word_spans

TOKENIZER = "word_bpe_49k.json"
SLICE_BYTES = 1 << 22
#: Words whose ids a worker remembers, without the punctuation around them.
KNOWN_WORDS = 300_000
WORD_END = "</w>"
#: Stands for the word end while matching, as one character that no vocabulary has.
_END = "\0"
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


class PairEncoder:
    """Encoder and decoder of one vocabulary, from a tokenizer's JSON file."""

    def __init__(self, file: bytes):
        settings = json.loads(file)
        model = settings["model"]
        self.special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self.tokens = {number: token for token, number in (model["vocab"] | self.special).items()}
        self.ids = {token.replace(WORD_END, _END): number for token, number in model["vocab"].items()}
        merges = [[part.replace(WORD_END, _END) for part in (m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        self.ranks = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.made = {}
        for rank, (a, b) in enumerate(merges):
            self.made.setdefault(self.ids[a + b], (rank, self.ids[a], self.ids[b]))
        self.lengths = {number: len(token) - token.endswith(_END) for token, number in self.ids.items()}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, number in self.ids.items():
            if len(token) - token.endswith(_END) == 1 or number in self.made:  # others never come out of merging
                self.automaton.add_word(token, number)
        self.automaton.make_automaton()
        self.apart: dict[tuple[int, int], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        self.letters = {byte: letter for byte, letter in enumerate(byte_letters())}
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words = WordCache(self._encode_words)

    def _edge(self, token: int, side: int) -> list[tuple[float, int]]:
        """The parts of ``token`` that lie at its right (2) or left (1) edge, smallest first, each with the rank of the
        merge that takes it up into the next."""
        chain, rank = [], float("inf")
        while token in self.made:
            chain.append((rank, token))
            rank, token = self.made[token][0], self.made[token][side]
        return [*reversed([*chain, (rank, token)])]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the text of two tokens in order of rank never joins anything across their boundary."""
        lefts, rights = self._edge(left, 2), self._edge(right, 1)
        i = j = 0
        while True:
            (next_left, a), (next_right, b) = lefts[i], rights[j]
            across = self.ranks.get((a, b), float("inf"))
            if across < next_left and across <= next_right:  # equal pairs merge from left to right
                return False
            if next_left == next_right == float("inf"):
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of one word, given as the vocabulary's letters for its bytes."""
        last: list[int | None] = [None] * (len(word) + 1)
        for end, token in self.automaton.iter(word + _END):
            end = min(end + 1, len(word))
            start = end - self.lengths[token]
            if end == len(word) and self.tokens[token][-4:] != WORD_END:
                continue  # the last letter counts only together with the word end
            if start:
                before = last[start]
                if before is None:
                    continue
                pair = before, token
                apart = self.apart.get(pair)
                if apart is None:
                    apart = self.apart[pair] = self.compatible(before, token)
                if not apart:
                    continue
            last[end] = token
        ids, end = [], len(word)
        while end:
            ids.append(last[end])
            end -= self.lengths[last[end]]
        return tuple(ids[::-1])

    def _encode(self, text: str) -> Iterator[tuple[int, ...]]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # lower case letter by letter, as at any place in a word
        for piece in _PIECES.findall(text.lower()):
            ids = self.known.get(piece)
            if ids is None:
                if len(self.known) >= KNOWN_WORDS:
                    self.known.clear()
                    self.apart.clear()
                ids = self.known[piece] = self.encode_word(piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(self.letters))
            yield ids

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids: list[int] = []
        ends = []
        for word in words:
            text = word.decode()
            if "<|" in text and self.split:
                for part in self.split.split(text):
                    if part in self.special:
                        ids.append(self.special[part])
                    else:
                        for found in self._encode(part):
                            ids += found
            else:
                for found in self._encode(text):
                    ids += found
            ends.append(len(ids))
        return np.array(ids, np.uint32), np.diff(np.array(ends, np.int64), prepend=0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, end to end, and how many each has; null counts as empty."""
        data, offsets = utf8(texts)
        starts, ends, words = word_spans(data, offsets)
        ids, sizes = self.words(data, starts, ends)
        return ids, np.diff(firsts(sizes)[firsts(words)])

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, special tokens included: this vocabulary's tokens with spaces between them."""
        return " ".join(map(self.tokens.__getitem__, ids))


@cache
def _encoder(file: bytes) -> PairEncoder:
    return PairEncoder(file)


def encode_texts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (array of ints) of every text of ``docs``; null counts as empty, which has no ids.

    Control strings of the vocabulary inside a text become their special ids.  ``tokenizer`` is the folder of its file.
    """
    return _coded(docs, tokenizer, with_text=False)


def round_trip(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` of every text and ``decoded``, the text that the ids give back."""
    return _coded(docs, tokenizer, with_text=True)


def _coded(docs: DataFrame, tokenizer: str | None, with_text: bool) -> DataFrame:
    file = tokenizer_file(docs.sparkSession, TOKENIZER, tokenizer)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(file.value)
        for batch in batches:
            texts = batch.column("text")
            for first, after in slices(utf8(texts)[1], SLICE_BYTES):
                ids, counts = encoder.encode(texts.slice(first, after - first))
                at = firsts(counts)
                columns = {"doc_id": batch.column("doc_id").slice(first, after - first),
                           "ids": pa.ListArray.from_arrays(at.astype(np.int32), ids.astype(np.int32))}
                if with_text:
                    every = ids.tolist()
                    columns["decoded"] = pa.array([encoder.decode(every[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(code, "doc_id long, ids array<int>" + ", decoded string" * with_text)


def document_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = round_trip(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
