"""Languages of texts, word by word.

The script of a word (Latin, Greek, Cyrillic, ...) narrows the languages it can be in.  Among these, character triples
give every word a score per language, and a Viterbi pass over the words of a text finds the best sequence of languages
when every switch costs a penalty.  So short words that several languages share go with their neighbours, and a text of
mixed languages falls into spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.llm.words import firsts, slices, utf8, word_spans

UNKNOWN = "und"
#: Texts to learn each language from, about; chosen by the hash of their id.
SAMPLE_TEXTS = 1_000
SWITCH_PENALTY = 12.0
TRIPLES = 1 << 16
#: Bytes of text, times the number of languages, that are traced at a time.
TRACED_BYTES = 1 << 24

#: Code point ranges of scripts; Latin is what remains.
SCRIPTS = {
    "Greek": (0x0370, 0x03FF), "Cyrillic": (0x0400, 0x052F), "Armenian": (0x0530, 0x058F), "Hebrew": (0x0590, 0x05FF),
    "Arabic": (0x0600, 0x07BF), "Devanagari": (0x0900, 0x097F), "Bengali": (0x0980, 0x09FF), "Tamil": (0x0B80, 0x0BFF),
    "Thai": (0x0E00, 0x0E7F), "Georgian": (0x10A0, 0x10FF), "Kana": (0x3040, 0x30FF), "Han": (0x3400, 0x9FFF),
    "Hangul": (0xAC00, 0xD7A3),
}
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(0xC3, 0xF5)]] = True


def _script_table() -> np.ndarray:
    """Script numbers (0: Latin or none) by the first two bytes of a character."""
    table = np.zeros((256, 256), np.int8)
    for number, (low, high) in enumerate(SCRIPTS.values(), 1):
        for point in range(low, high + 1, 32):
            table[tuple(chr(point).encode()[:2])] = number
    return table


_SCRIPT = _script_table()


def _triples(data: np.ndarray) -> np.ndarray:
    """A number under ``TRIPLES`` for each byte with the two before it, A-Z as a-z."""
    text = np.concatenate([[32, 32], _LOWER[data]]).astype(np.uint32)
    code = text[:-2] << 16 | text[1:-1] << 8 | text[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(32 - TRIPLES.bit_length() + 1)


def _word_facts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word its first byte and its script; per text its number of words."""
    starts, ends, counts = word_spans(data, offsets)
    scripts = _SCRIPT[data, np.append(data[1:], 0)]
    return starts, np.maximum.reduceat(scripts, starts) if len(starts) else scripts[:0], counts


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of character triples, and the scripts seen, per language."""

    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray

    def word_scores(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores (words x languages), the number of letters of every word and the number of words of every text."""
        starts, scripts, counts = _word_facts(data, offsets)
        if not len(starts):
            return np.zeros((0, len(self.languages)), np.float32), np.zeros(0, np.int64), counts
        scores = np.add.reduceat(self.triples[_triples(data)], starts, axis=0)
        other = ~self.scripts[scripts] & self.scripts[scripts].any(axis=1, keepdims=True)
        return np.where(other, scores - 1e4, scores), np.add.reduceat(_LETTER[data].astype(np.int64), starts), counts


def fit_languages(texts: list[tuple[str, str]]) -> LanguageModel:
    """Learn from (language, text) pairs."""
    languages = sorted({language for language, _ in texts})
    counts = np.full((TRIPLES, max(1, len(languages))), 0.05)
    scripts = np.zeros((len(SCRIPTS) + 1, len(languages)))
    for k, language in enumerate(languages):
        data, offsets = utf8(pa.array([text for own, text in texts if own == language], pa.large_string()))
        for first, after in slices(offsets):
            part, inner = data[offsets[first]:offsets[after]], offsets[first:after + 1] - offsets[first]
            counts[:, k] += np.bincount(_triples(part), minlength=TRIPLES)
            scripts[:, k] += np.bincount(_word_facts(part, inner)[1], minlength=len(SCRIPTS) + 1)
    usual = scripts > 0.01 * np.maximum(scripts.sum(axis=0), 1)
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32), usual)


def trace(scores: np.ndarray, counts: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best sequence of languages for the words of every text, as one array over all words.

    The texts advance together, one word a step; the longest come first, so those under way are always a prefix.
    """
    order = np.argsort(-counts, kind="stable")
    starts, lengths = firsts(counts)[order], counts[order]
    under_way = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0) + 1), "right")
    stay = np.zeros(scores.shape, bool)
    leaders = np.zeros(len(scores), np.int16)
    best = np.zeros((len(counts), scores.shape[1]), np.float32)
    for step, n in enumerate(under_way.tolist()):
        at, now = starts[:n] + step, best[:n]
        top = now.max(axis=1, keepdims=True)
        leaders[at] = now.argmax(axis=1)
        stay[at] = now >= top - penalty
        best[:n] = np.maximum(now, top - penalty) - top + scores[at]
    found = np.zeros(len(scores), np.int16)
    now = best.argmax(axis=1)
    for step in range(len(under_way) - 1, -1, -1):
        n = under_way[step]
        at = starts[:n] + step
        found[at] = now[:n]
        now[:n] = np.where(stay[at, now[:n]], now[:n], leaders[at])
    return found


def _label(model: LanguageModel, texts: pa.Array) -> list[pa.Array]:
    """Language, score and spans of each text."""
    data, offsets = utf8(texts)
    parts = [model.word_scores(data[offsets[first]:offsets[after]], offsets[first:after + 1] - offsets[first]) for first, after in slices(offsets)]
    scores, letters, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    found, n = trace(scores, counts), len(model.languages)
    owners = np.repeat(np.arange(len(counts)), counts)
    share = np.bincount(owners * n + found, weights=letters + 1e-6, minlength=len(counts) * n).reshape(-1, n)
    lettered = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
    turns = np.flatnonzero(np.r_[True, (found[1:] != found[:-1]) | (owners[1:] != owners[:-1])][:len(found)])
    language = lambda numbers: pa.array([*model.languages, UNKNOWN], pa.string()).take(pa.array(numbers))
    spans = pa.StructArray.from_arrays([pa.array(turns - firsts(counts)[owners[turns]]), pa.array(np.diff(np.append(turns, len(found)))), language(found[turns])],
                                       ["first_word", "n_words", "lang"])
    return [language(np.where(lettered, share.argmax(axis=1), n)), pa.array(np.where(lettered, share.max(axis=1) / np.maximum(share.sum(axis=1), 1e-9), 0.0)),
            pa.ListArray.from_arrays(firsts(np.bincount(owners[turns], minlength=len(counts))).astype(np.int32), spans)]


def learn_languages(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Learn every ``lang`` of ``docs`` from about ``sample_texts`` texts each, chosen by the hash of their id."""
    known = docs.where("lang is not null and text <> ''")
    shares = [(row["lang"], min(1.0, sample_texts / row["count"])) for row in known.groupBy("lang").count().collect()]
    if not shares:
        return fit_languages([])
    share = F.create_map(*(F.lit(x) for pair in shares for x in pair))[F.col("lang")]
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    return fit_languages([(row["lang"], row["text"]) for row in chosen.select("lang", "text").collect()])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` and ``lang_spans``; columns of these names are replaced.

    ``lang_pred`` is the language of most letters of the text, ``lang_score`` its share of them, and ``lang_spans`` lists
    ``first_word``, ``n_words`` and ``lang`` of each run of words.  A text that is null or has no letters is ``und``, with
    score 0, and so is every text if nothing was learned.
    """
    kept = docs.drop("lang_pred", "lang_score", "lang_spans")
    schema = kept.selectExpr("*", "'' as lang_pred", "0D as lang_score",
                             "array(named_struct('first_word', 0L, 'n_words', 0L, 'lang', '')) as lang_spans").schema
    if not model.languages:
        return kept.selectExpr("*", f"'{UNKNOWN}' as lang_pred", "0D as lang_score", f"cast(array() as {schema['lang_spans'].dataType.simpleString()}) as lang_spans")
    shared, languages = docs.sparkSession.sparkContext.broadcast(model), len(model.languages)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            for first, after in slices(utf8(texts)[1], TRACED_BYTES // languages):
                found = _label(shared.value, texts.slice(first, after - first))
                yield pa.RecordBatch.from_arrays([*batch.slice(first, after - first).columns, *found], [*batch.schema.names, "lang_pred", "lang_score", "lang_spans"])

    return kept.mapInArrow(label, schema)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that name theirs.

    ``held_out`` marks the documents whose language is never learned from.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify_languages(docs.select("doc_id", "text"), learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
