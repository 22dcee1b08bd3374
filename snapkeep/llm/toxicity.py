"""Toxicity of texts, from the labelled examples that are nearest to them.

Texts are compared by the words, and beginnings of words, that toxic examples use significantly more often than others:
nothing else says much about toxicity, and beginnings also find inflected forms that no example holds.  The examples' TF-IDF
vectors over these terms lie in a block-max index, which returns those with the highest cosine exactly.  Near examples count
more than distant ones; a logistic curve, fitted on examples that are scored without themselves, turns their vote into a
probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.llm.block_max import BlockMaxIndex
from snapkeep.llm.storage import stored
from snapkeep.llm.terms import text_terms
from snapkeep.llm.words import slices, utf8

#: Labelled texts to learn from, at most, for each label; chosen by the hash of their id.
EXAMPLES = 10_000
#: Terms that examples are compared by, at most: those that tell the labels apart best.
TERMS = 4_096
#: A term must be this much more frequent in toxic examples, as a log-likelihood ratio (chance reaches it for about 1 term in 100,000).
LEAST_RATIO = 20.0
#: Lengths of the beginnings that count as terms beside the whole word, in letters.
BEGINNINGS = range(4, 9)
#: Weight of a term that all texts have, against the mean of the others.  It sets a text that mentions one of the terms once
#: apart from one that is full of it; without it both would point in the same direction.
COMMON = 2.0
#: Terms to find in every toxic example, if it has so many.
COVER = 3
NEIGHBOURS = 20
#: A neighbour's vote is its cosine to this power.
SHARPNESS = 4
#: Different vectors of examples that the curve is fitted on, at most.
CURVE_VECTORS = 2_000
#: Nearest examples returned as evidence.
EVIDENCE = 3
#: Texts scored before their rows are passed on.
SLICE_BYTES = 1 << 22


@lru_cache(1 << 18)
def word_terms(word: bytes) -> tuple[str, ...]:
    """A word, marked as whole, and its beginnings."""
    text = word.decode()
    return (f"{text} ", *(text[:n] for n in BEGINNINGS if n <= len(text)))


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each term, how many toxic and how many other examples of some rows hold it."""
    for batch in batches:
        held = Counter(), Counter()
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
            words = {w for piece in text_terms(text.as_py(), digits=True) for w in piece}
            held[toxic].update({t for w in words for t in word_terms(w)})
        terms = [*{**held[0], **held[1]}]
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array([n[t] for t in terms], pa.int64()) for n in held)], ["term", "others", "toxic"])


@dataclass
class ToxicityModel:
    """Weights of the terms, and the different vectors of the examples with what they say."""

    terms: dict[str, int] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    index: BlockMaxIndex | None = None
    toxic: np.ndarray = field(default_factory=lambda: np.zeros(0))  # per vector: weight of its toxic and of all its examples
    total: np.ndarray = field(default_factory=lambda: np.zeros(0))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))  # an example with this vector
    blank: float = 0.5  # toxic share of examples without any of the terms
    prior: float = 0.5
    curve: tuple[float, float] = (1.0, 0.0)

    def __post_init__(self) -> None:
        self.plain: set[bytes] = set()  # words without terms
        self.known: dict[tuple, tuple[float, list[int]]] = {}

    def __getstate__(self) -> dict:
        return {**self.__dict__, "plain": set(), "known": {}}

    def counts(self, text: str | None) -> tuple[tuple[int, int], ...]:
        """Terms of a whole text and how often they occur."""
        found = Counter()
        for words in text_terms(text, digits=True):
            rest = set(words) - self.plain
            if rest:
                here = Counter(w for w in words if w in rest)
                for word, n in here.items():
                    mine = [self.terms[t] for t in word_terms(word) if t in self.terms]
                    found.update(dict.fromkeys(mine, n))
                    if not mine:
                        self.plain.add(word)
            if len(self.plain) > 1 << 20:
                self.plain.clear()
        return tuple(sorted(found.items()))

    def vector(self, counts: tuple[tuple[int, int], ...]) -> tuple[np.ndarray, np.ndarray]:
        """Terms and their parts of a vector of length 1; the last term is the one that all texts have."""
        terms, n = np.array([*counts, (len(self.weights), 1)], np.int64).T
        parts = (1 + np.log(n)) * np.append(self.weights, COMMON * self.weights.mean())[terms]
        return terms.astype(np.uint64), parts / np.sqrt((parts * parts).sum())

    def vote(self, counts: tuple[tuple[int, int], ...], without: tuple[int, float, float] | None = None) -> tuple[float, list[int]]:
        """The toxic share among the nearest examples, weighted by nearness, and the nearest ones.

        ``without`` takes one example out: its vector, and its weight as a toxic one and as any.
        """
        if not counts or self.index is None:
            return self.blank, []
        rows, cosines = self.index.search(*self.vector(counts), NEIGHBOURS)
        order = np.lexsort((self.ids[rows], -cosines))
        rows, near = rows[order], cosines[order] ** SHARPNESS
        toxic, total = self.toxic[rows], self.total[rows]
        if without:
            toxic, total = toxic - (rows == without[0]) * without[1], total - (rows == without[0]) * without[2]
        return float((near @ toxic + self.prior) / (near @ total + 1)), self.ids[rows[:EVIDENCE]].tolist()

    def score(self, text: str | None) -> tuple[float, list[int]]:
        counts = self.counts(text)
        if counts not in self.known:
            if len(self.known) > 1 << 16:
                self.known.clear()
            share, evidence = self.vote(counts)
            self.known[counts] = float(_logistic(self.curve[0] * _log_odds(share) + self.curve[1])), evidence
        return self.known[counts]


def _log_odds(share):
    share = np.clip(share, 1e-6, 1 - 1e-6)
    return np.log(share / (1 - share))


def _tell_more(ratios: dict[str, float]) -> list[bool]:
    """Which terms tell the labels apart better than each of their own beginnings does."""
    return [all(ratios.get(term[:n], 0) < ratio for n in range(1, len(term))) for term, ratio in ratios.items()]


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _fit_curve(votes: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a weighted logistic regression on log-odds, kept near the votes themselves where examples are few."""
    inputs, beta, start = np.c_[_log_odds(votes), np.ones(len(votes))], np.array([1.0, 0.0]), np.array([1.0, 0.0])
    for _ in range(30):
        p = _logistic(inputs @ beta)
        gradient = inputs.T @ (weights * (toxic - p)) - (beta - start)
        beta = beta + np.clip(np.linalg.solve((inputs.T * (weights * p * (1 - p))) @ inputs + np.eye(2), gradient), -1, 1)
    return float(beta[0]), float(beta[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``docs`` (``doc_id``, ``text``).

    Takes at most ``examples`` texts of each label and weighs them by how many there are.  Texts stay on the executors; the
    driver gets the chosen terms and the examples' counts of them.  If no term tells the labels apart, every score is the
    share of label 1; without labels it is 0.5.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    totals = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    prior = totals.get(1, 0) / sum(totals.values()) if totals else 0.5
    if len(totals) < 2:
        return ToxicityModel(blank=prior, prior=prior)
    chosen = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples) for label in (0, 1)]
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id"), "toxicity-examples")
    sizes = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(blank=prior, prior=prior)
    held = (texts.select("text", "toxic").mapInArrow(_frequencies, "term string, others long, toxic long")
            .groupBy("term").agg(F.sum("others").alias("others"), F.sum("toxic").alias("toxic")))
    n, size = F.col("toxic") + F.col("others"), sum(sizes.values())
    ratio = F.lit(0.0)
    for among, label in ((F.col("toxic"), 1), (F.col("others"), 0)):
        for count, expected in ((among, n * sizes[label] / size), (sizes[label] - among, (size - n) * sizes[label] / size)):
            ratio += F.when(count > 0, 2 * count * F.ln(count / expected)).otherwise(0)
    telling = (held.where(F.col("toxic") * sizes[0] > F.col("others") * sizes[1]).withColumn("ratio", ratio)
               .where(F.col("ratio") >= LEAST_RATIO).orderBy(F.desc("ratio"), "term").limit(TERMS).toPandas())
    telling = telling[_tell_more(dict(zip(telling["term"], telling["ratio"], strict=True)))]
    model = ToxicityModel({t: i for i, t in enumerate(telling["term"])},
                          np.log((size + 1) / (telling["toxic"] + telling["others"]).to_numpy(np.float64)), blank=prior, prior=prior)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [model.counts(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), *(pa.array([[c[k] for c in one] for one in counts], pa.list_(pa.int64())) for k in (0, 1))],
                                             ["doc_id", "toxic", "terms", "counts"])

    rows = (texts.mapInArrow(count, "doc_id long, toxic int, terms array<long>, counts array<long>")
            .groupBy("terms", "counts", "toxic").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")).orderBy("doc_id", "toxic").toPandas())
    chosen = _covering(rows, telling["others"].to_numpy(), sizes)
    model = ToxicityModel({telling["term"].iloc[t]: i for i, t in enumerate(chosen)}, model.weights[chosen], blank=prior, prior=prior)
    number = {t: i for i, t in enumerate(chosen)}
    rows["counts"] = [tuple(sorted((number[t], n) for t, n in zip(*one, strict=True) if t in number)) for one in zip(rows["terms"], rows["counts"], strict=True)]
    rows = rows.groupby(["counts", "toxic"], sort=False).agg({"doc_id": "min", "n": "sum"}).reset_index()
    weights = [totals[label] / sizes[label] * size / sum(totals.values()) for label in (0, 1)]
    return _with_examples(model, rows, np.array(weights)[rows["toxic"]])


def _covering(rows: pd.DataFrame, others: np.ndarray, sizes: dict[int, int]) -> list[int]:
    """Terms that are needed to find ``COVER`` in every toxic example, the most telling first.

    Where many examples are copies of one text, all its words look telling; but they find nothing new.
    """
    toxic = rows[rows["toxic"] == 1]
    held = np.zeros((len(toxic), len(others)), np.float32)
    held[np.repeat(np.arange(len(toxic)), toxic["terms"].str.len()), np.concatenate([*toxic["terms"], []]).astype(int)] = 1
    missing, n, chosen = np.full(len(toxic), COVER), toxic["n"].to_numpy(np.float32), []
    while len(chosen) < len(others):
        ratios = _ratio((n * (missing > 0)) @ held, others, sizes)
        ratios[chosen] = 0
        best = int(ratios.argmax())
        if ratios[best] < LEAST_RATIO:
            break
        chosen.append(best)
        missing = missing - held[:, best]
    return chosen


def _ratio(toxic: np.ndarray, others: np.ndarray, sizes: dict[int, int]) -> np.ndarray:
    """Log-likelihood ratio of terms that so many toxic and other examples hold; 0 if others hold them more often."""
    size, total = sum(sizes.values()), np.zeros(len(toxic))
    for count, label in ((toxic, 1), (others, 0)):
        for found, among in ((count, toxic + others), (sizes[label] - count, size - toxic - others)):
            total += 2 * found * np.log(np.maximum(found, 1e-9) / np.maximum(among * sizes[label] / size, 1e-9))
    return np.where(toxic * sizes[0] > others * sizes[1], total, 0)


def _with_examples(model: ToxicityModel, rows: pd.DataFrame, weight: np.ndarray) -> ToxicityModel:
    """Index the different vectors of the examples, then fit the curve.

    Each row stands for ``n`` examples of one label with the same ``counts``, each of this ``weight``.
    """
    places: dict[tuple, int] = {}
    at = np.array([places.setdefault(counts, len(places)) for counts in rows["counts"]])
    toxic, n = rows["toxic"].to_numpy(), rows["n"].to_numpy()
    model.toxic, model.total = (np.bincount(at, weight * n * y, len(places)) for y in (toxic, 1))
    model.ids = rows["doc_id"].to_numpy(np.int64)[np.unique(at, return_index=True)[1]]
    if () in places:
        model.blank = float((model.toxic[places[()]] + model.prior) / (model.total[places[()]] + 1))
    vectors = [(i, *model.vector(counts)) for counts, i in places.items() if counts]
    if not vectors:
        return model
    terms, values = (np.concatenate([v[k] for v in vectors]) for k in (1, 2))
    owners = np.repeat([v[0] for v in vectors], [len(v[1]) for v in vectors])
    order = np.lexsort((owners, terms))
    model.index = BlockMaxIndex.build(terms[order], owners[order], values[order], len(places))
    some = np.arange(0, len(rows), -(-len(rows) // CURVE_VECTORS))
    shares = np.array([model.vote(rows["counts"][i], (at[i], weight[i] * toxic[i], weight[i]))[0] for i in some])
    model.curve = _fit_curve(shares, toxic[some], (weight * n)[some])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1, higher for texts like those labelled 1, and ``toxic_examples``: the ids of the
    nearest examples, of which there are none if the text has none of the model's terms.

    Other columns pass through; columns of these two names are replaced.  Whole texts count; null and empty ones are scored
    like texts without any of the terms.  Repeated rows get equal scores.
    """
    kept = docs.drop("toxicity", "toxic_examples")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.schema.get_field_index("text")
            for first, after in slices(utf8(batch.column(texts))[1], SLICE_BYTES):
                rows = batch.slice(first, after - first)
                scores, evidence = zip(*(model.score(text.as_py()) for text in rows.column(texts)), strict=True)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))],
                                                 [*batch.schema.names, "toxicity", "toxic_examples"])

    return kept.mapInArrow(score, kept.selectExpr("*", "0D as toxicity", "array(0L) as toxic_examples").schema)


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the documents whose labels are never learned from.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~_held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), "toxic_examples")
