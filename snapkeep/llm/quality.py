"""Text quality by compression: a text is more like the texts whose dictionary compresses it better.

Two zstandard dictionaries are built from texts labelled good and bad.  Every piece of a text is compressed with both; the
difference of the compressed sizes, divided by the length of the text, is turned into a probability by a logistic curve
fitted on labelled texts that the dictionaries haven't seen.  As a few bytes more or less say little about a short text, the
curve takes its shortness into account.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.llm.words import slices, utf8

#: Labelled texts to learn from, at most, for each label: half of them for the dictionary, half for the curve.
SAMPLE_TEXTS = 3_000
DICTIONARY_BYTES = 1 << 16
#: Texts are compressed in pieces, so that a long one can't become its own dictionary.
PIECE_BYTES = 512
LEVEL = 3
#: Texts scored before their rows are passed on.
SLICE_BYTES = 1 << 22
#: A text of this size is halfway between short and long.
SHORT_BYTES = 64


def _pieces(text: str) -> list[bytes]:
    data = text.encode()
    return [data[at:at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good text, and the logistic curve over what ``measure`` returns."""

    bad: bytes
    good: bytes
    curve: tuple[float, float, float] = (1.0, 0.0, 0.0)

    def measure(self, texts: Iterator[str | None]) -> np.ndarray:
        """Per text: bytes that the good dictionary saves over the bad one, per byte of text; shortness, from 0 to 1; and 1.

        An empty or null text saves nothing.
        """
        packers = []
        for content in (self.bad, self.good):
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            packers.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False,
                                                    write_checksum=False, write_dict_id=False).compress)
        found = []
        for text in texts:
            pieces = _pieces(text or "")
            bad, good = (sum(len(pack(piece)) for piece in pieces) for pack in packers)
            size = sum(map(len, pieces))
            found.append(((bad - good) / max(1, size), SHORT_BYTES / (SHORT_BYTES + size), 1.0))
        return np.array(found, np.float64).reshape(-1, 3)

    def scores(self, measured: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(measured @ np.array(self.curve), -50, 50)))


def _curve(inputs: np.ndarray, y: np.ndarray, weights: np.ndarray) -> tuple[float, ...]:
    """Coefficients of a weighted logistic regression, by Newton's method."""
    scale = np.sqrt((inputs * inputs).mean(axis=0)) + 1e-9
    inputs, beta = inputs / scale, np.zeros(inputs.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(inputs @ beta, -30, 30)))
        gradient = inputs.T @ (weights * (y - p)) - 0.01 * beta
        hessian = (inputs * (weights * p * (1 - p))[:, None]).T @ inputs + 0.01 * np.eye(len(beta))
        beta = beta + np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    return tuple((beta / scale).tolist())


def fit_quality(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) of ``docs`` (``doc_id``, ``text``).

    Takes at most ``sample_texts`` labelled texts per label, chosen by the hash of their id.  Without texts of both labels
    every score is the share of label 1, or 0.5 if there are no labels.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    totals = {row["quality"]: row["count"] for row in known.groupBy("quality").count().collect()}
    texts: dict[int, list[str]] = {}
    for label in (0, 1):
        chosen = known.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_texts)
        rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text <> ''").collect()
        texts[label] = [row["text"] for row in sorted(rows, key=lambda row: (hash(row["doc_id"]) % 1009, row["doc_id"]))]
    if min(len(t) for t in texts.values()) < 2:
        share = (totals.get(1, 0) + 0.5) / (sum(totals.values()) + 1)
        return QualityModel(b"", b"", (0.0, 0.0, float(np.log(share / (1 - share)))))
    halves = {label: (t[::2], t[1::2]) for label, t in texts.items()}
    model = QualityModel(*(_dictionary([p for text in halves[label][0] for p in _pieces(text)]) for label in (0, 1)))
    x = np.concatenate([model.measure(halves[label][1]) for label in (0, 1)])
    y = np.repeat([0.0, 1.0], [len(halves[0][1]), len(halves[1][1])])
    weights = np.where(y == 1, totals[1] / len(halves[1][1]), totals[0] / len(halves[0][1])) * len(y) / sum(totals.values())
    return QualityModel(model.bad, model.good, _curve(x, y, weights))


def _dictionary(pieces: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: all of it is the dictionary
        return b"".join(pieces)[:DICTIONARY_BYTES]


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a column ``quality_score`` from 0 to 1, higher for texts like those labelled 1.

    Any other columns pass through; one that is called ``quality_score`` is replaced.  Null and empty texts get the score
    of a text that both dictionaries compress alike.
    """
    kept = docs.drop("quality_score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, after in slices(utf8(batch.column(batch.schema.get_field_index("text")))[1], SLICE_BYTES):
                rows = batch.slice(first, after - first)
                texts = (text.as_py() for text in rows.column(batch.schema.get_field_index("text")))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(model.scores(model.measure(texts)))],
                                                 [*batch.schema.names, "quality_score"])

    return kept.mapInArrow(score, kept.selectExpr("*", "0D as quality_score").schema)


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the documents whose labels are never learned from.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~_held_out()))
    scored = score_quality(docs, model)
    return scored.select("doc_id", _held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
