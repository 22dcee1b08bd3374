"""Near-duplicate embeddings, found with an inverted multi-index.

The halves of a vector have codebooks of their own; a pair of codewords names a cell of the product grid.  A vector is
stored in the cell of its nearest pair and looks for its duplicates in the cells that a multi-sequence traversal
visits: in order of distance, until the duplicates of a vector are covered with the target recall.  How far that is
gets measured on a sample, with partners placed exactly at the similarity threshold.  Candidates are then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.llm.components import block_roots, component_roots
from snapkeep.llm.storage import stored
from snapkeep.llm.vectors import matrix, sample, unit, usable

COSINE = 0.93
TARGET_RECALL = 0.9999
#: Vectors that the codebooks and the reach of the traversal are fitted on, at most.
SAMPLE_ROWS = 20_000
#: Mean number of vectors a cell should hold; sets the size of the codebooks.
CELL_ROWS = 512
#: Vectors per side that one task compares at a time.
BLOCK_ROWS = 256
#: Vectors whose cells are looked up at a time.
PLACED_ROWS = 1_000


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of both halves, and how much farther than its nearest cell a vector has to look."""

    left: np.ndarray
    right: np.ndarray
    reach: float

    def slack(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distance to each codeword of both halves, less that to the nearest one."""
        middle = vectors.shape[1] // 2
        found = []
        for part, words in ((vectors[:, :middle], self.left), (vectors[:, middle:], self.right)):
            far = (words * words).sum(axis=1) - 2 * part @ words.T
            found.append(far - far.min(axis=1, keepdims=True))
        return found[0], found[1]

    def visit(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and cells to visit, nearest cells first within a row; the first is the row's own cell."""
        left, right = self.slack(vectors)
        rows, cells, far = [], [], []
        orders = np.argsort(left, axis=1, kind="stable"), np.argsort(right, axis=1, kind="stable")
        for i in range(left.shape[1]):  # the i-th nearest codeword on the left with the j-th nearest on the right
            a = np.take_along_axis(left, orders[0][:, i:i + 1], axis=1)[:, 0]
            if a.min(initial=np.inf) > self.reach:
                break
            for j in range(right.shape[1]):
                both = a + np.take_along_axis(right, orders[1][:, j:j + 1], axis=1)[:, 0]
                near = np.flatnonzero(both <= self.reach)
                if not len(near):
                    break
                rows.append(near)
                cells.append(orders[0][near, i] * right.shape[1] + orders[1][near, j])
                far.append(both[near])
        order = np.lexsort((np.concatenate(far), np.concatenate(rows)))
        return np.concatenate(rows)[order], np.concatenate(cells)[order]


def _codebook(points: np.ndarray, size: int, random: np.random.Generator) -> np.ndarray:
    words = points[random.choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(12):
        nearest = ((words * words).sum(axis=1) - 2 * points @ words.T).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(words))
        sums = np.zeros_like(words)
        np.add.at(sums, nearest, points)
        words = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], words)
    return words


def fit_index(vectors: np.ndarray, rows: int, cosine: float = COSINE, recall: float = TARGET_RECALL) -> MultiIndex:
    """Codebooks for a table of ``rows`` unit vectors, from a sample of them."""
    random = np.random.default_rng(7)
    size, middle = max(1, round((rows / CELL_ROWS) ** 0.5)), vectors.shape[1] // 2
    index = MultiIndex(_codebook(vectors[:, :middle], size, random), _codebook(vectors[:, middle:], size, random), 0.0)
    own = np.repeat(vectors, max(1, SAMPLE_ROWS // len(vectors)), axis=0)
    noise = random.normal(size=own.shape)
    noise -= (noise * own).sum(axis=1, keepdims=True) * own
    norms = np.sqrt((noise * noise).sum(axis=1, keepdims=True))
    partners = cosine * own + (1 - cosine ** 2) ** 0.5 * noise / np.where(norms > 0, norms, 1)
    there = [s.argmin(axis=1) for s in index.slack(partners)]
    far = sum(np.take_along_axis(s, at[:, None], axis=1)[:, 0] for s, at in zip(index.slack(own), there, strict=True))
    return MultiIndex(index.left, index.right, float(np.quantile(far, recall)) + 1e-9)


def _place(index: MultiIndex, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The cells that each vector visits; the nearest one is its home."""
    for rows in batches:
        for start in range(0, len(rows), PLACED_ROWS):
            some = rows.iloc[start:start + PLACED_ROWS]
            at, cells = index.visit(unit(matrix(some["embedding"])))
            yield pd.DataFrame({"head": some["head"].to_numpy()[at], "cell": cells, "home": np.r_[True, at[1:] != at[:-1]]})


def _compare(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """For the vectors of one block: links that the visitors found among the residents, and a spanning tree."""
    vectors, ids = unit(matrix(rows["embedding"])), rows["head"].to_numpy()
    visits, lives = rows["visits"].to_numpy(), rows["lives"].to_numpy()
    linked = (vectors @ vectors.T >= cosine) & visits[:, None] & lives[None, :] & (ids[:, None] != ids[None, :])
    n_links = linked @ rows["copies"].to_numpy()
    roots = block_roots(linked | linked.T)
    found = np.flatnonzero((n_links > 0) | (roots != np.arange(len(roots))))
    return pd.DataFrame({"head": ids[found], "n_links": n_links[found], "root": ids[roots[found]]})


def vector_duplicates(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors of equal, non-null ``label`` whose cosine is at least ``cosine``.

    Takes ``vec_id``, ``embedding``, ``label``; other columns are ignored.  Returns one row per vector: ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (smallest vec_id reachable) and ``kept`` (whether it
    is that vector).  Vectors without a label, without a direction (null, zero) or with null or non-finite
    components have no links and are kept; those of different lengths are compared apart.  Equal vectors are compared once and counted as often as they occur.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    found = [_classes(same, cosine) for same in usable(rows.where("label is not null"))]
    if not found:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    component = F.coalesce("smallest", "vec_id")
    return rows.join(reduce(DataFrame.union, found), ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def _classes(known: DataFrame, cosine: float) -> DataFrame:
    """Among vectors of one length: for each different ``label`` and ``embedding``, its ``links`` and the ``smallest`` id."""
    classes = stored(known.groupBy("label", "embedding").agg(F.min("vec_id").alias("head"), F.count("*").alias("copies")), "vectors")
    n = classes.groupBy("label").count().agg(F.max("count")).first()[0]  # only vectors of one label share a cell
    index = fit_index(sample(classes.withColumnRenamed("head", "vec_id"), SAMPLE_ROWS), n, cosine)
    cells = classes.select("head", "embedding").mapInPandas(lambda batches: _place(index, batches), "head long, cell long, home boolean")
    placed = stored(cells, "vector-cells").join(classes, "head")
    chunks = lambda condition: F.ceil(F.greatest(F.count_if(condition), F.lit(1)) / BLOCK_ROWS).cast("int")
    crowds = placed.groupBy("label", "cell").agg(chunks(F.col("home")).alias("residents"), chunks(F.lit(True)).alias("visitors"))
    crowded = placed.join(crowds, ["label", "cell"])
    chunk = lambda n: F.pmod(F.xxhash64("head"), n).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    fields = ["label", "cell", "head", "copies", "embedding"]
    visits = crowded.select(*fields, each("residents").alias("low"), chunk(F.col("visitors")).alias("high"), F.lit(True).alias("visits"), F.lit(False).alias("lives"))
    lives = crowded.where("home").select(*fields, chunk(F.col("residents")).alias("low"), each("visitors").alias("high"), F.lit(False).alias("visits"), F.lit(True).alias("lives"))
    found = stored(visits.union(lives).groupBy("label", "cell", "low", "high")
                   .applyInPandas(lambda block: _compare(block, cosine), "head long, n_links long, root long"), "vector-links")
    counts = found.groupBy("head").agg(F.sum("n_links").alias("others"))
    roots = component_roots(found.select(F.col("head").alias("a"), F.col("root").alias("b")))
    return (classes.join(counts, "head", "left").join(roots, F.col("head") == F.col("id"), "left")
            .select("label", "embedding", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"), F.coalesce("root", "head").alias("smallest")))


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``embeddings`` table."""
    return vector_duplicates(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
