"""Nearest vectors by inner product, through a forest of sorted hash strings.

Every tree hashes a vector to a long string of bits, the sides of random hyperplanes it lies on, and keeps the strings
in a sorted array: the vectors that share a prefix lie next to each other.  A query descends each tree to its longest
matching prefix, then ascends in all trees at the same time, one bit at a time, until the subtrees below hold enough
candidates.  These are scored exactly.

The table is dealt over shards of bounded size, each with its own forest; every block of queries visits every shard.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.llm.vectors import matrix, usable

NEIGHBOURS = 20
TREES = 48
BITS = 32
#: Candidates to gather over all trees, repeats included, as a share of the shard.  In tables without clusters, where
#: the nearest vectors are hardly nearer than the rest, this share gives a recall of about 0.95.
EFFORT = 0.9
SHARD_ROWS = 16_384
QUERY_ROWS = 2_048


class HashForest:
    """Sorted arrays of hash strings over one shard's vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS):
        self.vectors, self.bits = vectors, bits
        self.planes = np.random.default_rng(11).normal(size=(trees, vectors.shape[1], bits))
        strings = [self._strings(vectors, tree) for tree in range(trees)]
        self.orders = [np.argsort(s, kind="stable") for s in strings]
        self.strings = [s[o] for s, o in zip(strings, self.orders, strict=True)]

    def _strings(self, vectors: np.ndarray, tree: int) -> np.ndarray:
        return (vectors @ self.planes[tree] > 0) @ (np.int64(1) << np.arange(self.bits)[::-1])

    def candidates(self, queries: np.ndarray, wanted: int) -> list[np.ndarray]:
        """Per query, the rows below the deepest common level whose subtrees hold ``wanted`` rows together."""
        own = [self._strings(queries, tree) for tree in range(len(self.strings))]
        level, open_ = np.zeros(len(queries), np.int64), np.ones(len(queries), bool)
        spans = np.zeros((len(self.strings), 2, len(queries)), np.int64)
        for rest in range(self.bits + 1):  # bits above which the strings must agree no longer
            at = np.flatnonzero(open_)
            for tree, strings in enumerate(self.strings):
                low = own[tree][at] >> rest << rest
                spans[tree][:, at] = np.searchsorted(strings, low), np.searchsorted(strings, low + (1 << rest))
            level[at] = rest
            open_[at] = (spans[:, 1, at] - spans[:, 0, at]).sum(axis=0) < wanted
            if not open_.any():
                break
        found = []
        for q in range(len(queries)):
            seen = np.zeros(len(self.vectors), bool)
            for tree, order in enumerate(self.orders):
                seen[order[spans[tree, 0, q]:spans[tree, 1, q]]] = True
            found.append(np.flatnonzero(seen))
        return found


def _search(rows: pd.DataFrame, neighbours: int, effort: float) -> pd.DataFrame:
    """The nearest rows of one shard for one block of queries, as a list per query."""
    index, queries = rows[~rows["asks"]], rows[rows["asks"]]
    if not len(index) or not len(queries):
        return pd.DataFrame({"query_id": np.zeros(0, np.int64), "near": np.zeros(0, object)})
    index = index.sort_values("vec_id", kind="stable")
    ids, vectors, asked = index["vec_id"].to_numpy(), matrix(index["embedding"]), matrix(queries["embedding"])
    forest = HashForest(vectors)
    few = len(forest.strings) * (neighbours + 1)  # a tree's whole array counts once per tree
    near = []
    for query_id, query, rows_ in zip(queries["vec_id"], asked, forest.candidates(asked, max(few, int(effort * len(ids)))), strict=True):
        rows_ = rows_[ids[rows_] != query_id]
        scores = vectors[rows_] @ query
        if len(rows_) > neighbours:
            least = np.partition(scores, -neighbours)[-neighbours]
            rows_ = rows_[scores >= least - 1e-9 * (1 + abs(least))]  # ties, and what rounding made one
        scores = (vectors[rows_] * query).sum(axis=1)  # the same order of additions for every row
        best = np.lexsort((ids[rows_], -scores))[:neighbours]
        near.append([(float(scores[i]), int(ids[rows_[i]])) for i in best])
    return pd.DataFrame({"query_id": queries["vec_id"].to_numpy(), "near": near})


def nearest_vectors(vectors: DataFrame, is_query, neighbours: int = NEIGHBOURS, effort: float = EFFORT) -> DataFrame:
    """For every row of ``vectors`` where ``is_query`` holds, its ``neighbours`` nearest other rows.

    Takes ``vec_id`` and ``embedding``; other columns are ignored.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id``, ``score``: the inner product in double precision, ties in order of vec_id.  Vectors that are null, zero or
    hold null or non-finite components take no part, and those of different lengths are searched apart.  With fewer other
    rows than ``neighbours``, all are returned.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    found = [_nearest(same, is_query, neighbours, effort) for same in usable(rows)]
    none = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.union, found) if found else none


def _nearest(rows: DataFrame, is_query, neighbours: int, effort: float) -> DataFrame:
    """``nearest_vectors`` among vectors of one length."""
    counts = rows.agg(F.count("*").alias("rows"), F.count_if(is_query).alias("queries")).first()
    shards, blocks = max(1, -(-counts["rows"] // SHARD_ROWS)), max(1, -(-counts["queries"] // QUERY_ROWS))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = rows.select("vec_id", "embedding", deal(shards).alias("shard"), each(blocks).alias("block"), F.lit(False).alias("asks"))
    asked = rows.where(is_query).select("vec_id", "embedding", each(shards).alias("shard"), deal(blocks).alias("block"), F.lit(True).alias("asks"))
    found = index.union(asked).groupBy("shard", "block").applyInPandas(
        lambda part: _search(part, neighbours, effort), "query_id long, near array<struct<score:double,vec_id:long>>")
    best = F.slice(F.array_sort(F.flatten(F.collect_list("near")), lambda a, b: F.when(a["score"] > b["score"], -1)
                                .when(a["score"] < b["score"], 1).when(a["vec_id"] < b["vec_id"], -1)
                                .when(a["vec_id"] > b["vec_id"], 1).otherwise(0)), 1, neighbours)
    return (found.groupBy("query_id").agg(best.alias("near")).select("query_id", F.posexplode("near").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth row of the ``embeddings`` table, among all its rows."""
    return nearest_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
