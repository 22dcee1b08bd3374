"""Connected components of links between rows, found by repeated joins of the link table alone."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapkeep.llm.storage import stored


def component_roots(links: DataFrame) -> DataFrame:
    """Columns ``a``, ``b`` (two linked ids, in any order) to ``id``, ``root``: the smallest id reachable.

    Only ids with a smaller one in reach get a row; every other id is its own root.  Self-links and repeated
    links are allowed.  Each round hangs the larger neighbours of every id onto its smallest neighbour, then the
    smaller ones, until every component is a star; the number of rounds grows with the logarithm of the
    longest path, and no round has more links than the first.
    """
    stars = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = _state(stars)
    while True:
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("of"), F.least("a", "low").alias("low"))
        larger = stars.join(lowest, F.col("b") == F.col("of")).select("a", F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "of")
        smaller = larger.join(lowest, F.col("a") == F.col("of"))
        stars = stored(smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                       .where("a <> b").distinct(), "links")
        before, state = state, _state(stars)
        if state == before:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("root"))


def _state(links: DataFrame) -> tuple:
    """Count and order-free checksum of a link table."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def block_roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric truth table of links between n rows, the smallest row number each row can reach."""
    n = len(linked)
    roots = np.arange(n)
    while True:
        lower = np.minimum(roots, np.where(linked, roots[None, :], n).min(axis=1, initial=n))
        lower = lower[lower]
        if (lower == roots).all():
            return roots
        roots = lower
