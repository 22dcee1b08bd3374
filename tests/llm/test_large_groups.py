"""Near-duplicates and vectors where groups are large or of several kinds; the rows are made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from snapkeep.llm import near_duplicates as documents
from snapkeep.llm.components import block_roots
from snapkeep.llm.near_duplicates import near_duplicates, signatures
from snapkeep.llm.nearest_vectors import nearest_vectors
from snapkeep.llm.vector_duplicates import CELL_ROWS, fit_index, vector_duplicates
from snapkeep.llm.vectors import unit


def test_unrelated_large_sets_share_no_coordinate():
    random = np.random.default_rng(2)
    marks = np.concatenate([signatures(random.integers(0, 2**64, 50 * 20_000, np.uint64), np.full(50, 20_000)) for _ in range(30)])
    shared = sum(len(column) - len(np.unique(column)) for column in marks.T)
    assert marks.shape == (1500, 64) and shared == 0


def test_a_family_of_several_blocks_and_unrelated_documents(spark):
    random = np.random.default_rng(4)
    base = [f"b{i}" for i in range(400)]
    rows = [(i, " ".join([*base[:i % 300], f"new{i}", *base[i % 300 + 1:]])) for i in range(320)]
    rows += [(1000 + i, " ".join(f"w{w}" for w in random.integers(0, 50, 60))) for i in range(200)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in found if r["doc_id"] < 1000} == {0}
    assert all(r["kept"] for r in found if r["doc_id"] >= 1000)


def test_collisions_are_counted_before_documents_form_families(spark):
    """Long lists: 160 pages share one of four passages with many others, and each has one near copy."""
    random = np.random.default_rng(8)
    passages = [[f"p{k}_{i}" for i in range(60)] for k in range(4)]
    texts = []
    for i in range(160):
        own = [f"w{w}" for w in random.integers(0, 10**6, 90)]
        texts += [[*passages[i % 4], *own, *passages[(i + 1) % 4]], [*passages[i % 4], *own[:-1], "changed", *passages[(i + 1) % 4]]]
    marks = [signatures(sets, sizes)[0] for sets, sizes in (next(documents.shingle_sets(pa.array([" ".join(t)]))) for t in texts)]
    classes = spark.createDataFrame([(i, m.view(np.int64).tolist()) for i, m in enumerate(marks)], "set_hash long, signature array<long>")
    linked = np.array([(np.array(marks) == m).sum(axis=1) >= documents.MATCHES for m in marks])
    roots, families = block_roots(linked), {}
    for row in documents._families(classes).collect():
        families.setdefault(row["family"], set()).add(row["set_hash"])
    assert max(np.bincount(roots)) < len(texts) / 2
    assert sorted(map(sorted, families.values())) == sorted(np.flatnonzero(roots == r).tolist() for r in np.unique(roots) if (roots == r).sum() > 1)
    found = near_duplicates(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - i % 2 for i in range(len(texts))}


def test_vectors_of_each_length_are_compared_among_their_own(spark):
    rows = [(1, [1.0, 0.0], "a"), (2, [1.0, 0.01], "a"), (3, [1.0, 0.0, 0.0], "a"), (4, [1.0, 0.0, 0.0], "a"), (5, [0.0, 1.0, 0.0], "a"), (6, [1.0], "b"), (7, None, "a")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    links = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_duplicates(table).collect()}
    assert links == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (0, 5), 6: (0, 6), 7: (0, 7)}
    near = {(r["query_id"], r["rank"]): r["vec_id"] for r in nearest_vectors(table, F.col("vec_id").isin(1, 5, 6)).collect()}
    assert near == {(1, 1): 2, (5, 1): 3, (5, 2): 4}


def test_duplicates_over_a_grid_of_cells_equal_brute_force(spark):
    random = np.random.default_rng(6)
    rows = unit(random.normal(size=(CELL_ROWS * 17, 8)))
    assert fit_index(rows[:2000], len(rows)).left.shape[0] == 4
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(rows)], "vec_id long, embedding array<double>, label string")
    linked = rows @ rows.T >= 0.93
    found = vector_duplicates(table).toPandas().sort_values("vec_id")
    want = linked.sum(axis=1) - 1
    assert want.sum() > 500 and found["n_links"].sum() == pytest.approx(want.sum(), rel=0.001)
