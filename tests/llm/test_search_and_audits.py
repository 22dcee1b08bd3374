"""Ranked search, the audit of sources, and toxicity: against SQL, brute force and held-out labels; the rows are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapkeep.llm.block_max import BlockMaxIndex
from snapkeep.llm.ranked_search import RANKED_SEARCH_SQL, benchmark_documents, index_documents, search_documents
from snapkeep.llm.source_divergence import SOURCE_DIVERGENCE_SQL, document_source_divergence, source_divergence
from snapkeep.llm.terms import PIECE_BYTES, text_terms
from snapkeep.llm.toxicity import document_toxicity, fit_toxicity, score_toxicity
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_search_and_audit_equal_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert assert_same_rows(benchmark_documents(spark, path), RANKED_SEARCH_SQL, path) > 0
    assert assert_same_rows(document_source_divergence(spark, path), SOURCE_DIVERGENCE_SQL, path) > 0


@pytest.mark.parametrize("kind", ["i4", "f8"])
def test_block_max_search_equals_brute_force(kind):
    random = np.random.default_rng(3)
    dense = random.integers(1, 1000, (60, 3000)) * (random.random((60, 3000)) < np.r_[0.001, 0.9, random.random(58) ** 3][:, None])
    terms, rows = np.nonzero(dense)
    values = dense[terms, rows].astype(kind)
    index = BlockMaxIndex.build(terms.astype(np.uint64) * np.uint64(7), rows, values, 3000)
    kept_closed = 0
    for _ in range(40):
        index.opened.clear()
        asked = random.choice(60, 12, replace=False)
        weights = (random.integers(1, 100, 12) ** 3).astype("i8" if kind == "i4" else "f8")
        want = weights @ dense[asked]
        found, sums = index.search(np.append(asked, 99).astype(np.uint64) * np.uint64(7), np.append(weights, weights[:1]), 10)
        least = np.sort(want)[-10]
        assert sorted(found.tolist()) == np.flatnonzero((want >= least) & (want > 0)).tolist()
        np.testing.assert_allclose(sums, want[found])
        kept_closed += len(index.opened) < len(index.blocks) * 12 // 60
    assert kept_closed


def test_search_over_many_shards_and_passes(spark):
    words = np.random.default_rng(5).zipf(1.3, (400, 30)) % 300
    rows = [(i, " ".join(f"W{w}" for w in line), i) for i, line in enumerate(words)]
    rows += [(7, rows[7][1], 0), (900, None, 0), (901, " . ", 0), (None, "w1", 0), (902, "w1 " * 3000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank int").repartition(3)
    items = spark.createDataFrame([(1, "w1 W2, w3"), (2, "w250 w1 w1"), (2, "w9"), (3, None), (4, "unheard"), (None, "w1")], "item_id long, text string")
    whole = search_documents(index_documents(docs), items, 20).collect()
    parts = search_documents(index_documents(docs, shard_terms=700), items, 20, pass_terms=2).collect()
    assert sorted(whole) == sorted(parts) and {r["item_id"] for r in whole} == {1, 2}
    assert sorted(r["rank"] for r in whole) == sorted([*range(1, 21)] * 2)
    none = docs.where("false")
    assert search_documents(index_documents(none), items).count() == 0 == search_documents(index_documents(docs), items.where("false")).count()


def test_audit_of_repeated_texts_and_sources_without_terms(spark):
    rows = [("xx", "a", "One two")] * 40 + [("xx", "b", "two THREE two")] * 35 + [("xx", "b", "one two"), ("xx", None, "12"), (None, "a", None), (None, "b", "rare")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("value", F.lit(1))
    found = {(r["lang"], r["source"], r["part"], r["item"]): (r["value"], r["rank"]) for r in source_divergence(docs).collect()}
    count = {"a": {"one": 40, "two": 40, "three": 0}, "b": {"one": 1, "two": 71, "three": 35}, "": {"one": 0, "two": 0, "three": 0}}
    p = {s: {t: 1 + 10**9 * (n + 5) // (sum(c.values()) + 15) for t, n in c.items()} for s, c in count.items()}
    whole = {t: sum(c[t] for c in count.values()) for t in count["a"]}
    q = {t: 1 + 10**9 * (n + 5) // (sum(whole.values()) + 15) for t, n in whole.items()}
    for s in p:
        for other in set(p) - {s}:
            assert found["xx", s, "pair", other][0] == sum(abs(p[s][t] - p[other][t]) for t in q)
        assert {k[3]: v[0] for k, v in found.items() if k[:3] == ("xx", s, "term")} == {t: p[s][t] - q[t] for t in q if count[s][t] and p[s][t] > q[t]}
    assert found["", "a", "pair", "b"] == (0, 1)
    assert source_divergence(docs.where("false")).count() == 0


def test_long_texts_are_split_into_whole_terms():
    text = "abc1 Öl;" * (PIECE_BYTES // 5)
    pieces = list(text_terms(text, digits=False))
    assert len(pieces) > 1 and [w for piece in pieces for w in piece] == ["abc".encode(), "Öl".encode()] * (PIECE_BYTES // 5)


def _toxic_rows(n: int) -> list:
    """Made-up texts of random words; every fifth is labelled toxic and holds one of three made-up insults."""
    random = np.random.default_rng(8)
    return [(i, " ".join([*(f"w{w}" for w in random.integers(0, 500, 40)), *([f"{random.choice(['gromp', 'blatch', 'snuv'])}{random.choice(['', 'er', 'ish'])}"] * (i % 5 == 0))]),
             int(i % 5 == 0)) for i in range(n)]


def test_toxicity_of_texts_that_no_example_holds(spark):
    rows = _toxic_rows(600)
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic").where("doc_id < 400"))
    odd = spark.createDataFrame([(1000, None, 0), (1001, "", 0), (1002, "w1 " * 500_000 + "GROMPING gromp", 1), (None, "gromp gromp", 1)], table.schema)
    more = table.where("doc_id >= 400").union(odd).withColumn("toxicity", F.lit("replaced"))
    found = score_toxicity(more, model).collect()
    assert len(found) == 204 and all(0 <= r["toxicity"] <= 1 for r in found)
    assert all((r["toxicity"] >= 0.3) == bool(r["toxic"]) for r in found)
    toxic = {i for i, _, y in rows[:400] if y}
    assert all(r["toxic_examples"] and set(r["toxic_examples"]) <= toxic for r in found if r["toxic"])
    nothing = fit_toxicity(table.where("false").select("doc_id", "text"), table.select("doc_id", "toxic").where("false"))
    assert {r["toxicity"] for r in score_toxicity(more, nothing).collect()} == {0.5}


def test_neighbours_have_the_highest_cosines(spark):
    table = spark.createDataFrame(_toxic_rows(500), "doc_id long, text string, toxic int")
    model = fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    dense = np.zeros((len(model.total), len(model.weights) + 1))
    counts = {model.counts(text) for _, text, _ in _toxic_rows(500)} - {()}
    for row, one in enumerate(sorted(counts)):
        terms, parts = model.vector(one)
        dense[row, terms.astype(int)] = parts
    for one in sorted(counts):
        terms, parts = model.vector(one)
        query = np.zeros(dense.shape[1])
        query[terms.astype(int)] = parts
        _, cosines = model.index.search(terms, parts, 5)
        want = np.sort(dense @ query)[::-1][:5]
        np.testing.assert_allclose(np.sort(cosines)[::-1][:5], want[want > 0])


def test_toxicity_never_learns_from_held_out_labels(spark, sf001, tmp_path):
    found = document_toxicity(spark, sf001).drop("toxic_examples")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    spark.read.parquet(f"{sf001}/documents.parquet").write.parquet(f"{tmp_path}/documents.parquet")
    labels.withColumn("toxic", F.when(held, 1 - F.col("toxic")).otherwise(F.col("toxic"))).write.parquet(f"{tmp_path}/labels.parquet")
    again = document_toxicity(spark, str(tmp_path)).drop("toxic_examples")
    assert found.exceptAll(again).count() == 0 and found.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    judged = found.join(labels, "doc_id").where("held_out")
    assert judged.where("predicted = toxic").count() >= 0.9 * judged.count()
