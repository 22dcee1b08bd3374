"""Ranked lexical search: the documents that match the words of a query best, over an index stored in shards.

A shard holds the posting lists of a bounded number of terms, in compressed blocks, as one row of the index table.  It is
built and searched by one task on its own, so no posting ever crosses a shuffle; what crosses it are the best hits of each
shard.  A first look at a few shards gives every query a score that its hits must reach in the others.

A term weighs more the fewer documents hold it, and counts for less the longer the document is.  All scores are whole
numbers, so they are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapkeep.llm.block_max import BlockMaxIndex, postings
from snapkeep.llm.storage import stored
from snapkeep.llm.terms import folding
from snapkeep.llm.words import slices, utf8, word_hashes

HITS = 50
#: Terms of all documents in a shard, repeats included; a longer document has a shard of its own.
SHARD_TERMS = 2_000_000
#: Query terms that are searched for in one pass over the index.
PASS_TERMS = 1_000_000
#: A term's share in a score saturates: ``SCALE * tf / (1000 * tf + FLATNESS * length)``, with the length of a document in
#: hundredths of the mean, of which only ``LENGTH_SHARE`` of 100 depend on the document.
SCALE, FLATNESS, LENGTH_SHARE = 1_000_000_000, 20, 50

_INDEX = ("shard long, doc_ids binary, terms binary, starts binary, parts binary, tops binary, lows binary, highs binary, "
          "blocks array<binary>")

#: What a search returns for the items of ``benchmark``, as DuckDB SQL.
RANKED_SEARCH_SQL = """
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term FROM documents),
asked AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                     '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term FROM benchmark),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
whole AS (SELECT count(*) AS n_docs, CAST(sum(n) AS BIGINT) AS n_terms FROM lengths),
occurrences AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
weights AS (
  SELECT term, CAST(floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
  FROM occurrences, whole GROUP BY term, n_docs),
scores AS (
  SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * n_docs) // n_terms)))) AS BIGINT) AS score
  FROM asked JOIN weights USING (term) JOIN occurrences USING (term) JOIN lengths USING (doc_id), whole GROUP BY item_id, doc_id)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""


def _term_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For some texts at a time: the fingerprints of their terms, in order, and how many each text has."""
    data, offsets = utf8(texts)
    fold = np.frombuffer(folding(digits=True), np.uint8)
    for first, after in slices(offsets):
        yield word_hashes(fold[data[offsets[first]:offsets[after]]], offsets[first:after + 1] - offsets[first])


@dataclass(frozen=True)
class SearchIndex:
    """The shards of an index, and the number of documents with a term and of all their terms."""

    shards: DataFrame
    documents: int
    terms: int


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    documents = terms = 0
    for batch in batches:
        for _, counts in _term_hashes(batch.column("text")):
            documents, terms = documents + int((counts > 0).sum()), terms + int(counts.sum())
    yield pa.RecordBatch.from_arrays([pa.array([documents], pa.int64()), pa.array([terms], pa.int64())], ["documents", "terms"])


def _shard(number: int, ids: list, hashes: list, counts: list, documents: int, terms: int) -> pa.RecordBatch:
    ids, lengths = np.concatenate(ids), np.concatenate(counts)
    found, rows, tf = postings(np.concatenate(hashes), lengths)
    mean = (100 - LENGTH_SHARE) + LENGTH_SHARE * lengths * documents // terms
    index = BlockMaxIndex.build(found, rows, (SCALE * tf // (1000 * tf + FLATNESS * mean[rows])).astype(np.int32), len(ids))
    columns = [ids, index.terms, index.starts, index.parts, index.tops, index.lows, index.highs]
    return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *(pa.array([c.tobytes()], pa.binary()) for c in columns),
                                       pa.array([index.blocks], pa.list_(pa.binary()))], [c.split()[0] for c in _INDEX.split(", ")])


def index_documents(docs: DataFrame, shard_terms: int = SHARD_TERMS) -> SearchIndex:
    """Index the whole texts of ``docs`` (``doc_id``, ``text``; other columns are ignored) and store the index.

    Documents without text or terms can't be found and don't count; rows without ``doc_id`` are left out.  Repeated rows are
    documents of their own.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    total = texts.select("text").mapInArrow(_sizes, "documents long, terms long").agg(
        F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes, counts, number = [], [], [], None
        for batch in batches:
            done, names = 0, batch.column("doc_id").to_numpy()
            number = batch.column("task")[0].as_py() << 32 if number is None and len(batch) else number
            for terms, lengths in _term_hashes(batch.column("text")):
                if ids and sum(map(len, hashes)) + len(terms) > shard_terms:
                    yield _shard(number, ids, hashes, counts, *total)
                    ids, hashes, counts, number = [], [], [], number + 1
                ids.append(names[done:done + len(lengths)])
                hashes.append(terms)
                counts.append(lengths)
                done += len(lengths)
        if total[1] and sum(map(len, hashes)):
            yield _shard(number, ids, hashes, counts, *total)

    shards = texts.withColumn("task", F.spark_partition_id()).mapInArrow(build, _INDEX)
    return SearchIndex(stored(shards, "search-index"), *total)


def _open_shard(row: dict) -> tuple[np.ndarray, BlockMaxIndex]:
    ids, starts, parts = (np.frombuffer(row[c], np.int64) for c in ("doc_ids", "starts", "parts"))
    return ids, BlockMaxIndex(len(ids), np.frombuffer(row["terms"], np.uint64), starts, parts, np.frombuffer(row["tops"], np.int32),
                              np.frombuffer(row["lows"], np.uint32), np.frombuffer(row["highs"], np.uint32), row["blocks"], "<i4")


def _document_frequencies(shards: DataFrame, asked: np.ndarray) -> np.ndarray:
    """The number of documents that hold each of the ``asked`` terms, which are sorted."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(asked), np.int64)
        for batch in batches:
            for terms, starts in zip(batch.column("terms"), batch.column("starts"), strict=True):
                terms, sizes = np.frombuffer(terms.as_py(), np.uint64), np.diff(np.frombuffer(starts.as_py(), np.int64))
                at = np.minimum(np.searchsorted(terms, asked), len(terms) - 1)
                found += np.where(terms[at] == asked, sizes[at], 0)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], ["at", "n"])

    rows = shards.select("terms", "starts").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(len(asked), np.int64)
    total[rows["at"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return total


def _best(hits: DataFrame, wanted: int) -> DataFrame:
    """Hits with their rank in each item, down to ``wanted``."""
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def _search_pass(index: SearchIndex, asked: DataFrame, wanted: int) -> DataFrame:
    """The best hits of every shard for items with a bounded number of terms."""
    rows = asked.toPandas().sort_values(["item_id", "term"])
    hashes, at = np.unique(rows["term"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
    held = _document_frequencies(index.shards, hashes)
    weights = np.floor(1000 * np.log((2 * index.documents + 2) / (2 * held + 1))).astype(np.int64)
    useful = ((held > 0) & (weights > 0))[at]
    at, names = at[useful], rows["item_id"].to_numpy(np.int64)[useful]
    items, starts = np.unique(names, return_index=True)
    terms = np.split(at, starts[1:]) if len(items) else []

    def search(least: dict[int, int]):
        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    ids, shard = _open_shard(batch.slice(i, 1).to_pylist()[0])
                    hits = []
                    for item, mine in zip(items.tolist(), terms, strict=True):
                        found, scores = shard.search(hashes[mine], weights[mine], wanted, least.get(item, 0))
                        best = np.lexsort((ids[found], -scores))[:wanted]
                        hits.append((np.full(len(best), item), ids[found[best]], scores[best]))
                    if hits:
                        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*hits, strict=True)], ["item_id", "doc_id", "score"])
        return each

    schema = "item_id long, doc_id long, score long"
    first_look = index.shards.where(F.col("shard") < 1 << 32).mapInArrow(search({}), schema)
    least = {row["item_id"]: row["score"] for row in _best(first_look, wanted).where(F.col("rank") == wanted).collect()}
    return index.shards.mapInArrow(search(least), schema)


def search_documents(index: SearchIndex, items: DataFrame, wanted: int = HITS, pass_terms: int = PASS_TERMS) -> DataFrame:
    """The ``wanted`` highest-scoring documents for the text of every item (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, which is above zero; equal scores are in order of
    ``doc_id``.  An item finds fewer if no more documents score.  The texts of rows with the same ``item_id`` are one query;
    every term counts once.  Items without text, terms or ``item_id`` find nothing.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for terms, counts in _term_hashes(batch.column("text")):
                of = np.repeat(batch.column("item_id").to_numpy()[done:done + len(counts)], counts)
                yield pa.RecordBatch.from_arrays([pa.array(of, pa.int64()), pa.array(terms.view(np.int64))], ["item_id", "term"])
                done += len(counts)

    known = items.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
    asked = stored(known.mapInArrow(split, "item_id long, term long").distinct(), "search-terms")
    passes = max(1, -(-asked.count() // pass_terms))
    hits = None
    for i in range(passes):
        found = _search_pass(index, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i), wanted)
        hits = found if hits is None else hits.union(found)
    return _best(hits, wanted).select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents of the whole ``documents`` table that match each ``benchmark`` item best."""
    index = index_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return search_documents(index, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
