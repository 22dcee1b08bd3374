"""Near-duplicate documents: MinHash signatures joined through an inverted index of their coordinates.

Every document is posted under each (coordinate, value) pair of its signature.  Two documents whose word shingles
overlap enough agree on at least ``MATCHES`` of the ``COORDINATES`` values, hence:

* a document that shares fewer values than that with all others together is skipped;
* of the others only a prefix of postings counts, the rarest ``COORDINATES - MATCHES + 1``: two documents that
  agree often enough must meet in one of them, and values that half the corpus shares are never merged.

The collisions of the pairs that meet in a short list are counted, and pairs with enough of them are retained.  A long
list would make too many pairs: its documents are kept together at first, and if they fill more than one block, their
collisions are counted in blocks of signatures.  So families hold what enough collisions connect, however many documents
share a passage.  Inside a family the pairs are confirmed on the full shingle sets.  Blocks return a spanning tree of their links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.llm.components import block_roots, component_roots
from snapkeep.llm.storage import stored
from snapkeep.llm.words import firsts, mix, rolling, slices, utf8, word_hashes

SHINGLE_WORDS = 5
#: Two documents are linked if 100 * shared shingles >= PERCENT * all their shingles.
PERCENT = 75
COORDINATES = 64
#: At 75 % overlap the matches are binomial with mean 48; fewer than 32 come up once in 100,000 pairs.
MATCHES = 32
#: Documents of the longest posting list whose pairs are counted one by one.
SHORT_LIST = 16
#: Signatures per side of a block in which the collisions of longer lists are counted.
SIGNATURE_ROWS = 512
#: Documents of a family per side of a block that is confirmed on full sets.
BLOCK_ROWS = 128

_STEPS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def text_key() -> Column:
    """With ``doc_id``, what a row is known by: rows of one doc_id are repeats only if their texts are equal."""
    return F.xxhash64("text").alias("text_key")


def shingle_sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For some texts at a time: their distinct shingle fingerprints, sorted and end to end, and the set sizes.

    A text with fewer words than a shingle has its whole word sequence as its only one; one without words has none.
    """
    data, offsets = utf8(texts)
    for first, after in slices(offsets):
        words, counts = word_hashes(data[offsets[first]:offsets[after]], offsets[first:after + 1] - offsets[first])
        starts, sets = firsts(counts), []
        runs = rolling(words, SHINGLE_WORDS)
        for start, n in zip(starts.tolist(), counts.tolist(), strict=False):
            if n >= SHINGLE_WORDS:
                sets.append(np.unique(runs[start:start + n - SHINGLE_WORDS + 1]))
            else:
                sets.append(rolling(words[start:start + n], n) if n else words[:0])
        yield np.concatenate(sets), np.array([len(s) for s in sets])


def signatures(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The smallest value of each set under ``COORDINATES`` hash functions, spread over 64 bits; zeros for an empty set.

    Unrelated sets share a value once in 2**64 times, in the same coordinate or in two, so a value also tells its coordinate.
    """
    found = np.zeros((len(sizes), COORDINATES), np.uint64)
    filled = np.flatnonzero(sizes)
    if len(filled):
        starts = firsts(sizes[filled])[:-1]
        for k, step in enumerate(_STEPS):
            found[filled, k] = mix(np.minimum.reduceat(shingles * step, starts))
    return found


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for shingles, sizes in shingle_sets(batch.column("text")):
            starts = firsts(sizes)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)))])
            set_hash = mix(sums[starts[1:]] - sums[starts[:-1]] + mix(sizes.astype(np.uint64)))
            found = signatures(shingles, sizes)
            yield pa.RecordBatch.from_arrays([
                *(batch.column(name).slice(done, len(sizes)) for name in ("doc_id", "text_key")), pa.array(sizes, pa.int64()),
                pa.array(set_hash.view(np.int64)),
                pa.ListArray.from_arrays(np.arange(0, found.size + 1, COORDINATES, dtype=np.int32), found.view(np.int64).ravel()),
            ], ["doc_id", "text_key", "n_shingles", "set_hash", "signature"])
            done += len(sizes)


def _groups(links: DataFrame) -> DataFrame:
    """``set_hash``, ``family`` of all classes that links connect."""
    stars = component_roots(links)
    return stars.select(F.col("id").alias("set_hash"), F.col("root").alias("family")).union(stars.select("root", "root").distinct())


def _prefixes(classes: DataFrame) -> DataFrame:
    """``set_hash``, ``posting``: the rarest values of each class that shares enough of them with others."""
    postings = classes.select("set_hash", F.explode("signature").alias("posting"))
    lists = postings.groupBy("posting").agg(F.count("*").alias("size")).where("size > 1")
    shared = postings.join(lists, "posting").groupBy("set_hash").agg(F.sort_array(F.collect_list(F.struct("size", "posting"))).alias("lists"))
    return shared.where(F.size("lists") >= MATCHES).select(
        "set_hash", F.explode(F.slice("lists.posting", F.lit(1), F.size("lists") - (MATCHES - 1))).alias("posting"))


def _families(classes: DataFrame) -> DataFrame:
    """``set_hash``, ``family`` of classes to compare; families of more than one block are connected by enough collisions."""
    met = stored(_prefixes(classes), "postings")
    lists = met.groupBy("posting").agg(F.min("set_hash").alias("head"), F.count("*").alias("size")).where("size > 1")
    listed = met.join(lists, "posting")
    short = listed.where(F.col("size") <= SHORT_LIST)
    pairs = (short.select("posting", F.col("set_hash").alias("a")).join(short.select("posting", F.col("set_hash").alias("b")), "posting")
             .where("a < b").select("a", "b").distinct())
    for side in "ab":
        pairs = pairs.join(classes.select(F.col("set_hash").alias(side), F.col("signature").alias(f"{side}_values")), side)
    counted = pairs.where(F.size(F.array_intersect("a_values", "b_values")) >= MATCHES).select("a", "b")
    kept_together = listed.where(F.col("size") > SHORT_LIST).select(F.col("set_hash").alias("a"), F.col("head").alias("b"))
    return _split_by_collisions(_groups(counted.union(kept_together)), classes)


def _split_by_collisions(families: DataFrame, classes: DataFrame) -> DataFrame:
    """Families of more than one block, split into the parts that enough collisions connect; smaller ones as they are."""
    sized = families.join(families.groupBy("family").agg(F.count("*").alias("size")), "family")
    large = (sized.where(F.col("size") > BLOCK_ROWS).withColumn("chunks", F.ceil(F.col("size") / SIGNATURE_ROWS).cast("int"))
             .join(classes.select("set_hash", "signature"), "set_hash"))
    counted = (_blocks(large.select("family", "chunks", "set_hash", "signature"), "set_hash")
               .groupBy("family", "low", "high").applyInPandas(_count_collisions, "a long, b long"))
    return sized.where(F.col("size") <= BLOCK_ROWS).select("set_hash", "family").union(_groups(counted))


def _blocks(members: DataFrame, *key: str) -> DataFrame:
    """Deal each family's members into its number of ``chunks``, and copy them to every pair of chunks, ``low`` and ``high``."""
    own = F.pmod(F.xxhash64(*key), "chunks").cast("int")
    return (members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
            .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("own", "other", "chunks"))


def _count_collisions(rows: pd.DataFrame) -> pd.DataFrame:
    """Classes of one block with enough collisions, as a spanning tree."""
    ids, marks = rows["set_hash"].to_numpy(), np.stack(rows["signature"].to_list())
    roots = block_roots(np.stack([(marks == own).sum(axis=1) >= MATCHES for own in marks]))
    hung = np.flatnonzero(roots != np.arange(len(roots)))
    return pd.DataFrame({"a": ids[hung], "b": ids[roots[hung]]})


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for shingles, sizes in shingle_sets(batch.column("text")):
            rows = batch.slice(done, len(sizes))
            starts = (firsts(sizes) * 8).astype(np.int64)
            sets = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(starts), pa.py_buffer(shingles)])
            names = ["doc_id", "text_key", "family", "chunks"]
            yield pa.RecordBatch.from_arrays([*map(rows.column, names), sets.cast(pa.binary())], [*names, "shingles"])
            done += len(sizes)


def _confirm(rows: pd.DataFrame) -> pd.DataFrame:
    """Links within one block of a family, as a spanning tree."""
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    ids, keys, sizes = rows["doc_id"].to_numpy(), rows["text_key"].to_numpy(), np.array([len(s) for s in sets])
    everything = np.concatenate(sets)
    marks = signatures(everything, sizes)
    order = np.argsort(everything, kind="stable")
    values, owners = everything[order], np.repeat(np.arange(len(sets)), sizes)[order]
    linked = np.zeros((len(sets), len(sets)), bool)
    for i, own in enumerate(sets):
        matches = (marks[i + 1:] == marks[i]).sum(axis=1) >= MATCHES
        if matches.any():
            first, after = np.searchsorted(values, own), np.searchsorted(values, own, "right")
            n = after - first
            at = np.repeat(first - firsts(n)[:-1], n) + np.arange(n.sum())
            shared = np.bincount(owners[at], minlength=len(sets))[i + 1:]
            linked[i, i + 1:] = matches & (100 * shared >= PERCENT * (sizes[i] + sizes[i + 1:] - shared))
    roots = block_roots(linked | linked.T)
    hung = np.flatnonzero(roots != np.arange(len(roots)))
    return pd.DataFrame({"a": ids[hung], "a_key": keys[hung], "b": ids[roots[hung]], "b_key": keys[roots[hung]]})


def _links(docs: DataFrame, families: DataFrame) -> DataFrame:
    """Linked rows ``a`` and ``b``, each as a pair of doc_id and text key."""
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("chunks"))
    members = families.join(sizes, "family")
    # Members grow with the corpus, so the texts are always dealt out to them, whatever a small table would allow.
    sets = docs.join(members.hint("merge"), ["doc_id", "text_key"]).select("doc_id", "text_key", "family", "chunks", "text").mapInArrow(
        _with_sets, "doc_id long, text_key long, family long, chunks int, shingles binary")
    found = _blocks(sets, "doc_id", "text_key").groupBy("family", "low", "high").applyInPandas(_confirm, "a long, a_key long, b long, b_key long")
    return found.select(*(F.struct(F.col(x).alias("doc_id"), F.col(f"{x}_key").alias("text_key")).alias(x) for x in "ab"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the near-duplicates among ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns one row per document: ``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` (the smallest doc_id reachable
    over links) and ``kept`` (whether it is that document).  Null and empty texts have no shingles and are linked with
    nothing.  Rows with a null ``doc_id`` stay alone, with a null component, and are kept.  Repeated rows of one
    doc_id count as one document when their texts are equal, and else as documents of their own, in order of ``text_key``.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_key(), "text")
    sketches = stored(texts.mapInArrow(
        _sketch, "doc_id long, text_key long, n_shingles long, set_hash long, signature array<long>"), "signatures")
    row = F.struct("doc_id", "text_key")
    known = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = known.groupBy("set_hash", "n_shingles").agg(F.min(row).alias("head"))
    heads = stored(known.join(classes.select("head.*"), ["doc_id", "text_key"], "left_semi")
                   .select("doc_id", "text_key", "set_hash", "signature").dropDuplicates(["doc_id", "text_key"]), "classes")
    families = _families(heads).join(heads.select("set_hash", "doc_id", "text_key"), "set_hash")
    roots = component_roots(_links(texts, families))
    placed = (sketches.select("doc_id", "text_key", "n_shingles", "set_hash").join(classes, ["set_hash", "n_shingles"], "left")
              .join(roots, F.col("head") == F.col("id"), "left"))
    own = F.when(F.col("doc_id").isNotNull(), row)
    component = F.coalesce("root", "head", own)
    return placed.select("doc_id", "text_key", "n_shingles", component["doc_id"].alias("component_id"),
                         F.coalesce(component == own, F.lit(True)).alias("kept"))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("text_key")
