"""How the words of each source differ from those of its language's other sources.

Equal texts are collapsed first: per language and text, how many documents of each source hold it.  A text is then split into
terms once, and its terms count as often as the text occurs.  Two sources are compared by the terms that both hold; what the
others add follows from how often each number of occurrences comes up in a source, so no pair of sources goes through the
whole vocabulary.  All counts and sums are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapkeep.llm.storage import stored
from snapkeep.llm.terms import text_terms

#: A language's vocabulary: the terms that at least so many of its documents hold.
LEAST_DOCUMENTS = 30
#: Terms listed for each source, most over-represented first.
TOP_TERMS = 50
#: Shares are whole numbers of billionths, and every term counts as if it occurred five times more.
SCALE, EXTRA = 1_000_000_000, 5
#: Counters of terms that a task holds before it passes them on.
HELD_TERMS = 400_000

#: The audit of the ``documents`` table, as DuckDB SQL.
SOURCE_DIVERGENCE_SQL = """
WITH docs AS (SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents),
words AS (
  SELECT id, lang, source, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                     '[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term FROM docs),
vocabulary AS (SELECT lang, term, count(*) AS whole FROM words GROUP BY lang, term HAVING count(DISTINCT id) >= 30),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
  SELECT s.lang, s.source, v.term, v.whole, coalesce(n, 0) AS n
  FROM sources s JOIN vocabulary v USING (lang) LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL) USING (lang, source, term)),
sizes AS (SELECT lang, source, sum(n) AS n_all, sum(whole) AS whole_all, count(*) AS v FROM counts GROUP BY lang, source),
shares AS (
  SELECT lang, source, term, n, 1 + (1000000000 * (n + 5)) // (n_all + 5 * v) AS p, 1 + (1000000000 * (whole + 5)) // (whole_all + 5 * v) AS q
  FROM counts JOIN sizes USING (lang, source)),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN (SELECT x.lang, x.source, y.source AS other, sum(abs(x.p - y.p)) AS value FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term
             GROUP BY ALL) d ON d.lang = a.lang AND d.source = a.source AND d.other = b.source
  UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS INTEGER) AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
"""


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, source and term: occurrences, and documents with the term; a group may be spread over several rows."""
    names = ["lang", "source", "term", "n", "documents"]
    counts, documents, held = defaultdict(Counter), defaultdict(Counter), 0

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            among = documents[lang, source]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array([source] * len(found), pa.string()),
                                              pa.array([t.decode() for t in found], pa.string()), pa.array(found.values(), pa.int64()),
                                              pa.array([among[t] for t in found], pa.int64())], names)
        counts.clear()
        documents.clear()

    for batch in batches:
        for lang, text, copies in zip(*(batch.column(name) for name in ("lang", "text", "copies")), strict=True):
            lang, copies, once = lang.as_py(), copies.as_py(), Counter()
            if len(copies) == 1 and copies[0]["n"] == 1:  # most texts: count them where the sums are
                total, seen = counts[lang, copies[0]["source"]], set()
                held -= len(total)
                for terms in text_terms(text.as_py(), digits=False):
                    total.update(terms)
                    seen.update(terms)
                documents[lang, copies[0]["source"]].update(seen)
                held += len(total)
            else:
                for terms in text_terms(text.as_py(), digits=False):
                    once.update(terms)
                for group in copies:
                    total, times = counts[lang, group["source"]], group["n"]
                    held -= len(total)
                    total.update({term: n * times for term, n in once.items()})
                    documents[lang, group["source"]].update(dict.fromkeys(once, times))
                    held += len(total)
            if held > HELD_TERMS:
                yield from rows()
                held = 0
    yield from rows()


def _share(n: Column, total: Column, terms: Column) -> Column:
    """A term's share in billionths, in decimals wide enough for any count."""
    wide = lambda c: c.cast("decimal(18,0)")
    top, size = F.lit(SCALE).cast("decimal(10,0)") * wide(n + EXTRA), wide(total + EXTRA * terms)
    return (1 + F.call_function("div", top, size)).cast("long")


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of ``docs`` (``lang``, ``source``, ``text``; other columns are ignored) within each language.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, highest value first, then by item).
    ``part`` is ``pair`` for the distance to every other source of the language, summed over its vocabulary, and ``term`` for
    the ``top_terms`` terms that a source uses more than its language does.  Null counts as ''.  Sources without terms are
    compared too; in a language without a vocabulary all distances are 0.  Every row is a document, also a repeated one.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    marked = rows.withColumn("mark", F.unhex(F.sha2("text", 256)))  # so that only one of equal texts is moved
    copies = (marked.groupBy("lang", "mark", "source").agg(F.count("*").alias("n"))
              .groupBy("lang", "mark").agg(F.collect_list(F.struct("source", "n")).alias("copies")))
    texts = marked.where("text <> ''").groupBy("lang", "mark").agg(F.first("text").alias("text")).join(copies, ["lang", "mark"])
    found = texts.select("lang", "text", "copies").mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
    # Tasks have added up their own counts already; all that is left of a term meets in one place, whatever its source.
    counts = found.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    term = Window.partitionBy("lang", "term")
    kept = stored(counts.select("lang", "source", "term", "n", F.sum("n").over(term).alias("whole"), F.sum("documents").over(term).alias("documents"))
                  .where(F.col("documents") >= least_documents).drop("documents"), "source-vocabulary")
    # Per source: its occurrences, those of the language, and the size of the vocabulary; one row per source.
    langs = kept.select("lang", "term", "whole").distinct().groupBy("lang").agg(F.sum("whole").alias("whole_all"), F.count("*").alias("terms"))
    sources = (rows.select("lang", "source").distinct().join(kept.groupBy("lang", "source").agg(F.sum("n").alias("n_all")), ["lang", "source"], "left")
               .join(langs, "lang", "left").fillna(0, ["n_all", "whole_all", "terms"]))
    none = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("n_all"), F.col("terms"))).otherwise(0)
    sources = stored(sources.withColumn("none", none), "sources")
    shares = kept.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "n", "none", _share(F.col("n"), F.col("n_all"), F.col("terms")).alias("p"),
        _share(F.col("whole"), F.col("whole_all"), F.col("terms")).alias("q"))
    pairs = _distances(shares, sources)
    over = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = lambda part: part.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).union(ranked(over).where(F.col("rank") <= top_terms))


def _distances(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """The summed difference of shares for every two sources of a language.

    With u and v for what a term without occurrences gives the two sources, the sum is the same as |u - v| for the whole
    vocabulary, plus |p - v| - |u - v| for every term that one of them holds, plus a correction for terms that both hold.
    """
    other = sources.select("lang", F.col("source").alias("item"), F.col("none").alias("v"))
    ordered = [F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item")]
    whole = (sources.join(other, "lang").where("source < item")
             .select("lang", "source", "item", (F.abs(F.col("none") - F.col("v")) * F.col("terms")).alias("value")))
    # Few different shares stand for all the terms of a source.
    alone = (shares.groupBy("lang", "source", "none", "p").agg(F.count("*").alias("held")).join(other, "lang").where("source <> item")
             .select("lang", *ordered, ((F.abs(F.col("p") - F.col("v")) - F.abs(F.col("none") - F.col("v"))) * F.col("held")).alias("value")))
    holders = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "p", "none"))).alias("held_by"))
    first = holders.where(F.size("held_by") > 1).select("lang", "held_by", F.posexplode("held_by").alias("at", "a"))
    a, b = (lambda field: F.col("a")[field]), (lambda field: F.col("b")[field])
    both = (first.select("lang", "a", F.explode(F.slice("held_by", F.col("at") + 2, F.size("held_by"))).alias("b"))
            .select("lang", a("source").alias("source"), b("source").alias("item"),
                    (F.abs(a("p") - b("p")) - F.abs(a("p") - b("none")) - F.abs(a("none") - b("p")) + F.abs(a("none") - b("none"))).alias("value"))
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    sums = whole.union(alone).union(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    sides = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    return sums.select("lang", "value", F.explode(sides).alias("pair")).select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value")


def document_source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of all sources in the whole ``documents`` table."""
    return source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
