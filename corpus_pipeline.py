"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written to shared storage and read again as the next
one's ``docs``.  The stages before packing only drop documents; their columns stay those of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapkeep.llm.language import UNKNOWN, identify_languages, learn_languages
from snapkeep.llm.near_duplicates import near_duplicates, text_key
from snapkeep.llm.packing import pack_documents
from snapkeep.llm.quality import fit_quality, score_quality
from snapkeep.llm.storage import stored

#: Texts less likely good than this go.
LEAST_QUALITY = 0.5
#: Texts go if no language has this share of their letters.
LEAST_LANGUAGE_SHARE = 0.5


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is like those labelled good."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).where(F.col("quality_score") >= LEAST_QUALITY).select(docs.columns)


def texts_in_one_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are mostly in one of the languages that the documents name; texts without letters go.

    If no document names a language, there is none to tell apart, and every text with letters stays.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= LEAST_LANGUAGE_SHARE)).select(docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near-duplicates; of rows with the same doc_id and text, one stays."""
    row = ["doc_id", "text_key"]
    kept = near_duplicates(docs).where("kept").select(row)
    found = docs.select("*", text_key()).join(kept, row, "left_semi").dropDuplicates(row)
    return found.select(docs.columns).union(docs.where("doc_id is null"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_texts),
    ("language identification", texts_in_one_language),
    ("near-duplicate removal", distinct_texts),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
