"""The methods of the corpus models against plain versions of them, on rows made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapkeep.llm import language, language_model, quality


def best_path(scores, penalty):
    """Highest total over all sequences, one word and one language at a time."""
    totals = list(scores[0])
    for row in scores[1:]:
        totals = [row[k] + max(t - penalty * (j != k) for j, t in enumerate(totals)) for k in range(len(row))]
    return max(totals)


def test_traced_languages_are_a_best_path_of_each_text():
    r = np.random.default_rng(3)
    counts = np.array([5, 0, 1, 40, 2, 0, 17])
    scores = r.normal(size=(counts.sum(), 4)).astype(np.float32) * 3
    found, start = language.trace(scores, counts, 2.0), 0
    for n in counts[counts > 0]:
        own, path = scores[start:start + n].astype(float), found[start:start + n]
        total = own[np.arange(n), path].sum() - 2.0 * (path[1:] != path[:-1]).sum()
        assert total == pytest.approx(best_path(own, 2.0), abs=1e-3)
        start += n


def test_text_probabilities_equal_plain_interpolation(spark, monkeypatch):
    r, fitted, fit = random.Random(4), [], language_model.fit_mixture
    monkeypatch.setattr(language_model, "fit_mixture", lambda *args: fitted.append(fit(*args)) or fitted[-1])
    rows = [" ".join(r.choice("abcdefgh") for _ in range(r.randint(0, 30))) for _ in range(90)]
    docs = spark.createDataFrame([*enumerate(rows)], "doc_id long, text string").coalesce(1)
    found = {x["doc_id"]: x["score"] for x in language_model.score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    texts = [[*t.split(), "\0"] for t in rows]
    words = Counter(w for i, t in enumerate(texts) if i % 3 for w in t)
    pairs = Counter(p for i, t in enumerate(texts) if i % 3 for p in zip(["\0", *t], t))
    for i, text in enumerate(texts):
        total = 0.0
        for before, word in zip(["\0", *text], text):
            a, b, c = fitted[0].weights[words[before].bit_length()]
            total += np.log10(a * pairs[before, word] / max(1, words[before]) + b * words[word] / sum(words.values()) + c / (len(words) + 1))
        assert found[i] == pytest.approx(total)


def test_held_out_labels_change_no_prediction(spark, tmp_path):
    r = random.Random(5)
    kinds = [["river", "stone", "evening", "window"], ["WIN!!", "$$$", "klick", "umsonst"]]
    texts = [" ".join(r.choice(kinds[i % 2]) for _ in range(40)) for i in range(300)]
    found = {}
    for case, flip in (("given", 0), ("changed", 1)):
        folder, held_out = f"{tmp_path}/{case}", lambda n, k: F.crc32(F.col("doc_id").cast("string")) % n == k
        docs = spark.createDataFrame([(i, t, i % 2) for i, t in enumerate(texts)], "doc_id long, text string, kind int")
        other = lambda n, k: F.when(held_out(n, k), F.abs(F.col("kind") - flip)).otherwise(F.col("kind"))
        docs.select("doc_id", "text", F.concat(F.lit("l"), other(4, 2)).alias("lang")).coalesce(1).write.parquet(f"{folder}/documents.parquet")
        docs.select("doc_id", other(3, 1).alias("quality")).coalesce(1).write.parquet(f"{folder}/labels.parquet")
        found[case] = [job(spark, folder).orderBy("doc_id").collect() for job in (language.document_languages, quality.document_quality)]
    assert found["given"] == found["changed"]
