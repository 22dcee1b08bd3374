"""The corpus jobs against brute force, exact round trips and held-out labels, on small rows made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from snapkeep.llm import byte_pairs, chat, language, language_model, near_duplicates, nearest_vectors, packing, quality, urls, vector_duplicates

DOCS = "doc_id long, text string, lang string, source string, n_chars long, quality_score string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts():
    r = random.Random(3)
    words = ["".join(r.choice("abcdeinorst") for _ in range(r.randint(2, 8))) for _ in range(400)]
    base = [[r.choice(words) for _ in range(r.randint(1, 80))] for _ in range(60)]
    near = [[w if r.random() > 0.02 else "new" for w in b] for b in base for _ in range(2)]
    odd = [None, "", "  ", "\n", "one", "one", "One two", "a\u00a0b  c ", "<|endoftext|> x", "é" * 300, "word " * 3000]
    return [" ".join(t) for t in base + near] + odd


def frame(spark, rows):
    return spark.createDataFrame([(i, t, None, None, None, "clash") for i, t in enumerate(rows)], DOCS)


def fold(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_near_duplicates_equal_brute_force(spark):
    rows = texts()
    sets = []
    for text in rows:
        w = fold(text)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[r] == r for r in root):
            break
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(frame(spark, rows)).collect()}
    assert [(found[i]["n_shingles"], found[i]["component_id"], found[i]["kept"]) for i in range(len(rows))] == [
        (len(s), root[i], root[i] == i) for i, s in enumerate(sets)]


def test_different_texts_of_one_doc_id_are_documents_of_their_own(spark):
    first, second, third = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(1, first), (2, second), (2, third), (2, third), (3, f"{third} end"), (4, f"{first} end"), (4, "short"), (5, None), (5, ""), (None, first)]
    docs = spark.createDataFrame([(i, t, None, None, None, None) for i, t in rows], DOCS)
    kept = corpus_pipeline.distinct_texts(spark, docs, "").collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter([(1, first), (2, second), (2, third), (4, "short"), (5, None), (5, ""), (None, first)])


def test_token_ids_and_packing_equal_the_tokenizers_library(spark):
    rows, folder = texts(), os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    for r in byte_pairs.round_trip(frame(spark, rows)).collect():
        ids = whole.encode(rows[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["ids"] == ids and r["decoded"] == whole.decode(ids, skip_special_tokens=False)
    whole = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pieces = packing.pack_documents(frame(spark, rows), capacity=64).orderBy("doc_id", "piece").collect()
    for i, text in enumerate(rows):
        own = [p for p in pieces if p["doc_id"] == i]
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(p["length"] == 64 for p in own[1:]) and len(own) == -(-len(ids) // 64)
    filled = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(filled.values()) <= 64 and len(filled) <= 1.1 * sum(filled.values()) / 64 + 1


def test_best_fit_runs_equal_one_piece_at_a_time():
    r = random.Random(1)
    for _ in range(50):
        lengths = sorted((r.randint(1, 20) for _ in range(r.randint(1, 60))), reverse=True)
        free = []
        for n in lengths:
            fits = [i for i, f in enumerate(free) if f >= n]
            at = min(fits, key=free.__getitem__) if fits else len(free)
            free[at:at + 1] = [(free[at] if fits else 20) - n]
        runs = packing.best_fit(Counter(lengths), 20)
        array = np.array(lengths)
        sequence, _ = packing.place(runs, array, packing.ranks_by_length(array))
        assert sorted(20 - np.bincount(sequence, weights=array)) == sorted(free)


def test_conversations_read_back(spark):
    marks = ["<|im_end|>", "<\\|im_end|>", "<n|", "<", "|", "a\nb", "", None, "<|im_turn|>x"]
    rows = [(c, t, ["user", "assistant", "a\nb", None][(c + t // 2) % 4], marks[(c * 5 + t) % 9], 1) for c in range(5) for t in range(9)]
    found = {r["conv_id"]: r for r in chat.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int")).collect()}
    for c in range(5):
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == c]
        learned = "".join(t for role, t in own if role == "assistant")
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert (found[c]["n_turns"], found[c]["turns_sha256"]) == (9, sha("".join(f"{a}\n{b}\n" for a, b in own)))
        assert (found[c]["loss_chars"], found[c]["loss_sha256"]) == (len(learned), sha(learned))


def test_url_rules_and_trees(spark):
    cases = {None: ("", "", None), "no host": ("", "", None), "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/"),
             "x://b.net/y#z": ("b.net", "/y", "net/"), "http://example.network/": ("example.network", "/", None), "http://c.org/fr/": ("c.org", "/fr/", "org/fr/")}
    labelled = spark.createDataFrame([(f"http://{'spam' if i % 2 else 'site'}{i}.example/{'x' * (i % 2 * 30)}", bool(i % 2)) for i in range(400)], "url string, blocked boolean")
    pages = spark.createDataFrame([*enumerate(cases), (90, f"http://spam7.other/{'x' * 30}"), (91, "http://site8.other/")], "page_id long, url string")
    found = {r["page_id"]: r for r in urls.judge_urls(pages, labelled).collect()}
    assert [(found[i]["host"], found[i]["path"], found[i]["rule"]) for i in range(len(cases))] == [*cases.values()]
    assert (found[2]["verdict"], found[3]["verdict"], found[90]["verdict"], found[91]["verdict"]) == ("allow", "block", "block", "allow")


def test_labels_made_from_hosts_do_not_teach_the_trees_hosts(spark):
    hosts = ["a.example.net", "b.example.com", "c.example.org"]
    rows = [(i * 3 + k, f"http://{host}/{['en', 'de', 'fr', 'es'][i % 4]}/{i}") for i in range(200) for k, host in enumerate(hosts)]
    pages, rule = spark.createDataFrame(rows, "page_id long, url string"), urls.matching_rule(*urls.host_and_path(F.col("url")))
    labelled = pages.where(rule.isNotNull()).select("url", rule.isin("net/", "example.com/de/").alias("blocked"))
    found = {r["page_id"]: r for r in urls.judge_urls(pages, labelled, hosts=False).collect()}
    pairs = [(found[i * 3 + 1], found[i * 3 + 2]) for i in range(200) if i % 4 in (0, 3)]
    assert all(a["rule"] is b["rule"] is None and (a["verdict"], a["score"]) == (b["verdict"], b["score"]) for a, b in pairs)


def test_few_addresses_repeated_very_often(spark):
    pages = spark.range(100_000).select(F.col("id").alias("page_id"), F.when(F.col("id") % 2 == 0, "http://a.example/x").otherwise("http://b.example/y/y/y").alias("url"))
    found = urls.judge_urls(pages, pages.select("url", (F.col("page_id") % 2 == 1).alias("blocked")), sample_urls=100)
    assert {(r["host"], r["verdict"], r["count"]) for r in found.groupBy("host", "verdict").count().collect()} == {
        ("a.example", "allow", 50_000), ("b.example", "block", 50_000)}


def test_addresses_of_poor_pages_are_blocked(spark):
    r = random.Random(7)
    text = {False: ["river", "stone", "evening", "window", "letter", "quiet"], True: ["WIN!!", "$$$", "CLICK", "#1", "free***"]}
    words = lambda poor: " ".join(r.choice(text[poor]) for _ in range(60))
    docs = frame(spark, [words(i % 2 == 0) for i in range(200)])
    model = quality.fit_quality(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("quality")))
    page = lambda i: f"<style>{words(i % 2 == 0)}</style><!-- {words(i % 2 == 0)} --><p>{words(i % 2 == 1)}</p>"
    pages = spark.createDataFrame([(i, f"http://{'poor' if i % 2 else 'fine'}.example/{i}", page(i)) for i in range(400)] + [(400, "http://x.example/", "<p> </p>"), (401, None, None)],
                                  "page_id long, url string, html string")
    labelled = urls.label_pages(pages, model)
    assert {r["page_id"]: r["blocked"] for r in labelled.collect()} == {i: i % 2 == 1 for i in range(400)}
    held_out = F.col("page_id") % 5 == 0
    found = urls.judge_urls(pages.where(held_out), labelled.where(~held_out)).where("page_id < 400").collect()
    assert len(found) == 80 and all((r["verdict"] == "block") == (r["page_id"] % 2 == 1) for r in found)


def test_questions_are_dealt_over_more_tasks_for_more_text(spark, monkeypatch):
    assert [language_model.share_count(n, 8) for n in (0, 8 << 23, (8 << 23) + 1, 1000 << 23)] == [8, 8, 16, 1024]
    docs = frame(spark, texts())
    few = language_model.score_texts(docs, F.col("doc_id") % 3 != 0).orderBy("doc_id").collect()
    monkeypatch.setattr(language_model, "SHARE_TOKENS", 100)
    assert language_model.score_texts(docs, F.col("doc_id") % 3 != 0).orderBy("doc_id").collect() == few


def test_language_model_counts_and_totals(spark):
    rows = texts()
    found = {r["doc_id"]: r for r in language_model.score_texts(frame(spark, rows), F.col("doc_id") % 3 != 0).collect()}
    tokens = [[*fold(t), "\0"] for t in rows]
    counts = Counter(w for i, t in enumerate(tokens) if i % 3 for w in t)
    n, v = sum(counts.values()), len(counts)
    for i, t in enumerate(tokens):
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(t), sum(w in counts for w in t), n)
        assert found[i]["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t))
    held_out = [r for i, r in found.items() if i % 3 == 0]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_languages_of_whole_and_mixed_texts(spark):
    known = {"en": "the house and the garden were quiet this morning", "de": "das haus und der garten waren heute morgen ruhig", "ru": "дом и сад были тихими этим утром"}
    model = language.fit_languages([(k, t) for k, t in known.items() for _ in range(5)])
    rows = [*known.values(), None, "", "12 34 !", f"{known['en']} {known['de']}"]
    found = {r["doc_id"]: r for r in language.identify_languages(frame(spark, rows), model).collect()}
    assert [found[i]["lang_pred"] for i in range(6)] == [*known, "und", "und", "und"]
    assert [s["lang"] for s in found[6]["lang_spans"]] == ["en", "de"] and 0.4 < found[6]["lang_score"] < 0.6


def test_texts_stay_when_no_document_names_a_language(spark):
    docs = frame(spark, ["the quiet house", "дом", None, "", "12 34 !"])
    kept = corpus_pipeline.texts_in_one_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 1]


def test_quality_of_held_out_texts(spark):
    r = random.Random(5)
    good = lambda: " ".join(r.choice(["river", "stone", "evening", "window", "letter", "quiet"]) for _ in range(60))
    bad = lambda: " ".join(r.choice(["WIN!!", "$$$", "CLICK", "#1", "free***"]) for _ in range(60))
    docs = frame(spark, [good() if i % 2 else bad() for i in range(200)] + ["", None])
    labels = docs.where("doc_id < 150").select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    scored = {r["doc_id"]: r["quality_score"] for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert all((scored[i] >= 0.5) == bool(i % 2) for i in range(150, 200)) and 0 <= scored[200] == scored[201] <= 1


def vectors(spark):
    r = np.random.default_rng(2)
    rows = r.normal(size=(300, 16))
    rows[100:200] = rows[:100] + 0.05 * r.normal(size=(100, 16))
    rows[200:210] = rows[0]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0], []]
    table = [(i, v, i % 100 % 2, "clash") for i, v in enumerate([*rows.tolist(), *odd])] + [(400, rows[0].tolist(), None, "clash")]
    return rows, spark.createDataFrame(table, "vec_id long, embedding array<double>, label int, head string")


def test_vector_duplicates_equal_brute_force(spark):
    rows, table = vectors(spark)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    label = np.arange(300) % 100 % 2
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(300, dtype=bool)
    roots = np.arange(300)
    for _ in range(300):
        roots = np.minimum(roots, np.where(linked, roots, 999).min(axis=1))
    found = {r["vec_id"]: r for r in vector_duplicates.vector_duplicates(table).collect()}
    assert [(found[i]["n_links"], found[i]["component_id"]) for i in range(300)] == [*zip(linked.sum(axis=1).tolist(), roots.tolist(), strict=True)]
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in [*range(300, 306), 400])


def test_nearest_vectors_recall_and_order(spark):
    rows, table = vectors(spark)
    found = nearest_vectors.nearest_vectors(table.where("vec_id < 306"), F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    hits = 0
    for q in range(0, 300, 20):
        own = [(r["vec_id"], r["score"]) for r in found if r["query_id"] == q]
        scores = rows @ rows[q]
        best = [i for i in sorted(range(300), key=lambda i: (-round(scores[i], 9), i)) if i != q][:20]
        assert len(own) == 20 and all(s == pytest.approx(scores[i]) for i, s in own)
        assert own == sorted(own, key=lambda x: (-x[1], x[0]))
        hits += len({*best} & {i for i, _ in own})
    assert hits >= 0.9 * 20 * 15


def test_empty_tables(spark):
    docs, none = frame(spark, []), spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    jobs = [near_duplicates.near_duplicates(docs), byte_pairs.encode_texts(docs), packing.pack_documents(docs), language_model.score_texts(docs, F.lit(True)),
            language.identify_languages(docs, language.learn_languages(docs)),
            quality.score_quality(docs, quality.fit_quality(docs, docs.selectExpr("doc_id", "1 as quality"))),
            vector_duplicates.vector_duplicates(none), nearest_vectors.nearest_vectors(none, F.lit(True)),
            chat.conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")),
            urls.judge_urls(spark.createDataFrame([], "page_id long, url string"), spark.createDataFrame([], "url string, blocked boolean"))]
    assert [job.count() for job in jobs] == [0] * len(jobs)
