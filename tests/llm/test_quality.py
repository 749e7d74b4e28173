"""Quality rules, the passage classifier and the URL filter."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from sitecat.llm import attention_quality, decision_list, url_filter
from sitecat.llm.documents import fold, load


def counted(text: str) -> tuple:
    words = re.findall("[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_match_a_plain_count(odd_documents, no_documents, odd_texts, odd_labels):
    rules = decision_list.learn_from_labels(odd_documents, odd_labels)
    rows = decision_list.judge_documents(odd_documents, rules).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    key = lambda row: (row[0] is not None, row)
    assert sorted(((r["doc_id"], *(r["counts"][n] for n in names)) for r in rows), key=key) == sorted(((i, *counted(t or "")) for i, t in odd_texts), key=key)
    assert not any(r["kept"] for r in rows if r["counts"]["n_words"] < 10 or r["doc_id"] == 56)
    assert decision_list.learn_from_labels(no_documents, odd_labels) == []
    assert decision_list.judge_documents(no_documents, []).count() == 0


def test_learned_rules_find_the_thresholds():
    rng = np.random.default_rng(3)
    table = {"a": rng.random(900), "b": rng.random(900), "c": rng.random(900)}
    bad = ((table["a"] > 0.7) & (table["b"] < 0.5)) | (table["c"] > 0.9)
    caught = np.zeros(900, bool)
    for rule in decision_list.learn_rules(table, bad):
        caught |= np.all([c.holds(table) for c in rule], axis=0)
    assert (caught == bad).mean() > 0.95


def test_held_out_quality(spark, sf001):
    documents, labels = load(spark, sf001), load(spark, sf001, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = attention_quality.fit_quality(documents, labels.filter(~held_out))
    scored = attention_quality.score_quality(documents, model).join(labels.filter(held_out), "doc_id").select("score", "quality").toPandas()
    assert ((scored["score"] >= attention_quality.KEEP_FROM) == (scored["quality"] == 1)).mean() > 0.95


def test_odd_texts_have_scores(odd_documents, no_documents, odd_labels):
    model = attention_quality.fit_quality(odd_documents, odd_labels)
    scores = {(r["doc_id"], r["text"]): r["score"] for r in attention_quality.score_quality(odd_documents, model).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert scores[50, None] == scores[51, ""] == scores[52, "  \n \t "]
    assert attention_quality.score_quality(no_documents, attention_quality.fit_quality(no_documents, odd_labels)).count() == 0


def test_attention_gradients():
    rng = np.random.default_rng(4)
    model = attention_quality.AttentionModel()
    model.p = {k: v.astype(float) + 0.01 for k, v in model.p.items()}
    x, owner, y = rng.random((7, attention_quality.FEATURES)), np.array([0, 0, 1, 2, 2, 2, 3]), np.array([1.0, 0, 1, 0])

    def loss() -> float:
        score = model.score(x, owner)
        return float(-(y * np.log(score) + (1 - y) * np.log(1 - score)).mean())

    for name, gradient in model._gradients(x, owner, y).items():
        at = (0,) * gradient.ndim
        model.p[name][at] += 1e-5
        high = loss()
        model.p[name][at] -= 2e-5
        low = loss()
        model.p[name][at] += 1e-5
        assert abs((high - low) / 2e-5 - gradient[at]) < 1e-5, name


def test_url_rules_and_model(spark):
    # Addresses made up for the test.
    urls = {
        "http://WWW.Example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://blog.example.com/en/?q=1": ("blog.example.com", "/en/", "example.com/en/", "block"),
        "https://example.com/de/1#x": ("example.com", "/de/1", "com/", "allow"),
        "https://a.net/fr/2": ("a.net", "/fr/2", "net/fr/", "block"),
        "https://notexample.com": ("notexample.com", "", None, "allow"),
        "https://free-casino.example.org/x": ("free-casino.example.org", "/x", None, "block"),
        "https://city-library.example.org/x": ("city-library.example.org", "/x", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, verdict string")
    for r in url_filter.judge_urls(pages).collect():
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == urls[r["url"]]
    assert url_filter.judge_urls(pages.limit(0)).count() == 0
