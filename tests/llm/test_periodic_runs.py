"""Periodic runs against a brute-force search of every period."""

import random

import numpy as np

from sitecat.llm.periodic_runs import find_runs, with_periodic_runs


def every_run(words: list[str]) -> list[tuple[int, int, int]]:
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            size = j + q - i
            if j > i and size >= max(6, 4 * q) and not any(all(words[x] == words[x + p] for x in range(i, i + size - p)) for p in range(1, q)):
                found.append((i, size, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def looping_text(rng: random.Random) -> list[str]:
    words = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(rng.choice([0, 1, 5, 30, 150]))]
    for _ in range(rng.randint(0, 3) if words else 0):
        a = rng.randrange(len(words))
        period, end = 1 + rng.randrange(max(1, (len(words) - a) // 3)), rng.randint(a, len(words))
        for i in range(a, end):
            words[i] = words[a + (i - a) % period]
    return words


def test_runs_match_brute_force(spark):
    rng = random.Random(8)
    texts = dict(enumerate(looping_text(rng) for _ in range(600)))
    rows = spark.createDataFrame([(i, "\t \n".join(words)) for i, words in texts.items()], "doc_id long, text string")
    for row in with_periodic_runs(rows.repartition(3)).collect():
        words = texts[row["doc_id"]]
        runs = every_run(words)
        assert [tuple(r) for r in row["runs"]] == runs
        repeated = {i for start, size, period in runs for i in range(start + period, start + size)}
        assert row["collapsed"] == " ".join(word for i, word in enumerate(words) if i not in repeated)


def test_long_periods_and_nested_runs():
    rng = np.random.default_rng(2)
    loop = rng.integers(1, 1 << 60, 5_000).astype(np.uint64)
    loop[100:900] = np.tile(loop[100:103], 267)[:800]  # a run of its own in every round
    words = np.concatenate([[np.uint64(7)], np.tile(loop, 5), [np.uint64(9)]])
    found = {tuple(run) for run in find_runs(words, len(words) - 2).tolist()}
    assert (1, 25_001, 5_000) in found
    assert sum(period == 3 for _, _, period in found) == 5 and len(found) == 6


def test_odd_texts(odd_documents, no_documents, odd_texts):
    clashing = odd_documents.withColumnRenamed("score", "runs").withColumnRenamed("counts", "collapsed")
    found = with_periodic_runs(clashing)
    assert found.columns == clashing.columns
    rows = {(r["doc_id"], r["text"]): r for r in found.collect()}
    assert found.count() == len(odd_texts)
    for text in (None, "", "  \n \t "):
        assert [(r["runs"], r["collapsed"]) for (_, t), r in rows.items() if t == text] == [([], "")]
    assert [(*r["runs"][0], r["collapsed"]) for r in rows.values() if r["doc_id"] == 56] == [(0, 300, 1, "word")]
    assert with_periodic_runs(no_documents).count() == 0
