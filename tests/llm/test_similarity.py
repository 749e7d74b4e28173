"""Links, repeated lines, fingerprints and likelihood against brute force."""

import math
import random
import re
import tracemalloc
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sitecat.llm import fingerprints, jaccard, lattice, line_dedup


def key(row):
    return (row[0] is not None, row)


def components(rows, size=4, alike=Fraction(85, 100)):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and both and both >= alike * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return [(rows[i][0], len(sets[i]), min((r[0] for r, g in zip(rows, group) if g == group[i] and r[0] is not None), default=None)) for i in range(len(rows))]


def test_links_match_all_pairs(spark, odd_documents, no_documents, odd_texts):
    found = jaccard.link_documents(odd_documents).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found), key=key) == sorted(components(odd_texts), key=key)
    assert jaccard.link_documents(no_documents).count() == 0


@pytest.mark.parametrize("limits", [(4, Fraction(85, 100)), (5, Fraction(4, 5))])
def test_small_and_edited_sets_lose_no_link(spark, limits):
    rng = random.Random(3)
    texts = []
    for _ in range(60):
        words = [rng.choice("abcdefgh") + str(rng.randint(0, 60)) for _ in range(rng.randint(1, 45))]
        for _ in range(rng.randint(1, 12)):
            texts.append(" ".join(words))
            at = rng.choice([0, len(words), rng.randint(0, len(words))])
            words = words[:at] + rng.choice([[], [f"z{rng.randint(0, 9)}"]]) + words[at + rng.randint(0, 1) :]
    rows = list(enumerate(texts))
    found = jaccard.link_documents(spark.createDataFrame(rows, "doc_id long, text string"), *limits).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, found.collect())) == sorted(components(rows, *limits))


def test_long_sets_of_a_lower_similarity_are_linked(spark):
    rng = random.Random(4)
    rows = []
    for n in (60, 150, 400, 1500, 6000, 40000):
        words = [str(rng.random()) for _ in range(n)]
        for edits in (0, n // 50, n // 42, n // 30):
            changed = list(words)
            for at in rng.sample(range(n), edits):
                changed[at] = "new"
            rows.append((len(rows), " ".join(changed)))
    found = jaccard.link_documents(spark.createDataFrame(rows, "doc_id long, text string"), 5, Fraction(4, 5))
    assert sorted(map(tuple, found.select("doc_id", "n_shingles", "component_id").collect())) == components(rows, 5, Fraction(4, 5))


def test_sketches_never_show_more_differences_than_the_sets_have():
    rng = random.Random(5)
    texts = [""]
    for n in (3, 40, 70, 150, 700, 9000):
        words = [str(rng.random()) for _ in range(n)]
        texts += [" ".join(words), " ".join(words[n // 20 :]), " ".join(words[: n // 2] + ["new"] + words[n // 2 :]), " ".join(reversed(words))]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    sets = jaccard._Sets(data, np.cumsum([0, *map(len, texts)]), 4)
    sketches = [x.values.to_numpy() for x in sets.sketches()]
    found = [set(sets.found[end - n : end].tolist()) for n, end in zip(sets.counts, sets.ends)]
    shown = np.array([[jaccard.sketched_differences(a, b) for b in sketches] for a in sketches])
    real = np.array([[len(a ^ b) for b in found] for a in found])
    assert (shown <= real).all() and (shown == shown.T).all()
    assert shown[-4, -1] > 0.3 * len(found[-1])  # texts without a common run of words


def kept_lines(rows, fewest_words=10):
    seen, variants, out = set(), set(), []
    for i, text in rows:
        kept = []
        for line in text.split("\n"):
            words = tuple(re.sub("([\u3040-\u30ff\u4e00-\u9fff])", r" \1 ", line).lower().split())
            n, own = len(words), set()
            if n >= fewest_words:
                own = {(n, j, words[:j], words[j + 1 :]) for j in range(n)} | {(n + 1, j, words[:j], words[j:]) for j in range(n + 1)}
            if not n or words not in seen and not own & variants:
                kept.append(line)
            seen.add(words)
            variants |= own
        out.append((i, "\n".join(kept)))
    return out


def test_lines_match_all_variants(spark, odd_documents, no_documents):
    rng = random.Random(6)
    pool = [" ".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 16))) for _ in range(25)]
    rows = []
    for i in range(60):
        lines = []
        for _ in range(rng.randint(0, 5)):
            words = rng.choice(pool).split()
            at = rng.randint(0, len(words))
            lines.append(" ".join(words[:at] + rng.choice([[], ["new"], [str(rng.random())]]) + words[at + rng.randint(0, 1) :]).upper())
        rows.append((i, "\n".join(lines)))
    cleaned = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, cleaned.select("doc_id", "text").collect())) == kept_lines(rows)
    odd = {(r["doc_id"], r["text"]) for r in line_dedup.remove_repeated_lines(odd_documents).collect()}
    assert {(50, None), (51, ""), (54, ""), (55, ""), (62, ""), (61, "first text of this id")} <= odd
    assert line_dedup.remove_repeated_lines(odd_documents).count() == odd_documents.count()
    assert line_dedup.remove_repeated_lines(no_documents).count() == 0


def test_line_variants_need_no_shuffle(spark, capsys):
    lines = spark.createDataFrame([(0, "one two three")], "first long, words string")
    line_dedup._variants(lines).explain()
    plan = capsys.readouterr().out
    assert "Generate" in plan and "Exchange" not in plan and "Window" not in plan


def test_long_lines_meet_by_one_edit(spark):
    """The words are made up for the test."""
    words = [f"w{i}" for i in range(150)]
    edits = [words[:at] + new + words[at + gone :] for at in (0, 1, 12, 13, 74, 148, 149) for new, gone in ((["x"], 1), (["x"], 0), ([], 1))]
    rows = [(i, " ".join(x)) for i, x in enumerate([words, *edits, ["x", *words[:-1]], ["x", *words[1:-1], "x"]])]
    cleaned = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, cleaned.select("doc_id", "text").collect())) == kept_lines(rows)


def test_short_lines_and_lines_without_blanks(spark):
    """The lines are made up for the test."""
    long, short = "古い塔は丘の上に立っている。", "塔は古い。"
    lines = ["All rights reserved.", "", "Menu", long, short, "塔", "  ", "}", "all  rights RESERVED.", "", "menu ", long.replace("丘", "山"), short.replace("塔", "橋"), short, "  ", "}", "Menus"]
    rows = [(0, "\n".join(lines)), (1, "Menu"), (2, "\n".join([long, "new"])), (3, "\n\n")]
    cleaned = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "text").collect()
    first = [*lines[:8], "", short.replace("塔", "橋"), "  ", "Menus"]
    assert sorted(map(tuple, cleaned)) == kept_lines(rows) == [(0, "\n".join(first)), (1, ""), (2, "new"), (3, "\n\n")]


@pytest.mark.parametrize("fewest_words", [3, 5])
def test_edited_lines_go_from_the_given_length_on(spark, fewest_words):
    rows = []
    for n in range(1, 8):
        words = [f"{n}{letter}" for letter in "abcdefg"[:n]]
        edits = [words[:at] + new + words[at + gone :] for at in range(n) for new, gone in ((["new"], 1), ([], 1), (["new"], 0))]
        rows += [(len(rows) + i, " ".join(line)) for i, line in enumerate([words, *edits])]
    cleaned = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), fewest_words).select("doc_id", "text").collect()
    assert sorted(map(tuple, cleaned)) == kept_lines(rows, fewest_words)
    kept = {text for _, text in cleaned}
    below, at = fewest_words - 1, fewest_words
    edited = lambda n: " ".join(["new", *(f"{n}{letter}" for letter in "abcdefg"[1:n])])
    assert edited(below) in kept and edited(at) not in kept


def test_one_edit(spark):
    cases = [("a b c", "a b c", True), ("a b c", "a x c", True), ("a b c", "a c", True), ("b c", "a b c", True), ("a b c", "c b a", False), ("a b", "a b c d", False)]
    rows = spark.createDataFrame([(a.split(), b.split(), x) for a, b, x in cases], "a array<string>, b array<string>, x boolean")
    assert rows.filter(line_dedup.within_one_edit(F.col("a"), F.col("b")) != F.col("x")).count() == 0


def test_next_documents_and_fingerprints(spark, odd_documents, no_documents, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_PER_RANGE", 7)
    rows = [(i, f"{i} " * 40) for i in range(0, 200, 3)]
    found = fingerprints.with_next_document(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    following = {rows[i][0]: rows[(i + 1) % len(rows)][1] for i in range(len(rows))}
    assert {r["doc_id"]: r["next_text"] for r in found} == following
    assert fingerprints.with_next_document(odd_documents).filter("next_text is null").count() == 0
    assert fingerprints.with_next_document(odd_documents).count() == odd_documents.count()
    assert fingerprints.with_next_document(no_documents).count() == 0


def test_texts_travel_compressed_and_arrive_whole(spark, odd_documents):
    rows = odd_documents.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("packed", fingerprints._compressed("text"))
    assert rows.filter(fingerprints._restored("packed") != F.col("text")).count() == 0
    sizes = rows.agg(F.sum(F.octet_length("text")).alias("plain"), F.sum(F.octet_length("packed")).alias("packed")).first()
    assert 2 * sizes["packed"] < sizes["plain"]


def test_likeness(spark):
    rng = random.Random(8)
    text = " ".join(rng.choice("abcdefgh") + str(rng.random())[2:6] for _ in range(900))
    other = " ".join(rng.choice("abcdefgh") + str(rng.random())[2:6] for _ in range(900))
    rows = spark.createDataFrame([(text, text), (text, text[:2500] + "!?" + text[2510:]), (text, other), ("", ""), ("", text)], "a string, b string")
    marked = rows.select(fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b"))
    like = marked.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()
    same, near, far, empty, one = [r[0] for r in like]
    assert same == empty == 1 and near > 0.8 and far < 0.2 and one == 0


def test_lattice_sums_all_segmentations():
    pieces = [b"a", b"b", b"ab", b"ba", b"aab"]
    log_p = np.log([0.3, 0.2, 0.2, 0.2, 0.1])

    def total(word: bytes) -> float:
        return sum(math.exp(p) * total(word[len(x) :]) for x, p in zip(pieces, log_p) if word.startswith(x)) if word else 1.0

    words = [b"a", b"abab", b"aabab", b"baab", b"a"]
    data, offsets = np.frombuffer(b"".join(words), np.uint8), np.cumsum([0, *map(len, words)])
    model = lattice.PieceLattice(pieces, log_p)
    assert np.allclose(np.exp(model.forward(data, offsets)[0]), [total(w) for w in words])
    assert math.isclose((model.expected(data, offsets) * [len(p) for p in pieces]).sum(), len(data))


def test_likelihood_base_matches_a_plain_count(odd_documents, no_documents, odd_texts, vocabularies):
    model = f"{vocabularies}/piece_bpe_32k.model"
    words = [(i, (t or "").encode().lower().split()) for i, t in odd_texts]
    count, ends = Counter(), 0
    for i, found in words:
        if i is not None and i % 3:
            count.update(found)
            ends += 1
    tokens, kinds = sum(count.values()) + ends, len(count) + 1
    base = lambda c: math.log10((c + 1) / (tokens + kinds + 1))
    expected = sorted(((i, len(w) + 1, sum(x in count for x in w) + 1, sum(base(count[x]) for x in w) + base(ends)) for i, w in words), key=key)
    rows = lattice.score_documents(odd_documents, model, F.coalesce(F.col("doc_id") % 3 != 0, F.lit(False))).collect()
    found = sorted(((r["doc_id"], r["n_tokens"], r["n_known"], r["base_score"]) for r in rows), key=key)
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    assert np.allclose([r[3] for r in found], [r[3] for r in expected])
    assert all(r["train_tokens"] == tokens and -1e9 < r["score"] < 0 for r in rows)
    assert lattice.score_documents(no_documents, model, F.lit(True)).count() == 0


def test_restored_texts_are_held_once():
    texts = pa.array([str(i) * 50_000 for i in range(100, 200)])
    packed = fingerprints._compressed.func(texts)
    before = pa.total_allocated_bytes()
    tracemalloc.start()
    restored = fingerprints._restored.func(packed)
    held = tracemalloc.get_traced_memory()[1] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert restored.equals(texts) and held < 1.5 * texts.nbytes
