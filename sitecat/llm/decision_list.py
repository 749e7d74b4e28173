"""Quality rules learned from labels: an ordered list of threshold conjunctions.

Sequential covering grows one rule at a time on two thirds of the labelled
documents, adding the condition with the highest information gain; prunes it on
the other third; and goes on with the documents that no rule has caught.  The
list becomes one conditional expression, so judging needs no model at run time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.llm.documents import labelled_sample
from sitecat.llm.shipping import ship
from sitecat.llm.words import byte_sums, find_words, mix, text_slices

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_upper", "n_lines"]
RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
}

#: What rules may ask for: mostly shares, which mean the same in texts of any length.
FEATURES = [*RATIOS, "n_distinct_words"]

LABELLED_ROWS = 20_000  # documents that rules are learned from, at most
THRESHOLDS = 64
LEAST_PRECISION = 0.9
LEAST_CAUGHT = 3
WINDOW = 5
FEWEST_WORDS = 10
MOST_REPEATED = 20  # per cent of words in repeated windows

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_LEADS = (np.arange(256) & 0xC0) != 0x80  # first byte of a character


def _repeats(group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, whether (group, key) occurs again, and whether it is not the first such entry."""
    order = np.lexsort((key, group))
    same = (group[order][1:] == group[order][:-1]) & (key[order][1:] == key[order][:-1])
    again, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    again[order[1:]] = same
    later[order[1:]] = same
    again[order[:-1]] |= same
    return again, later


def _count(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    texts = len(offsets) - 1
    if not len(data):
        return {name: np.zeros(texts, np.int64) for name in COUNTS}
    doc, start, end, words = find_words(data, offsets, lower=False)

    def within(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[offsets])

    solid = np.zeros(len(data) + 1, np.int8)
    solid[start] += 1
    np.subtract.at(solid, end, 1)
    in_word = np.cumsum(solid[:-1]).astype(bool)

    edges = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
    begins, stops = edges[:-1], edges[1:]
    stops = stops - (data[stops - 1] == 10)
    holds = np.searchsorted(start, stops, "left") > np.searchsorted(start, begins, "left")
    begins, stops = begins[holds], stops[holds]
    sums, down = byte_sums(data)
    line_doc = np.searchsorted(offsets, begins, "right") - 1
    _, dup_line = _repeats(line_doc, mix((sums[stops] - sums[begins]) * down[begins]))

    covered = np.zeros(len(words) + 1, np.int64)
    full = len(words) - WINDOW + 1
    if full > 0:
        windows = np.zeros(full, np.uint64)
        for k in range(WINDOW):
            windows = windows * np.uint64(0xD6E8FEB86659FD93) + words[k : k + full]
        at = np.flatnonzero(doc[:full] == doc[WINDOW - 1 :])
        again, _ = _repeats(doc[at], mix(windows[at]))
        found = at[again]
        covered[:full] += np.bincount(found, minlength=full)[:full]
        covered[WINDOW:] -= np.bincount(found, minlength=full)[: len(covered) - WINDOW]
    _, later = _repeats(doc, words)
    by_doc = lambda flags, at=doc: np.bincount(at[flags], minlength=texts)
    return {
        "n_words": np.bincount(doc, minlength=texts),
        "word_chars": within(in_word & _LEADS[data]),
        "n_symbols": within(_SYMBOL[data]),
        "n_dup_lines": by_doc(dup_line, line_doc),
        "n_repeat_words": by_doc(np.cumsum(covered[:-1]) > 0),
        "n_distinct_words": by_doc(~later),
        "n_upper": within(_UPPER[data]),
        "n_lines": np.bincount(line_doc, minlength=texts),
    }


def text_counts(text: Column) -> Column:
    """A struct of ``COUNTS`` over the whole text; null counts as empty.

    Words are runs of characters other than ASCII white space, and count as
    written.  n_repeat_words: words inside five-word windows that occur twice
    or more in the text, the first occurrence included.  n_dup_lines: lines
    with a word that equal an earlier line.  n_upper: letters A to Z.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            slices = [_count(data, offsets) for _, data, offsets in text_slices(batch)]
            columns = [np.concatenate([np.zeros(0, np.int64), *(s[name] for s in slices)]).astype(np.int64) for name in COUNTS]
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], COUNTS)

    return counts(text.cast("string"))


def ratios(counts: Column) -> dict[str, Column]:
    """``RATIOS`` of a struct of counts; 0 where the divisor is 0."""
    return {name: F.coalesce(F.try_divide(counts[a], counts[b]), F.lit(0.0)) for name, (a, b) in RATIOS.items()}


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return table[self.feature] >= self.threshold if self.at_least else table[self.feature] < self.threshold

    def column(self, features: dict[str, Column]) -> Column:
        value = features[self.feature]
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _caught(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    held = np.ones(len(next(iter(table.values()))), bool)
    for condition in rule:
        held &= condition.holds(table)
    return held


def _grow(table: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while bad[inside].sum() and not bad[inside].all():
        before = np.log2(bad[inside].mean())
        best = (0.0, None)
        for feature, values in table.items():
            mine = values[inside]
            for threshold in np.unique(np.quantile(mine, np.linspace(0, 1, THRESHOLDS))):
                above = mine >= threshold
                for at_least, held in ((True, above), (False, ~above)):
                    caught = bad[inside][held].sum()
                    if caught:
                        gain = caught * (np.log2(caught / held.sum()) - before)
                        if gain > best[0] + 1e-9:
                            best = (gain, Condition(feature, at_least, float(threshold)))
        if best[1] is None:
            break
        rule += (best[1],)
        inside &= best[1].holds(table)
    return rule


def _prune(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    def worth(candidate: Rule) -> float:
        held = _caught(candidate, table)
        return (bad[held].sum() - (~bad[held]).sum()) / held.sum() if held.any() else -1.0

    return max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=())


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, most: int = 16) -> list[Rule]:
    """Ordered rules that catch ``bad`` rows; rows that no rule catches are good.

    A rule must be right on ``LEAST_PRECISION`` of the rows it catches, in
    growing and pruning rows alike.  Without rows of both kinds there are no rules.
    """
    bad = bad.astype(bool)
    table = {name: values.astype(float) for name, values in table.items()}
    pruning = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), bool)
    rules: list[Rule] = []
    while len(rules) < most and (left & bad).any() and (left & ~bad).any():
        part = lambda rows: ({k: v[rows] for k, v in table.items()}, bad[rows])
        rule = _prune(_grow(*part(left & ~pruning)), *part(left & pruning))
        held = _caught(rule, table) & left
        if not rule or bad[held].sum() < LEAST_CAUGHT or bad[held].mean() < LEAST_PRECISION:
            break
        rules.append(rule)
        left &= ~held
    return rules


def rules_column(rules: list[Rule], features: dict[str, Column]) -> Column:
    """The number of the first rule that a row meets, from 1; null if it meets none."""
    found = F.lit(None).cast("int")
    for number in range(len(rules), 0, -1):
        met = F.lit(True)
        for condition in rules[number - 1]:
            met = met & condition.column(features)
        found = F.when(met, number).otherwise(found)
    return found


def learn_from_labels(documents: DataFrame, labels: DataFrame, label: str = "quality", most: int = LABELLED_ROWS) -> list[Rule]:
    """Rules that reject documents like those labelled 0, learned from at most ``most`` labelled documents."""
    ship(documents.sparkSession)
    sample = labelled_sample(documents, labels, label, most).withColumn("counts", text_counts(F.col("text")))
    # One row of numbers for each of a bounded number of documents.
    rows = sample.select("doc_id", label, "counts.*", *[c.alias(n) for n, c in ratios(F.col("counts")).items()]).toPandas()
    rows = rows.sort_values(["doc_id", *COUNTS], ignore_index=True)
    return learn_rules({name: rows[name].to_numpy() for name in FEATURES}, rows[label].to_numpy() == 0)


def judge_documents(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``counts``, ``base_failed``, ``rule`` (the rejecting rule, or null) and ``kept``.

    base_failed: fewer than ten words, or more than a fifth of the words in
    repeated windows.  Such documents, and so null and empty texts, are never
    kept.  Existing columns of those names are replaced; repeated rows are
    judged one by one.
    """
    ship(documents.sparkSession)
    counted = documents.withColumn("counts", text_counts(F.col("text")))
    counts = F.col("counts")
    failed = (counts["n_words"] < FEWEST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])
    features = {name: counts[name] for name in COUNTS} | ratios(counts)
    judged = counted.withColumns({"base_failed": failed, "rule": rules_column(rules, features)})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
