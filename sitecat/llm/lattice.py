"""Text probability under all subword segmentations.

A word's lattice holds every way to write it as a series of vocabulary pieces;
its probability is the sum over all of them, found by a forward recursion in
log space.  Pieces start from the vocabulary's own scores, which are then
fitted to the corpus by expectation maximisation over its distinct words.
Words that the training documents hold also get what is left of their own
count after a fixed discount, and the discounts go to the lattice, so that the
probabilities of all words and of the text end add up to one.

There is one such model for each language of the training documents.  Which one
a text comes from is summed out as well, so scoring needs nothing but the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.llm.documents import text_of
from sitecat.llm.shipping import ship
from sitecat.llm.words import LOWER, byte_sums, find_words, mix, text_slices
from sitecat.session import scratch_path

WORD_START = "▁"
ROUNDS = 2  # of expectation maximisation
LANGUAGES = 8  # the most frequent ones have models of their own; all others share the last
FREQUENT_WORDS = 200_000  # looked up in memory; all others are joined
_SLICE = 1 << 19
_BUFFERED = 1 << 22  # words counted together before they are handed on


class PieceLattice:
    """Log probabilities of pieces, given as bytes; every single byte is a piece too."""

    def __init__(self, pieces: list[bytes], log_p: np.ndarray) -> None:
        self.log_p = log_p
        sizes = np.array([len(p) for p in pieces], np.int64)
        sums, down = byte_sums(np.frombuffer(b"".join(pieces), np.uint8))
        ends = np.cumsum(sizes)
        self.hashes = mix((sums[ends] - sums[ends - sizes]) * down[ends - sizes])
        order = np.argsort(self.hashes)
        self.sorted, self.order = self.hashes[order], order
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(self.hashes >> np.uint64(44)).astype(np.int64)] = True
        self.sizes = sorted(set(sizes.tolist()))

    def edges(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
        """(start, end, piece) of every piece in every word, and the bounds of runs that share no end."""
        sums, down = byte_sums(data)
        left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        starts, ends, pieces = [], [], []
        for size in self.sizes:
            at = np.flatnonzero(left >= size)
            if not len(at):
                break
            found = mix((sums[at + size] - sums[at]) * down[at])
            maybe = self.seen[(found >> np.uint64(44)).astype(np.int64)]
            at, found = at[maybe], found[maybe]
            place = np.minimum(np.searchsorted(self.sorted, found), len(self.sorted) - 1)
            exact = self.sorted[place] == found
            starts.append(at[exact])
            ends.append(at[exact] + size)
            pieces.append(self.order[place[exact]])
        start, end, piece = (np.concatenate(x) for x in (starts, ends, pieces))
        word_start = np.repeat(offsets[:-1], np.diff(offsets))
        step = (end - word_start[start]) * (self.sizes[-1] + 1) + end - start
        order = np.argsort(step.astype(np.uint16) if step.max() < 1 << 16 else step, kind="stable")
        bounds = np.flatnonzero(np.diff(step[order], prepend=-1, append=-1)).tolist()
        return start[order], end[order], piece[order], bounds

    def forward(self, data: np.ndarray, offsets: np.ndarray, edges: tuple | None = None, log_p: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(log probability of every word, log probability of reaching every byte position but word starts)."""
        start, end, piece, bounds = edges or self.edges(data, offsets)
        gain = (self.log_p if log_p is None else log_p)[piece]
        reach = np.full(len(data) + 1, -np.inf)
        first = np.zeros(len(data) + 1, bool)
        first[offsets[:-1]] = True
        begins = first[start]
        for a, b in zip(bounds[:-1], bounds[1:]):
            to = end[a:b]
            reach[to] = np.logaddexp(reach[to], np.where(begins[a:b], 0.0, reach[start[a:b]]) + gain[a:b])
        return reach[offsets[1:]], reach

    def expected(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all segmentations of all words by their probability."""
        edges = self.edges(data, offsets)
        start, end, piece, bounds = edges
        total, reach = self.forward(data, offsets, edges)
        gain = self.log_p[piece]
        rest = np.full(len(data) + 1, -np.inf)  # by start position
        last = np.zeros(len(data) + 1, bool)
        last[offsets[1:]] = True
        first = np.zeros(len(data) + 1, bool)
        first[offsets[:-1]] = True
        # A shared position ends one word and starts the next, so both sides are told apart.
        finishes, begins = last[end], first[start]
        for a, b in zip(bounds[-2::-1], bounds[:0:-1]):
            at = start[a:b]
            rest[at] = np.logaddexp(rest[at], np.where(finishes[a:b], 0.0, rest[end[a:b]]) + gain[a:b])
        word = np.searchsorted(offsets, start, "right") - 1
        before = np.where(begins, 0.0, reach[start])
        after = np.where(finishes, 0.0, rest[end])
        return np.bincount(piece, np.exp(before + gain + after - total[word]), len(self.log_p))


def vocabulary_pieces(model: str) -> tuple[list[bytes], np.ndarray]:
    """The model's pieces and single bytes, with log probabilities from its own scores.

    A vocabulary of merges has ranks for scores; frequency falls with rank by
    Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    p = SentencePieceProcessor(model_file=model)
    ids = [i for i in range(len(p)) if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i))]
    pieces = [p.id_to_piece(i).encode() for i in ids]
    scores = np.array([p.get_score(i) for i in ids])
    ranked = -np.log(2.7 + scores.max() - scores) if (scores == np.round(scores)).all() else scores
    known = set(pieces)
    rare = [bytes([b]) for b in range(256) if bytes([b]) not in known]
    log_p = np.concatenate([ranked, np.full(len(rare), ranked.min())])
    return pieces + rare, log_p - np.logaddexp.reduce(log_p)


def _word_bytes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The words at the given places, A-Z in lower case."""
    size = end - start
    offsets = np.append(0, np.cumsum(size))
    at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)
    return pa.Array.from_buffers(pa.string(), len(size), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(LOWER[data[at]])])


def _marked(words: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    return text_slices(pc.binary_join_element_wise(WORD_START, words, ""), _SLICE)


def count_words(documents: DataFrame, languages: int) -> DataFrame:
    """(hash, word, c0, c1, ...) of every distinct word of (text, language).

    c0 and so on count the word in the documents of each language; documents
    whose ``language`` is null add their words, but no counts.
    """
    names = [f"c{k}" for k in range(languages)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: list[pa.Table] = []

        def merged() -> pa.Table:
            grouped = pa.concat_tables(tables).group_by(["hash", "word"]).aggregate([(name, "sum") for name in names])
            return grouped.rename_columns(["hash", "word", *names])

        for batch in batches:
            language = batch["language"].fill_null(-1).to_numpy()
            for at, data, offsets in text_slices(batch["text"], 8 * _SLICE):
                doc, start, end, words = find_words(data, offsets)
                distinct, first, inverse = np.unique(words, return_index=True, return_inverse=True)
                own = language[at + doc]
                counts = {name: np.bincount(inverse[own == k], minlength=len(distinct)).astype(np.int64) for k, name in enumerate(names)}
                tables.append(pa.table({"hash": distinct.view(np.int64), "word": _word_bytes(data, start[first], end[first]), **counts}))
                if sum(map(len, tables)) > _BUFFERED:
                    tables[:] = [merged()]
                    if len(tables[0]) > _BUFFERED // 2:
                        yield from tables.pop().to_batches()
        if tables:
            yield from merged().to_batches()

    found = documents.select("text", "language").mapInArrow(count, "hash long, word string, " + ", ".join(f"{name} long" for name in names))
    return found.groupBy("hash", "word").agg(*[F.sum(name).alias(name) for name in names])


def fit_pieces(words: DataFrame, languages: int, pieces: list[bytes], log_p: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Piece log probabilities for each language, fitted to its distinct words; they start from ``log_p``."""
    fitted = np.tile(log_p, (languages, 1))
    lattice = PieceLattice(pieces, log_p)
    for _ in range(rounds):

        def expect(batches: Iterator[pa.RecordBatch], fitted: np.ndarray = fitted) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(fitted)
            for batch in batches:
                for k in range(languages):
                    own = batch.filter(pc.greater(batch[f"c{k}"], 0))
                    lattice.log_p = fitted[k]
                    for _, data, offsets in _marked(own["word"]):
                        total[k] += lattice.expected(data, offsets)
            language, piece = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(piece), pa.array(total[language, piece])], ["language", "piece", "used"])

        # One row for each piece of the vocabulary and language.
        sums = words.mapInArrow(expect, "language long, piece long, used double").groupBy("language", "piece").agg(F.sum("used").alias("used")).toPandas()
        used = np.full(fitted.shape, 0.01)  # what no word needs stays possible
        used[sums["language"], sums["piece"]] += sums["used"]
        fitted = np.log(used / used.sum(axis=1, keepdims=True))
    return fitted


def score_documents(documents: DataFrame, model: str, learns: Column) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are words, with A-Z in lower case, and one end per document.  The
    model learns from the text and lang of documents where ``learns`` holds, a
    condition on doc_id.  ``score`` is the log10 probability of the text;
    ``base_score`` that of a word unigram model with add-one smoothing.  Null
    and empty texts consist of an end.  Repeated rows are all kept.  Without
    training documents the vocabulary's own scores decide.
    """
    spark = documents.sparkSession
    ship(spark)
    sizes = documents.filter(learns).groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang")
    named = [row["lang"] for row in sizes.filter(F.col("lang").isNotNull()).limit(LANGUAGES - 1).collect()]
    languages = len(named) + 1
    language = F.lit(languages - 1)
    for k, name in enumerate(named):
        language = F.when(F.col("lang") == name, k).otherwise(language)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"), F.when(learns, language).alias("language"))

    path = scratch_path(spark, "words")
    count_words(rows, languages).write.parquet(path)
    words = spark.read.parquet(path)
    names = [f"c{k}" for k in range(languages)]
    count = sum((F.col(name) for name in names[1:]), F.col(names[0]))
    by_language = [f(F.col(name)) for name in names for f in (lambda c: F.coalesce(F.sum(c), F.lit(0)), lambda c: F.count_if(c > 0))]
    seen = list(map(int, words.agg(F.count_if(count > 0), F.count_if(count == 1), F.count_if(count == 2), *by_language).first()))
    distinct, once, twice = seen[:3]
    counted, kinds = np.array(seen[3::2], float), np.array(seen[4::2], float)
    ended = {row["language"]: row["count"] for row in rows.filter(F.col("language").isNotNull()).groupBy("language").count().collect()}
    ends = np.array([ended.get(k, 0) for k in range(languages)], float)
    tokens = int(counted.sum() + ends.sum())
    divisor = float(tokens + distinct + (ends.sum() > 0) + 1)
    discount = once / (once + 2 * twice) if once and twice else 0.5
    totals = counted + ends + 2
    end_scores = np.log10((ends + 1) / totals)
    prior = np.log10((ends + 1) / (ends.sum() + languages))

    pieces, log_p = vocabulary_pieces(model)
    lattice = PieceLattice(pieces, log_p)
    fitted = fit_pieces(words, languages, pieces, log_p) if distinct else np.tile(log_p, (languages, 1))
    scores = [f"s{k}" for k in range(languages)]

    def probabilities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((languages, 0))]
            for _, data, offsets in _marked(batch["word"]):
                edges = lattice.edges(data, offsets)
                found.append(np.stack([lattice.forward(data, offsets, edges, own)[0] for own in fitted]))
            by_lattice = np.concatenate(found, axis=1) + np.log((discount * kinds + 1) / totals)[:, None]
            counts = np.stack([batch[name].to_numpy() for name in names])
            with np.errstate(divide="ignore"):
                by_count = np.log(np.maximum(counts - discount, 0) / totals[:, None])
            score = np.logaddexp(by_count, by_lattice) / np.log(10)
            yield pa.RecordBatch.from_arrays([batch["hash"], pa.array(counts.sum(axis=0)), *map(pa.array, score)], ["hash", "count", *scores])

    scored_schema = "hash long, count long, " + ", ".join(f"{name} double" for name in scores)
    scored = words.mapInArrow(probabilities, scored_schema)
    top = words.filter(count > 0).orderBy(count.desc(), "hash").limit(FREQUENT_WORDS)
    frequent = top.mapInArrow(probabilities, scored_schema).toPandas().drop_duplicates("hash").sort_values("hash")
    hashes = frequent["hash"].to_numpy(np.int64)
    # For each frequent word its base score, then its score in every language.
    gains = np.stack([np.log10((frequent["count"].to_numpy(float) + 1) / divisor), *(frequent[name].to_numpy(float) for name in scores)])
    end_gains = np.append(np.log10((ends.sum() + 1) / divisor), end_scores)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each document a row with its end and its frequent words, and one for each other word, with its hash."""
        for batch in batches:
            for at, data, offsets in text_slices(batch["text"]):
                texts = len(offsets) - 1
                doc, _, _, words = find_words(data, offsets)
                words = words.view(np.int64)
                place = np.minimum(np.searchsorted(hashes, words), max(0, len(hashes) - 1))
                hit = hashes[place] == words if len(hashes) else np.zeros(len(words), bool)
                own, at_hit = doc[hit], place[hit]
                order = np.lexsort((words[~hit], doc[~hit]))
                rest_doc, rest = doc[~hit][order], words[~hit][order]
                new = np.flatnonzero(np.append(True, (rest_doc[1:] != rest_doc[:-1]) | (rest[1:] != rest[:-1]))[: len(rest)])
                times = np.diff(np.append(new, len(rest)))
                picked = pa.array(np.concatenate([np.arange(texts), rest_doc[new]]) + at)
                unknown = pa.nulls(len(new), pa.float64())
                sums = [pa.concat_arrays([pa.array(np.bincount(own, gain[at_hit], texts) + end), unknown]) for gain, end in zip(gains, end_gains)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(picked),
                        batch["tie"].take(picked),
                        pa.concat_arrays([pa.nulls(texts, pa.int64()), pa.array(rest[new], pa.int64())]),
                        pa.array(np.concatenate([np.bincount(own, minlength=texts) + 1, times]).astype(np.int64)),
                        *sums,
                    ],
                    ["doc_id", "tie", "word", "times", "base", *(f"own_{name}" for name in scores)],
                )

    parts = rows.select("doc_id", "text", F.xxhash64("text").alias("tie")).mapInArrow(
        look_up, "doc_id long, tie long, word long, times long, base double, " + ", ".join(f"own_{name} double" for name in scores)
    )
    own, times = F.col("word").isNull(), F.col("times")
    joined = parts.join(scored, F.col("word") == F.col("hash"), "left")
    known = F.when(own, times - int(not ends.sum())).when(F.col("count") > 0, times).otherwise(0)
    sums = joined.groupBy("doc_id", "tie").agg(
        F.count_if(own).alias("copies"),
        F.sum(times).alias("n_tokens"),
        F.sum(known).alias("n_known"),
        F.sum(F.coalesce("base", times * F.log10((F.col("count") + 1) / F.lit(divisor)))).alias("base_score"),
        *[F.sum(F.coalesce(f"own_{name}", times * F.col(name))).alias(name) for name in scores],
    )
    # Rows with equal doc_id and text were summed together: give each its share.
    each = sums.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    share = lambda name: F.col(name) / F.col("copies")
    by_model = F.array(*[share(name) + float(p) for name, p in zip(scores, prior)])
    best = F.array_max(by_model)
    score = best + F.log10(F.aggregate(by_model, F.lit(0.0), lambda total, x: total + F.pow(F.lit(10.0), x - best)))
    return each.select(
        "doc_id",
        share("n_tokens").cast("long").alias("n_tokens"),
        share("n_known").cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        share("base_score").alias("base_score"),
        score.alias("score"),
    )
