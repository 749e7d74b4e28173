"""Exact Jaccard self-join of documents on word shingles, by set size.

Light sets, of few shingles, enumerate subsets: two sets that are alike enough
share a whole subset of a size that follows from their sizes.  Heavy sets would
have far too many, so they scan inverted lists.  Lists of single shingles would
be very long for passages that many documents share; therefore a list is kept
for each block of shingles.  The shingles of a set are dealt into more blocks
than two alike sets can differ in, so such sets have a block in common.  The
boundary between light and heavy is where the keys of all sets are fewest.

Documents with equal sets are one node of the link graph.  In a long list every
node is first compared with a few leaders, which mostly joins near copies into one
component.  Nodes that are then still apart have inverted lists of their rarest
shingles, and only those that meet there are compared, so neither large groups of
near copies nor common passages need a comparison of all pairs, and no link
between components is missed.

Pairs to compare are first tried on sketches, about one bit for each shingle,
which show a number of differences that the sets have at least.  Whole sets are
only sent for the pairs that this leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import cache
from itertools import combinations
from math import ceil, comb, exp, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecat.llm.documents import text_of
from sitecat.llm.shipping import ship
from sitecat.llm.words import find_words, mix, shingles, text_slices
from sitecat.operators.components import connected_components
from sitecat.session import scratch_path, stored

SHINGLE_WORDS = 4
ALIKE = Fraction(85, 100)
LIGHTEST, HEAVIEST = 12, 24  # sizes between which the boundary is sought
SPARE = 2  # blocks beyond the most differences, per SPARE_PER blocks, so that empty blocks do no harm
SPARE_PER = 16  # at most
LEAST_ALIKE = Fraction(3, 4)  # less alike sets differ in about as many blocks as they fill
SHORT_LIST = 6  # nodes of a list that are compared in all pairs at once
LEADERS = 4  # of a group whose nodes share many lists
LEADER_ROUNDS = 2
COUNTED_BITS = 18  # of the hash buckets that shingles are counted in
BROADCAST_IDS = 1_000_000

_SEED = 0xA24BAED4963EE407


def shared(a: int, b: int, alike: Fraction = ALIKE) -> int:
    """The fewest elements that two sets of these sizes share if they are alike."""
    return ceil(alike * (a + b) / (1 + alike))


def partner_sizes(n: int, alike: Fraction = ALIKE) -> range:
    """Sizes of the sets that one of size n can be alike to."""
    return range(ceil(alike * n), floor(n / alike) + 1)


@cache
def subset_count(n: int, alike: Fraction = ALIKE) -> int:
    """Subsets that a set of size n enumerates."""
    return sum(comb(n, shared(n, m, alike)) for m in partner_sizes(n, alike) if shared(n, m, alike) <= min(n, m) and not (n == m == shared(n, m, alike)))


@cache
def size_classes(largest: int, alike: Fraction = ALIKE) -> np.ndarray:
    """First size of each class; alike sets lie in the same class or in neighbouring ones."""
    first = [1]
    while first[-1] <= largest / alike:
        first.append(int(first[-1] / alike) + 1)
    return np.array([*first, int(first[-1] / alike) + 1, int(first[-1] / alike / alike) + 2])


@cache
def spare_per(alike: Fraction = ALIKE) -> int:
    """Blocks for each spare one, such that even the smallest sets of a deal leave fewer blocks empty than are spare."""
    filling = float(alike**2 * (1 + alike) / (2 * (1 - alike)))  # shingles of such a set for each difference
    return next(per for per in range(SPARE_PER, 0, -1) if (per + 1) * exp(-filling * per / (per + 1)) <= 0.75)


def block_counts(classes: np.ndarray, alike: Fraction = ALIKE) -> tuple[np.ndarray, np.ndarray]:
    """(most differences of two alike sets, blocks) for each class of the larger set."""
    most = np.array([int((1 - alike) * 2 * (int(end) - 1) / (1 + alike)) for end in classes[1:]])
    return most, most + SPARE + most // spare_per(alike)


class _Sets:
    """The distinct shingles of the texts of a slice: sorted by text, with a 64-bit name for each set."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, size: int) -> None:
        doc, _, _, words = find_words(data, offsets)
        doc, found = shingles(doc, words, size)
        order = np.lexsort((found, doc))
        doc, found = doc[order], found[order]
        new = np.append(True, (doc[1:] != doc[:-1]) | (found[1:] != found[:-1]))[: len(doc)]
        self.doc, self.found = doc[new], found[new]
        self.counts = np.bincount(self.doc, minlength=len(offsets) - 1)
        self.ends = np.cumsum(self.counts)
        sums = np.append(np.uint64(0), np.cumsum(mix(self.found ^ np.uint64(_SEED)), dtype=np.uint64))
        self.names = mix(sums[self.ends] - sums[self.ends - self.counts] + self.counts.astype(np.uint64)).view(np.int64)


    def sketches(self) -> pa.ListArray:
        """For each set, the parities of the numbers of its shingles in hash buckets: 64 to a word, a power of two of words.

        Each shingle that only one of two sets holds changes one parity, so the
        sets have no fewer differences than their sketches.
        """
        words = np.int64(1) << np.log2(np.maximum(self.counts // 64, 1)).astype(np.int64)
        ends = np.cumsum(words)
        hashed = mix(self.found ^ np.uint64(_SEED))
        at = (ends - words)[self.doc] + (hashed.view(np.int64) & (words[self.doc] - 1))
        parities = np.zeros(int(words.sum()), np.uint64)
        np.bitwise_xor.at(parities, at, np.uint64(1) << (hashed >> np.uint64(58)))
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(parities.view(np.int64)))


def sketched_differences(a: np.ndarray, b: np.ndarray) -> int:
    """Differences between two sketches; the longer one is folded to the length of the other."""
    words = min(len(a), len(b))
    folded = np.bitwise_xor.reduce(np.concatenate([a, b]).reshape(-1, words), axis=0)
    return int(np.bitwise_count(folded.view(np.uint64)).sum())


def _block_keys(sets: _Sets, chosen: np.ndarray, ahead: int, alike: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """(set, key) of every block of the chosen sets, in the class of their size or the one ``ahead``.

    Two sets might agree on nothing but blocks that both have empty.  A set with
    as many empty blocks as could hide an agreement is dealt again by another
    hash, until it has fewer; alike sets thus meet in the first deal in which
    either of them has few.
    """
    counts = sets.counts
    classes = size_classes(int(counts.max(initial=1)), alike)
    at = np.searchsorted(classes, counts, "right") - 1 + ahead
    most, blocks = block_counts(classes, alike)
    owners, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    deal = 0
    while len(chosen):
        own_blocks = np.zeros(len(counts), np.int64)
        own_blocks[chosen] = blocks[at[chosen]]
        first = np.cumsum(own_blocks) - own_blocks
        inside = own_blocks[sets.doc] > 0
        doc, found = sets.doc[inside], sets.found[inside]
        salted = mix(found + (np.uint64(deal * 1024) + at[doc].astype(np.uint64)) * np.uint64(_SEED))
        block = first[doc] + ((salted >> np.uint64(32)) * own_blocks[doc].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        total = np.zeros(int(own_blocks.sum()), np.uint64)
        np.add.at(total, block, mix(salted))
        filled = np.bincount(block, minlength=len(total)) > 0
        owner = np.repeat(np.arange(len(counts)), own_blocks)
        number = np.arange(len(total)) - first[owner]
        key = mix(total + (number.astype(np.uint64) + (at[owner].astype(np.uint64) + np.uint64(deal * 1024 + 1) << np.uint64(32))) * np.uint64(_SEED))
        owners.append(owner[filled])
        keys.append(key[filled])
        empty = np.bincount(owner[~filled], minlength=len(counts))
        chosen = chosen[empty[chosen] >= (blocks - most)[at[chosen]]]
        deal += 1
    return np.concatenate(owners), np.concatenate(keys)


def _subset_keys(sets: _Sets, chosen: np.ndarray, boundary: int, alike: Fraction) -> tuple[list[int], list[int]]:
    """(set, key) of the subsets that the chosen light sets may share with light sets of other or equal size."""
    owners, keys = [], []
    for i in chosen.tolist():
        n = int(sets.counts[i])
        elements = mix(sets.found[sets.ends[i] - n : sets.ends[i]])
        for m in partner_sizes(n, alike):
            size = shared(n, m, alike)
            if m > boundary or size > min(n, m) or n == m == size:
                continue
            subsets = np.array(list(combinations(range(n), size)))
            found = mix(elements[subsets].sum(axis=1, dtype=np.uint64) + np.uint64(min(n, m) * 64 + max(n, m)))
            owners += [i] * len(found)
            keys += found.tolist()
    return owners, keys


def shingle_sets(documents: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, n_shingles, node): the size and the name of every document's set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_slices(batch["text"]):
                sets = _Sets(data, offsets, size)
                doc_id, text_hash = (batch[name].slice(at, len(sets.counts)) for name in ("doc_id", "text_hash"))
                counts, names = pa.array(sets.counts.astype(np.int64)), pa.array(sets.names)
                yield pa.RecordBatch.from_arrays([doc_id, text_hash, counts, names], ["doc_id", "text_hash", "n_shingles", "node"])

    hashed = documents.withColumn("text_hash", F.xxhash64("text"))
    return hashed.mapInArrow(describe, "doc_id long, text_hash long, n_shingles long, node long")


def _choose_boundary(described: DataFrame, alike: Fraction) -> int:
    """The largest light size, such that subsets and blocks are fewest in all."""
    sizes = described.filter(F.col("n_shingles").between(LIGHTEST + 1, HEAVIEST)).groupBy("n_shingles").count().collect()
    classes = size_classes(HEAVIEST, alike)
    blocks = block_counts(classes, alike)[1]
    saved = {HEAVIEST - k: 0 for k in range(HEAVIEST - LIGHTEST + 1)}
    for row in sizes:
        n, at = row["n_shingles"], int(np.searchsorted(classes, row["n_shingles"], "right")) - 1
        for boundary in saved:
            saved[boundary] += row["count"] * (int(blocks[at] + blocks[at + 1]) - subset_count(n, alike)) * (n <= boundary)
    return max(saved, key=lambda boundary: (saved[boundary], -boundary))


def _lists(documents: DataFrame, boundary: int, size: int, alike: Fraction) -> DataFrame:
    """(key, node) of all lists with two nodes or more; short lists come as pairs (node, other) without a key."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # equal sets are listed once for each task
        for batch in batches:
            for _, data, offsets in text_slices(batch["text"], 1 << 20):
                sets = _Sets(data, offsets, size)
                fresh = np.array([i for i, name in enumerate(sets.names.tolist()) if sets.counts[i] and name not in seen and not seen.add(name)], np.int64)
                if len(seen) > BROADCAST_IDS:
                    seen.clear()
                counts = sets.counts[fresh]
                light = fresh[counts <= boundary]
                meets_heavy = fresh[counts > float(alike) * boundary]
                owners, keys = _subset_keys(sets, light, boundary, alike)
                parts = [(np.array(owners, np.int64), np.array(keys, np.uint64)), *(_block_keys(sets, meets_heavy, ahead, alike) for ahead in (0, 1))]
                owner, key = (np.concatenate(x) for x in zip(*parts))
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(sets.names[owner])], ["key", "node"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by key and node."""
        held = np.zeros((2, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([held, np.stack([batch["key"].to_numpy(), batch["node"].to_numpy()])], axis=1)
            done = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
            held = rows[:, done:]
            yield from _runs(rows[:, :done])
        yield from _runs(held)

    emitted = documents.mapInArrow(emit, "key long, node long")
    return emitted.repartition("key").sortWithinPartitions("key", "node").mapInArrow(gather, "key long, node long, other long")


def _runs(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
    key, node = rows
    new = np.append(True, (key[1:] != key[:-1]) | (node[1:] != node[:-1]))[: len(key)]
    key, node = key[new], node[new]
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    size = np.diff(np.append(starts, len(key)))
    pairs = [np.zeros((0, 2), np.int64)]
    for gap in range(1, SHORT_LIST):
        for first in range(SHORT_LIST - gap):
            at = starts[(size > first + gap) & (size <= SHORT_LIST)] + first
            pairs.append(np.stack([node[at], node[at + gap]], axis=1))
    pairs = np.unique(np.concatenate(pairs), axis=0)
    long = np.repeat(size > SHORT_LIST, size)
    key = pa.concat_arrays([pa.nulls(len(pairs), pa.int64()), pa.array(key[long])])
    other = pa.concat_arrays([pa.array(pairs[:, 1]), pa.nulls(int(long.sum()), pa.int64())])
    if len(key):
        yield pa.RecordBatch.from_arrays([key, pa.array(np.concatenate([pairs[:, 0], node[long]])), other], ["key", "node", "other"])


def _possible_pairs(pairs: DataFrame, sets: DataFrame, alike: Fraction) -> DataFrame:
    """The pairs (a, b, x, y) whose sets a and b may be alike by their sizes and sketches."""

    @F.arrow_udf("long")
    def differences(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([sketched_differences(x.values.to_numpy(), y.values.to_numpy()) for x, y in zip(a, b)], pa.int64())

    first = sets.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("sketch").alias("of_a"))
    second = sets.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("sketch").alias("of_b"))
    n, m = F.col("n_a"), F.col("n_b")
    sized = pairs.join(first, "a").join(second, "b").filter(alike.numerator * F.greatest(n, m) <= alike.denominator * F.least(n, m))
    most = (alike.denominator - alike.numerator) * (n + m)
    return sized.filter((alike.denominator + alike.numerator) * differences("of_a", "of_b") <= most).select("a", "b", "x", "y")


def _alike_pairs(pairs: DataFrame, sets: DataFrame, alike: Fraction) -> DataFrame:
    """(x, y) of the pairs (a, b, x, y) whose sets a and b are alike."""

    @F.arrow_udf("long")
    def common(a: pa.Array, b: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(a, b):
            x, y = x.values.to_numpy(), y.values.to_numpy()
            place = np.minimum(np.searchsorted(y, x), len(y) - 1)
            found.append(int((y[place] == x).sum()))
        return pa.array(found, pa.int64())

    possible = stored(_possible_pairs(pairs, sets, alike), "possible")

    needed = stored(possible.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "needed")
    chosen = sets.join(F.broadcast(needed) if needed.count() <= BROADCAST_IDS else needed, "node", "left_semi")

    def side(name: str) -> DataFrame:
        return chosen.select(F.col("node").alias(name), F.col("shingles").alias(f"of_{name}"))

    both, sizes = common("of_a", "of_b"), F.size("of_a") + F.size("of_b")
    checked = possible.join(side("a"), "a").join(side("b"), "b").select("x", "y", sizes.alias("sizes"), both.alias("both"))
    return checked.filter(alike.denominator * F.col("both") >= alike.numerator * (F.col("sizes") - F.col("both"))).select("x", "y")


def link_documents(documents: DataFrame, size: int = SHINGLE_WORDS, alike: Fraction = ALIKE) -> DataFrame:
    """(doc_id, n_shingles, component_id, group, text_hash) of every document.

    A document's set holds the distinct runs of ``size`` words, with A-Z in
    lower case, or its whole word sequence if that is shorter.  Documents whose
    sets have a Jaccard similarity of ``alike`` or more, 3/4 at least, are linked;
    component_id is the smallest doc_id that links lead to, and ``group`` names the
    component even where rows of several groups share a doc_id.  text_hash is Spark's xxhash64
    of the text, which tells such rows apart.  Null, empty and blank texts have
    no shingles and are linked with nothing.  Repeated rows all stay.
    """
    if not LEAST_ALIKE <= alike < 1:
        raise ValueError(f"alike must be from {LEAST_ALIKE} to below 1, not {alike}")
    spark = documents.sparkSession
    ship(spark)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    path = scratch_path(spark, "links")
    shingle_sets(rows, size).write.parquet(f"{path}/described")
    described = spark.read.parquet(f"{path}/described")
    filled = described.filter("n_shingles > 0")

    _lists(rows, _choose_boundary(filled, alike), size, alike).write.parquet(f"{path}/lists")
    lists = spark.read.parquet(f"{path}/lists")
    listed = lists.filter("key is not null").select("key", "node")
    pairs = lists.filter("key is null").select(F.col("node").alias("a"), F.col("other").alias("b")).distinct()

    # The sets of all nodes in a list, each from one of its documents.
    wanted = lists.select("node").unionByName(lists.filter("other is not null").select(F.col("other").alias("node"))).distinct()
    firsts = filled.join(wanted, "node", "left_semi").groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    chosen = stored(firsts.select("node", F.col("first.doc_id").alias("_doc_id"), F.col("first.text_hash").alias("_text_hash")), "chosen")
    few = chosen.count() <= BROADCAST_IDS

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch["text"]):
                sets = _Sets(data, offsets, size)
                found = pa.ListArray.from_arrays(pa.array(np.append(0, sets.ends).astype(np.int32)), pa.array(sets.found.view(np.int64) ^ np.int64(-(1 << 63))))
                columns = [pa.array(sets.names), pa.array(sets.counts.astype(np.int64)), sets.sketches(), found]
                yield pa.RecordBatch.from_arrays(columns, ["node", "n", "sketch", "shingles"])

    # Repeated rows are dropped as texts, which shrink better than hashes on their way.
    is_chosen = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_hash"))
    of_interest = rows.join(F.broadcast(chosen) if few else chosen, is_chosen).select("node", "text").dropDuplicates(["node"])
    sets = stored(of_interest.select("text").mapInArrow(collect_sets, "node long, n long, sketch array<long>, shingles array<long>"), "sets")

    # Each turn links the components found so far; x and y are those of a and b.
    listed = listed.withColumn("component", F.col("node"))
    grouped = described.withColumn("group", F.when(F.col("n_shingles") > 0, F.col("node")))
    for turn in range(LEADER_ROUNDS + 1):
        by_leader = turn < LEADER_ROUNDS
        found = _leader_pairs(listed, turn) if by_leader else _pairs_apart(listed, sets, alike)
        found.distinct().write.parquet(f"{path}/compared-{turn}")
        compared = spark.read.parquet(f"{path}/compared-{turn}")
        if not turn:
            compared = compared.unionByName(pairs.select("a", "b", F.col("a").alias("x"), F.col("b").alias("y")))
        links = _alike_pairs(compared, sets, alike)
        connected_components(links, "x", "y").write.parquet(f"{path}/merged-{turn}")
        latest = spark.read.parquet(f"{path}/merged-{turn}").select(F.col("node").alias("_before"), F.col("component").alias("_now"))
        grouped = _renamed(grouped, "group", latest)
        if not by_leader:
            break
        named = _renamed(listed, "component", latest)
        apart = named.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x != y").select("key")
        named.join(apart, "key", "left_semi").write.parquet(f"{path}/apart-{turn}")
        listed = spark.read.parquet(f"{path}/apart-{turn}")
        if listed.isEmpty():
            break

    # A document alone in its group is its own component.
    shared_groups = grouped.filter("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n")).filter("n > 1")
    joined = grouped.join(shared_groups.drop("n"), "group", "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "group", "text_hash")


def _renamed(rows: DataFrame, name: str, latest: DataFrame) -> DataFrame:
    """``rows`` with the component in column ``name`` replaced by the one that it is now part of."""
    joined = rows.join(latest, F.col(name) == F.col("_before"), "left")
    return joined.withColumn(name, F.coalesce("_now", name)).drop("_before", "_now")


def _leader_pairs(listed: DataFrame, turn: int) -> DataFrame:
    """(a, b, x, y): every node of a list with the list's leader, if their components x and y differ."""
    rank = F.xxhash64("node", F.pmod("key", F.lit(LEADERS)), F.lit(turn))
    leaders = listed.groupBy("key").agg(F.min_by(F.struct("node", "component"), rank).alias("leader"))
    found = listed.join(leaders, "key").filter("component != leader.component")
    return found.select(F.col("node").alias("a"), F.col("leader.node").alias("b"), F.col("component").alias("x"), F.col("leader.component").alias("y"))


def _pairs_apart(listed: DataFrame, sets: DataFrame, alike: Fraction) -> DataFrame:
    """(a, b, x, y): pairs of listed nodes in different components x and y that may be alike.

    Sorted by any common order, alike sets share one of their first shingles.
    The order is by how often shingles occur, rare ones first, so that nodes that
    only have a common passage do not meet.
    """
    nodes = listed.select("node", "component").distinct()
    chosen = sets.join(nodes, "node").select("node", "component", "shingles")

    def bucket(found: np.ndarray) -> np.ndarray:
        return (mix(found.view(np.uint64)) >> np.uint64(64 - COUNTED_BITS)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTED_BITS, np.int64)
        for batch in batches:
            total += np.bincount(bucket(batch["shingles"].flatten().to_numpy()), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    # A table of fixed size: shingles are counted by hash bucket.
    counts = chosen.select("shingles").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    often = np.zeros(1 << COUNTED_BITS, np.int64)
    often[counts["bucket"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64)

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch["shingles"].flatten().to_numpy()
            n = batch["shingles"].value_lengths().to_numpy().astype(np.int64)
            owner = np.repeat(np.arange(len(n)), n)
            order = np.lexsort((found, often[bucket(found)], owner))
            left = np.repeat(np.cumsum(n), n) - np.arange(len(found))  # shingles from this one on
            early = alike.denominator * left >= alike.numerator * n[owner]
            at = pa.array(owner[early])
            columns = [batch["node"].take(at), batch["component"].take(at), pa.array(found[order][early]), pa.array(n[owner][early]), pa.array(left[early])]
            yield pa.RecordBatch.from_arrays(columns, ["node", "component", "shingle", "n", "left"])

    path = scratch_path(listed.sparkSession, "rare")
    chosen.mapInArrow(first_shingles, "node long, component long, shingle long, n long, left long").write.parquet(path)
    rare = listed.sparkSession.read.parquet(path)
    both, part = alike.numerator + alike.denominator, alike.numerator
    small = rare.filter(both * F.col("left") >= 2 * part * F.col("n")).alias("s")
    needed = part * (F.col("s.n") + F.col("l.n"))
    may_be_alike = (
        (F.col("s.shingle") == F.col("l.shingle"))
        & (F.col("s.component") != F.col("l.component"))
        & (F.struct("s.n", "s.node") < F.struct("l.n", "l.node"))
        & (both * F.least("s.left", "l.left") >= needed)
    )
    found = small.join(rare.alias("l"), may_be_alike)
    return found.select(F.col("s.node").alias("a"), F.col("l.node").alias("b"), F.col("s.component").alias("x"), F.col("l.component").alias("y"))
