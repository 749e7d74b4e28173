"""Context-triggered piecewise hashes: fingerprints that survive local edits.

A rolling hash of the last seven bytes decides where a piece ends, so an edit
moves only the piece ends near it.  Each piece gives one character of the
signature.  How rare a trigger must be (the block size) grows with the text so
that a signature has at most 64 pieces; a fingerprint holds the signatures of
its block size and of the next, and reads ``size:signature:next signature``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from sitecat.llm.documents import text_of
from sitecat.llm.shipping import ship
from sitecat.llm.words import byte_sums, mix, text_slices

WINDOW = 7
PIECES = 64
COMMON = 7  # adjacent pieces that two signatures must share to count as alike
_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)

ROWS_PER_RANGE = 2_000
MOST_RANGES = 10_000


def _fingerprints(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    n = len(data)
    sums, down = byte_sums(data)
    at = np.arange(n)
    doc_start = np.repeat(offsets[:-1], np.diff(offsets))
    since = np.maximum(at + 1 - WINDOW, doc_start)
    rolling = mix((sums[1:] - sums[since]) * down[since])
    # Block size of a trigger: the number of trailing zero bits.
    lowest = rolling & (~rolling + np.uint64(1))
    rarity = np.bitwise_count(lowest - np.uint64(1)).astype(np.int64)
    found = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        own = rarity[start:end]
        at_least = np.cumsum(np.bincount(own, minlength=66)[::-1])[::-1]
        size = int(np.argmax(at_least <= PIECES))
        signatures = []
        for level in (size, size + 1):
            ends = np.flatnonzero(own >= level) + start + 1
            if end > start and (not len(ends) or ends[-1] < end):
                ends = np.append(ends, end)
            begins = np.append(start, ends[:-1])[: len(ends)]
            pieces = mix((sums[ends] - sums[begins]) * down[begins])
            signatures.append(_LETTERS[(pieces >> np.uint64(58)).astype(np.int64)].tobytes().decode())
        found.append(f"{size}:{signatures[0]}:{signatures[1]}")
    return found


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text.  Null counts as empty; equal texts have equal fingerprints."""

    @F.arrow_udf("string")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([x for _, data, offsets in text_slices(batch) for x in _fingerprints(data, offsets)], pa.string())

    return of(text.cast("string"))


@F.arrow_udf(BinaryType())
def _compressed(text: pa.Array) -> pa.Array:
    """Each text in zstd, after its length in bytes."""
    raw = (x.as_buffer() for x in text.cast(pa.binary()))
    return pa.array([x.size.to_bytes(4, "little") + pa.compress(x, "zstd", asbytes=True) for x in raw], pa.binary())


@F.arrow_udf(StringType())
def _restored(packed: pa.Array) -> pa.Array:
    """The texts that ``_compressed`` packed."""
    ends = np.cumsum([0, *(int.from_bytes(x.as_buffer()[:4], "little") for x in packed)])
    data = np.empty(ends[-1], np.uint8)  # filled text by text, so that the batch is held once
    for x, start, end in zip(packed, ends[:-1].tolist(), ends[1:].tolist()):
        data[start:end] = np.frombuffer(pa.decompress(x.as_buffer()[4:], end - start, "zstd"), np.uint8)
    return pa.Array.from_buffers(pa.string(), len(packed), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


def _alike(a: Column, b: Column) -> Column:
    """1 less the edits per piece, or 0 for signatures that share no run of pieces."""
    shorter, longer = F.least(F.length(a), F.length(b)), F.greatest(F.length(a), F.length(b))
    run = F.least(F.lit(COMMON), F.greatest(F.lit(1), F.ceil(shorter / 2))).cast("int")

    def runs(s: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(s) - run + 1)), lambda i: F.substring(s, i, run))

    return F.when(a == b, 1.0).when(shorter == 0, 0.0).when(F.arrays_overlap(runs(a), runs(b)), 1 - F.levenshtein(a, b) / longer).otherwise(0.0)


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two columns of fingerprints, 0 to 1, from signatures of the same block size; 0 if there are none."""
    first, second = F.split(a, ":"), F.split(b, ":")
    size_a, size_b = first[0].cast("int"), second[0].cast("int")
    return (
        F.when(a == b, 1.0)
        .when(size_a == size_b, F.greatest(_alike(first[1], second[1]), _alike(first[2], second[2])))
        .when(size_a == size_b + 1, _alike(first[1], second[2]))
        .when(size_a + 1 == size_b, _alike(first[2], second[1]))
        .otherwise(0.0)
    )


def with_next_document(documents: DataFrame) -> DataFrame:
    """(doc_id, text, fingerprint, next_text, next_fingerprint): each document beside its successor.

    The successor has the next doc_id in ascending order; the first document
    follows the last.  Rows that share a doc_id follow each other by a hash of
    their texts.  A null doc_id comes first, a null text counts as empty.

    The id range is cut at quantiles, and each range also gets the first
    document of the range after it, so texts are shuffled once, compressed, and no
    task holds more than a range.
    """
    spark = documents.sparkSession
    ship(spark)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    count = rows.count()
    ranges = max(1, min(MOST_RANGES, count // ROWS_PER_RANGE))
    cuts = []
    if ranges > 1:
        cuts = rows.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0] or []
    bounds = np.array(sorted(set(cuts)), np.int64)

    @F.arrow_udf("int")
    def range_of(ids: pa.Array) -> pa.Array:
        known = ids.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
        return pa.array(np.searchsorted(bounds, known, "left").astype(np.int32))

    ids = rows.select("doc_id").withColumn("range", range_of("doc_id"))
    # One row per range: where its first document goes a second time.
    firsts = sorted((r["range"], r["first"]) for r in ids.groupBy("range").agg(F.min(F.struct("doc_id")).alias("first")).collect())
    follows = [(first["doc_id"], firsts[k - 1][0]) for k, (_, first) in enumerate(firsts)]
    heads = spark.createDataFrame(follows, "head_id long, range int")
    first_rows = (
        rows.join(F.broadcast(heads), rows["doc_id"].eqNullSafe(heads["head_id"]))
        .groupBy("range")
        .agg(F.min_by("text", F.xxhash64("text")).alias("text"))
        .select(F.lit(None).cast("long").alias("doc_id"), "text", "range", F.lit(True).alias("head"))
    )
    all_rows = rows.withColumn("range", range_of("doc_id")).withColumn("head", F.lit(False)).unionByName(first_rows)
    packed = {"fingerprint": fingerprint(F.col("text")), "packed": _compressed("text"), "tie": F.xxhash64("text")}
    all_rows = all_rows.withColumns(packed).drop("text")
    order = Window.partitionBy("range").orderBy("head", F.col("doc_id").asc_nulls_first(), "tie")
    following = F.lead(F.struct("packed", "fingerprint")).over(order)
    paired = all_rows.withColumn("next", following).filter(~F.col("head"))
    texts = [_restored("packed").alias("text"), "fingerprint", _restored("next.packed").alias("next_text")]
    return paired.select("doc_id", *texts, F.col("next.fingerprint").alias("next_fingerprint"))
