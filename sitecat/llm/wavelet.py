"""Token ids stored as wavelet matrices: compressed, yet open to random access.

A shard holds up to ``SHARD_TOKENS`` ids of consecutive documents as one bit
plane per bit of an id, most significant first.  Going down a plane, ids with
bit 0 move to the front and ids with bit 1 behind them, both in order, so that
rank on the planes answers "which id stands at position i", "how often does an
id occur before i" and "where is its k-th occurrence" without decoding the
shard.  Shards are rows of Parquet files, written in ascending doc_id order, so
any store that Spark reaches can hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitecat.llm.documents import in_id_order
from sitecat.llm.shipping import ship
from sitecat.llm.tokens import encoder

SHARD_TOKENS = 1 << 20
BITS = 16
_BLOCK = 512  # bits per entry of the rank directory

SHARD_SCHEMA = (
    "part int, shard int, start_in_part long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "zeros array<long>, planes array<binary>, ranks array<binary>"
)


class WaveletMatrix:
    """Access, rank and select over a sequence of ids below 2 ** number of planes."""

    def __init__(self, n: int, zeros: list[int], planes: list[bytes], ranks: list[bytes]) -> None:
        self.n = n
        self.zeros = zeros
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, np.uint32) for r in ranks]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int = BITS) -> WaveletMatrix:
        if len(ids) and int(ids.max()) >> bits:
            raise ValueError(f"an id needs more than {bits} bits")
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        zeros, planes, ranks = [], [], []
        for level in range(bits - 1, -1, -1):
            ones = (ids & ids.dtype.type(1 << level)) != 0
            low = ids[~ones]
            plane = np.packbits(ones, bitorder="little")
            plane = np.concatenate([plane, np.zeros(-len(plane) % (_BLOCK // 8), np.uint8)])
            per_block = np.bitwise_count(plane.view(np.uint64)).reshape(-1, _BLOCK // 64).sum(axis=1, dtype=np.uint32)
            zeros.append(len(low))
            planes.append(plane.tobytes())
            ranks.append(np.concatenate([[0], np.cumsum(per_block)]).astype(np.uint32).tobytes())
            ids = np.concatenate([low, ids[ones]])
        return cls(len(ids), zeros, planes, ranks)

    def _ones(self, level: int, i: int) -> int:
        """Set bits before position i."""
        block = i // _BLOCK
        plane, start = self.planes[level], block * _BLOCK // 8
        end = i // 8
        count = int(self.ranks[level][block]) + int(np.bitwise_count(plane[start:end]).sum())
        return count + (int(plane[end]) & ((1 << i % 8) - 1)).bit_count() if i % 8 else count

    def access(self, i: int) -> int:
        """The id at position i."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit = int(self.planes[level][i // 8]) >> i % 8 & 1
            ones = self._ones(level, i)
            i = zeros + ones if bit else i - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie below the last plane."""
        if token >> len(self.zeros) or token < 0:
            return 0, 0
        low, high = 0, end
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones(level, low), self._ones(level, high)
            low, high = (zeros + a, zeros + b) if token >> len(self.zeros) - 1 - level & 1 else (low - a, high - b)
        return low, high

    def rank(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before position ``end``; by default all."""
        low, high = self._range(token, self.n if end is None else min(max(end, 0), self.n))
        return high - low

    def select(self, token: int, k: int) -> int:
        """Position of the k-th occurrence of ``token``, counted from 0."""
        low, high = self._range(token, self.n)
        if not 0 <= k < high - low:
            raise IndexError(k)
        i = low + k
        for level in range(len(self.zeros) - 1, -1, -1):
            bit = token >> len(self.zeros) - 1 - level & 1
            i = self._find(level, bit, i - self.zeros[level] if bit else i)
        return i

    def _find(self, level: int, bit: int, k: int) -> int:
        """Position of the k-th bit equal to ``bit``."""
        ranks = self.ranks[level].astype(np.int64)
        before = ranks if bit else np.arange(len(ranks)) * _BLOCK - ranks
        block = int(np.searchsorted(before, k, "right")) - 1
        bits = np.unpackbits(self.planes[level][block * _BLOCK // 8 : (block + 1) * _BLOCK // 8], bitorder="little")
        return block * _BLOCK + int(np.flatnonzero(bits == bit)[k - before[block]])

    def ids(self) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane upwards."""
        kind = np.uint16 if len(self.zeros) <= 16 else np.uint32
        values = np.zeros(self.n, kind)
        for level in range(len(self.zeros) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.n, bitorder="little").view(bool)
            above = np.empty(self.n, kind)
            above[~ones] = values[: self.zeros[level]]
            above[ones] = values[self.zeros[level] :] | kind(1 << len(self.zeros) - 1 - level)
            values = above
        return values


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int | None = None, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every whole text and write the ids to ``path`` in ascending doc_id order.

    ``end_id`` is appended to each document.  Null and empty texts hold the end
    id alone; rows that repeat a doc_id are all stored, side by side; columns
    other than doc_id and text are ignored.  A shard is closed by the document
    that fills it, so no document is split.
    """
    ship(documents.sparkSession)
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = encoder(tokenizer).encode_all
        part = TaskContext.get().partitionId()
        number = start = held = 0
        doc_ids, lengths, parts = [], [], []

        def close() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(parts), "<u4"))
            row = {
                "part": part, "shard": number, "start_in_part": start, "n_tokens": held, "doc_ids": doc_ids, "lengths": lengths,
                "zeros": matrix.zeros, "planes": [p.tobytes() for p in matrix.planes], "ranks": [r.tobytes() for r in matrix.ranks],
            }
            return pa.RecordBatch.from_pylist([row], schema=_ARROW)

        for batch in batches:
            for doc_id, encoded in zip(batch["doc_id"].to_pylist(), encode_all(text.as_py() for text in batch["text"])):
                ids = encoded + end
                doc_ids.append(doc_id)
                lengths.append(len(ids) // 4)
                parts.append(ids)
                held += len(ids) // 4
                if held >= shard_tokens:
                    yield close()
                    number, start, held = number + 1, start + held, 0
                    doc_ids, lengths, parts = [], [], []
        if doc_ids:
            yield close()

    rows = in_id_order(documents).withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(shards, SHARD_SCHEMA)
    # Small row groups: a reader holds one of them at a time.
    rows.write.option("compression", "zstd").option("parquet.block.size", 16 << 20).parquet(path)


_ARROW = pa.schema(
    [
        ("part", pa.int32()), ("shard", pa.int32()), ("start_in_part", pa.int64()), ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("zeros", pa.list_(pa.int64())),
        ("planes", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary())),
    ]
)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards under ``path`` with ``start``, the number of ids in all shards before each.

    Only the totals per written partition meet in one place.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("_all"))
    offsets = totals.select("part", F.coalesce(F.sum("_all").over(before), F.lit(0)).alias("_before"))
    return shards.join(F.broadcast(offsets), "part").withColumn("start", F.col("_before") + F.col("start_in_part")).drop("_before")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, tokens) of every stored document.

    ``start`` counts the ids of all documents before it; ``tokens`` holds its
    ids as little-endian unsigned 32-bit integers.
    """
    ship(spark)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i].as_py() for name in batch.schema.names}
                ids = WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["ranks"]).ids().astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                tokens = pa.Array.from_buffers(
                    pa.binary(), len(ends), [None, pa.py_buffer(np.append(0, ends * 4).astype(np.int32)), pa.py_buffer(ids)]
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + starts), pa.array(row["lengths"], pa.int64()), tokens],
                    ["doc_id", "start", "n_tokens", "tokens"],
                )

    needed = read_shards(spark, path).select("doc_ids", "lengths", "n_tokens", "start", "zeros", "planes", "ranks")
    return needed.mapInArrow(documents, "doc_id long, start long, n_tokens long, tokens binary")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """(doc_id, position) of every occurrence of an id, by select on each shard."""
    ship(spark)

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix = WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["ranks"])
                at = np.array([matrix.select(token, k) for k in range(matrix.rank(token))], np.int64)
                ends = np.cumsum(row["lengths"])
                doc = np.searchsorted(ends, at, "right")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["doc_ids"][d] for d in doc], pa.int64()), pa.array(at - (ends - row["lengths"])[doc], pa.int64())],
                    ["doc_id", "position"],
                )

    needed = spark.read.schema(SHARD_SCHEMA).parquet(path).select("doc_ids", "lengths", "n_tokens", "zeros", "planes", "ranks")
    return needed.mapInArrow(occurrences, "doc_id long, position long")
