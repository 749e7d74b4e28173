"""Training sequences packed in corpus order by dynamic programming.

Each partition of the ordered corpus is one stream of ids.  A sequence is a
window of at most ``length`` ids that ends at a document end, a sentence end,
or, in a sentence too long to keep whole, inside it.  Its cost is its padding
plus a penalty for what it cuts; the cheapest series of cuts follows from

    best[j] = penalty[j] + length - end[j] + min(best[i] + end[i])

over the earlier cuts i within reach, whose minimum a monotone queue yields in
constant time per cut.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecat.llm.documents import in_id_order
from sitecat.llm.shipping import ship
from sitecat.llm.tokens import encoder

LENGTH = 2048
CUT_DOCUMENT = 16  # a cut between two sentences of a document weighs as much as so many ids of padding
CUT_SENTENCE = 64
LONGEST_SENTENCE = 256  # longer ones may be cut inside, at multiples of CUT_STEP
CUT_STEP = 64
BLOCK_TOKENS = 1 << 20  # ids that are planned together; the last sequence of a block is planned anew with the next


def plan_cuts(ends: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Indexes of the cheapest cuts; the last end is always one.

    ``ends`` ascends in steps of at most ``length`` and starts above 0.
    """
    ends, penalties = [0, *ends.tolist()], [0, *penalties.tolist()]
    penalties[-1] = 0
    came_from = [0] * len(ends)
    queue: deque[tuple[int, int, int]] = deque([(0, 0, 0)])  # (best + end, end, index), ascending in both
    for j in range(1, len(ends)):
        end = ends[j]
        while queue[0][1] < end - length:
            queue.popleft()
        value, _, came_from[j] = queue[0]
        value += penalties[j] + length
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, end, j))
    cuts, j = [], len(ends) - 1
    while j:
        cuts.append(j - 1)
        j = came_from[j]
    return cuts[::-1]


def candidate_cuts(ids: np.ndarray, doc_ends: np.ndarray, sentence_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends where a sequence may stop, and the penalty of each."""
    closing = sentence_end[ids]
    closing[:-1] &= ~closing[1:]  # a run such as "?!" closes once
    weight = np.full(len(ids) + 1, -1)
    weight[np.flatnonzero(closing) + 1] = CUT_DOCUMENT
    weight[doc_ends] = 0
    ends = np.flatnonzero(weight >= 0)
    gaps = np.diff(ends, prepend=0)
    for end, gap in zip(ends[gaps > LONGEST_SENTENCE].tolist(), gaps[gaps > LONGEST_SENTENCE].tolist()):
        weight[end - gap + CUT_STEP : end : CUT_STEP] = CUT_SENTENCE
    ends = np.flatnonzero(weight >= 0)
    ends = ends[ends > 0]
    return ends, weight[ends]


def powers_of_two(n: int) -> list[int]:
    """n as a sum of descending powers of two."""
    return [1 << k for k in range(n.bit_length() - 1, -1, -1) if n >> k & 1]


def sentence_ends(tokenizer: str) -> np.ndarray:
    """For each id, whether its text ends with a full stop, a question or exclamation mark, or a line end."""
    vocabulary = encoder(tokenizer).tokenizer.get_vocab()
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    ends[[i for piece, i in vocabulary.items() if re.search("[.!?Ċ]$", piece)]] = True  # U+010A: a line end in this alphabet
    return ends


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, length: int = LENGTH) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` ids, in ascending doc_id order.

    Returns one row per piece: doc_id, start (ids of its document before it),
    length, tokens (its ids as little-endian unsigned 32-bit integers),
    doc_tokens (ids of its document, the end id included), sequence_id and
    offset (its place in the sequence).  Null and empty texts hold the end id
    alone.  Rows that repeat a doc_id are packed one by one.  Other columns are
    ignored.  What is left at the end of a partition goes into sequences whose
    lengths are powers of two, which need no padding.
    """
    ship(documents.sparkSession)
    end = np.array([end_id], "<u4").tobytes()
    schema = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = encoder(tokenizer).encode_all
        closes = sentence_ends(tokenizer)
        sequence = TaskContext.get().partitionId() << 33
        # Documents not yet packed: ids, (doc_id, ids packed before, all ids).
        parts: list[bytes] = []
        about: list[tuple[int | None, int, int]] = []
        held = 0

        def settle(last: bool) -> pa.RecordBatch:
            nonlocal sequence, parts, about, held
            ids = np.frombuffer(b"".join(parts), "<u4")
            doc_ends = np.cumsum([len(p) // 4 for p in parts])
            ends, penalties = candidate_cuts(ids, doc_ends, closes)
            cuts = ends[plan_cuts(ends, penalties, length)]
            open_from = int(cuts[-2]) if len(cuts) > 1 else 0
            cuts = cuts[:-1]
            if last and len(ids) > open_from:
                cuts = np.append(cuts, open_from + np.cumsum(powers_of_two(len(ids) - open_from)))
            done = int(cuts[-1]) if len(cuts) else 0
            # A piece starts where a document or a sequence starts.
            doc_starts = np.append(0, doc_ends[:-1])
            starts = np.union1d(doc_starts, np.append(0, cuts))
            starts = starts[starts < done]
            stops = np.append(starts[1:], done)[: len(starts)]
            doc = np.searchsorted(doc_ends, starts, "right")
            number = np.searchsorted(cuts, starts, "right")
            doc_id, before, total = ([about[d][k] for d in doc] for k in range(3))
            tokens = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(np.append(starts, done).astype(np.int32) * 4), pa.py_buffer(ids)])
            columns = {
                "doc_id": pa.array(doc_id, pa.int64()),
                "start": pa.array(starts - doc_starts[doc] + np.array(before, np.int64), pa.int64()),
                "length": pa.array(stops - starts, pa.int64()),
                "tokens": tokens,
                "doc_tokens": pa.array(total, pa.int64()),
                "sequence_id": pa.array(sequence + number, pa.int64()),
                "offset": pa.array(starts - np.append(0, cuts)[number], pa.int64()),
            }
            sequence += len(cuts)
            kept = int(np.searchsorted(doc_ends, done, "right"))
            cut = done - int(doc_starts[kept]) if kept < len(parts) else 0
            parts, about = parts[kept:], about[kept:]
            if cut:
                parts[0] = parts[0][4 * cut :]
                about[0] = (about[0][0], about[0][1] + cut, about[0][2])
            held = len(ids) - done
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            for doc_id, encoded in zip(batch["doc_id"].to_pylist(), encode_all(text.as_py() for text in batch["text"])):
                ids = encoded + end
                parts.append(ids)
                about.append((doc_id, 0, len(ids) // 4))
                held += len(ids) // 4
                if held >= BLOCK_TOKENS:
                    yield settle(last=False)
        if parts:
            yield settle(last=True)

    return in_id_order(documents).withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(pack, schema)
