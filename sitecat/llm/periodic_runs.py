"""Finds stretches of text that repeat a few words over and over, and shortens them to one round.

A run is a stretch of words with a period: words so many places apart are equal.
Periods are searched scale by scale, tau = 1, 2, 4, ..., each scale covering the
periods from tau to 2 tau.  At a scale, a hash of every tau words selects
positions: those that hold the smallest hash at either end of a stretch of tau + 1
such hashes.  The choice depends on the next 2 tau words alone, so a run selects
the same places in each of its rounds, and the distance from one to the next
place with equal words after it is the run's period.  Stretches whose period is
at most tau / 4 would select too much or nothing; they were found at smaller
scales and take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.llm.shipping import ship
from sitecat.llm.words import find_words, mix, text_slices

ROUNDS = 4  # a run repeats its period at least so often; the search relies on 4
FEWEST_WORDS = 6
_HIDDEN = np.uint64(2**64 - 1)
_FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def _smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _agreeing(words: np.ndarray, at: np.ndarray, step: int, period: np.ndarray, most: int) -> np.ndarray:
    """How many words in a row, up to ``most``, from ``at`` in direction ``step`` equal those one period on."""
    places = np.clip(at[:, None] + step * np.arange(most), 0, (len(words) - 1 - period)[:, None])
    differ = words[places] != words[places + period[:, None]]
    return np.where(differ.any(axis=1), differ.argmax(axis=1), most)


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """(start, end, period) of every run of ``ROUNDS`` periods or more that can't be extended.

    ``words`` holds 64-bit hashes.  Texts of up to ``longest`` words may follow
    each other, with a value that occurs nowhere else before, between and after.
    """
    runs = np.zeros((0, 3), np.int64)
    blocks, tau = words, 1  # hashes of the tau words from each position on
    while ROUNDS * tau <= longest:
        contexts = mix(blocks[:-tau] * np.uint64(0x9E3779B97F4A7C15) + (blocks[tau:] ^ np.uint64(tau)))
        small = runs[(ROUNDS * runs[:, 2] <= tau) & (runs[:, 1] - runs[:, 0] >= tau)]
        inside = np.bincount(small[:, 0], minlength=len(blocks) + 1) - np.bincount(small[:, 1] - tau + 1, minlength=len(blocks) + 1)
        seen = np.where(np.cumsum(inside)[: len(blocks)] > 0, _HIDDEN, blocks)
        lowest = _smallest_ahead(seen, tau + 1)
        chosen = np.flatnonzero((lowest < _HIDDEN) & ((lowest == seen[:-tau]) | (lowest == seen[tau:])))

        order = chosen[np.argsort(contexts[chosen], kind="stable")]
        gap = np.diff(order)
        pairs = np.flatnonzero((contexts[order[1:]] == contexts[order[:-1]]) & (gap >= tau) & (gap < 2 * tau))
        at, period = order[pairs], gap[pairs]
        by_period = np.lexsort((at, period))
        at, period = at[by_period], period[by_period]
        # Pairs of one run overlap; they are widened to the run's ends together.
        fresh = np.ones(len(at), bool)
        fresh[1:] = (period[1:] != period[:-1]) | (at[1:] > at[:-1] + 2 * tau)
        first = np.flatnonzero(fresh)
        last = np.append(first[1:], len(at))[: len(first)] - 1
        start, end, period = at[first], at[last] + 2 * tau, period[first]
        start = start - _agreeing(words, start - 1, -1, period, tau)
        end = end + _agreeing(words, end, 1, period, tau) + period
        enough = end - start >= ROUNDS * period
        runs = np.concatenate([runs, np.stack([start, end, period], axis=1)[enough]])
        blocks, tau = contexts, 2 * tau
    return runs


def _join_words(data: np.ndarray, offsets: np.ndarray, owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """One text for each of ``offsets``' texts: the given words with one space between them."""
    follows = np.zeros(len(owner), bool)
    follows[:-1] = owner[1:] == owner[:-1]
    data = data.copy()
    data[end[follows]] = 32
    edge = np.zeros(len(data) + 1, np.int8)
    edge[start] += 1
    edge[end + follows] -= 1
    kept = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    bounds = np.concatenate([[0], np.cumsum(kept)])[offsets]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data[kept])).cast(pa.string())


def _runs_of_texts(data: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
    texts = len(offsets) - 1
    owner, start, end, words = find_words(data, offsets, lower=False)
    sizes = np.bincount(owner, minlength=texts)
    line = np.empty(len(words) + texts + 1, np.uint64)
    place = np.arange(len(words)) + owner + 1
    ends = np.concatenate([[0], np.cumsum(sizes + 1)])
    line[ends] = mix(np.arange(texts + 1, dtype=np.uint64) + np.uint64(0xA5A5 << 40))
    line[place] = words
    runs = find_runs(line, int(sizes.max(initial=0)))
    runs = runs[runs[:, 1] - runs[:, 0] >= FEWEST_WORDS]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]

    again = np.bincount(runs[:, 0] + runs[:, 2], minlength=len(line) + 1) - np.bincount(runs[:, 1], minlength=len(line) + 1)
    stays = np.cumsum(again)[place] == 0
    of = np.searchsorted(ends, runs[:, 0], "right") - 1
    fields = [runs[:, 0] - ends[of] - 1, runs[:, 1] - runs[:, 0], runs[:, 2]]
    rows = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in fields], ["start", "length", "period"])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(texts + 1)), pa.int32()), rows)
    return pa.StructArray.from_arrays([lists, _join_words(data, offsets, owner[stays], start[stays], end[stays])], ["runs", "collapsed"])


def periodic_runs(text: Column) -> Column:
    """Struct of ``runs`` and ``collapsed`` for a whole text; see ``with_periodic_runs``."""

    @F.arrow_udf(_FOUND)
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays([_runs_of_texts(data, offsets) for _, data, offsets in text_slices(batch)])

    return of(text.cast("string"))


def with_periodic_runs(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row.

    ``runs`` lists every stretch of six words or more that repeats its shortest
    period at least four times and that no neighbouring word extends: the number
    of its first word (from 0), its length and its period in words, by start, then
    period.  ``collapsed`` is the text's words joined by single spaces, without
    those that any run holds after its first round.

    Words are parted by ASCII white space and compared by case.  A null, empty or
    blank text has no runs and collapses to an empty text.  All rows stay, repeated
    ones too; existing columns of the two names are replaced.  The memory a task
    needs grows with its longest text, by about 100 bytes a word.
    """
    ship(documents.sparkSession)
    found = documents.withColumn("_found", periodic_runs(F.col(text_col)))
    return found.withColumns({"runs": F.col("_found.runs"), "collapsed": F.col("_found.collapsed")}).drop("_found")
