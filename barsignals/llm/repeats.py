"""Finds every stretch of a text that repeats itself word for word, with any period, and can collapse it.

Periods are proposed by string synchronising sets. At each dyadic scale a hash selects positions by the words
around them only, so equal passages select equal positions; two selected positions with equal words ahead propose
their distance as a period. Selection leaves out regions that repeat with a much smaller period. Smaller scales have
found these before, and pairs of them that touch propose the longer periods that only they can hold. Proposals
are extended as far as they repeat. Time grows with the number of words, give or take its logarithm.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Periods below this are found by comparing each word with the one so many places on.
SMALL_PERIODS = 8
# Texts are searched together, in groups of about so many words.
GROUP_WORDS = 100_000

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_NEVER = np.uint64((1 << 64) - 1)


def passage_ids(words: np.ndarray) -> list[np.ndarray]:
    """For each power of two, ids of the passages of so many words at each position; equal ids are equal passages.

    The last entry is the first one in which no passage occurs twice. Passages that the end cuts off are unique.
    """
    ids, n = [words], len(words)
    while True:
        last, step = ids[-1], 1 << len(ids) - 1
        again = np.bincount(last)[last] > 1
        if step >= n or not again.any():
            return ids
        at = np.flatnonzero(again[:-step] & again[step:])  # all others are unique already
        codes, distinct = pd.factorize(last[at].astype(np.int64) * (2 * n) + last[at + step])
        longer = np.arange(len(distinct), len(distinct) + n, dtype=np.int32)
        longer[at] = codes
        ids.append(longer)


def extended(ids: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Rows of start, length and period: how far around each position in `at` words repeat `period` places on."""
    end, start, last = at.copy(), at.copy(), len(ids[0]) - 1
    for level in reversed(range(len(ids))):
        step = 1 << level
        end += step * (ids[level][end] == ids[level][np.minimum(end + period, last)])
        back = np.maximum(start - step, 0)
        start -= step * ((start >= step) & (ids[level][back] == ids[level][back + period]))
    return np.stack([start, end - start + period, period], axis=1)[end - start >= period]


def short_runs(words: np.ndarray) -> np.ndarray:
    """Runs with periods below `SMALL_PERIODS`."""
    found = [np.empty((0, 3), dtype=np.int64)]
    for period in range(1, min(SMALL_PERIODS, len(words))):
        turns = np.flatnonzero(np.diff(np.concatenate([[False], words[:-period] == words[period:], [False]]).astype(np.int8)))
        start, same = turns[::2], turns[1::2] - turns[::2]
        found.append(np.stack([start, same + period, np.full(len(start), period)], axis=1)[same >= period])
    return np.concatenate(found)


def synchronising_set(ids: list[np.ndarray], level: int, known: np.ndarray) -> np.ndarray:
    """Positions selected at the scale of `2 ** level` words, outside regions that `known` runs repeat three times in it."""
    scale, n = 1 << level, len(ids[0])
    rank = ids[level].astype(np.uint64) * _FACTOR
    dense = known[(known[:, 2] * 3 <= scale) & (known[:, 1] >= scale)]
    if len(dense):
        depth = np.bincount(dense[:, 0], minlength=n + 1) - np.bincount(dense[:, 0] + dense[:, 1] - scale + 1, minlength=n + 1)
        rank[np.cumsum(depth[:n]) > 0] = _NEVER
    lowest = rank
    for step in [*(1 << i for i in range(level)), 1]:
        lowest = np.minimum(lowest, np.append(lowest[step:], np.full(step, _NEVER)))
    return np.flatnonzero((lowest != _NEVER) & ((lowest == rank) | (lowest == np.append(rank[scale:], np.full(scale, _NEVER)))))


def proposed(ids: list[np.ndarray], level: int, selected: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of selected positions with equal words ahead, 4 to 8 times the scale apart: the first one and the distance."""
    scale, context = 1 << level, ids[level + 1][selected]
    again = np.bincount(context, minlength=1)[context] > 1
    selected, context = selected[again], context[again]
    order = np.argsort(context, kind="stable")
    selected, context = selected[order], context[order]
    at, period = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
    for lag in range(1, len(selected)):
        apart = selected[lag:] - selected[:-lag]
        near = (context[lag:] == context[:-lag]) & (apart < 8 * scale)
        if not near.any():
            break
        near &= apart >= 4 * scale
        at.append(selected[:-lag][near])
        period.append(apart[near])
    return np.concatenate(at), np.concatenate(period)


def between_dense_regions(ids: list[np.ndarray], level: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proposals from two touching regions that repeat the same few words but are out of step with each other."""
    scale = 1 << level
    long = known[(known[:, 2] * 3 <= scale) & (known[:, 1] >= 4 * scale)]
    long = long[np.lexsort((long[:, 0], long[:, 2]))]
    touching = (long[1:, 2] == long[:-1, 2]) & (long[1:, 0] <= long[:-1, 0] + long[:-1, 1])
    at, period = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
    for (a, _, p), (b, _, _) in zip(long[:-1][touching], long[1:][touching]):
        part = int(p).bit_length() - 1  # two passages of 2 ** part words cover the p words
        same, rest = ids[part], p - (1 << part)
        hits = np.flatnonzero((same[a:a + p] == same[b]) & (same[a + rest:a + rest + p] == same[b + rest]))
        if len(hits):
            periods = np.arange(4 * scale + (b - a - hits[0] - 4 * scale) % p, 8 * scale, p)
            at.append(np.maximum(a, b - periods))
            period.append(periods)
    at, period = np.concatenate(at), np.concatenate(period)
    inside = at + period < len(ids[0])
    return at[inside], period[inside]


def with_smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Each run once. Multiples of a run's period cover the same words, and the smallest counts."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]]


def find_runs(words: np.ndarray) -> np.ndarray:
    """All maximal runs of an array of word ids: rows of start, length (twice the period at least) and smallest period."""
    known = with_smallest_periods(short_runs(words))
    ids = passage_ids(words)
    for level in range(1, len(ids) - 1):
        pairs = proposed(ids, level, synchronising_set(ids, level, known)), between_dense_regions(ids, level, known)
        at, period = (np.concatenate(x) for x in zip(*pairs))
        if len(at):
            known = with_smallest_periods(np.concatenate([known, extended(ids, at, period)]))
    return known


def runs_of_texts(texts: list[list[bytes]], least_words: int) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """For each text, given as its words, the runs of `least_words` or more and the words that are left without repeats."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1)
    words = np.zeros(ends[-1], dtype=np.int64)
    inside = np.ones(len(words), dtype=bool)
    inside[ends - 1] = False
    codes, distinct = pd.factorize(np.array([*chain.from_iterable(texts), None], dtype=object)[:-1])
    words[inside] = codes
    words[~inside] = len(distinct) + np.arange(len(texts))  # an end of its own for each text, so that no run leaves it
    found = find_runs(words)
    found = found[found[:, 1] >= least_words]
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    turns = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(turns, found[:, 0] + found[:, 2], 1)
    np.add.at(turns, found[:, 0] + found[:, 1], -1)
    repeated = np.cumsum(turns) > 0
    firsts = np.searchsorted(found[:, 0], np.append(0, ends))
    for i, (text, start) in enumerate(zip(texts, ends - sizes - 1)):
        runs = found[firsts[i]:firsts[i + 1]] - [start, 0, 0]
        yield runs, [text[j] for j in np.flatnonzero(~repeated[start:start + len(text)])] if len(runs) else text


def _groups(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    group, size = [], 0
    for text in texts:
        group.append((text.as_py() or b"").split())
        size += len(group[-1])
        if size >= GROUP_WORDS:
            yield group
            group, size = [], 0
    if group:
        yield group


def periodic_runs(docs: DataFrame, least_words: int = 12) -> DataFrame:
    """`doc_id`, `runs` and `collapsed` of every row of `docs`.

    A run is a stretch of words, parted by ASCII white space, that repeats with its smallest `period`, twice at
    least, has `least_words` or more, and can't be extended. `runs` gives `start` (from 0), `length` and
    `period` of each, in words, by start and then period. `collapsed` is the text with single blanks, without the words
    that any run repeats: only its first period stays. Null and blank texts have no runs and an empty `collapsed`.
    Each row is treated by itself, so repeated rows give repeated results. A text is searched in one piece: it takes
    some 200 bytes of memory for each of its words.
    """
    run = "array<struct<start: long, length: long, period: long>>"
    schema = docs.select("doc_id", F.lit(None).cast(run).alias("runs"), F.lit(b"").alias("collapsed")).schema
    kind = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for group in _groups(batch.column(1)):
                runs, texts = zip(*runs_of_texts(group, least_words))
                flat = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in np.concatenate(runs).T], fields=list(kind))
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()), flat)
                collapsed = pa.array(map(bytes.join, repeat(b" "), texts), pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(group)), lists, collapsed], schema.names)
                at += len(group)

    found = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(compute, schema)
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))
