"""Stretches of a text that repeat a short sequence of words over and over.

A run is a stretch of words with smallest period q (words q apart are identical) that holds at least
four periods and six words and that no neighbouring word extends.  Its first word and the word one
period later start a *maximal pair*: two suffixes whose common prefix can be extended neither to the
right nor to the left.  So runs are found by listing maximal pairs whose distance is at most a third
of their common prefix, and no run has to be extended afterwards.

The suffixes are sorted by doubling, for many texts at once.  The intervals of suffixes with a common
prefix are then merged bottom-up, from the longest prefix to the shortest; each interval holds its
positions in order, with the word to their left.  Equal stretches that lie so close are all one
period apart, so of the positions within reach only the first can have another word to its left.
That makes one look at either side enough where every list of left words would have to be searched.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekiln.llm.words import window_hashes

#: A run holds at least this many words and periods.
MIN_WORDS, MIN_PERIODS = 6, 4
#: Texts are searched together until they hold so many words.
PORTION_WORDS = 200_000
#: Distinct words that a worker keeps numbered; the numbers start afresh at the next text beyond that.
NUMBERED_WORDS = 300_000

_COMMON = MIN_WORDS - 1
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class _Numbers(dict):
    """Words to numbers in order of first sight."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in order, and for k = 0, 1, ... the rank of each position by its first 2**k words.

    The rank past the last word is -1.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    slots, keys = np.arange(n), words[order]
    rank = np.full(n + 1, -1, np.int64)
    levels, size = [], 1
    while True:
        first = np.r_[True, keys[1:] != keys[:-1]]
        starts = np.flatnonzero(first)
        sizes = np.diff(np.r_[starts, len(keys)])
        rank = rank.copy()
        rank[order[slots]] = np.repeat(slots[starts], sizes)
        levels.append(rank)
        slots = slots[np.repeat(sizes > 1, sizes)]
        if not len(slots):
            return order, levels
        found = order[slots]
        keys = rank[found] * (n + 1) + rank[np.minimum(found + size, n)] + 1
        by_key = np.argsort(keys, kind="stable")
        order[slots], keys = found[by_key], keys[by_key]
        size *= 2


def common_prefixes(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many words two suffixes have in common from their start on, for many pairs at once."""
    common = np.zeros(len(left), np.int64)
    end = len(levels[0]) - 1
    for k in range(len(levels) - 1, -1, -1):
        same = levels[k][np.minimum(left + common, end)] == levels[k][np.minimum(right + common, end)]
        common += same.astype(np.int64) << k
    return common


def nearest_repeats(words: np.ndarray) -> np.ndarray:
    """Distance from each position to the nearest one where the same few words stand (huge if none)."""
    near = np.full(len(words), np.iinfo(np.int64).max // 8, np.int64)
    hashes = window_hashes(words.astype(np.uint64), _COMMON)
    order = np.argsort(hashes, kind="stable")
    same = np.flatnonzero(hashes[order][1:] == hashes[order][:-1])
    before, after = order[same], order[same + 1]
    near[before] = after - before
    near[after] = np.minimum(near[after], after - before)
    return near


def _merge(some: list[int], others: list[int], common: int, left: list[int], pairs: list[tuple[int, int, int]]) -> list[int]:
    """Join two intervals and note the maximal pairs between them that are close enough for a run."""
    if len(some) > len(others):
        some, others = others, some
    reach = common // (MIN_PERIODS - 1)
    for position in some:
        at = bisect_left(others, position)
        if at < len(others) and others[at] <= position + reach and left[others[at]] != left[position]:
            pairs += [(position, other, common) for other in others[at : bisect_right(others, position + reach)]]
        first = bisect_left(others, position - reach, 0, at)
        if first < at and left[others[first]] != left[position]:
            pairs.append((others[first], position, common))
    if others[-1] < some[0]:
        others += some
    else:
        for position in some:
            insort(others, position)
    return others


def maximal_pairs(positions: list[int], common: list[int], left: list[int]) -> list[tuple[int, int, int]]:
    """(first, second, common words) of every maximal pair that starts a run.

    ``positions`` are suffixes in order, ``common`` how many words each shares with the next one.
    """
    pairs: list[tuple[int, int, int]] = []
    held: list[tuple[list[int], int]] = []
    for position, ahead in zip(positions, common):
        interval = [position]
        while held and held[-1][1] >= max(ahead, _COMMON):
            before, shared = held.pop()
            interval = _merge(before, interval, shared, left, pairs)
        if ahead < _COMMON:
            held.clear()
        else:
            held.append((interval, ahead))
    return pairs


def word_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, in order; equal numbers are equal words."""
    if len(words) < MIN_WORDS:
        return []
    near = nearest_repeats(words)
    order, levels = sorted_suffixes(words)
    common = common_prefixes(levels, order[:-1], order[1:])
    deepest = np.maximum(np.r_[0, common], np.r_[common, 0])
    # A position whose words repeat only too far away for its longest common prefix starts no run.
    slots = np.flatnonzero((deepest >= _COMMON) & (deepest >= (MIN_PERIODS - 1) * near[order]))
    if len(slots) < 2:
        return []
    between = np.minimum.reduceat(common[: slots[-1]], slots[:-1])
    left = np.r_[-1, words[:-1]].tolist()
    periods: dict[tuple[int, int], int] = {}
    for first, second, shared in maximal_pairs(order[slots].tolist(), [*between.tolist(), 0], left):
        run = (first, second - first + shared)
        periods[run] = min(periods.get(run, second), second - first)
    return sorted((start, length, period) for (start, length), period in periods.items())


def _searched(texts: list[list[bytes]], numbers: list[np.ndarray]) -> tuple[list[list[tuple[int, int, int]]], list[bytes]]:
    """Runs of each text, and its words without the repeats."""
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    sizes = np.array([len(n) for n in numbers])
    ends = np.cumsum(sizes)
    # No number stands in two texts, so that nothing is found across their borders.
    words = np.concatenate(numbers) + np.repeat(np.arange(len(texts)) << 40, sizes)
    near = nearest_repeats(words) if len(words) >= MIN_WORDS else np.empty(0, np.int64)
    repeated = np.unique(np.searchsorted(ends, np.flatnonzero(near < len(words)), side="right"))
    if len(repeated):
        chosen = np.concatenate([words[ends[i] - sizes[i] : ends[i]] for i in repeated])
        borders = np.r_[0, np.cumsum(sizes[repeated])]
        for start, length, period in word_runs(chosen):
            at = int(np.searchsorted(borders, start, side="right")) - 1
            runs[repeated[at]].append((int(start - borders[at]), length, period))
    left = []
    for found, text in zip(runs, texts):
        if found:
            kept = np.ones(len(text), bool)
            for start, length, period in found:
                kept[start + period : start + length] = False
            text = [text[i] for i in np.flatnonzero(kept)]
        left.append(b" ".join(text))
    return runs, left


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = _Numbers()

    def found(ids: pa.Array) -> pa.RecordBatch:
        runs, left = _searched(texts, numbers)
        columns = [ids, pa.array([len(t) for t in texts], pa.int64()), pa.array([[*map(_named, r)] for r in runs], pa.list_(_RUN))]
        return pa.RecordBatch.from_arrays([*columns, pa.array(left, pa.binary())], ["id", "n_words", "runs", "text"])

    for batch in batches:
        begin, texts, numbers, n = 0, [], [], 0
        for i, text in enumerate(batch.column(1)):
            words = (text.as_py() or b"").split()
            if len(known) > NUMBERED_WORDS:
                known.clear()
            texts.append(words)
            numbers.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
            n += len(words)
            if n >= PORTION_WORDS:
                yield found(batch.column(0).slice(begin, i + 1 - begin))
                begin, texts, numbers, n = i + 1, [], [], 0
        if texts:
            yield found(batch.column(0).slice(begin))


def _named(run: tuple[int, int, int]) -> dict[str, int]:
    return dict(zip(("start", "length", "period"), run))


def collapse_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find every run of repeated words and leave out its repeats.

    Returns one row per row: the id, ``n_words``, ``runs`` (start, length and period in words, numbered
    from 0, by start and period) and ``collapsed_text``, the words that stand in no run behind its first
    period, joined by one space.  Words are cut at ASCII white space and compared exactly.  A NULL text
    counts as empty and has no runs; repeated and NULL ids are kept as they are; other columns are left
    out, whatever their names.  A text of any length is searched whole, in one task, with memory in proportion
    to its length.
    """
    rows = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").cast("binary").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_words long, runs array<struct<start:long,length:long,period:long>>, text binary"
    return rows.mapInArrow(_collapse, schema).select(
        F.col("id").alias(id_column), "n_words", "runs", F.col("text").cast("string").alias("collapsed_text")
    )
