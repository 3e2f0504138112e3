"""An interpolated modified Kneser-Ney bigram model of the corpus, and texts scored by it.

Spark counts words and then word pairs: each task counts its own portion in sorted arrays and sends them
on by range, and the ranges are merged into sorted arrays in a shared folder.  Workers map
these files into memory and look up the sorted pairs of a portion of documents in one sweep, so a
worker's own memory doesn't grow with the corpus.  Nothing is pruned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekiln.llm.arrays import read_array, write_array
from featurekiln.llm.words import portions
from featurekiln.runtime import new_work_dir, shuffle_partitions

#: Stands for the end of a text, a token of its own.
END = np.uint64(0x5DEECE66D1234567)
#: Words of documents that one task counts or scores at a time.
PORTION_WORDS = 1_000_000

COUNTED = "shard long, first binary, runs binary, second binary, counts binary"


@dataclass(frozen=True)
class Model:
    """Where the arrays are, where each range of word numbers starts, and the totals."""

    folder: str
    starts: tuple[int, ...]
    tokens: int
    pairs: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    word_mass: float

    @property
    def words(self) -> int:
        return self.starts[-1]


def discounts(counts_of_counts: list[int]) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts for counts of 1, 2, and 3 or more, from how many counts are 1 to 4."""
    n = [max(1.0, c) for c in counts_of_counts]
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3))


def _discount(counts: np.ndarray, by: tuple[float, float, float]) -> np.ndarray:
    return np.array([0.0, *by])[np.minimum(counts, 3)]


def _shards_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, int)
    return keys[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Portions of documents with their token hashes (lower-cased words, then the end) and token counts."""
    for rows, words in portions(batches, PORTION_WORDS, bytes.lower):
        end = np.array([END])
        yield rows, np.concatenate([part for w in words for part in (w, end)]), np.array([len(w) + 1 for w in words])


def _count_words(shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, _ in _tokens(batches):
            hashes, counts = np.unique(tokens, return_counts=True)
            cuts = np.searchsorted(_shards_of(hashes, shards), np.arange(shards + 1))
            for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if b > a:
                    yield pa.record_batch([[shard], [hashes[a:b].tobytes()], [counts[a:b].astype(np.int64).tobytes()]], names=["shard", "first", "counts"])

    return count


def _joined(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), dtype)


def _merge_words(folder: str) -> Callable[[pa.Table], pa.Table]:
    def merge(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        hashes, counts = _summed(_joined(table, "first", np.uint64), _joined(table, "counts", np.int64))
        write_array(folder, f"words-{shard}", hashes)
        write_array(folder, f"counts-{shard}", counts)
        return pa.table({"shard": [shard], "words": [len(hashes)], "tokens": [int(counts.sum())]})

    return merge


def _numbers(folder: str, starts: tuple[int, ...], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and training count of each hash, which must be sorted; -1 and 0 for unknown words."""
    numbers, known = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int64)
    shards = len(starts) - 1
    cuts = np.searchsorted(_shards_of(hashes, shards), np.arange(shards + 1))
    for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b == a or starts[shard + 1] == starts[shard]:
            continue
        words = read_array(folder, f"words-{shard}", "u8")
        at = np.minimum(np.searchsorted(words, hashes[a:b]), len(words) - 1)
        found = words[at] == hashes[a:b]
        numbers[a:b] = np.where(found, at + starts[shard], -1)
        known[a:b] = np.where(found, read_array(folder, f"counts-{shard}", "i8")[at], 0)
    return numbers, known


def _pairs(tokens: np.ndarray, sizes: np.ndarray, begin: int) -> np.ndarray:
    """The number before each token; the first token of a text follows ``begin``."""
    before = np.empty(len(tokens), np.int64)
    before[1:] = tokens[:-1]
    before[np.cumsum(sizes) - sizes] = begin
    return before


def _count_pairs(folder: str, starts: tuple[int, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, sizes in _tokens(batches):
            hashes, where = np.unique(tokens, return_inverse=True)
            numbers = _numbers(folder, starts, hashes)[0][where]
            pairs, counts = np.unique(_pairs(numbers, sizes, starts[-1]) << 32 | numbers, return_counts=True)
            before = pairs >> 32
            cuts = np.searchsorted(before, [*starts[:-1], starts[-1] + 1])
            for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if b > a:
                    first, runs = np.unique(before[a:b], return_counts=True)
                    columns = [first.astype(np.uint32), runs.astype(np.uint32), (pairs[a:b] & 0xFFFFFFFF).astype(np.uint32), counts[a:b].astype(np.uint32)]
                    yield pa.record_batch([[shard], *[[c.tobytes()] for c in columns]], names=["shard", "first", "runs", "second", "counts"])

    return count


def _counts_of_counts(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def _merge_pairs(folder: str, starts: tuple[int, ...]) -> Callable[[pa.Table], pa.Table]:
    """Write a range of pairs and what follows each first word; return how many first words each second has."""

    def merge(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        first = np.repeat(_joined(table, "first", np.uint32), _joined(table, "runs", np.uint32)).astype(np.int64)
        pairs, counts = _summed(first << 32 | _joined(table, "second", np.uint32), _joined(table, "counts", np.uint32).astype(np.int64))
        write_array(folder, f"pairs-{shard}", pairs)
        write_array(folder, f"pair-counts-{shard}", counts.astype(np.uint32))
        low = starts[shard]
        at, size = (pairs >> 32) - low, starts[shard + 1] - low + 1
        followers = [np.bincount(at, counts, size), *[np.bincount(at[kind], minlength=size) for kind in (counts == 1, counts == 2, counts >= 3)]]
        write_array(folder, f"followers-{shard}", np.stack(followers, 1).astype(np.float32))
        second, firsts = np.unique(pairs & 0xFFFFFFFF, return_counts=True)
        cuts = np.searchsorted(second, starts)
        rows = [(k, second[a:b].astype(np.uint32).tobytes(), firsts[a:b].astype(np.uint32).tobytes(), None) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        rows.append((0, b"", b"", _counts_of_counts(counts)))
        return pa.table([list(c) for c in zip(*rows)], schema=pa.schema([("shard", pa.int64()), ("first", pa.binary()), ("counts", pa.binary()), ("totals", pa.list_(pa.int64()))]))

    return merge


def _merge_firsts(folder: str, starts: tuple[int, ...]) -> Callable[[pa.Table], pa.Table]:
    def merge(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        at = _joined(table, "first", np.uint32).astype(np.int64) - starts[shard]
        firsts = np.bincount(at, _joined(table, "counts", np.uint32), starts[shard + 1] - starts[shard]).astype(np.int64)
        write_array(folder, f"firsts-{shard}", firsts)
        totals = np.sum([t for t in table.column("totals").to_pylist() if t] or [[0] * 4], 0).tolist()
        kinds = [int((firsts == 1).sum()), int((firsts == 2).sum()), int((firsts >= 3).sum())]
        return pa.table({"shard": [shard], "totals": [totals], "word_totals": [_counts_of_counts(firsts)], "kinds": [kinds], "pairs": [int(firsts.sum())]})

    return merge


def train(documents: DataFrame, text_column: str = "text") -> Model:
    """Learn a model from whole texts; NULL text is empty, which still ends once.

    Words are runs of characters between ASCII white space with A-Z lower-cased.  The files stay in
    the session's checkpoint folder, which every worker must reach.  An empty table gives a model that knows nothing.
    """
    spark = documents.sparkSession
    folder, shards = new_work_dir(spark, "ngrams"), shuffle_partitions(spark)
    texts = documents.select(F.col(text_column).cast("binary").alias("text"))
    counted = texts.mapInArrow(_count_words(shards), "shard long, first binary, counts binary")
    sizes = {r.shard: r for r in counted.groupBy("shard").applyInArrow(_merge_words(folder), "shard long, words long, tokens long").collect()}
    starts = (0, *np.cumsum([sizes[s].words if s in sizes else 0 for s in range(shards)]).tolist())
    tokens = sum(r.tokens for r in sizes.values())
    pairs = texts.mapInArrow(_count_pairs(folder, starts), COUNTED).groupBy("shard")
    firsts = pairs.applyInArrow(_merge_pairs(folder, starts), "shard long, first binary, counts binary, totals array<long>").groupBy("shard")
    totals = firsts.applyInArrow(
        _merge_firsts(folder, starts), "shard long, totals array<long>, word_totals array<long>, kinds array<long>, pairs long"
    ).collect()
    if not totals:
        return Model(folder, starts, 0, 0, (0.5,) * 3, (0.5,) * 3, 0.0)
    of_words = discounts(np.sum([r.word_totals for r in totals], 0).tolist())
    mass = float(np.dot(of_words, np.sum([r.kinds for r in totals], 0)))
    return Model(folder, starts, tokens, sum(r.pairs for r in totals), discounts(np.sum([r.totals for r in totals], 0).tolist()), of_words, mass)


def _word_chance(model: Model, numbers: np.ndarray) -> np.ndarray:
    """Probability of each word by how many words it follows; ``numbers`` are sorted, unknown ones first."""
    even = 1.0 / (model.words + 1)
    if not model.pairs:
        return np.full(len(numbers), even)
    firsts = np.zeros(len(numbers), np.int64)
    cuts = np.searchsorted(numbers, model.starts)
    for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b > a:
            firsts[a:b] = read_array(model.folder, f"firsts-{shard}", "i8")[numbers[a:b] - model.starts[shard]]
    return (firsts - _discount(firsts, model.word_discounts) + model.word_mass * even) / model.pairs


def _pair_chance(model: Model, pairs: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Probability of the second word after the first, for sorted pairs; ``lower`` is that of the second alone."""
    chance, before = lower.copy(), pairs >> 32
    cuts = np.searchsorted(before, [*model.starts[:-1], model.words + 1])
    for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b == a:
            continue
        stored = read_array(model.folder, f"pairs-{shard}", "i8")
        at = np.minimum(np.searchsorted(stored, pairs[a:b]), len(stored) - 1)
        counts = np.where(stored[at] == pairs[a:b], read_array(model.folder, f"pair-counts-{shard}", "u4")[at], 0).astype(np.int64)
        followers = read_array(model.folder, f"followers-{shard}", "f4").reshape(-1, 4)[before[a:b] - model.starts[shard]].astype(np.float64)
        total = np.maximum(followers[:, 0], 1)
        mixed = (counts - _discount(counts, model.pair_discounts) + followers[:, 1:] @ np.array(model.pair_discounts) * lower[a:b]) / total
        chance[a:b] = np.where(followers[:, 0] > 0, mixed, lower[a:b])
    return chance


def _score(model: Model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tokens, sizes in _tokens(batches):
            hashes, where = np.unique(tokens, return_inverse=True)
            numbers, known = _numbers(model.folder, model.starts, hashes)
            order = np.argsort(numbers)
            lower = np.empty(len(numbers))
            lower[order] = _word_chance(model, numbers[order])
            base = np.log10((known + 1) / (model.tokens + model.words + 1))
            words = numbers[where]
            before = _pairs(words, sizes, model.words)
            chance = lower[where]
            both = np.flatnonzero(before >= 0) if model.pairs else np.empty(0, int)
            pairs = before[both] << 32 | (words[both] & 0xFFFFFFFF)
            by_pair = np.argsort(pairs)
            chance[both[by_pair]] = _pair_chance(model, pairs[by_pair], chance[both[by_pair]])
            begin = np.cumsum(sizes) - sizes
            added = lambda values: pa.array(np.add.reduceat(values, begin))
            columns = [pa.array(sizes), added((known > 0)[where].astype(np.int64)), added(base[where]), added(np.log10(chance))]
            yield pa.record_batch([*rows.columns[:-1], *columns], names=[*rows.schema.names[:-1], "n_tokens", "n_known", "base_score", "score"])

    return score


def score(documents: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score and score (log10 probabilities) to every document.

    ``base_score`` is by add-one word frequencies, ``score`` by the model.  NULL text is empty: one end
    token.  Columns of these names are replaced; all others are kept.
    """
    made = ["n_tokens", "n_known", "base_score", "score"]
    kept = [f for f in documents.schema.fields if f.name not in (*made, "train_tokens")]
    names = [f"c{i}" for i in range(len(kept))]
    rows = documents.select(*[F.col(f"`{f.name}`").alias(n) for f, n in zip(kept, names)], F.col(text_column).cast("binary").alias("body"))
    schema = ", ".join([*[f"{n} {f.dataType.simpleString()}" for f, n in zip(kept, names)], "n_tokens long, n_known long, base_score double, score double"])
    scored = rows.mapInArrow(_score(model), schema)
    return scored.select(
        *[F.col(n).alias(f.name) for f, n in zip(kept, names)], "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
