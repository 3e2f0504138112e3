"""Best-fit packing of tokenised documents into fixed-length training sequences.

Each partition packs its own pieces best-fit, longest first.  Sequences that come out nearly full are
final; underfull ones go on as single items to fewer, larger partitions, which pack them best-fit
again, until one task holds what is left or a round no longer saves anything.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekiln.llm.bpe import SPLIT_PATTERN, codec_of, read_ranks
from featurekiln.runtime import new_work_dir

#: A sequence with at most this share of its room left is final.
NEARLY_FULL = 1 / 128
#: Underfull sequences that one task packs together.
PER_TASK = 200_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECES}, sequence_id long, offset long, fill long"


@lru_cache(maxsize=2)
def _encoding(ranks_path: str, added_tokens: tuple[tuple[str, int], ...]) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks_path), special_tokens=dict(added_tokens))


def token_ids(text: str, ranks_path: str, added_tokens: tuple[tuple[str, int], ...]) -> np.ndarray:
    """Ids of a whole text."""
    try:
        return _encoding(ranks_path, added_tokens).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # The library's pattern matcher gives up on a very long run of white space.
        return np.frombuffer(codec_of(ranks_path).encode_with_added(text, dict(added_tokens)), "<u4")


def cut_pieces(ids: np.ndarray, capacity: int) -> list[tuple[int, int, int, int]]:
    """(piece, start, length, crc32) of token ids: full pieces, after a shorter first one if need be."""
    n = len(ids)
    ends = list(range((n - 1) % capacity + 1, n + 1, capacity))
    starts = [0, *ends[:-1]]
    return [(k, a, b - a, zlib.crc32(ids[a:b].astype("<u4"))) for k, (a, b) in enumerate(zip(starts, ends))]


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of every item, packed longest first into the tightest bin that has room."""
    bins, offsets = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    full = int(np.count_nonzero(lengths >= capacity))
    bins[order[:full]] = np.arange(full)
    n_bins, open_bins, rooms = full, [[] for _ in range(capacity + 1)], 0  # rooms: bit r is set if a bin has room r
    for item, length in zip(order[full:].tolist(), lengths[order[full:]].tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, number, n_bins = capacity, n_bins, n_bins + 1
        bins[item], offsets[item] = number, capacity - room
        if room > length:
            open_bins[room - length].append(number)
            rooms |= 1 << (room - length)
    return bins, offsets


def _own_ids(round_: int, bins: np.ndarray) -> np.ndarray:
    """Sequence ids that no other task of any round gives out."""
    return (round_ << 56) | (TaskContext.get().partitionId() << 34) | bins


def _first_round(
    ranks_path: str, added_tokens: tuple[tuple[str, int], ...], end_id: int, capacity: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([end_id], np.uint32)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            pieces = [cut_pieces(np.append(token_ids(text or "", ranks_path, added_tokens), end), capacity) for text in batch.column(1).to_pylist()]
            cut = np.array([p for of_doc in pieces for p in of_doc], np.int64).reshape(-1, 4)
            doc = pa.array(np.repeat(np.arange(len(pieces)), [len(p) for p in pieces]))
            parts.append((batch.column(0).take(doc), cut))
        if not parts:
            return
        cut = np.concatenate([c for _, c in parts])
        bins, offsets = best_fit(cut[:, 2], capacity)
        fill = np.bincount(bins, cut[:, 2]).astype(np.int64)
        columns = [pa.concat_arrays([d for d, _ in parts]), pa.array(cut[:, 0].astype(np.int32)), *map(pa.array, (cut[:, 1], cut[:, 2], cut[:, 3], _own_ids(0, bins), offsets, fill[bins]))]
        yield pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "fill"])

    return pack


def _next_round(round_: int, capacity: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(frames, ignore_index=True)
        if rows.empty:
            return
        _, first, item = np.unique(rows["sequence_id"].to_numpy(), return_index=True, return_inverse=True)
        fills = rows["fill"].to_numpy()[first]
        bins, offsets = best_fit(fills, capacity)
        fill = np.bincount(bins, fills).astype(np.int64)
        yield rows.assign(sequence_id=_own_ids(round_, bins)[item], offset=rows["offset"].to_numpy() + offsets[item], fill=fill[bins][item])

    return pack


def pack_documents(
    documents: DataFrame,
    ranks_path: str,
    capacity: int = 1024,
    end_id: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    added_tokens: dict[str, int] | None = None,
) -> DataFrame:
    """Place every document, closed by ``end_id``, into as few sequences of ``capacity`` tokens as best fit can.

    Returns per piece: doc_id, piece, start (tokens of its document before it), length, ids_crc32,
    sequence_id, offset (its place there, gapless from 0) and fill (tokens in that sequence).  Only
    documents longer than a sequence are cut.  NULL text is empty and takes one token.  Repeated rows
    are packed as often as they occur; a NULL id stays NULL.  Other columns are ignored.
    ``ranks_path`` names the rank file of a byte-level vocabulary that every worker can read;
    ``added_tokens`` are texts outside of it that become one token with the given id wherever they occur.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "packing")
    nearly_full = capacity - int(capacity * NEARLY_FULL)
    rows = documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    rows.mapInArrow(_first_round(ranks_path, tuple((added_tokens or {}).items()), end_id, capacity), PLACED).write.parquet(f"{folder}/0")
    placed = spark.read.schema(PLACED).parquet(f"{folder}/0")
    final, round_, left = [], 0, None
    while True:
        underfull = placed.where(F.col("fill") < nearly_full)
        n = underfull.where("offset = 0").count()
        if n < 2 or (left is not None and n > 0.95 * left):
            break
        final.append(placed.where(F.col("fill") >= nearly_full))
        round_, left, tasks = round_ + 1, n, -(-n // PER_TASK)
        # Whole sequences travel to one task; a sequence has at most ``capacity`` pieces.
        dealt = underfull.repartition(tasks, "sequence_id")
        dealt.mapInPandas(_next_round(round_, capacity), PLACED).write.parquet(f"{folder}/{round_}")
        placed = spark.read.schema(PLACED).parquet(f"{folder}/{round_}")
        if tasks == 1:
            break
    for earlier in final:
        placed = placed.unionByName(earlier)
    return placed
