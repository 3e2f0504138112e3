"""Passages that repeat across documents, found by super-k-mers.

The smallest hash among the short word runs inside a window is its minimiser.  Neighbouring windows
mostly share it, so they travel together, packed into one entry, to the bucket that the minimiser
names; equal windows always meet there.  A bucket sorts its windows, and each one that also starts in
a document with a smaller id is reported back.  Windows that repeat among the documents of one task
are settled there and only the one of the smallest id is sent on, so a passage that fills a third of the
corpus reaches its bucket at most once per portion of documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekiln.llm.words import portions, window_hashes
from featurekiln.runtime import shuffle_partitions

#: Words of a window, and of the runs that minimisers are chosen from.
WINDOW = 13
RUN = 5
#: Words of documents that one task handles at a time.
PORTION_WORDS = 500_000
#: Buckets for each shuffle partition of the session, so that sorting one takes little memory.
FINER = 4
#: Bytes sent of each window's hash; 16 bits of its minimiser add to them.
HASH_BYTES = 6

ENTRIES = (
    "bucket int, id array<long>, mark array<int>, start array<int>, windows array<int>, known array<boolean>, minimiser array<short>, hashes binary"
)
SPANS = "id long, mark int, start int, windows int"
LEFT = "id long, n_words long, n_removed long, kept binary"


def _smallest_doc(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each window the smallest id among equal hashes."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    smallest = np.minimum.reduceat(ids[order], starts)
    out = np.empty(len(ids), ids.dtype)
    out[order] = np.repeat(smallest, np.diff(np.append(starts, len(ids))))
    return out


def _entries(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in portions(batches, PORTION_WORDS):
            sizes = np.array([len(w) for w in words])
            every = np.concatenate(words)
            doc = np.repeat(np.arange(len(words)), sizes)
            first = np.cumsum(sizes) - sizes
            n = len(every) - WINDOW + 1
            if n <= 0:
                continue
            inside = np.flatnonzero(doc[:n] == doc[WINDOW - 1 :])  # windows within one document
            if not len(inside):
                continue
            hashes = window_hashes(every, WINDOW)[inside]
            runs = window_hashes(every, RUN)
            minimiser = runs[:n].copy()
            for i in range(1, WINDOW - RUN + 1):
                np.minimum(minimiser, runs[i : i + n], out=minimiser)
            minimiser = minimiser[inside]
            at = doc[inside]
            ids = rows.column(0).to_numpy(zero_copy_only=False)
            own = ids[at]
            known = own > _smallest_doc(hashes, own)
            breaks = (np.diff(inside) != 1) | (np.diff(at) != 0) | (np.diff(known) != 0) | (minimiser[1:] != minimiser[:-1])
            begin = np.concatenate([[0], np.flatnonzero(breaks) + 1])
            length = np.diff(np.append(begin, len(inside)))
            # The low bits name the bucket: minimisers are small, so their high bits say little.
            bucket = (minimiser[begin] % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            begin, length, bucket = begin[order], length[order], bucket[order]
            # Windows in the order of their entries, without those already known to repeat.
            sent = np.where(known[begin], 0, length)
            offsets = np.cumsum(sent) - sent
            picked = np.repeat(begin - offsets, sent) + np.arange(sent.sum())
            packed = hashes[picked].view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].copy()
            marks = rows.column(1).to_numpy()
            named, where = np.unique(bucket, return_index=True)
            cuts = np.append(where, len(bucket)).astype(np.int32)
            byte_cuts = (np.append(offsets[where], len(picked)) * HASH_BYTES).astype(np.int32)
            lists = [
                pa.ListArray.from_arrays(cuts, pa.array(values))
                for values in (
                    own[begin],
                    marks[at[begin]],
                    (inside[begin] - first[at[begin]]).astype(np.int32),
                    length.astype(np.int32),
                    known[begin],
                    (minimiser[begin] >> np.uint64(20)).astype(np.uint16).view(np.int16),
                )
            ]
            binary = pa.Array.from_buffers(pa.binary(), len(named), [None, pa.py_buffer(byte_cuts), pa.py_buffer(packed)])
            yield pa.record_batch([pa.array(named), *lists, binary], names=["bucket", "id", "mark", "start", "windows", "known", "minimiser", "hashes"])

    return pack


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of windows that start in a document with a smaller id, from all entries of some buckets."""
    parts = [b for b in batches if b.num_rows]
    if not parts:
        return
    column = lambda k: np.concatenate([b.column(k).flatten().to_numpy(zero_copy_only=False) for b in parts])
    ids, marks, starts, windows, known, minimiser = (column(k) for k in range(1, 7))
    packed = np.frombuffer(b"".join(h for b in parts for h in b.column(7).to_pylist()), np.uint8).reshape(-1, HASH_BYTES)
    del parts
    hashes = np.zeros((len(packed), 8), np.uint8)
    hashes[:, :HASH_BYTES] = packed
    sent = np.where(known, 0, windows)
    entry = np.repeat(np.arange(len(ids)), sent)
    hashes = hashes.view(np.uint64).ravel() | (minimiser.view(np.uint16).astype(np.uint64)[entry] << np.uint64(48))
    at = np.arange(len(entry)) - (np.cumsum(sent) - sent)[entry]
    repeats = np.flatnonzero(ids[entry] > _smallest_doc(hashes, ids[entry])) if len(entry) else np.empty(0, int)
    new = np.concatenate([[True], (np.diff(repeats) != 1) | (np.diff(entry[repeats]) != 0)]) if len(repeats) else np.empty(0, bool)
    begin = np.flatnonzero(new)
    of, length = entry[repeats[begin]], np.diff(np.append(begin, len(repeats)))
    settled = np.flatnonzero(known)
    yield pa.record_batch(
        [
            pa.array(np.concatenate([ids[of], ids[settled]])),
            pa.array(np.concatenate([marks[of], marks[settled]])),
            pa.array(np.concatenate([starts[of] + at[repeats[begin]], starts[settled]]).astype(np.int32)),
            pa.array(np.concatenate([length, windows[settled]]).astype(np.int32)),
        ],
        names=["id", "mark", "start", "windows"],
    )


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the reported windows out of each text."""
    for batch in batches:
        ids, texts, starts, lengths = (batch.column(k) for k in range(4))
        n_words, n_removed, kept = [], [], []
        for text, start, length in zip(texts.to_pylist(), starts.to_pylist(), lengths.to_pylist()):
            words = (text or b"").split()
            n_words.append(len(words))
            if start:
                steps = np.zeros(len(words) + 1, np.int64)
                np.add.at(steps, start, 1)
                np.add.at(steps, np.array(start) + np.array(length) + WINDOW - 1, -1)
                left = np.flatnonzero(np.cumsum(steps[:-1]) == 0)
                words = [words[i] for i in left.tolist()]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.record_batch(
            [ids, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary())],
            names=["id", "n_words", "n_removed", "kept"],
        )


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove from every document the passages of 13 words or more that an earlier document has.

    Words are runs of characters between ASCII white space, compared unchanged.  Earlier means a
    smaller id.  Returns ``id_column``, n_words, n_removed and kept_text (the words left, joined by single
    spaces).  NULL text has no words.  Rows with a NULL id lose nothing and take nothing from others;
    rows with the same id don't either, each is judged on its own.  Other columns are ignored.
    """
    spark = documents.sparkSession
    text = F.col(text_column).cast("binary")
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.hash(text).alias("mark"), text.alias("text"))
    buckets = FINER * shuffle_partitions(spark)
    entries = rows.where("id is not null").mapInArrow(_entries(buckets), ENTRIES)
    found = entries.repartition(buckets, "bucket").mapInArrow(_repeats, SPANS)
    spans = found.groupBy("id", "mark").agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("lengths"))
    left = rows.join(spans, ["id", "mark"], "left").select("id", "text", "starts", "lengths").mapInArrow(_without, LEFT)
    return left.select(F.col("id").alias(id_column), "n_words", "n_removed", F.col("kept").cast("string").alias("kept_text"))
