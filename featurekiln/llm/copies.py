"""Exact copies found by sorting the corpus by content.

Texts are normalised to UTF-8 bytes with A-Z lower-cased.  Sampled splitters deal the rows out by
range of content, each range is sorted (spilling to disk where it must), so equal texts become
neighbours, and neighbours are compared byte for byte.  The range key ends in the document id, so a
text that fills a third of the corpus is spread over many ranges; only the first and the last group
of a range can continue in another one, and those few groups are merged by their digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekiln.runtime import checkpoint_root

#: Leading bytes of a text that the range splitters see, so that samples stay small for any text.
HEAD_BYTES = 48
#: Texts that are normalised at a time, so that a worker holds few copies of a batch.
SLICE_ROWS = 1000

NORMALISED = "id long, body binary, head binary, mark long"
SORTED = "id long, keep_id long, rows long, first boolean, edge boolean, digest binary"


def _normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (b.slice(at, SLICE_ROWS) for b in batches for at in range(0, b.num_rows, SLICE_ROWS)):
        bodies = [(text or b"").lower() for text in batch.column(1).to_pylist()]
        marks = np.array([xxhash.xxh3_64_intdigest(b) for b in bodies], np.uint64).view(np.int64)
        yield pa.record_batch(
            [batch.column(0), pa.array(bodies, pa.binary()), pa.array([b[:HEAD_BYTES] for b in bodies], pa.binary()), pa.array(marks)],
            names=["id", "body", "head", "mark"],
        )


class _Groups:
    """Finished groups of equal texts, waiting to be sent on as one batch of rows."""

    def __init__(self) -> None:
        self.ids: list[pa.Array] = []
        self.sizes: list[int] = []
        self.keeps: list[int | None] = []
        self.digests: list[bytes] = []
        self.edges: list[bool] = []

    def add(self, ids: list[pa.Array], body: bytes, edge: bool) -> None:
        self.ids.extend(ids)
        self.sizes.append(sum(map(len, ids)))
        self.keeps.append(ids[0][0].as_py())  # ids descend, nulls last
        self.digests.append(hashlib.sha256(body).digest())
        self.edges.append(edge)

    def batch(self) -> pa.RecordBatch:
        sizes = np.array(self.sizes)
        group = np.repeat(np.arange(len(sizes)), sizes)
        first = np.zeros(len(group), bool)
        first[np.cumsum(sizes) - sizes] = True
        of_group = lambda values, kind: pa.array(values, kind).take(pa.array(group))
        return pa.record_batch(
            [
                pa.concat_arrays(self.ids),
                of_group(self.keeps, pa.int64()),
                of_group(sizes, pa.int64()),
                pa.array(first),
                of_group(self.edges, pa.bool_()),
                of_group(self.digests, pa.binary()),
            ],
            names=["id", "keep_id", "rows", "first", "edge", "digest"],
        )


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut a sorted stream into groups of equal texts; only the ids of the open group are held."""
    open_ids: list[pa.Array] = []
    open_body: bytes | None = None
    at_start = True
    for batch in batches:
        ids, bodies = batch.column(0), batch.column(1)
        if not len(ids):
            continue
        differs = pc.not_equal(bodies.slice(1), bodies.slice(0, len(bodies) - 1)).to_numpy(zero_copy_only=False)
        starts = [0, *(np.flatnonzero(differs) + 1).tolist(), len(ids)]
        done = _Groups()
        for begin, end in zip(starts, starts[1:]):
            body = bodies[begin].as_py()
            if open_body is not None and body != open_body:
                done.add(open_ids, open_body, at_start)
                at_start, open_ids = False, []
            open_body = body
            open_ids.append(ids.slice(begin, end - begin))
        if done.sizes:
            yield done.batch()
    if open_body is not None:
        done = _Groups()
        done.add(open_ids, open_body, True)
        yield done.batch()


def find_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the id of the copy that stays.

    Returns ``id_column``, ``keep_id`` (largest id among equal texts), ``group_size``, ``kept`` and
    ``text_sha256`` (hex, of the normalised text).  NULL text equals empty text.  Of rows that
    repeat both id and text, one is kept.  A NULL id loses to any other id.  An empty input gives no rows.
    Other columns are neither read nor returned.
    """
    checkpoint_root(documents.sparkSession)
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("body"))
    by_content = [F.col("head"), F.col("mark"), F.col("id").desc_nulls_last()]
    ranged = rows.mapInArrow(_normalise, NORMALISED).repartitionByRange(*by_content)
    ordered = ranged.sortWithinPartitions("head", "mark", "body", F.col("id").desc_nulls_last())
    groups = ordered.select("id", "body").mapInArrow(_compare_neighbours, SORTED).checkpoint()
    # At most two groups of a range touch its ends, so this side stays small enough to broadcast.
    merged = (
        groups.where("edge")
        .groupBy("digest")
        .agg(F.max("keep_id").alias("all_keep"), F.sum(F.when(F.col("first"), F.col("rows"))).alias("all_rows"))
    )
    whole = groups.join(F.broadcast(merged), "digest", "left")
    keep_id = F.coalesce("all_keep", "keep_id")
    return whole.select(
        F.col("id").alias(id_column),
        keep_id.alias("keep_id"),
        F.coalesce("all_rows", "rows").alias("group_size"),
        (F.col("first") & F.col("id").eqNullSafe(keep_id)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
