"""Near copies: documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

A linked pair differs in at most a seventh of its shingles, counted over both.  Within a band of set
sizes the shingles are dealt into one part more than a linked pair can have differences, so some part
is the same in both; each part is sketched by the XOR of its hashes, and equal sketches meet in a join.
Copies that one task reads together are verified at once.  Of many documents under one sketch, each is paired with
the smallest and with the next smaller one, not all with all: where documents share a template and differ in the
rest, the smallest is the closest to every other.
A parity bit per hash slot gives longer sketches: two of them differ in no more bits than their sets
differ in shingles, which rules out most false pairs.  The rest are verified on the full sets, one pair
for each document first, then more, and pairs that other links have joined meanwhile are skipped.
Full sets are made again from the texts, and only from those in such pairs, which a hash of the text tells.
Where the documents under a sketch were not all paired and still lie in several groups, they are compared
with all documents of the other groups, in blocks: by their parity bits first, and on the full sets only where
those leave a link possible.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekiln.llm.components import connected_components
from featurekiln.llm.words import mixed, portions, window_hashes
from featurekiln.runtime import new_work_dir, shuffle_partitions

SHINGLE = 5
PORTION_WORDS = 250_000
#: Parts sketched for each document and band.  A part is equal in a linked pair with a chance of at least
#: 0.35, so all of them miss a pair with a chance below 1 in 10^9; small sets are dealt out several times.
SKETCHES = 48
#: Likeliest pairs of each document that are verified in the first rounds; the last round takes all others.
TRIED = (1, 4)
#: Bits of the filter that picks the texts to verify; it only saves work, whatever its size.
FILTER_BITS = 1 << 26

#: Documents under one key that are all compared with each other; of more, each is paired with the smallest and the next smaller.
ALL_PAIRS = 6

#: Documents and shingles of a block; two blocks are compared at a time.
BLOCK_DOCUMENTS = 500
BLOCK_SHINGLES = 200_000

MEASURED = "id long, n long, node long, parity binary, label long, bucket int, keys binary, nodes binary, sizes binary, links binary"
SETS = "node long, hashes binary"
MET = "a long, b long, key long"


def shingles(words: np.ndarray) -> np.ndarray:
    """Distinct hashes of all runs of five words, in order; a shorter text is one shingle."""
    return np.unique(window_hashes(words, min(SHINGLE, len(words)))) if len(words) else words


def _node(hashes: np.ndarray) -> int:
    """One number for all documents with the same set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(hashes.tobytes())).view(np.int64))


def _bands(n: int) -> list[int]:
    """The size band of a set, and the next one if a linked set may lie there."""
    band = n.bit_length() - 1
    return [band, band + 1] if 4 * n >= 3 << (band + 1) else [band]


def part_sketches(hashes: np.ndarray, band: int) -> np.ndarray:
    """Keys that name a part and the XOR of its hashes; empty parts have none."""
    parts = (4 << band) // 7 + 2
    rounds = np.arange(-(-SKETCHES // parts), dtype=np.uint64)
    dealt = mixed(hashes[:, None] + (rounds + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))
    part = (dealt % np.uint64(parts) + rounds * np.uint64(parts)).ravel()
    used = np.flatnonzero(part < SKETCHES)
    if not len(used):
        return np.empty(0, np.uint64)
    order = used[np.argsort(part[used], kind="stable")]
    part = part[order]
    starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
    return mixed(np.bitwise_xor.reduceat(mixed(dealt.ravel()[order]), starts) + part[starts] * np.uint64(0x9FB21C651E98DF25) + np.uint64(band))


def parity(hashes: np.ndarray) -> bytes:
    """A bit for each slot that an odd number of hashes falls into; about a slot for each shingle."""
    slots = max(64, 1 << (len(hashes).bit_length()))
    return np.packbits(np.bincount((hashes % np.uint64(slots)).astype(np.int64), minlength=slots) & 1).tobytes()


def parity_difference(a: bytes, b: bytes) -> int:
    """Bits in which two sketches differ; the longer one is folded to the length of the shorter."""
    # Slot s of the longer sketch falls into slot s modulo the shorter length.
    x, y = (np.frombuffer(s, np.uint8) for s in sorted((a, b), key=len))
    folded = np.bitwise_xor.reduce(y.reshape(-1, len(x)), 0)
    return int(np.bitwise_count(x ^ folded).sum())


def _meet(keys: np.ndarray, nodes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs among the nodes under each key, the order of the entries by key and size, and in it each one's smallest node."""
    order = np.lexsort((mixed(nodes.view(np.uint64) ^ keys), sizes, keys))
    keys, nodes = keys[order], nodes[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    members = np.diff(np.append(first, len(keys)))
    leader, few = np.repeat(nodes[first], members), np.repeat(members <= ALL_PAIRS, members)
    pairs = [np.stack([nodes, leader], 1)]
    for apart in range(1, ALL_PAIRS):
        together = keys[apart:] == keys[:-apart]
        if apart > 1:
            together &= few[apart:]
        pairs.append(np.stack([nodes[apart:][together], nodes[:-apart][together]], 1))
    pairs = np.concatenate(pairs)
    pairs = np.sort(pairs[pairs[:, 0] != pairs[:, 1]], 1)
    return np.unique(pairs, axis=0) if len(pairs) else pairs, order, leader


def similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sets have a similarity of 0.75 or more."""
    if 4 * min(len(x), len(y)) < 3 * max(len(x), len(y)):
        return False
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= 75 * (len(x) + len(y) - common)


def _join_here(pairs: np.ndarray, sets: dict[int, np.ndarray]) -> dict[int, int]:
    """Verify pairs whose sets are at hand; every linked node and the one that stands for its group."""
    root: dict[int, int] = {}

    def find(node: int) -> int:
        while (above := root.get(node, node)) != node:
            root[node] = node = root.get(above, above)
        return node

    for a, b in pairs.tolist():
        one, other = find(a), find(b)
        if one != other and similar(sets[a], sets[b]):
            root[one] = other
    return {node: find(node) for node in list(root)}


def _measure(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["id", "n", "node", "parity", "label", "bucket", "keys", "nodes", "sizes", "links"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words in portions(batches, PORTION_WORDS, bytes.lower):
            sets = [shingles(w) for w in words]
            node = [_node(s) if len(s) else None for s in sets]
            none = pa.nulls(len(sets), pa.binary())
            yield pa.record_batch(
                [rows.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(node, pa.int64()), pa.array([parity(s) if len(s) else None for s in sets], pa.binary()), rows.column(1), pa.nulls(len(sets), pa.int32()), none, none, none, none],
                names=names,
            )
            different = {k: s for k, s in zip(node, sets) if len(s) > 2}  # smaller sets are linked with equal ones only
            keys = [(part_sketches(s, band), k) for k, s in different.items() for band in _bands(len(s))]
            if not keys:
                continue
            nodes = np.repeat(np.array([k for _, k in keys]), [len(s) for s, _ in keys])
            sizes = np.repeat(np.array([len(different[k]) for _, k in keys], np.int32), [len(s) for s, _ in keys])
            keys = np.concatenate([s for s, _ in keys])
            pairs, order, leader = _meet(keys, nodes, sizes)
            groups = _join_here(pairs, different)
            keys, nodes, sizes = keys[order], nodes[order], sizes[order]
            if groups:
                # Of a group joined here only the smallest document under a key goes on, so a key that many copies
                # share costs a bucket one entry per portion.
                of = np.fromiter(groups, np.int64, len(groups))
                roots, by_node = np.fromiter(groups.values(), np.int64, len(groups)), np.argsort(of)
                of, roots = of[by_node], roots[by_node]

                def root(x: np.ndarray) -> np.ndarray:
                    at = np.minimum(np.searchsorted(of, x), len(of) - 1)
                    return np.where(of[at] == x, roots[at], x)

                on = (nodes == leader) | (root(nodes) != root(leader))
                # A negative size tells that others stay behind; they are kept aside, in buckets below zero.
                sizes = np.where(on & np.isin(keys, keys[~on]), -sizes, sizes)
            else:
                on = np.ones(len(keys), bool)
            bucket = (keys % np.uint64(buckets)).astype(np.int32)
            bucket = np.where(on, bucket, ~bucket)
            order = np.argsort(bucket, kind="stable")
            named, where = np.unique(bucket[order], return_index=True)
            of_bucket = [order[a:b] for a, b in zip(where, np.append(where[1:], len(order)))]
            empty = lambda kind: pa.nulls(len(named), kind)
            links = np.array(list(groups.items()), np.int64).tobytes()
            yield pa.record_batch(
                [
                    *map(empty, (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())),
                    pa.array(named),
                    *[pa.array([values[o].tobytes() for o in of_bucket]) for values in (keys, nodes, sizes)],
                    pa.array([links or None, *[None] * (len(named) - 1)], pa.binary()),
                ],
                names=names,
            )

    return measure


def _packed_entries(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = [b for b in batches if b.num_rows]
    return tuple(np.frombuffer(b"".join(x for b in parts for x in b.column(k).to_pylist()), kind) for k, kind in enumerate((np.uint64, np.int64, np.int32)))


def _join_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) under each key, and (node, size, key) for all of a key whose documents are not all paired."""
    keys, nodes, sizes = _packed_entries(batches)
    if not len(keys):
        return
    order = np.lexsort((sizes, nodes, keys))
    keys, nodes, sizes = keys[order], nodes[order], sizes[order]
    once = np.append(True, (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1]))
    keys, nodes, sizes = keys[once], nodes[once], sizes[once]
    pairs, _, _ = _meet(keys, nodes, np.abs(sizes))
    yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.nulls(len(pairs), pa.int64())], names=["a", "b", "key"])
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    members = np.diff(np.append(first, len(keys)))
    left = np.repeat((members > 1) & ((members > ALL_PAIRS) | (np.minimum.reduceat(sizes, first) < 0)), members)
    yield pa.record_batch([pa.array(nodes[left]), pa.array(np.abs(sizes[left]).astype(np.int64)), pa.array(keys[left].view(np.int64))], names=["a", "b", "key"])


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, nodes, sizes = _packed_entries(iter([batch]))
        yield pa.record_batch([pa.array(nodes), pa.array(sizes.astype(np.int64)), pa.array(keys.view(np.int64))], names=["node", "n", "key"])


def common_counts(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many hashes each two sets have in common, by matrix products over the hashes that several sets hold."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), width):
        here = slice(*np.searchsorted(column, [start, start + width]))
        holds = np.zeros((len(sets), width), np.float32)
        holds[owner[here], column[here] - start] = 1
        common += holds @ holds.T
    common = common.astype(np.int64)
    np.fill_diagonal(common, sizes)
    return common


def possible_links(sizes: np.ndarray, parities: list[bytes]) -> np.ndarray:
    """For each two sets whether their sizes and parity bits (see ``parity_difference``) allow a link."""
    allowed = np.zeros((len(sizes), len(sizes)), bool)
    lengths = np.array([len(p) for p in parities])

    def signs(which: np.ndarray, length: int) -> np.ndarray:
        bits = np.frombuffer(b"".join(parities[i] for i in which), np.uint8).reshape(len(which), lengths[which[0]] // length, length)
        return 1 - 2 * np.unpackbits(np.bitwise_xor.reduce(bits, 1), axis=1).astype(np.float32)

    for length in np.unique(lengths):
        # Linked sets differ so little in size that one sketch is at most twice as long as the other.
        same = np.flatnonzero(lengths == length)
        for others in (same, np.flatnonzero(lengths == 2 * length)):
            if len(others):
                different = (8 * length - signs(same, length) @ signs(others, length).T) / 2
                near = 7 * different <= sizes[same][:, None] + sizes[others]
                allowed[np.ix_(same, others)], allowed[np.ix_(others, same)] = near, near.T
    return allowed & (4 * np.minimum(sizes[:, None], sizes) >= 3 * np.maximum(sizes[:, None], sizes))


def _joined(linked: np.ndarray) -> np.ndarray:
    """The first member of the group that links join each one to."""
    group, before = np.arange(len(linked)), None
    while before is None or (group != before).any():
        before, group = group, np.minimum(group, np.where(linked, group, len(linked)).min(1))
    return group


def _open_in_blocks(blocks: pa.Table) -> pa.Table:
    """The documents of two blocks that may be linked with one of another group, in sets that are named by their members."""
    nodes, root, labels = (blocks.column(c).to_numpy() for c in ("node", "root", "label"))
    allowed = possible_links(blocks.column("n").to_numpy(), blocks.column("parity").to_pylist()) & (root[:, None] != root)
    group = _joined(allowed)
    order = np.lexsort((nodes, group))
    order = order[allowed.any(1)[order]]
    nodes, labels, first = nodes[order], labels[order], np.flatnonzero(np.append(True, np.diff(group[order]) != 0)[: len(order)])
    names = np.array([_node(members) for members in np.split(nodes, first[1:])][: len(first)], np.int64)
    return pa.table({"met": np.repeat(names, np.diff(np.append(first, len(nodes)))), "node": nodes, "label": labels})


def _compare_blocks(blocks: pa.Table) -> pa.Table:
    """Links that join all linked documents of a set, each to the first of its group."""
    nodes = blocks.column("node").to_numpy()
    sets = [np.frombuffer(h.as_buffer(), np.uint64) for h in blocks.column("hashes")]
    common, sizes = common_counts(sets), np.array([len(s) for s in sets])
    linked = 100 * common >= 75 * (sizes[:, None] + sizes - common)
    group = _joined(linked)
    joined = group != np.arange(len(nodes))
    return pa.table({"node": nodes[joined], "root": nodes[group[joined]]})


def _links_left(left: DataFrame, behind: DataFrame, texts: DataFrame, groups: DataFrame, parities: DataFrame, folder: str) -> DataFrame | None:
    """Links between the groups that still meet under a key whose documents were not all paired.

    Under each key the largest group is compared with all other documents, and those with each other, so a
    large group of copies costs as many comparisons as it has blocks.  ``left`` and ``behind`` hold
    (node, n, key), ``parities`` (node, parity, label).  None if no link is possible between groups under one key.
    """
    spark = texts.sparkSession
    grouped = lambda members: members.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = grouped(left).groupBy("key").agg(F.min("root").alias("one"), F.max("root").alias("other")).where("one != other").select("key").checkpoint()
    if several.isEmpty():
        return None
    members = grouped(left.unionByName(behind).join(several, "key", "left_semi").distinct()).checkpoint()
    sizes = members.groupBy("key", "root").agg(F.count("*").alias("documents"), F.sum("n").alias("shingles")).checkpoint()
    largest = sizes.groupBy("key").agg(F.max_by("root", F.struct("documents", "root")).alias("largest"))
    blocks = lambda side: F.ceil(F.greatest(F.sum(F.when(side, F.col("documents"))) / BLOCK_DOCUMENTS, F.sum(F.when(side, F.col("shingles"))) / BLOCK_SHINGLES))
    inside = F.col("root") == F.col("largest")
    counts = sizes.join(largest, "key").groupBy("key", "largest").agg(blocks(inside).alias("inner"), blocks(~inside).alias("outer"))
    # Blocks of the largest group are numbered -1, -2, ..., those of all others 0, 1, ...
    own = F.when(inside, -1 - F.pmod(F.xxhash64("node"), "inner")).otherwise(F.pmod(F.xxhash64("node"), "outer"))
    first = F.when(inside, F.lit(0).cast("long")).otherwise(-F.col("inner"))
    placed = members.join(parities, "node").join(counts, "key").withColumn("own", own).withColumn("other", F.explode(F.sequence(first, F.col("outer") - 1))).where("own != other")
    placed = placed.select("key", "node", "n", "root", "parity", "label", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    placed = placed.groupBy("key", "one", "two").applyInArrow(_open_in_blocks, "met long, node long, label long")
    # Documents often meet under many keys; the same ones are compared once.
    placed = placed.distinct().checkpoint()
    if placed.isEmpty():
        return None
    wanted = _filter_of(placed.select(F.col("label").alias("a"), F.col("label").alias("b")))
    texts.select("label", "text").mapInArrow(_sets_of(wanted), SETS).write.parquet(f"{folder}/left")
    sets = spark.read.schema(SETS).parquet(f"{folder}/left").dropDuplicates(["node"])
    return placed.join(sets, "node").groupBy("met").applyInArrow(_compare_blocks, "node long, root long")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64).reshape(-1, 2)
        yield pa.record_batch([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["node", "root"])


@F.arrow_udf(T.BooleanType())
def _may_link(n: pa.Array, m: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
    rows = zip(n.to_pylist(), m.to_pylist(), a.to_pylist(), b.to_pylist())
    return pa.array([4 * min(x, y) >= 3 * max(x, y) and 7 * parity_difference(s, t) <= x + y for x, y, s, t in rows], pa.bool_())


@F.arrow_udf(T.BooleanType())
def _linked(a: pa.Array, b: pa.Array) -> pa.Array:
    # One pair at a time: lists would copy the sets of the whole batch.
    return pa.array([similar(*(np.frombuffer(s.as_buffer(), np.uint64) for s in pair)) for pair in zip(a, b)], pa.bool_())


def _sets_of(wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The sets of those (label, text) rows whose label is in the filter."""

    def picked(batch: pa.RecordBatch) -> pa.RecordBatch:
        slot = batch.column(0).to_numpy() % FILTER_BITS
        return batch.filter(pa.array((wanted[slot >> 6] >> (slot & 63).astype(np.uint64) & np.uint64(1)).astype(bool)))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in portions(map(picked, batches), PORTION_WORDS, bytes.lower):
            found = {_node(hashes): hashes.tobytes() for hashes in map(shingles, words) if len(hashes)}
            yield pa.record_batch([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.binary())], names=["node", "hashes"])

    return sets


def _filter_of(pairs: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which both numbers of every pair are set."""
    slot = F.explode(F.array(*[F.pmod(F.col(end), F.lit(FILTER_BITS)) for end in "ab"])).alias("slot")
    words = pairs.select(slot).groupBy(F.expr("slot div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).toArrow()
    bitmap = np.zeros(FILTER_BITS // 64, np.uint64)
    bitmap[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return bitmap


def near_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The group of near copies that each document belongs to.

    Returns ``id_column``, n_shingles and component_id, the smallest id reachable by links.  Words are
    runs of characters between ASCII white space with A-Z lower-cased.  Documents without words are
    linked with nothing.  Rows with a NULL id take part; a group of only such rows has a NULL
    component_id.  Repeated rows are near copies of each other.  Other columns are ignored.
    """
    spark = documents.sparkSession
    folder, buckets = new_work_dir(spark, "near"), shuffle_partitions(spark)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text")).select("id", F.xxhash64("text").alias("label"), "text")
    texts.mapInArrow(_measure(buckets), MEASURED).write.parquet(f"{folder}/measured")
    measured = spark.read.schema(MEASURED).parquet(f"{folder}/measured")
    rows = measured.where("bucket is null").select("id", "n", "node", "parity", "label")
    keys = measured.where("bucket >= 0").select("bucket", "keys", "nodes", "sizes")
    keys.repartition(buckets, "bucket").select("keys", "nodes", "sizes").mapInArrow(_join_keys, MET).write.parquet(f"{folder}/met")
    met = spark.read.schema(MET).parquet(f"{folder}/met")
    pairs = met.where("key is null").groupBy("a", "b").agg(F.count("*").alias("shared"))
    nodes = rows.where("node is not null").groupBy("node").agg(F.first("n").alias("n"), F.first("parity").alias("parity"), F.min("label").alias("label"))
    ends = [nodes.select(F.col("node").alias(c), F.col("n").alias(f"n_{c}"), F.col("parity").alias(f"parity_{c}"), F.col("label").alias(f"label_{c}")) for c in "ab"]
    pairs = pairs.join(ends[0], "a").join(ends[1], "b").where(_may_link("n_a", "n_b", "parity_a", "parity_b")).select("a", "b", "shared", "label_a", "label_b").checkpoint()
    wanted = _filter_of(pairs.select(F.col("label_a").alias("a"), F.col("label_b").alias("b")))
    texts.select("label", "text").mapInArrow(_sets_of(wanted), SETS).write.parquet(f"{folder}/sets")
    sets = spark.read.schema(SETS).parquet(f"{folder}/sets").dropDuplicates(["node"])

    groups = connected_components(measured.where("links is not null").select("links").mapInArrow(_unpacked, "node long, root long"))
    # A pair is tried for its larger or its smaller node, at random, so no node has to wait for all its pairs.
    turn = F.when(F.xxhash64("a", "b") % 2 == 0, F.col("a")).otherwise(F.col("b"))
    place = F.row_number().over(Window.partitionBy("turn").orderBy(F.desc("shared"), "a", "b"))
    pairs = pairs.select("a", "b", "shared").withColumn("turn", turn).withColumn("place", place).checkpoint()
    for tried, next_tried in zip((0, *TRIED), (*TRIED, None)):
        now = F.col("place") > tried
        if next_tried:
            now = now & (F.col("place") <= next_tried)
        root = lambda c: groups.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}"))
        now = pairs.where(now).join(root("a"), "a", "left").join(root("b"), "b", "left")
        now = now.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")
        now = now.join(sets.select(F.col("node").alias("a"), F.col("hashes").alias("of_a")), "a")
        now = now.join(sets.select(F.col("node").alias("b"), F.col("hashes").alias("of_b")), "b")
        links = now.where(_linked("of_a", "of_b")).select(F.col("a").alias("node"), F.col("b").alias("root"))
        groups = connected_components(groups.unionByName(links))
    left = met.where("key is not null").select(F.col("a").alias("node"), F.col("b").alias("n"), "key")
    behind = measured.where("bucket < 0").select("keys", "nodes", "sizes").mapInArrow(_entries, "node long, n long, key long")
    links = _links_left(left, behind, texts, groups, nodes.select("node", "parity", "label"), folder)
    if links is not None:
        groups = connected_components(groups.unionByName(links))

    grouped = rows.select("id", "n", "node").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = grouped.where("root is not null").groupBy("root").agg(F.min("id").alias("component_id"))
    return grouped.join(smallest, "root", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    )
