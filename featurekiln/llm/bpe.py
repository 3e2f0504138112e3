"""Byte-level BPE encoding and decoding of whole texts.

Short matches of the split pattern are merged many at a time: they are the rows of a matrix of symbols, and
each step merges the lowest pair of every row, which makes all rows one symbol shorter.

In longer ones merges are taken in rank order from a queue with one bucket per merge rank.  A two-level bitmap
marks the buckets that hold something, so the next rank is found by find-first-set; buckets hold
positions in a linked list of symbols, and entries made stale by later merges are skipped.  The work
for n bytes grows as n log n, so one very long word or run of symbols is no trouble, and several
matches share one queue: their symbols never merge with each other's.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern of the byte-level vocabularies; every match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of texts that are encoded together; only one longer text goes beyond.
PORTION_CHARS = 1_000_000
#: Characters of matches that a worker remembers; the memory starts afresh beyond that.
REMEMBERED_CHARS = 12_000_000
#: Widths in bytes of the matrices in which short matches are merged; longer ones go through the queue.
WIDTHS = (8, 16, 32)
#: Ranks per word of the lower bitmap.
GROUP = 256
#: Bytes of new matches whose merges share a queue; only one longer match goes beyond.
GROUP_BYTES = 60_000
#: In place of a rank: no such token, and a symbol that was merged into the one before it.
NO_TOKEN, MERGED = -1, -2

_split = regex.compile(SPLIT_PATTERN).findall


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of lines ``base64-token rank``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def read_added_tokens(path: str) -> dict[str, int]:
    """Text to id of the tokens that a tokenizer's JSON file adds to its vocabulary, such as an end of text."""
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


class BpeCodec:
    """Encodes and decodes by a table of ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=0) + 1)
        # Ranks of single bytes and of pairs of bytes.
        self.single, self.double = np.full(1 << 8, NO_TOKEN), np.full(1 << 16, NO_TOKEN)
        for token, rank in ranks.items():
            self.tokens[rank] = token
            if len(token) <= 2:
                (self.single if len(token) == 1 else self.double)[int.from_bytes(token)] = rank
        # Symbols of matrices: ranks, then an empty place, then bytes that are no token.  Pairs of symbols in order, and what they merge to.
        self.empty, self.symbols = len(self.tokens), len(self.tokens) + 257
        byte = np.where(self.single >= 0, self.single, self.empty + 1 + np.arange(256))
        self.byte_symbol = np.append(byte, self.empty)
        symbol = ranks | {bytes([b]): s for b, s in enumerate(byte.tolist())}
        merges = {
            symbol[token[:i]] * self.symbols + symbol[token[i:]]: rank
            for token, rank in ranks.items()
            if len(token) <= WIDTHS[-1]
            for i in range(1, len(token))
            if token[:i] in symbol and token[i:] in symbol
        }
        self.pairs, self.merged = (np.fromiter(x, np.int64, len(merges)) for x in (merges.keys(), merges.values()))
        order = np.argsort(self.pairs)
        self.pairs, self.merged = np.append(self.pairs[order], -1), np.append(self.merged[order], self.empty)
        self.known: dict[str, bytes] = {}
        self.known_chars = 0

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of matches of the split pattern."""
        ids = [None if (rank := self.ranks.get(piece)) is None else rank.to_bytes(4, "little") for piece in pieces]
        new = [i for i, known in enumerate(ids) if known is None]
        for narrower, width in zip((0, *WIDTHS), WIDTHS):
            if short := [i for i in new if narrower < len(pieces[i]) <= width]:
                for i, packed in zip(short, self._merge_rows([pieces[i] for i in short], width)):
                    ids[i] = packed
        group, size = [], 0
        for i in [i for i in new if ids[i] is None]:
            group.append(i)
            size += len(pieces[i])
            if size >= GROUP_BYTES:
                self._merge_group(pieces, group, ids)
                group, size = [], 0
        if group:
            self._merge_group(pieces, group, ids)
        return ids

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """What neighbouring symbols merge to; ``empty``, which is above all ranks, if they do not."""
        pair = left * self.symbols + right
        at = np.searchsorted(self.pairs[:-1], pair)
        return np.where(self.pairs[at] == pair, self.merged[at], self.empty)

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Packed ids of pieces of at most ``width`` bytes."""
        lengths = np.array([len(piece) for piece in pieces])
        data = np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in pieces), np.uint8).reshape(-1, width).astype(np.int64)
        symbols = self.byte_symbol[np.where(np.arange(width) < lengths[:, None], data, 256)]
        ranks = self.double[data[:, :-1] * 256 + data[:, 1:]]
        ranks = np.where((np.arange(1, width) < lengths[:, None]) & (ranks >= 0), ranks, self.empty)
        done, row = np.full((len(pieces), width), self.empty), np.arange(len(pieces))
        while len(row):  # no pair is left in a row of one symbol
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(row), np.int64)
            lowest = np.take_along_axis(ranks, at[:, None], 1)[:, 0] if ranks.shape[1] else np.full(len(row), self.empty)
            merges = lowest < self.empty
            done[row[~merges], : symbols.shape[1]] = symbols[~merges]
            row, at, lowest, symbols, ranks = row[merges], at[merges], lowest[merges], symbols[merges], ranks[merges]
            n, left = symbols.shape[1] - 1, np.arange(len(row))
            # The right symbol of the pair goes, the left one becomes the merged one.
            stays = np.ones(symbols.shape, bool)
            stays[left, at + 1] = False
            symbols = symbols[stays].reshape(len(row), n)
            symbols[left, at] = lowest
            stays = np.ones(ranks.shape, bool)
            stays[left, at] = False
            ranks = ranks[stays].reshape(len(row), n - 1)
            before, after = np.flatnonzero(at > 0), np.flatnonzero(at < n - 1)
            ranks[before, at[before] - 1] = self._merge_of(symbols[before, at[before] - 1], lowest[before])
            ranks[after, at[after]] = self._merge_of(lowest[after], symbols[after, at[after] + 1])
        if (done > self.empty).any():
            raise ValueError("the ranks lack a byte of the text")
        used = done < self.empty
        packed, stops = done[used].astype("<u4").tobytes(), (4 * np.cumsum(used.sum(1))).tolist()
        return [packed[a:b] for a, b in zip([0, *stops], stops)]

    def _merge_group(self, pieces: list[bytes], group: list[int], ids: list[bytes | None]) -> None:
        """Fill in the ids of some pieces, whose merges share one queue."""
        data = b"".join(pieces[i] + b"\0" for i in group)
        n = len(data)
        codes = np.frombuffer(data, np.uint8).astype(np.int64)
        stops = np.cumsum([len(pieces[i]) + 1 for i in group]) - 1  # the zero byte after each piece
        starts = np.append(0, stops[:-1] + 1)
        # Symbols are named by where they start.  Slices that would leave a piece come out empty, which is no token.
        after, before = np.arange(1, n + 1), np.arange(-1, n)
        after[stops], before[starts] = 0, n
        pair = np.append(self.double[codes[:-1] * 256 + codes[1:]], [NO_TOKEN, NO_TOKEN])  # rank of a symbol with the next
        pair[stops] = pair[stops - 1] = NO_TOKEN
        token = self.single[codes]
        token[stops] = MERGED

        buckets, groups, top = {}, [0] * (len(self.tokens) // GROUP + 1), 0
        found = np.flatnonzero(pair >= 0)
        found = found[np.argsort(pair[found], kind="stable")]
        ranks, first = np.unique(pair[found], return_index=True)
        for rank, positions in zip(ranks.tolist(), np.split(found, first[1:])):
            buckets[rank] = positions.tolist()
            groups[rank // GROUP] |= 1 << rank % GROUP
            top |= 1 << rank // GROUP
        after, before, pair, token = after.tolist(), before.tolist(), pair.tolist(), token.tolist()
        rank_of = self.ranks.get
        while top:
            group_number = (top & -top).bit_length() - 1
            held = groups[group_number]
            lowest = held & -held
            groups[group_number] = held ^ lowest
            if held == lowest:
                top &= top - 1
            rank = group_number * GROUP + lowest.bit_length() - 1
            waiting = buckets.pop(rank)
            waiting.sort()
            for place, at in enumerate(waiting, 1):
                if pair[at] != rank:
                    continue  # stale
                gone = after[at]
                end = after[at] = after[gone]
                before[end] = at
                token[at], token[gone], pair[gone] = rank, MERGED, NO_TOKEN
                left, lowered = before[at], False
                new = pair[at] = rank_of(data[at : after[end]], NO_TOKEN)
                if new >= 0:
                    if new in buckets:
                        buckets[new].append(at)
                    else:
                        buckets[new] = [at]
                        groups[new // GROUP] |= 1 << new % GROUP
                        top |= 1 << new // GROUP
                    lowered = new < rank
                new = pair[left] = rank_of(data[left:end], NO_TOKEN)
                if new >= 0:
                    if new in buckets:
                        buckets[new].append(left)
                    else:
                        buckets[new] = [left]
                        groups[new // GROUP] |= 1 << new % GROUP
                        top |= 1 << new // GROUP
                    lowered = lowered or new < rank
                if lowered and place < len(waiting):  # a lower rank comes first; the others wait in the queue
                    buckets[rank] = waiting[place:]
                    groups[group_number] |= lowest
                    top |= 1 << group_number
                    break
        token = np.array(token)
        if (token == NO_TOKEN).any():
            raise ValueError("the ranks lack a byte of the text")
        left_over = np.append(0, np.cumsum(token >= 0))
        packed = token[token >= 0].astype("<u4").tobytes()
        for i, a, b in zip(group, (4 * left_over[starts]).tolist(), (4 * left_over[stops]).tolist()):
            ids[i] = packed[a:b]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Packed ids of whole texts; each distinct match of a portion of texts is encoded once."""
        portion, n = [], 0
        for text in texts:
            portion.append(_split(text))
            n += len(text)
            if n >= PORTION_CHARS:
                yield from self._encode_portion(portion)
                portion, n = [], 0
        yield from self._encode_portion(portion)

    def _encode_portion(self, portion: list[list[str]]) -> Iterator[bytes]:
        if self.known_chars > REMEMBERED_CHARS:
            self.known, self.known_chars = {}, 0
        new = [piece for piece in set().union(*portion) if piece not in self.known]  # a set difference would walk through all known
        self.known.update(zip(new, self.encode_pieces([piece.encode() for piece in new])))
        self.known_chars += sum(map(len, new))
        for pieces in portion:
            yield b"".join(map(self.known.__getitem__, pieces))

    def encode_with_added(self, text: str, added_tokens: dict[str, int]) -> bytes:
        """Packed ids of one text in which each of some further texts is one token."""
        if not added_tokens:
            return next(self.encode([text]))
        parts = regex.split("(" + "|".join(map(regex.escape, sorted(added_tokens, key=len, reverse=True))) + ")", text)
        between = self.encode(parts[::2])
        return b"".join(added_tokens[part].to_bytes(4, "little") if i % 2 else next(between) for i, part in enumerate(parts))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=2)
def codec_of(path: str) -> BpeCodec:
    return BpeCodec(read_ranks(path))


def encode_texts(documents: DataFrame, ranks_path: str, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """Add ``ids_column``: the text's token ids as packed little-endian unsigned 32-bit integers.

    NULL text gives no ids (empty, not NULL).  A column already named ``ids_column`` is replaced;
    all others are kept.  ``ranks_path`` names a rank file that every worker can read.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        codec = codec_of(ranks_path)
        return pa.array(list(codec.encode(text.as_py() or "" for text in texts)), pa.binary())

    return documents.withColumn(ids_column, encode(F.col(text_column)))


def decode_texts(tokens: DataFrame, ranks_path: str, ids_column: str = "token_ids", bytes_column: str = "decoded") -> DataFrame:
    """Add ``bytes_column``: the bytes that the packed ids stand for; NULL ids give no bytes."""

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        codec = codec_of(ranks_path)
        return pa.array([codec.decode(packed or b"") for packed in ids.to_pylist()], pa.binary())

    return tokens.withColumn(bytes_column, decode(F.col(ids_column)))
