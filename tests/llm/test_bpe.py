"""Token ids against the tiktoken library, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from featurekiln.llm.bpe import SPLIT_PATTERN, BpeCodec, decode_texts, encode_texts, read_ranks
from tests.llm.texts import SCHEMA, odd_rows, random_text

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed(ids):
    return b"".join(i.to_bytes(4, "little") for i in ids)


def test_ids_match_the_library_and_decode_to_the_text(spark):
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})
    rng = random.Random(3)
    rows = odd_rows() + [(100 + i, random_text(rng, 60), "en", "a", 1) for i in range(100)]
    rows += [(300, "".join(rng.choice("abcdefghij") for _ in range(20000)), "en", "a", 1)]
    coded = encode_texts(spark.createDataFrame(rows, SCHEMA), RANKS)
    for r in decode_texts(coded, RANKS).collect():
        assert bytes(r.token_ids) == packed(library.encode_ordinary(r.text or "")), r.text
        assert bytes(r.decoded).decode() == (r.text or "")
    assert encode_texts(spark.createDataFrame([], SCHEMA), RANKS).count() == 0


def test_lowest_rank_merges_first_even_when_a_merge_makes_a_lower_one():
    ranks = {bytes([b]): 10 + b for b in range(97, 102)} | {b"ab": 3, b"abc": 1, b"bc": 2, b"cd": 0, b"aa": 4}
    codec = BpeCodec(ranks)

    def plain(piece):
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while pairs := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return packed(ranks[p] for p in parts)

    rng = random.Random(1)
    pieces = [bytes(rng.choice(b"abcde") for _ in range(rng.randint(1, most))) for most in (12, 60) for _ in range(2000)]
    pieces = [piece for piece in pieces if piece not in ranks]
    for piece, ids in zip(pieces, codec.encode_pieces(pieces), strict=True):
        assert ids == plain(piece), piece


def test_short_matches_are_merged_together(monkeypatch):
    """Only long matches need the queue."""
    codec, queued = BpeCodec(read_ranks(RANKS)), []
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    merge_group = codec._merge_group
    monkeypatch.setattr(codec, "_merge_group", lambda pieces, group, ids: queued.extend(pieces[i] for i in group) or merge_group(pieces, group, ids))
    rng = random.Random(5)
    words = ["".join(rng.choice("aeinrst\u00e4\u4e2d") for _ in range(rng.randint(1, 20))) for _ in range(3000)] + ["xyz" * 50]
    assert list(codec.encode(words)) == [packed(library.encode_ordinary(word)) for word in words]
    assert queued and min(map(len, queued)) > 32


def test_a_byte_without_a_token_is_an_error():
    codec = BpeCodec({b"a": 0, b"ab": 1, b"c": 2})
    assert codec.encode_pieces([b"cab"]) == [packed([2, 1])]
    for piece in (b"cb", b"cb" * 30):
        with pytest.raises(ValueError):
            codec.encode_pieces([piece])
