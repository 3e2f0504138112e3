"""Every token lands in exactly one place, and few sequences are used."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from featurekiln.llm import packing
from featurekiln.llm.bpe import read_added_tokens
from tests.llm.texts import SCHEMA, odd_rows, random_text

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
#: The same vocabulary for another library, which the ids are compared with.
SAME = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_rebuild_every_document(spark):
    rng = random.Random(2)
    rows = odd_rows() + [(100 + i, random_text(rng, rng.choice([5, 40, 90, 400])), "en", "a", 1) for i in range(300)]
    rows += [(500, "one<|endoftext|>two <|endoftext|>\n<|endoftext|", "en", "a", 1), (501, "<|endoftext|>" * 300, "en", "a", 1)]
    rows += [(502, "a" + " " * 1_000_000 + "b<|endoftext|> c", "en", "a", 1), (503, "a" + "\n" * 400_000 + "b", "en", "a", 1)]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = packing.pack_documents(documents, PATH, capacity=256, added_tokens=read_added_tokens(SAME)).collect()
    tokenizer = Tokenizer.from_file(SAME)
    wanted = []
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        first = (len(ids) - 1) % 256 + 1
        cuts = [0, *range(first, len(ids) + 1, 256)]
        wanted += [(doc_id, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted(((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got), key=repr) == sorted(wanted, key=repr)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= 1.03 * -(-sum(w[3] for w in wanted) // 256) + 1


def test_best_fit_takes_the_tightest_bin():
    bins, offsets = packing.best_fit(np.array([6, 7, 3, 4, 10]), 10)
    assert bins[1] == bins[2] and bins[0] == bins[3] and len(set(bins.tolist())) == 3
    assert offsets.tolist() == [0, 0, 7, 6, 0]


def test_rounds_stop_when_nothing_fits(spark, monkeypatch):
    monkeypatch.setattr(packing, "PER_TASK", 20)
    rows = [(i, "the " * 150, "en", "a", 1) for i in range(100)]
    got = packing.pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(5), PATH, capacity=256)
    assert got.select("sequence_id").distinct().count() == got.count() == 100


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), PATH).count() == 0
