"""The stages one after another on a small corpus with odd rows."""

from __future__ import annotations

import random
import re

import corpus_pipeline
from tests.llm.texts import SCHEMA, odd_rows, random_text


def test_stages_keep_one_of_each_group_and_all_clean_documents(spark, tmp_path):
    rng = random.Random(6)
    clean = [(100 + i, random_text(rng, 80), "en", "a", 1) for i in range(40)]
    copied = [(200 + i, re.sub("[a-z]", lambda m: m[0].upper(), clean[0][1]) if i % 2 else clean[0][1], "en", "a", 1) for i in range(6)]
    near = [(300 + i, clean[1][1] + f"end{i}", "en", "a", 1) for i in range(6)]
    mail = [(400, random_text(rng, 60) + " a.b@mail.example.com", "en", None, None)]  # a made-up address
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame(odd_rows() + clean + copied + near + mail, SCHEMA).write.parquet(path)
    docs, seen = spark.read.parquet(path), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        seen[name] = docs.collect()
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    ids = {r.doc_id for r in seen["near copies"]}
    assert {*range(102, 140), 400} <= ids
    assert len(ids & {100, *range(200, 206)}) == len(ids & {101, *range(300, 306)}) == 1
    assert all("@" not in r.text and r.n_chars == len(r.text) for r in seen["personal data"])
    assert {r.doc_id for r in seen["packing"]} == ids
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(seen["packing"])


def test_empty_table_passes_every_stage(spark, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), SCHEMA)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() == 0
