"""Every operator applied to a whole stored table.

Each function takes (spark, tables_dir), where ``tables_dir`` holds one ``<table>.parquet`` per table.
Files of public tokenizers are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.llm import bpe, chat, copies, divergence, html, language, near, ngrams, packing, passages, pii, runs


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def pack_sequences(documents: DataFrame) -> DataFrame:
    """Documents placed into training sequences, with the vocabulary's added tokens recognised in texts."""
    added = bpe.read_added_tokens(tokenizer_file("byte_bpe_50k.json"))
    return packing.pack_documents(documents, tokenizer_file("byte_bpe_50k.tiktoken"), added_tokens=added)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document placed into training sequences of 1024 tokens."""
    return pack_sequences(read_documents(spark, tables_dir))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    tokens = bpe.encode_texts(read_documents(spark, tables_dir).select("doc_id", "text"), ranks).drop("text")
    return bpe.decode_texts(tokens, ranks).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind and the place of each span."""
    found = pii.find_personal_data(read_documents(spark, tables_dir).select("doc_id", "text")).drop("text")
    spans = F.col("pii_spans")
    counts = [F.size(pii.spans_of(spans, kind)).cast("long").alias(f"n_{kind}") for kind in pii.BASE_KINDS]
    base = pii.joined_spans(spans, pii.BASE_KINDS)
    every = pii.joined_spans(spans, pii.BASE_KINDS + pii.EXTRA_KINDS)
    return found.select("doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"), every.alias("spans"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the equal text that stays."""
    return copies.find_copies(read_documents(spark, tables_dir))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    pages = html.extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, how probable it is, and whether the document is kept."""
    found = language.identify_language(read_documents(spark, tables_dir))
    return found.select("doc_id", "language", "language_probability", F.col("language_kept").alias("kept"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near.near_copies(read_documents(spark, tables_dir))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document under a language model learnt from six sevenths of them."""
    documents = read_documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    documents = documents.select("doc_id", "text", held_out.alias("held_out"))
    model = ngrams.train(documents.where("not held_out"))
    return ngrams.score(documents, model).drop("text")


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    left = passages.remove_repeated_passages(read_documents(spark, tables_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Runs of repeated words in every document: their number, the most repetitive one and digests.

    ``runs_sha256`` covers all runs in order, ``collapsed_sha256`` the text without the repeats.
    """
    found = runs.collapse_runs(documents)
    # More periods win, compared as exact fractions; of equals the first in order stays.
    more = lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    nothing = F.lit(None).cast(found.schema["runs"].dataType.elementType)
    found = found.withColumn("best", F.reduce("runs", nothing, more))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed_text").cast("binary"), 256).alias("collapsed_sha256"),
    )


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language and source, its distance to every other source and the terms that it favours."""
    return divergence.audit_sources(read_documents(spark, tables_dir))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Conversations in the training format, read back: their turns, and the texts under the loss mask."""
    made = chat.format_turns(chat.canonical_turns(chat.records_of_rows(turns)))
    read = made.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    said = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
