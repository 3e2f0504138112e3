"""Language of documents by fusing evidence.

For each language the text's likelihood (byte trigrams), the language its markup declares, the
address suffix of its host and the host's own mix of languages multiply to a posterior.  Host mixes
come from a grouped aggregation over all documents; a host's counts are smoothed towards those of its
suffix, and these towards the whole corpus, so small hosts lean on larger groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurekiln.runtime import new_work_dir

#: Labelled documents per language that the text model is fitted on, chosen by a hash of their text.
TRAINING_ROWS = 400
BUCKETS = 1 << 16
#: Trigrams whose evidence is counted in full; beyond them a text is not surer.
FULL_EVIDENCE = 60
#: Share of documents that declare their true language.
DECLARED_TRUE = 0.9
#: Share of documents whose address suffix, where it hints at a language, agrees with the text.
SUFFIX_TRUE = 0.7
#: Documents that the mix of the larger group weighs in a host's own mix.
SMOOTHING = 50.0
#: The language that a country's suffix hints at.
SUFFIX_LANGUAGES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "uk": "en", "us": "en", "au": "en", "ie": "en"}

_STEP = 1 << 20


def _trigrams(text: bytes) -> Iterator[np.ndarray]:
    """Hashed byte trigrams of the lower-cased text, in bounded portions."""
    data = np.frombuffer(text.lower(), np.uint8)
    for at in range(0, max(0, len(data) - 2), _STEP):
        part = data[at : at + _STEP + 2].astype(np.uint32)
        yield ((part[:-2] * 7919 + part[1:-1]) * 7919 + part[2:]) * np.uint32(2654435761) >> np.uint32(16)


def fit_text_model(documents: DataFrame, text_column: str, declared_column: str) -> tuple[list[str], np.ndarray]:
    """Languages, and a table of log10 likelihoods by trigram bucket and language.

    Fitted on at most TRAINING_ROWS labelled documents of each declared language.
    """
    labelled = documents.where(F.col(declared_column).isNotNull() & (F.length(text_column) > 2))
    labelled = labelled.select(F.col(declared_column).cast("string").alias("lang"), F.col(text_column).cast("binary").alias("text"))
    order = Window.partitionBy("lang").orderBy("mark")
    marks = labelled.select("lang", F.xxhash64("text").alias("mark")).distinct()
    chosen = marks.select("*", F.row_number().over(order).alias("place")).where(F.col("place") <= TRAINING_ROWS)
    last = {r.lang: r.mark for r in chosen.groupBy("lang").agg(F.max("mark").alias("mark")).collect()}
    if not last:
        return [], np.zeros((BUCKETS, 0), np.float32)
    below = F.lit(False)
    for lang, mark in last.items():
        below = below | ((F.col("lang") == lang) & (F.xxhash64("text") <= mark))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = counts.setdefault(lang, np.zeros(BUCKETS, np.float64))
                for codes in _trigrams(text):
                    own += np.bincount(codes, minlength=BUCKETS) / len(codes)
        yield pa.record_batch([pa.array(list(counts), pa.string()), pa.array([c.tobytes() for c in counts.values()], pa.binary())], names=["lang", "counts"])

    # Copies of a chosen text would come along with it; each counts once.
    sample = labelled.where(below).dropDuplicates(["lang", "text"]).coalesce(1).mapInArrow(count, "lang string, counts binary").collect()
    languages = sorted(r.lang for r in sample)
    counts = {r.lang: np.frombuffer(r.counts) for r in sample}
    table = np.stack([counts[lang] / counts[lang].sum() for lang in languages], 1) + 1e-6
    return languages, np.log10(table / table.sum(0)).astype(np.float32)


def _text_evidence(text: Column, table: np.ndarray) -> Column:
    """log10 likelihood of the text under each language, at most as strong as FULL_EVIDENCE trigrams."""

    @F.arrow_udf("array<double>")
    def score(texts: pa.Array) -> pa.Array:
        rows = []
        for body in texts:  # one at a time: a list would copy the whole batch
            total, n = np.zeros(table.shape[1]), 0
            for codes in _trigrams(body.as_py() or b""):
                total += table[codes].sum(0, dtype=np.float64)
                n += len(codes)
            total = total / max(1, n) * min(n, FULL_EVIDENCE)
            rows.append((total - total.max()).tolist() if len(total) else [])
        return pa.array(rows, pa.list_(pa.float64()))

    return score(text.cast("binary"))


def _shares(evidence: Column, languages: list[str]) -> list[Column]:
    """Normalised probability of each language."""
    powers = [F.pow(F.lit(10.0), evidence[i]) for i in range(len(languages))]
    return [p / sum(powers[1:], powers[0]) for p in powers]


def host_mixes(hosts: DataFrame, languages: list[str]) -> DataFrame:
    """log10 share of each language by host; ``hosts`` holds host, suffix and the text evidence per document."""
    names = [f"n{i}" for i in range(len(languages))]
    by_host = hosts.select("host", "suffix", *[s.alias(n) for s, n in zip(_shares(F.col("evidence"), languages), names)])
    by_host = by_host.groupBy("host", "suffix").agg(*[F.sum(n).alias(n) for n in names])
    by_suffix = by_host.groupBy("suffix").agg(*[F.sum(n).alias(f"s{n}") for n in names])
    whole = by_suffix.agg(*[F.sum(f"s{n}").alias(f"w{n}") for n in names]).first()
    total = sum(whole) if whole[0] is not None else 1.0
    joined = by_host.join(by_suffix, by_host.suffix.eqNullSafe(by_suffix.suffix)).drop(by_suffix.suffix)
    size = lambda prefix: sum((F.col(f"{prefix}{n}") for n in names[1:]), F.col(f"{prefix}{names[0]}"))
    mixes = []
    for i, n in enumerate(names):
        overall = ((whole[i] or 0.0) + 1) / (total + len(names))
        of_suffix = (F.col(f"s{n}") + SMOOTHING * overall) / (size("s") + SMOOTHING)
        mixes.append(F.log10((F.col(n) + SMOOTHING * of_suffix) / (size("") + SMOOTHING)))
    return joined.select("host", F.array(*mixes).alias("mix"))


def unused_names(table: DataFrame, *names: str) -> list[str]:
    """The names, with underscores before those that the table has already."""
    taken = {c.lower() for c in table.columns}
    free = []
    for name in names:
        while name in taken:
            name = f"_{name}"
        free.append(name)
    return free


def identify_language(
    documents: DataFrame, text_column: str = "text", declared_column: str = "lang", host_column: str = "source", min_probability: float = 0.5
) -> DataFrame:
    """Add ``language``, ``language_probability`` and ``language_kept`` to every document.

    A document is rejected (not kept) if it has no letters, where its language is ``und`` with
    probability 0, or if no language reaches ``min_probability``.  Missing declarations and hosts are
    neutral.  All rows and other columns stay; columns of these three names are replaced.  Without
    any labelled document every language is ``und``.
    """
    spark = documents.sparkSession
    languages, table = fit_text_model(documents, text_column, declared_column)
    documents = documents.drop("language", "language_probability", "language_kept")
    if not languages:
        return documents.select("*", F.lit("und").alias("language"), F.lit(0.0).alias("language_probability"), F.lit(False).alias("language_kept"))
    host = F.coalesce(F.col(host_column).cast("string"), F.lit(""))
    suffix = F.regexp_extract(host, r"\.([a-z]{2,})(?::\d+)?$", 1)
    evidence = _text_evidence(F.col(text_column), table)
    folder = new_work_dir(spark, "language")
    host_mixes(documents.select(host.alias("host"), suffix.alias("suffix"), evidence.alias("evidence")), languages).write.parquet(folder)
    host_name, mix_name, evidence_name, fused_name, best_name = unused_names(documents, "host", "mix", "evidence", "fused", "best")
    mixes = spark.read.parquet(folder).select(F.col("host").alias(host_name), F.col("mix").alias(mix_name))  # its size on disk lets the planner choose the join

    others = max(1, len(languages) - 1)
    agrees = lambda hint, lang, true: F.when(hint == lang, F.lit(np.log10(true).item())).otherwise(np.log10((1 - true) / others).item())
    declared = F.col(declared_column).cast("string")
    hint = F.create_map(*[F.lit(x) for pair in SUFFIX_LANGUAGES.items() for x in pair])[suffix]
    rows = documents.withColumns({evidence_name: evidence, host_name: host}).join(mixes, host_name, "left")
    fused = F.array(
        *[
            F.col(evidence_name)[i]
            + F.coalesce(F.col(mix_name)[i], F.lit(0.0))
            + F.when(declared.isin(languages), agrees(declared, lang, DECLARED_TRUE)).otherwise(0.0)
            + F.when(hint.isin(languages), agrees(hint, lang, SUFFIX_TRUE)).otherwise(0.0)
            for i, lang in enumerate(languages)
        ]
    )
    rows = rows.withColumn(fused_name, fused)
    rows = rows.withColumn(fused_name, F.transform(fused_name, lambda x: x - F.array_max(fused_name)))
    ranked = F.array(*[F.struct(share.alias("p"), F.lit(lang).alias("lang")) for share, lang in zip(_shares(F.col(fused_name), languages), languages)])
    rows = rows.withColumn(best_name, F.array_max(ranked))
    readable = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    probability = F.when(readable, F.col(best_name)["p"]).otherwise(0.0)
    return rows.select(
        *[F.col(f"`{c}`") for c in documents.columns],
        F.when(readable, F.col(best_name)["lang"]).otherwise("und").alias("language"),
        probability.alias("language_probability"),
        (probability >= min_probability).alias("language_kept"),
    )
