"""How far the sources of a corpus differ in their use of words, language by language.

Terms are counted once per (language, source), with a first sum inside every task.  The sums are dealt out by
term in packed tables, so one task has all counts of a term and drops it at once where too few documents have it.  For each source two
reports follow: the distance of its word shares from those of every other source of the language, and
the terms that it uses most above the language's average.

The second is a top-k by a score that falls with the language's count and grows with the source's.  Before
any share is known, a term can therefore be dropped once k others beat it in all of higher count in the
source, lower count in the language and earlier spelling.  What is left is the *k-skyband*.  Each task keeps
that of its own rows, the skybands are merged, and only the few terms left are scored and ranked.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurekiln.runtime import new_work_dir, shuffle_partitions

#: Shares are in parts per billion, with this much added to every count.
SCALE, ADDED = 1_000_000_000, 5
#: Distinct (language, source, term) counts that a task holds before it passes them on.
HELD_TERMS = 300_000
#: Packed counts that a task holds before it adds them up.
HELD_COUNTS = 1_000_000
#: Counts of terms by source that are compared at a time, on average.
PORTION_COUNTS = 200_000

# A-Z in lower case, a-z and bytes of non-ASCII characters as they are, all else to spaces.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_KEPT = "lang string, source string, term string, in_source long, in_lang long"
_BY = ["lang", "source", "term"]


def _packed(counts: dict[tuple[str, str], tuple[Counter, Counter]], buckets: int) -> pa.RecordBatch:
    """The counts as one small table for each bucket of terms."""
    parts, bucket = [], []
    for (lang, source), (occurrences, documents) in counts.items():
        n = len(occurrences)
        numbers = [np.fromiter(occurrences.values(), np.int64, n), np.fromiter(map(documents.__getitem__, occurrences), np.int64, n)]
        parts.append(pa.table([pa.repeat(lang, n), pa.repeat(source, n), pa.array(occurrences, pa.binary()), *numbers], [*_BY, "in_source", "documents"]))
        bucket.append(np.fromiter(map(xxhash.xxh3_64_intdigest, occurrences), np.uint64, n) % np.uint64(buckets))
    bucket = np.concatenate(bucket)
    order = np.argsort(bucket, kind="stable")
    table = pa.concat_tables(parts).combine_chunks().take(order)
    named, starts = np.unique(bucket[order], return_index=True)
    tables = []
    for begin, end in zip(starts.tolist(), [*starts[1:].tolist(), len(order)]):
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, table.schema) as stream:
            stream.write_table(table.slice(begin, end - begin))
        tables.append(out.getvalue().to_pybytes())
    return pa.record_batch([pa.array(named.astype(np.int32)), pa.array(tables, pa.binary())], ["bucket", "counts"])


def _count_terms(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        seen = 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                occurrences, documents = counts.setdefault((lang, source), (Counter(), Counter()))
                terms = (text or b"").translate(_TERM_BYTES).split()
                seen -= len(occurrences)
                occurrences.update(terms)
                documents.update(set(terms))
                seen += len(occurrences)
                if seen >= HELD_TERMS:
                    yield _packed(counts, buckets)
                    counts.clear()
                    seen = 0
        if seen:
            yield _packed(counts, buckets)

    return count


def _summed(tables: list[pa.Table], by: list[str], numbers: list[str]) -> pa.Table:
    added = pa.concat_tables(tables).group_by(by, use_threads=False).aggregate([(name, "sum") for name in numbers])
    return added.select([*by, *(f"{name}_sum" for name in numbers)]).rename_columns([*by, *numbers])


def _keep_terms(min_documents: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, most = [], 0, HELD_COUNTS
        for batch in batches:
            for packed in batch.column(0):
                held.append(pa.ipc.open_stream(packed.as_buffer()).read_all())
                rows += held[-1].num_rows
                if rows >= most:
                    held = [_summed(held, _BY, ["in_source", "documents"])]
                    rows = held[0].num_rows
                    most = max(HELD_COUNTS, 2 * rows)
        if not held:
            return
        counts = _summed(held, _BY, ["in_source", "documents"])
        terms = _summed([counts], ["lang", "term"], ["in_source", "documents"])
        terms = terms.filter(pc.field("documents") >= min_documents).select(["lang", "term", "in_source"]).rename_columns(["lang", "term", "in_lang"])
        kept = counts.drop_columns("documents").join(terms, ["lang", "term"], join_type="inner", use_threads=False)
        kept = kept.select([*_BY, "in_source", "in_lang"])
        yield from kept.set_column(2, "term", kept["term"].cast(pa.string())).to_batches()

    return keep


def kept_term_counts(documents: DataFrame, min_documents: int) -> DataFrame:
    """(lang, source, term, in_source, in_lang) of the terms in at least ``min_documents`` documents of a language.

    ``documents`` has lang, source and text without NULLs in the first two.
    """
    buckets = shuffle_partitions(documents.sparkSession)
    rows = documents.select("lang", "source", F.col("text").cast("binary"))
    counted = rows.mapInArrow(_count_terms(buckets), "bucket int, counts binary")
    return counted.repartition(buckets, "bucket").select("counts").mapInArrow(_keep_terms(min_documents), _KEPT)


def share(count: str, total: str, terms: str) -> Column:
    """Smoothed share of a count among all kept terms in parts per billion, exactly rounded; never 0."""
    part = f"cast({SCALE} as decimal(10,0)) * cast({count} + {ADDED} as decimal(20,0))"
    return F.expr(f"1 + ({part}) div nullif(cast({total} + {ADDED} * {terms} as decimal(38,0)), 0)")


def skyband(in_source: np.ndarray, in_lang: np.ndarray, k: int) -> np.ndarray:
    """Places of the terms that fewer than k others dominate; the terms come in order of their spelling.

    Whatever k terms dominate is also dominated by k terms of the skyband, so comparing each term with
    those kept before it is enough.
    """
    kept = np.empty(0, np.int64)
    for begin in range(0, len(in_source), 1024):
        new = np.arange(begin, min(begin + 1024, len(in_source)))
        above = (in_source[kept] >= in_source[new, None]) & (in_lang[kept] <= in_lang[new, None])
        new = new[above.sum(axis=1) < k]
        tried = np.r_[kept, new]
        above = (in_source[tried] >= in_source[new, None]) & (in_lang[tried] <= in_lang[new, None])
        above &= tried < new[:, None]
        kept = np.r_[kept, new[above.sum(axis=1) < k]]
    return kept


def _skybands(k: int):
    """Keep each (lang, source)'s skyband; rows come sorted by lang, source and term."""

    def kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: pd.DataFrame | None = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            parts = [
                part.iloc[skyband(part["in_source"].to_numpy(), part["in_lang"].to_numpy(), k)]
                for _, part in rows.groupby(["lang", "source"], sort=False)
            ]
            if len(parts) > 1:
                yield pd.concat(parts[:-1])
            held = parts[-1] if parts else None
        if held is not None:
            yield held

    return kept


def top_terms(kept: DataFrame, groups: DataFrame, k: int) -> DataFrame:
    """Per source the k terms whose share is most above that in the whole language."""
    order = ["lang", "source", "term"]
    band = lambda rows: rows.sortWithinPartitions(*order).mapInPandas(_skybands(k), rows.schema)
    rows = band(band(kept.select(*order, "in_source", "in_lang")).repartition("lang", "source"))
    above = share("in_source", "source_total", "terms") - share("in_lang", "lang_total", "terms")
    return rows.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), above.alias("value")).where("value > 0")


def _distances(terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Distances of all sources of a language over one portion of its terms."""
    sources = sources.sort_values("source", ignore_index=True)
    names, absent = sources["source"], sources["absent"].to_numpy()
    row, spellings = pd.factorize(terms["term"])
    shares = np.repeat(absent[:, None], len(spellings), axis=1)
    shares[pd.Index(names).get_indexer(terms["source"]), row] = terms["share"]
    parts = [
        pd.DataFrame({"lang": sources["lang"], "source": name, "item": names, "value": np.abs(shares - shares[i]).sum(axis=1)}).drop(index=i)
        for i, name in enumerate(names)
    ]
    return pd.concat(parts) if parts else pd.DataFrame(columns=["lang", "source", "item", "value"])


def source_distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum of absolute share differences between every two sources of a language.

    The terms of a language are dealt into portions, each of which meets the list of the language's sources.
    """
    portions = 1 + kept.count() // PORTION_COUNTS
    present = share("in_source", "source_total", "terms").alias("share")
    portion = F.pmod(F.xxhash64("term"), F.lit(portions)).cast("long").alias("portion")
    shares = kept.join(groups, ["lang", "source"]).select("lang", "source", "term", present, portion)
    absent = F.coalesce(share("0", "source_total", "terms"), F.lit(0)).alias("absent")
    sources = groups.select("lang", "source", absent, F.explode(F.expr(f"sequence(0L, {portions - 1}L)")).alias("portion"))
    by = ["lang", "portion"]
    met = shares.groupBy(*by).cogroup(sources.groupBy(*by)).applyInPandas(_distances, "lang string, source string, item string, value long")
    return met.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(documents: DataFrame, min_documents: int = 30, k: int = 50) -> DataFrame:
    """Compare the sources of each language by their use of words.

    Reads ``lang``, ``source`` and ``text`` and nothing else; NULLs count as empty.  Terms are runs of letters and
    non-ASCII characters, with A-Z in lower case; a language keeps those in at least ``min_documents``
    of its documents.  Returns lang, source, part, item, value and rank: part 'pair' has the distance to
    every other source, part 'term' the ``k`` terms with most above the language's share.  Equal values are ranked
    by the item's bytes.  Repeated rows count as often as they occur; an empty table gives no rows.  Texts are read whole.
    Part 'pair' has a row for each two sources, and a task holds one language's sources times its portion of the terms.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "divergence")
    named = [F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")]
    documents = documents.select(*named, "text")
    kept_term_counts(documents, min_documents).write.parquet(f"{folder}/kept")
    kept = spark.read.schema(_KEPT).parquet(f"{folder}/kept")

    langs = kept.groupBy("lang", "term").agg(F.first("in_lang").alias("in_lang")).groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("in_lang").alias("lang_total")
    )
    totals = kept.groupBy("lang", "source").agg(F.sum("in_source").alias("source_total"))
    groups = documents.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.na.fill(0, ["source_total", "terms", "lang_total"])

    found = source_distances(kept, groups).withColumn("part", F.lit("pair")).unionByName(
        top_terms(kept, groups, k).withColumn("part", F.lit("term"))
    )
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = found.withColumn("rank", F.row_number().over(best))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= k)).select("lang", "source", "part", "item", "value", "rank")
