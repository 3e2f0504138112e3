"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir), works on all documents that the one before it kept and returns
the same columns; the last returns the places of all tokens.  ``run`` writes every stage's result
as Parquet in the session's checkpoint folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.llm import copies, language, near, pii, queries
from featurekiln.llm.queries import read_documents
from featurekiln.runtime import new_work_dir


def _with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a column that only rows equal in every other column share, whatever their ids, and tell its name."""
    (name,) = language.unused_names(docs, "row")
    return docs.withColumn(name, F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])), name


def keep_identified_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is identified; empty and unreadable ones go."""
    return language.identify_language(docs).where("language_kept").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    keyed, row = _with_row_key(docs)
    kept = copies.find_copies(keyed, id_column=row).where("kept").select(row)
    return keyed.join(kept, row, "left_semi").dropDuplicates([row]).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    keyed, row = _with_row_key(docs)
    kept = near.near_copies(keyed, id_column=row).where(F.col(row) == F.col("component_id")).select(row)
    return keyed.join(kept, row, "left_semi").dropDuplicates([row]).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and their lengths adjusted."""
    masked = pii.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's tokens placed into training sequences."""
    return queries.pack_sequences(docs)


STAGES = [
    ("language", keep_identified_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to the stored documents."""
    folder = new_work_dir(spark, "corpus")
    docs = read_documents(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
