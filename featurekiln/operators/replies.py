"""Stored key-lookup replies, decoded with Spark's JSON reader.

Only replies with HTTP status 200 carry features.  A reply whose body is NULL, is
not a JSON object, or holds a value with two type tags cannot be decoded: it is
quarantined with its reason and yields no feature rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekiln.functions.responses import (
    ENTRY,
    checked_reply,
    double_value,
    int_value,
    reply_entries,
    undecodable_reason,
    widened_features,
    wrapped_reply,
)
from featurekiln.schemas import ENTITY_KEY

OK_STATUS = 200


def _parsed_ok_replies(responses: DataFrame) -> DataFrame:
    ok = responses.where(F.col("status") == F.lit(OK_STATUS))
    # As a generated column, the parsed body is not computed again wherever it is used.
    whole = ok.select("*", F.explode(F.array(wrapped_reply(F.col("body")))).alias("_whole"))
    parsed = whole.withColumn("_reply", checked_reply(F.col("_whole"), F.col("body")))
    return parsed.withColumn("_reason", undecodable_reason(F.col("body"), F.col("_reply")))


PARSED_REPLIES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField(ENTITY_KEY, T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("entries", T.ArrayType(ENTRY)),
    ]
)


def parsed_replies(responses: DataFrame) -> DataFrame:
    """Every status-200 reply parsed once: its entries, or why it cannot be decoded."""
    parsed = _parsed_ok_replies(responses)
    return parsed.select(
        "response_id", ENTITY_KEY, F.col("_reason").alias("reason"), reply_entries(F.col("_reply")).alias("entries")
    )


def entry_rows(parsed: DataFrame) -> DataFrame:
    """One typed row per entry of the decodable parsed replies."""
    exploded = parsed.where(F.col("reason").isNull()).select(
        "response_id", F.posexplode(F.col("entries")).alias("_pos", "_entry")
    )
    value = F.col("_entry")["value"]
    return exploded.select(
        "response_id",
        (F.col("_pos") + 1).cast("long").alias("entry"),
        F.col("_entry")["name"].alias("name"),
        int_value(value).alias("int_value"),
        double_value(value).alias("double_value"),
    )


def quarantined_replies(responses: DataFrame) -> DataFrame:
    """(response_id, reason) of every status-200 reply that cannot be decoded."""
    parsed = _parsed_ok_replies(responses)
    return parsed.where(F.col("_reason").isNotNull()).select("response_id", F.col("_reason").alias("reason"))


def decode_feature_values(responses: DataFrame) -> DataFrame:
    """One typed row per entry of each decodable reply.

    Columns: response_id, entry (1-based list position), name, int_value,
    double_value.  Unknown names are kept; an empty value gives two NULLs.
    """
    return entry_rows(parsed_replies(responses))


def widen_lookup_responses(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per decodable reply with the seven registered features as columns.

    Absent or empty features are NULL, unregistered names are ignored and the last
    entry of a repeated name wins.  ``keep`` adds more reply columns.
    """
    parsed = _parsed_ok_replies(responses).where(F.col("_reason").isNull())
    entries = reply_entries(F.col("_reply"))
    extra = [F.col(c) for c in (keep or [])]
    return parsed.select("response_id", ENTITY_KEY, *extra, *widened_features(entries))
