"""Decoding of stored key-lookup replies.

A successful reply is a JSON object ``{"keyValues": {"features": [{name, value}]}}``
whose ``value`` carries one type tag: ``{"int64Value": "<digits>"}``,
``{"doubleValue": x}`` or nothing.  Values are parsed as a string map so that a
value with two tags can be recognised and rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekiln.schemas import FEATURES, INTEGER_FEATURES

CORRUPT = "_corrupt"
ENTRY = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("value", T.MapType(T.StringType(), T.StringType())),
    ]
)
REPLY = T.StructType([T.StructField("keyValues", T.StructType([T.StructField("features", T.ArrayType(ENTRY))]))])
WRAPPED = T.StructType(
    [T.StructField("reply", REPLY), T.StructField("end", T.IntegerType()), T.StructField(CORRUPT, T.StringType())]
)


def wrapped_reply(body: Column) -> Column:
    """Parse a reply body as a field of an object that is sound only if the body is one JSON value.

    The parser stops after the first value it reads, so a last field must still be found behind the body.  The
    body also stands in a list, where it could not go on with a field of its own.
    """
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT,
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
    }
    return F.from_json(F.concat(F.lit('{"reply":'), body, F.lit(',"alone":['), body, F.lit('],"end":1}')), WRAPPED, options)


def checked_reply(whole: Column, body: Column) -> Column:
    """The reply in a parsed ``wrapped_reply``; anything but one JSON object sets the ``_corrupt`` field."""
    sound = whole[CORRUPT].isNull() & whole["end"].eqNullSafe(F.lit(1)) & whole["reply"].isNotNull()
    return F.struct(whole["reply"]["keyValues"].alias("keyValues"), F.when(~sound, body).alias(CORRUPT))


def reply_entries(parsed: Column) -> Column:
    """The entry list of a parsed reply; a missing keyValues or features means none."""
    return F.coalesce(parsed["keyValues"]["features"], F.array().cast(T.ArrayType(ENTRY)))


def undecodable_reason(body: Column, parsed: Column) -> Column:
    """Why a reply cannot be decoded, or NULL when it can."""
    entries = reply_entries(parsed)
    two_tags = F.exists(entries, lambda e: F.coalesce(F.size(e["value"]), F.lit(0)) > 1)
    return (
        F.when(body.isNull(), F.lit("null_body"))
        .when(parsed[CORRUPT].isNotNull(), F.lit("invalid_json"))
        .when(two_tags, F.lit("multiple_value_tags"))
    )


def int_value(value: Column) -> Column:
    """The ``int64Value`` tag read as a 64-bit integer."""
    return value["int64Value"].try_cast("bigint")


def double_value(value: Column) -> Column:
    """The ``doubleValue`` tag read as a double."""
    return value["doubleValue"].try_cast("double")


def last_entry(entries: Column, name: str) -> Column:
    """The last entry named ``name``; NULL when the name is absent."""
    return F.try_element_at(F.filter(entries, lambda e: e["name"] == F.lit(name)), F.lit(-1))


def widened_features(entries: Column) -> list[Column]:
    """The seven registered features as typed columns; the last repeated name wins."""
    cols = []
    for name in FEATURES:
        value = last_entry(entries, name)["value"]
        typed = int_value(value) if name in INTEGER_FEATURES else double_value(value)
        cols.append(typed.alias(name))
    return cols
