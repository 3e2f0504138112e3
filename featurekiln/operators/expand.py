"""Expansion of per-listing activity counts into synthetic log rows.

A count row (property_id, kind, c) becomes rows n = 1..c.  A single count can be
huge (hot listings), so counts are first cut into chunks of at most
``chunk_size``; the chunk rows are spread evenly over tasks, and only then does
each chunk expand.  No task ever builds more than one chunk's sequence at a time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekiln.functions.timeutil import timestamp_minus_days
from featurekiln.runtime import shuffle_partitions
from featurekiln.schemas import ENTITY_KEY

# Activity kinds and the log each expands into; kinds match exactly.
KIND_LOGS = {
    "impression": "search_log",
    "page_view": "pv_log",
    "favorite": "favorite_log",
    "inquiry": "favorite_log",
}
# Values of the made rows: the search text of every impression, the cycles of
# rank, user number and age in days, and the id prefixes.
SEARCH_QUERY = "tokyo chintai"
RANK_CYCLE = 10
USER_CYCLE = 50
AGE_CYCLE_DAYS = 14
SEARCH_ID_PREFIX = "s-"
USER_ID_PREFIX = "u"

DEFAULT_CHUNK = 100_000
MADE_EVENTS = T.StructType(
    [
        T.StructField("log", T.StringType(), False),
        T.StructField(ENTITY_KEY, T.StringType(), False),
        T.StructField("n", T.LongType(), False),
        T.StructField("search_id", T.StringType(), True),
        T.StructField("query", T.StringType(), True),
        T.StructField("rank", T.LongType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("action", T.StringType(), True),
        T.StructField("timestamp", T.TimestampType(), False),
    ]
)
MADE_COLUMNS = MADE_EVENTS.fieldNames()


def lateral_expand(df: DataFrame, count_col: str, n_col: str = "n", chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Each row repeated ``count`` times with ``n`` = 1..count.

    Counts that are 0, negative or NULL give no rows.
    """
    count = F.col(count_col).cast("long")
    size = F.lit(chunk_size).cast("long")
    positive = df.where(count >= 1)
    chunks = positive.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((count - 1) / size).cast("long")))
    )
    spread = chunks.repartition(shuffle_partitions(df.sparkSession))
    first = F.col("_chunk") * size + 1
    last = F.least((F.col("_chunk") + 1) * size, count)
    return spread.withColumn(n_col, F.explode(F.sequence(first, last))).drop("_chunk")


def expand_counts_to_events(counts: DataFrame, now: datetime, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Made log rows for every count of a known kind, one row per event.

    search_log rows get search_id 's-<key>-<n>', the fixed query and rank n mod 10;
    pv_log and favorite_log rows get user 'u<n mod 50>'; favorite_log rows carry
    the kind as action.  Every row is timed ``now`` minus (n mod 14) whole days.
    """
    kind = F.col("kind")
    known = counts.where(kind.isin(*KIND_LOGS))
    expanded = lateral_expand(known.select(ENTITY_KEY, "kind", "event_count"), "event_count", chunk_size=chunk_size)
    n = F.col("n")
    log = F.when(kind == "impression", F.lit("search_log")).when(kind == "page_view", F.lit("pv_log")).otherwise(
        F.lit("favorite_log")
    )
    is_search = kind == F.lit("impression")
    is_action = kind.isin("favorite", "inquiry")
    return expanded.select(
        log.alias("log"),
        F.col(ENTITY_KEY),
        n.alias("n"),
        F.when(is_search, F.concat(F.lit(SEARCH_ID_PREFIX), F.col(ENTITY_KEY), F.lit("-"), n.cast("string"))).alias(
            "search_id"
        ),
        F.when(is_search, F.lit(SEARCH_QUERY)).alias("query"),
        F.when(is_search, n % RANK_CYCLE).alias("rank"),
        F.when(~is_search, F.concat(F.lit(USER_ID_PREFIX), (n % USER_CYCLE).cast("string"))).alias("user_id"),
        F.when(is_action, kind).alias("action"),
        timestamp_minus_days(F.lit(now), n % AGE_CYCLE_DAYS).alias("timestamp"),
    )
