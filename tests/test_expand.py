"""Count expansion: chunking never changes the rows, and only positive counts expand."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from featurekiln.operators.expand import expand_counts_to_events, lateral_expand
from featurekiln.operators.lookup import feature_group_history
from featurekiln.schemas import ACTIVITY_COUNTS, FEATURE_DESCRIPTIONS, PROPERTY_FEATURES_DAILY

NOW = datetime(2024, 1, 30, 3, 0, tzinfo=timezone.utc)


def test_chunked_expansion_equals_a_plain_sequence(spark):
    rows = [("a", "impression", 2503), ("b", "page_view", 7), ("a", "impression", 2503), ("c", "favorite", 1)]
    counts = spark.createDataFrame(rows, ACTIVITY_COUNTS)
    chunked = lateral_expand(counts, "event_count", chunk_size=100)
    plain = counts.withColumn("n", F.explode(F.sequence(F.lit(1).cast("long"), F.col("event_count"))))
    assert sorted(tuple(r) for r in chunked.collect()) == sorted(tuple(r) for r in plain.collect())


def test_only_positive_counts_of_known_kinds_expand(spark):
    rows = [
        ("p", "inquiry", 0), ("p", "inquiry", None), ("p", "inquiry", -4), ("p", "inquiry", 3),
        ("p", "Impression", 5), ("p", "page view", 5), ("p", "share", 5), ("q", "impression", 12),
    ]
    made = expand_counts_to_events(spark.createDataFrame(rows, ACTIVITY_COUNTS), NOW, chunk_size=5)
    got = made.collect()
    assert len(got) == 15
    search = sorted((r["n"], r["search_id"], r["rank"], r["timestamp"]) for r in got if r["log"] == "search_log")
    assert search[0] == (1, "s-q-1", 1, datetime(2024, 1, 29, 3, 0))
    assert search[-1] == (12, "s-q-12", 2, datetime(2024, 1, 18, 3, 0))
    assert search[10][0] == 11 and search[10][3] == datetime(2024, 1, 30, 3, 0) - timedelta(days=11)
    inquiries = sorted((r["n"], r["user_id"], r["action"], r["query"]) for r in got if r["log"] == "favorite_log")
    assert inquiries == [(1, "u1", "inquiry", None), (2, "u2", "inquiry", None), (3, "u3", "inquiry", None)]


def test_feature_group_carries_descriptions(spark):
    history = feature_group_history(spark.createDataFrame([], PROPERTY_FEATURES_DAILY))
    assert history.columns == ["property_id", "feature_timestamp", *FEATURE_DESCRIPTIONS]
    described = {f.name: f.metadata.get("comment") for f in history.schema.fields}
    assert described["ctr"] == "Historical click-through rate"
    assert all(described[name] == text for name, text in FEATURE_DESCRIPTIONS.items())
