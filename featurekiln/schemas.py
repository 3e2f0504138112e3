"""Declared schemas of every stored table.

Jobs never infer a schema: readers pass these, and writers conform rows to them
(see ``featurekiln.sources.tables.conform_to_schema``).  A field with
``nullable=False`` is REQUIRED: a NULL there rejects the whole write.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampType()
DT = T.DateType()


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


PROPERTY_MASTER = _schema(
    ("property_id", S, False),
    ("rent", L, True),
    ("walk_min", L, True),
    ("age_years", L, True),
    ("area_m2", D, True),
    ("layout", S, True),
    ("city", S, True),
    ("ward", S, True),
)

SEARCH_LOG = _schema(
    ("search_id", S, True),
    ("property_id", S, False),
    ("query", S, True),
    ("rank", L, True),
    ("timestamp", TS, False),
)

PV_LOG = _schema(
    ("property_id", S, False),
    ("user_id", S, True),
    ("timestamp", TS, False),
)

FAVORITE_LOG = _schema(
    ("property_id", S, False),
    ("user_id", S, True),
    ("action", S, False),
    ("timestamp", TS, False),
)

PROPERTY_FEATURES_DAILY = _schema(
    ("event_date", DT, False),
    ("feature_timestamp", TS, True),
    ("property_id", S, False),
    ("rent", L, True),
    ("walk_min", L, True),
    ("age_years", L, True),
    ("area_m2", D, True),
    ("ctr", D, True),
    ("fav_rate", D, True),
    ("inquiry_rate", D, True),
    ("popularity_score", D, True),
)

USER_FEATURES_DAILY = _schema(
    ("event_date", DT, False),
    ("user_id", S, False),
    ("page_views", L, False),
    ("viewed_listings", L, False),
    ("favorites", L, False),
    ("inquiries", L, False),
    ("mean_rent", D, True),
    ("mean_walk_min", D, True),
    ("mean_area_m2", D, True),
)

ACTIVITY_COUNTS = _schema(
    ("property_id", S, False),
    ("kind", S, False),
    ("event_count", L, True),
)

EXPORT_REQUESTS = _schema(
    ("request_id", L, False),
    ("requested_at", TS, False),
    ("fetch_source", S, True),
    ("entity_keys", S, True),
    ("export_prefix", S, True),
)

FETCH_RESPONSES = _schema(
    ("response_id", L, False),
    ("request_id", L, True),
    ("property_id", S, False),
    ("fetched_at", TS, False),
    ("status", T.IntegerType(), False),
    ("body", S, True),
)

# Stored activity logs are the raw logs plus the UTC day they are partitioned by.
LOG_SCHEMAS: dict[str, T.StructType] = {
    "search_log": SEARCH_LOG,
    "pv_log": PV_LOG,
    "favorite_log": FAVORITE_LOG,
}

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "property_master": PROPERTY_MASTER,
    **LOG_SCHEMAS,
    "property_features_daily": PROPERTY_FEATURES_DAILY,
    "activity_counts": ACTIVITY_COUNTS,
    "export_requests": EXPORT_REQUESTS,
    "fetch_responses": FETCH_RESPONSES,
}

ENTITY_KEY = "property_id"
USER_KEY = "user_id"
ATTRIBUTES = ["rent", "walk_min", "age_years", "area_m2"]
RATES = ["ctr", "fav_rate", "inquiry_rate"]

# The seven registered features of the listing feature group, in export column
# order, with the description each one is registered under.
FEATURE_DESCRIPTIONS: dict[str, str] = {
    "rent": "Monthly rent",
    "walk_min": "Walking minutes to nearest station",
    "age_years": "Property age in years",
    "area_m2": "Floor area in square meters",
    "ctr": "Historical click-through rate",
    "fav_rate": "Historical favorite rate",
    "inquiry_rate": "Historical inquiry conversion rate",
}
FEATURES = list(FEATURE_DESCRIPTIONS)
INTEGER_FEATURES = ["rent", "walk_min", "age_years"]
DOUBLE_FEATURES = ["area_m2", "ctr", "fav_rate", "inquiry_rate"]

# What is known of each listing as of a day: per feature the newest day with a value, and that value.
KNOWN_FEATURES_DAILY = T.StructType(
    [T.StructField("event_date", DT, False), T.StructField(ENTITY_KEY, S, False), T.StructField("last_date", DT, False)]
    + [
        T.StructField(name, _schema(("day", DT, True), ("value", L if name in INTEGER_FEATURES else D, True)))
        for name in FEATURES
    ]
)

# Serving view, lookup snapshot and CSV export share these eight columns.
SERVING_COLUMNS = [ENTITY_KEY, *FEATURES]
SERVING = T.StructType(
    [f for f in PROPERTY_FEATURES_DAILY.fields if f.name in SERVING_COLUMNS]
)


def serving_schema(nullable_key: bool = True) -> T.StructType:
    """The eight serving columns; the key may be declared nullable for CSV reads."""
    return T.StructType(
        [T.StructField(f.name, f.dataType, True if f.name == ENTITY_KEY and nullable_key else f.nullable)
         for f in SERVING.fields]
    )


def stored_log_schema(log: str) -> T.StructType:
    """Schema of a stored log table: the raw columns and the ``log_date`` partition."""
    return T.StructType(LOG_SCHEMAS[log].fields + [T.StructField("log_date", DT, False)])


def required_fields(schema: T.StructType) -> list[str]:
    """Names of the REQUIRED (non-nullable) columns of a schema."""
    return [f.name for f in schema.fields if not f.nullable]


# Per-listing activity counts of one UTC day of the logs; NULL when the log has
# no row for the listing that day (favorites and inquiries follow action_rows).
ACTIVITY_DAILY = _schema(
    ("property_id", S, False),
    ("log_date", DT, False),
    ("impressions", L, True),
    ("page_views", L, True),
    ("action_rows", L, True),
    ("favorites", L, True),
    ("inquiries", L, True),
)
