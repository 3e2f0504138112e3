"""Six invented listings, activity counts for five of them, the rates worked out by hand from these
counts, and precomputed rows."""

from __future__ import annotations

from featurekiln.schemas import ACTIVITY_COUNTS, PROPERTY_MASTER

MASTER_ROWS = [
    ("ash", 71000, 11, 31, 19.5, "1K", "Hillford", "North"),
    ("elm", 233000, 2, 1, 74.0, "3LDK", "Hillford", "Quay"),
    ("fir", 99000, 14, 22, 40.5, "2DK", "Lakeby", "Old Town"),
    ("oak", 180500, 8, 3, 61.0, "2LDK", "Lakeby", "Station"),
    ("pine", 54000, 21, 44, 16.0, "1R", "Lakeby", "Mill"),
    ("yew", 127000, 6, 17, 48.0, "2K", "Hillford", "South"),
]
# impressions, page views, favorites, inquiries per listing; one listing has none
COUNTS = {
    "ash": (200, 50, 30, 10),
    "elm": (50, 5, 4, 2),
    "fir": (40, 20, 10, 6),
    "oak": (25, 1, 1, 0),
    "pine": (80, 16, 8, 4),
}
KINDS = ("impression", "page_view", "favorite", "inquiry")
# ctr = page views / impressions, and so on; score = 0.4 ctr + 0.2 fav_rate + 0.2 inquiry_rate
EXPECTED = {
    "ash": (0.25, 0.15, 0.05, 0.14),
    "elm": (0.1, 0.08, 0.04, 0.064),
    "fir": (0.5, 0.25, 0.15, 0.28),
    "oak": (0.04, 0.04, 0.0, 0.024),
    "pine": (0.2, 0.1, 0.05, 0.11),
    "yew": (None, None, None, 0.0),
}
# Precomputed rows whose scores do not follow the formula.
PRECOMPUTED = [
    ("ash", 0.31, 0.02, 0.07, 0.9),
    ("elm", 0.12, 0.21, 0.0, 0.15),
    ("fir", 0.44, 0.33, 0.11, 0.72),
    ("oak", 0.01, 0.05, 0.04, 0.27),
    ("pine", 0.22, 0.09, 0.08, 0.81),
]


def master_df(spark, rows=MASTER_ROWS):
    return spark.createDataFrame(rows, PROPERTY_MASTER)


def counts_df(spark):
    rows = [(key, kind, n) for key, values in COUNTS.items() for kind, n in zip(KINDS, values)]
    return spark.createDataFrame(rows, ACTIVITY_COUNTS)
