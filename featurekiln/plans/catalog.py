"""Every job and report, runnable over a folder of Parquet tables.

Each function here takes ``(spark, tables_dir)``: ``tables_dir`` holds one
``<table>.parquet`` per table (the listing master, the three activity logs, the
daily feature table, activity counts, export requests and stored lookup
replies).  Tables are read with their declared schemas.  Jobs that write get a
fresh feature store under the session's checkpoint folder and return what they
stored, read back.

The run parameters below fix the business date and clock, so that every run
over the same tables returns the same rows.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.functions.timeutil import utc_midnight
from featurekiln.operators import compare, drift, listings, profiles, replies, requests, viewing, weights
from featurekiln.operators.features import window_rates as window_rates_frame
from featurekiln.operators.lookup import (
    feature_group_history as history_frame,
    online_requests,
    preview_rows,
    serving_view as serving_view_frame,
    split_export_key_lists as split_keys_frame,
)
from featurekiln.operators.window import window_activity_counts as window_counts_frame
from featurekiln.plans import jobs
from featurekiln.plans.store import FeatureStore
from featurekiln.runtime import new_work_dir
from featurekiln.schemas import ENTITY_KEY, LOG_SCHEMAS, TABLE_SCHEMAS
from featurekiln.sources.csvexport import EmptyExport, latest_export_path, read_back_csv
from featurekiln.sources.daily import write_daily_table
from featurekiln.sources.tables import scan_table

# Run parameters: the business date of a run, its trailing window, the clock of
# loads, and the days that comparison, backfill and export runs cover.
AS_OF = date(2025, 4, 14)
LOOKBACK_DAYS = 28
NOW = datetime(2025, 4, 14, 3, 0, tzinfo=timezone.utc)
EXPAND_NOW = datetime(2025, 4, 15, 0, 0, tzinfo=timezone.utc)
LOAD_SOURCE_DATE = date(2025, 4, 13)
PREVIOUS_DAY = date(2025, 4, 13)
BACKFILL_FIRST = date(2025, 3, 29)
BACKFILL_LAST = date(2025, 4, 14)
EXPORT_DAYS = [date(2025, 4, 10), date(2025, 4, 11), date(2025, 4, 12), date(2025, 4, 13)]
TOP_K = 100
# The newest day whose following week of inquiries is over at NOW.
FIT_DAY = date(2025, 4, 6)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, read with its declared schema."""
    return scan_table(spark, f"{tables_dir.rstrip('/')}/{name}.parquet", TABLE_SCHEMAS[name])


def log_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The three activity logs of the folder, by name."""
    return {name: read_table(spark, tables_dir, name) for name in LOG_SCHEMAS}


def activity_tables(spark: SparkSession, tables_dir: str) -> jobs.Activity:
    """The master and the three logs of the folder."""
    logs = log_tables(spark, tables_dir)
    return jobs.Activity(
        read_table(spark, tables_dir, "property_master"), logs["search_log"], logs["pv_log"], logs["favorite_log"]
    )


def fresh_store(spark: SparkSession, purpose: str) -> FeatureStore:
    return FeatureStore(new_work_dir(spark, purpose))


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily feature table of the folder."""
    return read_table(spark, tables_dir, "property_features_daily")


# ------------------------------------------------------------------ feature jobs


def build_daily_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build day AS_OF from the master and logs and replace it in the feature table."""
    store = fresh_store(spark, "build")
    return jobs.build_daily_features(store, activity_tables(spark, tables_dir), AS_OF, NOW)


def build_daily_features_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day AS_OF built from stored per-day activity counts instead of raw-log rescans.

    The logs and master are loaded into a store, the per-day counts of every
    stored log day are refreshed, and the day is built from those counts; the
    rows equal the raw build.
    """
    store = fresh_store(spark, "build-incremental")
    for name, log in log_tables(spark, tables_dir).items():
        jobs.ingest_log(store, name, log)
    master = jobs.reload_property_master(store, read_table(spark, tables_dir, "property_master"))
    jobs.refresh_daily_activity(store)
    return jobs.build_daily_features_from_counts(store, master, AS_OF, NOW, LOOKBACK_DAYS)


def load_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the rows of LOAD_SOURCE_DATE as day AS_OF, stamped with the load clock."""
    store = fresh_store(spark, "load")
    source = feature_table(spark, tables_dir).where(F.col("event_date") == F.lit(LOAD_SOURCE_DATE))
    return jobs.load_feature_rows(store, source, AS_OF, NOW)


def backfill_daily_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build every day from BACKFILL_FIRST to BACKFILL_LAST, each bounded at its day's end."""
    store = fresh_store(spark, "backfill")
    return jobs.backfill_daily_features(store, activity_tables(spark, tables_dir), BACKFILL_FIRST, BACKFILL_LAST)


def window_activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-listing activity counts over the trailing window of AS_OF."""
    logs = log_tables(spark, tables_dir)
    counts = window_counts_frame(logs["search_log"], logs["pv_log"], logs["favorite_log"], AS_OF, LOOKBACK_DAYS)
    return counts.select(ENTITY_KEY, "impressions", "page_views", "action_rows", "favorites", "inquiries")


def window_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates and score of every master row over the trailing window, nothing written."""
    a = activity_tables(spark, tables_dir)
    rated = window_rates_frame(a.master.select(ENTITY_KEY), a.search, a.pv, a.fav, AS_OF, LOOKBACK_DAYS)
    return rated.select(ENTITY_KEY, "ctr", "fav_rate", "inquiry_rate", "popularity_score")


def window_rates_until(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window rates of AS_OF as they stood at the end of that UTC day: events from
    later instants (late, future-dated or simply newer) are left out."""
    a = activity_tables(spark, tables_dir)
    until = utc_midnight(AS_OF + timedelta(days=1))
    rated = window_rates_frame(a.master.select(ENTITY_KEY), a.search, a.pv, a.fav, AS_OF, LOOKBACK_DAYS, until)
    return rated.select(ENTITY_KEY, "ctr", "fav_rate", "inquiry_rate", "popularity_score")


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, sync and export day AS_OF; returns the export read back."""
    store = fresh_store(spark, "refresh")
    return jobs.daily_refresh(store, activity_tables(spark, tables_dir), AS_OF, NOW).frame


def expand_counts_to_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expand the activity counts into log rows and reload the three logs."""
    store = fresh_store(spark, "expand")
    return jobs.expand_counts_job(store, read_table(spark, tables_dir, "activity_counts"), EXPAND_NOW)


def build_user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day AS_OF of features per signed-in user: activity, and what the viewed listings are like."""
    return jobs.build_user_features(fresh_store(spark, "users"), activity_tables(spark, tables_dir), AS_OF, NOW)


def verify_stored_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored day and column, how far the stored values agree with a rebuild from the logs."""
    return jobs.verify_stored_features(activity_tables(spark, tables_dir), feature_table(spark, tables_dir))


def repair_feature_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table with repeated listing-days settled, and unsettled ones in quarantine."""
    store = fresh_store(spark, "repair")
    write_daily_table(feature_table(spark, tables_dir), store.features)
    return jobs.repair_feature_days(store)


def latest_known_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing's last known value of each registered feature as of AS_OF, whatever day it is from."""
    return jobs.refresh_known_features(fresh_store(spark, "known"), AS_OF, features=feature_table(spark, tables_dir))


def fit_popularity_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of the three rates by how well they foretold the inquiries of the week after FIT_DAY."""
    activity = activity_tables(spark, tables_dir)
    return weights.fit_weights(weights.inquiry_examples(jobs.backfill_rows(activity, [FIT_DAY]), activity.fav, FIT_DAY))


# -------------------------------------------------------------- raw-table loads


def _ingest(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return jobs.ingest_log(fresh_store(spark, f"ingest-{name}"), name, read_table(spark, tables_dir, name))


def ingest_search_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the raw search log split by UTC day, ordered by listing."""
    return _ingest(spark, tables_dir, "search_log")


def ingest_pv_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the raw page-view log split by UTC day, ordered by listing."""
    return _ingest(spark, tables_dir, "pv_log")


def ingest_favorite_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the raw action log split by UTC day, ordered by listing."""
    return _ingest(spark, tables_dir, "favorite_log")


def clean_activity_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All logs with repeated rows once and miswritten actions mended; rows dated after NOW are set aside."""
    return jobs.clean_activity_logs(fresh_store(spark, "clean"), log_tables(spark, tables_dir), NOW)


def reload_property_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the stored master with the folder's master."""
    return jobs.reload_property_master(fresh_store(spark, "master"), read_table(spark, tables_dir, "property_master"))


# ----------------------------------------------------------------------- serving


def serving_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven registered features of every row of day AS_OF."""
    return serving_view_frame(feature_table(spark, tables_dir), AS_OF)


def feature_group_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key, feature time and registered features of every stored row, all days."""
    return history_frame(feature_table(spark, tables_dir))


def sync_online_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the lookup snapshot of day AS_OF; returns the published rows."""
    store = fresh_store(spark, "sync")
    return jobs.sync_online_snapshot(store, AS_OF, NOW, features=feature_table(spark, tables_dir)).rows


def export_offline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export day AS_OF to its dated CSV and return the rows read back."""
    store = fresh_store(spark, "export")
    return jobs.export_offline(store, AS_OF, "exports", NOW, features=feature_table(spark, tables_dir)).frame


def export_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three rows of day AS_OF's export, in key order."""
    view = serving_view_frame(feature_table(spark, tables_dir), AS_OF)
    return preview_rows(view, 3)


def read_latest_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export each of EXPORT_DAYS into one folder, then read back the newest file."""
    store = fresh_store(spark, "exports")
    features = feature_table(spark, tables_dir)
    for day in EXPORT_DAYS:
        try:
            jobs.export_offline(store, day, "exports", NOW, features=features)
        except EmptyExport:
            continue
    return read_back_csv(spark, latest_export_path(spark, store.exports, "exports"))


def export_online(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the earliest online export request that finds rows, against the
    snapshot of its business day; returns the exported rows with positions."""
    features = feature_table(spark, tables_dir)
    reqs = read_table(spark, tables_dir, "export_requests")
    store = fresh_store(spark, "export-online")
    for request in online_requests(reqs).join(reqs.select("request_id", "requested_at"), "request_id").orderBy("requested_at", "request_id").toLocalIterator():
        try:
            return jobs.export_request(store, reqs, request["request_id"], now=NOW, features=features).rows
        except EmptyExport:
            continue
    raise EmptyExport("no online export request finds rows")


def compare_online_offline_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys where day AS_OF's bulk and keyed exports disagree."""
    return compare.compare_online_offline(feature_table(spark, tables_dir), AS_OF)


def serving_view_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings added, removed or changed between the snapshots of PREVIOUS_DAY and AS_OF."""
    return compare.serving_view_changes(feature_table(spark, tables_dir), PREVIOUS_DAY, AS_OF)


# ---------------------------------------------------------------- export requests


def split_export_key_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed key of every export request."""
    return split_keys_frame(read_table(spark, tables_dir, "export_requests"))


def resolve_export_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mode, file name, row count and outcome of every export request."""
    return requests.resolve_export_requests(
        read_table(spark, tables_dir, "export_requests"), feature_table(spark, tables_dir)
    )


def export_requests_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business day: export requests by outcome and the rows they export."""
    return requests.export_requests_by_day(
        read_table(spark, tables_dir, "export_requests"), feature_table(spark, tables_dir)
    )


def batch_lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows of every key of every online request, in request order."""
    return requests.batch_lookup(read_table(spark, tables_dir, "export_requests"), feature_table(spark, tables_dir))


def missing_lookup_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of online requests that their day's snapshot lacks."""
    return requests.missing_lookup_keys(
        read_table(spark, tables_dir, "export_requests"), feature_table(spark, tables_dir)
    )


# ----------------------------------------------------------------- lookup replies


def decode_feature_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed entries of every decodable stored reply; the rest are quarantined."""
    store = fresh_store(spark, "decode")
    return jobs.decode_replies_job(store, read_table(spark, tables_dir, "fetch_responses"))


def widen_lookup_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven registered features of every decodable stored reply."""
    return replies.widen_lookup_responses(read_table(spark, tables_dir, "fetch_responses"))


def stale_lookup_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored replies that disagree with their fetch day's snapshot."""
    responses = read_table(spark, tables_dir, "fetch_responses")
    widened = replies.widen_lookup_responses(responses, keep=["fetched_at"])
    return compare.stale_lookup_responses(widened, feature_table(spark, tables_dir), fetch_times=responses)


# ------------------------------------------------------------------------ profiles


def repeated_feature_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing-days stored more than once, exact copies told from conflicts."""
    return profiles.repeated_rows(feature_table(spark, tables_dir), ["event_date", ENTITY_KEY]).select(
        "event_date", ENTITY_KEY, "rows", "distinct_rows"
    )


def repeated_master_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master keys that occur more than once."""
    return profiles.repeated_rows(read_table(spark, tables_dir, "property_master"), [ENTITY_KEY]).select(
        ENTITY_KEY, "rows", "distinct_rows"
    )


def unknown_log_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log keys with no listing in the master, per log."""
    return profiles.unknown_log_keys(read_table(spark, tables_dir, "property_master"), log_tables(spark, tables_dir))


def unknown_action_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action values that builds count as neither favorite nor inquiry."""
    return profiles.unknown_action_kinds(read_table(spark, tables_dir, "favorite_log"))


def log_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and listings per UTC day of each activity log."""
    return profiles.log_partition_counts(log_tables(spark, tables_dir))


def top_properties_by_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The TOP_K listings with most impressions in the trailing window of AS_OF."""
    return profiles.top_by_impressions(read_table(spark, tables_dir, "search_log"), AS_OF, LOOKBACK_DAYS, TOP_K)


def approx_distinct_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct signed-in viewers per listing in the trailing window of AS_OF."""
    return profiles.distinct_viewers(read_table(spark, tables_dir, "pv_log"), AS_OF, LOOKBACK_DAYS)


def snapshot_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored day: rows, listings, listings served by the lookup snapshot and rejected ones."""
    return profiles.snapshot_coverage(feature_table(spark, tables_dir)).select(
        "event_date", "rows", "listings", "served", "rejected", "served_share"
    )


def feature_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per master listing: newest feature day up to AS_OF, its lag and whether AS_OF serves it."""
    return profiles.feature_freshness(read_table(spark, tables_dir, "property_master"), feature_table(spark, tables_dir), AS_OF)


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored day, how far each feature's distribution moved since the day stored before."""
    return drift.feature_drift(feature_table(spark, tables_dir))


# ------------------------------------------------------------------------ listings


def listing_attribute_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per span of days over which a listing's rent, walk, age and area stay the same."""
    return listings.attribute_history(feature_table(spark, tables_dir)).select(
        ENTITY_KEY, "valid_from", "valid_to", "days", *listings.ATTRIBUTES
    )


def relative_rent_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rent per square metre of every listing against the exact median of its ward."""
    return listings.relative_rents(read_table(spark, tables_dir, "property_master"))


def search_demand_by_ward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches that name each ward in the trailing window of AS_OF, against the ward's listings."""
    search, master = (read_table(spark, tables_dir, name) for name in ("search_log", "property_master"))
    return listings.ward_demand(search, master, AS_OF, LOOKBACK_DAYS)


def position_adjusted_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's page views against what its positions in the search results would lead one to expect."""
    logs = log_tables(spark, tables_dir)
    return listings.position_adjusted_clicks(logs["search_log"], logs["pv_log"], AS_OF, LOOKBACK_DAYS)


def build_ranking_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every search impression with the listing's features as known before that day, and whether it was opened."""
    logs = log_tables(spark, tables_dir)
    return listings.ranking_examples(logs["search_log"], logs["pv_log"], feature_table(spark, tables_dir))


def co_viewed_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing the ten listings that most users viewed within 30 minutes of it."""
    return viewing.co_viewed_listings(read_table(spark, tables_dir, "pv_log"), AS_OF, LOOKBACK_DAYS)


def recommend_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per signed-in user the ten unseen listings most often viewed together with those the user has seen."""
    pv, master = (read_table(spark, tables_dir, name) for name in ("pv_log", "property_master"))
    return viewing.recommend_listings(pv, master, AS_OF, LOOKBACK_DAYS)


def ctr_by_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions, credited page views and their ratio for each position of the search results."""
    logs = log_tables(spark, tables_dir)
    return listings.clicks_by_rank(logs["search_log"], logs["pv_log"], AS_OF, LOOKBACK_DAYS)
