"""The feature-store jobs.

Each job reads the clock once (``now``), derives the business date from it
unless ``as_of`` is given, and writes through the store's safe write paths:
day replacement for the daily table, published versions for snapshots and
overwrite-by-name for dated exports.  Inputs are DataFrames, so a job runs the
same over stored tables, freshly landed files or test rows.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurekiln.functions.keylists import is_blank, split_key_list
from featurekiln.functions.timeutil import (
    business_date,
    date_to_utc_midnight,
    local_date,
    utc_date,
    utc_midnight,
)
from featurekiln.operators.cleaning import mended_log, split_future_rows
from featurekiln.operators.compare import agreement_by_column
from featurekiln.operators.expand import MADE_COLUMNS, MADE_EVENTS, expand_counts_to_events
from featurekiln.operators.features import add_rates_and_score, compute_daily_features, stamp_feature_rows
from featurekiln.operators.known import known_values, latest_values, merge_known
from featurekiln.operators.lookup import serving_view, snapshot_of_view, unrepeated_rows
from featurekiln.operators.positions import ordered_positions
from featurekiln.operators.repair import repeated_pairs, settle_repeats
from featurekiln.operators.replies import PARSED_REPLIES, entry_rows, parsed_replies
from featurekiln.operators.users import compute_user_features
from featurekiln.operators.window import COUNT_COLUMNS, daily_activity_counts, window_counts_from_daily
from featurekiln.plans.store import FeatureStore
from featurekiln.schemas import (
    ACTIVITY_DAILY,
    ATTRIBUTES,
    ENTITY_KEY,
    KNOWN_FEATURES_DAILY,
    LOG_SCHEMAS,
    PROPERTY_FEATURES_DAILY,
    PROPERTY_MASTER,
    SERVING_COLUMNS,
    USER_FEATURES_DAILY,
    USER_KEY,
    stored_log_schema,
)
from featurekiln.sources.csvexport import (
    ExportResult,
    export_path,
    read_back_csv,
    require_non_empty,
    write_dated_csv,
)
from featurekiln.sources.daily import (
    publish_day,
    published_days,
    read_daily,
    replace_day_partition,
    replace_days,
    write_version,
)
from featurekiln.sources.progress import finished_days, mark_finished, open_run
from featurekiln.sources.snapshot import (
    NoSnapshotPublished,
    SnapshotVersion,
    latest_version,
    publish_snapshot,
    read_snapshot,
)
from featurekiln.sources.tables import truncate_reload


log = logging.getLogger("featurekiln.jobs")


def _now(now: datetime | None) -> datetime:
    return now if now is not None else datetime.now(timezone.utc)


def _day_rows(spark: SparkSession, store: FeatureStore, day: date) -> DataFrame:
    return read_daily(spark, store.features).where(F.col("event_date") == F.lit(day))


# --------------------------------------------------------------------------- build


@dataclass(frozen=True)
class Activity:
    """The master and the three activity logs a build reads."""

    master: DataFrame
    search: DataFrame
    pv: DataFrame
    fav: DataFrame

    @classmethod
    def from_store(cls, spark: SparkSession, store: FeatureStore) -> "Activity":
        """The stored master and day-partitioned logs of a store."""
        return cls(
            store.read_master(spark),
            store.read_log(spark, "search_log"),
            store.read_log(spark, "pv_log"),
            store.read_log(spark, "favorite_log"),
        )


def build_daily_features(
    store: FeatureStore,
    activity: Activity,
    as_of: date | None = None,
    now: datetime | None = None,
    until: datetime | None = None,
    lookback_days: int = 28,
) -> DataFrame:
    """Build one day of feature rows and replace that day of the daily table.

    Returns the stored rows of the day.  A rerun leaves the same rows; an empty
    master clears the day; NULL keys or dates reject the write.
    """
    as_of = as_of or business_date(_now(now))
    rows = compute_daily_features(
        activity.master, activity.search, activity.pv, activity.fav, as_of, lookback_days, until
    )
    replace_day_partition(rows, store.features, as_of)
    return _day_rows(rows.sparkSession, store, as_of)


def load_feature_rows(
    store: FeatureStore, rows: DataFrame, as_of: date | None = None, now: datetime | None = None
) -> DataFrame:
    """Store precomputed feature rows as day ``as_of``, stamped with the load instant.

    Values, scores included, are stored as given; repeated rows stay.
    """
    now = _now(now)
    as_of = as_of or business_date(now)
    stamped = stamp_feature_rows(rows, as_of, now)
    replace_day_partition(stamped, store.features, as_of)
    return _day_rows(rows.sparkSession, store, as_of)


def backfill_rows(activity: Activity, days: list[date], lookback_days: int = 28) -> DataFrame:
    """Feature rows of many days in one pass over the logs.

    Day d counts events in [00:00 UTC of d - lookback, 00:00 UTC of d + 1).  Logs are first counted per
    (listing, UTC day).  Every master row adds one row without counts for each wanted day, and sums over
    the days before it give that day's window, so the work grows with listings times days, not
    times the lookback.  A window count stays NULL when its log has no row in the window.
    """
    days = sorted(set(days))
    start = utc_midnight(days[0] - timedelta(days=lookback_days))
    end = utc_midnight(days[-1] + timedelta(days=1))
    daily = daily_activity_counts(activity.search, activity.pv, activity.fav, start, end)
    wanted = activity.master.select(
        ENTITY_KEY, *ATTRIBUTES, F.explode(F.array(*[F.lit(d) for d in days])).alias("log_date"), F.lit(True).alias("_wanted")
    )
    number = F.datediff(F.col("log_date"), F.lit(days[0]))
    window = Window.partitionBy(ENTITY_KEY).orderBy(number).rangeBetween(-lookback_days, 0)
    summed = wanted.unionByName(daily, allowMissingColumns=True).withColumns(
        {c: F.sum(c).over(window).cast("long") for c in COUNT_COLUMNS}
    )
    rated = add_rates_and_score(summed.where("_wanted").withColumnRenamed("log_date", "event_date"))
    rated = rated.withColumn("feature_timestamp", date_to_utc_midnight(F.col("event_date")))
    return rated.select(*PROPERTY_FEATURES_DAILY.fieldNames())


def backfill_daily_features(
    store: FeatureStore,
    activity: Activity,
    first: date,
    last: date,
    lookback_days: int = 28,
    job: str = "backfill_daily_features",
) -> DataFrame:
    """Build and store every day from ``first`` to ``last``, resumably.

    Each day is marked once it is in place.  A run that stopped is resumed by the next one with the same
    range and lookback, which builds only the unmarked days; once the range is complete, the next
    run builds all of it afresh.  The days are computed together in one pass over the logs and written
    once; each is then published.  Returns the stored rows of the range.
    """
    spark = activity.master.sparkSession
    all_days = [first + timedelta(days=i) for i in range((last - first).days + 1)]
    run = open_run(spark, store.progress, f"{job}-{first:%Y%m%d}-{last:%Y%m%d}-{lookback_days}", all_days)
    done = finished_days(spark, store.progress, run)
    todo = [d for d in all_days if d not in done]
    if todo:
        version = write_version(backfill_rows(activity, todo, lookback_days), store.features)
        for day in todo:
            publish_day(spark, store.features, version, day)
            mark_finished(spark, store.progress, run, day)
    log.info("backfill %s: %d days built, %d already finished", run, len(todo), len(done))
    stored = read_daily(spark, store.features)
    return stored.where((F.col("event_date") >= F.lit(first)) & (F.col("event_date") <= F.lit(last)))


def refresh_daily_activity(
    store: FeatureStore,
    days: list[date] | None = None,
    activity: Activity | None = None,
) -> DataFrame:
    """Recompute the stored per-(listing, UTC day) activity counts of ``days``.

    The logs are the store's own unless ``activity`` gives others.

    Only the logs' folders of those days are read (the logs are partitioned by UTC day).  All days are counted
    and written in one job and then published, so a failed job changes nothing; a requested day without rows is
    cleared.  ``days=None`` refreshes every day the stored logs hold.  Refresh the days that received
    rows (late and future-dated ones included) before building from the counts.
    """
    spark = store_spark(activity.master if activity else None)
    if activity is not None:
        search, pv, fav = activity.search, activity.pv, activity.fav
    else:
        search, pv, fav = (store.read_log(spark, name) for name in ("search_log", "pv_log", "favorite_log"))
    if days is None:
        days = sorted(
            {r[0] for name in LOG_SCHEMAS for r in store.read_log(spark, name).select("log_date").distinct().collect()}
        )
    days = sorted(set(days))
    if days:
        start, end = utc_midnight(days[0]), utc_midnight(days[-1] + timedelta(days=1))
        day_of = lambda log: F.col("log_date") if "log_date" in log.columns else utc_date(F.col("timestamp"))
        search, pv, fav = (log.where(day_of(log).isin(*days)) for log in (search, pv, fav))
        counts = daily_activity_counts(search, pv, fav, start, end)
        replace_days(counts, store.activity_daily, days, ACTIVITY_DAILY, "activity_daily", "log_date")
    return read_daily(spark, store.activity_daily, ACTIVITY_DAILY)


def build_daily_features_from_counts(
    store: FeatureStore,
    master: DataFrame | None = None,
    as_of: date | None = None,
    now: datetime | None = None,
    lookback_days: int = 28,
) -> DataFrame:
    """Build day ``as_of`` like ``build_daily_features``, from the stored daily counts.

    Reads the last lookback + 1 day partitions of small per-day counts (and any
    later, future-dated ones) instead of rescanning the raw logs; equal to the
    raw build once the counts are refreshed for every day holding log rows.
    """
    as_of = as_of or business_date(_now(now))
    spark = store_spark(master)
    master = master if master is not None else store.read_master(spark)
    daily = read_daily(spark, store.activity_daily, ACTIVITY_DAILY)
    counts = window_counts_from_daily(daily, as_of, lookback_days)
    attributes = master.select(ENTITY_KEY, *ATTRIBUTES)
    rows = stamp_feature_rows(add_rates_and_score(attributes.join(counts, ENTITY_KEY, "left")), as_of, utc_midnight(as_of))
    replace_day_partition(rows, store.features, as_of)
    return _day_rows(spark, store, as_of)


def build_user_features(
    store: FeatureStore,
    activity: Activity,
    as_of: date | None = None,
    now: datetime | None = None,
    lookback_days: int = 28,
) -> DataFrame:
    """Build one day of features per signed-in user and replace that day of the user feature table."""
    as_of = as_of or business_date(_now(now))
    rows = compute_user_features(activity.master, activity.pv, activity.fav, as_of, lookback_days)
    table = (USER_FEATURES_DAILY, "user_features_daily", "event_date", [USER_KEY])
    replace_day_partition(rows, store.user_features, as_of, *table)
    return read_daily(rows.sparkSession, store.user_features, USER_FEATURES_DAILY).where(F.col("event_date") == F.lit(as_of))


# --------------------------------------------------------------- care of stored days


def repair_feature_days(store: FeatureStore) -> DataFrame:
    """Leave at most one row per listing and day in the stored feature table; returns the whole table.

    Only days with repeated listings are rewritten.  Rows of listing-days that cannot be settled (see
    ``settle_repeats``) go to the table's quarantine, which holds those of a day's newest repair.  They are there before the
    day is replaced, so a repair that stops halfway loses nothing and can be run again.
    """
    spark = store_spark(None)
    features = read_daily(spark, store.features)
    days = [r[0] for r in repeated_pairs(features).select("event_date").distinct().collect()]
    if days:
        settled, unsettled = settle_repeats(features.where(F.col("event_date").isin(*days)))
        replace_days(unsettled, store.quarantine("property_features_daily"), days)
        replace_days(settled, store.features, days)
    log.info("repaired %d days with repeated listings", len(days))
    return read_daily(spark, store.features)


def verify_stored_features(activity: Activity, features: DataFrame, lookback_days: int = 28) -> DataFrame:
    """Rebuild every stored day from the master and logs, and count per day and column how far the values agree.

    Listings with several master rows are left out, since their rebuilt rows would contradict each other.
    """
    days = [r[0] for r in features.select("event_date").distinct().collect()]
    if not days:
        return agreement_by_column(features, features)
    master = unrepeated_rows(activity.master, [ENTITY_KEY], ATTRIBUTES)
    return agreement_by_column(features, backfill_rows(replace(activity, master=master), days, lookback_days))


def refresh_known_features(
    store: FeatureStore,
    as_of: date | None = None,
    now: datetime | None = None,
    features: DataFrame | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Store what is known of every listing as of a day, and return the last known value of each feature.

    The newest earlier state is brought forward by the days since, so a daily run reads one day of features.  After
    older days were repaired or built again, ``rebuild`` reads them all.
    """
    as_of = as_of or business_date(_now(now))
    spark = store_spark(features)
    features = features if features is not None else read_daily(spark, store.features)
    earlier = [] if rebuild else [d for d in published_days(spark, store.known_features) if d < as_of]
    known = known_values(features, as_of, after=earlier[-1] if earlier else None)
    read_known = lambda day: read_daily(spark, store.known_features, KNOWN_FEATURES_DAILY).where(F.col("event_date") == F.lit(day))
    if earlier:
        known = merge_known(read_known(earlier[-1]), known)
    rows = known.withColumn("event_date", F.lit(as_of))
    replace_day_partition(rows, store.known_features, as_of, KNOWN_FEATURES_DAILY, "known_features_daily")
    return latest_values(read_known(as_of))


# ---------------------------------------------------------------------- serving


REJECTED_KEYS = "property_id string, rows bigint"
SKIPPED_KEYS = "position bigint, property_id string"


@dataclass(frozen=True)
class SyncResult:
    version: SnapshotVersion
    rows: DataFrame
    rejected: DataFrame


def sync_online_snapshot(
    store: FeatureStore, as_of: date | None = None, now: datetime | None = None, features: DataFrame | None = None
) -> SyncResult:
    """Publish the day's serving view as a keyed snapshot, whole or not at all.

    Keys with several rows that day are left out and reported.  A day without rows
    publishes an empty snapshot; there is no fallback to older days.
    """
    now = _now(now)
    as_of = as_of or business_date(now)
    spark = store_spark(features)
    features = features if features is not None else read_daily(spark, store.features)
    snapshot, rejected = snapshot_of_view(serving_view(features, as_of))
    version = publish_snapshot(snapshot, rejected, store.snapshots, as_of, now)
    log.info("snapshot %s of %s published: %d keys, %d repeated keys rejected", version.version, as_of, version.rows, version.rejected_keys)
    rows = read_snapshot(spark, store.snapshots, as_of)
    rejected_rows = spark.read.schema(REJECTED_KEYS).parquet(version.rejected_path)
    return SyncResult(version, rows, rejected_rows)


def store_spark(df: DataFrame | None) -> SparkSession:
    if df is not None:
        return df.sparkSession
    active = SparkSession.getActiveSession()
    if active is None:
        raise RuntimeError("no active Spark session")
    return active


def export_offline(
    store: FeatureStore,
    as_of: date | None = None,
    prefix: str | None = None,
    now: datetime | None = None,
    features: DataFrame | None = None,
    single_file: bool = False,
) -> ExportResult:
    """Export the day's serving view in key order to its dated CSV, then read it back.

    Fails before writing when the day has no rows.
    """
    as_of = as_of or business_date(_now(now))
    spark = store_spark(features)
    features = features if features is not None else read_daily(spark, store.features)
    view = serving_view(features, as_of)
    require_non_empty(view, f"export of {as_of}")
    path = export_path(store.exports, prefix, as_of)
    written = write_dated_csv(view, path, [F.col(ENTITY_KEY)], single_file=single_file)
    back = read_back_csv(spark, path)
    result = ExportResult(path, written, back.count(), back)
    log.info("export %s: %d rows written, %d rows read back", path, result.rows_written, result.rows_read)
    return result


@dataclass(frozen=True)
class OnlineExport:
    export: ExportResult
    rows: DataFrame
    skipped: DataFrame


def request_key_table(spark: SparkSession, entity_keys: str | None, view: DataFrame) -> DataFrame:
    """(position, property_id) asked for by one key list.

    A NULL or white-space-only list means every distinct key of the view, ascending.
    """
    listing = spark.range(1).select(F.lit(entity_keys).cast("string").alias("entity_keys"))
    blank = listing.select(is_blank(F.col("entity_keys"))).first()[0]
    if blank:
        keys = view.select(ENTITY_KEY).distinct().withColumn("_all", F.lit(1))
        return ordered_positions(keys, ["_all"], [ENTITY_KEY]).select("position", ENTITY_KEY)
    return listing.select(F.posexplode(split_key_list(F.col("entity_keys"))).alias("_pos", ENTITY_KEY)).select(
        (F.col("_pos") + 1).cast("long").alias("position"), ENTITY_KEY
    )


def export_online(
    store: FeatureStore,
    entity_keys: str | None,
    as_of: date,
    prefix: str | None = None,
    features: DataFrame | None = None,
) -> OnlineExport:
    """Export the published snapshot's rows for the listed keys in request order.

    Keys the snapshot lacks are skipped and written to a report; when no key is
    found nothing is written and the export fails.
    """
    spark = store_spark(features)
    features = features if features is not None else read_daily(spark, store.features)
    keys = request_key_table(spark, entity_keys, serving_view(features, as_of))
    snapshot = read_snapshot(spark, store.snapshots, as_of, keys)
    found = keys.join(snapshot, ENTITY_KEY, "inner").select("position", *SERVING_COLUMNS)
    skipped = keys.join(snapshot.select(ENTITY_KEY), ENTITY_KEY, "left_anti").select("position", ENTITY_KEY)
    require_non_empty(found, f"online export of {as_of}")
    report = store.reports(f"skipped_keys-{as_of:%Y%m%d}-{uuid.uuid4().hex[:8]}")
    skipped.write.mode("errorifexists").parquet(report)
    path = export_path(store.exports, prefix, as_of)
    written = write_dated_csv(found, path, [F.col("position")])
    back = read_back_csv(spark, path)
    result = ExportResult(path, written, back.count(), back)
    skipped_rows = spark.read.schema(SKIPPED_KEYS).parquet(report)
    log.info(
        "online export %s: %d rows written, %d read back, %d requested keys skipped (listed in %s)",
        path, result.rows_written, result.rows_read, skipped_rows.count(), report,
    )
    return OnlineExport(result, found, skipped_rows)


def export_request(
    store: FeatureStore,
    requests: DataFrame,
    request_id: int,
    as_of: date | None = None,
    now: datetime | None = None,
    features: DataFrame | None = None,
) -> OnlineExport:
    """Run one stored export request against the snapshot of a day, by default its business day.

    Only that request is read.  A snapshot not published yet is published first.
    """
    request = requests.where(F.col("request_id") == F.lit(request_id)).select(
        local_date(F.col("requested_at")).alias("day"), "entity_keys", "export_prefix"
    ).first()
    if request is None:
        raise LookupError(f"no export request {request_id}")
    as_of = as_of or request["day"]
    try:
        latest_version(requests.sparkSession, store.snapshots, as_of)
    except NoSnapshotPublished:
        sync_online_snapshot(store, as_of, now, features)
    return export_online(store, request["entity_keys"], as_of, request["export_prefix"], features)


def daily_refresh(
    store: FeatureStore, activity: Activity, as_of: date | None = None, now: datetime | None = None
) -> ExportResult:
    """Build the day, publish its snapshot, then export it; stops at the first failure."""
    now = _now(now)
    as_of = as_of or business_date(now)
    build_daily_features(store, activity, as_of, now)
    sync_online_snapshot(store, as_of, now, features=read_daily(activity.master.sparkSession, store.features))
    return export_offline(store, as_of, "exports", now, features=read_daily(activity.master.sparkSession, store.features))


# ------------------------------------------------------------------- raw tables


def ingest_log(store: FeatureStore, name: str, raw: DataFrame, once: bool = False) -> DataFrame:
    """Load a raw activity log into the store, one folder per UTC day.

    Values are kept as they are (no de-duplication, trimming or case folding);
    a NULL in a required column rejects the whole load before the old table is
    touched.  Rows are ordered by listing within each day.  With ``once``, rows that are equal in every column
    are stored once.
    """
    schema = stored_log_schema(name)
    dated = raw.select(*LOG_SCHEMAS[name].fieldNames()).withColumn("log_date", utc_date(F.col("timestamp")))
    truncate_reload(dated, store.log(name), schema, name, partition_by="log_date", keys=[ENTITY_KEY], tiebreak=["timestamp"], once=once)
    return store.read_log(raw.sparkSession, name)


def clean_activity_logs(store: FeatureStore, logs: dict[str, DataFrame], now: datetime) -> DataFrame:
    """Store each log with its actions mended, equal rows once and split by UTC day; returns the rows of all logs.

    Rows dated after ``now`` go to the log's quarantine as they are, repeats included.  The given logs stay untouched.
    """
    cleaned = []
    for name, raw in logs.items():
        present, future = split_future_rows(raw, now)
        future.write.mode("overwrite").parquet(store.quarantine(name))
        stored = ingest_log(store, name, mended_log(present), once=True).drop("log_date")
        cleaned.append(stored.withColumn("log", F.lit(name)))
    every = cleaned[0]
    for rows in cleaned[1:]:
        every = every.unionByName(rows, allowMissingColumns=True)
    return every.select("log", "search_id", ENTITY_KEY, "query", "rank", USER_KEY, "action", "timestamp")


def reload_property_master(store: FeatureStore, rows: DataFrame) -> DataFrame:
    """Replace the listing master, keeping its declared schema.

    A NULL key rejects the reload and leaves the previous master in place.
    """
    truncate_reload(rows, store.master, PROPERTY_MASTER, "property_master", keys=[ENTITY_KEY])
    return store.read_master(rows.sparkSession)


def expand_counts_job(store: FeatureStore, counts: DataFrame, now: datetime) -> DataFrame:
    """Expand activity counts into log rows and reload the three logs with them.

    The made rows are written once to staging, then each log is replaced from its
    share; returns the made rows.
    """
    spark = counts.sparkSession
    made = expand_counts_to_events(counts, now)
    staging = store.staging(f"made_events-{uuid.uuid4().hex[:12]}")
    made.write.partitionBy("log").parquet(staging)
    staged = spark.read.schema(MADE_EVENTS).parquet(staging)
    for name in LOG_SCHEMAS:
        rows = staged.where(F.col("log") == F.lit(name))
        ingest_log(store, name, rows)
    return staged.select(*MADE_COLUMNS)


def decode_replies_job(store: FeatureStore, responses: DataFrame) -> DataFrame:
    """Decode stored replies into typed entries; undecodable replies go to quarantine.

    Each body is parsed once, into a staged table of entries and reasons, from
    which both the quarantine and the returned entries are read.
    """
    spark = responses.sparkSession
    staging = store.staging(f"parsed_replies-{uuid.uuid4().hex[:12]}")
    parsed_replies(responses).write.parquet(staging)
    staged = spark.read.schema(PARSED_REPLIES).parquet(staging)
    quarantine = staged.where(F.col("reason").isNotNull()).select("response_id", "reason")
    quarantine.write.mode("overwrite").parquet(store.quarantine("fetch_responses"))
    return entry_rows(staged)
