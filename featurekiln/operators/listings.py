"""Reports about listings: attribute history, rents and demand within a ward, clicks by search rank."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurekiln.functions.keylists import strip_space
from featurekiln.functions.timeutil import utc_date, window_start
from featurekiln.operators.lookup import day_snapshots
from featurekiln.operators.positions import ordered_positions
from featurekiln.operators.window import trailing_window_filter
from featurekiln.schemas import ENTITY_KEY, FEATURES

ATTRIBUTES = ["rent", "walk_min", "age_years", "area_m2"]
#: Length of the slices in which page views meet impressions, in times that a view may follow an impression.
SLICE = 12


def attribute_history(features: DataFrame) -> DataFrame:
    """One row per span of days over which a listing's attributes stay the same.

    Listing-days stored more than once are ignored.  Days without a row do not end a span; values
    that return after a change start a new one.  The window sees one row per listing and day.
    """
    daily = features.groupBy(ENTITY_KEY, "event_date").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.first(c).alias(c) for c in ATTRIBUTES]
    )
    by_date = Window.partitionBy(ENTITY_KEY).orderBy("event_date")
    attributes = F.struct(*ATTRIBUTES)
    spans = (
        daily.where(F.col("_rows") == 1)
        .withColumn("_changed", ~attributes.eqNullSafe(F.lag(attributes).over(by_date)))
        .withColumn("_span", F.count_if(F.col("_changed")).over(by_date))
    )
    return (
        spans.groupBy(ENTITY_KEY, "_span")
        .agg(
            F.min("event_date").alias("valid_from"),
            F.max("event_date").alias("valid_to"),
            F.count(F.lit(1)).alias("days"),
            *[F.first(c).alias(c) for c in ATTRIBUTES],
        )
        .drop("_span")
    )


def relative_rents(master: DataFrame) -> DataFrame:
    """Each listing's rent per square metre against the exact median of its ward.

    City and ward are compared without case and surrounding white space; a listing that lacks either
    has no peers.  Rents are numbered in range slices, so that no ward is sorted in one task.
    """
    group = ["_city", "_ward"]
    area = F.col("area_m2")
    unit_rent = F.when((F.col("rent") > 0) & (area > 0) & (area < float("inf")), F.col("rent") / area)
    rows = master.select(
        ENTITY_KEY,
        unit_rent.alias("unit_rent"),
        *[F.lower(strip_space(F.col(c))).alias(f"_{c}") for c in ("city", "ward")],
    )
    grouped = rows.where(F.col("_city").isNotNull() & F.col("_ward").isNotNull())
    sizes = grouped.groupBy(*group).agg(F.count("unit_rent").alias("peers"))
    ranked = ordered_positions(grouped.where(F.col("unit_rent").isNotNull()).select(*group, "unit_rent"), group, ["unit_rent"])
    # Twice the distance to the middle is 0 for the middle one of an odd number and 1 for the middle two of an even one.
    in_middle = F.abs(2 * F.col("position") - F.col("peers") - 1) <= 1
    medians = ranked.join(sizes, group).where(in_middle).groupBy(*group).agg(F.avg("unit_rent").alias("median_unit_rent"))
    return rows.join(sizes.join(medians, group, "left"), group, "left").select(
        ENTITY_KEY,
        "unit_rent",
        "peers",
        "median_unit_rent",
        (F.col("unit_rent") / F.col("median_unit_rent")).alias("relative_rent"),
    )


def ward_demand(search: DataFrame, master: DataFrame, as_of: date, lookback_days: int = 28) -> DataFrame:
    """Per ward of the master: searches of the window that name it, its listings, and searches per listing.

    A search names a ward if any of its queries contains the ward's text; case is ignored.  Each query is cut into
    pieces as long as ward names are, and the pieces are joined with the names, so no query is compared with every ward.
    """
    wards = master.select(F.lower(strip_space(F.col("ward"))).alias("ward"), ENTITY_KEY).where(F.col("ward") != "").distinct()
    wards = wards.groupBy("ward").agg(F.count(F.lit(1)).alias("listings"))
    asked = trailing_window_filter(search, window_start(as_of, lookback_days)).where(F.col("search_id").isNotNull())
    asked = asked.select("search_id", F.lower("query").alias("query")).distinct()
    lengths = [r[0] for r in wards.select(F.length("ward")).distinct().collect()]
    pieces = [F.expr(f"transform(sequence(1, greatest(length(query) - {n - 1}, 1)), at -> substring(query, at, {n}))") for n in lengths]
    pieces = F.array_distinct(F.concat(*pieces)) if pieces else F.array().cast("array<string>")
    named = asked.select("search_id", F.explode(pieces).alias("ward")).join(wards.select("ward"), "ward").distinct()
    searches = named.groupBy("ward").agg(F.count(F.lit(1)).alias("searches"))
    return wards.join(searches, "ward", "left").select(
        "ward",
        F.coalesce("searches", F.lit(0).cast("long")).alias("searches"),
        "listings",
        (F.coalesce("searches", F.lit(0)) / F.col("listings")).alias("searches_per_listing"),
    )


def credited_views(search: DataFrame, pv: DataFrame, minutes: int = 30) -> DataFrame:
    """Page views credited to impressions: property_id, ``shown`` (time in microseconds and rank) and views.

    A page view belongs to the newest impression of its listing at most ``minutes`` older; of impressions at the
    same instant the smallest rank wins.  Both logs are cut into slices of ``SLICE`` times that length, so a busy
    listing is spread over many tasks; an impression near the end of its slice also stands in the next one.
    """
    length = minutes * 60_000_000
    time = F.unix_micros("timestamp")
    slice_ = lambda at: F.floor(at / F.lit(SLICE * length))
    shown = search.select(
        ENTITY_KEY,
        time.alias("time"),
        F.explode(F.array_distinct(F.array(slice_(time), slice_(time + length)))).alias("slice"),
        F.struct(time.alias("time"), "rank").alias("shown"),
        F.lit(0).cast("long").alias("views"),
    )
    viewed = pv.select(
        ENTITY_KEY, time.alias("time"), slice_(time).alias("slice"), F.lit(None).cast(shown.schema["shown"].dataType).alias("shown"), F.lit(1).cast("long").alias("views")
    )
    # Of one instant the impressions come first, the one with the smallest rank last of them.
    order = ["time", "views", F.desc_nulls_first("shown.rank")]
    up_to_now = Window.partitionBy(ENTITY_KEY, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    newest = shown.unionByName(viewed).withColumn("shown", F.last("shown", ignorenulls=True).over(up_to_now))
    return newest.where((F.col("views") > 0) & (F.col("time") - F.col("shown.time") <= length)).select(ENTITY_KEY, "shown", "views")


def _clicks(search: DataFrame, pv: DataFrame, as_of: date, lookback_days: int, minutes: int, by: list[str]) -> DataFrame:
    """Impressions of the window and the page views credited to them."""
    start = window_start(as_of, lookback_days)
    search, pv = trailing_window_filter(search, start), trailing_window_filter(pv, start)
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    counts = search.select(ENTITY_KEY, "rank", one.alias("impressions"), none.alias("page_views")).unionByName(
        credited_views(search, pv, minutes).select(ENTITY_KEY, "shown.rank", none.alias("impressions"), F.col("views").alias("page_views"))
    )
    return counts.groupBy(*by).agg(F.sum("impressions").alias("impressions"), F.sum("page_views").alias("page_views"))


def clicks_by_rank(search: DataFrame, pv: DataFrame, as_of: date, lookback_days: int = 28, minutes: int = 30) -> DataFrame:
    """How often listings are opened at each position of the search results (see ``credited_views``)."""
    totals = _clicks(search, pv, as_of, lookback_days, minutes, ["rank"])
    return totals.withColumn("ctr", F.col("page_views") / F.col("impressions"))


def position_adjusted_clicks(search: DataFrame, pv: DataFrame, as_of: date, lookback_days: int = 28, minutes: int = 30) -> DataFrame:
    """Each listing's page views against those that its positions in search results would lead one to expect.

    An impression is expected to be opened as often as all impressions of its rank are.  ``adjusted_ctr`` is 1 for a listing
    opened just as often as that, and NULL if nothing was expected.
    """
    by_listing = _clicks(search, pv, as_of, lookback_days, minutes, [ENTITY_KEY, "rank"])
    by_rank = by_listing.groupBy(F.col("rank").alias("_rank")).agg((F.sum("page_views") / F.sum("impressions")).alias("ctr"))
    rated = by_listing.join(by_rank, F.col("rank").eqNullSafe(F.col("_rank")))
    totals = rated.groupBy(ENTITY_KEY).agg(
        F.sum("impressions").alias("impressions"),
        F.sum("page_views").alias("page_views"),
        F.sum(F.col("impressions") * F.col("ctr")).alias("expected_views"),
    )
    expected = F.when(F.col("expected_views") != 0, F.col("expected_views"))
    return totals.withColumn("adjusted_ctr", F.col("page_views") / expected)


def ranking_examples(search: DataFrame, pv: DataFrame, features: DataFrame, minutes: int = 30) -> DataFrame:
    """Every search impression with whether it was opened and the listing's features as known before that day.

    ``opened`` tells whether a page view was credited to the impression; those of a listing at the same instant share it.
    The features are the newest of an earlier UTC date, however old; listing-days stored more than once are
    ignored.  They are looked up once per listing and day, not once per impression.  The times of opened impressions are
    kept with them, so the impressions themselves are dealt out for one join only.
    """
    opened = credited_views(search, pv, minutes).select(ENTITY_KEY, F.col("shown.time").alias("_time"))
    opened = opened.groupBy(ENTITY_KEY, utc_date(F.timestamp_micros("_time")).alias("_day")).agg(F.collect_set("_time").alias("_opened"))
    shown = search.withColumns({"_time": F.unix_micros("timestamp"), "_day": utc_date(F.col("timestamp"))})

    stored = day_snapshots(features).select(ENTITY_KEY, F.col("event_date").alias("_day"), F.struct(F.col("event_date").alias("feature_date"), *FEATURES).alias("known"))
    earlier = Window.partitionBy(ENTITY_KEY).orderBy(F.unix_date("_day")).rangeBetween(Window.unboundedPreceding, -1)
    asked = shown.select(ENTITY_KEY, "_day").distinct().withColumn("_asked", F.lit(True))
    known = asked.unionByName(stored, allowMissingColumns=True).withColumn("known", F.last("known", ignorenulls=True).over(earlier))
    known = known.where("_asked").drop("_asked").join(opened, [ENTITY_KEY, "_day"], "left")
    joined = shown.join(known, [ENTITY_KEY, "_day"], "left")
    return joined.select(*search.columns, F.coalesce(F.array_contains("_opened", F.col("_time")), F.lit(False)).alias("opened"), "known.*")
