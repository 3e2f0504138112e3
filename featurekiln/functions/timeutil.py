"""Clock and calendar helpers.

Three clocks meet in the feature jobs: the business date is taken in Asia/Tokyo,
windows start at 00:00 UTC of a date, and Spark renders timestamps in its session
zone.  Every helper here is independent of the session zone: instants are built
from epoch microseconds and dates from epoch days.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_TZ = "Asia/Tokyo"
MICROS_PER_DAY = 86_400_000_000


def business_date(now: datetime, tz: str = BUSINESS_TZ) -> date:
    """Calendar date of the instant ``now`` in the business time zone."""
    if now.tzinfo is None:
        now = now.replace(tzinfo=timezone.utc)
    return now.astimezone(ZoneInfo(tz)).date()


def utc_midnight(d: date) -> datetime:
    """00:00 UTC of a date, as an aware instant."""
    return datetime(d.year, d.month, d.day, tzinfo=timezone.utc)


def window_start(as_of: date, lookback_days: int) -> datetime:
    """Inclusive start of a trailing window: 00:00 UTC of ``as_of`` minus the lookback."""
    return utc_midnight(as_of - timedelta(days=lookback_days))


def date_stamp(d: date) -> str:
    """``YYYYMMDD`` form of a date, as used in export file names."""
    return d.strftime("%Y%m%d")


def _epoch_day(micros: Column) -> Column:
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant: 23:59:59.999999 is still that day."""
    return _epoch_day(F.unix_micros(ts))


def local_date(ts: Column, tz: str = BUSINESS_TZ) -> Column:
    """Calendar date of an instant in the zone ``tz``."""
    return _epoch_day(F.unix_micros(F.from_utc_timestamp(ts, tz)))


def date_to_utc_midnight(d: Column) -> Column:
    """00:00 UTC of a DATE column, as an instant."""
    return F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY))


def timestamp_minus_days(ts: Column, days: Column) -> Column:
    """Step an instant back by a per-row number of 24-hour days."""
    return F.timestamp_micros(F.unix_micros(ts) - days.cast("long") * F.lit(MICROS_PER_DAY))


def utc_hour_start(ts: Column) -> Column:
    """The instant truncated to its whole UTC hour."""
    micros = F.unix_micros(ts)
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, hour))


def format_date_stamp(d: Column) -> Column:
    """``yyyyMMdd`` text of a DATE column."""
    return F.date_format(d, "yyyyMMdd")
