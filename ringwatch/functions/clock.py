"""UTC date and time-bucketing helpers, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_utc(moment: datetime | None = None) -> datetime:
    """Return ``moment`` as a timezone-aware datetime, defaulting to now. Naive datetimes are assumed to be UTC."""
    if moment is None:
        return datetime.now(timezone.utc)
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)


def instant(moment: datetime | None = None) -> Column:
    """Return a timestamp literal for ``moment``, defaulting to now."""
    return F.lit(as_utc(moment))


def _to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the epoch-based index of the fixed-length period containing a timestamp; negative before the epoch."""
    micros = F.unix_micros(timestamp)
    return F.call_function(
        "div",
        micros - F.pmod(micros, F.lit(_to_microseconds(duration))),
        F.lit(_to_microseconds(duration)),
    )


def period_start(period_index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return F.timestamp_micros(period_index * _to_microseconds(duration))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        period_number(timestamp, timedelta(days=1)).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return period_start(
        period_number(timestamp, timedelta(hours=1)), timedelta(hours=1)
    )
