"""Timestamp arithmetic that is independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROSECOND = timedelta(microseconds=1)


def timestamp_literal(text: str) -> Column:
    """Parse an ISO timestamp into a literal column, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return F.lit(parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Add the exact duration ``offset`` to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + offset // _MICROSECOND)


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Truncate a timestamp to the start of its period, with periods aligned to midnight UTC."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, duration // _MICROSECOND))


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's calendar date in UTC."""
    one_day = timedelta(days=1)
    epoch_days = (
        F.unix_seconds(period_start(timestamp, one_day)) / one_day.total_seconds()
    )
    return F.date_from_unix_date(epoch_days.cast("int"))
