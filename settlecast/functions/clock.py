"""Timestamp arithmetic in UTC microseconds, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from settlecast.errors import InvalidSettingError
from settlecast.functions.arithmetic import integer_divide
from settlecast.settings import TEST, TRAIN

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
UNKNOWN_PERIOD = "unknown"

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_ISO_LOCAL_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_ISO_ZONE = r"(Z|[+-]\d\d:\d\d)"


def timestamp_literal(text: str) -> Column:
    """Create a timestamp literal from an ISO 8601 date or datetime, defaulting to UTC."""
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        raise InvalidSettingError(f"{text} is not a date such as 2025-01-31") from None
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=timezone.utc)
    return timestamp_micros(lit((parsed - _EPOCH) // timedelta(microseconds=1)))


def parse_iso_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS`` with ``Z``, an offset or no zone (UTC); else return null."""
    text_with_zone = when(text.rlike(rf"{_ISO_LOCAL_TIME}{_ISO_ZONE}\z"), text).when(
        text.rlike(rf"{_ISO_LOCAL_TIME}\z"), concat(text, lit("Z"))
    )
    return text_with_zone.try_cast("timestamp")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_HOUR


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date as ``YYYY-MM-DD``, or ``unknown`` for a null timestamp."""
    return _utc_period(timestamp, "yyyy-MM-dd")


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month as ``YYYY-MM``, or ``unknown`` for a null timestamp."""
    return _utc_period(timestamp, "yyyy-MM")


def _utc_period(timestamp: Column | str, pattern: str) -> Column:
    micros = unix_micros(timestamp)
    days = integer_divide(micros - pmod(micros, lit(MICROS_PER_DAY)), MICROS_PER_DAY)
    midnight = date_from_unix_date(days.cast("int")).cast("timestamp_ntz")
    return coalesce(date_format(midnight, pattern), lit(UNKNOWN_PERIOD))


def train_test_label(
    timestamp: Column, cutoff: str, undated: str | None = None
) -> Column:
    """Return ``train`` before the cutoff, ``test`` at or after it, and ``undated`` for nulls."""
    cutoff_ts = timestamp_literal(cutoff)
    return (
        when(timestamp < cutoff_ts, TRAIN)
        .when(timestamp >= cutoff_ts, TEST)
        .otherwise(undated)
    )
