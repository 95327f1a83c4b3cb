"""Run clock and UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc
DEFAULT_AS_OF = dt.datetime(2026, 1, 1, tzinfo=UTC)
DEFAULT_AT = dt.datetime(2025, 1, 1, tzinfo=UTC)
DEFAULT_SINCE = dt.datetime(2025, 7, 1, tzinfo=UTC)

MICROS_PER_DAY = 86_400_000_000


def as_instant(value: dt.datetime | str | None, default: dt.datetime = DEFAULT_AS_OF) -> dt.datetime:
    """Normalise a run clock to an aware UTC datetime; naive values are read as UTC."""
    if value is None:
        return default
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def instant_lit(value: dt.datetime) -> Column:
    """A TIMESTAMP literal for an aware datetime."""
    return F.lit(as_instant(value)).cast("timestamp")


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    col = F.col(c) if isinstance(c, str) else c
    micros = F.unix_micros(col)
    days = ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_day_number(c: Column | str) -> Column:
    """Days since 1970-01-01 of a TIMESTAMP in UTC (monotone in the instant)."""
    col = F.col(c) if isinstance(c, str) else c
    micros = F.unix_micros(col)
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long")


def month_start(c: Column | str) -> Column:
    """First day of the UTC calendar month of a TIMESTAMP."""
    return F.trunc(utc_date(c), "month")
