"""UTC time buckets that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_hour(ts: Column | str) -> Column:
    """The instant truncated to the whole hour in UTC."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3600))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of the instant."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_week(ts: Column | str) -> Column:
    """The Monday at or before the UTC date of the instant."""
    return F.next_day(F.date_sub(utc_day(ts), 7), "Mon")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
