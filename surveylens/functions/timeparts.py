"""UTC calendar boundaries of timestamps, independent of the session time zone.

Spark truncates timestamps in the session time zone; these helpers work on
the epoch instead, so an hour, day or week means the same on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_US = 3_600_000_000
_DAY_US = 86_400_000_000


def _epoch_days(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("int")


def utc_hour_start(ts: Column) -> Column:
    """The instant at which the UTC hour holding ``ts`` begins."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_HOUR_US)) * F.lit(_HOUR_US))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(_epoch_days(ts))


def utc_week_start(ts: Column) -> Column:
    """The Monday starting the UTC week of ``ts`` (1970-01-01 was a Thursday)."""
    d = _epoch_days(ts)
    return F.date_from_unix_date(d - F.pmod(d + F.lit(3), F.lit(7)))
