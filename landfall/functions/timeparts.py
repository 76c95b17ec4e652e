"""UTC calendar arithmetic on timestamps that does not depend on the session time zone.

Spark's ``date_trunc`` and ``to_date`` follow ``spark.sql.session.timeZone``. Landing hours
and days are defined in UTC, so these helpers work on microseconds since the epoch instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR = 3_600_000_000
_DAY = 86_400_000_000


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC clock hour holding ``ts``."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / _HOUR) * _HOUR)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _DAY).cast("int"))


def utc_midnight(d: Column) -> Column:
    """The instant 00:00 UTC of date ``d``."""
    return F.timestamp_micros(F.unix_date(d).cast("long") * _DAY)
