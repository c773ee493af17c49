"""Time arithmetic that does not depend on the session time zone.

Stored times are UTC instants (``TIMESTAMP``).  Hours, weekdays and dates of
those instants are computed from epoch seconds, so results are the same under
any session zone.  Request times are wall clocks (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
# 1970-01-01 was a Thursday: weekday 3 when Monday is 0.
EPOCH_WEEKDAY = 3



def _ntz_epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def epoch_or(seconds: Column, fallback: Column) -> Column:
    """Epoch seconds as a timestamp; 0 or NULL falls back to ``fallback``."""
    return F.coalesce(F.timestamp_seconds(F.nullif(seconds, F.lit(0))), fallback)


def epoch_or_null(seconds: Column) -> Column:
    """Epoch seconds as a timestamp; 0 or NULL is NULL."""
    return F.timestamp_seconds(F.nullif(seconds, F.lit(0)))


def _epoch_day(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY)


def utc_hour(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("smallint")


def utc_weekday(ts: Column) -> Column:
    """Weekday of a UTC instant, Monday 0 to Sunday 6."""
    return F.pmod(_epoch_day(ts) + EPOCH_WEEKDAY, F.lit(7)).cast("smallint")


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(_epoch_day(ts).cast("int"))


def utc_midnight(ts: Column) -> Column:
    return F.timestamp_seconds(_epoch_day(ts) * SECONDS_PER_DAY)


def seconds_of_day(ts: Column) -> Column:
    return F.pmod(F.unix_seconds(ts), F.lit(SECONDS_PER_DAY))


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall clock of an instant, as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _ntz_epoch())


def wall_clock_as_utc(ntz: Column) -> Column:
    """A wall clock read as a UTC instant."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _ntz_epoch(), ntz))


def wall_hour(ntz: Column) -> Column:
    return F.hour(ntz).cast("smallint")


def wall_weekday(ntz: Column) -> Column:
    """Weekday of a wall clock, Monday 0."""
    return F.weekday(ntz).cast("smallint")


def hms_seconds(c: Column) -> Column:
    """``H:MM:SS`` text (hours may pass 24, padding allowed) to seconds; bad text is NULL."""
    parts = F.split(F.trim(c), ":")
    h = F.try_element_at(parts, F.lit(1)).try_cast("bigint")
    m = F.try_element_at(parts, F.lit(2)).try_cast("bigint")
    s = F.try_element_at(parts, F.lit(3)).try_cast("bigint")
    return F.when(F.size(parts) == 3, h * 3600 + m * 60 + s)


def compact_date(c: Column) -> Column:
    """Strict ``yyyyMMdd`` text to a date; anything else is NULL."""
    return F.when(c.rlike(r"^\d{8}$"), F.try_to_date(c, "yyyyMMdd"))


def utc_ts_lit(value: str) -> Column:
    """A UTC instant literal from ISO text, independent of the session zone."""
    return F.to_timestamp(F.lit(value.replace(" ", "T") + "Z"), "yyyy-MM-dd'T'HH:mm:ssX")


def instant(value) -> Column:
    """A UTC instant literal from ``datetime`` (naive means UTC) or ISO text."""
    import datetime as dt

    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return utc_ts_lit(str(value)[:19])


def minus_days(ts: Column, days: int) -> Column:
    return ts - F.make_dt_interval(F.lit(days))
