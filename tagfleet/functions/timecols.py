"""Time expressions that do not depend on the session time zone.

Readings carry whole epoch seconds. Reports are grouped on the civil time of a named
zone, so the repeated autumn hour is one bucket. All conversions go through
``TIMESTAMP_NTZ`` arithmetic, which gives the same answer whatever
``spark.sql.session.timeZone`` the caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "America/Los_Angeles"

def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _zone(tz) -> Column:
    return F.lit(tz) if isinstance(tz, str) else tz


def utc_civil(epoch_seconds) -> Column:
    """Epoch seconds as a zone-less UTC date-time."""
    return F.timestamp_add("SECOND", _col(epoch_seconds), _epoch_ntz())


def local_civil(epoch_seconds, tz=DEFAULT_TZ) -> Column:
    """Epoch seconds as zone-less civil time in ``tz`` (a zone name or a column)."""
    return F.convert_timezone(F.lit("UTC"), _zone(tz), utc_civil(epoch_seconds))


def status_text(civil: Column) -> Column:
    """Civil time as the hub status line shows it: ``Mon Oct 15, 2018 - 05:04:27 PM``."""
    two = lambda part: F.lpad(part.cast("string"), 2, "0")
    clock = F.concat_ws(":", two((F.hour(civil) + 11) % 12 + 1), two(F.minute(civil)), two(F.second(civil).cast("int")))
    half = F.when(F.hour(civil) < 12, " AM").otherwise(" PM")
    return F.concat(F.date_format(F.to_date(civil), "EEE MMM dd, yyyy - "), clock, half)


def human_text(civil: Column) -> Column:
    """Civil time as ``2018-10-15 17:04:27``."""
    return civil.cast("string")


def truncate_hour(civil: Column) -> Column:
    """Civil time cut to the hour, staying ``TIMESTAMP_NTZ``."""
    return F.make_timestamp_ntz(
        F.year(civil), F.month(civil), F.dayofmonth(civil), F.hour(civil), F.lit(0), F.lit(0)
    )


def truncate_day(civil: Column) -> Column:
    return F.to_date(civil).cast("timestamp_ntz")


def utc_date(epoch_seconds) -> Column:
    """The UTC calendar date of an epoch time."""
    return F.to_date(utc_civil(epoch_seconds))


def _micros_to_seconds(micros: Column) -> Column:
    """Whole seconds of a microsecond count, floored, in exact integer arithmetic."""
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")


def civil_to_epoch(civil: Column, tz=DEFAULT_TZ) -> Column:
    """Zone-less civil time in ``tz`` as whole epoch seconds, any fraction dropped."""
    utc = F.convert_timezone(_zone(tz), F.lit("UTC"), civil)
    return _micros_to_seconds(F.timestamp_diff("MICROSECOND", _epoch_ntz(), utc))


def epoch_of_timestamp(ts) -> Column:
    """Whole epoch seconds of a ``TIMESTAMP`` column, floored."""
    return _micros_to_seconds(F.unix_micros(_col(ts)))


def week_of_year_monday(civil: Column) -> Column:
    """The ``%W`` week number: weeks start on Monday and days before the year's first
    Monday are week 0."""
    day_of_year = F.dayofyear(civil)
    weekday = F.weekday(civil)  # 0 = Monday
    return F.floor((day_of_year + F.lit(6) - weekday) / F.lit(7)).cast("int")
