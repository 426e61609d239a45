"""Strict parsing of date-time text into wall-clock TIMESTAMP_NTZ values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts, after trimming: ISO with a space or 'T', ISO date alone, and
# month-first 'MM/DD/YYYY HH:MM'. A time of day alone is not a timestamp.
_ISO = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2}))?$"
_US = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"


def parse_timestamp(text: Column) -> Column:
    """Timestamp of the text, or NULL when no layout matches or the time is not real."""
    t = F.trim(text)

    def grab(pattern: str, idx: int) -> Column:
        return F.regexp_extract(t, pattern, idx).cast("int")

    iso_has_time = F.regexp_extract(t, _ISO, 4) != ""
    # make_timestamp would roll second 60 into the next minute; it is not a real time.
    iso_real = ~iso_has_time | (grab(_ISO, 6) < 60)
    iso = F.try_make_timestamp_ntz(
        grab(_ISO, 1),
        grab(_ISO, 2),
        grab(_ISO, 3),
        F.when(iso_has_time, grab(_ISO, 4)).otherwise(0),
        F.when(iso_has_time, grab(_ISO, 5)).otherwise(0),
        F.when(iso_has_time, grab(_ISO, 6)).otherwise(0),
    )
    us = F.try_make_timestamp_ntz(
        grab(_US, 3), grab(_US, 1), grab(_US, 2), grab(_US, 4), grab(_US, 5), F.lit(0)
    )
    return (
        F.when(t.rlike(_ISO) & iso_real, iso)
        .when(t.rlike(_US), us)
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def hour_start(ts: Column) -> Column:
    """The full wall-clock hour at or before a TIMESTAMP_NTZ, whatever the session's time zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def hour_number(ts: Column) -> Column:
    """Full wall-clock hours from the start of 1970 to a TIMESTAMP_NTZ."""
    return F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
