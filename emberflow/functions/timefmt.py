"""Reading timestamps.

Devices write ``yyyy-MM-dd HH:mm:ss`` in site wall clock, but the stored table accepts
the looser form a ``%Y-%m-%d %H:%M:%S`` strptime reads: month, day, hour, minute
and second may be unpadded, the day may be space-padded, and any run of white space
may separate date and time. ``T`` separators, fractions, zones, empty text and
trailing text are refused, as are impossible dates and seconds 60 and 61.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"

# The shape only: which numbers are a date and a time is for ``time_from_fields`` to judge.
READING_TIME_SHAPE = f"^[0-9]{{4}}-[0-9]{{1,2}}-([0-9]{{1,2}}| [0-9]){_SPACE}+[0-9]{{1,2}}(:[0-9]{{1,2}}){{2}}\\z"

# How readings and messages write a wall-clock time.
READING_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# How far the site's wall clock is ahead of UTC.
SITE_OFFSET_MINUTES = 480


def reading_time_fields(text: Column) -> Column:
    """The six numbers of a reading time text, null when it does not have the shape."""
    return F.when(text.rlike(READING_TIME_SHAPE), F.regexp_extract_all(text, F.lit("[0-9]+"), 0))


def time_from_fields(fields: Column) -> Column:
    """TIMESTAMP_NTZ from :func:`reading_time_fields`, null for impossible dates and times.

    Spark itself would take year 0 and second 60.
    """
    part = [F.try_element_at(fields, F.lit(i)).try_cast("int") for i in range(1, 7)]
    return F.when((part[0] > 0) & (part[5] < 60), F.try_make_timestamp_ntz(*part))


def parse_reading_time(text: Column) -> Column:
    """TIMESTAMP_NTZ of a reading time text, null when it is not one (single use;
    jobs materialise :func:`reading_time_fields` first)."""
    return time_from_fields(reading_time_fields(text))


def site_time(instant: Column) -> Column:
    """Wall-clock time at the site, whole seconds, as TIMESTAMP_NTZ."""
    # Sessions render time in UTC.
    local = instant.cast("timestamp_ntz") + F.make_dt_interval(mins=F.lit(SITE_OFFSET_MINUTES))
    return F.date_trunc("second", local).cast("timestamp_ntz")


def site_now() -> Column:
    """Current wall-clock time at the site, whole seconds, as TIMESTAMP_NTZ."""
    return site_time(F.current_timestamp())
