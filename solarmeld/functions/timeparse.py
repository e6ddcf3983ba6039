"""Time stamp and date parsing without any session time-zone dependence."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_STAMP = r"\A[0-9]{14}\z"
USER_DATE = r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
EPOCH_NTZ = dt.datetime(1970, 1, 1)
MICROS_PER_DAY = 86_400_000_000


def compact_stamp(text: Column) -> Column:
    """``yyyyMMddHHmmss`` wall-clock text to TIMESTAMP_NTZ, or NULL.

    Only exactly 14 ASCII digits forming a real calendar date and time are
    accepted; there is no zone shift.  Seconds above 59 are refused before
    ``make_timestamp_ntz``, which would otherwise roll 60 into the next minute.
    """
    def part(pos: int, n: int) -> Column:
        return F.substring(text, pos, n).cast("int")

    ok = text.rlike(COMPACT_STAMP) & (part(13, 2) <= 59)
    return F.when(ok, F.try_make_timestamp_ntz(
        part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), part(13, 2)))


def user_date(text: Column) -> Column:
    """A typed ``year-month-day`` date (one- or two-digit month and day)."""
    y = F.regexp_extract(text, USER_DATE, 1)
    m = F.regexp_extract(text, USER_DATE, 2)
    d = F.regexp_extract(text, USER_DATE, 3)
    ok = text.isNotNull() & text.rlike(USER_DATE)
    return F.when(ok, F.try_make_timestamp_ntz(
        y.cast("int"), m.cast("int"), d.cast("int"),
        F.lit(0), F.lit(0), F.lit(0)).cast("date"))


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(instant) / MICROS_PER_DAY).cast("int"))


def ntz_epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock TIMESTAMP_NTZ."""
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH_NTZ), ts)


def floor_minutes(ts: Column, minutes: int) -> Column:
    """Floor a wall-clock time to a multiple of ``minutes`` since midnight."""
    mins = F.hour(ts) * 60 + F.minute(ts)
    start = (F.floor(mins / minutes) * minutes).cast("int")
    return F.timestamp_add("MINUTE", start, F.to_date(ts).cast("timestamp_ntz"))


def stamp_text(ts: Column) -> Column:
    """TIMESTAMP_NTZ to compact ``yyyyMMddHHmmss`` text."""
    return F.date_format(ts, "yyyyMMddHHmmss")
