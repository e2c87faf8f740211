"""Run days, cut-offs and local calendar dates.

A run day is a ``datetime.date`` plus an IANA time zone.  Its cut-off is the
epoch millisecond of local midnight, computed once on the driver with
``zoneinfo`` and passed to Spark as a ``bigint`` literal: comparing the raw
``bigint`` time column with a literal keeps the predicate pushed down to the
Parquet scan, and the result does not depend on the session time zone.

Per-row local dates are computed with ``TIMESTAMP_NTZ`` arithmetic, which is
also independent of ``spark.sql.session.timeZone``.  A daylight-saving day is
23 or 25 hours long, so a day always ends at the *next local midnight*, never
at ``start + 86_400_000``.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MS_PER_DAY = 86_400_000
# Times outside years 1 to 9999 (UTC) have no calendar date here: dirty
# readings can carry any 64-bit value, and converting those would overflow.
MIN_CALENDAR_MS = -62_135_596_800_000
MAX_CALENDAR_MS = 253_402_300_799_999
_UTC_NAMES = {"UTC", "ETC/UTC", "Z", "GMT", "ETC/GMT"}


def is_utc(tz: str) -> bool:
    return tz.upper() in _UTC_NAMES


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def midnight_ms(day: dt.date | str, tz: str = "UTC") -> int:
    """Epoch milliseconds of local midnight starting ``day`` in ``tz``."""
    d = as_date(day)
    local = dt.datetime(d.year, d.month, d.day, tzinfo=ZoneInfo(tz))
    return int(local.timestamp()) * 1000


def next_midnight_ms(day: dt.date | str, tz: str = "UTC") -> int:
    """Epoch milliseconds of the local midnight that ends ``day``."""
    return midnight_ms(as_date(day) + dt.timedelta(days=1), tz)


def month_start(day: dt.date | str) -> dt.date:
    return as_date(day).replace(day=1)


def day_label(day: dt.date | str) -> str:
    """The ``ddMMyyyy`` label stored in ``daytime``."""
    return as_date(day).strftime("%d%m%Y")


def month_label(day: dt.date | str) -> str:
    """The ``MMyyyy`` label stored with a month row."""
    return as_date(day).strftime("%m%Y")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ms_to_timestamp(ms: int | Column) -> Column:
    """An epoch-millisecond value as a ``timestamp`` (an instant)."""
    return F.timestamp_millis(F.lit(ms) if isinstance(ms, int) else ms)


def local_date(ms_col: Column | str, tz: str = "UTC") -> Column:
    """Local calendar date in ``tz`` of an epoch-millisecond column."""
    c = _col(ms_col)
    in_range = (c >= F.lit(MIN_CALENDAR_MS)) & (c <= F.lit(MAX_CALENDAR_MS))
    if is_utc(tz):
        # Integer arithmetic only; floor keeps times before 1970 on the right day.
        days = F.floor(F.when(in_range, c) / F.lit(MS_PER_DAY)).cast("int")
        return F.date_from_unix_date(days)
    wall = F.convert_timezone(F.lit("UTC"), F.lit(tz), _ntz_from_ms(F.when(in_range, c)))
    return F.to_date(wall)


def local_midnight_ms(date_col: Column | str, tz: str = "UTC") -> Column:
    """Epoch milliseconds of local midnight starting a ``date`` column."""
    d = _col(date_col)
    if is_utc(tz):
        return F.unix_date(d).cast("bigint") * F.lit(MS_PER_DAY)
    utc_wall = F.convert_timezone(F.lit(tz), F.lit("UTC"), d.cast("timestamp_ntz"))
    return _ms_from_ntz(utc_wall)


def next_local_midnight_ms(date_col: Column | str, tz: str = "UTC") -> Column:
    """Epoch milliseconds of the local midnight that ends a ``date`` column."""
    return local_midnight_ms(F.date_add(_col(date_col), 1), tz)


def local_month_start(date_col: Column | str) -> Column:
    """First day of the month of a ``date`` column."""
    return F.trunc(_col(date_col), "month")


def date_label(date_col: Column | str) -> Column:
    """``ddMMyyyy`` of a ``date`` column (calendar fields only, no zone)."""
    return F.date_format(_col(date_col), "ddMMyyyy")


def _epoch_ntz() -> Column:
    return F.expr(EPOCH_NTZ)


def _ntz_from_ms(c: Column) -> Column:
    """Epoch milliseconds as a ``timestamp_ntz`` showing UTC wall-clock time."""
    return F.timestamp_add("MILLISECOND", c, _epoch_ntz())


def _ms_from_ntz(c: Column) -> Column:
    """A ``timestamp_ntz`` read as UTC wall-clock time, as epoch milliseconds."""
    return F.timestamp_diff("MILLISECOND", _epoch_ntz(), c)
