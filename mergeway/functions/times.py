"""Time expressions.

Sources mix three spellings of time: ISO text with an offset (shop,
ledger), ISO UTC text with ``Z`` (CRM), naive local text (chat,
attendance), day-first text (attendance, sheets, uploads) and spreadsheet
day serials. Curated tables store local wall clock as ``timestamp_ntz``.
All expressions here are zone-explicit; jobs run with a UTC session
(:func:`mergeway.session.use_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mergeway.session import DEFAULT_TZ

# Wall-clock part of an ISO time, before any offset (Z, +hh:mm, -hh:mm).
_WALL_CLOCK = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)"
# More than six fraction digits: keep microseconds, drop the rest.
_LONG_FRACTION = r"(\.\d{6})\d+"
# Day-first layout with optional leading zeros, as written in sheets and devices.
DAY_FIRST_DATETIME = "d/M/yyyy H:m:s"
DAY_FIRST_DATE = "d/M/yyyy"
# Origin of spreadsheet day serials.
SERIAL_ORIGIN = "1899-12-30 00:00:00"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_utc_offset(c) -> Column:
    """Wall clock written before the offset, with no zone conversion.

    ``2024-06-02T10:06:55.1234567+07:00`` gives ``2024-06-02 10:06:55.123456``
    (fraction truncated to microseconds). ``Z`` and negative offsets are cut
    the same way; null or unparseable text gives null.
    """
    text = F.regexp_extract(F.trim(_c(c)), _WALL_CLOCK, 1)
    text = F.regexp_replace(text, _LONG_FRACTION, "$1")
    return text.try_cast("timestamp_ntz")


def instant_of_iso(c) -> Column:
    """ISO text honouring its offset (``Z`` as UTC) as a ``timestamp`` instant."""
    text = F.regexp_replace(F.trim(_c(c)), _LONG_FRACTION, "$1")
    return text.try_cast("timestamp")


def to_local_time(c, tz: str = DEFAULT_TZ) -> Column:
    """ISO UTC text (or any ISO text with an offset) to local wall clock.

    Empty or null text gives null. Requires a UTC session for the
    instant-to-ntz step.
    """
    instant = instant_of_iso(F.nullif(_c(c), F.lit("")))
    return utc_instant_to_local(instant, tz)


def utc_instant_to_local(instant, tz: str = DEFAULT_TZ) -> Column:
    """``timestamp`` instant to the wall clock of ``tz`` as ``timestamp_ntz``."""
    utc_wall = _c(instant).cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def local_to_utc_instant(local, tz: str = DEFAULT_TZ) -> Column:
    """Local wall clock (``timestamp_ntz``) to a ``timestamp`` instant."""
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), _c(local)).cast("timestamp")


def parse_day_first(c, with_time: bool = True) -> Column:
    """Strict ``d/M/yyyy H:m:s`` (or ``d/M/yyyy``); leading zeros optional.

    Text that does not match, or names an impossible date, gives null;
    callers decide whether that rejects the row or the file.
    """
    fmt = DAY_FIRST_DATETIME if with_time else DAY_FIRST_DATE
    return F.try_to_timestamp(F.trim(_c(c)), F.lit(fmt)).cast("timestamp_ntz")


def parse_floor_second(c) -> Column:
    """Lenient ISO parse (bad text gives null) floored to the whole second."""
    parsed = F.trim(_c(c)).try_cast("timestamp_ntz")
    return floor_second(parsed)


def floor_second(ntz) -> Column:
    """Drop the fraction of a ``timestamp_ntz`` (UTC session)."""
    return F.date_trunc("SECOND", _c(ntz)).cast("timestamp_ntz")


def serial_to_timestamp(c) -> Column:
    """Spreadsheet day serial (days since 1899-12-30) rounded to the second.

    Text that is not a number, or whose day lies outside the years 1 to 9999,
    gives null. Rounding is half to even.
    """
    number = F.trim(_c(c)).try_cast("double")
    days = F.when((number >= -693593) & (number < 2958466), number)
    seconds = F.bround(days * F.lit(86400.0), 0).cast("long")
    return F.timestamp_add("SECOND", seconds, F.lit(SERIAL_ORIGIN).cast("timestamp_ntz"))


def local_to_epoch_seconds(local, tz: str = DEFAULT_TZ) -> Column:
    """Local wall clock to epoch seconds, truncated."""
    return F.unix_seconds(local_to_utc_instant(local, tz))


def local_to_epoch_millis(local, tz: str = DEFAULT_TZ) -> Column:
    """Local wall clock to epoch milliseconds, truncated."""
    return F.unix_millis(local_to_utc_instant(local, tz))


def day_bounds(local_day, tz: str = DEFAULT_TZ) -> tuple[Column, Column]:
    """First and last microsecond of a local day as UTC instants."""
    start = _c(local_day).cast("date").cast("timestamp_ntz")
    end = F.timestamp_add("MICROSECOND", F.lit(-1), F.timestamp_add("DAY", F.lit(1), start))
    return local_to_utc_instant(start, tz), local_to_utc_instant(end, tz)


def hour_bounds(local_ts, tz: str = DEFAULT_TZ) -> tuple[Column, Column]:
    """First and last microsecond of the local hour holding ``local_ts``."""
    start = F.date_trunc("HOUR", _c(local_ts)).cast("timestamp_ntz")
    end = F.timestamp_add("MICROSECOND", F.lit(-1), F.timestamp_add("HOUR", F.lit(1), start))
    return local_to_utc_instant(start, tz), local_to_utc_instant(end, tz)


def lookback_window(as_of_local, delta: int, step: int = 1) -> tuple[Column, Column]:
    """Start and end dates of a lookback run.

    Start is ``as_of - delta`` days; the end is ``as_of - delta + step`` days
    less one microsecond, so ``delta=1, step=1`` ends today (the day of
    ``as_of``).
    """
    day = _c(as_of_local).cast("date")
    start = F.date_sub(day, delta)
    end = F.date_add(start, step)
    return start, end


def format_hour_path(ts) -> Column:
    """Landing path fragment ``yyyy/MM/dd/HH``."""
    return F.date_format(_c(ts), "yyyy/MM/dd/HH")
