"""Date and time column functions.

Everything here is independent of the session time zone: instants are turned
into wall-clock times through their epoch microseconds, never through a cast
in the session zone, and wall-clock values are rebuilt from their fields.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._util import as_col
from .text import strip_space

EPOCH = _dt.datetime(1970, 1, 1)

# English month abbreviations, in calendar order (for "5 Mar 2024").
MONTH_ABBREVIATIONS = "JanFebMarAprMayJunJulAugSepOctNovDec"

# Accepted free-form date texts (outer white space ignored).
_DATE = r"\A(\d{4})-(\d{2})-(\d{2})\z"
_DATE_TIME = r"\A(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
_ISO_ZONED = r"\A(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.\d+)?(?:Z|[+-]\d{2}(?::?\d{2})?)\z"
_COMPACT = r"\A(\d{4})(\d{2})(\d{2})\z"
_SLASHED = r"\A(\d{4})/(\d{2})/(\d{2})\z"
_DAY_MON_YEAR = r"\A(\d{1,2}) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) (\d{4})\z"

UNITS = ("minute", "hour", "day", "week", "month", "quarter", "year")


def ntz_literal(value) -> Column:
    """A wall-clock literal.  Built from text, because a Python datetime
    literal would pass through the session time zone."""
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        text = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def epoch_ntz() -> Column:
    return ntz_literal(EPOCH)


def utc_wall_clock(ts) -> Column:
    """Instant (``timestamp``) -> its UTC wall-clock time (``timestamp_ntz``)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(as_col(ts)), epoch_ntz())


def _zone(zone) -> Column:
    return F.lit(zone) if isinstance(zone, str) else zone


def zone_wall_clock(ts, zone) -> Column:
    """Instant -> wall-clock time in ``zone`` (a name or a column of names)."""
    return utc_to_zone(utc_wall_clock(ts), zone)


def utc_to_zone(utc_wall, zone) -> Column:
    """UTC wall-clock time -> wall-clock time in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), _zone(zone), as_col(utc_wall))


def wall_clock_to_utc(wall, zone) -> Column:
    """Wall-clock time in ``zone`` -> UTC wall-clock time."""
    return F.convert_timezone(_zone(zone), F.lit("UTC"), as_col(wall))


def ntz_micros(wall) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock time."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), as_col(wall))


def epoch_nanos(ts) -> Column:
    """Instant -> nanoseconds since the Unix epoch (microseconds x 1000)."""
    return F.unix_micros(as_col(ts)) * F.lit(1000)


def date_tag(ts, pattern: str = "%F") -> Column:
    """Instant -> UTC date text.  ``%F`` is yyyy-MM-dd, ``%D`` is MM/dd/yy;
    any other value is taken as a Spark datetime pattern."""
    w = utc_wall_clock(ts)
    y, m, d = F.year(w), F.month(w), F.dayofmonth(w)
    if pattern == "%F":
        return F.format_string("%04d-%02d-%02d", y, m, d)
    if pattern == "%D":
        return F.format_string("%02d/%02d/%02d", m, d, y % 100)
    return F.date_format(w.cast("timestamp"), pattern)


def floor_time(wall, unit: str) -> Column:
    """Floor a wall-clock time to the start of its year, quarter, month,
    week (Sunday), day, hour or minute; returns ``timestamp_ntz``."""
    w = as_col(wall)
    y, mo, d = F.year(w), F.month(w), F.dayofmonth(w)
    zero = F.lit(0)
    if unit == "year":
        parts = (y, F.lit(1), F.lit(1), zero, zero, zero)
    elif unit == "quarter":
        parts = (y, (F.quarter(w) - 1) * 3 + 1, F.lit(1), zero, zero, zero)
    elif unit == "month":
        parts = (y, mo, F.lit(1), zero, zero, zero)
    elif unit == "week":
        start = F.date_sub(F.to_date(w), F.dayofweek(w) - 1)
        parts = (F.year(start), F.month(start), F.dayofmonth(start), zero, zero, zero)
    elif unit == "day":
        parts = (y, mo, d, zero, zero, zero)
    elif unit == "hour":
        parts = (y, mo, d, F.hour(w), zero, zero)
    elif unit == "minute":
        parts = (y, mo, d, F.hour(w), F.minute(w), zero)
    else:
        raise ValueError(f"unknown time unit {unit!r}; expected one of {UNITS}")
    return F.make_timestamp_ntz(*parts)


def floor_instant(ts, unit: str) -> Column:
    """Floor an instant on the UTC wall clock; returns ``timestamp_ntz``."""
    return floor_time(utc_wall_clock(ts), unit)


def parse_wall_clock(c) -> Column:
    """Lenient parse of date text into a wall-clock ``timestamp_ntz``.

    Accepted, after dropping outer white space: ``yyyy-MM-dd``,
    ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-ddTHH:mm:ss`` with ``Z`` or an offset
    (the offset is ignored, the time is taken as written), ``yyyyMMdd``,
    ``yyyy/MM/dd`` and ``d MMM yyyy``.  Anything else, and impossible dates,
    give null.
    """
    s = strip_space(as_col(c).cast("string"))
    month_no = ((F.instr(F.lit(MONTH_ABBREVIATIONS), F.regexp_extract(s, _DAY_MON_YEAR, 2)) + 2) / 3).cast("int")
    canon = (
        F.when(s.rlike(_DATE), F.concat(s, F.lit(" 00:00:00")))
        .when(s.rlike(_DATE_TIME), s)
        .when(s.rlike(_ISO_ZONED), F.concat(F.substring(s, 1, 10), F.lit(" "), F.substring(s, 12, 8)))
        .when(s.rlike(_COMPACT), F.regexp_replace(s, _COMPACT, "$1-$2-$3 00:00:00"))
        .when(s.rlike(_SLASHED), F.regexp_replace(s, _SLASHED, "$1-$2-$3 00:00:00"))
        .when(
            s.rlike(_DAY_MON_YEAR),
            F.format_string(
                "%s-%02d-%02d 00:00:00",
                F.regexp_extract(s, _DAY_MON_YEAR, 3),
                month_no,
                F.regexp_extract(s, _DAY_MON_YEAR, 1).cast("int"),
            ),
        )
    )
    def part(a, b):
        return F.substring(canon, a, b).cast("int")

    return F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))


def format_wall_clock(wall) -> Column:
    """``timestamp_ntz`` -> ``yyyy-MM-dd HH:mm:ss`` text, built from fields."""
    w = as_col(wall)
    return F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d",
        F.year(w), F.month(w), F.dayofmonth(w), F.hour(w), F.minute(w), F.second(w),
    )


def date_trunc_text(c, unit: str) -> Column:
    """Parse free-form date text and truncate it; returns the text
    ``yyyy-MM-dd HH:mm:ss`` or null.  Weeks start on Sunday."""
    if unit not in UNITS:
        raise ValueError(f"unknown time unit {unit!r}; expected one of {UNITS}")
    t = parse_wall_clock(c)
    return F.when(t.isNotNull(), format_wall_clock(floor_time(t, unit)))


def floor_time_by(wall, period) -> Column:
    """Floor by a period held in a column (year, quarter, month, day, hour);
    a null period leaves the time unchanged."""
    p = as_col(period)
    out = F.when(p.isNull(), as_col(wall))
    for unit in ("year", "quarter", "month", "week", "day", "hour", "minute"):
        out = out.when(p == unit, floor_time(wall, unit))
    return out


def offset_text(wall, utc) -> Column:
    """UTC offset (``+hhmm``) between a zone's wall-clock time and the UTC time
    of the same instant; the instant tells the two passes of the repeated
    autumn hour apart."""
    diff_min = ((ntz_micros(wall) - ntz_micros(utc)) / 60_000_000).cast("int")
    sign = F.when(diff_min < 0, F.lit("-")).otherwise(F.lit("+"))
    a = F.abs(diff_min)
    return F.format_string("%s%02d%02d", sign, (a / 60).cast("int"), a % 60)


def time_batch(ts, zone, lag_secs, period) -> Column:
    """Calendar batch of an instant: convert to the zone's wall clock, subtract
    the lag, then floor to the period (``None`` leaves it unfloored).  The
    label is a wall-clock time, so the repeated autumn hour is one batch.
    Zone, lag and period may be literals or columns."""
    w = zone_wall_clock(ts, zone)
    lag = F.lit(int(lag_secs)) if isinstance(lag_secs, int) else as_col(lag_secs)
    w = F.timestamp_add("SECOND", -lag, w)
    if period is None:
        return w
    return floor_time(w, period) if isinstance(period, str) else floor_time_by(w, period)
