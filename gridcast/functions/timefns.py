"""Column expressions for local time, the trading calendar and slot labels.

Stored times are UTC ``TIMESTAMP_NTZ`` values.  A zone's local wall-clock time
comes from its IANA zone name; conversions go through ``convert_timezone``,
which resolves a repeated autumn hour to the earlier instant and moves a
skipped spring time forward by the gap.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

SLOT_MINUTES = 15


def slot_interval(n: int = 1) -> Column:
    """``n`` slots of 15 minutes as a day-time interval."""
    return F.expr(f"INTERVAL {n * SLOT_MINUTES} MINUTES")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_local(ts, tz) -> Column:
    """UTC wall-clock -> local wall-clock in ``tz`` (a zone-name column or literal)."""
    return F.convert_timezone(F.lit("UTC"), _tz(tz), col(ts))


def to_utc(local_ts, tz) -> Column:
    """Local wall-clock in ``tz`` -> UTC wall-clock."""
    return F.convert_timezone(_tz(tz), F.lit("UTC"), col(local_ts))


def _tz(tz) -> Column:
    return tz if isinstance(tz, Column) else F.col(tz)


def easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday of ``year`` (anonymous Gregorian computus)."""
    y = year.cast("int")
    a = y % 19
    b = F.floor(y / 100).cast("int")
    c = y % 100
    d = F.floor(b / 4).cast("int")
    e = b % 4
    f = F.floor((b + 8) / 25).cast("int")
    g = F.floor((b - f + 1) / 3).cast("int")
    h = (a * 19 + b - d - g + 15) % 30
    i = F.floor(c / 4).cast("int")
    k = c % 4
    l_ = (F.lit(32) + e * 2 + i * 2 - h - k) % 7
    m = F.floor((a + h * 11 + l_ * 22) / 451).cast("int")
    month = F.floor((h + l_ - m * 7 + 114) / 31).cast("int")
    day = (h + l_ - m * 7 + 114) % 31 + 1
    return F.make_date(y, month, day)


# German nationwide public holidays: fixed dates as (month, day) and movable
# feasts as day offsets from Easter Sunday (Good Friday, Easter Monday,
# Ascension, Whit Monday).
FIXED_HOLIDAYS = [(1, 1), (5, 1), (10, 3), (12, 25), (12, 26)]
EASTER_OFFSETS = [-2, 1, 39, 50]


def is_holiday(local_date: Column) -> Column:
    """1 on a German nationwide holiday, else 0 (pure expression, no lookup table)."""
    md = F.month(local_date) * 100 + F.dayofmonth(local_date)
    fixed = md.isin([m * 100 + d for m, d in FIXED_HOLIDAYS])
    off = F.datediff(local_date, easter_sunday(F.year(local_date)))
    return (fixed | off.isin(EASTER_OFFSETS)).cast("int")


def calendar_columns(local_ts: Column) -> dict[str, Column]:
    """Local hour, minute, day of week (Monday is 0) and month."""
    return {
        "hour": F.hour(local_ts).cast("int"),
        "minute": F.minute(local_ts).cast("int"),
        "day_of_week": F.weekday(local_ts).cast("int"),
        "month": F.month(local_ts).cast("int"),
    }


def regime_flags(local_ts: Column, cutover: str, peak_hours: tuple[int, int]) -> dict[str, Column]:
    """``is_15min_era`` from the local cutover on; ``is_peak_solar_window`` for local hours lo..hi (to hi:45)."""
    lo, hi = peak_hours
    return {
        "is_15min_era": (local_ts >= F.lit(cutover).cast("timestamp_ntz")).cast("int"),
        "is_peak_solar_window": F.hour(local_ts).between(lo, hi).cast("int"),
    }


def hhmm(ts: Column) -> Column:
    return F.date_format(ts, "HH:mm")


def delivery_block(local_ts: Column) -> Column:
    """Label of the local slot starting 24 hours after ``local_ts``: 'HH:mm - HH:mm'.

    ``local_ts`` must already be the local time of ``ts + 24 hours``.
    """
    return F.concat(hhmm(local_ts), F.lit(" - "), hhmm(local_ts + slot_interval()))


def fmt(x: Column, decimals: int) -> Column:
    """Fixed-point text of a double, rounded from its exact binary value, ties to even.

    ``format_number`` rounds the exact value (as C's printf does); the grouping
    commas it adds are removed.
    """
    return F.regexp_replace(F.format_number(x, decimals), ",", "")


def seconds_between(start, end) -> Column:
    return F.timestamp_diff("SECOND", col(start), col(end))


def add_seconds(ts, secs) -> Column:
    return F.timestamp_add("SECOND", col(secs) if isinstance(secs, str) else secs, col(ts))
