"""Timestamp parsing and calendar parts on the UTC clock.

The session time zone is UTC (see ``wattgrid.session``), so ``hour(ts)`` and
``to_date(ts)`` are UTC values, as the feature definitions require.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattgrid import config

# Local time with an explicit UTC offset, e.g. 2021-10-31T02:30:00+02:00.
OFFSET_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_offset_time(col) -> Column:
    """Parse local time text with its offset into a UTC instant; null if malformed.

    Either 'T' or a space may separate date and time.
    """
    text = F.regexp_replace(_c(col), "T", " ")
    return F.try_to_timestamp(text, F.lit(OFFSET_FORMAT))


def utc_instant(text: str) -> Column:
    """A timestamp literal for a UTC clock time such as '2021-12-31 22:30:00'."""
    return F.to_timestamp(F.lit(text + "+00:00"), OFFSET_FORMAT)


def is_history(ts, cutoff: str = config.CUTOFF_UTC) -> Column:
    return _c(ts) <= utc_instant(cutoff)


def local_day(text_col) -> Column:
    """The calendar day written in a local time text (its first ten characters)."""
    return F.to_date(F.substring(_c(text_col), 1, 10))


def weekday(ts) -> Column:
    """Day of the week, Monday 1 .. Sunday 7."""
    return F.weekday(_c(ts)) + 1


def iso_week(ts) -> Column:
    return F.weekofyear(_c(ts))


def seasonal_key(ts, with_week: bool = True) -> dict[str, Column]:
    """Seasonal grouping key of an instant: ISO week, weekday, hour, minute."""
    key = {}
    if with_week:
        key["week"] = iso_week(ts)
    key.update({"day": weekday(ts), "hour": F.hour(_c(ts)), "minute": F.minute(_c(ts))})
    return key


def cyclic(col, period: float) -> Column:
    """sin(2*pi*x/period); sine only, so a period's two halves can share a value."""
    return F.sin(F.lit(2.0 * math.pi) * _c(col).cast("double") / F.lit(float(period)))


def calendar_columns(ts) -> dict[str, Column]:
    """Calendar parts, cyclic encodings and day flags of an instant."""
    ts = _c(ts)
    day = weekday(ts)
    month = F.month(ts)
    week = iso_week(ts)
    hour = F.hour(ts)
    return {
        "year": F.year(ts),
        "month": month,
        "day": day,
        "week": week,
        "hour": hour,
        "minute": F.minute(ts),
        "cyclic_hour": cyclic(hour, 24),
        "cyclic_day": cyclic(day, 7),
        "cyclic_week": cyclic(week, 52),
        "cyclic_month": cyclic(month, 12),
        "isSaturday": day == 6,
        "isSunday": day == 7,
        # November to April; a month rule, not the real daylight-saving dates.
        "heureHiver": (month >= 11) | (month <= 4),
    }


def on_slot_grid(ts, minutes: int = config.SLOT_MINUTES) -> Column:
    """True when an instant is on a slot boundary (minute multiple, zero seconds)."""
    ts = _c(ts)
    return ((F.minute(ts) % minutes) == 0) & (F.second(ts) == 0) & (
        F.date_trunc("second", ts) == ts
    )


def slot_floor(ts, minutes: int = config.SLOT_MINUTES) -> Column:
    """The instant rounded down to a multiple of ``minutes`` (UTC)."""
    seconds = F.unix_micros(_c(ts)) / F.lit(1_000_000)
    floored = F.floor(seconds / (minutes * 60)) * (minutes * 60)
    return F.timestamp_seconds(floored)


def whole_minutes_between(start, end) -> Column:
    """(end - start) in whole minutes, rounded down."""
    micros = F.unix_micros(_c(end)) - F.unix_micros(_c(start))
    return F.floor(micros / F.lit(60_000_000)).cast("bigint")
