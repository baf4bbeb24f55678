"""Calendar arithmetic with pandas-like semantics.

* ``days_between(a, b)`` floors the elapsed microseconds to whole 24-hour days,
  so 23:00 to 01:00 the next day is 0 and the reverse is -1.
* ``shift_months`` keeps the time of day and clips to the month end
  (31 May - 3 months = 28 Feb), unlike ``add_months`` which drops the time.
* ``whole_months(start, end)`` counts calendar months the way ``relativedelta``
  does: 31 Jan -> 28 Feb is one month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def as_timestamp(x) -> Column:
    """Zone-less or zoned input as a session-zone timestamp (the session is UTC)."""
    return _c(x).cast("timestamp")


def days_between(a, b) -> Column:
    """Whole 24-hour days from ``a`` to ``b`` (floor), null if either is null."""
    diff = F.unix_micros(as_timestamp(b)) - F.unix_micros(as_timestamp(a))
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("int")


def fractional_days(a, b) -> Column:
    """Elapsed days from ``a`` to ``b`` as a double."""
    diff = F.unix_micros(as_timestamp(b)) - F.unix_micros(as_timestamp(a))
    return diff / F.lit(float(MICROS_PER_DAY))


def shift_months(ts, months) -> Column:
    """``ts`` moved by ``months`` calendar months, keeping the time of day."""
    m = F.lit(months) if isinstance(months, int) else _c(months)
    return _c(ts) + F.make_interval(F.lit(0), m)


def whole_months(start, end) -> Column:
    """Whole calendar months from ``start`` to ``end``; negative when reversed."""
    s, e = as_timestamp(start), as_timestamp(end)
    raw = (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
    moved = s + F.make_interval(F.lit(0), raw)
    return (F.when((raw > 0) & (moved > e), raw - 1)
             .when((raw < 0) & (moved < e), raw + 1)
             .otherwise(raw)).cast("int")


def epoch_seconds(x) -> Column:
    """Epoch seconds as a UTC timestamp."""
    return F.timestamp_seconds(_c(x))


def to_epoch_seconds(x) -> Column:
    return F.unix_seconds(as_timestamp(x))
