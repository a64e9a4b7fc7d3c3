"""Time helpers that do not depend on the session time zone.

Days and tumbling rounds are computed from microseconds since the epoch with
integer arithmetic, so a ``sensor-day`` means the same UTC calendar date on any
cluster, whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding toward minus infinity, exact for any BIGINT.

    ``div`` truncates toward zero; subtracting the non-negative remainder first
    makes the quotient exact for negative values (times before 1970) too.
    """
    d = F.lit(divisor).cast("bigint")
    return F.call_function("div", value - F.pmod(value, d), d)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP column."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def utc_midnight(day: Column) -> Column:
    """The TIMESTAMP of midnight UTC that starts a DATE."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * F.lit(MICROS_PER_DAY))


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the tumbling window of ``seconds`` containing ``ts``, aligned to the epoch."""
    width = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(floor_div(F.unix_micros(ts), width) * F.lit(width))


def shift(ts: Column, seconds: int) -> Column:
    """``ts`` moved by a whole number of seconds."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(seconds * MICROS_PER_SECOND))


def delay_micros(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in microseconds (BIGINT)."""
    return F.unix_micros(later) - F.unix_micros(earlier)
