"""Column expressions: null handling and zone-less time arithmetic.

Time is kept as ``TIMESTAMP_NTZ``. Bins and hours are computed from microseconds since the
epoch, so they never depend on the session time zone or daylight saving.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def nan_to_null(c) -> Column:
    """NaN readings mean 'no value'; make them SQL nulls."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def micros(ts) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", epoch(), col(ts))


def from_micros(us) -> Column:
    return F.timestamp_add("MICROSECOND", col(us), epoch())


def seconds_between(start, end) -> Column:
    return (micros(end) - micros(start)) / F.lit(float(MICROS_PER_SECOND))


def floor_micros(us, width_us: int) -> Column:
    """Start of the bin of ``width_us`` microseconds holding ``us``; bins restart at midnight."""
    us = col(us)
    if MICROS_PER_DAY % width_us == 0:
        return us - F.pmod(us, F.lit(width_us))
    return us - F.pmod(F.pmod(us, F.lit(MICROS_PER_DAY)), F.lit(width_us))


def bin_start(ts, minutes: int) -> Column:
    """Left-closed bin of ``minutes`` length holding ``ts``, labelled by its start."""
    return from_micros(floor_micros(micros(ts), minutes * MICROS_PER_MINUTE))


def hour_start(ts) -> Column:
    return from_micros(floor_micros(micros(ts), MICROS_PER_HOUR))


def bin_grid(first_ts, last_ts, minutes: int) -> Column:
    """Array of all bin starts from the bin of ``first_ts`` to that of ``last_ts``."""
    width = minutes * MICROS_PER_MINUTE
    lo = floor_micros(micros(first_ts), width)
    hi = floor_micros(micros(last_ts), width)
    if MICROS_PER_DAY % width == 0:
        steps = F.sequence(lo, hi, F.lit(width))
    else:
        day_lo = lo - F.pmod(lo, F.lit(MICROS_PER_DAY))
        day_hi = hi - F.pmod(hi, F.lit(MICROS_PER_DAY))
        offsets = F.sequence(F.lit(0), F.lit(((MICROS_PER_DAY - 1) // width) * width), F.lit(width))
        days = F.sequence(day_lo, day_hi, F.lit(MICROS_PER_DAY))
        steps = F.filter(
            F.flatten(F.transform(days, lambda d: F.transform(offsets, lambda o: d + o))),
            lambda s: (s >= lo) & (s <= hi),
        )
    return F.transform(steps, lambda s: F.timestamp_add("MICROSECOND", s, epoch()))


def close(a, b, tolerance: float) -> Column:
    """Both non-null and within ``tolerance`` of each other."""
    return col(a).isNotNull() & col(b).isNotNull() & (F.abs(col(a) - col(b)) <= F.lit(tolerance))


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a datetime or ISO text, independent of any time zone."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
