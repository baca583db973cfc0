"""Time columns: offsets since admission, epochs and time-of-day features.

Offsets are kept as ``LongType`` microseconds: exact, signed, and easy to
compare across engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.config import CDM_EPOCH, MICROS_PER_DAY, MICROS_PER_HOUR

# Microseconds in one unit of a numeric offset column.
UNIT_MICROS = {
    "ms": 1_000,
    "s": 1_000_000,
    "min": 60_000_000,
    "h": 3_600_000_000,
    "days": 86_400_000_000,
}


def offset_from_timestamp(event_time: Column, origin_time: Column) -> Column:
    """Microseconds from ``origin_time`` to ``event_time`` (negative if before)."""
    return F.timestamp_diff("MICROSECOND", origin_time, event_time)


def offset_from_number(offset: Column, unit: str) -> Column:
    """A numeric offset in ``unit`` (ms, s, min, h, days) as microseconds."""
    micros = UNIT_MICROS[unit]
    return F.round(offset.cast("double") * F.lit(float(micros))).cast("long")


def within_stay_window(time: Column, los_days: Column, lookback_days: float) -> Column:
    """``-lookback < time < los``, both strict; a NULL length of stay is false."""
    return (time > F.lit(-int(lookback_days * MICROS_PER_DAY))) & (
        time.cast("double") < los_days * F.lit(float(MICROS_PER_DAY))
    )


def from_epoch(offset_micros: Column, epoch=CDM_EPOCH) -> Column:
    """The fixed CDM epoch plus an offset in microseconds, as a timestamp."""
    return F.timestamp_add("MICROSECOND", offset_micros, F.lit(epoch).cast("timestamp_ntz"))


def hour_of_day_fraction(intime: Column, offset_hours: Column, with_seconds: bool) -> Column:
    """``((admission clock hour + offset hours) mod 24) / 24``, in [0, 1)."""
    h0 = F.hour(intime) + F.minute(intime) / F.lit(60.0)
    if with_seconds:
        h0 = h0 + F.second(intime) / F.lit(3600.0)
    return F.pmod(h0 + offset_hours, F.lit(24.0)) / F.lit(24.0)


def whole_hours(offset_micros: Column) -> Column:
    """Whole hours since admission, floored (also for negative offsets)."""
    return F.floor(offset_micros / F.lit(MICROS_PER_HOUR)).cast("long")
