"""Time differences and exact decimal rounding.

Averages that are reported rounded are computed from sums of whole numbers, so
a result doesn't depend on how rows were partitioned or summed, and rounding
is half away from zero on the exact value (no double rounding).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICRO = 1_000_000


def minute_field_wait(pickup: Column, order_time: Column) -> Column:
    """Signed minutes field (-59..59) of pickup minus order time: 75.5 min gives 15."""
    return F.extract(F.lit("MINUTE"), pickup - order_time).cast("int")


def seconds_of(time: Column) -> Column:
    """Whole seconds of a local time since the start of 1970, whatever the session's time zone."""
    return F.unix_date(F.to_date(time)).cast("long") * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def elapsed_minutes_floor(start: Column, end: Column) -> Column:
    """Whole minutes from start to end, floored toward minus infinity."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return int_div_floor(micros, F.lit(60 * MICRO))


def exact_decimal(value: Column) -> Column:
    """The decimal number that a parsed quantity was written as, up to ten decimals and 10**20.

    A double gives back the digits it was read from. NULL beyond these bounds.
    """
    return F.when(F.abs(value) < 1e20, value.cast("decimal(30,10)"))


def _is_plain(value: Column) -> Column:
    """Whether a quantity has at most six decimals and is below a million million."""
    return (value < 1e12) & (value.cast("decimal(38,6)").cast("double") == value)


def hundredths(distance: Column, duration: Column, factor: int, divisor: int) -> Column:
    """distance * factor / (duration * divisor) in whole hundredths, rounded half up, as a double.

    The ratio is taken from the exact decimal values, and whole units are split off by a remainder,
    so that nothing is rounded twice. Only quantities that :func:`exact_decimal` can't hold, such as
    a mistyped distance of thirty digits, are divided as doubles; those too are rounded half up.
    NULL when either is NULL or the duration is 0.
    """
    far, long = exact_decimal(distance), exact_decimal(duration)
    exact = (far.cast("double") == distance) & (long.cast("double") == duration) & (duration >= 1e-6)
    whole, part = (far * (200 * factor)).cast("decimal(36,10)"), (long * (2 * divisor)).cast("decimal(36,10)")
    doubled = whole + (long * divisor).cast("decimal(36,10)")
    units = ((doubled - doubled % part).cast("double") / part.cast("double"))
    ratio = distance / duration * (100.0 * factor / divisor)
    # From 10**15 on, a double is about as coarse as a whole unit.
    rounded = F.when(ratio < 1e15, F.floor(ratio + 0.5).cast("double")).otherwise(ratio)
    return F.when(duration > 0, F.when(exact, F.rint(units)).otherwise(rounded))


def mean_of_hundredths(total: Column, count: Column) -> Column:
    """Mean of whole hundredths, rounded half up to a whole one and given in units."""
    rounded = F.when(total < 1e15, F.floor((total * 2 + count) / (count * 2)).cast("double")).otherwise(total / count)
    return F.when(count > 0, rounded / 100.0)


def exact_sums(value: Column) -> tuple[Column, Column]:
    """Aggregates of a quantity: the sum of its ordinary values in exact millionths, and the sum of the others."""
    plain = _is_plain(value)
    return (F.sum(F.when(plain, (value.cast("decimal(38,6)") * MICRO).cast("decimal(38,0)"))),
            F.sum(F.when(~plain, value)))


def _millionths(value: Column) -> Column:
    exact, rest = exact_sums(value)
    return F.coalesce(exact.cast("double"), F.lit(0.0)) + F.coalesce(rest * MICRO, F.lit(0.0))


def total(value: Column) -> Column:
    """Aggregate: the sum of a quantity as the nearest double; NULL without any value."""
    return F.when(F.count(value) > 0, _millionths(value) / float(MICRO))


def mean(value: Column) -> Column:
    """Aggregate: the unrounded mean of a quantity as the nearest double; NULL without any value."""
    return F.when(F.count(value) > 0, _millionths(value) / (F.count(value).cast("double") * MICRO))


def int_div_floor(num: Column, den: Column) -> Column:
    """Exact floor division of integers (den > 0), avoiding double precision loss."""
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    return ((n - F.pmod(n, d)) / d).cast("long")


def ratio_half_up_units(num: Column, den: Column, scale: int = 2) -> Column:
    """round(num / den, scale) half away from zero, as a whole number of 10**-scale units.

    ``num`` and ``den`` are integer columns; NULL or zero ``den`` gives NULL.
    """
    factor = 10 ** scale
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    magnitude = int_div_floor(F.abs(n) * (2 * factor) + d, d * 2)
    return F.when(d > 0, F.when(n < 0, -magnitude).otherwise(magnitude))


def units_to_double(units: Column, scale: int = 2) -> Column:
    return units.cast("double") / float(10 ** scale)


def mean_half_up(total: Column, count: Column, scale: int = 2) -> Column:
    """Mean of integers from their exact sum and count, rounded half up, as a double."""
    return units_to_double(ratio_half_up_units(total, count, scale), scale)
