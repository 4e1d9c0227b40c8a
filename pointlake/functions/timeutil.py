"""UTC calendar arithmetic on integer epoch values.

Days, hours and minutes are derived with integer arithmetic, flooring for
negative times, so results never depend on the session time zone and
nanosecond times keep their exact value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NS_PER_US = 1000
US_PER_MINUTE = 60 * 1_000_000
US_PER_HOUR = 3600 * 1_000_000
US_PER_DAY = 86400 * 1_000_000
NS_PER_DAY = US_PER_DAY * NS_PER_US
NS_PER_HOUR = US_PER_HOUR * NS_PER_US


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding towards minus infinity."""
    quotient = F.call_function("div", value, F.lit(divisor))
    return quotient - F.when((value < 0) & (value % F.lit(divisor) != 0), F.lit(1)).otherwise(F.lit(0))


def floor_to(value: Column, unit: int) -> Column:
    """The largest multiple of ``unit`` not above ``value``."""
    return value - F.pmod(value, F.lit(unit))


def day_of_ns(time_ns: Column) -> Column:
    """UTC date of an epoch-nanosecond time."""
    return F.date_from_unix_date(floor_div(time_ns, NS_PER_DAY).cast("int"))


def ns_to_us(time_ns: Column) -> Column:
    """Epoch microseconds, flooring towards minus infinity."""
    return floor_div(time_ns, NS_PER_US)


def us_of(ts: Column) -> Column:
    """Epoch microseconds of a timestamp."""
    return F.unix_micros(ts)


def ns_of(ts: Column) -> Column:
    """Epoch nanoseconds of a timestamp."""
    return F.unix_micros(ts) * F.lit(NS_PER_US)


def day_of_ts(ts: Column) -> Column:
    """UTC date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), US_PER_DAY).cast("int"))


def truncate_ts(ts: Column, unit_us: int) -> Column:
    """A timestamp truncated to a UTC unit given in microseconds."""
    return F.timestamp_micros(floor_to(F.unix_micros(ts), unit_us))


def hour_of_ns(time_ns: Column) -> Column:
    """Start of the UTC hour holding an epoch-nanosecond time, as a timestamp."""
    return F.timestamp_micros(floor_to(ns_to_us(time_ns), US_PER_HOUR))
