"""Calendar fields, holidays and demand seasonality."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    dayofyear,
    lit,
    pmod,
    sin,
    timestamp_seconds,
    unix_seconds,
    weekday,
    when,
)

# Shopping holidays that fall on the same (month, day) every year.
HOLIDAYS = (
    (1, 1),
    (2, 14),
    (7, 4),
    (10, 31),
    (11, 25),
    (11, 26),
    (12, 25),
    (12, 26),
    (12, 31),
)
DAYS_PER_YEAR = 365
SATURDAY = 5


def day_of_year(date: Column) -> Column:
    return dayofyear(date).cast("long")


def day_of_week(date: Column) -> Column:
    """Return the day of the week, from Monday (0) to Sunday (6)."""
    return weekday(date).cast("long")


def is_holiday(date: Column) -> Column:
    return (F.month(date) * 100 + dayofmonth(date)).isin(
        [month * 100 + day for month, day in HOLIDAYS]
    )


def utc_hour(moment: Column) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    epoch_seconds = unix_seconds(moment)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(3600)))


def trend_factor(day_index: Column, slope: Column | float) -> Column:
    """Return a linear trend that starts at 1 and grows by ``slope`` per year."""
    return 1 + day_index * slope / DAYS_PER_YEAR


def yearly_factor(date: Column, amplitude: Column | float) -> Column:
    """Return yearly seasonality: a sinusoid peaking in midsummer plus a weaker semiannual harmonic."""
    angle = dayofyear(date) * (2 * math.pi) / DAYS_PER_YEAR
    return (0.5 * sin(angle - math.pi / 2) + 0.3 * sin(2 * angle)) * amplitude


def weekend_factor(date: Column, effect: Column | float) -> Column:
    return when(weekday(date) >= SATURDAY, effect).otherwise(0.0)
