"""Calendar keys from epoch seconds.

Day and month keys are computed with integer epoch arithmetic, so they are UTC
whatever the session time zone is.  Epochs outside years 1 to 9999 give null
instead of raising under ANSI mode.
"""

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# First and last second of the proleptic Gregorian years 1 to 9999, UTC.
MIN_EPOCH = -62135596800
MAX_EPOCH = 253402300799


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """UTC calendar date of an epoch-seconds column."""
    ts = _col(ts)
    return F.when(
        ts.between(MIN_EPOCH, MAX_EPOCH),
        F.date_from_unix_date(F.floor(ts / SECONDS_PER_DAY).cast("int")),
    )


def utc_month(ts) -> Column:
    """UTC calendar month of an epoch-seconds column as a 'yyyy-MM' string."""
    return F.date_format(utc_day(ts), "yyyy-MM")


def utc_month_start(ts) -> Column:
    """First day of the UTC calendar month of an epoch-seconds column, as a date.

    Grouping on this date and formatting the 'yyyy-MM' label after aggregation
    is several times cheaper than formatting a string key for every row.
    """
    return F.trunc(utc_day(ts), "month")


def month_label(month_start) -> Column:
    """'yyyy-MM' label of a month-start date."""
    return F.date_format(_col(month_start), "yyyy-MM")


def month_labelled(plan):
    """Decorate a plan whose `month` column holds month-start dates so that it
    returns the 'yyyy-MM' label instead, computed after all aggregation."""

    @functools.wraps(plan)
    def labelled(*args, **kwargs) -> DataFrame:
        df = plan(*args, **kwargs)
        return df.withColumn("month", month_label("month"))

    return labelled


def midnight_epoch(day: dt.date, utc_offset_seconds: int = 0) -> int:
    """Epoch seconds of 00:00 local time on `day` in a fixed zone `utc_offset_seconds` east of UTC."""
    return (day - dt.date(1970, 1, 1)).days * SECONDS_PER_DAY - utc_offset_seconds


def parse_utc_offset(zone: str) -> int:
    """Seconds east of UTC for 'UTC', 'Z' or '+HH:MM' / '-HH:MM'."""
    if zone in ("UTC", "Z", "+00:00", "-00:00"):
        return 0
    sign = 1 if zone[0] == "+" else -1
    if zone[0] not in "+-" or len(zone) != 6 or zone[3] != ":":
        raise ValueError(f"expected 'UTC' or a fixed offset like '+01:00', got {zone!r}")
    return sign * (int(zone[1:3]) * 3600 + int(zone[4:6]) * 60)
