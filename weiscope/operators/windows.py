"""Time windows around protocol forks.

A fork window is the open interval between midnight of (fork date - days) and
midnight of (fork date + days), both ends excluded, with midnight taken in a
fixed zone.  The bounds are computed once on the driver and enter the plan as
literals, so the disjunction of ranges reaches the Parquet scan as a pushed
filter and no range join (a nested loop) is needed.
"""

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from weiscope.functions.calendar import midnight_epoch, parse_utc_offset


class Fork(NamedTuple):
    """A protocol fork: the date of its block and its name."""

    date: dt.date
    name: str


# Default forks: the Tangerine Whistle and Byzantium upgrades of the chain.
DEFAULT_FORKS = (
    Fork(dt.date(2016, 10, 18), "Tangerine whistle"),
    Fork(dt.date(2017, 10, 16), "Byzantium"),
)


def _bounds(fork: Fork, days: int, zone: str) -> tuple[int, int]:
    offset = parse_utc_offset(zone)
    lo = midnight_epoch(fork.date - dt.timedelta(days=days), offset)
    hi = midnight_epoch(fork.date + dt.timedelta(days=days), offset)
    return lo, hi


def _as_forks(forks) -> list[Fork]:
    return [f if isinstance(f, Fork) else Fork(*f) for f in forks]


def in_any_window(ts: Column, forks=DEFAULT_FORKS, days: int = 7, zone: str = "UTC") -> Column:
    """True when `ts` (epoch seconds) lies strictly inside some fork window."""
    cond = F.lit(False)
    for fork in _as_forks(forks):
        lo, hi = _bounds(fork, days, zone)
        cond = cond | ((ts > lo) & (ts < hi))
    return cond


def fork_label(ts: Column, forks=DEFAULT_FORKS, days: int = 7, zone: str = "UTC") -> Column:
    """Name of the fork whose window holds `ts`; where windows overlap, the fork
    listed last wins.  Null outside every window."""
    label = None
    for fork in _as_forks(forks):
        lo, hi = _bounds(fork, days, zone)
        hit = (ts > lo) & (ts < hi)
        # Later forks are applied on top, so they take precedence.
        label = F.when(hit, F.lit(fork.name)) if label is None else F.when(hit, F.lit(fork.name)).otherwise(label)
    return label if label is not None else F.lit(None).cast("string")
