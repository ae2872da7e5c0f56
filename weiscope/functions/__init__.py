"""Column expressions shared by the jobs.  All are Spark built-ins, so they stay
inside whole-stage code generation and never cross into Python."""

from weiscope.functions.calendar import (
    midnight_epoch,
    month_label,
    month_labelled,
    utc_day,
    utc_month,
    utc_month_start,
)
from weiscope.functions.numbers import (
    exact_mean,
    exact_sum,
    floor_div,
    parse_flag,
    parse_long,
    parse_wei,
    wide,
)
from weiscope.functions.lines import (
    drop_bom,
    split_fields,
    split_quoted,
    strip_cr,
    unquote,
)

__all__ = [
    "drop_bom",
    "exact_mean",
    "exact_sum",
    "floor_div",
    "midnight_epoch",
    "month_label",
    "month_labelled",
    "parse_flag",
    "parse_long",
    "parse_wei",
    "split_fields",
    "split_quoted",
    "strip_cr",
    "unquote",
    "utc_day",
    "utc_month",
    "utc_month_start",
    "wide",
]
