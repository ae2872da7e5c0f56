"""Splitting raw comma-separated export lines.

Transaction, block and contract exports are plain comma-separated text without
quoting: a line is split on every comma and empty fields count.  The scam list
is CSV with optional double quotes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma followed by an even number of double quotes up to the end of the line,
# that is a comma outside any quoted field.
_COMMA_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(_col(line), "\r\\z", "")


def split_fields(text) -> Column:
    """Split on every comma, keeping empty fields (an empty line gives one field)."""
    return F.split(_col(text), ",", -1)


def drop_bom(field) -> Column:
    """Drop a leading byte-order mark."""
    return F.regexp_replace(_col(field), "^\ufeff", "")


def split_quoted(text) -> Column:
    """Split on commas outside double-quoted fields."""
    return F.split(_col(text), _COMMA_OUTSIDE_QUOTES, -1)


def unquote(field) -> Column:
    """Strip the quotes of a field wholly enclosed in double quotes; a doubled
    quote inside it stands for one quote.  Other fields stay verbatim."""
    field = _col(field)
    return F.when(
        field.rlike(r'^".*"$') & (F.length(field) >= 2),
        F.regexp_replace(F.regexp_extract(field, r'^"(.*)"$', 1), '""', '"'),
    ).otherwise(field)
