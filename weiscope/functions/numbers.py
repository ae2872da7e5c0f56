"""Number parsing and exact arithmetic.

Spark's casts are lenient ('1.5' casts to decimal 2, full-width digits parse), so
text is first checked against a strict integer pattern and only then cast with
try_cast, which turns out-of-range values into null.  Means of wide amounts are
computed from an exact DECIMAL(38,0) sum; only the final quotient is a double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from weiscope.schemas import WEI

# An optional sign and ASCII digits, optionally padded by spaces.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_long(text) -> Column:
    """Strict integer text to bigint; anything else, or out of range, is null."""
    text = _col(text)
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast("bigint"))


def parse_wei(text, max_digits: int | None = None) -> Column:
    """Strict integer text to DECIMAL(38,0); anything else, or beyond 38 digits, is null.

    With `max_digits`, text holding more digits than that is null as well, even
    when leading zeros would let the value fit.
    """
    text = _col(text)
    pattern = INTEGER_TEXT if max_digits is None else rf"^ *[+-]?[0-9]{{1,{max_digits}}} *\z"
    return F.when(text.rlike(pattern), F.trim(text).try_cast(WEI))


def parse_flag(text) -> Column:
    """'true' / 'false' in any letter case to a boolean, otherwise null."""
    low = F.lower(_col(text))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def wide(c) -> Column:
    """Widen an integer column to DECIMAL(38,0) so that sums cannot overflow."""
    return _col(c).cast(WEI)


# Bits per limb of `exact_sum`: each limb sum stays within a long for up to
# 2**(63 - 21) rows per group (about 4 * 10**12).
_LIMB_BITS = 21
_LIMB_MASK = (1 << _LIMB_BITS) - 1


def exact_sum(c) -> Column:
    """Exact sum of a bigint column as DECIMAL(38,0) (null when there are no values).

    The value is cut into three 21-bit limbs (the top one keeps the sign), each
    limb is summed as a long, and the sums are recombined in decimal.  This is
    exact for totals far beyond 64 bits and several times faster than summing a
    DECIMAL(38,0) column, whose additions run on arbitrary-precision numbers.
    """
    # Shifts of a 32-bit int would wrap at 32 bits; widen first.
    c = _col(c).cast("bigint")
    top = F.sum(F.shiftright(c, 2 * _LIMB_BITS)).cast(WEI)
    mid = F.sum(F.shiftright(c, _LIMB_BITS).bitwiseAND(F.lit(_LIMB_MASK))).cast(WEI)
    low = F.sum(c.bitwiseAND(F.lit(_LIMB_MASK))).cast(WEI)
    return top * F.lit(1 << (2 * _LIMB_BITS)) + mid * F.lit(1 << _LIMB_BITS) + low


def floor_div(numerator, denominator) -> Column:
    """Exact floor(numerator / denominator) for integer or DECIMAL(38,0) operands.

    Decimal division keeps only six fractional digits and rounds, which can lift
    a quotient such as 29999999/30000000 to 1; subtracting the positive remainder
    first makes the integral division exact.
    """
    n, d = wide(numerator), _col(denominator)
    return ((n - F.pmod(n, d)) / d).cast("bigint")


def exact_mean(total, count) -> Column:
    """Exact sum divided by a count, as a double; null when the count is 0."""
    return F.when(_col(count) > 0, _col(total).cast("double") / _col(count))
