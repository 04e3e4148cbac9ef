"""Exact rounding helpers.

Means and ratios in the marts are computed exactly from integer numerators
and denominators, then rounded half away from zero.  Rounding a double
directly would depend on its binary representation (1.005 is just below
1.005), so the integer form is used everywhere a result is published.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NANO = 10**9


def round_ratio(num: Column, den: Column, places: int = 2) -> Column:
    """round(num / den, places), half away from zero, as a double.

    ``num`` and ``den`` are integral (bigint or decimal(38,0)); a zero or null
    denominator gives null.
    """
    scale = 10**places
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    whole, part = F.abs(n) * F.lit(2 * scale) + d, d * F.lit(2)
    # Without its remainder, the quotient is a whole number, which no rounding of decimals can change.
    q = F.round((whole - whole % part) / part, 0)
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(
        (F.signum(n) * q).cast("double") / F.lit(float(scale))
    )


def nano_units(value: Column) -> Column:
    """A double taken to 9 decimals (half away from zero), as an integer count of 1e-9."""
    return (value.cast("decimal(38,9)") * F.lit(NANO)).cast("decimal(38,0)")


def round_decimal9(value: Column, places: int = 2) -> Column:
    """A double taken to 9 decimals, then rounded half away from zero to ``places``."""
    return F.round(value.cast("decimal(38,9)"), places).cast("double")
