"""Exact rounding of ratios.

Averages and shares are ratios of exact integers or decimals. Rounding them
with integer arithmetic avoids the double rounding of decimal division and
the representation error of doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WHOLE = T.DecimalType(38, 0)


def to_cents(money: Column) -> Column:
    """A money amount with two decimals as a whole number of cents."""
    return (money * F.lit(100)).cast(_WHOLE)


def _floor_div(a: Column, b: Column) -> Column:
    # a and b are non-negative whole decimals; a - a mod b divides exactly.
    return ((a - F.pmod(a, b)) / b).cast(_WHOLE)


def ratio_half_up(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded to ``places`` decimals, halves away from zero.

    ``num`` and ``den`` must hold whole numbers. Null when ``den`` is 0 or null.
    """
    n = num.cast(_WHOLE)
    d = den.cast(_WHOLE)
    scale = 10**places
    q = _floor_div(F.abs(n) * F.lit(2 * scale) + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d == 0, F.lit(None)).otherwise(signed.cast(T.DoubleType()) / F.lit(float(scale)))


def ratio_half_even(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded to ``places`` decimals, halves to the even digit.

    ``num`` and ``den`` must hold whole numbers. Null when ``den`` is 0 or null.
    """
    n = num.cast(_WHOLE)
    d = den.cast(_WHOLE)
    scale = 10**places
    a = F.abs(n) * F.lit(scale)
    b = F.abs(d)
    q = _floor_div(a, b)
    twice_rem = (a - q * b) * F.lit(2)
    up = (twice_rem > b) | ((twice_rem == b) & (F.pmod(q, F.lit(2)) == 1))
    rounded = F.when(up, q + F.lit(1)).otherwise(q)
    signed = F.when((n < 0) != (d < 0), -rounded).otherwise(rounded)
    return F.when(d == 0, F.lit(None)).otherwise(signed.cast(T.DoubleType()) / F.lit(float(scale)))
