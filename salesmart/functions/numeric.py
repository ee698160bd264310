"""Exact arithmetic helpers.

Money and counts are whole numbers.  Means and ratios are computed exactly in
decimal and rounded half away from zero; integer division truncates toward
zero, as the warehouse's reports define it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_ratio(numerator, denominator, places: int = 2) -> Column:
    """``numerator / denominator`` exactly, rounded half away from zero.

    Both sides are whole numbers.  Casting to ``decimal(20,0)`` keeps 18
    fractional digits in the quotient, so rounding to 1 or 2 places is exact.
    A zero or NULL denominator gives NULL.
    """
    num = _col(numerator).cast("decimal(20,0)")
    den = _col(denominator).cast("decimal(20,0)")
    return F.round(F.try_divide(num, den), places).cast(f"decimal(38,{places})")


def truncating_div(numerator, denominator) -> Column:
    """Integer division truncated toward zero; NULL when the divisor is 0."""
    den = F.nullif(_col(denominator), F.lit(0))
    return F.call_function("div", _col(numerator), den)


def as_money(c, places: int = 2) -> Column:
    """A whole-number amount at a fixed decimal scale."""
    return _col(c).cast(f"decimal(38,{places})")
