"""Banding and labelling rules used by the reporting marts.

Band schemes are plain data: a list of ``(bound, label)`` pairs tried in
order, and a fallback label that also catches NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands of the customer dashboard: upper bound (exclusive) and label.
AGE_BANDS_5 = ([(25, "18-24"), (35, "25-34"), (45, "35-44"), (55, "45-54")], "55+")
# Age bands of the customer segments view: upper bound (exclusive) and label.
AGE_BANDS_4 = ([(30, "18-29"), (40, "30-39"), (50, "40-49")], "50+")

# Spend tiers of the customer dashboard: spend strictly above the bound.
SPEND_TIERS_STRICT = ([(100000, "VIP"), (50000, "Premium"), (20000, "Regular")], "Standard")
# Spend tiers of the customer segments view: spend at least the bound.
SPEND_TIERS_INCLUSIVE = (
    [(100000, "VIP"), (50000, "Premium"), (20000, "Regular"), (5000, "Standard")],
    "New/Low",
)

# Buyer type of a sales line: quantity strictly above the bound.
BUYER_TYPES = ([(5, "Bulk Buyer"), (2, "Regular Buyer")], "Single Buyer")

# Meteorological seasons by month number.
SEASONS = [
    ([12, 1, 2], "Winter"),
    ([3, 4, 5], "Spring"),
    ([6, 7, 8], "Summer"),
    ([9, 10, 11], "Autumn"),
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _band(value: Column, scheme, test) -> Column:
    bands, fallback = scheme
    expr = None
    for bound, label in bands:
        cond = test(value, bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(fallback)


def band_below(value, scheme) -> Column:
    """First label whose bound the value is below; NULL takes the fallback."""
    return _band(_col(value), scheme, lambda v, b: v < b)


def band_above(value, scheme) -> Column:
    """First label whose bound the value is strictly above."""
    return _band(_col(value), scheme, lambda v, b: v > b)


def band_at_least(value, scheme) -> Column:
    """First label whose bound the value reaches."""
    return _band(_col(value), scheme, lambda v, b: v >= b)


def age_group_5(age) -> Column:
    return band_below(age, AGE_BANDS_5)


def age_group_4(age) -> Column:
    return band_below(age, AGE_BANDS_4)


def spend_tier_strict(spend) -> Column:
    return band_above(spend, SPEND_TIERS_STRICT)


def spend_tier_inclusive(spend) -> Column:
    return band_at_least(spend, SPEND_TIERS_INCLUSIVE)


def buyer_type(quantity) -> Column:
    return band_above(quantity, BUYER_TYPES)


def season(month) -> Column:
    """Season of a month number; NULL stays NULL."""
    month = _col(month)
    expr = None
    for months, label in SEASONS:
        cond = month.isin(*months)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def product_status(start_ts, end_ts, as_of: Column) -> Column:
    """Lifecycle state of a product version at the reference date's midnight.

    Ended before midnight: ``Discontinued``; otherwise started after midnight:
    ``Not Started``; otherwise ``Active``.  A NULL timestamp satisfies neither
    comparison.
    """
    midnight = as_of.cast("timestamp_ntz")
    return (
        F.when(_col(end_ts) < midnight, "Discontinued")
        .when(_col(start_ts) > midnight, "Not Started")
        .otherwise("Active")
    )
