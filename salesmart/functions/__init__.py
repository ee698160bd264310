"""Column expressions shared by the marts and reports."""

from salesmart.functions.dates import (
    DAY_NAMES,
    age_years,
    as_of_column,
    date_to_yyyymmdd,
    day_name,
    day_of_week,
    days_between,
    is_valid_yyyymmdd,
    month_name,
    yyyymmdd_to_date,
)
from salesmart.functions.labels import (
    age_group_4,
    age_group_5,
    buyer_type,
    product_status,
    season,
    spend_tier_inclusive,
    spend_tier_strict,
)
from salesmart.functions.numeric import as_money, exact_ratio, truncating_div

__all__ = [
    "DAY_NAMES",
    "age_group_4",
    "age_group_5",
    "age_years",
    "as_money",
    "as_of_column",
    "buyer_type",
    "date_to_yyyymmdd",
    "day_name",
    "day_of_week",
    "days_between",
    "exact_ratio",
    "is_valid_yyyymmdd",
    "month_name",
    "product_status",
    "season",
    "spend_tier_inclusive",
    "spend_tier_strict",
    "truncating_div",
    "yyyymmdd_to_date",
]
