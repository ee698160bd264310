"""Validation of sales-extract lines before they are merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart import schemas as S
from salesmart.functions.dates import is_valid_yyyymmdd

# Reject reasons, in the order they are tested; a line gets the first that applies.
REJECT_REASONS = [
    "missing_order_number",
    "missing_product",
    "invalid_order_date",
    "invalid_ship_date",
    "invalid_due_date",
    "negative_quantity",
]


def reject_reason() -> Column:
    """The first rule a sales line breaks, or NULL for a loadable line."""
    c = F.col
    rules = [
        c("sls_ord_num").isNull(),
        c("sls_prd_key").isNull(),
        c("sls_order_dt").isNull() | ~is_valid_yyyymmdd("sls_order_dt"),
        c("sls_ship_dt").isNotNull() & ~is_valid_yyyymmdd("sls_ship_dt"),
        c("sls_due_dt").isNotNull() & ~is_valid_yyyymmdd("sls_due_dt"),
        c("sls_quantity") < 0,
    ]
    expr = None
    for rule, reason in zip(rules, REJECT_REASONS):
        # A NULL comparison (such as a NULL quantity) breaks no rule.
        cond = F.coalesce(rule, F.lit(False))
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr


def judge(lines: DataFrame) -> DataFrame:
    """Sales lines with a ``reject_reason`` column (NULL when valid)."""
    return lines.select(*S.SALES_COLUMNS, reject_reason().alias("reject_reason"))


def rejected(lines: DataFrame) -> DataFrame:
    """Lines that cannot be loaded, each once per occurrence, with the reason."""
    return judge(lines).where(F.col("reject_reason").isNotNull())


def accepted(lines: DataFrame) -> DataFrame:
    """Lines that pass every rule, with the nine sales columns."""
    return judge(lines).where(F.col("reject_reason").isNull()).select(*S.SALES_COLUMNS)
