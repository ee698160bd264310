"""Sales lines with real dates and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import dates as D


def with_dates(sales: DataFrame, strict: bool = True) -> DataFrame:
    """Add real dates, calendar parts and shipping intervals to sales lines.

    Adds ``order_date``, ``ship_date``, ``due_date`` (from the ``yyyymmdd``
    integers; a non-NULL invalid value fails the job when ``strict``),
    ``order_year``, ``order_month``, ``order_quarter``, ``order_day_of_week``
    (Sunday is 0), ``days_to_ship`` (ship minus order, negative when shipped
    before ordered) and ``days_until_due`` (due minus ship).  It is a narrow
    projection: no shuffle, and unused columns are pruned by the optimizer.
    """
    dated = sales.withColumns(
        {
            "order_date": D.yyyymmdd_to_date("sls_order_dt", strict),
            "ship_date": D.yyyymmdd_to_date("sls_ship_dt", strict),
            "due_date": D.yyyymmdd_to_date("sls_due_dt", strict),
        }
    )
    return dated.withColumns(
        {
            "order_year": F.year("order_date"),
            "order_month": F.month("order_date"),
            "order_quarter": F.quarter("order_date"),
            "order_day_of_week": D.day_of_week("order_date"),
            "days_to_ship": D.days_between("ship_date", "order_date"),
            "days_until_due": D.days_between("due_date", "ship_date"),
        }
    )


def with_order_date(sales: DataFrame, strict: bool = True) -> DataFrame:
    """Add only ``order_date`` (the cheap form used by most reports)."""
    return sales.withColumn("order_date", D.yyyymmdd_to_date("sls_order_dt", strict))


def wrong_date(*columns: str) -> Column:
    """The first value among ``yyyymmdd`` columns that names no real date; NULL if all do or are NULL."""
    return F.coalesce(*[F.when(F.col(x).isNotNull() & ~D.is_valid_yyyymmdd(x), F.col(x)) for x in columns])


def unless_wrong(value: Column, wrong: Column) -> Column:
    """``value``; the job fails where ``wrong`` holds a date found by :func:`wrong_date`."""
    message = F.concat(F.lit("invalid yyyymmdd date: "), wrong.cast("string"))
    return F.when(wrong.isNotNull(), F.raise_error(message)).otherwise(value)
