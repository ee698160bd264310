"""Calendar reports: weekdays, seasons, shipping speed, moving averages, order values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import dates as D
from salesmart.functions import labels as L
from salesmart.functions.numeric import exact_ratio
from salesmart.operators.dates import with_dates, with_order_date
from salesmart.plans.products import calendar_yoy_by_line

c = F.col


def _line_totals():
    return [
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("sls_ord_num").alias("orders"),
        F.sum("sls_sales").alias("total_revenue"),
    ]


def sales_by_weekday(sales: DataFrame) -> DataFrame:
    """Sales per weekday of the order date, Sunday as 0, with English names."""
    dow = D.day_of_week("order_date")
    return (
        with_order_date(sales)
        .groupBy(dow.alias("day_of_week"))
        .agg(*_line_totals())
        .select("day_of_week", D.day_name("day_of_week").alias("day_name"), "lines", "orders", "total_revenue")
    )


def sales_by_season(sales: DataFrame) -> DataFrame:
    """Sales per calendar year and meteorological season of the order date."""
    dated = with_order_date(sales)
    return dated.groupBy(
        F.year("order_date").alias("order_year"), L.season(F.month("order_date")).alias("season")
    ).agg(*_line_totals())


def shipping_speed_by_month(sales: DataFrame) -> DataFrame:
    """Fast, slow and unshipped lines and mean fulfilment days per order month."""
    dated = with_dates(sales)
    return dated.groupBy("order_year", "order_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(c("days_to_ship") <= 2).alias("fast_lines"),
        F.count_if(c("days_to_ship") > 5).alias("slow_lines"),
        F.count_if(c("ship_date").isNull()).alias("unshipped_lines"),
        exact_ratio(F.sum("days_to_ship"), F.count("days_to_ship"), 1).alias("avg_days_to_ship"),
        exact_ratio(F.sum("days_until_due"), F.count("days_until_due"), 1).alias("avg_days_until_due"),
    )


def moving_avg_daily_revenue(sales: DataFrame) -> DataFrame:
    """Daily revenue with its trailing seven-calendar-day average.

    Days without sales count as 0 in the average.  The window runs over one
    row per calendar day, so its single partition stays small at any scale.
    """
    daily = (
        with_order_date(sales)
        .where(c("order_date").isNotNull())
        .groupBy(c("order_date").alias("sales_date"))
        .agg(F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("day_revenue"))
    )
    day_number = F.datediff("sales_date", F.lit("1970-01-01").cast("date"))
    w = Window.orderBy(day_number).rangeBetween(-6, 0)
    return daily.select(
        "sales_date",
        "day_revenue",
        exact_ratio(F.sum("day_revenue").over(w), F.lit(7), 2).alias("avg_7d"),
    )


def order_values(sales: DataFrame) -> DataFrame:
    """One row per order: its total and the month of its earliest order date."""
    dated = with_order_date(sales).where(c("sls_ord_num").isNotNull())
    orders = dated.groupBy("sls_ord_num").agg(
        F.sum("sls_sales").alias("order_value"), F.min("order_date").alias("first_date")
    )
    return orders.where(c("order_value").isNotNull() & c("first_date").isNotNull()).select(
        "sls_ord_num",
        F.year("first_date").alias("order_year"),
        F.month("first_date").alias("order_month"),
        "order_value",
    )


def median_order_value_by_month(sales: DataFrame) -> DataFrame:
    """Exact median order value per month.

    Orders are first counted per (month, value); a running count over the
    distinct values of each month then finds the one or two middle values.
    The shuffle and the window carry distinct values rather than orders, so a
    busy month does not put every order into one task.
    """
    per_value = order_values(sales).groupBy("order_year", "order_month", "order_value").agg(
        F.count(F.lit(1)).alias("n")
    )
    month = Window.partitionBy("order_year", "order_month")
    running = Window.partitionBy("order_year", "order_month").orderBy("order_value").rowsBetween(
        Window.unboundedPreceding, 0
    )
    ranked = per_value.select(
        "order_year",
        "order_month",
        "order_value",
        F.sum("n").over(running).alias("upto"),
        (F.sum("n").over(running) - c("n")).alias("before"),
        F.sum("n").over(month).alias("orders"),
    )
    low = F.floor((c("orders") + 1) / 2)
    high = F.ceil((c("orders") + 1) / 2)
    holds_low = (c("before") < low) & (c("upto") >= low)
    holds_high = (c("before") < high) & (c("upto") >= high)
    middles = ranked.where(holds_low | holds_high).select(
        "order_year",
        "order_month",
        "orders",
        F.when(holds_low, c("order_value")).alias("low_value"),
        F.when(holds_high, c("order_value")).alias("high_value"),
    )
    return middles.groupBy("order_year", "order_month", "orders").agg(
        ((F.max("low_value") + F.max("high_value")) / 2.0).alias("median_order_value")
    )


def monthly_avg_order_value(sales: DataFrame) -> DataFrame:
    """Monthly revenue per distinct order, exact and rounded to two places."""
    dated = with_order_date(sales)
    monthly = dated.groupBy(
        F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")
    ).agg(F.count_distinct("sls_ord_num").alias("orders"), F.sum("sls_sales").alias("revenue"))
    return monthly.withColumn("avg_order_value", exact_ratio(c("revenue"), c("orders"), 2))


__all__ = [
    "calendar_yoy_by_line",
    "median_order_value_by_month",
    "monthly_avg_order_value",
    "moving_avg_daily_revenue",
    "order_values",
    "sales_by_season",
    "sales_by_weekday",
    "shipping_speed_by_month",
]
