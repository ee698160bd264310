"""Sales mix: how orders split by size and monthly revenue by product line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.dates import with_order_date

c = F.col


def order_size_distribution(sales: DataFrame) -> DataFrame:
    """How many orders have 1, 2, 3, ... lines, with their units and share.

    An order is a distinct non-NULL order number; its size is its number of
    rows, repeats included.  Lines are first summed per order (a partial
    aggregate, so a hot order costs one row per task), then per size.  The
    sizes of all orders add up to at most the number of rows N, so there are
    fewer than sqrt(2N) distinct sizes and the total over them fits one task.
    """
    per_order = (
        sales.where(c("sls_ord_num").isNotNull())
        .groupBy("sls_ord_num")
        .agg(F.count(F.lit(1)).alias("order_lines"), F.sum("sls_quantity").alias("order_units"))
    )
    per_size = per_order.groupBy(c("order_lines").alias("lines")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_units").alias("units")
    )
    everything = Window.partitionBy()
    return per_size.select(
        "lines",
        "orders",
        (c("orders") / F.sum("orders").over(everything)).alias("order_share"),
        "units",
    )


def line_month_revenue_share(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each product line's revenue per order month and its share of the month.

    Sales are inner-joined to every product row with their key, so repeated
    product versions count once each, as in the reporting marts.  Revenue is
    summed per (month, line) before the share is taken, so the window over a
    month holds one row per product line.
    """
    prods = products.select("prd_key", "prd_line")
    dated = with_order_date(sales).where(c("order_date").isNotNull())
    joined = dated.join(prods, dated["sls_prd_key"] == prods["prd_key"], "inner")
    per_line = joined.groupBy(
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
        c("prd_line").alias("product_line"),
    ).agg(F.sum("sls_sales").alias("revenue"))
    month = Window.partitionBy("order_year", "order_month")
    month_revenue = F.sum("revenue").over(month)
    return per_line.select(
        "order_year",
        "order_month",
        "product_line",
        "revenue",
        month_revenue.alias("month_revenue"),
        F.when(month_revenue != 0, c("revenue") / month_revenue).alias("revenue_share"),
    )


__all__ = ["line_month_revenue_share", "order_size_distribution"]
