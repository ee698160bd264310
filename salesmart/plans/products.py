"""Product reports: lifecycle, cost history, late shipments, lines and buyer types."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import dates as D
from salesmart.functions import labels as L
from salesmart.functions.numeric import exact_ratio
from salesmart.operators.dates import unless_wrong, with_dates, with_order_date, wrong_date
from salesmart.operators.weights import collapse

c = F.col


def product_lifecycle_status(products: DataFrame, as_of=None) -> DataFrame:
    """Lifecycle state of every product version at ``as_of`` midnight."""
    return products.select(
        "prd_id",
        "prd_key",
        "prd_start_dt",
        "prd_end_dt",
        L.product_status("prd_start_dt", "prd_end_dt", D.as_of_column(as_of)).alias("product_status"),
    )


def product_cost_history(products: DataFrame) -> DataFrame:
    """Version history per product key with the cost change between versions.

    Exact repeat rows count once.  Versions are ordered by start, then id,
    cost, end, name and line, NULLs last.  The window is partitioned by key,
    and a key has only a few versions.
    """
    rows = products.where(c("prd_key").isNotNull()).distinct()
    order = [
        c(col).asc_nulls_last()
        for col in ("prd_start_dt", "prd_id", "prd_cost", "prd_end_dt", "prd_nm", "prd_line")
    ]
    w = Window.partitionBy("prd_key").orderBy(*order)
    whole = Window.partitionBy("prd_key")
    previous = F.lag("prd_cost").over(w)
    return rows.select(
        "prd_key",
        F.row_number().over(w).cast("int").alias("version_no"),
        F.count(F.lit(1)).over(whole).cast("int").alias("versions"),
        "prd_id",
        "prd_cost",
        "prd_start_dt",
        "prd_end_dt",
        previous.alias("previous_cost"),
        (c("prd_cost") - previous).alias("cost_change"),
    )


def late_shipments_by_product(sales: DataFrame) -> DataFrame:
    """Per product key: lines, lines with ship and due dates, and late ones.

    An order, ship or due date that is not a real date fails the job, also on
    a line without a product.
    """
    wrong = wrong_date("sls_order_dt", "sls_ship_dt", "sls_due_dt")
    shipped = c("ship_date").isNotNull() & c("due_date").isNotNull()
    per = (
        with_dates(sales, strict=False)
        .where(c("sls_prd_key").isNotNull() | wrong.isNotNull())
        .groupBy("sls_prd_key")
        .agg(
            F.max(wrong).alias("wrong"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if(shipped).alias("shipped_lines"),
            F.count_if(shipped & (c("ship_date") > c("due_date"))).alias("late_lines"),
        )
    )
    return per.select(
        unless_wrong(c("sls_prd_key"), c("wrong")).alias("prd_key"),
        "lines",
        "shipped_lines",
        "late_lines",
        F.when(c("shipped_lines") > 0, c("late_lines") / c("shipped_lines")).alias("late_share"),
    )


def _sales_with_product_lines(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales inner-joined to distinct (key, line); ``m`` counts product rows."""
    lines = collapse(products.select("prd_key", "prd_line"), ["prd_key", "prd_line"], "m")
    return sales.join(lines, sales["sls_prd_key"] == lines["prd_key"], "inner")


def daily_sales_by_line(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Daily sales totals per product line; product versions multiply lines."""
    joined = _sales_with_product_lines(with_order_date(sales), products)
    m = c("m")
    return joined.groupBy(c("order_date").alias("sales_date"), c("prd_line").alias("product_line")).agg(
        F.sum(m).alias("lines"),
        F.count_distinct("sls_ord_num").alias("orders"),
        F.sum(c("sls_quantity") * m).alias("total_quantity"),
        F.sum(c("sls_sales") * m).alias("total_revenue"),
    )


def calendar_yoy_by_line(sales: DataFrame, products: DataFrame) -> DataFrame:
    """True calendar year-over-year revenue change per product line and month.

    Each (line, year, month) is compared with the same line and month of the
    previous calendar year; a missing or zero previous revenue gives NULL
    growth.  This is the opt-in correction of the seasonality mart's lag.
    """
    dated = with_order_date(sales).where(c("order_date").isNotNull())
    joined = _sales_with_product_lines(dated, products)
    monthly = joined.groupBy(
        c("prd_line").alias("product_line"),
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
    ).agg(F.sum(c("sls_sales") * c("m")).alias("revenue"))
    prev = monthly.select(
        c("product_line").alias("_line"),
        (c("order_year") + 1).alias("_year"),
        c("order_month").alias("_month"),
        c("revenue").alias("prev_year_revenue"),
    )
    cond = (
        monthly["product_line"].eqNullSafe(prev["_line"])
        & (monthly["order_year"] == prev["_year"])
        & (monthly["order_month"] == prev["_month"])
    )
    joined_prev = monthly.join(prev, cond, "left")
    return joined_prev.select(
        "product_line",
        "order_year",
        "order_month",
        "revenue",
        "prev_year_revenue",
        exact_ratio((c("revenue") - c("prev_year_revenue")) * 100, c("prev_year_revenue"), 2).alias(
            "yoy_growth_pct"
        ),
    )


def sales_by_buyer_type(sales: DataFrame) -> DataFrame:
    """Lines, units and revenue per buyer type (a band of line quantity)."""
    return sales.groupBy(L.buyer_type("sls_quantity").alias("buyer_type")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sls_quantity").alias("total_quantity"),
        F.sum("sls_sales").alias("total_revenue"),
    )
