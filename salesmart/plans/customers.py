"""Customer reports: ages, spend tiers, RFM, cohorts, preferences, concentration.

All of them aggregate the sales table per customer (or per customer and
day or month) before anything else, so the retail cash account that holds a
large share of all lines is combined map-side into a handful of rows before
any shuffle or window sees it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import dates as D
from salesmart.functions import labels as L
from salesmart.functions.numeric import exact_ratio
from salesmart.operators.dates import unless_wrong, with_order_date, wrong_date
from salesmart.operators.ranking import order_key
from salesmart.operators.weights import collapse

c = F.col


def customer_age_bands(customers: DataFrame, demographics: DataFrame, as_of=None) -> DataFrame:
    """Age at ``as_of`` per customer and demographic row, with both band schemes."""
    demo = demographics.select("cid", "bdate")
    joined = customers.join(demo, customers["cst_key"] == demo["cid"], "left")
    age = D.age_years("bdate", D.as_of_column(as_of))
    return joined.select(
        "cst_id",
        "cst_key",
        c("bdate").alias("birth_date"),
        age.alias("age"),
        L.age_group_5(age).alias("age_group_5"),
        L.age_group_4(age).alias("age_group_4"),
    )


def customer_spend_tiers(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Total spend per customer id with the strict and inclusive spend tiers."""
    ids = customers.select("cst_id").where(c("cst_id").isNotNull()).distinct()
    spend = (
        sales.where(c("sls_cust_id").isNotNull())
        .groupBy(c("sls_cust_id").alias("cst_id"))
        .agg(F.sum("sls_sales").alias("total_spent"))
    )
    joined = ids.join(spend, "cst_id", "left")
    return joined.select(
        "cst_id",
        "total_spent",
        L.spend_tier_strict("total_spent").alias("tier_strict"),
        L.spend_tier_inclusive("total_spent").alias("tier_inclusive"),
    )


def customer_rfm(sales: DataFrame, as_of=None) -> DataFrame:
    """Recency, frequency and monetary value per buying customer at ``as_of``.

    An order date that is not a real date fails the job, also on a line
    without a customer.
    """
    wrong = wrong_date("sls_order_dt")
    per = (
        with_order_date(sales, strict=False)
        .where(c("sls_cust_id").isNotNull() | wrong.isNotNull())
        .groupBy("sls_cust_id")
        .agg(
            F.max(wrong).alias("wrong"),
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("sls_ord_num").alias("frequency"),
            F.sum("sls_sales").alias("monetary"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    return per.select(
        unless_wrong(c("sls_cust_id"), c("wrong")).alias("cst_id"),
        "last_order_date",
        F.datediff(D.as_of_column(as_of), c("last_order_date")).alias("recency_days"),
        "frequency",
        "monetary",
        "lines",
    )


def lapsed_customers(sales: DataFrame, as_of=None, days: int = 365) -> DataFrame:
    """Buyers whose last order date is more than ``days`` before ``as_of``.

    One partial aggregate per customer (last date, distinct orders, spend),
    then a filter: a hot account is combined map-side like any other.
    Customers without any order date are left out.
    """
    per = (
        with_order_date(sales)
        .where(c("sls_cust_id").isNotNull())
        .groupBy(c("sls_cust_id").alias("cst_id"))
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count_distinct("sls_ord_num").alias("orders"),
            F.sum("sls_sales").alias("lifetime_revenue"),
        )
    )
    since = F.datediff(D.as_of_column(as_of), c("last_order_date"))
    return per.select(
        "cst_id", "last_order_date", since.alias("days_since_last_order"), "orders", "lifetime_revenue"
    ).where(c("days_since_last_order") > days)


def _dated_buyers(sales: DataFrame) -> DataFrame:
    return (
        with_order_date(sales)
        .where(c("sls_cust_id").isNotNull() & c("order_date").isNotNull())
        .select(c("sls_cust_id").alias("cst_id"), "order_date")
    )


def cohort_retention_monthly(sales: DataFrame) -> DataFrame:
    """Per first-purchase month cohort, how many customers buy in each later month."""
    active = _dated_buyers(sales).select("cst_id", F.trunc("order_date", "month").alias("month")).distinct()
    cohorts = active.groupBy("cst_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("int")
    retained = (
        active.join(cohorts, "cst_id")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return retained.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers"
    )


def running_customer_revenue(sales: DataFrame) -> DataFrame:
    """Each customer's revenue per order day and the running total to that day.

    Lines are summed per (customer, day) first, so the window over a
    customer holds at most one row per calendar day.
    """
    daily = (
        with_order_date(sales)
        .where(c("sls_cust_id").isNotNull() & c("order_date").isNotNull())
        .groupBy(c("sls_cust_id").alias("cst_id"), "order_date")
        .agg(F.count(F.lit(1)).alias("day_lines"), F.sum("sls_sales").alias("day_revenue"))
    )
    w = Window.partitionBy("cst_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "cst_id", "order_date", "day_lines", "day_revenue", F.sum("day_revenue").over(w).alias("cumulative_revenue")
    )


def repeat_purchase_interval(sales: DataFrame) -> DataFrame:
    """For repeat buyers: distinct order days and the mean gap between them."""
    per = _dated_buyers(sales).groupBy("cst_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_date").alias("order_days"),
    )
    return per.where(c("order_days") >= 2).select(
        "cst_id",
        "first_order_date",
        "last_order_date",
        "order_days",
        exact_ratio(F.datediff("last_order_date", "first_order_date"), c("order_days") - 1, 2).alias(
            "avg_days_between"
        ),
    )


def _sales_lines(sales: DataFrame, products: DataFrame) -> DataFrame:
    lines = collapse(products.select("prd_key", "prd_line"), ["prd_key", "prd_line"], "m")
    return (
        sales.where(c("sls_cust_id").isNotNull())
        .join(lines, sales["sls_prd_key"] == lines["prd_key"], "left")
        .withColumn("w", F.coalesce(c("m"), F.lit(1)))
    )


def _line_summary(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per buying customer: joined rows with a line, distinct lines, favorite, list.

    Lines are counted per (customer, line) first; everything else is read
    off that small table.
    """
    sl = _sales_lines(sales, products)
    counts = (
        sl.where(c("prd_line").isNotNull())
        .groupBy("sls_cust_id", "prd_line")
        .agg(F.sum("w").alias("line_rows"))
    )
    order = [*order_key("line_rows", descending=True), *order_key("prd_line")]
    best = F.min(F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(order)], c("prd_line").alias("prd_line")))
    per = counts.groupBy("sls_cust_id").agg(
        F.sum("line_rows").alias("line_rows"),
        F.count(F.lit(1)).alias("category_count"),
        best.getField("prd_line").alias("favorite_category"),
        F.array_join(F.array_sort(F.collect_list("prd_line")), ", ").alias("all_categories"),
    )
    buyers = sales.where(c("sls_cust_id").isNotNull()).select("sls_cust_id").distinct()
    return buyers.join(per, "sls_cust_id", "left").select(
        c("sls_cust_id").alias("cst_id"),
        F.coalesce(c("line_rows"), F.lit(0)).alias("line_rows"),
        F.coalesce(c("category_count"), F.lit(0)).alias("category_count"),
        "favorite_category",
        "all_categories",
    )


def favorite_category_per_customer(sales: DataFrame, products: DataFrame) -> DataFrame:
    """The product line each buying customer bought most often, by joined rows."""
    return _line_summary(sales, products).select("cst_id", "line_rows", "favorite_category")


def customer_category_list(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct product lines each buying customer bought, as sorted text."""
    return _line_summary(sales, products).select("cst_id", "category_count", "all_categories")


def customer_revenue_concentration(sales: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with most revenue, with their share of all revenue.

    The grand total is one aggregate over the whole table, computed first;
    the ranking is a bounded top-k, so no single task sorts all customers.
    """
    total = sales.agg(F.sum("sls_sales")).first()[0]
    per = (
        sales.where(c("sls_cust_id").isNotNull())
        .groupBy(c("sls_cust_id").alias("cst_id"))
        .agg(F.sum("sls_sales").alias("revenue"))
        .where(c("revenue").isNotNull())
    )
    top = per.orderBy(c("revenue").desc(), c("cst_id").asc()).limit(k)
    # At most k rows reach this window.
    rank_w = Window.orderBy(c("revenue").desc(), c("cst_id").asc())
    share = c("revenue") / F.lit(float(total)) if total else F.lit(None).cast("double")
    ranked = top.select(
        F.row_number().over(rank_w).cast("int").alias("revenue_rank"),
        "cst_id",
        "revenue",
        share.alias("revenue_share"),
    )
    cum_w = Window.orderBy("revenue_rank").rowsBetween(Window.unboundedPreceding, 0)
    return ranked.withColumn("cumulative_share", F.sum("revenue_share").over(cum_w))


def monthly_new_customers(sales: DataFrame) -> DataFrame:
    """Buyers per month and how many bought for the first time that month."""
    buyers = _dated_buyers(sales)
    month = [F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")]
    active = buyers.groupBy(*month).agg(F.count_distinct("cst_id").alias("active_customers"))
    first = buyers.groupBy("cst_id").agg(F.min("order_date").alias("order_date"))
    new = first.groupBy(*month).agg(F.count(F.lit(1)).alias("new_customers"))
    return active.join(new, ["order_year", "order_month"], "left").select(
        "order_year",
        "order_month",
        "active_customers",
        F.coalesce(c("new_customers"), F.lit(0)).alias("new_customers"),
    )


__all__ = [
    "customer_age_bands",
    "customer_category_list",
    "customer_revenue_concentration",
    "lapsed_customers",
    "customer_rfm",
    "customer_spend_tiers",
    "cohort_retention_monthly",
    "favorite_category_per_customer",
    "monthly_new_customers",
    "repeat_purchase_interval",
    "running_customer_revenue",
]

