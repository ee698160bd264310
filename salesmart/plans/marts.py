"""The eight reporting marts.

Each mart is a function from raw DataFrames to a lazy DataFrame.  They keep
the warehouse's documented semantics exactly, including the odd parts:

* Joins compare keys exactly and every joined row counts, so repeated or
  versioned dimension rows multiply sums and plain counts.
* The taxonomy joins on the product line, which is not unique there, so a
  line's (or product's) full totals repeat for every subcategory row of that
  line.  Summing such rows overstates revenue; no correct allocation exists,
  because products carry no subcategory key.
* Integer order values and growth percentages are truncated toward zero.
* Descending sorts put NULLs first, ascending sorts put them last.

Plans aggregate the fact table first and join the dimensions afterwards,
collapsed to their distinct rows with a weight (see
:mod:`salesmart.operators.weights`).  The answer is the same as joining first,
but the fact table is never fanned out by the taxonomy, and each shuffle
carries partial aggregates rather than raw lines.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import dates as D
from salesmart.functions import labels as L
from salesmart.functions.numeric import as_money, exact_ratio, truncating_div
from salesmart.functions.text import full_name
from salesmart.operators.dates import with_dates, with_order_date
from salesmart.operators.ranking import best_per_group, order_key, top_k
from salesmart.operators.weights import collapse, weighted

c = F.col

CUSTOMER_GROUP = [
    "cst_id",
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
    "cst_create_date",
    "bdate",
]


def _mean_price(total: str = "price_sum", n: str = "price_n") -> Column:
    return exact_ratio(c(total), c(n), 2)


def _customers_with_demographics(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    demo = demographics.select(c("cid"), c("bdate"))
    return customers.join(demo, customers["cst_key"] == demo["cid"], "left").drop("cid")


def _product_lines(products: DataFrame) -> DataFrame:
    """Distinct (prd_key, prd_line) with ``m``, the product rows behind each."""
    return collapse(products.select("prd_key", "prd_line"), ["prd_key", "prd_line"], "m")


def _join_on_grain(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on grouping keys that may be NULL (NULL matches NULL)."""
    renamed = right.select(*[c(k).alias(f"_g_{k}") for k in keys], *[c(x) for x in right.columns if x not in keys])
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(renamed[f"_g_{k}"])
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, "left").drop(*[f"_g_{k}" for k in keys])


def _totals(df: DataFrame, keys: list[str], distinct: dict[str, str], *sums: Column) -> DataFrame:
    """Sums per ``keys``, with the number of distinct values of each column in ``distinct`` (result name: column).

    Distinct values are counted apart from the sums: their shuffle carries
    nearly every line, and then holds nothing but the keys and that value.
    """
    totals = df.groupBy(*keys).agg(*sums)
    for name, column in distinct.items():
        totals = _join_on_grain(totals, df.groupBy(*keys).agg(F.count_distinct(column).alias(name)), keys)
    return totals


# ---------------------------------------------------------------------------
# Daily sales
# ---------------------------------------------------------------------------


def daily_sales_totals(sales: DataFrame) -> DataFrame:
    """Additive daily measures (everything but the distinct order count)."""
    dated = sales.withColumn("sales_date", D.yyyymmdd_to_date("sls_order_dt"))
    return dated.groupBy("sales_date").agg(
        F.count(F.lit(1)).alias("items_sold"),
        F.sum("sls_quantity").alias("total_quantity"),
        F.sum("sls_sales").alias("total_revenue"),
        F.sum("sls_price").alias("price_sum"),
        F.count("sls_price").alias("price_n"),
    )


def shape_daily_sales(totals: DataFrame) -> DataFrame:
    """Final daily-sales columns from totals with an ``orders_count`` column."""
    return totals.select(
        "sales_date",
        F.coalesce(c("orders_count"), F.lit(0)).alias("orders_count"),
        "items_sold",
        "total_quantity",
        "total_revenue",
        _mean_price().alias("avg_price_per_item"),
    )


def daily_sales(sales: DataFrame) -> DataFrame:
    """Sales totals per order date, newest first; NULL dates form one row.

    ``orders_count`` counts distinct order numbers, ``items_sold`` counts
    lines, ``avg_price_per_item`` is the exact mean unit price rounded to two
    places.  A non-NULL order date that is not a real date fails the job.
    """
    dated = sales.withColumn("sales_date", D.yyyymmdd_to_date("sls_order_dt"))
    totals = _totals(
        dated,
        ["sales_date"],
        {"orders_count": "sls_ord_num"},
        F.count(F.lit(1)).alias("items_sold"),
        F.sum("sls_quantity").alias("total_quantity"),
        F.sum("sls_sales").alias("total_revenue"),
        F.sum("sls_price").alias("price_sum"),
        F.count("sls_price").alias("price_n"),
    )
    return shape_daily_sales(totals).orderBy(c("sales_date").desc_nulls_first())


DAILY_SALES_KEY = ["sales_date"]


# ---------------------------------------------------------------------------
# Monthly KPIs
# ---------------------------------------------------------------------------


def monthly_kpi(sales: DataFrame) -> DataFrame:
    """Monthly KPIs beside the previous month's orders and revenue.

    "Previous" is the preceding month that has sales (gaps are not filled),
    with months in ascending order and the NULL-date row last.
    ``new_customers_this_month`` equals ``unique_customers`` (every buyer of
    the month), and ``avg_order_value`` is revenue divided by orders,
    truncated to a whole number.
    """
    dated = with_order_date(sales)
    monthly = _totals(
        dated.withColumns({"year": F.year("order_date"), "month": F.month("order_date")}),
        ["year", "month"],
        {"total_orders": "sls_ord_num", "unique_customers": "sls_cust_id"},
        F.sum("sls_quantity").alias("total_items_sold"),
        F.sum("sls_sales").alias("total_revenue"),
        F.sum("sls_price").alias("price_sum"),
        F.count("sls_price").alias("price_n"),
    )
    return shape_monthly_kpi(monthly).orderBy(c("year").desc_nulls_first(), c("month").desc_nulls_first())


def shape_monthly_kpi(monthly: DataFrame) -> DataFrame:
    """Final monthly-KPI columns from one row of totals per (year, month).

    ``monthly`` holds total_orders, unique_customers, total_items_sold,
    total_revenue, price_sum and price_n.
    """
    months = monthly.select(
        "year",
        "month",
        D.month_name("month").alias("month_name"),
        "total_orders",
        "unique_customers",
        "total_items_sold",
        "total_revenue",
        _mean_price().alias("avg_item_price"),
        as_money(truncating_div(c("total_revenue"), c("total_orders"))).alias("avg_order_value"),
        c("unique_customers").alias("new_customers_this_month"),
    )
    return with_previous_month(months)


def with_previous_month(months: DataFrame) -> DataFrame:
    """Set ``prev_month_orders`` and ``prev_month_revenue`` from the month before in the table."""
    # One row per calendar month, so a global window stays small at any scale.
    w = Window.orderBy(c("year").asc_nulls_last(), c("month").asc_nulls_last())
    previous = {"prev_month_orders": "total_orders", "prev_month_revenue": "total_revenue"}
    return months.withColumns({name: F.lag(of).over(w) for name, of in previous.items()})


MONTHLY_KPI_KEY = ["year", "month"]


# ---------------------------------------------------------------------------
# Top products
# ---------------------------------------------------------------------------


def _sales_per_product(sales: DataFrame) -> DataFrame:
    return _totals(
        sales.where(c("sls_prd_key").isNotNull()),
        ["sls_prd_key"],
        {"orders": "sls_ord_num"},
        F.sum("sls_quantity").alias("qty_sum"),
        F.sum("sls_sales").alias("sales_sum"),
        F.sum("sls_price").alias("price_sum"),
        F.count("sls_price").alias("price_n"),
    )


def _markup(price_sum: Column, price_n: Column, cost: Column) -> Column:
    """100 x (mean price - cost) / cost from the exact mean, two places."""
    return exact_ratio((price_sum - cost * price_n) * 100, cost * price_n, 2)


def top_products(products: DataFrame, sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` product groups with the most revenue, with profit and markup.

    Groups are (prd_key, prd_nm, prd_line, prd_cost) over products inner-joined
    to sales, so each product version is its own group with the key's full
    sales.  A NULL revenue ranks first; ties go to the lowest key, name, line
    and cost.  ``margin_percent`` is a markup on cost (NULL for zero cost).
    """
    groups = collapse(
        products.select("prd_key", "prd_nm", "prd_line", "prd_cost"),
        ["prd_key", "prd_nm", "prd_line", "prd_cost"],
    )
    per_key = _sales_per_product(sales)
    joined = groups.join(per_key, groups["prd_key"] == per_key["sls_prd_key"], "inner")
    totals = joined.select(
        "prd_key",
        "prd_nm",
        "prd_line",
        "prd_cost",
        c("orders").alias("total_orders"),
        weighted("qty_sum").alias("total_quantity_sold"),
        weighted("sales_sum").alias("total_revenue"),
        _markup(c("price_sum"), c("price_n"), c("prd_cost")).alias("margin_percent"),
    )
    best = top_k(
        totals,
        [
            c("total_revenue").desc_nulls_first(),
            c("prd_key").asc_nulls_last(),
            c("prd_nm").asc_nulls_last(),
            c("prd_line").asc_nulls_last(),
            c("prd_cost").asc_nulls_last(),
        ],
        n,
    )
    return best.select(
        "prd_key",
        c("prd_nm").alias("product_name"),
        c("prd_line").alias("category"),
        "total_orders",
        "total_quantity_sold",
        "total_revenue",
        as_money(c("total_revenue") - c("prd_cost") * c("total_quantity_sold")).alias("total_profit"),
        "margin_percent",
    )


TOP_PRODUCTS_KEY = ["prd_key"]


# ---------------------------------------------------------------------------
# Customer segments
# ---------------------------------------------------------------------------


def customer_segments(
    customers: DataFrame,
    demographics: DataFrame,
    sales: DataFrame,
    as_of: _dt.date | str | None = None,
) -> DataFrame:
    """Age band, total spend and five-level spend tier per customer.

    One row per distinct (cst_id, cst_key, names, gender, birth date) of
    customers left-joined to demographics; repeated ids stay separate rows.
    Customers without sales sort first (NULL spend).
    """
    as_of_c = D.as_of_column(as_of)
    group_cols = ["cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_gndr", "bdate"]
    people = collapse(_customers_with_demographics(customers, demographics).select(*group_cols), group_cols)
    per_customer = _totals(
        with_order_date(sales).where(c("sls_cust_id").isNotNull()),
        ["sls_cust_id"],
        {"orders": "sls_ord_num"},
        F.sum("sls_sales").alias("spent"),
        F.max("order_date").alias("last_purchase_date"),
    )
    joined = people.join(per_customer, people["cst_id"] == per_customer["sls_cust_id"], "left")
    spent = weighted("spent")
    age = D.age_years("bdate", as_of_c)
    return joined.select(
        "cst_id",
        "cst_key",
        full_name("cst_firstname", "cst_lastname").alias("customer_name"),
        c("cst_gndr").alias("gender"),
        L.age_group_4(age).alias("age_group"),
        F.coalesce(c("orders"), F.lit(0)).alias("total_orders"),
        spent.alias("total_spent"),
        L.spend_tier_inclusive(spent).alias("spending_segment"),
        "last_purchase_date",
    ).orderBy(c("total_spent").desc_nulls_first())


CUSTOMER_SEGMENTS_LAYOUT = ["spending_segment", "total_spent"]


# ---------------------------------------------------------------------------
# Category sales
# ---------------------------------------------------------------------------


def category_sales(products: DataFrame, sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Sales per product line, repeated for each taxonomy row of the line.

    ``products_count`` counts distinct product ids, unsold ones included.
    ``avg_order_value`` is revenue divided by orders, truncated, NULL with no
    orders.  The key is (category, erp_category, subcategory); the line alone
    is not unique because of the repetition.
    """
    lines = _product_lines(products)
    per_product = sales.groupBy("sls_prd_key").agg(
        F.sum("sls_quantity").alias("quantity"),
        F.sum("sls_sales").alias("sales"),
        F.sum("sls_price").alias("price"),
        F.count("sls_price").alias("priced"),
    )
    sums = (
        per_product.join(lines, c("sls_prd_key") == c("prd_key"), "inner")
        .groupBy("prd_line")
        .agg(
            F.sum(c("quantity") * c("m")).alias("qty_sum"),
            F.sum(c("sales") * c("m")).alias("sales_sum"),
            F.sum(c("price") * c("m")).alias("price_sum"),
            F.sum(c("priced") * c("m")).alias("price_n"),
        )
    )
    # Single lines are joined only to count orders, and carry nothing else.
    sold = sales.select("sls_prd_key", "sls_ord_num").join(lines.drop("m"), c("sls_prd_key") == c("prd_key"), "inner")
    orders_per_line = sold.groupBy("prd_line").agg(F.count_distinct("sls_ord_num").alias("orders"))
    line_sales = _join_on_grain(sums, orders_per_line, ["prd_line"]).withColumnRenamed("prd_line", "sold_line")
    line_products = products.groupBy("prd_line").agg(F.count_distinct("prd_id").alias("products_count"))
    per_line = line_products.join(
        line_sales, line_products["prd_line"].eqNullSafe(line_sales["sold_line"]), "left"
    )
    taxonomy = collapse(categories.select("cat", "subcat"), ["cat", "subcat"])
    rows = per_line.join(taxonomy, per_line["prd_line"] == taxonomy["cat"], "left")
    revenue = weighted("sales_sum")
    orders = F.coalesce(c("orders"), F.lit(0))
    return rows.select(
        c("prd_line").alias("category"),
        c("cat").alias("erp_category"),
        c("subcat").alias("subcategory"),
        "products_count",
        orders.alias("orders_count"),
        weighted("qty_sum").alias("total_quantity_sold"),
        revenue.alias("total_revenue"),
        _mean_price().alias("avg_price"),
        as_money(truncating_div(revenue, orders)).alias("avg_order_value"),
    ).orderBy(c("total_revenue").desc_nulls_first())


CATEGORY_SALES_KEY = ["category", "erp_category", "subcategory"]
CATEGORY_SALES_ORIGINAL_KEY = ["category"]


# ---------------------------------------------------------------------------
# Top customer per product
# ---------------------------------------------------------------------------


def top_customer_per_product(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """For each sold product key, the known customer with the most units.

    Sales are inner-joined to customers, so repeated customer rows multiply
    units.  A NULL unit sum ranks above every number; ties go to the lowest
    cst_id, then first name, then last name.  Units are summed per
    (product, customer) before the join, and the winner is picked with a
    partial aggregate, so a hot product or customer is combined map-side.
    """
    units = (
        sales.where(c("sls_prd_key").isNotNull() & c("sls_cust_id").isNotNull())
        .groupBy("sls_prd_key", "sls_cust_id")
        .agg(F.sum("sls_quantity").alias("units"))
    )
    people = collapse(
        customers.select("cst_id", "cst_firstname", "cst_lastname"),
        ["cst_id", "cst_firstname", "cst_lastname"],
    )
    joined = units.join(people, units["sls_cust_id"] == people["cst_id"], "inner").withColumn(
        "units", weighted("units")
    )
    best = best_per_group(
        joined,
        ["sls_prd_key"],
        [
            order_key("units", descending=True, nulls_first=True),
            order_key("cst_id"),
            order_key("cst_firstname"),
            order_key("cst_lastname"),
        ],
        ["cst_id", "cst_firstname", "cst_lastname", "units"],
    )
    return best.select(
        c("sls_prd_key").alias("prd_key"),
        "cst_id",
        full_name("cst_firstname", "cst_lastname").alias("top_customer"),
        "units",
    )


# ---------------------------------------------------------------------------
# Customer dashboard
# ---------------------------------------------------------------------------


def _customer_purchases(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sums, last order date, favorite line and list of lines per buying customer.

    Lines are summed per (customer, product) before the product lines are
    joined, and per (customer, line) after, so neither the join nor the last
    step meets a hot account's raw lines.  The favorite is the line of most
    sales lines, ties to the lowest name; customers without any known line
    have neither favorite nor list.
    """
    bought = sales.groupBy("sls_cust_id", "sls_prd_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("sls_quantity").alias("qty"),
        F.sum("sls_sales").alias("spent"),
        F.count("sls_sales").alias("spent_n"),
        F.max("sls_order_dt").alias("last"),
    )
    lines = _product_lines(products)
    w = F.coalesce(c("m"), F.lit(1))
    by_line = (
        bought.join(lines, bought["sls_prd_key"] == lines["prd_key"], "left")
        .groupBy("sls_cust_id", "prd_line")
        .agg(
            F.sum(c("n") * w).alias("n"),
            F.sum(F.when(c("sls_prd_key").isNotNull(), c("n") * w).otherwise(0)).alias("items"),
            F.sum(c("qty") * w).alias("qty"),
            F.sum(c("spent") * w).alias("spent"),
            F.sum(c("spent_n") * w).alias("spent_n"),
            F.max("last").alias("last"),
        )
    )
    favorite = F.min(F.when(c("prd_line").isNotNull(), F.struct((-c("n")).alias("n"), c("prd_line").alias("line"))))
    return by_line.groupBy("sls_cust_id").agg(
        F.sum("items").alias("items"),
        F.sum("qty").alias("qty_sum"),
        F.sum("spent").alias("sales_sum"),
        F.sum("spent_n").alias("sales_n"),
        F.max("last").alias("last_order_date"),
        favorite["line"].alias("favorite_category"),
        F.when(F.count("prd_line") > 0, F.array_join(F.array_sort(F.collect_list("prd_line")), ", ")).alias("all_categories"),
    )


def customer_dashboard(
    customers: DataFrame,
    demographics: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    as_of: _dt.date | str | None = None,
) -> DataFrame:
    """Demographics, spend, spend tier and product-line preference per customer.

    One row per distinct combination of the seven customer columns and the
    birth date.  ``avg_order_value`` is the mean line total (per line, not
    per order); ``last_order_date`` stays a ``yyyymmdd`` integer.  Customers
    without sales or birth date fall into the last age band and spend tier.
    """
    as_of_c = D.as_of_column(as_of)
    people = collapse(
        _customers_with_demographics(customers, demographics).select(*CUSTOMER_GROUP), CUSTOMER_GROUP
    )
    known = sales.where(c("sls_cust_id").isNotNull())
    orders = known.groupBy("sls_cust_id").agg(F.count_distinct("sls_ord_num").alias("orders"))
    per_customer = _customer_purchases(known, products).join(orders, "sls_cust_id")
    joined = people.join(per_customer, people["cst_id"] == per_customer["sls_cust_id"], "left")
    spent = weighted("sales_sum")
    age = D.age_years("bdate", as_of_c)
    return joined.select(
        "cst_id",
        "cst_key",
        full_name("cst_firstname", "cst_lastname").alias("full_name"),
        c("cst_gndr").alias("gender"),
        c("cst_marital_status").alias("marital_status"),
        c("cst_create_date").alias("registration_date"),
        c("bdate").alias("birth_date"),
        age.alias("age"),
        L.age_group_5(age).alias("age_group"),
        F.coalesce(c("orders"), F.lit(0)).alias("total_orders"),
        weighted(F.coalesce(c("items"), F.lit(0))).alias("total_items_purchased"),
        weighted("qty_sum").alias("total_quantity"),
        spent.alias("total_spent"),
        exact_ratio(c("sales_sum"), c("sales_n"), 2).alias("avg_order_value"),
        "last_order_date",
        L.spend_tier_strict(spent).alias("customer_segment"),
        "favorite_category",
        "all_categories",
    ).orderBy(c("total_spent").desc_nulls_first(), "cst_id", "cst_key")


# ---------------------------------------------------------------------------
# Product performance
# ---------------------------------------------------------------------------


# Buyer-type labels in ascending order, the order the product list shows them in.
_BUYER_LABELS = sorted([label for _, label in L.BUYER_TYPES[0]] + [L.BUYER_TYPES[1]])


def product_performance(
    products: DataFrame,
    sales: DataFrame,
    categories: DataFrame,
    customers: DataFrame,
    as_of: _dt.date | str | None = None,
) -> DataFrame:
    """Sales, price range, markup, lifecycle, buyer types and top customer.

    One row per product row and taxonomy row of its line (full product totals
    repeat per subcategory).  ``margin_percentage`` is a markup on cost.
    ``customer_segments`` lists the distinct buyer types of the product's
    lines; an unsold product is a ``Single Buyer``.
    """
    as_of_c = D.as_of_column(as_of)
    prod_cols = ["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"]
    groups = collapse(products.select(*prod_cols), prod_cols, "k")
    per_key = _totals(
        sales.where(c("sls_prd_key").isNotNull()),
        ["sls_prd_key"],
        {"orders": "sls_ord_num", "customers": "sls_cust_id"},
        F.sum("sls_quantity").alias("qty_sum"),
        F.sum("sls_sales").alias("sales_sum"),
        F.sum("sls_price").alias("price_sum"),
        F.count("sls_price").alias("price_n"),
        F.min("sls_price").alias("min_price"),
        F.max("sls_price").alias("max_price"),
        *[F.max(L.buyer_type("sls_quantity") == label).alias(f"_is_{i}") for i, label in enumerate(_BUYER_LABELS)],
    )
    top = top_customer_per_product(sales, customers).select(
        c("prd_key").alias("top_key"), "top_customer"
    )
    taxonomy = collapse(
        categories.select("cat", "subcat", "maintenance"), ["cat", "subcat", "maintenance"], "w"
    )
    rows = (
        groups.join(per_key, groups["prd_key"] == per_key["sls_prd_key"], "left")
        .join(top, groups["prd_key"] == top["top_key"], "left")
        .join(taxonomy, groups["prd_line"] == taxonomy["cat"], "left")
    )
    factor = c("k") * F.coalesce(c("w"), F.lit(1))
    qty = c("qty_sum") * factor
    revenue = c("sales_sum") * factor
    cost = c("prd_cost")
    return rows.select(
        "prd_id",
        "prd_key",
        c("prd_nm").alias("product_name"),
        c("prd_line").alias("product_line"),
        c("prd_cost").alias("cost_price"),
        c("cat").alias("product_category"),
        c("subcat").alias("product_subcategory"),
        c("maintenance").alias("category_maintenance"),
        F.coalesce(c("orders"), F.lit(0)).alias("total_orders"),
        qty.alias("total_quantity_sold"),
        revenue.alias("total_revenue"),
        _mean_price().alias("avg_selling_price"),
        "min_price",
        "max_price",
        exact_ratio(c("price_sum") - cost * c("price_n"), c("price_n"), 2).alias("avg_profit_per_unit"),
        _markup(c("price_sum"), c("price_n"), cost).alias("margin_percentage"),
        as_money(revenue - cost * qty).alias("total_profit"),
        c("prd_start_dt").alias("product_start_date"),
        c("prd_end_dt").alias("product_end_date"),
        L.product_status("prd_start_dt", "prd_end_dt", as_of_c).alias("product_status"),
        F.coalesce(c("customers"), F.lit(0)).alias("unique_customers"),
        F.when(c("sls_prd_key").isNull(), F.lit(L.BUYER_TYPES[1]))
        .otherwise(F.concat_ws(", ", *[F.when(c(f"_is_{i}"), label) for i, label in enumerate(_BUYER_LABELS)]))
        .alias("customer_segments"),
        "top_customer",
    ).orderBy(c("total_revenue").desc_nulls_first())


# ---------------------------------------------------------------------------
# Sales time analysis
# ---------------------------------------------------------------------------


def most_common_each(
    df: DataFrame, keys: list[str], values: dict[str, str], rows: str | None = None, totals: tuple[str, ...] = ()
) -> DataFrame:
    """The most frequent non-NULL value of each column in ``values`` per ``keys``.

    One scan serves every column: grouping sets count rows per (keys, value)
    for each column at once, and a second aggregate picks each column's most
    frequent non-NULL value (ties to the lowest) with ``min(struct)``.
    ``values`` maps each column to the name of its result.  ``rows`` names the
    column that says how many rows each row stands for, and ``totals`` names
    columns to sum per ``keys`` in the same pass.
    """
    sets = [[*keys, v] for v in values]
    counts = df.groupingSets(sets, *keys, *values).agg(
        (F.sum(rows) if rows else F.count(F.lit(1))).alias("_n"),
        *[F.grouping(v).alias(f"_rolled_{v}") for v in values],
        *[F.sum(t).alias(f"_sum_{t}") for t in totals],
    )
    picks = []
    for v, alias in values.items():
        mine = (c(f"_rolled_{v}") == 0) & c(v).isNotNull()
        best = F.min(F.when(mine, F.struct((-c("_n")).alias("n"), c(v).alias("v"))))
        picks.append(best["v"].alias(alias))
    # Each grouping set holds every row once, so the first one gives the totals.
    first = c(f"_rolled_{next(iter(values))}") == 0
    return counts.groupBy(*keys).agg(*picks, *[F.sum(F.when(first, c(f"_sum_{t}"))).alias(t) for t in totals])


def sales_time_analysis(
    sales: DataFrame, products: DataFrame, categories: DataFrame, customers: DataFrame
) -> DataFrame:
    """Seasonality: sales per year, month, weekday, line and subcategory.

    Dated sales are inner-joined to product lines and summed per customer
    before the customers' profiles are joined; the taxonomy is joined last.  ``fast_shipped_orders`` and
    ``slow_shipped_orders`` count lines shipped within 2 days (negative lags
    included) and after more than 5.  ``prev_year_month_revenue`` is the
    previous row within (line, month) ordered by year, weekday and taxonomy
    row, which is usually a row of the same year; ``yoy_growth_percentage``
    is the truncated percentage change against it.  A calendar
    year-over-year comparison is :func:`salesmart.plans.products.calendar_yoy_by_line`.
    """
    dated = with_dates(sales)
    lines = _product_lines(products)
    sold = dated.join(lines, dated["sls_prd_key"] == lines["prd_key"], "inner")
    grain = ["order_year", "order_month", "order_quarter", "order_day_of_week", "prd_line"]
    m = c("m")

    def lines_where(condition: Column) -> Column:
        return F.when(condition, m).otherwise(0)

    measures = {
        "line_n": m,
        "qty_sum": c("sls_quantity") * m,
        "sales_sum": c("sls_sales") * m,
        "price_sum": c("sls_price") * m,
        "price_n": lines_where(c("sls_price").isNotNull()),
        "ship_sum": c("days_to_ship") * m,
        "ship_n": lines_where(c("days_to_ship").isNotNull()),
        "due_sum": c("days_until_due") * m,
        "due_n": lines_where(c("days_until_due").isNotNull()),
        "fast_n": lines_where(c("days_to_ship") <= 2),
        "slow_n": lines_where(c("days_to_ship") > 5),
    }
    bought = sold.groupBy(*grain, "sls_cust_id").agg(*[F.sum(v).alias(name) for name, v in measures.items()])

    # A customer id has a row per distinct profile; only its first counts as the buyer.
    profile = ["cst_id", "cst_gndr", "cst_marital_status"]
    people = collapse(customers.where(c("cst_id").isNotNull()).select(*profile), profile, "k")
    people = people.withColumn("profile_no", F.row_number().over(Window.partitionBy("cst_id").orderBy(*profile[1:])))
    is_buyer = c("sls_cust_id").isNotNull() & (F.coalesce(c("profile_no"), F.lit(1)) == 1)
    buyers = bought.join(people, bought["sls_cust_id"] == people["cst_id"], "left").select(
        *grain,
        *profile[1:],
        is_buyer.cast("long").alias("unique_customers"),
        *[(c(name) * F.coalesce(c("k"), F.lit(1))).alias(name) for name in measures],
    )
    modes = {"cst_gndr": "most_common_gender", "cst_marital_status": "most_common_marital_status"}
    agg = most_common_each(buyers, grain, modes, "line_n", ("unique_customers", *list(measures)[1:]))
    orders = sold.groupBy(*grain).agg(F.count_distinct("sls_ord_num").alias("total_orders"))
    agg = _join_on_grain(agg, orders, grain)
    taxonomy = collapse(categories.select("cat", "subcat"), ["cat", "subcat"])
    rows = agg.join(taxonomy, agg["prd_line"] == taxonomy["cat"], "left")
    revenue = weighted("sales_sum")
    w = Window.partitionBy("product_line", "order_month").orderBy(
        c("order_year").asc_nulls_last(),
        c("order_day_of_week").asc_nulls_last(),
        c("cat").asc_nulls_last(),
        c("subcat").asc_nulls_last(),
    )
    shaped = rows.select(
        "order_year",
        "order_month",
        D.month_name("order_month").alias("month_name"),
        "order_quarter",
        "order_day_of_week",
        D.day_name("order_day_of_week").alias("day_name"),
        c("prd_line").alias("product_line"),
        c("cat").alias("product_category"),
        c("subcat").alias("product_subcategory"),
        "total_orders",
        "unique_customers",
        weighted("qty_sum").alias("total_quantity"),
        revenue.alias("total_revenue"),
        _mean_price().alias("avg_price"),
        exact_ratio(c("ship_sum"), c("ship_n"), 1).alias("avg_days_to_ship"),
        exact_ratio(c("due_sum"), c("due_n"), 1).alias("avg_days_until_due"),
        weighted("fast_n").alias("fast_shipped_orders"),
        weighted("slow_n").alias("slow_shipped_orders"),
        L.season("order_month").alias("season"),
        "most_common_gender",
        "most_common_marital_status",
        c("cat"),
        c("subcat"),
    )
    prev = F.lag("total_revenue").over(w)
    return (
        shaped.withColumn("prev_year_month_revenue", prev)
        .withColumn(
            "yoy_growth_percentage",
            as_money(
                truncating_div(c("total_revenue") - c("prev_year_month_revenue"), c("prev_year_month_revenue"))
                * 100
            ),
        )
        .drop("cat", "subcat")
        .orderBy(
            c("order_year").desc_nulls_first(),
            c("order_month").desc_nulls_first(),
            c("total_revenue").desc_nulls_first(),
        )
    )
