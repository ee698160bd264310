"""Cleaned sales and customers, and reports that need them.

Unlike the marts, which keep every joined row, these plans count each sales
line once: repeated products, customers and locations are reduced to one row
per key before they are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart import schemas as S
from salesmart.functions import dates as D
from salesmart.operators.ranking import best_per_group, order_key

c = F.col

# Spellings of marital status in the extracts, in lower case.
MARITAL_STATUS = {
    "m": "Married",
    "married": "Married",
    "женат": "Married",
    "замужем": "Married",
    "s": "Single",
    "single": "Single",
    "не замужем": "Single",
    "не женат": "Single",
    "холост": "Single",
    "divorced": "Divorced",
    "widowed": "Widowed",
}
GENDER = {"m": "Male", "male": "Male", "f": "Female", "female": "Female"}

# Prefix that some ERP rows carry before the customer key.
LEGACY_PREFIX = "LGC"


def _filled(name: str) -> Column:
    """A text without surrounding spaces; NULL if nothing is left."""
    return F.nullif(F.trim(c(name)), F.lit(""))


def _spelled(name: str, spellings: dict[str, str]) -> Column:
    pairs = [F.lit(x) for pair in spellings.items() for x in pair]
    return F.try_element_at(F.create_map(*pairs), F.lower(F.trim(c(name))))


def _latest_start() -> Column:
    """An interval that is shorter, the later a product version starts."""
    return F.expr("timestamp_ntz'1970-01-01 00:00:00' - prd_start_dt")


def clean_sales(sales: DataFrame) -> DataFrame:
    """Sales lines without exact repeats, with real dates and consistent totals.

    Revenue is quantity times unsigned price where both are known, else the
    line total as extracted; ``corrected`` marks lines where the two differ.
    A non-NULL date that is not a real date fails the job.
    """
    price = F.abs(c("sls_price").cast("long"))
    revenue = F.coalesce(c("sls_quantity") * price, c("sls_sales").cast("long"))
    return sales.select(*S.SALES_COLUMNS).distinct().select(
        c("sls_ord_num").alias("order_number"),
        c("sls_prd_key").alias("product_key"),
        c("sls_cust_id").alias("customer_id"),
        D.yyyymmdd_to_date("sls_order_dt").alias("order_date"),
        D.yyyymmdd_to_date("sls_ship_dt").alias("ship_date"),
        D.yyyymmdd_to_date("sls_due_dt").alias("due_date"),
        c("sls_quantity").alias("quantity"),
        price.alias("price"),
        revenue.alias("revenue"),
        (~revenue.eqNullSafe(c("sls_sales").cast("long"))).alias("corrected"),
    )


def customer_countries(customers: DataFrame, customer_locations: DataFrame) -> DataFrame:
    """``customer_id`` and ``country_code``: where each customer moved last; ties go to the lowest code."""
    keys = customers.where("cst_id is not null").select("cst_id", "cst_key").distinct()
    places = customer_locations.select("cid", F.upper(_filled("loc")).alias("country_code"), F.unix_date("since").alias("day"))
    located = keys.join(places.where("country_code is not null"), c("cst_key") == c("cid"))
    latest = best_per_group(located, ["cst_id"], [order_key("day", True, nulls_first=False), order_key("country_code")], ["country_code"])
    return latest.withColumnRenamed("cst_id", "customer_id")


def clean_customers(customers: DataFrame, demographics: DataFrame, customer_locations: DataFrame) -> DataFrame:
    """One row per customer id, from its latest record, with birth date and country.

    ERP keys match whatever their case, surrounding blanks or legacy prefix.
    A customer whose ERP rows give different birth dates has none.
    """
    attributes = ["cst_key", "cst_firstname", "cst_lastname", "cst_gndr", "cst_marital_status"]
    newest = order_key(F.unix_date("cst_create_date"), True, nulls_first=False)
    known = customers.where("cst_id is not null")
    latest = best_per_group(known, ["cst_id"], [newest, *map(order_key, attributes)], attributes)

    key = F.upper(F.trim(c("cid")))
    bare = F.when(key.startswith(LEGACY_PREFIX), F.substring(key, len(LEGACY_PREFIX) + 1, 1 << 30))
    born = demographics.where("bdate is not null").select(F.explode(F.array_compact(F.array(key, bare))).alias("_key"), "bdate")
    born = born.groupBy("_key").agg(F.min("bdate").alias("first"), F.max("bdate").alias("last"))
    born = born.select("_key", F.when(c("first") == c("last"), c("first")).alias("birth_date"))

    people = latest.select(
        c("cst_id").alias("customer_id"),
        c("cst_key").alias("customer_key"),
        _filled("cst_firstname").alias("first_name"),
        _filled("cst_lastname").alias("last_name"),
        _spelled("cst_gndr", GENDER).alias("gender"),
        _spelled("cst_marital_status", MARITAL_STATUS).alias("marital_status"),
        F.upper(F.trim("cst_key")).alias("_key"),
    )
    countries = customer_countries(customers, customer_locations)
    return people.join(born, "_key", "left").drop("_key").join(countries, "customer_id", "left")


def product_attributes(products: DataFrame) -> DataFrame:
    """``product_key`` with the name and line of its latest version."""
    order = [order_key(_latest_start()), order_key("prd_id", True, nulls_first=False), order_key("prd_nm"), order_key("prd_line")]
    latest = best_per_group(products.where("prd_key is not null"), ["prd_key"], order, ["prd_nm", "prd_line"])
    return latest.select(
        c("prd_key").alias("product_key"), F.trim("prd_nm").alias("product_name"), F.trim("prd_line").alias("product_line")
    )


def sales_lines(cleaned_sales: DataFrame, cleaned_customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every cleaned sales line once, with its product's and customer's attributes."""
    lines = cleaned_sales.select("order_number", "product_key", "customer_id", "order_date", "quantity", "revenue")
    people = cleaned_customers.select("customer_id", "gender", "birth_date", "country_code")
    wide = lines.join(product_attributes(products), "product_key", "left").join(people, "customer_id", "left")
    return wide.select(*lines.columns, "product_name", "product_line", "gender", "birth_date", "country_code")


def country_sales(sales: DataFrame, customers: DataFrame, customer_locations: DataFrame, countries: DataFrame) -> DataFrame:
    """Buyers, orders and revenue per country; NULL for sales whose customer has none."""
    # One row per customer and order, so a customer with very many lines stays spread out.
    orders = sales.groupBy(c("sls_cust_id").alias("customer_id"), "sls_ord_num").agg(F.sum("sls_sales").alias("revenue"))
    totals = orders.join(customer_countries(customers, customer_locations), "customer_id", "left").groupBy("country_code")
    totals = totals.agg(
        F.count_distinct("customer_id").alias("buyers"), F.count_distinct("sls_ord_num").alias("orders"), F.sum("revenue").alias("revenue")
    )
    names = countries.groupBy(F.upper(_filled("cid")).alias("country_code")).agg(F.min(_filled("cntry")).alias("country_name"))
    return totals.join(names, "country_code", "left").select("country_code", "country_name", "buyers", "orders", "revenue")


def profit_at_valid_cost(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly profit per product line at the cost valid on each order date.

    Lines are summed per product and day before versions are matched.  Of
    several valid versions the latest counts.  Lines without a known total,
    quantity or cost add to ``revenue`` only.
    """
    known = c("sls_sales").isNotNull() & c("sls_quantity").isNotNull()
    days = sales.groupBy("sls_prd_key", D.yyyymmdd_to_date("sls_order_dt").alias("order_date")).agg(
        F.sum("sls_sales").alias("revenue"),
        F.sum(F.when(known, c("sls_sales"))).alias("known_revenue"),
        F.sum(F.when(known, c("sls_quantity"))).alias("known_quantity"),
    )
    versions = products.select("prd_key", "prd_id", "prd_cost", "prd_start_dt", "prd_end_dt").distinct()
    midnight = c("order_date").cast("timestamp_ntz")
    valid = (
        (c("sls_prd_key") == c("prd_key"))
        & c("order_date").isNotNull()
        & (c("prd_start_dt").isNull() | (c("prd_start_dt") <= midnight))
        & (c("prd_end_dt").isNull() | (c("prd_end_dt") >= midnight))
    )
    order = [order_key(_latest_start()), order_key("prd_id", True, nulls_first=False), order_key("prd_cost", True, nulls_first=False)]
    measures = ["revenue", "known_revenue", "known_quantity", "prd_cost"]
    costed = best_per_group(days.join(versions, valid, "left"), ["sls_prd_key", "order_date"], order, measures)
    lines = product_attributes(products).select(c("product_key").alias("sls_prd_key"), "product_line")
    months = costed.join(lines, "sls_prd_key", "left").groupBy(
        F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"), "product_line"
    )
    sums = months.agg(
        F.sum("revenue").alias("revenue"),
        F.sum(F.when(c("prd_cost").isNotNull(), c("known_revenue"))).alias("costed_revenue"),
        F.sum(c("prd_cost") * c("known_quantity")).alias("cost"),
    )
    return sums.withColumn("profit", c("costed_revenue") - c("cost"))
