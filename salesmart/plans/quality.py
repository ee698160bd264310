"""Data-quality reports on the raw tables.

These run before the marts are built, to judge a load: repeated dimension
keys (which multiply every sum joined through them), sales lines that inner
joins drop, records without sales, the taxonomy fan-out per product line,
and counts of sales lines breaking each data rule.  Nothing is removed from
any table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import schemas as S
from salesmart.functions.dates import is_valid_yyyymmdd, parsed_yyyymmdd

c = F.col

# Dimension and lookup key columns checked for repeats: (table, column).
CHECKED_KEYS = [
    (S.CUSTOMERS, "cst_id"),
    (S.PRODUCTS, "prd_id"),
    (S.PRODUCTS, "prd_key"),
    (S.DEMOGRAPHICS, "cid"),
    (S.CATEGORIES, "id"),
    (S.LOCATIONS, "cid"),
]

# Sales data rules, in report order.
SALES_RULES = [
    "missing_order_number",
    "missing_product",
    "missing_customer",
    "missing_order_date",
    "invalid_date",
    "ship_before_order",
    "total_mismatch",
    "missing_price",
    "non_positive_price",
    "non_positive_quantity",
    "unknown_product",
    "unknown_customer",
]


def repeated_keys(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row of ``df``.

    Whole rows are counted first, so ``distinct_rows`` (1 means exact
    repeats only) needs no distinct aggregate over a hot key.
    """
    whole = df.where(c(column).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        whole.groupBy(column)
        .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(c("row_count") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("key_column"),
            c(column).cast("string").alias("key_value"),
            "row_count",
            "distinct_rows",
        )
    )


def dimension_duplicate_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated key values of every checked dimension and lookup key."""
    parts = [repeated_keys(tables[t], t, col) for t, col in CHECKED_KEYS]
    return reduce(DataFrame.unionByName, parts)


def _with_known_keys(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales lines flagged with whether their product key and customer id exist."""
    prd = products.select(c("prd_key").alias("_pk")).where(c("_pk").isNotNull()).distinct()
    cst = customers.select(c("cst_id").alias("_ck")).where(c("_ck").isNotNull()).distinct()
    return (
        sales.join(prd, sales["sls_prd_key"] == prd["_pk"], "left")
        .join(cst, sales["sls_cust_id"] == cst["_ck"], "left")
        .withColumns({"_known_product": c("_pk").isNotNull(), "_known_customer": c("_ck").isNotNull()})
        .drop("_pk", "_ck")
    )


def orphan_sales_lines(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales lines whose product or customer is NULL or unknown."""
    flagged = _with_known_keys(sales, products, customers)
    return flagged.select(
        *S.SALES_COLUMNS,
        (~c("_known_product")).alias("missing_product"),
        (~c("_known_customer")).alias("missing_customer"),
    ).where(c("missing_product") | c("missing_customer"))


def customers_without_sales(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Customer records whose id appears on no sales line (NULL ids included)."""
    sold = sales.select(c("sls_cust_id").alias("cst_id")).where(c("cst_id").isNotNull()).distinct()
    return customers.join(sold, "cst_id", "left_anti").select(*S.CUSTOMER_COLUMNS)


def products_without_sales(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Product records whose key was never sold (NULL keys included)."""
    sold = sales.select(c("sls_prd_key").alias("prd_key")).where(c("prd_key").isNotNull()).distinct()
    return products.join(sold, "prd_key", "left_anti").select(*S.PRODUCT_COLUMNS)


def category_fanout(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per product line: product rows, matching taxonomy rows and subcategories."""
    lines = products.groupBy("prd_line").agg(F.count(F.lit(1)).alias("product_rows"))
    taxonomy = categories.groupBy("cat").agg(
        F.count(F.lit(1)).alias("taxonomy_rows"),
        F.count_distinct("subcat").alias("distinct_subcategories"),
    )
    joined = lines.join(taxonomy, lines["prd_line"] == taxonomy["cat"], "left")
    return joined.select(
        "prd_line",
        "product_rows",
        F.coalesce(c("taxonomy_rows"), F.lit(0)).alias("taxonomy_rows"),
        F.coalesce(c("distinct_subcategories"), F.lit(0)).alias("distinct_subcategories"),
    )


def sales_data_quality_summary(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Number of sales lines breaking each data rule; all rules always listed.

    One pass over the sales table computes every count; the single result
    row is then turned into one row per rule.
    """
    flagged = _with_known_keys(sales, products, customers)
    order_d, ship_d = parsed_yyyymmdd("sls_order_dt"), parsed_yyyymmdd("sls_ship_dt")
    invalid = reduce(
        lambda a, b: a | b,
        [c(col).isNotNull() & ~is_valid_yyyymmdd(col) for col in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")],
    )
    qty, price, total = c("sls_quantity"), c("sls_price"), c("sls_sales")
    tests = {
        "missing_order_number": c("sls_ord_num").isNull(),
        "missing_product": c("sls_prd_key").isNull(),
        "missing_customer": c("sls_cust_id").isNull(),
        "missing_order_date": c("sls_order_dt").isNull(),
        "invalid_date": invalid,
        "ship_before_order": order_d.isNotNull() & ship_d.isNotNull() & (ship_d < order_d),
        "total_mismatch": total.isNotNull()
        & qty.isNotNull()
        & price.isNotNull()
        & (total.cast("long") != qty.cast("long") * price.cast("long")),
        "missing_price": price.isNull(),
        "non_positive_price": price <= 0,
        "non_positive_quantity": qty <= 0,
        "unknown_product": c("sls_prd_key").isNotNull() & ~c("_known_product"),
        "unknown_customer": c("sls_cust_id").isNotNull() & ~c("_known_customer"),
    }
    counts = flagged.agg(*[F.count_if(F.coalesce(tests[r], F.lit(False))).alias(r) for r in SALES_RULES])
    stacked = ", ".join(f"'{r}', `{r}`" for r in SALES_RULES)
    return counts.selectExpr(f"stack({len(SALES_RULES)}, {stacked}) AS (rule, violating_rows)")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, filled and distinct values and total text length of every column of raw tables.

    Values are counted as (column, value) first, so a value that fills most of
    a column is combined before the shuffle.  ``text_length`` is NULL for
    other types and for columns without values; an empty table has its rows.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [(name, f.name, f.dataType.typeName() == "string") for name, df in tables.items() for f in df.schema]
    declared = spark.createDataFrame(columns, "table_name string, column_name string, is_text boolean")

    def cells(name: str, df: DataFrame) -> DataFrame:
        fields = [F.struct(F.lit(x).alias("column_name"), c(x).cast("string").alias("value")) for x in df.columns]
        return df.select(F.lit(name).alias("table_name"), F.inline(F.array(*fields)))

    values = reduce(DataFrame.unionAll, [cells(name, df) for name, df in tables.items()])
    counted = values.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    found = counted.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("loaded_rows"),
        F.sum(F.when(c("value").isNotNull(), c("n"))).alias("filled_rows"),
        F.count("value").alias("distinct_values"),
        F.sum(F.length("value") * c("n")).alias("text_length"),
    )
    none = F.lit(0).cast("long")
    return declared.join(found, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        *[F.coalesce(name, none).alias(name) for name in ("loaded_rows", "filled_rows", "distinct_values")],
        F.when(c("is_text"), c("text_length")).alias("text_length"),
    )
