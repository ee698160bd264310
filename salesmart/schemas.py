"""Declared schemas of the six raw CRM / ERP extracts.

Every text column is declared as at most 50 characters wide.  Integer ids are
64-bit; money, quantities and ``yyyymmdd`` dates are 32-bit integers.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Declared width of every text column, in Unicode characters.
TEXT_WIDTH = 50

SALES = "crm_sales_details"
SALES_UPDATE = "crm_sales_details_update"
CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
DEMOGRAPHICS = "erp_cust_az12"
CATEGORIES = "erp_px_cat_g1v2"
LOCATIONS = "erp_loc_a101"
CUSTOMER_LOCATIONS = "erp_cust_loc"

RAW_TABLES = [CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, CATEGORIES, LOCATIONS]


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STRING, INT, LONG = T.StringType(), T.IntegerType(), T.LongType()

SALES_SCHEMA = _struct(
    ("sls_ord_num", STRING),
    ("sls_prd_key", STRING),
    ("sls_cust_id", LONG),
    ("sls_order_dt", INT),
    ("sls_ship_dt", INT),
    ("sls_due_dt", INT),
    ("sls_sales", INT),
    ("sls_quantity", INT),
    ("sls_price", INT),
)

CUSTOMERS_SCHEMA = _struct(
    ("cst_id", LONG),
    ("cst_key", STRING),
    ("cst_firstname", STRING),
    ("cst_lastname", STRING),
    ("cst_marital_status", STRING),
    ("cst_gndr", STRING),
    ("cst_create_date", T.DateType()),
)

PRODUCTS_SCHEMA = _struct(
    ("prd_id", LONG),
    ("prd_key", STRING),
    ("prd_nm", STRING),
    ("prd_cost", INT),
    ("prd_line", STRING),
    ("prd_start_dt", T.TimestampNTZType()),
    ("prd_end_dt", T.TimestampNTZType()),
)

DEMOGRAPHICS_SCHEMA = _struct(("cid", STRING), ("bdate", T.DateType()), ("gen", STRING))

CATEGORIES_SCHEMA = _struct(
    ("id", STRING), ("cat", STRING), ("subcat", STRING), ("maintenance", STRING)
)

LOCATIONS_SCHEMA = _struct(("cid", STRING), ("cntry", STRING))

CUSTOMER_LOCATIONS_SCHEMA = _struct(("cid", STRING), ("loc", STRING), ("since", T.DateType()))

SCHEMAS: dict[str, T.StructType] = {
    SALES: SALES_SCHEMA,
    SALES_UPDATE: SALES_SCHEMA,
    CUSTOMERS: CUSTOMERS_SCHEMA,
    PRODUCTS: PRODUCTS_SCHEMA,
    DEMOGRAPHICS: DEMOGRAPHICS_SCHEMA,
    CATEGORIES: CATEGORIES_SCHEMA,
    LOCATIONS: LOCATIONS_SCHEMA,
    CUSTOMER_LOCATIONS: CUSTOMER_LOCATIONS_SCHEMA,
}

SALES_COLUMNS = SALES_SCHEMA.fieldNames()
CUSTOMER_COLUMNS = CUSTOMERS_SCHEMA.fieldNames()
PRODUCT_COLUMNS = PRODUCTS_SCHEMA.fieldNames()


def text_columns(name: str) -> list[str]:
    """Names of the declared text columns of a raw table."""
    return [f.name for f in SCHEMAS[name].fields if isinstance(f.dataType, T.StringType)]
