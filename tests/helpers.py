"""Builders for small hand-written raw tables."""

import datetime as dt

from salesmart import schemas as S


def sales_rows(spark, rows):
    """Sales lines from tuples (order, product, customer, order_dt, ship_dt, due_dt, sales, qty, price)."""
    return spark.createDataFrame(rows, S.SALES_SCHEMA)


def sale(order, product, customer, order_dt=20240110, qty=1, price=100, sales=None, ship_dt=None, due_dt=None):
    if ship_dt is None and order_dt is not None:
        ship_dt = order_dt + 2
    if due_dt is None and order_dt is not None:
        due_dt = order_dt + 15
    if sales is None and qty is not None and price is not None:
        sales = qty * price
    return (order, product, customer, order_dt, ship_dt, due_dt, sales, qty, price)


def customer(cst_id, key=None, first="Ann", last="Lee", marital="M", gender="F", created=dt.date(2020, 1, 1)):
    return (cst_id, key or f"CST-{cst_id}", first, last, marital, gender, created)


def product(prd_id, key, name="Thing", cost=50, line="Books", start=dt.datetime(2020, 1, 1), end=None):
    return (prd_id, key, name, cost, line, start, end)


def frames(spark, sales=(), customers=(), products=(), demographics=(), categories=(), locations=()):
    return {
        "sales": spark.createDataFrame(list(sales), S.SALES_SCHEMA),
        "customers": spark.createDataFrame(list(customers), S.CUSTOMERS_SCHEMA),
        "products": spark.createDataFrame(list(products), S.PRODUCTS_SCHEMA),
        "demographics": spark.createDataFrame(list(demographics), S.DEMOGRAPHICS_SCHEMA),
        "categories": spark.createDataFrame(list(categories), S.CATEGORIES_SCHEMA),
        "locations": spark.createDataFrame(list(locations), S.LOCATIONS_SCHEMA),
    }


def as_set(df):
    return {tuple(r) for r in df.collect()}


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}
