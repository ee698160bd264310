"""Cleaned tables and the reports built on them.  All rows are made up for the tests."""

import datetime as dt

from conftest import data_dir
from helpers import as_set, by_key, customer, frames, product, sale

from salesmart import jobs
from salesmart import schemas as S
from salesmart.plans import silver


def places(spark, rows):
    return spark.createDataFrame(rows, S.CUSTOMER_LOCATIONS_SCHEMA)


def test_clean_sales_drops_repeats_and_mends_totals(spark):
    rows = [
        sale("A", "p", 1, qty=2, price=-5, sales=10),
        sale("A", "p", 1, qty=2, price=-5, sales=10),
        sale("B", "p", 1, qty=2, price=5, sales=11),
        sale("C", "p", None, qty=None, price=5, sales=7),
        sale("D", "p", 1, qty=3, price=5, sales=None)[:6] + (None, 3, 5),
    ]
    got = by_key(silver.clean_sales(frames(spark, sales=rows)["sales"]), "order_number")
    assert {k: (r["price"], r["revenue"], r["corrected"]) for k, r in got.items()} == {
        "A": (5, 10, False),
        "B": (5, 10, True),
        "C": (5, 7, False),
        "D": (5, 15, True),
    }
    assert got["A"]["order_date"] == dt.date(2024, 1, 10)


def test_clean_customers_take_the_latest_record_and_match_erp_keys(spark):
    t = frames(
        spark,
        customers=[
            customer(1, "K1", first=" Ann ", marital="M", gender=" f", created=dt.date(2020, 1, 1)),
            customer(1, "K1", first="Anna", marital="SINGLE ", gender="n/a", created=None),
            customer(2, "K2", first=" ", gender="Male"),
            customer(None, "K3"),
        ],
        demographics=[("lgck1 ", dt.date(1990, 2, 3), "F"), ("K2", dt.date(1980, 1, 1), "M"), ("k2", dt.date(1981, 1, 1), "M")],
    )
    homes = places(spark, [("K1", "de ", dt.date(2021, 1, 1)), ("K1", "FR", None), ("K2", " ", dt.date(2022, 1, 1))])
    got = as_set(silver.clean_customers(t["customers"], t["demographics"], homes))
    assert got == {
        (1, "K1", "Ann", "Lee", "Female", "Married", dt.date(1990, 2, 3), "DE"),
        (2, "K2", None, "Lee", "Male", "Married", None, None),
    }


def test_country_sales_count_each_line_once(spark):
    t = frames(
        spark,
        sales=[sale("A", "p", 1), sale("A", "p", 1), sale("B", "p", 2), sale("C", "p", None)],
        customers=[customer(1, "K1"), customer(1, "K1"), customer(2, "K2")],
        locations=[("DE", " Germany"), ("de", "Zzz"), (None, "Nowhere")],
    )
    homes = places(spark, [("K1", "DE", dt.date(2020, 1, 1)), ("K1", "DE", dt.date(2020, 1, 1)), ("K1", "AT", None)])
    got = as_set(silver.country_sales(t["sales"], t["customers"], homes, t["locations"]))
    assert got == {("DE", "Germany", 1, 1, 200), (None, None, 1, 2, 200)}


def test_profit_uses_the_version_valid_on_the_order_date(spark):
    t = frames(
        spark,
        sales=[sale("A", "p", 1, 20240110), sale("B", "p", 1, 20240120, qty=2), sale("C", "x", 1), sale("D", "p", 1, None)],
        products=[
            product(1, "p", cost=10, end=dt.datetime(2024, 1, 14, 23, 59, 59)),
            product(2, "p", cost=20, line="Books ", start=dt.datetime(2024, 1, 15)),
        ],
    )
    got = as_set(silver.profit_at_valid_cost(t["sales"], t["products"]))
    assert got == {(2024, 1, "Books", 300, 300, 50, 250), (2024, 1, None, 100, None, None, None), (None, None, "Books", 100, None, None, None)}


def test_sales_lines_view_holds_every_cleaned_line_once(spark):
    folder = data_dir("sf0.001")
    total = "count(1)", "sum(quantity)", "sum(revenue)"
    lines = jobs.publish_sales_lines(spark, folder)
    assert lines.selectExpr(*total).first() == jobs.build_clean_sales(spark, folder).selectExpr(*total).first()
    assert lines.where("product_name is not null and country_code is not null").count() > 0
