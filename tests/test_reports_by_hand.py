"""Reports over a few hand-written rows, with the results worked out by hand.  All rows are made up for the tests."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from helpers import customer, frames, product, sale

from salesmart.plans import customers as C
from salesmart.plans import products as P
from salesmart.plans import quality as Q
from salesmart.plans import timeline as TL

D = dt.date
AS_OF = D(2025, 1, 1)


@pytest.fixture(scope="module")
def t(spark):
    sunday = sale("A", "P1", 1, 20240107, qty=1, price=60000)
    return frames(
        spark,
        sales=[
            sunday,
            sunday,
            sale("A", "P2", 1, 20240108, qty=3, price=10),
            sale("B", "p1", 2, 20231231, qty=6, price=5, ship_dt=20240108, due_dt=20240110),
            sale("C", "P1", None, None, qty=None, price=None),
            sale("D", None, 9, 20240601, qty=2, price=7),
        ],
        customers=[customer(1), customer(1), customer(3), customer(None, "K0")],
        products=[
            product(1, "P1"),
            product(2, "P1", line="Toys", start=dt.datetime(2026, 1, 1)),
            product(3, "P2", end=dt.datetime(2024, 12, 31, 23, 59, 59)),
            product(4, "P3", line=None, end=dt.datetime(2025, 1, 1, 23, 59, 59)),
        ],
        demographics=[("CST-1", D(2000, 1, 2), "M"), ("CST-1", D(1990, 1, 1), "M")],
        categories=[("1", "Books", "Novels", "A"), ("2", "Books", "Comics", "A"), ("3", "Books", "Comics", "A"), ("4", "Toys ", "X", "A")],
    )


def rows(df, *columns):
    return Counter(tuple(r) for r in (df.select(*columns) if columns else df).collect())


def test_lines_customers_and_products_without_a_partner(t):
    orphans = Q.orphan_sales_lines(t["sales"], t["products"], t["customers"])
    assert rows(orphans, "sls_ord_num", "missing_product", "missing_customer") == Counter([("B", True, True), ("C", False, True), ("D", True, True)])
    assert rows(Q.customers_without_sales(t["customers"], t["sales"]), "cst_id") == Counter([(3,), (None,)])
    assert rows(Q.products_without_sales(t["products"], t["sales"]), "prd_id") == Counter([(4,)])


def test_taxonomy_rows_per_line(t):
    assert rows(Q.category_fanout(t["products"], t["categories"])) == Counter([("Books", 2, 3, 2), ("Toys", 1, 0, 0), (None, 1, 0, 0)])


def test_ages_and_spend_tiers(t):
    ages = rows(C.customer_age_bands(t["customers"], t["demographics"], AS_OF), "cst_id", "age", "age_group_5", "age_group_4")
    assert ages == Counter({(1, 24, "18-24", "18-29"): 2, (1, 35, "35-44", "30-39"): 2, (3, None, "55+", "50+"): 1, (None, None, "55+", "50+"): 1})
    assert rows(C.customer_spend_tiers(t["customers"], t["sales"])) == Counter([(1, 120030, "VIP", "VIP"), (3, None, "Standard", "New/Low")])


def test_lines_that_customers_buy(t):
    assert rows(C.favorite_category_per_customer(t["sales"], t["products"])) == Counter([(1, 5, "Books"), (2, 0, None), (9, 0, None)])
    assert rows(C.customer_category_list(t["sales"], t["products"])) == Counter([(1, 2, "Books, Toys"), (2, 0, None), (9, 0, None)])


def test_revenue_concentration(t):
    first, second = sorted(map(tuple, C.customer_revenue_concentration(t["sales"], 2).collect()))
    assert first == (1, 1, 120030, pytest.approx(120030 / 120074), pytest.approx(120030 / 120074))
    assert second == (2, 2, 30, pytest.approx(30 / 120074), pytest.approx(120060 / 120074))


def test_lifecycle_and_daily_sales_of_lines(t):
    states = rows(P.product_lifecycle_status(t["products"], AS_OF), "prd_id", "product_status")
    assert states == Counter([(1, "Active"), (2, "Not Started"), (3, "Discontinued"), (4, "Active")])
    assert rows(P.daily_sales_by_line(t["sales"], t["products"])) == Counter(
        [
            (D(2024, 1, 7), "Books", 2, 1, 2, 120000),
            (D(2024, 1, 7), "Toys", 2, 1, 2, 120000),
            (D(2024, 1, 8), "Books", 1, 1, 3, 30),
            (None, "Books", 1, 1, None, None),
            (None, "Toys", 1, 1, None, None),
        ]
    )


def test_sales_by_buyer_weekday_and_season(t):
    assert rows(P.sales_by_buyer_type(t["sales"])) == Counter([("Bulk Buyer", 1, 6, 30), ("Regular Buyer", 1, 3, 30), ("Single Buyer", 4, 4, 120014)])
    assert rows(TL.sales_by_weekday(t["sales"])) == Counter(
        [(0, "Sunday", 3, 2, 120030), (1, "Monday", 1, 1, 30), (6, "Saturday", 1, 1, 14), (None, None, 1, 1, None)]
    )
    assert rows(TL.sales_by_season(t["sales"])) == Counter(
        [(2024, "Winter", 3, 1, 120030), (2023, "Winter", 1, 1, 30), (2024, "Summer", 1, 1, 14), (None, None, 1, 1, None)]
    )


def test_fulfilment_and_order_value_per_month(t):
    two, thirteen, eight = Decimal("2.0"), Decimal("13.0"), Decimal("8.0")
    assert rows(TL.shipping_speed_by_month(t["sales"])) == Counter(
        [(2024, 1, 3, 3, 0, 0, two, thirteen), (2023, 12, 1, 0, 1, 0, eight, two), (2024, 6, 1, 1, 0, 0, two, thirteen), (None, None, 1, 0, 0, 1, None, None)]
    )
    assert rows(TL.monthly_avg_order_value(t["sales"])) == Counter(
        [(2024, 1, 1, 120030, Decimal(120030)), (2023, 12, 1, 30, Decimal(30)), (2024, 6, 1, 14, Decimal(14)), (None, None, 1, None, None)]
    )
