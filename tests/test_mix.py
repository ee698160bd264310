"""Sales-mix reports and lapsed buyers on small hand-written tables."""

import datetime as dt

import pytest
from helpers import by_key, frames, product, sale

from salesmart.plans import customers as C
from salesmart.plans import mix as MX


def test_order_size_distribution_counts_repeats_and_skips_null_orders(spark):
    rows = [
        sale("O1", "K1", 1, qty=2),
        sale("O1", "K1", 1, qty=2),  # a repeated row counts as a line
        sale("O1", "K2", 1, qty=None),
        sale("O2", "K1", 2, qty=1),
        sale("O3", "K2", 3, qty=4),
        sale("O4", "K1", 3, qty=1),
        sale("O4", "K2", 3, qty=3),
        sale(None, "K1", 4, qty=9),  # no order number: not an order
    ]
    got = by_key(MX.order_size_distribution(frames(spark, sales=rows)["sales"]), "lines")
    assert set(got) == {1, 2, 3}
    assert (got[1]["orders"], got[1]["units"]) == (2, 5)
    assert (got[2]["orders"], got[2]["units"]) == (1, 4)
    assert (got[3]["orders"], got[3]["units"]) == (1, 4)
    assert got[1]["order_share"] == pytest.approx(0.5)
    assert sum(r["order_share"] for r in got.values()) == pytest.approx(1.0)


def test_order_size_distribution_of_a_hot_order(spark):
    rows = [sale("HOT", f"K{i % 7}", 1) for i in range(500)] + [sale(f"O{i}", "K1", 2) for i in range(10)]
    got = by_key(MX.order_size_distribution(frames(spark, sales=rows)["sales"]), "lines")
    assert {k: v["orders"] for k, v in got.items()} == {500: 1, 1: 10}


def test_line_month_share_repeats_versions_and_drops_unknown_and_undated(spark):
    prods = [
        product(1, "K1", line="Bikes"),
        product(2, "K1", line="Bikes"),  # a second version repeats K1's lines
        product(3, "K2", line="Books"),
        product(4, "K3", line=None),
    ]
    rows = [
        sale("O1", "K1", 1, order_dt=20240110, qty=1, price=10),
        sale("O2", "K2", 1, order_dt=20240111, qty=1, price=30),
        sale("O3", "K3", 1, order_dt=20240112, qty=1, price=20),
        sale("O4", "K9", 1, order_dt=20240113, qty=1, price=99),  # unknown product
        sale("O5", "K2", 1, order_dt=None, qty=1, price=99),  # no order date
        sale("O6", "K2", 1, order_dt=20240201, qty=1, price=0),
    ]
    t = frames(spark, sales=rows, products=prods)
    got = {(r.order_month, r.product_line): r for r in MX.line_month_revenue_share(t["sales"], t["products"]).collect()}
    assert set(got) == {(1, "Bikes"), (1, "Books"), (1, None), (2, "Books")}
    assert got[(1, "Bikes")].revenue == 20 and got[(1, "Bikes")].month_revenue == 70
    assert got[(1, "Books")].revenue_share == pytest.approx(30 / 70)
    assert got[(1, None)].revenue_share == pytest.approx(20 / 70)
    assert got[(2, "Books")].revenue_share is None  # a month without revenue has no shares


def test_lapsed_customers_at_the_boundary(spark):
    as_of = dt.date(2025, 1, 1)
    rows = [
        sale("O1", "K1", 1, order_dt=20231231, price=10),  # 367 days: lapsed
        sale("O2", "K1", 1, order_dt=20231201, price=5),
        sale("O3", "K1", 2, order_dt=20240102, price=10),  # exactly 365 days: not lapsed
        sale("O4", "K1", 3, order_dt=20240601, price=10),
        sale("O5", "K1", 4, order_dt=None, price=10),  # no date at all: left out
        sale("O6", "K1", None, order_dt=20200101, price=10),  # no customer: left out
        sale("O7", "K1", 5, order_dt=20231231, price=None, qty=None),
        sale("O7", "K2", 5, order_dt=20231230, price=None, qty=None),
    ]
    got = by_key(C.lapsed_customers(frames(spark, sales=rows)["sales"], as_of, 365), "cst_id")
    assert set(got) == {1, 5}
    assert got[1]["days_since_last_order"] == 367 and got[1]["orders"] == 2 and got[1]["lifetime_revenue"] == 15
    assert got[5]["orders"] == 1 and got[5]["lifetime_revenue"] is None
