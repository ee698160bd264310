"""Small hand-written cases of the customer, product and calendar reports."""

import datetime as dt
from decimal import Decimal

import pytest
from helpers import customer, frames, product, sale

from salesmart.plans import customers as C
from salesmart.plans import products as P
from salesmart.plans import quality as Q
from salesmart.plans import timeline as TL


def test_moving_average_counts_missing_days_as_zero(spark):
    t = frames(spark, sales=[sale("O1", "P", 1, 20240101, price=70), sale("O2", "P", 1, 20240108, price=7)])
    rows = {r.sales_date: r.avg_7d for r in TL.moving_avg_daily_revenue(t["sales"]).collect()}
    assert rows == {dt.date(2024, 1, 1): Decimal("10.00"), dt.date(2024, 1, 8): Decimal("1.00")}


def test_median_order_value_even_and_odd(spark):
    rows = [sale("A", "P", 1, 20240101, price=10), sale("A", "Q", 1, 20240215, price=5),
            sale("B", "P", 1, 20240110, price=30), sale("C", "P", 1, 20240111, price=40),
            sale("D", "P", 1, 20240112, price=100), sale("E", "P", 1, 20240301, price=3)]
    got = {(r.order_year, r.order_month): (r.orders, r.median_order_value) for r in TL.median_order_value_by_month(frames(spark, sales=rows)["sales"]).collect()}
    assert got == {(2024, 1): (4, 35.0), (2024, 3): (1, 3.0)}


def test_cohorts_and_new_customers(spark):
    rows = [sale("A", "P", 1, 20240105), sale("B", "P", 1, 20240310), sale("C", "P", 2, 20240301), sale("D", "P", 2, 20240302)]
    s = frames(spark, sales=rows)["sales"]
    cohorts = {(r.cohort_month, r.months_since): (r.cohort_size, r.active_customers) for r in C.cohort_retention_monthly(s).collect()}
    assert cohorts == {(dt.date(2024, 1, 1), 0): (1, 1), (dt.date(2024, 1, 1), 2): (1, 1), (dt.date(2024, 3, 1), 0): (1, 1)}
    new = {(r.order_year, r.order_month): (r.active_customers, r.new_customers) for r in C.monthly_new_customers(s).collect()}
    assert new == {(2024, 1): (1, 1), (2024, 3): (2, 1)}


def test_running_revenue_and_repeat_interval(spark):
    rows = [sale("A", "P", 1, 20240101, price=5), sale("B", "P", 1, 20240111, price=7),
            ("C", "P", 1, 20240111, None, None, None, 1, 1), sale("D", "P", 1, 20240121, price=1)]
    s = frames(spark, sales=rows)["sales"]
    run = [(r.order_date.day, r.day_lines, r.cumulative_revenue) for r in C.running_customer_revenue(s).orderBy("order_date").collect()]
    assert run == [(1, 1, 5), (11, 2, 12), (21, 1, 13)]
    gap = C.repeat_purchase_interval(s).first()
    assert (gap.order_days, gap.avg_days_between) == (3, Decimal("10.00"))


def test_cost_history_orders_versions_and_skips_repeats(spark):
    p = frames(spark, products=[
        product(2, "K", cost=120, start=dt.datetime(2022, 1, 1)),
        product(1, "K", cost=100, start=dt.datetime(2021, 1, 1)),
        product(1, "K", cost=100, start=dt.datetime(2021, 1, 1)),
        product(3, "K", cost=None, start=None),
    ])["products"]
    rows = [(r.version_no, r.versions, r.prd_cost, r.previous_cost, r.cost_change) for r in P.product_cost_history(p).orderBy("version_no").collect()]
    assert rows == [(1, 3, 100, None, None), (2, 3, 120, 100, 20), (3, 3, None, 120, None)]


def test_calendar_yoy_matches_same_month_previous_year(spark):
    t = frames(spark, products=[product(1, "A", line=None)], sales=[
        sale("O1", "A", 1, 20230105, price=100), sale("O2", "A", 1, 20240120, price=150),
        sale("O3", "A", 1, 20240220, price=10)])
    rows = {(r.order_year, r.order_month): (r.prev_year_revenue, r.yoy_growth_pct) for r in P.calendar_yoy_by_line(t["sales"], t["products"]).collect()}
    assert rows == {(2023, 1): (None, None), (2024, 1): (100, Decimal("50.00")), (2024, 2): (None, None)}


def test_quality_summary_lists_every_rule(spark):
    t = frames(spark, products=[product(1, "A")], customers=[customer(1)], sales=[
        sale("O1", "A", 1, 20240110, ship_dt=20240101),
        ("O2", "X", 9, 20230230, None, None, 5, 2, 3),
        (None, None, None, None, None, None, None, 0, -1),
    ])
    got = {r.rule: r.violating_rows for r in Q.sales_data_quality_summary(t["sales"], t["products"], t["customers"]).collect()}
    assert got == {
        "missing_order_number": 1, "missing_product": 1, "missing_customer": 1, "missing_order_date": 1,
        "invalid_date": 1, "ship_before_order": 1, "total_mismatch": 1, "missing_price": 0,
        "non_positive_price": 1, "non_positive_quantity": 1, "unknown_product": 1, "unknown_customer": 1,
    }


def test_duplicate_report_counts_distinct_rows(spark):
    t = frames(spark, customers=[customer(1), customer(1), customer(1, marital="S"), customer(None), customer(None)])
    rows = Q.dimension_duplicate_report({"crm_cust_info": t["customers"], "crm_prd_info": t["products"],
                                         "erp_cust_az12": t["demographics"], "erp_px_cat_g1v2": t["categories"],
                                         "erp_loc_a101": t["locations"]}).collect()
    assert [(r.table_name, r.key_column, r.key_value, r.row_count, r.distinct_rows) for r in rows] == [
        ("crm_cust_info", "cst_id", "1", 3, 2)]


@pytest.mark.parametrize("buyer, key", [(1, "P1"), (None, None)])
def test_an_order_date_that_is_no_date_fails_the_report(spark, buyer, key):
    good = sale("O1", "P1", 1, 20240110)
    bad = sale("O2", key, buyer, 20240230, ship_dt=20240301, due_dt=20240310)
    lines = frames(spark, sales=[good, bad])["sales"]
    for report in (P.late_shipments_by_product(lines), C.customer_rfm(lines, "2025-01-01")):
        with pytest.raises(Exception, match="20240230"):
            report.collect()
