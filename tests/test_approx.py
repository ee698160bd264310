"""Approximate reports stay within their error bounds; sampling is exact at fraction 1."""

import math
from itertools import combinations

import pytest
from conftest import data_dir
from helpers import frames, sale
from pyspark.sql import functions as F

from salesmart.functions.dates import yyyymmdd_to_date
from salesmart.plans import approx as A
from salesmart.plans import basket as B
from salesmart.sources.extracts import SalesTables


def test_approx_distinct_customers_within_five_percent(spark):
    sales = SalesTables(spark, data_dir("sf0.01")).sales
    approx = A.approx_distinct_customers_daily(sales)
    exact = sales.groupBy(yyyymmdd_to_date("sls_order_dt").alias("sales_date")).agg(
        F.count_distinct("sls_cust_id").alias("exact")
    )
    rows = approx.join(exact, approx["sales_date"].eqNullSafe(exact["sales_date"])).collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert abs(r.approx_customers - r.exact) <= round(0.05 * r.exact)


def test_large_dates_use_the_sketch_within_bounds(spark):
    rows = [sale(f"O{i}", "P", i, 20240101) for i in range(3000)] + [sale("X", "P", 7, 20240102)] * 5
    got = {r.sales_date.day: r.approx_customers for r in A.approx_distinct_customers_daily(frames(spark, sales=rows)["sales"]).collect()}
    assert got[2] == 1
    assert abs(got[1] - 3000) <= 150


def test_heavy_hitters_report_every_frequent_key_and_no_rare_one(spark):
    sales = SalesTables(spark, data_dir("sf0.01")).sales
    n = sales.count()
    got = {r.prd_key: r.approx_lines for r in A.approx_heavy_hitter_products(sales, 0.01).collect()}
    exact = {r.sls_prd_key: r["count"] for r in sales.groupBy("sls_prd_key").count().collect() if r.sls_prd_key}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_heavy_hitters_with_a_hot_key(spark):
    rows = [sale(f"O{i}", "HOT", 1) for i in range(400)] + [sale(f"Q{i}", f"K{i}", 2) for i in range(600)]
    got = A.approx_heavy_hitter_products(frames(spark, sales=rows)["sales"], 0.01).collect()
    assert [(r.prd_key, r.approx_lines) for r in got] == [("HOT", 400)]


def test_heavy_hitters_count_null_keys_in_the_total_only(spark):
    # 1000 lines: A on 20 (2 %), B on 9 (0.9 %), 200 without a product key.
    rows = [sale(f"A{i}", "A", 1) for i in range(20)] + [sale(f"B{i}", "B", 1) for i in range(9)]
    rows += [sale(f"N{i}", None, 1) for i in range(200)] + [sale(f"R{i}", f"R{i}", 1) for i in range(771)]
    got = A.approx_heavy_hitter_products(frames(spark, sales=rows)["sales"], 0.01).collect()
    assert [(r.prd_key, r.approx_lines) for r in got] == [("A", 20)]


def test_quantile_positions_within_one_percent(spark):
    t = SalesTables(spark, data_dir("sf0.01"))
    got = A.approx_revenue_quantiles_by_line(t.sales, t.products).collect()
    prods = t.products.select("prd_key", "prd_line")
    joined = t.sales.where(F.col("sls_sales").isNotNull()).join(prods, t.sales["sls_prd_key"] == prods["prd_key"])
    values = {}
    for r in joined.select("prd_line", "sls_sales").collect():
        values.setdefault(r.prd_line, []).append(r.sls_sales)
    for r in got:
        sample = sorted(values[r.product_line])
        assert r.n == len(sample)
        slack = math.ceil(0.01 * r.n)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * r.n)
            lo = next(i for i, x in enumerate(sample, 1) if x == v)
            hi = max(i for i, x in enumerate(sample, 1) if x == v)
            assert lo - slack <= target <= hi + slack


def test_full_sample_is_exact(spark):
    sales = SalesTables(spark, data_dir("sf0.001")).sales
    est = A.sampled_monthly_revenue(sales, fraction=1.0)
    exact = sales.groupBy(
        F.year(yyyymmdd_to_date("sls_order_dt")).alias("order_year"),
        F.month(yyyymmdd_to_date("sls_order_dt")).alias("order_month"),
    ).agg(F.sum("sls_sales").alias("rev"))
    cond = est["order_year"].eqNullSafe(exact["order_year"]) & est["order_month"].eqNullSafe(exact["order_month"])
    joined = est.join(exact, cond).collect()
    assert len(joined) == exact.count()
    assert all((r.rev or 0) == (r.estimated_revenue or 0) and r.revenue_standard_error == 0 for r in joined)


def test_frequent_pairs_match_brute_force(spark):
    rows = []
    baskets = {"O1": ["A", "B", "C"], "O2": ["A", "B"], "O3": ["A", "B", "B"], "O4": ["C"], "O5": ["B", "C", None]}
    for order, items in baskets.items():
        rows += [sale(order, item, 1) for item in items]
    sales = frames(spark, sales=rows)["sales"]
    expected = {}
    for items in baskets.values():
        for a, b in combinations(sorted({i for i in items if i}), 2):
            expected[(a, b)] = expected.get((a, b), 0) + 1
    got = {(r.product_a, r.product_b): r.orders_together for r in B.frequent_product_pairs(sales, 2).collect()}
    assert got == {k: v for k, v in expected.items() if v >= 2}
    rules = {(r.antecedent, r.consequent): r for r in B.product_association_rules(sales, 2).collect()}
    ab = rules[("A", "B")]
    assert math.isclose(ab.support, 3 / 5) and math.isclose(ab.confidence, 1.0)
    assert math.isclose(ab.lift, 1.0 * 5 / 4)
    assert set(rules) == {("A", "B"), ("B", "A"), ("B", "C"), ("C", "B")}


def test_frequent_pairs_split_large_baskets_into_blocks(spark):
    # One hot order holds 23 products; with blocks of 4 its pairs are formed
    # in 6 x 6 blocks, and every pair must still be counted exactly once.
    hot = [f"P{i:02d}" for i in range(23)]
    baskets = {"HOT": hot + hot[:5], "O2": hot[:3], "O3": hot[20:], "O4": ["P00", "P22"], "O5": ["P01"]}
    rows = []
    for order, items in baskets.items():
        rows += [sale(order, item, 1) for item in items]
    items = B.baskets(frames(spark, sales=rows)["sales"])
    expected = {}
    for basket in baskets.values():
        for a, b in combinations(sorted(set(basket)), 2):
            expected[(a, b)] = expected.get((a, b), 0) + 1
    for split in (4, 1, 1000):
        got = {(r.product_a, r.product_b): r.orders_together for r in B.pair_counts(items, 1, split).collect()}
        assert got == expected
    got = {(r.product_a, r.product_b): r.orders_together for r in B.pair_counts(items, 2, 4).collect()}
    assert got == {k: v for k, v in expected.items() if v >= 2}


def test_heavy_hitters_refuse_a_share_they_cannot_serve(spark):
    with pytest.raises(ValueError):
        A.approx_heavy_hitter_products(frames(spark)["sales"], 0.0001)
