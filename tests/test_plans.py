"""Physical plans stay JVM-side, avoid cartesian products and prune scans."""

import pytest
from conftest import data_dir

from salesmart.plans import basket as B
from salesmart.plans import customers as C
from salesmart.plans import marts as M
from salesmart.plans import products as P
from salesmart.plans import quality as Q
from salesmart.plans import timeline as TL
from salesmart.sources.extracts import SalesTables

AS_OF = "2025-01-01"

BUILDERS = {
    "daily_sales": lambda t: M.daily_sales(t.sales),
    "monthly_kpi": lambda t: M.monthly_kpi(t.sales),
    "top_products": lambda t: M.top_products(t.products, t.sales),
    "customer_segments": lambda t: M.customer_segments(t.customers, t.demographics, t.sales, AS_OF),
    "category_sales": lambda t: M.category_sales(t.products, t.sales, t.categories),
    "customer_dashboard": lambda t: M.customer_dashboard(t.customers, t.demographics, t.sales, t.products, AS_OF),
    "product_performance": lambda t: M.product_performance(t.products, t.sales, t.categories, t.customers, AS_OF),
    "sales_time_analysis": lambda t: M.sales_time_analysis(t.sales, t.products, t.categories, t.customers),
    "orphans": lambda t: Q.orphan_sales_lines(t.sales, t.products, t.customers),
    "quality": lambda t: Q.sales_data_quality_summary(t.sales, t.products, t.customers),
    "cohorts": lambda t: C.cohort_retention_monthly(t.sales),
    "running": lambda t: C.running_customer_revenue(t.sales),
    "yoy": lambda t: P.calendar_yoy_by_line(t.sales, t.products),
    "median": lambda t: TL.median_order_value_by_month(t.sales),
    "pairs": lambda t: B.frequent_product_pairs(t.sales, 50),
}

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BUILDERS))
def test_plan_has_no_python_udf_or_cartesian_product(spark, name):
    plan = plan_of(BUILDERS[name](SalesTables(spark, data_dir("sf0.001"))))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(M.daily_sales(SalesTables(spark, data_dir("sf0.001")).sales))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "sls_cust_id" not in schema and "sls_prd_key" not in schema
    assert "sls_order_dt" in schema and "sls_price" in schema


def test_taxonomy_is_joined_after_aggregation(spark):
    t = SalesTables(spark, data_dir("sf0.001"))
    lines = M.category_sales(t.products, t.sales, t.categories)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    taxonomy_join = next(i for i, line in enumerate(lines) if "Join LeftOuter" in line and "= cat#" in line)
    sales_aggregate = next(i for i, line in enumerate(lines) if "count(distinct sls_ord_num" in line)
    # Parents print above children: the taxonomy joins the aggregated sales.
    assert taxonomy_join < sales_aggregate


def _sales_scans(df) -> int:
    return sum(1 for line in plan_of(df).splitlines() if "FileScan" in line and "crm_sales_details.parquet" in line)


@pytest.mark.parametrize("name, customer_key", [("sales_time_analysis", "sls_cust_id"), ("customer_dashboard", "sls_prd_key")])
def test_sales_are_summed_before_the_large_join(spark, name, customer_key):
    df = BUILDERS[name](SalesTables(spark, data_dir("sf0.001")))
    assert _sales_scans(df) == 2  # sums with preferences, and distinct orders
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    join = next(i for i, line in enumerate(lines) if "Join LeftOuter" in line and f"({customer_key}#" in line)
    # Parents print above children: an aggregate lies between the join and the scan of sales.
    below = lines[join + 1 :]
    aggregate = next(i for i, line in enumerate(below) if "Aggregate" in line and customer_key in line)
    scan = next(i for i, line in enumerate(below) if "Relation" in line and "sls_ord_num" in line)
    assert aggregate < scan


@pytest.mark.parametrize("name", ["monthly_kpi", "product_performance"])
def test_distinct_values_are_counted_apart_from_the_sums(spark, name):
    # An Expand repeats every line for each distinct count and carries all sums along.
    assert "Expand" not in plan_of(BUILDERS[name](SalesTables(spark, data_dir("sf0.001"))))
