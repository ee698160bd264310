"""Refreshing the daily and monthly views only where a merge changed the sales lines.

The merge itself tells which lines it takes out and adds, so neither the old
and new sales tables nor their views are compared as a whole.  The dates and
months of those lines are computed again from the merged table; all others are
carried over from the snapshot that is published now.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import yyyymmdd_to_date
from salesmart.operators import validation
from salesmart.operators.merge import merge_changes
from salesmart.plans import marts as M
from salesmart.sources.extracts import SalesTables
from salesmart.warehouse.refresh import VIEWS, merged_sales
from salesmart.warehouse.store import Warehouse

c = F.col


def _matching(rows: DataFrame, periods: DataFrame, how: str) -> DataFrame:
    """Join on the columns of ``periods``, where NULL matches NULL."""
    renamed = periods.select(*[c(name).alias(f"_{name}") for name in periods.columns])
    same = reduce(lambda a, b: a & b, [c(name).eqNullSafe(c(f"_{name}")) for name in periods.columns])
    return rows.join(renamed, same, how)


def _recomputed(sales: DataFrame, periods: DataFrame) -> DataFrame:
    """The sales lines of the given periods."""
    day = yyyymmdd_to_date("sls_order_dt")
    values = {"sales_date": day, "year": F.year(day), "month": F.month(day)}
    return _matching(sales.withColumns({name: values[name] for name in periods.columns}), periods, "left_semi").select(*sales.columns)


def _report(view: str, changes: DataFrame, view_rows: DataFrame, periods: list[str], start, orders: str) -> DataFrame:
    counted = changes.groupBy(*periods).agg(F.sum("removed").alias("lines_removed"), F.sum("added").alias("lines_added"))
    shown = view_rows.select(*[c(name).alias(f"_{name}") for name in periods], c(orders).alias("orders"), c("total_revenue").alias("revenue"))
    same = reduce(lambda a, b: a & b, [c(name).eqNullSafe(c(f"_{name}")) for name in periods])
    return counted.join(shown, same, "left").select(
        F.lit(view).alias("view_name"), start.alias("period_start"), "lines_removed", "lines_added", "orders", "revenue"
    )


def refresh_changed(warehouse: Warehouse, tables: SalesTables, batch_id: str) -> DataFrame:
    """Merge the later extract and refresh both views; one row per view and changed date or month.

    Both views must have been published from ``tables.sales`` before.  Lines
    without a date are a date and a month of their own.  ``orders`` and
    ``revenue`` are those of the refreshed view, NULL if a period has no lines
    left.  A non-NULL order date that is not a real date fails the job.
    """
    day = yyyymmdd_to_date("sls_order_dt")
    changed = merge_changes(tables.sales, validation.accepted(tables.sales_update)).select(
        day.alias("sales_date"), F.year(day).alias("year"), F.month(day).alias("month"), "removed", "added"
    )
    changes = warehouse.replace_table("silver", "sales_changes", changed)
    merged = merged_sales(warehouse, tables, batch_id)
    days, months = changes.select("sales_date").distinct(), changes.select("year", "month").distinct()

    old_daily, old_monthly = (warehouse.read_view(view) for view in ("daily_sales", "monthly_kpi"))
    daily = _matching(old_daily, days, "left_anti").unionByName(M.daily_sales(_recomputed(merged, days)))
    monthly = _matching(old_monthly, months, "left_anti").unionByName(M.monthly_kpi(_recomputed(merged, months)))

    published = {}
    for view, rows in (("daily_sales", daily), ("monthly_kpi", M.with_previous_month(monthly))):
        published[view] = warehouse.publish(view, rows, VIEWS[view].key, VIEWS[view].layout, batch_id)
    shown = {view: warehouse.spark.read.parquet(publication.path) for view, publication in published.items()}
    by_day = _report("daily_sales", changes, shown["daily_sales"], ["sales_date"], c("sales_date"), "orders_count")
    first = F.make_date("year", "month", F.lit(1))
    return by_day.unionByName(_report("monthly_kpi", changes, shown["monthly_kpi"], ["year", "month"], first, "total_orders"))
