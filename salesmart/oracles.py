"""Reference SQL for the queries whose result plain SQL can state.

Each statement is DuckDB SQL over the raw tables registered as views under
their own names.  It is written as a plain join-then-group, so comparing it
with the Spark plans also checks the aggregate-before-join rewrites.  The
statements live in ``.sql`` files beside the code of the query they check.
"""

from __future__ import annotations

from importlib import resources


def _sql(package: str, name: str) -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _plans(name: str) -> str:
    return _sql("salesmart.plans", name)


def _sources(name: str) -> str:
    return _sql("salesmart.sources", name)


def _operators(name: str) -> str:
    return _sql("salesmart.operators", name)


def _streaming(name: str) -> str:
    return _sql("salesmart.streaming", name)


def _warehouse(name: str) -> str:
    return _sql("salesmart.warehouse", name)


ORACLE_SQL: dict[str, str] = {
    "build_warehouse": _warehouse("built_objects"),
    "refresh_changed_periods": _warehouse("changed_period_totals"),
    "load_customers": _sources("loaded_crm_cust_info_rows"),
    "load_products": _sources("loaded_crm_prd_info_rows"),
    "load_sales": _sources("loaded_crm_sales_details_rows"),
    "load_demographics": _sources("loaded_erp_cust_az12_rows"),
    "load_categories": _sources("loaded_erp_px_cat_g1v2_rows"),
    "load_locations": _sources("loaded_erp_loc_a101_rows"),
    "quarantine_sales_rejects": _operators("sales_rejects_with_reason"),
    "upsert_sales_extract": _operators("sales_after_upsert"),
    "sales_with_dates": _operators("sales_lines_with_dates"),
    "build_customer_dashboard": _plans("customer_dashboard_rows"),
    "build_customer_history": _plans("customer_periods"),
    "rolling_active_customers": _plans("rolling_buyers"),
    "publish_daily_sales": _plans("daily_sales_totals"),
    "clustered_write": _plans("daily_sales_totals"),
    "publish_monthly_kpi": _plans("monthly_sales_kpis"),
    "publish_top_products": _plans("top_products_by_revenue"),
    "publish_customer_segments": _plans("customer_spend_segments"),
    "publish_category_sales": _plans("category_sales_by_line"),
    "unique_key_check": _plans("category_key_duplicates"),
    "top_customer_per_product": _plans("top_customer_by_units"),
    "dimension_duplicate_report": _plans("repeated_dimension_keys"),
    "orphan_sales_lines": _plans("orphan_sales_rows"),
    "customers_without_sales": _plans("unsold_customer_rows"),
    "products_without_sales": _plans("unsold_product_rows"),
    "category_fanout": _plans("taxonomy_rows_per_line"),
    "sales_data_quality_summary": _plans("sales_rule_violations"),
    "customer_age_bands": _plans("customer_ages"),
    "customer_spend_tiers": _plans("customer_spend_with_tiers"),
    "lapsed_customers": _plans("lapsed_buyers"),
    "order_size_distribution": _plans("order_size_counts"),
    "line_month_revenue_share": _plans("line_month_revenue"),
    "customer_rfm": _plans("customer_recency_frequency_monetary"),
    "cohort_retention_monthly": _plans("cohort_activity"),
    "running_customer_revenue": _plans("customer_daily_running_revenue"),
    "repeat_purchase_interval": _plans("repeat_buyer_gaps"),
    "favorite_category_per_customer": _plans("customer_favorite_line"),
    "customer_category_list": _plans("customer_line_list"),
    "customer_revenue_concentration": _plans("top_customer_revenue_share"),
    "monthly_new_customers": _plans("monthly_first_time_buyers"),
    "product_lifecycle_status": _plans("product_version_status"),
    "product_cost_history": _plans("product_cost_versions"),
    "late_shipments_by_product": _plans("late_lines_per_product"),
    "daily_sales_by_line": _plans("daily_line_totals"),
    "calendar_yoy_by_line": _plans("line_month_calendar_growth"),
    "sales_by_buyer_type": _plans("buyer_type_totals"),
    "sales_by_weekday": _plans("weekday_totals"),
    "sales_by_season": _plans("season_totals"),
    "shipping_speed_by_month": _plans("monthly_fulfilment"),
    "moving_avg_daily_revenue": _plans("trailing_week_revenue"),
    "median_order_value_by_month": _plans("monthly_median_order"),
    "monthly_avg_order_value": _plans("monthly_exact_order_value"),
    "frequent_product_pairs": _plans("co_bought_pairs"),
    "product_association_rules": _plans("co_bought_rules"),
    "purchase_sequences": _plans("followed_sequences"),
    "compact_stream_results": _streaming("product_day_totals"),
    "stream_daily_sales": _plans("daily_sales_totals"),
    "stream_monthly_kpi": _plans("monthly_sales_kpis"),
    "stream_customer_spend": _streaming("customer_spend_totals"),
    "stream_sales_quarantine": _operators("sales_rejects_with_reason"),
    "stream_upsert_sales": _operators("sales_after_upsert"),
}
